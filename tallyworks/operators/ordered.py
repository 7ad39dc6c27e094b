"""Order-dependent columns that scale to sequences of any length.

A plain window processes a whole sequence in one task. This module splits each sequence into blocks,
evaluates windows within each block, and propagates state between blocks with one carry row per block.
Keys must not be null, and the sort order must be unique within a sequence.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    lag,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from tallyworks.functions.numeric import integer_divide, row_index_in_partition
from tallyworks.partitions import sort_into_range_partitions, task_count
from tallyworks.sources.scratch import checkpoint

# Base number of positions per block. Blocks grow by this much for every additional `_PARTITIONS_PER_STEP` shuffle partitions.
BLOCK_SIZE = 1 << 14
_PARTITIONS_PER_STEP = 256
_BLOCK = "_block"


def _block_size(rows: DataFrame) -> int:
    """Scale the block size with the task count, so that even the longest sequence has few carry rows."""
    return BLOCK_SIZE * math.ceil(task_count(rows.sparkSession) / _PARTITIONS_PER_STEP)


class CarryColumn(NamedTuple):
    """An order-dependent column computed in two phases.

    `carry` aggregates each block and applies a window across the block aggregates. `finish` combines
    that carry value with a window over the rows within the block.
    """

    carry: Callable[[WindowSpec], Column]
    finish: Callable[[WindowSpec, Column], Column]


def _cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def previous_row(position: str, *columns: str) -> CarryColumn:
    """Return a struct of the previous row's `position` and `columns`, or null for the first row of a sequence."""
    row_struct = struct(position, *columns)
    return CarryColumn(
        lambda blocks: lag(F.max(row_struct)).over(blocks),
        lambda rows, carry: coalesce(lag(row_struct).over(rows), carry),
    )


def running_sum(value: Column, *, include_own: bool = True) -> CarryColumn:
    """Return the cumulative sum of `value`, including the current row by default. An empty sum is 0."""

    def finish(rows: WindowSpec, carry: Column) -> Column:
        block_sum = F.sum(value).over(_cumulative_frame(rows, 0 if include_own else -1))
        return coalesce(carry, lit(0)) + coalesce(block_sum, lit(0))

    return CarryColumn(
        lambda blocks: F.sum(F.sum(value)).over(_cumulative_frame(blocks, -1)), finish
    )


def running_min(value: Column) -> CarryColumn:
    """Return the cumulative minimum of `value`, including the current row."""
    return CarryColumn(
        lambda blocks: F.min(F.min(value)).over(_cumulative_frame(blocks, -1)),
        lambda rows, carry: least(F.min(value).over(_cumulative_frame(rows, 0)), carry),
    )


def sequence_total(value: Column) -> CarryColumn:
    """Return the sum of `value` over the whole sequence."""
    return CarryColumn(
        lambda blocks: F.sum(F.sum(value)).over(
            _cumulative_frame(blocks, Window.unboundedFollowing)
        ),
        lambda _, carry: carry,
    )


def row_number() -> CarryColumn:
    """Return the 1-based row number within each sequence."""
    return running_sum(lit(1))


@dataclass(frozen=True)
class Sequences:
    """Rows that form one ordered sequence per key, split into consecutive blocks."""

    blocks: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def by_block(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column
    ) -> "Sequences":
        """Split on the `block` expression, which must be non-decreasing in the sort order."""
        # With a nullable block ID, Spark would infer different filters for the row and carry sides
        # of the join and compute their shared input twice.
        return cls(rows.withColumn(_BLOCK, coalesce(block, lit(0))), keys, order)

    @classmethod
    def by_position(
        cls, rows: DataFrame, keys: Sequence[str], position: str
    ) -> "Sequences":
        """Split an integer position column into fixed-width blocks. Requires no sampling or checkpoint."""
        return cls.by_block(
            rows, keys, [position], integer_divide(col(position), _block_size(rows))
        )

    @classmethod
    def by_range(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Sequences":
        """Split any sort order by range partitioning. The bounds are sampled, so a checkpoint keeps them stable."""
        partitioned_df = rows.repartitionByRange(*keys, *order).withColumn(
            _BLOCK, spark_partition_id()
        )
        return cls(checkpoint(partitioned_df), keys, order)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, without the internal block ID."""
        return self.blocks.drop(_BLOCK)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Sequences":
        """Apply a function that filters rows or adds order-independent columns, preserving the blocks."""
        return replace(self, blocks=func(self.blocks))

    def with_columns(self, **columns: CarryColumn) -> "Sequences":
        """Add order-dependent columns. Columns in one call share a carry aggregation, so cannot reference each other."""
        block_keys = [*self.keys, _BLOCK]
        carry_window = Window.partitionBy(*self.keys).orderBy(_BLOCK)
        row_window = Window.partitionBy(*block_keys).orderBy(*self.order)
        carry_df = self.blocks.groupBy(*block_keys).agg(
            struct(
                *(
                    column.carry(carry_window).alias(name)
                    for name, column in columns.items()
                )
            ).alias("_carry")
        )
        new_columns = {
            name: column.finish(row_window, col("_carry")[name])
            for name, column in columns.items()
        }
        joined_df = self.blocks.join(carry_df.hint("shuffle_hash"), block_keys)
        return replace(self, blocks=joined_df.withColumns(new_columns).drop("_carry"))


def with_bounded_windows(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    max_offset: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that look at most `max_offset` positions in either direction, using one shuffle.

    Rows near a block boundary are replicated into the adjacent block, and the copies are dropped afterwards.
    `columns` receives a window ordered by position.
    """
    position_col = col(position)
    block_size = _block_size(rows)
    block_ids = sequence(
        integer_divide(position_col - max_offset, block_size),
        integer_divide(position_col + max_offset, block_size),
    )
    window = Window.partitionBy(*keys, _BLOCK).orderBy(position)
    return (
        rows.withColumn(_BLOCK, explode(block_ids))
        .withColumns(dict(columns(window)))
        .where(col(_BLOCK) == integer_divide(position_col, block_size))
        .drop(_BLOCK)
    )


def with_global_row_number(
    rows: DataFrame, order: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Sort all rows with one range shuffle and add consecutive row numbers.

    The result stays sorted. Only the row count of each partition is collected to the driver.
    """
    sorted_df = checkpoint(
        sort_into_range_partitions(rows, order).withColumns(
            {_BLOCK: spark_partition_id(), "_row": row_index_in_partition()}
        )
    )
    row_counts = dict(sorted_df.groupBy(_BLOCK).count().collect())
    offsets = accumulate(
        (row_counts.get(block, 0) for block in range(max(row_counts, default=0))),
        initial=start,
    )
    partition_offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[
        col(_BLOCK)
    ]
    return sorted_df.select((partition_offset + col("_row")).alias(name), *rows.columns)
