"""Skew-aware joins of a per-key summary of any size back to its fact rows."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, coalesce, col, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tallyworks.functions.numeric import sum_of
from tallyworks.partitions import compact_partitions, task_count
from tallyworks.sources.scratch import checkpoint_with_metrics

_log = logging.getLogger(__name__)

BROADCAST_BYTES = 64 << 20
# Keys with fewer rows than this are never treated as hot.
LEAST_HOT_ROWS = 256
_FIELD_BYTES = 8


def _size_in_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the number of bytes a value occupies in a row."""
    fixed_size = lit(_FIELD_BYTES).cast("bigint")
    if isinstance(data_type, (StringType, BinaryType)):
        return fixed_size + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return fixed_size + sum_of(
            _size_in_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        array_bytes = aggregate(
            value,
            fixed_size,
            lambda acc, item: acc + _size_in_bytes(item, data_type.elementType),
        )
        return coalesce(array_bytes, fixed_size)
    return fixed_size


class Lookup:
    """A lookup table with one row per key, checkpointed once along with its size metrics.

    `weight` names the column holding the expected number of fact rows per key. A summary within
    `BROADCAST_BYTES` is broadcast in full. Otherwise, a key is broadcast if its share of the total
    weight exceeds its share of that budget, so the broadcast keys always fit. Fact rows with these
    hot keys are never shuffled, and no remaining key is skewed enough to overload a task.

    Additional aggregates in `metrics` are computed during the checkpoint and stored in `totals`.
    """

    def __init__(
        self, summary: DataFrame, keys: Sequence[str], weight: str, **metrics: Column
    ):
        self.keys = list(keys)
        self._weight = col(weight)
        self._row_bytes = sum_of(
            _size_in_bytes(col(field.name), field.dataType) for field in summary.schema
        )
        self.rows, self.totals = checkpoint_with_metrics(
            summary, size=F.sum(self._row_bytes), weight=F.sum(self._weight), **metrics
        )
        _log.info(
            "the summary by %s holds %d bytes",
            ", ".join(keys),
            self.totals["size"] or 0,
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether the whole summary is within `BROADCAST_BYTES`."""
        return (self.totals["size"] or 0) <= BROADCAST_BYTES

    def divided(self) -> tuple[DataFrame, DataFrame]:
        """Split the summary into the rows to broadcast, which fit in `BROADCAST_BYTES`, and the rest."""
        is_hot = lit(True) if self.fits_broadcast else self._earns_broadcast()
        return self.rows.where(is_hot), self.rows.where(~is_hot)

    def attach(self, facts: DataFrame, *, keep_unmatched: bool = False) -> DataFrame:
        """Join the summary's columns onto `facts`, which may be scanned twice."""
        how = "left" if keep_unmatched else "inner"
        if self.fits_broadcast:
            return facts.join(broadcast(self.rows), self.keys, how)
        return self._attach_in_two(facts, self._earns_broadcast(), how)

    def _earns_broadcast(self) -> Column:
        return (
            self._weight / (self.totals["weight"] or 1)
            > self._row_bytes / BROADCAST_BYTES
        )

    def _attach_in_two(self, facts: DataFrame, is_hot: Column, how: str) -> DataFrame:
        hot_summary = self.rows.where(is_hot)
        cold_facts = facts.join(
            broadcast(hot_summary.select(*self.keys)), self.keys, "left_anti"
        )
        cold_joined = cold_facts.join(
            self.rows.where(~is_hot).hint("merge"), self.keys, how
        )
        return facts.join(broadcast(hot_summary), self.keys).unionByName(cold_joined)


class HotKeyLookup(Lookup):
    """A `Lookup` for a summary that grows in proportion to the fact table, so only hot keys are broadcast.

    A hot key must exceed a quarter of the average weight per task, so there are at most four per task.
    The summary must be deterministic across task retries.
    """

    def __init__(
        self, summary: DataFrame, keys: Sequence[str], weight: str, **metrics: Column
    ):
        super().__init__(
            compact_partitions(summary), keys, weight, heaviest=F.max(weight), **metrics
        )

    def attach(self, facts: DataFrame, *, keep_unmatched: bool = False) -> DataFrame:
        how = "left" if keep_unmatched else "inner"
        hot_threshold = max(
            (self.totals["weight"] or 0) / (4 * task_count(facts.sparkSession)),
            LEAST_HOT_ROWS,
        )
        if (self.totals["heaviest"] or 0) <= hot_threshold:
            return facts.join(self.rows.hint("merge"), self.keys, how)
        return self._attach_in_two(
            facts, (self._weight > hot_threshold) & self._earns_broadcast(), how
        )
