"""Streaming deduplication with one compact state row per block of input rows.

Rows may arrive arbitrarily late, so state never expires. ``dropDuplicates`` would keep a state
row for every input row. Here each block stores its positions delta-encoded and compressed, which
takes only a few bytes regardless of how many consecutive rows it has seen.
"""

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftright
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Each block spans 4,096 sequence numbers.
BLOCK_BITS = 12


def _emit_unseen_rows(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    deltas = zlib.decompress(state.get[0]) if state.exists else b""
    previously_seen = seen = np.cumsum(np.frombuffer(deltas, "<i8"))
    for batch in batches:
        positions, first_indices = np.unique(
            batch["_position"].to_numpy(), return_index=True
        )
        is_new = ~np.isin(positions, seen, assume_unique=True, kind="sort")
        seen = np.append(seen, positions[is_new])
        yield batch.take(first_indices[is_new])
    if len(seen) > len(previously_seen):
        state.update((zlib.compress(np.diff(np.sort(seen), prepend=0).astype("<i8")),))


def deduplicate_by_position(
    df: DataFrame, block_keys: Sequence[str], position: Column
) -> DataFrame:
    """Keep the first row seen for each `position` (a long) within a block. Blocks must be small.

    Rows pass through pandas, so timestamps must be encoded as numbers.
    """
    keyed = df.withColumn("_position", position)
    dedup_keys = [*block_keys, "_position"]
    # Deduplicate map-side before the shuffle so that a burst of duplicates does not cause skew.
    distinct = keyed.mapInPandas(
        lambda batches: (batch.drop_duplicates(dedup_keys) for batch in batches),
        keyed.schema,
    )
    deduplicated = distinct.groupBy(*block_keys).applyInPandasWithState(
        _emit_unseen_rows,
        keyed.schema,
        "gaps binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deduplicated.drop("_position")


def deduplicate_by_sequence_number(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Apply `deduplicate_by_position` to sequences of any length whose rows are identified by a sequence number."""
    with_block = df.withColumn("_block", shiftright(sequence_col, BLOCK_BITS))
    return deduplicate_by_position(
        with_block, [*keys, "_block"], col(sequence_col)
    ).drop("_block")
