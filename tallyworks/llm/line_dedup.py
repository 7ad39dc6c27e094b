"""Deduplicate lines shared by many documents, using a sharded minimal perfect hash.

Line digests are counted once, and those found in more than one document are indexed. Each shard's
perfect hash maps a digest to a slot in its arrays of fingerprints, counts and keepers (the ID of the
document that retains the line). Documents probe these arrays, so line text is never joined or shuffled.

Up to `RESIDENT_KEYS` of the most frequent lines are broadcast and probed map-side. If there are more
common lines than that, digests that miss the broadcast index are shuffled to the remaining shards.
The result is the same, and because all hot keys are broadcast, the shuffle has little skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    pmod,
    when,
)

from tallyworks.llm.batches import (
    hash_strings,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    rebatch_by_text_size,
)
from tallyworks.llm.perfect_hash import PerfectHash
from tallyworks.llm.rows import wrap_rows, doc_id, row_key, text_or_empty, unwrap_rows
from tallyworks.operators.lookup import HotKeyLookup
from tallyworks.partitions import compact_partitions, spread, task_count
from tallyworks.sources.scratch import scratch_table

MIN_CHARS = 40
MIN_DOCS = 5
# Each key uses under 21 bytes, so the broadcast stays below 44 MB and each shard is about 5 MB.
RESIDENT_KEYS = 1 << 21
SHARD_KEYS = 1 << 18

_SHARD = "shard bigint, level_sizes binary, words binary, fingerprints binary, counts binary, keepers binary"
_ARRAY_TYPES = {
    "level_sizes": "<i8",
    "words": "<u8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "keepers": "<i8",
}
_DIGEST = "high bigint, low bigint"
_KEY = "key struct<unnamed boolean, doc_id bigint, text_hash bigint>"


def _owner() -> Column:
    """Return the ID used to decide which document retains a shared line. Null IDs rank lowest."""
    return coalesce(doc_id(), lit(-(1 << 63))).alias("owner")


class _LineBatch:
    """The lines of a batch of texts. `long` indexes those long enough to drop, aligned with `rows` and `digests`."""

    def __init__(self, texts: pa.Array, min_chars: int):
        line_lists = pc.split_pattern(texts, "\n")
        self.all = line_lists.flatten()
        self.counts = line_lists.value_lengths().to_numpy().astype(np.int64)
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(self.all))
        self.long = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        self.rows = np.arange(len(texts)).repeat(self.counts)[self.long]
        self.digests = hash_strings(keys.take(self.long))


def _digests_to_columns(digests: np.ndarray) -> dict[str, np.ndarray]:
    return {
        "high": digests[:, 0].astype(np.int64),
        "low": digests[:, 1].astype(np.int64),
    }


def _digests_from_columns(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([rows["high"].to_numpy(), rows["low"].to_numpy()]).astype(
        np.uint64
    )


def _emit_line_digests(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct line digests of each document."""
    for batch in rebatch_by_text_size(batches):
        lines = _LineBatch(batch["text"], min_chars)
        occurrences = pa.table(
            {
                **_digests_to_columns(lines.digests),
                "owner": batch["owner"].take(lines.rows),
                "row": lines.rows,
            }
        )
        yield from occurrences.group_by(
            occurrences.column_names, use_threads=False
        ).aggregate([]).drop_columns("row").to_batches()


def _build_shard(lines: pa.Table) -> pa.Table:
    digests = _digests_from_columns(lines)
    perfect_hash = PerfectHash.of(digests)
    slot_order = np.argsort(perfect_hash.slots(digests))
    arrays = {
        "level_sizes": perfect_hash.level_sizes,
        "words": perfect_hash.words,
        "fingerprints": digests[slot_order, 1],
        "counts": lines["n_docs"]
        .to_numpy()[slot_order]
        .clip(max=np.iinfo(np.uint32).max),
        "keepers": lines["keeper"].to_numpy()[slot_order],
    }
    serialized = {
        name: [values.astype(_ARRAY_TYPES[name]).tobytes()]
        for name, values in arrays.items()
    }
    return pa.table({"shard": lines["shard"][:1], **serialized})


def _shard_id(n_shards: int) -> Column:
    return pmod("high", lit(n_shards))


def _build_shards(lines: DataFrame, n_shards: int) -> DataFrame:
    return (
        lines.withColumn("shard", _shard_id(n_shards))
        .groupBy("shard")
        .applyInArrow(_build_shard, _SHARD)
    )


class _Shard:
    """A deserialized index shard, ready to be probed."""

    def __init__(self, shard_row: dict):
        self._arrays = {
            name: np.frombuffer(shard_row[name], dtype)
            for name, dtype in _ARRAY_TYPES.items()
        }
        self._function = PerfectHash(self._arrays["level_sizes"], self._arrays["words"])

    def probe(
        self, digests: np.ndarray, owner_ids: np.ndarray, min_docs: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: whether each line is in the shard, and whether to drop it from its document."""
        slots = self._function.slots(digests)
        is_hit = (slots >= 0) & (self._arrays["fingerprints"][slots] == digests[:, 1])
        is_common = is_hit & (self._arrays["counts"][slots] >= min_docs)
        return is_hit, is_common & (self._arrays["keepers"][slots] != owner_ids)


@dataclass(frozen=True)
class _BroadcastShards:
    """The broadcast index shards and the executor-side operations that use them."""

    shards: Broadcast
    n_shards: int
    min_chars: int
    min_docs: int

    def _probe(
        self, texts: pa.Array, owner_ids: pa.Array
    ) -> tuple[_LineBatch, np.ndarray, np.ndarray]:
        lines = _LineBatch(texts, self.min_chars)
        shard_ids = lines.digests[:, 0].astype(np.int64) % self.n_shards
        owner_ids = owner_ids.to_numpy()[lines.rows]
        is_hit, should_drop = np.zeros((2, len(shard_ids)), bool)
        for shard_row in self.shards.value:
            in_shard = shard_ids == shard_row["shard"]
            is_hit[in_shard], should_drop[in_shard] = _Shard(shard_row).probe(
                lines.digests[in_shard], owner_ids[in_shard], self.min_docs
            )
        return lines, is_hit, should_drop

    def misses(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a probe row for each long line that is not in the broadcast shards."""
        for batch in rebatch_by_text_size(batches):
            lines, is_hit, _ = self._probe(batch["text"], batch["owner"])
            row_indices = lines.rows[~is_hit]
            line_no = lines.long[~is_hit] - sizes_to_offsets(lines.counts)[row_indices]
            source_cols = {
                "key": batch["key"].take(row_indices),
                "owner": batch["owner"].take(row_indices),
                "line_no": line_no,
            }
            yield pa.record_batch(
                {**_digests_to_columns(lines.digests[~is_hit]), **source_cols}
            )

    def rewrite(
        self, texts: pa.Array, owner_ids: pa.Array, extra_drops: pa.ListArray
    ) -> pa.StructArray:
        """Remove from each text the lines flagged by the broadcast shards or listed in `extra_drops`."""
        lines, _, should_drop = self._probe(texts, owner_ids)
        doc_offsets = sizes_to_offsets(lines.counts)[:-1]
        keep_mask = np.ones(len(lines.all), bool)
        keep_mask[lines.long[should_drop]] = False
        n_extra_drops = extra_drops.value_lengths().fill_null(0).to_numpy()
        keep_mask[
            doc_offsets.repeat(n_extra_drops) + extra_drops.flatten().to_numpy()
        ] = False
        n_kept = np.add.reduceat(keep_mask, doc_offsets, dtype=np.int64)
        deduped_texts = pc.binary_join(
            to_list_array(lines.all.filter(keep_mask).cast(pa.string()), n_kept), "\n"
        )
        return pa.StructArray.from_arrays(
            [deduped_texts, lines.counts, lines.counts - n_kept],
            ["text", "n_lines", "n_dropped"],
        )


def _probe_sorted_shards(
    min_docs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the probes whose lines should be dropped. Input must be sorted with each shard row before its probes."""
    loaded_shard_id, shard = None, None
    for batch in batches:
        shard_ids, starts, sizes = np.unique(
            batch["shard"].to_numpy(), return_index=True, return_counts=True
        )
        for shard_id, rows in zip(shard_ids, map(batch.slice, starts, sizes)):
            if rows["words"][0].is_valid:
                loaded_shard_id = shard_id
                shard = _Shard(rows[:1].to_pylist()[0])
                rows = rows[1:]
            if shard_id == loaded_shard_id:
                _, should_drop = shard.probe(
                    _digests_from_columns(rows), rows["owner"].to_numpy(), min_docs
                )
                yield rows.select(["key", "line_no"]).filter(should_drop)


def _find_drops_by_shuffle(
    docs: DataFrame, broadcast_shards: _BroadcastShards, lines: DataFrame, n_shards: int
) -> HotKeyLookup:
    """Shuffle broadcast misses to shards built from `lines`, and return the line numbers to drop per document ``key``."""
    texts_df = docs.select(row_key().alias("key"), _owner(), text_or_empty())
    probes_df = texts_df.mapInArrow(
        broadcast_shards.misses, f"{_DIGEST}, {_KEY}, owner bigint, line_no bigint"
    )
    combined_df = _build_shards(lines, n_shards).unionByName(
        probes_df.withColumn("shard", _shard_id(n_shards)), True
    )
    sorted_df = spread(combined_df, "shard").sortWithinPartitions(
        "shard", col("words").isNull()
    )
    drops_df = sorted_df.mapInArrow(
        partial(_probe_sorted_shards, broadcast_shards.min_docs),
        f"{_KEY}, line_no bigint",
    )
    drops_by_doc_df = drops_df.groupBy("key").agg(
        collect_set("line_no").alias("routed"), count("*").alias("n")
    )
    return HotKeyLookup(drops_by_doc_df, ["key"], "n")


def find_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return the digest, document count (``n_docs``) and largest ID (``keeper``) of each line in multiple documents."""
    texts_df = docs.select(_owner(), text_or_empty())
    digests_df = texts_df.mapInArrow(
        partial(_emit_line_digests, min_chars), f"{_DIGEST}, owner bigint"
    )
    counts_df = digests_df.groupBy("high", "low").agg(
        count("*").alias("n_docs"), F.max("owner").alias("keeper")
    )
    return counts_df.where(col("n_docs") > 1)


def _plan_broadcast_split(lines: DataFrame) -> tuple[int, int, int]:
    """Return the lowest power-of-two ``n_docs`` threshold that fits `RESIDENT_KEYS`, and the broadcast and shuffled key counts."""
    log2_histogram = dict(lines.groupBy(length(F.bin("n_docs")) - 1).count().collect())
    exponent = 1
    n_broadcast = sum(log2_histogram.values())
    n_shuffled = 0
    while n_broadcast > RESIDENT_KEYS:
        bucket_size = log2_histogram.get(exponent, 0)
        exponent = exponent + 1
        n_broadcast = n_broadcast - bucket_size
        n_shuffled = n_shuffled + bucket_size
    return 1 << exponent, n_broadcast, n_shuffled


def drop_common_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Remove boilerplate lines from each ``text``, adding ``n_lines`` (original count) and ``n_dropped``.

    Texts are split on line feeds. A line's dedup key is the line trimmed of ASCII whitespace and
    ASCII-lowercased. If a key has at least `min_chars` code points and occurs in at least `min_docs`
    rows, its lines are removed from all but the rows with the largest ID; null IDs rank lowest. Duplicate
    rows count separately. Every row is returned. Null or empty text counts as one empty line and is unchanged.
    A very long text is processed in its own batch and is never truncated.
    """
    spark = docs.sparkSession
    shared_lines_df = scratch_table(
        compact_partitions(find_shared_lines(docs, min_chars))
    )
    broadcast_threshold, n_broadcast, n_shuffled = _plan_broadcast_split(
        shared_lines_df
    )
    is_broadcast, n_shards = (
        col("n_docs") >= broadcast_threshold,
        n_broadcast // SHARD_KEYS + 1,
    )
    shard_rows = [
        row.asDict()
        for row in _build_shards(
            shared_lines_df.where(is_broadcast), n_shards
        ).collect()
    ]
    broadcast_shards = _BroadcastShards(
        spark.sparkContext.broadcast(shard_rows), n_shards, min_chars, min_docs
    )

    wrapped_df = wrap_rows(docs, key=row_key(), owner=_owner(), text=col("text"))
    if n_shuffled and min_docs < broadcast_threshold:
        n_shards = max(n_shuffled // SHARD_KEYS + 1, task_count(spark))
        wrapped_df = _find_drops_by_shuffle(
            docs, broadcast_shards, shared_lines_df.where(~is_broadcast), n_shards
        ).attach(wrapped_df, keep_unmatched=True)
    else:
        wrapped_df = wrapped_df.withColumn("routed", lit(None).cast("array<bigint>"))
    result_type = "struct<text string, n_lines bigint, n_dropped bigint>"
    result_col = map_texts(
        broadcast_shards.rewrite,
        result_type,
        text_or_empty(),
        col("owner"),
        col("routed"),
    )
    return unwrap_rows(
        wrapped_df.withColumn("kept", result_col),
        text=when(col("text").isNotNull(), col("kept.text")),
        n_lines=col("kept.n_lines"),
        n_dropped=col("kept.n_dropped"),
    )
