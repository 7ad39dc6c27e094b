"""Detect near-duplicate documents with SimHash (Charikar, 2002).

Texts whose fingerprints are within a small Hamming distance are linked and grouped into connected
components. Exact duplicates share a fingerprint, so any number of them enter the search as one value.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, min_by, to_json
from xxhash import xxh64_intdigest

from tallyworks.llm.batches import map_texts
from tallyworks.llm.hamming import find_hamming_edges
from tallyworks.llm.rows import wrap_rows, row_key, text_or_empty, unwrap_rows
from tallyworks.operators.components import connected_components
from tallyworks.operators.lookup import HotKeyLookup
from tallyworks.partitions import compact_partitions
from tallyworks.sources.scratch import scratch_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Matches the seed of Spark's xxhash64, so fingerprints can be verified in SQL.
_SEED = 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    packed = b"".join(
        _compute_fingerprint(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return pa.array(np.frombuffer(packed, "<i8"))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lower-cased. Repeated shingles count each time.
    A text shorter than a shingle is one shingle; a text with no words gives zero. `text` must not be null.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs a word")
    return map_texts(partial(_compute_fingerprints, shingle_words), "bigint", text)


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its group's smallest key (``first``) and ``group_size``."""
    fingerprints_df = scratch_table(
        docs.select(
            row_key().alias("key"),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    counts_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("key").alias("least"), count("*").alias("n")
    )
    distinct_df = scratch_table(compact_partitions(counts_df))
    components_df = connected_components(
        find_hamming_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    # Drop singletons: only fingerprints with exact or near duplicates need a group label.
    duplicates_df = distinct_df.join(components_df, "fingerprint", "left").where(
        col("component").isNotNull() | (col("n") > 1)
    )
    duplicates_df = scratch_table(
        compact_partitions(
            duplicates_df.withColumn("component", coalesce("component", "fingerprint"))
        )
    )
    groups_df = duplicates_df.groupBy("component").agg(
        F.min("least").alias("first"),
        F.sum("n").alias("group_size"),
        count("*").alias("n_values"),
    )
    labels_df = (
        HotKeyLookup(groups_df, ["component"], "n_values")
        .attach(duplicates_df)
        .drop("component", "least", "n_values")
    )
    labelled_df = HotKeyLookup(labels_df, ["fingerprint"], "n").attach(
        fingerprints_df, keep_unmatched=True
    )
    return labelled_df.select(
        "key",
        "fingerprint",
        coalesce("first", "key").alias("first"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for each input row.

    ``component_id`` is the smallest id reachable through edges of Hamming distance at most `max_distance`,
    or null if the group has only null ids. Null, empty and blank texts all have fingerprint zero and so
    form a group. Long texts are not truncated, duplicate rows each count, and other columns are ignored.
    """
    return _group_by_fingerprint(docs, shingle_words, max_distance).select(
        "key.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with its columns unchanged.

    The row with the smallest id is kept, with null ids last. Ties are broken by text hash and then by
    the other columns, so the result is deterministic.
    """
    duplicates_df = _group_by_fingerprint(docs, shingle_words, max_distance).where(
        col("group_size") > 1
    )
    key_counts_df = duplicates_df.groupBy(
        "key", (col("key") == col("first")).alias("is_tie")
    ).agg(count("*").alias("n"))
    dropped_or_tied_df = key_counts_df.where(~col("is_tie") | (col("n") > 1))
    duplicate_lookup = HotKeyLookup(
        dropped_or_tied_df, ["key"], "n", ties=count_if("is_tie")
    )
    joined_df = duplicate_lookup.attach(
        wrap_rows(docs, key=row_key()), keep_unmatched=True
    )
    deduplicated_df = joined_df.where(col("is_tie").isNull()).select("row")
    if duplicate_lookup.totals["ties"]:
        resolved_ties_df = (
            joined_df.where("is_tie")
            .groupBy("key")
            .agg(min_by("row", to_json("row")).alias("row"))
        )
        deduplicated_df = deduplicated_df.union(resolved_ties_df.select("row"))
    return unwrap_rows(deduplicated_df)
