"""Represent files as sparse, L2-normalized TF-IDF vectors."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    sqrt,
    transform,
    xxhash64,
)

from tallyworks.functions.numeric import array_sum, transform_with_sum
from tallyworks.operators.corpus import scoring
from tallyworks.operators.ordered import with_global_row_number
from tallyworks.sources.scratch import scratch_table

# Rarest-first ids store a frequency bucket in their high bits, with two buckets per doubling of frequency.
_CLASS_SHIFT = 56
FIRST_SHARED_ID = 1 << _CLASS_SHIFT


def alphabetical_ids(words: DataFrame) -> DataFrame:
    """Assign sequential ids from 0 in byte order. Requires a global sort of the vocabulary."""
    return with_global_row_number(words, ["word"], "word_id", start=0)


def rarest_first_ids(words: DataFrame, *, stable: bool = False) -> DataFrame:
    """Assign ids that increase with document frequency, without a sort.

    Words that occur in only one file get ids below `FIRST_SHARED_ID`. Ids are unique by default;
    if `stable` is set, they instead use a 56-bit hash and are deterministic across runs.
    """
    frequency_bucket = floor(2 * log2("doc_freq"))
    id_in_bucket = (
        shiftrightunsigned(xxhash64("word"), 64 - _CLASS_SHIFT)
        if stable
        else monotonically_increasing_id()
    )
    return words.withColumn(
        "word_id", shiftleft(frequency_bucket, _CLASS_SHIFT) + id_in_bucket
    )


def hashed_ids(words: DataFrame) -> DataFrame:
    """Assign ids from a 64-bit hash, so that fitted models are reproducible across runs."""
    return words.withColumn("word_id", xxhash64("word"))


class VectorSpace(NamedTuple):
    """A vocabulary with word ids, and the vectors over it."""

    words: DataFrame
    vectors: DataFrame


def build_vector_space(
    corpus: DataFrame, assign_ids: Callable[[DataFrame], DataFrame] = alphabetical_ids
) -> VectorSpace:
    """Assign word ids and build each file's vector.

    The vectors have ``file_name``, ascending ``word_ids``, ``weights`` and the ``norm`` used to
    normalize the scores. Files whose scores are all 0 are omitted. Identical contents produce
    bitwise identical vectors.
    """
    counts = scratch_table(scoring.term_counts(corpus.select("file_name", "content")))
    frequencies = scoring.with_idf(
        scoring.document_frequencies(counts), scoring.count_documents(corpus)
    )
    weights = scoring.word_weights(assign_ids(frequencies), "word_id")
    # Two numeric arrays take half the space of one struct array. Neither column has nulls to skip, so they stay aligned.
    array_aggs = (collect_list(name).alias(name) for name in ("word_id", "tfidf"))
    scores = col("entries.tfidf")
    squares = transform(scores, lambda score: score * score)
    vectors = (
        scoring.score(counts, weights)
        .where(col("tfidf") > 0)
        .groupBy("file_name")
        .agg(sort_array(arrays_zip(*array_aggs)).alias("entries"))
        .select(
            "file_name",
            col("entries.word_id").alias("word_ids"),
            transform_with_sum(
                scores, squares, lambda score, total: score / sqrt(total)
            ).alias("weights"),
            sqrt(array_sum(squares)).alias("norm"),
        )
    )
    return VectorSpace(weights.rows, vectors)


def with_zero_vectors(vectors: DataFrame, corpus: DataFrame) -> DataFrame:
    """Add a row with empty arrays and norm 0 for each corpus file that has no vector."""
    filled_cols = {name: coalesce(name, array()) for name in ("word_ids", "weights")}
    return (
        corpus.select("file_name")
        .join(vectors, "file_name", "left")
        .withColumns(filled_cols)
        .fillna(0.0, "norm")
    )


def entries() -> Column:
    """Explode a vector into one ``(word_id, weight)`` row per entry."""
    return inline(
        arrays_zip(col("word_ids").alias("word_id"), col("weights").alias("weight"))
    )
