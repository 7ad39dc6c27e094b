"""Group rare spelling variants of a word under its dominant form, using only Spark SQL."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode_outer,
    inline,
    length,
    lit,
    regexp_extract_all,
    struct,
    when,
    zeroifnull,
)

from tallyworks.llm.near_words import find_near_pairs
from tallyworks.llm.rows import ascii_lower, doc_id
from tallyworks.partitions import compact_partitions
from tallyworks.sources.scratch import scratch_table

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MIN_CHARS = 6
MIN_COUNT = 5
# Minimum ratio of a dominant form's count to its variant's count.
DOMINANCE_RATIO = 5


def extract_words(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least `min_chars` letters, with A-Z lower-cased.

    Texts are not truncated and duplicate rows each count. A null or empty text produces no rows, and
    other columns are ignored.
    """
    matches = regexp_extract_all(
        "text", lit(f"{LETTER_PATTERN}{{{max(min_chars, 1)},}}+"), 0
    )
    # With a plain `explode`, Spark would infer a filter on the array size and evaluate the regex twice.
    exploded_df = docs.select(doc_id(), explode_outer(matches).alias("run")).where(
        col("run").isNotNull()
    )
    return exploded_df.select("doc_id", ascii_lower(col("run")).alias("word"))


def _with_dominant_forms(words_df: DataFrame, dominance: float) -> DataFrame:
    """Add ``n_near``, plus the ``form`` and ``form_n`` of the most frequent neighbour if it is dominant."""
    directed_pairs = (
        struct(
            col(f"word_{src}").alias("word"),
            col(f"word_{dst}").alias("near"),
            col(f"n_{dst}").alias("m"),
        )
        for src, dst in ("ab", "ba")
    )
    neighbours_df = (
        find_near_pairs(words_df)
        .select(inline(array(*directed_pairs)))
        .groupBy("word")
        .agg(
            count("*").alias("n_near"),
            F.min(struct(-col("m"), "near", "m")).alias("best"),
        )
    )
    dominant = when(col("best.m") >= dominance * col("n"), col("best"))
    return words_df.join(neighbours_df.hint("merge"), "word", "left").select(
        "word",
        "n",
        zeroifnull("n_near").alias("n_near"),
        dominant["near"].alias("form"),
        dominant["m"].alias("form_n"),
    )


def _propagate_roots(words_df: DataFrame) -> DataFrame:
    """Propagate each root to its descendants, one tree level at a time.

    A form is shared only by its direct neighbours, so there are no hot join keys however large the tree is.
    Counts shrink by at least the dominance ratio at each level, so the number of levels is logarithmic.
    """
    variants_df = words_df.where(col("form").isNotNull())
    levels = [words_df.where(col("form").isNull()).withColumn("root", col("word"))]
    n_unresolved = variants_df.count()
    while n_unresolved:
        parents_df = levels[-1].select(col("word").alias("form"), "root")
        levels.append(
            scratch_table(
                compact_partitions(variants_df.join(parents_df.hint("merge"), "form"))
            )
        )
        n_unresolved -= levels[-1].count()
    return reduce(DataFrame.unionByName, levels)


def group_variants(
    occurrences: DataFrame,
    min_chars: int = MIN_CHARS,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
) -> DataFrame:
    """Group the spelling variants in a ``word`` column, such as the output of `extract_words`.

    Returns one row per ``word`` with at least `min_chars` code points and a count ``n`` of at least
    `min_count`. ``n_near`` counts the other such words at Levenshtein distance 1, measured in code
    points. The most frequent of them, with ties broken by code point order, is the word's ``form`` if its
    count ``form_n`` is at least `dominance` times the word's; otherwise both are null. ``root`` is the
    last word in the chain of forms, or the word itself if it has no form.

    Null and empty words are dropped, long words are not truncated, and other columns are ignored.
    Empty input produces no rows.
    """
    if dominance <= 1:
        raise ValueError(
            "the dominance must be above 1, or forms could lead in a circle"
        )
    counts_df = (
        occurrences.groupBy("word")
        .agg(count("*").alias("n"))
        .where(col("n") >= min_count)
    )
    # Filter on length after materializing the counts; predicate pushdown would compute every word twice.
    words_df = scratch_table(compact_partitions(counts_df), free_shuffles=True).where(
        length("word") >= max(min_chars, 1)
    )
    forms_df = scratch_table(
        compact_partitions(_with_dominant_forms(words_df, dominance))
    )
    return _propagate_roots(forms_df).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )
