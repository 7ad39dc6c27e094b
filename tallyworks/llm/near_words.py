"""Find all word pairs at edit distance one using PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

A word's letters are encoded as a binary vector with a dimension for "the k-th e", "the k-th s" and so on. An
insertion flips one dimension and a substitution flips two. The dimensions are partitioned into `PARTS` parts, and
a word gets one signature for each way of omitting two parts. Words within Hamming distance two share at least
one signature, so an equi-join on the signatures has no false negatives. Each candidate pair is then verified.

Anagrams have the same vector, so a signature's bucket can be arbitrarily large. Buckets are therefore split
by edit position: words that differ only inside a window of positions share the prefix and suffix around it.
An oversized bucket's window is halved repeatedly, which also introduces no false negatives.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    explode,
    flatten,
    inline,
    left,
    levenshtein,
    lit,
    octet_length,
    pmod,
    replace,
    right,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tallyworks.llm.rows import let
from tallyworks.operators.lookup import Lookup
from tallyworks.partitions import compact_partitions, spread
from tallyworks.sources.scratch import scratch_table

# Must be even. More parts give more signatures, each with fewer false positives.
PARTS = 4
# Buckets with more words are split, unless the window is a single position, where the alphabet bounds their size.
BUCKET_WORDS = 64
# Spark's Levenshtein distance takes quadratic time, so longer words are compared via their common prefix.
_SHORT_WORD = 64


def _hash_dimensions(word: Column) -> Column:
    """Hash each dimension that is set in the word's vector."""

    def hash_occurrences(letter: Column) -> Column:
        count = F.length(word) - F.length(replace(word, letter))
        return transform(
            sequence(lit(1), count), lambda occurrence: xxhash64(letter, occurrence)
        )

    return flatten(transform(array_distinct(split(word, "")), hash_occurrences))


def signatures(word: Column) -> Column:
    """Return a word's signatures. The first ``PARTS / 2`` omit each part once, which is enough to detect an insertion."""
    omitted_pairs = sorted(
        combinations(range(PARTS), 2), key=lambda parts: parts[0] // 2 != parts[1] // 2
    )

    def hash_parts(dimensions: Column) -> Column:
        def hash_part(part: int) -> Column:
            part_dimensions = F.filter(
                dimensions, lambda dimension: pmod(dimension, lit(PARTS)) == part
            )
            return aggregate(
                part_dimensions,
                lit(part).cast("bigint"),
                lambda acc, x: acc.bitwiseXOR(x),
            )

        return array(*map(hash_part, range(PARTS)))

    def enumerate_signatures(parts: Column) -> Column:
        return array(
            *(
                xxhash64(*(parts[part] for part in range(PARTS) if part not in pair))
                for pair in omitted_pairs
            )
        )

    return let(let(_hash_dimensions(word), hash_parts), enumerate_signatures)


def _assign_signature_buckets(words: DataFrame) -> DataFrame:
    """Return one row per word and ``bucket``, covering the buckets whose ``size`` is the word's length or one less."""
    length = F.length("word")
    all_signatures = col("signatures")
    required_signatures = when(col("size") == length, all_signatures).otherwise(
        F.slice(all_signatures, 1, PARTS // 2)
    )
    return (
        spread(words, "word")
        .withColumn("signatures", signatures(col("word")))
        .withColumn("size", explode(array(length, length - 1)))
        .select("word", "n", "size", explode(required_signatures).alias("bucket"))
        .withColumns(
            {"bucket": xxhash64("bucket", "size"), "low": lit(0), "high": col("size")}
        )
    )


def _split_buckets(members: DataFrame) -> DataFrame:
    """Assign each member to two sub-buckets, one for an edit in each half of its window ``low .. high``."""
    low = col("low")
    high = col("high")
    word = col("word")
    middle = shiftright(low + high, 1)
    halves = array(struct(low, middle.alias("high")), struct(middle.alias("low"), high))
    sub_bucket = xxhash64(
        "bucket", low, high, left(word, low), right(word, col("size") - high)
    )
    return members.select("word", "n", "size", "bucket", inline(halves)).withColumn(
        "bucket", sub_bucket
    )


def _is_one_edit_apart(short: Column, long: Column) -> Column:
    """Check that the suffixes match after the first mismatch, which is found by binary search.

    `long` must be the same length as `short` or one character longer.
    """

    def extend_prefix(prefix_len: Column, step: Column) -> Column:
        return when(
            left(short, prefix_len + step) == left(long, prefix_len + step),
            prefix_len + step,
        ).otherwise(prefix_len)

    def suffixes_match(prefix_len: Column) -> Column:
        return short.endswith(substr(long, prefix_len + 2))

    return aggregate(
        lit([1 << bit for bit in range(30, -1, -1)]),
        lit(0),
        extend_prefix,
        suffixes_match,
    )


def _is_long_word() -> Column:
    return octet_length("word_b") > _SHORT_WORD


def _candidates(members: DataFrame) -> DataFrame:
    """Self-join each bucket to generate candidate pairs. Pairs of short words are verified in the join itself."""
    entries = members.select(
        "bucket", (F.length("word") > col("size")).alias("is_longer"), "word", "n"
    )
    a, b = (
        entries.toDF("bucket", f"longer_{side}", f"word_{side}", f"n_{side}")
        for side in "ab"
    )
    word_a, word_b = col("word_a"), col("word_b")
    # A single expression is not pushed down below the join, so both sides can reuse one shuffle.
    is_ordered = when(col("longer_a"), False).otherwise(
        col("longer_b") | (word_a < word_b)
    )
    is_candidate = _is_long_word() | (levenshtein(word_a, word_b, 1) == 1)
    return (
        a.join(b.hint("merge"), "bucket")
        .where(is_ordered & is_candidate)
        .select("word_a", "n_a", "word_b", "n_b")
    )


def find_near_pairs(words: DataFrame) -> DataFrame:
    """Find the pairs of distinct, non-empty words that differ by one inserted, deleted or substituted code point.

    `words` has one row per ``word`` with a number ``n``. Each pair is returned once, as ``word_a``, ``n_a``,
    ``word_b`` and ``n_b``, with the shorter word first and ties broken lexicographically. Words may have any length.
    """
    members = _assign_signature_buckets(words.select("word", "n"))
    candidate_dfs = []
    while members is not None:
        members = scratch_table(_split_buckets(members))
        bucket_sizes = (
            members.where(col("high") - col("low") > 1)
            .groupBy("bucket")
            .agg(F.count("*").alias("crowd"))
        )
        oversized = Lookup(
            compact_partitions(bucket_sizes.where(col("crowd") > BUCKET_WORDS)),
            ["bucket"],
            "crowd",
        )
        flagged = oversized.attach(members, keep_unmatched=True)
        pairs = _candidates(flagged.where(col("crowd").isNull())).distinct()
        candidate_dfs.append(
            scratch_table(compact_partitions(pairs), free_shuffles=True)
        )
        members = (
            compact_partitions(oversized.attach(members))
            if oversized.totals["weight"]
            else None
        )
    is_match = ~_is_long_word() | _is_one_edit_apart(col("word_a"), col("word_b"))
    return reduce(DataFrame.union, candidate_dfs).where(is_match).distinct()
