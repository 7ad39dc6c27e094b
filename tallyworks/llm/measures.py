"""Text metrics used by the quality rules, implemented with Spark SQL expressions only.

A normal-sized text is measured within its row, which uses about sixty times its size in memory. A long
text is split into chunks instead. The chunks are distributed across tasks, and lines and word windows are
counted with aggregations, which can spill to disk. Both paths give the same results.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyworks.llm.rows import WHITESPACE_PATTERN, WORD_PATTERN, let, word_count
from tallyworks.operators.lookup import Lookup
from tallyworks.operators.ordered import with_bounded_windows
from tallyworks.partitions import spread
from tallyworks.sources.scratch import scratch_table

WINDOW_WORDS = 8
LONG_TEXT_BYTES = 1 << 20
# Chunk size for long texts, in characters, words or lines.
PIECE_UNITS = 4096

Measures = Mapping[str, Callable[[Column], Column]]


def _matches(pattern: str, text: Column) -> Column:
    return regexp_count(text, lit(pattern))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(values) - size(array_distinct(values))


def _repeated_window_starts(windows: Column) -> Column:
    """Return the sorted start positions of the windows that occur more than once."""

    def filter_repeated(sorted_windows: Column) -> Column:
        def is_repeated(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, index - 1)["window"],
                get(sorted_windows, index + 1)["window"],
            )

        return F.filter(sorted_windows, is_repeated)

    indexed = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    return sort_array(let(sort_array(indexed), filter_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at `starts`, which must be in ascending order."""
    increments = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(WINDOW_WORDS)),
    )
    return aggregate(increments, lit(0), lambda total, words: total + words)


def _count_repeated_words(text: Column) -> Column:
    """Count the words covered by any window of `WINDOW_WORDS` words that occurs more than once in the text."""

    def count_from_windows(windows: Column) -> Column:
        return when(
            _count_duplicates(windows) > 0,
            let(_repeated_window_starts(windows), _count_covered_words),
        )

    def count_from_words(words: Column) -> Column:
        def window_at(start: Column) -> Column:
            return concat_ws(
                " ", *(get(words, start + offset) for offset in range(WINDOW_WORDS))
            )

        windows = transform(sequence(lit(0), size(words) - WINDOW_WORDS), window_at)
        return when(size(words) > WINDOW_WORDS, let(windows, count_from_windows))

    return coalesce(
        let(regexp_extract_all(text, lit(WORD_PATTERN), 0), count_from_words), lit(0)
    )


# These measures are additive across chunks split at character, word and line boundaries, respectively.
_OF_CHARACTERS: Measures = {
    "word_chars": lambda text: length(regexp_replace(text, WHITESPACE_PATTERN, "")),
    "n_symbols": partial(_matches, r"[#*$%&|<>]"),
    "n_capitals": partial(_matches, r"\p{Lu}"),
}
_OF_WORDS: Measures = {
    "n_words": word_count,
    "n_letterless_words": partial(_matches, r"(?<!\S)[^\s\p{L}]++(?!\S)"),
}
_OF_LINES: Measures = {"n_lines": lambda text: size(_non_blank_lines(text))}

MEASURES: Measures = {
    **_OF_WORDS,
    **_OF_CHARACTERS,
    **_OF_LINES,
    "n_dup_lines": lambda text: let(_non_blank_lines(text), _count_duplicates),
    "n_repeat_words": _count_repeated_words,
}


def is_long_text(text: Column) -> Column:
    """Return whether a text is too large to be measured within its row."""
    return octet_length(text) > LONG_TEXT_BYTES


def _digest(value: Column) -> Column:
    """Return a 128-bit hash of the value."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def _pieces(texts: DataFrame, unit_pattern: str, overlap: int = 0) -> DataFrame:
    """Split texts into chunks (``piece``) with an index (``place``). Each overlaps the next by `overlap` units."""
    pattern = f"(?=((?:{unit_pattern}){{1,{PIECE_UNITS + overlap}}}+))(?:{unit_pattern}){{1,{PIECE_UNITS}}}+"
    exploded = posexplode_outer(regexp_extract_all("text", lit(pattern), 1)).alias(
        "place", "piece"
    )
    return spread(
        texts.select("key", exploded).where(col("piece").isNotNull()), "key", "place"
    )


def _compute_partial_measures(
    chunks: DataFrame, text: Column, measures: Measures
) -> DataFrame:
    return chunks.select(
        "key", *(measure(text).alias(name) for name, measure in measures.items())
    )


def _count_duplicate_lines(chunks: DataFrame) -> DataFrame:
    lines = chunks.select(
        "key", explode(transform(_non_blank_lines(col("piece")), _digest)).alias("line")
    )
    return (
        lines.groupBy("key", "line")
        .agg((count("*") - 1).alias("n_dup_lines"))
        .drop("line")
    )


def _count_unrepeated_words(chunks: DataFrame, words: Column) -> DataFrame:
    """Emit a row per word covered only by unique windows. Duplicate windows are counted, never collected.

    A window starts at every word. The last few are truncated, so they are always unique.
    """

    def hash_windows(chunk_words: Column) -> Column:
        start_words = F.slice(chunk_words, 1, PIECE_UNITS)
        return transform(
            start_words,
            lambda _, start: _digest(F.slice(chunk_words, start + 1, WINDOW_WORDS)),
        )

    def count_unique_windows(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "n_lone": count("*").over(window_spec.rangeBetween(1 - WINDOW_WORDS, 0))
        }

    unique_windows = (
        chunks.select(
            "key",
            "place",
            posexplode_outer(let(words, hash_windows)).alias("offset", "window"),
        )
        .withColumn("start", col("place").cast("bigint") * PIECE_UNITS + col("offset"))
        .groupBy("key", "window")
        .agg(count("*").alias("n"), F.min("start").alias("start"))
        .where(col("n") == 1)
    )
    counted = with_bounded_windows(
        unique_windows.select("key", "start"),
        ["key"],
        "start",
        WINDOW_WORDS - 1,
        count_unique_windows,
    )
    n_windows = least(col("start") + 1, lit(WINDOW_WORDS))
    return counted.where(col("n_lone") == n_windows).select(
        "key", lit(1).alias("n_unrepeated")
    )


def with_chunked_measures(rows: DataFrame) -> DataFrame:
    """Add all `MEASURES` of the ``text`` column to rows from `wrap_rows`. Duplicate texts are measured only once."""
    staged = scratch_table(
        rows.withColumns(
            {"key": _digest(col("text")), "copy": monotonically_increasing_id()}
        )
    )
    key_stats = staged.groupBy("key").agg(
        F.min("copy").alias("first_copy"), count("*").alias("n_rows")
    )
    distinct_texts = (
        Lookup(key_stats, ["key"], "n_rows")
        .attach(staged)
        .where(col("copy") == col("first_copy"))
    )
    word_chunks = _pieces(distinct_texts, r"\S++\s*+", WINDOW_WORDS - 1)
    line_chunks = _pieces(distinct_texts, r"[^\n]++\n*+")
    chunk = col("piece")
    words = regexp_extract_all("piece", lit(WORD_PATTERN), 0)
    partial_counts = [
        key_stats.drop("first_copy"),
        _compute_partial_measures(
            _pieces(distinct_texts, "(?s:.)"), chunk, _OF_CHARACTERS
        ),
        _compute_partial_measures(
            word_chunks, array_join(F.slice(words, 1, PIECE_UNITS), " "), _OF_WORDS
        ),
        _compute_partial_measures(line_chunks, chunk, _OF_LINES),
        _count_duplicate_lines(line_chunks),
        _count_unrepeated_words(word_chunks, words),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_counts
    )
    totals = combined.groupBy("key").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in combined.columns[1:])
    )
    measured = totals.withColumn("n_repeat_words", col("n_words") - col("n_unrepeated"))
    return (
        Lookup(measured, ["key"], "n_rows")
        .attach(staged)
        .select(*rows.columns, *MEASURES)
    )
