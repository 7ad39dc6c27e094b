"""Read and write word counts and scores as key-value text files.

Counts are saved as ``word@doc<TAB>count`` or ``word@doc<TAB>count/size``. Reports are saved as
``doc@word<TAB>score``, sorted by key in UTF-8 byte order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    split_part,
    when,
)

from tallyworks.functions.keyed_lines import (
    split_on_last,
    has_delimiter,
    build_composite_key,
    format_keyed_line,
)
from tallyworks.sources.text_files import read_lines, write_lines, write_sorted_lines


def _key_columns(doc_name: Column, word: Column, doc_col: str) -> list[Column]:
    """Return non-nullable key columns, so joins do not infer null filters that parse every line twice."""
    return [
        coalesce(doc_name, lit("")).alias(doc_col),
        coalesce(word, lit("")).alias("word"),
    ]


def write_counts(
    counts: DataFrame,
    folder: str,
    value_cols: Sequence[str],
    doc_col: str = "file_name",
) -> None:
    """Overwrite a folder with the counts, sorting each part file by key.

    The job fails if a document name contains a delimiter, since `read_counts` could not parse the key.
    """
    doc_name = col(doc_col).cast("string")
    delimiter_error = raise_error(
        concat(lit("document name holds @, a tab or a line end: "), doc_name)
    )
    key = when(has_delimiter(doc_name), delimiter_error).otherwise(
        build_composite_key("word", doc_col)
    )
    keyed_df = counts.select(key.alias("key"), *value_cols).sortWithinPartitions("key")
    write_lines(keyed_df, format_keyed_line(col("key"), *value_cols), folder)


def read_counts(
    spark: SparkSession,
    folder: str,
    value_cols: Sequence[str],
    doc_col: str = "file_name",
) -> DataFrame:
    """Read counts written by `write_counts`."""
    key, raw_values = split_on_last(col("line"), "\t")
    word, doc_name = split_on_last(col("key"), "@")
    fields = (
        split_part("numbers", lit("/"), lit(index)).cast("bigint").alias(col_name)
        for index, col_name in enumerate(value_cols, start=1)
    )
    return (
        read_lines(spark, folder)
        .select(key.alias("key"), raw_values.alias("numbers"))
        .select(*_key_columns(doc_name, word, doc_col), *fields)
    )


def write_report(
    scores: DataFrame, folder: str, doc_col: str = "file_name", per: Sequence[str] = ()
) -> None:
    """Overwrite a folder with a sorted report of ``tfidf`` scores, optionally partitioned by the `per` columns."""
    keyed_df = scores.select(
        *per, build_composite_key(doc_col, "word").alias("key"), "tfidf"
    )
    write_sorted_lines(
        keyed_df,
        format_keyed_line(col("key"), "tfidf"),
        ["key"],
        folder,
        partition_by=per,
    )
