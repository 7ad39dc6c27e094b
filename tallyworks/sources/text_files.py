"""Read and write folders of text part files: reports, data files and saved stages.

Spark's line reader strips a leading U+FEFF from each file as a byte-order mark (BOM), which would corrupt
a word starting with that character whenever it comes first in a part file. Files are therefore split on LF
only. The resulting *chunks* account for every byte, so the BOM is restored if a file is larger than its chunks.
A compressed file's size does not reflect its text length, so its BOMs are counted directly instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
    zeroifnull,
)

from tallyworks.functions.text import regexp_extract_or_null
from tallyworks.operators.lookup import Lookup
from tallyworks.partitions import sort_into_range_partitions
from tallyworks.sources import files
from tallyworks.sources.listing import (
    decode_uri,
    is_compressed,
    path_segment,
    scan_files,
)
from tallyworks.sources.scratch import scratch_table

BYTE_ORDER_MARK = "\ufeff"
# Maximum size of a compressed file containing only a BOM, allowing for the file name in its header.
_COMPRESSED_BOM_BYTES = 320


def write_lines(
    df: DataFrame, line: Column, folder: str, *, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite a folder with one line per row, preserving the current row order."""
    files.require_replaceable(df.sparkSession, folder)
    writer = df.select(*partition_by, line.alias("value")).write.mode("overwrite")
    writer.options(partitionOverwriteMode="static", maxRecordsPerFile=0).partitionBy(
        *partition_by
    ).text(folder)


def write_sorted_lines(
    df: DataFrame,
    line: Column,
    order_by: Sequence[str],
    folder: str,
    *,
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite a folder with part files whose lines are globally sorted when read in file name order.

    With `partition_by`, each partition gets its own subfolder, and a large partition is still written
    by multiple tasks. Sorting evaluates `df` twice, so checkpoint it if it is expensive to compute.
    """
    sorted_df = sort_into_range_partitions(
        df, [*partition_by, *order_by], merge_small=not partition_by
    )
    write_lines(sorted_df, line, folder, partition_by=partition_by)


def parse_folder_id(uri: Column, index: int, prefix: str) -> Column:
    """Parse the id from a `path_segment` like ``7`` or ``<prefix>_7``, falling back to a negative hash of its path."""
    parsed_id = regexp_extract_or_null(
        path_segment(uri, index), rf"\A(?:{prefix}(?:_id)?[-_=]?)?(-?[0-9]{{1,19}})\z"
    )
    folder = decode_uri(regexp_replace(uri, rf"(/[^/]*){{{-index - 1}}}\z", ""))
    # File listings and scans may format an empty URI authority differently.
    normalized_uri = regexp_replace(folder, r"\A(\w+:)/+", "$1/")
    return coalesce(
        parsed_id.try_cast("bigint"),
        -1 - shiftrightunsigned(xxhash64(normalized_uri), 1),
    )


def to_chunks(text_df: DataFrame) -> DataFrame:
    """Convert the output of Spark's text reader (``lineSep="\\n"``) to chunks with the metadata to reassemble files.

    Each chunk has its file's ``path`` and ``file_size``, the start offset of its ``split``, its text as ``line``,
    and its size including the line feed as ``n_bytes``.
    """
    return text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("split"),
        (octet_length("value") + 1).alias("n_bytes"),
        make_valid_utf8("value").alias("line"),
    )


def split_on_carriage_returns(chunks: DataFrame) -> DataFrame:
    """Treat CRLF and a lone CR as line endings too. Each chunk's byte count is assigned to its first line."""
    chunk = col("line")
    lines = when(
        chunk.contains("\r"), split(regexp_replace(chunk, r"\r\z", ""), "\r")
    ).otherwise(array(chunk))
    exploded = chunks.select(
        *chunks.drop("line").columns, posexplode_outer(lines).alias("place", "line")
    )
    return exploded.withColumn("n_bytes", when(col("place") == 0, col("n_bytes"))).drop(
        "place"
    )


def _is_bom_stripped(bytes_read: Column) -> Column:
    """Return whether a file is larger than its chunks, which means the reader stripped its BOM."""
    return col("file_size") > bytes_read


def add_line_numbers(chunks: DataFrame, *, keep_marks: bool = True) -> DataFrame:
    """Add line numbers to chunks without shuffling them, restoring stripped BOMs unless `keep_marks` is false.

    Each ``line`` gets its file's ``path``, its ``position`` in that file, and its ``line_no`` across all
    files in the same folder, ordered by file name. Both numbers are 1-based.
    """
    lines = scratch_table(
        chunks.withColumn("read_order", monotonically_increasing_id())
    )
    path = col("path")

    def get_offset(group_key: Column) -> Column:
        running_total = F.sum("n_lines").over(
            Window.partitionBy(group_key).orderBy(path_segment(path, -1), "split")
        )
        return running_total - col("last_read")

    split_stats = lines.groupBy("path", "file_size", "split").agg(
        count("*").alias("n_lines"),
        F.max("read_order").alias("last_read"),
        F.sum("n_bytes").alias("bytes_read"),
    )
    offsets = {
        "position": get_offset(path),
        "line_no": get_offset(regexp_replace(path, r"[^/]*\z", "")),
    }
    needs_bom = lit(keep_marks) & _is_bom_stripped(
        F.sum("bytes_read").over(Window.partitionBy(path))
    )
    split_offsets = split_stats.withColumns({**offsets, "lost_mark": needs_bom}).drop(
        "file_size"
    )
    joined = Lookup(split_offsets, ["path", "split"], "n_lines").attach(lines)
    bom = when(col("lost_mark") & (col("position") == 1), BYTE_ORDER_MARK)
    line_numbers = {name: col(name) + col("read_order") for name in offsets}
    return joined.withColumns(line_numbers).select(
        "path", *line_numbers, concat_ws("", bom, "line").alias("line")
    )


def to_unordered_lines(chunks: DataFrame, *, unmarked: bool = False) -> DataFrame:
    """Return ``path`` and ``line`` for every line, with any line ending. Materializes only if a BOM was stripped.

    Detecting a stripped BOM takes a full pass over the chunks. Set `unmarked` to skip it for BOM-free files.
    """
    lines = split_on_carriage_returns(chunks)
    sizes = chunks.groupBy("path", "file_size").agg(F.sum("n_bytes").alias("n"))
    any_bom_stripped = (
        not unmarked and sizes.agg(bool_or(_is_bom_stripped(col("n")))).first()[0]
    )
    return (add_line_numbers(lines) if any_bom_stripped else lines).select(
        "path", "line"
    )


def _measure_compressed_boms(chunks: DataFrame, pattern: str) -> DataFrame:
    """Return the chunks of compressed files with ``file_size`` and ``n_bytes`` counting BOMs instead of bytes.

    Decoded as Latin-1, a BOM is three ordinary characters that no reader strips, and no code point exceeds U+00FF.
    Using higher code points as the separator and quote therefore makes the CSV reader stream lines unchanged.
    """
    options = {
        "multiLine": True,
        "encoding": "ISO-8859-1",
        "sep": "\u0100",
        "quote": "\u0101",
        "lineSep": "\n",
    }
    latin1_df = scan_files(
        chunks.sparkSession, pattern, "csv", "line string", **options
    )
    lines = latin1_df.where(is_compressed(col("_metadata.file_name")))
    bom_count = regexp_count("line", lit(BYTE_ORDER_MARK.encode().decode("latin-1")))
    file_counts = lines.groupBy(col("_metadata.file_path").alias("path")).agg(
        F.sum(bom_count).alias("n_marks"), count("*").alias("n_lines")
    )
    size_cols = {
        "file_size": zeroifnull("n_marks"),
        "n_bytes": regexp_count("line", lit(BYTE_ORDER_MARK)),
    }
    joined = (
        Lookup(file_counts, ["path"], "n_lines")
        .attach(chunks, keep_unmatched=True)
        .withColumns(size_cols)
    )
    return joined.select(*chunks.columns)


def _read_chunks(spark: SparkSession, pattern: str) -> DataFrame:
    name = col("_metadata.file_name")
    size = col("_metadata.file_size")
    bom_size = len(BYTE_ORDER_MARK.encode())
    text_df = scan_files(spark, pattern, "text", lineSep="\n")
    # A file containing only a BOM would otherwise produce no chunks.
    is_tiny = (size == bom_size) | is_compressed(name) & (size <= _COMPRESSED_BOM_BYTES)
    bom_only = scan_files(spark, pattern, "text", wholetext=True).where(
        is_tiny & (col("value") == BYTE_ORDER_MARK)
    )
    bom_chunks = to_chunks(bom_only).withColumn("file_size", lit(bom_size))
    chunks = to_chunks(text_df.where(~is_compressed(name))).union(bom_chunks)
    compressed_chunks = to_chunks(text_df.where(is_compressed(name)))
    return (
        chunks
        if compressed_chunks.isEmpty()
        else chunks.union(_measure_compressed_boms(compressed_chunks, pattern))
    )


def _is_bom_free(spark: SparkSession, folder: str) -> bool:
    """Return whether all part files are plain ``.txt`` files, as Spark writes them, and none starts with a BOM."""
    bom = BYTE_ORDER_MARK.encode()
    headers = files.read_file_headers(spark, folder, len(bom))
    return all(
        name.endswith(".txt") and header != bom for name, header in headers.items()
    )


def read_numbered_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the files and folders matching a glob as numbered lines (see `add_line_numbers`).

    LF, CRLF and CR all end lines. Files of any size are read in splits, and the lines are the same
    regardless of how the text is divided into part files or whether they are compressed.
    """
    return add_line_numbers(split_on_carriage_returns(_read_chunks(spark, pattern)))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of part files like `read_numbered_lines`, but as a single unordered ``line`` column."""
    chunks = _read_chunks(spark, files.literal(folder))
    return to_unordered_lines(chunks, unmarked=_is_bom_free(spark, folder)).select(
        "line"
    )
