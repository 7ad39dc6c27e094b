"""Split files into lines with byte offsets."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    rtrim,
    transform,
    when,
)

from tallyworks.functions.text import text_lines
from tallyworks.operators.ordered import Sequences, running_sum, sequence_total
from tallyworks.sources.listing import path_segment
from tallyworks.sources.text_files import BYTE_ORDER_MARK


def _start_offsets(lengths: pa.Array) -> pa.Array:
    """Return the exclusive prefix sum of each list of lengths."""
    bounds = lengths.offsets.to_numpy()
    bounds = bounds - bounds[0]
    prefix_sums = np.concatenate(
        [[0], np.cumsum(lengths.flatten().to_numpy(), dtype=np.int64)]
    )
    return pa.ListArray.from_arrays(
        bounds, prefix_sums[:-1] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
    )


def _lines(texts: DataFrame, text: Column, start_offset: Column) -> DataFrame:
    """Explode texts into lines, given the byte offset at which each text starts in its file."""
    offsets = arrow_udf(_start_offsets, "array<bigint>")(
        transform("line", lambda line: octet_length(line))
    )
    lines = coalesce(text_lines(text, keep_ends=True), array())
    return (
        texts.select("file_name", start_offset.alias("start"), lines.alias("line"))
        .withColumn("byte_offset", offsets)
        .select("file_name", "start", inline(arrays_zip("byte_offset", "line")))
        .withColumns(
            {
                "byte_offset": col("start") + col("byte_offset"),
                "line": rtrim("line", lit("\r\n")),
            }
        )
        .drop("start")
    )


def corpus_lines(corpus: DataFrame) -> DataFrame:
    """Return one row per line: ``file_name``, the UTF-8 ``byte_offset`` of its start, and ``line``.

    Offsets are computed within each file's row, because a window function would shuffle all the text.
    """
    return _lines(corpus, col("content"), lit(0))


def split_corpus_lines(small_files: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return `corpus_lines` for a directory whose large files were read in splits. No task holds more than a split."""
    text = concat("line", lit("\n"))
    file_name = path_segment(col("path"), -1)
    indexed = chunks.withColumns(
        {"file_name": file_name, "read_order": monotonically_increasing_id()}
    )
    with_offsets = Sequences.by_block(
        indexed, ["file_name"], ["read_order"], col("split")
    ).with_columns(
        before=running_sum(octet_length(text), include_own=False),
        bytes_read=sequence_total(col("n_bytes")),
    )
    # A file is larger than its chunks, counting one line feed each, only if its BOM was stripped.
    bom = when(col("file_size") > col("bytes_read"), BYTE_ORDER_MARK).otherwise("")
    offset = col("before")
    text_with_bom = when(offset == 0, concat(bom, text)).otherwise(text)
    start_offset = when(offset == 0, 0).otherwise(offset + octet_length(bom))
    return corpus_lines(small_files).unionByName(
        _lines(with_offsets.rows, text_with_bom, start_offset)
    )
