"""Disk-efficient sorting and row numbering for very large numbers of narrow rows.

Spark's sort shuffles, spills and persists such rows individually, each at several times its payload size. This
module splits the key range into *blocks* and serializes a task's rows for each block as one Parquet-encoded *pack*.
Spark shuffles and persists the packs, and the rows are sorted one block at a time on every read.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from tallyworks.operators import ordered
from tallyworks.partitions import MAX_PARTITIONS, task_count
from tallyworks.sources.scratch import checkpoint, scratch_table

# Maximum number of sampled keys per block. One in every `ordered.BLOCK_SIZE` keys is sampled.
_SAMPLES_PER_BLOCK = 32
# Bytes of row data that a task buffers before packing.
_GATHERED_BYTES = 32 << 20
_BATCH_ROWS = 1 << 14


def _is_sampled(*columns: str) -> Column:
    return pmod(xxhash64(*columns), ordered.BLOCK_SIZE) == 0


def save_with_sample(rows: DataFrame, *key_columns: str) -> tuple[DataFrame, DataFrame]:
    """Save the rows to a scratch table and return them with a sample for `with_packed_row_number`.

    `key_columns` are the columns that the sort key will be built from. Sampled rows are written to
    separate files, so reading them does not scan the rest.
    """
    saved_df = scratch_table(
        rows.withColumn("_sampled", _is_sampled(*key_columns)),
        compression="zstd",
        split_by="_sampled",
    )
    return saved_df.drop("_sampled"), saved_df.where("_sampled").drop("_sampled")


def _block_start_keys(sample_df: DataFrame, key: str) -> list[bytes]:
    """Return the inclusive lower bound of every block except the first."""
    keys_df = checkpoint(sample_df.select(key).where(col(key).isNotNull()))
    stride = min(
        keys_df.count() // task_count(keys_df.sparkSession) + 1, _SAMPLES_PER_BLOCK
    )
    bounds_df = ordered.with_global_row_number(keys_df, [key], "_place").where(
        col("_place") % stride == 0
    )
    return sorted(
        {
            bytes(bound)
            for (bound,) in bounds_df.select(col(key).cast("binary")).collect()
        }
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _GATHERED_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _order(keys: pa.Array) -> np.ndarray:
    return pc.array_sort_indices(keys, null_placement="at_start").to_numpy()


def _compress_rows(rows: pa.RecordBatch, key: str) -> bytes:
    """Serialize sorted rows as a Parquet pack, delta-encoding the key column."""
    sink = pa.BufferOutputStream()
    options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    encodings = {
        field.name: "BYTE_STREAM_SPLIT"
        for field in rows.schema
        if pa.types.is_integer(field.type)
    }
    encodings[key] = "DELTA_BYTE_ARRAY"
    pq.write_table(
        pa.table(rows),
        sink,
        compression="zstd",
        compression_level=6,
        column_encoding=encodings,
        **options
    )
    return sink.getvalue().to_pybytes()


def _pack(
    key: str, starts: list[bytes], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches):
        # The sort is stable, so a block's start key sorts before any row keys equal to it.
        sort_indices = _order(
            pa.concat_arrays(
                [pa.array(starts, pa.binary()), batch[key].cast(pa.binary())]
            )
        )
        is_start = sort_indices < len(starts)
        block_ids, offsets, row_counts = np.unique(
            np.cumsum(is_start)[~is_start], return_index=True, return_counts=True
        )
        packs = [
            _compress_rows(batch.take(indices), key)
            for indices in np.split(sort_indices[~is_start] - len(starts), offsets[1:])
        ]
        yield pa.record_batch({"block": block_ids, "n_rows": row_counts, "pack": packs})


def _unpack(
    key: str, name: str, firsts: dict[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    packs = (
        pair
        for batch in batches
        for pair in zip(batch["block"].to_pylist(), batch["pack"])
    )
    for block_id, block_packs in groupby(packs, itemgetter(0)):
        files = (
            pq.ParquetFile(pa.BufferReader(pack.as_buffer())) for _, pack in block_packs
        )
        rows = (
            pa.concat_tables([file.read(use_threads=False) for file in files])
            .combine_chunks()
            .to_batches()[0]
        )
        rows = rows.take(_order(rows[key])).add_column(
            0, name, pa.array(firsts[block_id] + np.arange(len(rows)))
        )
        yield from (
            rows.slice(offset, _BATCH_ROWS)
            for offset in range(0, len(rows), _BATCH_ROWS)
        )


def with_packed_row_number(
    rows: DataFrame, key: str, name: str, sample_df: DataFrame | None = None
) -> DataFrame:
    """Sort and number rows like `ordered.with_global_row_number`, for a single string key.

    Rows with equal keys go to the same block, so each key must have few duplicates. Only the start key and
    row count of each block are collected to the driver. The input is read once if `sample_df` provides the
    keys of a sample from `save_with_sample`, and twice otherwise.
    """
    start_keys = _block_start_keys(
        rows.where(_is_sampled(key)) if sample_df is None else sample_df, key
    )
    n_blocks = len(start_keys) + 1
    n_partitions = min(n_blocks, task_count(rows.sparkSession), MAX_PARTITIONS)
    packs_df = checkpoint(
        rows.mapInArrow(
            partial(_pack, key, start_keys), "block bigint, n_rows bigint, pack binary"
        )
        .repartitionById(
            n_partitions, (col("block") * n_partitions / n_blocks).cast("int")
        )
        .sortWithinPartitions("block")
    )
    row_counts = dict(sorted(packs_df.groupBy("block").sum("n_rows").collect()))
    first_row_numbers = dict(
        zip(row_counts, accumulate(row_counts.values(), initial=1))
    )
    schema = StructType([StructField(name, LongType()), *rows.schema])
    return packs_df.mapInArrow(partial(_unpack, key, name, first_row_numbers), schema)
