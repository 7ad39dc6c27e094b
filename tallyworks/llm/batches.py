"""Arrow and NumPy helpers for batch processing inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from xxhash import xxh3_128_digest

# Target bytes of text per batch. A text larger than this is processed whole, never split.
BATCH_BYTES = 4 << 20
# Fixed per-row overhead, so that batches of empty texts are also bounded.
_ROW_BYTES = 16
_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about `BATCH_BYTES`, unless the session already sets a limit.

    The default batch is 10,000 rows, and both the JVM and the Python worker hold several copies
    of it. This setting does not affect results.
    """
    if spark.conf.get(_ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BYTES_SETTING, BATCH_BYTES)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each ending with the item that brings its total size to at least `limit`."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = min(int(np.searchsorted(offsets, offsets[start] + limit)), len(sizes))
        yield slice(start, stop)
        start = stop


def _text_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about `BATCH_BYTES` in the ``text`` column, preserving order."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = _text_sizes(batch["text"])
        sizes[:1] += buffered_bytes
        for rows in slice_by_size(sizes, BATCH_BYTES):
            buffer = [*buffer, batch[rows]]
            buffered_bytes = sizes[rows].sum()
            if buffered_bytes >= BATCH_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
    pa.default_memory_pool().release_unused()


def map_texts(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column,
    *extra_columns: Column,
) -> Column:
    """Apply ``func(texts, *extra_columns)`` as an Arrow UDF, on slices with about `BATCH_BYTES` of text."""

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for rows in slice_by_size(_text_sizes(columns[0]), BATCH_BYTES):
                yield func(*(column[rows] for column in columns))
        pa.default_memory_pool().release_unused()

    arguments = struct(
        *(
            column.alias(f"_{index}")
            for index, column in enumerate((text, *extra_columns))
        )
    )
    return arrow_udf(apply_in_slices, result_type)(arguments)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return (
        words.flatten().dictionary_encode(),
        pc.list_value_length(words).fill_null(0).to_numpy(),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 128-bit hash of each string, as a row of two unsigned 64-bit integers."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.frombuffer(b"".join(map(xxh3_128_digest, byte_strings)), "<u8").reshape(
        -1, 2
    )


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary array holding the bytes of the values between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Like `to_binary_array`, but encode mostly small integers as varints: seven bits per byte, low bits first."""
    widths = np.ones(len(values), np.int64)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    byte_offsets = sizes_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values & 127 | has_more << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_array(data, byte_offsets[offsets])


def decode_varints(data: bytes) -> np.ndarray:
    """Decode integers from the concatenated output of `encode_varints`."""
    data = np.frombuffer(data, np.uint8)
    positions = np.concatenate([[0], np.flatnonzero(data < 128) + 1])[:-1]
    values = np.zeros(len(positions), np.int64)
    pending = np.arange(len(positions))
    shift = 0
    while len(positions):
        current_bytes = data[positions]
        values[pending] |= (current_bytes & 127).astype(np.int64) << shift
        pending = pending[current_bytes > 127]
        positions = positions[current_bytes > 127] + 1
        shift = shift + 7
    return values
