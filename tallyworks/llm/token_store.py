"""Store a corpus's token ids as grammar-compressed shards, with random access by document.

A store is a folder with two Parquet tables. ``shards`` has one row per few million tokens, holding
the document ids and lengths and the shard's `Grammar`. ``parts`` holds each range partition's start
offset in the global token stream. It is written last, so a store without it is incomplete.
"""

from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    broadcast,
    col,
    lit,
    spark_partition_id,
)

from tallyworks.llm.batches import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    rebatch_by_text_size,
)
from tallyworks.llm.grammar import Grammar
from tallyworks.llm.rows import doc_id, row_key, text_or_empty
from tallyworks.llm.tokens import ID_TYPE, EncodeFn, Vocabulary
from tallyworks.partitions import sort_into_range_partitions, task_count
from tallyworks.sources import files

# A partition compresses to about a third of its text size, so several share a file as long as all cores stay busy.
_PARTS_PER_FILE = 4
_SHARD_SCHEMA = (
    "offset bigint, n_tokens bigint, first_id bigint, last_id bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "terminals binary, rules binary, expansions binary, sequence binary"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def _compress_shards(
    encode: EncodeFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for docs in rebatch_by_text_size(batches):
        token_ids, lengths = encode(docs["text"])
        yield pa.record_batch(
            {
                "offset": [offset],
                "n_tokens": [len(token_ids)],
                "first_id": pa.array([pc.min(docs["doc_id"]).as_py()], pa.int64()),
                "last_id": pa.array([pc.max(docs["doc_id"]).as_py()], pa.int64()),
                "doc_ids": to_list_array(docs["doc_id"], [len(docs)]),
                "lengths": to_list_array(lengths, [len(docs)]),
                **{
                    name: [data]
                    for name, data in Grammar.of(token_ids).to_columns().items()
                },
            }
        )
        offset += len(token_ids)


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.literal(f"{folder}/{name}"))


def write_token_store(docs: DataFrame, vocabulary: Vocabulary, folder: str) -> None:
    """Tokenize each text in full and write the token ids to a new store in ascending ``doc_id`` order.

    A null or empty text is stored as just the end id. Every row is stored, including duplicates; rows with
    the same id are ordered by text hash, and null ids come last. A text is never split across shards.
    Empty input creates a store with no shards. Other columns are ignored. Raises `FileExistsError` if
    the folder already holds a store.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/shards"):
        raise FileExistsError(f"{folder!r} already holds a token store")
    sorted_df = sort_into_range_partitions(
        docs.select(row_key().alias("key"), doc_id(), text_or_empty()), ["key"]
    )
    shards_df = sorted_df.drop("key").mapInArrow(
        partial(_compress_shards, vocabulary.encoder(spark)), _SHARD_SCHEMA
    )
    n_files = max(
        task_count(spark) // _PARTS_PER_FILE,
        _PARTS_PER_FILE * spark.sparkContext.defaultParallelism,
    )
    shards_df.withColumn("part", spark_partition_id()).coalesce(n_files).write.parquet(
        f"{folder}/shards"
    )
    # There are at most MAX_PARTITIONS rows, so one task can compute the running total and readers can broadcast it.
    part_sizes_df = (
        _read_table(spark, folder, "shards")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes_df.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def _decode_shards(
    wanted: frozenset[int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        grammar, offsets = Grammar.from_columns(shard), sizes_to_offsets(
            shard["lengths"]
        )
        doc_indices = np.flatnonzero(
            [wanted is None or stored_id in wanted for stored_id in shard["doc_ids"]]
        )
        spans = (
            [(0, offsets[-1])]
            if wanted is None
            else zip(offsets[doc_indices], offsets[doc_indices + 1])
        )
        if len(doc_indices):
            token_ids = np.concatenate(
                [grammar.extract(start, stop) for start, stop in spans], dtype=ID_TYPE
            )
            lengths = np.diff(offsets)[doc_indices]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()).take(doc_indices),
                    "start": shard["part_start"]
                    + shard["offset"]
                    + offsets[doc_indices],
                    "n_tokens": lengths,
                    "ids": to_binary_array(token_ids, sizes_to_offsets(lengths)),
                }
            )


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` for each stored document.

    ``ids`` holds little-endian unsigned 32-bit integers. If `doc_ids` is given, only the shards that may
    contain those documents are read, and only those documents' token ranges are decompressed.
    """
    shards_df = _read_table(spark, folder, "shards")
    wanted = None if doc_ids is None else frozenset(doc_ids)
    if wanted is not None:
        in_range = (col("first_id") <= max(wanted, default=0)) & (
            col("last_id") >= min(wanted, default=0)
        )
        shards_df = shards_df.where(
            in_range
            & arrays_overlap("doc_ids", lit(sorted(wanted)).cast("array<bigint>"))
        )
    joined_df = shards_df.join(broadcast(_read_table(spark, folder, "parts")), "part")
    return joined_df.mapInArrow(partial(_decode_shards, wanted), _DOCUMENT_SCHEMA)
