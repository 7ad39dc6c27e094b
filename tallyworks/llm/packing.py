"""Pack tokenized documents into training sequences without splitting documents that fit.

Spark computes a histogram of piece lengths, and the packing plan built from it reserves numbered
slots for every length. Spark then assigns row numbers within each length and derives each piece's
slot arithmetically, so no task ever processes more than its own share of the pieces.

Duplicate pieces, such as those in a data mix, have equal lengths and would end up adjacent. When
shuffling, they are distributed across lanes (groups that are packed independently), and the
sequences of all lanes are then permuted.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyworks.functions.numeric import integer_divide
from tallyworks.llm.batches import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    rebatch_by_text_size,
)
from tallyworks.llm.patterns import Layout, plan_layouts
from tallyworks.llm.rows import wrap_rows, doc_id, let, text_or_empty, unwrap_rows
from tallyworks.llm.tokens import EncodeFn, Vocabulary
from tallyworks.operators.lookup import Lookup
from tallyworks.operators.ordered import Sequences, row_number
from tallyworks.partitions import compact_partitions, task_count
from tallyworks.sources.scratch import scratch_table

# Up to this many duplicates of a piece never share a sequence. Each lane may end with a partially filled sequence.
MAX_LANES = 16

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_LENGTH_CLASS_KEYS = ["lane", "length"]
_SLOT_FIELDS = ["first", "stop", "each", "first_sequence", "offset"]


def _encode_and_split(
    encode: EncodeFn, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        texts = batch["text"].dictionary_encode()
        token_ids, token_counts = encode(texts.dictionary)
        n_pieces = -(-token_counts // capacity)
        text_indices = np.arange(len(token_counts)).repeat(n_pieces)
        piece_indices = (
            np.arange(len(text_indices)) - sizes_to_offsets(n_pieces)[text_indices]
        )
        lengths = np.minimum(
            token_counts[text_indices] - piece_indices * capacity, capacity
        )
        distinct_pieces = pa.record_batch(
            {
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": to_binary_array(token_ids, sizes_to_offsets(lengths)),
            }
        )
        pieces_by_row = to_list_array(np.arange(len(text_indices)), n_pieces).take(
            texts.indices
        )
        doc_ids = batch["doc_id"].take(pieces_by_row.value_parent_indices())
        yield distinct_pieces.take(pieces_by_row.flatten()).add_column(
            0, "doc_id", doc_ids
        )


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize whole texts, splitting only those longer than `capacity` tokens into full pieces and a remainder.

    Each piece has a ``doc_id``, a zero-based ``piece`` index, ``start`` (its token offset in the
    document), ``length`` and ``ids`` (token ids as little-endian unsigned 32-bit integers). A null or
    empty text yields only the end-of-text token. Every row produces pieces, regardless of its id or of
    duplicates, but duplicate texts within a batch are encoded once. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("the capacity must be at least 1")
    encode = vocabulary.encoder(docs.sparkSession)
    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        partial(_encode_and_split, encode, capacity), _PIECE_SCHEMA
    )


def _build_slot_table(
    layouts_by_lane: Mapping[int, list[Layout]],
) -> tuple[pa.Table, int]:
    """Return a table with one row per layout part, and the total number of sequences.

    Each part holds the pieces of its lane and length numbered in [``first``, ``stop``), ``each`` per sequence.
    """
    rows = []
    first_sequence = 0
    column_names = [*_LENGTH_CLASS_KEYS, *_SLOT_FIELDS]
    for lane, layouts in sorted(layouts_by_lane.items()):
        assigned = Counter()
        for parts, repeats in layouts:
            offset = 0
            for length, n_pieces in parts:
                rows.append(
                    (
                        lane,
                        length,
                        assigned[length],
                        assigned[length] + n_pieces * repeats,
                        n_pieces,
                        first_sequence,
                        offset,
                    )
                )
                assigned[length] += n_pieces * repeats
                offset += n_pieces * length
            first_sequence += repeats
    return (
        pa.table(
            list(np.array(rows, np.int64).reshape(-1, len(column_names)).T.copy()),
            column_names,
        ),
        first_sequence,
    )


def permute_index(index: Column, count: int, seed: int) -> Column:
    """Map `index` through a seeded permutation of [0, `count`), without sorting.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012): each round pairs the indices at
    random and swaps each pair with probability 1/2.
    """
    size = lit(max(count, 1))

    def apply_round(current: Column, round_number: Column) -> Column:
        def maybe_swap(partner: Column) -> Column:
            return when(
                xxhash64(lit(seed), round_number, greatest(current, partner)) < 0,
                partner,
            ).otherwise(current)

        return let(
            pmod(shiftright(xxhash64(lit(seed), round_number), 1) - current, size),
            maybe_swap,
        )

    return aggregate(
        sequence(lit(1), lit(2 * count.bit_length() + 8)), index, apply_round
    )


def _assign_lanes(df: DataFrame, seed: int) -> DataFrame:
    """Assign duplicate rows (those with the same ``lot`` hash) to lanes round-robin, and rehash ``lot`` per duplicate."""
    materialized_df = scratch_table(
        df.withColumn("place", monotonically_increasing_id())
    )
    duplicate_groups = Sequences.by_position(
        materialized_df, ["lot"], "place"
    ).with_columns(copy=row_number())
    numbered_df = scratch_table(compact_partitions(duplicate_groups.rows))
    n_lanes = lit(min(numbered_df.agg(F.max("copy")).first()[0] or 1, MAX_LANES))
    lane = (pmod("lot", n_lanes) + col("copy")) % n_lanes
    return numbered_df.withColumns(
        {"lane": lane, "lot": xxhash64(lit(seed), "lot", "copy")}
    )


def pack(
    pieces: DataFrame, capacity: int, shuffle_seed: int | None = None
) -> DataFrame:
    """Pack rows by ``length``, adding a zero-based ``sequence_id`` and a gapless ``offset`` within that sequence.

    Other columns are passed through, and duplicate rows each get their own slot. A row whose length
    is null or not between 1 and `capacity` can't be packed and gets nulls. Rows of equal length are
    assigned to slots in content-hash order.

    With a `shuffle_seed`, the ids can be used as a training order: sequences are randomly permuted,
    and duplicate rows are no closer together than expected by chance.
    """
    spark = pieces.sparkSession
    length = col("length")
    wrapped_df = wrap_rows(
        pieces,
        length=when(length.between(1, capacity), length).otherwise(0).cast("bigint"),
    )
    wrapped_df = wrapped_df.withColumns(
        {"lot": xxhash64(to_json("row")), "lane": lit(0).cast("bigint")}
    )
    wrapped_df = (
        scratch_table(wrapped_df)
        if shuffle_seed is None
        else _assign_lanes(wrapped_df, shuffle_seed)
    )
    histograms = defaultdict(dict)
    for lane, piece_length, count in (
        wrapped_df.where(length > 0).groupBy(*_LENGTH_CLASS_KEYS).count().collect()
    ):
        histograms[lane][piece_length] = count

    slots, n_sequences = _build_slot_table(
        {
            lane: plan_layouts(histogram, capacity)
            for lane, histogram in histograms.items()
        }
    )
    slots_df = (
        spark.createDataFrame(slots)
        .coalesce(1)
        .groupBy(*_LENGTH_CLASS_KEYS)
        .agg(
            collect_list(struct(*_SLOT_FIELDS)).alias("slots"), F.max("stop").alias("n")
        )
    )
    # Full pieces and duplicates skew the length distribution, so row numbers are computed in hash buckets.
    bucket = shiftright("lot", 64 - task_count(spark).bit_length())
    numbered_df = (
        Sequences.by_block(wrapped_df, _LENGTH_CLASS_KEYS, ["lot"], bucket)
        .with_columns(number=row_number())
        .rows
    )
    row_index = col("number") - 1
    slot = col("slot")
    matching_slot = get(
        F.filter(
            "slots", lambda x: (x["first"] <= row_index) & (row_index < x["stop"])
        ),
        0,
    )
    assigned_df = (
        Lookup(slots_df, _LENGTH_CLASS_KEYS, "n")
        .attach(numbered_df, keep_unmatched=True)
        .withColumn("slot", matching_slot)
    )
    sequence_id = slot["first_sequence"] + integer_divide(
        row_index - slot["first"], slot["each"]
    )
    return unwrap_rows(
        assigned_df,
        sequence_id=(
            sequence_id
            if shuffle_seed is None
            else permute_index(sequence_id, n_sequences, shuffle_seed)
        ),
        offset=slot["offset"] + (row_index - slot["first"]) % slot["each"] * length,
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_into_pieces` output by ``sequence_id`` into ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences_df = (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", token_ids, "pieces.doc_id", "pieces.offset")
    )
    return sequences_df.toDF("sequence_id", "ids", "doc_ids", "offsets")
