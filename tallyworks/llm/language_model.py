"""Score documents with a distributed n-gram model that is trained on the corpus and never collected.

1. Texts are encoded as streams of small token IDs and materialized in blocks.
2. Each block sends its distinct n-grams, with their counts in its training texts, to a
   `count_exchange`. The exchange pre-aggregates equal n-grams, so no task reads from every block.
3. Corpus-wide totals are returned to each block in request order. Steps 2 and 3 run once per
   n-gram length, so only one length's shuffle data is on disk at a time.
4. Each block builds the part of the backoff automaton reachable from its texts and traverses it.

Nothing is pruned, sampled or broadcast. N-grams are identified by up to 64 bits of a hash.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from tallyworks.llm.automaton import END, NgramAutomaton, Ngrams
from tallyworks.llm.batches import (
    hash_strings,
    decode_varints,
    to_list_array,
    sizes_to_offsets,
    split_words,
    rebatch_by_text_size,
    encode_varints,
)
from tallyworks.llm.count_exchange import (
    QUESTION,
    Butterfly,
    exchange_counts,
    decode_totals,
)
from tallyworks.llm.rows import doc_id, text_or_empty
from tallyworks.partitions import spread, task_count
from tallyworks.sources.scratch import scratch_table

ORDER = 3
# Number of occurrences after which a context's own counts outweigh the lower-order estimate.
SMOOTHING_STRENGTH = 1000.0

_BLOCK_SCHEMA = (
    "n_training bigint, doc_ids array<bigint>, trains array<boolean>, lengths array<bigint>, "
    "token_hashes binary, stream binary"
)
_SCORE_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def _make_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words, word_counts = split_words(pc.ascii_lower(batch["text"]))
        codes = words.indices.to_numpy()
        lengths = word_counts.astype(np.int64) + 1
        # Frequent words get small IDs, which encode to one byte. The end token is hashed as the empty string.
        frequency_order = np.argsort(
            -np.bincount(codes, minlength=len(words.dictionary))
        )
        stream = np.insert(
            np.argsort(frequency_order)[codes] + 1,
            sizes_to_offsets(word_counts)[1:],
            END,
        )
        vocabulary = pa.concat_arrays(
            [
                pa.array([""], words.dictionary.type),
                words.dictionary.take(frequency_order),
            ]
        )
        yield pa.record_batch(
            {
                "n_training": [
                    lengths[batch["trains"].to_numpy(zero_copy_only=False)].sum()
                ],
                "doc_ids": to_list_array(batch["doc_id"], [len(batch)]),
                "trains": to_list_array(batch["trains"], [len(batch)]),
                "lengths": to_list_array(lengths, [len(batch)]),
                "token_hashes": [hash_strings(vocabulary)[:, 0].tobytes()],
                "stream": encode_varints(stream, np.array([0, len(stream)])),
            }
        )


class _NgramBlock:
    """A decoded block with its n-grams up to a given order and their hashes."""

    def __init__(self, block_row: dict, order: int):
        self.stream = decode_varints(block_row["stream"])
        self.ngrams = Ngrams.of(
            self.stream, np.repeat(block_row["trains"], block_row["lengths"]), order
        )
        self.keys = self.ngrams.keys(np.frombuffer(block_row["token_hashes"], "<u8"))

    def asked(self, length: int) -> np.ndarray:
        """Return the indices of the n-grams of one length sorted by hash, the order used by requests and responses."""
        level = self.ngrams.level(length)
        return level.start + np.argsort(self.keys[level])


def _build_count_requests(
    length: int, butterfly: Butterfly, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_row in (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        block = _NgramBlock(block_row, length)
        indices = block.asked(length)
        yield butterfly.questions(
            block_row["block"], block.keys[indices], block.ngrams.counts[indices]
        )


def _fetch_corpus_counts(
    blocks_df: DataFrame, length: int, butterfly: Butterfly
) -> DataFrame:
    """Return the corpus-wide counts requested by each ``block`` for n-grams of the given length."""
    requests_df = blocks_df.drop("doc_ids").mapInArrow(
        partial(_build_count_requests, length, butterfly), QUESTION
    )
    return (
        exchange_counts(butterfly, requests_df)
        .withColumnRenamed("sender", "block")
        .withColumn("length", lit(length))
    )


def _score_block(
    order: int,
    strength: float,
    root_mass: float,
    block_table: pa.Table,
    responses: pa.Table,
) -> pa.Table:
    (block_row,) = block_table.to_pylist()
    block = _NgramBlock(block_row, order)
    counts = np.empty(len(block.keys), np.int64)
    for length in range(1, order + 1):
        counts[block.asked(length)] = decode_totals(
            responses.filter(pc.equal(responses["length"], length))
        )
    automaton = NgramAutomaton(block.ngrams, counts, root_mass, order, strength)
    doc_offsets = sizes_to_offsets(block_row["lengths"])[:-1]
    return pa.table(
        {
            "doc_id": pa.array(block_row["doc_ids"], pa.int64()),
            "held_out": np.logical_not(block_row["trains"]),
            "n_tokens": block_row["lengths"],
            "n_known": np.add.reduceat(
                counts[block.stream] > 0, doc_offsets, dtype=np.int64
            ),
            "base_score": np.add.reduceat(
                automaton.word_weights[block.stream], doc_offsets
            ),
            "score": np.add.reduceat(automaton.walk(block.stream), doc_offsets),
        }
    )


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = ORDER,
    strength: float = SMOOTHING_STRENGTH,
) -> DataFrame:
    """Train an n-gram model of the given `order` on the rows where `is_training` is true, and score every row.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token; null or
    empty text yields only the end token. Each output row has ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` (corpus total), and its log10
    probability under the unigram model (``base_score``) and the backoff model (``score``).

    Texts are never truncated, and duplicate rows count separately. Rows where `is_training` is null are held out.
    With no training rows, every token maps to the unknown word and scores 0. Other columns are ignored.
    """
    if order < 1 or strength <= 0:
        raise ValueError("the order and the strength must be positive")
    texts_df = docs.select(
        doc_id(), coalesce(is_training, lit(False)).alias("trains"), text_or_empty()
    )
    # Materialize the blocks: responses are matched by position, and a task retry could change block boundaries.
    blocks_df = scratch_table(
        texts_df.mapInArrow(_make_blocks, _BLOCK_SCHEMA).withColumn(
            "block", monotonically_increasing_id()
        )
    )
    n_blocks, n_train_tokens = blocks_df.agg(
        count("*"), zeroifnull(F.sum("n_training"))
    ).first()

    butterfly = Butterfly.sized_for(n_blocks, task_count(docs.sparkSession))
    counts_by_length = [
        _fetch_corpus_counts(blocks_df, length, butterfly)
        for length in range(1, order + 1)
    ]
    root_mass = n_train_tokens + 0.5 * (
        (counts_by_length[0].agg(F.sum("n_seen")).first()[0] or 0) + 1
    )
    responses_df = reduce(DataFrame.union, counts_by_length)

    def score_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(order, strength, root_mass, block_table, responses)

    cogrouped = (
        spread(blocks_df, "block")
        .groupBy("block")
        .cogroup(spread(responses_df, "block").groupBy("block"))
    )
    scores_df = cogrouped.applyInArrow(score_block, _SCORE_SCHEMA).withColumn(
        "train_tokens", lit(n_train_tokens).cast("bigint")
    )
    return scores_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
