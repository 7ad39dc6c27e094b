"""Tests for document scoring with the n-gram backoff automaton."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyworks.llm import automaton, count_exchange, jobs, language_model
from tallyworks.llm.automaton import NgramAutomaton, Ngrams
from tallyworks.llm.count_exchange import Butterfly
from tests.llm.corpus import ascii_lower, documents, odd_rows, split_words
from tests.support import assert_rows_equal


def reference_scores(
    rows, is_training, order: int, smoothing_strength: float
) -> list[tuple]:
    """Score rows with the interpolated model's formula. Start and end tokens contain a space, so no word equals them."""
    tokenized_docs = [
        (doc_id, (" start", *split_words(ascii_lower(text)), " end"))
        for doc_id, text, _ in rows
    ]
    ngram_counts = Counter()
    history_counts = Counter()
    for tokens in (tokens for doc_id, tokens in tokenized_docs if is_training(doc_id)):
        for position in range(1, len(tokens)):
            for start in range(max(position - order + 1, 0), position + 1):
                ngram_counts[tokens[start : position + 1]] += 1
                history_counts[tokens[start:position]] += 1
    unigram_denominator = history_counts[()] + 0.5 * (
        sum(len(ngram) == 1 for ngram in ngram_counts) + 1
    )

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 0.5) / unigram_denominator
        return (ngram_counts[ngram] + smoothing_strength * probability(ngram[1:])) / (
            history_counts[ngram[:-1]] + smoothing_strength
        )

    def score(tokens: tuple, max_order: int) -> float:
        return sum(
            math.log10(probability(tokens[max(end - max_order, 0) : end]))
            for end in range(2, len(tokens) + 1)
        )

    return [
        (
            doc_id,
            not is_training(doc_id),
            len(tokens) - 1,
            sum((token,) in ngram_counts for token in tokens),
            history_counts[()],
        )
        + (score(tokens, 1), score(tokens, order))
        for doc_id, tokens in tokenized_docs
    ]


def test_backoff_scores_match_reference(spark, corpus):
    def is_training(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 != 1

    expected = reference_scores(
        corpus.rows,
        is_training,
        language_model.ORDER,
        language_model.SMOOTHING_STRENGTH,
    )
    assert_rows_equal(
        jobs.backoff_scores(spark, corpus.folder),
        [(*row, 10 ** (-row[6] / row[2])) for row in expected],
    )


@pytest.mark.parametrize(
    "order, below", [(1, 300), (2, 300), (3, 300), (5, 300), (3, -100)]
)
def test_scores_match_reference_for_any_order_regardless_of_chunking(
    spark, monkeypatch, tight_limits, order, below
):
    monkeypatch.setattr(automaton, "LANE_TOKENS", 3)
    scores_df = language_model.score_documents(
        documents(spark, odd_rows()), col("doc_id") < below, order, 2.5
    )
    assert_rows_equal(
        scores_df,
        reference_scores(odd_rows(), lambda doc_id: doc_id < below, order, 2.5),
        absolute=1e-12,
    )


@pytest.mark.parametrize("history", [[], [1], [1, 2], [3, 3], [4], [2, 4]])
def test_next_token_probabilities_sum_to_one(history):
    training_tokens = [1, 2, 3, 0, 1, 2, 1, 2, 0, 3, 0, 0]
    total = 0.0
    for token in range(5):
        stream = np.array([*training_tokens, 4, 0, *history, token, 0])
        ngrams = Ngrams.of(stream, np.arange(len(stream)) < len(training_tokens), 3)
        total += (
            10
            ** NgramAutomaton(
                ngrams, ngrams.counts, len(training_tokens) + 0.5 * 5, 3, 2.0
            ).walk(stream)[-2]
        )
    assert total == pytest.approx(1)


def test_ngram_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    totals = (
        jobs.backoff_scores(spark, sample_dir)
        .where("held_out")
        .agg(F.sum("score"), F.sum("base_score"))
        .first()
    )
    assert totals[1] < totals[0] < 0


def test_long_text_is_scored_without_truncation(spark):
    rows = [(1, "to be or not to be " * 250_000, "web"), (2, "not to be", "web")]
    scores_df = language_model.score_documents(
        documents(spark, rows), col("doc_id") == 1, 2
    )
    assert_rows_equal(
        scores_df.select("doc_id", "n_tokens", "n_known"),
        [(1, 1_500_001, 1_500_001), (2, 4, 4)],
    )


@pytest.mark.parametrize("n_blocks", [8, 64, 512])
def test_exchange_has_bounded_fan_in_and_fan_out(monkeypatch, n_blocks):
    monkeypatch.setattr(count_exchange, "FAN_BITS", 3)
    butterfly = Butterfly.sized_for(n_blocks, 4)
    rng = np.random.default_rng(1)
    shared_keys, *block_keys = rng.integers(
        1 << 64, size=(n_blocks + 1, 100), dtype=np.uint64
    )
    requests = (
        butterfly.questions(block, np.union1d(shared_keys, keys), np.ones(200, int))
        for block, keys in enumerate(block_keys)
    )
    rows = pa.Table.from_batches(requests)
    for level in range(1, len(butterfly.widths) + 1):
        nodes = [
            rows.filter(pc.equal(rows["receiver"], node))
            for node in rows["receiver"].unique()
        ]
        assert len(rows) <= 8 * n_blocks and max(map(len, nodes)) <= 3 * 8
        assert max(node["keys"].nbytes for node in nodes) <= 3 * 200 * 8
        if level < len(butterfly.widths):
            rows = pa.concat_tables(butterfly.relay(level, node) for node in nodes)


def test_exchange_depth_grows_logarithmically_with_block_count():
    level_widths = [
        Butterfly.sized_for(n_blocks, 20).widths
        for n_blocks in (0, 256, 257, 65_536, 25_000_000)
    ]
    assert level_widths == [(5,), (8,), (5, 4), (8, 8), (7, 6, 6, 6)]


def test_multilevel_exchange_computes_requests_once_and_returns_totals(spark):
    butterfly = Butterfly((2, 1, 2, 1))
    rng = np.random.default_rng(2)
    keys = np.sort(rng.integers(1 << 64, size=500, dtype=np.uint64))
    counts = rng.poisson(0.05, (40, 500))
    key_masks = (counts > 0) | (rng.random((40, 500)) < 0.3)
    n_requests = spark.sparkContext.accumulator(0)

    def build_requests(batches):
        for block in (block for batch in batches for block in batch["id"].to_pylist()):
            n_requests.add(1)
            yield butterfly.questions(
                block, keys[key_masks[block]], counts[block, key_masks[block]]
            )

    responses = count_exchange.exchange_counts(
        butterfly, spark.range(40).mapInArrow(build_requests, count_exchange.QUESTION)
    ).toArrow()
    assert n_requests.value == 40
    assert (
        pc.sum(responses["n_seen"]).as_py()
        == np.count_nonzero(counts.sum(axis=0))
        < 500
    )
    for block, key_mask in enumerate(key_masks):
        totals = count_exchange.decode_totals(
            responses.filter(pc.equal(responses["sender"], block))
        )
        assert totals.tolist() == counts.sum(axis=0)[key_mask].tolist()
