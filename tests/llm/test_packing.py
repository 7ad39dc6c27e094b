"""Tests for least-squares packing patterns and sequence packing."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyworks.llm import jobs, packing, patterns
from tests.llm.corpus import documents, odd_rows
from tests.support import assert_rows_equal


def assert_gapless(rows, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@pytest.mark.parametrize("seed", range(20))
def test_nonnegative_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (12, 8 + 3 * seed)).astype(float)
    target = rng.normal(5, 10, 12)
    solution = patterns.nonnegative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-7
        and np.abs(neg_gradient[solution > 0]).max(initial=0) < 1e-7
    )


def test_pattern_packing_beats_best_fit_decreasing():
    # Best-fit decreasing would pair the length-4 pieces and need 1,167 sequences.
    layouts = patterns.plan_layouts({4: 1000, 3: 2000}, 10)
    assert layouts == [patterns.Layout(((4, 1), (3, 2)), 1000)]


@settings(deadline=None, max_examples=40)
@given(st.sampled_from([1, 7, 24, 200]), st.data())
def test_layouts_match_length_histogram_exactly(capacity, data):
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 10**11))
    )
    planned_counts = Counter()
    for parts, repeats in patterns.plan_layouts(histogram, capacity):
        assert (
            repeats > 0 and sum(length * count for length, count in parts) <= capacity
        )
        for length, count in parts:
            planned_counts[length] += count * repeats
    assert planned_counts == histogram


@pytest.mark.parametrize(
    "count, median", [(1000, 600), (300_000, 600), (300_000, 150), (3_000_000, 1000)]
)
def test_realistic_lengths_are_packed_close_to_the_lower_bound(count, median):
    lengths = (
        np.random.default_rng(0).lognormal(math.log(median), 0.9, count).astype(int)
        % 4096
        + 1
    )
    layouts = patterns.plan_layouts(Counter(lengths.tolist()), 4096)
    assert sum(layout.repeats for layout in layouts) <= math.ceil(
        lengths.sum() / 4096 * 1.005
    )


def test_each_piece_is_packed_exactly_once(spark, corpus, token_ids):
    expected = []
    for doc_id, text, _ in corpus.rows:
        ids = np.array(token_ids(text), "<u4")
        pieces = np.split(ids, range(4096, len(ids), 4096))
        expected += [
            (doc_id, n, 4096 * n, len(piece), zlib.crc32(piece))
            for n, piece in enumerate(pieces)
        ]
    packed = jobs.packed_sequences(spark, corpus.folder).collect()
    assert_rows_equal([row[:5] for row in packed], expected)
    assert (
        assert_gapless(packed, 4096)
        <= math.ceil(sum(row.length for row in packed) / 4096) + 1
    )


def test_documents_round_trip_through_assembled_sequences(spark, token_ids):
    packed_df = packing.pack(
        packing.tokenize_into_pieces(
            documents(spark, odd_rows()), jobs.load_word_vocabulary(), 256
        ),
        256,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert restored == {doc_id: token_ids(text) for doc_id, text, _ in odd_rows()}


def test_invalid_lengths_get_null_sequence_id(spark):
    lengths = [None, 0, -1, 11, *[5] * 30, 10]
    pieces_df = spark.createDataFrame(
        [(n, "old") for n in lengths], "length int, offset string"
    )
    packed = packing.pack(pieces_df, 10).collect()
    assert Counter(row.length for row in packed if row.sequence_id is None) == Counter(
        lengths[:4]
    )
    assert (
        assert_gapless([row for row in packed if row.sequence_id is not None], 10) == 16
    )


@pytest.mark.parametrize("count", [1, 2, 1000])
def test_sequence_ids_are_permuted_by_seed(spark, count):
    permutations = (
        spark.range(count)
        .select(*(packing.permute_index(col("id"), count, seed) for seed in (0, 1)))
        .collect()
    )
    first, second = np.array(permutations).T
    assert sorted(first) == sorted(second) == list(range(count))
    assert np.sum(first == second) < 10 and np.sum(np.abs(np.diff(first)) == 1) < 10


def test_shuffle_spreads_duplicates_randomly_across_sequences(spark, as_if_large):
    lengths = np.random.default_rng(0).integers(1, 300, 2000).tolist()
    rows = [
        (name, length)
        for name, length in enumerate(lengths)
        for _ in range(1 + name % 3)
    ]
    packed = packing.pack(
        spark.createDataFrame(rows, "name int, length int"), 512, shuffle_seed=7
    ).collect()
    n_sequences = assert_gapless(packed, 512)
    sequence_ids_by_name = defaultdict(list)
    assert (
        sorted(row[:2] for row in packed) == rows
        and n_sequences <= sum(row[1] for row in rows) / 512 * 1.005 + 3
    )
    for row in packed:
        sequence_ids_by_name[row.name].append(row.sequence_id)
    gaps = np.array(
        [
            abs(a - b)
            for sequence_ids in sequence_ids_by_name.values()
            for a, b in combinations(sequence_ids, 2)
        ]
    )
    assert gaps.min() > 0 and np.sum(gaps <= 10) < 1.5 * len(gaps) * 21 / n_sequences
    assert gaps.mean() == pytest.approx(n_sequences / 3, rel=0.1)


def test_duplicate_texts_in_a_batch_are_encoded_once():
    def encode(texts):
        assert texts.to_pylist() == ["abcde", "f"]
        return np.arange(6, dtype="<u4"), np.array([5, 1])

    docs = pa.record_batch(
        {"doc_id": [1, 1, 2, 3], "text": ["abcde", "abcde", "f", "abcde"]}
    )
    (pieces,) = packing._encode_and_split(encode, 3, iter([docs]))
    actual = [
        (row["doc_id"], row["start"], *np.frombuffer(row["ids"], "<u4"))
        for row in pieces.to_pylist()
    ]
    assert actual == [
        *[(1, 0, 0, 1, 2), (1, 3, 3, 4)] * 2,
        (2, 0, 5),
        (3, 0, 0, 1, 2),
        (3, 3, 3, 4),
    ]
