"""Tests that candidate generation for exact comparison finds similar vector pairs with few false positives."""

import numpy as np
import pytest

from tallyworks.operators.corpus import candidates
from tests.support import collect_rows

NEAR_DUPLICATE_PAIRS = {(n, n + 200) for n in range(20)}


def find_candidate_pairs(spark, search_fn, vectors, threshold):
    rows = [
        (n, 1.0, word_ids, np.sqrt(sq_weights).tolist())
        for n, (word_ids, sq_weights) in enumerate(vectors)
    ]
    df = spark.createDataFrame(
        rows,
        "vector bigint, length double, word_ids array<bigint>, weights array<double>",
    )
    pairs = collect_rows(search_fn(df, threshold).select("vector_a", "vector_b"))
    assert len(set(pairs)) == len(pairs)
    return set(pairs)


@pytest.fixture(params=["whole", "sliced"])
def strangers(request, monkeypatch):
    """Return vectors that share only their first word (cosine 0.15), except for the identical `NEAR_DUPLICATE_PAIRS`."""
    if request.param == "sliced":
        monkeypatch.setattr(candidates, "HELD_MEMBERS", 40)
        monkeypatch.setattr(candidates, "_TILE_MEMBERS", 16)
    return [
        ([0, *range(17 * n + 1, 17 * n + 18)], [0.15] + [0.05] * 17)
        for n in [*range(200), *range(20)]
    ]


def test_signature_search_prunes_dissimilar_band_collisions(spark, strangers):
    pairs = find_candidate_pairs(spark, candidates.by_signature, strangers, 0.5)
    assert pairs >= NEAR_DUPLICATE_PAIRS and len(pairs) < 40


def test_signature_search_has_high_recall_at_threshold(spark):
    max_sq_weight = (1 + np.sqrt(0.75)) / 2
    vectors = [
        ([2 * n, 2 * n + 1], [w, 1 - w])
        for n in range(1000)
        for w in (max_sq_weight, 1 - max_sq_weight)
    ]
    pairs = find_candidate_pairs(spark, candidates.by_signature, vectors, 0.5)
    assert len(pairs & {(2 * n, 2 * n + 1) for n in range(1000)}) >= 950


def test_prefix_filter_prunes_dissimilar_pairs_sharing_a_rare_word(spark, strangers):
    assert (
        find_candidate_pairs(spark, candidates.by_prefix, strangers, 0.8)
        == NEAR_DUPLICATE_PAIRS
    )


def test_prefix_filter_has_full_recall_at_threshold(spark, strangers):
    assert (
        len(find_candidate_pairs(spark, candidates.by_prefix, strangers, 0.15))
        == 220 * 219 // 2
    )
