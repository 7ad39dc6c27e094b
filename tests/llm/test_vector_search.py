"""Tests for exact maximum inner product search with M-trees."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyworks.llm import jobs, metric_tree, vector_search
from tests.support import assert_rows_equal

EMBEDDINGS_SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float32())),
        ("score", pa.int32()),
    ]
)


def make_edge_case_embeddings() -> list[tuple]:
    rng = np.random.default_rng(1)
    vectors = (
        (rng.normal(size=(700, 6)) * rng.uniform(0.01, 3, size=(700, 1)))
        .astype(np.float32)
        .tolist()
    )
    vectors[100:330] = [vectors[100]] * 230
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [1.0],
        [0.5] * 9,
        [None] * 6,
        [math.nan] * 6,
        [math.inf] * 6,
        [1e9] * 6,
    ]
    # Far outside the int64 range, but orthogonal to every other query vector.
    edge_cases += [[0.0] * 9 + [3e38]]
    return [
        *enumerate(vectors),
        *zip(range(-100, -2000, -100), edge_cases),
        (None, vectors[0]),
        (0, vectors[0]),
    ]


def make_clustered_vectors() -> np.ndarray:
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    return (centres.repeat(200, axis=0) + rng.normal(size=(8000, 16)) * 5).astype(
        np.int64
    )


def reference_search(rows: list[tuple]) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    matches = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 100 == 0):
        candidates = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
        ]
        top_k = sorted(
            candidate for candidate in candidates if candidate[1] != query_id
        )[:10]
        matches += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(top_k, start=1)
        ]
    return matches


def search(spark, input_dir, rows: list[tuple], schema: pa.Schema = EMBEDDINGS_SCHEMA):
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, input_dir / "embeddings.parquet")
    return jobs.nearest_vectors(spark, str(input_dir))


def make_empty_lower_bounds(n_queries: int) -> np.ndarray:
    return np.full((n_queries, 3), metric_tree.NO_MATCH)


@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_embeddings(),
        make_edge_case_embeddings()[:4],
        [(0, []), (1, [])],
        [],
    ],
    ids=len,
)
@pytest.mark.parametrize("is_large", [False, True])
def test_results_match_brute_force_search(spark, tmp_path, monkeypatch, rows, is_large):
    if is_large:
        monkeypatch.setattr(metric_tree, "PAGE_ENTRIES", 4)
        monkeypatch.setattr(vector_search, "TREE_VECTORS", 30)
        monkeypatch.setattr(vector_search, "REGION_VECTORS", 60)
        monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 3)
    assert_rows_equal(search(spark, tmp_path, rows), reference_search(rows))


def test_large_magnitude_vectors_are_scored_without_precision_loss(spark, tmp_path):
    rows = [
        (0, [1, 0]),
        (1, [4e6, 0]),
        (2, [0.5, 0.5]),
        (100, [0, 4e6]),
        (3, [2.0**-10, 2e6]),
        (200, [2.0**-10, 2e6]),
    ]
    rows += [
        (4, [-1e300, -1e300]),
        (5, [-1e30, -1e30]),
        *((n, [0, 0]) for n in range(6, 11)),
    ]
    expected = reference_search(rows)
    assert {
        (0, 1, 1, 4_000_000 * 2**20),
        (200, 2, 3, 4 * 10**12 * 2**20 + 1),
    } <= set(expected)
    float64_schema = pa.schema(
        [("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))]
    )
    assert_rows_equal(search(spark, tmp_path, rows, float64_schema), expected)


def test_raises_when_returned_score_overflows_int64(spark, tmp_path):
    with pytest.raises(Exception, match="query 0 and vector 1 does not fit a long"):
        search(spark, tmp_path, [(0, [4e6]), (1, [4e6])]).collect()


def test_bounds_prune_most_inner_products_on_clustered_vectors():
    vectors = make_clustered_vectors()
    block_search = metric_tree.BlockSearch(
        vectors[::20], 5, make_empty_lower_bounds(400)
    )
    block_search.run(*metric_tree.build_tree(np.arange(8000), vectors), np.arange(400))
    expected = np.argsort(-(vectors[::20] @ vectors.T), kind="stable")[:, :5]
    assert block_search.matches()[2][:, 2].tolist() == expected.ravel().tolist()
    assert block_search.n_products < 400 * len(vectors) / 4


@pytest.mark.parametrize("grove_trees", [1, 7])
def test_search_prunes_most_trees_on_clustered_vectors(spark, monkeypatch, grove_trees):
    monkeypatch.setattr(vector_search, "TREE_VECTORS", 100)
    monkeypatch.setattr(vector_search, "REGION_VECTORS", 150)
    monkeypatch.setattr(vector_search, "GROVE_VALUES", grove_trees * 100 * 16)
    visit_counts = []
    original_matches = vector_search._matches

    def spy_matches(*args):
        visit_counts.append(args[-1].count())
        return original_matches(*args)

    monkeypatch.setattr(vector_search, "_matches", spy_matches)
    vectors = make_clustered_vectors()
    # The last three queries fall outside every cluster, so their initial matches give weak lower bounds.
    queries = np.vstack(
        [vectors[::100], -vectors[0], vectors[0] + vectors[-1], vectors[0] // 300]
    )
    index = vector_search.build_index(
        spark.createDataFrame(
            pa.table({"vec_id": range(8000), "vector": list(vectors)})
        )
    )
    queries_df = spark.createDataFrame(
        pa.table({"query_id": range(len(queries)), "vector": list(queries)})
    )
    expected = [
        (query_id, rank, vec_id, int(scores[vec_id]))
        for query_id, scores in enumerate(queries @ vectors.T)
        for rank, vec_id in enumerate(
            np.argsort(-scores, kind="stable")[:5].tolist(), start=1
        )
    ]
    assert_rows_equal(vector_search.search_index(index, queries_df, 5), expected)
    assert (
        sum(visit_counts)
        < len(queries) * index.pages.select("region", "tree").distinct().count() / 10
    )


@pytest.mark.parametrize("scale", [1, 1000, 500_000_000])
def test_inner_products_never_exceed_region_upper_bound(scale):
    rng = np.random.default_rng(scale)
    vectors, queries = rng.integers(-scale, scale + 1, size=(2, 500, 3))
    pivots = metric_tree.select_farthest_pivots(vectors[:300], 200)
    regions, distances = metric_tree.find_nearest_pivots(pivots, vectors)
    radii = np.zeros(len(pivots))
    np.maximum.at(radii, regions, distances)
    assert (
        metric_tree.inner_product_upper_bounds(pivots, radii, queries)[:, regions]
        >= queries @ vectors.T
    ).all()


def test_score_ties_are_broken_by_smaller_id():
    pages, bounding_sphere = metric_tree.build_tree(
        np.arange(500), np.full((500, 2), 3)
    )
    block_search = metric_tree.BlockSearch(
        np.array([[1, 1]]), 5, np.array([[metric_tree.FITS, ~6, 3]]), np.array([1])
    )
    block_search.run(pages, bounding_sphere, np.arange(1))
    assert [
        (vec_id, ~score_complement)
        for _, score_complement, vec_id in block_search.matches()[2]
    ] == [(0, 6), (2, 6)]
