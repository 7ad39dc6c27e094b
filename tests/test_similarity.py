"""Tests for shuffle volume and edge-case handling in the file similarity search."""

import math
import random
from itertools import combinations

import pytest

from tallyworks.operators.corpus import similarity
from tallyworks.operators.corpus.vectors import build_vector_space
from tallyworks.session import settings
from tallyworks.sources.scratch import checkpoint, checkpoint_with_partitioning
from tests.support import assert_rows_equal, collect_task_metrics

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
N_FILES, N_WORDS = 200, 300


def create_corpus_df(spark, files):
    return spark.createDataFrame(files, "file_name string, content string")


@pytest.fixture
def long_files(spark):
    """Return unrelated files, each with two rare words among many common ones, plus a near-duplicate of the first."""
    rng = random.Random(1)
    common_words = [f"w{n}" for n in range(2000)]
    rare_prefixes = [f"t{n} t{(n + 1) % N_FILES} " * 20 for n in range(N_FILES)]
    texts = [
        prefix
        + "".join(
            f"{w} " * rng.randint(1, 5) for w in rng.sample(common_words, N_WORDS)
        )
        for prefix in rare_prefixes
    ]
    return create_corpus_df(
        spark, [(f"f{n}", text) for n, text in enumerate([*texts, texts[0] + "w0"])]
    )


def test_only_candidate_pair_vectors_are_shuffled(spark, long_files):
    with settings(spark, NO_BROADCAST_CONF):
        vectors = similarity._shared_word_vectors(long_files, 0.8)
        pairs = []
        metrics = collect_task_metrics(
            spark,
            lambda: pairs.extend(
                similarity._similar_group_pairs(vectors, 0.8).collect()
            ),
        )
    assert len(pairs) == 1
    assert 0 < metrics.bytes_shuffled < 4 * N_FILES * N_WORDS


def test_near_duplicate_pairs_are_scored_across_partitions(spark):
    near_duplicates = [(f"f{n}", "a " * (100 + n) + "b " * 100) for n in range(40)]
    with settings(spark, NO_BROADCAST_CONF):
        pairs_df = similarity._similar_group_pairs(
            similarity._shared_word_vectors(
                create_corpus_df(spark, [*near_duplicates, ("g", "c")]), 0.8
            ),
            0.8,
        )
    partition_sizes = pairs_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == math.comb(40, 2) > 2 * max(partition_sizes)


def test_vector_build_shuffle_size_is_close_to_output_size(spark, long_files):
    vectors_df = checkpoint(build_vector_space(long_files).vectors)
    vector_bytes = collect_task_metrics(
        spark, vectors_df.repartition("file_name").collect
    ).bytes_shuffled
    assert (
        0
        < collect_task_metrics(
            spark, build_vector_space(long_files).vectors.collect
        ).bytes_shuffled
        < 1.1 * vector_bytes
    )


def test_word_ids_stay_aligned_with_weights_when_file_spans_partitions(
    spark, as_if_large
):
    counts = [(7 * n) % 30 + 1 for n in range(30)]
    texts = [
        f"w{n:02} " * count + "all " * (31 - count) for n, count in enumerate(counts)
    ]
    rows = [(name, text) for name in ("d", None) for text in texts]
    vectors_df = build_vector_space(create_corpus_df(spark, rows)).vectors.drop("norm")
    weights = [count / math.hypot(*counts) for count in counts]
    assert_rows_equal(
        vectors_df, [(name, list(range(1, 31)), weights) for name in ("d", None)]
    )


def test_partitioned_checkpoint_groups_without_shuffle_and_leaves_aqe_enabled(spark):
    df = checkpoint_with_partitioning(
        spark.range(100).selectExpr("id % 2 AS key").repartition("key")
    )
    assert (
        collect_task_metrics(
            spark,
            lambda: assert_rows_equal(df.groupBy("key").count(), [(0, 50), (1, 50)]),
        ).bytes_shuffled
        == 0
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_file_with_null_name_can_be_group_representative(spark, as_if_large):
    files = [
        (None, "a b"),
        ("d", "a b " * 9 + "own"),
        ("e", "a a b"),
        ("f", None),
        ("g", ""),
        ("h", " "),
    ]
    pairs_df = similarity.similar_pairs(create_corpus_df(spark, files))
    assert_rows_equal(pairs_df.drop("cosine"), [("d", "e"), ("e", "e")])


def test_rows_with_same_name_form_one_vector_and_duplicates_pair_once(
    spark, as_if_large
):
    files = [
        ("d", "a"),
        ("d", "b"),
        *((name, "a b") for name in "efg"),
        ("", ""),
        ("/", ""),
        ("h", "c"),
    ]
    expected = [(*pair, 1.0) for pair in [*combinations("defg", 2), ("", "/")]]
    assert_rows_equal(
        similarity.similar_pairs(create_corpus_df(spark, files)), expected
    )
