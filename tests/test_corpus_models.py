"""Tests for approximate corpus statistics and trained models against brute-force results and held-out labels."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyworks.operators import lookup
from tallyworks.operators.corpus import axes, candidates, clusters, themes
from tallyworks.operators.corpus.folded import FoldedMatrix
from tallyworks.plans import retrieval, retrieval_sql, scoring_sql, topics
from tallyworks.sources.scratch import scratch_table
from tests.odd_tables import START
from tests.support import (
    assert_rows_equal,
    create_data_dir,
    collect_rows,
    collect_sql_rows,
)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


def create_corpus_dir(tmp_path, texts, topic=None):
    return create_data_dir(
        tmp_path,
        corpus_files=[(f"f{n}", START, topic, text) for n, text in enumerate(texts)],
    )


def build_dense_matrix(data_dir):
    """Return the unit TF-IDF vectors as a matrix, with rows sorted by file name and word columns in byte order."""
    vectors = sorted(collect_sql_rows(retrieval_sql.TFIDF_VECTORS, data_dir))
    [(vocab_size,)] = collect_sql_rows(
        f"SELECT count(DISTINCT word) FROM ({scoring_sql.TERM_COUNTS})", data_dir
    )
    matrix = np.zeros((len(vectors), vocab_size))
    for row, (_, word_ids, weights, _) in zip(matrix, vectors):
        row[word_ids] = weights
    return matrix


def check_clusters(spark, data_dir):
    """Assert the clustering invariants and return the within-cluster variance ratio and the clustered file count."""
    matrix, actual = build_dense_matrix(data_dir), sorted(
        collect_rows(topics.document_clusters(spark, data_dir))
    )
    assert [cluster is not None for _, cluster, _ in actual] == matrix.any(
        axis=1
    ).tolist()
    matrix, actual = matrix[matrix.any(axis=1)], [
        row for row in actual if row[1] is not None
    ]
    cluster_ids, labels = np.unique(
        [cluster for _, cluster, _ in actual], return_inverse=True
    )
    assert set(cluster_ids) <= set(range(8)) and len(cluster_ids) >= min(
        8, len(np.unique(matrix.round(9), axis=0))
    )
    centroids = [
        matrix[labels == label].mean(axis=0) for label in range(len(cluster_ids))
    ]
    distances = np.array(
        [np.linalg.norm(matrix - centroid, axis=1) for centroid in centroids]
    )
    assigned_distances = distances[labels, np.arange(len(labels))]
    assert [distance for _, _, distance in actual] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=0) + 1e-9) >= 0.95
    return np.sum(assigned_distances**2) / np.sum(
        (matrix - matrix.mean(axis=0)) ** 2
    ), len(actual)


def check_principal_axes(spark, data_dir, output):
    matrix = build_dense_matrix(data_dir)
    coordinates = np.array(
        [
            row[1]
            for row in sorted(
                collect_rows(topics.latent_semantic_axes(spark, data_dir, output))
            )
        ]
    )
    word_axes = np.array(
        [
            row[1]
            for row in sorted(collect_rows(spark.read.parquet(f"{output}/word_axes")))
        ]
    )
    singular_values = np.pad(np.linalg.svd(matrix, compute_uv=False), (0, 8))[:8]
    assert np.linalg.norm(coordinates, axis=0) == pytest.approx(
        singular_values, rel=0.015, abs=1e-9
    )
    assert word_axes.T @ word_axes == pytest.approx(
        np.diag(singular_values > 1e-9).astype(float), abs=1e-9
    )
    assert coordinates == pytest.approx(matrix @ word_axes, abs=1e-9)


def test_approx_vocabulary_size_is_within_tolerance(spark, data_dir):
    query = f"SELECT date_trunc('month', modified_at)::DATE, {retrieval_sql.search_tokens_expr('content')} FROM corpus_files"
    files = collect_sql_rows(query, data_dir)
    seen_words = set()
    monthly_rows = sorted(
        collect_rows(retrieval.approx_vocabulary_size(spark, data_dir))
    )
    assert [row[:2] for row in monthly_rows] == sorted(
        Counter(month for month, _ in files).items()
    )
    for month, _, monthly_size, cumulative_size in monthly_rows:
        expected_words = {
            word
            for file_month, tokens in files
            if file_month == month
            for word in tokens
        }
        seen_words |= expected_words
        assert (monthly_size, cumulative_size) == pytest.approx(
            (len(expected_words), len(seen_words)), rel=0.03
        )


def test_approx_frequent_words_has_no_false_negatives(spark, data_dir):
    query = f"SELECT unnest({retrieval_sql.search_tokens_expr('content')}) FROM corpus_files"
    counts = Counter(word for (word,) in collect_sql_rows(query, data_dir))
    actual = collect_rows(retrieval.approx_frequent_words(spark, data_dir))
    assert {word for word, _, _ in actual} >= {
        word for word in counts if counts[word] >= 0.001 * counts.total()
    }
    assert all(
        count == counts[word] >= 0.0005 * total and total == counts.total()
        for word, count, total in actual
    )


@pytest.mark.parametrize("exact", [True, False])
def test_related_documents_match_true_nearest_neighbours(spark, data_dir, exact):
    cosines = defaultdict(dict)
    actual = defaultdict(list)
    for a, b, cosine in collect_sql_rows(
        f"SELECT * FROM ({retrieval_sql.PAIRWISE_COSINES}) WHERE cosine >= 0.5",
        data_dir,
    ):
        cosines[a][b] = cosines[b][a] = cosine
    related = collect_rows(
        retrieval.approx_related_documents(spark, data_dir, exact=exact)
    )
    assert len({row[:2] for row in related}) == len(related)
    for name, neighbour, cosine in related:
        assert cosine == pytest.approx(cosines[name][neighbour])
        actual[name].append(cosine)
    expected = {
        name: sorted(neighbours.values())[-5:] for name, neighbours in cosines.items()
    }
    hits = sum(
        cosine >= top_cosines[0] - 1e-9
        for name, top_cosines in expected.items()
        for cosine in actual[name]
    )
    assert (
        hits >= 0.9 * sum(map(len, expected.values()))
        and max(map(len, actual.values())) <= 5
    )
    for name, top_cosines in expected.items() if exact else ():
        assert sorted(actual[name]) == pytest.approx(top_cosines)


@pytest.mark.parametrize("often, seldom", [(7, 2), (3, 1)])
def test_finds_related_documents_with_skewed_term_weights(
    spark, tmp_path, often, seldom
):
    counts = [(often, seldom), (seldom, often)]
    texts = [
        f"a{n} b{n} c{n} " * first + f"x{n} y{n} z{n} " * second
        for n in range(300)
        for first, second in counts
    ]
    related = collect_rows(
        retrieval.approx_related_documents(spark, create_corpus_dir(tmp_path, texts))
    )
    assert (
        all(int(name[1:]) ^ 1 == int(neighbour[1:]) for name, neighbour, _ in related)
        and len(related) >= 0.93 * 600
    )


@pytest.mark.parametrize("spread", [0.1, 1, 2])
def test_minhash_collision_rate_is_at_least_half_the_squared_cosine(spread):
    rng = np.random.default_rng(1)
    salts = rng.integers(1 << 64, size=20_000, dtype=np.uint64) | 1
    for size in rng.integers(2, 30, 40):
        a, b = (
            weights / np.linalg.norm(weights)
            for weights in rng.lognormal(0, spread, (2, size))
        )
        signatures = [
            candidates.weighted_minhash(np.arange(1, size + 1), weights, salts)
            for weights in (a, b)
        ]
        assert np.equal(*signatures).mean() >= (a @ b) ** 2 / 2 - 0.005


def test_lsh_band_size_grows_when_dissimilar_documents_collide_often(
    spark, tmp_path, monkeypatch
):
    collision_counts = []
    original_method = candidates._PostingLists.meetings

    def record_collisions(posting_lists, condition):
        collision_counts.append(posting_lists.n_meetings)
        return original_method(posting_lists, condition)

    monkeypatch.setattr(candidates._PostingLists, "meetings", record_collisions)
    monkeypatch.setattr(candidates, "LEAST_BAND_WORDS", 1)
    rng = np.random.default_rng(1)
    texts = [
        " ".join(f"w{n}" for n in rng.choice(100, 10, replace=False))
        for _ in range(1500)
    ]
    related_df = retrieval.approx_related_documents(
        spark, create_corpus_dir(tmp_path, [*texts, texts[0] + " w1"]), threshold=0.9
    )
    assert {row[:2] for row in collect_rows(related_df)} == {
        ("f0", "f1500"),
        ("f1500", "f0"),
    }
    assert collision_counts[0] < 1500**2 / 2 / 5


def test_clusters_converge_and_beat_random_baseline(spark, data_dir):
    variance_ratio, n_files = check_clusters(spark, data_dir)
    assert variance_ratio <= 0.996 - 7 / (n_files - 1)


def test_exact_iterations_recover_from_poor_initial_centroids(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        clusters, "folded_centres", lambda folded, *_: np.zeros((1, folded.columns))
    )
    corpus_dir = create_corpus_dir(tmp_path, ["a b", "a b", "c d", "c d", "c e", "f"])
    labels = [
        row[1]
        for row in sorted(
            collect_rows(topics.document_clusters(spark, corpus_dir, count=3))
        )
    ]
    assert len(set(labels)) == 3 and labels[0] == labels[1] and labels[2] == labels[3]


def test_fewer_distinct_files_than_clusters(spark, tmp_path):
    variance_ratio, _ = check_clusters(
        spark, create_corpus_dir(tmp_path, ["a b"] * 6 + ["c", "d", " "])
    )
    assert variance_ratio == pytest.approx(0)


def test_axes_are_the_leading_singular_vectors(spark, data_dir, tmp_path):
    check_principal_axes(spark, data_dir, str(tmp_path))


def test_axes_beyond_matrix_rank_are_zero(spark, tmp_path):
    check_principal_axes(
        spark,
        create_corpus_dir(tmp_path, ["a b", "a b", "c", "c d d", " "]),
        str(tmp_path),
    )


def test_classifier_beats_majority_baseline_on_held_out_files(
    spark, sample_dir, tmp_path
):
    query = "SELECT file_name, topic FROM corpus_files WHERE topic IS NOT NULL ORDER BY modified_at, file_name"
    files = collect_sql_rows(query, sample_dir)
    train, test = np.split(np.array(files), [math.ceil(len(files) * 4 / 5)])
    predictions = {
        row.file_name: row
        for row in topics.topic_classifier(spark, sample_dir, str(tmp_path)).collect()
    }
    assert {name for name, row in predictions.items() if row.role == "train"} == set(
        train[:, 0]
    )
    assert {name for name, row in predictions.items() if row.role == "test"} == set(
        test[:, 0]
    )
    assert {row.predicted_topic for row in predictions.values()} <= set(train[:, 1])
    [(majority_topic, _)] = Counter(train[:, 1]).most_common(1)
    accuracy = np.mean(
        [predictions[name].predicted_topic == topic for name, topic in test]
    )
    assert accuracy > np.mean(test[:, 1] == majority_topic) + 0.4
    assert spark.read.parquet(str(tmp_path / "topics")).count() == len(set(train[:, 1]))


def test_classifier_does_not_leak_held_out_labels(spark, tmp_path, as_if_large):
    examples = [
        ("x", "a"),
        ("x", "a c"),
        ("y", "b"),
        ("x", " "),
        ("held out", "b b"),
        (None, "new"),
    ]
    files = [(f"f{n}", START, topic, text) for n, (topic, text) in enumerate(examples)]
    predictions = sorted(
        collect_rows(
            topics.topic_classifier(
                spark, create_data_dir(tmp_path, corpus_files=files)
            )
        )
    )
    assert [row[1:] for row in predictions[3:]] == [
        ("train", "x"),
        ("test", "y"),
        ("unlabelled", "x"),
    ]


def test_classifier_predicts_null_without_labels(spark, tmp_path):
    assert collect_rows(
        topics.topic_classifier(spark, create_corpus_dir(tmp_path, ["a"]))
    ) == [("f0", "unlabelled", None)]


def test_topic_model_recovers_ground_truth_labels(spark, sample_dir):
    labels = dict(
        collect_sql_rows(
            "SELECT file_name, topic FROM corpus_files WHERE topic IS NOT NULL",
            sample_dir,
        )
    )
    label_counts_by_theme = defaultdict(Counter)
    for row in topics.topic_mixtures(spark, sample_dir).collect():
        if row.file_name in labels:
            label_counts_by_theme[row.main_theme][labels[row.file_name]] += 1
    assert (
        sum(max(counts.values()) for counts in label_counts_by_theme.values())
        / len(labels)
        > 0.8
    )


def test_topic_model_returns_a_mixture_for_every_file(spark, odd_dir, as_if_large):
    actual = {
        row.file_name: row for row in topics.topic_mixtures(spark, odd_dir).collect()
    }
    assert sorted(actual) == sorted(
        name
        for (name,) in collect_sql_rows("SELECT file_name FROM corpus_files", odd_dir)
    )
    assert all(
        sum(row.mixture) == pytest.approx(1) and min(row.mixture) >= 0
        for row in actual.values()
    )
    assert actual["f0"].mixture == [1 / 8] * 8 and actual["f0"].main_theme is None


def test_topic_model_separates_topics_that_differ_only_in_rare_words(spark, tmp_path):
    """The corpus has 9,000 common words that are more frequent than any topic-specific word."""
    rng = np.random.default_rng(0)
    common_text = " ".join(f"common{n}" for n in range(9000))
    texts = [
        f"{common_text} "
        + " ".join(f"t{n % 2}w{word}" for word in rng.integers(300, size=900))
        for n in range(12)
    ]
    actual = topics.topic_mixtures(
        spark, create_corpus_dir(tmp_path / "in", texts), str(tmp_path), count=2
    ).collect()
    assert len({(int(row.file_name[1:]) % 2, row.main_theme) for row in actual}) == 2
    assert all(
        word.startswith(f"t{int(row.file_name[1:]) % 2}")
        for row in actual
        for word in row.theme_words
    )
    assert spark.read.parquet(str(tmp_path / "word_themes")).count() == 9600


def shuffled_columns(plan) -> set[str]:
    """Return the names of the columns that pass through any shuffle in a physical plan."""
    columns, children = (
        [seq.apply(n) for n in range(seq.size())]
        for seq in (plan.output(), plan.children())
    )
    exchange_columns = {
        column.name() for column in columns if plan.nodeName() == "Exchange"
    }
    return exchange_columns.union(*map(shuffled_columns, children))


def test_topic_model_avoids_shuffling_word_counts_and_is_independent_of_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    rng, shuffled = np.random.default_rng(0), set()
    texts = [
        " ".join(["the", *(f"t{n % 2}w{word}" for word in rng.zipf(1.5, 60))])
        for n in range(40)
    ]
    corpus_dir = create_corpus_dir(tmp_path, [*texts, "the", ""])

    def record_shuffled_columns(df):
        if "shares" in df.columns:
            plan = df._jdf.queryExecution().executedPlan()
            shuffled.update(
                shuffled_columns(
                    plan.initialPlan()
                    if plan.nodeName() == "AdaptiveSparkPlan"
                    else plan
                )
            )
        return scratch_table(df)

    monkeypatch.setattr(themes, "scratch_table", record_shuffled_columns)
    expected = collect_rows(
        topics.topic_mixtures(spark, corpus_dir, count=2).select("file_name", "mixture")
    )
    assert not shuffled
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 2000)
    assert_rows_equal(
        topics.topic_mixtures(spark, corpus_dir, count=2).select(
            "file_name", "mixture"
        ),
        expected,
        1e-6,
    )
    assert "word_id" in shuffled and not shuffled & {"word_ids", "weights", "weight"}


def test_axes_converge_from_poor_initialization(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        axes, "FoldedMatrix", lambda vectors: FoldedMatrix(vectors, columns=16)
    )
    check_principal_axes(spark, odd_dir, str(tmp_path))
