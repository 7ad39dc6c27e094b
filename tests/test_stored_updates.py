"""Tests that updates to stored tables are idempotent and independent of batching and order."""

from itertools import islice

import pytest
from pyspark.sql.functions import count

from tallyworks.operators.corpus.stored import (
    FrozenWeights,
    StoredCorpus,
    StoredStatistics,
)
from tallyworks.operators.series.stored import StoredSeries
from tallyworks.plans import corpus_updates_sql, monitors, series, series_sql
from tallyworks.sources.feeds import Feed
from tallyworks.sources.tables import load_table
from tests.odd_tables import START
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_data_dir,
    collect_sql_rows,
)


@pytest.fixture
def change_loads(spark, odd_dir):
    """Return out-of-order change batches: deletes, later changes, earlier changes, then a full replay."""
    changes_df = load_table(spark, odd_dir, "corpus_changes")
    return [
        changes_df.where(predicate)
        for predicate in (
            "kind = 'delete'",
            "change_id > 25",
            "change_id <= 25",
            "true",
        )
    ]


def test_corpus_merge_handles_out_of_order_changes(
    spark, odd_dir, tmp_path, change_loads
):
    corpus = StoredCorpus(spark, str(tmp_path))
    for changes_df in change_loads:
        corpus.start_from(load_table(spark, odd_dir, "corpus_files"))
        corpus.merge(changes_df)
    assert_matches_sql(corpus.files(), corpus_updates_sql.CORPUS_UPSERT, odd_dir)
    invalid_sql = """
        SELECT DISTINCT change_id FROM corpus_changes
        WHERE (kind = 'delete' OR kind = 'put' AND content IS NOT NULL) IS NOT TRUE"""
    assert_rows_equal(
        corpus.store.read("invalid_changes").select("change_id"),
        collect_sql_rows(invalid_sql, odd_dir),
    )


def test_statistics_update_incrementally_without_source_documents(
    spark, odd_dir, tmp_path, change_loads
):
    StoredStatistics(spark, str(tmp_path)).start_from(
        load_table(spark, odd_dir, "corpus_files")
    )
    reopened = StoredStatistics(spark, str(tmp_path))
    for changes_df in change_loads[:-1]:
        reopened.update(changes_df)
    last_load = reopened.store.last_load()
    reopened.update(change_loads[-1])
    assert reopened.store.last_load() == last_load
    scores_df = reopened.scores().select(
        "file_name", "word", "word_count", "doc_freq", "tfidf"
    )
    assert_matches_sql(scores_df, corpus_updates_sql.TFIDF_INCREMENTAL, odd_dir)


def test_statistics_update_without_initial_snapshot(
    spark, odd_dir, tmp_path, change_loads
):
    statistics = StoredStatistics(spark, str(tmp_path))
    statistics.update(change_loads[-1])
    put_count_sql = (
        f"SELECT count(*) FROM ({corpus_updates_sql.LATEST_CHANGES}) WHERE kind = 'put'"
    )
    assert_rows_equal(
        statistics.store.read("corpus_size"), collect_sql_rows(put_count_sql, odd_dir)
    )


def test_frozen_weights_ignore_reinitialization(spark, tmp_path):
    def create_documents_df(*contents):
        return spark.createDataFrame(
            [(content,) for content in contents], "content string"
        )

    weights = FrozenWeights(spark, str(tmp_path))
    weights.start_from(create_documents_df("a", "a"))
    weights.start_from(create_documents_df("b", "c"))
    assert_rows_equal(
        weights.score(create_documents_df("a b")).select("word", "doc_freq", "tfidf"),
        [("a", 2, 0.0), ("b", 0, None)],
    )


def test_series_upsert_is_idempotent(spark, odd_dir, tmp_path):
    stored_series = StoredSeries(spark, str(tmp_path / "tables"))
    feed = Feed(spark, str(tmp_path / "feeds"), "series_points", 3).catch_up(odd_dir)
    # Simulate a run that stops before its delivery is marked as loaded, so the next run replays these batches.
    for samples_df in islice(feed.loads(), 3):
        stored_series.merge(samples_df)
    assert_matches_sql(
        series.series_upsert(spark, odd_dir, str(tmp_path)),
        series_sql.SERIES_UPSERT,
        odd_dir,
    )
    store = stored_series.store
    last_load = stored_series.store.last_load()
    assert last_load >= 5
    series.series_upsert(spark, odd_dir, str(tmp_path))
    assert store.last_load() == last_load
    points_sql = f"SELECT series_id, i, x, y FROM ({series_sql.SERIES_DERIVATIVE})"
    assert_matches_sql(store.read("points").drop("received_at"), points_sql, odd_dir)
    rejected_sql = f"SELECT series_id, n_rejected FROM ({series_sql.SERIES_UPSERT}) WHERE n_rejected > 0"
    assert_rows_equal(
        store.read("rejected").groupBy("series_id").agg(count("*")),
        collect_sql_rows(rejected_sql, odd_dir),
    )


@pytest.mark.parametrize(
    "job, column, value",
    [
        (series.series_upsert, "n_points", 3),
        (monitors.stream_series_derivative, "dydx", 2.0),
    ],
)
def test_second_delivery_extends_existing_output(
    spark, tmp_path, as_if_large, job, column, value
):
    for name, indices in {"first": [1, 2], "second": [3]}.items():
        data_dir = create_data_dir(
            tmp_path / name,
            series_points=[(1, i, 1.0 * i, 2.0 * i, START) for i in indices],
        )
        result_df = job(spark, data_dir, str(tmp_path / "out"))
    assert_rows_equal(result_df.select(column), [(value,)])
