"""Streaming jobs that are stopped and restarted."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.cli import discover_jobs
from tallyworks.plans import monitors, monitors_sql
from tallyworks.sources.feeds import stream_folder
from tallyworks.sources.store import Store
from tallyworks.streaming.corpus import TermCountMonitor
from tallyworks.streaming.measurements import DerivativeMonitor, RunProgressMonitor
from tests.odd_tables import START
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_data_dir,
    write_rows,
)


def run_with_failure_and_restart(
    spark, monkeypatch, job, data_dir, output, *, after_saving
):
    """Stop the job in its second batch, before or after that is stored, and run it again."""
    commit = Store.commit

    def commit_and_stop(store, changes, number):
        if number == 0 or after_saving:
            commit(store, changes, number)
        if number == 1:
            raise InterruptedError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Store, "commit", commit_and_stop)
        job(spark, data_dir, output)
    assert_matches_sql(
        job(spark, data_dir, output),
        getattr(monitors_sql, job.__name__.upper()),
        data_dir,
    )


@pytest.mark.parametrize("job", discover_jobs(monitors))
def test_a_batch_stored_just_before_a_stop_counts_once(
    spark, odd_dir, tmp_path, monkeypatch, as_if_large, job
):
    run_with_failure_and_restart(
        spark, monkeypatch, job, odd_dir, str(tmp_path), after_saving=True
    )


@pytest.mark.parametrize(
    "job", [monitors.stream_search_alerts, monitors.stream_hourly_latency]
)
def test_a_batch_not_stored_before_a_stop_is_not_lost(
    spark, odd_dir, tmp_path, monkeypatch, as_if_large, job
):
    run_with_failure_and_restart(
        spark, monkeypatch, job, odd_dir, str(tmp_path), after_saving=False
    )


def test_the_stored_table_follows_each_arrival(spark, tmp_path, as_if_large):
    monitor = DerivativeMonitor(spark, str(tmp_path / "monitor"))
    inbox = tmp_path / "inbox"
    arrivals = [
        ([(1, 1.0, 1.0), (2, 2.0, 4.0)], []),
        ([(3, 3.0, 9.0)], [(7, 2, 2.0, 4.0)]),
        ([(1, 1.0, 3.0)], [(7, 2, 2.0, 3.0)]),
        ([(3, 1.0, 10.0)], []),
    ]
    inbox.mkdir()
    query = monitor.start(
        stream_folder(spark, str(inbox), "series_points", 1), every="100 milliseconds"
    )
    try:
        for number, (samples, expected) in enumerate(arrivals):
            write_rows(
                tmp_path / "next.parquet",
                "series_points",
                [(7, *sample, START) for sample in samples],
            )
            (tmp_path / "next.parquet").rename(inbox / f"{number}.parquet")
            while monitor.store.last_load() < number:
                query.processAllAvailable()
            assert_rows_equal(monitor.result(), expected)
    finally:
        query.stop()


def test_texts_arriving_without_any_saved_search(spark, tmp_path):
    folder = create_data_dir(
        tmp_path, corpus_changes=[(n, "f", "put", START, "a") for n in range(3)]
    )
    assert_rows_equal(monitors.stream_search_alerts(spark, folder), [])


def test_equal_times_in_several_files_have_no_deviation(spark, tmp_path, as_if_large):
    trips = [
        (1, n // 9, size, n % 9 + 1, "a", "b", START, size * 7e-6)
        for size in range(1, 31)
        for n in range(size + 20)
    ]
    hours = monitors.stream_hourly_latency(
        spark, create_data_dir(tmp_path, parts=4, rtt_samples=trips)
    )
    assert [row.stddev_s for row in hours.collect()] == [0.0] * 30


def test_invalid_changes_are_quarantined_once(spark, tmp_path, as_if_large):
    changes = [
        (1, "f", "put", START, "a"),
        (2, "f", "move", START, "b"),
        (3, "f", "put", START, None),
    ]
    monitor = TermCountMonitor(spark, str(tmp_path / "out"))
    counts = monitor.replay(
        create_data_dir(tmp_path / "in", corpus_changes=changes * 2), batches=3
    )
    assert_rows_equal(counts, [("f", "a", 1, 1, 1)])
    assert_rows_equal(
        monitor.store.read("invalid_changes").select("change_id"), [(2,), (3,)]
    )


def test_state_has_a_row_per_block_of_lines(spark, tmp_path, as_if_large):
    lines = [
        (1, "2ghz", number, START, "time = 1.0, dt=1.0, stop_time = 2.0")
        for number in range(1, 80_001, 8)
    ]
    for name, rows in {"first": lines[::2] * 2, "second": lines}.items():
        write_rows(tmp_path / "inbox" / name, "run_log_lines", rows)
    monitor = RunProgressMonitor(spark, str(tmp_path / "out"))
    query = monitor.start(
        stream_folder(spark, str(tmp_path / "inbox"), "run_log_lines", 1)
    )
    query.awaitTermination()
    assert_rows_equal(monitor.result().select("n_steps"), [(10_000,)])
    assert [
        operator.numRowsUpdated for operator in query.recentProgress[0].stateOperators
    ] == [3]


def test_rows_of_the_years_1_and_9999_pass(spark, tmp_path, as_if_large):
    times = [datetime(1, 1, 1, 0, 30), datetime.max]
    lines = [(1, str(time.year), 1, time, "x") for time in times]
    trips = [(time.year, 0, 32, 1, "a", "b", time, 1.0) for time in times]
    folder = create_data_dir(tmp_path, run_log_lines=lines, rtt_samples=trips)
    assert_rows_equal(
        monitors.stream_run_progress(spark, folder).select("last_seen"), zip(times)
    )
    hours = [(datetime(1, 1, 1),), (datetime(9999, 12, 31, 23),)]
    assert_rows_equal(
        monitors.stream_hourly_latency(spark, folder).select("hour_start"), hours
    )
