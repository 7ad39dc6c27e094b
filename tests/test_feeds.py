"""Tests that feeds ingest each row exactly once, regardless of file names, layout, appends or mtime changes."""

import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyworks.plans import monitors, series
from tallyworks.sources.feeds import Feed
from tests.odd_tables import START
from tests.support import assert_rows_equal, write_rows

SAMPLES = [
    (1, i, float(i), y, START)
    for i, y in enumerate([1.0, None, 3.0, math.nan, 5.0], start=1)
]


def collect_loaded_request_ids(spark, tmp_path) -> list[list[int]]:
    feed = Feed(spark, str(tmp_path / "feeds"), "search_requests", 3).catch_up(
        str(tmp_path)
    )
    return [
        sorted(row.request_id for row in batch_df.collect())
        for batch_df in feed.loads()
    ]


def test_reads_each_data_file_exactly_once_regardless_of_name(spark, tmp_path):
    table_path = tmp_path / "search_requests.parquet"
    for request_id, name in enumerate(
        ["a.parquet", "b.parquet", "c.parquet", "000000_0"]
    ):
        write_rows(table_path / name, "search_requests", [(request_id, "q")])
    batches = collect_loaded_request_ids(spark, tmp_path)
    assert len(batches) >= 3 and sorted(sum(batches, [])) == [0, 1, 2, 3]
    assert collect_loaded_request_ids(spark, tmp_path) == []
    write_rows(table_path / "old.parquet", "search_requests", [(4, "q")])
    os.utime(table_path / "old.parquet", (1e6, 1e6))
    assert sum(collect_loaded_request_ids(spark, tmp_path), []) == [4]


def test_reads_partition_values_from_subdirectories(spark, tmp_path):
    table = pa.table({"request_id": [1, 2], "query_text": ["a", "b"]})
    pq.write_to_dataset(
        table, tmp_path / "search_requests.parquet", partition_cols=["request_id"]
    )
    assert sorted(sum(collect_loaded_request_ids(spark, tmp_path), [])) == [1, 2]


def test_rejects_file_rewritten_after_ingestion(spark, tmp_path):
    write_rows(tmp_path / "search_requests.parquet", "search_requests", [(1, "a")])
    collect_loaded_request_ids(spark, tmp_path)
    write_rows(tmp_path / "search_requests.parquet", "search_requests", [(1, "b")])
    with pytest.raises(ValueError, match="changed after it was loaded"):
        collect_loaded_request_ids(spark, tmp_path)


def test_stream_counts_each_file_once_across_appends_and_mtime_changes(
    spark, tmp_path, as_if_large
):
    table_path = tmp_path / "corpus_files.parquet"
    output_dir = str(tmp_path / "out")
    for names in (["a", "b"], ["c"]):
        for name in names:
            write_rows(
                table_path / f"{name}.parquet",
                "corpus_files",
                [(name, START, None, "word")],
            )
        os.utime(table_path / "a.parquet")
        vocabulary_df = monitors.stream_document_frequency(
            spark, str(tmp_path), output_dir
        )
    assert_rows_equal(vocabulary_df, [("word", 3, 3, START, 0.0)])


def test_series_upsert_counts_each_row_once_across_appends_and_mtime_changes(
    spark, tmp_path
):
    table_path = tmp_path / "series_points.parquet"
    output_dir = str(tmp_path / "out")
    for new_files in ({"a": SAMPLES[:2], "b": SAMPLES[2:4]}, {"c": SAMPLES[4:]}, {}):
        for name, rows in new_files.items():
            write_rows(table_path / f"{name}.parquet", "series_points", rows)
        os.utime(table_path / "a.parquet")
        coverage_df = series.series_upsert(spark, str(tmp_path), output_dir)
    assert_rows_equal(
        coverage_df.select("n_points", "n_rejected", "n_superseded"), [(3, 2, 0)]
    )
