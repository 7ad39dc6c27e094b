"""Tests for input directories that also contain subdirectories, other jobs' logs and hidden files."""

import gzip
import os

import pytest

from tallyworks.sources import corpus_folder, listing
from tallyworks.sources.corpus_folder import CorpusFolder
from tallyworks.sources.stage_folders import read_stage_folders
from tallyworks.sources.text_files import read_lines, read_numbered_lines
from tests.support import assert_rows_equal, write_files

UNRELATED_FILES = {
    "old/b": "stray",
    "lang=en/c": "stray",
    "year=2024/month=1/d": "stray",
    ".lock:1": "stray",
}


@pytest.mark.parametrize(
    "strays",
    [
        {"lang=en/c": "stray"},
        UNRELATED_FILES,
        {**UNRELATED_FILES, "_spark_metadata/0": "v1"},
    ],
    ids=len,
)
def test_corpus_includes_only_top_level_files(spark, tmp_path, monkeypatch, strays):
    corpus = CorpusFolder(
        spark, write_files(tmp_path, {"a": "x y z", "empty": "", **strays})
    )
    assert corpus.count() == 2
    assert_rows_equal(corpus.documents(), [("a", "x y z"), ("empty", "")])
    monkeypatch.setattr(corpus_folder, "WHOLE_FILE_BYTES", 2)
    small_files_df, large_files_df = corpus.in_splits()
    assert_rows_equal(small_files_df, [("empty", "")])
    assert_rows_equal(large_files_df.select("line"), [("x y z",)])


@pytest.mark.parametrize(
    "spelled", ["{}/".format, "file://{}".format, "{}/old/..".format, os.path.relpath]
)
def test_corpus_accepts_equivalent_path_formats(spark, tmp_path, spelled):
    input_dir = write_files(tmp_path / "a b", {"a": "x", **UNRELATED_FILES})
    assert_rows_equal(CorpusFolder(spark, spelled(input_dir)).documents(), [("a", "x")])


def test_ignores_part_files_in_subdirectories(spark, tmp_path):
    input_dir = write_files(tmp_path, {"part-0": "a\n", **UNRELATED_FILES})
    for name in ("part-1.gz", "lang=en/part-2.gz"):
        (tmp_path / name).write_bytes(gzip.compress(f"{name}\n".encode()))
    assert_rows_equal(read_lines(spark, input_dir), [("a",), ("part-1.gz",)])
    assert_rows_equal(
        read_numbered_lines(spark, f"{input_dir}/part-0").select("line_no", "line"),
        [(1, "a")],
    )


def test_reads_only_part_files_in_job_stage_folders(spark, tmp_path):
    ignored_paths = [
        "job_id=1/WordCount/try=1/part-0",
        "2/WordCount",
        "_temporary/WordCount/part-0",
        ".Trash/TF/_SUCCESS",
    ]
    stage_files = {
        "job_id=1/WordCount/part-0": "a@d\t1\n",
        "job_id=1/WordCount/_SUCCESS": "",
    }
    result = read_stage_folders(
        spark,
        write_files(tmp_path, stage_files | dict.fromkeys(ignored_paths, "b@d\t1\n")),
    )
    assert_rows_equal(
        result.lines.select("job_id", "stage", "line_no", "line"),
        [(1, "WordCount", 1, "a@d\t1")],
    )
    assert_rows_equal(result.folders, [(1, "WordCount")])
    assert_rows_equal(result.skipped_files, [(1, "WordCount", "_SUCCESS")])


def test_list_folder_works_after_lister_is_recompiled(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a": ""})
    for _ in range(2):
        listing._compile_lister.cache_clear()
        assert_rows_equal(
            listing.list_folder(spark, input_dir).select("name"), [("a",)]
        )
