"""Tests for loading stage folders written by other jobs and comparing reports. Malformed lines are synthetic."""

import bz2
import gzip
import math
import zlib
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, concat_ws

from tallyworks.plans import stages
from tallyworks.session import settings
from tallyworks.sources.listing import path_segment
from tallyworks.sources.store import Store
from tallyworks.sources.text_files import read_lines, read_numbered_lines
from tests.support import (
    assert_rows_equal,
    create_data_dir,
    collect_rows,
    collect_task_metrics,
    write_files,
)
from tests.test_scoring import CORPUS, EXPECTED_SCORES

WORD_COUNTS = "".join(
    f"{word}@{name}\t{text.split().count(word)}\n"
    for name, text in CORPUS.items()
    for word in set(text.split())
)


def select_keyed_scores(scores_df):
    return scores_df.select(concat_ws("@", "doc", "word"), "tfidf")


def table(spark, base_dir, name):
    return spark.read.parquet(str(base_dir / name))


def test_resume_from_word_counts_and_corpus_size_returns_expected_scores(
    spark, tmp_path
):
    input_dir = write_files(
        tmp_path, {"WordCount/part-r-00000": WORD_COUNTS, "WordCount/_SUCCESS": ""}
    )
    assert_rows_equal(
        select_keyed_scores(stages.tfidf_resume(spark, input_dir, num_docs=3)),
        EXPECTED_SCORES.items(),
    )


def test_staged_run_output_can_be_resumed_and_loaded(spark, tmp_path):
    jobs_dir = str(tmp_path / "jobs")
    job_dir = str(tmp_path / "jobs" / "my run+1")
    stages.tfidf_staged(spark, write_files(tmp_path / "in", CORPUS), job_dir)
    assert_rows_equal(
        select_keyed_scores(stages.tfidf_resume(spark, jobs_dir)),
        EXPECTED_SCORES.items(),
    )
    assert_rows_equal(stages.stage_size_audit(spark, job_dir), [])
    assert_rows_equal(
        stages.read_keyed_text(spark, job_dir).groupBy("status").count(), [("ok", 30)]
    )
    summary_df = stages.stage_folder_load(spark, jobs_dir).drop("job_id")
    assert_rows_equal(
        summary_df,
        [(stage, 15, 0, 0, 3, 14, 17.0) for stage in ("WordCount", "DocSize")],
    )
    with pytest.raises(FileExistsError):
        stages.tfidf_resume(spark, job_dir, job_dir)


def test_part_files_are_read_in_name_order_and_reload_overwrites_folder(
    spark, tmp_path
):
    initial_files = {
        "job_1/TF/part-b": "w@d\t0.5\r\nbroken\r" + "x@d\t0.25\n" * 40,
        "job_1/TF/part-a": "w@d\t0.125\n\n",
        "job_1/TF/_SUCCESS": "",
        "job_1/TF/.part-c": "w@d\t9.0\n",
        "job_1/num_docs": "4\n",
        "2/IDF/only": "w@d\t2.0",
        "2/TF/only": "w@d\t1.5E-1",
    }
    output_dir = str(tmp_path / "out")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "60"}):
        summary_df = stages.stage_folder_load(
            spark,
            write_files(tmp_path / "first", initial_files),
            output_dir,
            num_docs=7,
        )
    assert_rows_equal(summary_df.where("job_id = 1"), [(1, "TF", 2, 40, 2, 1, 2, 0.75)])
    store = Store(spark, output_dir, stages.FOLDER_TABLES)
    entries = [(1, 4, "w", 0.5), (1, 4, "x", 0.25), (2, 7, "w", 0.15)]
    assert_rows_equal(
        store.read("entries")
        .where("stage = 'TF'")
        .select("job_id", "num_docs", "word", "score"),
        entries,
    )
    rejected = [
        (1, "TF", "part-a", 2, "bad_key", ""),
        (1, "TF", "part-b", 2, "bad_key", "broken"),
    ]
    assert_rows_equal(store.read("rejected_lines"), rejected)
    assert_rows_equal(
        store.read("skipped_files"), [(1, "TF", "_SUCCESS"), (1, "TF", ".part-c")]
    )
    assert_rows_equal(
        stages.combine_scores(spark, str(tmp_path / "first")).where("job_id = 2"),
        [(2, "d", "w", 0.3, 1, 1)],
    )

    summary_df = stages.stage_folder_load(
        spark, write_files(tmp_path / "again", {"1/TF/new": "y@e\t1.0\n"}), output_dir
    )
    assert_rows_equal(
        summary_df.select("job_id", "stage", "value_sum"),
        [(1, "TF", 1.0), (2, "IDF", 2.0), (2, "TF", 0.15)],
    )
    assert_rows_equal(store.read("rejected_lines"), [])


def test_rows_are_independent_of_part_file_boundaries(spark, tmp_path):
    lines = [
        "\ufeffa@d\t1\r\n",
        "a@d\t2\r",
        "\ufeff\ufeffa@d\t5\n",
        "\ufeff\n",
        "\ufeff@d\t9\r\r\n",
        "\ufeff",
    ]
    splits = [
        [0, *(i for i in range(1, 6) if job >> i - 1 & 1), 6] for job in range(32)
    ]
    parts = {
        f"{job}/WordCount/{a}": "".join(lines[a:b])
        for job, bounds in enumerate(splits)
        for a, b in pairwise(bounds)
    }
    input_dir = write_files(tmp_path, parts)
    words = ["\ufeffa", "a", "\ufeff\ufeffa", None, "\ufeff", None, None]
    parsed_df = stages.read_keyed_text(spark, input_dir).select(
        "job_id", "line_no", "word"
    )
    assert_rows_equal(
        parsed_df,
        [(job, *line) for job in range(32) for line in enumerate(words, start=1)],
    )
    assert_rows_equal(
        stages.stage_folder_load(spark, input_dir),
        [(job, "WordCount", 4, 0, 3, 1, 4, 17.0) for job in range(32)],
    )


def test_bom_is_preserved_in_split_file_and_not_added_to_compressed_file(
    spark, tmp_path
):
    input_dir = write_files(tmp_path, {"WordCount/a": "\ufeffw@d\t1\r\n" * 500})
    (tmp_path / "WordCount" / "b.gz").write_bytes(gzip.compress(b"x@d\t1\n"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1001"}):
        assert_rows_equal(
            stages.read_keyed_text(spark, input_dir).groupBy("word").count(),
            [("\ufeffw", 500), ("x", 1)],
        )


def test_compressed_and_uncompressed_files_yield_same_lines(spark, tmp_path):
    texts = [
        "\ufeffa\r\nb\rc",
        "\ufeff\ufeff",
        "\ufeff",
        "\ufeff\n",
        "\n\ufeffa",
        "\n\n",
        "",
    ]
    texts += ['#\ufeff"a,\\\x00\n\x00\ufeff', "\xef\xbb\xbf\u0100\u0101\n"]
    texts += ["\ufeff" + "long \ufeff" * 100_000, "\ufeffw@d\t1\n" * 500]
    compressors, expected = {
        "": bytes,
        ".gz": gzip.compress,
        ".bz2": bz2.compress,
        ".deflate": zlib.compress,
    }, []
    for extension, compress in compressors.items():
        for index, text in enumerate(texts):
            (tmp_path / f"{index}{extension}").write_bytes(compress(text.encode()))
            lines = enumerate(text.encode().splitlines(), start=1)
            expected += [
                (f"{index}{extension}", position, line.decode())
                for position, line in lines
            ]
    numbered_df = read_numbered_lines(spark, str(tmp_path))
    assert_rows_equal(
        numbered_df.select(path_segment(col("path"), -1), "position", "line"), expected
    )
    assert_rows_equal(read_lines(spark, str(tmp_path)), [row[2:] for row in expected])


def test_files_without_leading_bom_are_scanned_once(spark, tmp_path):
    parts = {"0.txt": "a\n\ufeffb\r\nc\n", "1.txt": "", "2.txt": "d"}
    input_dir = write_files(
        tmp_path, {**parts, "_notes": "\ufeffhidden", "old.txt/0.txt": "\ufeffnested"}
    )
    expected = [("a",), ("\ufeffb",), ("c",), ("d",)]
    assert collect_task_metrics(
        spark, lambda: assert_rows_equal(read_lines(spark, input_dir), expected)
    ).rows_read == len(expected)


@pytest.mark.parametrize("name, pack", [("1.txt", bytes), ("1.txt.gz", gzip.compress)])
@pytest.mark.parametrize("line", ["\ufeffb", "\ufeff"])
def test_bom_is_preserved_when_only_one_file_has_it(spark, tmp_path, name, pack, line):
    input_dir = write_files(tmp_path, {"0.txt": "a\n"})
    (tmp_path / name).write_bytes(pack(line.encode()))
    assert_rows_equal(read_lines(spark, input_dir), [("a",), (line,)])


def test_reloading_emptied_folder_reports_zeros_and_deletes_entries(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"my job/TF/part": "w@d\t0.5\nbroken\n"})
    output_dir = str(tmp_path / "out")
    [(job_id, *summary)] = collect_rows(
        stages.stage_folder_load(spark, input_dir, output_dir)
    )
    assert summary == ["TF", 1, 0, 1, 1, 1, 0.5]
    write_files(tmp_path / "in", {"my job/TF/part": ""})
    (tmp_path / "in" / "7" / "IDF").mkdir(parents=True)
    zero_rows = [(*key, 0, 0, 0, 0, 0, 0.0) for key in [(job_id, "TF"), (7, "IDF")]]
    assert_rows_equal(stages.stage_folder_load(spark, input_dir, output_dir), zero_rows)
    store = Store(spark, output_dir, stages.FOLDER_TABLES)
    assert store.read("entries").isEmpty() and store.read("rejected_lines").isEmpty()


def test_raises_when_no_stage_folders_exist(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no stage folders"):
        stages.read_keyed_text(spark, write_files(tmp_path, {"notes/today": "text"}))


def test_saved_idf_weights_are_compared_with_recomputed_weights(spark, tmp_path):
    tf_lines = ["a@d\t0.5", "b@d\t0.5", "b@e\t1.0"]
    idf_lines = [f"a@d\t{math.log(2)}", "b@d\t0.0", "b@e\t0.0"]
    idf_lines_by_job = {
        1: idf_lines,
        2: ["a@d\t0.6931", *idf_lines[1:]],
        3: [*idf_lines, "cut@d\t0."],
    }
    rows = [
        (job, stage, line_no, 2, line)
        for job, saved_lines in idf_lines_by_job.items()
        for stage, lines in {"TF": tf_lines, "IDF": saved_lines}.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    diff_df = stages.report_comparison(
        spark, create_data_dir(tmp_path / "in", stage_lines=rows), str(tmp_path)
    )
    assert_rows_equal(diff_df, [(2, "d", "a", "changed", 0.6931, math.log(2))])
    assert_rows_equal(
        table(spark, tmp_path, "unreadable_lines"), [(3, "expected", 4, "cut@d\t0.")]
    )
    assert_rows_equal(
        table(spark, tmp_path, "verdicts"),
        [(1, 0, 0, True), (2, 1, 0, False), (3, 0, 1, False)],
    )


def test_written_report_matches_golden_file(spark, tmp_path, as_if_large):
    stages.tfidf_staged(
        spark, write_files(tmp_path / "in", CORPUS), str(tmp_path / "run")
    )
    golden_report = "".join(
        f"{key}\t{score}\n" for key, score in EXPECTED_SCORES.items()
    )
    write_files(tmp_path, {"good.txt": f"INFO started\n{golden_report}"})
    paths = (str(tmp_path / name) for name in ("run/TFIDF", "good.txt", "out"))
    assert_rows_equal(stages.compare_reports(spark, *paths, log_prefixes=["INFO"]), [])
    assert_rows_equal(table(spark, tmp_path / "out", "verdicts"), [(0, 0, True)])


def test_compare_reports_detects_all_difference_types(spark, tmp_path):
    write_files(tmp_path, {"new": "b\t1.0\nc\t1.1\nd\t1.0\ne\t1.001\nlog\n"})
    write_files(tmp_path, {"good": "a\t1.0\nc\t1.0\nd\t2.0\nd\t1.0\ne\t1.0"})
    diff_df = stages.compare_reports(
        spark,
        *(str(tmp_path / name) for name in ("new", "good", "out")),
        tolerance=0.01,
    )
    unmatched_rows = [("a", "missing", 1.0, None), ("b", "extra", None, 1.0)]
    assert_rows_equal(
        diff_df,
        [*unmatched_rows, ("c", "changed", 1.0, 1.1), ("d", "repeated", 1.0, 1.0)],
    )
    assert_rows_equal(
        table(spark, tmp_path / "out", "unreadable_lines"), [("actual", 5, "log")]
    )
    assert_rows_equal(table(spark, tmp_path / "out", "verdicts"), [(4, 1, False)])
