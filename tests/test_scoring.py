"""Tests for TF-IDF scoring of corpus folders and the reports and intermediate stages the jobs write."""

import math

import pytest
from pyspark.sql.functions import concat_ws

from tallyworks.operators.corpus import index
from tallyworks.operators.corpus import scoring as operators
from tallyworks.plans import retrieval, scoring, stages
from tallyworks.session import settings
from tallyworks.sources import corpus_folder
from tests.odd_tables import EDGE_CASE_TEXTS, START
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_data_dir,
    collect_rows,
    collect_sql_rows,
    get_reference_sql,
    collect_task_metrics,
    write_files,
    read_output_lines,
)

CORPUS = {
    "doc1": "Lorem ipsum dolor ipsum sit ipsum\n",
    "doc2": "Vituperata incorrupte at ipsum pro quo\n",
    "doc3": "Has persius disputationi id simul",
}
# Reference TF-IDF scores for CORPUS.
EXPECTED_SCORES = {
    f"{name}@{word}": 0.1831020481113516
    for name in ("doc1", "doc2")
    for word in CORPUS[name].split()
}
EXPECTED_SCORES |= {
    f"doc3@{word}": 0.21972245773362198 for word in CORPUS["doc3"].split()
}
EXPECTED_SCORES |= {"doc1@ipsum": 0.2027325540540822, "doc2@ipsum": 0.06757751801802739}


def read_report(report_dir):
    return [
        (key, float(score))
        for key, score in (
            line.rsplit("\t", 1) for line in read_output_lines(report_dir)
        )
    ]


def stop(*_, **__):
    raise InterruptedError


@pytest.mark.parametrize("job", [scoring.tfidf, stages.tfidf_staged])
def test_report_matches_expected_scores(spark, tmp_path, as_if_large, job):
    job(spark, write_files(tmp_path / "in", CORPUS), str(tmp_path / "out"))
    expected = [
        (key, pytest.approx(score, rel=1e-12))
        for key, score in sorted(EXPECTED_SCORES.items())
    ]
    assert read_report(tmp_path / "out" / "TFIDF") == expected


@pytest.mark.parametrize(
    "job",
    [
        scoring.tfidf,
        stages.tfidf_staged,
        scoring.read_corpus,
        scoring.read_corpus_lines,
    ],
)
def test_sample_corpus_folder_matches_reference_sql(spark, sample_dir, tmp_path, job):
    input_dir = write_files(
        tmp_path,
        dict(
            collect_sql_rows("SELECT file_name, content FROM corpus_files", sample_dir)
        ),
    )
    assert_matches_sql(job(spark, input_dir), get_reference_sql(job), sample_dir)


@pytest.mark.parametrize("job", [scoring.tfidf, stages.tfidf_staged])
def test_missing_input_dir_raises_without_writing_output(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path / "missing"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_empty_files_are_counted_and_keys_sort_in_byte_order(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"doc1": "a Z \U0001f600 \uffee", "doc10": "a", "none": ""}
    )
    scoring.tfidf(spark, input_dir, str(tmp_path / "out"))
    report = dict(read_report(tmp_path / "out" / "TFIDF"))
    assert list(report) == [
        "doc10@a",
        "doc1@Z",
        "doc1@a",
        "doc1@\uffee",
        "doc1@\U0001f600",
        "none@",
    ]
    assert report["doc10@a"] == pytest.approx(math.log(3 / 2))


def test_word_in_every_document_scores_zero_unless_num_docs_is_overridden(spark):
    texts_df = spark.createDataFrame([(1, "a"), (2, "a a")], "id int, content string")
    assert_rows_equal(
        operators.tfidf(texts_df).select("id", "tfidf"), [(1, 0.0), (2, 0.0)]
    )
    assert_rows_equal(
        operators.tfidf(texts_df, num_docs=4).select("id", "tfidf"),
        [(1, math.log(2)), (2, math.log(2))],
    )


@pytest.mark.parametrize("resume", [False, True])
def test_stages_are_written_as_key_value_lines_and_overwritten(spark, tmp_path, resume):
    output_dir = tmp_path / "out"
    stages.tfidf_staged(spark, write_files(tmp_path / "old", CORPUS), str(output_dir))
    new_input_dir = write_files(tmp_path / "new", {"d": "b a b", "x@y": "a"})
    scores_df = stages.tfidf_staged(
        spark, new_input_dir, str(output_dir), resume=resume
    )
    assert read_output_lines(output_dir / "WordCount") == ["a@d\t1", "b@d\t2"]
    assert read_output_lines(output_dir / "DocSize") == ["a@d\t1/3", "b@d\t2/3"]
    assert_rows_equal(
        spark.read.parquet(str(output_dir / "rejected_files")), [("x@y",)]
    )
    assert_rows_equal(
        scores_df,
        [("d", "a", 1, 3, math.log(2) / 3), ("d", "b", 2, 3, 2 * math.log(2) / 3)],
    )


def test_saved_stages_are_not_scanned_for_byte_order_marks(spark, tmp_path):
    words = ["\ufeffmarked", *(f"w{n}" for n in range(500))]
    data_dir = create_data_dir(
        tmp_path, corpus_files=[(name, START, None, " ".join(words)) for name in "abcd"]
    )
    metrics = collect_task_metrics(
        spark, lambda: collect_rows(stages.tfidf_staged(spark, data_dir))
    )
    assert 0 < metrics.rows_read // (4 * len(words)) <= 7


def test_stages_preserve_leading_bom_and_handle_null_and_duplicate_files(
    spark, tmp_path
):
    texts = [
        ("d", "\ufeffa"),
        ("e", "b"),
        ("e", "b"),
        ("f", None),
        ("g", ""),
        (None, "b"),
    ]
    data_dir = create_data_dir(
        tmp_path, corpus_files=[(name, START, None, text) for name, text in texts]
    )
    expected = [
        ("d", "\ufeffa", 1, 1, math.log(6)),
        *[("e", "b", 1, 2, math.log(3) / 2)] * 2,
    ]
    assert_rows_equal(stages.tfidf_staged(spark, data_dir), expected)


@pytest.mark.parametrize(
    "job", [scoring.tfidf, stages.tfidf_staged, scoring.read_corpus_lines]
)
def test_edge_case_folder_matches_equivalent_table(spark, tmp_path, job):
    texts = {f"é+b %{i}.gz": text * 9 for i, text in enumerate(EDGE_CASE_TEXTS)}
    data_dir = create_data_dir(
        tmp_path / "packed",
        corpus_files=[(name, START, None, text) for name, text in texts.items()],
    )
    assert_matches_sql(
        job(spark, write_files(tmp_path / "files", texts)),
        get_reference_sql(job),
        data_dir,
    )


@pytest.mark.parametrize(
    "job, split_bytes",
    [
        (scoring.read_corpus_lines, 5),
        (scoring.read_corpus_lines, 16),
        (stages.tfidf_staged, 16),
    ],
)
def test_split_reads_match_whole_file_reads(
    spark, tmp_path, monkeypatch, job, split_bytes
):
    body = "one\r\n\n\ufeffé two\rthree\r\r\n" + "\U0001f600" * 20
    texts = [
        prefix + body + suffix
        for prefix in ("", "\ufeff", "\ufeff\n")
        for suffix in ("", "\n", "\r", "\r\n")
    ]
    files = {f"a+b %{i}": text for i, text in enumerate(texts)}
    input_dir = write_files(
        tmp_path, {**files, "plain.gz": body, "short": "a\nb", "empty": ""}
    )
    # Synthetic file with invalid UTF-8 bytes.
    (tmp_path / "damaged").write_bytes(b"caf\xe9\nau lait\n\xff")
    expected = collect_rows(job(spark, input_dir))
    monkeypatch.setattr(corpus_folder, "WHOLE_FILE_BYTES", 8)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.maxPartitionNum": 7,
        },
    ):
        unsplit_df, splits_df = corpus_folder.open_corpus(spark, input_dir).in_splits()
        assert_rows_equal(
            unsplit_df.select("file_name"), [("plain.gz",), ("short",), ("empty",)]
        )
        assert splits_df.where("split > 0").count() > 0
        assert_rows_equal(job(spark, input_dir), expected)


def test_staged_job_scores_file_too_large_for_single_row(spark, tmp_path, monkeypatch):
    input_dir = write_files(
        tmp_path, {"long": "a b a\n" * 1000, "x@y": "c\n" * 1000, "short": "b"}
    )
    monkeypatch.setattr(corpus_folder, "WHOLE_FILE_BYTES", 100)
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": 100}):
        scores_df = stages.tfidf_staged(spark, input_dir).drop("tfidf")
        assert_rows_equal(
            scores_df,
            [
                ("long", "a", 2000, 3000),
                ("long", "b", 1000, 3000),
                ("short", "b", 1, 1),
            ],
        )


@pytest.mark.parametrize("job", [scoring.tfidf, stages.write_keyed_text])
def test_hidden_files_are_reported_as_skipped(spark, tmp_path, job):
    job(
        spark,
        write_files(tmp_path / "in", {"d": "a", "_notes": "b", ".empty": ""}),
        str(tmp_path),
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "skipped_files")), [("_notes",), (".empty",)]
    )


def test_resume_recomputes_when_corpus_changes(spark, tmp_path):
    for text in ("old", "new"):
        scores_df = stages.tfidf_staged(
            spark, write_files(tmp_path / "in", {"d": text}), str(tmp_path), resume=True
        )
    assert_rows_equal(scores_df, [("d", "new", 1, 1, 0.0)])


def test_resume_reuses_only_completed_stages_of_interrupted_run(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    input_dir = write_files(tmp_path / "new", CORPUS)
    stages.tfidf_staged(
        spark, write_files(tmp_path / "old", {"stale": "words"}), str(output_dir)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(operators, "with_doc_sizes", stop)
        stages.tfidf_staged(spark, input_dir, str(output_dir))
    # Simulate a truncated part file left by an interrupted write.
    (output_dir / "DocSize" / "part-99999").write_text("half@doc1\t1/")
    monkeypatch.setattr(operators, "term_counts", stop)
    scores_df = stages.tfidf_staged(spark, input_dir, str(output_dir), resume=True)
    assert_rows_equal(
        scores_df.select(concat_ws("@", "file_name", "word"), "tfidf"),
        EXPECTED_SCORES.items(),
    )
    with pytest.raises(InterruptedError):
        stages.tfidf_staged(spark, input_dir, str(output_dir))


def test_numbered_report_is_written_in_order_without_data_loss(
    spark, odd_dir, tmp_path, as_if_large
):
    write_files(tmp_path, {"TFIDF/part-99999": "earlier@output\t1.0\n"})
    report = sorted(collect_rows(scoring.tfidf_report(spark, odd_dir, str(tmp_path))))
    assert len(list((tmp_path / "TFIDF").glob("part-*"))) > 1
    assert read_report(tmp_path / "TFIDF") == [(key, score) for _, key, score in report]


def test_resumed_jobs_write_missing_stages(spark, odd_dir, tmp_path, as_if_large):
    write_files(tmp_path, {"TFIDF/job_id=99/part-00000": "earlier@output\t1.0\n"})
    scores = stages.tfidf_resume(spark, odd_dir, str(tmp_path)).collect()
    first_job_rows = [row for row in scores if row.job_id == 1]
    assert {path.name for path in (tmp_path / "DocSize").glob("job_id=*")} == {
        "job_id=1",
        "job_id=5",
        "job_id=6",
    }
    assert sorted(read_output_lines(tmp_path / "DocSize" / "job_id=1")) == sorted(
        f"{row.word}@{row.doc}\t{row.word_count}/{row.doc_size}"
        for row in first_job_rows
    )
    assert read_report(tmp_path / "TFIDF" / "job_id=1") == sorted(
        (f"{r.doc}@{r.word}", r.tfidf) for r in first_job_rows
    )
    assert not (tmp_path / "TFIDF" / "job_id=99").exists()
    rejected = collect_rows(spark.read.parquet(str(tmp_path / "rejected_lines")))
    assert {
        (1, "WordCount", 41, "bad_key", None),
        (1, "DocSize", 1, "bad_value", "a@d1\tbroken"),
    } <= set(rejected)


def test_variant_differences_are_written_with_both_scores(spark, tmp_path):
    scoring.tfidf_variant_diff(
        spark, write_files(tmp_path / "in", {"d": "a  a", "e": "b"}), str(tmp_path)
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "differences")),
        [
            ("d", "a", math.log(2), math.log(2) * 2 / 3, "changed"),
            ("d", "", None, math.log(2) / 3, "only_b"),
        ],
    )


def test_score_products_are_independent_of_factor_order(spark):
    rows = (
        [("big", 1e200)] * 2
        + [("big", 1e-200), ("big", -2e-200)]
        + [("zero", 1e200)] * 2
        + [("zero", 0.0)]
    )
    scores_df = spark.createDataFrame(rows, "key string, score double").coalesce(1)
    assert_rows_equal(
        operators.combine_scores([scores_df], ["key"]), [("big", -2.0), ("zero", 0.0)]
    )


def test_tfidf_vectors_also_writes_vocabulary(spark, tmp_path):
    vectors_df = retrieval.tfidf_vectors(
        spark, write_files(tmp_path / "in", {"d": "b a", "e": "a"}), str(tmp_path)
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "vocabulary")),
        [(0, "a", 0.0), (1, "b", math.log(2))],
    )
    assert_rows_equal(
        vectors_df, [("d", [1], [1.0], math.log(2) / 2), ("e", [], [], 0.0)]
    )


def test_long_posting_lists_are_paginated(spark, as_if_large):
    corpus_df = spark.createDataFrame(
        [(name, "w w") for name in "edcba"], "file_name string, content string"
    )
    assert_rows_equal(
        index.paged_index(corpus_df, 2),
        [("w", 0, ["a", "b"]), ("w", 1, ["c", "d"]), ("w", 2, ["e"])],
    )
