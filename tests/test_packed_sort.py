"""Tests for sorting and numbering rows in compressed batches."""

import math
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallyworks.operators import ordered, packed_sort
from tallyworks.plans import scoring
from tallyworks.sources.scratch import checkpoint
from tests.support import (
    assert_rows_equal,
    create_data_dir,
    collect_rows,
    collect_task_metrics,
)

KEYS = [
    None,
    None,
    "",
    "\0",
    "\uffff",
    "\U0001f600",
    "é",
    "Z",
    *(f"{n % 700}@w" for n in range(1000)),
]


@pytest.mark.parametrize("keys", [KEYS, [None], []], ids=len)
def test_row_numbers_follow_byte_order_with_null_and_duplicate_keys(
    spark, as_if_large, monkeypatch, keys
):
    monkeypatch.setattr(packed_sort, "_BATCH_ROWS", 50)
    df = spark.createDataFrame(list(enumerate(keys)), "id bigint, key string")
    actual = collect_rows(packed_sort.with_packed_row_number(df, "key", "place"))
    sorted_keys = sorted(keys, key=lambda key: (key is not None, (key or "").encode()))
    assert [(row_number, key) for row_number, _, key in actual] == list(
        enumerate(sorted_keys, start=1)
    )
    assert sorted(row[1:] for row in actual) == list(enumerate(keys))


def test_sorted_score_checkpoint_is_under_a_quarter_of_report_size(spark, tmp_path):
    rng = random.Random(1)
    words = [f"w{n}" for n in range(3000)]
    weights = [1 / (n + 10) for n in range(3000)]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.randint(100, 400)))
        for _ in range(600)
    ]
    checkpoint(spark.range(1))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_dirs = set(checkpoint_dir.iterdir())
    report_df = scoring.tfidf_report(
        spark,
        create_data_dir(tmp_path / "in", documents=list(enumerate(texts))),
        str(tmp_path),
    )
    checkpoint_bytes = sum(
        part.stat().st_size
        for path in set(checkpoint_dir.iterdir()) - existing_dirs
        for part in path.glob("part-*")
    )
    assert (
        0
        < checkpoint_bytes
        < sum(part.stat().st_size for part in (tmp_path / "TFIDF").glob("part-*")) / 4
    )
    assert report_df.count() == sum(len(set(text.split())) for text in texts)


def test_report_scans_documents_and_word_counts_at_most_twice(spark, tmp_path):
    n_documents = 400
    words = [f"w{n}" for n in range(20)]
    data_dir = create_data_dir(
        tmp_path, documents=[(n, " ".join(words)) for n in range(n_documents)]
    )
    metrics = collect_task_metrics(
        spark, lambda: collect_rows(scoring.tfidf_report(spark, data_dir))
    )
    assert 0 < metrics.rows_read // n_documents <= 2 + 2 * len(words)


def test_samples_within_long_document_and_reads_only_sampled_rows(spark, as_if_large):
    df = spark.range(7000).selectExpr("1L AS doc_id", "string(id) AS word")
    saved_df, sample_df = packed_sort.save_with_sample(df, "doc_id", "word")
    assert_rows_equal(saved_df, collect_rows(df))
    assert collect_task_metrics(spark, sample_df.collect).rows_read == pytest.approx(
        7000 / ordered.BLOCK_SIZE, rel=0.2
    )


def test_report_keeps_null_and_duplicate_ids_and_counts_null_texts(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(ordered, "BLOCK_SIZE", 1)
    data_dir = create_data_dir(
        tmp_path,
        documents=[(None, "a"), (1, "b"), (1, "b"), (2, None), (3, ""), (10, " ")],
    )
    expected = [
        (1, None, math.log(6)),
        (2, "1@b", math.log(3)),
        (3, "1@b", math.log(3)),
        (4, "3@", math.log(6)),
    ]
    assert_rows_equal(scoring.tfidf_report(spark, data_dir), expected)
