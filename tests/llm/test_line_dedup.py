"""Tests for the minimal perfect hash and line-level deduplication."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from tallyworks.llm import jobs, line_dedup
from tallyworks.llm.perfect_hash import PerfectHash
from tests.llm.corpus import ascii_lower, documents, make_documents_df
from tests.support import assert_rows_equal


def reference_dedup(rows) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_keys_by_line, result = defaultdict(list), []
    for doc_id, text, _ in rows:
        for line in set(map(normalize, (text or "").split("\n"))):
            doc_keys_by_line[line].append((doc_id is not None, doc_id or 0))
    owner_by_line = {
        line: max(doc_keys)
        for line, doc_keys in doc_keys_by_line.items()
        if len(line) >= 40 and len(doc_keys) >= 5
    }
    for doc_id, text, _ in rows:
        lines, doc_key = (text or "").split("\n"), (doc_id is not None, doc_id or 0)
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_key) == doc_key
        ]
        result.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return result


@pytest.mark.parametrize("count", [1, 2, 63, 64, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(count):
    digests = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    digests[: count // 2, 0] = 7
    perfect_hash = PerfectHash.of(digests)
    assert np.sort(perfect_hash.slots(digests)).tolist() == list(range(count))
    assert perfect_hash.level_sizes.sum() <= 3.5 * count + 256
    assert perfect_hash.slots(digests + 1).max() < count


def test_common_lines_report_matches_reference(spark, corpus):
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in reference_dedup(corpus.rows)
    ]
    assert_rows_equal(jobs.common_lines(spark, corpus.folder), expected)


@pytest.mark.parametrize("resident_keys", [0, 12, 10_000])
def test_result_is_independent_of_resident_key_limit(spark, monkeypatch, resident_keys):
    monkeypatch.setattr(line_dedup, "RESIDENT_KEYS", resident_keys)
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 4)
    lines = {step: f"{step:03} " + "é" * (35 + step % 3) for step in range(1, 120)}
    rows = [
        (n, "\n".join(line for step, line in lines.items() if n % step == 0), "web")
        for n in range(1, 200)
    ]
    cleaned_df = line_dedup.drop_common_lines(documents(spark, rows))
    assert_rows_equal(
        cleaned_df.select("doc_id", "n_lines", "n_dropped", "text"),
        reference_dedup(rows),
    )


def test_line_lookup_avoids_shuffle_and_preserves_nulls(spark):
    cleaned_df = line_dedup.drop_common_lines(
        make_documents_df(spark, None, "", *["x" * 40] * 5)
    )
    assert [row.text for row in cleaned_df.collect()] == [
        None,
        "",
        "",
        "",
        "",
        "",
        "x" * 40,
    ]
    assert "Exchange" not in cleaned_df._jdf.queryExecution().executedPlan().toString()
