"""Tests for line-level and passage-level deduplication."""

import hashlib
import random
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import col, when

from tallyworks.llm import jobs
from tallyworks.llm.repeats import (
    PARAGRAPH_SEPARATOR,
    RepeatConfig,
    find_repeats,
    remove_repeats,
)
from tests.llm.corpus import (
    FOOTER,
    documents,
    make_documents_df,
    odd_rows,
    generate_text,
    split_words,
    write_documents,
)
from tests.support import assert_rows_equal, collect_sql_rows


@pytest.mark.parametrize("parts", [1, 9])
def test_duplicate_lines_match_sequential_scan(spark, parts):
    seen, expected = {}, []
    for doc_id, text, _ in odd_rows():
        for line in re.finditer(r"[^\x20\x09-\x0D](.*[^\x20\x09-\x0D])?", text or ""):
            words = tuple(split_words(line[0].lower()))
            first_occurrence = seen.setdefault(words, (doc_id, line.start()))
            if len(words) >= 8 and first_occurrence != (doc_id, line.start()):
                expected.append((doc_id, *line.span()))
    repeats_df = find_repeats(
        documents(spark, odd_rows()).repartition(parts),
        RepeatConfig(min_words=8, passage_words=None),
    )
    assert_rows_equal(repeats_df.select("key.doc_id", "start", "end"), expected)


@pytest.mark.parametrize("seed", range(200))
def test_duplicate_passages_share_an_anchor_at_any_offset(seed):
    passage = generate_text(seed, 50, line_words=7)
    text_a = f"{generate_text(seed + 1000, seed % 40)} {passage} {generate_text(seed + 2000, seed % 3)}"
    text_b = f"{generate_text(seed + 3000, seed % 7)} {' '.join(passage.split()).upper()} {generate_text(seed + 4000, 30)}"
    assert set(RepeatConfig().of([text_a])[:, 3]) & set(
        RepeatConfig().of(["", text_b])[:, 3]
    )


def test_removes_inline_passage_and_preserves_surrounding_text(spark):
    passage, prefix, suffix = (
        generate_text(seed, size, 1000) for seed, size in ((1, 120), (2, 40), (3, 40))
    )
    texts = [
        f"{generate_text(4, 9)} {passage}",
        f"{prefix} {passage} {suffix}",
        generate_text(5, 300),
        passage[:120] + generate_text(6, 60),
    ]
    rows = remove_repeats(make_documents_df(spark, *texts)).orderBy("doc_id").collect()
    assert [row.text == text for row, text in zip(rows, texts)] == [
        True,
        False,
        True,
        True,
    ]
    assert rows[1].text == f"{prefix} {suffix}"


def test_removes_duplicate_passages_of_at_least_fifty_words(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [
        " ".join(words),
        " ".join(["a", *words[10:59], "b"]),
        " ".join(["c", *words[100:150], "d"]),
    ]
    deduplicated_df = remove_repeats(make_documents_df(spark, *texts))
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(0, texts[0]), (1, texts[1]), (2, "c d")],
    )


def generate_overlapping_texts(seed: int) -> list[str]:
    """Generate texts mixing overlapping slices of one source, random words and repeated bigrams, plus exact duplicates."""
    rng = random.Random(seed)
    source = generate_text(seed, 300).split()

    def generate_segment() -> list[str]:
        start = rng.randrange(len(source))
        size = rng.randrange(1, 120)
        random_words = generate_text(rng.randrange(10**6), size).split()
        repeated_words = ["la", "di"] * (size // 2)
        return rng.choice(
            [
                source[start : start + size],
                source[:size],
                source[40:90],
                random_words,
                repeated_words,
            ]
        )

    texts = [
        " ".join(word for _ in range(rng.randrange(5)) for word in generate_segment())
        for _ in range(60)
    ]
    return rng.sample(texts + texts[:10], 70)


@pytest.mark.parametrize(
    ("parts", "size", "anchor_words"),
    [(1, 50, 32), (9, 50, 32), (4, 12, 2), (4, 12, 12)],
)
def test_duplicate_passages_match_sliding_window_scan(spark, parts, size, anchor_words):
    texts = generate_overlapping_texts(parts)
    seen = set()
    expected = set()
    for doc_id, text in enumerate(texts):
        words = list(re.finditer(r"[^ ]+", text))
        for first, last in zip(words, words[size - 1 :]):
            passage = text[first.start() : last.end()].lower()
            if passage in seen:
                expected.update(
                    (doc_id, offset) for offset in range(first.start(), last.end())
                )
            seen.add(passage)
    docs = make_documents_df(spark, *texts)
    docs = docs.union(docs.where("doc_id % 4 = 0")).repartition(parts)
    repeats = find_repeats(
        docs,
        RepeatConfig(min_words=10**6, passage_words=size, anchor_words=anchor_words),
    ).collect()
    assert {
        (row.key.doc_id, offset)
        for row in repeats
        for offset in range(row.start, row.end)
    } == expected


def test_rank_determines_which_duplicate_paragraph_is_kept(spark):
    paragraph = generate_text(1, 12, line_words=4)
    docs = make_documents_df(
        spark,
        f"{paragraph}\n\nend",
        f"start\n \n{' '.join(paragraph.split())}",
        paragraph,
    )
    deduplicated_df = remove_repeats(
        docs,
        RepeatConfig(PARAGRAPH_SEPARATOR, min_words=8),
        rank=when(col("doc_id") < 2, -col("doc_id")),
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(0, "\nend"), (1, docs.collect()[1].text), (2, "")],
    )


def test_deduplicates_lines_meeting_min_words_within_a_document(spark):
    docs = make_documents_df(
        spark, f"\U0001f600\n{FOOTER}\nmiddle\n{FOOTER}\n{FOOTER}\nend"
    )
    assert remove_repeats(docs).first().removed == []
    (row,) = remove_repeats(docs, RepeatConfig(min_words=8)).collect()
    assert row.text == f"\U0001f600\n{FOOTER}\nmiddle\nend"
    assert [tuple(span) for span in row.removed] == [
        (len(FOOTER) + 10, 3 * len(FOOTER) + 12)
    ]


def test_removing_reported_spans_reproduces_deduplicated_text(spark, corpus):
    report = jobs.repeated_passages(spark, corpus.folder).collect()
    assert_rows_equal(
        [(row.doc_id,) for row in report], [row[:1] for row in corpus.rows]
    )
    for row in report:
        boundaries = [0, *map(int, re.findall(r"\d+", row.removed_spans)), None]
        original_texts = [
            text or "" for doc_id, text, _ in corpus.rows if doc_id == row.doc_id
        ]
        deduplicated_texts = [
            "".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
            for text in original_texts
        ]
        assert row.kept_sha256 in [
            hashlib.sha256(text.encode()).hexdigest() for text in deduplicated_texts
        ]
    duplicate_ids = sorted(
        {doc_id for doc_id, text, _ in corpus.rows if text == generate_text(1, 400)}
    )
    removed_chars_by_id = {row.doc_id: row.removed_chars for row in report}
    assert [removed_chars_by_id[doc_id] for doc_id in duplicate_ids] == [
        0,
        *[len(generate_text(1, 400))] * 3,
    ][: len(duplicate_ids)]


def reference_report(texts: list[str]) -> list[tuple]:
    """Build the expected report by scanning documents in ID order.

    Previously seen lines of at least 20 words and 50-word windows are removed, along with their trailing separator.
    """
    seen, report = set(), []
    for doc_id, text in enumerate(texts):
        words = list(re.finditer(r"[^\x20\x09-\x0D]+", text))
        lines = [
            list(line)
            for _, line in groupby(
                words, lambda word: text.count("\n", 0, word.start())
            )
        ]
        windows = [words[start : start + 50] for start in range(len(words) - 49)]
        removal_mask, removed_totals = bytearray(len(text) + 1), []
        for segments in ([line for line in lines if len(line) >= 20], windows):
            for segment in segments:
                if (
                    key := (len(removed_totals), *(word[0].lower() for word in segment))
                ) in seen:
                    removal_mask[segment[0].start() : segment[-1].end() + 1] = b"x" * (
                        segment[-1].end() + 1 - segment[0].start()
                    )
                seen.add(key)
            removed_totals.append(removal_mask[:-1].count(b"x"))
        spans = [match.span() for match in re.finditer(b"x+", removal_mask[:-1])]
        kept_sha256 = hashlib.sha256(
            "".join(
                char for char, is_removed in zip(text, removal_mask) if not is_removed
            ).encode()
        ).hexdigest()
        max_span_length = max((end - start for start, end in spans), default=0)
        serialized_spans = ",".join(f"{start}:{end}" for start, end in spans)
        report.append(
            (
                doc_id,
                len(spans),
                removed_totals[1],
                max_span_length,
                serialized_spans,
                kept_sha256,
                removed_totals[0],
                removed_totals[1] - removed_totals[0],
            )
        )
    return report


def test_report_matches_reference(spark, sample_dir, tmp_path):
    texts = [
        text
        for (text,) in collect_sql_rows(
            "SELECT coalesce(text, '') FROM documents ORDER BY doc_id", sample_dir
        )
    ]
    texts += (
        [text or "" for _, text, _ in odd_rows()]
        + generate_overlapping_texts(1)
        + [generate_text(99, 50, 50)] * 2
    )
    expected = reference_report(texts)
    assert sum(row[-2] for row in expected) > 0 < sum(row[-1] for row in expected)
    input_dir = write_documents(
        tmp_path, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )
    assert_rows_equal(jobs.repeated_passages(spark, input_dir), expected)
