"""Tests for the pipeline stages, from raw documents to packed sequences."""

from collections import Counter
from itertools import groupby

import pytest

import corpus_pipeline
from tallyworks.sources.scratch import scratch_table
from tests.llm.corpus import (
    FOOTER,
    documents,
    generate_text,
    unruly_rows,
    with_conflicting_columns,
    write_documents,
)


def test_each_stage_produces_expected_output(spark):
    clean_texts = [f"{generate_text(seed, 200)}\n{FOOTER}" for seed in range(40)]
    texts = [
        *clean_texts,
        "spam " * 100,
        None,
        clean_texts[2],
        clean_texts[1].replace(" ", "  ", 100),
    ]
    docs = documents(
        spark, [(n, text, "ab"[n % 2]) for n, text in enumerate(reversed(texts))]
    )
    results = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = scratch_table(stage(spark, docs, ""))
        results.append(docs.collect())
    filtered, line_deduped, doc_deduped, mixed, packed = results
    assert {row.doc_id for row in filtered} == set(range(44)) - {2, 3}
    assert [row.doc_id for row in line_deduped if FOOTER in row.text] == [43]
    assert len(line_deduped) == 42 and all(
        row.n_chars == len(row.text) for row in line_deduped
    )
    assert {row.doc_id for row in line_deduped} - {
        row.doc_id for row in doc_deduped
    } == {41, 42}
    assert (
        Counter(row.source for row in mixed)["a"]
        == 2 * Counter(row.source for row in doc_deduped)["a"]
    )
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)
    assert len({(row.doc_id, row.sequence_id) for row in packed}) == len(packed)
    assert len(list(groupby(row.doc_id for row in mixed))) == len(
        {row.doc_id for row in mixed}
    )


def test_long_text_passes_through_pipeline_without_truncation(
    spark, tmp_path, token_ids
):
    text = generate_text(1, 200_000)
    pieces = corpus_pipeline.run(
        spark, write_documents(tmp_path, [(1, text, "web"), (2, text, "web")])
    ).collect()
    assert len(text) > 1 << 20 and {row.doc_id for row in pieces} == {1}
    assert sum({row.piece: row.length for row in pieces}.values()) == len(
        token_ids(text)
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark, name, stage):
    docs = with_conflicting_columns(documents(spark, unruly_rows()))
    result = scratch_table(stage(spark, docs, ""))
    assert result.count() > 40
    assert result.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).count() == 0
