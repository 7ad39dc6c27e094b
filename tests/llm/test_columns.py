"""Tests that operators pass through or ignore extra columns of any name, and that some run entirely in the JVM."""

import pytest
from pyspark.sql.functions import col, lit

from tallyworks.llm import (
    jobs,
    language_model,
    line_dedup,
    mixing,
    packing,
    quality,
    repeats,
    secret_scan,
    simhash,
)
from tallyworks.llm.manifest import write_manifest
from tallyworks.llm.personal_data import find_personal_data
from tallyworks.llm.proofs import verify_documents
from tallyworks.llm.spelling import extract_words
from tallyworks.llm.token_store import read_token_store, write_token_store
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

# Operators that preserve their input columns, each paired with the columns it adds.
PASSTHROUGH_OPERATORS = {
    "remove_repeats": (repeats.remove_repeats, ["removed", "line_chars"]),
    "judge": (
        lambda docs: quality.judge(docs, report=["n_words"]),
        ["n_words", "rejected_by", "kept"],
    ),
    "keep_good": (quality.keep_good, []),
    "drop_near_duplicates": (simhash.drop_near_duplicates, []),
    "mix_sources": (
        lambda docs: mixing.mix_sources(docs, mixing.MixConfig(lit(1))),
        ["epoch", "shard", "position"],
    ),
    "drop_common_lines": (line_dedup.drop_common_lines, ["n_lines", "n_dropped"]),
    "pack": (
        lambda docs: packing.pack(docs.withColumn("length", lit(3)), 8),
        ["length", "sequence_id", "offset"],
    ),
    "find_secrets": (secret_scan.find_secrets, ["secrets"]),
    "find_personal_data": (find_personal_data, ["personal_data"]),
}


@pytest.fixture
def docs(spark):
    return with_conflicting_columns(
        make_documents_df(spark, generate_text(1, 40), generate_text(2, 40))
    )


@pytest.mark.parametrize("name", PASSTHROUGH_OPERATORS)
def test_preserves_extra_columns_and_overwrites_existing_output_columns(docs, name):
    operator, added_columns = PASSTHROUGH_OPERATORS[name]
    result = operator(docs.withColumns(dict.fromkeys(added_columns, lit("stale"))))
    assert result.columns == [*docs.columns, *added_columns]
    rows = result.collect()
    assert len(rows) == 2 and all(
        row[column] == column for row in rows for column in CONFLICTING_COLUMNS
    )
    assert not any(row[column] == "stale" for row in rows for column in added_columns)


def test_non_passthrough_operators_ignore_extra_columns(spark, docs, tmp_path):
    write_token_store(docs, jobs.load_word_vocabulary(), str(tmp_path / "tokens"))
    results = [
        read_token_store(spark, str(tmp_path / "tokens")),
        extract_words(docs).select("doc_id").distinct(),
        verify_documents(write_manifest(docs, str(tmp_path / "manifest")), docs),
        packing.tokenize_into_pieces(docs, jobs.load_word_vocabulary(), 4096),
        simhash.find_near_duplicate_groups(docs),
        language_model.score_documents(docs, col("n") == "n"),
    ]
    assert [sorted(row.doc_id for row in result.collect()) for result in results] == [
        [0, 1]
    ] * 6


@pytest.mark.parametrize("name", ["judge", "keep_good", "mix_sources"])
def test_quality_rules_and_mixing_use_no_python_udfs(docs, name):
    plan = (
        PASSTHROUGH_OPERATORS[name][0](docs)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow"))
