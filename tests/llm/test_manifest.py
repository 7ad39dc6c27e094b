"""Tests for Merkle manifests and inclusion proofs. The altered texts are synthetic test data."""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, sha2, upper, when

from tallyworks.llm import jobs, manifest, proofs
from tests.llm.corpus import Row, documents, make_documents_df, write_documents
from tests.support import assert_rows_equal


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def reference_leaf_hash(*fields) -> str:
    return sha(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def reference_tree_levels(nodes: list[str]) -> list[list[str]]:
    parents = [sha(*nodes[start : start + 16]) for start in range(0, len(nodes), 16)]
    return [nodes, *reference_tree_levels(parents)] if len(nodes) > 1 else [nodes]


def reference_proof_path(levels: list[list[str]], index: int) -> list[tuple[str, str]]:
    positions = [(nodes, index // 16**level) for level, nodes in enumerate(levels[:-1])]
    return [
        ("".join(nodes[i - i % 16 : i]), "".join(nodes[i + 1 : i - i % 16 + 16]))
        for nodes, i in positions
    ]


def reference_report(
    rows: Sequence[Row], alter_text: Callable[[int | None, str | None], str | None]
) -> list[tuple]:
    """Build the expected report by verifying each row's proof independently after applying `alter_text`."""
    by_source = defaultdict(list)
    for doc_id, text, source in rows:
        fields = doc_id, source, "xx", None if text is None else len(text)
        hashes = reference_leaf_hash(*fields, text), reference_leaf_hash(
            *fields, alter_text(doc_id, text)
        )
        by_source[source is not None, (source or "").encode()].append(
            (doc_id is not None, doc_id, *hashes)
        )
    source_entries = [sorted(by_source[source]) for source in sorted(by_source)]
    trees = [
        reference_tree_levels([leaf for _, _, leaf, _ in entries])
        for entries in source_entries
    ]
    top_tree = reference_tree_levels([tree[-1][0] for tree in trees])
    report = []
    for source_index, (tree, entries) in enumerate(zip(trees, source_entries)):
        for leaf_index, (_, doc_id, leaf, computed_hash) in enumerate(entries):
            path = reference_proof_path(tree, leaf_index) + reference_proof_path(
                top_tree, source_index
            )
            for left, right in path:
                computed_hash = sha(left, computed_hash, right)
            proof_hash = sha(*(left + right for left, right in path))
            report.append(
                (
                    doc_id,
                    leaf,
                    tree[-1][0],
                    top_tree[-1][0],
                    proof_hash,
                    computed_hash,
                    computed_hash == top_tree[-1][0],
                )
            )
    return report


def test_unchanged_copy_passes_verification(spark, corpus, tmp_path):
    manifest_df = jobs.dataset_manifest(
        spark, corpus.folder, str(tmp_path / "manifest")
    )
    expected = reference_report(corpus.rows, lambda _, text: text)
    assert_rows_equal(
        manifest_df.withColumn(
            "proof", sha2(proofs.concat_sibling_digests(col("proof")), 256)
        ),
        [row[:5] for row in expected],
    )
    assert_rows_equal(
        jobs.verify_dataset(spark, str(tmp_path / "manifest"), corpus.folder), expected
    )
    assert_rows_equal(
        jobs.dataset_differences(spark, str(tmp_path / "manifest"), corpus.folder), []
    )


@pytest.mark.parametrize(
    "widths", [[1], [2, 16, 17, 1, 256, 257, 4097], [1] * 257], ids=len
)
def test_detects_altered_rows_for_any_tree_shape(
    spark, tmp_path, monkeypatch, tight_limits, widths
):
    monkeypatch.setattr(proofs, "PARTITION_LEAVES", 37)
    sources = [
        f"source {source_index}"
        for source_index, width in enumerate(widths)
        for _ in range(width)
    ]
    rows = [
        (index * 7919 % 10007, f"text {index}", source)
        for index, source in enumerate(sources)
    ]
    published_manifest = manifest.write_manifest(documents(spark, rows), str(tmp_path))
    altered_text = when(col("doc_id") % 3 == 0, upper("text")).otherwise(col("text"))
    expected = reference_report(
        rows, lambda doc_id, text: text if doc_id % 3 else text.upper()
    )
    assert [row[-1] for row in expected] == [row[0] % 3 > 0 for row in expected]
    assert_rows_equal(
        jobs.build_verification_report(
            published_manifest, documents(spark, rows).withColumn("text", altered_text)
        ),
        expected,
    )


def test_partition_fetches_only_boundary_sibling_nodes():
    assert (
        proofs.MerkleMultiproof(
            [(0, index, 4096) for index in range(4096)], 1
        ).missing()
        == []
    )
    assert sorted(
        proofs.MerkleMultiproof([(1, index, 40) for index in range(1, 33)], 3).missing()
    ) == [
        (manifest.TOP, 0, 0),
        (manifest.TOP, 0, 2),
        (1, 0, 0),
        *((1, 0, index) for index in range(33, 40)),
    ]
    interior_proof = proofs.MerkleMultiproof(
        [(0, 123_456_789 + index, 16**9) for index in range(2048)], 1
    )
    assert len(interior_proof.missing()) <= 30 * 9


def test_verifies_corpus_subset_with_unlisted_rows_and_long_text(spark, tmp_path):
    texts = [None, "", "-", "long " * 2_000_000, *map(str, range(300))]
    published_manifest = manifest.write_manifest(
        make_documents_df(spark, *texts), str(tmp_path)
    )
    unchanged = [(1, "", "web"), (1, "", "web"), (3, texts[3], "web")]
    changed = [(0, "", "web"), (3, texts[3][:-1] + "!", "web"), (200, "196", "books")]
    unlisted = [(999, "new", "web"), (None, "", None)]
    result_df = proofs.verify_documents(
        published_manifest, documents(spark, unchanged + changed + unlisted)
    )
    expected = [
        (row[0], row in unlisted, row in unchanged)
        for row in unchanged + changed + unlisted
    ]
    assert_rows_equal(
        result_df.select("doc_id", col("proof").isNull(), "verified"), expected
    )


def test_differences_classifies_missing_added_and_altered_rows(spark, tmp_path):
    shared_rows = [(1, "same", "web"), (2, "twice", "web"), (3, "once", None)]
    original_rows = [
        *shared_rows,
        (2, "twice", "web"),
        (4, None, "web"),
        (None, "lost", "web"),
    ]
    copy_rows = [*shared_rows, (3, "once", None), (4, "", "web"), (5, "new", "web")]
    published_manifest = manifest.write_manifest(
        documents(spark, original_rows), str(tmp_path)
    )
    conflicting_df = documents(spark, copy_rows).withColumns(
        {"leaf": lit(1), "is_listed": lit(True)}
    )
    missing_diffs = [(2, 2, 1, 1, "missing"), (None, 1, 0, 0, "missing")]
    other_diffs = [
        (3, 1, 2, 1, "surplus"),
        (4, 1, 1, 0, "altered"),
        (5, 0, 1, 0, "unlisted"),
    ]
    assert_rows_equal(
        manifest.differences(published_manifest, conflicting_df),
        missing_diffs + other_diffs,
    )


def test_forged_manifest_and_data_fail_against_published_root(spark, tmp_path):
    original_rows, forged_rows = (
        [(1, "a", "web"), (2, text, "web")] for text in ("b", "forged")
    )
    data_dir = write_documents(tmp_path, forged_rows)
    manifest_dir = str(tmp_path / "manifest")
    manifest.write_manifest(jobs.load_documents(spark, data_dir), manifest_dir)
    for rows in (original_rows, forged_rows):
        root = reference_report(rows, lambda _, text: text)[0][3]
        assert_rows_equal(
            jobs.verify_dataset(spark, manifest_dir, data_dir, root).select("verified"),
            [(rows is forged_rows,)] * 2,
        )


def test_incomplete_manifest_cannot_be_read_or_overwritten(
    spark, tmp_path, monkeypatch
):
    data_dir = write_documents(tmp_path, [(1, "a", "web")])
    manifest_dir = str(tmp_path / "manifest")
    monkeypatch.setattr(manifest, "_with_ancestors", Mock(side_effect=InterruptedError))
    for expected_error in (InterruptedError, FileExistsError):
        with pytest.raises(expected_error):
            jobs.dataset_manifest(spark, data_dir, manifest_dir)
    with pytest.raises(FileNotFoundError):
        manifest.read_manifest(spark, manifest_dir)
