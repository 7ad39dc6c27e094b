"""Tests for SimHash fingerprints, the trie self-join and near-duplicate removal."""

import random
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tallyworks.llm import hamming, jobs, simhash
from tests.llm.corpus import ascii_lower, split_words
from tests.support import assert_rows_equal


def reference_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset[int]]:
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def reference_report(rows) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, _ in rows
    ]
    groups = group_by_hamming_distance(
        {fingerprint for _, fingerprint in doc_fingerprints}, 3
    )
    report = []
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in groups[fingerprint]
        ]
        min_doc_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        report.append(
            (
                doc_id,
                f"{fingerprint:016x}",
                min_doc_id,
                len(member_ids),
                groups[fingerprint],
            )
        )
    return report


def test_groups_match_all_pairs_comparison(spark, corpus):
    assert_rows_equal(
        jobs.simhash_groups(spark, corpus.folder),
        [row[:4] for row in reference_report(corpus.rows)],
    )


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    min_doc_id_by_group = {
        group: min_doc_id
        for _, _, min_doc_id, _, group in reference_report(corpus.rows)
    }
    deduplicated_df = simhash.drop_near_duplicates(
        jobs.load_documents(spark, corpus.folder)
    )
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        min_doc_id_by_group.values()
    )


@pytest.mark.parametrize(
    "distance, trie_leaves", [(0, 2048), (1, 16), (3, 2048), (3, 64), (5, 2048)]
)
def test_connected_components_match_brute_force_on_dense_clusters(
    spark, monkeypatch, distance, trie_leaves
):
    monkeypatch.setattr(hamming, "TRIE_LEAVES", trie_leaves)
    monkeypatch.setattr(hamming, "_CHUNK_PAIRS", 500)
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randrange(9)))
        for _ in range(900)
    ]
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    assert find_connected_components(
        fingerprints, hamming.find_hamming_edges(fingerprints_df, distance).collect()
    ) == group_by_hamming_distance(fingerprints, distance)
