"""Link 64-bit fingerprints within a small Hamming distance, using a self-join of binary tries.

Node pairs are traversed together and pruned once their prefixes differ by more than the maximum distance (``budget``).

A single trie would not fit in one task, so the fingerprints are partitioned into a forest. If the free bits
are split into ``budget + 1`` blocks, two matching fingerprints agree on at least one block (pigeonhole principle).
Fingerprints are grouped by each block, oversized groups are split recursively on their remaining bits, and
each resulting group becomes a trie. No match is missed, however densely the fingerprints are clustered.
"""

import json
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    from_json,
    lit,
    size,
    sort_array,
)

from tallyworks.llm.batches import sizes_to_offsets, slice_by_size
from tallyworks.operators.components import min_component_labels
from tallyworks.operators.lookup import Lookup
from tallyworks.partitions import compact_partitions, spread
from tallyworks.sources.scratch import scratch_table

# Maximum fingerprints per trie, and the approximate maximum that a task joins at a time.
TRIE_LEAVES = 2048
_FOREST_LEAVES = 1 << 16
# Node pairs are visited depth-first in chunks of this size to bound memory usage.
_CHUNK_PAIRS = 1 << 16
_GROUP = ["fixed", "prefix"]


class _TrieForest:
    """Path-compressed tries over consecutive groups of sorted, distinct keys.

    Node i is the leaf for key i, and node ``len(keys) + i`` is the branch node where keys i and i + 1 diverge.
    `open_bits` is a mask of the bits that are not fixed by a node's prefix.
    """

    def __init__(self, keys: np.ndarray, sizes: np.ndarray):
        n_keys = len(keys)
        group_starts = sizes_to_offsets(sizes)[:-1]
        branch_masks = keys[:-1] ^ keys[1:]
        for shift in (1, 2, 4, 8, 16, 32):
            branch_masks |= branch_masks >> shift
        branch_masks[group_starts[1:] - 1] = 0
        self.keys = np.concatenate([keys, keys[:-1]])
        self.open_bits = np.concatenate([np.zeros(n_keys, np.uint64), branch_masks])
        self.left, self.right, first_leaf, last_leaf = np.tile(
            np.arange(2 * n_keys - 1), (4, 1)
        )
        # Root of the tallest subtree built so far that starts or ends at each leaf.
        subtree_roots = np.arange(n_keys)
        for mask in np.unique(branch_masks[branch_masks > 0]):
            splits = np.flatnonzero(branch_masks == mask)
            nodes = n_keys + splits
            self.left[nodes], self.right[nodes] = (
                subtree_roots[splits],
                subtree_roots[splits + 1],
            )
            first_leaf[nodes], last_leaf[nodes] = (
                first_leaf[subtree_roots[splits]],
                last_leaf[subtree_roots[splits + 1]],
            )
            subtree_roots[first_leaf[nodes]] = subtree_roots[last_leaf[nodes]] = nodes

    def close_leaves(self, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in chunks, all pairs of leaves in the same trie with Hamming distance at most `budget`."""
        # Each leaf pair has exactly one lowest common ancestor, so start from the two children of every branch node.
        branch_nodes = np.flatnonzero(self.open_bits)
        stack = [(self.left[branch_nodes], self.right[branch_nodes])]
        while stack:
            a, b = stack.pop()
            open_mask = self.open_bits[a] | self.open_bits[b]
            within_distance = (
                np.bitwise_count((self.keys[a] ^ self.keys[b]) & ~open_mask) <= budget
            )
            is_match = within_distance & (open_mask == 0)
            should_descend = within_distance & (open_mask > 0)
            if is_match.any():
                yield a[is_match], b[is_match]
            a, b = a[should_descend], b[should_descend]
            taller = np.where(self.open_bits[a] >= self.open_bits[b], a, b)
            a, b = np.concatenate([self.left[taller], self.right[taller]]), np.tile(
                a + b - taller, 2
            )
            stack += [
                (a[i : i + _CHUNK_PAIRS], b[i : i + _CHUNK_PAIRS])
                for i in range(0, len(a), _CHUNK_PAIRS)
            ]


def _join_tries(
    budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for groups in (batch["members"] for batch in batches):
        sizes = groups.value_lengths().to_numpy()
        for rows in slice_by_size(sizes, _FOREST_LEAVES):
            keys = groups[rows].flatten().to_numpy()
            roots = np.arange(len(keys))
            for a, b in _TrieForest(keys.view(np.uint64), sizes[rows]).close_leaves(
                budget
            ):
                roots = min_component_labels(roots[a], roots[b], len(keys))[roots]
            non_roots = np.flatnonzero(roots != np.arange(len(keys)))
            yield pa.record_batch({"a": keys[non_roots], "b": keys[roots[non_roots]]})


def _split_mask(fixed_mask: int, blocks: int) -> list[int]:
    """Split the free bits round-robin into blocks and return one signed mask per block, combined with `fixed_mask`."""
    free_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if not fixed_mask & bit
    ]
    return [fixed_mask + sum(free_bits[block::blocks]) for block in range(blocks)]


def _split_into_bounded_groups(
    fingerprints: DataFrame, budget: int
) -> Iterator[DataFrame]:
    """Assign fingerprints to groups of bounded size, such that any two within `budget` bits share a group."""
    members, masks = fingerprints.select(
        "fingerprint", lit(0).cast("bigint").alias("fixed")
    ), [0]
    # A group above this size has more than `budget` free bits, so it can always be split.
    max_group_size = max(TRIE_LEAVES, 1 << budget)
    while True:
        splits_json = lit(
            json.dumps({mask: _split_mask(mask, budget + 1) for mask in masks})
        )
        child_masks = from_json(splits_json, "map<string, array<bigint>>")[
            col("fixed").cast("string")
        ]
        members = members.select("fingerprint", explode(child_masks).alias("fixed"))
        members = members.withColumn(
            "prefix", col("fingerprint").bitwiseAND(col("fixed"))
        )
        sizes = members.groupBy(*_GROUP).agg(count("*").alias("n"))
        oversized = Lookup(
            compact_partitions(sizes.where(col("n") > max_group_size)),
            _GROUP,
            "n",
            masks=collect_set("fixed"),
        )
        if not (masks := oversized.totals["masks"]):
            yield members
            return
        members_with_size = scratch_table(
            oversized.attach(members, keep_unmatched=True)
        )
        yield members_with_size.where(col("n").isNull()).drop("n")
        members = members_with_size.where(col("n").isNotNull())


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` whose connected components link distinct ``fingerprint`` values within `max_distance`.

    Instead of every matching pair, each trie emits one edge per matched leaf, to its component's representative.
    """
    if not 0 <= max_distance <= 15:
        raise ValueError("max_distance must be from 0 to 15 bits")
    members = spread(
        reduce(
            DataFrame.unionByName,
            _split_into_bounded_groups(fingerprints, max_distance),
        ),
        *_GROUP,
    )
    groups = members.groupBy(*_GROUP).agg(
        sort_array(collect_list("fingerprint")).alias("members")
    )
    candidate_groups = groups.where(size("members") > 1).select("members")
    return candidate_groups.mapInArrow(
        partial(_join_tries, max_distance), "a bigint, b bigint"
    )
