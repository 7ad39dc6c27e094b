"""Generate inclusion proofs for a Merkle manifest using Octopus multiproofs (Aumasson and Endignoux, 2018).

Adjacent leaves share nearly all of their paths, so the leaves to prove are range-partitioned. Each partition

1. lists the minimal set of nodes that its proofs need and that can't be derived from its own leaves,
2. fetches those nodes in a single join, regardless of the tree height,
3. hashes each internal node on its paths once, and
4. expands the multiproof into an individual proof per leaf.

A partition of consecutive leaves fetches at most 30 nodes per level, and proofs are never shuffled.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from tallyworks.functions.numeric import integer_divide
from tallyworks.llm.manifest import COORDINATES, FAN_OUT, TOP, Manifest, leaf_hash
from tallyworks.llm.rows import doc_id
from tallyworks.operators.lookup import HotKeyLookup, Lookup
from tallyworks.partitions import compact_partitions, sort_into_range_partitions, spread
from tallyworks.sources.scratch import scratch_table

# Maximum leaves per partition. A partition's proofs take about this many kilobytes per tree level.
PARTITION_LEAVES = 2048

_PLACE = ["tree", "index", "width"]
_DIGEST_CHARS = 64
_PROOF = "subroot string, proof array<struct<left string, right string>>"
_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])

Node = tuple[int, int, int]


def _canonical_node(tree: int, level: int, index: int, width: int) -> Node:
    """Return a node's canonical coordinates. A source tree's root (its subroot) is addressed as a top-tree leaf."""
    return (TOP, 0, tree) if width == 1 and tree != TOP else (tree, level, index)


class MerkleMultiproof:
    """The union of the leaf-to-root paths for a set of leaves, each given as (tree, index, tree width)."""

    def __init__(self, places: Iterable[tuple[int, int, int]], n_sources: int):
        self.leaves = []
        indices_by_tree = defaultdict(set)
        for tree, index, width in places:
            self.leaves.append(_canonical_node(tree, 0, index, width))
            indices_by_tree[tree, width].add(index)
        indices_by_tree[TOP, n_sources] = {tree for tree, _ in indices_by_tree}
        # Maps each internal node on a path to its children, in bottom-up order.
        self._runs: dict[Node, list[Node]] = {}
        for (tree, width), indices in indices_by_tree.items():
            self._climb(tree, indices, width)
        self._on_path = {*self.leaves, *self._runs}

    def _climb(self, tree: int, indices: set[int], width: int) -> None:
        level = 0
        while width > 1:
            indices, parent_width = {index // FAN_OUT for index in indices}, -(
                -width // FAN_OUT
            )
            for parent in indices:
                child_indices = range(
                    parent * FAN_OUT, min((parent + 1) * FAN_OUT, width)
                )
                self._runs[_canonical_node(tree, level + 1, parent, parent_width)] = [
                    (tree, level, index) for index in child_indices
                ]
            level, width = level + 1, parent_width

    def missing(self) -> list[Node]:
        """Return the off-path sibling nodes. All are required, and none can be derived from the leaves or the others."""
        return [
            child
            for children in self._runs.values()
            for child in children
            if child not in self._on_path
        ]

    def expand(self, digests: dict[Node, str]) -> list[list[tuple[str, str]]]:
        """Return each leaf's proof from the leaf and `missing` node digests. Adds internal nodes to `digests` in place."""
        preimages = {}
        for parent, children in self._runs.items():
            preimages[parent] = "".join(digests[child] for child in children)
            digests[parent] = hashlib.sha256(preimages[parent].encode()).hexdigest()
        proofs = defaultdict(list)
        for parent, children in reversed(self._runs.items()):
            for start, child in zip(
                range(0, len(preimages[parent]), _DIGEST_CHARS), children
            ):
                if child in self._on_path:
                    proofs[child] = [
                        (
                            preimages[parent][:start],
                            preimages[parent][start + _DIGEST_CHARS :],
                        ),
                        *proofs[parent],
                    ]
        return [proofs[leaf] for leaf in self.leaves]


def _iter_tuples(table: pa.Table, column_names: list[str]) -> Iterable[tuple]:
    return zip(*(table[name].to_numpy().tolist() for name in column_names))


def _requests(n_sources: int, leaves: pa.Table) -> pa.Table:
    missing_nodes = MerkleMultiproof(_iter_tuples(leaves, _PLACE), n_sources).missing()
    columns = {
        name: pa.array([node[i] for node in missing_nodes], pa.int64())
        for i, name in enumerate(COORDINATES)
    }
    return pa.table(
        {
            "_partition": pa.repeat(leaves["_partition"][0], len(missing_nodes)),
            **columns,
        }
    )


def _append_proofs(n_sources: int, leaves: pa.Table, siblings: pa.Table) -> pa.Table:
    multiproof = MerkleMultiproof(_iter_tuples(leaves, _PLACE), n_sources)
    digests = dict(zip(multiproof.leaves, leaves["leaf"].to_pylist()))
    digests.update(
        zip(_iter_tuples(siblings, COORDINATES), siblings["digest"].to_pylist())
    )
    proofs = pa.array(multiproof.expand(digests), pa.list_(_STEP))
    subroots = pa.array(
        [digests[TOP, 0, tree] for (tree,) in _iter_tuples(leaves, ["tree"])],
        pa.string(),
    )
    return leaves.append_column("subroot", subroots).append_column("proof", proofs)


def with_inclusion_proofs(
    manifest: Manifest, leaves: DataFrame | None = None
) -> DataFrame:
    """Add ``subroot`` and ``proof`` columns to the manifest's leaves, or to any subset of them, duplicates allowed.

    A proof has one step per level from the leaf up to the root. Each step holds the concatenated sibling
    digests to the ``left`` and to the ``right`` of the path. A single-row corpus has an empty proof.
    """
    sorted_df = sort_into_range_partitions(
        (manifest.leaves if leaves is None else leaves).withColumn(
            "_partition", spark_partition_id()
        ),
        ["tree", "index", "_partition"],
    )
    # Range boundaries come from sampling, so materialize the partitions before fetching nodes for them.
    partitioned_df = scratch_table(
        sorted_df.withColumn(
            "_partition",
            integer_divide(monotonically_increasing_id(), PARTITION_LEAVES),
        )
    )
    n_sources = manifest.n_sources

    def build_requests(partition_leaves: pa.Table) -> pa.Table:
        return _requests(n_sources, partition_leaves)

    def build_proofs(partition_leaves: pa.Table, siblings: pa.Table) -> pa.Table:
        return _append_proofs(n_sources, partition_leaves, siblings)

    grouped_positions = spread(
        partitioned_df.select("_partition", *_PLACE), "_partition"
    ).groupBy("_partition")
    request_schema = ", ".join(
        f"{name} bigint" for name in ("_partition", *COORDINATES)
    )
    requests_df = scratch_table(
        compact_partitions(
            grouped_positions.applyInArrow(build_requests, request_schema)
        )
    )
    # Every partition requests the nodes near the root, which makes them hot keys.
    request_counts_df = requests_df.groupBy(*COORDINATES).count()
    node_lookup = Lookup(
        compact_partitions(request_counts_df.join(manifest.nodes, COORDINATES)),
        COORDINATES,
        "count",
    )
    grouped_siblings = spread(
        node_lookup.attach(requests_df).drop("count"), "_partition"
    ).groupBy("_partition")
    output_schema = StructType([*partitioned_df.schema, *StructType.fromDDL(_PROOF)])
    cogrouped = (
        spread(partitioned_df, "_partition")
        .groupBy("_partition")
        .cogroup(grouped_siblings)
    )
    return cogrouped.applyInArrow(build_proofs, output_schema).drop("_partition")


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf hash and its proof, without reading the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["left"], acc, step["right"]), 256),
    )


def concat_sibling_digests(proof: Column) -> Column:
    """Concatenate a proof's digests into one string, level by level and left to right."""
    return array_join(
        transform(proof, lambda step: concat(step["left"], step["right"])), ""
    )


def _with_leaf_positions(claims_df: DataFrame, manifest: Manifest) -> DataFrame:
    """Add each row's leaf position as ``place``. For duplicate ids, use the leaf with the claimed hash, else the first."""
    first_position = F.min(struct(*_PLACE, "leaf"))
    leaves_df = manifest.leaves.withColumn("key", struct("doc_id"))
    id_lookup = HotKeyLookup(
        leaves_df.groupBy("key").agg(
            first_position.alias("place"), count("*").alias("n")
        ),
        ["key"],
        "n",
    )
    joined_df = id_lookup.attach(
        claims_df.withColumn("key", struct("doc_id")), keep_unmatched=True
    )
    if (id_lookup.totals["heaviest"] or 0) <= 1:
        return joined_df
    hashes_df = leaves_df.groupBy("key", col("leaf").alias("claimed")).agg(
        first_position.alias("match"), count("*").alias("m")
    )
    matched_df = HotKeyLookup(hashes_df, ["key", "claimed"], "m").attach(
        scratch_table(joined_df), keep_unmatched=True
    )
    return matched_df.withColumn("place", coalesce("match", "place"))


def verify_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify each row of a full or partial copy of the corpus against the manifest's root.

    Each output row has the ``doc_id``; the manifest's ``leaf``, ``subroot``, ``root`` and ``proof`` for
    that id; ``folded_root``, the root recomputed from the row's contents and that proof; and
    ``verified``, which is true if the two roots match.

    Texts of any length are hashed in full, and duplicate rows are checked individually. A null id is
    matched like any other id. A row whose id is missing from the manifest fails verification and has
    a null leaf and proof. Other columns are ignored, and an empty input returns no rows.
    """
    claims_df = scratch_table(
        docs.select(doc_id(), leaf_hash(manifest.fields).alias("claimed"))
    )
    positions_df = scratch_table(
        compact_partitions(
            _with_leaf_positions(claims_df, manifest).select(
                "doc_id", "claimed", "place.*"
            )
        )
    )
    in_manifest = col("leaf").isNotNull()
    root = lit(manifest.root).cast("string").alias("root")
    return (
        with_inclusion_proofs(manifest, positions_df.where(in_manifest))
        .unionByName(positions_df.where(~in_manifest), allowMissingColumns=True)
        .select(
            "doc_id",
            "leaf",
            "subroot",
            root,
            "proof",
            compute_root_from_proof(col("claimed"), col("proof")).alias("folded_root"),
        )
        .withColumn("verified", coalesce(col("folded_root") == col("root"), lit(False)))
    )
