"""Connected components by iterative graph contraction.

Each task merges the edges in its partition into local components. Local components that share a
node form a smaller graph, which is contracted recursively. Each is represented by a random member,
so the graph shrinks by a constant factor per level regardless of path length (Boegeholz, Brand
and Todor, 2020).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    size,
    when,
)

from tallyworks.operators.lookup import Lookup
from tallyworks.partitions import compact_partitions
from tallyworks.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    scratch_table,
)

# Approximate number of edges that a task contracts at a time.
CHUNK_EDGES = 1 << 20


def min_component_labels(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """Label each of `count` nodes with the smallest node in its component, given the edges ``(a, b)``."""
    parent = np.arange(count)
    while (is_unmerged := parent[a] != parent[b]).any():
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def _contract_chunk(edges: pd.DataFrame, level: int) -> pd.DataFrame:
    """Return each node's local ``root``, chosen by a hash salted with `level`. ``at_home`` flags edge sources."""
    nodes, codes = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    permutation = np.argsort(
        pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(level))
    )
    a, b = np.argsort(permutation)[codes].reshape(2, -1)
    nodes = nodes[permutation]
    roots = nodes[min_component_labels(a, b, len(nodes))]
    return pd.DataFrame(
        {
            "node": nodes,
            "root": roots,
            "at_home": np.bincount(a, minlength=len(nodes)) > 0,
        }
    )


def _contract_partition(
    level: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= CHUNK_EDGES:
            yield _contract_chunk(pd.concat(chunk), level)
            chunk = []
    if chunk:
        yield _contract_chunk(pd.concat(chunk), level)


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Label every ``node`` of the edges ``(a, b)`` with a representative node of its ``component``.

    The first contraction uses the input partitioning, so callers should co-locate related edges
    where they can. A self-loop keeps an isolated node in the result.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    schema = f"node {node_type}, root {node_type}, at_home boolean"
    root = col("root")
    contracted = edges.select("a", "b").mapInPandas(
        partial(_contract_partition, level), schema
    )
    # Checkpoint because a retried task may chunk its edges differently, and roots from two attempts must not mix.
    local_roots = checkpoint(compact_partitions(contracted, shuffle=False))
    roots = local_roots.groupBy("node").agg(
        coalesce(F.min(when(col("at_home"), root)), F.min(root)).alias("root"),
        collect_set(root).alias("roots"),
    )
    nodes, metrics = checkpoint_with_metrics(
        compact_partitions(roots), shared=count_if(size("roots") > 1)
    )
    if not metrics["shared"]:
        return nodes.select("node", root.alias("component"))
    root_edges = nodes.select(root.alias("a"), explode("roots").alias("b")).where(
        col("a") != col("b")
    )
    symmetric_edges = scratch_table(
        compact_partitions(root_edges.union(root_edges.select("b", "a")).distinct())
    )
    # Range partitioning co-locates a node's edges but still splits those of a high-degree node.
    root_components = connected_components(
        symmetric_edges.repartitionByRange("a", "b").sortWithinPartitions("a"),
        level + 1,
    )
    sizes = nodes.groupBy("root").count()
    labels = Lookup(
        root_components.withColumnRenamed("node", "root").join(sizes, "root"),
        ["root"],
        "count",
    )
    return labels.attach(nodes.select("node", "root"), keep_unmatched=True).select(
        "node", coalesce("component", root).alias("component")
    )
