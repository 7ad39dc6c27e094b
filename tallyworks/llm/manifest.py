"""A Merkle manifest of a corpus: a root hash that commits to every document, plus the tree below it.

Every row is a leaf. Each source's leaves are sorted by id, and each group of `FAN_OUT` nodes is hashed into
a parent until only the source's *subroot* remains. The subroots, sorted by source, are reduced to the *root*
in the same way. Hashes are SHA-256 in lower-case hex, and are concatenated as hex strings.

A node's coordinates are its ``tree``, ``level`` and ``index``. The per-source trees are numbered from 0,
and their subroots form the lowest level of the tree `TOP`. No single hash covers more than one group of nodes.
"""

import json
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
    when,
)

from tallyworks.functions.numeric import integer_divide
from tallyworks.llm.rows import doc_id
from tallyworks.operators.lookup import Lookup
from tallyworks.operators.ordered import with_global_row_number
from tallyworks.partitions import compact_partitions
from tallyworks.sources import files
from tallyworks.sources.scratch import scratch_table
from tallyworks.sources.tables import write_table

FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOP = -1
COORDINATES = ["tree", "level", "index"]

_HEADER = "header.json"
_TABLES = {
    "leaves": "doc_id bigint, source string, leaf string, tree bigint, index bigint, width bigint",
    "interiors": "tree bigint, level int, index bigint, digest string",
}


class Manifest(NamedTuple):
    """A saved manifest. `root` is None for an empty corpus.

    `leaves` has each document's ``doc_id``, ``source`` and ``leaf``, its ``tree`` and ``index``, and the
    ``width`` of that tree in leaves. `interiors` has the coordinates and ``digest`` of all other nodes.
    """

    leaves: DataFrame
    interiors: DataFrame
    root: str | None
    n_sources: int
    fields: Sequence[str]

    @property
    def nodes(self) -> DataFrame:
        """The coordinates and ``digest`` of every node, including the leaves."""
        return _leaves_to_nodes(self.leaves).drop("width").unionByName(self.interiors)


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row's fields, encoding each as ``-`` if null and otherwise as ``<UTF-8 byte length>:<text>``."""
    values = (col(name).cast("string") for name in fields)
    encoded = (
        coalesce(concat(octet_length(value).cast("string"), lit(":"), value), lit("-"))
        for value in values
    )
    return sha2(concat(*encoded), 256)


def _leaves_to_nodes(leaves: DataFrame) -> DataFrame:
    return leaves.select(
        "tree", lit(0).alias("level"), "index", "width", col("leaf").alias("digest")
    )


def _with_ancestors(nodes: DataFrame, widest: int) -> DataFrame:
    """Return the given bottom-level nodes and all their ancestors. ``width`` is the node count of a node's level."""
    levels = [nodes]
    digests = sort_array(collect_list(struct("index", "digest")))["digest"]
    while widest > 1:
        siblings = (
            levels[-1]
            .where(col("width") > 1)
            .groupBy(
                "tree",
                (col("level") + 1).alias("level"),
                integer_divide(col("index"), FAN_OUT).alias("index"),
                integer_divide(col("width") + (FAN_OUT - 1), FAN_OUT).alias("width"),
            )
        )
        levels.append(
            scratch_table(
                compact_partitions(
                    siblings.agg(sha2(array_join(digests, ""), 256).alias("digest"))
                )
            )
        )
        widest = -(-widest // FAN_OUT)
    return reduce(DataFrame.unionByName, levels)


def write_manifest(
    docs: DataFrame, folder: str, fields: Sequence[str] = FIELDS
) -> Manifest:
    """Hash the `fields` of every row and write the manifest to `folder`. `docs` must also have a ``source`` column.

    Texts are read once, hashed in full regardless of length, and never shuffled. Null and empty values hash
    differently in every field. The null source sorts first, followed by the others in UTF-8 byte order. Null
    ids also sort first, rows with the same id are ordered by hash, and each duplicate row gets its own leaf.
    There is no limit on the size or number of sources. Other columns are ignored.

    An existing manifest is never overwritten. The header is written last and acts as the commit marker.
    """
    spark = docs.sparkSession
    source = col("source").cast("string").alias("source")
    if any(files.exists(spark, f"{folder}/{name}") for name in (*_TABLES, _HEADER)):
        raise FileExistsError(f"{folder!r} already holds a manifest, or a part of one")
    # A unique tiebreaker lets the sort spread any number of duplicate rows across its range partitions.
    tiebreaker = monotonically_increasing_id().alias("copy")
    hashed = docs.select(source, doc_id(), leaf_hash(fields).alias("leaf"), tiebreaker)
    numbered = with_global_row_number(
        scratch_table(hashed), hashed.columns, "place"
    ).withColumn("origin", struct("source"))
    source_ranges = numbered.groupBy("origin").agg(
        F.min("place").alias("first"), count("*").alias("width")
    )
    trees = compact_partitions(
        with_global_row_number(source_ranges, ["origin"], "tree", start=0)
    )
    source_lookup = Lookup(
        trees, ["origin"], "width", widest=F.max("width"), count=count("*")
    )
    n_sources = source_lookup.totals["count"]
    index = (col("place") - col("first")).alias("index")

    indexed = source_lookup.attach(numbered).select(
        "doc_id", "source", "leaf", "tree", index, "width"
    )
    leaves = write_table(compact_partitions(indexed, shuffle=False), f"{folder}/leaves")
    source_nodes = _with_ancestors(
        _leaves_to_nodes(leaves), source_lookup.totals["widest"] or 0
    )
    subroots = source_nodes.where(col("width") == 1).withColumns(
        {
            "tree": lit(TOP).cast("bigint"),
            "level": lit(0),
            "index": col("tree"),
            "width": lit(n_sources),
        }
    )
    top_nodes = _with_ancestors(subroots, n_sources)
    interiors = source_nodes.where((col("level") > 0) & (col("width") > 1)).unionByName(
        top_nodes
    )
    write_table(compact_partitions(interiors.drop("width")), f"{folder}/interiors")
    (root,) = top_nodes.where(col("width") == 1).agg(F.max("digest")).first()
    header = {"root": root, "n_sources": n_sources, "fields": list(fields)}
    files.write_marker(spark, f"{folder}/{_HEADER}", json.dumps(header))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Read the manifest that `write_manifest` committed to `folder`."""
    header = files.read_marker(spark, f"{folder}/{_HEADER}")
    if not header:
        raise FileNotFoundError(f"no finished manifest in {folder!r}")
    tables = (
        spark.read.schema(schema).parquet(files.literal(f"{folder}/{name}"))
        for name, schema in _TABLES.items()
    )
    return Manifest(*tables, **json.loads(header))


def differences(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return the ids where a copy of the corpus differs from the manifest. Proofs alone can't detect a missing row.

    Each ``doc_id`` has its row count in the manifest (``n_listed``), its row count in the copy (``n_found``), and
    the number of rows that match one-to-one (``n_intact``). ``problem`` is ``unlisted`` if the id is not in the
    manifest, ``missing`` or ``surplus`` if the copy only lost or only gained rows for it, and ``altered`` otherwise.

    Texts of any length are hashed in full, and only per-hash counts are shuffled. A null id is treated like any
    other id, and other columns are ignored. An identical copy returns no rows, regardless of row order.
    """
    n_listed = col("n_listed")
    n_found = col("n_found")
    n_intact = col("n_intact")
    expected = manifest.leaves.select("doc_id", "leaf", lit(True).alias("is_listed"))
    actual = docs.select(
        doc_id(),
        leaf_hash(manifest.fields).alias("leaf"),
        lit(False).alias("is_listed"),
    )
    problem = (
        when(n_listed == 0, "unlisted")
        .when(n_intact == n_found, "missing")
        .when(n_intact == n_listed, "surplus")
    )
    return (
        expected.unionByName(actual)
        .groupBy("doc_id", "leaf")
        .agg(
            count_if("is_listed").alias("n_listed"),
            count_if(~col("is_listed")).alias("n_found"),
        )
        .withColumn("n_intact", least(n_listed, n_found))
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in ("n_listed", "n_found", "n_intact")))
        .where(n_intact < greatest(n_listed, n_found))
        .withColumn("problem", problem.otherwise("altered"))
    )
