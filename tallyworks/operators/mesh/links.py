"""Joins and aggregations over element-to-node connectivity.

A *corner* is one entry of an element's ``node_list``. Per-node sums are aggregated before the join
with the node table. When corners are joined to nodes directly, both sides come straight from a
scan, which lets Spark split the skewed partition of a node referenced by very many elements.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    lit,
    min_by,
    posexplode_outer,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyworks.functions.numeric import all_of, finite_or_null, is_finite, sum_of
from tallyworks.operators.ordered import Sequences, running_sum

NODE_KEY = ["mesh_id", "node_no"]
POSITION_COLUMNS = ["x", "y", "z"]
VELOCITY_COLUMNS = ["xd", "yd", "zd"]
CORNERS_PER_ELEMENT = 8


def explode_corners(elements: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return one row per corner with its 0-based ``slot``. Elements with none get one row with a null corner."""
    return elements.select(
        "mesh_id",
        "elem_id",
        *extra_columns,
        posexplode_outer("node_list").alias("slot", "node_no"),
    )


def _mass_share() -> Column:
    return try_divide(finite_or_null("mass"), array_size("node_list")).alias("share")


def gather_positions(elements: DataFrame, nodes: DataFrame) -> DataFrame:
    """Collect each element's node coordinates into ``xs``, ``ys`` and ``zs`` in list order, null where unknown."""
    positions = nodes.select(
        *NODE_KEY,
        struct(*(finite_or_null(axis).alias(axis) for axis in POSITION_COLUMNS)).alias(
            "at"
        ),
    )
    is_corner = col("slot").isNotNull()
    return (
        explode_corners(elements, col("node_list").isNotNull().alias("has_list"))
        .join(positions, NODE_KEY, "left")
        .groupBy("elem_id", "mesh_id", "has_list")
        .agg(
            sort_array(collect_list(when(is_corner, struct("slot", "at.*")))).alias(
                "found"
            ),
            count_if(is_corner & col("at").isNull()).alias("n_unresolved"),
        )
        .select(
            "elem_id",
            "mesh_id",
            *(
                when(col("has_list"), col(f"found.{axis}")).alias(f"{axis}s")
                for axis in POSITION_COLUMNS
            ),
            "n_unresolved",
        )
    )


def with_centres(elements: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace ``node_list`` with ``centre``, the mean corner position, or null unless all eight are finite."""
    extra_columns = elements.drop("mesh_id", "elem_id", "node_list").columns
    valid_nodes = nodes.where(all_of(map(is_finite, POSITION_COLUMNS))).select(
        *NODE_KEY, *POSITION_COLUMNS
    )
    is_complete = (count("*") == CORNERS_PER_ELEMENT) & (
        count("x") == CORNERS_PER_ELEMENT
    )

    def mean(axis: str) -> Column:
        """Average the corners in list order, so floating-point rounding does not depend on shuffle order."""
        return (
            sum_of(
                F.max(when(col("slot") == slot, col(axis)))
                for slot in range(CORNERS_PER_ELEMENT)
            )
            / CORNERS_PER_ELEMENT
        )

    return (
        explode_corners(elements, *extra_columns)
        .join(valid_nodes, NODE_KEY, "left")
        .groupBy("mesh_id", "elem_id", *extra_columns)
        .agg(
            when(
                is_complete,
                struct(*(mean(axis).alias(axis) for axis in POSITION_COLUMNS)),
            ).alias("centre")
        )
    )


def allocate_mass(elements: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``n_corners`` and ``nodal_mass`` to each node, splitting an element's mass equally among its corners."""
    node_totals = (
        explode_corners(elements, _mass_share())
        .groupBy(*NODE_KEY)
        .agg(count("*").alias("n_corners"), F.sum("share").alias("nodal_mass"))
    )
    return nodes.join(node_totals.hint("merge"), NODE_KEY, "left").fillna(
        0, ["n_corners", "nodal_mass"]
    )


def merge_border_nodes(elements: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the points where a mesh has duplicate nodes, summing mass and corner counts over the copies.

    Where the blocks of two processes meet, each numbers its own copy of the border nodes, so a single
    copy holds only part of the point's mass. A point is identified by its lowest ``node_no``.
    """
    return (
        allocate_mass(elements, nodes.where(all_of(map(is_finite, POSITION_COLUMNS))))
        .groupBy("mesh_id", *POSITION_COLUMNS)
        .agg(
            F.min("node_no").alias("node_no"),
            count("*").alias("n_copies"),
            F.sum("n_corners").alias("n_corners"),
            F.sum("nodal_mass").alias("nodal_mass"),
        )
        .where(col("n_copies") > 1)
        .select(*NODE_KEY, *POSITION_COLUMNS, "n_copies", "n_corners", "nodal_mass")
    )


def build_node_index(elements: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build an inverted index of each node's ``elem_ids`` and ``slots``, with their ``start_offset`` in the mesh."""
    corners_by_node = (
        explode_corners(elements)
        .where(col("node_no").isNotNull())
        .groupBy(*NODE_KEY)
        .agg(sort_array(collect_list(struct("elem_id", "slot"))).alias("touching"))
    )
    indexed = nodes.join(corners_by_node.hint("merge"), NODE_KEY, "left").select(
        *NODE_KEY,
        coalesce("touching.elem_id", array()).alias("elem_ids"),
        coalesce("touching.slot", array()).alias("slots"),
    )
    ordered_nodes = Sequences.by_position(indexed, ["mesh_id"], "node_no")
    return ordered_nodes.with_columns(
        start_offset=running_sum(size("slots"), include_own=False)
    ).rows


def audit_links(elements: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count, per mesh, elements, nodes, elements with each kind of invalid node list, and unused nodes."""
    node_refs = array_compact("node_list")
    corners = explode_corners(elements).where(col("slot").isNotNull())
    dangling = (
        corners.join(nodes, NODE_KEY, "left_anti")
        .select("mesh_id", "elem_id")
        .distinct()
    )
    unused = nodes.join(
        corners.select(*NODE_KEY).distinct().hint("merge"), NODE_KEY, "left_anti"
    )
    flags = elements.select(
        "mesh_id",
        lit(True).alias("n_elements"),
        (~array_size("node_list").eqNullSafe(CORNERS_PER_ELEMENT)).alias(
            "n_wrong_length"
        ),
        (size(array_distinct(node_refs)) < size(node_refs)).alias("n_repeating"),
    )
    for name, df in {
        "n_nodes": nodes,
        "n_dangling": dangling,
        "n_unused_nodes": unused,
    }.items():
        flags = flags.unionByName(
            df.select("mesh_id", lit(True).alias(name)), allowMissingColumns=True
        )
    count_columns = (
        "n_elements",
        "n_nodes",
        "n_wrong_length",
        "n_repeating",
        "n_dangling",
        "n_unused_nodes",
    )
    return flags.groupBy("mesh_id").agg(
        *(count_if(name).alias(name) for name in count_columns)
    )


def totals(elements: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sum, per mesh, the elements' mass and internal energy and the nodes' mass and kinetic energy."""
    mass = finite_or_null("mass")
    speed_squared = sum_of(
        finite_or_null(axis) * col(axis) for axis in VELOCITY_COLUMNS
    )
    element_values = elements.select(
        "mesh_id",
        mass.alias("total_mass"),
        (mass * finite_or_null("energy")).alias("internal_energy"),
    )
    node_values = (
        allocate_mass(elements, nodes)
        .where(col("n_corners") > 0)
        .select(
            "mesh_id",
            "nodal_mass",
            (col("nodal_mass") * speed_squared / 2).alias("kinetic_energy"),
        )
    )
    sum_columns = ("total_mass", "nodal_mass", "internal_energy", "kinetic_energy")
    return (
        element_values.unionByName(node_values, allowMissingColumns=True)
        .groupBy("mesh_id")
        .agg(*(coalesce(F.sum(name), lit(0.0)).alias(name) for name in sum_columns))
    )


def radial_profile(
    elements: DataFrame, nodes: DataFrame, shell_width: float = 0.05
) -> DataFrame:
    """Aggregate pressure by spherical shell around the origin, binning each element by its centre."""
    valid_elements = elements.where(is_finite("pressure")).select(
        "mesh_id", "elem_id", "node_list", "pressure"
    )
    radius = sqrt(
        sum_of(col("centre")[axis] * col("centre")[axis] for axis in POSITION_COLUMNS)
    )
    return (
        with_centres(valid_elements, nodes)
        .where(col("centre").isNotNull())
        .groupBy("mesh_id", floor(radius / shell_width).alias("shell_no"))
        .agg(
            count("*").alias("n_elements"),
            avg(radius).alias("mean_radius"),
            avg("pressure").alias("mean_pressure"),
            F.max("pressure").alias("max_pressure"),
            min_by("elem_id", struct(-col("pressure"), "elem_id")).alias(
                "peak_elem_id"
            ),
        )
    )
