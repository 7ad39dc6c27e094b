"""Operators on meshes saved in blocks, one per process, at multiple time steps.

A *dump* is one saved time step of a simulation. Node numbers are local to each process, so a point
on the boundary between blocks is duplicated in each of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tallyworks.functions.numeric import all_of, is_finite, sum_of
from tallyworks.operators.lookup import Lookup
from tallyworks.operators.mesh.links import (
    CORNERS_PER_ELEMENT,
    POSITION_COLUMNS,
    VELOCITY_COLUMNS,
)
from tallyworks.operators.ordered import Sequences, row_number
from tallyworks.sources.scratch import checkpoint

DUMP_KEY = ["sim_id", "cycle_no"]
GRID_INDICES = ["ix", "iy", "iz"]
NODE_KEY = [*DUMP_KEY, "rank_no", "node_no"]
ELEMENT_KEY = [*DUMP_KEY, "rank_no", "elem_no"]


def deduplicate_points(nodes: DataFrame) -> DataFrame:
    """Return one row per dump and grid position with its ``copies``, numbered from 0 by ``iz``, ``iy``, ``ix``.

    Among copies with a finite position, the one with the highest rank and node number owns the point and
    supplies its position and velocity. ``max_gap`` is the largest spread of those copies along any axis.
    """
    is_valid = all_of(map(is_finite, POSITION_COLUMNS))
    copy_key = struct("rank_no", "node_no")
    valid_coords = [when(is_valid, col(axis)) for axis in POSITION_COLUMNS]
    owner = max_by(
        struct(
            col("rank_no").alias("owner_rank"), *POSITION_COLUMNS, *VELOCITY_COLUMNS
        ),
        when(is_valid, copy_key),
    )
    points = nodes.groupBy(*DUMP_KEY, *GRID_INDICES).agg(
        collect_set(copy_key).alias("copies"),
        owner.alias("owner"),
        greatest(*(F.max(coord) - F.min(coord) for coord in valid_coords)).alias(
            "max_gap"
        ),
    )
    numbered = (
        Sequences.by_range(points, DUMP_KEY, GRID_INDICES[::-1])
        .with_columns(number=row_number())
        .rows
    )
    n_copies = size("copies").cast("bigint").alias("n_copies")
    point_no = (col("number") - 1).alias("point_no")
    return numbered.select(
        *DUMP_KEY, point_no, *GRID_INDICES, n_copies, "owner.*", "max_gap", "copies"
    )


def explode_complete_corners(elements: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode eight-entry node lists into one row per ``slot``. Other elements get one row with a null corner."""
    complete_list = when(
        array_size("node_list") == CORNERS_PER_ELEMENT, col("node_list")
    )
    return elements.select(
        *ELEMENT_KEY,
        *extra_columns,
        posexplode_outer(complete_list).alias("slot", "node_no"),
    )


def assemble_mesh(elements: DataFrame, nodes: DataFrame) -> dict[str, DataFrame]:
    """Merge blocks into ``dumps``, ``points``, ``elements`` referencing those points, and ``rejected_elements``."""
    points = checkpoint(deduplicate_points(nodes))
    node_to_point = points.select(*DUMP_KEY, "point_no", inline("copies"))
    resolved_corner = when(col("point_no").isNotNull(), struct("slot", "point_no"))
    remapped = checkpoint(
        explode_complete_corners(elements, "node_list", "mass", "energy")
        .join(node_to_point, NODE_KEY, "left")
        .groupBy(*elements.columns)
        .agg(sort_array(collect_set(resolved_corner))["point_no"].alias("point_list"))
    )
    is_complete = size("point_list") == CORNERS_PER_ELEMENT
    return {
        "dumps": points.select(*DUMP_KEY).union(remapped.select(*DUMP_KEY)).distinct(),
        "points": points.drop("copies"),
        "elements": remapped.where(is_complete)
        .withColumn("node_list", col("point_list"))
        .drop("point_list"),
        "rejected_elements": remapped.where(~is_complete).drop("point_list"),
    }


def _valid_elements(elements: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``mass`` and total ``energy`` for elements whose mass, energy and eight node velocities are finite."""
    specific_kinetic_energy = (
        sum_of(col(name) * col(name) for name in VELOCITY_COLUMNS) / 2
    )
    valid_nodes = nodes.where(all_of(map(is_finite, VELOCITY_COLUMNS))).select(
        *NODE_KEY, specific_kinetic_energy.alias("motion")
    )
    # Taking one value per slot deduplicates resent elements and nodes; a missing node makes the sum null.
    slot_energies = (
        F.max(when(col("slot") == slot, col("motion")))
        for slot in range(CORNERS_PER_ELEMENT)
    )
    return (
        explode_complete_corners(
            elements.where(is_finite("mass") & is_finite("energy")), "mass", "energy"
        )
        .join(valid_nodes, NODE_KEY)
        .groupBy(*ELEMENT_KEY, "mass", "energy")
        .agg((sum_of(slot_energies) / CORNERS_PER_ELEMENT).alias("motion"))
        .where(col("motion").isNotNull())
        .select(
            *DUMP_KEY,
            "mass",
            (col("mass") * (col("energy") + col("motion"))).alias("energy"),
        )
    )


def check_conservation(elements: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each dump's total mass and energy, and their ratios to the simulation's first complete dump.

    A dump is complete if it has a valid element for every cell the simulation ever saved. Only complete
    dumps get ratios, so missing rows are never mistaken for drift.
    """
    dump_keys = elements.select(*DUMP_KEY).union(nodes.select(*DUMP_KEY))
    totals = (
        coalesce(F.sum(name), lit(0.0)).alias(f"total_{name}")
        for name in ("mass", "energy")
    )
    dumps = checkpoint(
        _valid_elements(elements, nodes)
        .unionByName(dump_keys, allowMissingColumns=True)
        .groupBy(*DUMP_KEY)
        .agg(count("mass").alias("n_sound"), *totals)
    )
    cell_counts = elements.groupBy("sim_id").agg(
        count_distinct("rank_no", "elem_no").alias("n_cells")
    )
    # The baseline is the earliest dump with the most valid elements, which is complete if any dump is.
    baseline = min_by(
        struct("total_mass", "total_energy"), struct(-col("n_sound"), "cycle_no")
    )
    baselines = dumps.groupBy("sim_id").agg(
        baseline.alias("base"), count("*").alias("n_dumps")
    )
    simulations = Lookup(
        baselines.join(cell_counts, "sim_id", "left").fillna(0, "n_cells"),
        ["sim_id"],
        "n_dumps",
    )
    is_complete = col("n_sound") == col("n_cells")

    def ratio_to_baseline(name: str) -> Column:
        return when(
            is_complete, try_divide(f"total_{name}", f"base.total_{name}")
        ).alias(f"{name}_ratio")

    return simulations.attach(dumps).select(
        *DUMP_KEY,
        "n_sound",
        is_complete.alias("complete"),
        "total_mass",
        "total_energy",
        ratio_to_baseline("mass"),
        ratio_to_baseline("energy"),
    )
