"""Jobs that process the meshes in ``mesh_elements`` and ``mesh_nodes``, and meshes stored as per-process blocks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.operators.mesh import (
    blocks,
    distance,
    grid,
    limits,
    links,
    shapes,
    splitting,
)
from tallyworks.sources.scratch import new_scratch_path
from tallyworks.sources.store import REPLACE, Store, TableSpec
from tallyworks.sources.tables import SCHEMAS, load_table

MESH_TABLES = {
    "dumps": TableSpec("sim_id bigint, cycle_no bigint", blocks.DUMP_KEY),
    "points": TableSpec(
        "sim_id bigint, cycle_no bigint, point_no bigint, ix int, iy int, iz int, n_copies bigint, owner_rank bigint, "
        "x double, y double, z double, xd double, yd double, zd double, max_gap double",
        blocks.DUMP_KEY,
        owner="dumps",
    ),
    "elements": TableSpec(SCHEMAS["block_elements"], blocks.DUMP_KEY, owner="dumps"),
    "rejected_elements": TableSpec(
        SCHEMAS["block_elements"], blocks.DUMP_KEY, owner="dumps"
    ),
}

_CELL_VALUES = (
    "elem_no bigint, elem_id bigint, ix int, iy int, iz int, mass double, energy double, pressure double, "
    "viscosity double, rel_volume double, volume_rate double"
)


def _block_table(columns: str) -> TableSpec:
    return TableSpec(
        f"mesh_id bigint, rank_no bigint, {columns}", ["mesh_id"], owner="meshes"
    )


BLOCK_TABLES = {
    "meshes": TableSpec("mesh_id bigint, n_processes bigint", ["mesh_id"]),
    "elements": _block_table(
        f"{_CELL_VALUES}, local_nodes array<bigint>, ghost_ranks array<bigint>"
    ),
    "nodes": _block_table(
        "local_no bigint, node_no bigint, x double, y double, z double, xd double, yd double, zd double"
    ),
    "ghost_cells": _block_table(f"owner_rank bigint, {_CELL_VALUES}"),
}
SHAPE_TABLES = {
    "collapsed_cells": TableSpec(
        "sim_id bigint, cycle_no bigint, rank_no bigint, elem_no bigint, volume double",
        REPLACE,
    )
}


def _load_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "mesh_elements")


def _load_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "mesh_nodes")


def gather_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each element's node list to coordinates, preserving node order."""
    return links.gather_positions(
        _load_elements(spark, data_dir), _load_nodes(spark, data_dir)
    )


def allocate_to_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each element's mass equally among its nodes and sum the contributions per node."""
    return links.allocate_mass(
        _load_elements(spark, data_dir),
        _load_nodes(spark, data_dir).select(*links.NODE_KEY),
    )


def border_nodal_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the nodal mass of each boundary point across its copies on neighboring processes."""
    return links.merge_border_nodes(
        _load_elements(spark, data_dir), _load_nodes(spark, data_dir)
    )


def node_element_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each node to the elements and corners that reference it."""
    return links.build_node_index(
        _load_elements(spark, data_dir), _load_nodes(spark, data_dir)
    )


def mesh_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count element-to-node connectivity errors per mesh."""
    return links.audit_links(
        _load_elements(spark, data_dir), _load_nodes(spark, data_dir)
    )


def mesh_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mesh's total mass and energy for conservation checks."""
    return links.totals(_load_elements(spark, data_dir), _load_nodes(spark, data_dir))


def mesh_radial_profile(
    spark: SparkSession, data_dir: str, shell_width: float = 0.05
) -> DataFrame:
    """Aggregate pressure by distance from the origin to locate each mesh's pressure front."""
    return links.radial_profile(
        _load_elements(spark, data_dir), _load_nodes(spark, data_dir), shell_width
    )


def grid_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the pressures of each cell's six neighbors, applying boundary conditions at the edges."""
    return grid.neighbour_pressures(_load_elements(spark, data_dir))


def mesh_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pressure gradient along each grid axis using central differences."""
    return grid.pressure_gradient(
        _load_elements(spark, data_dir), _load_nodes(spark, data_dir)
    )


def mesh_pressure_regions(
    spark: SparkSession, data_dir: str, share: float = 0.5
) -> DataFrame:
    """Find the connected components of high-pressure cells in each mesh."""
    return grid.pressure_regions(_load_elements(spark, data_dir), share)


def mesh_front_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's hop count to the nearest cell with positive pressure, routing around holes."""
    return distance.front_distance(_load_elements(spark, data_dir))


def limiting_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mesh's time step limit and the element that determines it."""
    return limits.time_step_limits(_load_elements(spark, data_dir))


def bounds_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the violation count and first violating element for each mesh and range check."""
    return limits.audit_bounds(_load_elements(spark, data_dir))


def _load_blocks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "block_elements"), load_table(
        spark, data_dir, "block_nodes"
    )


def assemble_mesh_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge per-process blocks into one mesh and report discrepancies between copies of boundary nodes.

    Writes the deduplicated ``points``, the ``elements`` with their node lists mapped to point numbers,
    and the ``rejected_elements`` whose lists don't resolve to eight nodes to the store at `output`.
    Reassembling a dump replaces its rows in all of these tables. Returns the point positions.
    """
    store = Store(spark, output or new_scratch_path(spark, "meshes"), MESH_TABLES)
    store.commit(blocks.assemble_mesh(*_load_blocks(spark, data_dir)))
    return store.read("points").drop(*links.VELOCITY_COLUMNS)


def mesh_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each simulation's mass and energy across saved steps, distinguishing drift from incomplete dumps."""
    return blocks.check_conservation(*_load_blocks(spark, data_dir))


def mesh_deformation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute every cell's volume, thickness and compression at each saved step.

    Collapsed or inverted cells do not fail the job. They are written to the ``collapsed_cells`` table
    in `output`, overwriting its previous contents.
    """
    cells = shapes.compute_deformation(*_load_blocks(spark, data_dir))
    store = Store(spark, output or new_scratch_path(spark, "shapes"), SHAPE_TABLES)
    store.commit({"collapsed_cells": cells.where(col("volume") <= 0)})
    return cells


def split_mesh_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None, processes: int = 8
) -> DataFrame:
    """Partition each mesh into one block per process, with local numbering and the required ghost cells.

    `processes` must be a perfect cube. Writes each block's ``elements``, its copies of their ``nodes`` and
    its ``ghost_cells`` to the store at `output`; splitting a mesh again replaces its rows in all of these
    tables. Returns each element's block assignment.
    """
    store = Store(spark, output or new_scratch_path(spark, "blocks"), BLOCK_TABLES)
    store.commit(
        splitting.split(
            _load_elements(spark, data_dir), _load_nodes(spark, data_dir), processes
        )
    )
    return store.read("elements").select(
        "elem_id", *splitting.BLOCK_KEY, "elem_no", "local_nodes", "ghost_ranks"
    )
