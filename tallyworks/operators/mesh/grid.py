"""Operators on adjacent cells in a mesh's grid.

Meshes are partitioned into cubic tiles, each with a halo of the cells just across its faces. A tile
then holds all neighbours of its own cells, so one shuffle replaces six self-joins, and a mesh of any
size is distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    count,
    explode,
    inline,
    lead,
    lit,
    nvl2,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyworks.functions.numeric import (
    all_of,
    finite_or_null,
    is_positive,
    integer_divide,
    sum_of,
)
from tallyworks.operators.components import connected_components
from tallyworks.operators.lookup import Lookup
from tallyworks.operators.mesh.links import POSITION_COLUMNS, with_centres

TILE_SIDE = 32
PLACE = ["ix", "iy", "iz"]
TILE = ["mesh_id", "tile_x", "tile_y", "tile_z"]


def replicate_to_tiles(cells: DataFrame) -> DataFrame:
    """Emit each cell once for its own tile, flagged ``at_home``, and once for each tile it borders."""

    def tile_key(shifted_index: str | None = None, offset: int = 0) -> Column:
        indices = (
            col(index).cast("bigint") + (offset if index == shifted_index else 0)
            for index in PLACE
        )
        return struct(
            *(
                integer_divide(index, TILE_SIDE).alias(name)
                for index, name in zip(indices, TILE[1:])
            )
        )

    target_tiles = array_distinct(
        array(
            tile_key(),
            *(tile_key(index, offset) for index in PLACE for offset in (-1, 1)),
        )
    )
    return cells.select("*", inline(target_tiles)).withColumn(
        "at_home", struct(*TILE[1:]) == tile_key()
    )


def with_neighbours(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``x_low``, ``x_high`` ... ``z_high``: structs of the adjacent cells' columns, null if none."""
    cell = struct(*PLACE, *columns)
    neighbours = {}
    for axis, index in zip(POSITION_COLUMNS, PLACE):
        other_indices = [other for other in PLACE if other != index]
        window = Window.partitionBy(*TILE).orderBy(*other_indices, index)
        for side, step in (("low", -1), ("high", 1)):
            candidate = lead(cell, step).over(window)
            is_aligned = all_of(
                candidate[other] == col(other) for other in other_indices
            )
            neighbours[f"{axis}_{side}"] = when(
                is_aligned & (candidate[index] == col(index).cast("bigint") + step),
                candidate,
            )
    return (
        replicate_to_tiles(cells)
        .withColumns(neighbours)
        .where("at_home")
        .select(*cells.columns, *neighbours)
    )


def neighbour_pressures(elements: DataFrame) -> DataFrame:
    """Return the six adjacent pressures. A missing low neighbour defaults to the cell's own, a high one to 0."""
    cells = elements.select(
        "elem_id", "mesh_id", *PLACE, finite_or_null("pressure").alias("pressure")
    )
    boundary_values = {"low": col("pressure"), "high": lit(0.0)}
    defaults = {
        f"{axis}_{side}": value
        for axis in POSITION_COLUMNS
        for side, value in boundary_values.items()
    }
    return with_neighbours(cells, ["pressure"]).select(
        "elem_id",
        "mesh_id",
        "pressure",
        *(
            nvl2(col(side), col(side)["pressure"], value).alias(side)
            for side, value in defaults.items()
        ),
    )


def pressure_gradient(elements: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the pressure gradient along each axis by central difference between the neighbours' centres."""
    cells = elements.select(
        "mesh_id",
        "elem_id",
        *PLACE,
        "node_list",
        finite_or_null("pressure").alias("pressure"),
    )

    def gradient(axis: str) -> Column:
        low = col(f"{axis}_low")
        high = col(f"{axis}_high")
        distance = sqrt(
            sum_of(
                (high["centre"][name] - low["centre"][name]) ** 2
                for name in POSITION_COLUMNS
            )
        )
        return try_divide(high["pressure"] - low["pressure"], distance).alias(
            f"grad_{axis}"
        )

    cells_with_neighbours = with_neighbours(
        with_centres(cells, nodes), ["pressure", "centre"]
    )
    return cells_with_neighbours.select(
        "elem_id", "mesh_id", *map(gradient, POSITION_COLUMNS)
    )


def pressure_regions(elements: DataFrame, peak_fraction: float = 0.5) -> DataFrame:
    """Find connected regions of cells with at least `peak_fraction` of their mesh's peak pressure."""
    positive_cells = elements.where(is_positive("pressure")).select(
        "mesh_id", "elem_id", *PLACE, "pressure"
    )
    peaks = positive_cells.groupBy("mesh_id").agg(
        F.max("pressure").alias("peak"), count("*").alias("cells")
    )
    high_pressure_cells = (
        Lookup(peaks, ["mesh_id"], "cells")
        .attach(positive_cells)
        .where(col("pressure") >= peak_fraction * col("peak"))
    )
    edge_targets = array_compact(
        array("elem_id", *(f"{axis}_high.elem_id" for axis in POSITION_COLUMNS))
    )
    edges = with_neighbours(high_pressure_cells, ["elem_id"]).select(
        col("elem_id").alias("a"), explode(edge_targets).alias("b")
    )
    return (
        high_pressure_cells.join(
            connected_components(edges).withColumnRenamed("node", "elem_id"), "elem_id"
        )
        .groupBy("mesh_id", "component")
        .agg(
            F.min("elem_id").alias("region_id"),
            count("*").alias("n_elements"),
            avg("pressure").alias("mean_pressure"),
            F.max("pressure").alias("max_pressure"),
        )
        .select("region_id", "mesh_id", "n_elements", "mean_pressure", "max_pressure")
    )
