"""Volume and thickness of a simulation's saved cells, and their deformation across time steps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, sqrt, try_divide, when

from tallyworks.functions.numeric import all_of, is_finite, sum_of
from tallyworks.operators.lookup import Lookup
from tallyworks.operators.mesh.blocks import (
    ELEMENT_KEY,
    NODE_KEY,
    explode_complete_corners,
)
from tallyworks.operators.mesh.links import CORNERS_PER_ELEMENT, POSITION_COLUMNS
from tallyworks.sources.scratch import scratch_table

# Corner indices of each cell face, anticlockwise as seen from outside.
FACES = [
    (0, 3, 2, 1),
    (4, 5, 6, 7),
    (0, 1, 5, 4),
    (1, 2, 6, 5),
    (2, 3, 7, 6),
    (3, 0, 4, 7),
]
# Volumes of smaller magnitude are rounding error and are treated as zero.
MIN_VOLUME = 1e-12

_CELL_KEY = ["sim_id", "rank_no", "elem_no"]


def _displacement(start: int, end: int) -> list[Column]:
    return [col(f"{axis}{end}") - col(f"{axis}{start}") for axis in POSITION_COLUMNS]


def _area_vector(face: tuple[int, ...]) -> list[Column]:
    """Return the face's area vector: half the cross product of its diagonals."""
    u = _displacement(face[0], face[2])
    v = _displacement(face[1], face[3])
    return [
        (u[axis - 2] * v[axis - 1] - u[axis - 1] * v[axis - 2]) / 2 for axis in range(3)
    ]


def _measure_cells(cells: DataFrame) -> DataFrame:
    """Compute each cell's volume and thickness.

    By the divergence theorem, the volume is a third of the sum over faces of the centre dotted with the
    area vector. This is also exact for non-planar faces. Centres are relative to corner 0 to avoid
    losing precision for cells far from the origin.
    """
    area_columns = {
        face: [f"area_{face_no}{axis}" for axis in POSITION_COLUMNS]
        for face_no, face in enumerate(FACES)
    }
    area_components = {
        name: value
        for face in FACES
        for name, value in zip(area_columns[face], _area_vector(face))
    }
    centres = {
        face: [
            sum_of(coords) / 4
            for coords in zip(*(_displacement(0, corner) for corner in face))
        ]
        for face in FACES
    }
    flux = sum_of(
        centre * col(name)
        for face in FACES
        for centre, name in zip(centres[face], area_columns[face])
    )
    max_face_area = sqrt(
        greatest(
            *(
                sum_of(col(name) * col(name) for name in area_columns[face])
                for face in FACES
            )
        )
    )
    volume = when(F.abs("volume") < MIN_VOLUME, 0.0).otherwise(col("volume"))
    measured = cells.withColumns(area_components).withColumn("volume", flux / 3)
    return measured.select(
        *ELEMENT_KEY,
        volume.alias("volume"),
        try_divide(volume, max_face_area).alias("thickness"),
    )


def compute_deformation(elements: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each saved element's signed ``volume``, ``thickness`` and ``rel_volume``.

    ``thickness`` is the volume divided by the largest face area. ``rel_volume`` is relative to the volume
    at the simulation's first saved step, if that is positive. Elements that don't reference eight nodes
    with finite positions get nulls. Duplicate rows count once.
    """
    valid_nodes = nodes.where(all_of(map(is_finite, POSITION_COLUMNS))).select(
        *NODE_KEY, *POSITION_COLUMNS
    )
    corners = (
        explode_complete_corners(elements)
        .join(valid_nodes, NODE_KEY, "left")
        .drop("node_no")
    )
    pivoted_coords = (
        F.max(when(col("slot") == slot, col(axis))).alias(f"{axis}{slot}")
        for slot in range(CORNERS_PER_ELEMENT)
        for axis in POSITION_COLUMNS
    )
    # An element's corners come from different tasks, so shuffle the narrow rows before pivoting them.
    shapes = scratch_table(
        _measure_cells(
            corners.repartition(*ELEMENT_KEY).groupBy(*ELEMENT_KEY).agg(*pivoted_coords)
        )
    )
    first_cycles = shapes.groupBy("sim_id").agg(
        F.min("cycle_no").alias("first_cycle"), count("*").alias("n_rows")
    )
    initial_volumes = Lookup(first_cycles, ["sim_id"], "n_rows").attach(
        shapes.where(col("volume") > 0)
    )
    initial_volumes = initial_volumes.where(
        col("cycle_no") == col("first_cycle")
    ).select(*_CELL_KEY, col("volume").alias("initial"))
    joined = shapes.join(initial_volumes.hint("merge"), _CELL_KEY, "left")
    return joined.select(
        *shapes.columns, (col("volume") / col("initial")).alias("rel_volume")
    )
