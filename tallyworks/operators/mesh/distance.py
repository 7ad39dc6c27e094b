"""Shortest paths from every cell to the pressure front, going around holes.

Advancing one cell per Spark job would take as many jobs as the mesh is wide. Instead, each pass
runs every tile to local convergence, and every few passes a sweep propagates labels along entire
axis-aligned runs of cells. The number of passes therefore depends on how often the paths turn, not
on their length. A mesh has converged, and is skipped in later passes, once no tile border cell improves.
"""

import logging
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, row_number, struct, when

from tallyworks.functions.numeric import is_positive, integer_divide
from tallyworks.operators.mesh.grid import PLACE, TILE, replicate_to_tiles
from tallyworks.partitions import spread
from tallyworks.sources.scratch import checkpoint, checkpoint_with_metrics

_log = logging.getLogger(__name__)

# Maximum length of a line segment in a sweep; tile passes propagate labels between segments.
LINE_PIECE = 1 << 20
# A sweep costs as much as several tile passes, and meshes a few tiles wide converge without one.
_PASSES_PER_SWEEP = 4
_CELL = ["mesh_id", "elem_id", *PLACE]
_SEARCHED = "mesh_id bigint, elem_id bigint, ix int, iy int, iz int, hops bigint, nearest bigint, is_news boolean"
_UNREACHED = np.iinfo(np.int64).max


def _neighbour_indices(places: np.ndarray) -> np.ndarray:
    """Map ``(3, n)`` grid positions to the ``(n, 6)`` row indices of their neighbours, with -1 for none."""
    local_coords = places - places.min(axis=1, keepdims=True) + 1
    index_grid = np.full(local_coords.max(axis=1) + 2, -1)
    index_grid[tuple(local_coords)] = np.arange(places.shape[1])
    offsets = np.vstack([np.eye(3, dtype=int), -np.eye(3, dtype=int)])
    return np.column_stack(
        [index_grid[tuple(local_coords + offset[:, None])] for offset in offsets]
    )


def _propagate_in_tile(tile: pa.Table) -> pa.Table:
    """Propagate the known ``(hops, nearest)`` labels within one tile until they converge."""
    neighbours = _neighbour_indices(np.stack([tile[name].to_numpy() for name in PLACE]))
    sources, source_indices = np.unique(
        tile["nearest"].fill_null(0).to_numpy(), return_inverse=True
    )
    hop_stride = len(sources)
    has_label = tile["hops"].is_valid().to_numpy()
    initial_labels = np.where(
        has_label,
        tile["hops"].fill_null(0).to_numpy() * hop_stride + source_indices,
        _UNREACHED,
    )
    labels = initial_labels.copy()
    frontier = np.flatnonzero(has_label)
    while len(frontier):
        targets = neighbours[frontier].ravel()
        candidates = np.repeat(labels[frontier] + hop_stride, 6)
        improved = (targets >= 0) & (candidates < labels[targets])
        np.minimum.at(labels, targets[improved], candidates[improved])
        frontier = np.unique(targets[improved])
    is_owned = tile["at_home"].to_numpy()
    unreached = labels == _UNREACHED
    on_border = ((neighbours >= 0) & ~is_owned[neighbours]).any(axis=1)
    return (
        tile.select(_CELL)
        .append_column("hops", pa.array(labels // hop_stride, mask=unreached))
        .append_column(
            "nearest", pa.array(sources[labels % hop_stride], mask=unreached)
        )
        .append_column("is_news", pa.array((labels < initial_labels) & on_border))
        .filter(is_owned)
    )


def _propagate_along_axis(cells: DataFrame, index: str) -> DataFrame:
    """Propagate labels in both directions through each contiguous run of cells along one axis."""
    line_key = ["mesh_id", *(other for other in PLACE if other != index), "piece"]
    position = col(index).cast("bigint")
    run_id = position - row_number().over(Window.partitionBy(*line_key).orderBy(index))
    candidates = []
    for signed_position in (position, -position):
        running_window = (
            Window.partitionBy(*line_key, "stretch")
            .orderBy(signed_position)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        label = struct((col("hops") - signed_position).alias("hops"), "nearest")
        best = F.min(when(col("hops").isNotNull(), label)).over(running_window)
        candidates.append(best.withField("hops", best["hops"] + signed_position))
    return (
        cells.withColumn("piece", integer_divide(position, LINE_PIECE))
        .withColumn("stretch", run_id)
        .withColumn("best", least(*candidates))
        .select(*_CELL, "best.hops", "best.nearest")
    )


def front_distance(elements: DataFrame) -> DataFrame:
    """Compute each cell's ``hops`` to the nearest cell with positive pressure, and that ``nearest_elem_id``.

    Ties go to the lowest id. Both columns are null if no such cell is reachable.
    """
    on_front = is_positive("pressure")
    cells = elements.select(
        *_CELL,
        when(on_front, 0).cast("bigint").alias("hops"),
        when(on_front, col("elem_id")).alias("nearest")
    )
    converged = []
    while True:
        tiles = spread(replicate_to_tiles(cells), *TILE).groupBy(*TILE)
        propagated, metrics = checkpoint_with_metrics(
            tiles.applyInArrow(_propagate_in_tile, _SEARCHED), news=count_if("is_news")
        )
        _log.info(
            "pass %d improved %d border cells", len(converged) + 1, metrics["news"]
        )
        if not metrics["news"]:
            break
        active_meshes = checkpoint(
            propagated.where("is_news").select("mesh_id").distinct()
        )
        converged.append(propagated.join(active_meshes, "mesh_id", "left_anti"))
        cells = propagated.join(active_meshes, "mesh_id", "left_semi")
        if len(converged) % _PASSES_PER_SWEEP == 0:
            cells = reduce(_propagate_along_axis, PLACE, cells)
    return reduce(DataFrame.unionByName, converged, propagated).select(
        "elem_id",
        "mesh_id",
        col("hops").cast("int"),
        col("nearest").alias("nearest_elem_id"),
    )
