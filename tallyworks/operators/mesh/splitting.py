"""Partition meshes into a cubic grid of blocks, one per process: the inverse of `blocks.assemble_mesh`.

Each block numbers its elements and its copies of their nodes locally. Its *ghost cells* are the elements
of other blocks that share a face with one of its own. Numbering is distributed across tasks, so it scales
to blocks of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tallyworks.functions.numeric import integer_divide, sum_of
from tallyworks.operators.lookup import Lookup
from tallyworks.operators.mesh.grid import PLACE
from tallyworks.operators.mesh.links import NODE_KEY, explode_corners
from tallyworks.operators.ordered import Sequences, running_sum
from tallyworks.sources.scratch import scratch_table

BLOCK_KEY = ["mesh_id", "rank_no"]


def blocks_per_axis(n_processes: int) -> int:
    """Return the number of blocks along each axis."""
    cube_root = round(max(n_processes, 0) ** (1 / 3))
    if n_processes < 1 or cube_root**3 != n_processes:
        raise ValueError(
            f"the number of processes must be the cube of a positive integer, not {n_processes}"
        )
    return cube_root


def _offset(index: str) -> Column:
    return col(index) - col(f"lowest_{index}")


def _with_ranks(elements: DataFrame, blocks_per_side: int) -> DataFrame:
    """Add each element's ``rank_no``, along with its mesh's minimum indices and block ``edge`` length."""
    min_indices = {index: F.min(index).cast("bigint") for index in PLACE}
    edge_length = (
        integer_divide(
            greatest(*(F.max(index) - min_indices[index] for index in PLACE)),
            blocks_per_side,
        )
        + 1
    )
    extents = elements.groupBy("mesh_id").agg(
        *(min_indices[index].alias(f"lowest_{index}") for index in PLACE),
        edge_length.alias("edge"),
        count("*").alias("n_cells"),
    )
    rank = sum_of(
        integer_divide(_offset(index), col("edge")) * blocks_per_side**axis
        for axis, index in enumerate(PLACE)
    )
    return (
        Lookup(extents, ["mesh_id"], "n_cells")
        .attach(elements)
        .withColumn("rank_no", rank)
    )


def _ghost_ranks(cells: DataFrame) -> DataFrame:
    """Find the other ranks adjacent to each ``elem_id``. Only cells on a block's surface are shuffled."""

    def position_across_boundary(shifted_index: str, step: int) -> Column:
        position = struct(
            *(
                (col(name).cast("bigint") + step * (name == shifted_index)).alias(name)
                for name in PLACE
            )
        )
        return when(
            (_offset(shifted_index) + max(step, 0)) % col("edge") == 0, position
        )

    ghost_positions = array_compact(
        array(
            *(
                position_across_boundary(index, step)
                for index in PLACE
                for step in (-1, 1)
            )
        )
    )
    by_position = cells.select("mesh_id", "rank_no", inline(ghost_positions)).groupBy(
        "mesh_id", *PLACE
    )
    ranks = by_position.agg(sort_array(collect_set("rank_no")).alias("ghost_ranks"))
    surface_cells = cells.where(size(ghost_positions) > 0).select(
        "elem_id", "mesh_id", *PLACE
    )
    return surface_cells.join(ranks.hint("merge"), ["mesh_id", *PLACE]).select(
        "elem_id", "ghost_ranks"
    )


def split(
    elements: DataFrame, nodes: DataFrame, n_processes: int
) -> dict[str, DataFrame]:
    """Partition meshes into blocks, returning ``meshes`` and the blocks' ``elements``, ``nodes`` and ``ghost_cells``.

    Elements get an ``elem_no`` ordered by ``iz``, ``iy``, ``ix`` and id, and the nodes they reference get a
    ``local_no`` ordered by ``node_no``, both 0-based. ``local_nodes`` is the node list in local numbers, with
    null for a null or unknown node. ``ghost_ranks`` lists the blocks in which an element is a ghost cell.
    """
    row_index = running_sum(lit(1), include_own=False)
    ordered_cells = Sequences.by_range(
        _with_ranks(elements, blocks_per_axis(n_processes)),
        BLOCK_KEY,
        [*PLACE[::-1], "elem_id"],
    )
    cells = scratch_table(ordered_cells.with_columns(elem_no=row_index).rows)
    corners = explode_corners(cells, "rank_no").where(col("slot").isNotNull())
    block_nodes = corners.select(*BLOCK_KEY, "node_no").distinct().join(nodes, NODE_KEY)
    block_nodes = scratch_table(
        Sequences.by_position(block_nodes, BLOCK_KEY, "node_no")
        .with_columns(local_no=row_index)
        .rows
    )
    local_node_lists = (
        corners.join(
            block_nodes.select(*BLOCK_KEY, "node_no", "local_no"),
            [*BLOCK_KEY, "node_no"],
            "left",
        )
        .groupBy("elem_id")
        .agg(
            sort_array(collect_list(struct("slot", "local_no")))["local_no"].alias(
                "local_nodes"
            )
        )
    )
    defaults = {
        "local_nodes": when(col("node_list").isNotNull(), array()),
        "ghost_ranks": array(),
    }
    block_elements = cells.join(local_node_lists, "elem_id", "left").join(
        _ghost_ranks(cells), "elem_id", "left"
    )
    block_elements = scratch_table(
        block_elements.withColumns(
            {name: coalesce(name, default) for name, default in defaults.items()}
        )
    )
    meshes = elements.select("mesh_id").union(nodes.select("mesh_id")).distinct()
    meshes = meshes.withColumn("n_processes", lit(n_processes))
    ghost_cells = block_elements.withColumnRenamed("rank_no", "owner_rank").withColumn(
        "rank_no", explode("ghost_ranks")
    )
    return {
        "meshes": meshes,
        "elements": block_elements,
        "nodes": block_nodes,
        "ghost_cells": ghost_cells,
    }
