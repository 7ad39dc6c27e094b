"""Tests for multi-tile paths and regions, mesh assembly and partitioning, and element deformation."""

from itertools import product

import numpy as np
import pytest

from tallyworks.plans import mesh
from tallyworks.sources.store import Store
from tests.plain import Tables
from tests.plain import mesh as plain
from tests.support import assert_rows_equal, create_data_dir
from tests.test_worked_examples import make_two_cube_dump


def create_serpentine_mesh(tmp_path, pressure_at):
    """Write a three-row serpentine mesh where each cell's ID is its path distance from the start."""
    segments = [
        [(x, 0) for x in range(30)],
        [(29, 1)],
        [(29 - x, 2) for x in range(30)],
        [(0, 3)],
    ]
    coords = [
        coord
        for segment in [*segments, [(x, 4) for x in range(30)]]
        for coord in segment
    ]
    cells = [
        (step, 1, x, y, 0, None, 1.0, 1.0, pressure_at(step))
        for step, (x, y) in enumerate(coords)
    ]
    return create_data_dir(tmp_path, mesh_elements=cells), len(cells)


def test_front_distance_follows_path_and_breaks_ties_by_lowest_id(
    spark, tmp_path, as_if_large
):
    data_dir, n_cells = create_serpentine_mesh(
        tmp_path, lambda step: float(step in (0, 80))
    )
    expected = [
        (step, 1, min(step, abs(step - 80)), 0 if step <= 40 else 80)
        for step in range(n_cells)
    ]
    assert_rows_equal(mesh.mesh_front_distance(spark, data_dir), expected)


def test_low_pressure_cell_splits_path_into_two_regions(spark, tmp_path, as_if_large):
    data_dir, n_cells = create_serpentine_mesh(
        tmp_path, lambda step: 0.9 if step == 70 else 2.0
    )
    assert_rows_equal(
        mesh.mesh_pressure_regions(spark, data_dir),
        [(0, 1, 70, 2.0, 2.0), (71, 1, n_cells - 71, 2.0, 2.0)],
    )


def test_assembly_renumbers_or_quarantines_elements_and_supports_reruns(
    spark, tmp_path
):
    elements, nodes = make_two_cube_dump(0, 1.0, 3.0)
    output_dir = str(tmp_path / "out")
    store = Store(spark, output_dir, mesh.MESH_TABLES)
    left = (0, [0, 1, 3, 4, 6, 7, 9, 10])
    right = (1, [1, 2, 4, 5, 7, 8, 10, 11])

    incomplete_dir = create_data_dir(
        tmp_path / "damaged", block_elements=elements, block_nodes=nodes[:-1]
    )
    mesh.assemble_mesh_blocks(spark, incomplete_dir, output_dir)
    assert_rows_equal(store.read("elements").select("rank_no", "node_list"), [left])
    assert_rows_equal(store.read("rejected_elements"), elements[1:])

    complete_dir = create_data_dir(
        tmp_path / "whole", block_elements=elements * 2, block_nodes=nodes
    )
    mesh.assemble_mesh_blocks(spark, complete_dir, output_dir)
    assert_rows_equal(
        store.read("elements").select("rank_no", "node_list"), [left, right]
    )
    assert_rows_equal(store.read("rejected_elements"), [])
    assert_rows_equal(store.read("points").groupBy("xd").count(), [(3.0, 12)])


def test_deformation_of_moved_compressed_warped_flattened_and_inverted_cube(
    spark, tmp_path
):
    cube = (
        np.array(
            [
                (0, 0, 0),
                (1, 0, 0),
                (1, 1, 0),
                (0, 1, 0),
                (0, 0, 1),
                (1, 0, 1),
                (1, 1, 1),
                (0, 1, 1),
            ]
        )
        * 2.0
    )
    rotated = cube @ [[0.6, 0.8, 0], [-0.8, 0.6, 0], [0, 0, 1]] + 1000
    warped = cube.copy()
    warped[6, 2] += 1
    steps = [
        cube,
        rotated,
        cube * [1, 1, 0.25],
        warped,
        rotated * [1, 1, 0],
        cube * [1, 1, -1],
        cube[:7],
    ]
    nodes = [
        (1, cycle, 0, n, 0, 0, 0, *xyz)
        for cycle, corners in enumerate(steps)
        for n, xyz in enumerate(corners)
    ]
    elements = [(1, cycle, 0, 0, list(range(8))) for cycle in range(7)] + [
        (1, 1, 0, 1, list(range(8)))
    ]
    data_dir = create_data_dir(
        tmp_path / "in", block_elements=elements * 2, block_nodes=nodes * 2
    )
    shapes = [(8.0, 2.0, 1.0)] * 2 + [
        (2.0, 0.5, 0.25),
        (9.0, 1.8, 1.125),
        (0.0, 0.0, 0.0),
        (-8.0, -2.0, -1.0),
    ]
    expected = [
        (1, cycle, 0, 0, *shape)
        for cycle, shape in enumerate([*shapes, (None, None, None)])
    ]
    assert_rows_equal(
        mesh.mesh_deformation(spark, data_dir, str(tmp_path)),
        [*expected, (1, 1, 0, 1, 8.0, 2.0, None)],
    )
    collapsed_df = Store(spark, str(tmp_path), mesh.SHAPE_TABLES).read(
        "collapsed_cells"
    )
    assert_rows_equal(collapsed_df, [row[:5] for row in expected[4:6]])


def test_split_assigns_local_nodes_and_ghost_cells_and_supports_reruns(spark, tmp_path):
    elements = [
        (10 + x, 1, x + 5, 0, 0, [x + 1, x], 1.0, 1.0, float(x)) for x in range(3)
    ]
    nodes = [(1, x, float(x), 0.0, 0.0, 0.5 * x) for x in range(5)]
    data_dir = create_data_dir(
        tmp_path / "in", mesh_elements=elements, mesh_nodes=nodes
    )
    output_dir = str(tmp_path / "out")
    store = Store(spark, output_dir, mesh.BLOCK_TABLES)
    expected = [
        (10, 1, 0, 0, [1, 0], []),
        (11, 1, 0, 1, [2, 1], [1]),
        (12, 1, 1, 0, [1, 0], [0]),
    ]
    assert_rows_equal(mesh.split_mesh_blocks(spark, data_dir, output_dir), expected)
    local_nodes = [
        (rank, x - 2 * rank, x, float(x), 0.5 * x)
        for rank, x in [(0, 0), (0, 1), (0, 2), (1, 2), (1, 3)]
    ]
    assert_rows_equal(
        store.read("nodes").select("rank_no", "local_no", "node_no", "x", "xd"),
        local_nodes,
    )
    ghost_cells_df = store.read("ghost_cells").select(
        "rank_no", "owner_rank", "elem_no", "pressure"
    )
    assert_rows_equal(ghost_cells_df, [(1, 0, 1, 1.0), (0, 1, 0, 2.0)])

    cells = [
        (elem_id, 1, *coord, [elem_id % 5])
        for elem_id, coord in enumerate(product(range(3), repeat=3))
    ]
    data_dir = create_data_dir(
        tmp_path / "again", mesh_elements=cells, mesh_nodes=nodes
    )
    assert_rows_equal(
        mesh.split_mesh_blocks(spark, data_dir, output_dir, 27),
        plain.split_mesh_blocks(Tables(data_dir), 3),
    )
    assert (store.read("nodes").count(), store.read("ghost_cells").count()) == (27, 108)


@pytest.mark.parametrize("processes", [-8, 0, 4, 28])
def test_process_count_must_be_positive_perfect_cube(spark, empty_dir, processes):
    with pytest.raises(ValueError, match="cube"):
        mesh.split_mesh_blocks(spark, empty_dir, processes=processes)
