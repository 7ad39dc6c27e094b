"""Reference implementations of the mesh jobs: connectivity, totals, profiles, deformation and partitioning."""

import math
from collections import defaultdict
from itertools import product
from statistics import fmean

import numpy as np

from tests.plain import all_finite, group_rows

_UNIT_CUBE = np.array(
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
_FACES = np.array(
    [list(map(int, face)) for face in "0123 4567 0154 1265 2376 3047".split()]
)


def _iter_meshes(tables):
    """Yield each mesh's ID, its elements sorted by ID, and its nodes keyed by node number."""
    elements = group_rows(sorted(tables.mesh_elements), "mesh_id")
    nodes = group_rows(tables.mesh_nodes, "mesh_id")
    for mesh_id in elements.keys() | nodes.keys():
        yield mesh_id, elements.get(mesh_id, []), {
            node.node_no: node for node in nodes.get(mesh_id, [])
        }


def _get_node_positions(element, nodes) -> list | None:
    corner_nodes = [nodes.get(node_no) for node_no in element.node_list or []]
    is_valid = len(corner_nodes) == 8 and all(
        node and all_finite(node.x, node.y, node.z) for node in corner_nodes
    )
    return [(node.x, node.y, node.z) for node in corner_nodes] if is_valid else None


def _get_elements_with_pressure(elements, nodes):
    """Return (element, centroid) pairs for elements with a finite pressure and valid node positions."""
    with_corners = (
        (cell, _get_node_positions(cell, nodes))
        for cell in elements
        if all_finite(cell.pressure)
    )
    return [
        (cell, [fmean(coords) for coords in zip(*corners)])
        for cell, corners in with_corners
        if corners
    ]


def _neighbor_index(cell, axis: int, step: int) -> tuple:
    return tuple(index + step * (dim == axis) for dim, index in enumerate(cell[2:5]))


def node_element_index(tables):
    for mesh_id, elements, nodes in _iter_meshes(tables):
        corners, offset = defaultdict(list), 0
        for element in elements:
            for slot, node_no in enumerate(element.node_list or []):
                corners[node_no].append((element.elem_id, slot))
        for node_no in sorted(nodes):
            yield mesh_id, node_no, [elem_id for elem_id, _ in corners[node_no]], [
                slot for _, slot in corners[node_no]
            ], offset
            offset += len(corners[node_no])


def mesh_link_audit(tables):
    for mesh_id, elements, nodes in _iter_meshes(tables):
        node_lists = [element.node_list or [] for element in elements]
        n_wrong_length = sum(len(node_list) != 8 for node_list in node_lists)
        n_with_duplicates = sum(
            any(
                node_no is not None and node_list.count(node_no) > 1
                for node_no in node_list
            )
            for node_list in node_lists
        )
        n_dangling = sum(
            any(node_no not in nodes for node_no in node_list)
            for node_list in node_lists
        )
        yield mesh_id, len(elements), len(
            nodes
        ), n_wrong_length, n_with_duplicates, n_dangling, len(
            set(nodes).difference(*node_lists)
        )


def mesh_totals(tables):
    for mesh_id, elements, nodes in _iter_meshes(tables):
        mass = nodal_mass = internal_energy = kinetic_energy = 0.0
        for element in (element for element in elements if all_finite(element.mass)):
            mass += element.mass
            internal_energy += (
                element.mass * element.energy if all_finite(element.energy) else 0
            )
            for *_, xd, yd, zd in filter(None, map(nodes.get, element.node_list or [])):
                nodal_mass += (mass_per_node := element.mass / len(element.node_list))
                kinetic_energy += (
                    mass_per_node * (xd**2 + yd**2 + zd**2) / 2
                    if all_finite(xd, yd, zd)
                    else 0
                )
        if elements:
            yield mesh_id, mass, nodal_mass, internal_energy, kinetic_energy


def mesh_radial_profile(tables):
    for mesh_id, elements, nodes in _iter_meshes(tables):
        cells = [
            (math.hypot(*centroid), cell.pressure, cell.elem_id)
            for cell, centroid in _get_elements_with_pressure(elements, nodes)
        ]
        for shell, shell_cells in group_rows(
            cells, lambda cell: math.floor(cell[0] / 0.05)
        ).items():
            radii, pressures, ids = zip(*shell_cells)
            peak = max(pressures)
            yield mesh_id, shell, len(shell_cells), fmean(radii), fmean(
                pressures
            ), peak, ids[pressures.index(peak)]


def mesh_gradient(tables):
    def central_difference(low, high) -> float | None:
        distance = low and high and math.dist(low[1], high[1])
        return (high[0] - low[0]) / distance if distance else None

    for mesh_id, elements, nodes in _iter_meshes(tables):
        grid = {
            cell[2:5]: (cell.pressure, centroid)
            for cell, centroid in _get_elements_with_pressure(elements, nodes)
        }
        for cell in elements:
            neighbor_pairs = (
                [grid.get(_neighbor_index(cell, axis, step)) for step in (-1, 1)]
                for axis in range(3)
            )
            yield cell.elem_id, mesh_id, *(
                central_difference(low, high) for low, high in neighbor_pairs
            )


def _compute_volume_and_thickness(corners: np.ndarray) -> tuple:
    """Return a hexahedron's volume and thickness (volume divided by the largest face area).

    Gaussian quadrature with two points per axis integrates the Jacobian determinant exactly.
    """
    volume = 0.0
    for point in np.array(list(product([0.5 - 12**-0.5, 0.5 + 12**-0.5], repeat=3))):
        factors = np.where(_UNIT_CUBE, point, 1 - point)
        shape_gradients = (
            factors.prod(axis=1, keepdims=True) / factors * (2 * _UNIT_CUBE - 1)
        )
        volume += float(np.linalg.det((corners - corners[0]).T @ shape_gradients)) / 8
    a, b, c, d = corners[_FACES.T]
    volume = volume * (abs(volume) >= 1e-12)
    max_area = float(np.linalg.norm(np.cross(c - a, d - b), axis=1).max()) / 2
    return volume, volume / max_area if max_area else None


def mesh_deformation(tables):
    nodes_by_block = group_rows(tables.block_nodes, "sim_id cycle_no rank_no")
    geometry = {}
    for block, elements in group_rows(
        tables.block_elements, "sim_id cycle_no rank_no"
    ).items():
        nodes = {node.node_no: node for node in nodes_by_block.get(block, [])}
        for element in elements:
            corners = _get_node_positions(element, nodes)
            geometry[element[:4]] = (
                _compute_volume_and_thickness(np.array(corners))
                if corners
                else (None, None)
            )
    first_cycles = {sim: cycle for sim, cycle, _, _ in sorted(geometry, reverse=True)}
    for (sim, cycle, *cell_key), (volume, thickness) in geometry.items():
        initial_volume = (
            geometry.get((sim, first_cycles[sim], *cell_key), [None])[0] or 0
        )
        yield sim, cycle, *cell_key, volume, thickness, (
            volume / initial_volume
            if initial_volume > 0 and volume is not None
            else None
        )


def split_mesh_blocks(tables, blocks_per_axis: int = 2):
    for mesh_id, elements, nodes in _iter_meshes(tables):
        origin = [min(indices) for indices in zip(*(cell[2:5] for cell in elements))]
        offsets = {
            cell[2:5]: [
                index - min_index for index, min_index in zip(cell[2:5], origin)
            ]
            for cell in elements
        }
        block_size = math.ceil(
            (max(map(max, offsets.values()), default=0) + 1) / blocks_per_axis
        )
        ranks = {
            grid_index: x // block_size
            + y // block_size * blocks_per_axis
            + z // block_size * blocks_per_axis**2
            for grid_index, (x, y, z) in offsets.items()
        }
        for rank, cells in group_rows(elements, lambda cell: ranks[cell[2:5]]).items():
            used_nodes = sorted(
                {
                    node_no
                    for cell in cells
                    for node_no in cell.node_list or []
                    if node_no in nodes
                }
            )
            global_to_local = {node_no: idx for idx, node_no in enumerate(used_nodes)}
            for idx, cell in enumerate(
                sorted(cells, key=lambda cell: (cell.iz, cell.iy, cell.ix))
            ):
                neighbor_ranks = {
                    ranks.get(_neighbor_index(cell, axis, step))
                    for axis, step in product(range(3), (-1, 1))
                }
                local_nodes = cell.node_list and [
                    global_to_local.get(node_no) for node_no in cell.node_list
                ]
                yield cell.elem_id, mesh_id, rank, idx, local_nodes, sorted(
                    neighbor_ranks - {None, rank}
                )
