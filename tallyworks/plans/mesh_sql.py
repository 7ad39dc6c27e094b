"""DuckDB reference queries for the jobs in `tallyworks.plans.mesh`."""


def _finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def _edge_component(edge: str, axis: int) -> str:
    return f"(corner[{edge[1]} + 1][{axis}] - corner[{edge[0]} + 1][{axis}])"


def _interpolate_edges(edges: str, s: str, t: str) -> str:
    """Return SQL that bilinearly interpolates four parallel cell edges (corner index pairs) at (`s`, `t`)."""
    weights = [
        f"{s_weight} * {t_weight}"
        for t_weight in (f"(1 - {t})", t)
        for s_weight in (f"(1 - {s})", s)
    ]
    weighted_edges = list(zip(weights, edges.split()))
    components = (
        " + ".join(
            f"{weight} * {_edge_component(edge, axis)}"
            for weight, edge in weighted_edges
        )
        for axis in (1, 2, 3)
    )
    return f"array_value({', '.join(components)})"


def _face_area(face: str) -> str:
    diagonals = (
        ", ".join(_edge_component(endpoints, axis) for axis in (1, 2, 3))
        for endpoints in (face[::2], face[1::2])
    )
    normal = "array_cross_product(array_value({}), array_value({}))".format(*diagonals)
    return f"sqrt(array_inner_product({normal}, {normal})) / 2"


def _neighbor_join(alias: str, dx: int, dy: int, dz: int) -> str:
    return f"""
        LEFT JOIN cells {alias} ON {alias}.mesh_id = own.mesh_id
            AND {alias}.ix = own.ix::BIGINT + {dx} AND {alias}.iy = own.iy::BIGINT + {dy}
            AND {alias}.iz = own.iz::BIGINT + {dz}"""


def _gradient(axis: str) -> str:
    low, high = f"{axis}_low", f"{axis}_high"
    squared_distance = " + ".join(
        f"pow({high}.{coord} - {low}.{coord}, 2)" for coord in ("cx", "cy", "cz")
    )
    return f"({high}.p - {low}.p) / nullif(sqrt({squared_distance}), 0)"


_CELLS_WITH_NEIGHBORS = f"""
    cells own
    {_neighbor_join("x_low", -1, 0, 0)} {_neighbor_join("x_high", 1, 0, 0)}
    {_neighbor_join("y_low", 0, -1, 0)} {_neighbor_join("y_high", 0, 1, 0)}
    {_neighbor_join("z_low", 0, 0, -1)} {_neighbor_join("z_high", 0, 0, 1)}"""

_ADJACENT_PAIRS = f"""
    SELECT own.elem_id AS a,
           unnest([x_low.elem_id, x_high.elem_id, y_low.elem_id, y_high.elem_id, z_low.elem_id, z_high.elem_id]) AS b
    FROM {_CELLS_WITH_NEIGHBORS}"""

_CORNERS = f"""
    SELECT *, n.node_no IS NOT NULL AS known
    FROM (SELECT mesh_id, elem_id, {_finite_or_null("mass")} / len(node_list) AS share,
                 (generate_subscripts(node_list, 1) - 1)::INT AS slot, unnest(node_list) AS node_no
          FROM mesh_elements)
    LEFT JOIN mesh_nodes n USING (mesh_id, node_no)"""

_CELLS_WITH_CENTROIDS = f"""
    SELECT *, {_finite_or_null("pressure")} AS p FROM mesh_elements
    LEFT JOIN (SELECT elem_id, avg(x ORDER BY slot) AS cx, avg(y ORDER BY slot) AS cy, avg(z ORDER BY slot) AS cz
               FROM ({_CORNERS}) GROUP BY elem_id
               HAVING count(*) = 8 AND count(*) FILTER (isfinite(x) AND isfinite(y) AND isfinite(z)) = 8)
    USING (elem_id)"""

GATHER_MEMBERS = f"""
    WITH gathered AS (
        SELECT elem_id, list({_finite_or_null("x")} ORDER BY slot) AS xs, list({_finite_or_null("y")} ORDER BY slot) AS ys,
               list({_finite_or_null("z")} ORDER BY slot) AS zs, count(*) FILTER (NOT known) AS n_unresolved
        FROM ({_CORNERS}) GROUP BY elem_id)
    SELECT elem_id, mesh_id, coalesce(xs, blank) AS xs, coalesce(ys, blank) AS ys, coalesce(zs, blank) AS zs,
           coalesce(n_unresolved, 0) AS n_unresolved
    FROM (SELECT *, CASE WHEN node_list IS NOT NULL THEN []::DOUBLE[] END AS blank FROM mesh_elements)
    LEFT JOIN gathered USING (elem_id)"""

ALLOCATE_TO_MEMBERS = f"""
    SELECT mesh_id, node_no, count(elem_id) AS n_corners, coalesce(sum(share), 0) AS nodal_mass
    FROM mesh_nodes LEFT JOIN ({_CORNERS}) USING (mesh_id, node_no) GROUP BY mesh_id, node_no"""

BORDER_NODAL_MASS = f"""
    SELECT mesh_id, min(node_no) AS node_no, x, y, z, count(*) AS n_copies, sum(n_corners)::BIGINT AS n_corners,
           sum(nodal_mass) AS nodal_mass
    FROM mesh_nodes JOIN ({ALLOCATE_TO_MEMBERS}) USING (mesh_id, node_no)
    WHERE isfinite(x) AND isfinite(y) AND isfinite(z) GROUP BY mesh_id, x, y, z HAVING count(*) > 1"""

NODE_ELEMENT_INDEX = f"""
    SELECT mesh_id, node_no,
           coalesce(list(elem_id ORDER BY elem_id, slot) FILTER (known), []) AS elem_ids,
           coalesce(list(slot ORDER BY elem_id, slot) FILTER (known), []) AS slots,
           (sum(count(slot)) OVER (PARTITION BY mesh_id ORDER BY node_no) - count(slot))::BIGINT AS start_offset
    FROM mesh_nodes LEFT JOIN ({_CORNERS}) USING (mesh_id, node_no) GROUP BY mesh_id, node_no"""

MESH_LINK_AUDIT = f"""
    WITH corners AS ({_CORNERS}),
    faults AS (
        SELECT elem_id, count(node_no) > count(DISTINCT node_no) AS repeats, NOT bool_and(known) AS dangles
        FROM corners GROUP BY elem_id),
    parts AS (
        SELECT mesh_id, elem_id, len(node_list) IS DISTINCT FROM 8 AS wrong_length, repeats, dangles
        FROM mesh_elements LEFT JOIN faults USING (elem_id)
        UNION ALL BY NAME
        SELECT mesh_id, node_no, n_corners FROM ({ALLOCATE_TO_MEMBERS}))
    SELECT mesh_id, count(elem_id) AS n_elements, count(node_no) AS n_nodes,
           count(*) FILTER (wrong_length) AS n_wrong_length, count(*) FILTER (repeats) AS n_repeating,
           count(*) FILTER (dangles) AS n_dangling, count(*) FILTER (n_corners = 0) AS n_unused_nodes
    FROM parts GROUP BY mesh_id"""

MESH_TOTALS = f"""
    WITH carried AS (
        SELECT elem_id, sum(share) AS at_nodes,
               sum(share * (xd * xd + yd * yd + zd * zd) / 2)
                   FILTER (isfinite(xd) AND isfinite(yd) AND isfinite(zd)) AS kinetic
        FROM ({_CORNERS}) WHERE known GROUP BY elem_id)
    SELECT mesh_id, coalesce(sum({_finite_or_null("mass")}), 0) AS total_mass, coalesce(sum(at_nodes), 0) AS nodal_mass,
           coalesce(sum({_finite_or_null("mass")} * {_finite_or_null("energy")}), 0) AS internal_energy,
           coalesce(sum(kinetic), 0) AS kinetic_energy
    FROM mesh_elements LEFT JOIN carried USING (elem_id) GROUP BY mesh_id"""

MESH_RADIAL_PROFILE = f"""
    SELECT mesh_id, floor(radius / 5e-2)::BIGINT AS shell_no, count(*) AS n_elements, avg(radius) AS mean_radius,
           avg(p) AS mean_pressure, max(p) AS max_pressure, first(elem_id ORDER BY p DESC, elem_id) AS peak_elem_id
    FROM (SELECT *, sqrt(cx * cx + cy * cy + cz * cz) AS radius FROM ({_CELLS_WITH_CENTROIDS}))
    WHERE radius IS NOT NULL AND p IS NOT NULL GROUP BY mesh_id, shell_no"""

GRID_NEIGHBORS = f"""
    WITH cells AS (SELECT *, {_finite_or_null("pressure")} AS p FROM mesh_elements)
    SELECT own.elem_id, own.mesh_id, own.p AS pressure,
           if(x_low.ix IS NULL, own.p, x_low.p) AS x_low, if(x_high.ix IS NULL, 0, x_high.p) AS x_high,
           if(y_low.ix IS NULL, own.p, y_low.p) AS y_low, if(y_high.ix IS NULL, 0, y_high.p) AS y_high,
           if(z_low.ix IS NULL, own.p, z_low.p) AS z_low, if(z_high.ix IS NULL, 0, z_high.p) AS z_high
    FROM {_CELLS_WITH_NEIGHBORS}"""

MESH_GRADIENT = f"""
    WITH cells AS ({_CELLS_WITH_CENTROIDS})
    SELECT own.elem_id, own.mesh_id, {_gradient("x")} AS grad_x, {_gradient("y")} AS grad_y, {_gradient("z")} AS grad_z
    FROM {_CELLS_WITH_NEIGHBORS}"""

MESH_PRESSURE_REGIONS = f"""
    WITH RECURSIVE cells AS MATERIALIZED (
        SELECT * FROM mesh_elements WHERE isfinite(pressure)
        QUALIFY pressure > 0 AND pressure >= max(pressure) OVER (PARTITION BY mesh_id) / 2),
    touching AS MATERIALIZED ({_ADJACENT_PAIRS}),
    reached(elem_id, origin) AS (
        SELECT elem_id, elem_id FROM cells
        UNION
        SELECT b, origin FROM reached JOIN touching ON a = elem_id WHERE b > origin)
    SELECT region_id, mesh_id, count(*) AS n_elements, avg(pressure) AS mean_pressure, max(pressure) AS max_pressure
    FROM cells JOIN (SELECT elem_id, min(origin) AS region_id FROM reached GROUP BY elem_id) USING (elem_id)
    GROUP BY region_id, mesh_id"""

MESH_FRONT_DISTANCE = f"""
    WITH RECURSIVE cells AS (SELECT * FROM mesh_elements),
    touching AS MATERIALIZED ({_ADJACENT_PAIRS}),
    reached(elem_id, hops, nearest_elem_id) USING KEY (elem_id) AS (
        SELECT elem_id, 0, elem_id FROM cells WHERE isfinite(pressure) AND pressure > 0
        UNION ALL
        SELECT b, min(wave.hops) + 1, min(wave.nearest_elem_id)
        FROM reached wave JOIN touching ON a = wave.elem_id ANTI JOIN recurring.reached done ON done.elem_id = b
        WHERE b IS NOT NULL GROUP BY b)
    SELECT elem_id, mesh_id, hops, nearest_elem_id FROM cells LEFT JOIN reached USING (elem_id)"""

LIMITING_ROW = """
    SELECT mesh_id, elem_id, 1e-1 / (abs(volume_rate) + 1e-20) AS dt_limit,
           count(*) OVER (PARTITION BY mesh_id) AS n_eligible
    FROM mesh_elements WHERE isfinite(volume_rate) AND volume_rate <> 0
    QUALIFY row_number() OVER (PARTITION BY mesh_id ORDER BY dt_limit, elem_id) = 1"""

BOUNDS_AUDIT = """
    SELECT mesh_id, rule_name, count(*) AS n_elements, count(*) FILTER (broken) AS n_violations,
           min(elem_id) FILTER (broken) AS first_elem_id
    FROM (SELECT *, unnest(['volume', 'viscosity', 'not_finite']) AS rule_name,
                 unnest([isfinite(rel_volume) AND rel_volume <= 0, isfinite(viscosity) AND viscosity > 1e12,
                         (isfinite(rel_volume) AND isfinite(viscosity)) IS NOT TRUE]) AS broken
          FROM mesh_elements)
    GROUP BY mesh_id, rule_name"""

ASSEMBLE_MESH_BLOCKS = """
    WITH copies AS (SELECT DISTINCT * FROM block_nodes),
    places AS (SELECT sim_id, cycle_no, ix, iy, iz, count(*) AS n_copies FROM copies GROUP BY ALL),
    owners AS (
        SELECT *, greatest(max(x) OVER point - min(x) OVER point, max(y) OVER point - min(y) OVER point,
                           max(z) OVER point - min(z) OVER point) AS max_gap
        FROM copies WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
        WINDOW point AS (PARTITION BY sim_id, cycle_no, ix, iy, iz)
        QUALIFY row_number() OVER (point ORDER BY rank_no DESC, node_no DESC) = 1)
    SELECT sim_id, cycle_no, row_number() OVER (PARTITION BY sim_id, cycle_no ORDER BY iz, iy, ix) - 1 AS point_no,
           ix, iy, iz, n_copies, rank_no AS owner_rank, x, y, z, max_gap
    FROM places LEFT JOIN owners USING (sim_id, cycle_no, ix, iy, iz)"""

MESH_CONSERVATION = """
    WITH sound AS (
        SELECT sim_id, cycle_no, mass, mass * (energy + avg((xd * xd + yd * yd + zd * zd) / 2)) AS whole_energy
        FROM (SELECT *, unnest(node_list) AS node_no FROM (SELECT DISTINCT * FROM block_elements)
              WHERE isfinite(mass) AND isfinite(energy) AND len(node_list) = 8)
        JOIN (SELECT DISTINCT * FROM block_nodes WHERE isfinite(xd) AND isfinite(yd) AND isfinite(zd))
             USING (sim_id, cycle_no, rank_no, node_no)
        GROUP BY sim_id, cycle_no, rank_no, elem_no, mass, energy HAVING count(*) = 8),
    cells AS (SELECT sim_id, count(DISTINCT (rank_no, elem_no)) AS n_cells FROM block_elements GROUP BY sim_id),
    dumps AS (
        SELECT sim_id, cycle_no, count(mass) AS n_sound, n_sound = coalesce(max(n_cells), 0) AS complete,
               coalesce(sum(mass), 0) AS total_mass, coalesce(sum(whole_energy), 0) AS total_energy
        FROM (SELECT sim_id, cycle_no FROM block_elements UNION SELECT sim_id, cycle_no FROM block_nodes)
        LEFT JOIN sound USING (sim_id, cycle_no) LEFT JOIN cells USING (sim_id)
        GROUP BY sim_id, cycle_no)
    SELECT *, CASE WHEN complete THEN total_mass / nullif(first(total_mass) OVER alike, 0) END AS mass_ratio,
           CASE WHEN complete THEN total_energy / nullif(first(total_energy) OVER alike, 0) END AS energy_ratio
    FROM dumps WINDOW alike AS (PARTITION BY sim_id, complete ORDER BY cycle_no)"""

# The Jacobian determinant is at most quadratic along each axis, so two Gauss points per axis integrate it exactly.
MESH_DEFORMATION = f"""
    WITH cells AS (SELECT DISTINCT sim_id, cycle_no, rank_no, elem_no, node_list FROM block_elements),
    corners AS (
        SELECT sim_id, cycle_no, rank_no, elem_no, list([x, y, z] ORDER BY slot) AS corner
        FROM (SELECT *, unnest(node_list) AS node_no, unnest(range(8)) AS slot FROM cells WHERE len(node_list) = 8)
        JOIN (SELECT DISTINCT * FROM block_nodes WHERE isfinite(x) AND isfinite(y) AND isfinite(z))
             USING (sim_id, cycle_no, rank_no, node_no)
        GROUP BY sim_id, cycle_no, rank_no, elem_no HAVING count(*) = 8),
    gauss AS (SELECT 0.5 + unnest([-0.5, 0.5]) / sqrt(3)),
    measured AS (
        SELECT sim_id, cycle_no, rank_no, elem_no,
               avg(array_inner_product({_interpolate_edges("01 32 45 76", "v", "w")}, array_cross_product(
                   {_interpolate_edges("03 12 47 56", "u", "w")}, {_interpolate_edges("04 15 37 26", "u", "v")}))) AS integral,
               max(greatest({", ".join(map(_face_area, ["0123", "4567", "0154", "1265", "2376", "3047"]))})) AS area
        FROM corners, gauss across(u), gauss along(v), gauss upwards(w) GROUP BY ALL),
    shapes AS (
        SELECT *, CASE WHEN abs(integral) < 1e-12 THEN 0 ELSE integral END AS volume,
               cycle_no = min(cycle_no) OVER (PARTITION BY sim_id) AS is_first
        FROM cells LEFT JOIN measured USING (sim_id, cycle_no, rank_no, elem_no))
    SELECT sim_id, cycle_no, rank_no, elem_no, volume, volume / nullif(area, 0) AS thickness,
           volume / max(volume) FILTER (is_first AND volume > 0) OVER same_cell AS rel_volume
    FROM shapes WINDOW same_cell AS (PARTITION BY sim_id, rank_no, elem_no)"""

SPLIT_MESH_BLOCKS = f"""
    WITH offsets AS (
        SELECT *, ix::BIGINT - min(ix) OVER mesh AS dx, iy::BIGINT - min(iy) OVER mesh AS dy,
               iz::BIGINT - min(iz) OVER mesh AS dz
        FROM mesh_elements WINDOW mesh AS (PARTITION BY mesh_id)),
    cells AS (
        SELECT *, dx // edge + 2 * (dy // edge) + 4 * (dz // edge) AS rank_no
        FROM (SELECT *, (max(greatest(dx, dy, dz)) OVER (PARTITION BY mesh_id) + 2) // 2 AS edge FROM offsets)),
    named AS (
        SELECT elem_id, mesh_id, rank_no, unnest(node_list) AS node_no, generate_subscripts(node_list, 1) AS slot
        FROM cells),
    copies AS (
        SELECT *, row_number() OVER (PARTITION BY mesh_id, rank_no ORDER BY node_no) - 1 AS local_no
        FROM (SELECT DISTINCT mesh_id, rank_no, node_no FROM named JOIN mesh_nodes USING (mesh_id, node_no))),
    lists AS (
        SELECT elem_id, list(local_no ORDER BY slot) AS numbers
        FROM named LEFT JOIN copies USING (mesh_id, rank_no, node_no) GROUP BY elem_id),
    ghosts AS (
        SELECT own.elem_id, list_sort(list(DISTINCT other.rank_no)) AS ranks
        FROM ({_ADJACENT_PAIRS}) JOIN cells own ON own.elem_id = a JOIN cells other ON other.elem_id = b
        WHERE other.rank_no <> own.rank_no GROUP BY own.elem_id)
    SELECT elem_id, mesh_id, rank_no,
           row_number() OVER (PARTITION BY mesh_id, rank_no ORDER BY iz, iy, ix, elem_id) - 1 AS elem_no,
           CASE WHEN node_list IS NOT NULL THEN coalesce(numbers, []) END AS local_nodes,
           coalesce(ranks, []) AS ghost_ranks
    FROM cells LEFT JOIN lists USING (elem_id) LEFT JOIN ghosts USING (elem_id)"""
