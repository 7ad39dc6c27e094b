"""Tests that run jobs on small synthetic inputs and compare the output with hand-computed results."""

import math
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from tallyworks.plans import (
    grids,
    latency,
    mesh,
    retrieval,
    runs,
    scoring,
    series,
    stages,
    studies,
)
from tests.odd_tables import START
from tests.support import assert_rows_equal, create_data_dir, collect_rows

RARE, COMMON = math.log(3), math.log(3 / 2)
# Sweep ID -> (ranks, threads, elapsed seconds).
SWEEPS = {1: (8, 8, 96.0), 2: (8, 2, 288.0), 3: (1, 8, 48.0)}
TIMINGS = {
    (0, 0): [2.664093, 2.677451, 2.763472, 2.727365, 2.699879],
    (0, 1): [2.605772, 2.727280, 2.636737, 2.732880, 2.680337],
    (1, 0): [2.744826, 2.667108, 2.669274, 2.672136, 2.657645],
    (1, 1): [2.742396, 2.699078, 2.630590, 2.710697, 2.784135],
}


def make_log_lines(ranks: int, threads: int, seconds: float) -> list[str]:
    return [
        "warning: no counters",
        "Running problem size 70^3 per domain until completion",
        f"Num processors: {ranks}",
        f"Num threads: {threads}",
        "Total number of elements: 2744000",
        "time = 1.000000e-07, dt=1.000000e-07, stop_time = 1.000000e-05",
        "1 30 5",
        "time = 2.200000e-07, dt=1.200000e-07, stop_time = 1.000000e-05",
        f"Elapsed Time = {seconds:f} seconds.",
        "0 10 2",
    ]


def make_log_rows(sweep_id: int, lines: list[str], lost: int = 0) -> list[tuple]:
    return [
        (sweep_id, "2ghz", line_no, START, f"{line}\r")
        for line_no, line in enumerate(lines, start=1 + lost)
    ]


def make_two_cube_dump(
    cycle: int, energy: float, speed: float
) -> tuple[list[tuple], list[tuple]]:
    """Build element and node rows for two adjacent unit cubes, one per rank. Rank 1's nodes are offset by 0.25 in x."""
    elements = [(1, cycle, rank, 0, list(range(8)), 2.0, energy) for rank in (0, 1)]
    nodes = [
        (
            1,
            cycle,
            rank,
            node_id,
            rank + x,
            y,
            z,
            1.25 * rank + x,
            float(y),
            float(z),
            speed,
            0.0,
            0.0,
        )
        for rank in (0, 1)
        for node_id, (z, y, x) in enumerate(product((0, 1), repeat=3))
    ]
    return elements, nodes


MESH_DUMPS = [
    make_two_cube_dump(0, 5.0, 0.0),
    make_two_cube_dump(1, 5.0, 0.0),
    make_two_cube_dump(2, 3.0, 2.0),
    make_two_cube_dump(3, 4.0, 2.0),
]
INPUT_TABLES = {
    "corpus_files": [
        ("d1", START, None, "a  b\ta\n"),
        ("d10", START, None, "b"),
        ("e", START, None, " "),
    ],
    "documents": [(1, "a  b\ta\n"), (10, "b"), (2, " ")],
    "stage_lines": [
        (1, "DocSize", 1, 3, "a@b@d\t2/5"),
        (1, "DocSize", 2, 3, "cut@d\t1/"),
        (2, "TF", 1, 3, "w@d\t0.5"),
        (2, "TF", 2, 3, "x@d\t2.5E-1"),
        (2, "IDF", 1, 3, "w@d\t3.0"),
    ],
    "grid_runs": [
        (run_id, 1, "square", 3, *configuration, START, seconds)
        for run_id, (configuration, seconds) in enumerate(
            (c, s) for c in TIMINGS for s in TIMINGS[c]
        )
    ],
    "series_points": [(1, i, i / 2, float(i * i), START) for i in (1, 2, 3, 4, 6)],
    "rtt_samples": [
        (1, 0, 32, n, "a", "b", START, float(s))
        for n, s in enumerate([100, *range(1, 10), 200])
    ],
    "run_log_lines": [
        row
        for sweep_id, run in SWEEPS.items()
        for row in make_log_rows(sweep_id, make_log_lines(*run))
    ],
    "power_lines": make_log_rows(1, ["590", "700", "710", "595"], lost=2),
    "mesh_elements": [
        (0, 1, 0, 0, 0, [2, 1], 8.0, 0.0, 5.0, 0.0, 5.0, 0.02),
        (1, 1, 1, 0, 0, [2, 3], 4.0, 0.0, -1.0, 0.0, -1.0, 0.0),
        (2, 1, 2, 0, 0, [4], 1.0, 0.0, 5.0, 0.0, 5.0, -0.02),
    ],
    "mesh_nodes": [
        (1, node_id, x, 0.0, 0.0, 0.0, 0.0, 0.0)
        for node_id, x in enumerate([10.0, 20.0, 30.0, 30.0], 1)
    ],
    # The first dump is missing a node, and every row in the other dumps is duplicated.
    "block_elements": MESH_DUMPS[0][0]
    + [row for elements, _ in MESH_DUMPS[1:] for row in elements * 2],
    "block_nodes": MESH_DUMPS[0][1][1:]
    + [row for _, nodes in MESH_DUMPS[1:] for row in nodes * 2],
}
STDDEV = math.sqrt(60 / 9)
# (copy count, owner rank, x position) of the cubes' nodes, indexed by ix.
PLANES = [(1, 0, 0.0), (2, 1, 1.25), (1, 1, 2.25)]
SQUARE_FUNCTION_SAMPLES = [
    (1.0, 1.0, 2.0),
    (50.5, 2550.25, 101.0),
    (100.0, 10000.0, 200.0),
]

EXPECTED_ROWS = {
    scoring.read_corpus: [("d1", "a  b\ta\n"), ("d10", "b"), ("e", " ")],
    scoring.read_corpus_lines: [("d1", 0, "a  b\ta"), ("d10", 0, "b"), ("e", 0, " ")],
    scoring.corpus_size: [(3, 1, 9, 4, 2, 3, 3)],
    scoring.tokenize_whitespace: [
        ("d1", 1, "a", 3),
        ("d1", 2, "b", 3),
        ("d1", 3, "a", 3),
        ("d10", 1, "b", 1),
    ],
    scoring.tokenize_space: [
        ("d1", 1, "a", 3),
        ("d1", 2, "", 3),
        ("d1", 3, "b\ta", 3),
        ("d10", 1, "b", 1),
    ],
    scoring.term_counts: [("d1", "a", 2), ("d1", "b", 1), ("d10", "b", 1)],
    scoring.doc_sizes: [("d1", "a", 2, 3), ("d1", "b", 1, 3), ("d10", "b", 1, 1)],
    scoring.term_frequency: [("d1", "a", 2 / 3), ("d1", "b", 1 / 3), ("d10", "b", 1.0)],
    scoring.document_frequency: [("a", 1, 2, RARE), ("b", 2, 2, COMMON)],
    scoring.inverse_document_frequency: [
        ("d1", "a", 1, RARE),
        ("d1", "b", 2, COMMON),
        ("d10", "b", 2, COMMON),
    ],
    scoring.tfidf_report: [
        (1, "10@b", COMMON),
        (2, "1@a", RARE * 2 / 3),
        (3, "1@b", COMMON / 3),
    ],
    scoring.tfidf_variant_diff: [
        ("d1", 0, 1, 1, 2, False),
        ("d10", 0, 1, 0, 0, False),
        ("e", 0, 0, 0, 0, True),
    ],
    retrieval.inverted_index: [("a", 1, ["d1"]), ("b", 2, ["d1", "d10"])],
    retrieval.inverted_index_pages: [("a", 0, ["d1"]), ("b", 0, ["d1", "d10"])],
    stages.write_keyed_text: [("a@d1\t2",), ("b@d1\t1",), ("b@d10\t1",)],
    stages.read_keyed_text: [
        (1, "DocSize", 1, "ok", "a@b", "d", 2, 5, None),
        (1, "DocSize", 2, "bad_value", None, None, None, None, None),
        (2, "TF", 1, "ok", "w", "d", None, None, 0.5),
        (2, "TF", 2, "ok", "x", "d", None, None, 0.25),
        (2, "IDF", 1, "ok", "w", "d", None, None, 3.0),
    ],
    stages.stage_size_audit: [(1, "d", 5, 2, 3, False)],
    stages.combine_scores: [(2, "d", "w", 1.5, 1, 1), (2, "d", "x", 0.25, 1, 0)],
    grids.sample_function: [
        (1, "square", 3, i, x, y)
        for i, (x, y, _) in enumerate(SQUARE_FUNCTION_SAMPLES, 1)
    ],
    grids.function_derivative: [
        (1, "square", 3, i, *point)
        for i, point in enumerate(SQUARE_FUNCTION_SAMPLES, 1)
    ],
    grids.write_series: [
        (1, "square", "fn-3.dat", *point) for point in SQUARE_FUNCTION_SAMPLES
    ],
    series.series_derivative: [
        (1, i, i / 2, 1.0 * i * i, {2: 8.0, 3: 12.0}.get(i)) for i in (1, 2, 3, 4, 6)
    ],
    latency.trial_stats: [(1, 0, 32, 9, 5.0, STDDEV)],
    latency.trial_report: [(1, 32, [0], [5.0], [STDDEV])],
    studies.rank_configs: [
        (
            1,
            *configuration,
            5,
            sum(times) / 5,
            sorted(times)[2],
            min(times),
            max(times),
            *ranks,
        )
        for (configuration, times), ranks in zip(
            TIMINGS.items(), [(3, 3), (1, 2), (2, 1), (4, 4)]
        )
    ],
    runs.parse_run_logs: [
        (sweep_id, "2ghz", 70, ranks, threads, 2744000, seconds, 2, 2, 1)
        for sweep_id, (ranks, threads, seconds) in SWEEPS.items()
    ],
    runs.active_power: [(1, "2ghz", 4, 0, 648.75, 710.0, 2, 705.0)],
    runs.scaling_summary: [
        (sweep_id, "2ghz", 2000, seconds, 2, 20.0, 3.5, watts)
        for sweep_id, seconds, watts in [
            (1, 96.0, 705.0),
            (2, 288.0, None),
            (3, 48.0, None),
        ]
    ],
    runs.lost_run_lines: [("power", 1, "2ghz", 1, 2, 2)],
    runs.parallel_efficiency: [
        (70, 2000, 8, 8, 1, 48.0, 3.0, 0.75, 0.5),
        (70, 2000, 8, 2, 1, 144.0, 1.0, 1.0, 1.0),
        (70, 2000, 1, 8, 1, 24.0, 1.0, 1.0, 1.0),
    ],
    mesh.gather_members: [
        (0, 1, [20.0, 10.0], [0.0, 0.0], [0.0, 0.0], 0),
        (1, 1, [20.0, 30.0], [0.0, 0.0], [0.0, 0.0], 0),
        (2, 1, [30.0], [0.0], [0.0], 0),
    ],
    mesh.allocate_to_members: [
        (1, 1, 1, 4.0),
        (1, 2, 2, 6.0),
        (1, 3, 1, 2.0),
        (1, 4, 1, 1.0),
    ],
    mesh.border_nodal_mass: [(1, 3, 30.0, 0.0, 0.0, 2, 2, 3.0)],
    mesh.grid_neighbors: [
        (element_id, 1, value, lower, upper, value, 0.0, value, 0.0)
        for element_id, value, lower, upper in [
            (0, 5.0, 5.0, -1.0),
            (1, -1.0, 5.0, 5.0),
            (2, 5.0, -1.0, 0.0),
        ]
    ],
    mesh.limiting_row: [(1, 0, 5.0, 2)],
    mesh.bounds_audit: [
        (1, "volume", 3, 1, 1),
        (1, "viscosity", 3, 0, None),
        (1, "not_finite", 3, 0, None),
    ],
    mesh.assemble_mesh_blocks: [
        (
            1,
            cycle,
            node_id - (cycle == 0),
            x,
            y,
            z,
            *PLANES[x],
            1.0 * y,
            1.0 * z,
            x % 2 / 4,
        )
        for cycle in range(4)
        for node_id, (z, y, x) in enumerate(product((0, 1), (0, 1), (0, 1, 2)))
        if cycle or node_id
    ],
    mesh.mesh_conservation: [
        (1, 0, 1, False, 2.0, 10.0, None, None),
        (1, 1, 2, True, 4.0, 20.0, 1.0, 1.0),
        (1, 2, 2, True, 4.0, 20.0, 1.0, 1.0),
        (1, 3, 2, True, 4.0, 24.0, 1.0, 1.2),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return create_data_dir(tmp_path_factory.mktemp("worked"), **INPUT_TABLES)


@pytest.fixture(scope="module")
def results(spark, folder):
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job: collect_rows(job(spark, folder)), job)
            for job in EXPECTED_ROWS
        }


@pytest.mark.parametrize("job", EXPECTED_ROWS)
def test_job_output_matches_expected_rows(results, job):
    assert_rows_equal(
        sorted(results[job].result(), key=repr), sorted(EXPECTED_ROWS[job], key=repr)
    )
