"""Small edge-case tables for tests. All rows are synthetic, including the malformed ones."""

import itertools
import math
from datetime import datetime, timedelta
from random import Random

# The next two hours include the daylight saving time gap in America/New_York.
START = datetime(2024, 3, 10, 1, 0)
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

EDGE_CASE_TEXTS = [
    "",
    " ",
    "\n",
    "\r\n\r\n",
    " a b",
    "a  b ",
    "a\n\nb\r",
    "a\tb\x0bc\x0cd",
    "a\r\nb \n   \n",
    "a\xa0b a\u2028b a\x85b\x85",
    "\x01 a\x02 \x03a a\x00b \x1f",
    "\ufeffa \ufeffa",
    'a@b.c k=v x/y "q" \\ a@ @',
    "\U0001f600 \uffee \xe9 e\u0301 Z z",
    "a a a a b a a",
]
EDGE_CASE_NAMES = [
    "doc1",
    "doc10",
    "Doc1",
    "a b+c%20",
    "x,y=[z]",
    "at@name",
    "tab\tname",
    "line\nname",
    "\ufeffmark",
]


def _timestamp_at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def _text(random: Random) -> str:
    words = random.choices(
        [f"w{n}" for n in range(40)],
        [1 / (n + 1) for n in range(40)],
        k=random.randint(1, 25),
    )
    return " ".join(words)


def _with_duplicates(random: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + random.choices(rows, k=len(rows) // 5)
    random.shuffle(rows)
    return rows


def _corpus(random: Random) -> dict[str, list[tuple]]:
    texts = [
        *EDGE_CASE_TEXTS,
        *(_text(random) for _ in range(20)),
        *["copy of this w1"] * 7,
        *["copy of this w2"] * 3,
    ]
    templates = [
        "form with blanks to fill",
        "form form with with blanks blanks to to fill fill",
        "form with blanks to w9",
    ]
    texts += [f"{templates[n % 3]} " * 4 + f"only{n} " * (n % 5) for n in range(20)]
    names = [
        f"f{n}" for n in range(len(texts) - len(EDGE_CASE_NAMES))
    ] + EDGE_CASE_NAMES
    files = [
        (
            name,
            _timestamp_at(random.randint(0, 3) * 50_000),
            random.choice([None, "t1", "t1", "T1", ""]),
            text,
        )
        for name, text in zip(names, texts)
    ]
    changes = [
        (
            change_id,
            random.choice(names[::4] + ["new1", "new2", "doc1", "doc1"]),
            random.choice(["put", "put", "put", "delete", "PUT", None]),
            _timestamp_at(random.randint(0, 3) * 50_000),
            random.choice(
                [None, _text(random), _text(random), random.choice(EDGE_CASE_TEXTS)]
            ),
        )
        for change_id in range(-3, 60)
    ]
    queries = [None, "", " \t", "a", "a a", "a b", " b\ta ", "a a b"]
    queries += ["w0", "w0", "w0 w1", "w1 w0 w0", "a nowhere", "\x01"]
    return {
        "corpus_files": files,
        "corpus_changes": _with_duplicates(random, changes),
        "search_requests": list(enumerate(queries)),
        "documents": list(enumerate([None, *texts], start=-2)),
    }


def _make_stage_lines(random: Random) -> list[tuple]:
    keys = [
        "a@d1",
        "a@d2",
        "b@d1",
        "@d1",
        "x@y@d2",
        "t\tu@d3",
        "k=v/w@d 4",
        "a@",
        "nokey",
        "",
    ]
    values = {
        "WordCount": [
            "1",
            "2",
            "007",
            "999999999",
            "0",
            "1234567890",
            "-1",
            "1 ",
            "3\r",
            "\u0663",
            "1/2",
        ],
        "DocSize": ["1/4", "2/5", "7/3", "0/4", "1/0", "1/2/3", "2"],
        "TF": ["0.25", "1.5E-2", "0.0", "2.0E10", "1.5e-2", "1.0E100", "1", ".5"],
        "IDF": ["1.0986", "3.5", "NaN", "1.0E+2"],
        "tf": ["0.5"],
    }
    jobs = {
        1: ["WordCount"],
        2: ["DocSize"],
        3: ["WordCount", "DocSize"],
        4: ["TF", "IDF"],
        5: ["WordCount", "tf"],
    }
    rows = [
        (
            job,
            stage,
            line_no,
            random.randint(1, 9),
            f"{random.choice(keys)}\t{random.choice(values[stage])}",
        )
        for job, stages in jobs.items()
        for stage in stages
        for line_no in range(1, 41)
    ]
    return rows + [
        (1, "DocSize", 1, 12, "a@d1\tbroken"),
        (1, "WordCount", 41, 1, None),
        (1, "WordCount", 42, 1, "a@d1 3"),
        (6, "WordCount", 1, 0, "a@d1\t3"),
        (7, "DocSize", 1, -4, "a@d1\t3/4"),
    ]


def _make_series_points(random: Random) -> list[tuple]:
    indices_by_series = {
        1: [i for i in range(1, 90) if random.random() < 0.85]
        + [190, 291, 393, 394, 395],
        2: range(-16, 12),
        3: [5],
        4: [1, 2, 10**17, 10**17 + 1, 10**17 + 2],
    }
    values = [0.0, 1.0, 1.0, 1.0, 2.0, -5.0]
    rows = [
        (
            series,
            i,
            random.choice([i % 4000 / 4] * 9 + [3.0]),
            random.choice(values),
            _timestamp_at(random.randint(0, 2)),
        )
        for series, indices in indices_by_series.items()
        for i in indices
        for _ in range(random.choice([1, 1, 3]))
    ]
    rows += [(5, i, 7.0, float(i), _timestamp_at(1)) for i in range(1, 6)] + [
        (5, 3, 8.0, 0.0, _timestamp_at(0))
    ]
    rows += [
        (6, i, float(i), float(2 < i < 40), _timestamp_at(0)) for i in range(1, 44)
    ]
    rows += [
        (series, 3, invalid, 1.0, _timestamp_at(9))
        for series in (1, 7)
        for invalid in NON_FINITE_VALUES
    ]
    rows += [(2, 4, 1.0, invalid, _timestamp_at(9)) for invalid in NON_FINITE_VALUES]
    return _with_duplicates(random, rows)


def _make_grid_runs(random: Random) -> list[tuple]:
    rows = [
        (
            random.choice([1, 1, 1, 2, 3, 4]),
            random.choice(["sin", "cos", "square", "Sin", None]),
            random.choice([2, 3, 26, 129, 1, 0, -5, None]),
            random.choice([0, 1, 0, 1, 2, None]),
            random.choice([0, 1, 0, 1, -1, None]),
            random.choice(
                [
                    1.0,
                    1.5,
                    2.5,
                    0.0,
                    -1.0,
                    random.choice(NON_FINITE_VALUES),
                    *[random.uniform(1, 3)] * 4,
                ]
            ),
        )
        for _ in range(200)
    ]
    rows += [(5, "sin", 1500, blocking, 0, 0.1) for blocking in (0, 0, 0, 1, 1)] + [
        (6, "cos", 2, 1, 1, 4.0)
    ]
    return [(run_id, *row[:5], START, row[5]) for run_id, row in enumerate(rows)]


def _make_latency_tables(random: Random) -> dict[str, list[tuple]]:
    hosts = [
        ("h1", "s1"),
        ("h2", "s1"),
        ("h3", "s2"),
        ("H3", "S2"),
        ("h4", None),
        ("h5", "s2"),
    ]
    links = [
        ("h1", "h2"),
        ("h2", "h1"),
        ("h2", "h3"),
        ("h3", "H3"),
        ("h4", "h1"),
        ("h5", "h5"),
        ("h6", "h7"),
    ]
    rows = []
    for probe, pair in itertools.product(range(1, 13), range(2)):
        link = random.choice(links) if pair else links[probe % 2]
        for size, trial in itertools.product([32, 64, 1024, 4096], range(-1, 12)):
            base_rtt = random.randint(30, 70 if link in links[:3] else 140) / 1e6
            seconds = random.choice(
                [base_rtt] * 12
                + [base_rtt * 9, 0.0, -base_rtt, random.choice(NON_FINITE_VALUES)]
            )
            endpoints = [None if random.random() < 0.04 else host for host in link]
            if random.random() < 0.7:
                rows.append(
                    (
                        probe,
                        pair,
                        size,
                        trial,
                        *endpoints,
                        _timestamp_at(probe // 2 * 25),
                        seconds,
                    )
                )
    rows += [
        (20, 0, size, trial, "h8", "h9", START, 0.00005)
        for size in (32, 64)
        for trial in range(4)
    ]
    rows += [
        (21, 0, 32, 0, None, None, START, 0.1),
        (22, 0, 32, 1, None, None, START, None),
    ]
    return {"rtt_samples": _with_duplicates(random, rows), "cluster_hosts": hosts}


def make_log_lines(
    size: int = 3, ranks: int = 8, steps: int = 4, elapsed: float = 10.5
) -> list[str]:
    """Return the log lines of a valid, completed run."""
    return [
        f"Running problem size {size}^3 per domain until completion",
        f"Num processors: {ranks}",
        "Num threads: 2",
        f"Total number of elements: {ranks * size**3}",
        "",
        *(
            f"time = {n / steps:e}, dt={1 / steps:e}, stop_time = {1:e}"
            for n in range(1, steps + 1)
        ),
        f"Elapsed Time = {elapsed:f} seconds.",
        *(
            f"{rank} {int(elapsed * 100) + rank % 3} {70 - rank}"
            for rank in range(ranks)
        ),
    ]


def _make_run_tables(random: Random) -> dict[str, list[tuple]]:
    noise = [
        None,
        "Warning: x",
        " 1 2 3",
        "1 2 3\r\r",
        "1 2 3\n",
        f"{'9' * 19} 1 1",
        "Elapsed Time = nan seconds.",
    ]
    power_values = [
        "595.5",
        "600",
        "639.9",
        "640",
        "700.25",
        "701",
        "810.125",
        "",
        "ERR",
        "-1.0",
        "650,5",
        "650.",
        None,
    ]
    logs, traces = {}, {}
    for run in itertools.product(
        range(1, 7), ["2ghz", "2GHz", "1.0005ghz", "900.5Mhz", "ondemand"]
    ):
        ranks = random.choice([1, 8, 8, 6])
        steps = random.choice([4, 4, 30])
        lines = make_log_lines(run[0] % 2 + 2, ranks, steps, random.randint(1, 4) * 2.5)
        if random.random() < 0.6:
            lines = [line for line in lines if random.random() < 0.9] + random.choices(
                noise, k=2
            )
            lines += make_log_lines(4, 1, 2, 3.0)[: random.choice([0, 0, 6, 9])]
        logs[run] = lines
        readings = random.choices(power_values, k=random.randint(0, 25))
        traces[run] = [line for line in readings for _ in range(random.randint(1, 4))]
    max_value = "9" * 18
    logs[7, "1ghz"] = [f"{rank} {max_value} 0" for rank in range(12)] + [
        "time = 0.0, dt=0.0, stop_time = 0.0"
    ] * 2
    logs[7, "2ghz"] = [
        f"0 {max_value} 0",
        f"Num processors: {max_value}",
        *make_log_lines(10**5, 1, 1, 0.0)[2:6],
    ]
    logs[8, "3ghz"] = [
        f"Running problem size {max_value}^3 per domain until completion",
        *make_log_lines(2, 0)[1:],
    ]
    logs[8, "4ghz"] = [
        f"Running problem size {max_value}^3 per domain until completion",
        *make_log_lines(2, 8)[1:],
    ]
    logs[9, ""] = [None]
    traces[7, "2ghz"], traces[10, "1ghz"], traces[10, "2ghz"] = (
        ["700"],
        ["595.7"] * 9,
        ["ERR"],
    )
    traces[11, "spike"] = ["600.5", "601", "9" * 22]
    traces[11, "up"] = [f"{1.3**n:.1f}" for n in range(40)]
    traces[11, "down"] = [f"{40000 - 1.3**n:.1f}" for n in range(40)]

    def to_numbered_rows(lines_by_run: dict) -> list[tuple]:
        rows = [
            (
                *run,
                2 * idx + 1,
                _timestamp_at(random.randint(0, 99)),
                line and line + random.choice(["", "\r"]),
            )
            for run, lines in lines_by_run.items()
            for idx, line in enumerate(lines)
        ]
        return _with_duplicates(random, rows)

    return {
        "run_log_lines": to_numbered_rows(logs),
        "power_lines": to_numbered_rows(traces),
    }


def _make_mesh_tables(random: Random) -> dict[str, list[tuple]]:
    def maybe_corrupt(value: float, probability: float = 0.05) -> float | None:
        return (
            random.choice(NON_FINITE_VALUES) if random.random() < probability else value
        )

    int_max = 2**31 - 1
    shapes = {
        1: (range(7), range(7), range(4)),
        2: (range(-4, 36), [0], [0]),
        3: ([int_max - 1, int_max], [0, 1], [-int_max - 1]),
    }
    elements, nodes = [], []
    for mesh, shape in shapes.items():
        node_numbers = {}
        for grid_index in itertools.product(*shape):
            if mesh == 1 and random.random() < 0.25:
                continue
            corners = [
                tuple(map(sum, zip(grid_index, offset)))
                for offset in itertools.product((0, 1), repeat=3)
            ]
            valid_list = [
                node_numbers.setdefault(corner, len(node_numbers)) for corner in corners
            ]
            invalid_lists = [
                None,
                [],
                valid_list[:5],
                valid_list + valid_list[:1],
                [None, None] + valid_list[2:],
                [9999] + valid_list[1:],
                [0] * 8,
            ]
            pressure = (
                random.choice([0.0] * 5 + [1.0, 4.0, 5.0, 8.0, -2.0])
                if grid_index[0] < 3
                else 0.0
            )
            values = [
                random.uniform(1, 2),
                3.5,
                pressure,
                random.choice([0.0, 1e12, 2e12]),
            ]
            values += [
                random.choice([1.0, 0.0, -0.5]),
                random.choice([0.0, 2.0, -2.0, 0.5]),
            ]
            node_list = (
                random.choice(invalid_lists) if random.random() < 0.15 else valid_list
            )
            elements.append((mesh, *grid_index, node_list, *map(maybe_corrupt, values)))
        for corner, node_no in node_numbers.items():
            position = [
                maybe_corrupt(index % 100 * 0.031 + random.uniform(0, 0.001), 0.01)
                for index in corner
            ]
            nodes.append(
                (
                    mesh,
                    node_no,
                    *position,
                    *(maybe_corrupt(random.uniform(-1, 1)) for _ in range(3)),
                )
            )
    elements += [(4, 0, 0, 0, None, *[None] * 6), (2, 50, 0, 0, [], *[0.0] * 6)]
    random.shuffle(elements)
    return {
        "mesh_elements": [(idx - 5, *element) for idx, element in enumerate(elements)],
        "mesh_nodes": nodes
        + [(5, 0, *[1.0] * 6)]
        + [(1, 5000 + node[1], *node[2:]) for node in nodes[:40]],
    }


def _make_block_tables(random: Random) -> dict[str, list[tuple]]:
    elements = [(3, 0, 0, 0, [0] * 8, 1.0, 1.0)]
    nodes = [(4, 0, 0, 0, -5, 0, 2**31 - 1, *[None] * 6)]
    for sim, cycle, rank in itertools.product((1, 2), range(5), range(3)):
        corruption_rate = 0.1 if cycle in (0, 3) else 0.0

        def maybe_corrupt(value: float) -> float | None:
            return (
                random.choice(NON_FINITE_VALUES)
                if random.random() < corruption_rate
                else value
            )

        for local_no, (ix, iy, iz) in enumerate(
            itertools.product(range(3), (0, 1), (0, 1))
        ):
            grid_index = (ix + 2 * rank, iy, iz)
            kinematics = [index + random.uniform(0, 1e-3) for index in grid_index] + [
                random.uniform(-1, 1) * (2 - sim)
            ] * 3
            if random.random() >= corruption_rate:
                nodes.append(
                    (
                        sim,
                        cycle,
                        rank,
                        local_no,
                        *grid_index,
                        *map(maybe_corrupt, kinematics),
                    )
                )
        for local_no in range(2):
            valid_list = list(range(4 * local_no, 4 * local_no + 8))
            invalid_lists = [
                None,
                [],
                valid_list[:5],
                valid_list + valid_list[:1],
                [None] + valid_list[1:],
                [99] + valid_list[1:],
                [1] * 8,
            ]
            node_list = (
                random.choice(invalid_lists)
                if random.random() < 5 * corruption_rate
                else valid_list
            )
            elements.append(
                (
                    sim,
                    cycle,
                    rank,
                    local_no,
                    node_list,
                    maybe_corrupt(1.5),
                    maybe_corrupt(random.random() * (2 - sim)),
                )
            )
    return {
        "block_elements": _with_duplicates(random, elements),
        "block_nodes": _with_duplicates(random, nodes),
    }


def build_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    random = Random(seed)
    return {
        **_corpus(random),
        "stage_lines": _make_stage_lines(random),
        "series_points": _make_series_points(random),
        "grid_runs": _make_grid_runs(random),
        **_make_latency_tables(random),
        **_make_run_tables(random),
        **_make_mesh_tables(random),
        **_make_block_tables(random),
    }
