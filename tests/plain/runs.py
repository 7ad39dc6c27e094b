"""Reference implementations of the benchmark run jobs: time steps, stall counters, power and energy."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby
from statistics import correlation, fmean, linear_regression

from tests.plain import group_rows

_PROGRESS = "time = <F>, dt=<F>, stop_time = <F>"
_ELAPSED = r"Elapsed Time = <F> seconds\."
_ELEMENTS = "Total number of elements: <I>"
_HEADERS = [
    r"Running problem size <I>\^3 per domain until completion",
    "Num processors: <I>",
    "Num threads: <I>",
]
_NUMBERS = {
    "<I>": "([0-9]{1,18})",
    "<F>": r"([0-9]+\.[0-9]+(?:e[+-][0-9]{2})?)",
    "<W>": r"([0-9]+(?:\.[0-9]+)?)",
}


def _parse_records(lines, template: str) -> dict:
    """Parse the lines matching a template into sorted (line number, *values) tuples, grouped by run."""
    pattern = re.compile(
        re.sub("<.>", lambda field: _NUMBERS[field[0]], template) + "\r?"
    )
    runs = defaultdict(list)
    for row in lines:
        if match := pattern.fullmatch(row.line or ""):
            runs[row[:2]].append(
                (row.line_no, *map(int if "<I>" in template else float, match.groups()))
            )
    return {run: sorted(records) for run, records in runs.items()}


def _last(lines, template: str) -> dict:
    return {
        run: records[-1][1] for run, records in _parse_records(lines, template).items()
    }


def _parse_frequency_mhz(run_name: str) -> int | None:
    match = re.fullmatch(r"([0-9]+(?:\.[0-9]+)?)([gm])hz", run_name.lower())
    return match and int(
        Fraction(match[1]) * (1000 if match[2] == "g" else 1) + Fraction(1, 2)
    )


def run_steps(tables):
    for run, steps in _parse_records(tables.run_log_lines, _PROGRESS).items():
        for idx, (line_no, time, dt, stop_time) in enumerate(steps):
            dt_growth = dt / steps[idx - 1][2] if idx and steps[idx - 1][2] else None
            yield *run, idx + 1, line_no, time, dt, stop_time, (
                time / stop_time if stop_time else None
            ), dt_growth


def run_log_audit(tables):
    for run, lines in group_rows(tables.run_log_lines, "sweep_id run_name").items():
        size, ranks, threads, elements = (
            _last(lines, template).get(run) for template in (*_HEADERS, _ELEMENTS)
        )
        steps = _parse_records(lines, _PROGRESS).get(run)
        reported_ranks = sorted(
            {
                rank
                for _, rank, _, _ in _parse_records(lines, "<I> <I> <I>").get(run, [])
            }
        )
        findings = {
            "no_header": None in (size, ranks, threads, elements),
            "ranks_not_cube": ranks is not None
            and max(round(ranks ** (1 / 3)), 1) ** 3 != ranks,
            "wrong_elements": None not in (size, ranks, elements)
            and elements != ranks * size**3,
            "unfinished": not steps or steps[-1][1] < steps[-1][3],
            "no_elapsed": not _parse_records(lines, _ELAPSED),
            "wrong_counters": ranks is not None
            and (len(reported_ranks) != ranks or reported_ranks != list(range(ranks))),
            "relaunched": len(_parse_records(lines, _HEADERS[0]).get(run, [])) > 1,
        }
        yield from (
            (*run, finding) for finding, detected in findings.items() if detected
        )


def stall_imbalance(tables):
    for run, records in _parse_records(tables.run_log_lines, "<I> <I> <I>").items():
        for field_idx, counter in enumerate(["resource", "no_issue"], start=2):
            stalls = {record[1]: record[field_idx] for record in records}
            mean = sum(stalls.values()) / len(stalls)
            worst_rank = max(sorted(stalls), key=stalls.get)
            imbalance = stalls[worst_rank] / mean if mean else None
            yield *run, counter, len(stalls), mean, min(stalls.values()), stalls[
                worst_rank
            ], worst_rank, imbalance


def step_trace_agreement(tables):
    runs = _parse_records(tables.run_log_lines, _PROGRESS)
    value_counts = defaultdict(Counter)
    for (sweep, _), steps in runs.items():
        for idx, step in enumerate(steps):
            value_counts[sweep, idx][step[1:3]] += 1
    modes = {
        key: max(sorted(counts), key=counts.get) for key, counts in value_counts.items()
    }
    for run, steps in runs.items():
        mismatches = [
            idx + 1 for idx, step in enumerate(steps) if step[1:3] != modes[run[0], idx]
        ]
        yield *run, len(steps), len(mismatches), min(mismatches, default=None)


def stall_frequency_trend(tables):
    with_frequency = (
        row
        for row in stall_imbalance(tables)
        if _parse_frequency_mhz(row[1]) is not None
    )
    for sweep_and_counter, rows in group_rows(
        with_frequency, lambda row: (row[0], row[2])
    ).items():
        mhz, means = zip(
            *((_parse_frequency_mhz(name), mean) for _, name, _, _, mean, *_ in rows)
        )
        if len(set(mhz)) > 1 and len(set(means)) > 1:
            yield *sweep_and_counter, len(rows), linear_regression(
                mhz, means
            ).slope, correlation(mhz, means)
        else:
            yield *sweep_and_counter, len(rows), (
                0.0 if len(set(mhz)) > 1 else None
            ), None


def power_phases(tables):
    for run, readings in _parse_records(tables.power_lines, "<W>").items():
        for phase_no, (is_active, phase) in enumerate(
            groupby(readings, lambda reading: reading[1] >= 640), start=1
        ):
            line_numbers, watts = zip(*phase)
            yield *run, phase_no, is_active, line_numbers[0], line_numbers[-1], len(
                line_numbers
            ), fmean(watts)


def power_threshold_fit(tables):
    for run, readings in _parse_records(tables.power_lines, "<W>").items():
        watts = sorted(reading for _, reading in readings)
        threshold, n_idle = fmean(watts), 0
        while n_idle != (
            n_idle := sum(round(reading, 6) < round(threshold, 6) for reading in watts)
        ):
            threshold = (fmean(watts[:n_idle]) + fmean(watts[n_idle:])) / 2
        idle_mean = fmean(watts[:n_idle]) if n_idle else None
        yield *run, threshold, n_idle, len(watts) - n_idle, idle_mean, fmean(
            watts[n_idle:]
        )


def stream_run_energy(tables):
    traces = _parse_records(tables.power_lines, "<W>")
    for run, elapsed in _last(tables.run_log_lines, _ELAPSED).items():
        if active_watts := [watts for _, watts in traces.get(run, []) if watts >= 640]:
            yield *run, elapsed, len(active_watts), fmean(
                active_watts
            ), elapsed * fmean(active_watts)


def frequency_tradeoff(tables):
    runs = (
        (sweep, name, _parse_frequency_mhz(name), time, *rest)
        for sweep, name, time, _, *rest in sorted(stream_run_energy(tables))
    )
    for rows in group_rows(
        (run for run in runs if run[2] is not None and run[3] > 0), lambda run: run[0]
    ).values():
        max_freq_run, min_energy_run = max(rows, key=lambda run: run[2]), min(
            rows, key=lambda run: run[5]
        )
        yield from (
            (
                *run,
                run[3] / max_freq_run[3],
                run[5] / max_freq_run[5],
                run is min_energy_run,
            )
            for run in rows
        )


def energy_time_frontier(tables):
    sizes = _last(tables.run_log_lines, _ELEMENTS)
    with_size = (row for row in stream_run_energy(tables) if row[:2] in sizes)
    for elements, rows in group_rows(with_size, lambda row: sizes[row[:2]]).items():
        costs = [(row[2], round(row[5], 3)) for row in rows]
        for row, cost in zip(rows, costs):
            if not any(
                other != cost and other[0] <= cost[0] and other[1] <= cost[1]
                for other in costs
            ):
                yield *row[:2], elements, row[2], row[5]
