"""Operators for benchmark run logs, power traces and sweeps."""

RUN_KEY = ["sweep_id", "run_name"]
LINE_KEY = [*RUN_KEY, "line_no"]
