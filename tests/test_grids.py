"""Tests for tabulated derivatives and their output data files."""

import math
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import sin

from tallyworks.operators.series.adaptive import UNEVEN_FUNCTIONS
from tallyworks.operators.series.grids import Interval, KnownFunction
from tallyworks.plans import grids, grids_sql
from tests.odd_tables import START
from tests.support import (
    assert_rows_equal,
    create_data_dir,
    collect_rows,
    collect_sql_rows,
    write_files,
    read_output_lines,
)

# The first, second and last lines of the data file for sin(x), keyed by grid size.
EXPECTED_LINES = {
    100: [
        "1.000000 0.841471 0.454649",
        "2.000000 0.909297 -0.350175",
        "100.000000 -0.506366 0.725616",
    ],
    1000: [
        "1.000000 0.841471 0.539418",
        "1.099099 0.890798 0.453655",
        "100.000000 -0.506366 0.860908",
    ],
}


@pytest.mark.parametrize("ngrid", EXPECTED_LINES)
def test_tabulate_matches_reference_output(spark, tmp_path, ngrid):
    grids.tabulate(spark, ngrid, str(tmp_path))
    lines = read_output_lines(tmp_path / f"fn-{ngrid}.dat")
    step = 99 / (ngrid - 1)
    assert [lines[0], lines[1], lines[-1]] == EXPECTED_LINES[ngrid]
    positions = [1 + step * i for i in range(ngrid)]
    assert lines == [
        f"{x:f} {math.sin(x):f} {math.cos(x) * math.sin(step) / step:f}"
        for x in positions
    ]


def test_large_grid_is_written_as_ordered_part_files(spark, tmp_path):
    grids.tabulate(spark, 30_000, str(tmp_path))
    positions = [
        float(line.split()[0]) for line in read_output_lines(tmp_path / "fn-30000.dat")
    ]
    assert len(list((tmp_path / "fn-30000.dat").glob("part-*"))) == 3
    assert len(positions) == 30_000 and positions == sorted(set(positions))


def test_tabulate_accepts_custom_function_and_interval(spark, tmp_path):
    points_df = grids.tabulate(
        spark, 3, str(tmp_path), lambda x: 3 * x * x + x, Interval(-1.0, 1.0)
    )
    assert_rows_equal(
        points_df, [(1, -1.0, 2.0, -5.0), (2, 0.0, 0.0, 1.0), (3, 1.0, 4.0, 7.0)]
    )


def test_tabulate_requires_at_least_two_points(spark, tmp_path):
    with pytest.raises(ValueError, match="two points"):
        grids.tabulate(spark, 1, str(tmp_path))


def test_writes_one_sorted_file_per_request(spark, odd_dir, tmp_path, as_if_large):
    write_files(tmp_path, {"data/study_id=99/earlier": ""})
    points = sorted(
        collect_rows(grids.function_derivative(spark, odd_dir, str(tmp_path)))
    )
    for study_id, name, ngrid in {row[:3] for row in points}:
        lines = read_output_lines(
            tmp_path
            / "data"
            / f"study_id={study_id}"
            / f"fn_name={name}"
            / f"file=fn-{ngrid}.dat"
        )
        expected = [row[4:] for row in points if row[:3] == (study_id, name, ngrid)]
        assert lines == [f"{x:f} {y:f} {dydx:f}" for x, y, dydx in expected]
    assert not (tmp_path / "data" / "study_id=99").exists()
    rejected = collect_rows(spark.read.parquet(str(tmp_path / "refused_requests")))
    assert {row[3] for row in rejected} == {
        "no_function",
        "unknown_function",
        "no_grid_size",
        "fewer_than_two_points",
    }
    requests = set(
        collect_sql_rows("SELECT study_id, fn_name, ngrid FROM grid_runs", odd_dir)
    )
    assert {row[:3] for row in rejected} == requests - {row[:3] for row in points}


def test_data_files_round_trip_to_six_decimals(spark, odd_dir):
    expected = [
        (study_id, name, f"fn-{ngrid}.dat", *(float(f"{value:f}") for value in values))
        for study_id, name, ngrid, _, *values in collect_sql_rows(
            grids_sql.FUNCTION_DERIVATIVE, odd_dir
        )
    ]
    assert sorted(collect_rows(grids.write_series(spark, odd_dir))) == sorted(expected)


def test_accuracy_and_refinement_support_custom_functions(spark, tmp_path):
    """The central difference error is exactly the squared grid spacing for x^3, and 0.5 at the kink."""
    functions = {
        "cube": KnownFunction(lambda x: x * x * x, lambda x: 3 * x * x),
        "kink": KnownFunction(
            lambda x: (x - 1) * (x > 1).cast("double"), lambda x: x * 0 + 1
        ),
    }
    data_dir = create_data_dir(
        tmp_path,
        grid_runs=[
            (n, 1, name, 12, 0, 0, START, 1.0) for n, name in enumerate(functions)
        ],
    )
    accuracy_df = grids.derivative_accuracy(spark, data_dir, functions).select(
        "fn_name", "dx", "max_error"
    )
    assert_rows_equal(accuracy_df, [("cube", 9.0, 81.0), ("kink", 9.0, 0.5)])
    refined_df = grids.grid_refinement(spark, data_dir, 0.4, functions).drop(
        "study_id", "ngrid"
    )
    assert_rows_equal(
        refined_df, [("cube", 4, 177, 81 / 256), ("kink", None, None, None)]
    )
    study_df = grids.study_functions(spark, [12, 12, 1], functions)
    assert_rows_equal(
        study_df, [("cube", 12, 9.0, 0, 81.0, 20.25), ("kink", 12, 9.0, 0, 0.5, 0.5)]
    )


def test_undefined_points_are_counted_and_error_grows_at_discontinuity(spark):
    rows_by_function = {
        row.function_name: row for row in grids.study_functions(spark, [100]).collect()
    }
    assert rows_by_function["log"][3:5] == (1, pytest.approx(math.log(3) / 2 - 1 / 2))
    assert rows_by_function["step"][3:] == (0, 0.5, 1.0)


def reference_grid_refinement(
    function, derivative, ngrid: int, rounds: int = 0
) -> tuple:
    x = 1 + 99 * np.arange(ngrid) / (ngrid - 1)
    step = 99 / (ngrid - 1)
    error = float(
        np.abs(
            (function(x + step) - function(x - step)) / (2 * step) - derivative(x)
        ).max()
    )
    if error > 0.001:
        return reference_grid_refinement(
            function, derivative, 2 * ngrid - 1, rounds + 1
        )
    return rounds, ngrid, error


def test_refinement_runs_until_convergence_and_logs_non_convergent_grids(
    spark, tmp_path, caplog
):
    def make_smooth_functions(backend) -> dict:
        """Return (function, derivative) pairs. The error for "cliff" grows over many step halvings before it falls."""
        return {
            "wave": (lambda x: backend.sin(5 * x), lambda x: 5 * backend.cos(5 * x)),
            "cliff": (
                lambda x: backend.tanh(30 * (x - 41.3)),
                lambda x: 30 - 30 * backend.tanh(30 * (x - 41.3)) ** 2,
            ),
        }

    non_convergent = {
        "step": UNEVEN_FUNCTIONS["step"],
        "wrong": KnownFunction(sin, sin),
    }
    functions = {
        name: KnownFunction(*pair) for name, pair in make_smooth_functions(F).items()
    } | non_convergent
    data_dir = create_data_dir(
        tmp_path,
        grid_runs=[
            (n, 1, name, 2, 0, 0, START, 1.0) for n, name in enumerate(functions)
        ],
    )
    expected = [
        (name, *reference_grid_refinement(*pair, 2))
        for name, pair in make_smooth_functions(np).items()
    ]
    assert [row[1] for row in expected] == [14, 19]
    refined_df = grids.grid_refinement(spark, data_dir, functions=functions).drop(
        "study_id", "ngrid"
    )
    assert_rows_equal(
        refined_df,
        [*expected, *((name, None, None, None) for name in non_convergent)],
        absolute=1e-9,
    )
    assert "no refinement makes 2 grids accurate" in caplog.text


def test_adaptive_cells_cover_interval_and_are_inaccurate_only_at_discontinuity(
    spark, tmp_path, as_if_large
):
    write_files(tmp_path, {"data/function_name=earlier/part": ""})
    cells = (
        grids.adapt_functions(spark, [2, 12, 12, 1], str(tmp_path), 0.01)
        .orderBy("x")
        .collect()
    )
    functions = {
        "wave": lambda x: math.sin(5 * x),
        "log": math.log,
        "step": lambda x: float(x * x > 2000),
    }
    for name, ngrid in product(functions, [2, 12]):
        grid_cells = [cell for cell in cells if cell[:2] == (name, ngrid)]
        starts, ends = (
            [Fraction(cell.cell_no + offset, 2**cell.depth) for cell in grid_cells]
            for offset in (0, 1)
        )
        assert [*starts, ngrid - 1] == [0, *ends]
        lines = read_output_lines(
            tmp_path / "data" / f"function_name={name}" / f"file=fn-{ngrid}.dat"
        )
        assert lines == [
            f"{cell.x:f} {functions[name](cell.x):f} {cell.dydx:f}"
            for cell in grid_cells
        ]
    discontinuity_x = pytest.approx(math.sqrt(2000), abs=1e-6)
    inaccurate_cells = sorted(
        (*cell[:3], cell.x) for cell in cells if not cell.accurate
    )
    assert inaccurate_cells == [
        ("step", 2, 26, discontinuity_x),
        ("step", 12, 23, discontinuity_x),
    ]
    outcomes_df = spark.read.parquet(str(tmp_path / "outcomes")).select(
        "function_name", "ngrid", "all_accurate"
    )
    assert_rows_equal(
        outcomes_df,
        [(name, ngrid, name != "step") for name, ngrid in product(functions, [2, 12])],
    )
