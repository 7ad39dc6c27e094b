"""Jobs that tabulate the functions requested in ``grid_runs`` and their derivatives."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, explode, lit, sin

from tallyworks.functions.numeric import six_decimals
from tallyworks.operators.series import adaptive, grids
from tallyworks.partitions import MAX_PARTITIONS, task_count
from tallyworks.session import run_concurrently
from tallyworks.sources import files
from tallyworks.sources.scratch import new_scratch_path
from tallyworks.sources.tables import load_table, write_table
from tallyworks.sources.text_files import write_lines, write_sorted_lines

_DATA_FILE = ["study_id", "fn_name", "file"]
_ADAPTED_FILE = ["function_name", "file"]
_LEAST_POINTS_PER_PART = 10_000


def _format_data_line() -> Column:
    return concat_ws(" ", *(six_decimals(name) for name in ("x", "y", "dydx")))


def _file_name() -> Column:
    return concat(lit("fn-"), col("ngrid").cast("string"), lit(".dat"))


def _sizes_to_df(spark: SparkSession, sizes: Sequence[int]) -> DataFrame:
    return spark.range(1).select(
        explode(lit(list(sizes)).cast("array<bigint>")).alias("ngrid")
    )


def _requests(
    spark: SparkSession,
    data_dir: str,
    functions: grids.Functions = grids.KNOWN_FUNCTIONS,
) -> DataFrame:
    return grids.get_valid_requests(load_table(spark, data_dir, "grid_runs"), functions)


def tabulate(
    spark: SparkSession,
    ngrid: int,
    output: str,
    function: grids.Function = sin,
    interval: grids.Interval = grids.DEFAULT_INTERVAL,
) -> DataFrame:
    """Differentiate one function on one grid, and write its ``x y dydx`` lines.

    Overwrites ``<output>/fn-<ngrid>.dat``, a directory whose part files are in grid order.
    """
    if ngrid < 2:
        raise ValueError("a grid needs at least two points")
    num_partitions = min(
        math.ceil(ngrid / _LEAST_POINTS_PER_PART), task_count(spark), MAX_PARTITIONS
    )
    indices = (
        spark.range(1, ngrid + 1, numPartitions=num_partitions)
        .toDF("i")
        .withColumn("ngrid", lit(ngrid))
    )
    points = grids.differentiate(indices, function, interval).drop("ngrid")
    write_lines(points, _format_data_line(), f"{output}/fn-{ngrid}.dat")
    return points


def sample_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate each requested function on its uniform grid over [1, 100]."""
    return grids.sample_function(
        grids.grid_indices(_requests(spark, data_dir)), grids.named_function
    )


def function_derivative(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the central difference of each requested function, and write the data files.

    Each request's ``x y dydx`` lines are written in grid order to the part files in
    ``<output>/data/study_id=<id>/fn_name=<name>/file=fn-<ngrid>.dat``. Invalid requests are
    written to ``<output>/refused_requests``. Both outputs are overwritten.
    """
    output = output or new_scratch_path(spark, "derivatives")
    runs = load_table(spark, data_dir, "grid_runs")
    points = grids.differentiate(
        grids.grid_indices(grids.get_valid_requests(runs)), grids.named_function
    )
    points_with_file = points.withColumn("file", _file_name())
    sorted_points = points_with_file.sortWithinPartitions(*_DATA_FILE, "i")
    run_concurrently(
        spark,
        [
            lambda: write_table(
                grids.refused_requests(runs), f"{output}/refused_requests"
            ),
            lambda: write_lines(
                sorted_points,
                _format_data_line(),
                f"{output}/data",
                partition_by=_DATA_FILE,
            ),
        ],
    )
    return points


def write_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the data files and read them back, returning the six-decimal values a plotting tool would see."""
    output = output or new_scratch_path(spark, "derivatives")
    function_derivative(spark, data_dir, output)
    schema = (
        "x double, y double, dydx double, study_id bigint, fn_name string, file string"
    )
    return spark.read.csv(files.literal(f"{output}/data"), schema, sep=" ").select(
        *_DATA_FILE, "x", "y", "dydx"
    )


def derivative_accuracy(
    spark: SparkSession,
    data_dir: str,
    functions: grids.Functions = grids.KNOWN_FUNCTIONS,
) -> DataFrame:
    """Measure the error of each request's central difference against the exact derivative.

    Each request must name one of `functions`, which may be user-defined.
    """
    return grids.derivative_errors(_requests(spark, data_dir, functions), functions)


def grid_refinement(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 0.001,
    functions: grids.Functions = grids.KNOWN_FUNCTIONS,
) -> DataFrame:
    """Halve each requested grid's spacing until its derivative error is within the tolerance.

    Each request must name one of `functions`, which may be user-defined. Requests that do not converge
    at any spacing have null results.
    """
    return grids.refine_grids(
        _requests(spark, data_dir, functions), tolerance, functions
    )


def function_accuracy_study(
    spark: SparkSession,
    data_dir: str,
    functions: grids.Functions = grids.STUDY_FUNCTIONS,
) -> DataFrame:
    """Report each function's derivative error at every requested grid size, and at half that spacing.

    Points where the error is undefined are counted and excluded from the maximum.
    """
    return grids.accuracy_study(load_table(spark, data_dir, "grid_runs"), functions)


def study_functions(
    spark: SparkSession,
    sizes: Sequence[int],
    functions: grids.Functions = grids.STUDY_FUNCTIONS,
) -> DataFrame:
    """Run `function_accuracy_study` on the given grid sizes."""
    return grids.accuracy_study(_sizes_to_df(spark, sizes), functions)


def _run_adaptive_refinement(
    sizes: DataFrame, output: str | None, tolerance: float, functions: grids.Functions
) -> DataFrame:
    spark = sizes.sparkSession
    cells = adaptive.adaptive_cells(sizes, functions, tolerance)
    output, cells_with_file = output or new_scratch_path(
        spark, "adaptive"
    ), cells.withColumn("file", _file_name())
    run_concurrently(
        spark,
        [
            lambda: write_table(adaptive.outcomes(cells), f"{output}/outcomes"),
            lambda: write_sorted_lines(
                cells_with_file,
                _format_data_line(),
                ["x"],
                f"{output}/data",
                partition_by=_ADAPTED_FILE,
            ),
        ],
    )
    return cells.drop("y")


def adaptive_derivative(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tolerance: float = 0.001,
    functions: grids.Functions = adaptive.UNEVEN_FUNCTIONS,
) -> DataFrame:
    """Differentiate each function at every requested grid size, bisecting only cells that exceed the tolerance.

    The cells' ``x y dydx`` lines are written, sorted by x, to ``<output>/data/function_name=<name>/file=fn-<ngrid>.dat``.
    ``<output>/outcomes`` records whether all cells converged for each function and size. Both outputs are overwritten.
    """
    return _run_adaptive_refinement(
        load_table(spark, data_dir, "grid_runs"), output, tolerance, functions
    )


def adapt_functions(
    spark: SparkSession,
    sizes: Sequence[int],
    output: str | None = None,
    tolerance: float = 0.001,
    functions: grids.Functions = adaptive.UNEVEN_FUNCTIONS,
) -> DataFrame:
    """Run `adaptive_derivative` on the given grid sizes."""
    return _run_adaptive_refinement(
        _sizes_to_df(spark, sizes), output, tolerance, functions
    )
