"""Tabulate functions on uniform grids and measure the accuracy of their central differences.

Each grid is specified by a row with an ``ngrid`` column. Values at neighbouring points are
recomputed rather than looked up, so individual points are never shuffled.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    cos,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    max_by,
    min_by,
    sequence,
    sin,
    sqrt,
    struct,
    when,
)

from tallyworks.functions.numeric import finite_or_null
from tallyworks.operators.lookup import Lookup
from tallyworks.partitions import sort_into_range_partitions
from tallyworks.sources.scratch import checkpoint_with_metrics

_log = logging.getLogger(__name__)

Function = Callable[[Column], Column]

# Points are generated in chunks of this size, which are distributed across tasks.
CHUNK_POINTS = 1 << 9
# Errors below the decimal precision of the data files are reported as 0.
FILE_PRECISION = 1e-6
# When a grid exceeds the tolerance: how many finer grids to probe at once, and the radius
# (in points of the failed grid) to probe around its worst point.
_PROBED_HALVINGS = 8
_PROBE_REACH = 2
# Beyond this many intervals, double precision can barely distinguish neighbouring points.
_RESOLVABLE_INTERVALS = 1 << 48
REQUEST = ["study_id", "fn_name", "ngrid"]
_GRID = ["fn_name", "ngrid"]


@dataclass(frozen=True)
class Interval:
    """The closed interval that a grid covers."""

    start: float = 1.0
    end: float = 100.0

    def position(self, i: Column) -> Column:
        """Return the position of the 1-based index `i` on a grid of ``ngrid`` points."""
        return self.start + (self.end - self.start) * (i - 1) / (col("ngrid") - 1)

    def spacing(self) -> Column:
        """Return the distance between adjacent points."""
        return (self.end - self.start) / (col("ngrid") - 1)


@dataclass(frozen=True)
class KnownFunction:
    """A function, its exact derivative and an optional bound on the magnitude of its third derivative.

    Where a function is undefined, it should return null or NaN instead of raising, like ``try_divide``.
    """

    value: Function
    derivative: Function
    third_derivative_bound: float | None = None


Functions = Mapping[str, KnownFunction]

DEFAULT_INTERVAL = Interval()
KNOWN_FUNCTIONS = {
    "sin": KnownFunction(sin, cos, 1.0),
    "cos": KnownFunction(cos, lambda x: -sin(x), 1.0),
    "square": KnownFunction(lambda x: x * x, lambda x: 2 * x, 0.0),
}
# Representative cases for the central difference: exact, smooth, undefined at an endpoint, and discontinuous.
STUDY_FUNCTIONS = {
    "linear": KnownFunction(lambda x: x / 100, lambda x: lit(0.01)),
    "quintic": KnownFunction(lambda x: (x / 100) ** 5, lambda x: (x / 100) ** 4 / 20),
    "log": KnownFunction(log, lambda x: 1 / x),
    "step": KnownFunction(lambda x: (x * x > 2000).cast("double"), lambda x: lit(0.0)),
}


def _dispatch_by_name(
    functions: Functions, selector: Callable[[KnownFunction], Column | float | None]
) -> Column:
    return coalesce(
        *(when(col("fn_name") == name, selector(fn)) for name, fn in functions.items())
    )


def named_function(x: Column, functions: Functions = KNOWN_FUNCTIONS) -> Column:
    """Evaluate the function named by the row's ``fn_name`` at `x`."""
    return _dispatch_by_name(functions, lambda fn: fn.value(x))


def named_derivative(x: Column, functions: Functions) -> Column:
    """Evaluate the exact derivative of the function named by the row's ``fn_name`` at `x`."""
    return _dispatch_by_name(functions, lambda fn: fn.derivative(x))


def cross_with_functions(sizes: DataFrame, functions: Functions) -> DataFrame:
    """Return one ``(ngrid, fn_name)`` row for each function and each distinct size of at least 2."""
    valid_sizes = (
        sizes.where(col("ngrid") >= 2).select(col("ngrid").cast("bigint")).distinct()
    )
    return valid_sizes.withColumn("fn_name", explode(lit(list(functions))))


def _rejection_reason(functions: Functions) -> Column:
    name, ngrid = col("fn_name"), col("ngrid")
    return (
        when(name.isNull(), "no_function")
        .when(~name.isin(*functions), "unknown_function")
        .when(ngrid.isNull(), "no_grid_size")
        .when(ngrid < 2, "fewer_than_two_points")
    )


def get_valid_requests(
    runs: DataFrame, functions: Functions = KNOWN_FUNCTIONS
) -> DataFrame:
    """Return the distinct requests that name one of `functions` and have at least two points."""
    return runs.where(_rejection_reason(functions).isNull()).select(*REQUEST).distinct()


def refused_requests(
    runs: DataFrame, functions: Functions = KNOWN_FUNCTIONS
) -> DataFrame:
    """Return the distinct invalid requests with their rejection ``reason``."""
    return (
        runs.select(*REQUEST, _rejection_reason(functions).alias("reason"))
        .where(col("reason").isNotNull())
        .distinct()
    )


def _subdivide_spans(spans: DataFrame, step: int) -> DataFrame:
    """Split each index span ``i .. _last`` into spans of at most `step` indices."""
    starts = spans.withColumn("i", explode(sequence("i", "_last", lit(step))))
    return starts.withColumn("_last", least("_last", col("i") + (step - 1)))


def grid_indices(
    grids: DataFrame, first: Column | int = 1, last: Column | None = None
) -> DataFrame:
    """Generate one row per grid and 1-based index ``i``, sorted by the grid columns and then ``i``.

    Range partitioning is applied to chunks rather than points, and spreads even a single large grid
    across all tasks. `first` and `last` optionally restrict each grid to an index range.
    """
    spans = grids.withColumns(
        {
            "i": lit(first).cast("bigint"),
            "_last": col("ngrid") if last is None else last,
        }
    )
    chunks = _subdivide_spans(_subdivide_spans(spans, CHUNK_POINTS**2), CHUNK_POINTS)
    partitioned_chunks = sort_into_range_partitions(
        chunks, [*grids.columns, "i"], merge_small=False
    )
    return _subdivide_spans(partitioned_chunks, 1).drop("_last")


def sample_function(
    indices: DataFrame, function: Function, interval: Interval = DEFAULT_INTERVAL
) -> DataFrame:
    """Add the position ``x`` and value ``y`` to rows with ``ngrid`` and ``i``. The function may be a UDF."""
    return indices.withColumn("x", interval.position(col("i"))).withColumn(
        "y", function(col("x"))
    )


def differentiate(
    indices: DataFrame, function: Function, interval: Interval = DEFAULT_INTERVAL
) -> DataFrame:
    """Apply `sample_function` and add the central difference ``dydx``.

    At the endpoints, the function is evaluated one step outside the interval.
    """
    i = col("i")
    step = interval.position(lit(2)) - interval.start
    previous_x = when(i == 1, interval.start - step).otherwise(interval.position(i - 1))
    next_x = when(i == col("ngrid"), interval.end + step).otherwise(
        interval.position(i + 1)
    )
    slope = (function(next_x) - function(previous_x)) / (2 * step)
    return sample_function(indices, function, interval).withColumn("dydx", slope)


def _with_errors(indices: DataFrame, functions: Functions) -> DataFrame:
    """Add the central difference's absolute ``error`` to `grid_indices` rows; null where undefined."""
    x = DEFAULT_INTERVAL.position(col("i"))
    step = DEFAULT_INTERVAL.spacing()
    estimate = (
        named_function(x + step, functions) - named_function(x - step, functions)
    ) / (2 * step)
    points = indices.withColumn("error", estimate - named_derivative(x, functions))
    return points.withColumn("error", F.abs(finite_or_null("error")))


def _zero_below_precision(error: Column) -> Column:
    return when(error < FILE_PRECISION, 0.0).otherwise(error)


def _grid_errors(grids: DataFrame, functions: Functions) -> DataFrame:
    """Compute each grid's maximum and RMS derivative error, reporting values below `FILE_PRECISION` as 0."""
    error = col("error")
    return (
        _with_errors(grid_indices(grids), functions)
        .groupBy(*grids.columns)
        .agg(
            _zero_below_precision(F.max(error)).alias("max_error"),
            _zero_below_precision(sqrt(avg(error * error))).alias("rms_error"),
        )
    )


def _compute_per_distinct_grid(
    requests: DataFrame, compute: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute one result per distinct function and grid size, and join it back to the requests."""
    grids = requests.groupBy(*_GRID).agg(count("*").alias("_asked"))
    return Lookup(compute(grids), _GRID, "_asked").attach(requests)


def derivative_errors(
    requests: DataFrame, functions: Functions = KNOWN_FUNCTIONS
) -> DataFrame:
    """Return each request's spacing ``dx`` and the ``max_error`` and ``rms_error`` of its derivative."""
    return _compute_per_distinct_grid(
        requests, lambda grids: _grid_errors(grids, functions)
    ).select(*REQUEST, DEFAULT_INTERVAL.spacing().alias("dx"), "max_error", "rms_error")


def _explode_refinements(grids: DataFrame, halvings: Column) -> DataFrame:
    """Explode `halvings` into ``rounds``, setting ``ngrid`` to halve the ``_start`` grid's spacing that many times."""
    refined_ngrid = (col("_start") - 1) * F.pow(2, "rounds").cast("bigint") + 1
    return grids.withColumn("rounds", explode(halvings)).withColumn(
        "ngrid", refined_ngrid
    )


def accuracy_study(sizes: DataFrame, functions: Functions) -> DataFrame:
    """Compute each function's maximum error for each distinct ``ngrid`` of at least 2, and at half that spacing."""
    grids = _explode_refinements(
        cross_with_functions(sizes, functions).withColumnRenamed("ngrid", "_start"),
        lit([0, 1]),
    )
    is_base_grid = col("rounds") == 0
    error = col("error")
    return (
        _with_errors(grid_indices(grids), functions)
        .groupBy(col("fn_name").alias("function_name"), col("_start").alias("ngrid"))
        .agg(
            count_if(is_base_grid & error.isNull()).alias("n_undefined"),
            F.max(when(is_base_grid, error)).alias("max_error"),
            F.max(when(~is_base_grid, error)).alias("refined_error"),
        )
        .withColumn("dx", DEFAULT_INTERVAL.spacing())
        .select(
            "function_name", "ngrid", "dx", "n_undefined", "max_error", "refined_error"
        )
    )


def _select_deciding_trials(
    trials: DataFrame, tolerance: float, functions: Functions
) -> DataFrame:
    """Evaluate each trial over ``_from .. _to``; keep each request's coarsest passing trial, or else its finest."""
    request_key = ["fn_name", "_start", "_asked"]
    halvings = col("rounds")
    passes = col("passes")
    trial_errors = (
        _with_errors(grid_indices(trials, col("_from"), col("_to")), functions)
        .groupBy(*request_key, "rounds", "ngrid")
        .agg(
            F.max("error").alias("max_error"),
            coalesce(F.max("error") <= tolerance, lit(True)).alias("passes"),
            (count("*") == col("ngrid")).alias("is_whole"),
            max_by("i", "error").alias("worst"),
        )
    )
    trial = struct(*trial_errors.drop(*request_key).columns)
    sort_key = struct(~passes, when(passes, halvings), -halvings)
    return (
        trial_errors.groupBy(*request_key)
        .agg(min_by(trial, sort_key).alias("trial"))
        .select(*request_key, "trial.*")
    )


def _next_trials(pending: DataFrame) -> DataFrame:
    """Build the next trials: the full grid if its probed range passed, otherwise finer ranges around the worst point."""
    passes = col("passes")
    intervals = col("ngrid") - 1
    scale = F.pow(2, "_further").cast("bigint")
    max_halvings = floor(log2(_RESOLVABLE_INTERVALS / intervals)).cast("int")
    extra_halvings = sequence(
        lit(1), greatest(least(max_halvings, lit(_PROBED_HALVINGS)), lit(1))
    )
    radius = when(passes, intervals).otherwise(_PROBE_REACH)
    worst_offset = coalesce(col("worst") - 1, lit(0))
    return pending.withColumn(
        "_further", explode(when(passes, lit([0])).otherwise(extra_halvings))
    ).select(
        "fn_name",
        "_start",
        "_asked",
        (col("rounds") + col("_further")).alias("rounds"),
        (intervals * scale + 1).alias("ngrid"),
        (greatest(worst_offset - radius, lit(0)) * scale + 1).alias("_from"),
        (least(worst_offset + radius, intervals) * scale + 1).alias("_to"),
    )


def refine_grids(
    requests: DataFrame,
    tolerance: float = 0.001,
    functions: Functions = KNOWN_FUNCTIONS,
) -> DataFrame:
    """Halve each grid's spacing until its maximum error is within the tolerance.

    The error is at most ``bound * dx**2 / 6``, which limits the number of halvings needed. The
    candidate grids together have about twice as many points as the finest, so they are evaluated
    in one pass and the coarsest within the tolerance is kept.

    Without a bound, successively finer grids are probed around the worst point. A single point over
    the tolerance rules out a grid, so only the first grid whose probe passes is evaluated in full.
    If a point fails on every grid that double precision can resolve, as at a jump or kink,
    refinement cannot converge: ``rounds``, ``final_ngrid`` and ``max_error`` are then null, and a
    warning is logged.
    """
    if tolerance < FILE_PRECISION:
        raise ValueError(f"the tolerance must be at least {FILE_PRECISION}")
    bound = _dispatch_by_name(functions, lambda fn: fn.third_derivative_bound).cast(
        "double"
    )
    max_halvings = greatest(
        ceil(log(4.0, bound * DEFAULT_INTERVAL.spacing() ** 2 / 6 / tolerance)), lit(0)
    )
    passes = col("passes")
    cannot_converge = ~passes & (col("ngrid") - 1 > _RESOLVABLE_INTERVALS // 2)
    is_finished = (passes & col("is_whole")) | cannot_converge
    result_exprs = {
        "rounds": col("rounds"),
        "final_ngrid": col("ngrid"),
        "max_error": _zero_below_precision(col("max_error")),
    }

    def find_coarsest_passing_grid(grids: DataFrame) -> DataFrame:
        candidates = _explode_refinements(
            grids.withColumn("_start", col("ngrid")),
            sequence(lit(0), max_halvings.cast("int")),
        )
        trials = candidates.withColumns({"_from": lit(1), "_to": col("ngrid")})
        finished_dfs = []
        while trials is not None:
            metric_exprs = {
                "open": count_if(~is_finished),
                "hopeless": count_if(cannot_converge),
            }
            evaluated, metrics = checkpoint_with_metrics(
                _select_deciding_trials(trials, tolerance, functions), **metric_exprs
            )
            if metrics["hopeless"]:
                _log.warning(
                    "no refinement makes %d grids accurate to %g",
                    metrics["hopeless"],
                    tolerance,
                )
            finished_dfs.append(evaluated.where(is_finished))
            trials = (
                _next_trials(evaluated.where(~is_finished)) if metrics["open"] else None
            )
        result_cols = (
            when(passes, value).alias(name) for name, value in result_exprs.items()
        )
        return reduce(DataFrame.union, finished_dfs).select(
            "fn_name", col("_start").alias("ngrid"), "_asked", *result_cols
        )

    return _compute_per_distinct_grid(requests, find_coarsest_passing_grid).select(
        *REQUEST, *result_exprs
    )
