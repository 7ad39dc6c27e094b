"""Numerical calculus on stored series of any length.

Raw *samples* are ``(series_id, i, x, y, received_at)`` rows that may be invalid, duplicated or
corrected. `get_latest_points` deduplicates them into the *points* that the series operators take.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
)

from tallyworks.functions.numeric import is_finite, integer_divide, sum_of
from tallyworks.operators.lookup import Lookup
from tallyworks.operators.ordered import (
    Sequences,
    with_bounded_windows,
    previous_row,
    running_sum,
)

SERIES_KEY = ["series_id"]
POINT_KEY = ["series_id", "i"]


def is_valid_sample() -> Column:
    """Return true for samples whose position and value are both finite."""
    return is_finite("x") & is_finite("y")


def sample_version() -> Column:
    """Return a struct that orders a point's samples by ``received_at``, breaking ties by ``y`` and ``x``."""
    return struct("received_at", "y", "x")


def get_latest_points(samples: DataFrame) -> DataFrame:
    """Return the latest valid sample for each point."""
    latest = (
        samples.where(is_valid_sample())
        .groupBy(*POINT_KEY)
        .agg(F.max(sample_version()).alias("latest"))
    )
    return latest.select(*POINT_KEY, "latest.x", "latest.y", "latest.received_at")


def slope_between(before: Column, after: Column) -> Column:
    """Return the slope between two structs with ``x`` and ``y``; null if either is null or their x are equal."""
    return try_divide(after["y"] - before["y"], after["x"] - before["x"])


def _with_previous_point(points: DataFrame) -> Sequences:
    return Sequences.by_position(points, SERIES_KEY, "i").with_columns(
        previous=previous_row("i", "x", "y")
    )


def central_difference(points: DataFrame) -> DataFrame:
    """Add ``dydx`` from the points at exactly ``i - 1`` and ``i + 1``; null at endpoints and next to gaps."""

    def get_neighbours(window: WindowSpec) -> dict[str, Column]:
        point = struct("i", "x", "y")
        return {"before": lag(point).over(window), "after": lead(point).over(window)}

    before, after = col("before"), col("after")
    slope = when(after["i"] - before["i"] == 2, slope_between(before, after))
    return with_bounded_windows(points, SERIES_KEY, "i", 1, get_neighbours).select(
        *POINT_KEY, "x", "y", slope.alias("dydx")
    )


def smoothed_slope(points: DataFrame, radius: int = 5) -> DataFrame:
    """Fit a least-squares ``slope`` to the ``n_used`` points within `radius` indices of each point.

    The slope is null for fewer than three points, or if all their x are equal. Coordinates are taken
    relative to the current point, so large offsets in x or y cause no loss of precision.
    """
    offsets = {
        f"near{offset + radius}": offset
        for offset in range(-radius, radius + 1)
        if offset
    }

    def get_neighbours(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lead(struct("i", "x", "y"), offset).over(window)
            for name, offset in offsets.items()
        }

    neighbour_terms = {}
    for name in offsets:
        is_within_radius = F.abs(col(name)["i"] - col("i")) <= radius
        neighbour_terms[f"{name}_used"] = when(is_within_radius, 1).otherwise(0)
        for axis in ("x", "y"):
            neighbour_terms[f"{name}_d{axis}"] = when(
                is_within_radius, col(name)[axis] - col(axis)
            ).otherwise(0.0)

    def sum_products(*factors: str) -> Column:
        return sum_of(
            reduce(operator.mul, (col(f"{name}_{factor}") for factor in factors))
            for name in offsets
        )

    n = (1 + sum_products("used")).cast("bigint")
    sum_dx = sum_products("dx")
    slope = try_divide(
        n * sum_products("dx", "dy") - sum_dx * sum_products("dy"),
        n * sum_products("dx", "dx") - sum_dx * sum_dx,
    )
    return (
        with_bounded_windows(points, SERIES_KEY, "i", radius, get_neighbours)
        .withColumns(neighbour_terms)
        .select(*POINT_KEY, n.alias("n_used"), when(n >= 3, slope).alias("slope"))
    )


def fill_gaps(points: DataFrame, max_gap: int = 100) -> DataFrame:
    """Linearly interpolate gaps of up to `max_gap` indices, flagging the added points as ``filled``."""
    i, index = col("i"), col("index")
    width = i - col("previous.i")
    first_index = when(width <= max_gap + 1, i - width + 1).otherwise(i)

    def interpolate(name: str) -> Column:
        start = col("previous")[name]
        interpolated = start + (col(name) - start) * (index - col("previous.i")) / width
        return when(index == i, col(name)).otherwise(interpolated).alias(name)

    return (
        _with_previous_point(points)
        .rows.withColumn("index", explode(sequence(first_index, i)))
        .select(
            "series_id",
            index.alias("i"),
            interpolate("x"),
            interpolate("y"),
            (index != i).alias("filled"),
        )
    )


def cumulative_integral(points: DataFrame) -> DataFrame:
    """Compute the cumulative trapezoidal ``integral`` of each series, spanning gaps of any length."""
    trapezoid_area = (col("x") - col("previous.x")) * (col("y") + col("previous.y")) / 2
    integrated = _with_previous_point(points).with_columns(
        integral=running_sum(trapezoid_area)
    )
    return integrated.rows.select(*POINT_KEY, "x", "integral")


def find_turning_points(points: DataFrame) -> DataFrame:
    """Find peaks and troughs. A plateau is reported once, with its first and last index.

    Only points where y changes are kept. Each one ends the preceding run of equal values, which is
    a turning point if the changes into and out of it have opposite directions.
    """
    y, previous_y = col("y"), col("previous.y")
    value_changes = _with_previous_point(points).transform(
        lambda df: df.where(y != previous_y).withColumn("rose", y > previous_y)
    )
    return (
        value_changes.with_columns(level=previous_row("i", "x", "y", "rose"))
        .rows.where(col("level.rose") != col("rose"))
        .select(
            "series_id",
            col("level.i").alias("first_i"),
            col("previous.i").alias("last_i"),
            when(col("level.rose"), "peak").otherwise("trough").alias("kind"),
            "level.x",
            "level.y",
        )
    )


def downsample_for_plot(samples: DataFrame, num_buckets: int = 100) -> DataFrame:
    """Downsample each series to at most `num_buckets` equal-width index buckets, keeping endpoints and extrema.

    Takes raw samples, since a series' index range can be computed without deduplicating them first.
    """
    index_bounds = (
        samples.where(is_valid_sample())
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("i").alias("low"),
            F.max("i").alias("high"),
            count("*").alias("samples"),
        )
    )
    low = col("low").cast("decimal(20,0)")
    bucket = integer_divide((col("i") - low) * num_buckets, col("high") - low + 1).cast(
        "int"
    )
    return (
        Lookup(index_bounds, SERIES_KEY, "samples")
        .attach(get_latest_points(samples))
        .groupBy(*SERIES_KEY, bucket.alias("bucket_no"))
        .agg(
            count("*").alias("n_points"),
            F.min("y").alias("min_y"),
            F.max("y").alias("max_y"),
            min_by("x", "i").alias("first_x"),
            min_by("y", "i").alias("first_y"),
            max_by("x", "i").alias("last_x"),
            max_by("y", "i").alias("last_y"),
        )
    )


def coverage(points: DataFrame) -> DataFrame:
    """Summarize each series' point count, index and value ranges, and missing indices."""
    gap = coalesce(col("i") - col("previous.i") - 1, lit(0))
    return (
        Sequences.by_position(points, SERIES_KEY, "i")
        .with_columns(previous=previous_row("i", "y"))
        .rows.groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_points"),
            F.min("i").alias("first_i"),
            F.max("i").alias("last_i"),
            F.min("y").alias("min_y"),
            F.max("y").alias("max_y"),
            F.sum(gap).alias("n_missing"),
            F.max(gap).alias("longest_gap"),
        )
    )
