"""Jobs that process the samples in the ``series_points`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.series import points
from tallyworks.operators.series.stored import StoredSeries
from tallyworks.sources.feeds import Feed
from tallyworks.sources.scratch import new_scratch_path
from tallyworks.sources.tables import load_table


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return points.get_latest_points(load_table(spark, data_dir, "series_points"))


def series_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert resent and corrected samples into the table stored in `output`, and return its coverage."""
    output = output or new_scratch_path(spark, "series")
    series_store = StoredSeries(spark, f"{output}/tables")
    for batch in (
        Feed(spark, f"{output}/feeds", "series_points", loads)
        .catch_up(data_dir)
        .loads()
    ):
        series_store.merge(batch)
    return series_store.coverage()


def series_derivative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the central-difference derivative of every stored series, regardless of its length."""
    return points.central_difference(_points(spark, data_dir))


def series_gap_fill(
    spark: SparkSession, data_dir: str, longest: int = 100
) -> DataFrame:
    """Fill short gaps by linear interpolation, so that derivatives are defined across them."""
    return points.fill_gaps(_points(spark, data_dir), longest)


def series_integral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative integral of every stored series using the trapezoidal rule."""
    return points.cumulative_integral(_points(spark, data_dir))


def series_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the local maxima and minima of every stored series."""
    return points.find_turning_points(_points(spark, data_dir))


def series_smoothed_slope(
    spark: SparkSession, data_dir: str, reach: int = 5
) -> DataFrame:
    """Estimate the slope of noisy or sparse series by linear regression over a window centered on each point."""
    return points.smoothed_slope(_points(spark, data_dir), reach)


def series_plot_buckets(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Downsample each series into buckets for plotting, preserving each bucket's minimum and maximum."""
    return points.downsample_for_plot(
        load_table(spark, data_dir, "series_points"), count
    )
