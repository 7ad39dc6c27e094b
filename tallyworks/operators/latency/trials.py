"""Latency statistics for the trials run by each process pair at each message size.

A *group* is one ``(probe_id, pair_no, size_bytes)``. Trial 0 is the warm-up, and trials 1 to 9
are measured. A measured round trip is *valid* if its duration is finite and positive.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    isnotnull,
    percentile_approx,
    posexplode,
    regr_intercept,
    regr_slope,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tallyworks.functions.numeric import (
    array_mean,
    array_median,
    array_stddev,
    correlation,
    is_finite,
    is_positive,
    six_decimals,
)
from tallyworks.operators.ordered import Sequences, previous_row
from tallyworks.operators.ranking import exact_medians

PAIR = ["probe_id", "pair_no"]
GROUP = [*PAIR, "size_bytes"]
WARMUP_TRIAL = 0
MEASURED_TRIALS = range(1, 10)
# Message sizes are sparse, so each block of a latency curve covers a range of 2**CURVE_BLOCK_BITS bytes.
CURVE_BLOCK_BITS = 22
_RATIO_DECIMALS = 9


def _trial_seconds(trial: int, is_valid: Callable[[str], Column]) -> Column:
    return F.max(when((col("trial") == trial) & is_valid("seconds"), col("seconds")))


def _collect_timings(
    trials: Sequence[int], is_valid: Callable[[str], Column]
) -> Column:
    """Aggregate one timing per trial into an array, deduplicating resent rows before the shuffle."""
    return array_compact(
        array(*(_trial_seconds(trial, is_valid) for trial in trials))
    ).alias("timings")


def is_measured() -> Column:
    """Return a predicate that is true for trials in `MEASURED_TRIALS`."""
    return col("trial").between(MEASURED_TRIALS[0], MEASURED_TRIALS[-1])


def timed_groups(samples: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate each group's valid round trips into ``timings``, with the earliest send time and trial."""
    return (
        samples.where(is_measured() & is_positive("seconds"))
        .groupBy(*GROUP, *extra_keys)
        .agg(
            _collect_timings(MEASURED_TRIALS, isnotnull),
            F.min("sent_at").alias("started_at"),
            F.min("trial").alias("first_trial"),
        )
    )


def timed_trips(samples: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per valid round trip, deduplicating resent rows."""
    return timed_groups(samples, *extra_keys).select(
        *GROUP, *extra_keys, explode("timings").alias("seconds")
    )


def trial_stats(
    samples: DataFrame, trials: Sequence[int] = MEASURED_TRIALS
) -> DataFrame:
    """Compute each group's count, mean and population standard deviation of the finite timings in `trials`."""
    timings = col("timings")
    return (
        samples.groupBy(*GROUP)
        .agg(_collect_timings(trials, is_finite))
        .select(
            *GROUP,
            F.size(timings).cast("bigint").alias("n_trials"),
            array_mean(timings).alias("mean_s"),
            array_stddev(timings).alias("stddev_s"),
        )
    )


def build_trial_report(stats: DataFrame) -> DataFrame:
    """Reshape `trial_stats` output into one row per probe and size, with one array entry per pair."""
    pairs = sort_array(collect_list(struct("pair_no", "mean_s", "stddev_s")))
    return (
        stats.where(col("n_trials") > 0)
        .groupBy("probe_id", "size_bytes")
        .agg(pairs.alias("pairs"))
        .select(
            "probe_id",
            "size_bytes",
            col("pairs.pair_no").alias("pair_nos"),
            "pairs.mean_s",
            "pairs.stddev_s",
        )
    )


def format_report_line() -> Column:
    """Format a `build_trial_report` row as ``size mean stddev mean stddev ...``."""
    values = flatten(
        zip_with("mean_s", "stddev_s", lambda mean, stddev: array(mean, stddev))
    )
    return concat_ws(
        " ", col("size_bytes").cast("string"), transform(values, six_decimals)
    )


def warmup_overhead(samples: DataFrame) -> DataFrame:
    """Compute, per size, the warm-up overhead relative to the mean of each group's valid round trips."""
    warmup = col("warmup_s")
    mean = array_mean(col("timings"))
    groups = (
        samples.groupBy(*GROUP)
        .agg(
            _trial_seconds(WARMUP_TRIAL, is_positive).alias("warmup_s"),
            _collect_timings(MEASURED_TRIALS, is_positive),
        )
        .select(
            "size_bytes",
            (warmup - mean).alias("extra_s"),
            (warmup / mean).alias("ratio"),
        )
        .where(col("ratio").isNotNull())
    )
    return exact_medians(groups, ["size_bytes"], "ratio", mean_of="extra_s").select(
        "size_bytes",
        col("n").alias("n_groups"),
        col("mean").alias("mean_extra_s"),
        col("median").alias("median_ratio"),
    )


def _ratio_exceeds(threshold: float) -> Column:
    """Check whether ``ratio`` exceeds `threshold` by more than floating-point error."""
    return (col("ratio") > threshold) & (F.round("ratio", _RATIO_DECIMALS) > threshold)


def find_anomalous_sizes(samples: DataFrame, threshold: float = 1.5) -> DataFrame:
    """Find sizes where a pair's mean latency exceeds `threshold` times that of its next larger size."""
    size = col("size_bytes")
    means = timed_groups(samples).select(
        *GROUP, array_mean(col("timings")).alias("mean_s"), (-size).alias("falling")
    )
    curves = Sequences.by_block(
        means, PAIR, ["falling"], shiftright("falling", CURVE_BLOCK_BITS)
    )
    return (
        curves.with_columns(larger=previous_row("falling", "size_bytes", "mean_s"))
        .rows.select(
            *GROUP,
            "mean_s",
            col("larger.size_bytes").alias("next_size"),
            col("larger.mean_s").alias("next_mean_s"),
            (col("mean_s") / col("larger.mean_s")).alias("ratio"),
        )
        .where(_ratio_exceeds(threshold))
    )


def find_spikes(samples: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Find valid round trips that took more than `threshold` times their group's median."""
    seconds_by_trial = array(
        *(_trial_seconds(trial, is_positive) for trial in MEASURED_TRIALS)
    )
    return (
        samples.where(is_measured())
        .groupBy(*GROUP)
        .agg(seconds_by_trial.alias("slots"))
        .withColumn("median_s", array_median(array_compact("slots")))
        .select(*GROUP, posexplode("slots").alias("trial", "seconds"), "median_s")
        .withColumns(
            {
                "trial": col("trial") + MEASURED_TRIALS[0],
                "ratio": col("seconds") / col("median_s"),
            }
        )
        .where(_ratio_exceeds(threshold))
    )


def estimate_quantiles(samples: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p95 and p99 of the valid round trips per size, within ``1 / accuracy`` relative rank error."""
    quantiles = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
    estimates = percentile_approx("seconds", list(quantiles.values()), accuracy)
    return (
        timed_trips(samples)
        .groupBy("size_bytes")
        .agg(
            count("*").alias("n_trips"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
            F.max("seconds").alias("max_s"),
        )
    )


def fit_bandwidth(samples: DataFrame) -> DataFrame:
    """Fit ``seconds = latency_s + seconds_per_byte * size`` to each pair's valid round trips.

    A round trip transfers the message twice, so the bandwidth is ``2 / seconds_per_byte``. Pairs
    with only one message size are excluded.
    """
    has_variance = F.min("seconds") < F.max("seconds")
    slope = col("seconds_per_byte")
    return (
        timed_trips(samples)
        .groupBy(*PAIR)
        .agg(
            count("*").alias("n_trips"),
            regr_intercept("seconds", "size_bytes").alias("latency_s"),
            when(has_variance, regr_slope("seconds", "size_bytes"))
            .otherwise(0.0)
            .alias("seconds_per_byte"),
            when(has_variance, correlation("seconds", "size_bytes") ** 2).alias("r2"),
            (F.min("size_bytes") < F.max("size_bytes")).alias("has_curve"),
        )
        .where("has_curve")
        .select(
            *PAIR,
            "n_trips",
            "latency_s",
            slope,
            when(slope > 0, 2 / slope).alias("bytes_per_second"),
            "r2",
        )
    )
