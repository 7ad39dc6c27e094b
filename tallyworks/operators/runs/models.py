"""Regression models that predict run metrics from problem size, process count, thread count and frequency.

Time, stalls and power roughly follow power laws in those settings, so each *signal* is fitted with a
log-log linear regression. Spark aggregates the normal equations, a few dozen values per signal, and
iteratively reweighted least squares (IRLS) progressively downweights outliers.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    expr,
    forall,
    greatest,
    inline,
    least,
    lit,
    log,
    percentile_approx,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyworks.functions.log_lines import megahertz
from tallyworks.functions.numeric import all_of, is_finite, is_positive, sum_of
from tallyworks.functions.splits import assign_split, is_training
from tallyworks.operators.runs import RUN_KEY, logs, power
from tallyworks.sources.scratch import checkpoint

SETTING_COLUMNS = ["problem_size", "ranks", "threads", "mhz"]
_FEATURES = [f"log_{name}" for name in SETTING_COLUMNS]
_IRLS_ITERATIONS = 4
# Log-scale residual at which a run gets half weight in the next iteration.
_HALF_WEIGHT_RESIDUAL = 0.25
# Keeps the exponent of a constant setting at 0.
_RIDGE_PENALTY = 1e-6
_MAX_EXPONENT = 700.0
# 90% of normally distributed values lie within this many standard deviations of the mean.
_Z_SCORE_90 = 1.645
# Lower bound on the spread, so that differences of a few percent are never flagged, even for low-variance signals.
_MIN_SPREAD = 0.02
ANOMALY_THRESHOLD = 4.0


def _log_settings() -> dict[str, Column]:
    return {feature: log(name) for feature, name in zip(_FEATURES, SETTING_COLUMNS)}


def _solve_normal_equations(moments: np.ndarray) -> np.ndarray:
    """Solve for the intercept and exponents, given the summed cross products of ``(1, *features, target)``."""
    means = moments[0, 1:] / moments[0, 0]
    covariance = moments[1:, 1:] / moments[0, 0] - np.outer(means, means)
    exponents = np.linalg.solve(
        covariance[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(_FEATURES)),
        covariance[:-1, -1],
    )
    return np.concatenate([[means[-1] - means[:-1] @ exponents], exponents])


def _predict_target(models: Mapping[str, np.ndarray]) -> Column:
    """Predict ``target`` with the model for the row's ``signal``, or return null if it has no model."""
    terms = [lit(1.0), *map(col, _FEATURES)]
    predictions = (
        when(
            col("signal") == signal,
            sum_of(term * float(coef) for term, coef in zip(terms, coefficients)),
        )
        for signal, coefficients in models.items()
    )
    return coalesce(*predictions, lit(None).cast("double"))


def _fit_power_laws(observations_df: DataFrame) -> dict[str, np.ndarray]:
    """Regress ``target`` on the features using IRLS and return the coefficients for each ``signal``."""
    terms = ["1", *_FEATURES, "target"]
    moments = array(*(expr(f"sum(weight * {a} * {b})") for a in terms for b in terms))
    valid_df = observations_df.where(all_of(map(is_finite, terms[1:])))
    weight = lit(1.0)
    models = {}
    for _ in range(_IRLS_ITERATIONS):
        moment_rows = (
            valid_df.withColumn("weight", weight)
            .groupBy("signal")
            .agg(moments)
            .collect()
        )
        models = {
            signal: _solve_normal_equations(np.reshape(values, (len(terms), -1)))
            for signal, values in sorted(moment_rows)
        }
        weight = 1 / (
            1 + ((col("target") - _predict_target(models)) / _HALF_WEIGHT_RESIDUAL) ** 2
        )
    return models


def predict_runtimes(log_lines: DataFrame) -> DataFrame:
    """Return ``predicted_s`` for every run with known settings. One in five sweeps is held out from training."""
    runs_df = checkpoint(
        logs.run_headers(log_lines)
        .withColumn("mhz", megahertz(col("run_name")))
        .where(forall(array(*SETTING_COLUMNS), lambda setting: setting > 0))
        .withColumn("role", assign_split(col("elapsed_s") > 0, "sweep_id"))
        .withColumns(
            {**_log_settings(), "signal": lit("wall_time"), "target": log("elapsed_s")}
        )
    )
    models = _fit_power_laws(runs_df.where(is_training()))
    log_prediction = _predict_target(models)
    clipped_prediction = signum(log_prediction) * least(
        F.abs(log_prediction), lit(_MAX_EXPONENT)
    )
    return runs_df.select(
        *RUN_KEY, "role", "elapsed_s", exp(clipped_prediction).alias("predicted_s")
    )


def _build_observations(
    log_lines: DataFrame, power_lines: DataFrame, threshold: float
) -> DataFrame:
    """Build one row per run and signal. Ratio signals do not depend on the settings, so their features are all 0."""
    absolute_signals = {
        "wall_time": col("elapsed_s"),
        "resource_stalls": col("mean_resource_stalls"),
        "no_issue_stalls": col("mean_no_issue_stalls"),
        "power_under_load": col("active_watts"),
    }
    ratio_signals = {
        "stall_imbalance": try_divide("most_resource_stalls", "mean_resource_stalls"),
        "power_peak": try_divide("peak_watts", "active_watts"),
        "loaded_readings_per_second": try_divide("n_active", "elapsed_s"),
    }
    is_ratio = col("signal").isin(*ratio_signals)
    signals = [
        struct(lit(name).alias("signal"), value.alias("observed"))
        for name, value in (absolute_signals | ratio_signals).items()
    ]
    return (
        logs.run_metrics(log_lines)
        .join(power.summarize_traces(power_lines, threshold), RUN_KEY, "full")
        .withColumn("mhz", megahertz(col("run_name")))
        .select(*RUN_KEY, *SETTING_COLUMNS, inline(array(*signals)))
        .withColumns(
            {
                name: when(is_ratio, 0.0).otherwise(value)
                for name, value in _log_settings().items()
            }
        )
        .withColumn("target", when(is_positive("observed"), log("observed")))
    )


def score_anomalies(
    log_lines: DataFrame,
    power_lines: DataFrame,
    threshold: float = power.LOAD_THRESHOLD_WATTS,
) -> DataFrame:
    """Score each run by how far its timings, stalls and power deviate from those of normal runs.

    A signal's deviation is its absolute residual divided by that signal's typical spread. A missing
    signal, for example after a crash, is assigned a deviation that would be equally rare.
    ``anomaly_score`` is the root mean square of the deviations and is near 1 for a normal run.
    ``main_signal`` is the signal with the largest ``deviation``, reported with its ``observed`` and
    ``expected`` values. A run is flagged ``unusual`` if that deviation reaches `ANOMALY_THRESHOLD`.
    """
    observations_df = checkpoint(_build_observations(log_lines, power_lines, threshold))
    fitted_df = observations_df.withColumn(
        "fitted", _predict_target(_fit_power_laws(observations_df))
    )
    residual = F.abs(col("target") - col("fitted"))
    is_missing = col("target").isNull()
    # Safe to broadcast: there is one row per signal, and only a few signals.
    signal_stats_df = fitted_df.groupBy("signal").agg(
        greatest(
            percentile_approx(residual, 0.9) / _Z_SCORE_90, lit(_MIN_SPREAD)
        ).alias("spread"),
        sqrt(-2 * log(avg(is_missing.cast("double")))).alias("if_missing"),
    )
    deviation = when(is_missing, col("if_missing")).otherwise(residual / col("spread"))
    signal_details = struct(
        "deviation",
        col("signal").alias("main_signal"),
        "observed",
        exp("fitted").alias("expected"),
    )
    return (
        fitted_df.join(broadcast(signal_stats_df), "signal")
        .withColumn("deviation", deviation)
        .groupBy(*RUN_KEY)
        .agg(
            sqrt(avg(col("deviation") ** 2)).alias("anomaly_score"),
            F.max(signal_details).alias("main"),
        )
        .select(
            *RUN_KEY,
            "anomaly_score",
            (col("main.deviation") >= ANOMALY_THRESHOLD).alias("unusual"),
            *("main.main_signal", "main.deviation", "main.observed", "main.expected"),
        )
    )
