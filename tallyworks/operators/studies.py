"""Compare a program's communication settings using repeated benchmark timings.

A *configuration* is a ``(blocking_type, gather_type)`` pair, each 0 or 1, so a study has at most four.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    inline,
    lit,
    posexplode_outer,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    var_samp,
    when,
    xxhash64,
)

from tallyworks.functions.numeric import is_positive, integer_divide, zero_if_constant
from tallyworks.operators.ordered import Sequences, row_number, sequence_total
from tallyworks.operators.ranking import exact_medians
from tallyworks.partitions import spread
from tallyworks.sources.scratch import checkpoint

FACTORS = ["blocking_type", "gather_type"]
CONFIGURATION_KEY = ["study_id", *FACTORS]
# Timings that differ by at most this much are treated as tied.
TIE_TOLERANCE_SECONDS = 1e-10
# Enough resamples to keep the standard error of a win probability at or below 0.01.
_BOOTSTRAP_RESAMPLES = 2500
# A configuration's timings are split into blocks of this size, which separate tasks can resample.
RUNS_PER_BLOCK = 128


def _timed_runs(runs: DataFrame, *extra_cols: str) -> DataFrame:
    is_valid_config = col("blocking_type").isin(0, 1) & col("gather_type").isin(0, 1)
    return runs.where(is_valid_config & is_positive("seconds")).select(
        *CONFIGURATION_KEY, "seconds", *extra_cols
    )


def rank_configurations(runs: DataFrame) -> DataFrame:
    """Return each configuration's timing statistics and its rank within the study by mean and by median."""
    stats = exact_medians(
        _timed_runs(runs), CONFIGURATION_KEY, "seconds"
    ).withColumnsRenamed(
        {
            "n": "n_runs",
            "mean": "mean_s",
            "median": "median_s",
            "min": "min_s",
            "max": "max_s",
        }
    )

    def rank_by(metric: str) -> Column:
        return 1 + size(
            F.filter(
                "rivals",
                lambda other: col(metric) - other[metric] > TIE_TOLERANCE_SECONDS,
            )
        )

    study_stats = collect_list(struct("mean_s", "median_s")).over(
        Window.partitionBy("study_id")
    )
    return stats.withColumn("rivals", study_stats).select(
        *stats.columns,
        rank_by("mean_s").alias("rank_by_mean"),
        rank_by("median_s").alias("rank_by_median"),
    )


def factor_effects(runs: DataFrame) -> DataFrame:
    """Compute Welch's t-statistic for the difference between levels 1 and 0, per study and factor."""
    agg_exprs = []
    for level in (0, 1):
        seconds = when(col("level") == level, col("seconds"))
        agg_exprs += [
            count(seconds).alias(f"n{level}"),
            avg(seconds).alias(f"mean{level}_s"),
            try_divide(zero_if_constant(var_samp, seconds), count(seconds)).alias(
                f"variance{level}"
            ),
        ]
    t_value = try_divide(
        col("mean1_s") - col("mean0_s"), sqrt(col("variance0") + col("variance1"))
    )
    return (
        _timed_runs(runs)
        .unpivot(["study_id", "seconds"], FACTORS, "factor", "level")
        .groupBy("study_id", "factor")
        .agg(*agg_exprs)
        .select(
            "study_id",
            "factor",
            "n0",
            "n1",
            "mean0_s",
            "mean1_s",
            t_value.alias("t_value"),
        )
    )


def _draws_in_block(seed: int, n_runs: int, block: int) -> np.ndarray:
    """Return the number of draws that fall in `block` for each resample.

    The block range is repeatedly bisected, and a binomial sample splits the draws between the halves.
    Each split is seeded by its range, so all blocks compute the same splits and their draws sum to `n_runs`.
    """
    low = 0
    high = -(-n_runs // RUNS_PER_BLOCK)
    draws = np.full(_BOOTSTRAP_RESAMPLES, n_runs)
    while high - low > 1:
        middle = (low + high) // 2
        left_fraction = (
            (middle - low)
            * RUNS_PER_BLOCK
            / (min(high * RUNS_PER_BLOCK, n_runs) - low * RUNS_PER_BLOCK)
        )
        left_draws = np.random.default_rng([seed, low, high]).binomial(
            draws, left_fraction
        )
        low, high, draws = (
            (low, middle, left_draws)
            if block < middle
            else (middle, high, draws - left_draws)
        )
    return draws


def _partial_means(parts: list[dict]) -> np.ndarray:
    """Return one block's contribution to the resampled means of each configuration."""
    means = []
    for part in parts:
        values, counts = np.unique(part["timings"], return_counts=True)
        draws = _draws_in_block(part["seed"], part["n_runs"], part["block"])
        rng = np.random.default_rng([part["seed"], part["block"], part["block"] + 1])
        means.append(
            rng.multinomial(draws, counts / counts.sum()) @ values / part["n_runs"]
        )
    return np.concatenate(means)


def _resample_blocks(blocks: pa.Array) -> pa.Array:
    return pa.array(map(_partial_means, blocks.to_pylist()), pa.list_(pa.float64()))


def _win_shares(means: np.ndarray) -> np.ndarray:
    means = means.reshape(-1, _BOOTSTRAP_RESAMPLES)
    wins = means <= means.min(axis=0) + TIE_TOLERANCE_SECONDS
    return (wins / wins.sum(axis=0)).mean(axis=1)


def _win_shares_from_means(studies: pa.Array) -> pa.Array:
    return pa.array(
        (_win_shares(means.values.to_numpy()) for means in studies),
        pa.list_(pa.float64()),
    )


def _bootstrap_win_shares(studies: pa.Array) -> pa.Array:
    return pa.array(
        (_win_shares(_partial_means(parts)) for parts in studies.to_pylist()),
        pa.list_(pa.float64()),
    )


def _build_blocks(runs: DataFrame, seed: int) -> DataFrame:
    """Return one row per study and block number, with each configuration's block in ``parts``."""
    ordered_runs = Sequences.by_range(
        _timed_runs(runs, "run_id"), CONFIGURATION_KEY, ["seconds", "run_id"]
    )
    numbered_runs = ordered_runs.with_columns(
        place=row_number(), n_runs=sequence_total(lit(1))
    ).rows
    config_seed = shiftrightunsigned(xxhash64(lit(seed), *CONFIGURATION_KEY), 1).alias(
        "seed"
    )
    return (
        spread(
            numbered_runs.withColumn(
                "block", integer_divide(col("place") - 1, RUNS_PER_BLOCK)
            ),
            "study_id",
            "block",
        )
        .groupBy(*CONFIGURATION_KEY, "n_runs", "block")
        .agg(collect_list("seconds").alias("timings"))
        .groupBy("study_id", "block")
        .agg(
            sort_array(
                collect_list(
                    struct(*FACTORS, "n_runs", "block", config_seed, "timings")
                )
            ).alias("parts")
        )
    )


def _sum_partial_means(blocks: DataFrame) -> DataFrame:
    """Sum the blocks' partial means into one flat ``means`` array per study, ordered by configuration."""
    partial_means = arrow_udf(_resample_blocks, "array<double>")("parts")
    config_ids = transform(
        "parts", lambda part: 2 * part["blocking_type"] + part["gather_type"]
    ).alias("settings")
    flat_index = (
        col("settings")[integer_divide(col("pos"), _BOOTSTRAP_RESAMPLES)]
        * _BOOTSTRAP_RESAMPLES
        + col("pos") % _BOOTSTRAP_RESAMPLES
    )
    return (
        blocks.select("study_id", config_ids, partial_means.alias("partial"))
        .select("study_id", "settings", posexplode_outer("partial"))
        .groupBy("study_id", flat_index.alias("slot"))
        .agg(F.sum("col").alias("mean"))
        .groupBy("study_id")
        .agg(sort_array(collect_list(struct("slot", "mean")))["mean"].alias("means"))
    )


def bootstrap_win_probabilities(runs: DataFrame, seed: int = 0) -> DataFrame:
    """Estimate each configuration's probability of having the lowest mean by bootstrap resampling.

    All timings are resampled with the same method regardless of study size. A single-block study is
    resampled and scored in one task; a larger one is resampled across tasks, and the partial sums are shuffled.
    """
    blocks = checkpoint(_build_blocks(runs, seed))
    is_single_block = array_max("parts.n_runs") <= RUNS_PER_BLOCK
    single_block_studies = blocks.where(is_single_block).withColumn(
        "win_chance", arrow_udf(_bootstrap_win_shares, "array<double>")("parts")
    )
    win_probabilities = _sum_partial_means(blocks.where(~is_single_block)).select(
        "study_id",
        arrow_udf(_win_shares_from_means, "array<double>")("means").alias("win_chance"),
    )
    multi_block_studies = blocks.where(~is_single_block & (col("block") == 0)).join(
        win_probabilities, "study_id"
    )
    return (
        single_block_studies.unionByName(multi_block_studies)
        .select("study_id", inline(arrays_zip("parts", "win_chance")))
        .select(
            "study_id",
            *(f"parts.{name}" for name in (*FACTORS, "n_runs")),
            "win_chance",
        )
    )
