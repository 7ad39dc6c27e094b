"""Compare runs across CPU frequencies using their raw log and power lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    min_by,
    regr_slope,
    struct,
    try_divide,
    when,
)

from tallyworks.functions.log_lines import megahertz
from tallyworks.functions.numeric import correlation, round_significant
from tallyworks.operators.lookup import Lookup
from tallyworks.operators.ordered import Sequences, running_min
from tallyworks.operators.runs import RUN_KEY, logs, power
from tallyworks.sources.scratch import checkpoint


def _mhz() -> Column:
    return megahertz(col("run_name")).alias("mhz")


def scaling_summary(
    log_lines: DataFrame,
    power_lines: DataFrame,
    threshold: float = power.LOAD_THRESHOLD_WATTS,
) -> DataFrame:
    """Return the frequency, wall time, mean stalls and power under load of every run with a log or a trace."""
    return (
        logs.run_metrics(log_lines)
        .join(power.summarize_traces(power_lines, threshold), RUN_KEY, "full")
        .fillna(0, "n_ranks")
        .select(
            *RUN_KEY,
            _mhz(),
            "elapsed_s",
            "n_ranks",
            "mean_resource_stalls",
            "mean_no_issue_stalls",
            "active_watts",
        )
    )


def run_energy(
    log_lines: DataFrame,
    power_lines: DataFrame,
    threshold: float = power.LOAD_THRESHOLD_WATTS,
) -> DataFrame:
    """Compute ``energy_j`` as wall time multiplied by mean power under load, for runs that have both."""
    active_power_df = (
        power.parse_readings(power_lines)
        .where(col("watts") >= threshold)
        .groupBy(*RUN_KEY)
        .agg(avg("watts").alias("active_watts"))
    )
    timed_df = logs.run_headers(log_lines).where(col("elapsed_s").isNotNull())
    return timed_df.join(active_power_df.hint("merge"), RUN_KEY).withColumn(
        "energy_j", col("elapsed_s") * col("active_watts")
    )


def frequency_tradeoff(energy_df: DataFrame) -> DataFrame:
    """Compare each `run_energy` row with its sweep's highest-frequency run, and flag the lowest-energy run."""
    runs_df = checkpoint(
        energy_df.select(*RUN_KEY, _mhz(), "elapsed_s", "active_watts", "energy_j")
        .dropna()
        .where(col("elapsed_s") > 0)
    )
    sweeps_df = runs_df.groupBy("sweep_id").agg(
        F.min(struct(-col("mhz"), "run_name", "elapsed_s", "energy_j")).alias(
            "baseline"
        ),
        min_by(
            "run_name", struct(round_significant(col("energy_j"), 12), "run_name")
        ).alias("most_economical"),
        count("*").alias("runs"),
    )
    return (
        Lookup(sweeps_df, ["sweep_id"], "runs")
        .attach(runs_df)
        .select(
            *runs_df.columns,
            (col("elapsed_s") / col("baseline.elapsed_s")).alias("slowdown"),
            try_divide("energy_j", "baseline.energy_j").alias("energy_ratio"),
            (col("run_name") == col("most_economical")).alias("best"),
        )
    )


def energy_time_frontier(energy_df: DataFrame) -> DataFrame:
    """Return the `run_energy` rows on the time/energy Pareto frontier for each element count.

    With runs sorted by time, a run is non-dominated if and only if its ``(energy, time)`` equals the
    running minimum. Energies are rounded to the millijoule for comparison.
    """
    runs_df = energy_df.where(col("elements").isNotNull()).select(
        *RUN_KEY, "elements", "elapsed_s", "energy_j"
    )
    cost = struct("joules", "elapsed_s")
    sequences = Sequences.by_range(
        runs_df.withColumn("joules", F.round("energy_j", 3)),
        ["elements"],
        ["elapsed_s", "joules", *RUN_KEY],
    )
    running_min_df = sequences.with_columns(lowest=running_min(cost)).rows
    return running_min_df.where(cost == col("lowest")).select(*runs_df.columns)


def step_agreement(log_lines: DataFrame) -> DataFrame:
    """Count each run's steps whose ``(sim_time, dt)`` differs from the sweep's most common value at that step."""
    step_key = ["sweep_id", "step_no"]
    value_cols = ["sim_time", "dt"]
    steps_df = checkpoint(
        logs.step_history(log_lines).select("run_name", *step_key, *value_cols)
    )
    mode_df = (
        steps_df.groupBy(*step_key, *value_cols)
        .agg(count("*").alias("votes"))
        .groupBy(*step_key)
        .agg(
            F.min(struct(-col("votes"), *value_cols)).alias("usual"),
            F.sum("votes").alias("runs"),
        )
    )
    is_mismatch = (col("sim_time") != col("usual.sim_time")) | (
        col("dt") != col("usual.dt")
    )
    return (
        Lookup(mode_df, step_key, "runs")
        .attach(steps_df)
        .groupBy(*RUN_KEY)
        .agg(
            count("*").alias("n_steps"),
            count_if(is_mismatch).alias("n_different"),
            F.min(when(is_mismatch, col("step_no"))).alias("first_different_step"),
        )
    )


def stall_trend(log_lines: DataFrame) -> DataFrame:
    """Compute the regression slope and correlation of mean stalls per run against MHz, by sweep and counter."""
    mhz_varies = F.min("mhz") < F.max("mhz")
    stalls_vary = F.min("stalls") < F.max("stalls")
    return (
        logs.counters(log_lines)
        .groupBy(*RUN_KEY, "counter")
        .agg(logs.exact_mean("stalls").alias("stalls"))
        .withColumn("mhz", _mhz())
        .dropna(subset=["mhz", "stalls"])
        .groupBy("sweep_id", "counter")
        .agg(
            count("*").alias("n_runs"),
            when(
                mhz_varies,
                when(stalls_vary, regr_slope("stalls", "mhz")).otherwise(0.0),
            ).alias("slope"),
            when(mhz_varies & stalls_vary, correlation("stalls", "mhz")).alias(
                "correlation"
            ),
        )
    )
