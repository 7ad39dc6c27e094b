"""Analyze power draw from the ``(sweep_id, run_name, line_no, line)`` rows of power meter traces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from tallyworks.functions.log_lines import POWER_READING
from tallyworks.functions.numeric import to_fixed_point
from tallyworks.operators.ordered import (
    Sequences,
    previous_row,
    running_sum,
    sequence_total,
)
from tallyworks.operators.runs import LINE_KEY, RUN_KEY
from tallyworks.operators.runs.logs import parse_lines, parse_records

# Readings at or above this threshold count as under load, and lower readings as idle.
LOAD_THRESHOLD_WATTS = 640.0
_WATT_DECIMALS = 6


def parse_readings(lines: DataFrame) -> DataFrame:
    """Parse valid lines into deduplicated ``watts`` readings."""
    return parse_records(lines, POWER_READING).distinct()


def summarize_traces(
    lines: DataFrame, threshold: float = LOAD_THRESHOLD_WATTS
) -> DataFrame:
    """Compute valid and malformed line counts, mean and peak power, and mean power under load for each trace."""
    watts = col("watts")
    active_watts = when(watts >= threshold, watts)
    deduplicated_df = (
        parse_lines(lines, [POWER_READING]).select(*LINE_KEY, watts).distinct()
    )
    return deduplicated_df.groupBy(*RUN_KEY).agg(
        count(watts).alias("n_readings"),
        count_if(watts.isNull()).alias("n_bad"),
        avg(watts).alias("mean_watts"),
        F.max(watts).alias("peak_watts"),
        count(active_watts).alias("n_active"),
        avg(active_watts).alias("active_watts"),
    )


def segment_phases(
    lines: DataFrame, threshold: float = LOAD_THRESHOLD_WATTS
) -> DataFrame:
    """Segment each trace into phases of consecutive idle or ``active`` readings."""
    is_active = col("watts") >= threshold
    is_phase_start = ~is_active.eqNullSafe(col("previous.watts") >= threshold)
    return (
        Sequences.by_position(parse_readings(lines), RUN_KEY, "line_no")
        .with_columns(previous=previous_row("line_no", "watts"))
        .with_columns(phase_no=running_sum(is_phase_start.cast("int")))
        .rows.groupBy(*RUN_KEY, "phase_no", is_active.alias("active"))
        .agg(
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            count("*").alias("n_readings"),
            avg("watts").alias("mean_watts"),
        )
    )


def _candidate_splits(lines: DataFrame) -> DataFrame:
    """List every idle/active split of a run's readings, given by the lowest active ``level`` and the level ``below`` it."""
    levels_df = (
        parse_readings(lines)
        .groupBy(*RUN_KEY, to_fixed_point("watts", _WATT_DECIMALS).alias("level"))
        .agg(count("*").alias("n"), F.sum("watts").alias("watts"))
    )
    splits_df = (
        Sequences.by_range(levels_df, RUN_KEY, ["level"])
        .with_columns(
            below=previous_row("level"),
            n_idle=running_sum(col("n"), include_own=False),
            n_total=sequence_total(col("n")),
            idle_sum=running_sum(col("watts"), include_own=False),
            watts_total=sequence_total(col("watts")),
        )
        .rows
    )
    n_idle = col("n_idle")
    idle_sum = col("idle_sum")
    n_active = col("n_total") - n_idle
    return splits_df.select(
        *RUN_KEY,
        "level",
        col("below.level").alias("below"),
        (col("watts_total") / col("n_total")).alias("mean_watts"),
        n_idle,
        n_active.alias("n_active"),
        try_divide(idle_sum, n_idle).alias("idle_watts"),
        ((col("watts_total") - idle_sum) / n_active).alias("active_watts"),
    )


def fit_thresholds(lines: DataFrame) -> DataFrame:
    """Fit an idle/load threshold for each trace using k-means (k=2), initialized at the trace's mean.

    K-means moves the threshold to the midpoint of the two cluster means until no reading changes
    cluster. The midpoint is non-decreasing in the threshold, so the threshold moves in one direction
    and converges at the first stable split it reaches. Running sums give the midpoints of all splits
    at once, so that split is selected without iterating.
    """
    midpoint = coalesce(
        (col("idle_watts") + col("active_watts")) / 2, col("mean_watts")
    )
    initial = to_fixed_point("mean_watts", _WATT_DECIMALS)
    updated = to_fixed_point("threshold", _WATT_DECIMALS)
    upper = col("level")
    lower = coalesce("below", lit(float("-inf")))
    moves_up = updated > upper
    moves_down = updated <= lower
    split = struct("n_idle", "threshold", "n_active", "idle_watts", "active_watts")
    converged_split = when(
        bool_or((lower < initial) & (initial <= upper) & moves_up),
        F.min(when((initial <= upper) & ~moves_up, split)),
    ).otherwise(F.max(when((lower < initial) & ~moves_down, split)))
    return (
        _candidate_splits(lines)
        .withColumn("threshold", midpoint)
        .groupBy(*RUN_KEY)
        .agg(converged_split.alias("cut"))
        .select(
            *RUN_KEY,
            "cut.threshold",
            "cut.n_idle",
            "cut.n_active",
            "cut.idle_watts",
            "cut.active_watts",
        )
    )
