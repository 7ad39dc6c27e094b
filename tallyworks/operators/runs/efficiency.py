"""Parallel scaling efficiency of a benchmark by thread and process count, across all sweeps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, min_by, when

from tallyworks.functions.log_lines import ELAPSED, HEADER_FORMATS, PROGRESS, megahertz
from tallyworks.functions.numeric import all_of
from tallyworks.operators.lookup import Lookup
from tallyworks.operators.ranking import exact_medians
from tallyworks.operators.runs import LINE_KEY, RUN_KEY, logs

SETTING_COLUMNS = ["problem_size", "mhz", "ranks", "threads"]


def step_times(lines: DataFrame) -> DataFrame:
    """Return each timed run's settings and ``step_s``, the wall time per progress line in its last launch."""
    last_launch_line = F.max(
        when(col("problem_size").isNotNull(), col("line_no"))
    ).alias("launch_line")
    runs_df = (
        logs.parse_lines(lines, [*HEADER_FORMATS, ELAPSED])
        .groupBy(*RUN_KEY)
        .agg(
            *map(logs.last_value, ["problem_size", "ranks", "threads", "elapsed_s"]),
            last_launch_line,
            count("*").alias("n"),
        )
        .withColumn("mhz", megahertz(col("run_name")))
        .where(all_of(col(name) > 0 for name in [*SETTING_COLUMNS, "elapsed_s"]))
    )
    steps_df = Lookup(runs_df, RUN_KEY, "n").attach(
        logs.parse_records(lines, PROGRESS).select(*LINE_KEY)
    )
    return (
        steps_df.where(col("line_no") > col("launch_line"))
        .groupBy(*RUN_KEY, *SETTING_COLUMNS, "elapsed_s")
        .agg((col("elapsed_s") / count_distinct("line_no")).alias("step_s"))
    )


def parallel_efficiency(lines: DataFrame) -> DataFrame:
    """Compare each configuration's median step time with the baselines that use the fewest threads and ranks."""

    def get_baseline(scaling_col: str, value_col: str) -> Column:
        window = Window.partitionBy(
            *(setting for setting in SETTING_COLUMNS if setting != scaling_col)
        )
        return min_by(value_col, scaling_col).over(window)

    speedup = get_baseline("threads", "median") / col("median")
    return exact_medians(step_times(lines), SETTING_COLUMNS, "step_s").select(
        *SETTING_COLUMNS,
        col("n").alias("n_runs"),
        col("median").alias("step_s"),
        speedup.alias("speedup"),
        (speedup * get_baseline("threads", "threads") / col("threads")).alias(
            "thread_efficiency"
        ),
        (get_baseline("ranks", "median") / col("median")).alias("weak_efficiency"),
    )
