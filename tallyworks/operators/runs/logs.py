"""Parse the ``(sweep_id, run_name, line_no, line)`` rows of run logs into typed records.

A relaunched run may append to the same file, so the latest header, elapsed time and per-rank counter
values are used. Duplicate lines cannot affect those values, so only counts need deduplication.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    cbrt,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    rint,
    struct,
    try_divide,
    try_multiply,
    when,
)

from tallyworks.functions.log_lines import (
    COUNTER,
    ELAPSED,
    HEADER_FORMATS,
    LOG_FORMATS,
    PROGRESS,
    LineFormat,
)
from tallyworks.functions.numeric import all_of
from tallyworks.operators.ordered import Sequences, previous_row, row_number
from tallyworks.operators.runs import LINE_KEY, RUN_KEY
from tallyworks.sources.scratch import checkpoint

HEADER_FIELDS = ["problem_size", "ranks", "threads", "elements"]
_PER_LAUNCH_FIELDS = [*HEADER_FIELDS, "elapsed_s"]
STALL_COLUMNS = {"resource": "resource_stalls", "no_issue": "no_issue_stalls"}


def parse_lines(
    lines: DataFrame, formats: Sequence[LineFormat] = LOG_FORMATS
) -> DataFrame:
    """Add a column for every field in `formats`. A field is null unless the line matches its format."""
    return lines.withColumns(
        {
            name: value
            for fmt in formats
            for name, value in fmt.parse(col("line")).items()
        }
    )


def parse_records(lines: DataFrame, fmt: LineFormat) -> DataFrame:
    """Return the lines matching `fmt`, with the raw text replaced by parsed fields. Each line is matched only once."""
    line = col("line")
    fields = struct(*(value.alias(name) for name, value in fmt.values(line).items()))
    return lines.where(fmt.might_match(line)).select(
        *LINE_KEY, inline(when(fmt.matches(line), array(fields)))
    )


def last_value(name: str) -> Column:
    """Return an aggregate for the last non-null value of a column, ordered by line number."""
    return max_by(name, when(col(name).isNotNull(), col("line_no"))).alias(name)


def run_headers(lines: DataFrame) -> DataFrame:
    """Return one row per run with its header fields and ``elapsed_s``."""
    return (
        parse_lines(lines, [*HEADER_FORMATS, ELAPSED])
        .groupBy(*RUN_KEY)
        .agg(*map(last_value, _PER_LAUNCH_FIELDS))
    )


def exact_mean(name: str) -> Column:
    """Return a mean aggregate computed in decimal, since summing 18-digit counts as doubles loses precision."""
    return avg(col(name).cast("decimal(28,10)")).cast("double")


def _latest_counters_per_rank(counters_df: DataFrame) -> DataFrame:
    return counters_df.groupBy(*RUN_KEY, "rank").agg(
        *map(last_value, STALL_COLUMNS.values())
    )


def counters(lines: DataFrame) -> DataFrame:
    """Return one row per run, rank and ``counter``, with the rank's latest ``stalls`` value."""
    stall_cols = [
        col(column).alias(counter) for counter, column in STALL_COLUMNS.items()
    ]
    return _latest_counters_per_rank(parse_records(lines, COUNTER)).unpivot(
        [*RUN_KEY, "rank"], stall_cols, "counter", "stalls"
    )


def run_metrics(lines: DataFrame) -> DataFrame:
    """Return the `run_headers` columns plus ``n_ranks`` and stall statistics across those ranks.

    Lines with a null rank form their own group in the per-rank aggregation, so the log is
    scanned only once.
    """
    parsed_df = parse_lines(lines, [*HEADER_FORMATS, ELAPSED, COUNTER])
    per_rank_df = parsed_df.groupBy(*RUN_KEY, "rank").agg(
        *map(last_value, [*_PER_LAUNCH_FIELDS, *STALL_COLUMNS.values()])
    )
    return per_rank_df.groupBy(*RUN_KEY).agg(
        *(F.max(name).alias(name) for name in _PER_LAUNCH_FIELDS),
        count("rank").alias("n_ranks"),
        *(exact_mean(name).alias(f"mean_{name}") for name in STALL_COLUMNS.values()),
        F.max("resource_stalls").alias("most_resource_stalls"),
    )


def build_log_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Parse the lines once and split them into ``runs``, ``steps``, ``counters`` and ``noise`` tables."""
    is_noise = all_of(isnull(fmt.fields[0]) for fmt in LOG_FORMATS)
    parsed_df = checkpoint(
        parse_lines(lines).withColumn("line", when(is_noise, col("line"))).distinct()
    )
    runs_df = parsed_df.groupBy(*RUN_KEY).agg(
        *map(last_value, _PER_LAUNCH_FIELDS),
        count("sim_time").alias("n_steps"),
        count_distinct("rank").alias("n_counter_ranks"),
        count_if(is_noise).alias("n_noise"),
    )
    return {
        "runs": runs_df,
        "steps": parsed_df.where(isnotnull("sim_time")).select(
            *LINE_KEY, *PROGRESS.fields
        ),
        "counters": _latest_counters_per_rank(parsed_df.where(isnotnull("rank"))),
        "noise": parsed_df.where(is_noise).select(*LINE_KEY, "line"),
    }


def step_history(lines: DataFrame) -> DataFrame:
    """Return each progress line with the fraction of the stop time reached and the growth ratio of ``dt``.

    ``step_no`` numbers a run's progress lines consecutively, regardless of missing lines and relaunches.
    """
    return (
        Sequences.by_position(
            parse_records(lines, PROGRESS).distinct(), RUN_KEY, "line_no"
        )
        .with_columns(step_no=row_number(), previous=previous_row("line_no", "dt"))
        .rows.select(
            *RUN_KEY,
            "step_no",
            "line_no",
            *PROGRESS.fields,
            try_divide("sim_time", "stop_time").alias("progress"),
            try_divide("dt", "previous.dt").alias("dt_growth"),
        )
    )


def find_line_gaps(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find ranges of missing line numbers per feed and run, up to the last line received."""
    line_numbers_df = reduce(
        DataFrame.union,
        (df.select(lit(name).alias("feed"), *LINE_KEY) for name, df in feeds.items()),
    )
    gap_start = coalesce(col("previous.line_no") + 1, lit(1))
    gap_end = col("line_no") - 1
    return (
        Sequences.by_position(line_numbers_df.distinct(), ["feed", *RUN_KEY], "line_no")
        .with_columns(previous=previous_row("line_no"))
        .rows.where(gap_start <= gap_end)
        .select(
            "feed",
            *RUN_KEY,
            gap_start.alias("first_line"),
            gap_end.alias("last_line"),
            (gap_end - gap_start + 1).alias("n_lost"),
        )
    )


def audit_runs(lines: DataFrame) -> DataFrame:
    """Run data quality checks and return one row per run and ``finding``. Checks that need a missing header are skipped."""
    launch_line = when(col("problem_size").isNotNull(), col("line_no"))
    runs_df = (
        parse_lines(lines)
        .groupBy(*RUN_KEY)
        .agg(
            *map(last_value, [*_PER_LAUNCH_FIELDS, "sim_time", "stop_time"]),
            count_distinct("rank").alias("ranks_seen"),
            coalesce(F.max("rank"), lit(-1)).alias("top_rank"),
            (F.min(launch_line) < F.max(launch_line)).alias("relaunched"),
        )
    )
    size = col("problem_size")
    ranks = col("ranks")
    elements = col("elements")
    cube_root = rint(cbrt(ranks)).cast("bigint")
    # Null on overflow, in which case no logged element count can match it.
    expected_elements = try_multiply(
        try_multiply(try_multiply(ranks, size), size), size
    )
    checks = {
        "no_header": F.size(array_compact(array(*HEADER_FIELDS))) < len(HEADER_FIELDS),
        "ranks_not_cube": (ranks == 0) | (cube_root * cube_root * cube_root != ranks),
        "wrong_elements": (size + ranks + elements).isNotNull()
        & ~elements.eqNullSafe(expected_elements),
        "unfinished": col("sim_time").isNull() | (col("sim_time") < col("stop_time")),
        "no_elapsed": col("elapsed_s").isNull(),
        "wrong_counters": (col("ranks_seen") != ranks) | (col("top_rank") != ranks - 1),
        "relaunched": col("relaunched"),
    }
    findings = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    return runs_df.select(*RUN_KEY, explode(findings).alias("finding"))


def stall_imbalance(lines: DataFrame) -> DataFrame:
    """Summarize the distribution of stalls across ranks per run and counter, including the rank with the most."""
    return (
        counters(lines)
        .groupBy(*RUN_KEY, "counter")
        .agg(
            count("*").alias("n_ranks"),
            exact_mean("stalls").alias("mean_stalls"),
            F.min("stalls").alias("min_stalls"),
            F.max("stalls").alias("max_stalls"),
            max_by("rank", struct("stalls", -col("rank"))).alias("worst_rank"),
        )
        .withColumn("imbalance", try_divide("max_stalls", "mean_stalls"))
    )
