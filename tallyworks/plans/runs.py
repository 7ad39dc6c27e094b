"""Jobs that analyze benchmark logs and power traces.

The data directory contains either the ``run_log_lines`` and ``power_lines`` tables, or sweep
directories of ``cycles_<run_name>.txt`` and ``freq_<run_name>.txt`` files.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.runs import RUN_KEY, efficiency, logs, models, power, sweeps
from tallyworks.operators.runs.power import LOAD_THRESHOLD_WATTS
from tallyworks.sources.scratch import new_scratch_path
from tallyworks.sources.store import Store, TableSpec
from tallyworks.sources.sweep_folders import load_run_lines
from tallyworks.sources.tables import write_table


def _run_table(columns: str) -> TableSpec:
    return TableSpec(
        f"sweep_id bigint, run_name string, {columns}", RUN_KEY, owner="runs"
    )


LOG_TABLES = {
    "runs": _run_table(
        "problem_size bigint, ranks bigint, threads bigint, elements bigint, elapsed_s double, "
        "n_steps bigint, n_counter_ranks bigint, n_noise bigint"
    ),
    "steps": _run_table("line_no bigint, sim_time double, dt double, stop_time double"),
    "counters": _run_table(
        "rank bigint, resource_stalls bigint, no_issue_stalls bigint"
    ),
    "noise": _run_table("line_no bigint, line string"),
}


def _load_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_run_lines(spark, data_dir, "run_log_lines")


def _load_power_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_run_lines(spark, data_dir, "power_lines")


def parse_run_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw logs into the runs, steps, counters and noise tables stored in `output`.

    Reloading a run replaces its rows in all four tables without affecting other runs. Returns the runs table.
    """
    store = Store(spark, output or new_scratch_path(spark, "logs"), LOG_TABLES)
    store.commit(logs.build_log_tables(_load_log_lines(spark, data_dir)))
    return store.read("runs")


def scaling_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = LOAD_THRESHOLD_WATTS,
) -> DataFrame:
    """Summarize each run's wall time, mean stalls and power under load, overwriting ``<output>/summary``."""
    summary = sweeps.scaling_summary(
        _load_log_lines(spark, data_dir), _load_power_lines(spark, data_dir), threshold
    )
    return write_table(
        summary, f"{output or new_scratch_path(spark, 'scaling')}/summary"
    )


def run_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each run's time-step history from its log."""
    return logs.step_history(_load_log_lines(spark, data_dir))


def run_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs whose logs are incomplete or inconsistent."""
    return logs.audit_runs(_load_log_lines(spark, data_dir))


def lost_run_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the line ranges missing from each run's log and power trace, so they can be backfilled."""
    return logs.find_line_gaps(
        {
            "log": _load_log_lines(spark, data_dir),
            "power": _load_power_lines(spark, data_dir),
        }
    )


def stall_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the imbalance in stall cycles across each run's ranks."""
    return logs.stall_imbalance(_load_log_lines(spark, data_dir))


def step_trace_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that a sweep's runs computed the same steps, and find the first step where a run diverges."""
    return sweeps.step_agreement(_load_log_lines(spark, data_dir))


def stall_frequency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regression slope and correlation of stall cycles against CPU frequency for each sweep."""
    return sweeps.stall_trend(_load_log_lines(spark, data_dir))


def active_power(
    spark: SparkSession, data_dir: str, threshold: float = LOAD_THRESHOLD_WATTS
) -> DataFrame:
    """Summarize each power trace: mean power overall and under load, peak power, and malformed line count."""
    return power.summarize_traces(_load_power_lines(spark, data_dir), threshold)


def power_phases(
    spark: SparkSession, data_dir: str, threshold: float = LOAD_THRESHOLD_WATTS
) -> DataFrame:
    """Segment each power trace into idle and active phases."""
    return power.segment_phases(_load_power_lines(spark, data_dir), threshold)


def power_threshold_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the threshold between idle and active readings for each power trace."""
    return power.fit_thresholds(_load_power_lines(spark, data_dir))


def frequency_tradeoff(
    spark: SparkSession, data_dir: str, threshold: float = LOAD_THRESHOLD_WATTS
) -> DataFrame:
    """Compare slowdown and energy use across the frequencies of each sweep."""
    return sweeps.frequency_tradeoff(
        sweeps.run_energy(
            _load_log_lines(spark, data_dir),
            _load_power_lines(spark, data_dir),
            threshold,
        )
    )


def energy_time_frontier(
    spark: SparkSession, data_dir: str, threshold: float = LOAD_THRESHOLD_WATTS
) -> DataFrame:
    """Return the runs on the time-energy Pareto frontier for each element count."""
    return sweeps.energy_time_frontier(
        sweeps.run_energy(
            _load_log_lines(spark, data_dir),
            _load_power_lines(spark, data_dir),
            threshold,
        )
    )


def runtime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a wall-time model on problem size, processes, threads and frequency, and predict each run's time."""
    return models.predict_runtimes(_load_log_lines(spark, data_dir))


def run_anomaly_scores(
    spark: SparkSession, data_dir: str, threshold: float = LOAD_THRESHOLD_WATTS
) -> DataFrame:
    """Score each run's deviation from a baseline fitted for its configuration."""
    return models.score_anomalies(
        _load_log_lines(spark, data_dir), _load_power_lines(spark, data_dir), threshold
    )


def parallel_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the benchmark's thread and process scaling efficiency from the logs of all sweeps."""
    return efficiency.parallel_efficiency(_load_log_lines(spark, data_dir))
