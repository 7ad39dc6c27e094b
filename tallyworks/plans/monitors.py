"""Jobs that replay stored tables through the streaming monitors.

Rerunning a job with the same `output` resumes where it stopped. For live feeds, start the
monitors in `tallyworks.streaming` on any streaming DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.scratch import new_scratch_path
from tallyworks.sources.tables import load_table
from tallyworks.streaming.corpus import (
    SearchAlertMonitor,
    TermCountMonitor,
    VocabularyMonitor,
)
from tallyworks.streaming.measurements import (
    DerivativeMonitor,
    HourlyLatencyMonitor,
    RunEnergyMonitor,
    RunProgressMonitor,
)

BATCHES = 3


def stream_document_frequency(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally update the vocabulary and its IDF weights as files arrive."""
    return VocabularyMonitor(
        spark, output or new_scratch_path(spark, "vocabulary")
    ).replay(data_dir, batches)


def stream_term_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain per-file word counts from puts and deletes that arrive out of order."""
    return TermCountMonitor(spark, output or new_scratch_path(spark, "counts")).replay(
        data_dir, batches
    )


def stream_search_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Emit one alert whenever an incoming document contains all the terms of a saved search."""
    requests = load_table(spark, data_dir, "search_requests")
    return SearchAlertMonitor(
        spark, output or new_scratch_path(spark, "alerts"), requests
    ).replay(data_dir, batches)


def stream_series_derivative(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally update derivatives, handling late, duplicate and corrected samples."""
    return DerivativeMonitor(
        spark, output or new_scratch_path(spark, "derivatives")
    ).replay(data_dir, batches)


def stream_hourly_latency(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Monitor round-trip times and lost replies per hour and message size."""
    return HourlyLatencyMonitor(
        spark, output or new_scratch_path(spark, "latency")
    ).replay(data_dir, batches)


def stream_run_progress(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Track the status and progress of running benchmarks from their log lines."""
    return RunProgressMonitor(
        spark, output or new_scratch_path(spark, "progress")
    ).replay(data_dir, batches)


def stream_run_energy(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Compute each run's energy consumption from the log and power streams."""
    return RunEnergyMonitor(spark, output or new_scratch_path(spark, "energy")).replay(
        data_dir, batches
    )
