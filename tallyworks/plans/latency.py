"""Jobs that analyze the round-trip time (RTT) samples in ``rtt_samples``."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.latency import hosts, switch_model, trials
from tallyworks.sources.scratch import checkpoint, new_scratch_path
from tallyworks.sources.tables import load_table
from tallyworks.sources.text_files import write_sorted_lines


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "rtt_samples")


def trial_stats(
    spark: SparkSession, data_dir: str, skip: int = 1, take: int = 9
) -> DataFrame:
    """Compute the RTT mean and standard deviation per probe, pair and message size, excluding warm-up trials."""
    return trials.trial_stats(_load_samples(spark, data_dir), range(skip, skip + take))


def trial_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the latency report: each pair's RTT mean and standard deviation per probe and message size.

    Each probe's lines are written to ``<output>/reports/probe_id=<id>``, sorted by ascending message size.
    """
    report = checkpoint(trials.build_trial_report(trial_stats(spark, data_dir)))
    report_dir = f"{output or new_scratch_path(spark, 'latency')}/reports"
    write_sorted_lines(
        report,
        trials.format_report_line(),
        ["size_bytes"],
        report_dir,
        partition_by=["probe_id"],
    )
    return report


def warmup_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overhead of the discarded warm-up trial per message size."""
    return trials.warmup_overhead(_load_samples(spark, data_dir))


def latency_odd_sizes(
    spark: SparkSession, data_dir: str, limit: float = 1.5
) -> DataFrame:
    """Find message sizes whose mean RTT exceeds `limit` times that of the next larger size."""
    return trials.find_anomalous_sizes(_load_samples(spark, data_dir), limit)


def latency_spikes(spark: SparkSession, data_dir: str, limit: float = 3.0) -> DataFrame:
    """Find outlier samples that exceed `limit` times their group's median RTT and therefore skew its mean."""
    return trials.find_spikes(_load_samples(spark, data_dir), limit)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail round-trip times of each message size."""
    return trials.estimate_quantiles(_load_samples(spark, data_dir))


def latency_bandwidth_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each probed pair's start-up latency and bandwidth."""
    return trials.fit_bandwidth(_load_samples(spark, data_dir))


def switch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare round-trip times within and between network switches."""
    return hosts.switch_latency(
        _load_samples(spark, data_dir), load_table(spark, data_dir, "cluster_hosts")
    )


def slow_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hosts by mean slowdown relative to the median RTT for each message size."""
    return hosts.rank_slow_hosts(_load_samples(spark, data_dir))


def latency_drift(spark: SparkSession, data_dir: str, history: int = 5) -> DataFrame:
    """Compare each probe of a link with a rolling baseline of its previous probes to detect latency regressions."""
    return hosts.link_drift(_load_samples(spark, data_dir), history)


def switch_groups(
    spark: SparkSession, data_dir: str, close_seconds: float = 0.00006
) -> DataFrame:
    """Infer which hosts share a switch from round-trip times alone."""
    return hosts.infer_switch_groups(_load_samples(spark, data_dir), close_seconds)


def same_switch_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on hosts with known switches and predict whether each host pair shares a switch."""
    cluster_hosts = load_table(spark, data_dir, "cluster_hosts")
    return switch_model.predict_shared_switch(
        _load_samples(spark, data_dir), cluster_hosts
    )
