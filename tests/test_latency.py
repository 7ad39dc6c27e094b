"""Tests for latency reports, approximate quantiles and the same-switch classifier."""

import math

import numpy as np
import pytest

from tallyworks.plans import latency, latency_sql
from tests.odd_tables import START
from tests.support import (
    assert_rows_equal,
    create_data_dir,
    collect_rows,
    collect_sql_rows,
    read_output_lines,
)


def test_trial_stats_excludes_first_and_last_round_trip(spark, tmp_path):
    seconds = [100, *range(1, 10), 200]
    data_dir = create_data_dir(
        tmp_path,
        rtt_samples=[(1, 0, 32, *row) for row in _make_round_trip_rows(seconds)],
    )
    assert_rows_equal(
        latency.trial_stats(spark, data_dir), [(1, 0, 32, 9, 5.0, math.sqrt(60 / 9))]
    )
    assert_rows_equal(
        latency.trial_stats(spark, data_dir, skip=0, take=2),
        [(1, 0, 32, 2, 50.5, 49.5)],
    )


def _make_round_trip_rows(seconds):
    return [
        (trial, "a", "b", START, float(value)) for trial, value in enumerate(seconds)
    ]


def test_writes_one_report_per_probe_sorted_by_size(
    spark, odd_dir, tmp_path, as_if_large
):
    report = sorted(collect_rows(latency.trial_report(spark, odd_dir, str(tmp_path))))
    for probe_id in {row[0] for row in report}:
        assert read_output_lines(tmp_path / "reports" / f"probe_id={probe_id}") == [
            " ".join(
                [
                    str(size),
                    *(f"{mean:f} {stddev:f}" for mean, stddev in zip(means, stddevs)),
                ]
            )
            for row_probe_id, size, _, means, stddevs in report
            if row_probe_id == probe_id
        ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_approx_quantiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = f"SELECT size_bytes, list(seconds ORDER BY seconds) FROM ({latency_sql.VALID_RTT_SAMPLES}) GROUP BY size_bytes"
    rtts_by_size = dict(collect_sql_rows(query, data_dir))
    actual = collect_rows(latency.approx_latency_quantiles(spark, data_dir))
    assert len(actual) == len(rtts_by_size)
    for size, count, *estimates, max_rtt in actual:
        rtts = rtts_by_size[size]
        assert (count, max_rtt) == (len(rtts), rtts[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert (
                rtts[int((quantile - 0.002) * count) - 1]
                <= estimate
                <= rtts[int((quantile + 0.002) * count)]
            )


def test_classifier_is_deterministic_and_accurate_on_held_out_probes(spark, sample_dir):
    pairs = sorted(latency.same_switch_classifier(spark, sample_dir).collect())
    assert pairs == sorted(latency.same_switch_classifier(spark, sample_dir).collect())
    assert (
        np.mean(
            [
                (pair.probability >= 0.5) == pair.label
                for pair in pairs
                if pair.role == "test"
            ]
        )
        >= 0.85
    )


def test_pairs_are_labelled_from_first_round_trip(spark, odd_dir, as_if_large):
    labels_sql = f"""
        SELECT probe_id, pair_no, a.switch_name = b.switch_name AS shared,
               CASE WHEN shared IS NULL THEN 'unlabelled' WHEN probe_id % 5 = 0 THEN 'test' ELSE 'train' END
        FROM ({latency_sql.VALID_RTT_SAMPLES})
        LEFT JOIN cluster_hosts a ON a.host_name = host_a LEFT JOIN cluster_hosts b ON b.host_name = host_b
        QUALIFY row_number() OVER (PARTITION BY probe_id, pair_no ORDER BY size_bytes, trial) = 1"""
    pairs_df = latency.same_switch_classifier(spark, odd_dir)
    assert_rows_equal(
        pairs_df.select("probe_id", "pair_no", "label", "role"),
        collect_sql_rows(labels_sql, odd_dir),
    )
    assert all(0 <= pair.probability <= 1 for pair in pairs_df.collect())


def test_single_class_training_set_predicts_base_rate(spark, tmp_path):
    samples = [(1, 0, 32, *row) for row in _make_round_trip_rows([1, 1])]
    hosts = [("a", "s"), ("b", "s")]
    pairs_df = latency.same_switch_classifier(
        spark, create_data_dir(tmp_path, rtt_samples=samples, cluster_hosts=hosts)
    )
    assert_rows_equal(pairs_df, [(1, 0, "train", True, 2 / 3)])
