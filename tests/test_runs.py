"""Tests for sweep folder ingestion, runtime prediction and anomaly detection."""

import itertools
from random import Random

import numpy as np
import pytest

from tallyworks.plans import runs, runs_sql
from tallyworks.sources.store import Store
from tests.odd_tables import START, make_log_lines
from tests.support import (
    assert_rows_equal,
    create_data_dir,
    collect_sql_rows,
    write_files,
)


def create_run_data_dir(tmp_path, logs, traces):
    def to_rows(lines_by_run):
        return [
            (*run, line_no, START, line)
            for run, lines in lines_by_run.items()
            for line_no, line in enumerate(lines)
        ]

    return create_data_dir(
        tmp_path, run_log_lines=to_rows(logs), power_lines=to_rows(traces)
    )


def test_scaling_summary_from_sweep_folders(spark, tmp_path):
    files = {
        "1/cycles_2ghz.txt": "\r\n".join(make_log_lines(ranks=2)),
        "1/freq_2ghz.txt": "590\r\n700\r\n710\r\n595",
        "2/cycles_800Mhz.txt": "\n".join(make_log_lines(ranks=1, elapsed=2)) + "\n",
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    assert_rows_equal(
        runs.scaling_summary(spark, input_dir, output_dir),
        [
            (1, "2ghz", 2000, 10.5, 2, 1050.5, 69.5, 705.0),
            (2, "800Mhz", 800, 2.0, 1, 200.0, 70.0, None),
        ],
    )
    runs.scaling_summary(spark, input_dir, output_dir, threshold=705)
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/summary").select("sweep_id", "active_watts"),
        [(1, 710.0), (2, None)],
    )


def test_reloading_run_replaces_its_rows_in_all_tables(spark, tmp_path):
    full_log = "\n".join(make_log_lines(ranks=1, steps=1))
    output_dir = str(tmp_path / "out")
    runs.parse_run_logs(
        spark,
        write_files(
            tmp_path / "a", {"1/cycles_x.txt": full_log, "1/cycles_y.txt": full_log}
        ),
        output_dir,
    )
    runs_df = runs.parse_run_logs(
        spark,
        write_files(tmp_path / "b", {"1/cycles_x.txt": "3 1 1\n3 4 5\n"}),
        output_dir,
    )
    store = Store(spark, output_dir, runs.LOG_TABLES)
    assert_rows_equal(
        runs_df,
        [
            (1, "x", None, None, None, None, None, 0, 1, 0),
            (1, "y", 3, 1, 2, 27, 10.5, 1, 1, 1),
        ],
    )
    assert_rows_equal(store.read("steps"), [(1, "y", 6, 1.0, 1.0, 1.0)])
    assert_rows_equal(
        store.read("counters"), [(1, "x", 3, 4, 5), (1, "y", 0, 1050, 70)]
    )
    assert_rows_equal(store.read("noise"), [(1, "y", 5, "")])


def test_runtime_model_predicts_held_out_sweeps(spark, sample_dir):
    predictions = runs.runtime_model(spark, sample_dir).collect()
    assert all(run.predicted_s > 0 for run in predictions)
    assert (
        np.mean(
            [
                abs(run.predicted_s / run.elapsed_s - 1) <= 0.25
                for run in predictions
                if run.role == "test"
            ]
        )
        > 0.85
    )


def test_runtime_model_fit_ignores_held_out_sweeps_and_outliers(spark, tmp_path):
    logs = {
        (sweep, f"{ghz}ghz"): make_log_lines(
            size=10 * sweep, elapsed=sweep**3 / ghz * (1000 if sweep == 5 else 1)
        )
        for sweep, ghz in itertools.product(range(1, 9), (1, 2, 4))
    }
    logs[2, "3ghz"], logs[6, "3ghz"], logs[6, "ondemand"] = (
        make_log_lines(20, elapsed=1e9),
        make_log_lines(60)[:4],
        make_log_lines(),
    )
    predictions = {
        run[:2]: run
        for run in runs.runtime_model(
            spark, create_run_data_dir(tmp_path, logs, {})
        ).collect()
    }
    assert (6, "ondemand") not in predictions
    assert predictions[5, "1ghz"][2:] == ("test", 125_000, pytest.approx(125, rel=0.02))
    assert predictions[6, "3ghz"][2:] == (
        "unlabelled",
        None,
        pytest.approx(72, rel=0.02),
    )


def test_predictions_are_null_without_training_runs(spark, tmp_path):
    predictions_df = runs.runtime_model(
        spark, create_run_data_dir(tmp_path, {(5, "1ghz"): make_log_lines()}, {})
    )
    assert_rows_equal(predictions_df, [(5, "1ghz", "test", 10.5, None)])


def test_injected_faults_get_highest_anomaly_scores(spark, tmp_path):
    rng, logs, traces = Random(5), {}, {}
    for sweep, ghz in itertools.product(range(1, 21), (1, 2, 3)):
        seconds = 120 / ghz * rng.uniform(0.97, 1.03)
        logs[sweep, f"{ghz}ghz"], traces[sweep, f"{ghz}ghz"] = make_log_lines(
            elapsed=seconds
        ), ["700"] * int(seconds)
    # Inject synthetic faults: high power draw, a truncated power trace and a crashed run.
    traces[3, "1ghz"], traces[4, "1ghz"], logs[5, "1ghz"] = (
        ["1100"] * 120,
        ["700"] * 20,
        make_log_lines()[:6],
    )
    scores = runs.run_anomaly_scores(
        spark, create_run_data_dir(tmp_path, logs, traces)
    ).collect()
    top_anomalies = sorted(sorted(scores, key=lambda run: run.anomaly_score)[-3:])
    assert [run[:2] for run in top_anomalies] == [(3, "1ghz"), (4, "1ghz"), (5, "1ghz")]
    assert [run.main_signal for run in top_anomalies[:2]] == [
        "power_under_load",
        "loaded_readings_per_second",
    ]
    assert (top_anomalies[0].observed, top_anomalies[0].expected) == (
        1100,
        pytest.approx(700, rel=0.02),
    )
    assert sorted(run for run in scores if run.unusual) == top_anomalies[:2]


def test_all_edge_case_runs_get_finite_anomaly_scores(spark, odd_dir, as_if_large):
    scores = runs.run_anomaly_scores(spark, odd_dir).collect()
    assert sorted(run[:2] for run in scores) == sorted(
        row[:2] for row in collect_sql_rows(runs_sql.SCALING_SUMMARY, odd_dir)
    )
    assert np.isfinite([run.anomaly_score for run in scores]).all()
