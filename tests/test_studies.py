"""Tests for configuration rankings and win probabilities."""

from collections import defaultdict

import numpy as np
import pytest

from tallyworks.plans import studies, studies_sql
from tests.odd_tables import START
from tests.support import (
    assert_rows_equal,
    create_data_dir,
    collect_rows,
    collect_sql_rows,
)


def create_study_dir(tmp_path, *timings):
    runs = [
        (study_id, "sin", 100, *configuration, START, float(value))
        for study_id, study_timings in enumerate(timings, start=1)
        for configuration, values in study_timings.items()
        for value in values
    ]
    return create_data_dir(
        tmp_path, parts=4, grid_runs=[(run_id, *run) for run_id, run in enumerate(runs)]
    )


def check_win_probabilities(spark, data_dir):
    """Check win probabilities against a naive bootstrap that resamples every timing, and return them."""
    timings_sql = f"SELECT study_id, blocking_type, gather_type, list(seconds) FROM ({studies_sql.VALID_RUNS}) GROUP BY ALL"
    rng = np.random.default_rng(0)
    means = defaultdict(dict)
    for study_id, *configuration, values in sorted(
        collect_sql_rows(timings_sql, data_dir)
    ):
        means[study_id][(study_id, *configuration, len(values))] = rng.choice(
            values, (len(values), 10_000)
        ).mean(axis=0)
    expected = {}
    for study_means in means.values():
        bootstrap_means = np.array(list(study_means.values()))
        wins = bootstrap_means <= bootstrap_means.min(axis=0) + 1e-10
        expected |= zip(study_means, (wins / wins.sum(axis=0)).mean(axis=1))
    actual = {
        row[:4]: row[4]
        for row in collect_rows(studies.config_win_chances(spark, data_dir))
    }
    assert actual == pytest.approx(expected, abs=0.04)
    assert sum(actual.values()) == pytest.approx(len(means))
    return actual


def test_mean_and_median_rankings_can_differ(spark, tmp_path):
    data_dir = create_study_dir(
        tmp_path, {(0, 0): [1, 1, 7], (0, 1): [2, 2, 2], (1, 0): [2, 2], (1, 1): [4, 5]}
    )
    ranks_df = studies.rank_configs(spark, data_dir).select(
        "blocking_type", "gather_type", "rank_by_mean", "rank_by_median"
    )
    assert_rows_equal(
        ranks_df, [(0, 0, 3, 1), (0, 1, 1, 2), (1, 0, 1, 2), (1, 1, 4, 4)]
    )


def test_win_probabilities_match_bootstrap_on_sample_data(spark, sample_dir):
    check_win_probabilities(spark, sample_dir)


def test_win_probabilities_do_not_depend_on_partitioning(spark, odd_dir, request):
    baseline = check_win_probabilities(spark, odd_dir)
    request.getfixturevalue("as_if_large")
    assert check_win_probabilities(spark, odd_dir) == baseline


def test_win_probabilities_match_bootstrap_on_large_study_with_outliers(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    timings = {
        (0, 0): [*rng.normal(2.0, 0.05, 999), 500],
        (0, 1): rng.normal(2.02, 0.3, 800),
        (1, 0): [2.01] * 700,
        (1, 1): rng.normal(2.03, 0.2, 70),
    }
    check_win_probabilities(spark, create_study_dir(tmp_path, timings))


def test_ties_split_win_probability_in_large_studies(spark, tmp_path):
    """A resample omits the outlier with probability about 1/e, in which case all four configurations tie."""
    timings = [
        {
            (0, 0): [n / 7] * (195 + n) + [50],
            (0, 1): [n / 7] * 200,
            (1, 0): [n / 7] * 300,
            (1, 1): [n / 7] * 5,
        }
        for n in range(1, 13)
    ]
    probabilities_df = studies.config_win_chances(
        spark, create_study_dir(tmp_path, *timings)
    ).where("blocking_type + gather_type = 0")
    assert [row.win_chance for row in probabilities_df.collect()] == pytest.approx(
        [0.092] * 12, abs=0.02
    )


def test_t_value_is_null_for_constant_timings_across_files(spark, tmp_path):
    timings = [
        {(0, 0): [n / 7] * (9 + n), (1, 1): [n / 3] * (11 + n)} for n in range(1, 21)
    ]
    effects_df = studies.config_effects(spark, create_study_dir(tmp_path, *timings))
    assert [row.t_value for row in effects_df.collect()] == [None] * 40
