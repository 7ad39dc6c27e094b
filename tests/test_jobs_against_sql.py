"""Tests for every exact job against its reference SQL and, where available, its plain Python implementation."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tallyworks.cli import JOB_MODULES, discover_jobs
from tests.plain import Tables, corpus, latency, mesh, runs, series
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    small_limits,
    get_reference_sql,
)

# These jobs subtract nearly equal numbers, so results near zero lose precision to cancellation.
ABSOLUTE_TOLERANCES = {
    "sample_function": 1e-12,
    "function_derivative": 1e-9,
    "derivative_accuracy": 1e-12,
    "grid_refinement": 1e-12,
    "function_accuracy_study": 1e-10,
    "adaptive_derivative": 1e-9,
    "series_integral": 1e-9,
    "series_smoothed_slope": 1e-9,
    "config_effects": 1e-9,
    "stall_frequency_trend": 1e-12,
}

JOBS = [job for module in JOB_MODULES for job in discover_jobs(module)]
REFERENCE_JOBS = {
    job: getattr(module, job.__name__)
    for module in (corpus, series, latency, runs, mesh)
    for job in JOBS
    if hasattr(module, job.__name__)
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def results(request, spark):
    """Return a data directory and a result future per selected job. The "odd" dataset is split into many partitions.

    Query planning dominates the runtime of small jobs, so several run concurrently.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        item.callspec.params for item in module_items if "results" in item.fixturenames
    ]
    jobs = dict.fromkeys(
        case["job"] for case in cases if case["results"] == request.param
    )
    with (
        small_limits(spark) if request.param == "odd" else nullcontext()
    ), ThreadPoolExecutor(4) as pool:
        return data_dir, {
            job: pool.submit(lambda job_fn: job_fn(spark, data_dir).toArrow(), job)
            for job in jobs
        }


@pytest.mark.parametrize("job", [job for job in JOBS if get_reference_sql(job)])
def test_exact_jobs_match_reference_sql(results, job):
    data_dir, futures = results
    assert_matches_sql(
        futures[job].result(),
        get_reference_sql(job),
        data_dir,
        ABSOLUTE_TOLERANCES.get(job.__name__, 1e-15),
    )


@pytest.mark.parametrize("job", REFERENCE_JOBS)
def test_jobs_match_python_reference(results, job):
    data_dir, futures = results
    expected = REFERENCE_JOBS[job](Tables(data_dir))
    assert_rows_equal(
        collect_rows(futures[job].result()),
        expected,
        ABSOLUTE_TOLERANCES.get(job.__name__, 1e-13),
    )


@pytest.mark.parametrize("job", [job for job in JOBS if not get_reference_sql(job)])
def test_jobs_without_reference_sql_return_no_rows_for_empty_input(
    spark, empty_dir, job
):
    assert job(spark, empty_dir).collect() == []
