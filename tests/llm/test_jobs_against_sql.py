"""Tests that jobs expressible in SQL match their reference queries."""

import pytest

from tallyworks.llm import jobs
from tests.support import assert_matches_sql, get_reference_sql

DOCUMENT_JOBS = [jobs.quality_cascade, jobs.common_lines, jobs.backoff_scores]


@pytest.mark.parametrize("job", [*DOCUMENT_JOBS, jobs.nearest_vectors])
def test_jobs_match_reference_sql_on_sample_tables(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), get_reference_sql(job), sample_dir)


@pytest.mark.parametrize("corpus", ["unruly_and_large"], indirect=True)
@pytest.mark.parametrize("job", DOCUMENT_JOBS)
def test_jobs_match_reference_sql_on_edge_case_rows(spark, corpus, job):
    assert_matches_sql(job(spark, corpus.folder), get_reference_sql(job), corpus.folder)
