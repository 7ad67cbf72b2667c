"""Test that every job with an exact result matches its reference SQL."""

import pytest

from tests.helpers import assert_matches_sql
from tests.stated_results import REFERENCE_SQL_BY_JOB

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_reference_sql_on_sample_catalog(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, REFERENCE_SQL_BY_JOB[job])


@parametrize_jobs
def test_matches_reference_sql_on_edge_cases(spark, awkward_dir, at_any_scale, job):
    result_df = job(spark, awkward_dir)
    assert assert_matches_sql(result_df, awkward_dir, REFERENCE_SQL_BY_JOB[job]) > 0


@parametrize_jobs
def test_matches_reference_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), empty_dir, REFERENCE_SQL_BY_JOB[job])
