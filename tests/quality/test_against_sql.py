"""Test that each data quality job with an exact result matches its reference SQL query."""

import pytest

from tests.support.compare import assert_matches_sql, job_name
from wardwatch.plans.quality import jobs, sql

JOB_SQL_PAIRS = [
    (jobs.neighborhood_spellings, sql.NEIGHBORHOOD_SPELLINGS),
    (jobs.suggest_neighborhood_matches, sql.SUGGESTED_NEIGHBORHOOD_MATCHES),
    (jobs.duplicate_request_keys, sql.DUPLICATE_REQUEST_KEYS),
    (jobs.column_profile, sql.COLUMN_PROFILE),
    (jobs.date_consistency_checks, sql.DATE_CONSISTENCY_CHECKS),
    (jobs.position_checks, sql.POSITION_CHECKS),
    (jobs.load_drift_by_column, sql.LOAD_DRIFT),
]


@pytest.mark.parametrize(("job", "query"), JOB_SQL_PAIRS, ids=job_name)
def test_job_matches_sql(spark, data_dir, job, query):
    assert_matches_sql(job(spark, data_dir), query, data_dir)
