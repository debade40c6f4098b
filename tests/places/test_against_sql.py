"""Test that each geospatial job with an exact result matches its reference SQL query."""

import pytest

from tests.support.compare import assert_matches_sql, job_name
from tests.support.session import run_and_assert_cleanup
from wardwatch.plans.places import jobs, sql

JOB_SQL_PAIRS = [
    (jobs.requests_after_accidents, sql.REQUESTS_AFTER_ACCIDENTS),
    (jobs.accidents_near_open_requests, sql.ACCIDENTS_NEAR_OPEN_REQUESTS),
    (jobs.accident_corridors, sql.ACCIDENT_CORRIDORS),
    (jobs.duplicate_request_groups, sql.DUPLICATE_REQUEST_GROUPS),
    (jobs.geocode_unplaced_requests, sql.GEOCODED_REQUESTS),
]


@pytest.mark.parametrize(("job", "query"), JOB_SQL_PAIRS, ids=job_name)
def test_job_matches_sql(spark, data_dir, job, query):
    assert_matches_sql(run_and_assert_cleanup(job, spark, data_dir), query, data_dir)
