"""Test that each loading job with an exact result matches its reference SQL query."""

import pytest

from tests.support.compare import assert_matches_sql, job_name
from wardwatch.plans.loading import jobs, sql

JOB_SQL_PAIRS = [
    (jobs.refresh_and_report, sql.ALL_REPORTS_AFTER_REFRESH),
    (jobs.refresh_service_requests, sql.REFRESHED_SERVICE_REQUESTS),
    (jobs.refresh_traffic_accidents, sql.REFRESHED_TRAFFIC_ACCIDENTS),
    (jobs.load_request_files, sql.LOADED_REQUEST_FILES),
    (jobs.load_accident_files, sql.LOADED_ACCIDENT_FILES),
    (jobs.validate_extract_files, sql.EXTRACT_FILE_VERDICTS),
    (jobs.quarantine_bad_records, sql.BAD_RECORDS),
    (jobs.set_aside_unmatchable_rows, sql.UNMATCHABLE_ROWS),
    (jobs.upsert_service_requests, sql.UPSERTED_SERVICE_REQUESTS),
    (jobs.upsert_traffic_accidents, sql.UPSERTED_TRAFFIC_ACCIDENTS),
    (jobs.first_load_traffic_accidents, sql.FIRST_LOAD_TRAFFIC_ACCIDENTS),
    (jobs.resume_request_loads, sql.REQUEST_LOAD_LOG),
    (jobs.rewrite_touched_months, sql.REQUEST_MONTHS_AFTER_UPSERT),
    (jobs.merge_audit_by_load, sql.ACCIDENT_MERGE_AUDIT),
    (jobs.request_change_feed, sql.REQUEST_CHANGE_FEED),
    (jobs.request_status_history, sql.REQUEST_STATUS_HISTORY),
    (jobs.read_database_table, sql.ACCIDENT_TABLE),
    (jobs.reload_replaced_extracts, sql.RELOAD_RUNS),
]


@pytest.mark.parametrize(("job", "query"), JOB_SQL_PAIRS, ids=job_name)
def test_job_matches_sql(spark, data_dir, job, query):
    assert_matches_sql(job(spark, data_dir), query, data_dir)
