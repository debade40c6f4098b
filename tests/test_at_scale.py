"""Tests for query plan structure and for code paths used only by large or skewed inputs."""

import re

import pytest

from tests.support.compare import assert_matches_sql, job_name
from tests.support.session import get_query_plan
from wardwatch.plans.loading import jobs as loading
from wardwatch.plans.loading import sql as loading_sql
from wardwatch.plans.places import jobs as places
from wardwatch.plans.places import sql as places_sql
from wardwatch.plans.quality import jobs as quality
from wardwatch.plans.quality import sql as quality_sql
from wardwatch.plans.reports import jobs as reports
from wardwatch.plans.reports import sql as reports_sql
from wardwatch.streaming import jobs as streaming

SKEW_HANDLING_CASES = [
    (loading.load_request_files, loading_sql.LOADED_REQUEST_FILES),
    (loading.upsert_service_requests, loading_sql.UPSERTED_SERVICE_REQUESTS),
    (loading.upsert_traffic_accidents, loading_sql.UPSERTED_TRAFFIC_ACCIDENTS),
    (loading.first_load_traffic_accidents, loading_sql.FIRST_LOAD_TRAFFIC_ACCIDENTS),
    (loading.resume_request_loads, loading_sql.REQUEST_LOAD_LOG),
    (loading.merge_audit_by_load, loading_sql.ACCIDENT_MERGE_AUDIT),
    (loading.request_change_feed, loading_sql.REQUEST_CHANGE_FEED),
    (reports.incremental_response_report, reports_sql.RESPONSE_REPORT_AFTER_UPSERT),
    (quality.duplicate_request_keys, quality_sql.DUPLICATE_REQUEST_KEYS),
    (places.requests_after_accidents, places_sql.REQUESTS_AFTER_ACCIDENTS),
    (places.accidents_near_open_requests, places_sql.ACCIDENTS_NEAR_OPEN_REQUESTS),
    (places.accident_corridors, places_sql.ACCIDENT_CORRIDORS),
    (places.duplicate_request_groups, places_sql.DUPLICATE_REQUEST_GROUPS),
    (streaming.stream_accident_request_pairs, places_sql.ACCIDENT_REQUEST_PAIRS),
]

COLUMN_PRUNING_CASES = [
    (reports.accidents_per_season, ["offense_type_id", "first_occurrence_date"]),
    (
        reports.max_accident_neighborhood_per_type,
        ["offense_type_id", "neighborhood_id"],
    ),
    (reports.avg_response_per_season, ["case_created_dttm", "case_closed_dttm"]),
    (reports.incident_volume_rank, ["reported_date", "case_created_date"]),
    (
        reports.top_day_by_neighborhood,
        ["reported_date", "neighborhood_id", "case_created_date", "neighborhood"],
    ),
    (reports.neighborhood_count, ["neighborhood"]),
]


@pytest.mark.parametrize(("job", "query"), SKEW_HANDLING_CASES, ids=job_name)
def test_large_input_code_paths_match_sql(spark, awkward_dir, as_if_huge, job, query):
    result_df = job(spark, awkward_dir)
    assert not re.search("CartesianProduct|NestedLoopJoin", get_query_plan(result_df))
    assert_matches_sql(result_df, query, awkward_dir)


@pytest.mark.parametrize(("job", "columns"), COLUMN_PRUNING_CASES, ids=job_name)
def test_reports_scan_once_prune_columns_and_preaggregate(
    spark, awkward_dir, job, columns
):
    plan = get_query_plan(job(spark, awkward_dir))
    read_schemas = "".join(re.findall(r"ReadSchema: (.*)", plan))
    assert re.findall(r"(\w+):", read_schemas) == columns
    assert (
        re.search(r"^\(\d+\) (HashAggregate|Exchange)", plan, re.MULTILINE)[1]
        == "HashAggregate"
    )


def test_closed_case_filter_is_pushed_down(spark, awkward_dir):
    plan = get_query_plan(reports.avg_response_per_neighborhood(spark, awkward_dir))
    assert re.search(r"PushedFilters: .*IsNotNull\(case_closed_dttm\)", plan)


def test_dry_run_pushes_down_staged_month_filter(spark, awkward_dir):
    plan = get_query_plan(loading.request_change_feed(spark, awkward_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(case_created_dttm", plan)
