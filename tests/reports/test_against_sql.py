"""Test that each report with an exact result matches its reference SQL query."""

import pytest

from tests.support.compare import assert_matches_sql, job_name
from wardwatch.plans.reports import jobs, sql

JOB_SQL_PAIRS = [
    (jobs.accidents_per_season, sql.ACCIDENTS_PER_SEASON),
    (jobs.accidents_per_season_type, sql.ACCIDENTS_PER_SEASON_TYPE),
    (jobs.max_accident_neighborhood_per_type, sql.MAX_ACCIDENT_NEIGHBORHOOD_PER_TYPE),
    (jobs.avg_response_per_neighborhood, sql.AVG_RESPONSE_PER_NEIGHBORHOOD),
    (jobs.avg_response_per_season, sql.AVG_RESPONSE_PER_SEASON),
    (
        jobs.avg_response_per_season_neighborhood,
        sql.AVG_RESPONSE_PER_SEASON_NEIGHBORHOOD,
    ),
    (jobs.incident_volume_rank, sql.INCIDENT_VOLUME_RANK),
    (jobs.top_day_by_neighborhood, sql.TOP_DAY_BY_NEIGHBORHOOD),
    (jobs.bottom_day_by_neighborhood, sql.BOTTOM_DAY_BY_NEIGHBORHOOD),
    (jobs.bottom_dated_day_by_neighborhood, sql.BOTTOM_DATED_DAY_BY_NEIGHBORHOOD),
    (jobs.neighborhood_count, sql.NEIGHBORHOOD_COUNT),
    (jobs.report_preview, sql.REPORT_PREVIEW),
    (jobs.request_facts, sql.REQUEST_FACTS),
    (jobs.neighborhood_day_counts, sql.NEIGHBORHOOD_DAY_COUNTS),
    (jobs.incremental_response_report, sql.RESPONSE_REPORT_AFTER_UPSERT),
    (jobs.top_offense_types_per_neighborhood, sql.TOP_OFFENSE_TYPES_PER_NEIGHBORHOOD),
    (jobs.season_year_over_year, sql.SEASON_YEAR_OVER_YEAR),
    (jobs.accidents_by_weekday_hour, sql.ACCIDENTS_BY_WEEKDAY_HOUR),
    (jobs.reporting_delay_by_type, sql.REPORTING_DELAY_BY_TYPE),
    (jobs.top_accident_addresses, sql.TOP_ACCIDENT_ADDRESSES),
    (jobs.response_time_subtotals, sql.RESPONSE_TIME_SUBTOTALS),
    (jobs.response_percentiles_by_topic, sql.RESPONSE_PERCENTILES_BY_TOPIC),
    (jobs.open_backlog_by_day, sql.OPEN_BACKLOG_BY_DAY),
    (jobs.open_case_aging, sql.OPEN_CASE_AGING),
    (jobs.agency_month_service_levels, sql.AGENCY_MONTH_SERVICE_LEVELS),
    (jobs.repeat_request_rate, sql.REPEAT_REQUEST_RATE),
    (jobs.closure_curve_by_agency, sql.CLOSURE_CURVE_BY_AGENCY),
    (jobs.adjusted_response_per_neighborhood, sql.ADJUSTED_RESPONSE_PER_NEIGHBORHOOD),
    (jobs.daily_volume_trend, sql.DAILY_VOLUME_TREND),
    (jobs.volume_spike_days, sql.VOLUME_SPIKE_DAYS),
    (jobs.daily_volume_correlation, sql.DAILY_VOLUME_CORRELATION),
    (jobs.neighborhood_scorecard, sql.NEIGHBORHOOD_SCORECARD),
    (jobs.frequent_case_summaries, sql.FREQUENT_CASE_SUMMARIES),
    (jobs.neighborhood_long_term_trends, sql.LONG_TERM_TRENDS),
    (jobs.consolidate_accident_incidents, sql.CONSOLIDATED_INCIDENTS),
]


@pytest.mark.parametrize(("job", "query"), JOB_SQL_PAIRS, ids=job_name)
def test_job_matches_sql(spark, data_dir, job, query):
    assert_matches_sql(job(spark, data_dir), query, data_dir)
