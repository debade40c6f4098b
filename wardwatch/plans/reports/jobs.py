"""Report jobs that read tables from ``data_dir`` and write any output under ``work_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardwatch.plans.loading.inputs import read_merge_inputs
from wardwatch.plans.reports import (
    accidents,
    delivery,
    estimates,
    incidents,
    incremental,
    service,
    standard,
    tallies,
    trends,
    volume,
    waiting,
)
from wardwatch.schemas import REQUESTS
from wardwatch.sources.scratch import materialize, scratch_scope, resolve_work_folder
from wardwatch.sources.snapshots import publish
from wardwatch.sources.tables import read_accidents, read_requests


def accidents_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents by season."""
    return standard.accidents_per_season(_aggregate_accidents(spark, data_dir))


def accidents_per_season_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents by season and offense type."""
    return standard.accidents_per_season_type(_aggregate_accidents(spark, data_dir))


def max_accident_neighborhood_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hardest-hit neighborhood for each offense type."""
    return standard.max_accident_neighborhood_per_type(
        _aggregate_accidents(spark, data_dir)
    )


def avg_response_per_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days to close a request, by neighborhood."""
    return standard.avg_response_per_neighborhood(_aggregate_requests(spark, data_dir))


def avg_response_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean days to close a request by season."""
    return standard.avg_response_per_season(_aggregate_requests(spark, data_dir))


def avg_response_per_season_neighborhood(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Mean days to close a request, by season and neighborhood."""
    return standard.avg_response_per_season_neighborhood(
        _aggregate_requests(spark, data_dir)
    )


def incident_volume_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank days of the year by accident count and by request count, side by side."""
    return standard.incident_volume_rank(*_aggregate_both_tables(spark, data_dir))


def top_day_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each neighborhood's busiest day of the year for accidents and for requests."""
    return standard.top_day_by_neighborhood(*_aggregate_both_tables(spark, data_dir))


def bottom_day_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each neighborhood's quietest day of the year; undated rows count as a day of 0."""
    return standard.bottom_day_by_neighborhood(*_aggregate_both_tables(spark, data_dir))


def bottom_dated_day_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each neighborhood's quietest day of the year, leaving undated rows out."""
    return standard.bottom_day_by_neighborhood(
        *_aggregate_both_tables(spark, data_dir), drop_null_days=True
    )


def neighborhood_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of neighborhood names plus one, which sizes the printed reports."""
    return standard.neighborhood_count(_aggregate_requests(spark, data_dir))


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the first rows of the accident counts by offense type and season."""
    report = accidents_per_season_type(spark, data_dir)
    preview = materialize(
        delivery.preview(report, ["offense_type_id", "season"])
    ).orderBy("line")
    delivery.print_table("Accidents by offense type and season", preview)
    return preview


def request_facts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each request's day of year, season, response days and neighborhood key."""
    facts = tallies.build_request_facts(read_requests(spark, data_dir))
    return publish(facts, f"{resolve_work_folder(spark, work_dir)}/request_facts")


def neighborhood_day_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the rows of both tables counted by neighborhood and day of the year."""
    counts = tallies.count_by_neighborhood_day(*_aggregate_both_tables(spark, data_dir))
    return publish(
        counts, f"{resolve_work_folder(spark, work_dir)}/neighborhood_day_counts"
    )


def incremental_response_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the response-time report, then incrementally apply the changes from an upsert."""
    path = f"{resolve_work_folder(spark, work_dir)}/response_report"
    report = publish(
        incremental.build_response_report(read_requests(spark, data_dir)), path
    )
    target, staged = read_merge_inputs(spark, data_dir, REQUESTS)
    with scratch_scope(spark):
        return publish(incremental.update_response_report(report, target, staged), path)


def top_offense_types_per_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each neighborhood's three most common offense types and their shares."""
    return accidents.top_offense_types_per_neighborhood(read_accidents(spark, data_dir))


def season_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accident counts year over year by offense type and season."""
    return accidents.season_year_over_year(read_accidents(spark, data_dir))


def accidents_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, bicycle and pedestrian incidents by police district, weekday and hour."""
    return accidents.accidents_by_weekday_hour(read_accidents(spark, data_dir))


def reporting_delay_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accident reporting delay in minutes by offense type."""
    return accidents.reporting_delay_by_type(read_accidents(spark, data_dir))


def top_accident_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten addresses with the most incidents in each police district."""
    return accidents.top_accident_addresses(read_accidents(spark, data_dir))


def response_time_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response days by season, neighborhood and agency, with every subtotal."""
    return service.response_time_subtotals(read_requests(spark, data_dir))


def response_percentiles_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90, p99 and maximum response days by topic."""
    return service.response_percentiles_by_topic(read_requests(spark, data_dir))


def open_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's daily backlog of open requests."""
    return service.open_backlog_by_day(read_requests(spark, data_dir))


def open_case_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the age of open requests by agency and neighborhood."""
    return service.open_case_aging(read_requests(spark, data_dir))


def agency_month_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven-day closure and first-call resolution rates by agency and month."""
    return service.agency_month_service_levels(read_requests(spark, data_dir))


def repeat_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of repeat requests for the same address and topic within 30 days."""
    return service.repeat_request_rate(read_requests(spark, data_dir))


def closure_curve_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's share of requests still open by elapsed time, including open cases."""
    return waiting.closure_curve_by_agency(read_requests(spark, data_dir))


def adjusted_response_per_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much longer each neighborhood waits than its mix of topics explains."""
    return waiting.adjusted_response_per_neighborhood(read_requests(spark, data_dir))


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citywide accidents and requests per day, with seven-day moving averages."""
    return volume.daily_volume_trend(*_read_both_tables(spark, data_dir))


def volume_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a neighborhood was three times as busy as in the four weeks before."""
    return volume.volume_spike_days(*_read_both_tables(spark, data_dir))


def daily_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each neighborhood's daily accidents and requests move together."""
    return volume.daily_volume_correlation(*_read_both_tables(spark, data_dir))


def neighborhood_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighborhoods by accident count, including their request volume and response time."""
    return volume.neighborhood_scorecard(*_read_both_tables(spark, data_dir))


def neighborhood_long_term_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each neighborhood for significant, seasonally adjusted accident and request trends."""
    return trends.long_term_trends(*_read_both_tables(spark, data_dir))


def consolidate_accident_incidents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write one record per accident, consolidating its offenses, duplicates and versions."""
    consolidated = incidents.consolidate_incidents(read_accidents(spark, data_dir))
    return publish(
        consolidated, f"{resolve_work_folder(spark, work_dir)}/accident_incidents"
    )


def approx_distinct_addresses(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write yearly address sketches and estimate from them the addresses per neighborhood."""
    sketches = estimates.yearly_address_sketches(read_requests(spark, data_dir))
    path = f"{resolve_work_folder(spark, work_dir)}/address_sketches"
    return estimates.distinct_addresses(publish(sketches, path))


def approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimated median and tail of response hours, by season and neighborhood."""
    return estimates.response_hour_percentiles(read_requests(spark, data_dir))


def frequent_case_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case summaries frequent enough to make the merge key less selective."""
    return estimates.frequent_case_summaries(read_requests(spark, data_dir))


def _read_both_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_requests(spark, data_dir), read_accidents(spark, data_dir)


def _aggregate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tallies.aggregate_requests(read_requests(spark, data_dir))


def _aggregate_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return tallies.aggregate_accidents(read_accidents(spark, data_dir))


def _aggregate_both_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _aggregate_requests(spark, data_dir), _aggregate_accidents(spark, data_dir)
