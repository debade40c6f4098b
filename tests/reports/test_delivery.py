"""Test how many rows are scanned when writing reports. All test data is synthetic."""

from collections import Counter
from datetime import timedelta

from tests.support.rows import at, write_tables
from tests.support.session import get_input_row_count
from wardwatch.plans.reports.delivery import REPORTS, write_reports
from wardwatch.plans.reports.tallies import aggregate_accidents, aggregate_requests
from wardwatch.sources.tables import read_accidents, read_requests


def test_neighborhood_day_aggregates_are_scanned_only_when_needed(spark, tmp_path):
    days = [at("2024-01-01") + timedelta(days=offset) for offset in range(366)] + [None]
    neighborhoods = [None, "", *map(str, range(10))]
    accident_rows = [
        {"incident_id": 1, "neighborhood_id": name, "reported_date": day}
        for name in neighborhoods
        for day in days
    ]
    accident_rows += [
        {
            **accident_rows[-1],
            "offense_type_id": "hit",
            "first_occurrence_date": days[0],
        }
    ] * 2
    closed_case = {"case_created_dttm": days[0], "case_closed_dttm": days[3]}
    request_rows = [
        {"neighborhood": name, **dates}
        for name in neighborhoods
        for dates in (closed_case, closed_case, {})
    ]
    data_dir = write_tables(
        tmp_path / "data",
        traffic_accidents=accident_rows,
        service_requests=request_rows,
    )
    requests_df = read_requests(spark, data_dir)
    accidents_df = read_accidents(spark, data_dir)

    rows_read_before = get_input_row_count(spark)
    written_reports = write_reports(requests_df, accidents_df, f"{tmp_path}/reports")
    assert get_input_row_count(spark) - rows_read_before < 4 * len(accident_rows)
    aggregates = {
        "requests": aggregate_requests(requests_df),
        "accidents": aggregate_accidents(accidents_df),
    }
    for report in REPORTS:
        expected_df = report.build(*(aggregates[name] for name in report.tallies))
        assert Counter(written_reports[report.name].collect()) == Counter(
            expected_df.collect()
        )
