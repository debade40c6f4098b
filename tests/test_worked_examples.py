"""Small edge-case tests for each job, with hand-calculated expected results."""

from datetime import date

import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import at, write_tables
from wardwatch.cli import discover_jobs
from wardwatch.schemas import TABLES, TIMESTAMP

TIMESTAMP_COLUMNS = {
    field.name for spec in TABLES for field in spec.fields if field.type == TIMESTAMP
}
T, MOMENT = "2024-01-01", at("2024-01-01")
OPEN_CLOSE_COLUMNS = "case_created_dttm case_closed_dttm"
CASE_COLUMNS = "case_summary case_created_dttm"
OFFENSE_COLUMNS = "incident_id reported_date offense_type_id"


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dictionaries for the space-separated columns, parsing timestamp strings."""
    return [
        {
            name: at(v) if v and name in TIMESTAMP_COLUMNS else v
            for name, v in zip(columns.split(), row)
        }
        for row in values
    ]


def january(day: int) -> date:
    return date(2024, 1, day)


@pytest.fixture
def gives(spark, tmp_path, request):
    """Return a helper that runs a job on the given tables and asserts its output rows.

    The job is looked up from the test name, which must be ``test_<job name>``.
    """
    job = discover_jobs()[request.node.name.removeprefix("test_")]

    def assert_output(
        *expected: tuple, where: str = "true", requests=(), accidents=(), **staged
    ) -> None:
        tables = {
            "service_requests": requests,
            "traffic_accidents": accidents,
            **staged,
        }
        result_df = job(spark, write_tables(tmp_path, **tables))
        assert_same_rows(result_df.filter(where).collect(), expected)

    return assert_output


def test_merge_audit_by_load(gives):
    stored = rows(
        f"{OFFENSE_COLUMNS} district_id", (1, T, "a", 1), (2, T, "a", 1), (2, T, "a", 2)
    )
    load_1 = [
        (1, 1, 1, T, "a", 9),
        (1, 2, 1, T, "a", 1),
        (1, 3, 2, T, "a", 1),
        (1, 4, 3, T, "a"),
    ]
    load_2 = [(2, 5, 2, T, "a", 1), (2, 6, 3, T, "a", 7), (2, 7, None, T, "a")]
    staged = rows(f"load_id row_id {OFFENSE_COLUMNS} district_id", *load_1, *load_2)
    gives(
        (1, 4, 0, 1, 1, 1, 1),
        (2, 3, 1, 0, 0, 1, 1),
        accidents=stored,
        staged_accidents=staged,
    )


def test_request_change_feed(gives):
    stored = [
        ("a", T, "Open", "X"),
        ("a", T, "Done"),
        ("a", T, "Done", "X"),
        ("same", T, "Open"),
    ]
    staged = [
        (2, 1, "a", T, "Done", "X"),
        (1, 2, "a", T, "Old"),
        (1, 3, "same", T, "Open"),
    ]
    gives(
        ("a", MOMENT, "update", 2, 2, "case_status,agency"),
        ("A", MOMENT, "insert", 1, 1, None),
        requests=rows(f"{CASE_COLUMNS} case_status agency", *stored),
        staged_requests=rows(
            f"load_id row_id {CASE_COLUMNS} case_status agency", *staged, (1, 4, "A", T)
        ),
    )


def test_request_status_history(gives):
    staged = [
        (1, 1, "Open"),
        (2, 2, "Lost"),
        (2, 3, "Open"),
        (4, 4, "Done"),
        (7, 5, "Open"),
    ]
    gives(
        ("a", MOMENT, 1, 4, "Open", None),
        ("a", MOMENT, 4, 7, "Done", None),
        ("a", MOMENT, 7, None, "Open", None),
        staged_requests=rows(
            f"load_id row_id case_status {CASE_COLUMNS}",
            *((*row, "a", T) for row in staged),
        ),
    )


def test_rewrite_touched_months(gives):
    columns = f"{CASE_COLUMNS} case_closed_dttm"
    staged = [(1, 1, "a", T, T), (1, 2, "n", "2024-03-31 23:59:59"), (1, 3, "undated")]
    gives(
        ("2024-01", 2, 2, 0, True),
        ("2024-02", 1, 1, 1, False),
        ("2024-03", 0, 1, 1, True),
        (None, 1, 2, 2, True),
        requests=rows(columns, ("a", T), ("a", T), ("b", "2024-02-01"), ("undated",)),
        staged_requests=rows(f"load_id row_id {columns}", *staged),
    )


def test_request_facts(gives):
    end_of_day = "2024-01-01 23:59"
    values = [
        (end_of_day, "2024-01-02 00:01", "2024-03-20", "St. É-lm"),
        (T, "2023-12-30"),
    ]
    gives(
        (None, at(end_of_day), "St. É-lm", "st.élm", "03-20", "spring", 1),
        (None, MOMENT, None, None, None, "winter", -2),
        requests=rows(f"{OPEN_CLOSE_COLUMNS} case_created_date neighborhood", *values),
    )


def test_neighborhood_day_counts(gives):
    values = [("A b", T), ("A b", "2020-01-01"), ("A b",)]
    gives(
        ("requests", "A b", "01-01", "ab", 2, 2),
        ("requests", "A b", None, "ab", 1, 0),
        ("accidents", None, "02-29", None, 1, 1),
        requests=rows("neighborhood case_created_date", *values),
        accidents=rows("incident_id reported_date", (1, "2024-02-29")),
    )


def test_incremental_response_report(gives):
    columns = f"{CASE_COLUMNS} case_closed_dttm neighborhood"
    staged = [(1, 1, "a", T, "2024-01-05", "New"), (1, 2, None, T, "2024-01-02", "New")]
    gives(
        ("winter", "New", 3, 9, 3.0),
        requests=rows(columns, *[("a", T, "2024-01-09", "Old")] * 2),
        staged_requests=rows(f"load_id row_id {columns}", *staged),
    )


def test_top_offense_types_per_neighborhood(gives):
    gives(
        (None, 1, "z", 2, 0.4),
        (None, 2, "B", 1, 0.2),
        (None, 3, "a", 1, 0.2),
        accidents=rows(
            "incident_id offense_type_id",
            *((1, offense) for offense in [*"zzaBc", None]),
        ),
    )


def test_season_year_over_year(gives):
    dates = ["2022-12-20", "2022-12-21", "2023-03-19", "2023-12-21"]
    gives(
        ("a", "fall", 2022, 1, 0, None),
        ("a", "winter", 2023, 2, 0, None),
        ("a", "winter", 2024, 1, 2, 0.5),
        accidents=rows(
            "offense_type_id first_occurrence_date", *(("a", day) for day in dates)
        ),
    )


def test_accidents_by_weekday_hour(gives):
    sunday = "2024-03-10 02:30"
    values = [
        (1, sunday, 2, 0),
        (1, sunday, 1, None),
        (2, sunday, 0, -1),
        (3, T, None, 1),
        (4,),
    ]
    gives(
        (None, 7, 2, 2, 1, 0),
        (None, 1, 0, 1, 0, 1),
        accidents=rows(
            "incident_id first_occurrence_date bicycle_ind pedestrian_ind", *values
        ),
    )


def test_reporting_delay_by_type(gives):
    reported_dates = [
        T,
        f"{T} 00:00:30",
        "2024-01-02",
        "2024-01-02 00:01:30",
        "2023-12-31",
        None,
    ]
    gives(
        (None, 4, 1, 720.5, 720.25),
        accidents=rows(
            "first_occurrence_date reported_date", *((T, ts) for ts in reported_dates)
        ),
    )


def test_top_accident_addresses(gives):
    values = [
        (1, " z ", T),
        (2, "Z"),
        (2, "z"),
        (3, " "),
        *((4, address) for address in "abcdefghij"),
    ]
    gives(
        (None, 1, "Z", 2, MOMENT),
        *(
            (None, rank, address, 1, None)
            for rank, address in enumerate("ABCDEFGHI", start=2)
        ),
        accidents=rows("incident_id incident_address first_occurrence_date", *values),
    )


def test_response_time_subtotals(gives):
    values = [(T, "2024-01-02"), (T, "2024-01-02"), (T, "2024-01-08", "X"), (T,)]
    by_agency = [(0, None, 2, 1.0), (0, "X", 1, 7.0), (1, None, 3, 3.0)]
    gives(
        *(
            (
                level + agency_grouping_bit,
                "winter" if level < 4 else None,
                None,
                *agency_stats,
            )
            for level in (0, 2, 4, 6)
            for agency_grouping_bit, *agency_stats in by_agency
        ),
        requests=rows(f"{OPEN_CLOSE_COLUMNS} agency", *values),
    )


def test_response_percentiles_by_topic(gives):
    closed_cases = [(T, str(january(1 + days))) for days in range(1, 11)]
    gives(
        (None, 10, 5, 9, 10, 10), requests=rows(OPEN_CLOSE_COLUMNS, *closed_cases, (T,))
    )


def test_open_backlog_by_day(gives):
    values = [
        (T,),
        (T, "2024-01-03"),
        (f"{T} 12:00", f"{T} 08:00"),
        (T, "2023-12-31"),
        (None, T),
    ]
    requests = rows(OPEN_CLOSE_COLUMNS, *values)
    gives((None, january(1), 3, 1, 2), (None, january(3), 0, 1, 1), requests=requests)


def test_open_case_aging(gives):
    values = [(T,), ("2024-01-02",), ("2024-02-01 08:00", "2024-05-05"), (None,)]
    gives((None, None, 2, 1, 30.5, 31), requests=rows(OPEN_CLOSE_COLUMNS, *values))


def test_agency_month_service_levels(gives):
    values = [
        (T, "2024-01-08", " YES "),
        (T, "2024-01-09", "n"),
        (T, "2023-12-31", "No"),
        (T,),
    ]
    gives(
        (None, "2024-01", 4, 0.25, 1 / 3),
        (None, "2024-02", 1, 0.0, None),
        requests=rows(
            f"{OPEN_CLOSE_COLUMNS} first_call_resolution",
            *values,
            ("2024-02-01", None, "?"),
        ),
    )


def test_repeat_request_rate(gives):
    values = [
        ("t", "1 Elm", T),
        ("t", "1 ELM ", T),
        ("t", "1 elm", "2024-01-31"),
        ("t", " ", T),
    ]
    values += [("t", "1 Elm", "2024-03-01 00:00:01"), ("t", "2 Elm", "2024-01-02")]
    gives(
        ("t", 4, 1, 0.25),
        requests=rows("topic incident_address_1 case_created_dttm", *values),
    )


def test_daily_volume_trend(gives):
    gives(
        (january(1), 7, 0, 1.0, 0.0),
        (january(7), 0, 1, 1.0, 1 / 7),
        (january(8), 0, 1, 0.0, 2 / 7),
        accidents=rows("reported_date", *[(T,)] * 7),
        requests=rows("case_created_date", ("2024-01-07",), ("2024-01-08",), (None,)),
    )


def test_volume_spike_days(gives):
    counts = {
        ("a", T): 56,
        ("a", "2024-01-29"): 6,
        ("b", T): 57,
        ("b", "2024-01-29"): 6,
    }
    counts |= {("c", T): 57, ("c", "2024-01-30"): 5, ("d", "2024-01-30"): 4}
    values = [row for row, count in counts.items() for _ in range(count)]
    gives(
        ("requests", "a", january(29), 6, 56),
        ("requests", "c", january(30), 5, 0),
        where="day(calendar_date) > 1",
        requests=rows("neighborhood case_created_date", *values),
    )


def test_daily_volume_correlation(gives):
    daily_accidents = [("flat", str(january(day))) for day in (1, 2, 3)]
    request_values = [("A B", "2024-01-02"), ("flat", T), ("x", T)]
    gives(
        ("ab", 3, 1, 1, -0.5),
        ("flat", 3, 3, 1, None),
        accidents=rows("neighborhood_id reported_date", ("a-b", T), *daily_accidents),
        requests=rows("neighborhood case_created_date", *request_values),
    )


def test_neighborhood_scorecard(gives):
    gives(
        ("ab", 1, 1, 1, 0, 2, 1, 2.0),
        ("c", 1, 1, 0, 0, 0, 0, None),
        ("d", 3, 0, 0, 0, 1, 1, None),
        accidents=rows("neighborhood_id bicycle_ind", ("a-b", 2), ("c",), (None, 1)),
        requests=rows(
            f"neighborhood {OPEN_CLOSE_COLUMNS}",
            ("A B", T, "2024-01-03"),
            ("ab", T),
            ("D",),
        ),
    )


def test_neighborhood_long_term_trends(gives):
    values = [("a", "2020-01-05"), ("b", "2021-01-05"), *[("a", "2023-01-05")] * 4]
    gives(
        ("accidents", "a", 5, 3, 2, 1, 1.0, 1 / (66 / 18) ** 0.5),
        ("accidents", "b", 1, 3, 1, 1, 0.0, 0.0),
        ("requests", "a", 1, 0, 0, 0, None, None),
        accidents=rows("neighborhood_id reported_date", *values),
        requests=rows("neighborhood case_created_date", ("A", T)),
    )


def test_consolidate_accident_incidents(gives):
    values = [(1, T, "b", "Z", 1, 1)] * 2 + [
        (1, T, "", None, 1, 1),
        (1, None, "b", "A", 1, 1),
    ]
    values += [(1, "2024-05-05", None, "A", 0, 0), (2,)]
    gives(
        (1.0, 5, ["", "b"], None, MOMENT, None, None, 4, "Z", 1.0, 1.0, None),
        (2.0, 1, [], None, None, None, None, 1, None, None, None, None),
        accidents=rows(f"{OFFENSE_COLUMNS} incident_address geo_lon geo_lat", *values),
    )


def test_geocode_unplaced_requests(gives):
    geocoded = [
        ("10 Elm", 1, 1),
        ("10 ELM", 3, 1),
        ("50 Elm", 6, 9),
        (None, 7, 7, "a", "b"),
    ]
    ungeocoded = [
        ("010 elm ",),
        ("20 Elm", 0, 0),
        ("60 Elm",),
        ("Elm", None, 1, "B", "A"),
        (None,),
    ]
    columns = "incident_address_1 longitude latitude"
    intersection_columns = "incident_intersection_1 incident_intersection_2"
    gives(
        (None, None, "010 elm ", "house", 2.0, 1.0),
        (None, None, "20 Elm", "between", 3.0, 3.0),
        (None, None, "60 Elm", "none", None, None),
        (None, None, "Elm", "corner", 7.0, 7.0),
        (None, None, None, "none", None, None),
        requests=rows(f"{columns} {intersection_columns}", *geocoded, *ungeocoded),
    )


def test_neighborhood_spellings(gives):
    gives(
        ("requests", "A B", "ab", 2, 2, 1),
        ("requests", "ab", "ab", 1, 2, 1),
        ("accidents", "a-b", "ab", 1, 1, 2),
        ("accidents", "-", "", 1, 1, 0),
        requests=rows("neighborhood", ("A B",), ("A B",), ("ab",), (None,)),
        accidents=rows("neighborhood_id", ("a-b",), ("-",)),
    )


def test_duplicate_request_keys(gives):
    values = [
        ("", T),
        ("", T),
        ("", T, ""),
        ("a", T),
        ("a", T),
        ("A", T),
        (None, T),
        (None, T),
    ]
    gives(
        ("", MOMENT, 3, 2),
        ("a", MOMENT, 2, 1),
        requests=rows(f"{CASE_COLUMNS} agency", *values),
    )


def test_column_profile(gives):
    gives(
        ("service_requests", "agency", 4, 1, 3, 1, 2),
        ("service_requests", "topic", 4, 4, 0, 0, None),
        ("service_requests", "latitude", 4, 2, 1, None, None),
        ("traffic_accidents", "geo_x", 0, 0, 0, None, None),
        where="column_name IN ('agency', 'topic', 'latitude', 'geo_x')",
        requests=rows("agency latitude", ("é😀", 1), ("É😀", 1), ("",), (None,)),
    )


def test_date_consistency_checks(gives):
    values = [(T, T, T), (f"{T} 08:00", f"{T} 07:59", "2024-01-02"), (T,), (None, T, T)]
    gives(
        ("requests", "2024-01", 3, 1, 1, 1),
        ("requests", None, 1, 0, 0, 0),
        ("accidents", "2024-01", 1, 0, 1, 1),
        requests=rows(f"{OPEN_CLOSE_COLUMNS} case_created_date", *values),
        accidents=rows("first_occurrence_date reported_date", (T, "2023-12-31 23:59")),
    )


def test_load_drift_by_column(gives):
    gives(
        ("requests", 1, "agency", 3, 1, 1, 0.2, 0.5),
        ("requests", 1, "latitude", 3, 1, 1, 0.2, 0.75),
        ("requests", 1, "topic", 3, 2, 1, 1.0, None),
        where="column_name IN ('agency', 'latitude', 'topic')",
        requests=rows("agency latitude", ("a", 1), ("a", 2), ("a", 3), ("b", 4), ()),
        staged_requests=rows(
            "load_id row_id agency latitude topic",
            (1, 1, "a", 4),
            (1, 2, "A", 5, "t"),
            (1, 3),
        ),
    )
