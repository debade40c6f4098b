"""Test adjusted response times on inputs small enough to verify by hand."""

from datetime import timedelta

from tests.support.compare import assert_same_rows
from tests.support.rows import at, create_table_df
from wardwatch.plans.reports import waiting

TODAY = at("2024-05-31 09:00")


def make_request(age_days: int, days_to_close: int | None, **columns) -> dict:
    created_at = TODAY - timedelta(age_days)
    closed_at = None if days_to_close is None else created_at + timedelta(days_to_close)
    return {"case_created_dttm": created_at, "case_closed_dttm": closed_at, **columns}


def test_closure_curve_censors_open_cases_at_current_age(spark):
    cases = [
        make_request(20, 1),
        make_request(20, 5),
        make_request(20, 9),
        make_request(3, None),
        make_request(0, None),
        make_request(20, -1),
    ]
    curve_df = waiting.closure_curve_by_agency(
        create_table_df(spark, "service_requests", cases)
    )
    expected = [(None, 1, 4, 1, 0.75), (None, 5, 2, 1, 0.375), (None, 9, 1, 1, 0.0)]
    assert_same_rows(curve_df.collect(), expected)


def test_neighborhood_response_time_is_adjusted_for_topic_mix(spark):
    cases = [
        make_request(50, 30, topic="Road", neighborhood="Elm Park"),
        make_request(50, 30, topic="Road", neighborhood="elm-park"),
        make_request(50, 4, topic="Lamp", neighborhood="Oak"),
        make_request(50, 2, topic="Lamp"),
    ]
    adjusted_df = waiting.adjusted_response_per_neighborhood(
        create_table_df(spark, "service_requests", cases)
    )
    expected = [("elmpark", 2, 30.0, 30.0, 0.0), ("oak", 1, 4.0, 3.0, 1.0)]
    assert_same_rows(adjusted_df.collect(), expected)
