"""Test that the models handle unseen or missing inputs and have no target leakage."""

from datetime import timedelta

import pytest

from tests.support.compare import assert_same_rows, job_name
from tests.support.rows import at, read_rows, write_tables
from wardwatch.plans.models import jobs

BEFORE, AFTER = at("2023-05-01"), at("2024-05-01")
PREDICTIONS = [
    (jobs.predict_response_days, "predicted_days", 0.0),
    (jobs.route_request_to_agency, "predicted_agency", None),
    (jobs.fill_missing_neighborhood, "predicted_key", None),
    (jobs.vulnerable_road_user_risk, "risk", 0.5),
]


@pytest.mark.parametrize(("job", "column", "fallback"), PREDICTIONS, ids=job_name)
def test_returns_fallback_without_training_data(spark, tmp_path, job, column, fallback):
    request = {
        "case_summary": "",
        "case_created_dttm": AFTER,
        "longitude": 1.0,
        "latitude": 1.0,
    }
    accident = {"incident_id": 1.0, "first_occurrence_date": AFTER}
    data_dir = write_tables(
        tmp_path, service_requests=[request], traffic_accidents=[accident]
    )
    assert [row[column] for row in job(spark, data_dir).collect()] == [fallback]


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (jobs.predict_response_days, "predicted_days"),
        (jobs.route_request_to_agency, "predicted_agency"),
        (jobs.vulnerable_road_user_risk, "risk"),
    ],
    ids=job_name,
)
def test_outcomes_after_cutoff_do_not_leak(spark, awkward_dir, tmp_path, job, column):
    def override_outcomes(table: str, timestamp_col: str, outcomes: dict) -> list[dict]:
        rows = read_rows(awkward_dir, table)
        return [
            row | outcomes if (row[timestamp_col] or BEFORE) >= jobs.CUTOFF else row
            for row in rows
        ]

    request_outcomes = {
        "case_closed_dttm": AFTER,
        "case_status": "?",
        "first_call_resolution": "?",
    }
    if job is jobs.route_request_to_agency:
        request_outcomes |= {"agency": "Other", "topic": "Other"}
    accident_outcomes = {"bicycle_ind": 1, "pedestrian_ind": None, "incident_id": 0.0}
    altered_dir = write_tables(
        tmp_path,
        service_requests=override_outcomes(
            "service_requests", "case_created_dttm", request_outcomes
        ),
        traffic_accidents=override_outcomes(
            "traffic_accidents", "first_occurrence_date", accident_outcomes
        ),
    )
    predictions = job(spark, awkward_dir).select(column).collect()
    assert predictions and (None,) not in predictions
    assert_same_rows(job(spark, altered_dir).select(column).collect(), predictions)


def test_routing_ignores_case_and_defaults_to_most_frequent_agency(spark, tmp_path):
    training = [("pothole in road", "Streets")] * 3 + [("barking dog", "Animals ")] * 2
    test_summaries = ["  BARKING ", "barking", "", "123"]
    rows = [
        {"case_summary": s, "agency": a, "case_created_dttm": BEFORE}
        for s, a in training
    ]
    rows += [
        {"case_summary": summary, "case_created_dttm": AFTER}
        for summary in test_summaries
    ]
    result_df = jobs.route_request_to_agency(
        spark, write_tables(tmp_path, service_requests=rows)
    )
    assert_same_rows(
        result_df.select("case_summary", "predicted_agency").collect(),
        zip(test_summaries, ["Animals ", "Animals ", "Streets", "Streets"]),
    )


def test_neighborhood_imputation_handles_single_typo_and_distant_points(
    spark, tmp_path
):
    def make_row(neighborhood, created, longitude, latitude=33.0) -> dict:
        coordinates = {"longitude": longitude, "latitude": latitude}
        return coordinates | {
            "neighborhood": neighborhood,
            "case_created_dttm": created,
        }

    rows = [make_row("Elm Park", BEFORE, -41.002)] * 3 + [
        make_row("Oak", BEFORE, -40.0)
    ] * 2
    rows += [make_row("Elm Prak", BEFORE, -41.001)]
    rows += [
        make_row(None, BEFORE, -41.001),
        make_row("Elm", None, -40.0),
        make_row("Oak", AFTER, 180.0, -90.0),
    ]
    result_df = jobs.fill_missing_neighborhood(
        spark, write_tables(tmp_path, service_requests=rows)
    )
    assert_same_rows(
        result_df.select("longitude", "predicted_key").collect(),
        [(-41.001, "elmpark"), (-40.0, "oak"), (180.0, "elmpark")],
    )


def test_forecast_learns_weekly_seasonality_and_ignores_held_out_year(spark, tmp_path):
    days = [jobs.CUTOFF - timedelta(days=offset) for offset in range(1, 800)]
    workdays = [day for day in days if day.weekday() < 5]
    rows = [{"agency": "Streets", "case_created_date": day} for day in workdays] * 4
    rows += [{"agency": "Gone", "case_created_date": at("2019-01-01")}]
    rows += [
        {"agency": name, "case_created_date": AFTER} for name in ("Streets", "New")
    ] * 500

    result_df = jobs.forecast_daily_requests(
        spark, write_tables(tmp_path, service_requests=rows)
    )

    forecasts = result_df.collect()
    assert len(forecasts) == 2 * 366
    for row in forecasts:
        expects_requests = row.agency == "Streets" and row.calendar_date.weekday() < 5
        assert row.forecast_requests == pytest.approx(
            4 if expects_requests else 0, abs=0.3
        )
