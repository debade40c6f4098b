"""Test that each model beats its naive baseline on the held-out year."""

import pandas as pd
import pytest

from wardwatch.plans.models import jobs


@pytest.fixture(scope="module")
def small(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def large(samples) -> str:
    return str(samples / "sf0.1")


def read_requests(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/service_requests.parquet")


def test_response_days_model_beats_median_baseline(spark, small):
    requests = read_requests(small)
    closed = requests.case_closed_dttm
    created = requests.case_created_dttm
    days = (closed.dt.normalize() - created.dt.normalize()).dt.days
    median = days[(closed < jobs.CUTOFF) & (days >= 0)].median()

    result = jobs.predict_response_days(spark, small).toPandas()

    assert len(result) == (created >= jobs.CUTOFF).sum()
    assert (result.predicted_days >= 0).all()
    labeled = result[result.actual_days >= 0]
    mae = (labeled.predicted_days - labeled.actual_days).abs().mean()
    assert mae <= 0.9 * (median - labeled.actual_days).abs().mean()


def test_agency_routing_meets_accuracy_threshold(spark, small):
    result = jobs.route_request_to_agency(spark, small).toPandas()
    assert result.predicted_agency.notna().all()
    assert (
        result.predicted_agency == result.agency
    ).sum() >= 0.85 * result.agency.count()


def test_neighborhood_imputation_meets_accuracy_threshold(spark, small):
    result = jobs.fill_missing_neighborhood(spark, small).toPandas()
    assert result.predicted_key.notna().all() and result.neighborhood_key.isna().any()
    num_correct = (result.predicted_key == result.neighborhood_key).sum()
    assert num_correct >= 0.8 * result.neighborhood_key.count()


def test_forecast_beats_prior_year_mean(spark, large):
    requests = read_requests(large)
    prior_year_mean = (
        requests[requests.case_created_date.dt.year == 2023].agency.value_counts() / 365
    )

    result = jobs.forecast_daily_requests(spark, large).toPandas()

    assert set(result.groupby("agency").calendar_date.nunique()) == {366}
    requests_2024 = requests[requests.case_created_date.dt.year == 2024]
    assert result.actual_requests.sum() == requests_2024.agency.count()
    mae = (result.forecast_requests - result.actual_requests).abs().mean()
    assert (
        mae
        <= 0.9
        * (result.agency.map(prior_year_mean) - result.actual_requests).abs().mean()
    )


def test_risk_model_meets_auc_threshold(spark, large):
    result = jobs.vulnerable_road_user_risk(spark, large).toPandas()
    assert result.risk.between(0, 1).all()
    labeled = result[result.involved.notna()]
    positive_ranks = labeled.risk.rank()[labeled.involved.astype(bool)]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(labeled) - len(positive_ranks)
    )
    assert auc >= 0.6


def test_themes_are_complete_phrases_and_exclude_topic_names(spark, small):
    themes = {
        row.theme: row for row in jobs.case_summary_themes(spark, small).collect()
    }
    assert themes["trash still out"].main_topic == "Bin Not Emptied"
    assert themes["trash still out"].main_topic_share > 0.8
    assert themes["near the school"].main_topic_share < 0.3
    assert not themes.keys() & {
        "bin not emptied",
        "trash still",
        "the school",
        "out near the",
    }
    assert not themes.keys() & {
        "in the",
        "on the",
        "in the lane",
        "to collect",
        "in the alley ref",
    }
    assert (themes["trash still out"].kind, themes["near the school"].kind) == (
        "problem",
        "remark",
    )
