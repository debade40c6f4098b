"""Jobs that run the models on the tables in ``data_dir``, training on data before ``cutoff``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardwatch.plans.models import (
    forecast,
    neighborhoods,
    response_time,
    risk,
    routing,
    themes,
)
from wardwatch.sources.tables import read_accidents, read_requests

CUTOFF = datetime(2024, 1, 1)


def predict_response_days(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the response time in days for each new request."""
    return response_time.predict_response_days(read_requests(spark, data_dir), cutoff)


def route_request_to_agency(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the agency for each new request from its summary."""
    return routing.route_request_to_agency(read_requests(spark, data_dir), cutoff)


def fill_missing_neighborhood(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """The neighborhood at the position of each new or unnamed request."""
    return neighborhoods.fill_missing_neighborhood(
        read_requests(spark, data_dir), cutoff
    )


def forecast_daily_requests(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast each agency's daily request volume for the cutoff year from earlier years."""
    return forecast.forecast_daily_requests(read_requests(spark, data_dir), cutoff.year)


def vulnerable_road_user_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the probability that each new accident involves a cyclist or pedestrian."""
    return risk.predict_vulnerable_road_user_risk(
        read_accidents(spark, data_dir), cutoff
    )


def case_summary_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring phrases in request summaries that are missing from the topic list."""
    return themes.extract_summary_themes(read_requests(spark, data_dir))
