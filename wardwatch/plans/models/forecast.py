"""Forecast one year of daily request volume for each agency."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.logic import all_not_null

DAYS_PER_YEAR = 365
# Shrinkage prior: a weekday or month effect is shrunk by half at about this many requests.
PRIOR_REQUESTS = 10


def forecast_daily_requests(requests: DataFrame, year: int) -> DataFrame:
    """Return ``forecast_requests`` and ``actual_requests`` for each agency and day of ``year``.

    The forecast extrapolates the agency's previous-year level along its long-term trend and scales
    it by weekday and month seasonal factors. Only earlier years are used for fitting. All agencies
    are fitted at once, using window functions over one row per agency and day.
    """
    start_date = F.lit(date(year, 1, 1))
    day = F.col("calendar_date")
    daily_df = _count_daily_requests(requests, start_date, F.lit(date(year, 12, 31)))
    age_days = F.datediff(start_date, day)
    historical_count = F.when(age_days > 0, F.col("actual_requests"))
    agency_window = Window.partitionBy("agency")

    def seasonal_factor(period: Column) -> Column:
        period_window = Window.partitionBy("agency", period)
        expected = F.count(historical_count).over(period_window) * F.col("mean")
        observed = F.coalesce(F.sum(historical_count).over(period_window), F.lit(0))
        return (observed + PRIOR_REQUESTS) / (expected + PRIOR_REQUESTS)

    def last_year_total(value: Column) -> Column:
        return F.sum(F.when(age_days.between(1, DAYS_PER_YEAR), value)).over(
            agency_window
        )

    daily_df = daily_df.withColumn("mean", F.avg(historical_count).over(agency_window))
    daily_df = daily_df.withColumn(
        "pattern", seasonal_factor(F.weekday(day)) * seasonal_factor(F.month(day))
    )
    seasonality = F.col("pattern")
    level = last_year_total(historical_count) / last_year_total(seasonality)
    slope = F.regr_slope(
        historical_count - F.col("mean") * seasonality, -age_days
    ).over(agency_window)
    # Separating trend from seasonality requires at least two years of history.
    growth = F.when(
        F.max(age_days).over(agency_window) >= 2 * DAYS_PER_YEAR, slope * DAYS_PER_YEAR
    )
    forecast = F.greatest(level + growth.otherwise(0), F.lit(0.0)) * seasonality
    return (
        daily_df.withColumn("forecast_requests", forecast)
        .filter(day >= start_date)
        .select("agency", "calendar_date", "actual_requests", "forecast_requests")
    )


def _count_daily_requests(
    requests: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Return zero-filled daily counts from each agency's first request through ``end_date``.

    Only agencies with a request before ``start_date`` are included.
    """
    counts_df = (
        requests.filter(all_not_null(["agency", "case_created_date"]))
        .groupBy("agency", F.to_date("case_created_date").alias("calendar_date"))
        .agg(F.count("*").alias("requests"))
        .filter(F.col("calendar_date") <= end_date)
    )
    date_window = Window.partitionBy("agency").orderBy("calendar_date")
    range_end = F.coalesce(
        F.date_sub(F.lead("calendar_date").over(date_window), 1), end_date
    )
    date_ranges_df = counts_df.withColumns(
        {"until": range_end, "first": F.first("calendar_date").over(date_window)}
    ).filter(F.col("first") < start_date)
    exploded_dates = F.posexplode(F.sequence("calendar_date", "until")).alias(
        "offset", "calendar_date"
    )
    return date_ranges_df.select("agency", "requests", exploded_dates).select(
        "agency",
        "calendar_date",
        F.when(F.col("offset") == 0, F.col("requests"))
        .otherwise(0)
        .alias("actual_requests"),
    )
