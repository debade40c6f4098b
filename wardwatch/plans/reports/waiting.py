"""Response times adjusted for two sources of bias in a simple mean: open cases and topic mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.cases import response_days
from wardwatch.functions.text import neighborhood_key


def closure_curve_by_agency(requests: DataFrame) -> DataFrame:
    """Estimate the share of each agency's requests still open after a given number of ``days``.

    Averaging only closed cases favors agencies that leave difficult cases open. This Kaplan-Meier
    estimate right-censors open cases at the latest request's creation date. Returns one row per
    agency and duration with at least one closure. Requests with negative durations are excluded.
    """
    censor_time = requests.agg(F.max("case_created_dttm")).scalar()
    days_open = F.datediff(
        F.coalesce("case_closed_dttm", censor_time), "case_created_dttm"
    )
    counts = (
        requests.withColumn("days", days_open)
        .groupBy("agency", "days")
        .agg(
            F.count("*").alias("requests"),
            F.count("case_closed_dttm").alias("closed_requests"),
        )
        .filter(F.col("days") >= 0)
    )
    window = Window.partitionBy("agency")
    at_risk = F.col("waiting_requests")
    closed = F.col("closed_requests")
    survival = F.exp(
        F.sum(F.log((at_risk - closed) / at_risk)).over(window.orderBy("days"))
    )
    return (
        counts.withColumn(
            "waiting_requests", F.sum("requests").over(window.orderBy(F.desc("days")))
        )
        .filter(closed > 0)
        .withColumn(
            "still_open_share", F.when(at_risk > closed, survival).otherwise(0.0)
        )
        .select(
            "agency", "days", "waiting_requests", "closed_requests", "still_open_share"
        )
    )


def adjusted_response_per_neighborhood(requests: DataFrame) -> DataFrame:
    """Each neighborhood's mean response days, beside the mean that its topics take citywide.

    A neighborhood that asks for slow kinds of work waits longer without being served worse. Only
    ``excess_days``, the difference of the two means, says that it is. Spellings are pooled, and
    requests without a neighborhood count towards the citywide means only.
    """
    closed, days = F.sum("closed"), F.sum("days")
    window = Window.partitionBy("topic")
    return (
        requests.filter(response_days().isNotNull())
        .groupBy("neighborhood", "topic")
        .agg(F.count("*").alias("closed"), F.sum(response_days()).alias("days"))
        .withColumn(
            "expected_days", F.col("closed") * (days.over(window) / closed.over(window))
        )
        .filter(F.col("neighborhood").isNotNull())
        .groupBy(neighborhood_key("neighborhood").alias("neighborhood_key"))
        .agg(
            closed.alias("closed_requests"),
            (days / closed).alias("average_response_time"),
            (F.sum("expected_days") / closed).alias("expected_response_time"),
        )
        .withColumn(
            "excess_days",
            F.col("average_response_time") - F.col("expected_response_time"),
        )
    )
