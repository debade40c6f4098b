"""Response-time, backlog and service-level reports for service requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.cases import is_open, response_days
from wardwatch.functions.dates import month_label, month_start, season_of, time_bucket
from wardwatch.functions.logic import all_not_null
from wardwatch.functions.text import normalize_address
from wardwatch.operators.quantiles import cumulative_counts, percentile

REPEAT_WINDOW = timedelta(days=30)
YES_PATTERN = r"(?i)^ *(y|yes) *\z"
NO = r"(?i)^ *(n|no) *\z"


def response_time_subtotals(requests: DataFrame) -> DataFrame:
    """Mean response days for every subset of season, neighborhood and agency.

    ``total_level`` tells a total from a null value: it adds 4 where seasons are summed over, 2 for
    neighborhoods and 1 for agencies. Only the finest groups are copied eight times, not the rows.
    """
    pre_aggregated = (
        requests.filter(response_days().isNotNull())
        .groupBy(
            season_of("case_created_dttm").alias("season"), "neighborhood", "agency"
        )
        .agg(F.count("*").alias("closed"), F.sum(response_days()).alias("days"))
    )
    group_cols = ["season", "neighborhood", "agency"]
    totals = pre_aggregated.cube(*group_cols).agg(
        F.grouping_id().cast("int").alias("total_level"),
        F.sum("closed").alias("closed_requests"),
        (F.sum("days") / F.sum("closed")).alias("average_response_time"),
    )
    return totals.select(
        "total_level", *group_cols, "closed_requests", "average_response_time"
    )


def response_percentiles_by_topic(requests: DataFrame) -> DataFrame:
    """Compute exact p50, p90, p99 and maximum response days by topic."""
    return (
        cumulative_counts(requests, ["topic"], response_days())
        .groupBy("topic")
        .agg(
            F.sum("rows").alias("closed_requests"),
            *(
                percentile(percent).alias(f"p{percent}_days")
                for percent in (50, 90, 99)
            ),
            F.max("value").alias("max_days"),
        )
    )


def open_backlog_by_day(requests: DataFrame) -> DataFrame:
    """Compute each agency's end-of-day backlog for days on which a request opened or closed.

    Requests closed before their creation date are excluded.
    """
    has_valid_dates = F.col("case_created_dttm").isNotNull() & (
        is_open() | (response_days() >= 0)
    )
    event_dates = F.array(F.to_date("case_created_dttm"), F.to_date("case_closed_dttm"))
    daily_counts = (
        requests.filter(has_valid_dates)
        .select("agency", F.posexplode(event_dates).alias("closes", "calendar_date"))
        .filter(F.col("calendar_date").isNotNull())
        .groupBy("agency", "calendar_date")
        .agg(
            F.sum(1 - F.col("closes")).alias("opened"), F.sum("closes").alias("closed")
        )
    )
    cumulative_window = Window.partitionBy("agency").orderBy("calendar_date")
    return daily_counts.withColumn(
        "backlog", F.sum(F.col("opened") - F.col("closed")).over(cumulative_window)
    )


def open_case_aging(requests: DataFrame) -> DataFrame:
    """Summarize the age of open requests in days, as of the table's latest creation timestamp."""
    latest_created_at = requests.agg(F.max("case_created_dttm")).scalar()
    return (
        requests.filter(is_open() & F.col("case_created_dttm").isNotNull())
        .withColumn("age", F.datediff(latest_created_at, "case_created_dttm"))
        .groupBy("agency", "neighborhood")
        .agg(
            F.count("*").alias("open_requests"),
            F.count_if(F.col("age") > 30).alias("over_30_days"),
            F.avg("age").alias("average_age_days"),
            F.max("age").alias("oldest_days"),
        )
    )


def agency_month_service_levels(requests: DataFrame) -> DataFrame:
    """Compute seven-day closure and first-call resolution rates by agency and month.

    The closure rate covers all requests; the resolution rate covers only those marked yes or no.
    """
    # Pre-aggregate by resolution value so the regexes run per group instead of per row.
    resolution_counts = (
        requests.filter(F.col("case_created_dttm").isNotNull())
        .groupBy(
            "agency",
            month_start("case_created_dttm").alias("month"),
            "first_call_resolution",
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(response_days().between(0, 7)).alias("quick"),
        )
    )
    yes_count, no_count = (
        F.sum(
            F.when(
                F.col("first_call_resolution").rlike(pattern), F.col("rows")
            ).otherwise(0)
        )
        for pattern in (YES_PATTERN, NO)
    )
    return resolution_counts.groupBy(
        "agency", month_label("month").alias("created_month")
    ).agg(
        F.sum("rows").alias("requests"),
        (F.sum("quick") / F.sum("rows")).alias("within_week_rate"),
        F.try_divide(yes_count, yes_count + no_count).alias("first_call_rate"),
    )


def repeat_request_rate(
    requests: DataFrame, window: timedelta = REPEAT_WINDOW
) -> DataFrame:
    """Compute each topic's rate of repeat requests from the same address within ``window``.

    Rows are deduplicated by address, topic and timestamp, and grouped into time buckets of length
    ``window``. Every request after the first in a bucket is a repeat. The first is also a repeat if
    it is within ``window`` of the previous bucket's last request. This avoids sorting individual
    requests for high-volume addresses.
    """
    created_at = F.col("case_created_dttm")
    buckets = (
        requests.withColumn("address", normalize_address("incident_address_1"))
        .filter(all_not_null(["address", "topic", "case_created_dttm"]))
        .groupBy("topic", "address", time_bucket(created_at, window).alias("slot"))
        .agg(
            F.count_distinct(created_at).alias("requests"),
            F.min(created_at).alias("first"),
            F.max(created_at).alias("last"),
        )
    )
    previous_created_at = F.lag("last").over(
        Window.partitionBy("topic", "address").orderBy("slot")
    )
    non_repeat_count = F.when(
        F.col("first") <= previous_created_at + window, 0
    ).otherwise(1)
    return (
        buckets.withColumn("repeats", F.col("requests") - non_repeat_count)
        .groupBy("topic")
        .agg(F.sum("requests").alias("requests"), F.sum("repeats").alias("repeats"))
        .withColumn("repeat_rate", F.col("repeats") / F.col("requests"))
    )
