"""The ten standard reports, computed from the inputs prepared by :mod:`.tallies`.

Neighborhood names and offense types are matched exactly, nulls form their own group, and duplicate
rows are counted. Ties are broken deterministically, so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.dates import month_day_label
from wardwatch.functions.text import neighborhood_key
from wardwatch.operators.ranking import top_per_group
from wardwatch.plans.reports.tallies import count_by_day

_ACCIDENT_DAY = ("traffic_accident_date", "num_traffic_accidents")
_REQUEST_DAY = ("service_request_date", "num_service_requests")


def accidents_per_season(accidents: DataFrame) -> DataFrame:
    """Count accidents by season, excluding rows with a null offense type."""
    return accidents.groupBy("season").agg(_count_accidents_with_type())


def accidents_per_season_type(accidents: DataFrame) -> DataFrame:
    """Count accidents by season and offense type. Groups with a null type have a count of 0."""
    counts = accidents.groupBy("season", "offense_type_id").agg(
        _count_accidents_with_type()
    )
    return counts.orderBy("offense_type_id", "season")


def max_accident_neighborhood_per_type(accidents: DataFrame) -> DataFrame:
    """For each offense type, the neighborhood with the most; of tied ones, the first by name."""
    counts = accidents.groupBy("offense_type_id", "name").agg(
        F.sum("rows").alias("crime_count")
    )
    order_by = [F.desc("crime_count"), F.asc_nulls_last("name")]
    return top_per_group(counts, ["offense_type_id"], order_by).select(
        "crime_count", F.col("name").alias("neighborhood_id"), "offense_type_id"
    )


def avg_response_per_neighborhood(requests: DataFrame) -> DataFrame:
    """Mean days to close a request in each neighborhood."""
    return _average_response(requests, neighborhood="name").orderBy("neighborhood")


def avg_response_per_season(requests: DataFrame) -> DataFrame:
    """Return the average days to close a request by season of ``case_created_dttm``."""
    return _average_response(requests, season="created_season").orderBy("season")


def avg_response_per_season_neighborhood(requests: DataFrame) -> DataFrame:
    """Mean days to close a request, by neighborhood and the season of its day of logging."""
    averages = _average_response(requests, season="logged_season", neighborhood="name")
    return averages.orderBy("neighborhood", "season")


def incident_volume_rank(requests: DataFrame, accidents: DataFrame) -> DataFrame:
    """Rank days of the year by accident volume and by request volume, then join on rank."""
    # A single-partition window is safe here: there are at most 366 days, plus the null group.
    rank = F.row_number().over(Window.orderBy(F.desc("dated_rows"), "month_day"))

    def rank_days(df: DataFrame, aliases: tuple[str, str]) -> DataFrame:
        return count_by_day(df).select(
            rank.alias("rank"), *_day_and_count_columns(*aliases)
        )

    return rank_days(accidents, _ACCIDENT_DAY).join(
        rank_days(requests, _REQUEST_DAY), "rank"
    )


def top_day_by_neighborhood(requests: DataFrame, accidents: DataFrame) -> DataFrame:
    """Each neighborhood's busiest day of the year in both sources."""
    return _select_extreme_days(requests, accidents, F.desc("dated_rows"))


def bottom_day_by_neighborhood(
    requests: DataFrame, accidents: DataFrame, drop_null_days: bool = False
) -> DataFrame:
    """Each neighborhood's quietest day of the year in both sources, among the days with rows.

    Undated rows form a null day with count 0, which always wins unless ``drop_null_days`` is set.
    """
    if drop_null_days:
        has_date = F.col("month_day").isNotNull()
        requests = requests.filter(has_date)
        accidents = accidents.filter(has_date)
    return _select_extreme_days(requests, accidents, F.asc("dated_rows"))


def neighborhood_count(requests: DataFrame) -> DataFrame:
    """The number of neighborhood names in requests, plus one for the null name."""
    return requests.agg((F.count_distinct("name") + 1).cast("int").alias("n"))


def _count_accidents_with_type() -> Column:
    rows_with_type = F.when(
        F.col("offense_type_id").isNotNull(), F.col("rows")
    ).otherwise(0)
    return F.sum(rows_with_type).alias("accidents_per_season")


def _average_response(requests: DataFrame, **group_cols: str) -> DataFrame:
    return (
        requests.filter(F.col("total_days").isNotNull())
        .groupBy(*(F.col(column).alias(alias) for alias, column in group_cols.items()))
        .agg(
            (F.sum("total_days") / F.sum("closed_requests")).alias(
                "average_response_time"
            )
        )
        .select("average_response_time", *group_cols)
    )


def _day_and_count_columns(day_alias: str, count_alias: str) -> list[Column]:
    return [
        month_day_label(F.col("month_day")).alias(day_alias),
        F.col("dated_rows").alias(count_alias),
    ]


def _select_extreme_days(
    requests: DataFrame, accidents: DataFrame, order_by: Column
) -> DataFrame:
    """Select the top-ranked day per raw name (earliest on ties) and join on the normalized name."""

    def select_day(df: DataFrame, aliases: tuple[str, str]) -> DataFrame:
        counts = count_by_day(df.filter(F.col("name").isNotNull()), "name")
        return top_per_group(counts, ["name"], [order_by, F.asc("month_day")]).select(
            neighborhood_key("name").alias("key"),
            "name",
            *_day_and_count_columns(*aliases),
        )

    return (
        select_day(accidents, _ACCIDENT_DAY)
        .drop("name")
        .join(select_day(requests, _REQUEST_DAY), "key")
        .select(
            "num_traffic_accidents",
            "traffic_accident_date",
            "num_service_requests",
            "service_request_date",
            F.col("name").alias("neighborhood"),
        )
        .orderBy("neighborhood")
    )
