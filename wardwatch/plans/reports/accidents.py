"""Accident reports by location, time and offense type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.dates import season_of, season_year, seconds_between
from wardwatch.functions.logic import all_not_null
from wardwatch.functions.text import normalize_address
from wardwatch.operators.quantiles import cumulative_counts, median
from wardwatch.operators.ranking import top_per_group

SECONDS_PER_DAY = 24 * 60 * 60
# This bucket width gives about ten million possible microsecond values per bucket, and about as
# many buckets over a few years.
DELAY_BAND_SECONDS = 10


def top_offense_types_per_neighborhood(accidents: DataFrame, k: int = 3) -> DataFrame:
    """Each neighborhood's ``k`` most common offense types, with their share of its typed rows."""
    counts = (
        accidents.filter(F.col("offense_type_id").isNotNull())
        .groupBy("neighborhood_id", "offense_type_id")
        .agg(F.count("*").alias("accidents"))
    )
    share = F.col("accidents") / F.sum("accidents").over(
        Window.partitionBy("neighborhood_id")
    )
    order_by = [F.desc("accidents"), F.asc("offense_type_id")]
    return top_per_group(
        counts.withColumn("share", share), ["neighborhood_id"], order_by, k
    ).select("neighborhood_id", "rank", "offense_type_id", "accidents", "share")


def season_year_over_year(accidents: DataFrame) -> DataFrame:
    """Compare accident counts year over year by offense type and season."""
    counts = (
        accidents.filter(all_not_null(["first_occurrence_date", "offense_type_id"]))
        .groupBy(
            "offense_type_id",
            season_of("first_occurrence_date").alias("season"),
            season_year("first_occurrence_date").alias("season_year"),
        )
        .agg(F.count("*").alias("accidents"))
    )
    prior_year_window = (
        Window.partitionBy("offense_type_id", "season")
        .orderBy("season_year")
        .rangeBetween(-1, -1)
    )
    prior_year_count = F.coalesce(F.sum("accidents").over(prior_year_window), F.lit(0))
    return counts.withColumn("previous_accidents", prior_year_count).withColumn(
        "change_ratio", F.try_divide("accidents", "previous_accidents")
    )


def accidents_by_weekday_hour(accidents: DataFrame) -> DataFrame:
    """Count distinct incidents by district, weekday and hour; ``day_of_week`` 1 is Monday."""
    incidents = (
        accidents.filter(F.col("first_occurrence_date").isNotNull())
        .groupBy(
            "district_id",
            (F.weekday("first_occurrence_date") + 1).alias("day_of_week"),
            F.hour("first_occurrence_date").alias("hour_of_day"),
            "incident_id",
        )
        .agg(
            F.max("bicycle_ind").alias("cyclists"),
            F.max("pedestrian_ind").alias("pedestrians"),
        )
    )
    return incidents.groupBy("district_id", "day_of_week", "hour_of_day").agg(
        F.count("*").alias("incidents"),
        F.count_if(F.col("cyclists") > 0).alias("bicycle_incidents"),
        F.count_if(F.col("pedestrians") > 0).alias("pedestrian_incidents"),
    )


def reporting_delay_by_type(accidents: DataFrame) -> DataFrame:
    """Compute the mean and exact median reporting delay in minutes, excluding negative delays."""
    occurred_at = F.col("first_occurrence_date")
    reported_at = F.col("reported_date")
    delays = cumulative_counts(
        accidents.filter(reported_at >= occurred_at),
        ["offense_type_id"],
        seconds_between(occurred_at, reported_at).cast("double"),
        DELAY_BAND_SECONDS,
    )
    delay_seconds = F.col("value")
    row_count = F.col("rows")
    return delays.groupBy("offense_type_id").agg(
        F.sum(row_count).alias("accidents"),
        F.sum(F.when(delay_seconds > SECONDS_PER_DAY, row_count).otherwise(0)).alias(
            "over_one_day"
        ),
        (F.sum(delay_seconds * row_count) / F.sum(row_count) / 60).alias(
            "average_minutes"
        ),
        (median() / 60).alias("median_minutes"),
    )


def top_accident_addresses(accidents: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` addresses by distinct incident count in each police district."""
    counts = (
        accidents.withColumn("address", normalize_address("incident_address"))
        .filter(F.col("address").isNotNull())
        .groupBy("district_id", "address")
        .agg(
            F.count_distinct("incident_id").alias("incidents"),
            F.max("first_occurrence_date").alias("last_occurred"),
        )
    )
    order_by = [F.desc("incidents"), F.asc("address")]
    return top_per_group(counts, ["district_id"], order_by, k).select(
        "district_id", "rank", "address", "incidents", "last_occurred"
    )
