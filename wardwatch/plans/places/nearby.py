"""Spatiotemporal proximity joins between accidents and service requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.geo import AXES, to_cartesian, is_valid_position
from wardwatch.operators.joins import lookup_join
from wardwatch.operators.proximity import count_nearby, join_nearby
from wardwatch.operators.stacking import union_all
from wardwatch.sources.scratch import leaves_only_its_result, materialize

FOLLOW_UP_RADIUS_M = 100.0
FOLLOW_UP_PERIOD = timedelta(hours=24)
HAZARD_RADIUS_M = 30.0


def get_located_accidents(accidents: DataFrame, *columns: str) -> DataFrame:
    """Return accidents with a valid position and timestamp, as ``x``, ``y``, ``z`` and ``at``."""
    return _to_spacetime_points(
        accidents, "geo_lon", "geo_lat", "first_occurrence_date", *columns
    )


def get_located_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return requests with a valid position and timestamp, as ``x``, ``y``, ``z`` and ``at``."""
    return _to_spacetime_points(
        requests, "longitude", "latitude", "case_created_dttm", *columns
    )


@leaves_only_its_result
def requests_after_accidents(
    requests: DataFrame,
    accidents: DataFrame,
    radius_m: float = FOLLOW_UP_RADIUS_M,
    period: timedelta = FOLLOW_UP_PERIOD,
) -> DataFrame:
    """Return each located accident with its follow-up request count and earliest request time."""
    accident_windows = _with_lookahead_window(
        get_located_accidents(accidents, "incident_id", "offense_type_id"), period
    )
    join_keys = [*AXES, "since", "until"]
    counts = count_nearby(
        accident_windows.select(*join_keys).distinct(),
        get_located_requests(requests),
        radius_m,
        period,
    )
    return lookup_join(accident_windows, materialize(counts), join_keys, "left").select(
        "incident_id",
        "offense_type_id",
        F.col("since").alias("first_occurrence_date"),
        F.coalesce("nearby", F.lit(0)).alias("nearby_requests"),
        F.col("first_at").alias("first_request_dttm"),
    )


def find_follow_up_pairs(requests: DataFrame, accidents: DataFrame) -> DataFrame:
    """Join each located accident to the located requests in its follow-up radius and period."""
    probes = _with_lookahead_window(accidents, FOLLOW_UP_PERIOD)
    pairs = join_nearby(probes, requests, FOLLOW_UP_RADIUS_M, FOLLOW_UP_PERIOD)
    renames = {"since": "first_occurrence_date", "at": "case_created_dttm"}
    return pairs.withColumnsRenamed(renames).drop(*AXES, "until")


@leaves_only_its_result
def accidents_near_open_requests(
    requests: DataFrame, accidents: DataFrame, radius_m: float = HAZARD_RADIUS_M
) -> DataFrame:
    """Count, per topic, the located requests and the accidents near them while they were open."""
    # The closing time is exclusive, and timestamps have microsecond precision.
    last_open_timestamp = F.col("case_closed_dttm") - timedelta(microseconds=1)
    open_intervals = get_located_requests(requests, "topic", "case_closed_dttm").select(
        "topic", *AXES, F.col("at").alias("since"), last_open_timestamp.alias("until")
    )
    probes = open_intervals.groupBy(*open_intervals.columns).agg(
        F.count("*").alias("copies")
    )
    matches = count_nearby(probes, get_located_accidents(accidents), radius_m).select(
        "topic",
        F.col("copies").alias("requests_with_accident"),
        (F.col("copies") * F.col("nearby")).alias("pairs"),
    )
    metrics = union_all(
        [open_intervals.select("topic", F.lit(1).alias("requests")), matches]
    )
    return metrics.groupBy("topic").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics.columns[1:])
    )


def _to_spacetime_points(
    df: DataFrame, lon: str, lat: str, timestamp_col: str, *columns: str
) -> DataFrame:
    valid_rows = df.filter(
        is_valid_position(lon, lat) & F.col(timestamp_col).isNotNull()
    )
    return valid_rows.select(
        *to_cartesian(lon, lat), F.col(timestamp_col).alias("at"), *columns
    )


def _with_lookahead_window(points: DataFrame, period: timedelta) -> DataFrame:
    return points.withColumn("until", F.col("at") + period).withColumnRenamed(
        "at", "since"
    )
