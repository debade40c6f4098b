"""Test distance and time window boundaries, long transitive chains and spatial skew."""

import math
from datetime import timedelta

from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.rows import at, create_table_df
from wardwatch.functions.geo import EARTH_RADIUS_M
from wardwatch.plans.places import clusters, nearby

NOON = at("2024-03-09 12:00:00")
DAY = timedelta(hours=24)
TICK = timedelta(microseconds=1)


def latitude_at_offset(offset_m: float) -> float:
    return 33.0 + math.degrees(offset_m / EARTH_RADIUS_M)


def request(offset_m: float, created_at, closed_at=None, topic="Hole") -> dict:
    position = {"longitude": -41.0, "latitude": latitude_at_offset(offset_m)}
    return position | {
        "case_created_dttm": created_at,
        "case_closed_dttm": closed_at,
        "topic": topic,
    }


def create_single_accident_df(spark):
    row = {
        "incident_id": 1.0,
        "geo_lon": -41.0,
        "geo_lat": latitude_at_offset(0),
        "first_occurrence_date": NOON,
    }
    return create_table_df(spark, "traffic_accidents", [row])


def test_matches_requests_within_100_meters_and_24_hours_inclusive(spark):
    in_range = [request(99.99, NOON + DAY), request(0, NOON), request(0, NOON)]
    out_of_range = [
        request(100.01, NOON),
        request(0, NOON - TICK),
        request(0, NOON + DAY + TICK),
    ]
    requests_df = create_table_df(spark, "service_requests", in_range + out_of_range)
    result_df = nearby.requests_after_accidents(
        requests_df, create_single_accident_df(spark)
    )
    assert result_df.collect() == [(1.0, None, NOON, 3, NOON)]


def test_request_open_period_includes_creation_and_excludes_closure(spark):
    matching = [request(29.99, NOON), request(0, NOON - DAY, NOON + TICK)]
    never_open = request(0, NOON + DAY, NOON - DAY)
    non_matching = [request(30.01, NOON), request(0, NOON - DAY, NOON), never_open]
    requests_df = create_table_df(spark, "service_requests", matching + non_matching)
    accidents_df = create_single_accident_df(spark).union(
        create_single_accident_df(spark)
    )
    assert nearby.accidents_near_open_requests(requests_df, accidents_df).collect() == [
        ("Hole", 5, 2, 4)
    ]


def test_groups_duplicates_transitively_within_each_topic(spark):
    chained = [request(49.9 * step, NOON + DAY * step) for step in range(40)]
    isolated = [
        request(-50.1, NOON),
        request(0, NOON - DAY - TICK),
        request(0, NOON, topic="hole"),
    ]
    groups_df = clusters.duplicate_request_groups(
        create_table_df(spark, "service_requests", chained + isolated)
    )
    assert groups_df.collect() == [
        ("Hole", 40, NOON, NOON + DAY * 39, -41.0, latitude_at_offset(0))
    ]


def test_diagonal_cells_across_equator_form_one_corridor(spark):
    dense_cells = [(step, -step) for step in range(-30, 30)] + [(100, 100)]
    cells = dense_cells * 2 + [(30, -30)]
    rows = [
        {"geo_lon": (x + 0.5) / 1000, "geo_lat": (y + 0.5) / 1000} for x, y in cells
    ]
    corridors_df = clusters.accident_corridors(
        create_table_df(spark, "traffic_accidents", rows)
    )
    assert_same_rows(corridors_df.collect(), [(-30, 30, 60, 120), (100, 100, 1, 2)])


def test_counts_five_billion_colocated_pairs_without_materializing_them(spark):
    n = 100_000
    events_df = spark.range(n).select(
        F.lit(-41.0),
        F.lit(33.0),
        F.expr("TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL '1' SECOND"),
    )
    requests_df = events_df.toDF(
        "longitude", "latitude", "case_created_dttm"
    ).withColumns(
        {"topic": F.lit("Hole"), "case_closed_dttm": F.lit(None).cast("timestamp_ntz")}
    )
    accidents_df = events_df.toDF("geo_lon", "geo_lat", "first_occurrence_date")
    result_df = nearby.accidents_near_open_requests(requests_df, accidents_df)
    assert result_df.collect() == [("Hole", n, n, n * (n + 1) // 2)]
