"""Test proximity clustering against a brute-force pairwise reference."""

import math
import random
from datetime import timedelta
from itertools import combinations

from pyspark.sql import functions as F

from tests.support.graphs import reference_connected_components
from tests.support.rows import at
from wardwatch.operators.chains import ProximityThreshold, find_connected_cliques

PROXIMITY_THRESHOLD = ProximityThreshold(50.0, timedelta(hours=24))
START = at("2024-03-09")


def test_clusters_near_threshold_match_brute_force(spark):
    rng = random.Random(5)

    def make_cluster(kind: str, distance: float, start_hour: float) -> list[tuple]:
        """Generate events along a diagonal so that their bounding boxes are loose."""
        offset, events = distance / math.sqrt(2), []
        for _ in range(90):
            position = rng.uniform(0, 25)
            delay = timedelta(hours=start_hour + rng.uniform(0, 20))
            events.append(
                (kind, position + offset, position - offset, 0.0, START + delay)
            )
        return events

    events = []
    for distance, hours in [
        (49.99, 0),
        (50.01, 0),
        (49.0, 41),
        (49.9, 42),
        (10.0, 44.01),
    ]:
        kind = f"{distance} m, {hours} h"
        events += make_cluster(kind, 0, 0) + make_cluster(kind, distance, hours)
    close_pairs = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(events), 2)
        if a[0] == b[0]
        and math.dist(a[1:4], b[1:4]) <= 50
        and abs(a[4] - b[4]) <= PROXIMITY_THRESHOLD.period
    ]
    expected = reference_connected_components(range(len(events)), close_pairs)
    assert 5 < len(expected) < 10

    schema = "id int, kind string, x double, y double, z double, at timestamp_ntz"
    events_df = spark.createDataFrame(
        [(i, *event) for i, event in enumerate(events)], schema
    )
    cliques_df = find_connected_cliques(
        events_df, PROXIMITY_THRESHOLD, "kind", [F.collect_list("id").alias("ids")]
    )
    components = (
        cliques_df.groupBy("component").agg(F.flatten(F.collect_list("ids"))).collect()
    )
    assert {frozenset(members) for _, members in components} == expected


def test_clusters_dense_distinct_points_without_pairwise_join(spark):
    events_df = spark.range(300_000).selectExpr(
        "'hole' AS kind",
        "pmod(hash(id, 1), 200000) / 1000D AS x",
        "pmod(hash(id, 2), 200000) / 1000D AS y",
        "0D AS z",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL '1' SECOND AS at",
    )
    cliques_df = find_connected_cliques(
        events_df, PROXIMITY_THRESHOLD, "kind", [F.count("*").alias("events")]
    )
    assert [
        size for _, size in cliques_df.groupBy("component").sum("events").collect()
    ] == [300_000]
