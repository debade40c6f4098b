"""Spatial clustering of accidents and requests using connected components."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.geo import is_valid_position
from wardwatch.operators.chains import ProximityThreshold, find_connected_cliques
from wardwatch.operators.components import with_component
from wardwatch.plans.places.nearby import get_located_requests
from wardwatch.sources.scratch import leaves_only_its_result, materialize

CELLS_PER_DEGREE = 1000
# Four of a cell's eight neighbors. Edges are undirected, so symmetry covers the other four.
FORWARD_NEIGHBOR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

DUPLICATE_RADIUS_M = 50.0
DUPLICATE_PERIOD = timedelta(hours=24)


@leaves_only_its_result
def accident_corridors(accidents: DataFrame) -> DataFrame:
    """Cluster adjacent grid cells that each have more accidents than the average non-empty cell.

    A corridor is identified by its smallest cell, ordered by x and then y.
    """
    cells = materialize(
        accidents.filter(is_valid_position("geo_lon", "geo_lat"))
        .groupBy(
            F.floor(F.col("geo_lon") * CELLS_PER_DEGREE).cast("int").alias("cell_x"),
            F.floor(F.col("geo_lat") * CELLS_PER_DEGREE).cast("int").alias("cell_y"),
        )
        .agg(F.count("*").alias("accidents"))
    )

    def cell_id(dx: int, dy: int) -> Column:
        return (
            F.shiftleft(F.col("cell_x").cast("bigint") + dx, 32) + F.col("cell_y") + dy
        )

    dense_cells = cells.filter(
        F.col("accidents") > cells.agg(F.avg("accidents")).scalar()
    )
    dense_cells = dense_cells.withColumn("vertex", cell_id(0, 0))
    neighbors = F.explode(
        F.array(*(cell_id(*offset) for offset in FORWARD_NEIGHBOR_OFFSETS))
    )
    edges = dense_cells.select(F.col("vertex").alias("a"), neighbors.alias("b")).join(
        dense_cells.select(F.col("vertex").alias("b")), "b", "left_semi"
    )
    return (
        with_component(dense_cells, edges)
        .groupBy("component")
        .agg(
            F.min(F.struct("cell_x", "cell_y")).alias("smallest"),
            F.count("*").alias("cells"),
            F.sum("accidents").alias("accidents"),
        )
        .select("smallest.*", "cells", "accidents")
    )


@leaves_only_its_result
def duplicate_request_groups(
    requests: DataFrame,
    radius_m: float = DUPLICATE_RADIUS_M,
    period: timedelta = DUPLICATE_PERIOD,
) -> DataFrame:
    """Find groups of two or more same-topic requests, linked transitively by distance and time."""
    located_requests = get_located_requests(
        requests.filter(F.col("topic").isNotNull()), "topic", "longitude", "latitude"
    )
    aggregations = (
        F.count("*").alias("requests"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.min("longitude").alias("longitude"),
        F.min("latitude").alias("latitude"),
    )
    return (
        find_connected_cliques(
            located_requests,
            ProximityThreshold(radius_m, period),
            "topic",
            aggregations,
        )
        .groupBy("component", "topic")
        .agg(
            F.sum("requests").alias("requests"),
            F.min("first").alias("first_created"),
            F.max("last").alias("last_created"),
            F.min("longitude").alias("min_longitude"),
            F.min("latitude").alias("min_latitude"),
        )
        .filter(F.col("requests") > 1)
        .drop("component")
    )
