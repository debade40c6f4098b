"""Exact connected components of events linked by proximity in space and time.

Each event has coordinates (``x``, ``y``, ``z``) and a timestamp ``at``. Events are first aggregated
into *cliques*: grid cells small enough that all events in a cell are close to each other. A clique
has a bounded number of neighbors regardless of event density, so pairing them is tractable.

Two cliques share an edge if an event in one is close to an event in the other. Their bounding boxes
are almost always enough to decide this. Otherwise, both boxes are subdivided and tested again,
until a pair of sub-boxes is entirely within the threshold or all pairs are pruned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.dates import time_bucket
from wardwatch.functions.geo import AXES, chord_length, within
from wardwatch.operators.components import with_component
from wardwatch.operators.joins import lookup_join
from wardwatch.operators.proximity import explode_grid_cells
from wardwatch.operators.stacking import union_all
from wardwatch.sources.scratch import materialize

POINT_COLUMNS = (*AXES, "at")
BOUNDS_COLUMNS = tuple(
    f"{bound}_{name}" for name in POINT_COLUMNS for bound in ("min", "max")
)
# The neighbor search uses a coarser grid. These are its cell sizes per axis, measured in cliques.
CLIQUES_PER_CELL = {"x": 12, "y": 12, "z": 12, "at": 3}
# Bisecting a box on every axis gives up to this many sub-boxes. A box with at most this many points
# is split into individual points instead.
MAX_SUB_BOXES = 2 ** len(POINT_COLUMNS)


@dataclass(frozen=True)
class ProximityThreshold:
    """Two events are close if they are at most ``radius_m`` and ``period`` apart."""

    radius_m: float
    period: timedelta

    @property
    def reach(self) -> float:
        return chord_length(self.radius_m)

    def clique_index(self, axis: str, value: Column) -> Column:
        """Return the clique grid index of ``value`` along ``axis``."""
        if axis == "at":
            return time_bucket(value, self.period)
        return F.floor(value / (0.999 * self.reach / math.sqrt(len(AXES))))

    def holds(self, gaps: dict[str, Column]) -> Column:
        return within([gaps[axis] for axis in AXES], self.reach) & (
            gaps["at"] <= self.period
        )


def find_connected_cliques(
    events: DataFrame,
    close: ProximityThreshold,
    group_col: str,
    aggregations: Sequence[Column],
) -> DataFrame:
    """Return one row per clique and ``group_col`` value, with ``aggregations`` and ``component``.

    Cliques share a component if and only if a path of close events in the same group connects them.
    """
    grid_indices = [close.clique_index(name, F.col(name)) for name in POINT_COLUMNS]
    events = events.withColumn("vertex", F.concat_ws(",", *grid_indices, group_col))
    cliques = materialize(
        events.groupBy("vertex", group_col).agg(*_bounding_box_aggs(), *aggregations)
    )

    box_id = F.xxhash64("vertex").alias("box")
    boxes = cliques.select(box_id, "points", *BOUNDS_COLUMNS)
    points = events.select(box_id, *POINT_COLUMNS)
    edges = _find_clique_edges(
        _find_candidate_pairs(cliques, close, group_col), boxes, points, close
    )
    return with_component(cliques.drop("points", *BOUNDS_COLUMNS), edges)


def _find_candidate_pairs(
    cliques: DataFrame, close: ProximityThreshold, group_col: str
) -> DataFrame:
    """Return each candidate clique pair ``a``, ``b`` once, with the earlier clique as ``a``."""

    def cell_index(axis: str, value: Column) -> Column:
        return F.floor(close.clique_index(axis, value) / CLIQUES_PER_CELL[axis])

    margin = close.reach * 1.001
    search_bounds = {
        axis: (F.col(f"min_{axis}") - margin, F.col(f"max_{axis}") + margin)
        for axis in AXES
    }
    search_bounds["at"] = (F.col("min_at"), F.col("max_at") + close.period)
    cell_ranges = [
        tuple(cell_index(name, bound) for bound in search_bounds[name])
        for name in POINT_COLUMNS
    ]
    cell_id = F.xxhash64(
        *(cell_index(name, F.col(f"min_{name}")) for name in POINT_COLUMNS)
    )

    def prepare_join_side(df: DataFrame, alias: str) -> DataFrame:
        join_key = F.xxhash64("cell", group_col).alias("cell")
        return df.select(join_key, "vertex", *BOUNDS_COLUMNS).alias(alias)

    pairs = (
        prepare_join_side(explode_grid_cells(cliques, cell_ranges), "one")
        .join(prepare_join_side(cliques.withColumn("cell", cell_id), "other"), "cell")
        .transform(_filter_candidate_boxes, close)
        .filter(
            F.struct("one.min_at", "one.vertex")
            < F.struct("other.min_at", "other.vertex")
        )
        .selectExpr("one.vertex AS a", "other.vertex AS b", "surely_close")
    )
    return pairs.withColumns({"box_a": F.xxhash64("a"), "box_b": F.xxhash64("b")})


def _find_clique_edges(
    pairs: DataFrame, boxes: DataFrame, points: DataFrame, close: ProximityThreshold
) -> DataFrame:
    """Return the clique pairs ``a``, ``b`` connected by at least one pair of close points."""
    edge_dfs = []
    while True:
        pairs = materialize(pairs)
        edge_dfs.append(pairs.filter("surely_close").select("a", "b"))
        unresolved_pairs = pairs.filter("NOT surely_close").join(
            edge_dfs[-1], ["a", "b"], "left_anti"
        )
        if unresolved_pairs.isEmpty():
            return union_all(edge_dfs)

        boxes_to_split = unresolved_pairs.select(
            F.explode(F.array("box_a", "box_b")).alias("box")
        ).distinct()
        points = materialize(
            _split_boxes(points, materialize(boxes.join(boxes_to_split, "box")))
        )
        boxes = points.groupBy("parent", "box").agg(*_bounding_box_aggs())
        pairs = (
            unresolved_pairs.join(
                boxes.alias("one"), F.col("box_a") == F.col("one.parent")
            )
            .join(boxes.alias("other"), F.col("box_b") == F.col("other.parent"))
            .transform(_filter_candidate_boxes, close)
            .selectExpr(
                "a", "b", "surely_close", "one.box AS box_a", "other.box AS box_b"
            )
        )


def _filter_candidate_boxes(pairs: DataFrame, close: ProximityThreshold) -> DataFrame:
    """Keep the box pairs ``one``, ``other`` that may contain close points.

    Adds ``surely_close``, which is true if the bounds guarantee that all their points are close.
    """
    signed_gaps = {
        name: (
            F.col(f"one.min_{name}") - F.col(f"other.max_{name}"),
            F.col(f"other.min_{name}") - F.col(f"one.max_{name}"),
        )
        for name in POINT_COLUMNS
    }
    min_gaps = {axis: F.greatest(*signed_gaps[axis], F.lit(0.0)) for axis in AXES}
    min_gaps["at"] = F.greatest(*signed_gaps["at"])
    max_gaps = {name: -F.least(*signed_gaps[name]) for name in POINT_COLUMNS}
    return pairs.filter(close.holds(min_gaps)).withColumn(
        "surely_close", close.holds(max_gaps)
    )


def _split_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Assign each distinct point in ``boxes`` to a smaller ``box`` within its ``parent``."""
    upper_half_flags = [
        F.expr(f"{name} - min_{name} > max_{name} - {name}") for name in POINT_COLUMNS
    ]
    sub_box_key = F.when(
        F.col("points") > MAX_SUB_BOXES, F.xxhash64(*upper_half_flags)
    ).otherwise(F.xxhash64(*POINT_COLUMNS))
    return (
        lookup_join(points, boxes, ["box"])
        .select(
            F.col("box").alias("parent"),
            F.xxhash64("box", sub_box_key).alias("box"),
            *POINT_COLUMNS,
        )
        .distinct()
    )


def _bounding_box_aggs() -> list[Column]:
    bounds = [
        F.expr(f"{bound}({name}) AS {bound}_{name}")
        for name in POINT_COLUMNS
        for bound in ("min", "max")
    ]
    return [F.count("*").alias("points"), *bounds]
