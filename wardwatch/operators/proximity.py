"""Exact spatiotemporal joins by distance and time interval.

An *event* has a position (``x``, ``y``, ``z``) and a timestamp ``at``. A *probe* has a position
and an inclusive interval from ``since`` to ``until``; a null ``until`` is open-ended.

Events are assigned to grid cells, and each probe is exploded into one *visit* per cell in range.
Pairwise comparison is used only in sparse cells. Dense cells are split into bounding boxes: boxes
fully within a probe's range are counted in aggregate, boxes fully outside are pruned, and only
partially overlapping boxes are searched recursively. A hotspot with a third of all rows therefore
costs a few extra iterations rather than a quadratic number of comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.dates import seconds_between, time_bucket
from wardwatch.functions.geo import AXES, chord_length, within
from wardwatch.operators.joins import lookup_join, two_sided_salted_join
from wardwatch.operators.parallel import repartition_without_coalescing
from wardwatch.operators.stacking import union_all
from wardwatch.operators.tiles import count_in_tiles
from wardwatch.settings import POINTS_PER_CELL, POINTS_PER_TILE
from wardwatch.sources.scratch import materialize

# Wider cells mean fewer visits per probe but more events to test per cell. Cells covering a short
# time bucket hold far fewer events, so they can be wider.
CELL_SIDE_IN_RADII = 4
TIMED_CELL_SIDE_IN_RADII = 8
MAX_TIME_SLICES = 16
# Ratio between the maximum durations of consecutive probe classes.
SLOT_GROWTH_FACTOR = 4
_SECONDS_PER_DAY, _FOREVER = 86_400, 2**62
_EVENT_AXES = {axis: f"event_{axis}" for axis in AXES}
_EVENT_POINT = (*_EVENT_AXES.values(), "at")


def count_nearby(
    probes: DataFrame,
    events: DataFrame,
    radius_m: float,
    period: timedelta | None = None,
) -> DataFrame:
    """Return probes with events in range, adding the count ``nearby`` and earliest ``first_at``.

    Probes must be distinct. If they all have a similar duration, pass it as ``period`` so that
    they share a single grid.
    """
    spark = probes.sparkSession
    reach = chord_length(radius_m)
    visits, points = assign_grid_cells(materialize(probes), events, reach, period)
    cell_counts = points.groupBy("cell").count()
    dense_cells = materialize(
        cell_counts.filter(F.col("count") > POINTS_PER_CELL.of(spark))
    )

    matches = _compare(visits, _exclude_cells(points, dense_cells), reach)
    if not dense_cells.isEmpty():
        visits, points = (
            materialize(_filter_to_cells(df, dense_cells)) for df in (visits, points)
        )
        max_points = POINTS_PER_TILE.of(spark)
        dense_matches = _search_cells(
            visits, points, reach, max_points, count_in_tiles, whole_boxes=True
        )
        matches = union_all([matches, dense_matches])
    return matches.groupBy(*probes.columns).agg(
        F.sum("weight").alias("nearby"), F.min("at").alias("first_at")
    )


def join_nearby(
    probes: DataFrame,
    events: DataFrame,
    radius_m: float,
    period: timedelta | None = None,
) -> DataFrame:
    """Join each probe to every event in its radius and interval, keeping the columns of both."""
    reach = chord_length(radius_m)
    max_points = POINTS_PER_CELL.of(probes.sparkSession)
    visits, points = assign_grid_cells(probes, events, reach, period)
    matches = _search_cells(
        visits, points, reach, max_points, _compare, whole_boxes=False
    )
    matched_points = materialize(matches.select(*probes.columns, *_EVENT_POINT))
    pairs = two_sided_salted_join(
        matched_points, events.withColumnsRenamed(_EVENT_AXES), _EVENT_POINT
    )
    return pairs.drop(*_EVENT_AXES.values())


def explode_grid_cells(
    df: DataFrame, ranges: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Explode each row into one row per ``cell`` (a hash of grid indexes) in its index ranges."""
    index_cols = [f"index_{i}" for i in range(len(ranges))]
    exploded = df
    for index_col, (first, last) in zip(index_cols, ranges):
        exploded = exploded.withColumn(index_col, F.explode(F.sequence(first, last)))
    return exploded.select(*df.columns, F.xxhash64(*index_cols).alias("cell"))


def _search_cells(
    visits: DataFrame,
    points: DataFrame,
    reach: float,
    max_points: int,
    compare: Callable[[DataFrame, DataFrame, float], DataFrame],
    whole_boxes: bool,
) -> DataFrame:
    """Match visits to events with ``compare``, subdividing cells that exceed ``max_points``.

    Each output row represents ``weight`` events, with the earliest timestamp in ``at``. With
    ``whole_boxes``, one row may represent all events in a bounding box.
    """
    use_box_total = F.col("inside") & F.lit(whole_boxes)
    boxes = _compute_bounding_boxes(points, ["cell"])
    matches = []
    while not (dense_cells := boxes.filter(F.col("points") > max_points)).isEmpty():
        dense_cells = materialize(dense_cells.drop("parent", "weight"))
        matches.append(compare(visits, _exclude_cells(points, dense_cells), reach))

        subdivided = lookup_join(points, dense_cells, ["cell"]).withColumns(
            {"parent": F.col("cell"), "cell": _subcell(max_points)}
        )
        subdivided = materialize(subdivided.select("parent", *points.columns))
        points = subdivided.drop("parent")
        boxes = materialize(_compute_bounding_boxes(subdivided, ["parent", "cell"]))
        # Repartition because hotspot probes tend to come from a few files, and each is expensive.
        pending_visits = materialize(
            repartition_without_coalescing(
                _filter_to_cells(visits, dense_cells), *visits.columns
            )
        )
        overlaps = _join_overlapping_boxes(pending_visits, boxes, reach)
        matches.append(
            overlaps.filter(use_box_total).selectExpr(
                *visits.columns, "weight", "min_at AS at"
            )
        )
        visits = overlaps.filter(~use_box_total).select(*visits.columns)
    return union_all([*matches, compare(visits, points, reach)])


def _filter_to_cells(df: DataFrame, cells: DataFrame) -> DataFrame:
    return lookup_join(df, cells.select("cell"), ["cell"], "left_semi")


def _exclude_cells(df: DataFrame, cells: DataFrame) -> DataFrame:
    return lookup_join(df, cells.select("cell"), ["cell"], "left_anti")


def assign_grid_cells(
    probes: DataFrame, events: DataFrame, reach: float, period: timedelta | None
) -> tuple[DataFrame, DataFrame]:
    """Assign probes to every ``cell`` they may overlap, and distinct events to their own cells.

    Cells are also bucketed by time. Without a common ``period``, probes are classified by
    duration, and each class present gets a grid with its own time slot length.
    """
    cell_size = reach * (TIMED_CELL_SIDE_IN_RADII if period else CELL_SIDE_IN_RADII)
    probes = probes.filter(F.col("until").isNull() | (F.col("since") <= F.col("until")))
    if period:
        slot_lengths = [2 * int(period.total_seconds())]
        probe_slot_length = F.lit(slot_lengths[0]).cast("bigint")
    else:
        probe_slot_length = _min_slot_seconds()
        slot_lengths = [
            length
            for (length,) in probes.select(probe_slot_length).distinct().collect()
        ]

    def get_slot_index(timestamp: Column, length: Column) -> Column:
        seconds = time_bucket(timestamp, timedelta(seconds=1))
        return F.call_function("div", seconds, length)

    margin = reach * 1.001
    ranges = [
        tuple(
            F.floor((F.col(axis) + offset) / cell_size) for offset in (-margin, margin)
        )
        for axis in AXES
    ]
    time_bounds = (F.col("since"), F.coalesce("until", "since"))
    ranges += [
        (probe_slot_length, probe_slot_length),
        tuple(get_slot_index(bound, probe_slot_length) for bound in time_bounds),
    ]

    length = F.col("slot_length")
    indexes = [F.floor(F.col(name) / cell_size) for name in _EVENT_AXES.values()]
    points = (
        events.withColumnsRenamed(_EVENT_AXES)
        .groupBy(*_EVENT_POINT)
        .agg(F.count("*").alias("weight"))
        .withColumn("slot_length", F.explode(F.lit(slot_lengths).cast("array<bigint>")))
        .withColumn(
            "cell", F.xxhash64(*indexes, length, get_slot_index(F.col("at"), length))
        )
    )
    return explode_grid_cells(probes, ranges), materialize(points.drop("slot_length"))


def _min_slot_seconds() -> Column:
    """Return the shortest of 1, 4, 16, ... days that covers a probe's duration, in seconds."""
    days = (
        seconds_between(F.col("since"), F.col("until")).cast("double")
        / _SECONDS_PER_DAY
    )
    exponent = F.ceil(F.log(float(SLOT_GROWTH_FACTOR), F.greatest(days, F.lit(1.0))))
    slot_seconds = (_SECONDS_PER_DAY * F.pow(float(SLOT_GROWTH_FACTOR), exponent)).cast(
        "bigint"
    )
    return F.when(F.col("until").isNull(), _FOREVER).otherwise(slot_seconds)


def _compute_bounding_boxes(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return points.groupBy(*group_cols).agg(
        F.count("*").alias("points"),
        F.sum("weight").alias("weight"),
        *(F.min(name).alias(f"min_{name}") for name in _EVENT_POINT),
        *(F.max(name).alias(f"max_{name}") for name in _EVENT_POINT),
    )


def _subcell(max_points: int) -> Column:
    """Return a point's subcell id by bisecting its box on each axis and slicing it by time.

    Points at opposite extremes of a box always fall into different subcells.
    """
    upper_half_flags = [
        F.col(name) - F.col(f"min_{name}") > F.col(f"max_{name}") - F.col(name)
        for name in _EVENT_AXES.values()
    ]
    elapsed, duration = (
        seconds_between(F.col("min_at"), F.col(end_col)).cast("double")
        for end_col in ("at", "max_at")
    )
    num_slices = F.least(F.ceil(F.col("points") / max_points), F.lit(MAX_TIME_SLICES))
    time_slice = F.least(
        F.floor(F.try_divide(elapsed, duration) * num_slices), num_slices - 1
    )
    return F.xxhash64("cell", *upper_half_flags, time_slice)


def _compare(visits: DataFrame, points: DataFrame, reach: float) -> DataFrame:
    """Join visits to the points in their sparse cell, filtering by distance and time interval."""
    deltas = [F.col(axis) - F.col(name) for axis, name in _EVENT_AXES.items()]
    in_range = _in_period("at", "at") & within(deltas, reach)
    return lookup_join(visits, points, ["cell"]).filter(in_range)


def _join_overlapping_boxes(
    visits: DataFrame, boxes: DataFrame, reach: float
) -> DataFrame:
    """Join visits to their cell's boxes in range, flagging fully contained ones as ``inside``."""
    bound_deltas = [
        (F.col(f"min_{name}") - F.col(axis), F.col(axis) - F.col(f"max_{name}"))
        for axis, name in _EVENT_AXES.items()
    ]
    nearest = [F.greatest(low, high, F.lit(0.0)) for low, high in bound_deltas]
    farthest = [F.least(low, high) for low, high in bound_deltas]
    return (
        lookup_join(visits.withColumnRenamed("cell", "parent"), boxes, ["parent"])
        .filter(_in_period("max_at", "min_at") & within(nearest, reach))
        .withColumn("inside", _in_period("min_at", "max_at") & within(farthest, reach))
    )


def _in_period(start_check_col: str, end_check_col: str) -> Column:
    within_upper_bound = F.col("until").isNull() | (
        F.col(end_check_col) <= F.col("until")
    )
    return (F.col(start_check_col) >= F.col("since")) & within_upper_bound
