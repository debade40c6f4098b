"""Vectorized counts of events near each probe in a tile (a grid cell with thousands of points).

A join would produce a row for every probe-point pair. Instead, each task receives a tile's points
and a bounded subset of the probes that visit it, and returns at most one row per probe.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardwatch.functions.geo import AXES
from wardwatch.operators.joins import salt_join_inputs

PROBES_PER_BLOCK = 16


def count_in_tiles(visits: DataFrame, points: DataFrame, reach: float) -> DataFrame:
    """Return visits matching points in their ``cell``, with total ``weight`` and earliest ``at``.

    ``visits`` needs columns ``x``, ``y``, ``z``, ``since`` and ``until``. ``points`` needs
    ``event_x``, ``event_y``, ``event_z``, ``at`` and ``weight``.
    """

    # Nested functions are pickled by value, so executors don't need the package installed.
    def count_matches(probes: pa.Table, tile: pa.Table) -> pa.Table:
        tile, probes = tile.sort_by("at"), probes.sort_by("until")
        timestamps = tile["at"].to_numpy()
        weights = tile["weight"].to_numpy()
        coords = [
            (probes[axis].to_numpy(), tile[f"event_{axis}"].to_numpy()) for axis in AXES
        ]
        # Each interval is a contiguous range of the sorted points. A null end sorts after them all.
        starts = np.searchsorted(timestamps, probes["since"].to_numpy())
        stops = np.searchsorted(timestamps, probes["until"].to_numpy(), side="right")

        match_counts, earliest_indexes = np.zeros((2, len(probes)), dtype=np.int64)
        for offset in range(0, len(probes), PROBES_PER_BLOCK):
            block = slice(offset, offset + PROBES_PER_BLOCK)
            candidates = np.arange(starts[block].min(), stops[block].max())
            if len(candidates):
                squared_distances = sum(
                    (probe_coords[block, None] - event_coords[candidates]) ** 2
                    for probe_coords, event_coords in coords
                )
                in_period = (candidates >= starts[block, None]) & (
                    candidates < stops[block, None]
                )
                is_match = in_period & (squared_distances <= reach * reach)
                match_counts[block], earliest_indexes[block] = (
                    is_match @ weights[candidates],
                    candidates[is_match.argmax(axis=1)],
                )

        (matched_indexes,) = match_counts.nonzero()
        return (
            probes.take(matched_indexes)
            .append_column("weight", pa.array(match_counts[matched_indexes]))
            .append_column("at", tile["at"].take(earliest_indexes[matched_indexes]))
        )

    visits, points = salt_join_inputs(visits, points, ["cell"], "slice")
    schema = StructType([*visits.schema, points.schema["weight"], points.schema["at"]])
    tiles = visits.groupBy("cell", "slice").cogroup(points.groupBy("cell", "slice"))
    return tiles.applyInArrow(count_matches, schema)
