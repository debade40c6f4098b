"""Test proximity counts on dense data against a brute-force pairwise reference."""

import math
import random
from datetime import timedelta

import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import at
from tests.support.session import configured
from wardwatch.operators.proximity import count_nearby, assign_grid_cells
from wardwatch.settings import POINTS_PER_TILE


@pytest.mark.parametrize("points_per_tile", [POINTS_PER_TILE.default, 10])
def test_counts_and_earliest_timestamps_match_brute_force(spark, points_per_tile):
    rng = random.Random(9)

    def make_event() -> tuple:
        timestamp = at("2024-03-09") + timedelta(hours=rng.randrange(72))
        return rng.uniform(0, 130), rng.uniform(0, 110), 0.0, timestamp

    events = [make_event() for _ in range(900)]
    events += events[:100]
    probes = []
    for hours in [-1, 0, 5, 40, None] * 40:
        *probe_coords, since = make_event()
        probes.append(
            (
                *probe_coords,
                since,
                None if hours is None else since + timedelta(hours=hours),
            )
        )

    expected = []
    for *probe_coords, since, until in probes:
        nearby_times = [
            ts
            for *event_coords, ts in events
            if math.dist(probe_coords, event_coords) <= 30
        ]
        if matched_times := [ts for ts in nearby_times if since <= ts <= (until or ts)]:
            expected.append(
                (*probe_coords, since, until, len(matched_times), min(matched_times))
            )

    coord_schema = "x double, y double, z double"
    with configured(spark, {POINTS_PER_TILE.key: points_per_tile}):
        counts_df = count_nearby(
            spark.createDataFrame(
                probes, f"{coord_schema}, since timestamp_ntz, until timestamp_ntz"
            ),
            spark.createDataFrame(events, f"{coord_schema}, at timestamp_ntz"),
            radius_m=30,
        )
    assert_same_rows(counts_df.collect(), expected)


def test_short_window_probe_does_not_join_events_from_other_years(spark):
    coords = (1.0, 1.0, 1.0)
    coord_schema = "x double, y double, z double"
    end_times = [at("2021-06-03"), None]
    probes_df = spark.createDataFrame(
        [(*coords, at("2021-06-01"), end_time) for end_time in end_times],
        f"{coord_schema}, since timestamp_ntz, until timestamp_ntz",
    )
    events = [(*coords, at(f"{year}-06-02")) for year in range(2019, 2025)]
    events_df = spark.createDataFrame(events, f"{coord_schema}, at timestamp_ntz")
    probe_cells_df, event_cells_df = assign_grid_cells(
        probes_df, events_df, 30, period=None
    )
    candidate_pairs = probe_cells_df.join(event_cells_df, "cell").collect()
    assert [pair.at.year for pair in candidate_pairs if pair.until] == [2021]
    assert sum(pair.until is None for pair in candidate_pairs) == 6
