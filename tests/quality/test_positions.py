"""Test how the position check classifies each type of invalid coordinate."""

from tests.support.rows import create_table_df
from wardwatch.plans.quality.checks import check_positions

POSITIONS = {
    "in_city": [(-41.2, 33.1), (-41.3, 33.2), (-40.1, 34.9)],
    "swapped": [(33.1, -41.2)],
    "far_away": [(-41.2, 35.0), (10.0, 10.0)],
    "zero": [(0.0, -0.0)] * 5,
    "out_of_range": [(-41.2, 91.0), (float("nan"), 33.1)],
    "half_missing": [(None, 33.1), (-41.2, None)],
    "missing": [(None, None)] * 4,
}


def test_classifies_each_row_once_when_most_positions_are_invalid(spark):
    rows = [
        {"longitude": lon, "latitude": lat}
        for coords in POSITIONS.values()
        for lon, lat in coords
    ]
    result_df = check_positions(
        create_table_df(spark, "service_requests", rows),
        create_table_df(spark, "traffic_accidents", []),
    )
    counts_by_verdict = {row.verdict: row.row_count for row in result_df.collect()}
    assert counts_by_verdict == {
        verdict: len(coords) for verdict, coords in POSITIONS.items()
    }
