"""Test load drift on values spanning many range partitions. All test data is synthetic."""

import random

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.rows import at, write_tables
from tests.support.session import configured, get_input_row_count
from wardwatch.plans.quality import drift, jobs, sql
from wardwatch.schemas import REQUESTS
from wardwatch.sources.tables import read_staged, read_stored


def test_distinct_stored_values_are_not_rescanned(spark, tmp_path):
    stored_rows = [
        {"latitude": n / 7, "longitude": -n / 3, "topic": str(n)} for n in range(10_000)
    ]
    staged_rows = [{"load_id": 1, "row_id": n, "latitude": n / 2} for n in range(50)]
    data_dir = write_tables(
        tmp_path, service_requests=stored_rows, staged_requests=staged_rows
    )
    input_dfs = (read(spark, data_dir, REQUESTS) for read in (read_stored, read_staged))
    rows_read_before = get_input_row_count(spark)
    drift.column_drift(*input_dfs, REQUESTS)
    assert (
        len(stored_rows)
        <= get_input_row_count(spark) - rows_read_before
        < 2 * len(stored_rows)
    )


@pytest.mark.parametrize("ranges", [1, 60])
def test_handles_nulls_duplicates_and_special_values_for_any_partition_count(
    spark, tmp_path, ranges
):
    choice = random.Random(1).choice

    def make_request(value_range: range) -> dict:
        return {
            "latitude": choice(
                [None, 0.0, -0.0, float("nan"), float("inf"), *map(float, value_range)]
            ),
            "longitude": float(choice(value_range)),
            "case_closed_dttm": choice(
                [None, at("2024-03-10 02:30"), at("1900-01-01")]
            ),
            "topic": choice([None, "", " ", "a", "A", str(choice(value_range))]),
        }

    stored_rows = [make_request(range(100)) for _ in range(200)] * 2
    load_ranges = [range(100), range(-90, -10), range(50, 300), range(7, 8)]
    staged_rows = [
        {"load_id": n % 4, "row_id": n, **make_request(load_ranges[n % 4])}
        for n in range(240)
    ]
    staged_rows.append({"load_id": 9, "row_id": 240, "agency": "only here"})
    data_dir = write_tables(
        tmp_path, service_requests=stored_rows, staged_requests=staged_rows
    )
    with configured(spark, {"spark.sql.shuffle.partitions": ranges}):
        assert_matches_sql(
            jobs.load_drift_by_column(spark, data_dir), sql.LOAD_DRIFT, data_dir
        )


def test_consecutive_unseen_values_are_not_rescanned(spark, tmp_path):
    stored_rows = [
        {"latitude": n * 1000.0, "topic": str(n * 1000)} for n in range(1, 6)
    ] * 2 + [{}]
    incoming_rows = [
        {"latitude": float(n), "topic": str(n)} for n in range(5000)
    ] * 2 + [{}, {}]
    staged_rows = [
        {"load_id": n % 2, "row_id": n, **row} for n, row in enumerate(incoming_rows)
    ]
    data_dir = write_tables(
        tmp_path, service_requests=stored_rows, staged_requests=staged_rows
    )
    rows_read_before = get_input_row_count(spark)
    drift_df = jobs.load_drift_by_column(spark, data_dir)
    assert get_input_row_count(spark) - rows_read_before < 2 * len(staged_rows)
    assert_matches_sql(drift_df, sql.LOAD_DRIFT, data_dir)
