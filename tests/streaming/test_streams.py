"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import random
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_matches_sql, assert_same_rows, job_name
from tests.support.rows import (
    at,
    read_rows,
    write_extract,
    write_parquet_file,
    write_tables,
)
from wardwatch.plans.loading import sql as loading_sql
from wardwatch.plans.loading.ledger import ExtractLedger
from wardwatch.plans.loading.table import StoredTable
from wardwatch.plans.places import sql as places_sql
from wardwatch.plans.reports import sql as reports_sql
from wardwatch.schemas import ACCIDENTS, REQUESTS, TABLES
from wardwatch.sources.folders import Folder
from wardwatch.sources.snapshots import read_published
from wardwatch.streaming import jobs, sql
from wardwatch.streaming.merges import merge_arriving_files

ROW_STREAMS = [
    (jobs.stream_request_upsert, sql.REQUESTS_AFTER_KEYED_UPSERT),
    (jobs.stream_drop_resent_accidents, sql.DISTINCT_ACCIDENT_VERSIONS),
    (jobs.stream_accidents_per_season_type, reports_sql.ACCIDENTS_PER_SEASON_TYPE),
    (jobs.stream_response_per_neighborhood, sql.CURRENT_RESPONSE_PER_NEIGHBORHOOD),
    (jobs.stream_daily_volume, sql.DAILY_VOLUME),
    (jobs.stream_accident_request_pairs, places_sql.ACCIDENT_REQUEST_PAIRS),
]
FILE_STREAM = (jobs.stream_accident_files, loading_sql.REFRESHED_TRAFFIC_ACCIDENTS)


def deliver_half(half: int, data_dir: str, source_dir: Path, job) -> None:
    """Write a random half of each streamed table to its folder, ignoring time and load order."""
    for table in (name for spec in TABLES for name in (spec.name, spec.staged_name)):
        rows = read_rows(data_dir, table)
        if job is jobs.stream_request_upsert and table == REQUESTS.name:
            write_parquet_file(source_dir / f"{table}.parquet", table, rows)
        else:
            random.Random(table).shuffle(rows)
            write_parquet_file(
                source_dir / f"{table}.parquet" / f"{half}.parquet",
                table,
                rows[half::2],
            )


def run_with_crash_after_each_commit(job, *args):
    """Restart the job until it succeeds, injecting a failure immediately after each commit."""
    original_add_file = Folder.add_file

    def commit_and_crash(*commit_args) -> None:
        original_add_file(*commit_args)
        raise InterruptedError("stopped by the test")

    for attempt in range(5):
        try:
            with mock.patch.object(Folder, "add_file", commit_and_crash):
                result_df = job(*args)
        except StreamingQueryException as error:
            assert "stopped by the test" in str(error)
        else:
            assert attempt > 0
            return result_df
    pytest.fail("A repeated batch keeps committing")


@pytest.mark.parametrize(("job", "query"), [*ROW_STREAMS, FILE_STREAM], ids=job_name)
@pytest.mark.parametrize("data_dir", ["sample", "empty"], indirect=True)
def test_stream_matches_sql(spark, data_dir, job, query):
    assert_matches_sql(job(spark, data_dir), query, data_dir)


@pytest.mark.parametrize(("job", "query"), ROW_STREAMS, ids=job_name)
def test_stream_handles_late_data_crashes_and_replays(
    spark, awkward_dir, tmp_path, job, query
):
    source_dir = tmp_path / "feed"
    work_dir = str(tmp_path / "work")
    deliver_half(0, awkward_dir, source_dir, job)
    assert not job(spark, str(source_dir), work_dir).isEmpty()

    deliver_half(1, awkward_dir, source_dir, job)
    result_df = run_with_crash_after_each_commit(job, spark, str(source_dir), work_dir)

    assert_matches_sql(result_df, query, awkward_dir)
    if job is jobs.stream_request_upsert:
        quarantined_df = read_published(
            spark, f"{work_dir}/service_requests/keyless"
        ).select("row_id")
        null_key_sql = f"SELECT row_id FROM ({loading_sql.UNMATCHABLE_ROWS}) WHERE source = 'requests'"
        assert_matches_sql(quarantined_df, null_key_sql, awkward_dir)


def test_file_stream_handles_late_files_and_crashes(spark, awkward_dir, tmp_path):
    job, query = FILE_STREAM
    source_dir = tmp_path / "feed"
    work_dir = str(tmp_path / "work")
    stored, archive = (
        read_rows(awkward_dir, name) for name in (ACCIDENTS.name, "accident_csv")
    )
    later_records = [record for record in archive if record["file_id"] > 3]
    job(
        spark,
        write_tables(source_dir, traffic_accidents=stored, accident_csv=later_records),
        work_dir,
    )

    write_tables(source_dir, traffic_accidents=stored, accident_csv=archive)
    result_df = run_with_crash_after_each_commit(job, spark, str(source_dir), work_dir)

    assert_matches_sql(result_df, query, awkward_dir)
    assert sorted(path.name for path in Path(work_dir).iterdir()) == [
        "landing",
        ACCIDENTS.name,
    ]


def test_landing_files_are_merged_exactly_once_in_any_order(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    table = StoredTable(spark, ACCIDENTS, str(tmp_path))

    def deliver_file(name: str, district_id: int, *extra_records: str) -> None:
        null_key_row = {"incident_id": 1.0, "district_id": district_id}
        keyed_row = null_key_row | {
            "offense_type_id": "collision",
            "reported_date": at("2025-01-01"),
        }
        write_extract(
            tmp_path / name, ACCIDENTS, [keyed_row, null_key_row, *extra_records]
        )
        (tmp_path / name).rename(landing_dir / name)

    streaming_query = merge_arriving_files(
        table, str(landing_dir), every="100 milliseconds"
    )
    try:
        deliver_file("2.csv", 2)
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert table.rows().count() == 2

    deliver_file("1.csv", 1)
    deliver_file("resent-2.csv", 2)
    deliver_file("3.csv", 3, "a record made up to be bad")
    deliver_file("notes.txt", 4, "a record made up to be bad")
    merge_arriving_files(table, str(landing_dir)).awaitTermination()

    rows = table.rows().select("offense_type_id", "district_id").collect()
    assert_same_rows(rows, [("collision", 2), (None, 1), (None, 2)])
    assert ExtractLedger(table.snapshot().progress).refused_names == [
        "3.csv",
        "notes.txt",
    ]


def test_streaming_from_warehouse_or_missing_table_raises(spark, tmp_path):
    StoredTable(spark, ACCIDENTS, str(tmp_path))
    for job in (
        jobs.stream_accidents_per_season_type,
        jobs.stream_drop_resent_accidents,
    ):
        with pytest.raises(FileNotFoundError, match="to stream"):
            job(spark, str(tmp_path))
