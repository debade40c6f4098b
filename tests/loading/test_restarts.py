"""Test the state that loading jobs persist and how they resume after an interruption."""

from unittest import mock

import pytest

from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.rows import at, read_rows, write_extract, write_tables
from wardwatch.plans.loading import jobs, sql
from wardwatch.plans.loading.backlog import apply_backlog, load_log
from wardwatch.plans.loading.inputs import open_stored_table
from wardwatch.plans.loading.ledger import ExtractLedger
from wardwatch.plans.loading.refresh import refresh
from wardwatch.plans.loading.table import StoredTable
from wardwatch.schemas import ACCIDENTS, FILE_ORDER, LOAD_ORDER, REQUESTS, TABLES
from wardwatch.sources.extracts import Extract
from wardwatch.sources.folders import Folder
from wardwatch.sources.snapshots import read_published
from wardwatch.sources.tables import read_staged

MARCH = at("2025-03-01 08:00")


def make_request(summary: str | None, status: str, created=MARCH) -> dict:
    return {
        "case_summary": summary,
        "case_status": status,
        "case_created_dttm": created,
    }


def assert_cases(df, expected: list[tuple]) -> None:
    assert_same_rows(df.select("case_summary", "case_status").collect(), expected)


def fail_before_commit():
    """Fail after the data files are written and before the commit that would publish them."""
    return mock.patch.object(Folder, "add_file", side_effect=InterruptedError)


def test_refresh_applies_each_file_once_and_retries_rejected_files(
    spark, tmp_path, caplog
):
    landing_dir = tmp_path / "landing"
    table = StoredTable(spark, REQUESTS, str(tmp_path))
    write_extract(
        landing_dir / "1.csv",
        REQUESTS,
        [make_request("lamp", "first"), make_request(None, "keyless")],
    )
    write_extract(
        landing_dir / "2.csv",
        REQUESTS,
        [make_request("hole", "second"), "too,few,fields"],
    )
    write_extract(landing_dir / "3.csv", REQUESTS, [make_request("lamp", "third")])

    with fail_before_commit(), pytest.raises(InterruptedError):
        refresh(table, str(landing_dir))
    assert_cases(table.rows(), [])

    assert_cases(
        refresh(table, str(landing_dir)), [("lamp", "third"), (None, "keyless")]
    )
    assert table.ledger(FILE_ORDER).refused == {2}
    assert "refused 2.csv, with 1 bad record(s), the first on line 3" in caplog.text

    write_extract(
        landing_dir / "2.csv",
        REQUESTS,
        [make_request("hole", "second"), make_request("lamp", "second")],
    )
    expected = [("lamp", "third"), (None, "keyless"), ("hole", "second")]
    assert_cases(refresh(table, str(landing_dir)), expected)
    assert table.ledger(FILE_ORDER).refused == set()

    final_snapshot = table.snapshot()
    refresh(table, str(landing_dir))
    assert table.snapshot() == final_snapshot


@pytest.mark.parametrize("name", ["311_service_requests.csv", "requests.csv"])
def test_overwritten_extract_is_merged_again(spark, tmp_path, name):
    extract_path = tmp_path / "landing" / name
    table = StoredTable(spark, REQUESTS, str(tmp_path))
    write_extract(
        extract_path,
        REQUESTS,
        [make_request("a", "Open"), make_request(None, "keyless")],
    )
    write_extract(
        extract_path.with_name("traffic_accidents.csv"),
        REQUESTS,
        [make_request("not", "meant")],
    )
    refresh(table, str(extract_path))

    expected = [("a", "Closed"), ("b", "Open"), (None, "keyless"), (None, "keyless")]
    for _run in range(2):
        records = [
            make_request("a", "Closed"),
            make_request("b", "Open"),
            make_request(None, "keyless"),
        ]
        write_extract(extract_path, REQUESTS, records)
        assert_cases(refresh(table, str(extract_path)), expected)


def test_file_id_collision_shifts_current_and_subsequent_ids():
    progress = {}
    ledger = ExtractLedger(progress)
    ledger.record([2, 3, 4, 9])
    assert progress["file_id"]["applied"] == [[2, 4], 9]
    extracts = [Extract(f"{stem}.csv", 0) for stem in ("1", "3", "10", "20", "plain")]
    assert ledger.number(extracts[::-1]) == dict(zip(extracts, [1, 10, 11, 20, 21]))


@pytest.mark.parametrize(
    "job",
    [
        jobs.upsert_traffic_accidents,
        jobs.guarded_merge_traffic_accidents,
        jobs.refresh_traffic_accidents,
    ],
)
def test_table_is_written_when_no_rows_are_accepted(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path / "data",
        traffic_accidents=[
            {"incident_id": 1.0},
            {"incident_id": 2.0, "reported_date": MARCH},
        ],
        staged_accidents=[{"load_id": 1, "row_id": 1}],
    )
    job(spark, data_dir, str(tmp_path))
    (tmp_path / "data" / "traffic_accidents.parquet").unlink()
    assert read_published(spark, f"{tmp_path}/traffic_accidents").count() == 2


def test_null_date_row_is_appended_without_rewriting_existing_files(spark, tmp_path):
    table = StoredTable(spark, REQUESTS, str(tmp_path))
    files = []
    for file_id in (1, 2):
        write_extract(
            tmp_path / "landing" / f"{file_id}.csv",
            REQUESTS,
            [make_request("a", "x", None)],
        )
        files.append(set(refresh(table, str(tmp_path / "landing")).inputFiles()))
    assert files[0] < files[1] and table.rows().count() == 2


def test_refresh_rewrites_only_affected_partitions(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    table = StoredTable(spark, REQUESTS, str(tmp_path))
    write_extract(
        landing_dir / "1.csv",
        REQUESTS,
        [make_request("a", "x"), make_request("b", "x", at("2025-04-01"))],
    )
    before = set(refresh(table, str(landing_dir)).inputFiles())
    write_extract(landing_dir / "2.csv", REQUESTS, [make_request("a", "y")])
    after = set(refresh(table, str(landing_dir)).inputFiles())
    assert [path.split("/")[-2] for path in before & after] == ["part=2025-04"]
    assert [path.split("/")[-2] for path in after - before] == ["part=2025-03"]


def test_backlog_interrupted_on_every_load_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path
):
    staged_rows = read_rows(awkward_dir, "staged_requests")
    data_dir = write_tables(
        tmp_path,
        service_requests=read_rows(awkward_dir, "service_requests"),
        staged_requests=[row | {"load_id": row["load_id"] % 3} for row in staged_rows],
    )
    staged_df = read_staged(spark, data_dir, REQUESTS)

    def reopen_table() -> StoredTable:
        return open_stored_table(spark, data_dir, REQUESTS, str(tmp_path / "work"))

    for num_applied in range(3):
        table = reopen_table()
        with fail_before_commit(), pytest.raises(InterruptedError):
            apply_backlog(table, staged_df)
        assert len(reopen_table().ledger(LOAD_ORDER).applied) == num_applied
        apply_backlog(reopen_table(), staged_df, most_loads=1)

    final_snapshot = reopen_table().snapshot()
    apply_backlog(reopen_table(), staged_df)
    assert reopen_table().snapshot() == final_snapshot
    assert_matches_sql(load_log(reopen_table()), sql.REQUEST_LOAD_LOG, data_dir)
    assert_matches_sql(reopen_table().rows(), sql.UPSERTED_SERVICE_REQUESTS, data_dir)


def test_first_load_is_idempotent(spark, awkward_dir, tmp_path):
    for _run in range(2):
        result_df = jobs.first_load_traffic_accidents(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(result_df, sql.FIRST_LOAD_TRAFFIC_ACCIDENTS, awkward_dir)
    assert StoredTable(spark, ACCIDENTS, str(tmp_path)).ledger(LOAD_ORDER).refused == {
        4
    }


def test_every_record_is_either_loaded_or_quarantined(spark, awkward_dir, tmp_path):
    jobs.quarantine_bad_records(spark, awkward_dir, str(tmp_path))
    for spec in TABLES:
        valid, quarantined = (
            read_published(spark, f"{tmp_path}/{kind}_{spec.source}")
            .select(*FILE_ORDER)
            .collect()
            for kind in ("good", "quarantined")
        )
        records = read_rows(awkward_dir, spec.archive_name)
        assert_same_rows(
            valid + quarantined,
            [(row["file_id"], row["record_no"]) for row in records if row["record_no"]],
        )


def test_every_staged_row_is_written_as_matchable_or_unmatchable(
    spark, awkward_dir, tmp_path
):
    jobs.set_aside_unmatchable_rows(spark, awkward_dir, str(tmp_path))
    for spec in TABLES:
        staged_df = read_staged(spark, awkward_dir, spec)
        matchable_df, unmatchable_df = (
            read_published(spark, f"{tmp_path}/{kind}_{spec.source}").select(
                *staged_df.columns
            )
            for kind in ("matchable", "unmatchable")
        )
        assert_same_rows(
            matchable_df.union(unmatchable_df).collect(), staged_df.collect()
        )
