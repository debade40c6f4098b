"""Test how many times a merge scans the target table. All rows are synthetic."""

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.rows import at, write_tables
from tests.support.session import configured, get_input_row_count
from wardwatch.plans.loading import jobs, sql
from wardwatch.plans.loading.inputs import open_stored_table
from wardwatch.schemas import REQUESTS
from wardwatch.settings import BROADCAST_BYTES


def request(summary: str | None, created: str | None, topic: str | None = None) -> dict:
    return {
        "case_summary": summary,
        "case_created_dttm": created and at(created),
        "topic": topic,
    }


@pytest.mark.parametrize(
    ("broadcast_bytes", "laid_out", "scans"),
    [(BROADCAST_BYTES.default, False, 2), (0, False, 4), (0, True, 3)],
    ids=["small first merge", "large first merge", "large later merge"],
)
def test_merge_limits_scans_and_preserves_duplicates_null_keys_and_other_months(
    spark, tmp_path, broadcast_bytes, laid_out, scans
):
    null_key_rows = [
        request(None, "2024-03-01"),
        request("undated", None),
        request(None, None),
    ] * 2
    target_rows = [request(str(i // 2), "2024-03-01", "old") for i in range(3000)]
    target_rows += [
        request("0", "2020-01-01"),
        request("", "2024-03-01"),
        *null_key_rows,
    ]
    source_rows = [
        request(summary, "2024-03-01", "new") for summary in ("0", "", "unknown")
    ]
    source_rows += [
        request("0", "2024-03-01"),
        request("0", "2025-01-01"),
        *null_key_rows,
    ]
    staged_rows = [
        {"load_id": 1, "row_id": i, **row} for i, row in enumerate(source_rows)
    ]
    data_dir = write_tables(
        tmp_path / "data", service_requests=target_rows, staged_requests=staged_rows
    )
    work_dir = str(tmp_path / "work")
    if laid_out:
        open_stored_table(spark, data_dir, REQUESTS, work_dir).lay_out()

    before = get_input_row_count(spark)
    with configured(spark, {BROADCAST_BYTES.key: broadcast_bytes}):
        merged_df = jobs.upsert_service_requests(spark, data_dir, work_dir)
    assert round((get_input_row_count(spark) - before) / len(target_rows)) == scans
    assert_matches_sql(merged_df, sql.UPSERTED_SERVICE_REQUESTS, data_dir)


def test_small_update_set_is_broadcast_despite_many_inserts(spark, tmp_path):
    target_rows = [request(str(i), "2024-03-01", "old") for i in range(10_000)]
    source_rows = [request(str(i), "2024-03-01", "new") for i in range(9_997, 10_200)]
    staged_rows = [
        {"load_id": 1, "row_id": i, **row} for i, row in enumerate(source_rows)
    ]
    data_dir = write_tables(
        tmp_path, service_requests=target_rows, staged_requests=staged_rows
    )
    before = get_input_row_count(spark)
    with configured(spark, {BROADCAST_BYTES.key: 5_000}):
        merged_df = jobs.upsert_service_requests(spark, data_dir)
    assert round((get_input_row_count(spark) - before) / len(target_rows)) == 2
    assert_matches_sql(merged_df, sql.UPSERTED_SERVICE_REQUESTS, data_dir)
