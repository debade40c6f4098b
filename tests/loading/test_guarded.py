"""Test the guarded merge against a pure-Python reference that applies loads sequentially."""

import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import at, create_table_df, read_rows, write_tables
from wardwatch.plans.loading import guarded, jobs
from wardwatch.plans.loading.table import StoredTable
from wardwatch.schemas import ACCIDENTS, LOAD_ORDER, REQUESTS, TABLES, TableSpec

JOBS = {
    REQUESTS: jobs.guarded_merge_service_requests,
    ACCIDENTS: jobs.guarded_merge_traffic_accidents,
}


def reference_guarded_merge(
    data_dir: str, spec: TableSpec
) -> tuple[list[tuple], list[tuple]]:
    """Return the final table and each updating load's row, dropped-row and dropped-key counts."""

    def get_merge_key(row: dict) -> tuple | None:
        key = tuple(row[name] for name in spec.key)
        return None if None in key else key

    table, losses = read_rows(data_dir, spec.name), []
    staged_rows = sorted(
        read_rows(data_dir, spec.staged_name), key=lambda row: row["row_id"]
    )
    for load_id in sorted({row["load_id"] for row in staged_rows}):
        load_rows = [row for row in staged_rows if row["load_id"] == load_id]
        existing_keys = {get_merge_key(row) for row in table} - {None}
        updates = {
            get_merge_key(row): row
            for row in load_rows
            if get_merge_key(row) in existing_keys
        }
        if updates:
            table = [
                updates.get(get_merge_key(row), row)
                | {"case_source": row.get("case_source")}
                for row in table
            ]
            dropped_keys = [
                get_merge_key(row)
                for row in load_rows
                if get_merge_key(row) not in existing_keys
            ]
            losses.append(
                (
                    spec.source,
                    load_id,
                    len(load_rows),
                    len(dropped_keys),
                    len(set(dropped_keys) - {None}),
                )
            )
        elif all(row[name] is not None for row in load_rows for name in spec.required):
            table += [row | {"case_source": None} for row in load_rows]
    return [tuple(row[name] for name in spec.columns) for row in table], losses


@pytest.mark.parametrize("spec", TABLES, ids=lambda spec: spec.source)
def test_merge_matches_reference(spark, data_dir, spec):
    assert_same_rows(
        JOBS[spec](spark, data_dir).collect(),
        reference_guarded_merge(data_dir, spec)[0],
    )


@pytest.mark.parametrize("spec", TABLES, ids=lambda spec: spec.source)
def test_merge_matches_reference_on_large_input_path(
    spark, awkward_dir, as_if_huge, spec
):
    assert_same_rows(
        JOBS[spec](spark, awkward_dir).collect(),
        reference_guarded_merge(awkward_dir, spec)[0],
    )


def test_losses_match_reference(spark, data_dir):
    expected = [
        loss for spec in TABLES for loss in reference_guarded_merge(data_dir, spec)[1]
    ]
    assert_same_rows(jobs.guarded_merge_losses(spark, data_dir).collect(), expected)


def test_loads_are_applied_sequentially(spark, tmp_path):
    loads = {
        1: [1, 2, None],  # matches 1, so 2 and the row with a null id are dropped
        2: [
            2,
            2,
            3,
        ],  # 2 was never inserted, so nothing matches and all rows are inserted
        3: [4, None],  # rejected because it would insert a null id
        4: [4],  # 4 was rejected with load 3, so it is new
        5: [3, 5],  # matches a row inserted by load 2, so 5 is dropped
    }
    defaults = {"reported_date": at("2025-01-01"), "offense_type_id": "collision"}
    staged_rows = [
        defaults
        | {
            "load_id": load_id,
            "row_id": 10 * load_id + n,
            "incident_id": i,
            "district_id": load_id,
        }
        for load_id, incident_ids in loads.items()
        for n, i in enumerate(incident_ids)
    ]
    data_dir = write_tables(
        tmp_path,
        traffic_accidents=[defaults | {"incident_id": 1}],
        staged_accidents=staged_rows,
    )
    work_dir = str(tmp_path / "work")

    for _run in range(2):
        merged_df = jobs.guarded_merge_traffic_accidents(spark, data_dir, work_dir)
        incident_loads = merged_df.select("incident_id", "district_id").collect()
        assert_same_rows(
            incident_loads, [(1.0, 1), (2.0, 2), (2.0, 2), (3.0, 5), (4.0, 4)]
        )
    assert StoredTable(spark, ACCIDENTS, work_dir).ledger(LOAD_ORDER).refused == {3}


def test_spark_job_count_does_not_scale_with_update_only_loads(spark):
    def count_spark_jobs(num_loads: int) -> int:
        base_row = {
            "row_id": 1,
            "case_summary": "lamp",
            "case_created_dttm": at("2025-01-01"),
        }
        staged_df = create_table_df(
            spark,
            "staged_requests",
            [base_row | {"load_id": n} for n in range(num_loads)],
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"decide-{num_loads}")
        try:
            plan = guarded.plan_merge(
                create_table_df(spark, REQUESTS.name, []),
                staged_df,
                REQUESTS,
                LOAD_ORDER,
            )
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert (plan.inserting, plan.updating) == ({0}, set(range(1, num_loads)))
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"decide-{num_loads}")
        )

    assert count_spark_jobs(40) <= count_spark_jobs(4) + 3
