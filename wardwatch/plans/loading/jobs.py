"""Load and merge jobs that run against a directory of tables.

Jobs never modify ``data_dir``. They write to ``work_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Rerunning with the same ``work_dir`` resumes a merge where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators.parallel import run_concurrently
from wardwatch.operators.stacking import union_with_label
from wardwatch.plans.loading import (
    backlog,
    changes,
    guarded,
    refresh,
    reload,
    validation,
)
from wardwatch.plans.loading.inputs import (
    create_temp_landing_dir,
    read_merge_inputs,
    pending_landing,
    open_stored_table,
)
from wardwatch.plans.loading.table import StoredTable
from wardwatch.plans.reports.delivery import union_reports
from wardwatch.schemas import ACCIDENTS, LOAD_ORDER, REQUESTS, TABLES, TableSpec
from wardwatch.sources import database
from wardwatch.sources.folders import Folder
from wardwatch.sources.scratch import materialize, scratch_scope, resolve_work_folder
from wardwatch.sources.snapshots import publish
from wardwatch.sources.tables import read_archive, read_staged, read_stored


def refresh_and_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh both tables from their extracts, then write, print and return the ten reports."""
    work_dir = resolve_work_folder(spark, work_dir)
    unpack_pending = partial(pending_landing, spark, data_dir, work_dir=work_dir)
    with scratch_scope(spark):
        landing_dirs = dict(
            zip(TABLES, run_concurrently(spark, unpack_pending, TABLES))
        )
        return union_reports(
            refresh.refresh_and_report(spark, landing_dirs, work_dir, data_dir)
        )


def refresh_service_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate the request extracts, upsert the accepted ones and return the written table."""
    return _refresh(spark, data_dir, REQUESTS, work_dir)


def refresh_traffic_accidents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate the accident extracts, upsert the accepted ones and return the written table."""
    return _refresh(spark, data_dir, ACCIDENTS, work_dir)


def reload_replaced_extracts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh both tables three times from overwritten extracts and return the run log."""
    work_folder = Folder(spark, resolve_work_folder(spark, work_dir))
    with work_folder.temporary_entry() as temp_name:
        replay_folder = Folder(spark, f"{work_folder.path}/{temp_name}")

        def replay_archive(spec: TableSpec) -> DataFrame:
            table = open_stored_table(spark, data_dir, spec, work_folder.path)
            return reload.replay_reloads(
                table, read_archive(spark, data_dir, spec), replay_folder
            )

        return _run_for_both_sources(spark, replay_archive)


def load_request_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the typed rows of every request extract that has no invalid records."""
    return _load_files(spark, data_dir, REQUESTS, work_dir)


def load_accident_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the typed rows of every accident extract that has no invalid records."""
    return _load_files(spark, data_dir, ACCIDENTS, work_dir)


def validate_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived extract passes strict validation and where it first fails."""

    def validate_source(spec: TableSpec) -> DataFrame:
        records = read_archive(spark, data_dir, spec)
        return validation.summarize_file_validation(
            validation.validate_records(records, spec)
        )

    return _run_for_both_sources(spark, validate_source)


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all valid records, then quarantine and return the invalid ones with failure reasons."""
    work_dir = resolve_work_folder(spark, work_dir)

    def validate_and_quarantine(spec: TableSpec) -> DataFrame:
        records = read_archive(spark, data_dir, spec).filter(F.col("record_no") != 0)
        with scratch_scope(spark):
            validated = materialize(validation.validate_records(records, spec))
            publish(
                validation.filter_valid_records(validated, spec),
                f"{work_dir}/good_{spec.source}",
            )
            return publish(
                validation.bad_records(validated),
                f"{work_dir}/quarantined_{spec.source}",
            )

    return _run_for_both_sources(spark, validate_and_quarantine)


def set_aside_unmatchable_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write staged rows with a null key column separately from the merge input, and list them."""
    work_dir = resolve_work_folder(spark, work_dir)

    def quarantine_null_keys(spec: TableSpec) -> DataFrame:
        valid_df, null_key_df = validation.split_by_key_completeness(
            read_staged(spark, data_dir, spec), spec
        )
        publish(valid_df, f"{work_dir}/matchable_{spec.source}")
        quarantined_df = publish(null_key_df, f"{work_dir}/unmatchable_{spec.source}")
        return quarantined_df.select("row_id", "load_id", "missing_columns")

    return _run_for_both_sources(spark, quarantine_null_keys)


def upsert_service_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the staged requests and return the written table."""
    return _upsert(open_stored_table(spark, data_dir, REQUESTS, work_dir), data_dir)


def upsert_traffic_accidents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the staged accident loads with no missing IDs and return the written table."""
    return _upsert(open_stored_table(spark, data_dir, ACCIDENTS, work_dir), data_dir)


def first_load_traffic_accidents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create an empty accident table if none exists and populate it from the staged loads."""
    return _upsert(
        StoredTable(spark, ACCIDENTS, resolve_work_folder(spark, work_dir)), data_dir
    )


def guarded_merge_service_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the staged requests, inserting a load only if none of its rows match."""
    return _guarded_merge(
        open_stored_table(spark, data_dir, REQUESTS, work_dir), data_dir
    )


def guarded_merge_traffic_accidents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the staged accidents, inserting a load only if none of its rows match."""
    return _guarded_merge(
        open_stored_table(spark, data_dir, ACCIDENTS, work_dir), data_dir
    )


def guarded_merge_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per load that the guarded merge drops but an upsert would keep."""

    def count_dropped_rows(spec: TableSpec) -> DataFrame:
        return guarded.dropped_rows(
            *read_merge_inputs(spark, data_dir, spec), spec, LOAD_ORDER
        )

    return _run_for_both_sources(spark, count_dropped_rows)


def resume_request_loads(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, stop_after: int = 4
) -> DataFrame:
    """Process the request loads in two runs and return the log of completed loads.

    The first run stops after ``stop_after`` loads. The second resumes from persisted state only.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    for max_loads in (stop_after, None):
        table = open_stored_table(spark, data_dir, REQUESTS, work_dir)
        backlog.apply_backlog(table, read_staged(spark, data_dir, REQUESTS), max_loads)
    return backlog.load_log(table)


def rewrite_touched_months(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Partition the requests by month, upsert the staged loads and report the rewritten months."""
    table = open_stored_table(spark, data_dir, REQUESTS, work_dir)
    table.compact()
    before = table.snapshot()
    table.apply(
        validation.validate_loads(read_staged(spark, data_dir, REQUESTS), REQUESTS)
    )
    return changes.compare_request_partitions(table, before, table.snapshot())


def merge_audit_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the accident merge and report the new, changed and unchanged keys per load."""
    return changes.audit_by_load(
        *read_merge_inputs(spark, data_dir, ACCIDENTS), ACCIDENTS
    )


def request_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cases that the staged requests insert or change, for downstream consumers."""
    return changes.build_change_feed(
        *read_merge_inputs(spark, data_dir, REQUESTS), REQUESTS
    )


def request_status_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each case's status and agency, which upserts overwrite."""
    staged = read_staged(spark, data_dir, REQUESTS)
    history = changes.build_scd2_history(staged, REQUESTS, ["case_status", "agency"])
    return publish(
        history, f"{resolve_work_folder(spark, work_dir)}/request_status_history"
    )


def read_database_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accident table in parallel partitions from the database set in the environment.

    If none is configured, fall back to an embedded database populated from ``data_dir``.
    """
    source_db = database.Database.from_environment()
    if source_db is None:
        source_db = database.Database.embedded(spark)
        database.write_table(
            read_stored(spark, data_dir, ACCIDENTS), source_db, ACCIDENTS.name
        )
    return database.read_table(spark, source_db, ACCIDENTS.name, ACCIDENTS.month_column)


def _refresh(
    spark: SparkSession, data_dir: str, spec: TableSpec, work_dir: str | None
) -> DataFrame:
    work_dir = resolve_work_folder(spark, work_dir)
    table = open_stored_table(spark, data_dir, spec, work_dir)
    with scratch_scope(spark):
        return refresh.refresh(table, pending_landing(spark, data_dir, spec, work_dir))


def _load_files(
    spark: SparkSession, data_dir: str, spec: TableSpec, work_dir: str | None
) -> DataFrame:
    work_dir = resolve_work_folder(spark, work_dir)
    with scratch_scope(spark):
        landing_dir = create_temp_landing_dir(read_archive(spark, data_dir, spec), spec)
        batches = refresh.load_extracts(spark, landing_dir, spec)
        return publish(batches.rows, f"{work_dir}/typed_{spec.source}").drop(
            "record_no"
        )


def _upsert(table: StoredTable, data_dir: str) -> DataFrame:
    table.apply(
        validation.validate_loads(
            read_staged(table.spark, data_dir, table.spec), table.spec
        )
    )
    return table.rows()


def _guarded_merge(table: StoredTable, data_dir: str) -> DataFrame:
    guarded.apply_loads(table, read_staged(table.spark, data_dir, table.spec))
    return table.rows()


def _run_for_both_sources(
    spark: SparkSession, job: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    results = run_concurrently(spark, job, TABLES)
    return union_with_label(
        {spec.source: df for spec, df in zip(TABLES, results)}, "source"
    )
