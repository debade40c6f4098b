"""Helpers that prepare loading job inputs from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardwatch.plans.loading.table import StoredTable, prune_to_incoming_months
from wardwatch.plans.loading.validation import drop_batches
from wardwatch.schemas import FILE_ORDER, TableSpec
from wardwatch.sources.extracts import unpack_archive
from wardwatch.sources.folders import Folder
from wardwatch.sources.scratch import new_scratch_path, resolve_work_folder
from wardwatch.sources.tables import read_archive, read_staged, read_stored, table_path


def open_stored_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, work_dir: str | None
) -> StoredTable:
    """Open the table in ``work_dir``, seeded from the table of the same name in ``data_dir``."""
    return StoredTable(
        spark,
        spec,
        resolve_work_folder(spark, work_dir),
        table_path(data_dir, spec.name),
    )


def read_merge_inputs(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Return the stored rows, pruned to the months that can match, and the staged rows."""
    staged = read_staged(spark, data_dir, spec)
    return (
        prune_to_incoming_months(read_stored(spark, data_dir, spec), staged, spec),
        staged,
    )


def create_temp_landing_dir(archive: DataFrame, spec: TableSpec) -> str:
    """Unpack archived extracts as CSV into a landing directory deleted with the scratch scope."""
    landing_dir = new_scratch_path(archive.sparkSession, "extracts")
    unpack_archive(archive, spec, landing_dir)
    return landing_dir


def pending_landing(
    spark: SparkSession, data_dir: str, spec: TableSpec, work_dir: str
) -> str:
    """Like :func:`create_temp_landing_dir`, but skip extracts already merged in ``work_dir``."""
    merged_ids = (
        open_stored_table(spark, data_dir, spec, work_dir).ledger(FILE_ORDER).applied
    )
    return create_temp_landing_dir(
        drop_batches(read_archive(spark, data_dir, spec), "file_id", merged_ids), spec
    )


def sync_landing_dir(
    spark: SparkSession, data_dir: str, spec: TableSpec, work_dir: str
) -> str:
    """Add missing archived extracts to the persistent landing directory and return its path."""
    work_folder = Folder(spark, work_dir)
    landing_subdir = f"landing/{spec.source}"
    entries = [
        name.partition("=")
        for name in Folder(spark, f"{work_dir}/{landing_subdir}").names()
    ]
    existing_ids = [int(value) for column, _, value in entries if column == "file_id"]
    missing_df = drop_batches(
        read_archive(spark, data_dir, spec), "file_id", existing_ids
    )
    with work_folder.temporary_entry() as temp_name:
        unpack_archive(missing_df, spec, f"{work_dir}/{temp_name}")
        if not work_folder.has(landing_subdir):
            work_folder.move(temp_name, landing_subdir)
        for name in Folder(spark, f"{work_dir}/{temp_name}").names():
            work_folder.move(f"{temp_name}/{name}", f"{landing_subdir}/{name}")
    return f"{work_dir}/{landing_subdir}"
