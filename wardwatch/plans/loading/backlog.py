"""Incremental processing of staged loads, with one commit per load so that runs are resumable."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardwatch.operators.merge import get_latest_versions
from wardwatch.plans.loading.ledger import Ledger
from wardwatch.plans.loading.table import StoredTable
from wardwatch.plans.loading.validation import validate_loads
from wardwatch.schemas import LOAD_ORDER
from wardwatch.sources.scratch import materialize, scratch_scope
from wardwatch.sources.snapshots import Transaction

LOG_COLUMNS = ("load_id", "staged_rows", "updated_rows", "inserted_rows", "table_rows")


def apply_backlog(
    table: StoredTable, staged: DataFrame, most_loads: int | None = None
) -> None:
    """Upsert the loads that the table has not merged yet, oldest first.

    Each load is committed atomically with its log entry. ``most_loads`` limits the loads per run,
    e.g. to fit a maintenance window; the next run resumes from the table's ledger.
    """
    loads = validate_loads(staged, table.spec)
    pending_ids = sorted(loads.accepted.keys() - table.ledger(LOAD_ORDER).applied)[
        :most_loads
    ]
    if not pending_ids:
        table.lay_out()
        return
    pending_df = loads.without(loads.accepted.keys() - set(pending_ids)).rows
    summaries = pending_df.groupBy("load_id").agg(
        F.count("*").alias("staged_rows"),
        F.collect_set(table.partition).alias("months"),
    )
    with scratch_scope(table.spark):
        # Materialize once, partitioned by load, to avoid rescanning the backlog for every load.
        versions = get_latest_versions(
            pending_df, ["load_id", *table.spec.key], ["row_id"]
        )
        versions = materialize(versions, partition_by="load_id")
        for load in sorted(summaries.collect()):
            _apply_load(table, load, versions.filter(F.col("load_id") == load.load_id))


def load_log(table: StoredTable) -> DataFrame:
    """Return the staged, updated, inserted and total table row counts for each completed load."""
    entries = table.snapshot().progress.get("load_log", [])
    schema = pa.schema(dict.fromkeys(LOG_COLUMNS, pa.int64()))
    return table.spark.createDataFrame(pa.Table.from_pylist(entries, schema))


def _apply_load(table: StoredTable, load: Row, versions: DataFrame) -> None:
    with table.transaction() as txn:
        ledger = Ledger(txn.progress, LOAD_ORDER)
        if load.load_id in ledger.applied:
            return
        count_before = _get_table_row_count(txn)
        before_df = txn.read(load.months)
        table.rewrite(txn, load.months, versions, LOAD_ORDER)
        num_written, num_inserted = _count_changes(
            load.load_id, before_df, txn.read(load.months)
        )
        ledger.record([load.load_id])
        txn.progress.setdefault("load_log", []).append(
            {
                "load_id": load.load_id,
                "staged_rows": load.staged_rows,
                "updated_rows": num_written - num_inserted,
                "inserted_rows": num_inserted,
                "table_rows": count_before + num_inserted,
                "version": txn.snapshot.version + 1,
            }
        )


def _get_table_row_count(txn: Transaction) -> int:
    """Return the logged row count, or recount if another job has written since the last load."""
    entries = txn.progress.get("load_log")
    if entries and entries[-1]["version"] == txn.snapshot.version:
        return entries[-1]["table_rows"]
    return txn.read().count()


def _count_changes(load_id: int, before_df: DataFrame, after_df: DataFrame) -> Row:
    """Count the rows with this ``load_id`` and the net rows added, based on the written files."""
    signed = after_df.selectExpr("load_id", "1 AS sign").union(
        before_df.selectExpr("NULL", "-1")
    )
    return signed.agg(F.count_if(F.col("load_id") == load_id), F.sum("sign")).first()
