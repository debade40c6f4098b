"""Guarded merge, in which each batch is either update-only or insert-only.

Batches are applied in order. If any row matches the table, the batch is update-only and its
unmatched rows are dropped. Otherwise it is inserted as is, including duplicates, unless a required
column contains a null. This strategy loses new rows, so use it only to reproduce a table that has
always been maintained this way; :func:`dropped_rows` reports the data loss.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.logic import all_not_null
from wardwatch.operators.merge import (
    update_matched_for_write,
    materialize_latest_updates,
)
from wardwatch.plans.loading.ledger import Ledger
from wardwatch.plans.loading.table import StoredTable
from wardwatch.plans.loading.validation import ValidatedBatches, drop_batches
from wardwatch.schemas import LOAD_ORDER, TableSpec
from wardwatch.sources.scratch import leaves_only_its_result, materialize
from wardwatch.sources.snapshots import MOST_FOLDERS, NULL_PARTITION, Transaction

log = logging.getLogger(__name__)

# The guarded merge never copies these columns: updates keep the stored value, inserts get null.
EXCLUDED_COLUMNS = ("case_source",)


@dataclass
class MergePlan:
    """Batch IDs grouped by merge action: update, insert or reject."""

    updating: set[int] = field(default_factory=set)
    inserting: set[int] = field(default_factory=set)
    refused: set[int] = field(default_factory=set)


def apply_loads(table: StoredTable, staged: DataFrame) -> None:
    """Merge the staged loads in one commit, skipping those already applied or rejected."""
    with table.transaction() as change:
        ledger = Ledger(change.progress, LOAD_ORDER)
        pending_df = drop_batches(staged, "load_id", ledger.applied | ledger.refused)
        _apply_guarded_merge(table, change, pending_df, LOAD_ORDER)


def merge_files(
    table: StoredTable, change: Transaction, files: ValidatedBatches
) -> None:
    """Merge accepted files within a transaction and record them in the ledger."""
    _apply_guarded_merge(table, change, files.rows, files.order)
    Ledger(change.progress, files.order).record(files.accepted, files.refused)


def plan_merge(
    stored: DataFrame, incoming: DataFrame, spec: TableSpec, order: Sequence[str]
) -> MergePlan:
    """Determine each batch's merge action from its keys and required columns.

    Updates never change a key, so a batch matches if and only if it shares a key with the stored
    rows or with a previously inserted batch. The table therefore does not need to be rewritten
    between batches.
    """
    key_cols = list(spec.key)
    batch_col = F.col(order[0])
    stored_keys = stored.select(*key_cols).distinct().withColumn("stored", F.lit(True))
    first_batch_id = F.min(batch_col).over(Window.partitionBy(*key_cols))
    batch_keys = materialize(
        incoming.groupBy(batch_col, *key_cols)
        .agg(F.every(all_not_null(spec.required)).alias("complete"))
        .join(stored_keys, key_cols, "left")
        .withColumn(
            "sent_before", all_not_null(key_cols) & (batch_col > first_batch_id)
        )
    )
    summaries = batch_keys.groupBy(batch_col).agg(
        F.some("stored"), F.some("sent_before"), F.every("complete")
    )
    plan = MergePlan()
    unchecked_inserts = []
    overlapping_ids = set()

    def find_overlapping_batches(batch_ids: list[int]) -> set[int]:
        shared = batch_keys.join(
            batch_keys.filter(batch_col.isin(batch_ids)), key_cols, "left_semi"
        )
        return {
            batch_id for (batch_id,) in shared.select(batch_col).distinct().collect()
        }

    for batch_id, matches_stored, has_seen_key, is_complete in sorted(
        summaries.collect()
    ):
        # Only an insert can create new matches, and those remain valid for all later batches.
        if (
            has_seen_key
            and unchecked_inserts
            and not (matches_stored or batch_id in overlapping_ids)
        ):
            overlapping_ids |= find_overlapping_batches(unchecked_inserts)
            unchecked_inserts = []
        if matches_stored or batch_id in overlapping_ids:
            plan.updating.add(batch_id)
        elif is_complete:
            plan.inserting.add(batch_id)
            unchecked_inserts.append(batch_id)
        else:
            plan.refused.add(batch_id)
    return plan


def guarded_merge(
    stored: DataFrame,
    incoming: DataFrame,
    table: StoredTable,
    order: Sequence[str],
    plan: MergePlan,
) -> tuple[DataFrame, DataFrame | None]:
    """Apply all batches and return the unclustered rows and any rows already clustered by month.

    The ordering columns prevent an update from affecting rows inserted by a later batch.
    """
    source_df = incoming.drop(*EXCLUDED_COLUMNS)
    key_cols = table.spec.key
    inserts = drop_batches(source_df, order[0], plan.updating | plan.refused)
    updates = drop_batches(source_df, order[0], plan.inserting | plan.refused)
    target_df = stored.unionByName(inserts, allowMissingColumns=True)
    latest_updates = materialize_latest_updates(updates, key_cols, order)
    return update_matched_for_write(
        target_df, latest_updates, key_cols, order, table.partition
    )


@leaves_only_its_result
def dropped_rows(
    stored: DataFrame, incoming: DataFrame, spec: TableSpec, order: Sequence[str]
) -> DataFrame:
    """Count the unmatched rows dropped from each update-only batch."""
    key_cols = list(spec.key)
    batch_col = F.col(order[0])
    plan = plan_merge(stored, incoming, spec, order)
    inserts = drop_batches(incoming, order[0], plan.updating | plan.refused)
    updates = drop_batches(incoming, order[0], plan.inserting | plan.refused)
    # Stored and inserted keys are disjoint, so a null batch ID identifies a stored key.
    known_keys = (
        stored.select(*key_cols)
        .unionByName(inserts.select(*key_cols, batch_col), allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(F.min(batch_col).alias("inserted_by"), F.lit(True).alias("known"))
    )
    is_dropped = F.col("known").isNull() | (F.col("inserted_by") > batch_col)
    return (
        updates.groupBy(batch_col, *key_cols)
        .agg(F.count("*").alias("rows"))
        .join(known_keys, key_cols, "left")
        .groupBy(batch_col)
        .agg(
            F.sum("rows").alias("staged_rows"),
            F.sum(F.when(is_dropped, F.col("rows")).otherwise(0)).alias("dropped_rows"),
            F.count_if(is_dropped & all_not_null(key_cols)).alias("dropped_keys"),
        )
    )


def _apply_guarded_merge(
    table: StoredTable, change: Transaction, incoming: DataFrame, order: Sequence[str]
) -> None:
    months = table.partitions_of(incoming) - {NULL_PARTITION}
    stored = change.read(months)
    plan = plan_merge(stored, incoming, table.spec, order)
    applied_ids = plan.updating | plan.inserting
    if applied_ids:
        unclustered_df, clustered_df = guarded_merge(
            stored, incoming, table, order, plan
        )
        change.replace(unclustered_df, months, clustered_df)
        change.compact(MOST_FOLDERS)
    change.lay_out()
    Ledger(change.progress, order).record(applied_ids, plan.refused)
    for batch_id in sorted(plan.refused):
        log.warning(
            "%s: refused load %d, which lacks a required value",
            table.spec.name,
            batch_id,
        )
