"""Change tracking for staged loads: merge audits, change feeds and SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.cases import is_open
from wardwatch.functions.dates import month_label, month_start
from wardwatch.functions.logic import all_not_null, concat_matching_names
from wardwatch.operators.merge import new, materialize_latest_updates, join_updates
from wardwatch.operators.ranking import latest_per_key
from wardwatch.operators.stacking import union_all
from wardwatch.plans.loading.table import StoredTable
from wardwatch.schemas import LOAD_ORDER, TableSpec
from wardwatch.sources.scratch import materialize
from wardwatch.sources.snapshots import NULL_PARTITION, Snapshot


def audit_by_load(stored: DataFrame, staged: DataFrame, spec: TableSpec) -> DataFrame:
    """Count each load's null-key and superseded rows and its new, unchanged and changed keys.

    This is a dry run. A load's last row for a key is compared with that key's row in the most
    recent earlier load or, if there is none, with all stored rows for the key.
    """
    values = F.struct(*_value_columns(spec))
    previous_values = F.lag(values).over(
        Window.partitionBy(*spec.key).orderBy("load_id")
    )
    # "changed" stays null for the first version of a key, which has no earlier load.
    versions = materialize(
        _get_latest_per_load(staged, spec).withColumn(
            "changed", values != previous_values
        )
    )
    first_versions = versions.filter(F.col("changed").isNull()).drop("changed")
    stored_comparison = (
        join_updates(stored, first_versions, spec.key, "inner")
        .groupBy(new("load_id").alias("load_id"), *spec.key)
        .agg(F.some(_changed_columns_mask(spec) != 0).alias("changed"))
    )
    audit_dfs = [
        staged.select("load_id", all_not_null(spec.key).alias("keyed")),
        versions.select("load_id", "changed", F.lit(True).alias("version")),
        stored_comparison.select("load_id", "changed"),
    ]
    by_load = union_all(audit_dfs).groupBy("load_id")
    return by_load.agg(
        F.count("keyed").alias("staged_rows"),
        F.count_if(~F.col("keyed")).alias("keyless_rows"),
        (F.count_if("keyed") - F.count("version")).alias("superseded_rows"),
        (F.count("version") - F.count("changed")).alias("new_keys"),
        F.count_if(~F.col("changed")).alias("unchanged_keys"),
        F.count_if("changed").alias("changed_keys"),
    )


def build_change_feed(
    stored: DataFrame, staged: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the keys that an upsert would insert or actually modify, with the changed columns."""
    latest_updates = materialize_latest_updates(staged, spec.key, LOAD_ORDER)
    differences = (
        join_updates(stored, latest_updates, spec.key, "inner")
        .withColumn("mask", _changed_columns_mask(spec))
        .groupBy(*spec.key)
        .agg(
            F.count_if(F.col("mask") != 0).alias("rows"), F.bit_or("mask").alias("mask")
        )
    )
    is_new = F.col("mask").isNull()
    changed_columns = concat_matching_names(
        {
            name: F.expr(f"getbit(mask, {bit}) = 1")
            for bit, name in enumerate(_value_columns(spec))
        }
    )
    return (
        latest_updates.join(differences, list(spec.key), "left")
        .filter(is_new | (F.col("rows") > 0))
        .select(
            *spec.key,
            F.when(is_new, "insert").otherwise("update").alias("change_type"),
            "load_id",
            F.coalesce("rows", F.lit(1)).alias("changed_rows"),
            F.when(~is_new, changed_columns).alias("changed_columns"),
        )
    )


def build_scd2_history(
    staged: DataFrame, spec: TableSpec, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and period of unchanged tracked columns.

    Each row is valid from ``from_load_id`` (inclusive) to ``to_load_id`` (exclusive), which is
    null for the current version.
    """
    versions = _get_latest_per_load(
        staged.select(*spec.key, *LOAD_ORDER, *tracked_cols), spec
    )
    window = Window.partitionBy(*spec.key).orderBy("load_id")
    values = F.struct(*tracked_cols)
    return (
        versions.withColumn(
            "same_as_before", values.eqNullSafe(F.lag(values).over(window))
        )
        .filter(~F.col("same_as_before"))
        .select(
            *spec.key,
            F.col("load_id").alias("from_load_id"),
            F.lead("load_id").over(window).alias("to_load_id"),
            *tracked_cols,
        )
    )


def compare_request_partitions(
    table: StoredTable, before: Snapshot, after: Snapshot
) -> DataFrame:
    """Compare monthly request counts between two snapshots and flag rewritten partitions."""
    rewritten_months = [
        month
        for month, folders in after.folders.items()
        if folders != before.folders.get(month)
    ]

    def read_snapshot(snapshot: Snapshot) -> DataFrame:
        return table.read(snapshot=snapshot).select(
            month_start("case_created_dttm").alias("month"),
            is_open().alias("open"),
            F.lit(snapshot is after).alias("after"),
        )

    monthly_counts = (
        read_snapshot(before)
        .union(read_snapshot(after))
        .groupBy("month")
        .agg(
            F.count_if(~F.col("after")).alias("rows_before"),
            F.count_if("after").alias("rows_after"),
            F.count_if(F.col("after") & F.col("open")).alias("open_after"),
        )
    )
    label = month_label("month")
    return monthly_counts.select(
        label.alias("created_month"),
        "rows_before",
        "rows_after",
        "open_after",
        F.coalesce(label, F.lit(NULL_PARTITION))
        .isin(rewritten_months)
        .alias("rewritten"),
    )


def _get_latest_per_load(staged: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest row per non-null key and load, limiting hot keys to one row per load."""
    return latest_per_key(
        staged.filter(all_not_null(spec.key)), [*spec.key, "load_id"], ["row_id"]
    )


def _value_columns(spec: TableSpec) -> list[str]:
    return [name for name in spec.columns if name not in spec.key]


def _changed_columns_mask(spec: TableSpec) -> Column:
    """Return a bitmask of the columns that differ between a stored row and its latest update."""
    bit_exprs = (
        f"if({name} <=> new_{name}, 0, {1 << bit})"
        for bit, name in enumerate(_value_columns(spec))
    )
    return F.expr(" | ".join(bit_exprs))
