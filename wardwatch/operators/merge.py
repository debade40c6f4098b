"""Key-based merges of source rows into a target table.

Keys are compared exactly, and a key containing a null never matches. ``version_cols`` names the
bigint columns that order the source rows. Merged rows retain these columns, and a versioned row is
never overwritten by an older one, so batches can be merged in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.logic import all_not_null
from wardwatch.operators.joins import fits_broadcast, salted_join_for_write, lookup_join
from wardwatch.operators.ranking import latest_per_key
from wardwatch.sources.scratch import materialize

# True for latest versions whose key exists in the target, and null otherwise.
MATCHED_COLUMN = "_matched"


def upsert(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the result of upserting ``source`` into ``target``.

    The latest source row per key updates every matching target row, preserving duplicates in the
    target, or is inserted once if none match. Source rows with a null in the key are all appended.
    """
    latest = materialize(get_latest_versions(source, key_cols, version_cols))
    updated = update_matched(
        target, latest.filter(all_not_null(key_cols)), key_cols, version_cols
    )
    return updated.unionByName(
        _find_unmatched_rows(latest, target, key_cols), allowMissingColumns=True
    )


def get_latest_versions(
    source: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
    target: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate ``source`` to the latest row per key, keeping all rows with a null in the key.

    If ``target`` is given, rows that match it are flagged while still partitioned by key.
    :func:`upsert_for_write` then joins only those and inserts the rest without another lookup.
    """
    has_key = all_not_null(key_cols)
    latest = latest_per_key(source.filter(has_key), key_cols, version_cols)
    if target is not None:
        # Put string columns last, as ``latest_per_key`` does, so the join can reuse both shuffles.
        key_cols = sorted(
            key_cols, key=lambda name: dict(target.dtypes)[name] == "string"
        )
        target_keys = (
            target.select(*key_cols).distinct().withColumn(MATCHED_COLUMN, F.lit(True))
        )
        latest = latest.join(target_keys, key_cols, "left")
    return latest.unionByName(source.filter(~has_key), allowMissingColumns=True)


def upsert_for_write(
    target: DataFrame,
    latest: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
    label: Column,
    may_match: Column | bool = True,
) -> tuple[DataFrame, DataFrame | None]:
    """Upsert :func:`get_latest_versions` output, split as in :func:`update_matched_for_write`."""
    is_update = (
        F.col(MATCHED_COLUMN)
        if MATCHED_COLUMN in latest.columns
        else all_not_null(key_cols)
    )
    updates = latest.filter(is_update).drop(MATCHED_COLUMN)
    inserts = _find_unmatched_rows(latest, target.filter(F.lit(may_match)), key_cols)
    unpartitioned, partitioned = update_matched_for_write(
        target, updates, key_cols, version_cols, label, may_match
    )
    return unpartitioned.unionByName(inserts, allowMissingColumns=True), partitioned


def compute_upsert_changes(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return rows :func:`upsert` removes (``sign`` -1) and adds (1) in an unversioned target."""
    latest = materialize(get_latest_versions(source, key_cols, version_cols))
    new_values = [
        name if name in key_cols else new(name).alias(name) for name in target.columns
    ]
    change_pair = F.array(
        F.struct(*target.columns, F.lit(-1).alias("sign")),
        F.struct(*new_values, F.lit(1).alias("sign")),
    )
    matched = join_updates(
        target, latest.filter(all_not_null(key_cols)), key_cols, "inner"
    )
    inserts = _find_unmatched_rows(latest, target, key_cols).select(
        *target.columns, F.lit(1).alias("sign")
    )
    return matched.select(F.inline(change_pair)).unionByName(inserts)


def materialize_latest_updates(
    source: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Materialize the latest source row for each fully non-null key as a scratch table."""
    return materialize(
        latest_per_key(source.filter(all_not_null(key_cols)), key_cols, version_cols)
    )


def update_matched(
    target: DataFrame,
    updates: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Apply updates to matching target rows. Columns missing from ``updates`` are unchanged."""
    return _apply_updates(
        target, join_updates(target, updates, key_cols, "left"), version_cols
    )


def update_matched_for_write(
    target: DataFrame,
    updates: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
    label: Column,
    may_match: Column | bool = True,
) -> tuple[DataFrame, DataFrame | None]:
    """Like :func:`update_matched`, but return (unpartitioned rows, partitioned rows or None).

    Target rows that must be shuffled for the join come out partitioned by ``label``, so writing
    them by that label needs no further shuffle. ``may_match`` must never be null, and is false for
    target rows known to have no update. Those rows bypass the shuffle.
    """
    updates = _prefix_update_columns(updates, key_cols)
    if fits_broadcast(updates):
        joined = target.join(F.broadcast(updates), list(key_cols), "left")
        return _apply_updates(target, joined, version_cols), None
    candidates = target.filter(F.lit(may_match))
    unchanged = target.filter(~F.lit(may_match))
    partitioned = _apply_updates(
        target,
        salted_join_for_write(candidates, updates, key_cols, label),
        version_cols,
    )
    return (
        partitioned.limit(0).unionByName(unchanged, allowMissingColumns=True),
        partitioned,
    )


def join_updates(
    target: DataFrame, updates: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    """Join target rows to their updates by key. Use :func:`new` to reference update columns."""
    return lookup_join(target, _prefix_update_columns(updates, key_cols), key_cols, how)


def new(name: str) -> Column:
    return F.col(f"new_{name}")


def _prefix_update_columns(updates: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return updates.toDF(
        *(name if name in key_cols else f"new_{name}" for name in updates.columns)
    )


def _apply_updates(
    target: DataFrame, joined: DataFrame, version_cols: Sequence[str]
) -> DataFrame:
    """Apply the non-stale updates in ``joined`` and return the target and version columns."""
    missing_versions = {
        name: F.lit(None).cast("bigint")
        for name in version_cols
        if name not in target.columns
    }
    # Nulls sort first within a struct, so an unversioned row is older than any update.
    is_newer = new(version_cols[0]).isNotNull() & (
        F.struct(*map(new, version_cols)) >= F.struct(*version_cols)
    )
    joined_cols = set(joined.columns)
    select_exprs = [
        (
            f"if(is_newer, new_{name}, {name}) AS {name}"
            if f"new_{name}" in joined_cols
            else name
        )
        for name in [*target.columns, *missing_versions]
    ]
    return (
        joined.withColumns(missing_versions)
        .withColumn("is_newer", is_newer)
        .selectExpr(*select_exprs)
    )


def _find_unmatched_rows(
    latest: DataFrame, target: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows to insert. Null keys bypass the anti join, so both sides have unique keys."""
    if MATCHED_COLUMN in latest.columns:
        return latest.filter(F.isnull(MATCHED_COLUMN)).drop(MATCHED_COLUMN)
    has_key = all_not_null(key_cols)
    unmatched = latest.filter(has_key).join(
        target.select(*key_cols).distinct(), list(key_cols), "left_anti"
    )
    return unmatched.unionByName(latest.filter(~has_key))
