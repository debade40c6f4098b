"""Replay an archive as a single extract that is overwritten in place before each refresh."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.operators.running import with_position
from wardwatch.plans.loading.ledger import Ledger
from wardwatch.plans.loading.refresh import merge_landing
from wardwatch.plans.loading.table import StoredTable
from wardwatch.plans.loading.validation import validate_records
from wardwatch.schemas import ACCIDENTS, FILE_ORDER, REQUESTS, TableSpec
from wardwatch.sources.extracts import unpack_archive
from wardwatch.sources.folders import Folder, generate_unique_name
from wardwatch.sources.scratch import materialize, scratch_scope
from wardwatch.sources.snapshots import MIXED_PARTITION, Snapshot

EXTRACT_NAMES = {
    REQUESTS: "311_service_requests.csv",
    ACCIDENTS: "traffic_accidents.csv",
}
RUN_LOG = pa.schema(
    {"run_no": pa.int32(), "merged": pa.bool_()}
    | dict.fromkeys(
        ["records", "changed_rows", "inserted_rows", "table_rows"], pa.int64()
    )
)
_DIGEST_HALVES = ("digest_high", "digest_low")


def replay_reloads(
    table: StoredTable, archive: DataFrame, replay_folder: Folder
) -> DataFrame:
    """Refresh from the valid records in the first half of the files, then twice from all files.

    Returns the metrics for each run. ``replay_folder`` must be dedicated to this replay: the
    extract is written to its ``landing`` subdirectory, and old versions move to sibling ones.
    """
    spark = table.spark
    name = EXTRACT_NAMES[table.spec]
    runs = []
    counted_snapshot, row_count = None, 0
    with scratch_scope(spark):
        records = _get_valid_records(archive, table.spec)
        first_half = records.filter(F.col("file_id") < _find_middle_file_id(archive))
        for run_no, extract_df in enumerate([first_half, records, records], start=1):
            _overwrite_extract(replay_folder, f"landing/{name}", extract_df, table.spec)
            before = table.snapshot()
            result = merge_landing(table, f"{replay_folder.path}/landing", pattern=name)
            after = table.snapshot()
            months = _get_written_months(table, before, after)
            changed, inserted, compared = _count_changes(table, months, before, after)
            if before == counted_snapshot:
                # Data files are immutable, so unmodified partitions do not need to be recounted.
                row_count += inserted
            else:
                row_count = compared + table.rows(after.folders.keys() - months).count()
            counted_snapshot = after
            metrics = (
                run_no,
                bool(result.merged),
                result.records,
                changed,
                inserted,
                row_count,
            )
            runs.append(dict(zip(RUN_LOG.names, metrics)))
    return spark.createDataFrame(pa.Table.from_pylist(runs, RUN_LOG))


def _get_valid_records(archive: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the ``text`` of each valid record with its ``position`` in arrival order."""
    records = archive.filter(F.col("record_no") != 0).withColumn(
        "text", F.col("record_text")
    )
    validated = materialize(
        validate_records(records, spec).select(*FILE_ORDER, "text", "reason")
    )
    return with_position(
        validated.filter(F.col("reason").isNull()), FILE_ORDER, "position"
    )


def _find_middle_file_id(archive: DataFrame) -> int | None:
    """Return the first ``file_id`` in the second half of the files."""
    files = with_position(archive.select("file_id").distinct(), ["file_id"], "position")
    return (
        files.filter(F.col("position") == files.count() // 2)
        .agg(F.min("file_id"))
        .first()[0]
    )


def _overwrite_extract(
    folder: Folder, rel_path: str, records: DataFrame, spec: TableSpec
) -> None:
    header = records.sparkSession.range(1).select("id", F.lit(",".join(spec.columns)))
    lines = header.union(records.select(F.col("position") + 1, "text"))
    temp_name = generate_unique_name()
    archive = lines.toDF("record_no", "record_text").withColumn("file_id", F.lit(0))
    unpack_archive(archive, spec, f"{folder.path}/{temp_name}")
    if folder.has(rel_path):
        folder.move(rel_path, f"{temp_name}/previous")
    folder.move(f"{temp_name}/file_id=0", rel_path)


def _count_changes(
    table: StoredTable, months: set[str], before: Snapshot, after: Snapshot
) -> tuple[int, int, int]:
    """Return the changed, inserted and final row counts for the given month partitions.

    An update makes all rows with the same key identical, so a row has changed if its old values
    no longer appear. Only a digest of each row is shuffled.
    """
    if not months:
        return 0, 0, 0
    before_df, after_df = (
        table.read(months, snapshot).select(
            *_row_digest(table.spec), F.lit(snapshot is after).alias("is_new")
        )
        for snapshot in (before, after)
    )
    digest_counts = (
        before_df.union(after_df)
        .groupBy(*_DIGEST_HALVES)
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )
    replaced_count = F.when(F.col("new") == 0, F.col("old"))
    totals = digest_counts.agg(
        F.sum(replaced_count), F.sum("old"), F.sum("new")
    ).first()
    changed_count, count_before, count_after = (total or 0 for total in totals)
    return changed_count, count_after - count_before, count_after


def _get_written_months(
    table: StoredTable, before: Snapshot, after: Snapshot
) -> set[str]:
    """Return rewritten months. A first merge rewrites all, so filter by ``file_id`` in that case."""
    if MIXED_PARTITION not in before.folders:
        return {
            month
            for month, dirs in after.folders.items()
            if dirs != before.folders.get(month)
        }
    old_ids, new_ids = (Ledger(s.progress, FILE_ORDER).applied for s in (before, after))
    written_df = table.read(snapshot=after).filter(
        F.col("file_id").isin(sorted(new_ids - old_ids))
    )
    return table.partitions_of(written_df)


def _row_digest(spec: TableSpec) -> list[Column]:
    """Return a 128-bit row hash as two columns. Null flags are added as xxhash64 skips nulls."""
    hash_inputs = [*map(F.isnull, spec.columns), *spec.columns]
    return [
        F.xxhash64(F.lit(name), *hash_inputs).alias(name) for name in _DIGEST_HALVES
    ]
