"""Streaming queries that upsert or deduplicate rows into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardwatch.functions.dates import month_label
from wardwatch.plans.loading.refresh import merge_extracts
from wardwatch.plans.loading.table import StoredTable
from wardwatch.plans.loading.validation import split_by_key_completeness
from wardwatch.schemas import LOAD_ORDER, TableSpec
from wardwatch.sources.extracts import LandingZone, collect_extracts
from wardwatch.sources.snapshots import SnapshotTable, Transaction
from wardwatch.streaming.batches import start_table_stream, commit_batch_once, start


def merge_arriving_files(
    table: StoredTable, landing_dir: str, every: str | None = None
) -> StreamingQuery:
    """Validate each CSV extract that arrives in ``landing_dir`` and upsert the accepted ones.

    The table's ledger makes batch replays idempotent, and its load-order metadata prevents a
    late-arriving extract from overwriting rows from a newer one. Spark processes each path only
    once, so an extract that is overwritten in place requires a ``refresh``.
    """

    def merge_batch(lines_df: DataFrame, _batch_id: int) -> None:
        merge_extracts(table, collect_extracts(lines_df), lambda _names: lines_df)

    lines_df = LandingZone(table.spark, landing_dir).stream_lines()
    return start(lines_df, merge_batch, f"{table.path}/file_stream", every)


def merge_staged_rows(
    table: StoredTable, staged_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of staged rows, quarantining any with a null key in ``<table>/keyless``."""
    quarantine_table = SnapshotTable(table.spark, f"{table.path}/keyless")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, null_key_df = split_by_key_completeness(batch_df, table.spec)
        commit_batch_once(
            quarantine_table, batch_id, lambda txn: txn.append(null_key_df)
        )
        commit_batch_once(
            table, batch_id, lambda txn: table.upsert(txn, valid_df, LOAD_ORDER)
        )

    return start(staged_df, merge_batch, f"{table.path}/row_stream", every)


def deduplicate_staged_rows(
    staged_df: DataFrame, spec: TableSpec, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Append each distinct version of a row to ``output_path`` the first time it is seen.

    Each batch is deduplicated against the output table. Unlike streaming ``dropDuplicates``, this
    keeps no second copy of every row in the state store, and duplicates within a batch are
    removed before the shuffle.
    """
    target = SnapshotTable(
        staged_df.sparkSession, output_path, month_label(spec.month_column)
    )

    def append_new_rows(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(
            batch_df.distinct().subtract(txn.read(target.partitions_of(batch_df)))
        )

    return start_table_stream(
        target, staged_df.select(*spec.columns), append_new_rows, every
    )
