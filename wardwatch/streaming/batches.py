"""Start streaming queries and commit their micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardwatch.sources.snapshots import SnapshotTable, Transaction


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, checkpointing to ``<folder>/progress``.

    By default, the query processes all available data and then stops. With ``trigger_interval``,
    such as ``"5 minutes"``, it keeps running and polls for new data at that interval.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


def commit_batch_once(
    table: SnapshotTable, batch_id: int, write: Callable[[Transaction], None]
) -> bool:
    """Commit ``write`` idempotently. Return False if an earlier run already committed the batch."""
    with table.transaction() as txn:
        is_new_batch = txn.progress.get("batch", -1) < batch_id
        if is_new_batch:
            write(txn)
            txn.progress["batch"] = batch_id
    return is_new_batch


def start_table_stream(
    table: SnapshotTable,
    stream: DataFrame,
    write: Callable[[Transaction, DataFrame], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that makes one commit per micro-batch to a table with the stream's schema."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not commit_batch_once(table, batch_id, lambda txn: write(txn, batch_df)):
            # The state store only advances when the batch is consumed, even if it is a replay.
            batch_df.write.format("noop").mode("append").save()

    table.create_if_missing(stream.schema)
    return start(stream, process_batch, table.path, trigger_interval, output_mode)
