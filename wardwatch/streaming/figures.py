"""Streaming queries that keep report metrics up to date."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardwatch.functions.cases import is_open, response_days
from wardwatch.functions.dates import month_label
from wardwatch.functions.logic import all_not_null
from wardwatch.functions.text import neighborhood_key
from wardwatch.operators.ranking import latest_per_key
from wardwatch.plans.reports import standard, volume
from wardwatch.plans.reports.tallies import aggregate_accidents
from wardwatch.schemas import LOAD_ORDER, REQUESTS
from wardwatch.sources.scratch import materialize
from wardwatch.sources.snapshots import SnapshotTable, Transaction
from wardwatch.streaming.batches import start_table_stream, commit_batch_once, start

_CASE_MEASURES = ("open_cases", "closed_cases", "total_days")


def accidents_per_season_type(
    accidents: DataFrame, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Republish the standard report by season and offense type after each micro-batch."""
    report = standard.accidents_per_season_type(aggregate_accidents(accidents))
    table = SnapshotTable(accidents.sparkSession, output_path)
    return start_table_stream(
        table, report, Transaction.replace, trigger_interval, "complete"
    )


def daily_volume(
    requests: DataFrame,
    accidents: DataFrame,
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Keep accidents and requests per neighborhood key and date in ``output``, a folder a year."""
    keys = ["neighborhood_key", "calendar_date"]
    counts = (
        volume.union_dated_rows(requests, accidents)
        .withColumn("neighborhood_key", neighborhood_key("name"))
        .groupBy(*keys)
        .agg(*volume.sum_by_source())
    )
    table = SnapshotTable(counts.sparkSession, output_path, F.year("calendar_date"))

    def upsert_counts(txn: Transaction, batch_df: DataFrame) -> None:
        updates = materialize(batch_df)
        years = table.partitions_of(updates)
        # Counts increase monotonically, so the maximum is the latest value.
        latest_counts = (F.max(source).alias(source) for source in volume.SOURCES)
        txn.replace(
            txn.read(years).union(updates).groupBy(*keys).agg(*latest_counts), years
        )

    return start_table_stream(table, counts, upsert_counts, trigger_interval, "update")


def response_per_neighborhood(
    staged: DataFrame, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Keep open cases, closed cases and mean response days per neighborhood in ``output``.

    An update can close, reopen or move a case, so what it contributed has to be taken back. The
    current version of each case is kept by month, and a batch swaps the contribution of the months
    that it touches for their new one.
    """
    spark = staged.sparkSession
    updates = staged.filter(all_not_null(REQUESTS.key)).select(
        *REQUESTS.key, *LOAD_ORDER, "case_closed_dttm", "neighborhood"
    )
    cases_table = SnapshotTable(
        spark, f"{output_path}/cases", month_label(REQUESTS.month_column)
    )
    cases_table.create_if_missing(updates.schema)
    metrics_table = SnapshotTable(spark, output_path)
    metrics_table.create_if_missing(
        _aggregate_case_measures(_get_signed_measures(updates, 1)).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def upsert_cases(txn: Transaction) -> None:
            months = cases_table.partitions_of(batch_df)
            old_df = txn.read(months)
            txn.replace(
                latest_per_key(old_df.union(batch_df), REQUESTS.key, LOAD_ORDER), months
            )
            # Commit metrics first. If the cases commit then fails, a restart retries only the cases.
            commit_batch_once(
                metrics_table,
                batch_id,
                partial(_apply_case_deltas, old_df, txn.read(months)),
            )

        commit_batch_once(cases_table, batch_id, upsert_cases)

    return start(updates, process_batch, output_path, trigger_interval)


def _apply_case_deltas(old: DataFrame, new: DataFrame, figures: Transaction) -> None:
    deltas = _get_signed_measures(new, 1).union(_get_signed_measures(old, -1))
    figures.replace(
        _aggregate_case_measures(figures.read().select(*deltas.columns).union(deltas))
    )


def _get_signed_measures(cases: DataFrame, sign: int) -> DataFrame:
    values = (is_open(), ~is_open(), F.coalesce(response_days(), F.lit(0)))
    signed = (
        (sign * value.cast("int")).alias(name)
        for name, value in zip(_CASE_MEASURES, values)
    )
    return cases.select("neighborhood", *signed)


def _aggregate_case_measures(contributions: DataFrame) -> DataFrame:
    return (
        contributions.groupBy("neighborhood")
        .agg(*(F.sum(name).alias(name) for name in _CASE_MEASURES))
        .filter(F.col("open_cases") + F.col("closed_cases") > 0)
        .withColumn("average_response_time", F.try_divide("total_days", "closed_cases"))
    )
