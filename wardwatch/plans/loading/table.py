"""Month-partitioned request and accident tables with upsert support."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from wardwatch.functions.dates import month_range_predicate, month_label
from wardwatch.operators.merge import get_latest_versions, upsert_for_write
from wardwatch.plans.loading.ledger import Ledger
from wardwatch.plans.loading.validation import ValidatedBatches
from wardwatch.schemas import FILE_ORDER, LOAD_ORDER, TableSpec
from wardwatch.sources.scratch import materialize
from wardwatch.sources.snapshots import (
    MIXED_PARTITION,
    MOST_FOLDERS,
    NULL_PARTITION,
    SnapshotTable,
    Transaction,
)


class StoredTable(SnapshotTable):
    """A table defined by ``spec``, stored under ``warehouse`` and partitioned by month.

    The month is part of the merge key, so a merge reads and rewrites only the affected partitions.
    A missing table is created empty or initialized from the Parquet data at ``initial``.
    In addition to the declared columns, each row has lineage columns for its source load or file.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        warehouse: str,
        initial: str | None = None,
    ):
        super().__init__(
            spark, f"{warehouse}/{spec.name}", month_label(spec.month_column)
        )
        self.spec = spec
        self.create_if_missing(spec.schema(*LOAD_ORDER, *FILE_ORDER), initial)

    def rows(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the declared columns from the current snapshot, isolated from later commits."""
        return self.read(months).select(*self.spec.columns)

    def falls_in(self, partitions: Collection[str]) -> Column:
        months = [None if label == NULL_PARTITION else label for label in partitions]
        return month_range_predicate(self.spec.month_column, months) & super().falls_in(
            partitions
        )

    def ledger(self, order_cols: Sequence[str]) -> Ledger:
        return Ledger(self.snapshot().progress, order_cols)

    def fill(self, df: DataFrame) -> None:
        """Populate the table from existing data. The table must be empty."""
        with self.transaction() as txn:
            if txn.snapshot.folders:
                raise FileExistsError(f"{self.path} already holds rows")
            conformed_df = df.to(self.spec.schema())
            txn.replace(txn.read().unionByName(conformed_df, allowMissingColumns=True))

    def apply(self, batches: ValidatedBatches) -> None:
        """Upsert the accepted batches in one commit, skipping those already merged."""
        with self.transaction() as txn:
            applied_ids = Ledger(txn.progress, batches.order).applied
            self.upsert_deliveries(txn, batches.without(applied_ids))

    def upsert_deliveries(self, txn: Transaction, batches: ValidatedBatches) -> None:
        """Upsert batches within a transaction and record them in the ledger."""
        self.upsert(txn, batches.rows, batches.order, batches.months)
        Ledger(txn.progress, batches.order).record(batches.accepted, batches.refused)

    def upsert(
        self,
        txn: Transaction,
        incoming_df: DataFrame,
        order_cols: Sequence[str],
        months: set[str] | None = None,
    ) -> None:
        """Upsert rows within a transaction. ``months`` lists the partitions they belong to.

        Rows with a null date never match, so they are appended without rewriting existing rows.
        """
        months = self.partitions_of(incoming_df) if months is None else months
        if months:
            non_null_months = months - {NULL_PARTITION}
            latest_df = get_latest_versions(
                incoming_df, self.spec.key, order_cols, txn.read(non_null_months)
            )
            self.rewrite(txn, non_null_months, materialize(latest_df), order_cols)
            txn.compact(MOST_FOLDERS)
        txn.lay_out()

    def rewrite(
        self,
        txn: Transaction,
        months: Collection[str],
        latest_df: DataFrame,
        order_cols: Sequence[str],
    ) -> None:
        """Rewrite ``months`` with the latest versions upserted, shuffling existing rows once.

        Unpartitioned files are replaced in full. They are also merged in full, so that a broadcast
        join scans them once for both the affected and unaffected months.
        """
        is_partitioned = MIXED_PARTITION not in txn.snapshot.folders
        replaced_months, may_match = (
            (months, True) if is_partitioned else (None, self.falls_in(months))
        )
        target_df = txn.read(replaced_months)
        key_cols = self.spec.key
        merged_df, clustered = upsert_for_write(
            target_df, latest_df, key_cols, order_cols, self.partition, may_match
        )
        txn.replace(merged_df, replaced_months, clustered)

    def lay_out(self) -> None:
        """Partition the initial data by month so the table no longer depends on its source files."""
        with self.transaction() as txn:
            txn.lay_out()


def prune_to_incoming_months(
    target_df: DataFrame, incoming_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Prune the target to the months in ``incoming_df``. Some rows from other months may remain."""
    months = incoming_df.select(month_label(spec.month_column)).distinct().collect()
    return target_df.filter(
        month_range_predicate(
            spec.month_column, [month for (month,) in months if month]
        )
    )
