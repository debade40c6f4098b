"""Main pipeline: refresh the stored tables from their CSV extracts, then generate reports."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardwatch.operators.parallel import run_concurrently
from wardwatch.plans.loading.ledger import ExtractLedger
from wardwatch.plans.loading.table import StoredTable
from wardwatch.plans.loading.validation import ValidatedBatches, validate_files
from wardwatch.plans.reports.delivery import write_reports, print_reports
from wardwatch.schemas import TABLES, TableSpec
from wardwatch.sources.extracts import Extract, LandingZone
from wardwatch.sources.snapshots import Transaction
from wardwatch.sources.tables import table_path

log = logging.getLogger(__name__)

# Strategy for merging accepted files into a table: upsert or ``guarded.merge_files``.
MergeStrategy = Callable[[StoredTable, Transaction, ValidatedBatches], None]
UPSERT: MergeStrategy = StoredTable.upsert_deliveries


class MergeResult(NamedTuple):
    """The names of the extracts merged in a run and the record count of all extracts read."""

    merged: list[str]
    records: int


def load_extracts(
    spark: SparkSession, landing_dir: str, spec: TableSpec
) -> ValidatedBatches:
    """Read a landing directory into typed rows, rejecting invalid extracts in full."""
    landing_zone = LandingZone(spark, landing_dir)
    ids_by_name = {
        e.name: n for e, n in ExtractLedger({}).number(landing_zone.extracts()).items()
    }
    batches, _ = validate_files(
        landing_zone.lines(list(ids_by_name)), ids_by_name, spec
    )
    return batches


def refresh(
    table: StoredTable, landing_path: str, merge_fn: MergeStrategy = UPSERT
) -> DataFrame:
    """Merge new and replaced extracts into the table and return its rows.

    ``landing_path`` may be a directory, a single CSV file or a glob pattern matching CSV files.
    """
    parent_dir, _, name = landing_path.rpartition("/")
    if ".csv" in name.lower():
        merge_landing(table, parent_dir or ".", merge_fn, pattern=name)
    else:
        merge_landing(table, landing_path, merge_fn)
    return table.rows()


def merge_landing(
    table: StoredTable,
    landing_dir: str,
    merge_fn: MergeStrategy = UPSERT,
    pattern: str = "*",
) -> MergeResult:
    """Run :func:`merge_extracts` on the landing directory entries that match ``pattern``."""
    landing_zone = LandingZone(table.spark, landing_dir)
    if not (extracts := landing_zone.extracts(pattern)) and not set(pattern) & set(
        "*?"
    ):
        raise FileNotFoundError(f"No extract at {landing_dir}/{pattern}")
    return merge_extracts(table, extracts, landing_zone.lines, merge_fn)


def merge_extracts(
    table: StoredTable,
    extracts: list[Extract],
    read_lines: Callable[[list[str]], DataFrame],
    merge_fn: MergeStrategy = UPSERT,
) -> MergeResult:
    """Merge all extracts with new or changed content in a single commit.

    An extract is not read if its file sizes and modification times are unchanged. A rewritten
    extract is merged as a later batch if its records differ, which appends its null-key rows
    again. Rejected extracts are retried, so they can be fixed in place.
    """
    with table.transaction() as txn:
        ledger = ExtractLedger(txn.progress)
        file_ids = ledger.number(ledger.unread(extracts))
        log.info(
            "%s: reading %d of %d extracts",
            table.spec.name,
            len(file_ids),
            len(extracts),
        )
        if not file_ids:
            txn.lay_out()
            return MergeResult([], 0)

        ids_by_name = {extract.name: file_id for extract, file_id in file_ids.items()}
        files, file_stats = validate_files(
            read_lines(list(ids_by_name)), ids_by_name, table.spec
        )
        digests = {
            e: file_stats[n].digest for e, n in file_ids.items() if n in files.accepted
        }
        unchanged_ids = {
            file_ids[e] for e in digests if ledger.has_merged(e, digests[e])
        }
        files = files.without(unchanged_ids)
        merge_fn(table, txn, files)
        ledger.remember(digests, refused=file_ids.keys() - digests.keys())
    merged_names = [
        name for name, file_id in ids_by_name.items() if file_id in files.accepted
    ]
    return MergeResult(
        merged_names, sum(stats.records for stats in file_stats.values())
    )


def refresh_and_report(
    spark: SparkSession,
    landing_paths: dict[TableSpec, str],
    warehouse: str,
    seed_dir: str | None = None,
    merge_fn: MergeStrategy = UPSERT,
) -> dict[str, DataFrame]:
    """Refresh both tables, then write the reports to ``<warehouse>/reports`` and print them.

    A missing table is seeded from the table of the same name in ``seed_dir``, or starts empty.
    """

    def refresh_table(spec: TableSpec) -> DataFrame:
        seed_path = table_path(seed_dir, spec.name) if seed_dir else None
        return refresh(
            StoredTable(spark, spec, warehouse, seed_path),
            landing_paths[spec],
            merge_fn,
        )

    requests, accidents = run_concurrently(spark, refresh_table, TABLES)
    reports = write_reports(requests, accidents, f"{warehouse}/reports")
    print_reports(reports)
    return reports
