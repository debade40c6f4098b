"""Command-line interface: ``python -m wardwatch <command>`` or ``spark-submit wardwatch/__main__.py``.

Every location option can also be set with an environment variable, e.g. ``WARDWATCH_WAREHOUSE``
for ``--warehouse``. Database credentials are read from the environment only.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardwatch.plans.loading import guarded
from wardwatch.plans.loading import jobs as loading
from wardwatch.plans.loading.ledger import ExtractLedger, Ledger
from wardwatch.plans.loading.refresh import UPSERT, refresh_and_report
from wardwatch.plans.loading.table import StoredTable
from wardwatch.plans.models import jobs as models
from wardwatch.plans.places import jobs as places
from wardwatch.plans.quality import jobs as quality
from wardwatch.plans.reports import delivery
from wardwatch.plans.reports import jobs as reports
from wardwatch.schemas import ACCIDENTS, LOAD_ORDER, REQUESTS, TABLES, TableSpec
from wardwatch.sources.database import DEFAULT_SLICES, Database, read_table
from wardwatch.sources.scratch import scratch_scope
from wardwatch.sources.snapshots import SnapshotTable, publish, read_published
from wardwatch.streaming import jobs as streaming
from wardwatch.streaming.merges import merge_arriving_files

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the ``jobs`` modules' public functions. Each takes a session and a data directory."""
    return {
        name: job
        for module in (loading, reports, quality, places, models, streaming)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardwatch").setLevel(logging.INFO)
    options.command(options)


def _refresh(options: argparse.Namespace) -> None:
    """Merge new or replaced CSV extracts into both tables, then write and print the ten reports."""
    merge_fn = guarded.merge_files if options.guarded else UPSERT
    landing_dirs = _get_landing_dirs(options)
    refresh_and_report(
        _get_spark_session(),
        landing_dirs,
        options.warehouse,
        options.initial_dir,
        merge_fn,
    )


def _watch(options: argparse.Namespace) -> None:
    """Continuously merge CSV extracts into both tables as they arrive."""
    spark = _get_spark_session()
    for spec, landing_dir in _get_landing_dirs(options).items():
        merge_arriving_files(
            StoredTable(spark, spec, options.warehouse), landing_dir, options.every
        )
    spark.streams.awaitAnyTermination()


def _report(options: argparse.Namespace) -> None:
    """Write and print the ten reports from warehouse or database tables."""
    spark = _get_spark_session()
    database = Database.from_environment(options.jdbc_url)

    def read_source(spec: TableSpec) -> DataFrame:
        if database:
            return read_table(
                spark, database, spec.name, spec.month_column, options.slices
            )
        return read_published(spark, f"{options.warehouse}/{spec.name}")

    reports_dir = f"{options.warehouse}/reports"
    delivery.print_reports(
        delivery.write_reports(*map(read_source, TABLES), reports_dir)
    )


def _import(options: argparse.Namespace) -> None:
    """Initialize a new warehouse by importing both tables from a database."""
    spark = _get_spark_session()
    database = Database.from_environment(options.jdbc_url)
    for spec in TABLES:
        source_df = read_table(
            spark, database, spec.name, spec.month_column, options.slices
        )
        try:
            StoredTable(spark, spec, options.warehouse).fill(source_df)
        except FileExistsError as error:
            print(f"Not imported: {error}")


def _status(options: argparse.Namespace) -> None:
    """Show each table's merged and rejected files and loads, and its unused directories."""
    for spec in TABLES:
        table = SnapshotTable(_get_spark_session(), f"{options.warehouse}/{spec.name}")
        snapshot = table.snapshot()
        print(f"{spec.name}: version {snapshot.version}")
        file_ledger = ExtractLedger(snapshot.progress)
        load_ledger = Ledger(snapshot.progress, LOAD_ORDER)
        print(
            f"  files merged: {len(file_ledger.applied)}, refused: {file_ledger.refused_names}"
        )
        print(
            f"  loads merged: {len(load_ledger.applied)}, refused: {sorted(load_ledger.refused)}"
        )
        for folder in table.unused_folders():
            print(f"  unused: {folder}")


def _run(options: argparse.Namespace) -> None:
    """Run one job on a data directory or warehouse and print a preview of the result."""
    spark = _get_spark_session()
    job = discover_jobs()[options.job]
    accepts_work_dir = "work_dir" in inspect.signature(job).parameters
    with scratch_scope(spark):
        result_df = job(
            spark,
            options.data_dir,
            **({"work_dir": options.work_dir} if accepts_work_dir else {}),
        )
        if options.output:
            result_df = publish(result_df, options.output)
        delivery.print_table(_get_docstring_summary(job), result_df, options.rows)


def _jobs(_options: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:38}{_get_docstring_summary(job)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardwatch")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(command=handler)
        return subparser

    def add_warehouse_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        _add_location_argument(
            subparser,
            "warehouse",
            "folder of the stored tables and reports",
            required=True,
        )
        return subparser

    refresh_parser = add_warehouse_command("refresh", _refresh)
    watch_parser = add_warehouse_command("watch", _watch)
    for subparser in (refresh_parser, watch_parser):
        _add_location_argument(
            subparser,
            "request-extracts",
            "landing folder of request CSVs",
            required=True,
        )
        _add_location_argument(
            subparser,
            "accident-extracts",
            "landing folder of accident CSVs",
            required=True,
        )
    _add_location_argument(
        refresh_parser,
        "initial-dir",
        "data folder whose tables a new warehouse starts from",
    )
    refresh_parser.add_argument(
        "--guarded",
        action="store_true",
        help="insert an extract only if none of its rows matches",
    )
    watch_parser.add_argument(
        "--every", default="1 minute", help="how often to look for new extracts"
    )

    for name, handler in (("report", _report), ("import", _import)):
        subparser = add_warehouse_command(name, handler)
        _add_location_argument(
            subparser, "jdbc-url", "database that holds the tables", handler is _import
        )
        subparser.add_argument(
            "--slices", type=int, default=DEFAULT_SLICES, help="parallel reads"
        )
    add_warehouse_command("status", _status)

    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    _add_location_argument(
        run_parser, "data-dir", "folder of the input tables", required=True
    )
    _add_location_argument(
        run_parser, "work-dir", "folder in which the job keeps its tables and progress"
    )
    _add_location_argument(run_parser, "output", "folder to write the whole result to")
    run_parser.add_argument(
        "--rows", type=int, default=delivery.PREVIEW_ROWS, help="rows to print"
    )
    add_command("jobs", _jobs)
    return parser


def _add_location_argument(
    parser: argparse.ArgumentParser, name: str, help_text: str, required: bool = False
) -> None:
    env_var = "WARDWATCH_" + name.upper().replace("-", "_")
    default = os.environ.get(env_var)
    flag_required = required and not default
    parser.add_argument(
        f"--{name}",
        default=default,
        required=flag_required,
        help=f"{help_text} [{env_var}]",
    )


def _get_landing_dirs(options: argparse.Namespace) -> dict[TableSpec, str]:
    return {REQUESTS: options.request_extracts, ACCIDENTS: options.accident_extracts}


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _get_spark_session() -> SparkSession:
    builder = SparkSession.builder.appName("wardwatch").config(
        "spark.ui.enabled", "false"
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
