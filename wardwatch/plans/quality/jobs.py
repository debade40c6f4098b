"""Job entry points that run the data quality checks on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardwatch.operators.parallel import run_concurrently
from wardwatch.operators.stacking import union_with_label
from wardwatch.plans.quality import checks, drift, names
from wardwatch.schemas import REQUESTS, TABLES, TableSpec
from wardwatch.sources.tables import (
    read_accidents,
    read_requests,
    read_staged,
    read_stored,
)


def neighborhood_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of every neighborhood, and how many partners it finds in the other table."""
    return names.count_spellings(
        read_requests(spark, data_dir), read_accidents(spark, data_dir)
    )


def suggest_neighborhood_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """A likely partner for each neighborhood name that the other table lacks."""
    return names.suggest_matches(
        read_requests(spark, data_dir), read_accidents(spark, data_dir)
    )


def duplicate_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find match keys shared by several stored requests, all of which one update would overwrite."""
    return checks.find_duplicate_keys(read_requests(spark, data_dir), REQUESTS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of both tables: null, distinct and empty counts, and max text length."""
    profiles = {
        spec.name: checks.profile_columns(read_stored(spark, data_dir, spec), spec)
        for spec in TABLES
    }
    return union_with_label(profiles, "table_name")


def load_drift_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each staged load's per-column drift from the stored table to catch swapped columns."""

    def compute_drift(spec: TableSpec) -> DataFrame:
        stored = read_stored(spark, data_dir, spec)
        staged = read_staged(spark, data_dir, spec)
        return drift.column_drift(stored, staged, spec)

    drift_results = run_concurrently(spark, compute_drift, TABLES)
    return union_with_label(
        {spec.source: df for spec, df in zip(TABLES, drift_results)}, "source"
    )


def date_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per month with date errors that distort the seasonal and response-time reports."""
    return checks.check_date_consistency(
        read_requests(spark, data_dir), read_accidents(spark, data_dir)
    )


def position_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows whose missing, placeholder or swapped coordinates distort the spatial analyses."""
    return checks.check_positions(
        read_requests(spark, data_dir), read_accidents(spark, data_dir)
    )
