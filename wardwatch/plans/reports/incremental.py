"""The response-time report by season and neighborhood, kept current from changed rows alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.cases import response_days
from wardwatch.functions.dates import season_of
from wardwatch.operators.merge import compute_upsert_changes
from wardwatch.schemas import LOAD_ORDER, REQUESTS

_REQUIRED_COLUMNS = (
    *REQUESTS.key,
    "case_created_date",
    "case_closed_dttm",
    "neighborhood",
)


def build_response_report(requests: DataFrame) -> DataFrame:
    """Build the full report, keeping each mean's sum and count for incremental updates."""
    return _aggregate_deltas(_compute_deltas(requests.withColumn("sign", F.lit(1))))


def update_response_report(
    report: DataFrame, target: DataFrame, staged: DataFrame
) -> DataFrame:
    """Update the report to reflect upserting ``staged`` into ``target``.

    Replaced rows are subtracted, and updated and inserted rows are added, so ``target`` only needs
    to contain the rows that could match a staged row.
    """
    changes = compute_upsert_changes(
        target.select(*_REQUIRED_COLUMNS),
        staged.select(*_REQUIRED_COLUMNS, *LOAD_ORDER),
        REQUESTS.key,
        LOAD_ORDER,
    )
    return _aggregate_deltas(
        _compute_deltas(changes).unionByName(report.drop("average_response_time"))
    )


def _compute_deltas(changes: DataFrame) -> DataFrame:
    return changes.filter(response_days().isNotNull()).select(
        season_of("case_created_date").alias("season"),
        "neighborhood",
        F.col("sign").alias("closed_requests"),
        (F.col("sign") * response_days()).alias("total_days"),
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy("season", "neighborhood")
        .agg(*(F.sum(name).alias(name) for name in ("closed_requests", "total_days")))
        .filter(F.col("closed_requests") > 0)
        .withColumn(
            "average_response_time", F.col("total_days") / F.col("closed_requests")
        )
    )
