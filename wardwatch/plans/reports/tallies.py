"""Narrow input projections for the standard reports.

Each projection holds only the reports' dimensions and additive measures, with one row per source
row. A single report can read it directly. :func:`aggregate_by_grains` pre-aggregates it so that
multiple reports can be computed without rescanning the table.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.cases import response_days
from wardwatch.functions.dates import month_day, month_day_label, season_of
from wardwatch.functions.text import neighborhood_key
from wardwatch.operators.stacking import union_with_label
from wardwatch.schemas import ACCIDENTS, REQUESTS

MEASURES = ("rows", "closed_requests", "total_days")
GRAIN = "grain"


def aggregate_accidents(accidents: DataFrame) -> DataFrame:
    """Select accident report inputs, using occurrence date for season and reported date for day."""
    return accidents.select(
        F.col("neighborhood_id").alias("name"),
        month_day("reported_date").alias("month_day"),
        season_of("first_occurrence_date").alias("season"),
        "offense_type_id",
        F.lit(1).alias("rows"),
    )


def aggregate_requests(requests: DataFrame) -> DataFrame:
    """Select request report inputs.

    ``case_created_date`` and ``case_created_dttm`` can disagree, so a season is derived from each.
    """
    return requests.select(
        F.col("neighborhood").alias("name"),
        month_day("case_created_date").alias("month_day"),
        season_of("case_created_date").alias("logged_season"),
        season_of("case_created_dttm").alias("created_season"),
        F.lit(1).alias("rows"),
        F.when(response_days().isNotNull(), 1).alias("closed_requests"),
        response_days().alias("total_days"),
    )


def aggregate_by_grains(
    df: DataFrame, grains: Collection[Collection[str]]
) -> DataFrame:
    """Sum the measures at all ``grains`` in a single pass using grouping sets.

    The result has one row per group, so its size does not scale with the input row count. Each
    grain lists columns to group by; columns missing from ``df`` are ignored. Use
    :func:`filter_by_grain` to select a single grain.
    """
    dimensions = [name for name in df.columns if name not in MEASURES]
    sums = [F.sum(name).alias(name) for name in df.columns if name in MEASURES]
    grouping_sets = [[name for name in dimensions if name in grain] for grain in grains]
    grain_label = F.concat_ws(
        "-", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    return df.groupingSets(grouping_sets, *dimensions).agg(
        *sums, grain_label.alias(GRAIN)
    )


def filter_by_grain(aggregated: DataFrame, grain: Collection[str]) -> DataFrame:
    """Return the rows for one of the grains passed to :func:`aggregate_by_grains`."""
    dimensions = [name for name in aggregated.columns if name in grain]
    measures = [name for name in aggregated.columns if name in MEASURES]
    return aggregated.filter(F.col(GRAIN) == "-".join(dimensions)).select(
        *dimensions, *measures
    )


def count_by_day(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``row_count`` per group and day of the year. ``dated_rows`` is 0 for null dates."""
    counts = df.groupBy(*group_cols, "month_day").agg(F.sum("rows").alias("row_count"))
    dated_count = F.when(F.col("month_day").isNotNull(), F.col("row_count")).otherwise(
        0
    )
    return counts.withColumn("dated_rows", dated_count)


def count_by_neighborhood_day(requests: DataFrame, accidents: DataFrame) -> DataFrame:
    """Union both inputs' counts per neighborhood and day of the year, labeled by source."""
    inputs = {ACCIDENTS.source: accidents, REQUESTS.source: requests}
    counts = union_with_label(
        {source: count_by_day(df, "name") for source, df in inputs.items()}, "source"
    )
    return counts.select(
        "source",
        "name",
        month_day_label(F.col("month_day")).alias("month_day"),
        neighborhood_key("name").alias("neighborhood_key"),
        "row_count",
        "dated_rows",
    )


def build_request_facts(requests: DataFrame) -> DataFrame:
    """Return one row per request with the reports' derived columns, for ad hoc analysis."""
    return requests.select(
        *REQUESTS.key,
        "neighborhood",
        neighborhood_key("neighborhood").alias("neighborhood_key"),
        month_day_label(month_day("case_created_date")).alias("month_day"),
        season_of("case_created_date").alias("season"),
        response_days().alias("response_days"),
    )
