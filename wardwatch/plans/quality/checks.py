"""Data profiling and quality checks for columns, keys, dates and coordinates."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.dates import month_label, month_start
from wardwatch.functions.geo import is_valid_position
from wardwatch.functions.logic import all_not_null
from wardwatch.operators.joins import lookup_join
from wardwatch.operators.stacking import union_with_label, union_all
from wardwatch.schemas import ACCIDENTS, REQUESTS, TEXT, TableSpec
from wardwatch.sources.scratch import materialize


def find_duplicate_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return duplicate match keys with their row count and number of distinct row ``versions``.

    Keys are counted first, so only rows with duplicate keys are compared on all columns.
    """
    duplicate_keys = materialize(
        df.filter(all_not_null(spec.key))
        .groupBy(*spec.key)
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    versions = (
        lookup_join(df, duplicate_keys, spec.key, "left_semi")
        .groupBy(*spec.columns)
        .count()
    )
    return versions.groupBy(*spec.key).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("versions")
    )


def profile_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return null and exact distinct counts per column, plus empty count and max length for text.

    Columns of the same type are profiled together, so each is read once and none is cast to string.
    """
    columns_by_type = defaultdict(list)
    for field in spec.fields:
        columns_by_type[field.type].append(field.name)
    # Add a placeholder row per column so the profile lists every column even for an empty table.
    column_names = df.sparkSession.range(1).select(
        F.explode(F.lit(spec.columns)).alias("column_name")
    )
    value_counts = union_all(
        [
            column_names,
            *(_value_counts(df, columns) for columns in columns_by_type.values()),
        ]
    )

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    is_text = F.col("column_name").isin(columns_by_type[TEXT])
    return value_counts.groupBy("column_name").agg(
        count_rows_where(F.lit(True)).alias("row_count"),
        count_rows_where(F.col("is_null")).alias("null_count"),
        F.count_if(~F.col("is_null")).alias("distinct_count"),
        F.when(is_text, count_rows_where(F.col("length") == 0)).alias("empty_count"),
        F.max("length").alias("max_length"),
    )


def check_date_consistency(requests: DataFrame, accidents: DataFrame) -> DataFrame:
    """Count rows with missing or inconsistent dates per source and month.

    The report day is the date that the daily reports group a row by.
    """
    requests = requests.select(
        "case_created_dttm", "case_closed_dttm", "case_created_date"
    )
    accidents = accidents.select(
        "first_occurrence_date", "reported_date", "reported_date"
    )
    dates_by_source = {REQUESTS.source: requests, ACCIDENTS.source: accidents}
    renamed = {
        source: df.toDF("start", "end", "report_day")
        for source, df in dates_by_source.items()
    }
    return (
        union_with_label(renamed, "source")
        .groupBy("source", month_start("start").alias("start_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("report_day").isNull()).alias("no_report_day"),
            F.count_if(F.to_date("report_day") != F.to_date("start")).alias(
                "other_report_day"
            ),
            F.count_if(F.col("end") < F.col("start")).alias("ends_before_start"),
        )
        .withColumn("start_month", month_label("start_month"))
    )


def check_positions(requests: DataFrame, accidents: DataFrame) -> DataFrame:
    """Count rows per source and coordinate quality category.

    The spatial analyses skip ``missing``, ``half_missing``, ``zero`` and ``out_of_range`` rows, but
    treat ``swapped`` and ``far_away`` rows as valid. The rest are ``in_city``: in or adjacent to
    the one-degree cell with the most rows across both tables.
    """
    positions = {
        REQUESTS.source: requests.select("longitude", "latitude").toDF("lon", "lat"),
        ACCIDENTS.source: accidents.select("geo_lon", "geo_lat").toDF("lon", "lat"),
    }
    lon = F.col("lon")
    lat = F.col("lat")
    is_valid = is_valid_position("lon", "lat")
    invalid_reason = (
        F.when(lon.isNull() & lat.isNull(), "missing")
        .when(lon.isNull() | lat.isNull(), "half_missing")
        .when((lon == 0) & (lat == 0), "zero")
        .when(~is_valid, "out_of_range")
    )
    cell_keys = (F.when(is_valid, F.floor(name)).alias(name) for name in ("lon", "lat"))
    cells = (
        union_with_label(positions, "source")
        .groupBy("source", invalid_reason.alias("flaw"), *cell_keys)
        .count()
    )

    # A single-partition window can find the city: there are only about 65,000 one-degree cells.
    cell_row_count = F.sum("count").over(Window.partitionBy("lon", "lat"))
    density_window = Window.orderBy(lon.isNull(), F.desc("cell_rows"), "lon", "lat")
    city_cell = F.first(F.struct(lon, lat)).over(density_window)

    def is_in_city(cell_lon: Column, cell_lat: Column) -> Column:
        return (F.abs(cell_lon - F.col("city.lon")) <= 1) & (
            F.abs(cell_lat - F.col("city.lat")) <= 1
        )

    city_match = F.when(is_in_city(lon, lat), "in_city").when(
        is_in_city(lat, lon), "swapped"
    )
    return (
        cells.withColumn("cell_rows", cell_row_count)
        .withColumn("city", city_cell)
        .groupBy(
            "source", F.coalesce("flaw", city_match, F.lit("far_away")).alias("verdict")
        )
        .agg(F.sum("count").alias("row_count"))
    )


def _value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count rows per column and distinct value. All ``columns`` must have the same type."""
    counts = df.select(F.posexplode(F.array(*columns))).groupBy("pos", "col").count()
    is_text = df.schema[columns[0]].dataType == TEXT
    return counts.select(
        F.get(F.lit(columns), "pos").alias("column_name"),
        F.col("col").isNull().alias("is_null"),
        (F.length("col") if is_text else F.lit(None)).alias("length"),
        "count",
    )
