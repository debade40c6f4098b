"""Consolidate offense rows, duplicates and conflicting versions into one record per accident."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.geo import is_valid_position

LOCATION_COLUMNS = ("incident_address", "geo_lon", "geo_lat", "neighborhood_id")


def consolidate_incidents(accidents: DataFrame) -> DataFrame:
    """Aggregate accident rows into one record per ``incident_id``.

    Each record has the offense types, earliest timestamps, maximum casualty counts and a location.
    The location comes from a single row, preferring valid coordinates, then the latest report, then
    the smallest values in column order. Nulls always sort last.
    """
    aggregations = {
        "first_occurred": (F.min, "first_occurrence_date"),
        "first_reported": (F.min, "reported_date"),
        "cyclists": (F.max, "bicycle_ind"),
        "pedestrians": (F.max, "pedestrian_ind"),
    }
    locations = accidents.groupBy("incident_id", *LOCATION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.collect_set("offense_type_id").alias("offense_types"),
        F.max("reported_date").alias("last_reported"),
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregations.items()
        ),
    )
    report_age = F.expr("TIMESTAMP_NTZ '2000-01-01' - last_reported")
    is_invalid_position = ~is_valid_position("geo_lon", "geo_lat").eqNullSafe(True)
    nulls_last_keys = (
        key
        for value in (report_age, *map(F.col, LOCATION_COLUMNS))
        for key in (value.isNull(), value)
    )
    # Exploding offense types to collect them per incident repeats each location once per type,
    # so count only its first row.
    is_first_row = F.coalesce("pos", F.lit(0)) == 0
    return (
        locations.select(
            "*", F.posexplode_outer("offense_types").alias("pos", "offense_type")
        )
        .groupBy("incident_id")
        .agg(
            F.sum(F.when(is_first_row, F.col("row_count"))).alias("row_count"),
            F.sort_array(F.collect_set("offense_type")).alias("offense_types"),
            *(
                agg_func(name).alias(name)
                for name, (agg_func, _) in aggregations.items()
            ),
            F.count_if(is_first_row).alias("places"),
            F.min_by(
                F.struct(*LOCATION_COLUMNS),
                F.struct(is_invalid_position, *nulls_last_keys),
            ).alias("place"),
        )
        .select("*", "place.*")
        .drop("place")
    )
