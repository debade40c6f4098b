"""Which neighborhood a position lies in, learned from the requests that name one."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.dates import timestamp_ntz_literal
from wardwatch.functions.geo import is_valid_position
from wardwatch.functions.text import neighborhood_key
from wardwatch.operators.joins import lookup_join
from wardwatch.sources.scratch import leaves_only_its_result, materialize

# The finest grid cells are about 50 m wide. Each level doubles the width; the last covers the globe.
CELLS_PER_DEGREE = 2048
LEVELS = (0, 1, 2, 3, 4, 5, 6, 8, 12, 20)
# A single vote may be a data entry error, so a cell needs two to override its parent cell.
MIN_VOTES = 2
_AREA_COLUMNS = ("level", "area_x", "area_y")


@leaves_only_its_result
def fill_missing_neighborhood(requests: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``predicted_key`` for geolocated requests that are unlabeled or not before ``cutoff``.

    The remaining requests vote in a hierarchical grid, and each position gets the most frequent
    key of the smallest enclosing cell with enough votes. This tracks boundaries closely in dense
    areas and falls back to coarser cells in sparse ones. Model size scales with the area covered,
    not the row count.
    """
    located_df = requests.filter(is_valid_position("longitude", "latitude")).select(
        "case_created_dttm",
        "longitude",
        "latitude",
        neighborhood_key("neighborhood").alias("neighborhood_key"),
        F.floor((F.col("longitude") + 180) * CELLS_PER_DEGREE).alias("x"),
        F.floor((F.col("latitude") + 90) * CELLS_PER_DEGREE).alias("y"),
    )
    is_before_cutoff = F.coalesce(
        F.col("case_created_dttm") < timestamp_ntz_literal(cutoff), F.lit(False)
    )
    is_training = is_before_cutoff & F.col("neighborhood_key").isNotNull()
    inference_df = located_df.filter(~is_training)

    top_keys_df = materialize(_get_top_key_per_cell(located_df.filter(is_training)))
    candidates_df = lookup_join(
        _explode_grid_levels(inference_df.select("x", "y").distinct()),
        top_keys_df,
        _AREA_COLUMNS,
    )
    sort_key = F.struct(F.col("votes") < MIN_VOTES, "level")
    predictions_df = candidates_df.groupBy("x", "y").agg(
        F.min_by("winner", sort_key).alias("predicted_key")
    )
    return lookup_join(
        inference_df, materialize(predictions_df), ["x", "y"], "left"
    ).drop("x", "y")


def _get_top_key_per_cell(training_df: DataFrame) -> DataFrame:
    """Return the most frequent key per cell at each level, breaking ties by the smallest key."""
    base_counts_df = training_df.groupBy("x", "y", "neighborhood_key").count()
    votes_df = (
        _explode_grid_levels(base_counts_df)
        .groupBy(*_AREA_COLUMNS, "neighborhood_key")
        .agg(F.sum("count").alias("count"))
    )
    top_key = F.min_by(
        "neighborhood_key", F.struct(-F.col("count"), "neighborhood_key")
    )
    return votes_df.groupBy(*_AREA_COLUMNS).agg(
        top_key.alias("winner"), F.max("count").alias("votes")
    )


def _explode_grid_levels(cells_df: DataFrame) -> DataFrame:
    return cells_df.withColumn("level", F.explode(F.lit(list(LEVELS)))).selectExpr(
        "*", "shiftright(x, level) AS area_x", "shiftright(y, level) AS area_y"
    )
