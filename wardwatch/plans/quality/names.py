"""How neighborhoods are spelled in the two tables, and which spellings fail to meet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.text import neighborhood_key
from wardwatch.operators.fuzzy import find_closest_match
from wardwatch.operators.stacking import union_with_label
from wardwatch.schemas import ACCIDENTS, REQUESTS
from wardwatch.sources.scratch import materialize


def count_spellings(requests: DataFrame, accidents: DataFrame) -> DataFrame:
    """Count rows per source and name, and the spellings of each name's join key in each source.

    The day-of-year reports drop names with no match in the other source and duplicate names with
    multiple matches.
    """
    names_by_source = {
        ACCIDENTS.source: accidents.select(F.col("neighborhood_id").alias("name")),
        REQUESTS.source: requests.select(F.col("neighborhood").alias("name")),
    }
    counts = (
        union_with_label(names_by_source, "source")
        .filter(F.col("name").isNotNull())
        .groupBy("source", "name")
        .agg(
            neighborhood_key("name").alias("neighborhood_key"),
            F.count("*").alias("row_count"),
        )
    )
    total_spellings = F.count("*").over(Window.partitionBy("neighborhood_key"))
    source_spellings = F.count("*").over(
        Window.partitionBy("neighborhood_key", "source")
    )
    return (
        counts.withColumn("both", total_spellings)
        .withColumn("own_spellings", source_spellings)
        .withColumn("other_spellings", F.col("both") - F.col("own_spellings"))
        .drop("both")
    )


def suggest_matches(
    requests: DataFrame, accidents: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return unmatched keys with the other source's closest key within ``max_edits``, if any."""
    keys = materialize(
        count_spellings(requests, accidents)
        .groupBy("source", "neighborhood_key", "other_spellings")
        .agg(F.sum("row_count").alias("row_count"))
    )
    unmatched = keys.filter(F.col("other_spellings") == 0).withColumnRenamed(
        "neighborhood_key", "text"
    )
    other_source = F.when(
        F.col("source") == REQUESTS.source, ACCIDENTS.source
    ).otherwise(REQUESTS.source)
    candidates = keys.select(
        other_source.alias("source"), F.col("neighborhood_key").alias("candidate")
    )
    matches = find_closest_match(unmatched, candidates, max_edits, within=["source"])
    return unmatched.join(matches, ["source", "text"], "left").select(
        "source",
        F.col("text").alias("neighborhood_key"),
        "row_count",
        F.col("candidate").alias("suggested_key"),
        "edit_distance",
    )
