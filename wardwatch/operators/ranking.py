"""Top-k selection, deduplication and ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int = 1
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank`` column.

    ``order_by`` should break all ties. Spark also applies the limit before the shuffle, so each
    task shuffles at most ``k`` rows per group, even for very large groups.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version_cols`` per key, using map-side aggregation."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("latest")
    # This aggregate is sort-based. Put strings last, since a leading numeric column resolves
    # comparisons sooner than a frequently repeated string.
    dtypes = dict(df.dtypes)
    key_cols = sorted(key_cols, key=lambda name: dtypes[name] == "string")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "latest.*")
        .select(*df.columns)
    )


def with_count_rank(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Rank all rows by ``count_col`` in descending order; ties share a rank.

    Only the distinct counts go through a single partition, and counts that sum to n have fewer
    than sqrt(2n) + 1 distinct values.
    """
    preceding_window = Window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    num_preceding = F.coalesce(F.sum("tied").over(preceding_window), F.lit(0))
    ranks = (
        df.groupBy(count_col)
        .agg(F.count("*").alias("tied"))
        .select(count_col, (num_preceding + 1).cast("int").alias(rank_col))
    )
    return df.join(ranks, count_col)
