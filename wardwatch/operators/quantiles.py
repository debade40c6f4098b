"""Exact quantiles per group, computed from value counts instead of sorting all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cumulative_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    band_width: float | None = None,
) -> DataFrame:
    """Return counts per group and distinct non-null ``value``, to aggregate with :func:`value_at`.

    ``rows`` is the value's frequency, ``through`` the inclusive cumulative count, and ``total``
    the group's count. By default, one task processes all of a group's distinct values, which suits
    low-cardinality values such as whole days. For high-cardinality values, pass ``band_width``:
    each band of values is then accumulated separately and offset by the total of the lower bands.
    """
    counts = (
        df.filter(value.isNotNull())
        .groupBy(*group_cols, value.alias("value"))
        .agg(F.count("*").alias("rows"))
    )
    if band_width is None:
        group_window = Window.partitionBy(*group_cols)
        running_count = F.sum("rows").over(group_window.orderBy("value"))
        return counts.withColumns(
            {"through": running_count, "total": F.sum("rows").over(group_window)}
        )

    # Wrap the group columns in a struct to make the join null-safe.
    band_index = F.floor(F.col("value") / band_width).alias("number")
    counts = counts.withColumn("band", F.struct(*group_cols, band_index))
    group_window = Window.partitionBy(*(F.col("band")[name] for name in group_cols))
    bands = counts.groupBy("band").agg(F.sum("rows").alias("rows"))
    bands = bands.select(
        "band",
        (F.sum("rows").over(group_window.orderBy("band.number")) - F.col("rows")).alias(
            "below"
        ),
        F.sum("rows").over(group_window).alias("total"),
    )
    band_running_count = F.sum("rows").over(Window.partitionBy("band").orderBy("value"))
    return counts.join(bands, "band").select(
        *group_cols,
        "value",
        "rows",
        (F.col("below") + band_running_count).alias("through"),
        "total",
    )


def value_at(position: Column) -> Column:
    """Return an aggregate for the value at a 1-based position in the group's ascending order."""
    return F.min(F.when(F.col("through") >= position, F.col("value")))


def percentile(percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile, which is always an observed value."""
    return value_at(F.expr(f"(total * {percent} + 99) div 100"))


def median() -> Column:
    """Return an aggregate for the median, averaging the two middle values for an even count."""
    lower = value_at(F.expr("(total + 1) div 2"))
    upper = value_at(F.expr("total div 2 + 1"))
    return (lower + upper).cast("double") / 2
