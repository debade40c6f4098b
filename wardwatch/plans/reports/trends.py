"""Long-term trends using the seasonal Mann-Kendall test and Sen's slope (Hirsch et al., 1982).

Each calendar month is compared only with the same month in other years to control for seasonality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.text import neighborhood_key
from wardwatch.plans.reports.volume import SOURCES, union_dated_rows
from wardwatch.sources.scratch import materialize

SERIES_KEYS = ("source", "neighborhood_key")


def long_term_trends(requests: DataFrame, accidents: DataFrame) -> DataFrame:
    """Per source and neighborhood, how its monthly counts move from year to year.

    A month in which the source has rows but the neighborhood has none counts as 0.
    """
    source = F.coalesce(*(F.when(F.col(name) == 1, name) for name in SOURCES))
    monthly = materialize(
        union_dated_rows(requests, accidents)
        .filter(F.col("name").isNotNull())
        .groupBy(
            source.alias("source"),
            neighborhood_key("name").alias("neighborhood_key"),
            F.month("calendar_date").alias("month"),
            F.year("calendar_date").alias("year"),
        )
        .count()
    )
    # Small enough to broadcast: at most 24 rows, each with an array of the years that have data.
    calendar = monthly.groupBy("source", "month").agg(
        F.collect_set("year").alias("years")
    )
    count_map = F.map_from_entries(
        F.collect_list(F.struct(F.expr("year * 12 + month"), "count"))
    )
    series = monthly.groupBy(*SERIES_KEYS).agg(
        F.sum("count").alias("row_count"), count_map.alias("counts")
    )

    def build_observation(year: Column) -> Column:
        count = F.coalesce(
            F.try_element_at("counts", year * 12 + F.col("month")), F.lit(0)
        )
        return F.struct(year.alias("year"), count.alias("count"))

    seasonal_series = series.join(F.broadcast(calendar), "source").select(
        *SERIES_KEYS, "row_count", F.transform("years", build_observation).alias("seen")
    )
    series_stats = seasonal_series.groupBy(*SERIES_KEYS, "row_count").agg(
        F.flatten(F.collect_list(_pairwise_slopes("seen"))).alias("slopes"),
        (F.sum(_mann_kendall_variance_times_18("seen")) / 18).alias("variance"),
    )
    increases = F.count_if(F.col("slope") > 0)
    decreases = F.count_if(F.col("slope") < 0)
    return (
        series_stats.withColumn("slope", F.explode_outer("slopes"))
        .groupBy(*SERIES_KEYS, "row_count")
        .agg(
            F.count("slope").alias("pairs"),
            increases.alias("rises"),
            decreases.alias("falls"),
            F.median("slope").alias("yearly_change"),
            F.try_divide(increases - decreases, F.sqrt(F.first("variance"))).alias(
                "z_score"
            ),
        )
    )


def _pairwise_slopes(observations_col: str) -> Column:
    def compute_slopes_from(earlier: Column) -> Column:
        return F.transform(
            F.filter(observations_col, lambda later: later["year"] > earlier["year"]),
            lambda later: (later["count"] - earlier["count"])
            / (later["year"] - earlier["year"]),
        )

    return F.flatten(F.transform(observations_col, compute_slopes_from))


def _mann_kendall_variance_times_18(observations_col: str) -> Column:
    """Compute ``n(n-1)(2n+5)`` minus the tie correction, accumulated per observation.

    The correction is ``t(t-1)(2t+5)`` for each group of ``t`` equal counts.
    """

    def variance_term(group_size: Column) -> Column:
        return (group_size - 1).cast("bigint") * (2 * group_size + 5)

    def accumulate(acc: Column, obs: Column) -> Column:
        tie_count = F.size(
            F.filter(observations_col, lambda other: other["count"] == obs["count"])
        )
        return acc + variance_term(F.size(observations_col)) - variance_term(tie_count)

    return F.aggregate(observations_col, F.lit(0).cast("bigint"), accumulate)
