"""Accident and request volumes side by side, over time and by neighborhood."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.cases import is_open, response_days
from wardwatch.functions.text import neighborhood_key
from wardwatch.operators.ranking import with_count_rank
from wardwatch.schemas import ACCIDENTS, REQUESTS
from wardwatch.sources.scratch import materialize

SOURCES = (ACCIDENTS.source, REQUESTS.source)


def union_dated_rows(requests: DataFrame, accidents: DataFrame) -> DataFrame:
    """Union the rows with non-null dates from both tables or streams.

    The ``accidents`` and ``requests`` columns are 0/1 indicators of each row's source.
    """

    def project_source(
        df: DataFrame, name_col: str, date_col: str, source: str
    ) -> DataFrame:
        return df.filter(F.col(date_col).isNotNull()).select(
            F.col(name_col).alias("name"),
            F.to_date(date_col).alias("calendar_date"),
            *(F.lit(int(column == source)).alias(column) for column in SOURCES),
        )

    return project_source(
        accidents, "neighborhood_id", "reported_date", ACCIDENTS.source
    ).union(
        project_source(requests, "neighborhood", "case_created_date", REQUESTS.source)
    )


def sum_by_source() -> list[Column]:
    return [F.sum(source).alias(source) for source in SOURCES]


def daily_volume_trend(requests: DataFrame, accidents: DataFrame) -> DataFrame:
    """Return citywide daily counts with seven-day moving averages, treating missing days as 0."""
    counts = (
        union_dated_rows(requests, accidents)
        .groupBy("calendar_date")
        .agg(*sum_by_source())
    )
    # A single-partition window is safe here: there is only one row per calendar date.
    window = Window.orderBy(F.unix_date("calendar_date")).rangeBetween(-6, 0)
    return counts.withColumns(
        {f"{source}_7d": F.sum(source).over(window) / 7 for source in SOURCES}
    )


def volume_spike_days(
    requests: DataFrame,
    accidents: DataFrame,
    lookback_days: int = 28,
    factor: int = 3,
    min_rows: int = 5,
) -> DataFrame:
    """Dates on which a neighborhood had ``factor`` times its daily mean of the days before."""
    counts = (
        _count_by_neighborhood_date(requests, accidents)
        .unpivot(
            ["neighborhood_key", "calendar_date"], list(SOURCES), "source", "row_count"
        )
        .filter(F.col("row_count") > 0)
    )
    lookback = (
        Window.partitionBy("source", "neighborhood_key")
        .orderBy(F.unix_date("calendar_date"))
        .rangeBetween(-lookback_days, -1)
    )
    row_count = F.col("row_count")
    return (
        counts.withColumn(
            "prior_rows", F.coalesce(F.sum(row_count).over(lookback), F.lit(0))
        )
        .filter(
            (row_count >= min_rows)
            & (lookback_days * row_count >= factor * F.col("prior_rows"))
        )
        .select(
            "source", "neighborhood_key", "calendar_date", "row_count", "prior_rows"
        )
    )


def daily_volume_correlation(requests: DataFrame, accidents: DataFrame) -> DataFrame:
    """Per neighborhood, the Pearson correlation of daily accidents and daily requests.

    It covers every day from the first to the last date of both tables. Days without rows add
    nothing to the sums, so they need no rows here. The sums are exact, which tells a constant
    series, whose correlation is null, from one that merely varies little.
    """
    x, y = (F.col(source).cast("decimal(18,0)") for source in SOURCES)
    sums = materialize(
        _count_by_neighborhood_date(requests, accidents)
        .groupBy("neighborhood_key")
        .agg(
            *sum_by_source(),
            F.sum(x * x).alias("xx"),
            F.sum(y * y).alias("yy"),
            F.sum(x * y).alias("xy"),
            F.min("calendar_date").alias("first"),
            F.max("calendar_date").alias("last"),
        )
    )
    num_days = sums.agg(
        (F.datediff(F.max("last"), F.min("first")) + 1).cast("bigint")
    ).scalar()

    def scaled_cov(product_sum_col: str, left_sum: Column, right_sum: Column) -> Column:
        return (F.col("days") * F.col(product_sum_col) - left_sum * right_sum).cast(
            "double"
        )

    correlation = F.try_divide(
        scaled_cov("xy", x, y), F.sqrt(scaled_cov("xx", x, x) * scaled_cov("yy", y, y))
    )
    return (
        sums.filter((x > 0) & (y > 0))
        .withColumn("days", num_days)
        .select("neighborhood_key", "days", *SOURCES, correlation.alias("correlation"))
    )


def neighborhood_scorecard(requests: DataFrame, accidents: DataFrame) -> DataFrame:
    """Accident and request figures per neighborhood, spellings pooled, ranked by accidents."""
    accident_metrics = accidents.groupBy(F.col("neighborhood_id").alias("name")).agg(
        F.count("*").alias("accidents"),
        F.count_if(F.col("bicycle_ind") > 0).alias("bicycle_accidents"),
        F.count_if(F.col("pedestrian_ind") > 0).alias("pedestrian_accidents"),
    )
    request_metrics = requests.groupBy(F.col("neighborhood").alias("name")).agg(
        F.count("*").alias("requests"),
        F.count_if(is_open()).alias("open_requests"),
        F.count(response_days()).alias("closed"),
        F.sum(response_days()).alias("days"),
    )
    count_cols = [
        "accidents",
        "bicycle_accidents",
        "pedestrian_accidents",
        "requests",
        "open_requests",
    ]
    combined_metrics = materialize(
        accident_metrics.unionByName(request_metrics, allowMissingColumns=True)
        .filter(F.col("name").isNotNull())
        .groupBy(neighborhood_key("name").alias("neighborhood_key"))
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols),
            F.try_divide(F.sum("days"), F.sum("closed")).alias("average_response_time"),
        )
    )
    return with_count_rank(combined_metrics, "accidents", "accident_rank").select(
        "neighborhood_key", "accident_rank", *count_cols, "average_response_time"
    )


def _count_by_neighborhood_date(requests: DataFrame, accidents: DataFrame) -> DataFrame:
    """Counts per neighborhood key and date. Names are normalized after a first aggregation."""
    return (
        union_dated_rows(requests, accidents)
        .filter(F.col("name").isNotNull())
        .groupBy("name", "calendar_date")
        .agg(*sum_by_source())
        .groupBy(neighborhood_key("name").alias("neighborhood_key"), "calendar_date")
        .agg(*sum_by_source())
    )
