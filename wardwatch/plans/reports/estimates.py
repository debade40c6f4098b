"""Reports that use fixed-size sketches where exact aggregation would shuffle most of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.dates import season_of, seconds_between
from wardwatch.functions.logic import all_not_null
from wardwatch.functions.text import normalize_address

# 2^14 registers give a standard error of 0.8%, so an error of 5% is six standard errors away.
ADDRESS_SKETCH_BITS = 14
# Limits a percentile's rank error to 1/1000 of the group size.
PERCENTILE_ACCURACY = 1000


def yearly_address_sketches(requests: DataFrame) -> DataFrame:
    """Per neighborhood and year, the requests and a HyperLogLog sketch of their addresses."""
    return (
        requests.withColumn("address", normalize_address("incident_address_1"))
        .filter(all_not_null(["address", "case_created_date"]))
        .groupBy("neighborhood", F.year("case_created_date").alias("created_year"))
        .agg(
            F.count("*").alias("requests"),
            F.hll_sketch_agg("address", ADDRESS_SKETCH_BITS).alias("sketch"),
        )
    )


def distinct_addresses(sketches: DataFrame) -> DataFrame:
    """Estimated addresses per neighborhood and year, and under a null year for all years."""
    group_cols = ["neighborhood", "created_year"]
    return sketches.groupingSets([group_cols, ["neighborhood"]], *group_cols).agg(
        F.sum("requests").alias("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("addresses"),
    )


def response_hour_percentiles(requests: DataFrame) -> DataFrame:
    """The estimated median and tail of response hours, by season of logging and neighborhood."""
    percentiles = (50, 90, 99)
    seconds = seconds_between(F.col("case_created_dttm"), F.col("case_closed_dttm"))
    estimates = F.percentile_approx(
        seconds.cast("double") / 3600,
        [percent / 100 for percent in percentiles],
        PERCENTILE_ACCURACY,
    )
    return (
        requests.filter(all_not_null(["case_created_dttm", "case_closed_dttm"]))
        .groupBy(season_of("case_created_date").alias("season"), "neighborhood")
        .agg(
            F.count("*").alias("closed_requests"),
            *(
                estimates[i].alias(f"p{percent}_hours")
                for i, percent in enumerate(percentiles)
            ),
        )
    )


def frequent_case_summaries(
    requests: DataFrame, inverse_support: int = 200
) -> DataFrame:
    """Return summaries that make up at least ``1 / inverse_support`` of all non-null summaries.

    The first scan finds candidates using a fixed number of counters, with no false negatives. The
    second counts only those candidates, so the long tail of rare values is never shuffled.
    """
    summaries = requests.select("case_summary").filter(
        F.col("case_summary").isNotNull()
    )
    (candidates,) = summaries.freqItems(
        ["case_summary"], support=0.5 / inverse_support
    ).first()
    summary = F.col("case_summary")
    # Group non-candidates under null so the group counts still sum to the total.
    return (
        summaries.groupBy(
            F.when(summary.isin(candidates), summary).alias("case_summary")
        )
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", F.sum("estimated_rows").over(Window.partitionBy()))
        .filter(
            summary.isNotNull()
            & (F.col("estimated_rows") * inverse_support >= F.col("total_rows"))
        )
    )
