"""Test ranks and quantiles against sorted reference values."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.session import get_query_plan
from wardwatch.operators.quantiles import cumulative_counts, median, percentile
from wardwatch.operators.ranking import latest_per_key, top_per_group, with_count_rank


@pytest.mark.parametrize("band_width", [None, 7])
def test_quantiles_are_exact(spark, band_width):
    rng = random.Random(5)
    group_sizes = {"one": 1, "two": 2, "hundred": 100, None: 37}
    groups = {
        name: sorted(rng.randint(-30, 30) for _ in range(n))
        for name, n in group_sizes.items()
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]

    df = spark.createDataFrame(rows, "name string, v int")
    counts_df = cumulative_counts(df, ["name"], F.col("v"), band_width)

    assert_same_rows(
        counts_df.groupBy("name").agg(median(), percentile(90)).collect(),
        [
            (
                name,
                float(statistics.median(values)),
                values[math.ceil(len(values) * 90 / 100) - 1],
            )
            for name, values in groups.items()
        ],
    )


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(10).selectExpr("nullif(id % 2, 0) AS g", "id")
    top_df = top_per_group(df, ["g"], [F.desc("id")], 2)
    assert "2, Partial" in get_query_plan(top_df)
    assert_same_rows(
        top_df.collect(), [(1, 9, 1), (1, 7, 2), (None, 8, 1), (None, 6, 2)]
    )


def test_latest_per_key_compares_order_columns_lexicographically(spark):
    rows = [("k", 1, 9, "old"), ("k", 2, 1, "mid"), ("k", 2, 2, None)]
    df = spark.createDataFrame(rows, "key string, load int, row int, value string")
    assert_same_rows(latest_per_key(df, ["key"], ["load", "row"]).collect(), rows[2:])


def test_tied_counts_share_a_rank_and_leave_a_gap(spark):
    counts_df = spark.createDataFrame([(5,), (9,), (5,), (0,)], "n bigint")
    ranked_df = with_count_rank(counts_df, "n", "rank")
    assert_same_rows(ranked_df.collect(), [(9, 1), (5, 2), (5, 2), (0, 4)])
