"""Test row positions and running totals across range partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support.session import configured
from wardwatch.operators.running import with_position, with_total_before


@pytest.fixture(autouse=True)
def many_ranges(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_positions_are_consecutive_with_ties(spark):
    df = spark.range(500).selectExpr("id % 37 AS value", "'mine' AS _serial")
    indexed_rows = (
        with_position(df, [F.desc("value")], "position").orderBy("position").collect()
    )
    assert [row.position for row in indexed_rows] == list(range(500))
    assert [row.value for row in indexed_rows] == sorted(
        (n % 37 for n in range(500)), reverse=True
    )
    assert {row._serial for row in indexed_rows} == {"mine"}


def test_running_totals_accumulate_across_partitions(spark):
    amounts = random.Random(1).choices(range(9), k=400)
    df = spark.createDataFrame(list(enumerate(amounts)), "key int, amount bigint")
    totals = with_total_before(df, ["key"], "amount", "before").orderBy("key").collect()
    assert [row.before for row in totals] == list(accumulate(amounts[:-1], initial=0))


def test_empty_input_returns_no_rows(spark):
    assert with_position(spark.range(0), ["id"], "position").collect() == []
    assert with_total_before(spark.range(0), ["id"], "id", "before").collect() == []
