"""Test upserts on small inputs with explicit expected results."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.session import configured, get_query_plan
from wardwatch.operators.merge import upsert, compute_upsert_changes, upsert_for_write
from wardwatch.settings import ROWS_PER_FILE

KEY, ORDER = ["key"], ["sent"]
TARGET_ROWS = [(1, "a"), (2, "b"), (2, "other b"), (None, "n")]


def create_target_df(spark, rows=TARGET_ROWS):
    return spark.createDataFrame(rows, "key int, value string")


def create_source_df(spark, rows):
    return spark.createDataFrame(rows, "key int, value string, sent bigint")


def values(merged_df) -> list:
    return merged_df.select("key", "value").collect()


@pytest.mark.parametrize(
    ("sent", "expected"),
    [
        ([], TARGET_ROWS),
        (
            [(2, "B", 1), (3, "c", 2)],
            [(1, "a"), (2, "B"), (2, "B"), (None, "n"), (3, "c")],
        ),
        (
            [(9, "last", 3), (8, "y", 1), (9, "z", 2)],
            [*TARGET_ROWS, (8, "y"), (9, "last")],
        ),
        ([(None, "n", 1), (None, "n", 2)], [*TARGET_ROWS, (None, "n"), (None, "n")]),
        ([(1, "A", 1), (1, None, 2)], [(1, None), *TARGET_ROWS[1:]]),
    ],
    ids=[
        "nothing",
        "update and insert",
        "last wins",
        "null keys append",
        "nulls overwrite",
    ],
)
def test_upsert(spark, sent, expected):
    assert_same_rows(
        values(
            upsert(create_target_df(spark), create_source_df(spark, sent), KEY, ORDER)
        ),
        expected,
    )


def test_late_arriving_row_does_not_overwrite_newer_row(spark):
    merged_df = create_target_df(spark, [(1, "a"), (2, "b")])
    for batch in (
        [(1, "newer", 5), (3, "newer", 6)],
        [(1, "x", 1), (2, "B", 2), (3, "x", 3)],
    ):
        merged_df = upsert(merged_df, create_source_df(spark, batch), KEY, ORDER)
    assert_same_rows(values(merged_df), [(1, "newer"), (2, "B"), (3, "newer")])


def test_large_upsert_partitions_target_rows_for_write_in_one_shuffle(
    spark, as_if_huge
):
    hot_key_rows = [(0, f"hot {n}") for n in range(300)]
    other_rows = [(n, "old") for n in range(1, 600)]
    source_df = create_source_df(
        spark, [(n, "new", n) for n in range(0, 900, 2)] + [(None, "m", 1)]
    )
    target_df = create_target_df(spark, [*hot_key_rows, *other_rows, (None, "n")])
    partition_label = F.expr("coalesce(string(key % 3), 'none')")
    with configured(spark, {ROWS_PER_FILE.key: 50}):
        inserted_df, updated_df = upsert_for_write(
            target_df, source_df, KEY, ORDER, partition_label
        )

    assert_same_rows(
        inserted_df.union(updated_df).collect(),
        upsert(target_df, source_df, KEY, ORDER).collect(),
    )
    assert len(re.findall(r"\) Exchange", get_query_plan(updated_df))) == 1
    task_labels_df = updated_df.select(
        F.spark_partition_id().alias("task"), partition_label.alias("label")
    )
    task_stats = (
        task_labels_df.groupBy("task")
        .agg(F.count("*"), F.count_distinct("label"))
        .collect()
    )
    assert all(
        row_count < 150 and label_count == 1 for _, row_count, label_count in task_stats
    )


def test_large_upsert_matches_double_keys_with_join_semantics(spark, as_if_huge):
    nan = float("nan")
    target_df = spark.createDataFrame(
        [(-0.0, "a"), (nan, "b")], "key double, value string"
    )
    source_df = spark.createDataFrame(
        [(0.0, "A", 1), (nan, "B", 2)], ["key", "value", "sent"]
    )
    inserted_df, updated_df = upsert_for_write(
        target_df, source_df, KEY, ORDER, F.lit("all")
    )
    assert inserted_df.isEmpty() and sorted(
        row.value for row in updated_df.collect()
    ) == ["A", "B"]


def test_changes_contain_only_updated_and_inserted_rows(spark):
    source_df = create_source_df(spark, [(2, "B", 1), (3, "c", 2), (None, "m", 3)])
    assert_same_rows(
        compute_upsert_changes(
            create_target_df(spark), source_df, KEY, ORDER
        ).collect(),
        [
            (2, "b", -1),
            (2, "other b", -1),
            (2, "B", 1),
            (2, "B", 1),
            (3, "c", 1),
            (None, "m", 1),
        ],
    )
