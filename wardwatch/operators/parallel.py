"""Helpers to increase parallelism for small jobs and small inputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``job`` on a few items, one thread each, so that small jobs share the cluster.

    Waits for all jobs to finish, then returns their results in order or raises the first error.
    """
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        # Each job gets its own copy of the caller's scratch scope, job group and scheduler pool.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def repartition_without_coalescing(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by ``columns`` with an explicit count, so AQE won't coalesce small partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *columns)
