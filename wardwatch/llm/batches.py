"""Limit memory usage in Python workers, which are long-lived and share an executor with the JVM."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame

from wardwatch.sources.scratch import materialize

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = "4m"


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Run ``materialize`` with small Arrow batches, for DataFrames that process text in Python.

    Spark's default batches are sized for narrow rows and are copied several times in transit.
    A batch size already configured on the session takes precedence.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None):
        return materialize(df)
    conf.set(BATCH_BYTES_SETTING, TEXT_BATCH_BYTES)
    try:
        return materialize(df)
    finally:
        conf.unset(BATCH_BYTES_SETTING)


def release_freed_memory() -> None:
    """Release unused memory from the worker's memory pools to the OS."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@contextmanager
def system_allocator() -> Iterator[None]:
    """Temporarily use the system allocator so Arrow and NumPy reuse each other's freed memory."""
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        release_freed_memory()
