"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table, unlike a cached one, outlives the executors that made it, cuts the lineage of
iterative jobs, and can be read back column by column.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from tempfile import TemporaryDirectory
from typing import Concatenate, ParamSpec

from pyspark.sql import DataFrame, SparkSession

from wardwatch.sources.folders import Folder, generate_unique_name

Options = ParamSpec("Options")

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions may leave it unconfigured."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _get_process_temp_folder().name


@cache
def _get_process_temp_folder() -> TemporaryDirectory:
    """Return the local fallback for the shared folder. It is deleted when Python exits."""
    return TemporaryDirectory(prefix="wardwatch-", ignore_cleanup_errors=True)


def resolve_work_folder(spark: SparkSession, work_dir: str | None) -> str:
    """Return the job's output folder: ``work_dir`` if set, otherwise a new shared path."""
    return work_dir or f"{get_shared_folder(spark)}/job-{generate_unique_name()}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write the rows to a scratch table and read it back, so they are computed only once."""
    return _materialize_to_parquet(
        rows, new_scratch_path(rows.sparkSession, "table"), partition_by
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    Use this around work that ends in a write. Tables created outside a scope are retained because
    a lazily evaluated DataFrame may still read them.
    """
    folder = Folder(spark, get_shared_folder(spark))
    with folder.temporary_entry() as name:
        token = _active_scope.set(f"{folder.path}/{name}")
        try:
            yield
        finally:
            _active_scope.reset(token)


def leaves_only_its_result(
    work: Callable[Concatenate[DataFrame, Options], DataFrame],
) -> Callable[Concatenate[DataFrame, Options], DataFrame]:
    """Decorate a transformation to materialize its result and delete its other scratch tables."""

    @wraps(work)
    def wrapper(
        rows: DataFrame, /, *args: Options.args, **kwargs: Options.kwargs
    ) -> DataFrame:
        path = new_scratch_path(rows.sparkSession, "table")
        with scratch_scope(rows.sparkSession):
            return _materialize_to_parquet(work(rows, *args, **kwargs), path)

    return wrapper


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active scratch scope, falling back to the shared folder."""
    return f"{_active_scope.get() or get_shared_folder(spark)}/{prefix}-{generate_unique_name()}"


def _materialize_to_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
