"""Input tables: Parquet files or folders named ``<table>.parquet`` in one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardwatch.schemas import ACCIDENTS, LOAD_ORDER, REQUESTS, TableSpec
from wardwatch.sources.folders import Folder
from wardwatch.sources.snapshots import SnapshotTable

ARCHIVE_SCHEMA = "file_id bigint, record_no bigint, record_text string"
BYTES_PER_BATCH = 256 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_stored(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a stored table. ``data_dir`` may also be a warehouse maintained by the merge jobs."""
    table = SnapshotTable(spark, f"{data_dir}/{spec.name}")
    if table.snapshot().version:
        return table.read().select(*spec.columns)
    return spark.read.schema(spec.schema()).parquet(table_path(data_dir, spec.name))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stored(spark, data_dir, REQUESTS)


def read_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stored(spark, data_dir, ACCIDENTS)


def read_staged(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the typed rows staged for merging, each with its ``load_id`` and ``row_id``."""
    path = table_path(data_dir, spec.staged_name)
    return spark.read.schema(spec.schema(*LOAD_ORDER)).parquet(path)


def read_archive(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read archived CSV extracts, one row per record. Record 0 of each file is its header."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(
        table_path(data_dir, spec.archive_name)
    )


def stream_stored(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the stored table as a stream, including files added to its folder later."""
    return _read_stream(spark, data_dir, spec.name, spec.schema())


def stream_staged(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the staged table as a stream, including files added to its folder later."""
    return _read_stream(spark, data_dir, spec.staged_name, spec.schema(*LOAD_ORDER))


def _read_stream(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    if not Folder(spark, table_path(data_dir, name)).exists():
        raise FileNotFoundError(
            f"There is no {table_path(data_dir, name)} to stream. Streams read files that are only "
            "ever added; a warehouse, whose merges rewrite files, cannot serve them."
        )
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    pattern = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    # By default a file is skipped if it is a week older than the newest one seen.
    return reader.option("maxFileAge", "36500d").parquet(pattern)
