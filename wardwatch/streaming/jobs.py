"""Streaming job entry points that run against a directory of tables.

Each job processes all available files and returns the current state of its output. When rerun
with the same ``work_dir``, it resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardwatch.plans.loading.inputs import open_stored_table, sync_landing_dir
from wardwatch.schemas import ACCIDENTS, REQUESTS
from wardwatch.sources.scratch import resolve_work_folder
from wardwatch.sources.snapshots import read_published
from wardwatch.sources.tables import stream_staged, stream_stored
from wardwatch.streaming import figures, merges, pairs


def stream_accident_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate and upsert accident extracts as they arrive in a landing directory."""
    work_dir = resolve_work_folder(spark, work_dir)
    table = open_stored_table(spark, data_dir, ACCIDENTS, work_dir)
    landing_dir = sync_landing_dir(spark, data_dir, ACCIDENTS, work_dir)
    merges.merge_arriving_files(table, landing_dir).awaitTermination()
    table.lay_out()
    return table.rows()


def stream_request_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert streamed requests, keeping the latest version of each, and return the table."""
    table = open_stored_table(spark, data_dir, REQUESTS, work_dir)
    merges.merge_staged_rows(
        table, stream_staged(spark, data_dir, REQUESTS)
    ).awaitTermination()
    table.lay_out()
    return table.rows()


def stream_drop_resent_accidents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate streamed accidents, emitting each distinct version once."""
    output_path = f"{resolve_work_folder(spark, work_dir)}/accident_versions"
    staged_df = stream_staged(spark, data_dir, ACCIDENTS)
    merges.deduplicate_staged_rows(staged_df, ACCIDENTS, output_path).awaitTermination()
    return read_published(spark, output_path)


def stream_accidents_per_season_type(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update accident counts by season and offense type."""
    output_path = f"{resolve_work_folder(spark, work_dir)}/accidents_per_season_type"
    accidents_df = stream_stored(spark, data_dir, ACCIDENTS)
    figures.accidents_per_season_type(accidents_df, output_path).awaitTermination()
    return read_published(spark, output_path)


def stream_response_per_neighborhood(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Keep each neighborhood's open cases and mean response days current as cases change."""
    output_path = f"{resolve_work_folder(spark, work_dir)}/response_per_neighborhood"
    staged_df = stream_staged(spark, data_dir, REQUESTS)
    figures.response_per_neighborhood(staged_df, output_path).awaitTermination()
    return read_published(spark, output_path).drop("total_days")


def stream_daily_volume(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Keep each neighborhood's daily accidents and requests current, late reports included."""
    output_path = f"{resolve_work_folder(spark, work_dir)}/daily_volume"
    figures.daily_volume(
        *_read_source_streams(spark, data_dir), output_path
    ).awaitTermination()
    return read_published(spark, output_path)


def stream_accident_request_pairs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join streamed requests to accidents within 100 m in the preceding 24 hours."""
    output_path = f"{resolve_work_folder(spark, work_dir)}/accident_request_pairs"
    pairs.accident_request_pairs(
        *_read_source_streams(spark, data_dir), output_path
    ).awaitTermination()
    return read_published(spark, output_path)


def _read_source_streams(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stream_stored(spark, data_dir, REQUESTS), stream_stored(
        spark, data_dir, ACCIDENTS
    )
