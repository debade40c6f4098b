"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the data directory.
All stages except the last preserve the input schema, including extra columns. Every stage accepts
nulls, duplicate rows and empty input; see the underlying operators for how these are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.names import unique_column_name
from wardwatch.llm import jobs
from wardwatch.llm.expressions import WORD_PATTERN
from wardwatch.llm.line_dedup import delete_repeated_lines
from wardwatch.llm.mixing import repeat_documents
from wardwatch.llm.quality import drop_rejected
from wardwatch.llm.simhash import drop_near_duplicates
from wardwatch.sources.scratch import leaves_only_its_result, materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected source."""
    return drop_rejected(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and passages, update ``n_chars``, and drop documents left empty."""
    deleted_lines_col = unique_column_name("deleted_lines", docs)
    is_unchanged = F.size(deleted_lines_col) == 0
    return (
        delete_repeated_lines(docs, name=deleted_lines_col)
        .filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .drop(deleted_lines_col)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source mix, emitting each document 0, 1 or 2 times with the same id."""
    return repeat_documents(docs, jobs.words_taken(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every piece of every row, including duplicate rows, to a training sequence."""
    return jobs.packing_manifest(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    return _run_stages(jobs.read_table(spark, sf_dir), sf_dir)


@leaves_only_its_result
def _run_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *upstream_stages, (_, last_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return last_stage(docs.sparkSession, docs, sf_dir)
