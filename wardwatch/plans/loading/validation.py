"""Validate CSV records and accept or reject entire batches."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions import csv_fields
from wardwatch.functions.dates import month_label
from wardwatch.functions.logic import all_not_null, concat_matching_names
from wardwatch.operators.joins import lookup_join
from wardwatch.schemas import (
    DOUBLE,
    FILE_ORDER,
    INT,
    LOAD_ORDER,
    TEXT,
    TIMESTAMP,
    TableSpec,
)
from wardwatch.sources.extracts import read_records
from wardwatch.sources.scratch import materialize
from wardwatch.sources.snapshots import NULL_PARTITION

log = logging.getLogger(__name__)

FIELD_PARSERS = {
    INT: csv_fields.to_int,
    DOUBLE: csv_fields.to_double,
    TIMESTAMP: csv_fields.to_timestamp,
}
MAX_IN_LIST_SIZE = 1_000


@dataclass(frozen=True)
class ValidatedBatches:
    """Validation results for batches (files or loads), each accepted or rejected in full.

    Attributes:
        rows: the rows of the accepted batches.
        order: the batch ID column and the column that orders rows within a batch.
        accepted: a mapping from each accepted batch ID to its month partition labels.
        refused: the rejected batch IDs. Like ``accepted``, it is only as large as a file listing.
    """

    rows: DataFrame
    order: tuple[str, str]
    accepted: Mapping[int, Collection[str]]
    refused: frozenset[int]

    @property
    def months(self) -> set[str]:
        return set().union(*self.accepted.values())

    def without(self, applied_ids: Collection[int]) -> ValidatedBatches:
        """Return a copy that excludes the batches already merged."""
        skipped_ids = self.accepted.keys() & applied_ids
        pending_df = drop_batches(self.rows, self.order[0], skipped_ids)
        pending = {
            batch_id: self.accepted[batch_id]
            for batch_id in self.accepted.keys() - skipped_ids
        }
        return replace(self, rows=pending_df, accepted=pending)


class FileDigest(NamedTuple):
    """The record count and content digest of a file, excluding its header."""

    records: int = 0
    digest: int = 0


def validate_records(records_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse each ``record_text`` into the table's typed columns and flag invalid records.

    ``reason`` is null for a valid record. Otherwise it is a record-level error (``quoting`` or
    ``field_count``) or the error for the leftmost invalid column, named in ``column_name``
    (``number``, ``timestamp``, ``too_long`` or ``missing_id``). Only invalid records retain their
    raw text. Malformed input never raises an exception.
    """
    split_df = records_df.withColumn(
        "fields", F.expr(csv_fields.split_fields("record_text"))
    )
    parsed_df = split_df.selectExpr("*", *_parse_field_exprs(spec))
    return parsed_df.withColumn("fault", F.expr(_first_error_expr(spec))).selectExpr(
        *(name for name in records_df.columns if name != "record_text"),
        "fault.reason",
        "fault.column_name",
        "if(fault IS NULL, NULL, record_text) AS record_text",
        *spec.columns,
    )


def filter_valid_records(validated_df: DataFrame, spec: TableSpec) -> DataFrame:
    return validated_df.filter(F.col("reason").isNull()).select(
        *FILE_ORDER, *spec.columns
    )


def bad_records(validated_df: DataFrame) -> DataFrame:
    invalid_df = validated_df.filter(F.col("reason").isNotNull())
    return invalid_df.select(*FILE_ORDER, "reason", "column_name", "record_text")


def summarize_file_validation(
    validated_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return total and bad record counts and the first bad record per file, excluding headers."""
    is_record = F.col("record_no") != 0
    bad_record_no = F.when(is_record & F.col("reason").isNotNull(), F.col("record_no"))
    return (
        validated_df.withColumn("bad_record_no", bad_record_no)
        .groupBy("file_id")
        .agg(
            F.count_if(is_record).alias("records"),
            F.count("bad_record_no").alias("bad_records"),
            F.min("bad_record_no").alias("first_bad_record_no"),
            *extra_aggs,
        )
        .withColumn("accepted", F.col("bad_records") == 0)
    )


def validate_files(
    lines_df: DataFrame, file_ids: Mapping[str, int], spec: TableSpec
) -> tuple[ValidatedBatches, dict[int, FileDigest]]:
    """Parse the extracts in ``file_ids`` once and reject any file with an invalid record."""
    digest = F.xxhash64("record_no", "record_text")
    records_df = read_records(lines_df, file_ids, spec).withColumn("digest", digest)
    validated_df = materialize(validate_records(records_df, spec))
    summaries = summarize_file_validation(
        validated_df, F.bit_xor("digest").alias("digest"), _distinct_months_agg(spec)
    ).collect()

    file_names = {file_id: name for name, file_id in file_ids.items()}
    accepted = dict.fromkeys(file_names, ())
    file_digests = dict.fromkeys(file_names, FileDigest())
    for summary in sorted(summaries):
        file_digests[summary.file_id] = FileDigest(summary.records, summary.digest)
        if summary.accepted:
            accepted[summary.file_id] = summary.months
        else:
            del accepted[summary.file_id]
            log.warning(
                "%s: refused %s, with %d bad record(s), the first on line %d",
                spec.name,
                file_names[summary.file_id],
                summary.bad_records,
                summary.first_bad_record_no + 1,
            )
    rejected_ids = frozenset(file_names.keys() - accepted.keys())
    accepted_df = drop_batches(
        filter_valid_records(validated_df, spec), "file_id", rejected_ids
    )
    return (
        ValidatedBatches(accepted_df, FILE_ORDER, accepted, rejected_ids),
        file_digests,
    )


def validate_loads(staged_df: DataFrame, spec: TableSpec) -> ValidatedBatches:
    """Reject any staged load that has a null in a required column."""
    is_complete = F.every(all_not_null(spec.required)).alias("complete")
    loads = (
        staged_df.groupBy("load_id")
        .agg(is_complete, _distinct_months_agg(spec))
        .collect()
    )
    rejected_ids = frozenset(load.load_id for load in loads if not load.complete)
    accepted = {load.load_id: load.months for load in loads if load.complete}
    for load_id in sorted(rejected_ids):
        log.warning(
            "%s: refused load %d, which lacks a required value", spec.name, load_id
        )
    return ValidatedBatches(
        drop_batches(staged_df, "load_id", rejected_ids),
        LOAD_ORDER,
        accepted,
        rejected_ids,
    )


def split_by_key_completeness(
    staged_df: DataFrame, spec: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with complete keys and the rest, with null keys in ``missing_columns``."""
    missing_columns = concat_matching_names(
        {name: F.col(name).isNull() for name in spec.key}
    )
    null_key_df = staged_df.filter(~all_not_null(spec.key)).withColumn(
        "missing_columns", missing_columns
    )
    return staged_df.filter(all_not_null(spec.key)), null_key_df


def drop_batches(
    df: DataFrame, batch_id_col: str, batch_ids: Collection[int]
) -> DataFrame:
    """Drop rows whose ``batch_id_col`` value is in ``batch_ids``."""
    if not batch_ids:
        return df
    if len(batch_ids) <= MAX_IN_LIST_SIZE:
        return df.filter(~F.col(batch_id_col).isin(sorted(batch_ids)))
    batch_ids_df = df.sparkSession.createDataFrame(
        [(batch_id,) for batch_id in batch_ids], f"{batch_id_col} bigint"
    )
    return lookup_join(df, batch_ids_df, [batch_id_col], "left_anti")


def _distinct_months_agg(spec: TableSpec) -> Column:
    label = F.coalesce(month_label(spec.month_column), F.lit(NULL_PARTITION))
    return F.collect_set(label).alias("months")


def _parse_field_exprs(spec: TableSpec) -> Iterator[str]:
    """Yield SQL expressions that parse each column from ``fields``, or give null on failure."""
    for position, field in enumerate(spec.fields):
        text = csv_fields.unquote_field(f"get(fields, {position})")
        if field.type != TEXT:
            # The lambda unquotes each field only once. It also stops codegen from fusing all
            # columns into one method too large for the JVM to compile, which doubles the runtime.
            yield f"transform(array({text}), t -> {FIELD_PARSERS[field.type]('t')})[0] AS {field.name}"
        elif field.name in spec.quoted_empty_is_null:
            yield f"nullif({text}, '') AS {field.name}"
        else:
            yield f"{text} AS {field.name}"


def _first_error_expr(spec: TableSpec) -> str:
    checks = [
        ("fields IS NULL", "quoting", None),
        (f"size(fields) <> {len(spec.fields)}", "field_count", None),
    ]
    for position, field in enumerate(spec.fields):
        name = field.name
        if field.type == TEXT:
            checks.append((f"length({name}) > {field.width}", "too_long", name))
        else:
            null_literals = (
                """'', '""'""" if name in spec.quoted_empty_is_null else "''"
            )
            reason = "timestamp" if field.type == TIMESTAMP else "number"
            checks.append(
                (
                    f"{name} IS NULL AND fields[{position}] NOT IN ({null_literals})",
                    reason,
                    name,
                )
            )
        if name in spec.required:
            checks.append((f"{name} IS NULL", "missing_id", name))
    when_clauses = (
        f"WHEN {condition} THEN {_error_struct_expr(reason, name)}"
        for condition, reason, name in checks
    )
    return f"CASE {' '.join(when_clauses)} END"


def _error_struct_expr(reason: str, column_name: str | None) -> str:
    name_literal = f"'{column_name}'" if column_name else "NULL"
    return f"struct('{reason}' AS reason, {name_literal} AS column_name)"
