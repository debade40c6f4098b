"""Assemble records from CSV files of any size whose lines were read in input splits.

The first pass collects each split's line count and its few boundary lines. The second parses
records in the task that reads them. Only boundary lines are shuffled, and the result does not
depend on how the files are split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardwatch.operators.joins import lookup_join
from wardwatch.sources.cutting import Split, parse_records
from wardwatch.sources.scratch import materialize

ROWS_PER_BATCH = 10_000


def assemble_records(
    lines: DataFrame, file_ids: DataFrame, most_line_breaks: int
) -> DataFrame:
    """Return ``file_id``, ``record_no`` and ``record_text`` for every non-header record.

    Each input row has a ``line``, its ``extract``, and the ``path``, ``offset`` and ``length`` of
    its split. ``file_ids`` maps each requested ``extract`` to its ``file_id``. ``record_no`` is the
    zero-based line number in the extract where the record starts. If a file's header ends in a
    carriage return, all of its records are assumed to use CRLF line endings.
    """

    def parse_interior_records(meta: dict, rows: Iterator[tuple]) -> Iterator[tuple]:
        split = Split(
            enumerate(map(itemgetter(0), rows)), most_line_breaks, meta["offset"] == 0
        )
        return ((meta["split"], line_no, text) for line_no, text in split.records())

    def parse_boundary_records(meta: dict, rows: Iterator[tuple]) -> Iterator[tuple]:
        for line_no, text in parse_records(rows, most_line_breaks):
            yield meta["file_id"], meta["header_line"], meta["crlf"], line_no, text

    lines = lines.withColumns(
        {
            "split": F.xxhash64("path", "offset", "length"),
            "line": F.col("line").cast("binary"),
        }
    )
    summaries = _summaries(lines, most_line_breaks)
    splits = materialize(
        _add_preceding_context(summaries.join(file_ids, "extract", "left"))
    )
    file_cols = ["file_id", "header_line", "crlf"]

    # The text is scanned twice. If the splits differ between scans, fail rather than drop lines.
    start_line = F.coalesce(
        "lines_before", F.raise_error("An extract's splits changed while reading")
    )
    parsed_df = _map_consecutive_groups(
        lines.select("split", "offset", "line"),
        ["line"],
        parse_interior_records,
        "split bigint, line_no bigint, record binary",
    )
    interior_df = lookup_join(
        parsed_df, splits.select("split", "lines_before", *file_cols), ["split"], "left"
    )
    boundary_df = _map_consecutive_groups(
        _get_boundary_lines(splits, file_cols)
        .repartition("seam")
        .sortWithinPartitions("seam", "line_no"),
        ["line_no", "line"],
        parse_boundary_records,
        "file_id bigint, header_line bigint, crlf boolean, record_no bigint, record binary",
    )
    record = F.col("record").cast("string")
    text = F.when(F.col("crlf"), F.regexp_replace(record, r"\r\z", "")).otherwise(
        record
    )
    # Use a single predicate so that the split check is not skipped for rows with a null file_id.
    file_id = F.when(F.col("record_no") != F.col("header_line"), F.col("file_id"))
    return (
        interior_df.select(
            *file_cols, (start_line + F.col("line_no")).alias("record_no"), "record"
        )
        .union(boundary_df)
        .where(file_id.isNotNull())
        .select("file_id", "record_no", text.alias("record_text"))
    )


def _summaries(lines: DataFrame, most_line_breaks: int) -> DataFrame:
    """Return one row per split with its line count and ``head`` and ``tail`` boundary lines."""

    def summarize_split(meta: dict, rows: Iterator[tuple]) -> Iterator[tuple]:
        split = Split(
            enumerate(map(itemgetter(0), rows)), most_line_breaks, meta["offset"] == 0
        )
        first_record_end = next(
            (text for _, text in split.head if text.count(b'"') % 2), None
        )
        line_count = len(split.head)
        for line_no, text in split.records():
            first_record_end = text if first_record_end is None else first_record_end
            line_count = line_no + text.count(b"\n") + 1
        ends_in_cr = (
            None if first_record_end is None else first_record_end.endswith(b"\r")
        )
        line_count += len(split.tail)
        yield *meta.values(), line_count, split.settled, ends_in_cr, split.head, split.tail

    boundary_type = "array<struct<line_no: bigint, line: binary>>"
    return _map_consecutive_groups(
        lines.select("split", "extract", "path", "offset", "line"),
        ["line"],
        summarize_split,
        "split bigint, extract string, path string, offset bigint, lines bigint, settled boolean, "
        f"ends_in_cr boolean, head {boundary_type}, tail {boundary_type}",
    )


def _add_preceding_context(splits: DataFrame) -> DataFrame:
    """Add each split's line offset, header line, CRLF flag and running ``settled`` count."""
    extract_window = Window.partitionBy("extract").orderBy(
        F.length("path"), "path", "offset"
    )
    file_window = Window.partitionBy("extract", "path").orderBy("offset")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return splits.withColumn(
        "lines_before", F.sum("lines").over(extract_window) - F.col("lines")
    ).withColumns(
        {
            "header_line": F.first("lines_before").over(file_window),
            "crlf": F.first("ends_in_cr", ignorenulls=True).over(full_file_window),
            "settled_so_far": F.count_if("settled").over(file_window),
        }
    )


def _get_boundary_lines(splits: DataFrame, columns: list[str]) -> DataFrame:
    """Return the boundary lines, with a ``seam`` key grouping those to be parsed together.

    A group contains the tail of a ``settled`` split (one with a known record boundary) and the
    heads of the following splits, up to and including the next ``settled`` one.
    """
    tail_group = F.col("settled_so_far")
    head_group = tail_group - F.col("settled").cast("int")
    stacked = F.stack(F.lit(2), head_group, "head", tail_group, "tail").alias(
        "seam_no", "loose"
    )
    boundary_df = splits.select("path", *columns, "lines_before", stacked).select(
        F.xxhash64("path", "seam_no").alias("seam"),
        *columns,
        "lines_before",
        F.inline("loose"),
    )
    extract_line_no = F.col("lines_before") + F.col("line_no")
    return boundary_df.withColumn("line_no", extract_line_no).drop("lines_before")


def _map_consecutive_groups(
    rows: DataFrame,
    value_cols: list[str],
    func: Callable[[dict, Iterator[tuple]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` lazily to each group of consecutive rows with the same first column value.

    ``func`` receives a dict of the group's other columns and an iterator of ``value_cols`` tuples.
    """
    key_cols = [name for name in rows.columns if name not in value_cols]
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def slice_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, pa.RecordBatch]]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch[0]).run_ends.to_pylist()
            for start, end in zip([0, *run_ends], run_ends):
                yield {name: batch[name][start].as_py() for name in key_cols}, batch[
                    start:end
                ]

    def map_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, group in groupby(slice_by_key(batches), key=itemgetter(0)):
            chunks = (
                zip(*(batch[name].to_pylist() for name in value_cols))
                for _, batch in group
            )
            yield from func(key, chain.from_iterable(chunks))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = map_groups(batches)
        while batch_rows := list(islice(output_rows, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    return rows.mapInArrow(map_batches, schema)
