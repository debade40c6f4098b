"""Discover and read CSV extracts in a landing zone.

An extract is a top-level entry in the landing zone: a file or a folder of files. The digits in its
name, if any, form the delivery sequence number, so ``requests-2025-1-3.csv`` is number 20250103.
Higher numbers are later deliveries. The first record of every file is a header.

Quoted fields may contain line breaks, which forces Spark's CSV reader to use one task per file.
This module instead reads files as splittable text and then reassembles multiline records.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.csv_fields import has_valid_quoting
from wardwatch.operators.parallel import repartition_without_coalescing
from wardwatch.schemas import TableSpec
from wardwatch.sources.folders import Folder, escape_glob_path
from wardwatch.sources.records import assemble_records

LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
RECORDS_PER_PART = 100_000
_SCHEME_AND_HOST = r"^[^/]*(//[^/]*)?"


@dataclass(frozen=True)
class Extract:
    """A landing zone entry. ``signature`` changes whenever one of its files is written."""

    name: str
    signature: int

    @property
    def number(self) -> int | None:
        """Sequence number from the name's stem. Digit groups after the first are padded to two."""
        stem = self.name.partition(".")[0]
        first, *rest = re.findall("[0-9]+", stem) or [""]
        digits = first + "".join(group.zfill(2) for group in rest)
        if not digits or int(digits) >= 2**63:
            return None
        return -int(digits) if f"=-{first}" in stem else int(digits)


class LandingZone:
    """A folder that receives incoming extracts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._folder = folder = Folder(spark, path)
        if not folder.exists():
            raise FileNotFoundError(f"No landing folder at {path}")
        self._depth = (
            re.sub(_SCHEME_AND_HOST, "", folder.uri()).rstrip("/").count("/") + 1
        )

    def extracts(self, pattern: str = "*") -> list[Extract]:
        """List the current extracts whose names match the glob pattern, without opening files."""
        names = [name for name in self._folder.names() if fnmatchcase(name, pattern)]
        if not names:
            return []
        paths = [escape_glob_path(self.path)] if pattern == "*" else self._paths(names)
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        return collect_extracts(reader.load(paths).select(*self._file_columns()))

    def lines(self, names: list[str]) -> DataFrame:
        """Read the lines of the named extracts, with their file and split metadata."""
        return self._with_split(
            self.spark.read.options(**LINE_OPTIONS).text(self._paths(names))
        )

    def stream_lines(self) -> DataFrame:
        """Stream the lines of incoming extracts. Move an extract in only when it is complete.

        Each micro-batch reads all available files, so an extract is always validated as a whole.
        """
        reader = self.spark.readStream.options(**LINE_OPTIONS, maxFileAge="36500d")
        return self._with_split(reader.text(self.path))

    def _paths(self, names: list[str]) -> list[str]:
        return [escape_glob_path(f"{self.path}/{name}") for name in names]

    def _file_columns(self) -> list[Column]:
        path = F.col("_metadata.file_path")
        entry = F.split(F.regexp_replace(path, _SCHEME_AND_HOST, ""), "/")[self._depth]
        signature = F.xxhash64(
            *(f"_metadata.file_{attr}" for attr in ("size", "modification_time"))
        )
        name = F.url_decode(F.replace(entry, F.lit("+"), F.lit("%2B")))
        return [name.alias("extract"), path.alias("path"), signature.alias("written")]

    def _with_split(self, text_df: DataFrame) -> DataFrame:
        return text_df.select(
            *self._file_columns(),
            F.col("_metadata.file_block_start").alias("offset"),
            F.col("_metadata.file_block_length").alias("length"),
            F.col("value").alias("line"),
        )


def collect_extracts(files: DataFrame) -> list[Extract]:
    """Collect the distinct extracts from the files or lines of a :class:`LandingZone`."""
    signatures = files.groupBy("extract").agg(
        F.xxhash64(F.sort_array(F.collect_set("written")))
    )
    return [Extract(*row) for row in sorted(signatures.collect())]


def read_records(
    lines: DataFrame, file_ids: Mapping[str, int], spec: TableSpec
) -> DataFrame:
    """Return ``file_id``, ``record_no`` and ``record_text`` for the extracts in ``file_ids``."""
    schema = pa.schema({"extract": pa.string(), "file_id": pa.int64()})
    arrow_table = pa.table([list(file_ids), list(file_ids.values())], schema=schema)
    file_ids_df = lines.sparkSession.createDataFrame(arrow_table)
    return assemble_records(lines, file_ids_df, spec.most_line_breaks)


def unpack_archive(archive: DataFrame, spec: TableSpec, landing_path: str) -> None:
    """Write archived records as CSV extracts to a landing zone that does not exist yet.

    Large extracts are split into parts and written in parallel. Records are written unchanged
    unless their end would be ambiguous: a malformed record with a line break or an unclosed quote
    is flattened to one line with one stray quote, so it is read back as one malformed record.
    """
    text = F.col("record_text")
    is_header = F.col("record_no") == 0
    flattened = F.concat(F.translate(text, '"\r\n', "'  "), F.lit(' "'))
    is_ambiguous = ~F.expr(has_valid_quoting("record_text")) & text.rlike(
        r'[\r\n]|(?:^|,)"(?:[^"]++|"")*+\z'
    )
    parts = archive.withColumns(
        {
            "part": F.expr(f"greatest(record_no, 0) div {RECORDS_PER_PART}"),
            "record_text": F.when(is_ambiguous, flattened).otherwise(text),
        }
    )
    header = F.coalesce(F.max(F.when(is_header, text)), F.lit(",".join(spec.columns)))
    headers = parts.groupBy("file_id", "part").agg(header.alias("record_text"))
    records = parts.filter(~is_header).unionByName(headers, allowMissingColumns=True)
    # Avoid coalescing partitions: creating a file has a fixed cost regardless of its size.
    (
        repartition_without_coalescing(records, "file_id", "part")
        .sortWithinPartitions("file_id", "part", F.asc_nulls_first("record_no"))
        .select("file_id", "part", "record_text")
        .write.partitionBy("file_id", "part")
        .text(landing_path, lineSep="\n")
    )
