"""Helpers for building small test tables from dictionaries. Omitted columns default to null."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from wardwatch.schemas import LOAD_ORDER, TABLES, TableSpec

ARCHIVE_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "record_no": pa.int64(), "record_text": pa.string()}
)
SCHEMAS = {
    name: schema
    for spec in TABLES
    for name, schema in (
        (spec.name, to_arrow_schema(spec.schema())),
        (spec.staged_name, to_arrow_schema(spec.schema(*LOAD_ORDER))),
        (spec.archive_name, ARCHIVE_SCHEMA),
    )
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def create_table_df(spark, table_name: str, rows: list[dict]):
    schema = from_arrow_schema(SCHEMAS[table_name], prefer_timestamp_ntz=True)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, SCHEMAS[table_name]), schema
    )


def write_parquet_file(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table_name]), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def format_csv_record(spec: TableSpec, **fields: str) -> str:
    """Join the fields verbatim into a CSV record. Omitted fields are empty and unquoted."""
    return ",".join(fields.get(name, "") for name in spec.columns)


def format_csv_field(value) -> str:
    if isinstance(value, str):
        needs_quotes = value == "" or any(char in value for char in ',"\r\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value
    if isinstance(value, datetime):
        return value.isoformat(" ", "seconds")
    return "" if value is None else repr(value)


def to_csv(spec: TableSpec, row: dict) -> str:
    return format_csv_record(
        spec, **{name: format_csv_field(value) for name, value in row.items()}
    )


def write_extract(path: Path, spec: TableSpec, rows: list[dict | str]) -> None:
    """Write a CSV file with a header. Rows passed as strings are written verbatim."""
    records = [row if isinstance(row, str) else to_csv(spec, row) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(f"{line}\n" for line in [",".join(spec.columns), *records]).encode()
    )
