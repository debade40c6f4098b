"""Schemas, merge keys and load rules for the two target tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()

# Sort columns that define the arrival order of incoming rows, most significant first.
LOAD_ORDER = ("load_id", "row_id")
FILE_ORDER = ("file_id", "record_no")


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the maximum length of a text column, in characters."""

    name: str
    type: DataType
    width: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """Load and merge configuration for a target table.

    Attributes:
        name: target table name.
        source: short label for the table in results that combine both tables.
        staged_name: staging table of typed rows to merge into the target.
        archive_name: archive table of CSV extracts, with one row per record.
        fields: column definitions, in CSV extract order.
        key: merge key columns used to match incoming rows to existing rows.
        month_column: key column used to organize the table's data by month.
        quoted_empty_is_null: columns in which the CSV field ``""`` is read as null.
        required: non-nullable columns.
    """

    name: str
    source: str
    staged_name: str
    archive_name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    month_column: str
    quoted_empty_is_null: tuple[str, ...]
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def most_line_breaks(self) -> int:
        """Upper bound on line breaks in a valid CSV record: the total width of its text columns."""
        return sum(field.width or 0 for field in self.fields)

    def schema(self, *id_columns: str) -> StructType:
        """Return the table schema with ``id_columns`` prepended as bigint columns."""
        id_fields = [StructField(name, LongType()) for name in id_columns]
        return StructType(
            id_fields + [StructField(field.name, field.type) for field in self.fields]
        )


REQUESTS = TableSpec(
    name="service_requests",
    source="requests",
    staged_name="staged_requests",
    archive_name="request_csv",
    fields=(
        Field("case_summary", TEXT, 512),
        Field("case_status", TEXT, 64),
        Field("case_source", TEXT, 64),
        Field("case_created_date", TIMESTAMP),
        Field("case_created_dttm", TIMESTAMP),
        Field("case_closed_date", TIMESTAMP),
        Field("case_closed_dttm", TIMESTAMP),
        Field("first_call_resolution", TEXT, 3),
        Field("customer_zip_code", TEXT, 12),
        Field("incident_address_1", TEXT, 256),
        Field("incident_address_2", TEXT, 256),
        Field("incident_intersection_1", TEXT, 256),
        Field("incident_intersection_2", TEXT, 256),
        Field("incident_zip_code", TEXT, 12),
        Field("longitude", DOUBLE),
        Field("latitude", DOUBLE),
        Field("agency", TEXT, 64),
        Field("division", TEXT, 128),
        Field("major_area", TEXT, 128),
        Field("type", TEXT, 64),
        Field("topic", TEXT, 128),
        Field("council_district", TEXT, 12),
        Field("police_district", TEXT, 12),
        Field("neighborhood", TEXT, 128),
    ),
    key=("case_summary", "case_created_dttm"),
    month_column="case_created_dttm",
    quoted_empty_is_null=(
        "case_created_date",
        "case_created_dttm",
        "case_closed_date",
        "case_closed_dttm",
        "longitude",
        "latitude",
        "neighborhood",
    ),
)

ACCIDENTS = TableSpec(
    name="traffic_accidents",
    source="accidents",
    staged_name="staged_accidents",
    archive_name="accident_csv",
    fields=(
        Field("incident_id", DOUBLE),
        Field("offense_id", DOUBLE),
        Field("offense_code", INT),
        Field("offense_code_extension", INT),
        Field("offense_type_id", TEXT, 64),
        Field("offense_category_id", TEXT, 64),
        Field("first_occurrence_date", TIMESTAMP),
        Field("last_occurrence_date", TIMESTAMP),
        Field("reported_date", TIMESTAMP),
        Field("incident_address", TEXT, 256),
        Field("geo_x", DOUBLE),
        Field("geo_y", DOUBLE),
        Field("geo_lon", DOUBLE),
        Field("geo_lat", DOUBLE),
        Field("district_id", INT),
        Field("precinct_id", INT),
        Field("neighborhood_id", TEXT, 128),
        Field("bicycle_ind", INT),
        Field("pedestrian_ind", INT),
    ),
    key=("incident_id", "reported_date", "offense_type_id"),
    month_column="reported_date",
    quoted_empty_is_null=(
        "first_occurrence_date",
        "last_occurrence_date",
        "reported_date",
        "geo_lon",
        "geo_lat",
    ),
    required=("incident_id",),
)

TABLES = (REQUESTS, ACCIDENTS)
