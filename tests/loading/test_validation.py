"""Test parsing and validation of individual CSV records. The malformed records are synthetic."""

import pytest

from tests.support.rows import at, format_csv_record, create_table_df
from wardwatch.plans.loading import validation
from wardwatch.schemas import ACCIDENTS, REQUESTS


def validate_texts(spark, spec, texts) -> list:
    records = [
        {"file_id": 1, "record_no": n, "record_text": text}
        for n, text in enumerate(texts)
    ]
    validated_df = validation.validate_records(
        create_table_df(spark, spec.archive_name, records), spec
    )
    return sorted(validated_df.collect(), key=lambda row: row.record_no)


def validate_field_values(spark, spec, column: str, fields) -> list:
    texts = [
        format_csv_record(spec, **{"incident_id": "1", column: field})
        for field in fields
    ]
    return validate_texts(spark, spec, texts)


VALID_FIELD_CASES = [
    (
        REQUESTS,
        "case_summary",
        {
            "": None,
            '""': "",
            '""""': '"',
            " padded ": " padded ",
            '"a, ""b""\r\nc"': 'a, "b"\r\nc',
            "NULL": "NULL",
            "\\N": "\\N",
            '"ends in \\"': "ends in \\",
            "🚧" * 512: "🚧" * 512,
            '"' + '""' * 512 + '"': '"' * 512,
        },
    ),
    (REQUESTS, "neighborhood", {"": None, '""': None, '" "': " "}),
    (ACCIDENTS, "neighborhood_id", {"": None, '""': ""}),
    (ACCIDENTS, "district_id", {" +007 ": 7, '"-2147483648"': -(2**31), "": None}),
    (ACCIDENTS, "geo_lon", {".5": 0.5, "5.": 5.0, '" -1.5E+2 "': -150.0, '""': None}),
    (
        ACCIDENTS,
        "reported_date",
        {
            '""': None,
            " 2025-01-02 ": at("2025-01-02"),
            "2025-01-02 15:04:05": at("2025-01-02 15:04:05"),
            "2024-03-10T02:30:00": at("2024-03-10 02:30:00"),
            " 1/2/2025 ": at("2025-01-02"),
            "02/29/2024 5:04": at("2024-02-29 05:04:00"),
            "1/2/2025 12:04:05": at("2025-01-02 12:04:05"),
            "1/2/2025 3:04:05 PM": at("2025-01-02 15:04:05"),
            "12/12/2025 03:12:12 AM": at("2025-12-12 03:12:12"),
            "1/2/2025 12:04:05 AM": at("2025-01-02 00:04:05"),
            "1/2/2025 12:04:05 PM ": at("2025-01-02 12:04:05"),
        },
    ),
]

INVALID_FIELD_CASES = [
    (REQUESTS, "first_call_resolution", "too_long", ["True", "Yes ", '"a""bc"']),
    (ACCIDENTS, "incident_id", "missing_id", [""]),
    (ACCIDENTS, "incident_id", "number", ['""', " "]),
    (
        ACCIDENTS,
        "district_id",
        "number",
        ["3.0", "2147483648", "1e2", "- 1", '""', "٣", '"1\n"'],
    ),
    (
        ACCIDENTS,
        "geo_x",
        "number",
        ['""', ".", "NaN", "Infinity", "1e999", "1d", "0x1p3", "\t1"],
    ),
    (
        ACCIDENTS,
        "reported_date",
        "timestamp",
        [
            " ",
            "2025",
            "2025-1-2",
            "0000-01-01",
            "2025-02-30",
            "2025-01-02 15:04",
            "2025-01-02 24:00:00",
            "2025-01-02 23:59:60",
            "2025-01-02 15:04:05.5",
            "2025-01-02T15:04:05Z",
            "25/03/2025",
            "2/29/2025",
            "1/2/25",
            "1/2/2025 24:00",
            "1/2/2025 3:60",
            "1/2/2025 3:04 PM",
            "1/2/2025 13:04:05 PM",
        ],
    ),
]


@pytest.mark.parametrize(("spec", "column", "expected"), VALID_FIELD_CASES)
def test_parses_valid_fields(spark, spec, column, expected):
    results = validate_field_values(spark, spec, column, expected)
    assert [(row.reason, row[column]) for row in results] == [
        (None, v) for v in expected.values()
    ]


@pytest.mark.parametrize(("spec", "column", "reason", "fields"), INVALID_FIELD_CASES)
def test_rejects_invalid_fields(spark, spec, column, reason, fields):
    results = validate_field_values(spark, spec, column, fields)
    errors = {
        field: (row.reason, row.column_name) for field, row in zip(fields, results)
    }
    assert errors == dict.fromkeys(fields, (reason, column))


def test_error_precedence_is_quoting_then_field_count_then_leftmost_column(spark):
    valid_record = format_csv_record(ACCIDENTS, incident_id="1")
    expected = {
        'x,"open': ("quoting", None),
        valid_record + 'in"side': ("quoting", None),
        valid_record + '"1" ': ("quoting", None),
        valid_record + "\r": ("quoting", None),
        '"': ("quoting", None),
        "": ("field_count", None),
        "x" + valid_record + ",": ("field_count", None),
        format_csv_record(ACCIDENTS, geo_x="x"): ("missing_id", "incident_id"),
        format_csv_record(ACCIDENTS, incident_id="1", reported_date="x", geo_x="x"): (
            "timestamp",
            "reported_date",
        ),
    }
    results = validate_texts(spark, ACCIDENTS, expected)
    assert {
        row.record_text: (row.reason, row.column_name) for row in results
    } == expected


def test_large_record_is_validated_in_full(spark):
    field = '"' + 'a""' * 300_000
    results = validate_field_values(spark, REQUESTS, "topic", [field + '"', field])
    assert [row.reason for row in results] == ["too_long", "quoting"]


def test_drop_batches_above_max_in_list_size(spark):
    dropped_ids = range(2, validation.MAX_IN_LIST_SIZE + 10)
    remaining_df = validation.drop_batches(
        spark.range(dropped_ids.stop + 1), "id", dropped_ids
    )
    assert sorted(row.id for row in remaining_df.collect()) == [0, 1, dropped_ids.stop]
