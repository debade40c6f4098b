"""Test parsing CSV files into records. The malformed files are synthetic."""

import gzip
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support.rows import format_csv_field, format_csv_record
from tests.support.session import configured
from wardwatch.plans.loading.validation import (
    summarize_file_validation,
    validate_records,
)
from wardwatch.schemas import REQUESTS
from wardwatch.sources import records as reading
from wardwatch.sources.cutting import Split, parse_records
from wardwatch.sources.extracts import (
    Extract,
    LandingZone,
    read_records,
    unpack_archive,
)
from wardwatch.sources.tables import read_archive


def read_request_records(spark, landing_dir):
    landing_zone = LandingZone(spark, str(landing_dir))
    file_ids = {extract.name: extract.number for extract in landing_zone.extracts()}
    return read_records(landing_zone.lines(list(file_ids)), file_ids, REQUESTS)


def records(spark, landing_dir) -> list[tuple]:
    return sorted(map(tuple, read_request_records(spark, landing_dir).collect()))


def override_max_partition_bytes(spark, max_bytes: int):
    return configured(spark, {"spark.sql.files.maxPartitionBytes": max_bytes})


def test_parsed_records_are_independent_of_split_boundaries():
    rng = random.Random(0)
    for _ in range(20_000):
        raw_lines = [
            b"".join(rng.choices([b'"', b",", b"a"], k=rng.randrange(4)))
            for _ in range(12)
        ]
        lines = list(enumerate(raw_lines))
        boundaries = sorted(rng.sample(range(1, 12), rng.randrange(8)))
        parsed, boundary_lines = [], []
        for start, end in zip([0, *boundaries], [*boundaries, 12]):
            split = Split(lines[start:end], 3, starts_a_record=start == 0)
            parsed += split.records()
            boundary_lines += split.head
            if split.settled:
                parsed = [*parsed, *parse_records(boundary_lines, 3)]
                boundary_lines = split.tail
        assert sorted([*parsed, *parse_records(boundary_lines, 3)]) == list(
            parse_records(lines, 3)
        )


@pytest.mark.parametrize(
    "split_bytes, header",
    [
        (37, '"a header that is longer than a split and has\ntwo lines",b'),
        (1 << 20, '"a\nb",c'),
    ]
    + [(500, 'odd "header')],
)
def test_reads_records_intact_for_any_split_size(spark, tmp_path, split_bytes, header):
    rng = random.Random(split_bytes)

    def make_field() -> str:
        tokens = rng.choices(['"', ",", "\n", "\r\n", "é", "ab"], k=rng.randrange(6))
        return format_csv_field("".join(tokens))

    raw_records = [
        '6" PIPE,a',
        *(",".join(make_field() for _ in range(3)) for _ in range(80)),
    ]
    raw_records += [
        "",
        format_csv_field("line\n" * 60),
        'a,"never closed',
        "plain",
        'b,"c"',
        '"open',
        "last",
    ]
    (tmp_path / "requests-7.csv").write_bytes(
        "\n".join([header, *raw_records]).encode()
    )

    expected, line_number = [], header.count("\n") + 1
    for raw_record in raw_records:
        expected.append((7, line_number, raw_record))
        line_number += raw_record.count("\n") + 1
    with override_max_partition_bytes(spark, split_bytes):
        assert records(spark, tmp_path) == expected


@pytest.mark.parametrize("split_bytes", [5000, 1 << 20])
def test_unescaped_quote_invalidates_only_its_own_record(spark, tmp_path, split_bytes):
    valid_record = format_csv_record(REQUESTS, case_summary="lamp")
    raw_records = [format_csv_record(REQUESTS, case_summary='6" PIPE')]
    raw_records += [
        "too,few" if i % 100 == 50 else valid_record for i in range(1, 2000)
    ]
    (tmp_path / "1.csv").write_text("\n".join(["header", *raw_records]) + "\n")
    with override_max_partition_bytes(spark, split_bytes):
        summary = summarize_file_validation(
            validate_records(read_request_records(spark, tmp_path), REQUESTS)
        ).first()
    assert (summary.records, summary.bad_records) == (2000, 21)


def test_unclosed_quote_buffers_bounded_number_of_lines():
    split = Split(
        enumerate([b'"never closed', *[b"line"] * 100]), 10, starts_a_record=True
    )
    assert len(list(split.records())) == 101 and split.tail == []


def test_handles_empty_files_blank_lines_and_glob_characters_in_file_names(
    spark, tmp_path
):
    file_contents = {
        "1.csv": "",
        "2.csv": "h",
        "3.csv": "h\n",
        "{a,b}+ [4]%.csv": "h\n\na\n\n",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    assert records(spark, tmp_path) == [(4, 1, ""), (4, 2, "a"), (4, 3, "")]


def test_raises_when_split_is_missing_from_first_scan(spark, tmp_path, monkeypatch):
    (tmp_path / "1.csv").write_text("header\n" + 'a,"b"\n' * 100)
    original_summaries = reading._summaries
    monkeypatch.setattr(
        reading,
        "_summaries",
        lambda *args: original_summaries(*args).filter(F.col("offset") == 0),
    )
    with override_max_partition_bytes(spark, 200), pytest.raises(
        SparkRuntimeException, match="splits changed"
    ):
        records(spark, tmp_path)


def test_single_file_is_read_in_multiple_partitions(spark, tmp_path):
    (tmp_path / "1.csv").write_text("header\n" + '"a\nb",c\n' * 200)
    with override_max_partition_bytes(spark, 200):
        assert (
            LandingZone(spark, str(tmp_path)).lines(["1.csv"]).rdd.getNumPartitions()
            >= 8
        )


@pytest.mark.parametrize("split_bytes", [4, 1 << 20])
def test_reads_crlf_gzip_and_multipart_extracts(spark, tmp_path, split_bytes):
    (tmp_path / "week 2025-01.csv").write_bytes(b'"long\nh"\r\n"a\r\nb",c\r\nd\r\n')
    (tmp_path / "9.csv.gz").write_bytes(gzip.compress(b"h\nzipped\n"))
    (tmp_path / "export-10").mkdir()
    for part_number in (2, 10):
        (tmp_path / "export-10" / f"part-{part_number}.csv").write_text(
            f"h\npart {part_number}\n"
        )

    with override_max_partition_bytes(spark, split_bytes):
        assert records(spark, tmp_path) == [
            (9, 1, "zipped"),
            (10, 1, "part 2"),
            (10, 3, "part 10"),
            (202501, 2, '"a\r\nb",c'),
            (202501, 4, "d"),
        ]


def test_parses_extract_number_from_file_name():
    expected = {
        "r-2025-1-15.csv": 20250115,
        "r-2025-2-1.csv.gz": 20250201,
        "file_id=-3": -3,
    }
    expected |= {"requests.mp3": None, "9" * 30: None}
    assert {name: Extract(name, 0).number for name in expected} == expected


def test_archive_round_trip_preserves_validation_results(spark, samples, tmp_path):
    archive_df = read_archive(spark, str(samples / "sf0.01"), REQUESTS)
    unpack_archive(archive_df, REQUESTS, str(tmp_path / "landing"))
    expected_df, actual_df = (
        validate_records(df, REQUESTS).orderBy("file_id", "record_no")
        for df in (
            archive_df.filter("record_no != 0"),
            read_request_records(spark, tmp_path / "landing"),
        )
    )
    compared_columns = [
        name for name in expected_df.columns if not name.startswith("record_")
    ]
    assert (
        actual_df.select(compared_columns).collect()
        == expected_df.select(compared_columns).collect()
    )
