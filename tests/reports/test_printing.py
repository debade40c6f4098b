"""Test that reports are printed without truncation."""

import pytest

from tests.support.session import get_input_row_count
from wardwatch.plans.reports.delivery import REPORTS, print_in_pages, print_reports


def test_prints_all_rows_in_order_with_header_per_page(spark, capsys):
    df = spark.range(600).selectExpr("id", "NULL AS name").orderBy("id")
    print_in_pages("Title", df.toLocalIterator())
    lines = [line.replace(" ", "") for line in capsys.readouterr().out.splitlines()]
    assert [line for line in lines if "NULL" in line] == [
        f"|{n}|NULL|" for n in range(600)
    ]
    assert (lines[0], lines.count("|id|name|")) == ("Title", 2)


@pytest.mark.parametrize(("files", "scans"), [(1, 1), (3, 2)])
def test_only_multi_split_reports_are_scanned_twice(
    spark, tmp_path, capsys, files, scans
):
    sort_columns = sorted({name for report in REPORTS for name in report.order})
    column_exprs = (f"nullif(id * 7 % 30, 0) AS {name}" for name in sort_columns)
    spark.range(30, numPartitions=files).selectExpr(*column_exprs).write.parquet(
        f"{tmp_path}/report"
    )
    report_df = spark.read.parquet(f"{tmp_path}/report")
    rows_read_before = get_input_row_count(spark)
    print_reports({report.name: report_df for report in REPORTS})
    assert get_input_row_count(spark) - rows_read_before == scans * 30 * len(REPORTS)
    cells = [
        line.split()[1] for line in capsys.readouterr().out.splitlines() if "|" in line
    ]
    printed_values = [cell for cell in cells if cell == "NULL" or cell.isdigit()]
    assert printed_values == ["NULL", *map(str, range(1, 30))] * len(REPORTS)
