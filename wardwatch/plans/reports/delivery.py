"""Write and print the full set of standard reports."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from wardwatch.operators.parallel import run_concurrently
from wardwatch.operators.stacking import union_with_label
from wardwatch.plans.reports import standard
from wardwatch.plans.reports.tallies import (
    GRAIN,
    aggregate_accidents,
    filter_by_grain,
    aggregate_by_grains,
    aggregate_requests,
)
from wardwatch.sources.scratch import materialize, scratch_scope
from wardwatch.sources.snapshots import publish

PREVIEW_ROWS = 20
ROWS_PER_PAGE = 500

BY_SEASON = ("name", "season", "logged_season", "created_season", "offense_type_id")
BY_DAY = ("month_day",)
BY_NAME_AND_DAY = ("name", "month_day")
GRAINS = (BY_SEASON, BY_DAY, BY_NAME_AND_DAY)


@dataclass(frozen=True)
class Report:
    """A standard report's builder, input aggregates, input grain, title and sort order."""

    build: Callable[..., DataFrame]
    tallies: tuple[str, ...]
    grain: tuple[str, ...]
    title: str
    order: tuple[str, ...]

    @property
    def name(self) -> str:
        return self.build.__name__


REPORTS = (
    Report(
        standard.accidents_per_season,
        tallies=("accidents",),
        grain=BY_SEASON,
        title="Accidents by season",
        order=("season",),
    ),
    Report(
        standard.accidents_per_season_type,
        tallies=("accidents",),
        grain=BY_SEASON,
        title="Accidents by offense type and season",
        order=("offense_type_id", "season"),
    ),
    Report(
        standard.max_accident_neighborhood_per_type,
        tallies=("accidents",),
        grain=BY_SEASON,
        title="Hardest-hit neighborhood for each offense type",
        order=("offense_type_id",),
    ),
    Report(
        standard.avg_response_per_neighborhood,
        tallies=("requests",),
        grain=BY_SEASON,
        title="Days to close a request, by neighborhood",
        order=("neighborhood",),
    ),
    Report(
        standard.avg_response_per_season,
        tallies=("requests",),
        grain=BY_SEASON,
        title="Days to close a request, by season",
        order=("season",),
    ),
    Report(
        standard.avg_response_per_season_neighborhood,
        tallies=("requests",),
        grain=BY_SEASON,
        title="Days to close a request, by neighborhood and season",
        order=("neighborhood", "season"),
    ),
    Report(
        standard.incident_volume_rank,
        tallies=("requests", "accidents"),
        grain=BY_DAY,
        title="Days of the year, busiest first",
        order=("rank",),
    ),
    Report(
        standard.top_day_by_neighborhood,
        tallies=("requests", "accidents"),
        grain=BY_NAME_AND_DAY,
        title="Busiest day in each neighborhood",
        order=("neighborhood",),
    ),
    Report(
        standard.bottom_day_by_neighborhood,
        tallies=("requests", "accidents"),
        grain=BY_NAME_AND_DAY,
        title="Quietest day in each neighborhood",
        order=("neighborhood",),
    ),
    Report(
        standard.neighborhood_count,
        tallies=("requests",),
        grain=BY_SEASON,
        title="Neighborhood names in requests, plus one",
        order=("n",),
    ),
)


def write_reports(
    requests: DataFrame, accidents: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write each standard report to ``<output_dir>/<name>`` and return the reloaded DataFrames.

    Each table is scanned once, so all reports see the same snapshot of it, even in a live database.
    Each report then reads only the partition containing the aggregates at its grain.
    """

    def materialize_grains(df: DataFrame) -> DataFrame:
        # Rebalance to write few files per grain and keep the write's sort out of the aggregation.
        return materialize(
            aggregate_by_grains(df, GRAINS).hint("rebalance", GRAIN), partition_by=GRAIN
        )

    spark = requests.sparkSession
    with scratch_scope(spark):
        materialized = run_concurrently(
            spark,
            materialize_grains,
            [aggregate_requests(requests), aggregate_accidents(accidents)],
        )
        aggregates = dict(zip(("requests", "accidents"), materialized))

        def write_report(report: Report) -> DataFrame:
            df = report.build(
                *(
                    filter_by_grain(aggregates[name], report.grain)
                    for name in report.tallies
                )
            )
            return publish(df, f"{output_dir}/{report.name}")

        published = run_concurrently(spark, write_report, REPORTS)
    return {report.name: df for report, df in zip(REPORTS, published)}


def print_reports(reports: dict[str, DataFrame]) -> None:
    """Print every row of the published reports, fetching one partition at a time."""

    def iter_sorted_rows(report: Report) -> Iterator[Row]:
        df = reports[report.name]
        if df.rdd.getNumPartitions() == 1:
            # An explicit single partition lets Spark sort without a second scan or a shuffle.
            df = df.coalesce(1)
        return df.orderBy(*report.order).toLocalIterator()

    # Creating an iterator triggers the sort's shuffle, so the ten sorts run concurrently.
    spark = reports[REPORTS[0].name].sparkSession
    for report, rows in zip(
        REPORTS, run_concurrently(spark, iter_sorted_rows, REPORTS)
    ):
        print_in_pages(report.title, rows)


def print_in_pages(title: str, rows: Iterator[Row]) -> None:
    """Print a title followed by all rows as a paginated table with aligned columns."""
    print(title)
    while page := list(islice(rows, ROWS_PER_PAGE)):
        columns = list(page[0].asDict())
        cells = [
            ["NULL" if value is None else str(value) for value in row] for row in page
        ]
        widths = [max(map(len, column)) for column in zip(columns, *cells)]
        for line in [columns, ["-" * width for width in widths], *cells]:
            print("|", " | ".join(map(str.ljust, line, widths)), "|")
        print()


def print_table(title: str, df: DataFrame, max_rows: int = PREVIEW_ROWS) -> None:
    """Print a title followed by the first ``max_rows`` rows, without truncating values."""
    print(title)
    df.show(max_rows, truncate=False)


def preview(
    report: DataFrame, order_by: Sequence[str], max_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the top ``max_rows`` rows in order, numbered in ``line``, without a full sort."""
    line_number = F.row_number().over(Window.orderBy(*order_by))
    return (
        report.orderBy(*order_by)
        .limit(max_rows)
        .select(line_number.alias("line"), *report.columns)
    )


def union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union all reports, adding a ``report`` label and filling missing columns with nulls."""
    combined = union_with_label(reports, "report")
    leading_cols = ["report", "season", "offense_type_id"]
    return combined.select(
        *leading_cols, *(name for name in combined.columns if name not in leading_cols)
    )
