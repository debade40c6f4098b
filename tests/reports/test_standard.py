"""Test the standard reports on small inputs with explicit expected results."""

import pytest

from tests.support.compare import assert_same_rows, job_name
from tests.support.rows import at, create_table_df
from wardwatch.plans.reports import delivery, jobs, standard
from wardwatch.plans.reports.tallies import aggregate_accidents, aggregate_requests


def create_accidents_df(spark, *rows: tuple):
    """Rows of neighborhood, offense type, day of the accident and day of the report."""
    columns = (
        "neighborhood_id",
        "offense_type_id",
        "first_occurrence_date",
        "reported_date",
    )
    parsed_rows = [
        (name, offense_type, *(day and at(day) for day in days))
        for name, offense_type, *days in rows
    ]
    return aggregate_accidents(
        create_table_df(
            spark, "traffic_accidents", [dict(zip(columns, r)) for r in parsed_rows]
        )
    )


def requests(spark, *rows: tuple):
    """Rows of neighborhood, day of logging, moment of creation and moment of closing."""
    columns = (
        "neighborhood",
        "case_created_date",
        "case_created_dttm",
        "case_closed_dttm",
    )
    parsed_rows = [(name, *(day and at(day) for day in days)) for name, *days in rows]
    return aggregate_requests(
        create_table_df(
            spark, "service_requests", [dict(zip(columns, r)) for r in parsed_rows]
        )
    )


def test_null_offense_types_are_grouped_but_counted_only_for_top_neighborhood(spark):
    agg_df = create_accidents_df(
        spark, ("oak", None, "2024-07-01"), ("oak", None, "2024-07-01"), (None, "")
    )
    assert_same_rows(
        standard.accidents_per_season(agg_df).collect(), [("summer", 0), ("winter", 1)]
    )
    assert standard.accidents_per_season_type(agg_df).collect() == [
        ("summer", None, 0),
        ("winter", "", 1),
    ]
    assert_same_rows(
        standard.max_accident_neighborhood_per_type(agg_df).collect(),
        [(2, "oak", None), (1, None, "")],
    )


def test_neighborhood_ties_break_by_name_ascending_nulls_last(spark):
    agg_df = create_accidents_df(
        spark, (None, "fatal"), ("elm", "fatal"), ("Oak", "fatal")
    )
    assert standard.max_accident_neighborhood_per_type(agg_df).collect() == [
        (1, "Oak", "fatal")
    ]


def test_seasonal_response_reports_use_different_date_columns(spark):
    agg_df = requests(
        spark,
        ("Oak", "2024-03-19", "2024-03-20 23:59", "2024-03-24 00:01"),
        ("Oak", None, "2024-03-20", "2024-03-19"),
        ("Elm", "2024-03-20", "2024-03-20", None),
    )
    assert standard.avg_response_per_neighborhood(agg_df).collect() == [(1.5, "Oak")]
    assert standard.avg_response_per_season(agg_df).collect() == [(1.5, "spring")]
    season_neighborhood_df = standard.avg_response_per_season_neighborhood(agg_df)
    assert season_neighborhood_df.collect() == [(1.5, "winter", "Oak")]


def test_ranking_truncates_to_shorter_input_and_ranks_null_day_last(spark):
    request_rows = [("Oak", day) for day in ("2024-05-02", "2024-05-01", "2024-05-03")]
    ranking_df = standard.incident_volume_rank(
        requests(spark, *request_rows),
        create_accidents_df(
            spark, ("oak", "x", "2024-06-20", "2024-06-21"), ("oak", "x"), ("oak", "x")
        ),
    )
    assert_same_rows(
        ranking_df.collect(), [(1, "06-21", 1, "05-01", 1), (2, None, 0, "05-02", 1)]
    )


def test_top_and_bottom_days_aggregate_across_years_and_join_all_spellings(spark):
    days = ["2023-08-01", "2024-08-01", "2024-03-01", "2024-02-29", None]
    aggregates = (
        requests(
            spark,
            ("Elm Park", "2024-01-05"),
            ("ELM PARK", "2024-01-06"),
            ("St. Oak", None),
        ),
        create_accidents_df(
            spark, *(("elm-park", "x", None, day) for day in days), ("st-oak", "x")
        ),
    )

    def build_expected_rows(count: int, day: str | None) -> list[tuple]:
        return [
            (count, day, 1, "01-06", "ELM PARK"),
            (count, day, 1, "01-05", "Elm Park"),
        ]

    assert standard.top_day_by_neighborhood(
        *aggregates
    ).collect() == build_expected_rows(2, "08-01")
    assert standard.bottom_day_by_neighborhood(
        *aggregates
    ).collect() == build_expected_rows(0, None)
    non_null_days_df = standard.bottom_day_by_neighborhood(
        *aggregates, drop_null_days=True
    )
    assert non_null_days_df.collect() == build_expected_rows(1, "02-29")


def test_neighborhood_count_always_adds_one(spark):
    assert standard.neighborhood_count(requests(spark)).collect() == [(1,)]
    agg_df = requests(spark, ("Oak",), ("Oak",), ("oak",), ("",), (None,))
    assert standard.neighborhood_count(agg_df).collect() == [(4,)]


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (jobs.accidents_per_season_type, ["offense_type_id", "season"]),
        (jobs.avg_response_per_neighborhood, ["neighborhood"]),
        (jobs.avg_response_per_season, ["season"]),
        (jobs.avg_response_per_season_neighborhood, ["neighborhood", "season"]),
        (jobs.top_day_by_neighborhood, ["neighborhood"]),
    ],
    ids=job_name,
)
def test_reports_are_sorted_nulls_first(spark, awkward_dir, job, order):
    rows = job(spark, awkward_dir).collect()
    sort_keys = [[(row[name] is not None, row[name]) for name in order] for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_print_table_shows_title_and_untruncated_cells(spark, capsys):
    delivery.print_table(
        "A title", spark.range(30).selectExpr("repeat('long ', 20) || id"), 3
    )
    output = capsys.readouterr().out
    assert output.startswith("A title\n")
    assert "long " * 20 + "2" in output and "long 3" not in output
