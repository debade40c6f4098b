"""Test that sketch-based reports stay within their documented error bounds."""

import math

from tests.support.compare import connect_duckdb
from wardwatch.functions.sql import normalize_address, season
from wardwatch.plans.reports import estimates, jobs


def query_exact_results(data_dir: str, query: str) -> dict:
    with connect_duckdb(data_dir) as connection:
        return {row[:2]: row[2:] for row in connection.sql(query).fetchall()}


def test_distinct_addresses_are_within_five_percent(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        f"""SELECT neighborhood, created, count(*), count(DISTINCT address)
            FROM (SELECT *, year(case_created_date) AS created,
                         {normalize_address("incident_address_1")} AS address FROM service_requests)
            WHERE address IS NOT NULL AND created IS NOT NULL
            GROUP BY neighborhood, ROLLUP (created)""",
    )
    rows = jobs.approx_distinct_addresses(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for row in rows:
        request_count, address_count = expected[row[:2]]
        assert row.requests == request_count
        assert abs(row.addresses - address_count) <= max(2, 0.05 * address_count)


def test_large_yearly_sketches_merge_without_double_counting(spark):
    requests_df = spark.range(400_000).selectExpr(
        "'Oak' AS neighborhood",
        "make_date(2020 + int(id div 200000), 1, 1) AS case_created_date",
        "(id % 250000) || ' Elm St' AS incident_address_1",
    )
    rows = estimates.distinct_addresses(
        estimates.yearly_address_sketches(requests_df)
    ).collect()
    expected = {2020: 200_000, 2021: 200_000, None: 250_000}
    assert len(rows) == 3
    assert all(
        abs(row.addresses / expected[row.created_year] - 1) < 0.05 for row in rows
    )


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        f"""SELECT {season("case_created_date")}, neighborhood, list(hours ORDER BY hours)
            FROM (SELECT *, epoch(case_closed_dttm - case_created_dttm) / 3600 AS hours
                  FROM service_requests)
            WHERE hours IS NOT NULL GROUP BY ALL""",
    )
    rows = jobs.approx_response_percentiles(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for row in rows:
        (hours,) = expected[row[:2]]
        n = len(hours)
        assert row.closed_requests == n
        for q, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = max(math.floor((q - 0.01) * n), 1)
            max_rank = min(math.ceil((q + 0.01) * n), n)
            assert hours[min_rank - 1] <= estimate <= hours[max_rank - 1]


def test_finds_summary_at_frequency_threshold_among_unique_values(spark):
    summary_expr = "CASE WHEN id % 200 = 0 THEN '' WHEN id % 250 = 1 THEN 'rarer' ELSE string(id) END"
    requests_df = spark.range(0, 100_000, numPartitions=13).selectExpr(
        f"{summary_expr} AS case_summary"
    )
    assert estimates.frequent_case_summaries(requests_df).collect() == [
        ("", 500, 100_000)
    ]
