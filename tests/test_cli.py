"""End-to-end CLI tests, from CSV ingestion to printed reports."""

import pytest
from tests.support.rows import at, write_extract
from wardwatch.cli import main, discover_jobs
from wardwatch.plans.reports.delivery import REPORTS
from wardwatch.schemas import ACCIDENTS, REQUESTS
from wardwatch.sources.snapshots import read_published

DAY = at("2025-07-04")
REQUEST = {
    "case_summary": "Lamp Out",
    "case_created_date": DAY,
    "case_created_dttm": DAY,
    "case_closed_dttm": at("2025-07-07"),
    "neighborhood": "The Old Town By The Northern Harbor",
}
ACCIDENT = {"incident_id": 1.0, "reported_date": DAY, "neighborhood_id": "elm-park"}


def test_refresh_twice_then_run_job_on_warehouse(spark, tmp_path, monkeypatch, capsys):
    warehouse = f"{tmp_path}/warehouse"
    write_extract(tmp_path / "requests" / "1.csv", REQUESTS, [REQUEST])
    write_extract(tmp_path / "accidents" / "1.csv", ACCIDENTS, [ACCIDENT])
    monkeypatch.setenv("WARDWATCH_REQUEST_EXTRACTS", f"{tmp_path}/requests")
    monkeypatch.setenv("WARDWATCH_ACCIDENT_EXTRACTS", f"{tmp_path}/accidents")

    main(["refresh", "--warehouse", warehouse])
    stdout = capsys.readouterr().out
    assert all(report.title in stdout for report in REPORTS)
    assert REQUEST["neighborhood"] in stdout

    # In guarded mode, the second row is not inserted because the first matches an existing key.
    second_extract = [
        REQUEST | {"neighborhood": "Elm Park"},
        REQUEST | {"case_summary": "New"},
    ]
    write_extract(tmp_path / "requests" / "2.csv", REQUESTS, second_extract)
    main(["refresh", "--warehouse", warehouse, "--guarded"])
    top_day_df = read_published(spark, f"{warehouse}/reports/top_day_by_neighborhood")
    assert top_day_df.collect() == [(1, "07-04", 1, "07-04", "Elm Park")]

    capsys.readouterr()
    main(["status", "--warehouse", warehouse])
    status = capsys.readouterr().out
    assert "service_requests: version 3\n  files merged: 2, refused: []" in status
    assert status.count("unused:") == 1

    output = f"{tmp_path}/output"
    main(
        [
            "run",
            "avg_response_per_neighborhood",
            "--data-dir",
            warehouse,
            "--output",
            output,
        ]
    )
    assert read_published(spark, output).collect() == [(3.0, "Elm Park")]


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(discover_jobs())


def test_missing_warehouse_option_exits_with_error(monkeypatch, capsys):
    monkeypatch.delenv("WARDWATCH_WAREHOUSE", raising=False)
    with pytest.raises(SystemExit):
        main(["report"])
    assert "--warehouse" in capsys.readouterr().err
