"""Test the change counts reported when reloading a replaced extract. All rows are synthetic."""

from hashlib import sha512

from tests.support.rows import at, to_csv, write_tables
from tests.support.session import get_input_row_count
from wardwatch.plans.loading import reload
from wardwatch.plans.loading.inputs import open_stored_table
from wardwatch.schemas import REQUESTS
from wardwatch.sources.folders import Folder
from wardwatch.sources.tables import read_archive


def request(summary: str, created: str = "2024-03-01", **values) -> dict:
    return {"case_summary": summary, "case_created_dttm": at(created), **values}


def run_reload(
    spark, base_dir, target_rows: list[dict], *files: list[dict]
) -> list[tuple]:
    archive_rows = [
        {
            "file_id": file_id,
            "record_no": record_no,
            "record_text": to_csv(REQUESTS, row),
        }
        for file_id, rows in enumerate(files, start=1)
        for record_no, row in enumerate(rows, start=1)
    ]
    data_dir = write_tables(
        base_dir / "data", service_requests=target_rows, request_csv=archive_rows
    )
    table = open_stored_table(spark, data_dir, REQUESTS, str(base_dir / "work"))
    landing_dir = Folder(spark, str(base_dir / "drop"))
    runs_df = reload.replay_reloads(
        table, read_archive(spark, data_dir, REQUESTS), landing_dir
    )
    return sorted(map(tuple, runs_df.collect()))


def get_shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_target_rows_are_shuffled_for_partitioning_but_not_for_counting(
    spark, tmp_path
):
    def make_payload(seed: int) -> str:
        return "".join(
            sha512(f"{seed} {part}".encode()).hexdigest() for part in range(2)
        )

    # Put the payload in a non-key column: the merge shuffles the keys again to find new rows.
    target_rows = [
        request(str(i), incident_address_1=make_payload(i)) for i in range(4000)
    ]
    files = [request("0", topic="changed")], [request("new", "2024-04-01")]
    before = get_shuffle_write_bytes(spark)
    runs = run_reload(spark, tmp_path, target_rows, *files)
    assert get_shuffle_write_bytes(spark) - before < 3 * 4000 * len(make_payload(0))
    assert runs == [
        (1, True, 1, 1, 0, 4000),
        (2, True, 2, 0, 1, 4001),
        (3, False, 2, 0, 0, 4001),
    ]


def test_only_rows_whose_values_differ_count_as_changed(spark, tmp_path):
    common_rows = [
        request("same", topic="x"),
        request("twice", topic="x"),
        {"case_summary": "undated"},
    ]
    target_rows = [
        request("moved", type="x"),
        request("empty", topic=""),
        request("twice"),
    ]
    source_rows = [
        request("moved", topic="x"),
        request("empty"),
        request("zero", latitude=0.0),
    ]
    target_rows += [request("zero", latitude=-0.0), request("elsewhere", "2020-01-01")]
    runs = run_reload(
        spark,
        tmp_path,
        target_rows + common_rows,
        source_rows + common_rows,
        [request("twice", topic="y")],
    )
    assert runs == [
        (1, True, 6, 3, 1, 9),
        (2, True, 7, 2, 1, 10),
        (3, False, 7, 0, 0, 10),
    ]


def test_counts_untouched_partitions_once_and_null_keys_on_every_load(spark, tmp_path):
    untouched_rows = [request(str(i), "2020-01-01") for i in range(5000)]
    null_key_rows = [request(None), {"case_summary": "undated"}]
    target_rows = [*untouched_rows, request("twice"), request("twice"), *null_key_rows]
    files = [request("twice", topic="x"), *null_key_rows], [
        request("new", "2024-04-01")
    ] * 2
    before = get_input_row_count(spark)
    runs = run_reload(spark, tmp_path, target_rows, *files)
    # The first run scans the untouched rows for key lookup, partitioning, comparison and counting.
    assert get_input_row_count(spark) - before < 5 * len(untouched_rows)
    assert runs == [
        (1, True, 3, 2, 2, 5006),
        (2, True, 5, 0, 3, 5009),
        (3, False, 5, 0, 0, 5009),
    ]


def test_compared_partitions_are_not_rescanned_for_row_count(spark, tmp_path):
    target_rows = [request(str(i // 2)) for i in range(5000)]
    target_rows += [
        request(None),
        {"case_summary": "undated"},
        request("old", "2020-01-01"),
    ]
    before = get_input_row_count(spark)
    runs = run_reload(
        spark,
        tmp_path,
        target_rows,
        [request("0", topic="x")],
        [request("0", "2024-04-01")],
    )
    # Each merge scans the March partition once for its keys, once to rewrite it and twice to
    # compare. The first merge also scans it to find the written partitions.
    assert round((get_input_row_count(spark) - before) / len(target_rows)) == 2 * 4 + 1
    assert runs == [
        (1, True, 1, 2, 0, 5003),
        (2, True, 2, 0, 1, 5004),
        (3, False, 2, 0, 0, 5004),
    ]
