"""Tests for snapshot commits, writer locks and scratch tables."""

import os
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from wardwatch.operators.parallel import run_concurrently
from wardwatch.sources.folders import Folder
from wardwatch.sources.locks import TableBusyError, writer_lock
from wardwatch.sources.scratch import materialize, scratch_scope, get_shared_folder
from wardwatch.sources.snapshots import SnapshotTable, publish, read_published


def ids(df) -> list:
    return sorted(row.id for row in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with IDs 0 to 5 across partitions 1, 2 and null."""
    table = SnapshotTable(spark, str(tmp_path / "a table"), F.expr("nullif(id % 3, 0)"))
    with table.transaction() as txn:
        txn.replace(spark.range(6))
    return table


def test_reader_has_snapshot_isolation(spark, tmp_path):
    old_df = publish(spark.range(2), str(tmp_path))
    publish(spark.range(5, 7), str(tmp_path))
    assert ids(old_df) == [0, 1]
    assert ids(read_published(spark, str(tmp_path))) == [5, 6]


def test_uncommitted_changes_are_invisible_and_roll_back_on_failure(spark, table):
    snapshot_before = table.snapshot()
    with pytest.raises(KeyboardInterrupt), table.transaction() as txn:
        txn.replace(spark.range(100))
        txn.progress["done"] = True
        assert ids(table.read()) == list(range(6))
        raise KeyboardInterrupt
    assert table.snapshot() == snapshot_before
    with table.transaction(wait_seconds=0) as txn:
        assert ids(txn.read()) == list(range(6))


def test_partition_overwrite_preserves_files_of_other_partitions(spark, table):
    untouched_files = set(table.read({"2", "none"}).inputFiles())
    new_df = spark.range(10, 11)
    with table.transaction() as txn:
        txn.replace(new_df, table.partitions_of(new_df))
    assert ids(table.read()) == [0, 2, 3, 5, 10]
    assert untouched_files < set(table.read().inputFiles())


def test_table_is_complete_without_unused_folders(spark, table):
    with table.transaction() as txn:
        txn.replace(spark.range(10, 11), {"1"})
    with pytest.raises(KeyboardInterrupt), table.transaction() as txn:
        txn.replace(spark.range(100))
        raise KeyboardInterrupt

    unused_folders = table.unused_folders()
    assert len(unused_folders) == 2
    all_files = Path(table.path).rglob("*.parquet")
    active_files = {
        file for file in all_files if not any(map(file.is_relative_to, unused_folders))
    }
    assert (
        ids(spark.read.parquet(*map(str, active_files)))
        == ids(table.read())
        == [0, 2, 3, 5, 10]
    )


def test_compaction_merges_appended_folders_and_preserves_rows(spark, table):
    with table.transaction() as txn:
        txn.append(spark.range(7, 8))
    untouched_folders = table.snapshot().folders["2"]
    table.compact()
    folders = table.snapshot().folders
    assert len(folders["1"]) == 1 and folders["2"] == untouched_folders
    assert ids(table.read()) == [0, 1, 2, 3, 4, 5, 7]


@pytest.mark.parametrize("partitioned", [True, False])
def test_repeated_appends_stay_within_folder_limit(
    spark, tmp_path, monkeypatch, partitioned
):
    monkeypatch.setattr("wardwatch.sources.snapshots.MOST_FOLDERS", 2)
    table = SnapshotTable(spark, str(tmp_path), F.lit("only") if partitioned else None)
    for i in range(4):
        with table.transaction() as txn:
            txn.append(spark.range(i, i + 1))
        assert all(len(folders) <= 2 for folders in table.snapshot().folders.values())
    assert ids(table.read()) == [0, 1, 2, 3]


def test_create_if_missing_preserves_existing_rows(spark, table):
    table.create_if_missing(spark.range(0).schema)
    assert ids(table.read()) == list(range(6))


def test_initial_data_is_read_in_place_and_not_modified(spark, tmp_path):
    initial_path = str(tmp_path / "initial data")
    spark.range(3).write.parquet(initial_path)
    table = SnapshotTable(spark, str(tmp_path / "table"), F.col("id"))
    table.create_if_missing(spark.range(0).schema, initial_path)
    with table.transaction() as txn:
        txn.replace(txn.read({"1"}).filter("id <> 1"), {"1"})
    assert ids(table.read()) == [0, 2]
    assert ids(spark.read.parquet(initial_path)) == [0, 1, 2]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))


def test_second_writer_raises_table_busy(table):
    with table.transaction(), pytest.raises(TableBusyError), table.transaction(
        wait_seconds=0
    ):
        pass


def test_concurrent_writers_do_not_lose_updates(spark, table):
    def increment_ids(_writer_id: int) -> None:
        with table.transaction() as txn:
            txn.replace(txn.read().selectExpr("id + 1 AS id"))

    run_concurrently(spark, increment_ids, range(4))
    assert ids(table.read()) == list(range(4, 10))


def test_stale_lock_is_ignored_but_not_deleted(spark, tmp_path):
    stale_lock = tmp_path / "tmp-of-a-killed-writer"
    stale_lock.touch()
    os.utime(stale_lock, (time.time() - 3600,) * 2)
    with writer_lock(Folder(spark, str(tmp_path)), wait_seconds=0):
        pass
    assert list(tmp_path.iterdir()) == [stale_lock]


def test_lease_is_renewed_while_lock_is_held(spark, tmp_path):
    lock_dir = Folder(spark, str(tmp_path))
    with writer_lock(lock_dir, wait_seconds=0, lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(TableBusyError), writer_lock(
            lock_dir, wait_seconds=0, lease_seconds=2
        ):
            pass


def test_commit_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add_file("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.add_file("1.json", "second")
    assert folder.names() == ["1.json"] and folder.read_text("1.json") == "first"


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_input_files(df) -> list[Path]:
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    outer_files = get_input_files(materialize(spark.range(3)))
    with scratch_scope(spark):
        (thread_df,) = run_concurrently(spark, materialize, [spark.range(3)])
        inner_files = get_input_files(materialize(spark.range(3))) + get_input_files(
            thread_df
        )
        assert all(
            file.is_relative_to(get_shared_folder(spark)) and file.exists()
            for file in inner_files
        )
    assert all(file.exists() for file in outer_files) and not any(
        file.exists() for file in inner_files
    )


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
