"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are complete. Here every write
goes to a new folder instead, and a small commit file then lists the table's folders::

    <table>/commits/0000000007.json
    <table>/data/<write>/part=2024-03/*.parquet

Readers use the latest commit, so they always see a consistent snapshot. A run that fails before
committing leaves the table unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardwatch.sources.folders import Folder, escape_glob_path, generate_unique_name
from wardwatch.sources.locks import writer_lock
from wardwatch.sources.scratch import scratch_scope

PARTITION_COLUMN = "part"
NULL_PARTITION = "none"
# Marks unpartitioned files, which may contain rows from any partition.
MIXED_PARTITION = "*"
LOCK_TIMEOUT_SECONDS = 600.0
# Streams append one folder per micro-batch. Partitions with more folders than this are compacted.
MOST_FOLDERS = 64


@dataclass
class Snapshot:
    """One version of a table.

    Attributes:
        version: the commit number; 0 means that the table does not exist.
        schema: the table schema in Spark's JSON format.
        folders: the data folders of each partition.
        progress: the writing job's progress, committed atomically with the data.
    """

    version: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: dict = field(default_factory=dict)


class SnapshotTable:
    """A versioned table at ``path``, optionally partitioned by the ``partition`` expression.

    ``partition`` must produce short, path-safe, low-cardinality values, such as months.
    """

    def __init__(self, spark: SparkSession, path: str, partition: Column | None = None):
        self.spark = spark
        self.path = path
        self.partition = None
        if partition is not None:
            self.partition = F.coalesce(partition.cast("string"), F.lit(NULL_PARTITION))
        self._commits = Folder(spark, f"{path}/commits")

    def snapshot(self) -> Snapshot:
        commits = [name for name in self._commits.names() if name.endswith(".json")]
        if not commits:
            return Snapshot()
        return Snapshot(**json.loads(self._commits.read_text(commits[-1])))

    def create_if_missing(
        self, schema: StructType, seed_path: str | None = None
    ) -> None:
        """Create the table if missing, either empty or from the Parquet data at ``seed_path``.

        Seed data is never modified. It is read in place until the first rewrite migrates its rows.
        """
        if self.snapshot().version:
            return
        with self.transaction() as txn:
            if not txn.snapshot.version:
                txn.snapshot.schema = schema.jsonValue()
                if seed_path:
                    txn.snapshot.folders[MIXED_PARTITION] = [
                        Folder(self.spark, seed_path).uri()
                    ]

    def read(
        self,
        partitions: Collection[str] | None = None,
        snapshot: Snapshot | None = None,
    ) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        snapshot = snapshot or self.snapshot()
        if snapshot.schema is None:
            raise FileNotFoundError(f"No table at {self.path}")
        paths = [
            escape_glob_path(folder if ":" in folder else f"{self.path}/{folder}")
            for partition, folders in snapshot.folders.items()
            if _matches_partition(partitions, partition)
            for folder in folders
        ]
        rows = self.spark.read.schema(StructType.fromJson(snapshot.schema)).parquet(
            *paths
        )
        if partitions is not None and MIXED_PARTITION in snapshot.folders:
            return rows.filter(self.falls_in(partitions))
        return rows

    def falls_in(self, partitions: Collection[str]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        return self.partition.isin(sorted(partitions))

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows."""
        return {value for (value,) in rows.select(self.partition).distinct().collect()}

    def unused_folders(self) -> list[str]:
        """List the data folders that the current snapshot does not reference.

        They come from older versions, failed runs or in-progress writes. This module never deletes
        them.
        """
        referenced = {
            folder for folders in self.snapshot().folders.values() for folder in folders
        }
        unreferenced = []
        for write_id in Folder(self.spark, f"{self.path}/data").names():
            folder = f"data/{write_id}"
            if folder not in referenced:
                names = Folder(self.spark, f"{self.path}/{folder}").names()
                children = {f"{folder}/{name}" for name in names}
                unreferenced += (
                    sorted(children - referenced) if children & referenced else [folder]
                )
        return [f"{self.path}/{folder}" for folder in unreferenced]

    def compact(self) -> None:
        """Compact each partition into one folder, rewriting only those with none or several."""
        with self.transaction() as txn:
            txn.lay_out()
            txn.compact(most_folders=1)

    @contextmanager
    def transaction(
        self, wait_seconds: float = LOCK_TIMEOUT_SECONDS
    ) -> Iterator[Transaction]:
        """Hold the writer lock and commit the block's changes if it exits without an error."""
        with writer_lock(Folder(self.spark, f"{self.path}/locks"), wait_seconds):
            before = self.snapshot()
            txn = Transaction(self, deepcopy(before))
            with scratch_scope(self.spark):
                yield txn
            after = txn.snapshot
            if after != before:
                after.version += 1
                self._commits.add_file(
                    f"{after.version:010d}.json", json.dumps(asdict(after))
                )


@dataclass
class Transaction:
    """Uncommitted changes that will form the next version of a table."""

    table: SnapshotTable
    snapshot: Snapshot

    @property
    def progress(self) -> dict:
        return self.snapshot.progress

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self.table.read(partitions, self.snapshot)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        clustered_df: DataFrame | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table by default, with the rows.

        ``clustered_df`` holds extra rows that are already clustered by partition. They are written
        without a shuffle.
        """
        if partitions is not None and MIXED_PARTITION in self.snapshot.folders:
            # Unpartitioned files are replaced entirely, so rewrite their other partitions' rows too.
            unpartitioned = Snapshot(
                0,
                self.snapshot.schema,
                {MIXED_PARTITION: self.snapshot.folders[MIXED_PARTITION]},
            )
            is_retained = ~self.table.partition.isin(sorted(partitions))
            rows = rows.unionByName(
                self.table.read(snapshot=unpartitioned).filter(is_retained)
            )
        self.snapshot.folders = {
            partition: folders
            for partition, folders in self.snapshot.folders.items()
            if not _matches_partition(partitions, partition)
        }
        self._add(rows, clustered_df)

    def append(self, rows: DataFrame) -> None:
        """Append the rows to the table."""
        self._add(rows)
        self.compact(MOST_FOLDERS)

    def lay_out(self) -> None:
        """Rewrite any unpartitioned seed data into the table's partition layout."""
        if (
            self.table.partition is not None
            and MIXED_PARTITION in self.snapshot.folders
        ):
            self.replace(self.read())

    def compact(self, most_folders: int) -> None:
        """Compact each partition with more than ``most_folders`` folders into a single folder."""
        folders = self.snapshot.folders
        fragmented = {
            partition for partition in folders if len(folders[partition]) > most_folders
        }
        if fragmented:
            partitions = None if MIXED_PARTITION in fragmented else fragmented
            self.replace(self.read(partitions), partitions)

    def _add(self, rows: DataFrame, clustered_df: DataFrame | None = None) -> None:
        self.snapshot.schema = rows.schema.jsonValue()
        for partition, folder in self._write(rows, clustered_df).items():
            self.snapshot.folders.setdefault(partition, []).append(folder)

    def _write(self, rows: DataFrame, clustered_df: DataFrame | None) -> dict[str, str]:
        folder = f"data/{generate_unique_name()}"
        path = f"{self.table.path}/{folder}"
        if self.table.partition is None:
            (
                rows if clustered_df is None else rows.unionByName(clustered_df)
            ).write.parquet(path)
            return {MIXED_PARTITION: folder}
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        output_df = rows.withColumn(PARTITION_COLUMN, self.table.partition).hint(
            "rebalance", PARTITION_COLUMN
        )
        if clustered_df is not None:
            output_df = output_df.unionByName(
                clustered_df.withColumn(PARTITION_COLUMN, self.table.partition)
            )
        output_df.write.partitionBy(PARTITION_COLUMN).parquet(path)
        subfolders = Folder(self.table.spark, path).names()
        return {
            name.removeprefix(f"{PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in subfolders
        }


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Atomically overwrite the table at ``path`` with the rows and read back the new version."""
    table = SnapshotTable(rows.sparkSession, path)
    with table.transaction() as txn:
        txn.replace(rows)
    return txn.read()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of any job output."""
    return SnapshotTable(spark, path).read()


def _matches_partition(partitions: Collection[str] | None, partition: str) -> bool:
    return partitions is None or partition == MIXED_PARTITION or partition in partitions
