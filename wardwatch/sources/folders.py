"""Utilities for small metadata files on any file system that Spark can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    return uuid.uuid4().hex


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._java = partial(getattr, spark._jvm)
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(path).getFileSystem(hadoop_conf)

    def uri(self) -> str:
        """Return the fully qualified URI, independent of the working directory."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def move(self, name: str, new_name: str) -> None:
        """Move an entry within this folder. The destination must not already exist."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(f"{self.path}/{new_name}")

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        # Join the paths in the JVM: fetching a large listing entry by entry would take minutes.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(self._entries())
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.split("\n") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def modification_times(self) -> dict[str, float]:
        """Return each entry's modification time in seconds, based on the file system's clock."""
        return {
            e.getPath().getName(): e.getModificationTime() / 1000
            for e in self._entries()
        }

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._child(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        with self.temporary_entry() as temp_name:
            self.write_text(temp_name, text)
            self.move(temp_name, name)

    @contextmanager
    def temporary_entry(self) -> Iterator[str]:
        """Yield a unique name in this folder and delete anything created under it on exit."""
        name = f"tmp-{generate_unique_name()}"
        try:
            yield name
        finally:
            self._fs.delete(self._child(name), True)

    def _entries(self):
        return self._fs.listStatus(self._hadoop_path(self.path))

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
