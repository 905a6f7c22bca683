"""File listing, moves and small text file I/O on any file system that Spark is configured for."""

from __future__ import annotations

import re
import uuid
from functools import cached_property

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A local, HDFS or object store directory, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path(self.path))

    def create(self) -> Folder:
        self._fs.mkdirs(self._hadoop_path(self.path))
        return self

    def file_sizes(self) -> dict[str, int]:
        """Map each file name to its size in bytes, using a single directory listing."""
        files = (entry for entry in self._entries() if entry.isFile())
        return {entry.getPath().getName(): entry.getLen() for entry in files}

    def part_files(self) -> list[str]:
        """List the ``part-*`` data files that Spark wrote to this directory."""
        return sorted(name for name in self.file_sizes() if name.startswith("part-"))

    def total_bytes(self) -> int:
        """Return the recursive size of the directory in bytes, or 0 if it does not exist."""
        if not self.exists():
            return 0
        return self._fs.getContentSummary(self._hadoop_path(self.path)).getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob, without fetching the others."""
        entries = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return entries[-1].getPath().getName() if entries else None

    def subfolders(self) -> list[str]:
        return sorted(
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        )

    def move(self, name: str, target: Folder, new_name: str | None = None) -> None:
        """Move one file into ``target``. An existing file is never overwritten."""
        destination = target._child(new_name or name)
        if self._fs.exists(destination):
            raise FileExistsError(destination.toString())
        if not self._fs.rename(self._child(name), destination):
            raise OSError(
                f"could not move {self.path}/{name} to {destination.toString()}"
            )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically; fail if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self, name)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _fs(self):
        return self._hadoop_path(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _entries(self) -> list:
        if not self.exists():
            raise FileNotFoundError(f"no such folder: {self.path}")
        return list(self._fs.listStatus(self._hadoop_path(self.path)))
