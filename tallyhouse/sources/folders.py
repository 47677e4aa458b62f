"""Directory listings and small JSON metadata files on the cluster's file system. Does not handle table data."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote, urlsplit

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession


def count_files(df: DataFrame) -> int:
    """Count a DataFrame's input files, including empty ones, without fetching each path from the JVM."""
    return len(df._jdf.inputFiles())


def resolve_task_file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a percent-encoded ``uri`` to a PyArrow file system and path for use inside a Spark task."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "file":
        return arrow_fs.LocalFileSystem(), unquote(parsed_uri.path)
    return arrow_fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class Folder:
    """A directory on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str = "") -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def full_path(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._at()).toString()

    @property
    def uri(self) -> str:
        """The percent-encoded full path, in the format Spark uses for input file paths."""
        return self._hadoop_path(self.full_path).toUri().toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the entry ``name`` in it, exists."""
        return self._files.exists(self._at(name))

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._at())

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its path and delete it recursively on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._at(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._at(name), True)

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._files.listStatus(self._at())]
            if self.exists()
            else []
        )

    def numbered(self, prefix: str) -> dict[int, str]:
        """Return the entry names matching ``<prefix><number>``, keyed by number in ascending order."""
        matches = (
            re.fullmatch(rf"{re.escape(prefix)}(-?\d+)", name) for name in self.names()
        )
        return dict(sorted((int(match[1]), match[0]) for match in matches if match))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry under this directory."""
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def write_note(self, name: str, metadata: Any) -> None:
        """Write a new JSON metadata file atomically, so that it can serve as a commit marker."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def read_note(self, name: str) -> Any:
        """Read a JSON metadata file written by :meth:`write_note`, or return None if it does not exist."""
        if not self.exists(name):
            return None
        stream = self._files.open(self._at(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
