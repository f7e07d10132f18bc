"""Access to small metadata files through the Hadoop FileSystem API."""

from __future__ import annotations

import json
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path accessed with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self._file_system.isFile(self._hadoop_path)

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path) or ()
        depth = 1 + pattern.count("/")
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def remove(self) -> None:
        """Delete this file or directory recursively."""
        self._file_system.delete(self._hadoop_path, True)

    def read_json(self) -> Any:
        """Read and parse this JSON file."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())

    def create_json(self, content: Any) -> None:
        """Create this JSON file atomically, so readers never see a partial write. It must not already exist."""
        temp_path = Location(
            self.spark, f"{self.path}.{uuid4().hex}.draft"
        )._hadoop_path
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(json.dumps(content).encode())
        if self.is_file() or not self._file_system.rename(temp_path, self._hadoop_path):
            raise FileExistsError(f"{self.path} was written by another job")

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
