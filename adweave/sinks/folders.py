"""Directory and small-file operations on any file system that Spark supports."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A Hadoop file system path. Pass ``str(location)`` to Spark readers and writers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._text = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    @property
    def arrow_uri(self) -> str:
        """The URI that tasks use to access this path through ``pyarrow.fs``."""
        return self.uri.replace("s3a://", "s3://")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching ``pattern``, or ``[]`` if the directory is missing."""
        return [entry.getPath().getName() for entry in self._matching(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, if any, without fetching the other names."""
        entries = self._matching(pattern)
        return entries[-1].getPath().getName() if len(entries) else None

    def make_folder(self) -> Location:
        self._files.mkdirs(self._path)
        return self

    def draft(self) -> Location:
        """Return a new sibling staging path that is hidden from Spark readers."""
        return (
            Location(self.spark, self._path.getParent().toString())
            / f"_draft-{uuid4().hex}"
        )

    def publish(self, staging_path: Location) -> None:
        """Commit ``staging_path`` to this path with a single rename."""
        if self.exists():
            raise FileExistsError(str(self))
        if not self._files.rename(staging_path._path, self._path):
            raise OSError(f"could not rename {staging_path} to {self}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def write_json(self, value: Any) -> None:
        stream = self._files.create(self._path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _matching(self, pattern: str) -> Sequence[Any]:
        return self._files.globStatus((self / pattern)._path) or []
