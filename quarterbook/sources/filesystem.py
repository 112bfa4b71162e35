"""Manage small metadata files on any file system available to the Spark session."""

import json
import re
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-[0-9]+-.*|_SUCCESS|_temporary|\w+=.*|\..*\.crc"
)


class HadoopFolder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._fs.mkdirs(self._hadoop_path(self.path))

    def qualified_path(self) -> str:
        """Return the fully qualified path, in the form Spark reports for the files under it."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def arrow_uri(self) -> str:
        """Return the URI that tasks use to access the directory through PyArrow."""
        return quote(re.sub("^s3[an]:", "s3:", self.qualified_path()), safe="/:@")

    def holds(self, name: str) -> bool:
        """Return whether a file or subdirectory called ``name`` exists."""
        return self._fs.exists(self._child(name))

    def glob(self, pattern: str, last_only: bool = False) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._child(pattern)) or []
        if last_only and matches:
            matches = [matches[-1]]
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        ]

    def count(self, pattern: str) -> int:
        """Return the number of entries that match ``pattern``."""
        return len(self._fs.globStatus(self._child(pattern)) or [])

    def require_replaceable(self) -> None:
        """Raise unless the path is absent, is an empty directory or contains only Spark output.

        Spark's overwrite mode would otherwise delete whatever a mistyped path points to.
        """
        if self._fs.isFile(self._hadoop_path(self.path)) or not all(
            _SPARK_OUTPUT_PATTERN.fullmatch(name) for name in self.glob("*")
        ):
            raise FileExistsError(
                f"{self.path} is not an earlier output and will not be replaced"
            )

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if ``new_name`` already exists."""
        if self.holds(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"Cannot rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Intended for entries created by this process."""
        self._fs.delete(self._child(name), True)

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Write a new JSON file atomically, so readers never see a partial file."""
        temp_name = f"{name}.draft"
        stream = self._fs.create(self._child(temp_name), True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
