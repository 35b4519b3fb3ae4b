"""Small-file I/O and folder listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

# The metadata log folder in which a streaming file sink records its committed files.
STREAM_METADATA_DIR = "_spark_metadata"


class SharedPath:
    """A path on local disk, HDFS or an object store, accessed through Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def absolute(self) -> str:
        """Return the absolute path, without the URI scheme or authority."""
        return self._system.makeQualified(self._path).toUri().getPath()

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a folder that is deleted when the application exits; raise if it exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def n_bytes(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths the caller created in this run."""
        self._system.delete(self._path, True)

    def move_to(self, target: SharedPath) -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(
                f"cannot move {self._path.toString()} to {target._path.toString()}"
            )

    def write_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value, sort_keys=True).encode() + b"\n")

    def read_json(self) -> Any:
        """Parse this file as JSON; return None if it is missing or invalid (a partial write)."""
        if not self.exists():
            return None
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()
