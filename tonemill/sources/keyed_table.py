"""A Parquet table with one row per key, for jobs that upsert their results."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from tonemill.sources.files import SharedPath


class _Part(NamedTuple):
    folder: str
    version: int
    note: Any


class KeyedTable:
    """A merge-on-read table: a snapshot plus versioned deltas, resolved to the latest row per key.

    An upsert writes only the changed rows, so its cost does not grow with the table. A part
    (snapshot or delta) is visible only once its commit file exists, so an interrupted write leaves
    the table unchanged. Parts older than the latest snapshot are never read again. A writer expires
    only the parts it wrote, and retains them for one more snapshot so in-flight readers can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_changes: int = 32,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._max_changes = max_changes
        self._own_versions: set[int] = set()

    def read(self) -> DataFrame:
        """Return the latest row per key, or an empty DataFrame before the first write."""
        folders = [part.folder for part in self._current_parts()]
        reader = self._spark.read.schema(self._schema)
        if len(folders) <= 1:
            return reader.parquet(*folders)
        history_df = reader.option("basePath", self._path).parquet(*folders)
        columns = history_df.drop("version", "kind").columns
        value_struct = struct(*(name for name in columns if name not in self._keys))
        latest_df = history_df.groupBy(self._keys).agg(
            max_by(value_struct, "version").alias("latest")
        )
        return latest_df.select(*self._keys, "latest.*").select(columns)

    def note(self) -> Any:
        """Return the metadata stored with the latest commit, if any."""
        parts = self._current_parts()
        return parts[0].note if parts else None

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or replace rows by key.

        Versions increase monotonically, independent of streaming batch ids, so the latest write
        takes precedence. Replaying a batch is idempotent because it writes the same rows again.
        """
        parts = self._current_parts()
        if len(parts) > self._max_changes:
            self._commit(self.read(), parts[0].version, "snapshot", parts[0].note)
            self._expire_before(parts[-1].version)
        self._commit(updates_df, _next_version(parts), "changes", None)

    def replace(self, df: DataFrame, note: Any = None) -> None:
        """Overwrite the table with ``df``, which may be derived from ``read()``."""
        parts = self._current_parts()
        self._commit(df, _next_version(parts), "snapshot", note)
        self._expire_before(parts[-1].version if parts else 0)

    def _expire_before(self, version: int) -> None:
        for expired_version in [v for v in self._own_versions if v < version]:
            SharedPath(self._spark, f"{self._path}/version={expired_version}").remove()
            self._own_versions.remove(expired_version)

    def _commit(self, df: DataFrame, version: int, kind: str, note: Any) -> None:
        if not SharedPath(self._spark, f"{self._path}/version={version}").exists():
            self._own_versions.add(version)
        folder = f"{self._path}/version={version}/kind={kind}"
        df.write.parquet(folder, mode="overwrite")
        SharedPath(self._spark, f"{folder}/_commit.json").write_json({"note": note})

    def _current_parts(self) -> list[_Part]:
        """Return the latest committed snapshot and the deltas committed since, newest first."""
        names = SharedPath(self._spark, self._path).children()
        versions = [
            int(name.partition("=")[2]) for name in names if name.startswith("version=")
        ]
        parts = []
        for version in sorted(versions, reverse=True):
            if snapshot := self._committed(version, "snapshot"):
                return [*parts, snapshot]
            if delta := self._committed(version, "changes"):
                parts.append(delta)
        return parts

    def _committed(self, version: int, kind: str) -> _Part | None:
        folder = f"{self._path}/version={version}/kind={kind}"
        commit = SharedPath(self._spark, f"{folder}/_commit.json").read_json()
        return _Part(folder, version, commit["note"]) if commit else None


def _next_version(parts: Sequence[_Part]) -> int:
    return parts[0].version + 1 if parts else 0
