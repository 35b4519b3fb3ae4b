"""File source and checkpoint handling shared by all streaming jobs."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonemill.errors import UsageError
from tonemill.runtime import is_local_mode
from tonemill.sources.files import STREAM_METADATA_DIR, SharedPath
from tonemill.sources.keyed_table import KeyedTable

# Deduplication state holds every id seen and outgrows the heap. These settings keep it on disk in
# RocksDB and checkpoint only the changelog. Explicit session settings take precedence.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source of Parquet or JSON files, together with its checkpoint location.

    A stream restarted with the same ``progress`` path resumes from that checkpoint. Without a
    trigger ``interval``, such as '1 minute', it processes the available files and then stops.
    """

    spark: SparkSession
    path: str
    progress: str
    file_format: str = "parquet"
    max_files_per_batch: int = 1000
    interval: str | None = None

    def read(self, schema: str) -> DataFrame:
        """Read the input folder recursively as a streaming DataFrame."""
        return self.spark.readStream.load(
            self.path,
            self.file_format,
            schema,
            recursiveFileLookup=True,
            maxFilesPerTrigger=self.max_files_per_batch,
        )

    def append(self, df: DataFrame, path: str, partition_by: str) -> StreamingQuery:
        """Start appending rows to a Parquet table written exclusively by this stream.

        Readers see only the files in the sink's metadata log, and Spark skips batch ids already
        in that log, so reusing a table from another writer would silently lose rows.
        """
        has_sink_log = bool(
            SharedPath(self.spark, f"{path}/{STREAM_METADATA_DIR}").children()
        )
        entries = SharedPath(self.spark, path).children()
        has_checkpoint = bool(
            SharedPath(self.spark, f"{self.progress}/offsets").children()
        )
        if (entries and STREAM_METADATA_DIR not in entries) or (
            has_sink_log and not has_checkpoint
        ):
            raise UsageError(
                f"{path} was written by a batch job or another stream; use a new one"
            )
        writer = df.writeStream.format("parquet").partitionBy(partition_by)
        return self.start(writer.option("path", path))

    def keep_current(self, df: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Start upserting an aggregation's updated rows into a keyed table."""
        writer = df.writeStream.outputMode("update")
        return self.start(
            writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df))
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query built on ``read``."""
        trigger_args = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        defaults = dict(_ROCKSDB_STATE_CONF)
        if is_local_mode(self.spark):
            # Each shuffle partition opens a state store; the default count would overload one host.
            n_cores = self.spark.sparkContext.defaultParallelism
            defaults["spark.sql.shuffle.partitions"] = str(n_cores)
        with _stream_start_lock, _temporary_conf_defaults(self.spark, defaults):
            return (
                writer.option("checkpointLocation", self.progress)
                .trigger(**trigger_args)
                .start()
            )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults to unset keys. A stream copies the session config at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
