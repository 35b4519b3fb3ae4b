"""Replay a stored table through a stream to backfill its output or test restart recovery."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import StreamingQuery

from tonemill.runtime import scratch_folder
from tonemill.sources.files import SharedPath
from tonemill.streaming.inbox import FileStreamSource

StartStream = Callable[[FileStreamSource], StreamingQuery]


class TableReplay:
    """Stages all rows of a table, unchanged, as numbered partitions (deliveries) for streaming."""

    def __init__(self, table: DataFrame, delivery: Column):
        self._spark = table.sparkSession
        self._folder = scratch_folder(self._spark, "replay")
        staged_df = table.withColumn("delivery", delivery)
        staged_df.write.parquet(f"{self._folder}/waiting", partitionBy="delivery")
        self._path("inbox").make_folder()

    def run(self, delivery_ids: Sequence[int], start_stream: StartStream) -> None:
        """Move deliveries to the input folder and process them, resuming from the checkpoint.

        Each micro-batch reads about as many files as one delivery contains.
        """
        max_files = 1
        for delivery_id in delivery_ids:
            staged_path = self._path(f"waiting/delivery={delivery_id}")
            if files := staged_path.children():
                max_files = max(max_files, len(files))
                staged_path.move_to(self._path(f"inbox/{delivery_id}"))
        inbox = FileStreamSource(
            self._spark,
            f"{self._folder}/inbox",
            f"{self._folder}/progress",
            max_files_per_batch=max_files,
        )
        start_stream(inbox).awaitTermination()

    def _path(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._folder}/{name}")


def replay(table: DataFrame, start_stream: StartStream) -> None:
    """Split a table into three partitions and stream them, restarting before the last."""
    table_replay = TableReplay(table, pmod(monotonically_increasing_id(), lit(3)))
    table_replay.run([0, 1], start_stream)
    table_replay.run([2], start_stream)
