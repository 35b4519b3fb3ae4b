"""Spark runtime utilities: shared scratch space, size-checked collects and concurrent jobs."""

from __future__ import annotations

import io
import re
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, coalesce, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonemill.errors import TooLargeError, UsageError
from tonemill.settings import MAX_BROADCAST_BYTES, MAX_JOIN_BROADCAST_BYTES
from tonemill.sources.files import SharedPath

T = TypeVar("T")

_BYTES_PER_VALUE = 16

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()
_setup_lock = threading.RLock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if not is_local_mode(spark):
                raise UsageError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="tonemill-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/tonemill-{purpose}-{uuid.uuid4().hex}"
    SharedPath(spark, folder).make_temporary_folder()
    return folder


def materialise(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialise a DataFrame to a scratch table that survives executor loss."""
    return write_and_reload(
        frame, f"{scratch_folder(frame.sparkSession, purpose)}/rows"
    )


def write_and_reload(
    frame: DataFrame, path: str, partition_by: Iterable[str] = ()
) -> DataFrame:
    """Write a DataFrame to ``path`` as Parquet and read it back.

    Existing data is overwritten, so ``path`` must be a library-managed subfolder of a job's
    folder, never the user-supplied folder itself.
    """
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema).parquet(path).select(frame.columns)
    )


def collect_at_most(frame: DataFrame, max_rows: int, what: str) -> pa.Table:
    """Collect a DataFrame as an Arrow table, raising TooLargeError if it exceeds ``max_rows``."""
    table = frame.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooLargeError(f"more than {max_rows:,} {what}")
    return table


def estimate_size_in_bytes(frame: DataFrame) -> int:
    """Estimate the collected size of a DataFrame with scalar and numeric array columns."""
    row_size = lit(_BYTES_PER_VALUE * len(frame.columns)).cast("bigint")
    for name, dtype in frame.dtypes:
        if dtype in ("string", "binary"):
            row_size += coalesce(octet_length(name), lit(0))
        elif dtype.startswith("array"):
            row_size += 8 * coalesce(array_size(name), lit(0)).cast("bigint")
    return frame.agg(F.sum(row_size)).first()[0] or 0


def require_broadcastable(n_bytes: int, what: str) -> None:
    """Raise TooLargeError if ``n_bytes`` exceeds the broadcast size limit."""
    if n_bytes > MAX_BROADCAST_BYTES:
        raise TooLargeError(
            f"{what} take {n_bytes:,} bytes; the limit is {MAX_BROADCAST_BYTES:,}"
        )


def collect_measured(frame: DataFrame, what: str) -> pa.Table:
    """Collect a model component after checking its estimated size against the broadcast limit."""
    require_broadcastable(estimate_size_in_bytes(frame), what)
    return frame.toArrow()


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if a stored table is small enough, otherwise a sort-merge join.

    Broadcasting avoids shuffling the text side of the join. With a larger table both sides are
    shuffled, and adaptive query execution handles skewed keys. The result is the same either way.
    """
    is_small = estimate_size_in_bytes(table) <= MAX_JOIN_BROADCAST_BYTES
    return broadcast(table) if is_small else table.hint("merge")


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that its rows are embedded in the query plan."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    return list(iter_parallel_results(spark, actions))


def iter_parallel_results(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> Iterator[T]:
    """Run actions concurrently, yielding results in submission order as they become available.

    The actions inherit the caller's job group and tags, so cancellation propagates to them.
    A caller that may stop early should close the iterator, which waits for outstanding actions.
    """
    with ThreadPoolExecutor(max_workers=16) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield from (future.result() for future in futures)


def get_cache_capacity(spark: SparkSession) -> int:
    """Return the total storage memory of the current executors, in bytes."""
    jvm_context = spark.sparkContext._jsc.sc()
    converters = getattr(spark._jvm, "scala.jdk.javaapi.CollectionConverters")
    memory_status = converters.asJava(jvm_context.getExecutorMemoryStatus())
    max_memory_by_executor = {
        address: memory._1() for address, memory in memory_status.items()
    }
    if not is_local_mode(spark):
        # Exclude the driver: on a cluster it runs no tasks, so it caches no partitions.
        max_memory_by_executor.pop(
            jvm_context.env().blockManager().blockManagerId().hostPort(), None
        )
    return sum(max_memory_by_executor.values())


class MemoryBudget:
    """A memory budget shared by concurrent actions. An action that exceeds it runs alone."""

    def __init__(self, n_bytes: int):
        self.n_bytes = n_bytes
        self._taken = 0
        self._changed = threading.Condition()

    @contextmanager
    def reserved(self, n_bytes: int) -> Iterator[None]:
        """Block until ``n_bytes`` can be reserved, and release them when the context exits."""
        with self._changed:
            self._changed.wait_for(
                lambda: not self._taken or self._taken + n_bytes <= self.n_bytes
            )
            self._taken += n_bytes
        try:
            yield
        finally:
            with self._changed:
                self._taken -= n_bytes
                self._changed.notify_all()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it need not be installed."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc in _contexts_with_package:
            return
        package_dir = Path(__file__).parent
        if package_dir.is_dir():
            archive_path = (
                f"{scratch_folder(spark, 'code')}/tonemill-{uuid.uuid4().hex}.zip"
            )
            SharedPath(spark, archive_path).write_bytes(_zip_package(package_dir))
            sc.addPyFile(archive_path)
        _contexts_with_package.add(sc)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
