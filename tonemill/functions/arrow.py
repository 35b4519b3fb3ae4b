"""Shared helpers for functions that process Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from tonemill.errors import TooLargeError
from tonemill.runtime import ship_package
from tonemill.settings import MAX_BROADCAST_BYTES

T = TypeVar("T")


def arrow_column(
    func: Callable[..., pa.Array], return_type: DataType | str, *cols: Column | str
) -> Column:
    """Apply a function to the input columns as an Arrow UDF.

    Spark evaluates directly nested UDFs in one round trip to the Python worker. They are marked
    non-deterministic only to stop the optimiser from inlining them into downstream filters, which
    would process every text twice. As a result, filters on other columns should be applied first.
    """
    ship_package(SparkSession.active())
    return arrow_udf(func, return_type).asNondeterministic()(*cols)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: DataType | str,
) -> DataFrame:
    """Transform a DataFrame by applying a function to each Arrow record batch."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: map(func, batches), schema)


def shared(value: T, max_bytes: int = MAX_BROADCAST_BYTES) -> Broadcast[T]:
    """Broadcast a value to avoid sending it with every task; raise if it exceeds ``max_bytes``."""
    n_bytes = len(pickle.dumps(value))
    if n_bytes > max_bytes:
        raise TooLargeError(
            f"{n_bytes:,} bytes of terms or weights are too many to broadcast"
        )
    return SparkSession.active().sparkContext.broadcast(value)


def group_into_lists(
    row_indices: np.ndarray, values: pa.Array, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. ``row_indices`` must be sorted in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def count_pairs(
    row_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row index, code) pairs in ascending order, with their counts."""
    pairs, counts = np.unique(
        row_indices.astype(np.int64) << 32 | codes, return_counts=True
    )
    return pairs >> 32, pairs.astype(np.int32), counts.astype(np.int32)
