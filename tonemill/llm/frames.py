"""DataFrame plumbing that the corpus operators share."""

from __future__ import annotations

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonemill.functions.arrow import arrow_column
from tonemill.llm.words import SLICE_BYTES, slice_texts_by_size
from tonemill.runtime import ship_package

_MAX_BATCH_ROWS = 1_000


@contextmanager
def returning_memory() -> Iterator[None]:
    """Give the system back what a block has freed.

    Arrow and NumPy have an allocator each, and either would keep its peak for the process's life.
    """
    yield
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_text_batches(
    compute: Callable[..., pa.Array],
    returns: str,
    text: Column | str,
    *others: Column | str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """A column computed from slices of a text column, and of others, that are bounded in bytes."""

    def in_slices(*columns: pa.Array) -> pa.Array:
        parts = (
            [each[part] for each in columns]
            for part in slice_texts_by_size(columns[0], max_bytes)
        )
        with returning_memory():
            return pa.concat_arrays([compute(*part) for part in parts])

    in_slices.__name__ = compute.__name__
    return arrow_column(in_slices, returns, text, *others)


def flat_map_batches(
    frame: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    returns: str,
) -> DataFrame:
    """Replace each Arrow batch of a frame with any number of batches."""

    def for_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with returning_memory():
                yield from compute(batch)

    for_each.__name__ = compute.__name__
    ship_package(frame.sparkSession)
    return frame.mapInArrow(for_each, returns)


def map_rows(
    frame: DataFrame,
    compute: Callable[[Iterator[tuple]], Iterable[tuple]],
    returns: str,
) -> DataFrame:
    """Stream each partition's rows through a generator, for work such as reading and writing files.

    Rows travel as Arrow batches; those returned are bounded in rows and in bytes.
    """
    schema = to_arrow_schema(StructType.fromDDL(returns))

    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (p for b in batches for p in pa.table(b).to_batches(_MAX_BATCH_ROWS))
        rows = (
            row
            for part in parts
            for row in zip(*(each.to_pylist() for each in part.columns))
        )
        waiting, n_bytes = [], 0
        for row in compute(rows):
            waiting.append(row)
            n_bytes += sum(
                len(value) for value in row if isinstance(value, (bytes, str))
            )
            if len(waiting) >= _MAX_BATCH_ROWS or n_bytes >= SLICE_BYTES:
                yield pa.record_batch(list(zip(*waiting)), schema)
                waiting, n_bytes = [], 0
        if waiting:
            yield pa.record_batch(list(zip(*waiting)), schema)

    streamed.__name__ = compute.__name__
    ship_package(frame.sparkSession)
    return frame.mapInArrow(streamed, returns)


def temp_column_name() -> str:
    """A name for a working column that no column of the caller's has."""
    return f"_{uuid.uuid4().int}"


def with_struct_fields(frame: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a struct as columns. They replace columns of the same names."""
    name = temp_column_name()
    both = frame.withColumn(name, record)
    fields = both.schema[name].dataType.names
    return both.withColumns({field: col(name)[field] for field in fields}).drop(name)


def filter_by_annotations(
    documents: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter documents by the columns that an operator adds, leaving all their own as they are."""
    aside = [
        name if name.lower() == "text" else temp_column_name()
        for name in documents.columns
    ]
    return (
        annotate(documents.toDF(*aside))
        .where(condition)
        .select(aside)
        .toDF(*documents.columns)
    )
