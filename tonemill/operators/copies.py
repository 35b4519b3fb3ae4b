"""Deduplicate rows that were delivered more than once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, raise_error

from tonemill.functions.arrow import map_batches


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key in a batch or streaming DataFrame. Streaming state never expires.

    A null key fails the job because the row cannot be deduplicated.

    Spark partially deduplicates before the shuffle for batch queries but not for streaming ones,
    so that step is added here. Otherwise, a repeatedly sent request would become a hot key and
    overload a single task.
    """

    def deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, first_indices = np.unique(batch[key].to_numpy(False), return_index=True)
        return batch.take(first_indices)

    null_key_error = raise_error(f"a row of the input lacks the column {key}")
    df = df.withColumn(key, coalesce(key, null_key_error))
    if df.isStreaming:
        df = map_batches(df, deduplicate_batch, df.schema)
    return df.dropDuplicates([key])
