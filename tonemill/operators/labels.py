"""Label indexing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, row_number


def fit_label_index(reviews: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each label as a string with its zero-based label_idx and row count, n_rows.

    Labels are indexed by descending n_rows, then by label, separately within each ``by`` group.
    """
    label = col("label").cast("string").alias("label")
    counts = (
        reviews.dropna(subset="label")
        .groupBy(*by, label)
        .agg(count("*").alias("n_rows"))
    )
    label_idx = (
        row_number().over(Window.partitionBy(*by).orderBy(desc("n_rows"), "label")) - 1
    )
    return counts.select(*by, "label", label_idx.alias("label_idx"), "n_rows")
