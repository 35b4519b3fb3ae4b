"""Normalise reviews to a standard schema and profile them before a run."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, length, lit

from tonemill.errors import MissingColumnError
from tonemill.functions.tokens import has_token
from tonemill.runtime import union_all
from tonemill.settings import FIELDS

REVIEW_COLUMNS = ("label", *FIELDS)


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise MissingColumnError listing any missing columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnError(f"the input lacks the column {', '.join(missing)}")
    return df


def name_positional_columns(df: DataFrame) -> DataFrame:
    """Rename a headerless file's columns to label, title and review, keeping existing names."""
    renames = {
        f"_c{i}": name
        for i, name in enumerate(REVIEW_COLUMNS)
        if name not in df.columns
    }
    return df.withColumnsRenamed(renames)


def clean_reviews(df: DataFrame, label_type: str = "string") -> DataFrame:
    """Standardise review column names and types, replacing null text with empty strings.

    Labels that cannot be cast to ``label_type`` become null. n_filled counts the filled fields.
    """
    reviews = require_columns(name_positional_columns(df), REVIEW_COLUMNS)
    return reviews.withColumns(
        {
            "label": col("label").try_cast(label_type),
            **{field: coalesce(col(field).cast("string"), lit("")) for field in FIELDS},
            "n_filled": sum(col(field).isNull().cast("int") for field in FIELDS),
        }
    )


def profile_labels(train: DataFrame, test: DataFrame) -> DataFrame:
    """Profile reviews by source and label.

    Reports row counts, missing text, maximum review length and whether the label is in ``train``.
    """
    combined = union_all(
        df.select(lit(source).alias("source"), col("label").cast("string"), *FIELDS)
        for source, df in {"train": train, "test": test}.items()
    )
    profile = combined.groupBy("source", "label").agg(
        count("*").alias("n_rows"),
        *(count_if(col(field).isNull()).alias(f"n_null_{field}") for field in FIELDS),
        count_if(~(has_token("title") | has_token("review"))).alias("n_no_tokens"),
        coalesce(F.max(length("review")), lit(0)).alias("max_review_chars"),
    )
    in_training = bool_or(col("source") == "train").over(Window.partitionBy("label"))
    return profile.withColumn("known", col("label").isNotNull() & in_training)
