"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tonemill.bundle import Bundle, FeatureSpace, LinearModel
from tonemill.runtime import create_small_dataframe
from tonemill.settings import TextRules
from tonemill.sources.tables import SCHEMAS

RULES = TextRules(frozenset({"the", "a", "is", "not", "isn't"}))


def make_reviews_df(
    spark: SparkSession, rows: Iterable[tuple], label_type: str = "int"
) -> DataFrame:
    """Reviews from (label, title, review), numbered from 0."""
    schema = f"review_id bigint, label {label_type}, title string, review string"
    return create_small_dataframe(
        spark, [(n, *row) for n, row in enumerate(rows)], schema
    )


def make_tiny_bundle(labels: tuple[str, str] = ("1", "2")) -> Bundle:
    """Build a bundle of three identical models that predict 2 for "good", 1 for "bad" or no terms."""
    terms = {field: pa.array(["good", "bad"]) for field in ("title", "review")}
    signs = np.array([1.0 if label == "2" else -1.0 for label in labels])
    model = LinearModel(-0.25 * signs, np.outer(signs, [1.0, -1.0, 1.0, -1.0]))
    feature_space = FeatureSpace(RULES, terms, np.ones(4))
    return Bundle(feature_space, labels, dict.fromkeys(("nb", "lr", "svm"), model))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        map(tuple, df.select(*(columns or df.columns)).collect()), key=_sort_key
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def weighted_f1(y_true: np.ndarray, y_pred: np.ndarray) -> float:
    """Compute the mean per-class F1 score, weighted by class support."""
    total = 0.0
    for label in np.unique(y_true):
        is_true = y_true == label
        is_predicted = y_pred == label
        true_positives = (is_true & is_predicted).sum()
        total += (
            is_true.mean() * 2 * true_positives / (is_true.sum() + is_predicted.sum())
        )
    return total


def run_sql(data_dir: str, query: str, **extra_tables: Any) -> pa.Table:
    """Run a DuckDB query against the standard tables in a directory and any extra tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if os.path.exists(path := f"{data_dir}/{name}.parquet"):
                connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(query))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    sorted_rows = (
        sorted(zip(*t.to_pydict().values()), key=_sort_key) for t in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        assert _values_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _normalize_type(kind: pa.DataType) -> Any:
    if pa.types.is_list(kind):
        return [_normalize_type(kind.value_type)]
    if pa.types.is_struct(kind):
        return {field.name: _normalize_type(field.type) for field in kind}
    return kind


def _sort_key(value: Any) -> tuple:
    if isinstance(value, (tuple, list)):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    return (0,) if value is None else (1, value)


def _values_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_values_close, got, wanted))
    return got == wanted
