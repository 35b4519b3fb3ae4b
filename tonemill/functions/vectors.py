"""Sparse TF-IDF vectorisation and linear model scoring.

Both are narrow transformations, so prediction needs no shuffle and runs unchanged on streaming
DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrays_zip, unwrap_udt
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tonemill.bundle import FeatureSpace, LinearModel
from tonemill.functions.arrow import arrow_column, group_into_lists, count_pairs, shared
from tonemill.functions.terms import find_terms, prepare_text_input
from tonemill.settings import FIELDS


def feature_vector(space: FeatureSpace) -> Column:
    """Build a sparse Spark ML vector of TF-IDF values from a row's title and review."""
    # Import lazily: Spark ML is slow to load, and Python workers import this module but never need it.
    from pyspark.ml.linalg import VectorUDT

    shared_space = shared(space)

    def vectorise(*fields: pa.Array) -> pa.Array:
        return _compute_vectors(dict(zip(FIELDS, fields)), shared_space.value)

    return arrow_column(
        vectorise, VectorUDT(), *(prepare_text_input(f, space.rules) for f in FIELDS)
    )


def vector_entries(vector: Column | str) -> Column:
    """Return the non-zero entries of a sparse vector as (feature, value) structs."""
    fields = unwrap_udt(vector)
    return arrays_zip(
        fields["indices"].alias("feature"), fields["values"].alias("value")
    )


def class_scores(vector: Column | str, models: Mapping[str, LinearModel]) -> Column:
    """Score a sparse vector, returning a struct of each model's scores by class index."""
    shared_models = shared(dict(models))

    def score(vectors: pa.Array) -> pa.Array:
        return _compute_scores(vectors, shared_models.value)

    return arrow_column(score, _scores_schema(models), vector)


def class_scores_by_fold(
    vector: Column | str,
    fold: Column | str,
    models: Mapping[int, Mapping[str, LinearModel]],
) -> Column:
    """Like ``class_scores``, but score each row with the models for its fold."""
    shared_models = shared(dict(models))

    def score_by_fold(vectors: pa.Array, folds: pa.Array) -> pa.Array:
        fold_rows = {
            key: np.flatnonzero(folds.to_numpy() == key) for key in shared_models.value
        }
        scores = [
            _compute_scores(vectors.take(fold_rows[key]), shared_models.value[key])
            for key in fold_rows
        ]
        return pa.concat_arrays(scores).take(
            np.argsort(np.concatenate(list(fold_rows.values())))
        )

    return arrow_column(
        score_by_fold, _scores_schema(next(iter(models.values()))), vector, fold
    )


def _scores_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, ArrayType(DoubleType())) for name in names])


def _compute_vectors(
    batches: Mapping[str, pa.Array], space: FeatureSpace
) -> pa.StructArray:
    n_rows = len(batches[FIELDS[0]])
    occurrences = {
        field: find_terms(batch, space.rules) for field, batch in batches.items()
    }
    rows = np.concatenate([occ.rows for occ in occurrences.values()])
    features = np.concatenate(
        [
            space.features_of(field, occ.terms)[occ.codes]
            for field, occ in occurrences.items()
        ]
    )
    in_vocab_idx = np.flatnonzero(features >= 0)
    rows, features, counts = count_pairs(rows[in_vocab_idx], features[in_vocab_idx])
    values = counts * space.idf[features]
    nonzero_idx = np.flatnonzero(values)
    # Sparse VectorUDT storage layout. Spark ML estimators reject vectors of size 0.
    columns = {
        "type": np.zeros(n_rows, np.int8),
        "size": np.full(n_rows, max(space.n_features, 1), np.int32),
        "indices": group_into_lists(
            rows[nonzero_idx], pa.array(features[nonzero_idx]), n_rows
        ),
        "values": group_into_lists(
            rows[nonzero_idx], pa.array(values[nonzero_idx]), n_rows
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _compute_scores(
    vectors: pa.StructArray, models: Mapping[str, LinearModel]
) -> pa.StructArray:
    n_rows = len(vectors)
    rows = pc.list_parent_indices(vectors.field("indices")).to_numpy()
    features = vectors.field("indices").flatten().to_numpy().astype(np.intp)
    values = vectors.field("values").flatten().to_numpy()
    columns = {}
    for name, model in models.items():
        scores = np.tile(model.intercepts, (n_rows, 1))
        for class_idx, weights in enumerate(model.weights):
            scores[:, class_idx] += np.bincount(
                rows, values * weights[features], n_rows
            )
        offsets = np.arange(n_rows + 1, dtype=np.int32) * len(model.intercepts)
        columns[name] = pa.ListArray.from_arrays(offsets, scores.ravel())
    return pa.record_batch(columns).to_struct_array()
