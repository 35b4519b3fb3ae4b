"""The model bundle produced by training: a feature space, ordered labels and linear models."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonemill.settings import FIELDS, TextRules

if TYPE_CHECKING:
    from pyspark.ml.classification import LogisticRegressionModel

# Intercept for a class with no training examples: finite, but never the highest score.
UNSEEN_CLASS_SCORE = -1e30


@dataclass(frozen=True, eq=False)
class FeatureSpace:
    """Per-field vocabularies and per-feature IDF weights. Title features come first."""

    rules: TextRules
    terms: Mapping[str, pa.Array]
    idf: np.ndarray

    @staticmethod
    def in_feature_order(table: pa.Table) -> pa.Table:
        """Sort a table with field and idx columns by feature index."""
        field_tables = [
            table.filter(pc.field("field") == field).sort_by("idx") for field in FIELDS
        ]
        return pa.concat_tables(field_tables)

    @classmethod
    def from_table(cls, table: pa.Table, rules: TextRules) -> FeatureSpace:
        """Build a feature space from (field, term, idx, idf) rows in any order."""
        sorted_table = cls.in_feature_order(table)
        terms = {
            f: sorted_table.filter(pc.field("field") == f)["term"].combine_chunks()
            for f in FIELDS
        }
        return cls(rules, terms, sorted_table["idf"].to_numpy())

    @property
    def n_features(self) -> int:
        return len(self.idf)

    def offset(self, field: str) -> int:
        """Return the feature index of a field's first term."""
        return sum(
            len(self.terms[prev_field]) for prev_field in FIELDS[: FIELDS.index(field)]
        )

    def features_of(self, field: str, terms: pa.Array) -> np.ndarray:
        """Return the feature index of each term in a field, or -1 if it is out of vocabulary."""
        idx = pc.index_in(terms, value_set=self.terms[field]).fill_null(-1).to_numpy()
        return np.where(idx < 0, -1, idx + self.offset(field))

    def to_table(self, fields: Sequence[str] = FIELDS) -> pa.Table:
        """Return an Arrow table with one (field, term, idx, feature, idf) row per feature."""
        field_tables = []
        for field in fields:
            idx = np.arange(len(self.terms[field]), dtype=np.int32)
            feature_indices = idx + self.offset(field)
            columns = {
                "field": pa.repeat(field, len(idx)),
                "term": self.terms[field],
                "idx": idx,
            }
            field_tables.append(
                pa.table(
                    columns
                    | {"feature": feature_indices, "idf": self.idf[feature_indices]}
                )
            )
        return pa.concat_tables(field_tables).combine_chunks()


@dataclass(frozen=True, eq=False)
class LinearModel:
    """One intercept and one row of weights per class. All three classifiers have this form."""

    intercepts: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> LinearModel:
        """Build a model from (class_idx, intercept, weights) rows in any order."""
        sorted_table = table.sort_by("class_idx")
        weights = pc.list_flatten(sorted_table["weights"]).to_numpy()
        return cls(
            sorted_table["intercept"].to_numpy(),
            weights.reshape(sorted_table.num_rows, -1),
        )

    @classmethod
    def from_logistic(cls, model: LogisticRegressionModel) -> LinearModel:
        """Convert a fitted Spark ML logistic regression. Binary models use zeros for class 0."""
        intercepts = model.interceptVector.toArray()
        weights = model.coefficientMatrix.toArray()
        if len(intercepts) < model.numClasses:
            return cls(
                np.append(0.0, intercepts), np.vstack([np.zeros_like(weights), weights])
            )
        return cls(intercepts, np.ascontiguousarray(weights))

    def to_table(self) -> pa.Table:
        return pa.table(
            {
                "class_idx": np.arange(len(self.intercepts), dtype=np.int32),
                "intercept": self.intercepts,
                "weights": pa.array(list(self.weights), pa.list_(pa.float64())),
            }
        )

    def placed_at(self, class_indices: Sequence[int], n_classes: int) -> LinearModel:
        """Return a model remapped to the given class indices; other classes are never predicted."""
        intercepts = np.full(n_classes, UNSEEN_CLASS_SCORE)
        weights = np.zeros((n_classes, self.weights.shape[1]))
        intercepts[list(class_indices)] = self.intercepts
        weights[list(class_indices)] = self.weights
        return LinearModel(intercepts, weights)

    def contrast(self) -> tuple[float, np.ndarray]:
        """Return the intercept and weights of the margin (class 1 score minus class 0 score)."""
        return (
            float(self.intercepts[1] - self.intercepts[0]),
            self.weights[1] - self.weights[0],
        )


@dataclass(frozen=True, eq=False)
class Bundle:
    """All artifacts needed to score a review, small enough to broadcast to every executor."""

    space: FeatureSpace
    labels: tuple[str, ...]
    models: Mapping[str, LinearModel]

    @property
    def model_names(self) -> tuple[str, ...]:
        return tuple(self.models)

    def digest(self) -> str:
        """Return a SHA-256 hash that uniquely identifies the bundle's contents."""
        rules = asdict(self.space.rules) | {
            "stop_words": sorted(self.space.rules.stop_words)
        }
        terms = [self.space.terms[field].to_pylist() for field in FIELDS]
        digest = hashlib.sha256(
            json.dumps([rules, terms, self.labels, self.model_names]).encode()
        )
        digest.update(self.space.idf.tobytes())
        for model in self.models.values():
            digest.update(model.intercepts.tobytes() + model.weights.tobytes())
        return digest.hexdigest()
