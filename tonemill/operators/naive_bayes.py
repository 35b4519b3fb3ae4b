"""Multinomial naive Bayes, fitted in closed form from sums aggregated by Spark."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tonemill.bundle import LinearModel
from tonemill.operators.training_set import TrainingSet


@dataclass(frozen=True)
class NaiveBayes:
    """Naive Bayes with additive smoothing. Per-fold sums are combined without rescanning data."""

    smoothing: float = 1.0

    def fit(self, data: TrainingSet, folds: Sequence[int] | None = None) -> LinearModel:
        """Fit on the given folds (all by default), using the classes present in them."""
        folds = list(data.all_folds if folds is None else folds)
        classes = data.classes_in(folds)
        n_rows = data.corpus.n_rows[folds].sum(axis=0)
        feature_sums = data.mass()[folds].sum(axis=0)
        return self.from_sums(n_rows[classes], feature_sums[classes]).placed_at(
            classes, len(data.labels)
        )

    def from_sums(self, n_rows: np.ndarray, mass: np.ndarray) -> LinearModel:
        """Compute log priors and log likelihoods from per-class review counts and feature sums."""
        return LinearModel(self._log_shares(n_rows), self._log_shares(mass))

    def _log_shares(self, counts: np.ndarray) -> np.ndarray:
        smoothed = counts + self.smoothing
        return np.log(smoothed / smoothed.sum(axis=-1, keepdims=True))
