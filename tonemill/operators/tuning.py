"""Hyperparameter tuning by cross-validation on weighted F1."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, desc, first, get, lit

from tonemill.bundle import LinearModel
from tonemill.functions.decisions import argmax_class, class_indices_by_label
from tonemill.functions.vectors import class_scores_by_fold
from tonemill.operators.metrics import unpivot_predictions, compute_weighted_metrics
from tonemill.operators.training_set import TrainingSet
from tonemill.runtime import collect_at_most, run_in_parallel, create_small_dataframe

log = logging.getLogger(__name__)

_FOLD_METRICS_SCHEMA = (
    "candidate int, fold int, n_rows bigint, accuracy double, weighted_f1 double"
)


class Learner(Protocol):
    """An estimator configured with its hyperparameters."""

    def fit(
        self, data: TrainingSet, folds: Sequence[int] | None = None
    ) -> LinearModel: ...


@dataclass(frozen=True)
class SearchResult:
    """Cross-validation trials and the best candidate, refitted on all folds."""

    trials: DataFrame
    model: LinearModel


def compute_fold_metrics(
    vectors: DataFrame,
    models: Mapping[int, Sequence[LinearModel]],
    labels: Sequence[str],
) -> DataFrame:
    """Compute n_rows, accuracy and weighted_f1 by candidate and fold from each fold's models.

    All candidates and folds are scored in one pass. Ties resolve to the smaller label.
    """
    empty_df = create_small_dataframe(vectors.sparkSession, [], _FOLD_METRICS_SCHEMA)
    if not models:
        return empty_df
    named_models = {
        fold: {f"c{i}": m for i, m in enumerate(fitted)}
        for fold, fitted in models.items()
    }
    scores = class_scores_by_fold("features", "fold", named_models)
    scored = vectors.where(col("fold").isin(*models)).withColumn("scores", scores)
    pred_cols = {
        candidate: argmax_class(col("scores")[name], class_indices_by_label(labels))
        for candidate, name in enumerate(next(iter(named_models.values())))
    }
    predictions = unpivot_predictions(scored, pred_cols, "candidate")
    return compute_weighted_metrics(predictions, ["candidate", "fold"]).select(
        empty_df.columns
    )


def cross_validate(data: TrainingSet, candidates: Sequence[Learner]) -> DataFrame:
    """Return one trial per candidate and fold with non-empty training and validation sets.

    Each trial validates on one fold after fitting on the others. Every hyperparameter that varies
    across candidates gets a column. The chosen column flags the candidate with the highest
    mean_f1; ties resolve to the earlier candidate.
    """
    fold_sizes = data.corpus.n_rows.sum(axis=1)
    n_rows = int(fold_sizes.sum())
    folds = [fold for fold in data.all_folds if 0 < fold_sizes[fold] < n_rows]
    fit_tasks = [
        partial(candidate.fit, data, [other for other in folds if other != fold])
        for fold, candidate in itertools.product(folds, candidates)
    ]
    fitted = iter(run_in_parallel(data.spark, fit_tasks))
    models = {fold: [next(fitted) for _ in candidates] for fold in folds}

    window = Window.partitionBy("candidate").orderBy("fold")
    all_folds_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    best_candidate = first("candidate").over(
        Window.orderBy(desc("mean_f1"), "candidate")
    )
    trials = compute_fold_metrics(data.vectors(), models, data.labels).select(
        "candidate",
        "fold",
        *_build_varying_param_columns(candidates),
        (n_rows - col("n_rows")).alias("n_train"),
        col("n_rows").alias("n_validate"),
        "weighted_f1",
        avg("weighted_f1").over(all_folds_window).alias("mean_f1"),
    )
    return trials.withColumn("chosen", col("candidate") == best_candidate)


def search(data: TrainingSet, candidates: Sequence[Learner]) -> SearchResult:
    """Cross-validate all candidates and refit the best, or the first if no trial could run."""
    n_trials = len(candidates) * len(data.all_folds)
    trials = collect_at_most(cross_validate(data, candidates), n_trials, "trials")
    best_indices = [
        trial["candidate"] for trial in trials.to_pylist() if trial["chosen"]
    ]
    best_candidate = candidates[best_indices[0] if best_indices else 0]
    log.info("refitting %s", best_candidate)
    return SearchResult(data.spark.createDataFrame(trials), best_candidate.fit(data))


def _build_varying_param_columns(candidates: Sequence[Learner]) -> list[Column]:
    params = {name: [vars(c)[name] for c in candidates] for name in vars(candidates[0])}
    varying = {name: values for name, values in params.items() if len(set(values)) > 1}
    return [
        get(lit(values), "candidate").alias(name) for name, values in varying.items()
    ]
