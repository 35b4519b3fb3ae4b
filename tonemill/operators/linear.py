"""Logistic regression and linear support vector machines, fitted by Spark ML.

Penalties apply to standardised features; the returned weights apply to unscaled values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.ml import classification as ml
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit

from tonemill.bundle import LinearModel
from tonemill.errors import UsageError
from tonemill.operators.training_set import TrainingSet
from tonemill.runtime import run_in_parallel

# Bytes of stored vectors per task. Each iteration sends one gradient per task, so tasks need enough
# rows to amortise that cost. Tuning trials run concurrently, so each needs fewer tasks.
_MIN_TASK_BYTES = 1 << 20
_MIN_TRIAL_TASK_BYTES = 8 << 20
_MAX_TASK_BYTES = 64 << 20
# Approximate maximum fan-in per node in the tree aggregation of gradients.
_GRADIENT_FAN_IN = 32
# Each row block requires a pass over all weights, so it should hold far more entries than weights.
_BLOCK_MB = 4.0


@dataclass(frozen=True)
class LogisticRegression:
    """Logistic regression with an elastic-net penalty: binary for two classes, else multinomial.

    ``only_labels`` restricts training to reviews with those labels. ``start`` is a binary model in
    the same feature space whose weights warm-start the optimiser.
    """

    reg: float = 0.01
    l1_ratio: float = 0.0
    max_iterations: int = 100
    always_multinomial: bool = False
    only_labels: tuple[str, ...] | None = None
    start: LinearModel | None = field(default=None, repr=False)

    def fit(self, data: TrainingSet, folds: Sequence[int] | None = None) -> LinearModel:
        """Fit on the given folds (all by default), using the classes present in them."""
        folds = data.all_folds if folds is None else folds
        selected_labels = self.only_labels or data.labels
        classes = [
            idx for idx in data.classes_in(folds) if data.labels[idx] in selected_labels
        ]
        if not classes:
            raise UsageError(
                f"there are no reviews labelled {' or '.join(selected_labels)}"
            )
        if len(classes) == 1:
            return _build_constant_model(classes[0], data)
        estimator = ml.LogisticRegression(
            regParam=self.reg,
            elasticNetParam=self.l1_ratio,
            maxIter=self.max_iterations,
            family="multinomial" if self.always_multinomial else "auto",
        )
        if self.start is not None:
            _set_initial_model(estimator, self.start)
        target = array_position(lit(classes), col("label_idx")) - 1
        fitted = LinearModel.from_logistic(
            _fit(estimator, data, folds, classes, target)
        )
        return _to_linear_model(fitted, classes, data)


@dataclass(frozen=True)
class LinearSvm:
    """One-vs-rest linear support vector machine classifier."""

    reg: float = 0.1
    max_iterations: int = 100

    def fit(self, data: TrainingSet, folds: Sequence[int] | None = None) -> LinearModel:
        """Fit on the given folds (all by default), using the classes present in them."""
        folds = data.all_folds if folds is None else folds
        classes = data.classes_in(folds)
        if len(classes) == 1:
            return _build_constant_model(classes[0], data)

        def fit_one_vs_rest(class_idx: int) -> np.ndarray:
            estimator = ml.LinearSVC(regParam=self.reg, maxIter=self.max_iterations)
            model = _fit(estimator, data, folds, classes, col("label_idx") == class_idx)
            return np.append(model.intercept, model.coefficients.toArray())

        if len(classes) == 2:
            # With two classes the models differ only in sign, so one fit gives both.
            params = np.outer([-1.0, 1.0], fit_one_vs_rest(classes[1])) + 0.0
        else:
            fit_jobs = [partial(fit_one_vs_rest, idx) for idx in classes]
            params = np.vstack(run_in_parallel(data.spark, fit_jobs))
        return _to_linear_model(LinearModel(params[:, 0], params[:, 1:]), classes, data)


def _fit(
    estimator: ml.Classifier,
    data: TrainingSet,
    folds: Sequence[int],
    classes: Sequence[int],
    target: Column,
) -> ml.ClassificationModel:
    n_tasks = _choose_task_count(data, folds)
    depth = max(2, math.ceil(math.log(n_tasks, _GRADIENT_FAN_IN)))
    train_df = _limit_partitions(
        _select_training_examples(data, folds, classes, target), n_tasks
    )
    with data.fit_memory.reserved(data.cached_bytes(folds)):
        return (
            estimator.setAggregationDepth(depth)
            .setMaxBlockSizeInMB(_BLOCK_MB)
            .fit(train_df)
        )


def _limit_partitions(df: DataFrame, n_tasks: int) -> DataFrame:
    """Coalesce to at most ``n_tasks`` partitions, repartitioning only if cores would be idle."""
    parallelism = min(n_tasks, df.sparkSession.sparkContext.defaultParallelism)
    needs_repartition = parallelism > 1 and df.rdd.getNumPartitions() < parallelism
    return df.repartition(n_tasks) if needs_repartition else df.coalesce(n_tasks)


def _choose_task_count(data: TrainingSet, folds: Sequence[int]) -> int:
    """Choose the task count for a fit. Cross-validation trials share cores if memory allows."""
    min_bytes = _MIN_TASK_BYTES
    n_cores = data.spark.sparkContext.defaultParallelism
    if len(folds) < len(data.all_folds):
        max_concurrent_fits = max(
            data.fit_memory.n_bytes // data.cached_bytes(folds), 1
        )
        min_bytes = _MIN_TRIAL_TASK_BYTES
        n_cores = math.ceil(n_cores / min(max_concurrent_fits, len(data.all_folds)))
    n_bytes = data.stored_bytes(folds)
    return max(
        math.ceil(n_bytes / _MAX_TASK_BYTES),
        min(n_cores, math.ceil(n_bytes / min_bytes)),
    )


def _select_training_examples(
    data: TrainingSet, folds: Sequence[int], classes: Sequence[int], target: Column
) -> DataFrame:
    is_selected = col("fold").isin(*folds) & col("label_idx").isin(*classes)
    train_df = data.stored_vectors().where(is_selected)
    return train_df.select(target.cast("double").alias("label"), "features")


def _to_linear_model(
    fitted: LinearModel, classes: Sequence[int], data: TrainingSet
) -> LinearModel:
    """Map classes to corpus label indices and drop the dummy feature used for an empty space."""
    weights = fitted.weights[:, : data.space.n_features]
    return LinearModel(fitted.intercepts, weights).placed_at(classes, len(data.labels))


def _build_constant_model(class_idx: int, data: TrainingSet) -> LinearModel:
    zero_model = LinearModel(np.zeros(1), np.zeros((1, data.space.n_features)))
    return _to_linear_model(zero_model, [class_idx], data)


def _set_initial_model(
    estimator: ml.LogisticRegression, initial_model: LinearModel
) -> None:
    """Set initial weights on the JVM estimator, since Spark ML exposes no parameter for them."""
    intercept, weights = initial_model.contrast()
    java_model = estimator._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        estimator.uid,
        Vectors.dense(weights),
        intercept,
    )
    estimator._java_obj.setInitialModel(java_model)
