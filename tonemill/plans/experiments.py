"""Feature and training data experiments, using naive Bayes because it is cheap to refit."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, col, count, lit, size, when

from tonemill.bundle import Bundle, FeatureSpace, LinearModel
from tonemill.functions.decisions import argmax_class, class_indices_by_label
from tonemill.functions.periods import month_start
from tonemill.functions.vectors import class_scores, feature_vector
from tonemill.operators.metrics import unpivot_predictions, compute_weighted_metrics
from tonemill.operators.naive_bayes import NaiveBayes
from tonemill.operators.scoring import with_predictions, with_true_class
from tonemill.operators.training_set import (
    TrainingSet,
    fit_feature_variants,
    fit_features,
    index_corpus,
)
from tonemill.operators.tuning import compute_fold_metrics
from tonemill.runtime import (
    collect_at_most,
    materialise,
    run_in_parallel,
    create_small_dataframe,
)
from tonemill.settings import FIELDS, STEMMERS, FeatureSettings

_MAX_MONTHS = 1200


def compare_variants(test_df: DataFrame, variants: Sequence[TrainingSet]) -> DataFrame:
    """Fit naive Bayes on each variant and evaluate it on the test set. Their labels must match.

    Returns one row per variant, indexed from 0, with weighted metrics and n_changed, the number of
    predictions that differ from variant 0. Variants with the same text rules share term counts.
    """
    labels = variants[0].labels
    df = with_true_class(test_df, labels)
    pred_cols = {}
    for group, rules in enumerate(dict.fromkeys(data.space.rules for data in variants)):
        group_variants = {
            i: data for i, data in enumerate(variants) if data.space.rules == rules
        }
        count_space = _build_count_space(
            [data.space for data in group_variants.values()]
        )
        models = {
            f"v{i}": _project_to_count_space(
                NaiveBayes().fit(data), data.space, count_space
            )
            for i, data in group_variants.items()
        }
        df = df.withColumn(
            f"scores_{group}", class_scores(feature_vector(count_space), models)
        )
        for i in group_variants:
            pred_cols[i] = argmax_class(
                col(f"scores_{group}.v{i}"), class_indices_by_label(labels)
            )
    return _compare_to_baseline(df, pred_cols, baseline=0)


def evaluate_stemmer_mismatch(test_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Evaluate a bundle's ensemble with each stemmer; n_changed is relative to its own stemmer."""
    df = with_true_class(test_df, bundle.labels)
    for stemmer in STEMMERS:
        space = replace(
            bundle.space, rules=replace(bundle.space.rules, stemmer=stemmer)
        )
        scored = with_predictions(df, replace(bundle, space=space))
        df = scored.select(*df.columns, col("ensemble_pred").alias(stemmer))
    pred_cols = {stemmer: col(stemmer) for stemmer in STEMMERS}
    metrics = _compare_to_baseline(df, pred_cols, baseline=bundle.space.rules.stemmer)
    return metrics.withColumnRenamed("variant", "stemmer")


def run_vocabulary_sweep(
    train_df: DataFrame,
    test_df: DataFrame,
    base: FeatureSettings,
    vocab_sizes: Sequence[int] = (100, 1_000, 10_000, 30_000),
    min_docs: Sequence[int] = (2, 10),
) -> DataFrame:
    """Report feature count and metrics for each vocabulary size and minimum document frequency."""
    grid = list(itertools.product(vocab_sizes, min_docs))
    settings = {
        point: replace(base, vocab_size=point[0], min_docs=point[1]) for point in grid
    }
    return _evaluate_settings(
        train_df, test_df, settings, "vocab_size int, min_docs int"
    )


def run_feature_ablation(
    train_df: DataFrame, test_df: DataFrame, base: FeatureSettings
) -> DataFrame:
    """Measure the contribution of each text field and preprocessing step by removing it."""
    settings = {
        ("full",): base,
        **{(f"{field}_only",): replace(base, fields=(field,)) for field in FIELDS},
        ("keep_stop_words",): replace(
            base, rules=replace(base.rules, stop_words=frozenset())
        ),
        ("no_stemming",): replace(base, rules=replace(base.rules, stemmer="none")),
        ("no_idf",): replace(base, use_idf=False),
    }
    metrics = _evaluate_settings(train_df, test_df, settings, "name string")
    return metrics.withColumnRenamed("name", "variant")


def evaluate_holdout_leakage(
    reviews: DataFrame, is_holdout: Column, settings: FeatureSettings
) -> DataFrame:
    """Compare holdout metrics with features fitted on 'all' reviews versus 'train' reviews only."""
    spark = reviews.sparkSession
    holdout_df = reviews.where(is_holdout & col("label").isNotNull())
    corpora = {"all": index_corpus(reviews, fold=when(~is_holdout, 0))}
    corpora["train"] = index_corpus(
        reviews.where(~is_holdout), labels=corpora["all"].labels
    )
    variants = run_in_parallel(
        spark, [partial(fit_features, c, settings) for c in corpora.values()]
    )
    n_train = int(corpora["all"].n_rows.sum())
    metadata = create_small_dataframe(
        spark,
        [
            (i, scope, variants[i].space.n_features, n_train)
            for i, scope in enumerate(corpora)
        ],
        "variant int, fit_scope string, n_features int, n_train bigint",
    ).withColumn("n_holdout", holdout_df.agg(count("*")).scalar())
    metrics = create_small_dataframe(
        spark, [], "variant int, accuracy double, weighted_f1 double"
    )
    if n_train:
        metrics = compare_variants(holdout_df, variants).select(metrics.columns)
    return metadata.join(metrics, "variant", "left").drop("variant")


def run_monthly_backtest(
    train_df: DataFrame, test_df: DataFrame, space: FeatureSpace
) -> DataFrame:
    """Evaluate each test month with a model fitted on training reviews from earlier months.

    Each training review is assigned to the fold of the first test month after its own. Models are
    fitted on an expanding window of folds, so one pass over each table covers all months.
    """
    spark = train_df.sparkSession
    month = month_start(col("posted_at"))
    months_df = test_df.select(month.alias("month")).dropna().distinct()
    months = sorted(
        collect_at_most(months_df, _MAX_MONTHS, "months")["month"].to_pylist()
    )
    month_array = lit(months).cast("array<date>")
    next_month_idx = size(F.filter(month_array, lambda test_month: test_month <= month))
    eligible = train_df.where(month < array_max(month_array))
    data = TrainingSet(
        index_corpus(eligible, next_month_idx, max(len(months), 1)), space
    )
    n_train = data.corpus.n_rows.sum(axis=1).cumsum().tolist()
    splits = [
        (fold, start, n_train[fold])
        for fold, start in enumerate(months)
        if n_train[fold]
    ]

    models = {fold: [NaiveBayes().fit(data, range(fold + 1))] for fold, _, _ in splits}
    vectors = (
        with_true_class(test_df, data.labels)
        .withColumn("fold", array_position(month_array, month) - 1)
        .withColumn("features", feature_vector(space))
    )
    metrics = compute_fold_metrics(vectors, models, data.labels).drop("candidate")
    metadata = create_small_dataframe(
        spark, splits, "fold int, month_start date, n_train bigint"
    )
    return (
        metadata.join(metrics, "fold")
        .drop("fold")
        .withColumnRenamed("n_rows", "n_test")
    )


def _compare_to_baseline(
    df: DataFrame, pred_cols: Mapping[str | int, Column], baseline: str | int
) -> DataFrame:
    is_changed = (col("pred_idx") != pred_cols[baseline]).alias("changed")
    confusion_counts = materialise(
        unpivot_predictions(df, pred_cols, "variant")
        .groupBy("variant", "label_idx", "pred_idx", is_changed)
        .agg(F.sum("n_rows").alias("n_rows")),
        "cells",
    )
    n_changed = F.sum(when(col("changed"), col("n_rows")).otherwise(0)).alias(
        "n_changed"
    )
    change_counts = confusion_counts.groupBy("variant").agg(n_changed)
    return compute_weighted_metrics(confusion_counts, ["variant"]).join(
        change_counts, "variant"
    )


def _evaluate_settings(
    train_df: DataFrame,
    test_df: DataFrame,
    settings: Mapping[tuple, FeatureSettings],
    key_schema: str,
) -> DataFrame:
    variants = fit_feature_variants(index_corpus(train_df), list(settings.values()))
    metadata = create_small_dataframe(
        train_df.sparkSession,
        [(i, *key, variants[i].space.n_features) for i, key in enumerate(settings)],
        f"variant int, {key_schema}, n_features int",
    )
    metrics = compare_variants(test_df, variants)[
        "variant", "accuracy", "weighted_f1", "n_changed"
    ]
    return (
        metadata.join(metrics, "variant", "left").drop("variant").fillna(0, "n_changed")
    )


def _build_count_space(spaces: Sequence[FeatureSpace]) -> FeatureSpace:
    """Build a raw term count feature space from the union of the given spaces' vocabularies."""
    terms = {
        f: pa.concat_arrays([space.terms[f] for space in spaces]).unique()
        for f in FIELDS
    }
    return FeatureSpace(spaces[0].rules, terms, np.ones(sum(map(len, terms.values()))))


def _project_to_count_space(
    model: LinearModel, space: FeatureSpace, count_space: FeatureSpace
) -> LinearModel:
    """Project ``model`` from ``space`` into ``count_space``, preserving its scores."""
    indices = np.concatenate(
        [count_space.features_of(field, space.terms[field]) for field in FIELDS]
    )
    weights = np.zeros((len(model.intercepts), count_space.n_features))
    weights[:, indices] = model.weights * space.idf
    return LinearModel(model.intercepts, weights)
