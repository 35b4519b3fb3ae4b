"""Experiments on features and training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonemill.functions.sampling import round_robin_fold
from tonemill.plans import experiments
from tonemill.queries.inputs import get_registry_bundle
from tonemill.sources.tables import Tables


def holdout_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how fitting features before the split affects metrics on a 20% holdout.

    Including the holdout when fitting vocabularies and IDF may inflate metrics. Returns one row per
    fit scope ('all' and 'train'), evaluated with naive Bayes.
    """
    tables = Tables(spark, folder)
    is_holdout = round_robin_fold("review_id", 5) == 0
    reviews = tables.read("train_reviews")
    return experiments.evaluate_holdout_leakage(
        reviews, is_holdout, tables.feature_settings()
    )


def vocab_size_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Sweep vocabulary size and minimum document frequency to compare model size and quality.

    Returns one row per parameter combination, evaluated with naive Bayes on the test reviews. A
    model with fewer features is faster to train and deploy.
    """
    tables = Tables(spark, folder)
    metrics = experiments.run_vocabulary_sweep(
        *_read_train_and_test(tables), tables.feature_settings()
    )
    return metrics.drop("n_changed")


def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each text field and preprocessing step contributes to model quality.

    Returns one row for the full baseline and one per ablation, evaluated with naive Bayes on the
    test reviews. ``n_changed`` counts the predictions that differ from the baseline.
    """
    tables = Tables(spark, folder)
    return experiments.run_feature_ablation(
        *_read_train_and_test(tables), tables.feature_settings()
    )


def monthly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest monthly retraining using the live bundle's feature space.

    Estimates the quality of a model trained only on historical data. Returns one row per test month
    that has earlier training reviews.
    """
    train_df, test_df = _read_train_and_test(Tables(spark, folder))
    return experiments.run_monthly_backtest(
        train_df, test_df, get_registry_bundle(spark, folder).space()
    )


def stemmer_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the impact of scoring with a different stemmer than in training, or with none.

    Imported Spark ML models do not record their stemmer, so this shows whether the choice matters.
    Returns one row of ensemble metrics on the test reviews per stemmer. ``n_changed`` counts the
    predictions that differ from those made with the bundle's own stemmer.
    """
    test_df = Tables(spark, folder).read("test_reviews")
    bundle = get_registry_bundle(spark, folder).load()
    metrics = experiments.evaluate_stemmer_mismatch(test_df, bundle)
    return metrics.select("stemmer", "n_rows", "accuracy", "weighted_f1", "n_changed")


def _read_train_and_test(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return tables.read("train_reviews"), tables.read("test_reviews")
