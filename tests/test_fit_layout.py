"""Test the physical layout of training data and that it does not affect the fitted models."""

from contextlib import closing

import numpy as np
import pytest
from pyspark.ml import classification as ml

from tests.support import RULES, make_reviews_df
from tonemill.functions.sampling import round_robin_fold
from tonemill.operators.linear import LinearSvm, LogisticRegression
from tonemill.operators.training_set import TrainingSet, fit_features, index_corpus
from tonemill.settings import FeatureSettings

WORDS = "box lid lamp plug cord knob dial case".split()


@pytest.fixture(scope="module")
def reviews(spark):
    # Synthetic reviews of varying length.
    rng = np.random.default_rng(0)
    texts = [
        " ".join(rng.choice(WORDS, n_words)) for n_words in rng.integers(0, 9, 120)
    ]
    labelled = [
        (1 + ("box" in text or n % 7 == 0), "", text) for n, text in enumerate(texts)
    ]
    return make_reviews_df(spark, labelled)


@pytest.fixture
def svm_fits(monkeypatch):
    """Record the estimator and input DataFrame of each LinearSVC.fit call."""
    calls, original_fit = [], ml.LinearSVC.fit

    def record_and_fit(estimator, df):
        calls.append((estimator, df))
        return original_fit(estimator, df)

    monkeypatch.setattr(ml.LinearSVC, "fit", record_and_fit)
    return calls


def make_training_set(reviews, n_folds):
    fold = round_robin_fold("review_id", n_folds) if n_folds > 1 else None
    return closing(
        fit_features(index_corpus(reviews, fold, n_folds), FeatureSettings(RULES))
    )


@pytest.mark.parametrize("n_folds", [1, 3])
def test_stored_vectors_are_sorted_by_length_within_each_file(spark, reviews, n_folds):
    with make_training_set(reviews.coalesce(1), n_folds) as data:
        expected = data.vectors().collect()
        stored_df = data.stored_vectors()
        assert sorted(stored_df.collect(), key=str) == sorted(expected, key=str)
        for file in stored_df.inputFiles():
            lengths = [
                len(row.features.indices) for row in spark.read.parquet(file).collect()
            ]
            assert lengths == sorted(lengths)


def test_large_fit_avoids_shuffle_and_uses_large_blocks(
    spark, reviews, svm_fits, monkeypatch, capsys
):
    n_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(TrainingSet, "stored_bytes", lambda *_: n_cores << 27)
    with make_training_set(reviews.repartition(n_cores), 3) as data:
        LinearSvm(max_iterations=1).fit(data)
        [(estimator, train_df)] = svm_fits
        train_df.explain()
        assert "Exchange" not in capsys.readouterr().out
        assert train_df.count() == reviews.count()
        assert estimator.getMaxBlockSizeInMB() > 1


def test_layout_does_not_change_fitted_weights(reviews):
    with make_training_set(reviews, 3) as data:
        baseline = ml.LogisticRegression(labelCol="label_idx", regParam=0.01).fit(
            data.vectors()
        )
        intercept, weights = LogisticRegression(reg=0.01).fit(data).contrast()
    np.testing.assert_allclose(
        [intercept, *weights], [baseline.intercept, *baseline.coefficients]
    )
