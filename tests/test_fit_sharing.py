"""Tests for sharing cluster memory and cores between concurrent fits."""

import threading
import time
from contextlib import closing
from dataclasses import replace
from functools import partial

import pytest
from pyspark.ml import classification as ml

from tests.support import RULES, make_reviews_df
from tonemill.functions.sampling import round_robin_fold
from tonemill.operators.linear import LinearSvm
from tonemill.operators.training_set import TrainingSet, fit_features, index_corpus
from tonemill.runtime import MemoryBudget, run_in_parallel
from tonemill.settings import FeatureSettings

TRIAL_FOLDS = ([0, 1], [0, 2], [1, 2])


@pytest.fixture(scope="module")
def data(spark):
    reviews = make_reviews_df(spark, [(1, "bad", "awful"), (2, "good", "solid")] * 6)
    corpus = index_corpus(reviews, round_robin_fold("review_id"), 3)
    with closing(fit_features(corpus, FeatureSettings(RULES))) as training_set:
        yield training_set


def test_fits_on_many_short_reviews_run_concurrently(spark, data, monkeypatch):
    barrier = threading.Barrier(len(TRIAL_FOLDS), timeout=60)
    original_fit = ml.LinearSVC.fit

    def fit_after_barrier(estimator, df):
        barrier.wait()
        return original_fit(estimator, df)

    monkeypatch.setattr(ml.LinearSVC, "fit", fit_after_barrier)
    large_corpus = replace(data.corpus, n_rows=data.corpus.n_rows * 1_000_000)
    with closing(TrainingSet(large_corpus, data.space)) as large_data:
        models = run_in_parallel(
            spark,
            [partial(LinearSvm().fit, large_data, folds) for folds in TRIAL_FOLDS],
        )
    assert all(model.weights.any() for model in models)


def test_cached_bytes_scales_with_row_and_term_counts(data):
    assert [data.cached_bytes(folds) for folds in ([0], [0, 1, 2])] == [
        4 * 3 * 12,
        12 * 3 * 12,
    ]


@pytest.mark.parametrize(("n_bytes", "most"), [(40, 2), (60, 1), (500, 1)])
def test_memory_budget_limits_concurrency_and_runs_oversized_actions_alone(
    spark, n_bytes, most
):
    budget, running = MemoryBudget(100), []

    def count_running():
        with budget.reserved(n_bytes):
            running.append(None)
            time.sleep(0.05)
            n_running = len(running)
            running.pop()
        return n_running

    assert max(run_in_parallel(spark, [count_running] * 6)) <= most
