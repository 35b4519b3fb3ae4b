"""Test reports and experiments on small synthetic datasets against hand-calculated values."""

import math
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, expr, least, lit, make_date

from tests.support import RULES, make_reviews_df, rows, make_tiny_bundle
from tonemill.operators import (
    curves,
    diagnostics,
    explanations,
    resampling,
    term_reports,
)
from tonemill.operators.scoring import predict_labelled
from tonemill.plans import experiments
from tonemill.settings import FeatureSettings

BUNDLE = make_tiny_bundle()
FEATURES = FeatureSettings(RULES)
LR = "model = 'lr'"


@pytest.fixture
def judged(spark):
    """Return positive (margins 3.5, 1.5, -0.5), negative (1.5, -2.5) and unlabelled reviews."""
    records = [("2", "good", "good"), ("2", "good", ""), ("2", "", "")]
    records += [("1", "good", ""), ("1", "bad", "zzz"), (None, "good", "")]
    return make_reviews_df(spark, records, "string")


@pytest.fixture
def train(spark):
    return make_reviews_df(spark, [(2, "loved", "box")] * 3 + [(1, "hated", "box")] * 2)


@pytest.fixture
def test(spark):
    return make_reviews_df(spark, [("2", "loving", ""), ("1", "hating", "")], "string")


def with_posted_month(reviews, month):
    posted_date = make_date(lit(2024), month, lit(9))
    return reviews.withColumn("posted_at", posted_date.cast("timestamp_ntz"))


def test_ranking_metrics_give_ties_half_credit(judged):
    (metrics,) = rows(curves.compute_ranking_metrics(judged, BUNDLE).where(LR))
    assert metrics == ("lr", 3, 2, 4.5 / 6, pytest.approx((1 + 2 / 3 + 3 / 4) / 3))


def test_threshold_curve(judged):
    assert rows(
        curves.compute_threshold_curve(judged, BUNDLE).where(LR).drop("model")
    ) == [
        (-250, 3, 2, 0, 0, 6 / 8, False),
        (-50, 3, 1, 0, 1, 6 / 7, True),
        (150, 2, 1, 1, 1, 4 / 6, False),
        (350, 1, 0, 2, 2, 2 / 4, False),
    ]


def test_calibration_bins(judged):
    bins = curves.compute_calibration(judged, BUNDLE).where(LR)
    p = 1 / (1 + math.exp(-1.5))
    shares = rows(bins, "bin", "n_rows", "positive_share")
    assert shares == [(0, 1, 0.0), (3, 1, 1.0), (8, 2, 0.5), (9, 1, 1.0)]
    (mixed_bin,) = rows(bins.where("bin = 8"), "mean_probability", "brier")
    assert mixed_bin == pytest.approx((p, (p**2 + (1 - p) ** 2) / 2))


def test_compare_bundles_with_swapped_labels(judged):
    bundles = {"ours": BUNDLE, "theirs": replace(BUNDLE, labels=("2", "1"))}
    assert rows(diagnostics.compare_bundles(judged, bundles).where(LR)) == [
        ("lr", 0, 3, 2, 1, 6, 0.2)
    ]


def test_top_weights_audit_reports_term_usage(judged):
    assert rows(
        explanations.audit_top_weights(judged, BUNDLE).where(LR).drop("model")
    ) == [
        (0, 1, "title", "bad", -2.0, 1, 1.0),
        (0, 2, "review", "bad", -2.0, 0, None),
        (1, 1, "title", "good", 2.0, 3, 2 / 3),
        (1, 2, "review", "good", 2.0, 1, 1.0),
    ]


def test_explanation_ranks_terms_by_contribution(spark):
    review = make_reviews_df(spark, [(1, "good", "bad bad zzz")])
    result = explanations.get_top_contributions(review, "review_id", BUNDLE)
    assert rows(result) == [(0, 1, "review", "bad", -4.0), (0, 2, "title", "good", 2.0)]


def test_coverage_counts_oov_terms_and_reviews_without_known_terms(judged):
    result = term_reports.compute_coverage_by_month(
        with_posted_month(judged, lit(1)), {"tiny": BUNDLE.space}
    )
    assert rows(result.drop("bundle", "month_start")) == [
        ("review", 6, 2, 1, 1, 5, 0.5),
        ("title", 6, 5, 0, 0, 1, 0.0),
    ]


def test_vocabulary_drift_keeps_only_terms_meeting_min_document_frequency(
    spark, judged
):
    saved_vocabulary = spark.createDataFrame(BUNDLE.space.to_table())
    result = term_reports.compute_vocabulary_drift(judged, saved_vocabulary, FEATURES)
    assert rows(result, "field", "term", "status", "doc_count", "new_idf") == [
        ("review", "bad", "dropped", 0, None),
        ("review", "good", "dropped", 1, None),
        ("title", "bad", "dropped", 1, None),
        ("title", "good", "kept", 4, pytest.approx(math.log(7 / 5))),
    ]


def test_ablation_accuracy_drops_only_without_titles_or_stemming(train, test):
    result = experiments.run_feature_ablation(train, test, FEATURES)
    assert rows(result, "variant", "n_features", "accuracy", "n_changed") == [
        ("full", 3, 1.0, 0),
        ("keep_stop_words", 3, 1.0, 0),
        ("no_idf", 3, 1.0, 0),
        ("no_stemming", 3, 0.5, 1),
        ("review_only", 1, 0.5, 1),
        ("title_only", 2, 1.0, 0),
    ]


def test_vocabulary_sweep_accuracy_drops_when_negative_term_is_excluded(train, test):
    result = experiments.run_vocabulary_sweep(train, test, FEATURES, (1, 2), (2, 4))
    expected = [(1, 2, 2, 0.5), (1, 4, 1, 0.5), (2, 2, 3, 1.0), (2, 4, 1, 0.5)]
    assert rows(result, "vocab_size", "min_docs", "n_features", "accuracy") == expected


def test_holdout_leaks_term_into_vocabulary(train):
    result = experiments.evaluate_holdout_leakage(
        train, col("review_id") == 4, FEATURES
    )
    assert rows(result) == [("all", 3, 4, 1, 0.0, 0.0), ("train", 2, 4, 1, 0.0, 0.0)]


def test_plural_is_out_of_vocabulary_without_stemming(spark):
    result = experiments.evaluate_stemmer_mismatch(
        make_reviews_df(spark, [(2, "goods", "")]), BUNDLE
    )
    expected = [("extended", 1.0, 0), ("none", 0.0, 1), ("porter", 1.0, 0)]
    assert rows(result, "stemmer", "accuracy", "n_changed") == expected


def test_backtest_trains_only_on_earlier_months(spark):
    train_df = make_reviews_df(spark, [(2, "good", ""), (1, "bad", ""), (1, "bad", "")])
    train_df = with_posted_month(
        train_df, least(col("review_id") + 1, lit(2)).cast("int")
    )
    test_df = with_posted_month(
        make_reviews_df(spark, [(1, "bad", "")] * 3), expr("int(review_id + 1)")
    )
    result = experiments.run_monthly_backtest(train_df, test_df, BUNDLE.space)
    expected = [(date(2024, 2, 1), 1, 0.0), (date(2024, 3, 1), 3, 1.0)]
    assert rows(result, "month_start", "n_train", "accuracy") == expected


def test_empty_test_set_still_returns_all_report_rows(train, test):
    intervals = resampling.compute_bootstrap_f1(predict_labelled(test.limit(0), BUNDLE))
    assert rows(intervals) == [
        (m, 0, None, None, None) for m in ("ensemble", "lr", "nb", "svm")
    ]
    sweep = experiments.run_vocabulary_sweep(
        train, test.limit(0), FEATURES, (1, 2), (2,)
    )
    assert rows(sweep, "vocab_size", "accuracy") == [(1, None), (2, None)]
