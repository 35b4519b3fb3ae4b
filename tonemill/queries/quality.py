"""Evaluation metrics and error analysis for saved bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators import curves, diagnostics, metrics, resampling, sketches
from tonemill.operators.scoring import PREDICTION_COLUMNS, predict_labelled
from tonemill.queries.inputs import predict_with_live_bundle, get_registry_bundle, table
from tonemill.runtime import run_in_parallel
from tonemill.settings import ENSEMBLE
from tonemill.sources.registry import LIVE, PRIOR, STARS


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix for each model and the ensemble.

    Returns one row per non-empty (true class, predicted class) cell. ``class_share`` is the cell
    count as a fraction of its true class.
    """
    return metrics.compute_confusion_matrix(predict_with_live_bundle(spark, folder))


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 per star rating for each model and the ensemble.

    Weighted metrics can hide a rating with zero recall. Includes every class, plus class -1 if
    any labels are unknown.
    """
    bundle = get_registry_bundle(spark, folder, STARS).load()
    predictions = predict_labelled(table(spark, folder, "star_reviews"), bundle)
    return metrics.build_class_report(predictions, bundle.labels)


def metrics_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ensemble metrics per product.

    Helps identify products whose reviews are often misclassified. Metrics use only that product's
    reviews, so check ``n_rows`` for small sample sizes.
    """
    ensemble_columns = {ENSEMBLE: PREDICTION_COLUMNS[ENSEMBLE]}
    predictions = metrics.unpivot_predictions(
        predict_with_live_bundle(spark, folder), ensemble_columns
    )
    return metrics.compute_weighted_metrics(predictions, ["product_id"])


def vote_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Count vote patterns to show where models disagree and whether the ensemble is correct.

    Returns one row per observed combination of true class and three model predictions, with its
    share of the test reviews.
    """
    return diagnostics.count_vote_patterns(predict_with_live_bundle(spark, folder))


def accuracy_by_month_and_length(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy by posting month and text length, with subtotals.

    One row per model, month and token-count bucket; a month or bucket of 'all' marks a subtotal.
    """
    reviews = table(spark, folder, "test_reviews")
    return diagnostics.compute_accuracy_by_month_and_length(
        reviews, get_registry_bundle(spark, folder).load()
    )


def worst_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ensemble's 100 highest-confidence misclassifications per class.

    Intended for manual inspection: these reviews are often mislabelled or reveal feature gaps.
    """
    return diagnostics.find_worst_errors(predict_with_live_bundle(spark, folder))


def bundle_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the live and prior bundles using McNemar's paired test.

    Returns one row per model. A statistic above 3.84 means that the difference is significant at
    the 5% level.
    """
    bundle_names = (LIVE, PRIOR)
    bundles = run_in_parallel(
        spark, [get_registry_bundle(spark, folder, name).load for name in bundle_names]
    )
    reviews = table(spark, folder, "test_reviews")
    return diagnostics.compare_bundles(reviews, dict(zip(bundle_names, bundles)))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact ROC AUC and average precision for each model.

    Both are threshold-independent measures of how well positive reviews rank above negative ones.
    Reviews with unknown labels are excluded.
    """
    return curves.compute_ranking_metrics(
        table(spark, folder, "test_reviews"), get_registry_bundle(spark, folder).load()
    )


def threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's confusion counts at thresholds in steps of 0.01 and flag the best.

    Shows the trade-off between false positives and false negatives. ``cut`` is the margin
    threshold in hundredths; only bins containing at least one review are returned.
    """
    return curves.compute_threshold_curve(
        table(spark, folder, "test_reviews"), get_registry_bundle(spark, folder).load()
    )


def calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted probabilities with observed positive rates.

    Returns one row per model and probability bin of width 0.1. A large gap between
    ``mean_probability`` and ``positive_share`` indicates poor calibration.
    """
    return curves.compute_calibration(
        table(spark, folder, "test_reviews"), get_registry_bundle(spark, folder).load()
    )


def sampled_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each model's accuracy from a 10% random sample of the test reviews.

    A quick check at a tenth of the cost of a full evaluation. The sample is deterministic and
    shared by all models.
    """
    reviews = table(spark, folder, "test_reviews")
    return resampling.compute_sampled_accuracy(
        reviews, get_registry_bundle(spark, folder).load()
    )


def bootstrap_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's weighted F1 with a 95% bootstrap confidence interval.

    Indicates whether the test set is large enough to rank the models. Returns one row per model,
    based on 200 seeded resamples.
    """
    return resampling.compute_bootstrap_f1(predict_with_live_bundle(spark, folder))


def approx_margin_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each model's daily margin quantiles on requests to monitor drift without labels.

    Returns one row per model, arrival date and percentile. Requests are deduplicated and must have
    both a title and a review.
    """
    requests = table(spark, folder, "score_requests")
    return sketches.estimate_daily_margin_quantiles(
        requests, get_registry_bundle(spark, folder).load()
    )
