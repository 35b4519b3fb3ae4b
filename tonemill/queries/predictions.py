"""Inference queries for saved bundles: scores, ensemble votes, results and explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonemill.functions.decisions import index_to_label
from tonemill.operators import explanations, scoring, summaries
from tonemill.operators.scoring import PREDICTION_COLUMNS
from tonemill.queries.inputs import predict_with_live_bundle, get_registry_bundle, table
from tonemill.runtime import materialise
from tonemill.sources.registry import PRIOR, STARS
from tonemill.sources.tables import Tables
from tonemill.sources.wide_bundle import WideBundle

_SCORE_COLUMNS = ("review_id", "model", "class_idx", "score", "probability")


def saved_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each test review's score and probability for every model and class.

    All predictions are derived from these scores. The probability is null for the SVM.
    """
    scored = scoring.with_scores(
        table(spark, folder, "test_reviews"), get_registry_bundle(spark, folder).load()
    )
    return scoring.explode_scores(scored).select(*_SCORE_COLUMNS)


def joined_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``saved_scores`` using joins, with the broadcast limited to half the weight rows."""
    live_artifacts = get_registry_bundle(spark, folder)
    reviews = table(spark, folder, "test_reviews")
    weights = materialise(live_artifacts.weights_by_term(), "weights")
    max_broadcast_rows = weights.count() // 2
    scored = scoring.score_with_weight_table(
        reviews,
        weights,
        live_artifacts.intercepts(),
        live_artifacts.rules(),
        max_broadcast_rows,
    )
    return scoring.explode_scores(scored).select(*_SCORE_COLUMNS)


def wide_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each test review's model predictions, ensemble vote and label from the wide bundle.

    Its vocabulary is unbounded and grows with the corpus, so weights are joined to review terms
    instead of being collected. Reviews with no in-vocabulary terms are scored on intercepts alone.
    """
    wide_bundle = WideBundle.read(Tables(spark, folder))
    reviews = table(spark, folder, "test_reviews")
    scored = scoring.score_with_weight_table(
        reviews, wide_bundle.weights, wide_bundle.intercepts, wide_bundle.rules
    )
    label = index_to_label("ensemble_pred", wide_bundle.labels).alias("label")
    return scoring.with_votes(scored).select(
        "review_id", *PREDICTION_COLUMNS.values(), label
    )


def predict_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Return each test review's true class, three model predictions and ensemble prediction.

    One row per review, using the live bundle's class indices. The true class is -1 when the label
    is missing or unknown.
    """
    predictions = predict_with_live_bundle(spark, folder)
    return predictions.select("review_id", "label_idx", *PREDICTION_COLUMNS.values())


def majority_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Predict star ratings by majority vote of three models, breaking ties by model order.

    One row per review. With five classes all three models can disagree, which ``tied`` flags.
    """
    bundle = get_registry_bundle(spark, folder, STARS).load()
    predictions = scoring.with_predictions(table(spark, folder, "star_reviews"), bundle)
    tally = scoring.tally_votes(predictions, bundle.labels)
    return tally.select("review_id", "votes", "winner", "support", "tied", "label")


def confident_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Predict star ratings by majority vote of the models whose top class leads by at least 0.5.

    Trades coverage for accuracy. Returns one row per review; if every model abstains, ``winner``
    is -1 and ``label`` is null.
    """
    bundle = get_registry_bundle(spark, folder, STARS).load()
    predictions = scoring.with_confident_votes(
        table(spark, folder, "star_reviews"), bundle, min_lead=0.5
    )
    return scoring.tally_votes(predictions, bundle.labels).select(
        "review_id", "votes", "winner", "label"
    )


def result_record(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prior bundle's predicted label and class index for each model and the ensemble.

    One row per deduplicated request with both a title and a review. The prior bundle's class
    indices are reversed, so sentiment is derived from the label rather than the index.
    """
    requests = table(spark, folder, "score_requests").select(
        "request_id", "title", "review"
    )
    bundle = get_registry_bundle(spark, folder, PRIOR).load()
    return scoring.build_result_records(scoring.deduplicate_requests(requests), bundle)


def explain_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five terms contributing most to each request's logistic regression margin.

    One row per request and rank. Positive contributions favour class 1; terms with zero
    contribution are excluded.
    """
    requests = _read_complete_requests(spark, folder)
    bundle = get_registry_bundle(spark, folder).load()
    return explanations.get_top_contributions(requests, "request_id", bundle)


def top_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's highest-weighted terms and their agreement with the test labels.

    Returns the top 25 per model and class. A large weight with low agreement suggests that the
    model learned the wrong association for that term.
    """
    bundle = get_registry_bundle(spark, folder).load()
    return explanations.audit_top_weights(table(spark, folder, "test_reviews"), bundle)


def product_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the predicted sentiment of scoring requests by product.

    Returns one row per product, including its distinct session count and latest sentiment.
    Requests with a null product ID are grouped into a single row.
    """
    requests = _read_complete_requests(spark, folder)
    bundle = get_registry_bundle(spark, folder).load()
    return summaries.aggregate_sentiment_by_product(
        scoring.score_requests(requests, bundle)
    )


def _read_complete_requests(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "score_requests").where(scoring.is_complete())
