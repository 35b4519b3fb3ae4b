"""Inference with a model bundle: class scores, predictions, ensemble voting and results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    posexplode,
    struct,
    when,
)

from tonemill.bundle import Bundle
from tonemill.functions import decisions
from tonemill.functions.vectors import class_scores, feature_vector
from tonemill.operators.cleaning import require_columns
from tonemill.operators.copies import deduplicate_by_key
from tonemill.operators.features import HEAD_TERMS, looked_up, looked_up_by_use
from tonemill.operators.reshaping import stack_columns
from tonemill.operators.vocabulary import compute_term_frequencies
from tonemill.settings import ENSEMBLE, FIELDS, MODELS, TextRules

# The column that holds the predicted class index for each model and for the ensemble.
PREDICTION_COLUMNS = {
    **{model: f"{model}_i" for model in MODELS},
    ENSEMBLE: "ensemble_pred",
}

SCORED = "scored"
REJECTED = "rejected"

# Models whose scores are log probabilities. Probabilities below the minimum are reported as 0.
PROBABILISTIC_MODELS = ("nb", "lr")
_MIN_PROBABILITY = 1e-12


def with_scores(reviews: DataFrame, bundle: Bundle) -> DataFrame:
    """Add scores, a struct of each model's scores by class index. Null text is treated as empty."""
    require_columns(reviews, FIELDS)
    return reviews.withColumn(
        "scores", class_scores(feature_vector(bundle.space), bundle.models)
    )


def with_predictions(
    reviews: DataFrame, bundle: Bundle, tie_order: Sequence[int] | None = None
) -> DataFrame:
    """Add scores, each model's predicted class, a votes array of them, and ensemble_pred."""
    return with_votes(with_scores(reviews, bundle), tie_order)


def with_votes(scored: DataFrame, tie_order: Sequence[int] | None = None) -> DataFrame:
    """Add the remaining ``with_predictions`` columns to rows that already have scores."""
    prediction_cols = {
        PREDICTION_COLUMNS[model]: decisions.argmax_class(
            col("scores")[model], tie_order
        )
        for model in scored.schema["scores"].dataType.names
    }
    return (
        scored.withColumns(prediction_cols)
        .withColumn("votes", array(*prediction_cols))
        .withColumn("ensemble_pred", decisions.majority_vote(col("votes")))
    )


def with_true_class(reviews: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add label_idx, the class index of the review's label, or -1 for a null or unknown label."""
    labelled = require_columns(reviews, ["label"])
    return labelled.withColumn(
        "label_idx", decisions.label_to_index(col("label"), labels)
    )


def predict_labelled(reviews: DataFrame, bundle: Bundle) -> DataFrame:
    """Add each review's true class index and the ``with_predictions`` columns."""
    return with_predictions(with_true_class(reviews, bundle.labels), bundle)


def model_scores(reviews: DataFrame, bundle: Bundle) -> DataFrame:
    """Return one row per review and model, with the scores by class index in model_scores."""
    by_model = {model: col("scores")[model] for model in bundle.model_names}
    return stack_columns(
        with_scores(reviews, bundle), by_model, "model", "model_scores"
    )


def explode_scores(scored: DataFrame) -> DataFrame:
    """Explode scores to one row per model and class_idx, with score and probability if defined."""
    by_model = {
        model: col("scores")[model] for model in scored.schema["scores"].dataType.names
    }
    stacked = stack_columns(scored, by_model, "model", "model_scores")
    probability = decisions.probability(col("score"), col("model_scores"))
    zero_if_negligible = when(col("probability") < _MIN_PROBABILITY, 0.0)
    return (
        stacked.select("*", posexplode("model_scores").alias("class_idx", "score"))
        .withColumn(
            "probability", when(col("model").isin(*PROBABILISTIC_MODELS), probability)
        )
        .withColumn("probability", zero_if_negligible.otherwise(col("probability")))
    )


def tally_votes(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add winner, support, tied and label columns from a majority vote over the votes array."""
    votes, winner = col("votes"), col("winner")
    return df.withColumn("winner", decisions.majority_vote(votes)).withColumns(
        {
            "support": decisions.support(votes, winner),
            "tied": decisions.is_tied(votes, winner),
            "label": decisions.index_to_label(winner, labels),
        }
    )


def with_confident_votes(
    reviews: DataFrame, bundle: Bundle, min_lead: float
) -> DataFrame:
    """Add votes, excluding models whose top-class margin is below ``min_lead``."""
    votes = [
        decisions.argmax_with_min_margin(col("scores")[m], min_lead)
        for m in bundle.model_names
    ]
    return with_scores(reviews, bundle).withColumn(
        "votes", array_compact(array(*votes))
    )


def is_complete() -> Column:
    """Check that a request's title and review are both non-null. Empty strings are valid."""
    return col("title").isNotNull() & col("review").isNotNull()


def deduplicate_requests(df: DataFrame) -> DataFrame:
    """Keep one row per request_id. Select the needed columns first to reduce shuffle size."""
    return deduplicate_by_key(df, "request_id")


def score_requests(
    requests: DataFrame, bundle: Bundle, tie_order: Sequence[int] | None = None
) -> DataFrame:
    """Add status, scores, predictions, label, sentiment and support to batch or streaming requests.

    A request with a missing field gets status 'rejected' and null result columns.
    """
    label = decisions.index_to_label("ensemble_pred", bundle.labels)
    prediction_cols = [
        PREDICTION_COLUMNS[model] for model in (*bundle.model_names, ENSEMBLE)
    ]
    result_cols = {
        **{name: col(name) for name in ("scores", *prediction_cols)},
        "label": label,
        "sentiment": decisions.sentiment(label),
        "support": decisions.support(col("votes"), col("ensemble_pred")),
    }
    return (
        with_predictions(requests, bundle, tie_order)
        .withColumn("status", when(is_complete(), SCORED).otherwise(REJECTED))
        .withColumns(
            {name: when(is_complete(), value) for name, value in result_cols.items()}
        )
        .drop("votes")
    )


def build_result_records(requests: DataFrame, bundle: Bundle) -> DataFrame:
    """Return complete requests with sentiment and a (label, index) per model and the ensemble."""
    prediction_structs = [
        struct(
            decisions.index_to_label(column, bundle.labels).alias("label"),
            col(column).alias("index"),
        ).alias(model)
        for model, column in PREDICTION_COLUMNS.items()
    ]
    results = score_requests(requests.where(is_complete()), bundle)
    return results.select(*requests.columns, *prediction_structs, "sentiment")


def score_with_weight_table(
    reviews: DataFrame,
    weights: DataFrame,
    intercepts: Mapping[str, Sequence[float]],
    rules: TextRules,
    max_broadcast: int = HEAD_TERMS,
) -> DataFrame:
    """Return review_id and scores by joining to a weight table too large for executor memory.

    ``weights`` has the schema returned by ``BundleSource.weights_by_term``, but may omit idx; the
    most frequent terms are then found by counting. The text is read once.
    """
    terms = compute_term_frequencies(
        reviews.select("review_id", *FIELDS), rules, keep_empty=True
    )

    def sum_scores(model: str) -> Column:
        sums = (
            F.sum(col("tfidf") * col(model)[idx])
            for idx in range(len(intercepts[model]))
        )
        return array(
            *(coalesce(s, lit(0.0)) + b for s, b in zip(sums, intercepts[model]))
        )

    scores = struct(*(sum_scores(model).alias(model) for model in intercepts)).alias(
        "scores"
    )
    join_fn = looked_up if "idx" in weights.columns else looked_up_by_use
    return (
        join_fn(terms, weights, max_broadcast=max_broadcast)
        .groupBy("review_id")
        .agg(scores)
    )
