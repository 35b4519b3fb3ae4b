"""Error analysis, model disagreement and bundle comparison."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_format,
    lit,
    size,
    struct,
    when,
)

from tonemill.bundle import Bundle
from tonemill.functions.decisions import index_to_label, margin, support
from tonemill.functions.tokens import tokens
from tonemill.operators.metrics import (
    unpivot_predictions,
    count_correct,
    divide_or_zero,
    count_votes,
)
from tonemill.operators.reshaping import stack_columns, top_k_per_group
from tonemill.operators.scoring import (
    PREDICTION_COLUMNS,
    predict_labelled,
    with_predictions,
)
from tonemill.settings import FIELDS, MODELS

# Minimum token count for each text length bucket.
LENGTH_BUCKETS = {"200+": 200, "50-199": 50, "10-49": 10, "0-9": 0}


def count_vote_patterns(predictions: DataFrame) -> DataFrame:
    """Count each combination of true class and predictions, with model and ensemble correctness."""
    votes = array(*(PREDICTION_COLUMNS[model] for model in MODELS))
    return count_votes(predictions).select(
        "label_idx",
        *PREDICTION_COLUMNS.values(),
        support(votes, col("label_idx")).alias("n_models_right"),
        (col("ensemble_pred") == col("label_idx")).alias("vote_right"),
        "n_rows",
        (col("n_rows") / F.sum("n_rows").over(Window.partitionBy())).alias("share"),
    )


def compute_accuracy_by_month_and_length(
    reviews: DataFrame, bundle: Bundle
) -> DataFrame:
    """Compute each model's accuracy by month posted and length bucket, with 'all' for subtotals."""
    month = coalesce(
        date_format(col("posted_at").cast("date"), "yyyy-MM"), lit("unknown")
    )
    buckets = (
        when(col("n_tokens") >= min_len, name)
        for name, min_len in LENGTH_BUCKETS.items()
    )
    dimensions = {"posted_month": month, "length_band": coalesce(*buckets)}
    with_length = reviews.withColumn(
        "n_tokens", sum(size(tokens(field)) for field in FIELDS)
    )
    counts = count_votes(
        predict_labelled(with_length.withColumns(dimensions), bundle), list(dimensions)
    )
    grouping_sets = [
        ["model", *dimensions],
        *(["model", name] for name in dimensions),
        ["model"],
    ]
    return (
        unpivot_predictions(counts)
        .groupingSets(grouping_sets, "model", *dimensions)
        .agg(F.sum("n_rows").alias("n_rows"), count_correct().alias("n_right"))
        .fillna("all", list(dimensions))
        .withColumn("accuracy", col("n_right") / col("n_rows"))
    )


def find_worst_errors(predictions: DataFrame, n_per_class: int = 100) -> DataFrame:
    """Return the ensemble's most confident misclassifications for each of the two classes.

    wrong_by is the logistic regression margin towards the wrong class. It is negative if that
    model was correct but outvoted.
    """
    true_class = col("label_idx")
    votes = col("votes")
    lr_margin = margin(col("scores.lr"))
    errors = predictions.where(
        true_class.isin(0, 1) & (true_class != col("ensemble_pred"))
    )
    scored_errors = errors.withColumns(
        {
            "wrong_by": when(true_class == 0, lr_margin).otherwise(0.0 - lr_margin),
            "n_models_wrong": size(votes) - support(votes, true_class),
        }
    )
    order_by = [F.round("wrong_by", 9).desc(), "review_id"]
    return top_k_per_group(scored_errors, ["label_idx"], order_by, n_per_class).select(
        "label_idx", "place", "review_id", "wrong_by", "n_models_wrong", "title"
    )


def compare_bundles(reviews: DataFrame, bundles: Mapping[str, Bundle]) -> DataFrame:
    """Compare two bundles per model with a correctness contingency table and McNemar's statistic.

    Predictions are compared as labels because class indices can differ between bundles.
    """
    first, second = bundles
    df = reviews
    for name, bundle in bundles.items():
        labels = [
            index_to_label(c, bundle.labels).alias(m)
            for m, c in PREDICTION_COLUMNS.items()
        ]
        df = with_predictions(df, bundle).withColumn(name, struct(*labels))
    prediction_pairs = {
        m: array(col(first)[m], col(second)[m]) for m in PREDICTION_COLUMNS
    }
    predicted = col("predicted")
    first_correct, second_correct = (
        predicted[idx].eqNullSafe(col("label").cast("string")) for idx in (0, 1)
    )
    only_first = col(f"only_{first}")
    only_second = col(f"only_{second}")
    mcnemar = divide_or_zero((only_first - only_second) ** 2, only_first + only_second)
    return (
        stack_columns(df, prediction_pairs, "model", "predicted")
        .groupBy("model")
        .agg(
            count_if(first_correct & second_correct).alias("both_right"),
            count_if(first_correct & ~second_correct).alias(f"only_{first}"),
            count_if(~first_correct & second_correct).alias(f"only_{second}"),
            count_if(~first_correct & ~second_correct).alias("both_wrong"),
            count_if(predicted[0] != predicted[1]).alias("n_changed"),
        )
        .withColumn("mcnemar", mcnemar)
    )
