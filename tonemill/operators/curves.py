"""Ranking metrics, threshold curves and calibration for binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    max_by,
    struct,
    when,
)

from tonemill.bundle import Bundle
from tonemill.functions.decisions import margin, sigmoid
from tonemill.operators.reshaping import stack_columns, with_descending_cumulative_sums
from tonemill.operators.scoring import (
    PROBABILISTIC_MODELS,
    with_scores,
    with_true_class,
)
from tonemill.runtime import materialise, create_small_dataframe
from tonemill.settings import MODELS, NO_CLASS


def margins(
    reviews: DataFrame, bundle: Bundle, models: Sequence[str] = MODELS
) -> DataFrame:
    """Return one row per review and model with its margin (class 1 score minus class 0 score)."""
    margin_cols = {model: margin(col("scores")[model]) for model in models}
    return stack_columns(with_scores(reviews, bundle), margin_cols, "model", "margin")


def compute_ranking_metrics(reviews: DataFrame, bundle: Bundle) -> DataFrame:
    """Compute exact ROC AUC and average precision per model, treating class 1 as positive.

    Margins are rounded to nine decimal places. Both metrics are null if either class is empty.
    """
    counts = _compute_cumulative_class_counts(
        reviews, bundle, F.round(col("margin") * 1e9), block_size=2**24
    )
    positives = col("positives")
    negatives = col("negatives")
    true_positives = col("positives_above") + positives
    precision = true_positives / (true_positives + col("negatives_above") + negatives)
    totals = counts.groupBy("model").agg(
        F.sum(positives).alias("n_positive"),
        F.sum(negatives).alias("n_negative"),
        F.sum(negatives * (col("positives_above") + positives / 2)).alias(
            "pairs_in_order"
        ),
        F.sum(positives * precision).alias("precision_sum"),
    )
    models = create_small_dataframe(
        reviews.sparkSession, [(model,) for model in MODELS], "model string"
    )
    n_positive = col("n_positive")
    n_negative = col("n_negative")
    is_defined = (n_positive > 0) & (n_negative > 0)
    return (
        models.join(totals, "model", "left")
        .fillna(0)
        .select(
            "model",
            n_positive,
            n_negative,
            when(is_defined, col("pairs_in_order") / n_positive / n_negative).alias(
                "auc"
            ),
            when(is_defined, col("precision_sum") / n_positive).alias(
                "average_precision"
            ),
        )
    )


def compute_threshold_curve(
    reviews: DataFrame, bundle: Bundle, bins_per_unit: int = 100
) -> DataFrame:
    """Compute confusion matrix counts and F1 per model and observed threshold (``cut``).

    Margins at or above the threshold are predicted positive. ``best`` flags each model's threshold
    with the highest F1; ties go to the lower threshold.
    """
    margin_bin = floor(col("margin") * bins_per_unit)
    tp, fp = (col(f"{name}_above") + col(name) for name in ("positives", "negatives"))
    fn = col("positives_all") - tp
    tn = col("negatives_all") - fp
    curve = _compute_cumulative_class_counts(
        reviews, bundle, margin_bin, block_size=2**8
    ).select(
        "model",
        col("step").alias("cut"),
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
        (2 * tp / (2 * tp + fp + fn)).alias("f1"),
    )
    best_threshold = max_by("cut", struct("f1", -col("cut"))).alias("best")
    best_per_model = broadcast(curve.groupBy("model").agg(best_threshold))
    joined = curve.join(best_per_model, "model")
    return joined.withColumn("best", col("cut") == col("best"))


def compute_calibration(
    reviews: DataFrame, bundle: Bundle, n_bins: int = 10
) -> DataFrame:
    """Compute mean probability, positive rate and Brier score per model and probability bin."""
    scored = _compute_labelled_margins(reviews, bundle, PROBABILISTIC_MODELS)
    predicted = sigmoid(col("margin"))
    actual = col("label_idx")
    bin_idx = least(floor(predicted * n_bins), lit(n_bins - 1)).cast("int")
    return scored.groupBy("model", bin_idx.alias("bin")).agg(
        count("*").alias("n_rows"),
        avg(predicted).alias("mean_probability"),
        avg(actual).alias("positive_share"),
        avg((predicted - actual) ** 2).alias("brier"),
    )


def _compute_labelled_margins(
    reviews: DataFrame, bundle: Bundle, models: Sequence[str]
) -> DataFrame:
    labelled = with_true_class(reviews, bundle.labels).where(
        col("label_idx") != NO_CLASS
    )
    return margins(labelled, bundle, models)


def _compute_cumulative_class_counts(
    reviews: DataFrame, bundle: Bundle, margin_bin: Column, block_size: int
) -> DataFrame:
    """Count positives and negatives per model in each margin bin, above it and in total."""
    counts = (
        _compute_labelled_margins(reviews, bundle, MODELS)
        .groupBy("model", margin_bin.cast("bigint").alias("step"))
        .agg(
            count_if(col("label_idx") == 1).alias("positives"),
            count_if(col("label_idx") == 0).alias("negatives"),
        )
    )
    count_cols = ["positives", "negatives"]
    return with_descending_cumulative_sums(
        materialise(counts, "steps"), "model", "step", count_cols, block_size
    )
