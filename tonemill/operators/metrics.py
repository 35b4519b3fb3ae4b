"""Classification metrics for any number of models and groups, from one pass over predictions.

The operators take *outcomes*: rows of label_idx, pred_idx and n_rows, the number of reviews that
the row represents. Class -1 denotes a null or unknown label and is never predicted.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, try_divide, when

from tonemill.functions.decisions import index_to_label
from tonemill.operators.reshaping import stack_columns
from tonemill.operators.scoring import PREDICTION_COLUMNS
from tonemill.runtime import create_small_dataframe
from tonemill.settings import NO_CLASS, REPORT_NAMES

METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")


def unpivot_predictions(
    predictions: DataFrame,
    prediction_cols: Mapping[str | int, Column | str] = PREDICTION_COLUMNS,
    key_name: str = "model",
) -> DataFrame:
    """Unpivot predictions to one outcome per row and model. If absent, n_rows defaults to 1."""
    if "n_rows" not in predictions.columns:
        predictions = predictions.withColumn("n_rows", lit(1).cast("bigint"))
    return stack_columns(predictions, prediction_cols, key_name, "pred_idx")


def count_votes(predictions: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Count reviews, as n_rows, for each combination of true class and predictions."""
    group_cols = [*by, "label_idx", *PREDICTION_COLUMNS.values()]
    return predictions.groupBy(group_cols).agg(count("*").alias("n_rows"))


def count_correct() -> Column:
    """Return an aggregate expression that counts correctly classified reviews."""
    return F.sum(when(col("pred_idx") == col("label_idx"), col("n_rows")).otherwise(0))


def compute_class_metrics(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute counts, precision, recall and F1 per group and class_idx. Undefined metrics are 0."""
    n_rows = col("n_rows")
    zero = lit(0).cast("bigint")
    n_correct = when(col("pred_idx") == col("label_idx"), n_rows).otherwise(zero)
    count_cols = ("n_true", "n_predicted", "n_right")
    true_row = ("label_idx", n_rows, zero, n_correct)
    pred_row = ("pred_idx", zero, n_rows, zero)
    stacked = outcomes.select(
        *by, stack(lit(2), *true_row, *pred_row).alias("class_idx", *count_cols)
    )
    totals = stacked.groupBy(*by, "class_idx").agg(
        *(F.sum(c).alias(c) for c in count_cols)
    )
    n_true, n_predicted, n_correct = map(col, count_cols)
    return totals.withColumns(
        {
            "class_precision": divide_or_zero(n_correct, n_predicted),
            "class_recall": divide_or_zero(n_correct, n_true),
            "class_f1": divide_or_zero(2 * n_correct, n_true + n_predicted),
        }
    )


def compute_weighted_metrics(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute n_rows, n_unknown, accuracy and support-weighted class metrics per group."""
    n_true = col("n_true")

    def mean_per_review(value: Column) -> Column:
        return try_divide(F.sum(value), F.sum(n_true))

    return (
        compute_class_metrics(outcomes, by)
        .groupBy(*by)
        .agg(
            F.sum(n_true).alias("n_rows"),
            F.sum(when(col("class_idx") == NO_CLASS, n_true).otherwise(0)).alias(
                "n_unknown"
            ),
            mean_per_review(col("n_right")).alias("accuracy"),
            mean_per_review(n_true * col("class_precision")).alias(
                "weighted_precision"
            ),
            mean_per_review(col("n_right")).alias("weighted_recall"),
            mean_per_review(n_true * col("class_f1")).alias("weighted_f1"),
        )
    )


def compute_model_metrics(predictions: DataFrame) -> DataFrame:
    """Compute weighted metrics for the three models and the ensemble, keyed by report name."""
    prediction_cols = {
        REPORT_NAMES[model]: column for model, column in PREDICTION_COLUMNS.items()
    }
    placeholders = _create_placeholder_outcomes(
        predictions.sparkSession, prediction_cols, n_classes=1
    )
    return compute_weighted_metrics(
        placeholders.union(
            unpivot_predictions(predictions, prediction_cols)[placeholders.columns]
        ),
        ["model"],
    )


def compute_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Compute n_rows and its fraction of the true class per model, true and predicted class."""
    grouped = unpivot_predictions(predictions).groupBy("model", "label_idx", "pred_idx")
    class_total = F.sum("n_rows").over(Window.partitionBy("model", "label_idx"))
    return grouped.agg(F.sum("n_rows").alias("n_rows")).withColumn(
        "class_share", col("n_rows") / class_total
    )


def build_class_report(predictions: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return ``compute_class_metrics`` and the label per model and class, even empty classes."""
    placeholders = _create_placeholder_outcomes(
        predictions.sparkSession, PREDICTION_COLUMNS, len(labels)
    )
    report = compute_class_metrics(
        placeholders.union(unpivot_predictions(predictions)[placeholders.columns]),
        ["model"],
    )
    label = index_to_label("class_idx", labels).alias("label")
    return report.select(
        "model", "class_idx", label, *report.drop("model", "class_idx").columns
    )


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the result is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _create_placeholder_outcomes(
    spark: SparkSession, models: Iterable[str], n_classes: int
) -> DataFrame:
    """Create zero-count outcomes so that every model and class appears in the output."""
    rows = [(model, idx, idx, 0) for model in models for idx in range(n_classes)]
    return create_small_dataframe(
        spark, rows, "model string, label_idx int, pred_idx int, n_rows bigint"
    )
