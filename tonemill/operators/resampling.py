"""Low-cost metric estimates from samples, and bootstrap confidence intervals."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    count,
    count_if,
    lit,
    percentile,
    posexplode,
    try_divide,
    when,
    xxhash64,
)

from tonemill.bundle import Bundle
from tonemill.functions.arrow import arrow_column
from tonemill.functions.sampling import is_sampled
from tonemill.operators.metrics import (
    unpivot_predictions,
    count_votes,
    compute_weighted_metrics,
)
from tonemill.operators.scoring import PREDICTION_COLUMNS, predict_labelled
from tonemill.settings import SEED


def compute_sampled_accuracy(
    reviews: DataFrame, bundle: Bundle, fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Compute each model's accuracy on a deterministic sample. Only sampled reviews are scored."""
    predictions = predict_labelled(
        reviews.where(is_sampled("review_id", fraction, seed)), bundle
    )
    correct_counts = [
        count_if(col(column) == col("label_idx")).alias(model)
        for model, column in PREDICTION_COLUMNS.items()
    ]
    return (
        predictions.agg(count("*").alias("n_sampled"), *correct_counts)
        .unpivot("n_sampled", list(PREDICTION_COLUMNS), "model", "n_right")
        .select(
            "model",
            reviews.agg(count("*")).scalar().alias("n_rows"),
            "n_sampled",
            "n_right",
        )
        .withColumn("accuracy", try_divide("n_right", "n_sampled"))
    )


def compute_bootstrap_f1(
    predictions: DataFrame,
    n_resamples: int = 200,
    confidence_level: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute each model's weighted F1 with a bootstrap confidence interval (low, high).

    In a Poisson bootstrap each review is drawn Poisson(1) times, so n reviews with the same true
    class and predictions are drawn Poisson(n) times in total. Sampling once per such combination
    makes the cost of resampling independent of the number of reviews.
    """
    combination_seed = xxhash64(lit(seed), "label_idx", *PREDICTION_COLUMNS.values())
    counts = count_votes(predictions)
    # Add a zero-count row so that every model appears in the output even if the input is empty.
    placeholder = predictions.sparkSession.range(1).select(
        *[lit(0)] * len(counts.columns)
    )
    sampled_counts = counts.union(placeholder).withColumn(
        "draws", _sample_poisson(col("n_rows"), combination_seed, n_resamples)
    )
    # Resample 0 is the original data.
    resamples = sampled_counts.select(
        "label_idx",
        *PREDICTION_COLUMNS.values(),
        posexplode(array_prepend("draws", col("n_rows"))).alias("resample", "n_rows"),
    )
    is_original = col("resample") == 0
    f1 = col("weighted_f1")
    tail_probability = (1 - confidence_level) / 2
    return (
        compute_weighted_metrics(unpivot_predictions(resamples), ["model", "resample"])
        .groupBy("model")
        .agg(
            F.max(when(is_original, col("n_rows"))).alias("n_rows"),
            F.max(when(is_original, f1)).alias("weighted_f1"),
            percentile(when(~is_original, f1), tail_probability).alias("low"),
            percentile(when(~is_original, f1), 1 - tail_probability).alias("high"),
        )
    )


def _sample_poisson(mean: Column, seed: Column, n_draws: int) -> Column:
    def sample_batch(means: pa.Array, seeds: pa.Array) -> pa.Array:
        generators = map(np.random.default_rng, seeds.to_numpy().view(np.uint64))
        draws = [
            rng.poisson(lam, n_draws) for rng, lam in zip(generators, means.to_numpy())
        ]
        return pa.array(draws, pa.list_(pa.int64()))

    return arrow_column(sample_batch, "array<bigint>", mean, seed)
