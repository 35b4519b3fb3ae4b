"""Explain models through term weights and per-prediction term contributions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from tonemill.bundle import Bundle, FeatureSpace
from tonemill.functions.vectors import feature_vector, vector_entries
from tonemill.operators.reshaping import stack_columns, top_k_per_group
from tonemill.operators.scoring import with_true_class
from tonemill.operators.vocabulary import compute_term_frequencies
from tonemill.runtime import materialise
from tonemill.settings import NO_CLASS


def get_top_contributions(
    df: DataFrame, key: str, bundle: Bundle, model: str = "lr", k: int = 5
) -> DataFrame:
    """Return the top k terms per key by absolute contribution to a model's margin.

    Rows with the same key are treated as duplicates. Terms are ranked within each row, so only the
    top k are shuffled. Term names are joined from the vocabulary, which has already passed the
    broadcast size check.
    """
    _, weights = bundle.models[model].contrast()
    contributions = feature_vector(
        replace(bundle.space, idf=bundle.space.idf * weights)
    )
    ranked = transform(
        vector_entries("contributions"),
        lambda entry: struct(
            (-F.abs(entry.value)).alias("rank"), entry.feature, entry.value
        ),
    )
    top_features = (
        df.select(key, contributions.alias("contributions"))
        .select(key, posexplode(F.slice(sort_array(ranked), 1, k)))
        .select(key, (col("pos") + 1).alias("place"), "col.feature", "col.value")
        .dropDuplicates([key, "place"])
    )
    feature_names = broadcast(_create_feature_df(df.sparkSession, bundle.space, {}))
    top_terms = top_features.join(feature_names, "feature")
    return top_terms.select(
        key, "place", "field", "term", col("value").alias("contribution")
    )


def audit_top_weights(reviews: DataFrame, bundle: Bundle, k: int = 25) -> DataFrame:
    """Return the top k terms by weight per model and class, with their usage in labelled reviews.

    agreement is the fraction of reviews containing the term that belong to the class it favours.
    """
    contrasts = {name: model.contrast()[1] for name, model in bundle.models.items()}
    features = _create_feature_df(reviews.sparkSession, bundle.space, contrasts)
    weights = (
        stack_columns(features, {name: name for name in contrasts}, "model", "weight")
        .where(col("weight") != 0)
        .withColumn("favours", (col("weight") > 0).cast("int"))
    )
    ranked = top_k_per_group(
        weights, ["model", "favours"], [F.abs("weight").desc(), "feature"], k
    )
    top_terms = materialise(ranked, "strongest")
    labelled = with_true_class(reviews, bundle.labels).where(
        col("label_idx") != NO_CLASS
    )
    audited_terms = broadcast(top_terms.select("field", "term").distinct())
    term_usage = (
        compute_term_frequencies(labelled, bundle.space.rules)
        .join(audited_terms, ["field", "term"])
        .groupBy("field", "term")
        .agg(
            count("*").alias("n_reviews"),
            array(*(count_if(col("label_idx") == idx) for idx in (0, 1))).alias(
                "by_class"
            ),
        )
    )
    return top_terms.join(term_usage, ["field", "term"], "left").select(
        "model",
        "favours",
        "place",
        "field",
        "term",
        "weight",
        coalesce("n_reviews", lit(0)).alias("n_reviews"),
        (get("by_class", "favours") / col("n_reviews")).alias("agreement"),
    )


def _create_feature_df(
    spark: SparkSession, space: FeatureSpace, extra_columns: Mapping[str, np.ndarray]
) -> DataFrame:
    table = space.to_table().select(["feature", "field", "term"])
    for name, values in extra_columns.items():
        table = table.append_column(name, pa.array(values))
    return spark.createDataFrame(table)
