"""Queries that inspect saved bundles and convert them between formats."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col

from tonemill.functions.decisions import argmax_class, index_to_label
from tonemill.operators.scoring import (
    PREDICTION_COLUMNS,
    model_scores,
    predict_labelled,
)
from tonemill.operators.stages import predict_with_stages
from tonemill.queries.inputs import create_artifact_folder, get_registry_bundle, table
from tonemill.runtime import scratch_folder
from tonemill.settings import FIELDS
from tonemill.sources import registry, spark_ml


def label_order(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each saved bundle's label order from its label list, falling back to its metadata.

    The order is required to decode predicted classes. Returns one row per bundle; ``source`` shows
    where the order was found, or is 'none'.
    """
    return registry.resolve_label_orders(table(spark, folder, "saved_labels"))


def bundle_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each saved bundle for missing artifacts and model dimension mismatches.

    Run this before switching bundles. Returns one row per bundle, with a ``usable`` flag and the
    problems described in ``registry.check_bundles``.
    """
    registry_tables = (
        table(spark, folder, f"saved_{name}") for name in ("terms", "models", "labels")
    )
    return registry.check_bundles(*registry_tables)


def artifact_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the previous bundle to an artifact folder, reload it and score the test reviews.

    Publishing must not change any prediction. Returns one row per review and model, with the
    predicted class, its label and its score.
    """
    artifact_folder = create_artifact_folder(spark)
    artifact_folder.save(get_registry_bundle(spark, folder, registry.PRIOR).load())
    bundle = artifact_folder.load()
    scores = col("model_scores")
    return model_scores(table(spark, folder, "test_reviews"), bundle).select(
        "review_id",
        "model",
        argmax_class(scores).alias("class_idx"),
        index_to_label(argmax_class(scores), bundle.labels).alias("label"),
        array_max(scores).alias("score"),
    )


def native_model_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Export the live bundle in Spark ML format, reimport it and compare it with the original.

    Returns one row per model and label, covering its weights (including the intercept) and how much
    they changed. The export is read back with the bundle's own text preprocessing rules. See
    ``spark_ml_predictions`` for the results in an application that uses the extended stemmer.
    """
    live = get_registry_bundle(spark, folder)
    export_path = scratch_folder(spark, "spark-ml")
    bundle = live.load()
    spark_ml.export_bundle(
        spark, spark_ml.with_positive_last(bundle), export_path, bundle.space.rules
    )
    imported = create_artifact_folder(spark)
    imported.save(spark_ml.import_bundle(spark, export_path, bundle.space.rules))
    return live.differences(imported)


def spark_ml_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Export the live bundle and score the test reviews with native Spark ML stages.

    Reproduces an application that loads the export and uses the extended stemmer. The bundle was
    trained with the standard Porter stemmer, so ``own_pred`` holds its original ensemble
    prediction, and ``differs`` flags the reviews where the two disagree.
    """
    bundle = get_registry_bundle(spark, folder).load()
    export_path = scratch_folder(spark, "spark-ml")
    spark_ml.export_bundle(spark, bundle, export_path, reader_rules=bundle.space.rules)
    baseline_df = predict_labelled(table(spark, folder, "test_reviews"), bundle)
    reviews = baseline_df.select(
        "review_id",
        "label_idx",
        *FIELDS,
        baseline_df["ensemble_pred"].alias("own_pred"),
    )
    spark_ml_rules = replace(bundle.space.rules, stemmer=spark_ml.STEMMER)
    spark_ml_df = predict_with_stages(
        reviews, spark_ml.load_stages(spark, export_path), spark_ml_rules
    )
    comparison_df = spark_ml_df.select(
        "review_id", "label_idx", *PREDICTION_COLUMNS.values(), "own_pred"
    )
    return comparison_df.withColumn("differs", col("ensemble_pred") != col("own_pred"))
