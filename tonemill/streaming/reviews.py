"""Streaming ingestion, evaluation and incremental training on labelled reviews."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, coalesce, col, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tonemill.bundle import FeatureSpace
from tonemill.functions.vectors import feature_vector, vector_entries
from tonemill.operators.metrics import METRICS, compute_model_metrics, count_votes
from tonemill.operators.naive_bayes import NaiveBayes
from tonemill.operators.scoring import predict_labelled
from tonemill.plans.ingestion import RecordStore, route_records
from tonemill.runtime import collect_measured, write_and_reload
from tonemill.sources.artifacts import ArtifactFolder, build_label_artifact
from tonemill.sources.bundles import BundleSource
from tonemill.sources.keyed_table import KeyedTable
from tonemill.sources.tables import (
    RAW_RECORDS_SCHEMA,
    TEST_REVIEWS_SCHEMA,
    TRAINING_REVIEWS_SCHEMA,
)
from tonemill.streaming.inbox import FileStreamSource

# Sentinel feature with value 1 in every review, so its sum is the review count per class.
_ALL_REVIEWS_KEY = -1


def start_ingestion(
    inbox: FileStreamSource, record_format: str, output: str
) -> StreamingQuery:
    """Append each raw record once to the review table or quarantine of a RecordStore at output."""
    routed_df = route_records(inbox.read(RAW_RECORDS_SCHEMA), record_format)
    return inbox.append(
        routed_df, RecordStore(inbox.spark, output).path, partition_by="table"
    )


def open_metrics_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the table of each model's cumulative metrics."""
    metric_fields = ", ".join(f"{name} double" for name in METRICS)
    schema = f"model string, n_rows bigint, n_unknown bigint, {metric_fields}"
    return KeyedTable(spark, output, schema, ["model"])


def start_evaluation(
    inbox: FileStreamSource, source: BundleSource, output: str
) -> StreamingQuery:
    """Overwrite the metrics table after each micro-batch. State is one count per vote pattern."""
    counts_df = count_votes(
        predict_labelled(inbox.read(TEST_REVIEWS_SCHEMA), source.load())
    )
    table = open_metrics_table(inbox.spark, output)

    def write_metrics(totals_df: DataFrame, _batch_id: int) -> None:
        table.replace(compute_model_metrics(totals_df))

    return inbox.start(
        counts_df.writeStream.outputMode("complete").foreachBatch(write_metrics)
    )


def start_naive_bayes(
    inbox: FileStreamSource, space: FeatureSpace, folder: ArtifactFolder
) -> StreamingQuery:
    """Train naive Bayes incrementally on a fixed feature space, saving after each micro-batch.

    The state is one sum per class and feature, so no review is read twice. A label becomes a class
    when it is first seen.
    """
    features_version = folder.save_features(space)

    def save_model(totals_df: DataFrame, _batch_id: int) -> None:
        saved_df = write_and_reload(totals_df, f"{folder.path}/sums")
        sums = collect_measured(saved_df, "the sums by class and feature")
        if sums.num_rows == 0:
            return
        labels, class_idx = np.unique(sums["label"].to_numpy(), return_inverse=True)
        class_sums = np.zeros((len(labels), space.n_features + 1))
        class_sums[class_idx, sums["feature"].to_numpy() - _ALL_REVIEWS_KEY] = sums[
            "mass"
        ].to_numpy()
        model = NaiveBayes().from_sums(n_rows=class_sums[:, 0], mass=class_sums[:, 1:])
        label_artifact = build_label_artifact([str(label) for label in labels])
        folder.write(label_artifact | {"nb": model.to_table()}, features_version)

    count_entry = struct(
        lit(_ALL_REVIEWS_KEY).alias("feature"), lit(1.0).alias("value")
    )
    sums = (
        inbox.read(TRAINING_REVIEWS_SCHEMA)
        .dropna(subset="label")
        .select("label", feature_vector(space).alias("features"))
        .select("label", inline(array_append(vector_entries("features"), count_entry)))
        .groupBy("label", "feature")
        .agg(F.sum("value").alias("mass"))
    )
    return inbox.start(sums.writeStream.outputMode("complete").foreachBatch(save_model))


def read_naive_bayes_state(folder: ArtifactFolder) -> DataFrame:
    """Read the model and sums last saved by ``start_naive_bayes``, per label and feature."""
    is_count = col("feature") == _ALL_REVIEWS_KEY
    weights_df = (
        folder.weights("nb")
        .where(~is_count)
        .withColumn("label", col("label").cast("int"))
    )
    schema = "label int, feature int, mass double"
    sums_df = folder.spark.read.schema(schema).parquet(f"{folder.path}/sums")
    class_counts_df = sums_df.where(is_count).select(
        "label", col("mass").cast("bigint").alias("n_rows")
    )
    return (
        weights_df.join(class_counts_df, "label")
        .join(sums_df, ["label", "feature"], "left")
        .select(
            "label",
            "feature",
            "n_rows",
            coalesce("mass", lit(0.0)).alias("mass"),
            col("intercept").alias("log_prior"),
            col("weight").alias("log_likelihood"),
        )
    )
