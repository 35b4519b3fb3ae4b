"""Queries for label indexing, train/holdout splits and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from tonemill.functions.decisions import label_to_index
from tonemill.operators.labels import fit_label_index
from tonemill.operators.reshaping import stack_columns
from tonemill.operators.splits import fold_sides, part_sizes, split_reviews
from tonemill.queries.inputs import get_registry_bundle, table
from tonemill.runtime import (
    run_in_parallel,
    scratch_folder,
    write_and_reload,
    union_all,
)
from tonemill.sources.registry import LIVE, PRIOR


def label_index_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Index the polarity labels and star ratings by frequency, and save the mapping.

    Models predict these indices, so class 0 is simply the most frequent label. Returns one row per
    source and label.
    """
    labels = union_all(
        table(spark, folder, name).select(lit(source).alias("source"), "label")
        for source, name in {"train": "train_reviews", "stars": "star_reviews"}.items()
    )
    label_index = fit_label_index(labels, by=["source"])
    return write_and_reload(label_index, f"{scratch_folder(spark, 'labels')}/order")


def label_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map each test label to its class index in the live and previous bundles, or -1 if unknown.

    Returns one row per review and bundle. Labels require an exact string match, so malformed ones
    are marked as unknown.
    """
    bundle_names = (LIVE, PRIOR)
    label_orders = run_in_parallel(
        spark,
        [get_registry_bundle(spark, folder, name).labels for name in bundle_names],
    )
    index_columns = {
        name: label_to_index(col("label"), labels)
        for name, labels in zip(bundle_names, label_orders)
    }
    unpivoted_df = stack_columns(
        table(spark, folder, "test_reviews"), index_columns, "bundle", "label_idx"
    )
    return unpivoted_df.select("review_id", "bundle", "label", "label_idx")


def split_train_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically split the training reviews 80/20 and add the size of each split.

    Returns one row per review. Assignment is based on a hash of the review ID, so it stays stable
    as the table grows.
    """
    split_df = split_reviews(table(spark, folder, "train_reviews"))
    split_sizes = broadcast(part_sizes(split_df))
    return split_df.join(split_sizes, "part").select("review_id", "part", "part_rows")


def kfold_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each labelled review to training or validation in three deterministic folds.

    Returns three rows per review: it is used for validation in one fold, chosen by a hash of its
    ID, and for training in the other two.
    """
    labelled = table(spark, folder, "train_reviews").dropna(subset="label")
    return fold_sides(labelled).select("review_id", "fold", "side")
