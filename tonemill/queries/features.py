"""Queries that build and report on vocabularies, IDF and TF-IDF features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tonemill.operators import sketches, term_reports
from tonemill.operators.features import (
    compute_tfidf,
    with_sparse_features,
    with_feature_indices,
)
from tonemill.operators.training_set import fit_features, index_corpus
from tonemill.operators.vocabulary import fit_vocabulary
from tonemill.plans.refresh import TermCounts
from tonemill.queries.inputs import create_artifact_folder, get_registry_bundle, table
from tonemill.runtime import run_in_parallel, scratch_folder, write_and_reload
from tonemill.settings import FeatureSettings
from tonemill.sources.registry import LIVE, PRIOR
from tonemill.sources.tables import Tables


def vocab_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a vocabulary of the most frequent terms in each field, with their counts.

    A term must appear in at least two reviews, labelled or not, and the top 30,000 are kept per
    field. ``idx`` is assigned in descending order of term count.
    """
    return _fit_and_save_vocabulary(spark, folder, ["term_count", "doc_count"])


def idf_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the inverse document frequency of every vocabulary term.

    IDF is ln((n_docs + 1) / (doc_count + 1)), where ``n_docs`` includes empty and unlabelled
    reviews. It down-weights terms that appear in many reviews.
    """
    return _fit_and_save_vocabulary(spark, folder, ["doc_count", "n_docs", "idf"])


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each vocabulary term in each training review.

    Returns sparse count vectors in long format: one row per review, field and ``idx`` present.
    """
    return _compute_training_tfidf(spark, folder).select(
        "review_id", "field", "idx", "tf"
    )


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute TF-IDF for each vocabulary term in each training review.

    The value is the raw term count times IDF, with no length normalization. Returns one row per
    review, field and term present.
    """
    return _compute_training_tfidf(spark, folder).select(
        "review_id", "field", "term", "tfidf"
    )


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write a sparse feature vector and class index per review, along with the feature space.

    Vectors are stored as plain index and value arrays so that other tools can train on the table.
    Title features come first; unlabelled reviews have class -1.
    """
    reviews, settings = _load_training_inputs(spark, folder)
    data = fit_features(index_corpus(reviews), settings)
    features_df = with_sparse_features(data.corpus.reviews, data.space).select(
        "review_id", "label_idx", "n_features", "feature_ids", "feature_values"
    )
    output = create_artifact_folder(spark)
    saved_df, _ = run_in_parallel(
        spark,
        [
            lambda: write_and_reload(features_df, f"{output.path}/features"),
            lambda: output.save_features(data.space),
        ],
    )
    return saved_df


def saved_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute features for the test reviews using the live bundle's vocabularies and IDF.

    Nothing is refitted, so these are the inputs the saved models receive. Returns one row per
    review and feature present.
    """
    live = get_registry_bundle(spark, folder)
    vocabulary = with_feature_indices(live.terms())
    tfidf_df = compute_tfidf(
        table(spark, folder, "test_reviews"), vocabulary, live.rules()
    )
    return tfidf_df.select("review_id", "feature", "tfidf")


def label_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most distinctive terms for each label.

    Returns the top 20 per label and field, ranked by mean TF-IDF for that label minus the mean for
    the other labels. Useful as a sanity check on the labels.
    """
    top_terms = term_reports.find_distinctive_terms(
        *_load_training_inputs(spark, folder)
    )
    return top_terms.withColumn("label", col("label").cast("int"))


def vocab_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each saved vocabulary's monthly out-of-vocabulary rate on the test reviews.

    A rising ``unknown_share`` signals a need to retrain, and requires no labels. Returns one row per
    bundle, field and month; undated reviews are grouped under a null month.
    """
    bundle_names = (LIVE, PRIOR)
    feature_spaces = run_in_parallel(
        spark, [get_registry_bundle(spark, folder, name).space for name in bundle_names]
    )
    reviews = table(spark, folder, "test_reviews")
    return term_reports.compute_coverage_by_month(
        reviews, dict(zip(bundle_names, feature_spaces))
    )


def vocab_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a refitted vocabulary with the live one to find added, dropped and reindexed terms.

    Shows what retraining would change. Returns one row per field and term in either vocabulary,
    with its current document frequency in the training reviews.
    """
    reviews, settings = _load_training_inputs(spark, folder)
    return term_reports.compute_vocabulary_drift(
        reviews, get_registry_bundle(spark, folder).terms(), settings
    )


def vocab_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build vocabularies and IDF by merging quarterly batches into stored term counts.

    Undated reviews are assigned to Q4. Q2 is submitted twice but counted once, as the merge is
    idempotent.
    """
    reviews, settings = _load_training_inputs(spark, folder)
    quarter = coalesce(F.quarter("posted_at"), lit(4))
    counts = TermCounts(spark, scratch_folder(spark, "term-counts"), settings)
    for batch_id in (1, 2, 2, 3, 4):
        counts.merge(batch_id, reviews.where(quarter == batch_id))
    return counts.refresh_vocabulary().select(
        "field", "term", "idx", "term_count", "doc_count", "idf", "first_delivery"
    )


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cumulative number of distinct terms by month.

    Helps choose a vocabulary size without shuffling the terms. Returns one row per field and month,
    plus the overall total under a null month.
    """
    reviews, settings = _load_training_inputs(spark, folder)
    return sketches.estimate_distinct_terms_by_month(reviews, settings.rules)


def approx_vocab(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the vocabularies by estimating the most frequent terms in each field.

    Returns the top 1,000 per field. Counts are underestimated by less than 0.01% of ``n_terms``,
    the field's total term count.
    """
    reviews, settings = _load_training_inputs(spark, folder)
    return sketches.estimate_top_terms(reviews, settings.rules)


def _load_training_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, FeatureSettings]:
    tables = Tables(spark, folder)
    return tables.read("train_reviews"), tables.feature_settings()


def _compute_training_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    reviews, settings = _load_training_inputs(spark, folder)
    vocabulary = fit_vocabulary(reviews, settings)
    return compute_tfidf(reviews, vocabulary, settings.rules, settings.vocab_size)


def _fit_and_save_vocabulary(
    spark: SparkSession, folder: str, stat_columns: list[str]
) -> DataFrame:
    vocabulary = fit_vocabulary(*_load_training_inputs(spark, folder)).select(
        "field", "term", "idx", *stat_columns
    )
    return write_and_reload(
        vocabulary, f"{scratch_folder(spark, 'vocabulary')}/terms", ["field"]
    )
