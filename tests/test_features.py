"""Tests for vocabulary, IDF, feature vectors and label indexing, including Spark ML parity."""

import math

import numpy as np
import pytest
from pyspark.ml import feature as ml
from pyspark.sql.functions import col

from tests.support import RULES, assert_same_table, configured, make_reviews_df, rows
from tonemill.errors import TooLargeError
from tonemill.functions.terms import terms
from tonemill.functions.vectors import feature_vector
from tonemill.operators.features import compute_tfidf
from tonemill.operators.labels import fit_label_index
from tonemill.operators.training_set import fit_features, index_corpus
from tonemill.operators.vocabulary import count_terms, fit_vocabulary
from tonemill.settings import FIELDS, FeatureSettings
from tonemill.sources.tables import Tables


@pytest.mark.parametrize("n_partitions", [1, 3, 8])
def test_vocabulary_tie_breaking_is_independent_of_partitioning(spark, n_partitions):
    words = [f"w{n:02}" for n in range(20)]
    reviews = make_reviews_df(spark, [(1, None, word) for word in words[::-1] * 2])
    vocabulary = fit_vocabulary(
        reviews.repartition(n_partitions), FeatureSettings(RULES, 8)
    )
    assert rows(vocabulary, "idx", "term") == list(enumerate(words[:8]))


def test_vocabulary_ranking_is_stable_with_many_shuffle_partitions(spark, awkward):
    reviews = Tables(spark, awkward).read("train_reviews")
    expected = rows(fit_vocabulary(reviews, FeatureSettings(RULES, vocab_size=9)))
    with configured(spark, {"spark.sql.shuffle.partitions": 5000}):
        assert (
            rows(fit_vocabulary(reviews, FeatureSettings(RULES, vocab_size=9)))
            == expected
        )


def test_min_document_frequency_is_applied_before_vocab_size_limit(spark):
    reviews = make_reviews_df(
        spark, [(1, "x x x x y", ""), (2, "y", ""), (None, None, None)]
    )
    vocabulary = fit_vocabulary(reviews, FeatureSettings(RULES, vocab_size=1))
    assert rows(vocabulary, "term", "n_docs", "idf") == [
        ("y", 3, pytest.approx(math.log(4 / 3)))
    ]


@pytest.mark.parametrize("batch_size", [1, 10_000])
def test_count_terms_includes_unknown_groups_only_in_totals(spark, batch_size):
    labelled = [
        (0, "x x", ""),
        (0, "x", ""),
        (1, "x x x", ""),
        (7, "x", ""),
        (None, "x", None),
    ]
    counts = count_terms(
        make_reviews_df(spark, labelled).coalesce(1), RULES, col("label"), 2
    )
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
    ):
        assert rows(counts) == [("title", "x", 8, 5, [3, 3], [2, 1])]


def test_feature_vectors_match_spark_ml_pipeline(spark, awkward):
    tables = Tables(spark, awkward)
    reviews = tables.read("train_reviews")
    settings = tables.feature_settings()
    space = fit_features(index_corpus(reviews), settings).space
    df = reviews.withColumn("ours", feature_vector(space))
    for field in FIELDS:
        df = df.withColumn("terms", terms(field, settings.rules)).drop("counts")
        vocabulary = space.terms[field].to_pylist()
        fitted = ml.CountVectorizer(inputCol="terms", minDF=2).fit(df)
        assert sorted(vocabulary) == sorted(fitted.vocabulary)
        vectorizer = ml.CountVectorizerModel.from_vocabulary(
            vocabulary, "terms", "counts"
        )
        df = vectorizer.transform(df)
        df = ml.IDF(inputCol="counts", outputCol=f"{field}_tfidf").fit(df).transform(df)
    assembler = ml.VectorAssembler(
        inputCols=[f"{f}_tfidf" for f in FIELDS], outputCol="theirs"
    )
    for actual, expected in assembler.transform(df).select("ours", "theirs").collect():
        np.testing.assert_allclose(actual.toArray(), expected.toArray())


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_tfidf_is_unchanged_when_vocabulary_exceeds_broadcast_limit(
    spark, awkward, max_broadcast
):
    reviews = Tables(spark, awkward).read("train_reviews")
    vocabulary = fit_vocabulary(reviews, FeatureSettings(RULES))
    joined = compute_tfidf(reviews, vocabulary, RULES, max_broadcast=max_broadcast)
    assert_same_table(
        joined.toArrow(), compute_tfidf(reviews, vocabulary, RULES).toArrow()
    )


@pytest.mark.parametrize(
    "labels", [[1, 2, 1, 2], [1, 2, 2], [10, 2, None, None, None, 3, 3]]
)
def test_label_order_matches_string_indexer(spark, labels):
    reviews = make_reviews_df(spark, [(label, "", "") for label in labels])
    expected = ml.StringIndexer(inputCol="label", outputCol="idx").fit(reviews).labels
    assert rows(fit_label_index(reviews), "label_idx", "label") == list(
        enumerate(expected)
    )
    assert index_corpus(reviews).labels == tuple(expected)


def test_class_count_is_limited_only_by_model_size(spark):
    reviews = make_reviews_df(spark, [(label, "good", "") for label in range(5_000)])
    with pytest.raises(TooLargeError, match="5,000 distinct labels .* bytes"):
        fit_features(index_corpus(reviews), FeatureSettings(RULES))
    data = fit_features(
        index_corpus(reviews.where("label < 120")), FeatureSettings(RULES)
    )
    assert data.mass().shape == (1, 120, 1)
