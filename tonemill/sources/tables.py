"""Schemas and readers for the standard tables, stored as ``<table>.parquet`` in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from tonemill.runtime import collect_at_most
from tonemill.settings import MAX_STOP_WORDS, FeatureSettings, TextRules

_REVIEWS_SCHEMA_TEMPLATE = (
    "review_id bigint, label {}, title string, review string,"
    " product_id bigint, posted_at timestamp_ntz"
)
TRAINING_REVIEWS_SCHEMA = _REVIEWS_SCHEMA_TEMPLATE.format("int")
# Test labels stay strings so that malformed values count as unknown instead of being coerced.
TEST_REVIEWS_SCHEMA = _REVIEWS_SCHEMA_TEMPLATE.format("string")
REQUESTS_SCHEMA = (
    "request_id bigint, title string, review string, session_id bigint, product_id bigint,"
    " submitted_at timestamp_ntz, received_at timestamp_ntz"
)
RAW_RECORDS_SCHEMA = "record_id bigint, file_name string, raw_text string"

SCHEMAS = {
    "train_reviews": TRAINING_REVIEWS_SCHEMA,
    "star_reviews": TRAINING_REVIEWS_SCHEMA,
    "test_reviews": TEST_REVIEWS_SCHEMA,
    "score_requests": REQUESTS_SCHEMA,
    "csv_records": RAW_RECORDS_SCHEMA,
    "json_records": RAW_RECORDS_SCHEMA,
    "stop_words": "word string",
    "saved_terms": "bundle string, field string, term string, idx int, idf double",
    "saved_models": (
        "bundle string, model string, class_idx int, intercept double, weights array<double>"
    ),
    "saved_labels": "bundle string, labels array<string>, meta_text string",
    "wide_terms": (
        "feature_id bigint, field string, term string, idf double,"
        " nb array<double>, lr array<double>, svm array<double>"
    ),
    "wide_models": "model string, class_idx int, label string, intercept double",
    "model_files": "bundle string, path string, content binary",
    "bundle_stemmers": "bundle string, stemmer string",
}


def read_stop_words(spark: SparkSession, path: str | None = None) -> frozenset[str]:
    """Read stop words from a table, or return Spark's English list if no path is given."""
    if path is None:
        return frozenset(StopWordsRemover.loadDefaultStopWords("english"))
    words_df = spark.read.schema(SCHEMAS["stop_words"]).parquet(path).dropna()
    return frozenset(
        collect_at_most(words_df, MAX_STOP_WORDS, "stop words")["word"].to_pylist()
    )


@dataclass(frozen=True)
class Tables:
    """A folder of standard tables."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def text_rules(self) -> TextRules:
        """Return the default text rules with this folder's stop words."""
        return TextRules(read_stop_words(self.spark, self.path("stop_words")))

    def feature_settings(self) -> FeatureSettings:
        """Return the default feature settings with this folder's stop words."""
        return FeatureSettings(self.text_rules())
