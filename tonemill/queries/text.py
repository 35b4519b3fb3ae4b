"""Queries for each text preprocessing step, run on the training reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tonemill.functions.terms import stem, terms
from tonemill.functions.tokens import tokens, without_stop_words
from tonemill.operators import vocabulary
from tonemill.queries.inputs import table
from tonemill.settings import FIELDS, UNICODE_WORD
from tonemill.sources.tables import Tables


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Split each title and review into lower-case word tokens.

    One row per review and field. Tokens contain only ASCII letters, digits and underscores, so
    accented characters and apostrophes act as delimiters.
    """
    return _read_text_fields(spark, folder).select(
        "review_id", "field", tokens("text").alias("tokens")
    )


def tokenize_unicode(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize with a Unicode-aware pattern and flag rows that differ from the ASCII default.

    Shows how much text would benefit from training with that pattern. One row per review and field.
    """
    tokenized_df = _read_text_fields(spark, folder).withColumn(
        "tokens", tokens("text", UNICODE_WORD)
    )
    return tokenized_df.withColumn("differs", col("tokens") != tokens("text")).drop(
        "text"
    )


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Remove stop words from the tokens and count how many were removed.

    One row per review and field. Whole tokens are compared, so a stop word with an apostrophe never
    matches.
    """
    filtered_tokens = without_stop_words(
        "tokens", Tables(spark, folder).text_rules().stop_words
    )
    filtered_df = tokenize(spark, folder).withColumns(
        {"n_tokens": size("tokens"), "tokens": filtered_tokens}
    )
    return filtered_df.withColumn("n_removed", col("n_tokens") - size("tokens")).drop(
        "n_tokens"
    )


def stem_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct token in the corpus with its Porter stem and occurrence count.

    Shows which tokens map to the same feature. Covers both fields and excludes stop words.
    """
    tables = Tables(spark, folder)
    return vocabulary.build_stem_dictionary(
        tables.read("train_reviews"), tables.text_rules()
    )


def stem_extended(spark: SparkSession, folder: str) -> DataFrame:
    """Return each token's extended stem and whether it differs from the original Porter stem.

    Tokens that differ would be mapped to the wrong term if a bundle were trained with one stemmer
    and scored with the other.
    """
    stems_df = stem_dictionary(spark, folder).withColumn(
        "extended", stem("token", "extended")
    )
    differs = (col("extended") != col("stem")).alias("differs")
    return stems_df.select("token", col("extended").alias("stem"), differs)


def text_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each review's terms: its tokens after stop word removal and stemming.

    This is the preprocessed text that all models use. One row per review, with one array per field
    in the original token order.
    """
    tables = Tables(spark, folder)
    rules = tables.text_rules()
    term_columns = [terms(field, rules).alias(f"{field}_terms") for field in FIELDS]
    return tables.read("train_reviews").select("review_id", *term_columns)


def _read_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "train_reviews").unpivot(
        "review_id", list(FIELDS), "field", "text"
    )
