"""Review features as TF-IDF rows joined to a vocabulary of any size, or as array columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    unwrap_udt,
    when,
    xxhash64,
)

from tonemill.bundle import FeatureSpace
from tonemill.functions.vectors import feature_vector
from tonemill.operators.vocabulary import compute_term_frequencies
from tonemill.runtime import materialise
from tonemill.settings import FIELDS, TextRules

# Maximum number of frequent terms to broadcast; the remaining terms use a shuffle join.
HEAD_TERMS = 200_000
_TERM_KEY = ["field", "term"]


def with_feature_indices(vocabulary: DataFrame) -> DataFrame:
    """Add a global feature index across both fields: title terms first, then review terms."""
    is_first_field = col("field") == FIELDS[0]
    offset = when(is_first_field, 0).otherwise(
        vocabulary.agg(count_if(is_first_field)).scalar()
    )
    return vocabulary.withColumn("feature", (col("idx") + offset).cast("int"))


def compute_tfidf(
    reviews: DataFrame,
    vocabulary: DataFrame,
    rules: TextRules,
    vocab_size: int | None = None,
    max_broadcast: int = HEAD_TERMS,
) -> DataFrame:
    """Return each review's in-vocabulary terms with vocabulary columns, tf and tfidf (tf * idf)."""
    joined = looked_up(
        compute_term_frequencies(reviews, rules), vocabulary, vocab_size, max_broadcast
    )
    return joined.where(col("idx").isNotNull())


def looked_up(
    terms: DataFrame,
    vocabulary: DataFrame,
    vocab_size: int | None = None,
    max_broadcast: int = HEAD_TERMS,
) -> DataFrame:
    """Left join terms to the vocabulary and add tfidf. Out-of-vocabulary terms get nulls.

    ``vocab_size`` is the maximum number of terms per field and is computed if omitted. Up to
    ``max_broadcast`` of the most frequent terms are broadcast; the rest use a shuffle join.
    """
    max_broadcast_per_field = max_broadcast // len(FIELDS)
    if vocab_size is None:
        vocab_size = vocabulary.agg(F.max("idx") + 1).first()[0] or 0
    is_frequent = col("idx") < max_broadcast_per_field
    rare = (
        vocabulary.where(~is_frequent) if vocab_size > max_broadcast_per_field else None
    )
    return _skew_join_vocabulary(terms, vocabulary.where(is_frequent), rare)


def looked_up_by_use(
    terms: DataFrame, vocabulary: DataFrame, max_broadcast: int = HEAD_TERMS
) -> DataFrame:
    """Join like ``looked_up`` when the vocabulary has no idx column to rank terms by frequency.

    The term rows are materialised and counted. A term is broadcast if it accounts for more than
    1 / ``max_broadcast`` of the rows, so fewer than ``max_broadcast`` terms can qualify.
    """
    terms = materialise(terms, "terms")
    term_counts = terms.groupBy(_TERM_KEY).agg(count("*").alias("n_uses"))
    matched = materialise(vocabulary.join(term_counts, _TERM_KEY), "used")
    is_frequent = col("n_uses") > terms.count() // max_broadcast
    frequent, rare = (
        matched.where(cond).drop("n_uses") for cond in (is_frequent, ~is_frequent)
    )
    return _skew_join_vocabulary(terms, frequent, rare)


def _skew_join_vocabulary(
    terms: DataFrame, frequent: DataFrame, rare: DataFrame | None
) -> DataFrame:
    """Broadcast join frequent terms, then salt their rows to avoid skew in the rare-term join."""
    keys = _TERM_KEY
    entry = struct(*frequent.drop(*_TERM_KEY).columns)
    joined = terms.join(
        broadcast(frequent.select(*keys, entry.alias("entry"))), keys, "left"
    )
    if rare is not None:
        rare_entries = rare.select(*keys, entry.alias("rare"))
        key_hash = xxhash64(*keys)
        needs_lookup = isnull("entry") & isnotnull("term")
        salt = when(needs_lookup, key_hash).otherwise(xxhash64(*terms.columns))
        joined = joined.withColumn("salt", salt).join(
            rare_entries.withColumn("salt", key_hash).hint("merge"),
            [*keys, "salt"],
            "left",
        )
        joined = joined.withColumn("entry", coalesce("entry", "rare"))
    flattened = joined.select(*keys, *terms.drop(*keys).columns, "entry.*")
    return flattened.withColumn("tfidf", col("tf") * col("idf"))


def with_sparse_features(reviews: DataFrame, space: FeatureSpace) -> DataFrame:
    """Add each review's sparse vector as plain columns: n_features, feature_ids, feature_values."""
    vectors = reviews.withColumn("vector", unwrap_udt(feature_vector(space)))
    return vectors.withColumns(
        {
            "n_features": lit(space.n_features),
            "feature_ids": col("vector.indices"),
            "feature_values": col("vector.values"),
        }
    ).drop("vector")
