"""Vocabulary reports: distinctive terms per label, and coverage and drift of saved vocabularies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    try_divide,
    when,
)

from tonemill.bundle import FeatureSpace
from tonemill.errors import UsageError
from tonemill.functions.decisions import index_to_label
from tonemill.functions.periods import month_start
from tonemill.functions.terms import term_frequencies
from tonemill.operators.metrics import divide_or_zero
from tonemill.operators.reshaping import stack_columns, top_k_per_group
from tonemill.operators.training_set import index_corpus
from tonemill.operators.vocabulary import count_terms, select_vocabulary, with_idf
from tonemill.runtime import materialise
from tonemill.settings import FIELDS, FeatureSettings


def find_distinctive_terms(
    reviews: DataFrame, settings: FeatureSettings, k: int = 20
) -> DataFrame:
    """Find the k terms per label and field whose mean TF-IDF most exceeds that of other labels."""
    corpus = index_corpus(reviews)
    class_sizes = corpus.n_rows.sum(axis=0).tolist()
    counts = count_terms(
        corpus.reviews, settings.rules, col("label_idx"), len(class_sizes)
    )
    vocabulary = with_idf(select_vocabulary(counts, settings), corpus.n_reviews)
    labelled_tf = aggregate(
        "group_term_counts", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    class_tf = col("tf")
    class_size = get(lit(class_sizes).cast("array<bigint>"), "label_idx")
    rest_mean_tf = divide_or_zero(labelled_tf - class_tf, sum(class_sizes) - class_size)
    by_class = vocabulary.select(
        "*", posexplode("group_term_counts").alias("label_idx", "tf")
    )
    scored = by_class.select(
        index_to_label("label_idx", corpus.labels).alias("label"),
        "field",
        "term",
        (col("idf") * (class_tf / class_size - rest_mean_tf)).alias("score"),
        get("group_doc_counts", "label_idx").alias("n_reviews"),
    )
    top_terms = top_k_per_group(
        scored, ["label", "field"], [F.round("score", 9).desc(), "term"], k
    )
    return top_terms.select("label", "field", "place", "term", "score", "n_reviews")


def compute_coverage_by_month(
    reviews: DataFrame, spaces: Mapping[str, FeatureSpace]
) -> DataFrame:
    """Compute out-of-vocabulary counts and rates per bundle, field and posting month.

    n_blind counts reviews with no in-vocabulary terms. All bundles share one pass over the text.
    """
    rules, *other_rules = {space.rules for space in spaces.values()}
    if other_rules:
        raise UsageError(
            "bundles with different text rules need a coverage report each"
        )
    flags = {name: f"known_{idx}" for idx, name in enumerate(spaces)}
    tf_by_field = {
        field: term_frequencies(
            field, rules, {flags[n]: space.terms[field] for n, space in spaces.items()}
        )
        for field in FIELDS
    }
    texts = stack_columns(reviews, tf_by_field, "field", "bag").select(
        "field",
        month_start(col("posted_at")).alias("month_start"),
        *(
            array_contains(f"bag.{flag}", True).alias(f"any_{flag}")
            for flag in flags.values()
        ),
        "bag",
    )
    # Count each review once: on its first term, or on the null row emitted for empty text.
    is_first = coalesce("pos", lit(0)) == 0
    by_term = (
        texts.select("*", posexplode_outer("bag"))
        .groupBy(
            "field",
            "month_start",
            "col.term",
            *(f"col.{flag}" for flag in flags.values()),
        )
        .agg(
            count_if(is_first).alias("n_reviews"),
            coalesce(F.sum("col.tf"), lit(0)).alias("tf"),
            *(
                count_if(is_first & ~col(f"any_{f}")).alias(f"no_{f}")
                for f in flags.values()
            ),
        )
    )
    stats_by_bundle = {
        name: struct((~col(flag)).alias("unknown"), col(f"no_{flag}").alias("n_blind"))
        for name, flag in flags.items()
    }
    return (
        stack_columns(by_term, stats_by_bundle, "bundle", "view")
        .groupBy("bundle", "field", "month_start")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            F.sum("tf").alias("n_terms"),
            F.sum(when(col("view.unknown"), col("tf")).otherwise(0)).alias("n_unknown"),
            count_if("view.unknown").alias("n_unknown_distinct"),
            F.sum("view.n_blind").alias("n_blind"),
        )
        .withColumn("unknown_share", try_divide("n_unknown", "n_terms"))
    )


def compute_vocabulary_drift(
    reviews: DataFrame, saved_vocab: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Compare saved terms with a vocabulary fitted on the reviews: 'kept', 'added' or 'dropped'."""
    keys = ["field", "term"]
    counts = materialise(count_terms(reviews, settings.rules), "counts")
    fitted_vocab = with_idf(
        select_vocabulary(counts, settings), reviews.agg(count("*")).scalar()
    )
    old, new = (
        terms.select(
            *keys, col("idx").alias(f"{prefix}_idx"), col("idf").alias(f"{prefix}_idf")
        )
        for prefix, terms in {"old": saved_vocab, "new": fitted_vocab}.items()
    )
    status = when(col("old_idx").isNull(), "added").when(
        col("new_idx").isNull(), "dropped"
    )
    joined = old.join(new, keys, "full").hint("shuffle_hash").join(counts, keys, "left")
    return joined.select(
        *keys,
        status.otherwise("kept").alias("status"),
        "old_idx",
        "new_idx",
        "old_idf",
        "new_idf",
        coalesce("doc_count", lit(0)).alias("doc_count"),
    )
