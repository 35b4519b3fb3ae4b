"""Term counting, vocabulary selection and IDF computation."""

from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    inline_outer,
    lit,
    log,
    row_number,
    when,
)

from tonemill.functions.arrow import count_pairs, map_batches
from tonemill.functions.terms import (
    find_terms,
    stem,
    term_frequencies,
    prepare_text_input,
)
from tonemill.operators.reshaping import stack_columns
from tonemill.runtime import union_all
from tonemill.settings import FIELDS, FeatureSettings, TextRules

# Every ranking task sends its top terms to a single merge task, so cap the number of tasks.
_MAX_RANKING_TASKS = 256


def compute_term_frequencies(
    reviews: DataFrame, rules: TextRules, keep_empty: bool = False
) -> DataFrame:
    """Return one row per review, field and distinct term, with its occurrence count in tf.

    With ``keep_empty``, a field without terms produces one row with a null term.
    """
    bags = stack_columns(
        reviews,
        {field: term_frequencies(field, rules) for field in FIELDS},
        "field",
        "bag",
    )
    entries = inline_outer("bag") if keep_empty else inline("bag")
    return bags.select("*", entries).drop("bag", *FIELDS)


def count_terms_per_batch(
    reviews: DataFrame, field: str, rules: TextRules, group: Column | None = None
) -> DataFrame:
    """Compute a field's term_count and doc_count by group and term within each Arrow batch.

    Pre-aggregating during tokenization leaves Spark far fewer rows to aggregate.
    """
    texts = reviews.withColumns(
        {
            "text": prepare_text_input(col(field), rules),
            "group": lit(0) if group is None else group,
        }
    ).select("text", "group")

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = find_terms(batch["text"], rules)
        groups = batch["group"].dictionary_encode(null_encoding="encode")
        group_by_row = groups.indices.to_numpy()
        rows, distinct_codes, _ = count_pairs(tokens.rows, tokens.codes)
        group_codes, term_codes, doc_counts = count_pairs(
            group_by_row[rows], distinct_codes
        )
        *_, term_counts = count_pairs(group_by_row[tokens.rows], tokens.codes)
        keys = {
            "group": groups.dictionary.take(group_codes),
            "term": tokens.terms.take(term_codes),
        }
        return pa.record_batch(
            keys | {"term_count": term_counts, "doc_count": doc_counts}
        )

    schema = f"group {dict(texts.dtypes)['group']}, term string, term_count int, doc_count int"
    return map_batches(texts, count_batch, schema).withColumn("field", lit(field))


def count_terms(
    reviews: DataFrame, rules: TextRules, group: Column | None = None, n_groups: int = 0
) -> DataFrame:
    """Compute occurrences (term_count) and document frequency (doc_count) by field and term.

    Given a ``group`` from 0 to ``n_groups`` - 1, the arrays group_term_counts and group_doc_counts
    hold per-group counts; reviews in any other group only contribute to the totals. A frequent
    term shuffles only one row per task.
    """
    count_cols = ("term_count", "doc_count")
    aggs = [F.sum(name).alias(name) for name in count_cols]
    if group is not None:
        aggs += [
            _sum_by_group(name, n_groups).alias(f"group_{name}s") for name in count_cols
        ]
    return union_all(
        count_terms_per_batch(reviews, field, rules, group)
        .groupBy("term")
        .agg(*aggs)
        .select(lit(field).alias("field"), "*")
        for field in FIELDS
    )


def _sum_by_group(col_name: str, n_groups: int) -> Column:
    values = (
        when(col("group") == i, col(col_name)).otherwise(0) for i in range(n_groups)
    )
    return array(*map(F.sum, values)).cast("array<bigint>")


def select_vocabulary(counts: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Select each field's most frequent terms from ``counts``, with their zero-based rank as idx.

    Ties are broken by term, so the result does not depend on partitioning. Each task keeps only
    its local top terms, and only the selected terms are indexed.
    """
    sort_cols = [desc("term_count"), "term"]
    eligible = counts.where(col("doc_count") >= settings.min_docs)
    if (
        int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_RANKING_TASKS
    ):
        eligible = eligible.repartition(_MAX_RANKING_TASKS, "term")
    return union_all(
        eligible.where(col("field") == field)
        .orderBy(sort_cols)
        .limit(settings.vocab_size)
        .withColumn(
            "idx", row_number().over(Window.partitionBy("field").orderBy(sort_cols)) - 1
        )
        for field in settings.fields
    )


def with_idf(vocabulary: DataFrame, n_docs: Column | int) -> DataFrame:
    """Add n_docs and the smoothed inverse document frequency of each term."""
    idf = log((col("n_docs") + 1) / (col("doc_count") + 1))
    return vocabulary.withColumn("n_docs", lit(n_docs).cast("bigint")).withColumn(
        "idf", idf
    )


def fit_vocabulary(reviews: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Fit both vocabularies, returning field, term, term_count, doc_count, idx, n_docs and idf."""
    vocabulary = select_vocabulary(count_terms(reviews, settings.rules), settings)
    return with_idf(vocabulary, reviews.agg(count("*")).scalar())


def build_stem_dictionary(reviews: DataFrame, rules: TextRules) -> DataFrame:
    """Return each distinct token with its stem and occurrence count, excluding stop words."""
    no_stem_rules = replace(rules, stemmer="none")
    return (
        union_all(
            count_terms_per_batch(reviews, field, no_stem_rules) for field in FIELDS
        )
        .groupBy(col("term").alias("token"))
        .agg(F.sum("term_count").alias("occurrences"))
        .select("token", stem("token", rules.stemmer).alias("stem"), "occurrences")
    )
