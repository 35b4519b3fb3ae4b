"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    row_number,
)

from tonemill.bundle import Bundle
from tonemill.functions.arrow import map_batches
from tonemill.functions.decisions import margin
from tonemill.functions.periods import month_start
from tonemill.functions.terms import find_terms, prepare_text_input
from tonemill.operators.scoring import is_complete, deduplicate_requests, with_scores
from tonemill.operators.vocabulary import count_terms_per_batch
from tonemill.runtime import create_small_dataframe, union_all
from tonemill.settings import FIELDS, TextRules

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def estimate_distinct_terms_by_month(reviews: DataFrame, rules: TextRules) -> DataFrame:
    """Compute cumulative term counts and approximate distinct counts per field and posting month.

    The row with a null month covers all reviews, including those without a date.
    """
    month = month_start(col("posted_at")).alias("month_start")
    counts = union_all(
        count_terms_per_batch(reviews, field, rules, month) for field in FIELDS
    )
    null_month = create_small_dataframe(
        reviews.sparkSession, [(None,)], "month_start date"
    )
    months = reviews.select(month).distinct().union(null_month)
    monthly = (
        months.withColumn("field", explode(lit(list(FIELDS))))
        .unionByName(
            counts.withColumnRenamed("group", "month_start"), allowMissingColumns=True
        )
        .groupBy("field", "month_start")
        .agg(
            coalesce(F.sum("term_count"), lit(0)).alias("n_terms"),
            hll_sketch_agg("term", _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    running_window = Window.partitionBy("field").orderBy(asc_nulls_last("month_start"))
    return monthly.select(
        "field",
        "month_start",
        F.sum("n_terms").over(running_window).alias("n_terms"),
        hll_sketch_estimate(hll_union_agg("sketch").over(running_window)).alias(
            "n_distinct"
        ),
    )


def estimate_top_terms(
    reviews: DataFrame, rules: TextRules, k: int = 1000, precision: int = 10_000
) -> DataFrame:
    """Return the k most frequent terms per field, with estimated counts and the total, n_terms.

    Each Arrow batch emits only its ``precision`` most frequent terms, so the long tail is never
    shuffled. Any other term makes up less than 1 / ``precision`` of the batch, so counts are
    underestimated by less than n_terms / ``precision``.
    """

    def count_top_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = find_terms(batch[0], rules)
        counts = np.bincount(tokens.codes)
        ranked_codes = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        top_codes = ranked_codes[: max(k, precision)]
        terms = pa.concat_arrays(
            [tokens.terms.take(top_codes), pa.nulls(1, pa.string())]
        )
        return pa.record_batch(
            {"term": terms, "n": np.append(counts[top_codes], len(tokens.codes))}
        )

    # The null term holds the total count, so it sorts first.
    order_by = [desc("estimate"), "term"]
    top_terms = union_all(
        map_batches(
            reviews.select(prepare_text_input(field, rules)),
            count_top_terms,
            "term string, n long",
        )
        .groupBy("term")
        .agg(F.sum("n").alias("estimate"))
        .orderBy(order_by)
        .limit(k + 1)
        .withColumn("field", lit(field))
        for field in FIELDS
    )
    rank_window = Window.partitionBy("field").orderBy(order_by)
    rank = (row_number().over(rank_window) - 1).alias("place")
    n_terms = first("estimate").over(rank_window).alias("n_terms")
    return top_terms.select("field", rank, "term", "estimate", n_terms).dropna(
        subset="term"
    )


def estimate_daily_margin_quantiles(
    requests: DataFrame,
    bundle: Bundle,
    percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate margin percentiles of complete requests per model and date received."""
    margin_cols = [
        margin(col("scores")[model]).alias(model) for model in bundle.model_names
    ]
    scored = with_scores(requests.where(is_complete()), bundle).select(
        "request_id", col("received_at").cast("date").alias("received_on"), *margin_cols
    )
    quantiles = percentile_approx(
        "margin", [percentile / 100 for percentile in percentiles]
    )
    by_percentile = arrays_zip(lit(list(percentiles)), "margins")
    return (
        deduplicate_requests(scored)
        .unpivot("received_on", list(bundle.model_names), "model", "margin")
        .groupBy("model", "received_on")
        .agg(count("*").alias("n_requests"), quantiles.alias("margins"))
        .select("*", inline(by_percentile).alias("pct", "margin"))
        .select("model", "received_on", "pct", "n_requests", "margin")
    )
