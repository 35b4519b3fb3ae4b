"""Aggregations of scoring results by product, hour and session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct

from tonemill.functions.periods import hour_start
from tonemill.operators.scoring import REJECTED, deduplicate_requests
from tonemill.settings import MODELS


def aggregate_sentiment_by_product(results: DataFrame) -> DataFrame:
    """Aggregate scored requests by product: volume, sentiment, model agreement and latest result.

    Pre-aggregating by product and session spreads popular products across tasks to reduce skew.
    """
    is_positive = col("sentiment") == "Positive"
    columns = [
        "request_id",
        "product_id",
        "session_id",
        "received_at",
        "sentiment",
        "support",
    ]
    by_session = (
        deduplicate_requests(results.select(columns))
        .groupBy("product_id", "session_id")
        .agg(
            count("*").alias("n_requests"),
            count_if(is_positive).alias("n_positive"),
            count_if(col("support") == len(MODELS)).alias("n_unanimous"),
            F.max(struct("received_at", "request_id", "sentiment")).alias("latest"),
        )
    )
    return by_session.groupBy("product_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_requests", "n_positive", "n_unanimous")
        ),
        (F.sum("n_positive") / F.sum("n_requests")).alias("positive_share"),
        count("session_id").alias("n_sessions"),
        F.max("latest")["sentiment"].alias("last_sentiment"),
    )


def aggregate_sentiment_by_hour(results: DataFrame) -> DataFrame:
    """Count request outcomes and split votes per hour of submitted_at, or received_at if null."""
    hour = hour_start(coalesce("submitted_at", "received_at")).alias("hour_start")
    columns = ["request_id", hour, "status", "sentiment", "support"]
    requests = deduplicate_requests(results.select(columns))
    return requests.groupBy("hour_start").agg(
        count("*").alias("n_requests"),
        count_if(col("status") == REJECTED).alias("n_rejected"),
        count_if(col("sentiment") == "Positive").alias("n_positive"),
        count_if(col("sentiment") == "Negative").alias("n_negative"),
        count_if(col("support") < len(MODELS)).alias("n_split"),
    )


def get_latest_by_session(results: DataFrame) -> DataFrame:
    """Return each session's latest request and its sentiment. Null timestamps sort earliest."""
    latest = F.max(struct("submitted_at", "request_id", "sentiment")).alias("latest")
    return (
        results.groupBy("session_id")
        .agg(latest)
        .select(
            "session_id", "latest.request_id", "latest.submitted_at", "latest.sentiment"
        )
    )
