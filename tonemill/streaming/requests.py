"""Streaming jobs that score incoming requests and maintain summary tables of the results.

None of them uses a watermark, because requests must be counted however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tonemill.operators.scoring import SCORED, score_requests, is_complete
from tonemill.operators.summaries import (
    get_latest_by_session,
    aggregate_sentiment_by_hour,
)
from tonemill.plans.scoring import RESULT_SCHEMA, answers
from tonemill.sources.bundles import BundleSource
from tonemill.sources.keyed_table import KeyedTable
from tonemill.sources.tables import REQUESTS_SCHEMA
from tonemill.streaming.inbox import FileStreamSource


def start_scoring(
    inbox: FileStreamSource, source: BundleSource, output: str
) -> StreamingQuery:
    """Append one response per request to the output's status=scored or status=rejected partition.

    The bundle is loaded and validated before the stream starts. To deploy a new bundle, restart
    the stream with it; existing responses are left unchanged.
    """
    return inbox.append(
        answers(inbox.read(REQUESTS_SCHEMA), source), output, partition_by="status"
    )


def read_scored_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read the responses written by ``start_scoring``, excluding rejected requests."""
    return (
        spark.read.schema(RESULT_SCHEMA).parquet(output).where(col("status") == SCORED)
    )


def open_session_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the table of each session's latest request and its sentiment."""
    schema = "session_id bigint, request_id bigint, submitted_at timestamp_ntz, sentiment string"
    return KeyedTable(spark, output, schema, ["session_id"])


def start_latest_by_session(
    inbox: FileStreamSource, source: BundleSource, output: str
) -> StreamingQuery:
    """Stream upserts to the session table. Late or duplicate requests never replace newer ones."""
    requests_df = inbox.read(REQUESTS_SCHEMA).where(
        is_complete() & col("session_id").isNotNull()
    )
    latest_df = get_latest_by_session(score_requests(requests_df, source.load()))
    return inbox.keep_current(latest_df, open_session_table(inbox.spark, output))


def open_hourly_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the table of hourly request counts by outcome."""
    schema = (
        "hour_start timestamp_ntz, n_requests bigint, n_rejected bigint, n_positive bigint,"
        " n_negative bigint, n_split bigint"
    )
    return KeyedTable(spark, output, schema, ["hour_start"])


def start_hourly_sentiment(
    inbox: FileStreamSource, source: BundleSource, output: str
) -> StreamingQuery:
    """Stream upserts to the hourly table, counting each request once."""
    hourly_df = aggregate_sentiment_by_hour(
        score_requests(inbox.read(REQUESTS_SCHEMA), source.load())
    )
    return inbox.keep_current(hourly_df, open_hourly_table(inbox.spark, output))
