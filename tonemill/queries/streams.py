"""Streaming queries, each replaying a stored table in several micro-batches with restarts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tonemill.operators.records import load_report
from tonemill.operators.scoring import PREDICTION_COLUMNS
from tonemill.plans import refresh
from tonemill.plans.ingestion import RecordStore
from tonemill.queries.inputs import create_artifact_folder, get_registry_bundle, table
from tonemill.runtime import scratch_folder
from tonemill.sources.registry import PRIOR
from tonemill.streaming import requests, reviews
from tonemill.streaming.replay import TableReplay, replay

# The date the live bundle replaced the prior one, and the start of its rescoring window.
CUTOVER_DATE = date(2025, 1, 8)
RESCORE_START_DATE = date(2025, 1, 5)


def stream_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scoring stream's predictions, one row per request.

    Results match the batch job regardless of micro-batch boundaries and restarts. Requests with a
    missing field are written separately and excluded from the result.
    """
    live_bundle = get_registry_bundle(spark, folder)
    output_path = scratch_folder(spark, "answers")
    replay(
        _read_requests(spark, folder),
        lambda source: requests.start_scoring(source, live_bundle, output_path),
    )
    responses_df = requests.read_scored_responses(spark, output_path)
    return responses_df.select("request_id", *PREDICTION_COLUMNS.values(), "sentiment")


def stream_bundle_switch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predictions of a scoring stream restarted with a new bundle on the cutover date.

    One row per scored request, with the bundle that scored it. The new bundle neither duplicates
    nor updates earlier predictions.
    """
    prior_bundle = get_registry_bundle(spark, folder, PRIOR)
    live_bundle = get_registry_bundle(spark, folder)
    output_path = scratch_folder(spark, "answers")
    table_replay = TableReplay(
        _read_requests(spark, folder), _received_since(CUTOVER_DATE).cast("int")
    )
    table_replay.run(
        [0], lambda source: requests.start_scoring(source, prior_bundle, output_path)
    )
    table_replay.run(
        [1], lambda source: requests.start_scoring(source, live_bundle, output_path)
    )
    return requests.read_scored_responses(spark, output_path).select(
        "request_id", "bundle", "sentiment"
    )


def rescore_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored predictions after rescoring recent requests with the new bundle.

    One row per request. outcome is 'kept' for a prediction that was not rescored, 'inserted' for a
    new one, and 'updated' where previous_sentiment was replaced.
    """
    requests_df = _read_requests(spark, folder)
    results_table = refresh.get_results_table(spark, scratch_folder(spark, "answers"))
    pre_cutover_df = requests_df.where(~_received_since(CUTOVER_DATE))
    refresh.overwrite_results(
        pre_cutover_df, get_registry_bundle(spark, folder, PRIOR), results_table
    )
    refresh.rescore(
        requests_df.where(_received_since(RESCORE_START_DATE)),
        get_registry_bundle(spark, folder),
        results_table,
    )
    return results_table.read().drop("bundle_id")


def stream_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest prediction per session, maintained by a streaming upsert.

    Users edit and resubmit reviews, so only the latest version is kept. Versions are ordered by
    submission time, not arrival time.
    """
    live_bundle = get_registry_bundle(spark, folder)
    output_path = scratch_folder(spark, "sessions")
    requests_df = _read_requests(spark, folder)
    replay(
        requests_df,
        lambda source: requests.start_latest_by_session(
            source, live_bundle, output_path
        ),
    )
    return requests.open_session_table(spark, output_path).read()


def stream_hourly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stream's hourly counts of requests, rejections, sentiments and split votes.

    One row per submission hour. Late requests are counted in the hour they were submitted, and
    duplicates are counted once.
    """
    live_bundle = get_registry_bundle(spark, folder)
    output_path = scratch_folder(spark, "hours")
    requests_df = _read_requests(spark, folder)
    replay(
        requests_df,
        lambda source: requests.start_hourly_sentiment(
            source, live_bundle, output_path
        ),
    )
    return requests.open_hourly_table(spark, output_path).read()


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw CSV records as a stream and return the per-file load report.

    The report is built from the written review and quarantine tables, so it shows what was
    actually stored and which input files had bad records.
    """
    records_df = table(spark, folder, "csv_records")
    output_path = scratch_folder(spark, "records")
    replay(
        records_df, lambda source: reviews.start_ingestion(source, "csv", output_path)
    )
    return load_report(RecordStore(spark, output_path).records())


def stream_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live bundle's cumulative metrics after streaming all test reviews.

    The stream accumulates counts rather than per-batch metrics, so the results match the batch
    job.
    """
    live_bundle = get_registry_bundle(spark, folder)
    output_path = scratch_folder(spark, "metrics")
    test_df = table(spark, folder, "test_reviews")
    replay(
        test_df,
        lambda source: reviews.start_evaluation(source, live_bundle, output_path),
    )
    return reviews.open_metrics_table(spark, output_path).read()


def stream_nb_update(spark: SparkSession, folder: str) -> DataFrame:
    """Return the naive Bayes model trained incrementally on a stream of the training reviews.

    One row per label and feature of the live bundle, including the running totals kept as state
    between micro-batches.
    """
    feature_space = get_registry_bundle(spark, folder).space()
    artifacts = create_artifact_folder(spark)
    train_df = table(spark, folder, "train_reviews")
    replay(
        train_df,
        lambda source: reviews.start_naive_bayes(source, feature_space, artifacts),
    )
    return reviews.read_naive_bayes_state(artifacts)


def _read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "score_requests")


def _received_since(start_date: date) -> Column:
    return col("received_at") >= lit(start_date.isoformat()).cast("timestamp_ntz")
