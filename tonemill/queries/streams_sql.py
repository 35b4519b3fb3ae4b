"""DuckDB SQL equivalents of the final outputs of the queries in ``streams``."""

from tonemill.queries.loading_sql import PARSED_CSV
from tonemill.queries.shared_sql import (
    COMPLETE_REQUESTS,
    REQUESTS,
    term_frequencies_sql,
    naive_bayes,
    predictions_sql,
    saved_vocabulary_sql,
)

_PREDICTIONS = f"({predictions_sql(COMPLETE_REQUESTS)})"

_LIVE_AND_PRIOR_PREDICTIONS = f"""
    SELECT request_id, live.received_at, live.sentiment AS by_live, earlier.sentiment AS by_prior
    FROM {_PREDICTIONS} AS live
    JOIN ({predictions_sql(COMPLETE_REQUESTS, "prior")}) AS earlier USING (request_id)"""

STREAM_SCORE = f"SELECT request_id, nb_i, lr_i, svm_i, ensemble_pred, sentiment FROM {_PREDICTIONS}"

STREAM_BUNDLE_SWITCH = f"""
    SELECT request_id, if(received_at < DATE '2025-01-08', 'prior', 'live') AS bundle,
        if(bundle = 'prior', by_prior, by_live) AS sentiment
    FROM ({_LIVE_AND_PRIOR_PREDICTIONS})"""

RESCORE_MERGE = f"""
    SELECT request_id,
        CASE WHEN received_at < DATE '2025-01-05' THEN 'kept'
            WHEN received_at < DATE '2025-01-08' THEN 'updated' ELSE 'inserted' END AS outcome,
        if(outcome = 'kept', 'prior', 'live') AS bundle,
        if(outcome = 'kept', by_prior, by_live) AS sentiment,
        if(outcome = 'updated', by_prior, NULL) AS previous_sentiment
    FROM ({_LIVE_AND_PRIOR_PREDICTIONS})"""

STREAM_LATEST_UPSERT = f"""
    SELECT session_id, request_id, submitted_at, sentiment
    FROM {_PREDICTIONS} WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY session_id ORDER BY submitted_at DESC NULLS LAST, request_id DESC) = 1"""

STREAM_HOURLY_SENTIMENT = f"""
    SELECT date_trunc('hour', coalesce(submitted_at, received_at)) AS hour_start,
        count(*) AS n_requests, count(*) - count(sentiment) AS n_rejected,
        count(*) FILTER (sentiment = 'Positive') AS n_positive,
        count(*) FILTER (sentiment = 'Negative') AS n_negative,
        count(*) FILTER (support < 3) AS n_split
    FROM {REQUESTS}
    LEFT JOIN (SELECT request_id, sentiment, support FROM {_PREDICTIONS}) USING (request_id)
    GROUP BY hour_start"""

STREAM_CSV_INGEST = f"""
    SELECT file_name, count(*) FILTER (status = 'ok') AS n_ok,
        count(*) FILTER (status = 'bad_label') AS n_bad_label,
        count(*) FILTER (status = 'malformed') AS n_malformed,
        sum(if(status = 'ok', length(title) + length(review), 0))::BIGINT AS n_chars
    FROM ({PARSED_CSV}) GROUP BY file_name"""

STREAM_NB_UPDATE = f"""
    WITH counts AS ({term_frequencies_sql("train_reviews")}), vocabulary AS ({saved_vocabulary_sql("live")})
    SELECT label, feature, n_rows, mass, log_prior, log_likelihood
    FROM ({naive_bayes("train_reviews", "counts", "vocabulary")})"""
