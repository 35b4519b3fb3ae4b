"""DuckDB reference SQL for the queries in ``jobs`` that need no iterative fitting."""

from tonemill.queries.loading_sql import PARSED_CSV
from tonemill.queries.shared_sql import (
    COMPLETE_REQUESTS,
    REPORT_NAMES,
    REQUESTS,
    term_frequencies_sql,
    label_index,
    naive_bayes,
    outcomes_sql,
    predictions_sql,
    vocabulary,
    weighted_metrics_sql,
)

EVALUATE_MODELS = weighted_metrics_sql(
    f"({outcomes_sql('test_reviews', names=REPORT_NAMES)})", "model"
)

SCORE_BATCH = f"""
    SELECT request_id, if(answer IS NULL, 'rejected', 'scored') AS status, answer AS label,
        sentiment, support
    FROM {REQUESTS} LEFT JOIN ({predictions_sql(COMPLETE_REQUESTS)}) USING (request_id)"""

TRAIN_RAW_CSV = f"""
    WITH usable AS MATERIALIZED (
        SELECT record_id AS review_id, label, title, review
        FROM ({PARSED_CSV}) WHERE status = 'ok'),
    counts AS MATERIALIZED ({term_frequencies_sql("usable")}),
    vocabulary AS ({vocabulary("counts", "usable")})
    SELECT label, field, term, label_idx, feature, idf, log_prior, log_likelihood
    FROM ({naive_bayes("usable", "counts", "vocabulary")})
    JOIN ({label_index("usable")}) USING (label)"""

EVALUATE_RAW_CSV = f"""
    WITH parsed AS MATERIALIZED ({PARSED_CSV}),
    well_formed AS (
        SELECT record_id AS review_id, label_text AS label, title, review
        FROM parsed WHERE status != 'malformed'),
    judged AS ({outcomes_sql("well_formed", names=REPORT_NAMES)})
    SELECT model, (SELECT count(*) FROM parsed WHERE status = 'malformed') AS n_malformed,
        * EXCLUDE (model)
    FROM ({weighted_metrics_sql("judged", "model")})"""
