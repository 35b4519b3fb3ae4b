"""DuckDB reference SQL for the queries in ``features``."""

from tonemill.queries.shared_sql import (
    VOCABULARY_CTES,
    term_frequencies_sql,
    label_index,
    saved_tfidf_sql,
)

VOCAB_FIT = f"WITH {VOCABULARY_CTES} SELECT field, term, idx, term_count, doc_count FROM vocabulary"

IDF_FIT = f"WITH {VOCABULARY_CTES} SELECT field, term, idx, doc_count, n_docs, idf FROM vocabulary"

TERM_FREQUENCY = f"""
    WITH {VOCABULARY_CTES} SELECT review_id, field, idx, tf
    FROM counts JOIN vocabulary USING (field, term)"""

TFIDF = f"""
    WITH {VOCABULARY_CTES}
    SELECT review_id, field, term, tf * idf AS tfidf
    FROM counts JOIN vocabulary USING (field, term)"""

ASSEMBLE_FEATURES = f"""
    WITH {VOCABULARY_CTES},
    vectors AS (
        SELECT review_id, list(feature ORDER BY feature) AS ids,
            list(tf * idf ORDER BY feature) AS amounts
        FROM counts JOIN vocabulary USING (field, term) WHERE idf != 0 GROUP BY review_id)
    SELECT review_id, coalesce(label_idx, -1) AS label_idx,
        (SELECT count(*)::INT FROM vocabulary) AS n_features,
        coalesce(ids, []) AS feature_ids, coalesce(amounts, []) AS feature_values
    FROM train_reviews LEFT JOIN vectors USING (review_id)
    LEFT JOIN ({label_index("train_reviews")}) USING (label)"""

SAVED_FEATURES = (
    f"SELECT review_id, feature, tfidf FROM ({saved_tfidf_sql('test_reviews')})"
)

LABEL_TOP_TERMS = f"""
    WITH {VOCABULARY_CTES},
    sizes AS (SELECT label, n_rows FROM ({label_index("train_reviews")})),
    uses AS (
        SELECT label, field, term, sum(tf) AS n, count(*) AS n_reviews
        FROM counts JOIN train_reviews USING (review_id) GROUP BY ALL),
    masses AS (
        SELECT label, field, term, n_rows, coalesce(n * idf, 0) AS mass,
            coalesce(n_reviews, 0) AS n_reviews
        FROM (SELECT *, unnest((SELECT list(sizes) FROM sizes), recursive := true) FROM vocabulary)
        LEFT JOIN uses USING (label, field, term)),
    scores AS (
        SELECT *, mass / n_rows - coalesce(
            (sum(mass) OVER same - mass) / nullif(sum(n_rows) OVER same - n_rows, 0), 0) AS score
        FROM masses WINDOW same AS (PARTITION BY field, term))
    SELECT label, field,
        row_number() OVER (PARTITION BY label, field ORDER BY round(score, 9) DESC, term)::INT
            AS place,
        term, score, n_reviews
    FROM scores QUALIFY place <= 20"""

VOCAB_COVERAGE = f"""
    WITH slots AS (
        SELECT *, unnest(['live', 'prior']) AS bundle FROM (
            SELECT review_id, date_trunc('month', posted_at)::DATE AS month_start,
                unnest(['title', 'review']) AS field
            FROM test_reviews))
    SELECT bundle, field, month_start, count(DISTINCT review_id) AS n_reviews,
        coalesce(sum(tf), 0)::BIGINT AS n_terms,
        coalesce(sum(tf) FILTER (idx IS NULL), 0)::BIGINT AS n_unknown,
        count(DISTINCT term) FILTER (idx IS NULL) AS n_unknown_distinct,
        n_reviews - count(DISTINCT review_id) FILTER (idx IS NOT NULL) AS n_blind,
        n_unknown / nullif(n_terms, 0) AS unknown_share
    FROM slots LEFT JOIN ({term_frequencies_sql("test_reviews")}) USING (review_id, field)
    LEFT JOIN saved_terms USING (bundle, field, term)
    GROUP BY bundle, field, month_start"""

VOCAB_DRIFT = f"""
    WITH {VOCABULARY_CTES}
    SELECT field, term,
        CASE WHEN saved.idx IS NULL THEN 'added' WHEN fresh.idx IS NULL THEN 'dropped'
            ELSE 'kept' END
            AS status,
        saved.idx AS old_idx, fresh.idx AS new_idx, saved.idf AS old_idf, fresh.idf AS new_idf,
        coalesce(n, 0) AS doc_count
    FROM (FROM saved_terms WHERE bundle = 'live') AS saved
    FULL JOIN vocabulary AS fresh USING (field, term)
    LEFT JOIN (SELECT field, term, count(*) AS n FROM counts GROUP BY ALL) USING (field, term)"""

VOCAB_INCREMENTAL_MERGE = f"""
    WITH {VOCABULARY_CTES}
    SELECT field, term, idx, term_count, doc_count, idf, first_delivery
    FROM vocabulary JOIN (
        SELECT field, term, min(coalesce(quarter(posted_at), 4))::INT AS first_delivery
        FROM counts JOIN train_reviews USING (review_id) GROUP BY ALL) USING (field, term)"""
