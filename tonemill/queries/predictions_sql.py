"""DuckDB SQL equivalents of the queries in ``predictions``."""

from tonemill.queries.shared_sql import (
    COMPLETE_REQUESTS,
    predictions_sql,
    saved_labels,
    saved_scores_sql,
    saved_tfidf_sql,
    saved_vocabulary_sql,
    saved_weights_sql,
    with_true_class_sql,
)

SAVED_SCORES = f"""
    SELECT review_id, model, class_idx, score,
        CASE WHEN model = 'svm' THEN NULL WHEN share < 1e-12 THEN 0 ELSE share END AS probability
    FROM (
        SELECT *, odds / sum(odds) OVER (PARTITION BY review_id, model) AS share
        FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY review_id, model)) AS odds
              FROM ({saved_scores_sql("test_reviews")})))"""

PREDICT_CHAIN = f"""
    SELECT review_id, label_idx, nb_i, lr_i, svm_i, ensemble_pred
    FROM ({predictions_sql(with_true_class_sql("test_reviews"))})"""

# These CTEs reshape the wide bundle to the registry schema and shadow the registry tables.
WIDE_PREDICTIONS = f"""
    WITH saved_terms AS MATERIALIZED (
        SELECT *, 'wide' AS bundle, row_number() OVER (PARTITION BY field ORDER BY term) - 1 AS idx
        FROM wide_terms),
    saved_models AS (
        SELECT 'wide' AS bundle, model, class_idx, intercept,
            list(by_class[class_idx + 1] ORDER BY field DESC, idx) AS weights
        FROM (SELECT field, idx, unnest(['nb', 'lr', 'svm']) AS model,
                  unnest([nb, lr, svm]) AS by_class
              FROM saved_terms)
        JOIN wide_models USING (model) GROUP BY model, class_idx, intercept),
    saved_labels AS (
        SELECT 'wide' AS bundle, list(label ORDER BY class_idx) AS labels
        FROM wide_models WHERE model = 'nb')
    SELECT review_id, nb_i, lr_i, svm_i, ensemble_pred, answer AS label
    FROM ({predictions_sql("test_reviews", "wide")})"""

MAJORITY_VOTE = f"""
    SELECT review_id, [nb_i, lr_i, svm_i] AS votes, ensemble_pred AS winner, support,
        support = 1 AS tied, answer AS label
    FROM ({predictions_sql("star_reviews", "stars")})"""

CONFIDENT_VOTE = f"""
    WITH leads AS (
        SELECT review_id, model, arg_max(class_idx, score) AS vote,
            max(score) - max(score, 2)[2] AS lead
        FROM ({saved_scores_sql("star_reviews", "stars")}) GROUP BY ALL),
    ballots AS (
        SELECT review_id, coalesce(
            list(vote ORDER BY list_position(['nb', 'lr', 'svm'], model)) FILTER (lead >= 0.5),
            []) AS votes
        FROM leads GROUP BY review_id)
    SELECT *, if(winner >= 0, {saved_labels("stars")}[winner + 1], NULL) AS label
    FROM (SELECT *, coalesce(if(votes[2] = votes[3], votes[2], votes[1]), -1) AS winner
        FROM ballots)"""

_PREDICTION_COLUMNS = {
    "nb": "nb_i",
    "lr": "lr_i",
    "svm": "svm_i",
    "ensemble": "ensemble_pred",
}
_PREDICTION_STRUCTS = ", ".join(
    f"""struct_pack(label := classes[{column} + 1], "index" := {column}) AS {name}"""
    for name, column in _PREDICTION_COLUMNS.items()
)

RESULT_RECORD = f"""
    SELECT request_id, title, review, {_PREDICTION_STRUCTS}, sentiment
    FROM ({predictions_sql(COMPLETE_REQUESTS, "prior")})"""

_WEIGHT_DIFFERENCES = f"""
    SELECT model, feature, sum(if(class_idx = 1, weight, -weight)) AS weight
    FROM ({saved_weights_sql()}) GROUP BY ALL"""

EXPLAIN_PREDICTIONS = f"""
    SELECT review_id AS request_id,
        row_number() OVER (PARTITION BY review_id ORDER BY abs(tfidf * weight) DESC, feature)::INT
            AS place,
        field, term, tfidf * weight AS contribution
    FROM ({saved_tfidf_sql(COMPLETE_REQUESTS)}) JOIN ({_WEIGHT_DIFFERENCES}) USING (feature)
    WHERE model = 'lr' AND contribution != 0 QUALIFY place <= 5"""

TOP_WEIGHTS = f"""
    WITH strongest AS (
        SELECT *, (weight > 0)::INT AS favours, row_number() OVER (
            PARTITION BY model, weight > 0 ORDER BY abs(weight) DESC, feature)::INT AS place
        FROM ({_WEIGHT_DIFFERENCES}) JOIN ({saved_vocabulary_sql("live")}) USING (feature)
        WHERE weight != 0 QUALIFY place <= 25),
    uses AS (
        SELECT feature, label_idx
        FROM ({saved_tfidf_sql("test_reviews")}) JOIN {with_true_class_sql("test_reviews")} USING (review_id)
        WHERE label_idx >= 0)
    SELECT model, favours, place, field, term, weight, count(label_idx) AS n_reviews,
        avg((label_idx = favours)::INT) AS agreement
    FROM strongest LEFT JOIN uses USING (feature) GROUP BY ALL"""

PRODUCT_SENTIMENT = f"""
    SELECT product_id, count(*) AS n_requests, count(*) FILTER (answer = '2') AS n_positive,
        count(*) FILTER (support = 3) AS n_unanimous, n_positive / n_requests AS positive_share,
        count(DISTINCT session_id) AS n_sessions,
        last(sentiment ORDER BY received_at, request_id) AS last_sentiment
    FROM ({predictions_sql(COMPLETE_REQUESTS)}) GROUP BY product_id"""
