"""DuckDB SQL equivalents of the queries in ``quality`` that produce exact results."""

from tonemill.queries.predictions_sql import PREDICT_CHAIN
from tonemill.queries.shared_sql import (
    MODEL_NAMES,
    outcomes_sql,
    saved_labels,
    saved_margins_sql,
    tokens,
    weighted_metrics_sql,
    with_true_class_sql,
)

_OUTCOMES = f"({outcomes_sql('test_reviews')})"

_MARGINS = f"""
    SELECT review_id, title, model, margin, label_idx
    FROM ({saved_margins_sql("test_reviews")}) JOIN {with_true_class_sql("test_reviews")} USING (review_id)
    WHERE label_idx >= 0"""

CONFUSION_MATRIX = f"""
    SELECT model, label_idx, pred_idx, count(*) AS n_rows,
        count(*) / sum(count(*)) OVER (PARTITION BY model, label_idx) AS class_share
    FROM {_OUTCOMES} GROUP BY model, label_idx, pred_idx"""

CLASS_REPORT = f"""
    WITH results AS MATERIALIZED ({outcomes_sql("star_reviews", "stars")}),
    slots AS (
        SELECT unnest({MODEL_NAMES}) AS model, class_idx::INT AS class_idx
        FROM (SELECT unnest(range(len({saved_labels("stars")}))) AS class_idx
              UNION SELECT label_idx FROM results)),
    counted AS (
        SELECT model, class_idx, if(class_idx >= 0, first(classes)[class_idx + 1], NULL) AS label,
            count(*) FILTER (label_idx = class_idx) AS n_true,
            count(*) FILTER (pred_idx = class_idx) AS n_predicted,
            count(*) FILTER (label_idx = class_idx AND pred_idx = class_idx) AS n_right
        FROM slots JOIN results USING (model) GROUP BY model, class_idx)
    SELECT *, if(n_right = 0, 0, n_right / n_predicted) AS class_precision,
        if(n_right = 0, 0, n_right / n_true) AS class_recall,
        if(n_right = 0, 0, 2 / (1 / class_precision + 1 / class_recall)) AS class_f1
    FROM counted"""

METRICS_BY_PRODUCT = weighted_metrics_sql(
    f"(FROM {_OUTCOMES} WHERE model = 'ensemble')", "product_id"
)

VOTE_PATTERNS = f"""
    SELECT label_idx, nb_i, lr_i, svm_i, ensemble_pred,
        (nb_i = label_idx)::INT + (lr_i = label_idx)::INT + (svm_i = label_idx)::INT
            AS n_models_right,
        ensemble_pred = label_idx AS vote_right, count(*) AS n_rows,
        count(*) / (SELECT count(*) FROM test_reviews) AS share
    FROM ({PREDICT_CHAIN}) GROUP BY label_idx, nb_i, lr_i, svm_i, ensemble_pred"""

ACCURACY_BY_MONTH_AND_LENGTH = f"""
    WITH sliced AS (
        SELECT model, label_idx = pred_idx AS is_right,
            coalesce(strftime(posted_at, '%Y-%m'), 'unknown') AS period,
            len({tokens("title")}) + len({tokens("review")}) AS n,
            CASE WHEN n < 10 THEN '0-9' WHEN n < 50 THEN '10-49' WHEN n < 200 THEN '50-199'
                ELSE '200+' END AS band
        FROM {_OUTCOMES})
    SELECT model, coalesce(period, 'all') AS posted_month, coalesce(band, 'all') AS length_band,
        count(*) AS n_rows, count(*) FILTER (is_right) AS n_right, n_right / n_rows AS accuracy
    FROM sliced GROUP BY model, CUBE (period, band)"""

WORST_ERRORS = f"""
    SELECT label_idx,
        row_number() OVER (PARTITION BY label_idx ORDER BY round(wrong_by, 9) DESC, review_id)::INT
            AS place,
        review_id, wrong_by, if(nb_i = lr_i AND lr_i = svm_i, 3, 2) AS n_models_wrong, title
    FROM (SELECT *, if(label_idx = 0, margin, -margin) AS wrong_by FROM ({_MARGINS}))
    JOIN ({PREDICT_CHAIN}) USING (review_id, label_idx)
    WHERE model = 'lr' AND ensemble_pred != label_idx QUALIFY place <= 100"""

BUNDLE_COMPARE = f"""
    WITH paired AS (
        SELECT model, live.classes[live.pred_idx + 1] AS by_live,
            earlier.classes[earlier.pred_idx + 1] AS by_prior,
            by_live IS NOT DISTINCT FROM live.label AS live_right,
            by_prior IS NOT DISTINCT FROM live.label AS prior_right
        FROM {_OUTCOMES} AS live
        JOIN ({outcomes_sql("test_reviews", "prior")}) AS earlier USING (review_id, model))
    SELECT model, count(*) FILTER (live_right AND prior_right) AS both_right,
        count(*) FILTER (live_right AND NOT prior_right) AS only_live,
        count(*) FILTER (prior_right AND NOT live_right) AS only_prior,
        count(*) FILTER (NOT live_right AND NOT prior_right) AS both_wrong,
        count(*) FILTER (by_live != by_prior) AS n_changed,
        pow(only_live - only_prior, 2) / greatest(only_live + only_prior, 1) AS mcnemar
    FROM paired GROUP BY model"""

# Compute ROC AUC from the mean rank of the positive examples (Mann-Whitney U statistic).
ROC_AUC = f"""
    WITH ranked AS (
        SELECT model, label_idx, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
            avg(label_idx) OVER (PARTITION BY model ORDER BY margin DESC) AS precision_here
        FROM ({_MARGINS}) WINDOW rising AS (PARTITION BY model ORDER BY margin))
    SELECT model, count(*) FILTER (label_idx = 1) AS n_positive,
        count(*) - n_positive AS n_negative,
        (avg(mean_rank) FILTER (label_idx = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0)
            AS auc,
        if(n_negative > 0, avg(precision_here) FILTER (label_idx = 1), NULL) AS average_precision
    FROM ranked GROUP BY model"""

THRESHOLD_CURVE = f"""
    WITH curve AS (
        SELECT DISTINCT model, cut,
            sum(label_idx) OVER falling::BIGINT AS tp,
                sum(1 - label_idx) OVER falling::BIGINT AS fp,
            sum(label_idx) OVER (PARTITION BY model)::BIGINT - tp AS fn,
            sum(1 - label_idx) OVER (PARTITION BY model)::BIGINT - fp AS tn
        FROM (SELECT *, floor(100 * margin)::BIGINT AS cut FROM ({_MARGINS}))
        WINDOW falling AS (PARTITION BY model ORDER BY cut DESC))
    SELECT *, 2 * tp / (2 * tp + fp + fn) AS f1,
        row_number() OVER (PARTITION BY model ORDER BY f1 DESC, cut) = 1 AS best
    FROM curve"""

CALIBRATION = f"""
    SELECT model, least(floor(10 * p), 9)::INT AS bin, count(*) AS n_rows,
        avg(p) AS mean_probability,
        avg(label_idx) AS positive_share, avg(pow(p - label_idx, 2)) AS brier
    FROM (SELECT *, 1 / (1 + exp(-margin)) AS p FROM ({_MARGINS}) WHERE model != 'svm')
    GROUP BY ALL"""
