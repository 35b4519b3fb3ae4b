"""DuckDB reference SQL for the queries in ``bundles``."""

from tonemill.queries.shared_sql import (
    predictions_sql,
    saved_labels,
    saved_scores_sql,
    with_true_class_sql,
)

LABEL_ORDER = """
    WITH lines AS (SELECT *, TRY_CAST(split_part(meta_text, chr(10), 1) AS JSON) AS meta
                   FROM saved_labels),
    recovered AS (
        SELECT bundle, labels, CASE
            WHEN list_distinct(json_type(meta, '$.labels[*]')) = ['VARCHAR']
            THEN meta ->> '$.labels[*]' END AS found
        FROM lines)
    SELECT bundle, if(r.labels != [], r.labels, coalesce(found, [])) AS labels,
        CASE WHEN r.labels != [] THEN 'table' WHEN found != [] THEN 'metadata'
            ELSE 'none' END AS source
    FROM recovered AS r"""

BUNDLE_CHECK = f"""
    WITH sizes AS (
        SELECT bundle, count(*) FILTER (field = 'title') AS n_title_terms,
            count(*) FILTER (field = 'review') AS n_review_terms,
            coalesce(max(len(labels)), 0)::INT AS n_classes
        FROM (SELECT bundle FROM saved_terms UNION SELECT bundle FROM saved_models
              UNION SELECT bundle FROM saved_labels)
        LEFT JOIN saved_terms USING (bundle) LEFT JOIN ({LABEL_ORDER}) USING (bundle)
        GROUP BY bundle),
    findings AS (
        SELECT bundle, n_title_terms, n_review_terms, n_classes, [
            if(n_classes = 0, 'no_labels', NULL),
            if(n_title_terms = 0 OR n_review_terms = 0, 'no_vocabulary', NULL),
            if(count(class_idx) = 0, model || '_missing', NULL),
            if(bool_or(len(weights) != n_title_terms + n_review_terms), model || '_width', NULL),
            if(count(class_idx) > 0 AND list(class_idx ORDER BY class_idx) != range(n_classes),
                model || '_classes', NULL)] AS found
        FROM (SELECT *, unnest(['nb', 'lr', 'svm']) AS model FROM sizes)
        LEFT JOIN saved_models USING (bundle, model)
        GROUP BY bundle, n_title_terms, n_review_terms, n_classes, model)
    SELECT bundle, n_title_terms, n_review_terms, n_classes,
        list_sort(list_distinct(flatten(list(found)))) AS problems, problems = [] AS usable
    FROM findings GROUP BY bundle, n_title_terms, n_review_terms, n_classes"""

ARTIFACT_ROUNDTRIP = f"""
    SELECT review_id, model, class_idx, {saved_labels("prior")}[class_idx + 1] AS label, score
    FROM ({saved_scores_sql("test_reviews", "prior")})
    QUALIFY row_number() OVER (PARTITION BY review_id, model ORDER BY score DESC, class_idx) = 1"""

SPARK_ML_PREDICTIONS = f"""
    SELECT review_id, label_idx, nb_i, lr_i, svm_i, ensemble_pred, own_pred,
        ensemble_pred != own_pred AS differs
    FROM ({predictions_sql(with_true_class_sql("test_reviews"), stemmer="extended")})
    JOIN (SELECT review_id, ensemble_pred AS own_pred FROM ({predictions_sql("test_reviews")}))
        USING (review_id)"""
