"""DuckDB reference SQL for the queries in ``experiments``. Each variant is fitted from scratch."""

from tonemill.queries.shared_sql import (
    VOCABULARY_CTES,
    term_frequencies_sql,
    naive_bayes,
    naive_bayes_predictions_sql,
    predictions_sql,
    saved_tfidf_sql,
    vocabulary,
    weighted_metrics_sql,
    with_true_class_sql,
)

_TRAIN_TEST_CTES = f"{VOCABULARY_CTES}, test_counts AS MATERIALIZED ({term_frequencies_sql('test_reviews')})"


def _trial_sql(
    setting_fields: str,
    features_sql: str,
    train_table: str = "train_reviews",
    test_table: str = "test_reviews",
    counts: str = "counts",
    test_counts: str = "test_counts",
) -> str:
    model_sql = naive_bayes(train_table, counts, "features")
    return f"""(
        WITH features AS MATERIALIZED ({features_sql})
        SELECT struct_pack({setting_fields}, n_features := (SELECT count(*)::INT FROM features))
            AS setting, *
        FROM ({naive_bayes_predictions_sql(model_sql, test_table, test_counts)}))"""


_FIT_SCOPE_TRIALS = " UNION ALL ".join(
    _trial_sql(
        f"fit_scope := '{scope}'",
        vocabulary("counts", fit_table),
        "kept",
        "held",
        test_counts="counts",
    )
    for scope, fit_table in {"all": "train_reviews", "train": "kept"}.items()
)

HOLDOUT_LEAKAGE = f"""
    WITH {VOCABULARY_CTES},
    kept AS (FROM train_reviews WHERE review_id % 5 != 0),
    held AS (FROM train_reviews WHERE review_id % 5 = 0 AND label IS NOT NULL),
    trials AS ({_FIT_SCOPE_TRIALS})
    SELECT setting.*, (SELECT count(label) FROM kept) AS n_train, n_rows AS n_holdout,
        accuracy, weighted_f1
    FROM ({weighted_metrics_sql("trials", "setting")})"""

_VOCAB_SIZE_TRIALS = " UNION ALL ".join(
    _trial_sql(
        f"vocab_size := {size}, min_docs := {min_docs}",
        vocabulary("counts", "train_reviews", size, min_docs),
    )
    for size in (100, 1_000, 10_000, 30_000)
    for min_docs in (2, 10)
)

VOCAB_SIZE_SWEEP = f"""
    WITH {_TRAIN_TEST_CTES}, trials AS ({_VOCAB_SIZE_TRIALS})
    SELECT setting.*, accuracy, weighted_f1 FROM ({weighted_metrics_sql("trials", "setting")})"""

_FEATURE_VARIANTS = {
    "full": "FROM vocabulary",
    "title_only": "FROM vocabulary WHERE field = 'title'",
    "review_only": "FROM vocabulary WHERE field = 'review'",
    "no_idf": "SELECT field, term, 1.0::DOUBLE AS idf FROM vocabulary",
}
_PREPROCESSING_VARIANTS = {
    "keep_stop_words": {"drop_stop_words": False},
    "no_stemming": {"stemmer": "none"},
}
_VARIANT_COUNT_CTES = ", ".join(
    f"{name}_{split} AS MATERIALIZED ({term_frequencies_sql(f'{split}_reviews', **options)})"
    for name, options in _PREPROCESSING_VARIANTS.items()
    for split in ("train", "test")
)
_ABLATION_TRIALS = [
    _trial_sql(f"variant := '{name}'", sql) for name, sql in _FEATURE_VARIANTS.items()
] + [
    _trial_sql(
        f"variant := '{name}'",
        vocabulary(f"{name}_train", "train_reviews"),
        counts=f"{name}_train",
        test_counts=f"{name}_test",
    )
    for name in _PREPROCESSING_VARIANTS
]

FEATURE_ABLATION = f"""
    WITH {_TRAIN_TEST_CTES}, {_VARIANT_COUNT_CTES}, trials AS MATERIALIZED ({" UNION ALL ".join(_ABLATION_TRIALS)}),
    changes AS (
        SELECT trials.setting, count(*) FILTER (trials.predicted != base.predicted) AS n_changed
        FROM trials JOIN (FROM trials WHERE setting.variant = 'full') AS base USING (review_id)
        GROUP BY ALL)
    SELECT setting.variant, setting.n_features, accuracy, weighted_f1, n_changed
    FROM ({weighted_metrics_sql("trials", "setting")}) JOIN changes USING (setting)"""

MONTHLY_BACKTEST = f"""
    WITH tested AS (
        SELECT review_id, label, date_trunc('month', posted_at)::DATE AS month_start
        FROM test_reviews),
    earlier AS (
        SELECT month_start, review_id, label AS class
        FROM (SELECT DISTINCT month_start FROM tested)
        JOIN train_reviews ON posted_at < month_start AND label IS NOT NULL),
    masses AS MATERIALIZED (
        SELECT month_start, class, feature, sum(tfidf) AS mass
        FROM earlier JOIN ({saved_tfidf_sql("train_reviews")}) USING (review_id) GROUP BY ALL),
    fitted AS (
        SELECT month_start, class,
            ln((n + 1) / sum(n + 1) OVER (PARTITION BY month_start)) AS prior,
            coalesce(total, 0) + (SELECT count(*) FROM saved_terms WHERE bundle = 'live')
                AS smoothed
        FROM (SELECT month_start, class, count(*) AS n FROM earlier GROUP BY ALL)
        LEFT JOIN (SELECT month_start, class, sum(mass) AS total FROM masses GROUP BY ALL)
            USING (month_start, class)),
    scores AS (
        SELECT month_start, review_id, label, class,
            prior + coalesce(sum(tfidf * ln((coalesce(mass, 0) + 1) / smoothed)), 0) AS score
        FROM tested JOIN fitted USING (month_start)
        LEFT JOIN ({saved_tfidf_sql("test_reviews")}) USING (review_id)
        LEFT JOIN masses USING (month_start, class, feature)
        GROUP BY month_start, review_id, label, class, prior),
    judged AS (
        SELECT month_start, first(class ORDER BY score DESC, class) AS pred_idx,
            coalesce(max(class) FILTER (class::VARCHAR = label), -1) AS label_idx
        FROM scores GROUP BY month_start, review_id)
    SELECT month_start, n_train, n_rows AS n_test, accuracy, weighted_f1
    FROM ({weighted_metrics_sql("judged", "month_start")})
    JOIN (SELECT month_start, count(*) AS n_train FROM earlier GROUP BY ALL) USING (month_start)"""

_STEMMER_TRIALS = " UNION ALL ".join(
    f"""SELECT '{stemmer}' AS stemmer, review_id, label_idx, ensemble_pred AS pred_idx
        FROM ({predictions_sql(with_true_class_sql("test_reviews"), stemmer=stemmer)})"""
    for stemmer in ("porter", "extended", "none")
)

STEMMER_MISMATCH = f"""
    WITH trials AS MATERIALIZED ({_STEMMER_TRIALS}),
    changes AS (
        SELECT trials.stemmer, count(*) FILTER (trials.pred_idx != own.pred_idx) AS n_changed
        FROM trials JOIN (FROM trials WHERE stemmer = 'porter') AS own USING (review_id)
        GROUP BY ALL)
    SELECT stemmer, n_rows, accuracy, weighted_f1, n_changed
    FROM ({weighted_metrics_sql("trials", "stemmer")}) JOIN changes USING (stemmer)"""
