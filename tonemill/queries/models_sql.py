"""DuckDB SQL equivalents of the queries in ``models`` that have a closed-form solution."""

from tonemill.queries.shared_sql import (
    VOCABULARY_CTES,
    term_frequencies_sql,
    naive_bayes,
    naive_bayes_predictions_sql,
    weighted_metrics_sql,
)

_MODEL = naive_bayes("train_reviews", "counts", "vocabulary")

NB_FIT = f"""
    WITH {VOCABULARY_CTES} SELECT label, feature, field, term, log_prior, log_likelihood FROM ({_MODEL})"""

NB_PREDICT = f"""
    WITH {VOCABULARY_CTES}, test_counts AS ({term_frequencies_sql("test_reviews")})
    SELECT review_id, predicted, score, probability
    FROM ({naive_bayes_predictions_sql(_MODEL, "test_reviews", "test_counts")})"""


def _fold_predictions_sql(fold: int) -> str:
    model_query = naive_bayes(
        f"(FROM dealt WHERE fold != {fold})", "counts", "vocabulary"
    )
    predictions_query = naive_bayes_predictions_sql(
        model_query, f"(FROM dealt WHERE fold = {fold})", "counts"
    )
    return f"SELECT {fold} AS fold, * FROM ({predictions_query})"


NB_CROSS_VALIDATE = f"""
    WITH {VOCABULARY_CTES},
    dealt AS (SELECT *, (review_id % 3 + 3) % 3 AS fold FROM train_reviews WHERE label IS NOT NULL),
    validated AS ({" UNION ALL ".join(map(_fold_predictions_sql, range(3)))})
    SELECT fold, (SELECT count(*) FROM dealt) - n_rows AS n_train, n_rows AS n_validate,
        weighted_f1, avg(weighted_f1) OVER () AS mean_f1
    FROM ({weighted_metrics_sql("validated", "fold")})"""
