"""DuckDB reference SQL for the queries in ``labels``."""

from tonemill.queries.shared_sql import label_index, with_true_class_sql

LABEL_INDEX_FIT = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, label::VARCHAR AS label, label_idx, n_rows
        FROM ({label_index(table_name)})"""
    for source, table_name in {
        "train": "train_reviews",
        "stars": "star_reviews",
    }.items()
)

LABEL_MAP = " UNION ALL ".join(
    f"""SELECT review_id, '{bundle}' AS bundle, label, label_idx
        FROM {with_true_class_sql("test_reviews", bundle)}"""
    for bundle in ("live", "prior")
)
