"""DuckDB SQL equivalents of the queries in ``text``."""

from tonemill.queries.shared_sql import stems_sql, terms, texts, tokens, words
from tonemill.settings import UNICODE_WORD

TOKENIZE = f"SELECT review_id, field, {tokens('text')} AS tokens FROM ({texts('train_reviews')})"

TOKENIZE_UNICODE = f"""
    SELECT review_id, field, {tokens("text", UNICODE_WORD)} AS tokens,
        tokens != {tokens("text")} AS differs
    FROM ({texts("train_reviews")})"""

REMOVE_STOP_WORDS = f"""
    SELECT review_id, field, coalesce(kept, []) AS tokens,
        (len(found.tokens) - coalesce(len(kept), 0))::INT AS n_removed
    FROM ({TOKENIZE}) AS found LEFT JOIN (
        SELECT review_id, field, list(token ORDER BY place) AS kept
        FROM ({words("train_reviews")}) GROUP BY ALL) USING (review_id, field)"""

_DISTINCT_WORDS = f"""
    words AS (SELECT token, count(*) AS occurrences FROM ({words("train_reviews")}) GROUP BY ALL)"""

STEM_DICTIONARY = f"""
    WITH {_DISTINCT_WORDS}
    SELECT token, stem, occurrences FROM words JOIN ({stems_sql("words")}) USING (token)"""

STEM_EXTENDED = f"""
    WITH {_DISTINCT_WORDS}
    SELECT token, extended.stem, extended.stem != published.stem AS differs
    FROM ({stems_sql("words", extended=True)}) AS extended
    JOIN ({stems_sql("words")}) AS published USING (token)"""

TEXT_TERMS = f"""
    SELECT review_id,
        coalesce(list(term ORDER BY place) FILTER (field = 'title'), []) AS title_terms,
        coalesce(list(term ORDER BY place) FILTER (field = 'review'), []) AS review_terms
    FROM train_reviews LEFT JOIN ({terms("train_reviews")}) USING (review_id) GROUP BY review_id"""
