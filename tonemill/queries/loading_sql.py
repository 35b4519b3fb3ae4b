"""DuckDB reference SQL for the queries in ``loading``."""

from tonemill.queries.shared_sql import tokens

_CSV_FIELD = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_CSV_RECORD = rf"^{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}\z"

_VALIDATION_SELECT = """
    SELECT record_id, file_name, fields[1] AS label_text,
        if(regexp_full_match(fields[1], '[0-9]{1,9}'), TRY_CAST(fields[1] AS INT), NULL) AS label,
        CASE WHEN fields IS NULL THEN 'malformed' WHEN label IS NULL THEN 'bad_label' ELSE 'ok' END
            AS status,
        fields[2] AS title, fields[3] AS review"""

PARSED_CSV = f"""{_VALIDATION_SELECT}
    FROM (
        SELECT DISTINCT record_id, file_name, CASE WHEN regexp_matches(raw_text, '{_CSV_RECORD}')
            THEN list_transform(
                [regexp_extract(raw_text, '{_CSV_RECORD}', 1),
                 regexp_extract(raw_text, '{_CSV_RECORD}', 2),
                 regexp_extract(raw_text, '{_CSV_RECORD}', 3)],
                lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field))
            END AS fields
        FROM csv_records)"""

CSV_INGEST = f"SELECT record_id, status, label, title, review FROM ({PARSED_CSV})"

# DuckDB accepts trailing commas and non-finite numbers, so check for them outside string literals.
JSON_INGEST = rf"""
    SELECT record_id, status, label, title, review FROM ({_VALIDATION_SELECT}
    FROM (
        SELECT DISTINCT record_id, file_name, CASE
            WHEN json_valid(raw_text) AND regexp_matches(raw_text, '^\s*\{{')
                AND NOT regexp_matches(
                regexp_replace(raw_text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}}\]]|nan|inf')
            THEN [raw_text ->> 'label', coalesce(raw_text ->> 'title', ''),
                  coalesce(raw_text ->> 'review', '')]
            END AS fields
        FROM json_records))"""

_TRAIN_TEST_UNION = """
    SELECT 'train' AS source, review_id, label::VARCHAR AS label, title, review FROM train_reviews
    UNION ALL SELECT 'test', review_id, label, title, review FROM test_reviews"""

FORMAT_ROUNDTRIP = """
    SELECT unnest(['csv', 'json', 'parquet']) AS file_format, review_id, label,
        coalesce(title, '') AS title, coalesce(review, '') AS review
    FROM train_reviews"""

CLEAN_REVIEWS = f"""
    SELECT source, review_id, label, coalesce(r.title, '') AS title,
        coalesce(r.review, '') AS review,
        (r.title IS NULL)::INT + (r.review IS NULL)::INT AS n_filled
    FROM ({_TRAIN_TEST_UNION}) AS r"""

INPUT_CHECK = f"""
    SELECT source, label, count(*) AS n_rows, count(*) - count(title) AS n_null_title,
        count(*) - count(review) AS n_null_review,
        count(*) FILTER ({tokens("title")} = [] AND {tokens("review")} = []) AS n_no_tokens,
        coalesce(max(length(review)), 0)::INT AS max_review_chars,
        coalesce(label IN (SELECT label::VARCHAR FROM train_reviews), false) AS known
    FROM ({_TRAIN_TEST_UNION}) GROUP BY source, label"""
