"""Strict parsing of single CSV and JSON records with built-in expressions.

Spark's own parsers are permissive and repair malformed input. These functions return null instead,
so corrupt records are quarantined rather than treated as valid reviews.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

# A CSV field is either quoted, with inner quotes doubled, or has no quotes, commas or line breaks.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'

_REVIEW_FIELDS = ("label", "title", "review")

# Captures the text before the next numeric value outside a string ($1) and the number itself ($2).
_NEXT_JSON_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,}\]])"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive expression without re-evaluating it on each reference."""
    return transform(array(value), func)[0]


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_csv_fields(record: Column, names: Sequence[str]) -> Column:
    """Parse a CSV record into a struct of strings; null if malformed or the field count differs."""
    patterns = [
        rf"\A(?:{_CSV_FIELD_PATTERN},){{{idx}}}({_CSV_FIELD_PATTERN})"
        for idx in range(len(names))
    ]
    columns = [
        _evaluate_once(regexp_extract(record, pattern, 1), _unquote).alias(name)
        for name, pattern in zip(names, patterns)
    ]
    return when(record.rlike(rf"{patterns[-1]}\z"), struct(*columns))


def parse_csv_review(record: Column) -> Column:
    """Parse a CSV record into label, title and review; null unless it has exactly three fields."""
    return parse_csv_fields(record, _REVIEW_FIELDS)


def count_csv_separators(text: Column) -> Column:
    """Count the field delimiters in a CSV record, or return null if it is malformed."""
    n_commas = length(regexp_replace(text, r'"[^"]*+"|[^",]++', ""))
    return when(
        text.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"), n_commas
    )


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse the given fields, returning null unless the text is exactly one valid JSON object.

    Spark stops after the first value and ignores trailing content. To detect it, the text is placed
    between two sentinel objects containing its hash, and is accepted only if both parse intact.
    """
    digest = xxhash64(text)
    sentinel = concat(lit('{"_seal":'), digest.cast("string"), lit("}"))
    wrapped = concat(
        lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    schema = f"items array<struct<{fields_ddl}, _seal string>>, damaged string"

    def extract_payload(parsed: Column) -> Column:
        items = parsed["items"]
        first_ok, last_ok = (
            get(items, idx)["_seal"] == digest.cast("string") for idx in (0, 2)
        )
        is_valid = parsed["damaged"].isNull() & (size(items) == 3) & first_ok & last_ok
        return when(is_valid, get(items, 1).dropFields("_seal"))

    return _evaluate_once(
        from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_payload
    )


def parse_json_review(line: Column) -> Column:
    """Parse a JSON object into label, title and review, returning non-string values as JSON text.

    Spark would convert numbers to doubles. To preserve their original text, each is quoted between
    two markers containing the line's hash, then unwrapped after parsing.
    """
    digest = xxhash64(line).cast("string")
    prefix, suffix, quote = concat(lit("<"), digest), concat(digest, lit(">")), lit('"')
    replacement = concat(lit("$1"), quote, prefix, lit(" $2 "), suffix, quote)
    prefix, suffix = concat(prefix, lit(" ")), concat(lit(" "), suffix)

    def strip_markers(text: Column) -> Column:
        markers = (concat(quote, prefix), concat(suffix, quote), prefix, suffix)
        return when(text.contains(prefix), reduce(replace, markers, text)).otherwise(
            text
        )

    def restore_numbers(fields: Column) -> Column:
        columns = (strip_markers(fields[name]).alias(name) for name in _REVIEW_FIELDS)
        return when(fields.isNotNull(), struct(*columns))

    def parse_wrapped(wrapped: Column) -> Column:
        return _evaluate_once(
            parse_json_object(wrapped, "label string, title string, review string"),
            restore_numbers,
        )

    return _evaluate_once(
        regexp_replace(line, _NEXT_JSON_NUMBER_PATTERN, replacement), parse_wrapped
    )


def parse_numeric_label(text: Column) -> Column:
    """Parse a label of one to nine digits as an integer, returning null for anything else."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))
