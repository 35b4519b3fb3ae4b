"""Tokenising and stop-word removal as built-in expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract_all

from tonemill.settings import ASCII_WORD


def _lower_or_empty(text: Column | str) -> Column:
    return lower(coalesce(text, lit("")))


def tokens(text: Column | str, pattern: str = ASCII_WORD) -> Column:
    """The matches of a word pattern in the lower-cased text, in order. Null text has none."""
    return regexp_extract_all(_lower_or_empty(text), lit(pattern), 0)


def has_token(text: Column | str, pattern: str = ASCII_WORD) -> Column:
    """Whether the text has any token; the search stops at the first one."""
    return _lower_or_empty(text).rlike(pattern)


def without_stop_words(words: Column | str, stop_words: Iterable[str]) -> Column:
    """The words that are neither null nor, ignoring case, a stop word."""
    listed = sorted({word.lower() for word in stop_words})
    return F.filter(words, lambda word: word.isNotNull() & ~lower(word).isin(listed))
