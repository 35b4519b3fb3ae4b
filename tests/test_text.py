"""Tests for tokenisation and stemming: parity with Spark ML and across implementations."""

import sys
from collections import Counter

import pytest
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql.functions import array, coalesce, lit, size

from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.support import RULES, configured, rows
from tonemill.errors import UsageError
from tonemill.functions.terms import stem, term_frequencies, terms
from tonemill.functions.tokens import has_token, tokens, without_stop_words
from tonemill.runtime import create_small_dataframe
from tonemill.settings import UNICODE_WORD, TextRules
from tonemill.sources.tables import Tables, read_stop_words


def texts(spark, values):
    return create_small_dataframe(spark, list(enumerate(values)), "n int, text string")


def evaluate_column(spark, values, column):
    return [
        value
        for _, value in rows(texts(spark, values).select("n", column.alias("value")))
    ]


def test_tokenisation_and_stop_word_removal_match_spark_ml(spark):
    stop_words = read_stop_words(spark)
    filled_df = texts(spark, EDGE_CASE_TEXTS).withColumn(
        "filled", coalesce("text", lit(""))
    )
    tokenised_df = RegexTokenizer(
        inputCol="filled", outputCol="split", pattern=r"\W+"
    ).transform(filled_df)
    expected_df = StopWordsRemover(inputCol="split", outputCol="kept").transform(
        tokenised_df
    )
    actual_df = expected_df.select(
        "n", tokens("text"), without_stop_words(tokens("text"), stop_words)
    )
    assert rows(actual_df.toDF("n", "split", "kept")) == rows(
        expected_df, "n", "split", "kept"
    )


def test_default_stop_words_match_standard_table(spark, sample_tables):
    assert (
        read_stop_words(spark) == Tables(spark, sample_tables).text_rules().stop_words
    )


def test_stop_word_removal_is_case_insensitive_and_drops_nulls(spark):
    words = array(lit("The"), lit("Cat"), lit(None))
    assert evaluate_column(spark, [""], without_stop_words(words, ["THE"])) == [["Cat"]]
    assert evaluate_column(spark, [""], without_stop_words(words, [])) == [
        ["The", "Cat"]
    ]


def test_byte_table_and_regex_tokenisers_match_for_all_characters(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    values = ["A".join(characters[start::64]) for start in range(64)]
    unstemmed = terms("text", TextRules(stemmer="none"))
    assert all(
        evaluate_column(spark, values + EDGE_CASE_TEXTS, unstemmed == tokens("text"))
    )


def test_has_token_agrees_with_tokens(spark):
    values = [*EDGE_CASE_TEXTS, "\N{KELVIN SIGN}", "İ", "é"]
    assert all(
        evaluate_column(spark, values, has_token("text") == (size(tokens("text")) > 0))
    )


def test_stop_words_are_removed_before_stemming(spark):
    values = ["The ponies, THE ponies!", "thes isn't", None, "..."]
    assert evaluate_column(spark, values, terms("text", RULES)) == [
        ["poni", "poni"],
        ["the", "isn", "t"],
        [],
        [],
    ]


def test_terms_supports_custom_token_pattern(spark):
    rules = TextRules(frozenset({"ÉTÉ"}), token_pattern=UNICODE_WORD)
    values = ["Été cafés running", None]
    assert evaluate_column(spark, values, terms("text", rules)) == [["café", "run"], []]


@pytest.mark.parametrize(
    "settings",
    [
        {"spark.sql.execution.arrow.maxRecordsPerBatch": 1},
        {"spark.sql.execution.arrow.useLargeVarTypes": True},
    ],
)
def test_term_frequencies_are_independent_of_arrow_settings(spark, settings):
    expected = list(
        map(Counter, evaluate_column(spark, EDGE_CASE_TEXTS, terms("text", RULES)))
    )
    with configured(spark, settings):
        assert (
            list(
                map(
                    dict,
                    evaluate_column(
                        spark, EDGE_CASE_TEXTS, term_frequencies("text", RULES)
                    ),
                )
            )
            == expected
        )


def test_stem_preserves_nulls(spark):
    assert evaluate_column(spark, ["dying", None], stem("text", "extended")) == [
        "die",
        None,
    ]


def test_unknown_stemmer_raises(spark):
    with pytest.raises(UsageError, match="snowball"):
        stem("text", "snowball")
