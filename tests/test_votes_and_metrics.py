"""Tests for voting, label decoding and metrics against worked examples and Spark ML evaluators."""

import itertools
import random
import statistics

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql.functions import col, lit

from tests.support import make_reviews_df, rows, make_tiny_bundle
from tonemill.functions import decisions
from tonemill.operators import curves
from tonemill.operators.metrics import (
    METRICS,
    compute_model_metrics,
    unpivot_predictions,
    compute_weighted_metrics,
)
from tonemill.operators.reshaping import with_descending_cumulative_sums
from tonemill.operators.scoring import score_requests, predict_labelled, tally_votes
from tonemill.queries.inputs import get_registry_bundle, table
from tonemill.runtime import create_small_dataframe


def test_majority_vote_breaks_ties_by_first_occurrence(spark):
    vote_lists = [
        list(votes) for n in range(5) for votes in itertools.product(range(3), repeat=n)
    ]
    result_df = tally_votes(
        create_small_dataframe(spark, [(v,) for v in vote_lists], "votes array<int>"),
        "abc",
    )
    for row in result_df.collect():
        modes = statistics.multimode(row.votes)
        assert row.winner == (modes[0] if modes else -1)
        assert row.label == ("abc"[modes[0]] if modes else None)
        assert row.support == row.votes.count(row.winner)
        assert row.tied == (len(modes) > 1)


def test_argmax_breaks_ties_by_lowest_index_or_label(spark):
    scores = lit([1.0, 0.0, 1.0])
    label_order = decisions.class_indices_by_label(["10", "odd", "9"])
    result_df = spark.range(1).select(
        [decisions.argmax_class(scores, order) for order in (None, label_order)]
    )
    assert tuple(result_df.first()) == (0, 2)


def test_probabilities_stay_finite_for_extreme_scores(spark):
    scores = lit([-90_000.0, -80_000.0])
    probabilities = [decisions.probability(scores[idx], scores) for idx in (0, 1)]
    sigmoids = [decisions.sigmoid(lit(margin)) for margin in (-1e5, 1e5)]
    assert tuple(spark.range(1).select(*probabilities, *sigmoids).first()) == (
        0.0,
        1.0,
        0.0,
        1.0,
    )


@pytest.mark.parametrize("labels", [("1", "2"), ("2", "1")])
def test_sentiment_depends_on_label_not_class_index(spark, labels):
    text_pairs = [("Good", ""), ("", "bad"), ("", ""), (None, "good")]
    requests = make_reviews_df(spark, [(None, *fields) for fields in text_pairs])
    scored_df = score_requests(requests, make_tiny_bundle(labels))
    assert rows(scored_df, "review_id", "status", "sentiment") == [
        (0, "scored", "Positive"),
        (1, "scored", "Negative"),
        (2, "scored", "Negative"),
        (3, "rejected", None),
    ]


def test_weighted_metrics_match_spark_ml(spark):
    rng = random.Random(5)
    pairs = [(rng.choice([-1, 0, 0, 1, 2]), rng.choice([0, 1, 3])) for _ in range(200)]
    df = create_small_dataframe(spark, pairs, "label_idx int, guess int")
    actual = compute_weighted_metrics(
        unpivot_predictions(df, {"only": "guess"}), ["model"]
    ).first()
    spark_ml_df = df.selectExpr(
        "double(label_idx) AS label", "double(guess) AS prediction"
    )
    for metric, spark_ml_metric in zip(
        METRICS, ["accuracy", "weightedPrecision", "weightedRecall", "f1"]
    ):
        expected = MulticlassClassificationEvaluator(
            metricName=spark_ml_metric
        ).evaluate(spark_ml_df)
        assert actual[metric] == pytest.approx(expected)


def test_empty_input_returns_one_metrics_row_per_model(spark):
    metrics = compute_model_metrics(
        predict_labelled(make_reviews_df(spark, []), make_tiny_bundle())
    )
    assert rows(metrics, "n_rows", "n_unknown", "accuracy") == [(0, 0, None)] * 4


def test_roc_auc_matches_spark_ml(spark, sample_tables):
    bundle = get_registry_bundle(spark, sample_tables).load()
    reviews = table(spark, sample_tables, "test_reviews").where(
        col("label").isin(*bundle.labels)
    )
    binary_label = (col("label") == bundle.labels[1]).cast("double")
    margins = curves.margins(reviews, bundle, ["lr"]).withColumn("label", binary_label)
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="margin", numBins=0
    ).evaluate(margins)
    auc_by_model = dict(
        rows(curves.compute_ranking_metrics(reviews, bundle), "model", "auc")
    )
    assert auc_by_model["lr"] == pytest.approx(expected)


def test_roc_auc_is_undefined_for_single_class(spark):
    metrics = curves.compute_ranking_metrics(
        make_reviews_df(spark, [(2, "good", "")]), make_tiny_bundle()
    )
    assert rows(metrics.drop("model")) == [(1, 0, None, None)] * 3


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_cumulative_sums_are_independent_of_block_size(spark, block_size):
    steps = [(group, step, step % 5) for group in "ab" for step in range(-30, 30, 3)]
    df = create_small_dataframe(spark, steps, "group string, step bigint, n bigint")
    totals = with_descending_cumulative_sums(df, "group", "step", ["n"], block_size)
    assert rows(totals, "group", "step", "n_above", "n_all") == [
        (group, step, sum(n for g, s, n in steps if g == group and s > step), 40)
        for group, step, _ in steps
    ]
