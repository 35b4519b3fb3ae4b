"""Tests for query plan properties that determine whether jobs scale to large datasets."""

import re

import pytest

from tests.support import RULES, configured, make_reviews_df, rows
from tonemill.errors import TooLargeError
from tonemill.functions.arrow import shared
from tonemill.operators.vocabulary import count_terms_per_batch
from tonemill.plans.ingestion import route_records
from tonemill.queries import features, predictions, quality, text
from tonemill.queries.inputs import table
from tonemill.runtime import (
    collect_at_most,
    materialise,
    scratch_folder,
    get_shared_folder,
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain_plan(df):
        with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            df.explain()
        return capsys.readouterr().out

    return explain_plan


def get_plan_subtrees(plan, operator):
    """Yield the text of the plan subtree under each occurrence of an operator."""
    lines = plan.splitlines()
    depths = [re.match(r"[ :+-]*", line).end() for line in lines] + [0]
    for start, line in enumerate(lines):
        if operator in line:
            end = next(
                n for n in range(start + 1, len(depths)) if depths[n] <= depths[start]
            )
            yield "\n".join(lines[start + 1 : end])


@pytest.mark.parametrize(
    "query",
    [
        predictions.predict_chain,
        predictions.saved_scores,
        predictions.confident_vote,
        text.text_terms,
    ],
)
def test_prediction_uses_single_scan_without_shuffle(spark, awkward, plan_of, query):
    plan = plan_of(query(spark, awkward))
    assert (plan.count("FileScan"), plan.count("ArrowEvalPython")) == (1, 1)
    assert not re.search("Exchange|BatchEvalPython|product_id|posted_at", plan)


def test_join_based_scoring_scans_source_reviews_once(spark, awkward, plan_of):
    plan = plan_of(predictions.joined_scores(spark, awkward))
    assert (plan.count("test_reviews.parquet"), plan.count("ArrowEvalPython")) == (1, 1)


def test_metrics_for_all_models_use_single_scan(spark, awkward, plan_of):
    plan = plan_of(quality.class_report(spark, awkward))
    assert (plan.count("FileScan"), plan.count("ArrowEvalPython")) == (1, 1)


@pytest.mark.parametrize(
    "query",
    [
        quality.metrics_by_product,
        predictions.product_sentiment,
        features.vocab_coverage,
    ],
)
def test_skewed_keys_are_partially_aggregated_before_shuffle(
    spark, awkward, plan_of, query
):
    shuffle_inputs = list(get_plan_subtrees(plan_of(query(spark, awkward)), "Exchange"))
    assert shuffle_inputs
    assert all("partial_" in subtree.splitlines()[0] for subtree in shuffle_inputs)


def test_worst_errors_applies_group_limit_before_shuffle(spark, awkward, plan_of):
    (shuffle_input,) = get_plan_subtrees(
        plan_of(quality.worst_errors(spark, awkward)), "Exchange"
    )
    assert "WindowGroupLimit" in shuffle_input


def test_incomplete_request_filter_is_pushed_down(spark, awkward, plan_of):
    plan = plan_of(predictions.product_sentiment(spark, awkward))
    assert "PushedFilters: [IsNotNull(title), IsNotNull(review)]" in plan


@pytest.mark.parametrize(
    "query",
    [
        features.saved_features,
        predictions.joined_scores,
        predictions.explain_predictions,
    ],
)
def test_review_terms_are_never_broadcast(spark, awkward, plan_of, query):
    broadcast_inputs = list(
        get_plan_subtrees(plan_of(query(spark, awkward)), "BroadcastExchange")
    )
    assert broadcast_inputs
    assert not any("ArrowEvalPython" in subtree for subtree in broadcast_inputs)


@pytest.mark.parametrize(
    "query", [quality.roc_auc, quality.threshold_curve, features.vocab_drift]
)
def test_unbounded_aggregates_are_never_broadcast(spark, awkward, plan_of, query):
    broadcast_inputs = get_plan_subtrees(
        plan_of(query(spark, awkward)), "BroadcastExchange"
    )
    assert all(
        re.search(r"Aggregate\(keys?=\[model#\d+\]", subtree)
        for subtree in broadcast_inputs
    )


def test_records_are_deduplicated_before_anti_join(spark, awkward, plan_of):
    records = table(spark, awkward, "csv_records")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = plan_of(
            route_records(records, "csv", loaded=table(spark, awkward, "json_records"))
        )
    (join_subtree,) = get_plan_subtrees(plan, "LeftAnti")
    assert "partial_first" in join_subtree


def test_duplicate_texts_aggregate_to_one_row_per_batch(spark):
    duplicates = make_reviews_df(spark, [(1, "good good", "")] * 5000).coalesce(1)
    counts = count_terms_per_batch(duplicates, "title", RULES)
    assert rows(counts, "term", "term_count", "doc_count") == [("good", 10_000, 5000)]


def test_collect_over_row_limit_raises_instead_of_truncating(spark):
    assert collect_at_most(spark.range(3), 3, "rows").num_rows == 3
    with pytest.raises(TooLargeError, match="more than 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")


def test_broadcast_over_size_limit_raises(spark):
    with pytest.raises(TooLargeError, match="too many to broadcast"):
        shared(bytes(2000), max_bytes=1000)


def test_scratch_space_and_checkpoints_use_shared_folder(spark):
    folder = get_shared_folder(spark)
    assert all(
        folder in file for file in materialise(spark.range(3), "test").inputFiles()
    )
    assert scratch_folder(spark, "test").startswith(f"{folder}/")
    assert folder in spark.sparkContext.getCheckpointDir()
