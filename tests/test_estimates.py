"""Tests for the error bounds and determinism of sketches, samples, splits and folds."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support import RULES, make_reviews_df, rows, run_sql, weighted_f1
from tonemill.operators import sketches
from tonemill.queries import features, labels, quality, shared_sql
from tonemill.queries.inputs import table


@pytest.fixture(params=["awkward", "sample_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, query):
    return run_sql(data_dir, query).to_pandas()


def get_training_ids_by_slice(data_dir):
    """Return the training review IDs for the full dataset, each label and each month."""
    query = "SELECT review_id, label, date_trunc('month', posted_at) AS m FROM train_reviews"
    reviews = run_exact_query(data_dir, query)
    groups = [
        ids
        for group_key in ("label", "m")
        for _, ids in reviews.groupby(group_key).review_id
    ]
    return [reviews.review_id, *groups]


def test_approx_distinct_terms_is_within_five_percent(spark, folder):
    months_sql = "(SELECT review_id, date_trunc('month', posted_at)::DATE AS m FROM train_reviews)"
    terms_sql = shared_sql.terms("train_reviews")
    exact_terms = run_exact_query(
        folder, f"FROM ({terms_sql}) JOIN {months_sql} USING (review_id)"
    )
    estimates = features.approx_distinct_terms(spark, folder).collect()
    assert len(estimates) == 2 * (
        run_exact_query(folder, f"FROM {months_sql}").m.nunique() + 1
    )
    for row in estimates:
        field_terms = exact_terms[exact_terms.field == row.field]
        if row.month_start:
            field_terms = field_terms[field_terms.m <= row.month_start]
        assert row.n_terms == len(field_terms)
        assert row.n_distinct == pytest.approx(
            field_terms.term.nunique(), rel=0.05, abs=2
        )


def test_month_without_terms_reports_zero_counts(spark):
    posted_at = lit("2024-05-17").cast("timestamp_ntz")
    reviews_df = make_reviews_df(spark, [(1, None, "the")]).withColumn(
        "posted_at", posted_at
    )
    estimates_df = sketches.estimate_distinct_terms_by_month(reviews_df, RULES)
    assert rows(estimates_df, "n_terms", "n_distinct") == [(0, 0)] * 4


def test_approx_vocab_is_within_error_bound(spark, folder):
    exact_terms = run_exact_query(folder, shared_sql.terms("train_reviews"))
    approx_vocab = (
        features.approx_vocab(spark, folder).toArrow().sort_by("place").to_pandas()
    )
    for field, occurrences in exact_terms.groupby("field").term:
        top_terms = approx_vocab[approx_vocab.field == field]
        exact_counts = occurrences.value_counts()
        error_bound = math.ceil(len(occurrences) / 10_000)
        assert top_terms.place.tolist() == list(
            range(1, min(1000, len(exact_counts)) + 1)
        )
        assert top_terms.equals(
            top_terms.sort_values(["estimate", "term"], ascending=[False, True])
        )
        assert set(top_terms.n_terms) == {len(occurrences)}
        assert (
            np.abs(exact_counts[top_terms.term].to_numpy() - top_terms.estimate).max()
            <= error_bound
        )
        assert (
            exact_counts.drop(top_terms.term)
            <= exact_counts[top_terms.term].min() + 2 * error_bound
        ).all()


def test_low_precision_sketch_undercounts_within_error_bound(spark):
    samples = np.random.default_rng(1).zipf(1.3, (400, 10))
    reviews_df = make_reviews_df(
        spark, [(1, None, " ".join(map(str, row))) for row in samples]
    )
    exact_counts = Counter(map(str, samples.ravel()))
    top_terms = sketches.estimate_top_terms(
        reviews_df.repartition(8), RULES, k=20, precision=20
    ).collect()
    undercounts = [exact_counts[row.term] - row.estimate for row in top_terms]
    assert len(top_terms) == 20
    assert 0 == min(undercounts) < max(undercounts) < samples.size / 20


def test_approx_margin_quantiles_are_within_rank_tolerance(spark, folder):
    requests_sql = shared_sql.COMPLETE_REQUESTS
    margins = (
        run_exact_query(
            folder,
            f"""SELECT model, received_at::DATE AS day, margin
            FROM ({shared_sql.saved_margins_sql(requests_sql)}) JOIN {requests_sql} USING (review_id)""",
        )
        .groupby(["model", "day"])
        .margin
    )
    quantiles = quality.approx_margin_quantiles(spark, folder).collect()
    assert len(quantiles) == 7 * margins.ngroups
    for row in quantiles:
        daily_margins = margins.get_group((row.model, row.received_on))
        min_rank = (daily_margins < row.margin - 1e-8).sum() + 1
        max_rank = (daily_margins <= row.margin + 1e-8).sum()
        tolerance = len(daily_margins) / 200 + 1
        assert row.n_requests == len(daily_margins)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(daily_margins) * row.pct / 100
            <= max_rank + tolerance
        )


def test_sampled_accuracy_is_deterministic_and_within_tolerance(spark, folder):
    outcomes = run_exact_query(folder, shared_sql.outcomes_sql("test_reviews")).groupby(
        "model"
    )
    estimates = quality.sampled_accuracy(spark, folder).collect()
    assert sorted(estimates) == sorted(
        quality.sampled_accuracy(spark, folder).collect()
    )
    assert len(estimates) == outcomes.ngroups
    for row in estimates:
        model_outcomes = outcomes.get_group(row.model)
        assert row.n_rows == len(model_outcomes)
        assert abs(row.n_sampled - row.n_rows / 10) <= 1.5 * math.sqrt(row.n_rows)
        accuracy = (model_outcomes.label_idx == model_outcomes.pred_idx).mean()
        assert row.accuracy == pytest.approx(
            accuracy, abs=2.5 / math.sqrt(row.n_sampled)
        )


def test_bootstrap_f1_interval_matches_reference_resampling(spark, folder):
    outcomes = run_exact_query(
        folder, f"{shared_sql.outcomes_sql('test_reviews')} ORDER BY review_id"
    )
    intervals = quality.bootstrap_f1(spark, folder).collect()
    assert sorted(intervals) == sorted(quality.bootstrap_f1(spark, folder).collect())
    assert len(intervals) == 4
    for row in intervals:
        model_outcomes = outcomes[outcomes.model == row.model][
            ["label_idx", "pred_idx"]
        ].to_numpy()
        resamples = np.random.default_rng(0).choice(
            model_outcomes, (2000, len(model_outcomes))
        )
        scores = [weighted_f1(*resample.T) for resample in resamples]
        expected = np.percentile(scores, [2.5, 97.5])
        assert (row.n_rows, row.weighted_f1) == (
            len(model_outcomes),
            pytest.approx(weighted_f1(*model_outcomes.T)),
        )
        assert [row.low, row.high] == pytest.approx(
            expected, abs=np.std(scores) + 1 / len(model_outcomes)
        )


def test_train_holdout_ratio_is_consistent_across_labels_and_months(spark, folder):
    split = (
        labels.split_train_holdout(spark, folder)
        .toArrow()
        .to_pandas()
        .set_index("review_id")
    )
    assert (split.part_rows == split.part.map(split.part.value_counts())).all()
    for ids in get_training_ids_by_slice(folder):
        if len(ids) >= 100:
            assert abs((split.part[ids] == "train").mean() - 0.8) <= 2 / math.sqrt(
                len(ids)
            )


def test_each_labeled_review_is_in_exactly_one_validation_fold(spark, folder):
    assignments = labels.kfold_assign(spark, folder).toArrow().to_pandas()
    validation_folds = (
        assignments[assignments.side == "validate"].set_index("review_id").fold
    )
    labeled_reviews = run_exact_query(
        folder, "SELECT review_id FROM train_reviews WHERE label IS NOT NULL"
    )
    assert sorted(validation_folds.index) == sorted(labeled_reviews.review_id)
    assert len(assignments) == 3 * len(validation_folds)
    for ids in get_training_ids_by_slice(folder):
        slice_folds = validation_folds[validation_folds.index.isin(ids)]
        if len(slice_folds) >= 100:
            fold_fractions = np.bincount(slice_folds, minlength=3) / len(slice_folds)
            assert np.abs(fold_fractions - 1 / 3).max() <= 2.5 / math.sqrt(
                len(slice_folds)
            )
