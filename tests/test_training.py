"""End-to-end training tests covering predictions, saved artifacts, overwriting and resuming."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support import RULES, make_reviews_df, rows, run_sql
from tonemill.errors import UsageError
from tonemill.functions.sampling import split_part
from tonemill.operators.naive_bayes import NaiveBayes
from tonemill.plans.training import TrainingConfig, train
from tonemill.queries import shared_sql
from tonemill.settings import FeatureSettings
from tonemill.sources.artifacts import ArtifactFolder

MODEL_LABEL_COLUMNS = ["nb_label", "lr_label", "svm_label"]
LABELLED_REVIEWS = [
    (1, "bad", "awful box"),
    (2, "good", "solid box"),
    (2, None, "solid"),
] * 4
NB_ONLY_RECIPE = TrainingConfig.refit(FeatureSettings(RULES), {"nb": NaiveBayes()})


def assert_naive_bayes_is_exact(actual, folder, table_name):
    """Assert that predictions match a SQL reference model fitted only on the 'train' split."""
    train_sql = f"(FROM {table_name} WHERE review_id IN (SELECT review_id FROM found WHERE part = 'train'))"
    model_sql = shared_sql.naive_bayes(train_sql, "counts", "vocabulary")
    query = f"""
        WITH counts AS MATERIALIZED ({shared_sql.term_frequencies_sql(table_name)}),
        vocabulary AS MATERIALIZED ({shared_sql.vocabulary("counts", table_name)}),
        labelled AS (FROM {table_name} WHERE label IS NOT NULL)
        FROM ({shared_sql.naive_bayes_predictions_sql(model_sql, "labelled", "counts")})"""
    expected = run_sql(folder, query, found=actual).to_pandas()
    assert sorted(zip(actual.review_id, actual.nb_label)) == sorted(
        zip(expected.review_id, expected.predicted)
    )


def test_resume_reuses_artifacts_only_for_same_data_and_config(spark, tmp_path):
    folder = ArtifactFolder(spark, str(tmp_path))
    reviews = make_reviews_df(spark, LABELLED_REVIEWS)

    def train_and_list_files(reviews, config, resume=True):
        train(reviews, folder, config, resume)
        return set(tmp_path.glob("*/*.parquet"))

    initial_files = train_and_list_files(reviews, NB_ONLY_RECIPE)
    assert train_and_list_files(reviews.repartition(3), NB_ONLY_RECIPE) == initial_files
    rerun_files = train_and_list_files(reviews, NB_ONLY_RECIPE, resume=False)
    reseeded_files = train_and_list_files(reviews, replace(NB_ONLY_RECIPE, seed=1))
    subset_files = train_and_list_files(
        reviews.where("review_id > 0"), replace(NB_ONLY_RECIPE, seed=1)
    )
    assert len(initial_files | rerun_files | reseeded_files | subset_files) == 4 * len(
        initial_files
    )


@pytest.mark.parametrize(
    ("scope", "terms"), [("all", ["holdout", "train"]), ("train", ["train"])]
)
def test_fit_scope_controls_whether_vocabulary_includes_holdout(
    spark, tmp_path, scope, terms
):
    reviews = make_reviews_df(spark, LABELLED_REVIEWS * 5).withColumn(
        "title", split_part("review_id")
    )
    folder = ArtifactFolder(spark, str(tmp_path))
    train(reviews, folder, replace(NB_ONLY_RECIPE, train_share=0.8, fit_scope=scope))
    assert rows(folder.read("title_vocab"), "term") == [(term,) for term in terms]


def test_training_with_explicit_labels_ignores_unknown_labels(spark, tmp_path):
    unknown_label_rows = [(label, "bad", "") for label in range(10, 500)]
    folder = ArtifactFolder(spark, str(tmp_path))
    train(
        make_reviews_df(spark, LABELLED_REVIEWS + unknown_label_rows),
        folder,
        replace(NB_ONLY_RECIPE, labels=["1", "2"]),
    )
    bundle = folder.load(["nb"])
    assert bundle.labels == ("1", "2")
    np.testing.assert_allclose(np.exp(bundle.models["nb"].intercepts), [5 / 14, 9 / 14])


def test_training_without_labels_fails_before_writing_output(spark, tmp_path):
    unlabelled = make_reviews_df(spark, [(None, "good", "")] * 2)
    with pytest.raises(UsageError, match="no labelled reviews"):
        train(unlabelled, ArtifactFolder(spark, str(tmp_path)), NB_ONLY_RECIPE)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "change",
    [
        {"fit_scope": "test"},
        {"train_share": 80},
        {"n_folds": 0},
        {"labels": ["1", "1"]},
    ],
)
def test_invalid_training_config_raises(change):
    with pytest.raises(UsageError):
        replace(NB_ONLY_RECIPE, **change)
