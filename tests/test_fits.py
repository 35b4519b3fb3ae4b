"""Test fitted models against reference minima of their objectives, computed with NumPy."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.ml import classification as ml

from tests import objectives
from tests.objectives import DesignMatrix
from tests.support import RULES, make_reviews_df, rows, weighted_f1
from tonemill.bundle import Bundle
from tonemill.errors import UsageError
from tonemill.functions.sampling import round_robin_fold
from tonemill.operators.features import with_sparse_features
from tonemill.operators.linear import LinearSvm, LogisticRegression
from tonemill.operators.naive_bayes import NaiveBayes
from tonemill.operators.scoring import with_predictions
from tonemill.operators.training_set import TrainingSet, fit_features, index_corpus
from tonemill.operators.tuning import search
from tonemill.queries import models
from tonemill.queries.inputs import get_registry_bundle
from tonemill.settings import FeatureSettings
from tonemill.sources.tables import Tables

LEARNERS = [NaiveBayes(), LogisticRegression(), LinearSvm()]


@dataclass
class Examples:
    """Reviews with their sparse features, sorted by ID."""

    table: pa.Table
    n_features: int

    @classmethod
    def of(cls, reviews, space):
        table = with_sparse_features(reviews, space).toArrow()
        return cls(table.sort_by(reviews.columns[0]), space.n_features)

    def where(self, mask):
        return Examples(self.table.filter(mask), self.n_features)

    @property
    def design(self):
        return DesignMatrix(self.table, self.n_features)

    @property
    def labels(self):
        return self.table["label"].to_numpy()

    @property
    def signs(self):
        return 2.0 * self.labels - 3


@pytest.fixture(scope="module")
def tables(spark, sample_tables):
    return Tables(spark, sample_tables)


@pytest.fixture(scope="module")
def space(tables):
    return fit_features(
        index_corpus(tables.read("train_reviews")), tables.feature_settings()
    ).space


@pytest.fixture(scope="module")
def train(tables, space):
    return Examples.of(tables.read("train_reviews").dropna(subset="label"), space)


@pytest.fixture(scope="module")
def best_lr(train):
    return objectives.logistic_minimiser(train.design, train.labels - 1, 0.01, 0.5)


@pytest.fixture(scope="module")
def best_svm(train):
    return objectives.hinge_minimum(train.design, train.signs, 0.1)[1]


def parameters(table, column="weight"):
    """Reshape a table of feature weights into a parameter matrix with one row per label."""
    sort_keys = [name for name in ("label", "feature") if name in table.column_names]
    weights = table.sort_by([(name, "ascending") for name in sort_keys])[
        column
    ].to_numpy()
    return weights.reshape(-1, pc.max(table["feature"]).as_py() + 2)


def logistic_optimality_gap(examples, fitted, l1_ratio):
    problem = examples.design, examples.labels - 1
    minimiser = objectives.logistic_minimiser(*problem, 0.01, l1_ratio)
    min_loss = objectives.logistic_objective(*problem, minimiser, 0.01, l1_ratio)
    return (
        objectives.logistic_objective(*problem, fitted, 0.01, l1_ratio) / min_loss - 1
    )


def exact_mean_f1(examples, minimise):
    folds = examples.table["review_id"].to_numpy() % 3
    scores = []
    for fold in range(3):
        validation_set = examples.where(folds == fold)
        margins = validation_set.design.scores(minimise(examples.where(folds != fold)))[
            0
        ]
        scores.append(weighted_f1(validation_set.labels, 1 + (margins > 0)))
    return np.mean(scores)


def predict_labels_by_title(reviews, bundle):
    predictions = rows(with_predictions(reviews, bundle), "title", "ensemble_pred")
    return {title: bundle.labels[idx] for title, idx in predictions}


def assert_best_is_chosen(trials, examples):
    fold_sizes = np.bincount(examples.table["review_id"].to_numpy() % 3)
    best_candidate = min(
        trials, key=lambda trial: (-trial.mean_f1, trial.candidate)
    ).candidate
    for trial in trials:
        fold_scores = [
            other.weighted_f1 for other in trials if other.candidate == trial.candidate
        ]
        assert trial.mean_f1 == pytest.approx(sum(fold_scores) / 3)
        assert trial.n_validate == fold_sizes[trial.fold]
        assert trial.chosen == (trial.candidate == best_candidate)


def test_naive_bayes_matches_spark_ml(spark, awkward):
    tables = Tables(spark, awkward)
    data = fit_features(
        index_corpus(tables.read("train_reviews")), tables.feature_settings()
    )
    expected = ml.NaiveBayes(labelCol="label_idx").fit(data.vectors())
    for actual in (
        NaiveBayes().fit(data),
        NaiveBayes().fit(TrainingSet(data.corpus, data.space)),
    ):
        np.testing.assert_allclose(actual.intercepts, expected.pi.toArray())
        np.testing.assert_allclose(actual.weights, expected.theta.toArray())


def test_logistic_regression_converges(spark, sample_tables, train):
    fits = models.lr_fit(spark, sample_tables).toArrow()
    for penalty, l1_ratio in {"ridge": 0.0, "elastic": 0.5}.items():
        fitted = parameters(fits.filter(pc.field("penalty") == penalty))
        assert 0 <= logistic_optimality_gap(train, fitted, l1_ratio) <= 0.005
        assert not fitted[0, 1:][train.design.std == 0].any()


def test_multinomial_logistic_regression_converges(spark, sample_tables, tables):
    reviews = tables.read("star_reviews")
    space = fit_features(index_corpus(reviews), tables.feature_settings()).space
    fitted = parameters(models.lr_multinomial_fit(spark, sample_tables).toArrow())
    examples = Examples.of(reviews.dropna(subset="label"), space)
    assert 0 <= logistic_optimality_gap(examples, fitted, 0.5) <= 0.01


def test_warm_start_converges_in_saved_feature_space(spark, sample_tables, tables):
    bundle = get_registry_bundle(spark, sample_tables).load()
    examples = Examples.of(
        tables.read("train_reviews").dropna(subset="label"), bundle.space
    )
    weights = models.lr_warm_start(spark, sample_tables).toArrow()
    old_weights = np.append(*bundle.models["lr"].contrast())
    np.testing.assert_allclose(parameters(weights, "old_weight")[0], old_weights)
    # The reference solver is also iterative and only accurate to about eight decimal places.
    assert -1e-8 <= logistic_optimality_gap(examples, parameters(weights), 0.0) <= 0.005
    assert not parameters(weights)[0, 1:][examples.design.std == 0].any()


def test_warm_start_initialises_from_given_weights(spark, awkward):
    tables = Tables(spark, awkward)
    corpus = index_corpus(tables.read("train_reviews"), labels=("1", "2"))
    data = fit_features(corpus, tables.feature_settings())
    converged = LogisticRegression().fit(data)
    warm, cold = (
        LogisticRegression(max_iterations=1, start=s).fit(data)
        for s in (converged, None)
    )
    warm_gap, cold_gap = (
        np.abs(m.weights - converged.weights).sum() for m in (warm, cold)
    )
    assert warm_gap < cold_gap / 10


def test_logistic_probabilities_match_reference_solution(spark, tables, space, best_lr):
    margins = Examples.of(tables.read("test_reviews"), space).design.scores(best_lr)
    actual = (
        models.lr_predict(spark, tables.folder)
        .toArrow()
        .sort_by("review_id")
        .to_pandas()
    )
    expected = np.exp(objectives.log_probabilities(margins)[1])
    assert (actual.probability - expected).abs().mean() <= 0.02
    np.testing.assert_allclose(actual.probability, 1 / (1 + np.exp(-actual.margin)))
    assert (actual.predicted == 1 + (actual.margin > 0)).all()


def test_each_one_vs_rest_svm_loss_is_near_minimum(spark, sample_tables, train):
    min_loss, _ = objectives.hinge_minimum(train.design, train.signs, 0.1)
    negative, positive = parameters(models.svm_fit(spark, sample_tables).toArrow())
    for signs, fitted in [(-train.signs, negative), (train.signs, positive)]:
        loss = objectives.hinge_objective(train.design, signs, fitted[np.newaxis], 0.1)
        assert 0 <= loss - min_loss <= 0.02


def test_svm_predictions_match_reference_solution(spark, tables, space, best_svm):
    margins = Examples.of(tables.read("test_reviews"), space).design.scores(best_svm)[0]
    actual = (
        models.svm_predict(spark, tables.folder)
        .toArrow()
        .sort_by("review_id")
        .to_pandas()
    )
    predictions = actual[actual.predicted]
    assert len(actual) == 2 * len(margins)
    assert (
        predictions.score.tolist() == actual.groupby("review_id").score.max().tolist()
    )
    assert (predictions.label == 1 + (margins > 0)).mean() >= 0.9


def test_logistic_grid_search_matches_reference_f1(spark, sample_tables, train):
    trials = models.lr_grid_search(spark, sample_tables).collect()
    assert_best_is_chosen(trials, train)
    f1_by_params = {
        (trial.candidate, trial.reg, trial.l1_ratio): trial.mean_f1 for trial in trials
    }
    assert sorted(f1_by_params) == [
        (0, 0.01, 0.0),
        (1, 0.01, 0.5),
        (2, 0.1, 0.0),
        (3, 0.1, 0.5),
    ]
    for (_, *penalty), mean_f1 in f1_by_params.items():
        expected = exact_mean_f1(
            train,
            lambda split: objectives.logistic_minimiser(
                split.design, split.labels - 1, *penalty
            ),
        )
        assert mean_f1 == pytest.approx(expected, abs=0.02)


def test_svm_grid_search_matches_reference_f1(spark, sample_tables, train):
    trials = models.svm_grid_search(spark, sample_tables).collect()
    assert_best_is_chosen(trials, train)
    f1_by_params = {(trial.candidate, trial.reg): trial.mean_f1 for trial in trials}
    assert sorted(f1_by_params) == [(0, 0.01), (1, 0.1)]
    for (_, reg), mean_f1 in f1_by_params.items():
        expected = exact_mean_f1(
            train,
            lambda split: objectives.hinge_minimum(split.design, split.signs, reg)[1],
        )
        assert -0.03 <= mean_f1 - expected <= 0.08


@pytest.mark.parametrize(
    "learner", LEARNERS, ids=lambda learner: type(learner).__name__
)
@pytest.mark.parametrize(
    "labelled",
    [
        pytest.param(
            [(2, "good", ""), (2, "good", None), (None, "bad", "")], id="one class"
        ),
        pytest.param(
            [(2, "x", ""), (2, None, "y"), (2, "", ""), (1, "z", "")], id="no features"
        ),
    ],
)
def test_predicts_majority_class_for_degenerate_training_data(spark, learner, labelled):
    reviews = make_reviews_df(spark, labelled)
    data = fit_features(index_corpus(reviews), FeatureSettings(RULES))
    bundle = Bundle(data.space, data.labels, {"nb": learner.fit(data)})
    assert set(predict_labels_by_title(reviews, bundle).values()) == {"2"}


@pytest.mark.parametrize(
    "learner", LEARNERS, ids=lambda learner: type(learner).__name__
)
def test_class_missing_from_training_folds_is_never_predicted(spark, learner):
    labelled = [(1, "bad", ""), (3, "odd", ""), (2, "good", ""), (3, "", "")]
    reviews = make_reviews_df(spark, labelled * 2)
    corpus = index_corpus(reviews, round_robin_fold("review_id", 2), n_folds=2)
    data = fit_features(corpus, FeatureSettings(RULES))
    bundle = Bundle(data.space, data.labels, {"nb": learner.fit(data, folds=[0])})
    predicted = predict_labels_by_title(reviews, bundle)
    assert (predicted["bad"], predicted["good"]) == ("1", "2")
    assert "3" not in predicted.values()


def test_search_without_usable_folds_refits_first_candidate(spark):
    reviews = make_reviews_df(spark, [(1, "bad", ""), (None, "bad", "")])
    data = fit_features(
        index_corpus(reviews, round_robin_fold("review_id"), 3), FeatureSettings(RULES)
    )
    result = search(data, [NaiveBayes(1.0), NaiveBayes(2.0)])
    assert result.trials.isEmpty()
    assert result.model.weights.shape == (1, 1)


def test_fit_requires_labelled_reviews(spark):
    corpus = index_corpus(make_reviews_df(spark, [(None, "good", "")] * 2))
    with pytest.raises(UsageError, match="no labelled reviews"):
        NaiveBayes().fit(fit_features(corpus, FeatureSettings(RULES)))
