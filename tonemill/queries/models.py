"""Training, prediction and hyperparameter tuning queries for the individual classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, lit, posexplode

from tonemill.bundle import Bundle, LinearModel
from tonemill.functions import decisions
from tonemill.functions.sampling import round_robin_fold
from tonemill.operators.features import with_feature_indices
from tonemill.operators.linear import LogisticRegression
from tonemill.operators.scoring import with_predictions, with_scores
from tonemill.operators.training_set import TrainingSet, fit_features, index_corpus
from tonemill.operators.tuning import cross_validate, search
from tonemill.plans.refresh import refresh_logistic_regression
from tonemill.plans.training import CANDIDATES, TUNED_LEARNERS, TrainingConfig
from tonemill.queries.inputs import create_artifact_folder, get_registry_bundle, table
from tonemill.runtime import run_in_parallel, union_all
from tonemill.settings import POLARITY_LABELS
from tonemill.sources.artifacts import ArtifactFolder
from tonemill.sources.tables import Tables


def nb_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save naive Bayes, returning log priors and per-feature log likelihoods by label.

    Uses multinomial naive Bayes with Laplace smoothing on TF-IDF values. It trains in a single
    pass, so it serves as the baseline for the other models.
    """
    training_set = _build_training_set(spark, folder)
    return read_naive_bayes_weights(
        _save_model(training_set, "nb", TUNED_LEARNERS["nb"].fit(training_set))
    ).select("label", "feature", "field", "term", "log_prior", "log_likelihood")


def nb_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Fit naive Bayes and return each test review's predicted label, score and probability.

    Reviews with no in-vocabulary terms get the most frequent training label.
    """
    predictions, labels = _predict_test_reviews(spark, folder, "nb")
    scores = col("scores.nb")
    return predictions.select(
        "review_id",
        decisions.index_to_label("nb_i", labels).cast("int").alias("predicted"),
        array_max(scores).alias("score"),
        decisions.probability(array_max(scores), scores).alias("probability"),
    )


def nb_cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Run 3-fold cross-validation of naive Bayes and return the weighted F1 per fold.

    Estimates model quality without using the test set. Folds are assigned by review ID. Features
    are fitted once, and each fold is scored by a model trained on the other two.
    """
    trials = cross_validate(
        _build_training_set(spark, folder, n_folds=TrainingConfig.n_folds),
        CANDIDATES["nb"],
    )
    return trials.select("fold", "n_train", "n_validate", "weighted_f1", "mean_f1")


def lr_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save binary logistic regression models with ridge and elastic-net penalties.

    Returns one row per penalty and feature. Feature -1 is the intercept, and positive weights
    favour label 2. The elastic net shrinks most weights to 0.
    """
    training_set = _build_training_set(spark, folder, labels=POLARITY_LABELS)

    def fit_with_penalty(penalty: str, l1_ratio: float) -> DataFrame:
        model = replace(TUNED_LEARNERS["lr"], l1_ratio=l1_ratio).fit(training_set)
        return (
            _save_model(training_set, "lr", model)
            .margin_weights("lr")
            .withColumn("penalty", lit(penalty))
        )

    weight_dfs = run_in_parallel(
        spark,
        [
            partial(fit_with_penalty, "ridge", 0.0),
            partial(fit_with_penalty, "elastic", 0.5),
        ],
    )
    return union_all(weight_dfs).select("penalty", "feature", "weight")


def lr_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Fit logistic regression and return each test review's positive-class probability.

    Uses the same elastic-net penalty as ``lr_fit``. ``margin`` is the log odds of label 2, so
    callers can apply their own threshold.
    """
    training_set = _build_training_set(spark, folder, labels=POLARITY_LABELS)
    bundle = Bundle(
        training_set.space,
        training_set.labels,
        {"lr": TUNED_LEARNERS["lr"].fit(training_set)},
    )
    scores = col("scores.lr")
    predicted_label = decisions.index_to_label(
        decisions.argmax_class(scores), training_set.labels
    )
    return with_scores(table(spark, folder, "test_reviews"), bundle).select(
        "review_id",
        decisions.margin(scores).alias("margin"),
        decisions.sigmoid(decisions.margin(scores)).alias("probability"),
        predicted_label.cast("int").alias("predicted"),
    )


def lr_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate logistic regression penalties, then refit and save the best model.

    Returns one row per candidate and fold, with folds assigned by review ID. ``chosen`` flags the
    candidate with the highest mean weighted F1.
    """
    return _run_grid_search(
        _build_training_set(spark, folder, TrainingConfig.n_folds, POLARITY_LABELS),
        "lr",
    )


def lr_multinomial_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save multinomial logistic regression on the star ratings.

    Uses an elastic-net penalty. Returns one row per rating and feature, where feature -1 is the
    intercept.
    """
    training_set = _build_training_set(spark, folder, reviews="star_reviews")
    model = LogisticRegression(reg=0.01, l1_ratio=0.5, always_multinomial=True).fit(
        training_set
    )
    return _read_weights_by_label(_save_model(training_set, "lr", model), "lr")


def lr_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain the live logistic regression with a warm start and return old and new weights.

    The feature space is unchanged, so weights are comparable per feature; feature -1 is the
    intercept. The retrained model is saved as a new bundle.
    """
    live_artifacts = get_registry_bundle(spark, folder)
    refreshed_artifacts = create_artifact_folder(spark)
    reviews = table(spark, folder, "train_reviews")
    refresh_logistic_regression(reviews, live_artifacts.load(), refreshed_artifacts)
    old_weights = live_artifacts.margin_weights("lr").withColumnRenamed(
        "weight", "old_weight"
    )
    return old_weights.join(refreshed_artifacts.margin_weights("lr"), "feature")


def svm_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a one-vs-rest linear SVM.

    Returns one row per label and feature, where feature -1 is the intercept.
    """
    training_set = _build_training_set(spark, folder)
    return _read_weights_by_label(
        _save_model(training_set, "svm", TUNED_LEARNERS["svm"].fit(training_set)), "svm"
    )


def svm_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a one-vs-rest SVM and score each test review, flagging the highest-scoring label.

    Returns one row per review and label. Scores are signed margins, not probabilities.
    """
    predictions, labels = _predict_test_reviews(spark, folder, "svm")
    return predictions.select(
        "*", posexplode("scores.svm").alias("class_idx", "score")
    ).select(
        "review_id",
        decisions.index_to_label("class_idx", labels).cast("int").alias("label"),
        "score",
        (col("class_idx") == col("svm_i")).alias("predicted"),
    )


def svm_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate the SVM penalty, then refit and save the best model.

    Returns one row per candidate and fold, as in ``lr_grid_search``. All labels share the penalty.
    """
    return _run_grid_search(
        _build_training_set(spark, folder, TrainingConfig.n_folds), "svm"
    )


def read_naive_bayes_weights(artifacts: ArtifactFolder) -> DataFrame:
    """Read a saved naive Bayes model as one row per label and vocabulary term."""
    weights = artifacts.weights("nb").join(
        with_feature_indices(artifacts.terms()), "feature"
    )
    column_renames = {
        "class_idx": "label_idx",
        "intercept": "log_prior",
        "weight": "log_likelihood",
    }
    return weights.withColumnsRenamed(column_renames).withColumn(
        "label", col("label").cast("int")
    )


def _build_training_set(
    spark: SparkSession,
    folder: str,
    n_folds: int = 1,
    labels: Sequence[str] | None = None,
    reviews: str = "train_reviews",
) -> TrainingSet:
    tables = Tables(spark, folder)
    fold = round_robin_fold("review_id", n_folds) if n_folds > 1 else None
    index_reviews = partial(index_corpus, tables.read(reviews), fold, n_folds, labels)
    return fit_features(
        *run_in_parallel(spark, [index_reviews, tables.feature_settings])
    )


def _save_model(
    training_set: TrainingSet, model_name: str, model: LinearModel
) -> ArtifactFolder:
    artifacts = create_artifact_folder(training_set.spark)
    artifacts.save(Bundle(training_set.space, training_set.labels, {model_name: model}))
    return artifacts


def _read_weights_by_label(artifacts: ArtifactFolder, model_name: str) -> DataFrame:
    return artifacts.weights(model_name).select(
        col("label").cast("int"), "feature", "weight"
    )


def _predict_test_reviews(
    spark: SparkSession, folder: str, model_name: str
) -> tuple[DataFrame, Sequence[str]]:
    training_set = _build_training_set(spark, folder)
    bundle = Bundle(
        training_set.space,
        training_set.labels,
        {model_name: TUNED_LEARNERS[model_name].fit(training_set)},
    )
    tie_break_order = decisions.class_indices_by_label(training_set.labels)
    return (
        with_predictions(table(spark, folder, "test_reviews"), bundle, tie_break_order),
        training_set.labels,
    )


def _run_grid_search(training_set: TrainingSet, model_name: str) -> DataFrame:
    search_result = search(training_set, CANDIDATES[model_name])
    _save_model(training_set, model_name, search_result.model)
    return search_result.trials.drop("n_train")
