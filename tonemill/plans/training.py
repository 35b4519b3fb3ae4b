"""Training job: fit and tune classifiers on labelled reviews and save them as a bundle."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Collection, Mapping, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tonemill.bundle import Bundle, LinearModel
from tonemill.errors import UsageError
from tonemill.functions.decisions import index_to_label, class_indices_by_label
from tonemill.functions.sampling import HOLDOUT, TRAIN, random_fold
from tonemill.operators.cleaning import REVIEW_COLUMNS, require_columns
from tonemill.operators.linear import LinearSvm, LogisticRegression
from tonemill.operators.naive_bayes import NaiveBayes
from tonemill.operators.scoring import (
    PREDICTION_COLUMNS,
    with_predictions,
    with_true_class,
)
from tonemill.operators.splits import part_sizes, split_reviews
from tonemill.operators.training_set import (
    Corpus,
    TrainingSet,
    fit_features,
    index_corpus,
)
from tonemill.operators.tuning import Learner, search
from tonemill.plans.evaluation import report_metrics
from tonemill.plans.ingestion import RecordStore
from tonemill.runtime import (
    run_in_parallel,
    iter_parallel_results,
    create_small_dataframe,
    write_and_reload,
)
from tonemill.settings import FIELDS, POLARITY_LABELS, SEED, FeatureSettings
from tonemill.sources import artifacts
from tonemill.sources.artifacts import ArtifactFolder, ArtifactStamp
from tonemill.sources.reviews import ReviewFiles

log = logging.getLogger(__name__)

# Hyperparameter grid for each model.
CANDIDATES: Mapping[str, Sequence[Learner]] = {
    "nb": [NaiveBayes()],
    "lr": [
        LogisticRegression(reg, l1_ratio)
        for reg in (0.01, 0.1)
        for l1_ratio in (0.0, 0.5)
    ],
    "svm": [LinearSvm(reg) for reg in (0.01, 0.1)],
}

# Hyperparameters for refitting a polarity classifier without a grid search.
TUNED_LEARNERS: Mapping[str, Learner] = {
    "nb": NaiveBayes(),
    "lr": LogisticRegression(reg=0.01, l1_ratio=0.5, only_labels=POLARITY_LABELS),
    "svm": LinearSvm(reg=0.1),
}

FIT_SCOPES = ("all", "train")


@dataclass(frozen=True)
class TrainingConfig:
    """Configuration for training and model selection.

    ``fit_scope`` 'all' fits vocabularies and IDF on every review; 'train' excludes the holdout.
    With a single fold, the grid search is skipped and each model's first candidate is fitted.
    ``labels`` fixes the classes and their order; models are not fitted on reviews with other labels.
    """

    features: FeatureSettings
    candidates: Mapping[str, Sequence[Learner]] = field(
        default_factory=lambda: dict(CANDIDATES)
    )
    train_share: float = 0.8
    n_folds: int = 3
    seed: int = SEED
    fit_scope: str = "all"
    labels: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if self.fit_scope not in FIT_SCOPES:
            raise UsageError(
                f"unknown fit scope {self.fit_scope!r}; choose from {FIT_SCOPES}"
            )
        if not 0 < self.train_share <= 1 or self.n_folds < 1:
            raise UsageError(
                "the train share must be in (0, 1], with at least one fold"
            )
        if self.labels and len(set(self.labels)) < len(self.labels):
            raise UsageError("a label may be given only once")

    @classmethod
    def refit(
        cls, features: FeatureSettings, learners: Mapping[str, Learner] = TUNED_LEARNERS
    ) -> TrainingConfig:
        """Return a config that fits the given models on all labelled reviews, with no split or search."""
        return cls(
            features,
            {name: [learner] for name, learner in learners.items()},
            1.0,
            n_folds=1,
        )


def train(
    reviews: DataFrame,
    folder: ArtifactFolder,
    config: TrainingConfig,
    resume: bool = False,
) -> DataFrame:
    """Fit and save a bundle, and return the reviews with their split assignment.

    Each artifact is saved as it completes. With ``resume``, artifacts completed by an earlier run
    on the same reviews and config are reused, and only the rest are fitted. Otherwise all are
    overwritten. An existing bundle in the folder stays loadable until the new one is complete.
    """
    required_columns = ["review_id", *REVIEW_COLUMNS]
    split_df = split_reviews(
        require_columns(reviews, required_columns), config.train_share, config.seed
    )
    is_train = col("part") == TRAIN
    fold = when(is_train, random_fold("review_id", config.n_folds, config.seed))
    fit_df = split_df if config.fit_scope == "all" else split_df.where(is_train)
    corpus = index_corpus(
        fit_df, fold, config.n_folds, config.labels, checksum_of=required_columns
    )
    if not corpus.n_rows.any():
        raise UsageError("there are no labelled reviews to train on")

    bundle_id = _compute_training_fingerprint(corpus, config)
    staging = folder.draft()
    if resume and folder.finished_artifacts(bundle_id):
        staging = folder
    completed = staging.finished_artifacts(bundle_id) if resume else {}
    if completed.keys() >= artifacts.FEATURE_SCHEMAS.keys():
        data = TrainingSet(corpus, staging.space())
    else:
        data = fit_features(corpus, config.features)
    stamp = ArtifactStamp(bundle_id, run=max(completed.values(), default=0) + 1)
    with closing(data):
        trials = _fit_and_save(data, config, staging, stamp, completed.keys())
    folder.publish(staging)
    write_and_reload(trials, f"{folder.path}/reports/search")
    return split_df


def _fit_and_save(
    data: TrainingSet,
    config: TrainingConfig,
    folder: ArtifactFolder,
    stamp: ArtifactStamp,
    completed: Collection[str],
) -> DataFrame:
    """Fit and save the artifacts not in ``completed``, in order, and return the grid search trials."""
    pending = [name for name in config.candidates if name not in completed]
    iterative_models = [name for name in pending if name != "nb"]

    def save_artifacts(tables: Mapping[str, pa.Table]) -> None:
        folder.write(
            {name: table for name, table in tables.items() if name not in completed},
            stamp,
        )

    def fit_model(name: str) -> tuple[LinearModel, DataFrame | None]:
        if config.n_folds == 1:
            return config.candidates[name][0].fit(data), None
        result = search(data, config.candidates[name])
        return result.model, result.trials.withColumn("model", lit(name))

    feature_artifacts = artifacts.build_feature_artifacts(
        data.space
    ) | artifacts.build_label_artifact(data.labels)
    setup_tasks = [partial(save_artifacts, feature_artifacts)]
    if iterative_models:
        # Materialize the vectors now so the naive Bayes trials avoid another pass over the text.
        setup_tasks.append(data.stored_vectors)
    run_in_parallel(data.spark, setup_tasks)

    all_trials = create_small_dataframe(data.spark, [], "model string")
    # Naive Bayes is fast, so fit and save it before the slow fits start in parallel.
    for names in ([name for name in pending if name == "nb"], iterative_models):
        with closing(
            iter_parallel_results(
                data.spark, [partial(fit_model, name) for name in names]
            )
        ) as results:
            for name, (model, trials) in zip(names, results, strict=True):
                save_artifacts({name: model.to_table()})
                if trials is not None:
                    all_trials = all_trials.unionByName(
                        trials, allowMissingColumns=True
                    )
    return all_trials


def train_files(
    files: ReviewFiles,
    folder: ArtifactFolder,
    config: TrainingConfig,
    resume: bool = False,
) -> DataFrame:
    """Train from review files and return ``build_evaluation_predictions`` for the labelled reviews.

    Alongside the artifacts, writes ``set_aside`` (quarantined and unlabelled records) and
    ``reports`` (predictions, split sizes, grid search trials and holdout metrics).
    """
    reports_path = f"{folder.path}/reports"
    excluded_path = f"{folder.path}/set_aside"
    reviews = files.load(folder.spark, excluded_path)
    labelled = train(reviews, folder, config, resume).dropna(subset="label")
    predictions = write_and_reload(
        build_evaluation_predictions(labelled, folder.load()),
        f"{reports_path}/predictions",
    )
    holdout = predictions.where(col("part") == HOLDOUT)
    split_sizes, *_ = run_in_parallel(
        folder.spark,
        [
            lambda: write_and_reload(
                part_sizes(predictions), f"{reports_path}/parts"
            ).collect(),
            lambda: write_and_reload(
                reviews.where("label is null"), f"{excluded_path}/unlabelled"
            ),
            lambda: report_metrics(holdout, f"{reports_path}/holdout"),
        ],
    )
    log.info("labelled reviews by part: %s", dict(split_sizes))
    return predictions


def train_and_evaluate(
    train_source: ReviewFiles,
    test_source: ReviewFiles,
    folder: ArtifactFolder,
    config: TrainingConfig,
    output: str,
) -> DataFrame:
    """Run ``train_files``, then append the saved bundle's test predictions as part 'test'.

    Writes the test ``quarantine``, ``predictions`` and ``metrics`` to the output folder, along with
    the sizes of all splits in ``parts``.
    """
    train_predictions = train_files(train_source, folder, config).drop("label")
    reviews = test_source.load(folder.spark, output, label_type="string").withColumn(
        "part", lit("test")
    )
    test_predictions = write_and_reload(
        build_evaluation_predictions(reviews, folder.load()), f"{output}/predictions"
    )
    report_metrics(test_predictions, output)
    combined = train_predictions.unionByName(
        test_predictions.drop("label"), allowMissingColumns=True
    )
    log.info(
        "reviews by part: %s",
        dict(write_and_reload(part_sizes(combined), f"{output}/parts").collect()),
    )
    return combined


def train_records(
    records: DataFrame,
    record_format: str,
    folder: ArtifactFolder,
    config: TrainingConfig,
    output: str,
) -> None:
    """Ingest raw records into review and quarantine tables at ``output``, then train on the reviews."""
    store = RecordStore(folder.spark, output)
    store.replace(records, record_format)
    train(store.reviews(), folder, config)


def build_evaluation_predictions(reviews: DataFrame, bundle: Bundle) -> DataFrame:
    """Add the true class, and the predicted class and label for each model and the ensemble.

    Text columns are dropped. Ties are broken in favour of the smaller label.
    """
    label_columns = {
        f"{model}_label": index_to_label(column, bundle.labels).try_cast("int")
        for model, column in PREDICTION_COLUMNS.items()
    }
    labelled = with_true_class(reviews, bundle.labels)
    predictions = with_predictions(
        labelled, bundle, class_indices_by_label(bundle.labels)
    )
    return predictions.withColumns(label_columns).drop(*FIELDS, "scores", "votes")


def _compute_training_fingerprint(corpus: Corpus, config: TrainingConfig) -> str:
    """Hash the config and review content, independent of row order and file layout."""
    payload = json.dumps(
        [corpus.n_reviews, corpus.checksum, asdict(config)],
        default=lambda value: (
            sorted(value) if isinstance(value, frozenset) else value.tolist()
        ),
    )
    return hashlib.sha256(payload.encode()).hexdigest()
