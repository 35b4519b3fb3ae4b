"""Tests for saving and loading bundles, and for Spark ML import and export."""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, classification, feature
from pyspark.sql.functions import col

from tests.support import make_reviews_df, rows, make_tiny_bundle
from tonemill.errors import BundleError
from tonemill.functions.terms import terms
from tonemill.operators.scoring import with_scores
from tonemill.operators.stages import featurize_with_stages, predict_with_stages
from tonemill.queries import bundles
from tonemill.queries.inputs import get_registry_bundle, table
from tonemill.runtime import run_in_parallel
from tonemill.settings import FIELDS, MODELS
from tonemill.sources import spark_ml
from tonemill.sources.artifacts import SCHEMAS, ArtifactFolder


@pytest.fixture
def folder(spark, tmp_path):
    artifacts = ArtifactFolder(spark, str(tmp_path))
    artifacts.save(make_tiny_bundle())
    return artifacts


def with_stems(reviews_df, rules):
    return reviews_df.withColumns(
        {f"{field}_stem": terms(field, rules) for field in FIELDS}
    )


def assert_stages_score_like(bundle, stages, reviews_df):
    """Assert that class scores match up to a per-review offset, which cannot affect predictions."""
    scored_df = with_scores(
        featurize_with_stages(reviews_df, stages, bundle.space.rules), bundle
    )
    for model in MODELS:
        comparison_df = (
            stages[model]
            .transform(scored_df)
            .select(f"scores.{model}", "rawPrediction")
        )
        bundle_scores, spark_ml_scores = np.stack(
            [(scores, raw.toArray()) for scores, raw in comparison_df.collect()], axis=1
        )
        if model == "lr" and len(bundle.labels) == 2:
            spark_ml_scores[:, 0] = 0
        np.testing.assert_allclose(
            bundle_scores - bundle_scores[:, :1],
            spark_ml_scores - spark_ml_scores[:, :1],
            atol=1e-8,
        )


def test_bundle_round_trips_with_text_rules(folder):
    loaded = folder.load()
    original = make_tiny_bundle()
    assert (loaded.labels, loaded.space.rules) == (
        original.labels,
        original.space.rules,
    )
    assert loaded.space.to_table() == original.space.to_table()
    assert all(
        loaded.models[m].to_table() == original.models[m].to_table() for m in MODELS
    )


def test_load_error_names_incomplete_artifact(folder, tmp_path):
    for name in SCHEMAS:
        stamp_path = tmp_path / name / "_stamp.json"
        backup_path = tmp_path / "aside"
        stamp_path.rename(backup_path)
        with pytest.raises(BundleError, match=f"artifact {name} is missing"):
            folder.load()
        backup_path.rename(stamp_path)


def test_load_rejects_stale_models_from_another_bundle(folder):
    other_bundle = make_tiny_bundle(("2", "1"))
    folder.save(replace(other_bundle, models={"nb": other_bundle.models["nb"]}))
    assert folder.load(["nb"]).labels == ("2", "1")
    with pytest.raises(BundleError, match="artifact lr .* another bundle"):
        folder.load()


@pytest.mark.parametrize(
    ("name", "problem"),
    [
        ("aborted", "is missing"),
        ("aborted", "weights per class"),
        ("absent", "label order"),
    ],
)
def test_load_rejects_incomplete_bundle(spark, sample_tables, name, problem):
    with pytest.raises(BundleError, match=problem):
        get_registry_bundle(spark, sample_tables, name).load()


def test_load_falls_back_to_label_order_in_metadata(spark, sample_tables):
    assert sorted(
        get_registry_bundle(spark, sample_tables, "legacy").load().labels
    ) == ["1", "2"]


@pytest.mark.parametrize("name", ["prior", "stars"])
def test_exported_bundle_loads_in_spark_ml_with_matching_scores(
    spark, awkward, tmp_path, name
):
    bundle = spark_ml.with_positive_last(
        get_registry_bundle(spark, awkward, name).load()
    )
    spark_ml.export_bundle(spark, bundle, str(tmp_path), bundle.space.rules)
    stages = spark_ml.load_stages(spark, str(tmp_path))
    assert (
        stages["labels"].labels == {"prior": ["1", "2"], "stars": list("54139")}[name]
    )
    assert_stages_score_like(bundle, stages, table(spark, awkward, "test_reviews"))


def test_imports_fitted_spark_ml_stages_with_matching_scores(spark, awkward, tmp_path):
    rules = replace(get_registry_bundle(spark, awkward).rules(), stemmer="extended")
    reviews_df = table(spark, awkward, "train_reviews").where(col("label").isin(1, 2))
    preprocessing_stages = [
        stage
        for f in FIELDS
        for stage in (
            feature.CountVectorizer(inputCol=f"{f}_stem", outputCol=f"{f}_tf", minDF=2),
            feature.IDF(inputCol=f"{f}_tf", outputCol=f"{f}_tfidf"),
        )
    ]
    preprocessing_stages += [
        feature.VectorAssembler(
            inputCols=[f"{f}_tfidf" for f in FIELDS], outputCol="features"
        ),
        feature.StringIndexer(inputCol="label", outputCol="label_index"),
    ]
    pipeline_model = Pipeline(stages=preprocessing_stages).fit(
        with_stems(reviews_df, rules)
    )
    train_df = pipeline_model.transform(with_stems(reviews_df, rules))
    train_df = train_df.select("features", col("label_index").alias("label"))
    estimators = [
        classification.NaiveBayes(),
        classification.LogisticRegression(maxIter=3),
        classification.OneVsRest(classifier=classification.LinearSVC(maxIter=3)),
    ]
    models = [estimator.fit(train_df) for estimator in estimators]
    stages = dict(zip(spark_ml.STAGES, [*pipeline_model.stages, *models]))
    stage_paths = {
        name: str(tmp_path / subdir) for name, (subdir, _) in spark_ml.STAGES.items()
    }
    run_in_parallel(
        spark, [partial(stages[name].save, path) for name, path in stage_paths.items()]
    )

    bundle = spark_ml.import_bundle(spark, str(tmp_path), rules)
    assert bundle.labels == ("2", "1")
    assert_stages_score_like(bundle, stages, table(spark, awkward, "test_reviews"))


def test_stemmer_mismatch_changes_predictions_and_fails_export(spark, tmp_path):
    base_bundle = make_tiny_bundle()
    stems = dict.fromkeys(FIELDS, pa.array(["dy", "bad"]))
    bundle = replace(base_bundle, space=replace(base_bundle.space, terms=stems))
    bundle_rules = bundle.space.rules
    extended_rules = replace(bundle.space.rules, stemmer="extended")
    with pytest.raises(BundleError, match="differ in stemmer"):
        spark_ml.export_bundle(spark, bundle, str(tmp_path), extended_rules)
    spark_ml.export_bundle(spark, bundle, str(tmp_path), bundle_rules)
    stages = spark_ml.load_stages(spark, str(tmp_path))
    reviews_df = make_reviews_df(spark, [(2, "dying", "")])
    predictions = [
        rows(predict_with_stages(reviews_df, stages, r), "ensemble_pred")
        for r in (bundle_rules, extended_rules)
    ]
    assert predictions == [[(1,)], [(0,)]]


def test_load_error_names_missing_spark_ml_stage(spark, tmp_path):
    with pytest.raises(BundleError, match="title_cv is missing"):
        spark_ml.load_stages(spark, str(tmp_path))


def test_export_import_round_trip_preserves_weights(spark, sample_tables):
    n_weights = get_registry_bundle(spark, sample_tables).space().n_features + 1
    assert rows(bundles.native_model_exchange(spark, sample_tables)) == [
        (model, label, n_weights, 0, 0.0, 0.0)
        for model in sorted(MODELS)
        for label in "12"
    ]
