"""Import and export bundles for applications that save each stage as a Spark ML model.

These applications do their own tokenisation, stop-word removal and stemming, provide the result in
the ``title_stem`` and ``review_stem`` columns, and load the remaining stages from these folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    LinearSVC,
    LinearSVCModel,
    LogisticRegressionModel,
    NaiveBayesModel,
    OneVsRestModel,
)
from pyspark.ml.feature import (
    CountVectorizerModel,
    IDFModel,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.ml.wrapper import JavaModel, JavaWrapper
from pyspark.sql import SparkSession

from tonemill.bundle import Bundle, FeatureSpace, LinearModel
from tonemill.errors import BundleError
from tonemill.runtime import run_in_parallel
from tonemill.settings import FIELDS, POLARITY_LABELS, TextRules
from tonemill.sources.files import SharedPath
from tonemill.sources.tables import read_stop_words

# Stemmer used by the applications that store their models in this layout.
STEMMER = "extended"

# Each stage's folder relative to the root, and the Spark ML class that loads it.
STAGES = {
    "title_cv": ("tfidf_models/title_cv", CountVectorizerModel),
    "title_idf": ("tfidf_models/title_idf", IDFModel),
    "review_cv": ("tfidf_models/review_cv", CountVectorizerModel),
    "review_idf": ("tfidf_models/review_idf", IDFModel),
    "assembler": ("pipelines/assembler", VectorAssembler),
    "labels": ("pipelines/label_indexer", StringIndexerModel),
    "nb": ("models/naive_bayes", NaiveBayesModel),
    "lr": ("models/logistic_regression", LogisticRegressionModel),
    "svm": ("models/svm_lsvc", OneVsRestModel),
}
_ASSEMBLER_INPUT_COLS = [f"{name}_tfidf" for name in FIELDS]


def load_stages(spark: SparkSession, root: str) -> dict[str, Any]:
    """Load the Spark ML stages under ``root``, or raise BundleError naming a missing stage."""
    for folder, _ in STAGES.values():
        if not SharedPath(spark, f"{root}/{folder}/metadata").exists():
            raise BundleError(f"{folder} is missing from {root}")
    load_tasks = [
        partial(stage_cls.load, f"{root}/{folder}")
        for folder, stage_cls in STAGES.values()
    ]
    return dict(zip(STAGES, run_in_parallel(spark, load_tasks)))


def import_bundle(spark: SparkSession, root: str, rules: TextRules) -> Bundle:
    """Load Spark ML stages as a bundle. They do not store text rules, so ``rules`` is required."""
    stages = load_stages(spark, root)
    if stages["assembler"].getInputCols() != _ASSEMBLER_INPUT_COLS:
        raise BundleError(
            f"the assembler in {root} does not join {' and '.join(_ASSEMBLER_INPUT_COLS)}"
        )
    terms = {
        name: pa.array(stages[f"{name}_cv"].vocabulary, pa.string()) for name in FIELDS
    }
    idf = {name: stages[f"{name}_idf"].idf.toArray() for name in FIELDS}
    space = FeatureSpace(rules, terms, np.concatenate(list(idf.values())))
    labels = tuple(stages["labels"].labelsArray[0])
    svm_models = stages["svm"].models
    models = {
        "nb": LinearModel(stages["nb"].pi.toArray(), stages["nb"].theta.toArray()),
        "lr": LinearModel.from_logistic(stages["lr"]),
        "svm": LinearModel(
            np.array([svm.intercept for svm in svm_models]),
            np.vstack([svm.coefficients.toArray() for svm in svm_models]),
        ),
    }
    mismatched = [
        f"{name}_idf" for name in FIELDS if len(idf[name]) != len(terms[name])
    ]
    mismatched += [
        n
        for n, m in models.items()
        if m.weights.shape != (len(labels), space.n_features)
    ]
    if mismatched:
        raise BundleError(
            f"{', '.join(mismatched)} in {root} do not fit the vocabularies and labels"
        )
    return Bundle(space, labels, models)


def with_positive_last(bundle: Bundle) -> Bundle:
    """Reorder a binary bundle's classes for applications that treat class 1 as positive."""
    if bundle.labels != POLARITY_LABELS[::-1]:
        return bundle
    models = {
        n: LinearModel(m.intercepts[::-1], m.weights[::-1])
        for n, m in bundle.models.items()
    }
    return replace(bundle, labels=POLARITY_LABELS, models=models)


def export_bundle(
    spark: SparkSession,
    bundle: Bundle,
    root: str,
    reader_rules: TextRules | None = None,
) -> None:
    """Save a bundle as Spark ML stages, overwriting any existing ones.

    The stages do not store text rules, so an application that preprocesses text differently would
    silently produce wrong predictions. Raises BundleError unless the bundle's rules match
    ``reader_rules``, which defaults to Spark's English stop words and the extended stemmer.
    """
    reader_rules = reader_rules or TextRules(read_stop_words(spark), STEMMER)
    bundle_rules = vars(bundle.space.rules)
    if mismatched := [
        name
        for name, value in vars(reader_rules).items()
        if bundle_rules[name] != value
    ]:
        raise BundleError(
            f"the bundle and the export's reader differ in {', '.join(mismatched)}"
        )
    stages = _build_feature_stages(spark, bundle) | _build_model_stages(bundle)
    save_tasks = [
        partial(stages[name].write().overwrite().save, f"{root}/{folder}")
        for name, (folder, _) in STAGES.items()
    ]
    run_in_parallel(spark, save_tasks)


def _create_fitted_model(model_cls: type[JavaModel], uid: str, *args: Any) -> Any:
    """Build a Spark ML model from fitted values, using a constructor only its JVM class exposes."""
    package = model_cls.__module__.replace("pyspark", "org.apache.spark")
    return model_cls(
        JavaWrapper._new_java_obj(f"{package}.{model_cls.__name__}", uid, *args)
    )


def _build_feature_stages(spark: SparkSession, bundle: Bundle) -> dict[str, Any]:
    jvm = spark._jvm
    gateway = spark.sparkContext._gateway

    def to_java_string_array(values: Sequence[str]) -> Any:
        """Build a JVM array from one delimited string to avoid a Py4J call per element."""
        if not values:
            return gateway.new_array(jvm.java.lang.String, 0)
        separator = f" {uuid.uuid4().hex} "
        return jvm.java.util.regex.Pattern.compile(separator).split(
            separator.join(values), -1
        )

    def build_mllib_idf(idf: np.ndarray) -> Any:
        """Build an MLlib IDFModel without document counts: bundles omit them, scoring needs none."""
        values = gateway.new_array(jvm.double, len(idf))
        jvm.java.nio.ByteBuffer.wrap(idf.astype(">f8").tobytes()).asDoubleBuffer().get(
            values
        )
        mllib = jvm.org.apache.spark.mllib
        empty_doc_freq = gateway.new_array(jvm.long, 0)
        return mllib.feature.IDFModel(
            mllib.linalg.DenseVector(values), empty_doc_freq, 0
        )

    indexer = _create_fitted_model(
        StringIndexerModel, "labels", to_java_string_array(bundle.labels)
    )
    stages = {
        "assembler": VectorAssembler(
            inputCols=_ASSEMBLER_INPUT_COLS, outputCol="features"
        ),
        "labels": indexer.setInputCol("label").setOutputCol("label_index"),
    }
    for name in FIELDS:
        terms = bundle.space.to_table([name])
        vectorizer = _create_fitted_model(
            CountVectorizerModel,
            f"{name}_cv",
            to_java_string_array(terms["term"].to_pylist()),
        )
        idf = _create_fitted_model(
            IDFModel, f"{name}_idf", build_mllib_idf(terms["idf"].to_numpy())
        )
        stages[f"{name}_cv"] = vectorizer.setInputCol(f"{name}_stem").setOutputCol(
            f"{name}_tf"
        )
        stages[f"{name}_idf"] = idf.setInputCol(f"{name}_tf").setOutputCol(
            f"{name}_tfidf"
        )
    return stages


def _build_model_stages(bundle: Bundle) -> dict[str, Any]:
    nb, lr, svm = (bundle.models[name] for name in ("nb", "lr", "svm"))
    n_classes = len(bundle.labels)
    if n_classes == 2:
        intercept, weights = lr.contrast()
        lr = LinearModel(np.array([intercept]), weights[np.newaxis])
    nb_args = (
        Vectors.dense(nb.intercepts),
        _to_dense_matrix(nb.weights),
        DenseMatrix(0, 0, []),
    )
    lr_args = (
        _to_dense_matrix(lr.weights),
        Vectors.dense(lr.intercepts),
        n_classes,
        n_classes != 2,
    )
    ovr_model = OneVsRestModel(
        [
            _create_fitted_model(
                LinearSVCModel, f"svm_{idx}", Vectors.dense(weights), intercept
            )
            for idx, (weights, intercept) in enumerate(
                zip(svm.weights, svm.intercepts.tolist())
            )
        ]
    )
    ovr_model.set(ovr_model.classifier, LinearSVC())
    return {
        "nb": _create_fitted_model(NaiveBayesModel, "nb", *nb_args),
        "lr": _create_fitted_model(LogisticRegressionModel, "lr", *lr_args),
        "svm": ovr_model,
    }


def _to_dense_matrix(values: np.ndarray) -> DenseMatrix:
    return DenseMatrix(*values.shape, values.ravel(), isTransposed=True)
