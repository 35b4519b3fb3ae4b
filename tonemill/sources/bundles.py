"""Loading and validation of saved bundles, independent of the storage backend."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    collect_list,
    count,
    count_if,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tonemill.bundle import UNSEEN_CLASS_SCORE, Bundle, FeatureSpace, LinearModel
from tonemill.errors import BundleError
from tonemill.functions.decisions import index_to_label
from tonemill.operators.features import with_feature_indices
from tonemill.runtime import collect_measured, run_in_parallel, union_all
from tonemill.settings import MODELS, TextRules


class BundleSource(ABC):
    """Base class for reading the components of one saved bundle."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    @abstractmethod
    def terms(self) -> DataFrame:
        """Return the vocabulary, with columns field, term, idx and idf."""

    @abstractmethod
    def models(self, names: Sequence[str] = MODELS) -> DataFrame:
        """Return the model parameters, with columns model, class_idx, intercept and weights."""

    @abstractmethod
    def labels(self) -> tuple[str, ...]:
        """Return the labels in class index order, or an empty tuple if the mapping is missing."""

    @abstractmethod
    def rules(self) -> TextRules:
        """Return the text rules used to build the vocabularies."""

    def space(self) -> FeatureSpace:
        """Load only the feature space, for fitting new models."""
        read_terms = partial(
            collect_measured, self.terms(), f"the terms of bundle {self.name}"
        )
        return FeatureSpace.from_table(
            *run_in_parallel(self.spark, [read_terms, self.rules])
        )

    def load(self, names: Sequence[str] = MODELS) -> Bundle:
        """Load the bundle with the named models; raise if it is incomplete or too large."""
        read_models = partial(
            collect_measured, self.models(names), f"the models of {self.name}"
        )
        feature_space, model_params, labels = run_in_parallel(
            self.spark, [self.space, read_models, self.labels]
        )
        model_tables = {
            n: model_params.filter(pc.field("model") == n).sort_by("class_idx")
            for n in names
        }
        self._require_whole(model_tables, feature_space.n_features, len(labels))
        return Bundle(
            feature_space,
            labels,
            {n: LinearModel.from_table(table) for n, table in model_tables.items()},
        )

    def intercepts(self) -> dict[str, list[float]]:
        """Return each model's intercepts in class index order."""
        table = collect_measured(self.models().drop("weights"), "intercepts").sort_by(
            "class_idx"
        )
        return {
            n: table.filter(pc.field("model") == n)["intercept"].to_pylist()
            for n in MODELS
        }

    def weights_by_term(self) -> DataFrame:
        """Return ``terms`` with one array column of weights per model, in class index order."""
        exploded_weights = posexplode("weights").alias("feature", "weight")
        weight_struct = struct("class_idx", "weight")
        weight_arrays = (
            sort_array(collect_list(when(col("model") == name, weight_struct)))[
                "weight"
            ].alias(name)
            for name in MODELS
        )
        weights_df = (
            self.models()
            .select("model", "class_idx", exploded_weights)
            .groupBy("feature")
            .agg(*weight_arrays)
        )
        return with_feature_indices(self.terms()).join(weights_df, "feature")

    def classes(self, names: Sequence[str] = MODELS) -> DataFrame:
        """Return ``models`` with a label column, excluding classes not seen in training."""
        seen_classes_df = self.models(names).where(
            col("intercept") != UNSEEN_CLASS_SCORE
        )
        return seen_classes_df.withColumn(
            "label", index_to_label("class_idx", self.labels())
        )

    def weights(self, *names: str) -> DataFrame:
        """Explode the named models to rows of model, label, class_idx, intercept, feature, weight.

        The intercept is also emitted as a separate row, as the weight of feature -1.
        """
        exploded_weights = posexplode(array_prepend("weights", col("intercept")))
        weights_df = self.classes(names).select(
            "*", exploded_weights.alias("place", "weight")
        )
        return weights_df.withColumn("feature", col("place") - 1).drop(
            "place", "weights"
        )

    def margin_weights(self, name: str) -> DataFrame:
        """Return a binary classifier's class 1 weight minus its class 0 weight, per feature."""
        sign = when(col("class_idx") == 1, 1).when(col("class_idx") == 0, -1)
        margin_weight = F.sum(sign * col("weight")).alias("weight")
        return self.weights(name).groupBy("feature").agg(margin_weight)

    def differences(self, other: BundleSource) -> DataFrame:
        """Compare weights with another bundle per model and label, matching on field and term.

        n_unmatched counts the weights present in only one of the two bundles.
        """
        signed_dfs = []
        for source_idx, source in enumerate([self, other]):
            terms_df = with_feature_indices(source.terms())
            term_weights_df = source.weights(*MODELS).join(terms_df, "feature", "left")
            signed_dfs.append(
                term_weights_df.withColumn("sign", lit(2 * source_idx - 1))
            )
        abs_diffs = {
            name: F.abs(F.sum(col("sign") * col(name))) for name in ("weight", "idf")
        }
        term_diffs_df = (
            union_all(signed_dfs)
            .groupBy("model", "label", "field", "term")
            .agg(
                (count("*") != 2).alias("unmatched"),
                *(diff.alias(n) for n, diff in abs_diffs.items()),
            )
        )
        return term_diffs_df.groupBy("model", "label").agg(
            count("*").alias("n_weights"),
            count_if("unmatched").alias("n_unmatched"),
            *(F.max(name).alias(f"max_{name}_difference") for name in abs_diffs),
        )

    def _require_whole(
        self, model_tables: dict[str, pa.Table], n_features: int, n_classes: int
    ) -> None:
        errors = [] if n_classes else ["the label order is missing"]
        for name, table in model_tables.items():
            if table.num_rows == 0:
                errors.append(f"model {name} is missing")
                continue
            if set(pc.list_value_length(table["weights"]).to_pylist()) != {n_features}:
                errors.append(
                    f"model {name} does not have {n_features} weights per class"
                )
            if n_classes and table["class_idx"].to_pylist() != list(range(n_classes)):
                errors.append(
                    f"model {name} does not have the classes 0 to {n_classes - 1}"
                )
        if errors:
            raise BundleError(f"bundle {self.name} is not whole: {'; '.join(errors)}")
