"""Bundle registry backed by the saved_terms, saved_models and saved_labels tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    forall,
    least,
    lit,
    schema_of_variant,
    size,
    struct,
    substring_index,
    when,
)

from tonemill.functions.records import parse_json_object
from tonemill.settings import FIELDS, MODELS, TextRules
from tonemill.sources.bundles import BundleSource
from tonemill.sources.tables import Tables

# Names of the production bundle, its previous version, and the star-rating bundle.
LIVE = "live"
PRIOR = "prior"
STARS = "stars"


class RegistryBundle(BundleSource):
    """A named bundle in the registry. All bundles share the registry folder's stop words."""

    def __init__(self, tables: Tables, name: str):
        super().__init__(tables.spark, name)
        self._tables = tables

    def _rows(self, table_name: str) -> DataFrame:
        return self._tables.read(table_name).where(col("bundle") == self.name)

    def terms(self) -> DataFrame:
        return self._rows("saved_terms").drop("bundle")

    def models(self, names: Sequence[str] = MODELS) -> DataFrame:
        return (
            self._rows("saved_models").where(col("model").isin(*names)).drop("bundle")
        )

    def labels(self) -> tuple[str, ...]:
        labels_df = self._rows("saved_labels")
        row = labels_df.select("labels").first()
        if row and not row.labels:
            row = resolve_label_orders(labels_df).first()
        return tuple(row.labels) if row else ()

    def rules(self) -> TextRules:
        return self._tables.text_rules()


def _parse_metadata_labels(meta_text: Column) -> Column:
    """Parse "labels" from the JSON object on the first line; null unless it is a string array."""
    labels = parse_json_object(
        substring_index(meta_text, "\n", 1), "labels array<variant>"
    )["labels"]
    all_strings = forall(labels, lambda value: schema_of_variant(value) == "STRING")
    return when(all_strings, labels.cast("array<string>"))


def resolve_label_orders(saved_labels: DataFrame) -> DataFrame:
    """Return each bundle's labels in class order, with source 'table', 'metadata' or 'none'."""
    parsed_df = saved_labels.withColumn(
        "recovered", _parse_metadata_labels(col("meta_text"))
    )
    in_table = size("labels") > 0
    in_metadata = size("recovered") > 0
    labels = when(in_table, col("labels")).when(in_metadata, col("recovered"))
    return parsed_df.select(
        "bundle",
        labels.otherwise(array()).alias("labels"),
        when(in_table, "table")
        .when(in_metadata, "metadata")
        .otherwise("none")
        .alias("source"),
    )


def check_bundles(
    saved_terms: DataFrame, saved_models: DataFrame, saved_labels: DataFrame
) -> DataFrame:
    """Validate every bundle in any of the tables, returning its sizes, problems and usable flag.

    Problem codes are no_labels, no_vocabulary, <model>_missing, <model>_width (weights do not
    match the vocabularies) and <model>_classes (rows do not match the labels).
    """
    width = size("weights").alias("width")
    models_df = saved_models.select("bundle", "model", "class_idx", width)
    labels_df = resolve_label_orders(saved_labels).select(
        "bundle", size("labels").alias("n_classes")
    )
    combined_df = (
        saved_terms.select("bundle", "field")
        .unionByName(models_df, allowMissingColumns=True)
        .unionByName(labels_df, allowMissingColumns=True)
    )
    term_count_cols = [f"n_{field}_terms" for field in FIELDS]
    stats_df = combined_df.groupBy("bundle").agg(
        *(
            count_if(col("field") == f).alias(name)
            for f, name in zip(FIELDS, term_count_cols)
        ),
        coalesce(F.max("n_classes"), lit(0)).alias("n_classes"),
        *(_model_shape_stats(model).alias(model) for model in MODELS),
    )
    n_classes = col("n_classes")
    n_features = sum(map(col, term_count_cols))
    checks = {
        "no_labels": n_classes == 0,
        "no_vocabulary": least(*term_count_cols) == 0,
    }
    for model in MODELS:
        shape = col(model)
        has_all_classes = (
            (shape.rows == n_classes)
            & (shape.first == 0)
            & (shape.last == n_classes - 1)
        )
        checks[f"{model}_missing"] = shape.rows == 0
        checks[f"{model}_width"] = (shape.narrowest != n_features) | (
            shape.widest != n_features
        )
        checks[f"{model}_classes"] = (shape.rows > 0) & ~has_all_classes
    problems = array_compact(
        array(*(when(checks[name], name) for name in sorted(checks)))
    )
    report_df = stats_df.select(
        "bundle", *term_count_cols, "n_classes", problems.alias("problems")
    )
    return report_df.withColumn("usable", size("problems") == 0)


def _model_shape_stats(model: str) -> Column:
    class_idx, width = (
        when(col("model") == model, col(c)) for c in ("class_idx", "width")
    )
    return struct(
        count(class_idx).alias("rows"),
        F.min(class_idx).alias("first"),
        F.max(class_idx).alias("last"),
        F.min(width).alias("narrowest"),
        F.max(width).alias("widest"),
    )
