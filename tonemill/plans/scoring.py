"""Scoring job that classifies submitted reviews as Positive or Negative."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tonemill.functions.decisions import class_indices_by_label
from tonemill.functions.records import parse_csv_fields
from tonemill.operators.scoring import score_requests, deduplicate_requests
from tonemill.runtime import create_small_dataframe, write_and_reload
from tonemill.settings import FIELDS, TextRules
from tonemill.sources.artifacts import ArtifactFolder
from tonemill.sources.bundles import BundleSource
from tonemill.sources.csv_files import scan_records
from tonemill.sources.spark_ml import import_bundle
from tonemill.sources.tables import REQUESTS_SCHEMA

RESULT_SCHEMA = (
    "request_id bigint, title string, review string, nb_i int, lr_i int, svm_i int,"
    " ensemble_pred int, label string, sentiment string, support int, bundle string, status string"
)


def answers(
    requests: DataFrame,
    source: BundleSource,
    ties_to_smaller_label: bool = False,
    keep_scores: bool = False,
) -> DataFrame:
    """Return one result per batch or streaming request, with its text and the bundle name.

    Requests are deduplicated by ID; those with a null ID are all kept. Ties resolve to the
    bundle's first class unless ``ties_to_smaller_label`` is set.
    """
    bundle = source.load()
    has_id = col("request_id").isNotNull()
    texts = requests.select("request_id", *FIELDS)
    deduplicated = deduplicate_requests(texts.where(has_id)).union(texts.where(~has_id))
    tie_order = class_indices_by_label(bundle.labels) if ties_to_smaller_label else None
    scored = score_requests(deduplicated, bundle, tie_order).withColumn(
        "bundle", lit(source.name)
    )
    return scored if keep_scores else scored.drop("scores")


def score_files(
    path: str,
    source: BundleSource,
    output_dir: str,
    file_format: str = "parquet",
    **options: bool,
) -> DataFrame:
    """Score request files and overwrite ``answers`` in the output directory with the results.

    Parquet and JSON files only require title and review. CSV files must have exactly these two
    fields; malformed CSV records are written to ``quarantine``. Results are partitioned into
    status=scored and, for requests with a missing field, status=rejected.
    """
    if file_format == "csv":
        requests = _read_csv_requests(source.spark, path, f"{output_dir}/quarantine")
    else:
        requests = source.spark.read.load(path, file_format, REQUESTS_SCHEMA)
    return write_and_reload(
        answers(requests, source, **options), f"{output_dir}/answers", ["status"]
    )


def migrate_and_score(
    model_root: str,
    rules: TextRules,
    target: ArtifactFolder,
    requests: str,
    output_dir: str,
) -> DataFrame:
    """Import the Spark ML models under ``model_root`` as a bundle and score Parquet requests.

    The results include scores so they can be compared with the legacy application's output.
    """
    target.save(import_bundle(target.spark, model_root, rules))
    return score_files(requests, target, output_dir, keep_scores=True)


def _read_csv_requests(
    spark: SparkSession, path: str, quarantine_path: str
) -> DataFrame:
    records = scan_records(spark, path, len(FIELDS))
    fields = parse_csv_fields(col("raw_text"), FIELDS)
    write_and_reload(records.where(fields.isNull()), quarantine_path)
    null_id = lit(None).cast("bigint").alias("request_id")
    return records.select(fields.alias("fields")).dropna().select(null_id, "fields.*")


def score_pairs(
    pairs: Iterable[tuple[str | None, str | None]], source: BundleSource
) -> DataFrame:
    """Score in-memory (title, review) pairs, using each pair's index as its request_id."""
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    schema = "request_id bigint, title string, review string"
    return answers(create_small_dataframe(source.spark, rows, schema), source)
