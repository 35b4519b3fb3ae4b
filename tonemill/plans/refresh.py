"""Incremental updates of stored term counts, predictions and model weights."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tonemill.bundle import Bundle
from tonemill.errors import UsageError
from tonemill.operators.linear import LogisticRegression
from tonemill.operators.scoring import score_requests, is_complete, deduplicate_requests
from tonemill.operators.training_set import TrainingSet, index_corpus
from tonemill.operators.vocabulary import (
    count_terms_per_batch,
    select_vocabulary,
    with_idf,
)
from tonemill.runtime import write_and_reload, union_all
from tonemill.settings import FIELDS, FeatureSettings
from tonemill.sources.artifacts import ArtifactFolder
from tonemill.sources.bundles import BundleSource
from tonemill.sources.keyed_table import KeyedTable


class TermCounts:
    """Stored cumulative term counts, used to rebuild vocabularies without rereading the text.

    Terms below the minimum document frequency are kept, since they may reach it in a later delivery.
    """

    _SCHEMA = "field string, term string, term_count bigint, doc_count bigint, first_delivery int"

    def __init__(self, spark: SparkSession, path: str, settings: FeatureSettings):
        self._path = path
        self._settings = settings
        self._table = KeyedTable(
            spark, f"{path}/counts", self._SCHEMA, ["field", "term"]
        )

    def deliveries(self) -> dict[int, int]:
        """Return the review count for each merged delivery ID."""
        return dict(self._table.note() or [])

    def merge(self, delivery_id: int, reviews: DataFrame) -> bool:
        """Merge a delivery's term counts. If already merged, do nothing and return False."""
        merged = self.deliveries()
        if delivery_id in merged:
            return False
        new_counts = union_all(
            count_terms_per_batch(reviews, field, self._settings.rules)
            for field in FIELDS
        )
        totals = (
            self._table.read()
            .unionByName(
                new_counts.drop("group").withColumn("first_delivery", lit(delivery_id))
            )
            .groupBy("field", "term")
            .agg(
                F.sum("term_count").alias("term_count"),
                F.sum("doc_count").alias("doc_count"),
                F.min("first_delivery").alias("first_delivery"),
            )
        )
        self._table.replace(
            totals, note=[*merged.items(), (delivery_id, reviews.count())]
        )
        return True

    def refresh_vocabulary(self) -> DataFrame:
        """Rebuild vocabularies and IDF from the current counts and write them to ``vocabulary``."""
        top_terms = select_vocabulary(self._table.read(), self._settings)
        vocabulary = with_idf(top_terms, sum(self.deliveries().values()))
        return write_and_reload(
            vocabulary, f"{self._path}/vocabulary", partition_by=["field"]
        )


def get_results_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of latest predictions by request; outcome is kept, updated or inserted."""
    schema = (
        "request_id bigint, outcome string, bundle string, sentiment string,"
        " previous_sentiment string, bundle_id string"
    )
    return KeyedTable(spark, path, schema, ["request_id"])


def overwrite_results(
    requests: DataFrame, source: BundleSource, table: KeyedTable
) -> None:
    """Overwrite the table with a bundle's predictions."""
    audit_cols = {
        "outcome": lit("kept"),
        "previous_sentiment": lit(None).cast("string"),
    }
    table.replace(_predict_sentiments(requests, source).withColumns(audit_cols))


def rescore(requests: DataFrame, source: BundleSource, table: KeyedTable) -> None:
    """Upsert a bundle's predictions into the table, recording each previous sentiment.

    Rows already scored by this bundle are unchanged, so reruns are idempotent. Bundles are
    identified by content digest rather than name, so one retrained in place counts as new.
    """
    existing = table.read().select(
        "request_id",
        col("bundle_id").alias("previous_bundle"),
        col("sentiment").alias("previous_sentiment"),
    )
    previous_bundle = col("previous_bundle")
    changes = (
        _predict_sentiments(requests, source)
        .join(existing, "request_id", "left")
        .where(~previous_bundle.eqNullSafe(col("bundle_id")))
        .withColumn(
            "outcome", when(previous_bundle.isNull(), "inserted").otherwise("updated")
        )
    )
    table.upsert(changes.drop("previous_bundle"))


def refresh_logistic_regression(
    reviews: DataFrame, bundle: Bundle, target: ArtifactFolder, reg_param: float = 0.01
) -> None:
    """Refit a bundle's binary logistic regression, warm-starting from its current weights.

    Features, labels and the other models are unchanged. The new bundle is saved to ``target``.
    """
    if len(bundle.labels) != 2:
        raise UsageError(
            "only a bundle of two classes can be refreshed from its weights"
        )
    data = TrainingSet(index_corpus(reviews, labels=bundle.labels), bundle.space)
    lr_model = LogisticRegression(reg_param, start=bundle.models["lr"]).fit(data)
    target.save(replace(bundle, models={**bundle.models, "lr": lr_model}))


def _predict_sentiments(requests: DataFrame, source: BundleSource) -> DataFrame:
    bundle = source.load()
    scored = score_requests(requests.where(is_complete()), bundle)
    deduplicated = deduplicate_requests(scored.select("request_id", "sentiment"))
    return deduplicated.withColumns(
        {"bundle": lit(source.name), "bundle_id": lit(bundle.digest())}
    )
