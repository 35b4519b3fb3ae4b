"""Model promotion: deploy a bundle only if it is valid and outperforms the current one."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tonemill.bundle import Bundle
from tonemill.errors import BundleError
from tonemill.operators.metrics import compute_model_metrics
from tonemill.operators.scoring import predict_labelled
from tonemill.plans.refresh import get_results_table, rescore
from tonemill.settings import ENSEMBLE, REPORT_NAMES
from tonemill.sources.artifacts import ArtifactFolder
from tonemill.sources.bundles import BundleSource
from tonemill.sources.keyed_table import KeyedTable

PROMOTED = "promoted"
_DECIMALS = 9


class PromotionDecision(NamedTuple):
    """The outcome ('broken', 'other_labels', 'not_better' or 'promoted') and F1, if computed."""

    outcome: str
    candidate_f1: float | None = None


@dataclass(frozen=True)
class Deployment:
    """A serving location holding the deployed ``bundle`` and its predictions in ``answers``."""

    spark: SparkSession
    path: str
    requests: DataFrame

    @property
    def bundle(self) -> ArtifactFolder:
        return ArtifactFolder(self.spark, f"{self.path}/bundle")

    @property
    def answers(self) -> KeyedTable:
        return get_results_table(self.spark, f"{self.path}/answers")

    def served(self) -> tuple[str, Bundle] | None:
        """Return the deployed (name, bundle), or None if no bundle has been fully published."""
        try:
            bundle = self.bundle.load()
        except BundleError:
            return None
        return self.bundle.stamp_of("layout").name, bundle

    def judge(self, candidate: BundleSource, reviews: DataFrame) -> PromotionDecision:
        """Check that a candidate is valid, matches the deployed labels and improves ensemble F1."""
        try:
            candidate_bundle = candidate.load()
        except BundleError:
            return PromotionDecision("broken")
        if not all(map(len, candidate_bundle.space.terms.values())):
            return PromotionDecision("broken")
        _, current = self.served() or (None, None)
        if current and set(current.labels) != set(candidate_bundle.labels):
            return PromotionDecision("other_labels")
        f1 = _compute_ensemble_f1(candidate_bundle, reviews)
        if current and round(f1, _DECIMALS) <= round(
            _compute_ensemble_f1(current, reviews), _DECIMALS
        ):
            return PromotionDecision("not_better", f1)
        return PromotionDecision(PROMOTED, f1)

    def publish(self, candidate: BundleSource) -> None:
        """Deploy a bundle and rescore. If interrupted, a complete bundle is still served."""
        self.bundle.save(candidate.load(), candidate.name)
        rescore(self.requests, self.bundle, self.answers)

    def offer(self, candidate: BundleSource, reviews: DataFrame) -> PromotionDecision:
        """Publish a candidate if it passes promotion checks, and finish any interrupted rescore."""
        decision = self.judge(candidate, reviews)
        if decision.outcome == PROMOTED:
            self.publish(candidate)
        elif metadata := self.bundle.stamp_of("layout"):
            if (
                not self.answers.read()
                .where(col("bundle_id") != metadata.bundle_id)
                .isEmpty()
            ):
                rescore(self.requests, self.bundle, self.answers)
        return decision


def summarize_result_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count positive predictions in ``after`` and predictions that changed since ``before``."""
    previous = before.select("request_id", col("sentiment").alias("earlier"))
    return after.join(previous, "request_id", "left").agg(
        count_if(col("sentiment") == "Positive").alias("n_positive"),
        count_if(col("sentiment") != col("earlier")).alias("n_changed"),
    )


def _compute_ensemble_f1(bundle: Bundle, reviews: DataFrame) -> float:
    metrics = compute_model_metrics(predict_labelled(reviews, bundle))
    return (
        metrics.where(col("model") == REPORT_NAMES[ENSEMBLE]).first().weighted_f1 or 0.0
    )
