"""Shared input helpers for queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators.scoring import predict_labelled
from tonemill.runtime import scratch_folder
from tonemill.sources.artifacts import ArtifactFolder
from tonemill.sources.registry import LIVE, RegistryBundle
from tonemill.sources.tables import Tables


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a standard table by name."""
    return Tables(spark, folder).read(name)


def get_registry_bundle(
    spark: SparkSession, folder: str, name: str = LIVE
) -> RegistryBundle:
    """Return a bundle from the registry, defaulting to the live one."""
    return RegistryBundle(Tables(spark, folder), name)


def predict_with_live_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Return the test reviews with their true class and the live bundle's predictions."""
    return predict_labelled(
        table(spark, folder, "test_reviews"), get_registry_bundle(spark, folder).load()
    )


def create_artifact_folder(spark: SparkSession) -> ArtifactFolder:
    """Create an empty artifact folder in scratch space."""
    return ArtifactFolder(spark, scratch_folder(spark, "artifacts"))
