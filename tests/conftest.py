from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables
from tests.support import make_tiny_bundle
from tonemill.sources.artifacts import ArtifactFolder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session in a time zone with daylight saving, which must not affect results."""
    spark_conf = {
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.session.timeZone": "America/New_York",
        "spark.python.sql.dataFrameDebugging.enabled": False,
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the directory of standard tables with 4,000 training reviews."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small edge-case tables to a temporary directory and return its path."""
    tables_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def tiny_artifacts(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> ArtifactFolder:
    """Return an artifact folder containing the bundle from ``make_tiny_bundle``."""
    folder = ArtifactFolder(spark, str(tmp_path_factory.mktemp("tiny")))
    folder.save(make_tiny_bundle())
    return folder
