"""Bundle storage as a folder of artifacts, each a small Parquet table in its own subfolder.

An artifact is committed once its stamp file is written, which happens last. The stamp records the
bundle id, so stale artifacts from another training run are never mixed with the current ones.

A replacement bundle is first staged in full in the ``draft`` subfolder. Readers use the staged copy
while it is being published, so either the old or the new bundle loads after a crash at any point.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, count, lit, size

from tonemill.bundle import Bundle, FeatureSpace
from tonemill.errors import BundleError
from tonemill.runtime import collect_measured, run_in_parallel, union_all
from tonemill.settings import FIELDS, MODELS, TextRules
from tonemill.sources.bundles import BundleSource
from tonemill.sources.files import SharedPath
from tonemill.sources.registry import RegistryBundle
from tonemill.sources.tables import Tables

_STAMP_FILE = "_stamp.json"
_PER_FIELD_SCHEMAS = {"vocab": "term string, idx int", "idf": "idx int, idf double"}
FEATURE_SCHEMAS = {
    **{
        f"{field}_{kind}": schema
        for field in FIELDS
        for kind, schema in _PER_FIELD_SCHEMAS.items()
    },
    "layout": (
        "field string, first_feature int, n_terms int,"
        " stop_words array<string>, stemmer string, token_pattern string"
    ),
}
SCHEMAS = {
    **FEATURE_SCHEMAS,
    "labels": "label string, class_idx int",
    **dict.fromkeys(MODELS, "class_idx int, intercept double, weights array<double>"),
}


@dataclass(frozen=True)
class ArtifactStamp:
    """An artifact's commit metadata: its bundle and the number of the run that wrote it."""

    bundle_id: str
    run: int = 1
    name: str | None = None


def build_feature_artifacts(feature_space: FeatureSpace) -> dict[str, pa.Table]:
    """Build the per-field vocabulary and IDF tables and the layout (feature ranges, text rules)."""
    artifacts = {}
    for field in FIELDS:
        terms = feature_space.to_table([field])
        artifacts[f"{field}_vocab"] = terms.select(["term", "idx"])
        artifacts[f"{field}_idf"] = terms.select(["idx", "idf"])
    rules = asdict(feature_space.rules) | {
        "stop_words": sorted(feature_space.rules.stop_words)
    }
    feature_ranges = [
        {
            "field": field,
            "first_feature": feature_space.offset(field),
            "n_terms": len(feature_space.terms[field]),
        }
        for field in FIELDS
    ]
    return artifacts | {
        "layout": pa.Table.from_pylist([row | rules for row in feature_ranges])
    }


def build_label_artifact(labels: Sequence[str]) -> dict[str, pa.Table]:
    """Build the artifact that maps labels to class indices."""
    return {
        "labels": pa.table(
            {"label": list(labels), "class_idx": list(range(len(labels)))}
        )
    }


def compute_content_id(artifacts: Mapping[str, pa.Table]) -> str:
    """Compute a deterministic bundle id by hashing the artifact names and contents."""
    digest = hashlib.sha256()
    for name, table in artifacts.items():
        digest.update(name.encode())
        for batch in table.combine_chunks().to_batches():
            digest.update(batch.serialize())
    return digest.hexdigest()


class ArtifactFolder(BundleSource):
    """A folder of bundle artifacts, written by training and read by evaluation and scoring."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._written: set[str] = set()
        super().__init__(spark, self.path.rpartition("/")[2])

    def save(self, bundle: Bundle, name: str | None = None) -> None:
        """Write all artifacts of a bundle, overwriting existing ones."""
        model_artifacts = {
            model_name: model.to_table() for model_name, model in bundle.models.items()
        }
        artifacts = (
            build_feature_artifacts(bundle.space)
            | build_label_artifact(bundle.labels)
            | model_artifacts
        )
        staging = self.draft()
        staging.write(artifacts, ArtifactStamp(bundle.digest(), name=name))
        self.publish(staging)

    def draft(self) -> ArtifactFolder:
        """Return a staging folder for a new bundle, or this folder if it has no committed model."""
        if self._marker().read_json():
            self._copy_draft()
        has_models = any(self.stamp_of(model) for model in MODELS)
        return ArtifactFolder(self.spark, f"{self.path}/draft") if has_models else self

    def publish(self, staging: ArtifactFolder) -> None:
        """Publish a fully staged bundle, then delete the staged artifacts written by this run."""
        if staging is not self:
            self._marker().write_json(True)
            self._copy_draft()
            for name in staging._written:
                SharedPath(self.spark, f"{staging.path}/{name}").remove()

    def save_features(self, feature_space: FeatureSpace) -> ArtifactStamp:
        """Write any feature artifacts not yet committed, and return the stamp for their models."""
        artifacts = build_feature_artifacts(feature_space)
        stamp = ArtifactStamp(compute_content_id(artifacts))
        committed = self.finished_artifacts(stamp.bundle_id)
        self.write(
            {name: table for name, table in artifacts.items() if name not in committed},
            stamp,
        )
        return stamp

    def write(self, artifacts: Mapping[str, pa.Table], stamp: ArtifactStamp) -> None:
        """Write artifacts, overwriting any with the same names, and commit them in order."""
        dfs = {
            name: self.spark.createDataFrame(table, SCHEMAS[name])
            for name, table in artifacts.items()
        }
        self._write_frames(dfs, dict.fromkeys(dfs, stamp))

    def stamp_of(self, name: str) -> ArtifactStamp | None:
        """Return an artifact's stamp, or None if the artifact is missing or partially written."""
        metadata = SharedPath(
            self.spark, f"{self._current()}/{name}/{_STAMP_FILE}"
        ).read_json()
        return ArtifactStamp(**metadata) if metadata else None

    def finished_artifacts(self, bundle_id: str) -> dict[str, int]:
        """Map each committed artifact of a bundle to the run that wrote it."""
        stamps = {name: self.stamp_of(name) for name in SCHEMAS}
        return {
            name: s.run for name, s in stamps.items() if s and s.bundle_id == bundle_id
        }

    def read(self, name: str) -> DataFrame:
        """Read an artifact, which must be committed and have the same bundle id as the layout."""
        artifact_stamp = self._finished(name)
        layout_stamp = self._finished("layout")
        if artifact_stamp.bundle_id != layout_stamp.bundle_id:
            raise BundleError(
                f"artifact {name} in {self.path} belongs to another bundle"
            )
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._current()}/{name}"
        )

    def terms(self) -> DataFrame:
        return union_all(
            self.read(f"{field}_vocab")
            .join(self.read(f"{field}_idf"), "idx")
            .select(lit(field).alias("field"), "term", "idx", "idf")
            for field in FIELDS
        )

    def models(self, names: Sequence[str] = MODELS) -> DataFrame:
        return union_all(
            self.read(name).select(lit(name).alias("model"), "*") for name in names
        )

    def labels(self) -> tuple[str, ...]:
        labels_table = collect_measured(self.read("labels"), "the labels")
        return tuple(labels_table.sort_by("class_idx")["label"].to_pylist())

    def rules(self) -> TextRules:
        layout = self.read("layout").first()
        return TextRules(
            frozenset(layout.stop_words), layout.stemmer, layout.token_pattern
        )

    def inventory(self) -> DataFrame:
        """List each artifact's run number, entry count and, for IDF and naive Bayes, value sum."""
        entry_counts = {
            "layout": F.sum("n_terms"),
            **dict.fromkeys(MODELS, F.max(size("weights"))),
        }
        totals = {f"{field}_idf": coalesce(F.sum("idf"), lit(0.0)) for field in FIELDS}
        totals["nb"] = F.sum(aggregate("weights", lit(0.0), lambda acc, w: acc + w))
        return union_all(
            self.read(name).agg(
                lit(name).alias("artifact"),
                lit(self._finished(name).run).alias("written_by"),
                entry_counts.get(name, count("*")).cast("bigint").alias("n_entries"),
                totals.get(name, lit(None)).cast("double").alias("total"),
            )
            for name in SCHEMAS
        )

    def _marker(self) -> SharedPath:
        """Return the path of the marker file that contains true while a publish is in progress."""
        return SharedPath(self.spark, f"{self.path}/draft/_publishing.json")

    def _current(self) -> str:
        return f"{self.path}/draft" if self._marker().read_json() else self.path

    def _copy_draft(self) -> None:
        names = self.finished_artifacts(self._finished("layout").bundle_id)
        self._write_frames(
            {n: self.read(n) for n in names}, {n: self._finished(n) for n in names}
        )
        self._marker().write_json(False)

    def _write_frames(
        self, dfs: Mapping[str, DataFrame], stamps: Mapping[str, ArtifactStamp]
    ) -> None:
        write_actions = [
            partial(
                df.coalesce(1).write.parquet, f"{self.path}/{name}", mode="overwrite"
            )
            for name, df in dfs.items()
        ]
        run_in_parallel(self.spark, write_actions)
        for name, stamp in stamps.items():
            SharedPath(self.spark, f"{self.path}/{name}/{_STAMP_FILE}").write_json(
                asdict(stamp)
            )
            self._written.add(name)

    def _finished(self, name: str) -> ArtifactStamp:
        stamp = self.stamp_of(name)
        if stamp is None:
            raise BundleError(
                f"artifact {name} is missing from {self.path} or half written"
            )
        return stamp


def open_bundle_source(
    spark: SparkSession, location: str, name: str | None = None
) -> BundleSource:
    """Open the artifact folder at ``location``, or the registry bundle ``name`` if given."""
    if name is None:
        return ArtifactFolder(spark, location)
    return RegistryBundle(Tables(spark, location), name)
