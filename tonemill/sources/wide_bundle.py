"""A bundle with no vocabulary size limit, stored in the wide_terms and wide_models tables."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tonemill.errors import BundleError
from tonemill.runtime import collect_measured
from tonemill.settings import MODELS, TextRules
from tonemill.sources.tables import Tables


@dataclass(frozen=True)
class WideBundle:
    """Distributed weights (one row per term), with intercepts, labels and rules on the driver."""

    weights: DataFrame
    intercepts: dict[str, list[float]]
    labels: tuple[str, ...]
    rules: TextRules

    @classmethod
    def read(cls, tables: Tables) -> WideBundle:
        """Read the wide bundle. Fails unless all models have the same classes, indexed from 0."""
        rows = collect_measured(tables.read("wide_models"), "intercepts").sort_by(
            "class_idx"
        )
        models = {
            name: rows.filter(pc.field("model") == name).to_pydict() for name in MODELS
        }
        labels = max((model["label"] for model in models.values()), key=len)
        for name, model in models.items():
            classes = list(zip(model["class_idx"], model["label"]))
            if not classes or classes != list(enumerate(labels)):
                raise BundleError(
                    f"model {name} of the wide bundle lacks the classes {labels}"
                )
        return cls(
            tables.read("wide_terms").drop("feature_id"),
            {name: model["intercept"] for name, model in models.items()},
            tuple(labels),
            tables.text_rules(),
        )
