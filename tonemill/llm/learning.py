"""Shared utilities for corpus classifiers: bounded training data sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tonemill.runtime import collect_at_most, materialise

MAX_CLASSES = 10_000
_SAMPLING_RANGE = 1 << 53


@dataclass(frozen=True)
class SampleLimit:
    """Size limits for a classifier's training sample. Inference still runs on all text."""

    max_documents: int
    max_bytes: int


@dataclass(frozen=True)
class Examples:
    """Untruncated texts and their labels, in a deterministic order derived from their ids."""

    texts: pa.Array
    labels: np.ndarray


def sample_examples(
    documents: DataFrame, labels: DataFrame, label_column: str, limit: SampleLimit
) -> Examples:
    """Return a deterministic stratified sample, splitting the limit equally across classes.

    Ids are sampled from the labels alone, so the corpus is scanned once and never shuffled. Rows
    with a null id or label are dropped, and null text is treated as empty. Texts are deduplicated
    per label so that a frequently repeated text cannot dominate training.
    """
    valid_labels = labels.select("doc_id", col(label_column).alias("label")).dropna()
    class_counts = collect_at_most(
        valid_labels.groupBy("label").count(), MAX_CLASSES, "classes"
    )
    if not class_counts.num_rows:
        return Examples(pa.array([], pa.string()), np.array([]))

    # Ordering by each row's expected rank within its class interleaves the classes.
    rank = (
        pmod(xxhash64("doc_id"), lit(_SAMPLING_RANGE)) / _SAMPLING_RANGE * col("count")
    )
    sampled_ids = (
        valid_labels.join(
            broadcast(documents.sparkSession.createDataFrame(class_counts)), "label"
        )
        .select("doc_id", "label", rank.alias("place"))
        .where(col("place") < limit.max_documents / class_counts.num_rows)
        .orderBy("place", "doc_id", "label")
        .limit(limit.max_documents)
    )
    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    sample = materialise(
        texts.join(broadcast(sampled_ids), "doc_id")
        .where(octet_length("text") <= limit.max_bytes // 4)
        .groupBy("text", "label")
        .agg(F.min("place").alias("place")),
        "examples",
    )

    lengths = (
        sample.select("place", octet_length("text").alias("n"))
        .toArrow()
        .sort_by("place")
    )
    excess_ranks = lengths["place"].to_numpy()[
        np.cumsum(lengths["n"].to_numpy()) > limit.max_bytes
    ]
    selected = sample.where(
        col("place") < float(excess_ranks.min(initial=np.inf))
    ).toArrow()
    ordered = selected.sort_by(
        [(name, "ascending") for name in ("place", "label", "text")]
    )
    return Examples(ordered["text"].combine_chunks(), ordered["label"].to_numpy())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser with decoupled weight decay (AdamW). Updates the parameters in place."""

    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, decay: float = 0.0
    ):
        self._parameters = parameters
        self._rate = rate
        self._decay = decay
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for param, first_moment, second_moment, gradient in zip(
            self._parameters, self._means, self._squares, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param *= 1 - self._rate * self._decay
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
