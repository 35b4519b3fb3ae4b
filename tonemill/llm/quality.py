"""A quality classifier that learns passage-level attention from document-level labels.

A document is a bag of passages. Each passage is encoded, gated attention weights the encodings,
and a logistic unit scores their weighted mean (Ilse, Tomczak and Welling, "Attention-based Deep
Multiple Instance Learning", 2018).
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tonemill.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    owners,
    concat_ranges,
    reduce_rows,
    split_evenly,
)
from tonemill.llm.frames import (
    map_text_batches,
    returning_memory,
    filter_by_annotations,
    with_struct_fields,
)
from tonemill.llm.learning import Adam, Examples, SampleLimit, sample_examples, sigmoid
from tonemill.llm.words import split_words, slice_texts_by_size

# Byte classes. Unlisted bytes (other ASCII symbols and control characters) form one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:",
    b"!?",
    b"\"'()[]-",
    b"|/\\<>{}=_",
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_CLASS_TABLE = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_WORD_LENGTH_BIN_EDGES = (2, 4, 6, 9, 13, 20)
_BAG_BATCH_SIZE = 64


@dataclass(frozen=True)
class QualitySettings:
    """Network architecture and training hyperparameters."""

    sample: SampleLimit = SampleLimit(max_documents=8_000, max_bytes=24 << 20)
    passage_words: int = 64
    hidden_units: int = 24
    attention_units: int = 12
    steps: int = 1_500
    seed: int = 0


class PassageBags(NamedTuple):
    """A feature matrix with one row per passage, and each document's offsets into it."""

    features: np.ndarray
    bounds: np.ndarray

    def take(self, documents: np.ndarray) -> PassageBags:
        sizes = np.diff(self.bounds)[documents]
        return PassageBags(
            self.features[concat_ranges(self.bounds[documents], sizes)],
            sizes_to_offsets(sizes),
        )


def extract_passage_features(texts: pa.Array, passage_words: int) -> PassageBags:
    """Split full texts into passages and compute language-independent features for each.

    The features are the relative frequencies of byte-class bigrams, word lengths, consecutive
    repeated words and words repeated anywhere in the passage, plus the passage length.
    """
    words = split_words(texts)
    passage_offsets, doc_offsets = split_evenly(words.bounds, passage_words)
    sizes = np.diff(passage_offsets)
    passage_idx = owners(sizes)

    def compute_frequencies(
        rows: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(rows * n_bins + bins, minlength=len(sizes) * n_bins)
        counts = counts.reshape(-1, n_bins)
        return counts / np.maximum(1, counts.sum(axis=1, keepdims=True))

    byte_offsets = np.append(words.starts, len(words.data))[passage_offsets]
    byte_offsets[doc_offsets] = words.text_starts
    byte_classes = np.frombuffer(words.data.translate(_BYTE_CLASS_TABLE), np.uint8)
    bigrams = np.roll(byte_classes, 1) * _N_BYTE_CLASSES + byte_classes
    length_bins = np.digitize(words.ends - words.starts, _WORD_LENGTH_BIN_EDGES)
    passage_word_keys = passage_idx << 32 | words.codes
    features = (
        compute_frequencies(owners(np.diff(byte_offsets)), bigrams, _N_BYTE_CLASSES**2),
        compute_frequencies(passage_idx, length_bins, len(_WORD_LENGTH_BIN_EDGES) + 1),
        compute_frequencies(passage_idx, run_start_mask(passage_word_keys), 2),
        compute_frequencies(passage_idx, run_start_mask(np.sort(passage_word_keys)), 2),
        np.column_stack([sizes / passage_words, 1 / (1 + sizes)]),
    )
    return PassageBags(np.sqrt(np.hstack(features), dtype=np.float32), doc_offsets)


class _ForwardPass(NamedTuple):
    """Activations and output scores from one forward pass."""

    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionNetwork(NamedTuple):
    """The weights of the passage encoder, the gated attention and the output unit."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_features: int, settings: QualitySettings, rng: np.random.Generator
    ) -> AttentionNetwork:
        """Initialise a network with uniform attention that scores every input 0.5."""
        n_hidden = settings.hidden_units
        n_attention = settings.attention_units
        encoder = rng.normal(0, n_features**-0.5, (n_features, n_hidden))
        content, gate = rng.normal(0, n_hidden**-0.5, (2, n_hidden, n_attention))
        return cls(
            encoder,
            np.zeros(n_hidden),
            content,
            gate,
            np.zeros(n_attention),
            np.zeros(n_hidden),
            np.zeros(1),
        )

    def forward(self, bags: PassageBags) -> _ForwardPass:
        doc_idx = owners(np.diff(bags.bounds))
        hidden = np.tanh(bags.features @ self.encoder + self.encoder_bias)
        content = np.tanh(hidden @ self.content)
        gate = sigmoid(hidden @ self.gate)
        energy = (content * gate) @ self.attention
        attention = np.exp(
            energy - reduce_rows(np.maximum, energy, bags.bounds)[doc_idx]
        )
        attention /= reduce_rows(np.add, attention, bags.bounds)[doc_idx]
        pooled = reduce_rows(np.add, attention[:, None] * hidden, bags.bounds)
        scores = sigmoid(pooled @ self.output + self.output_bias)
        return _ForwardPass(hidden, content, gate, attention, pooled, scores)

    def gradients(self, bags: PassageBags, labels: np.ndarray) -> AttentionNetwork:
        """Compute the gradient of the documents' mean log loss with respect to every weight."""
        hidden, content, gate, attention, pooled, scores = self.forward(bags)
        doc_idx = owners(np.diff(bags.bounds))
        d_logit = (scores - labels) / len(labels)
        d_passage_logit = d_logit[doc_idx] * attention
        d_energy = d_passage_logit * ((hidden - pooled[doc_idx]) @ self.output)
        d_gated = np.outer(d_energy, self.attention)
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_hidden = (
            np.outer(d_passage_logit, self.output)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_hidden *= 1 - hidden**2
        return AttentionNetwork(
            encoder=bags.features.T @ d_hidden,
            encoder_bias=d_hidden.sum(axis=0),
            content=hidden.T @ d_content,
            gate=hidden.T @ d_gate,
            attention=d_energy @ (content * gate),
            output=d_logit @ pooled,
            output_bias=d_logit.sum(keepdims=True),
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier with a few thousand parameters."""

    network: AttentionNetwork
    passage_words: int

    @classmethod
    def fit(
        cls, examples: Examples, settings: QualitySettings = QualitySettings()
    ) -> QualityModel:
        """Train on texts labelled 1 (good) or 0. Without examples, every score is 0.5."""
        slices = slice_texts_by_size(examples.texts)
        parts = [
            extract_passage_features(examples.texts[s], settings.passage_words)
            for s in slices
        ]
        sizes = np.concatenate([np.diff(part.bounds) for part in parts])
        bags = PassageBags(
            np.concatenate([part.features for part in parts]), sizes_to_offsets(sizes)
        )

        rng = np.random.default_rng(settings.seed)
        network = AttentionNetwork.untrained(bags.features.shape[1], settings, rng)
        optimiser = Adam(network, rate=0.01, decay=0.05)
        for _ in range(settings.steps if len(sizes) else 0):
            batch_idx = rng.integers(len(sizes), size=_BAG_BATCH_SIZE)
            optimiser.step(
                network.gradients(bags.take(batch_idx), examples.labels[batch_idx] == 1)
            )
        return cls(network, settings.passage_words)

    def judge_quality(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's quality score and per-passage attention weights."""
        bags = extract_passage_features(texts, self.passage_words)
        result = self.network.forward(bags)
        attention = pa.ListArray.from_arrays(
            bags.bounds, result.attention.astype(np.float32)
        )
        # Matmul rounding error varies between batches; round so identical texts get the same score.
        scores = result.scores.round(9)
        return pa.StructArray.from_arrays([scores, attention], ["quality", "attention"])


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    label_column: str = "quality",
) -> QualityModel:
    """Train a quality model on a sample of labelled documents, capped by ``settings.sample``."""
    with returning_memory():
        return QualityModel.fit(
            sample_examples(documents, labels, label_column, settings.sample), settings
        )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality`` score from 0 to 1 (good) and ``attention`` weights in passage order.

    Each row is scored independently on its full text, without a shuffle, so duplicate rows get
    equal scores. A null or blank text is treated as one empty passage. Existing ``quality`` and
    ``attention`` columns are replaced.
    """
    output_schema = "quality double, attention array<float>"
    return with_struct_fields(
        documents, map_text_batches(model.judge_quality, output_schema, "text")
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_quality: float
) -> DataFrame:
    """Keep rows that score at least ``min_quality``, leaving their columns unchanged."""
    meets_threshold = col("quality") >= min_quality
    return filter_by_annotations(
        documents, lambda df: score_quality(df, model), meets_threshold
    )
