"""Toxicity classifier using averaged subword embeddings and a linear softmax layer.

Each text is represented as a bag of its words' character n-grams, so an unseen misspelling shares
most of its embeddings with the correct spelling, and a stem contributes equally regardless of its
suffix. The embeddings are averaged and classified, and are trained jointly with the softmax layer
(Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017).

Averaging over a long document would dilute a single insult, so texts are split into windows of
roughly one paragraph and assigned the maximum window score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tonemill.functions.arrow import count_pairs, shared
from tonemill.llm.arrays import owners, reduce_rows, slices_within_budget
from tonemill.llm.frames import (
    map_text_batches,
    returning_memory,
    filter_by_annotations,
)
from tonemill.llm.learning import Adam, Examples, SampleLimit, sample_examples, sigmoid
from tonemill.llm.subwords import NgramHasher, Windows
from tonemill.llm.words import slice_texts_by_size

_WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for subword features, embeddings and training.

    An n-gram gets an embedding if it is over ``min_lift`` times as frequent in toxic examples as in
    clean ones, with a log-likelihood ratio of at least ``min_evidence``. All other embeddings are
    zero, which prevents overfitting to individual texts. Each window's average includes
    ``padding_grams`` zero vectors, so one ambiguous word cannot dominate a short text's score.
    """

    sample: SampleLimit = SampleLimit(max_documents=12_000, max_bytes=40 << 20)
    grams: NgramHasher = NgramHasher(shortest=3, longest=7, bucket_bits=22)
    min_lift: float = 2.0
    min_evidence: float = 6.0
    dimensions: int = 8
    window_words: int = 128
    padding_grams: int = 1024
    epochs: int = 150
    penalty: float = 1e-7
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings for the selected n-gram buckets and a two-class (clean, toxic) softmax layer."""

    settings: ToxicitySettings
    buckets: np.ndarray
    embeddings: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, examples: Examples, settings: ToxicitySettings = ToxicitySettings()
    ) -> ToxicityModel:
        """Train on texts labelled 1 (toxic) or 0. With no examples, all texts score as clean."""
        windows = Windows.of(examples.texts, settings.window_words)
        is_toxic = examples.labels == 1
        buckets = _select_toxic_buckets(windows, is_toxic, settings)
        rng = np.random.default_rng(settings.seed)
        model = cls(
            settings,
            buckets,
            embeddings=np.zeros((len(buckets), settings.dimensions)),
            softmax=rng.normal(0, 1, (settings.dimensions, 2)),
            bias=np.array([1.5, -1.5]),
        )
        if len(is_toxic):
            _train(model, windows, is_toxic)
        return model

    def gram_margins(self) -> np.ndarray:
        """Return each embedding's margin: its toxic logit minus its clean logit.

        The logits are linear, so the mean of the margins equals the margin of the mean embedding.
        """
        return self.embeddings @ (self.softmax[:, 1] - self.softmax[:, 0])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text's highest-scoring window."""
        hasher = self.settings.grams
        windows = Windows.of(texts, self.settings.window_words)
        bucket_margins = np.zeros(hasher.n_buckets, np.float32)
        bucket_margins[self.buckets] = self.gram_margins()
        word_margins = np.empty(len(windows.vocabulary))
        for batch in slice_texts_by_size(windows.vocabulary):
            ngrams = hasher.apply(windows.vocabulary[batch])
            word_margins[batch] = reduce_rows(
                np.add, bucket_margins[ngrams.buckets], ngrams.bounds
            )
        window_margins = windows.sums(word_margins) / _compute_bag_sizes(
            windows, self.settings
        )
        max_margins = reduce_rows(np.maximum, window_margins, windows.bounds)
        return sigmoid(max_margins + self.bias[1] - self.bias[0])


def _compute_bag_sizes(windows: Windows, settings: ToxicitySettings) -> np.ndarray:
    """Return the number of vectors averaged per window, including padding, with a minimum of 1."""
    ngram_counts = windows.sums(settings.grams.counts(windows.vocabulary))
    return np.maximum(1, ngram_counts + settings.padding_grams)


def _select_toxic_buckets(
    windows: Windows, is_toxic: np.ndarray, settings: ToxicitySettings
) -> np.ndarray:
    """Select the n-gram buckets overrepresented in toxic texts, counting words once per text."""
    n_words = len(windows.vocabulary)
    hasher = settings.grams
    doc_freqs = np.zeros((n_words, 2), np.float32)
    offsets = windows.cuts[windows.bounds]
    for batch in slices_within_budget(np.diff(offsets), _WORDS_PER_BATCH):
        codes = windows.codes[offsets[batch.start] : offsets[batch.stop]]
        text_idx, word_idx, _ = count_pairs(owners(np.diff(offsets)[batch]), codes)
        np.add.at(
            doc_freqs.reshape(-1),
            word_idx * 2 + is_toxic[batch][text_idx],
            np.float32(1),
        )

    clean, toxic = counts = np.zeros((2, hasher.n_buckets), np.float32)
    for batch in slice_texts_by_size(windows.vocabulary):
        ngrams = hasher.apply(windows.vocabulary[batch])
        for class_counts, class_doc_freqs in zip(counts, doc_freqs[batch].T):
            np.add.at(
                class_counts, ngrams.buckets, np.repeat(class_doc_freqs, ngrams.counts)
            )

    prior = (toxic.sum() + 1) / (counts.sum() + 2)
    candidates = np.flatnonzero(toxic * (1 - prior) > settings.min_lift * prior * clean)
    n_toxic = toxic[candidates].astype(float)
    n_clean = clean[candidates].astype(float)
    llr = n_toxic * np.log(n_toxic / (n_toxic + n_clean) / prior)
    llr += n_clean * np.log(np.maximum(n_clean, 1) / (n_toxic + n_clean) / (1 - prior))
    return candidates[llr >= settings.min_evidence]


def _train(model: ToxicityModel, windows: Windows, is_toxic: np.ndarray) -> None:
    """Minimise text-level log loss, updating the embeddings and softmax layer jointly.

    Each text's gradient is distributed over its windows by a softmax of their margins. The weights
    start out uniform and concentrate on the toxic windows as the embeddings grow.
    """
    settings = model.settings
    n_words = len(windows.vocabulary)
    ngram_word_idx, embedding_idx = _lookup_ngram_embeddings(windows.vocabulary, model)
    # Only words containing an embedded n-gram have a nonzero vector.
    positions = np.flatnonzero(
        (np.bincount(ngram_word_idx, minlength=n_words) > 0)[windows.codes]
    )
    word_idx = windows.codes[positions]
    window_idx = np.searchsorted(windows.cuts, positions, "right") - 1
    bag_sizes = _compute_bag_sizes(windows, settings)
    text_idx = owners(np.diff(windows.bounds))

    signs = np.array([-1.0, 1.0])
    optimiser = Adam((model.embeddings, model.softmax, model.bias), rate=1.0)
    for _ in range(settings.epochs):
        word_margins = np.bincount(
            ngram_word_idx, model.gram_margins()[embedding_idx], n_words
        )
        window_margins = (
            np.bincount(window_idx, word_margins[word_idx], len(text_idx)) / bag_sizes
        )
        max_margins = reduce_rows(np.maximum, window_margins, windows.bounds)
        d_text = (sigmoid(max_margins + model.bias @ signs) - is_toxic) / len(is_toxic)

        weights = np.exp(window_margins - max_margins[text_idx])
        d_window = (
            weights * (d_text / reduce_rows(np.add, weights, windows.bounds))[text_idx]
        )
        d_word = np.bincount(word_idx, (d_window / bag_sizes)[window_idx], n_words)
        d_ngram = np.bincount(embedding_idx, d_word[ngram_word_idx], len(model.buckets))
        optimiser.step(
            (
                np.outer(d_ngram, model.softmax @ signs)
                + settings.penalty * model.embeddings,
                np.outer(d_ngram @ model.embeddings, signs)
                + settings.penalty * model.softmax,
                d_text.sum() * signs,
            )
        )


def _lookup_ngram_embeddings(
    vocabulary: pa.Array, model: ToxicityModel
) -> list[np.ndarray]:
    """Return the word index and embedding row of every n-gram that has an embedding."""
    bucket_to_row = np.full(model.settings.grams.n_buckets, -1, np.int32)
    bucket_to_row[model.buckets] = np.arange(len(model.buckets))
    results = [(np.empty(0, int), np.empty(0, int))]
    for batch in slice_texts_by_size(vocabulary):
        ngrams = model.settings.grams.apply(vocabulary[batch])
        rows = bucket_to_row[ngrams.buckets]
        word_idx = owners(ngrams.counts)[rows >= 0]
        results.append((batch.start + word_idx, rows[rows >= 0]))
    return [np.concatenate(arrays) for arrays in zip(*results)]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on a sample of the labelled documents, limited by ``settings.sample``."""
    with returning_memory():
        return ToxicityModel.fit(
            sample_examples(documents, labels, label_column, settings.sample), settings
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``toxicity`` column with a score between 0 and 1.

    Each row is scored independently on its full text, without a shuffle, so duplicate rows get the
    same score. Null texts and texts with no words get the score of the zero vector. The model holds
    at most one embedding per bucket, and its size is checked before it is broadcast.
    """
    broadcast_model = shared(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    scores = map_text_batches(score_batch, "double", "text", max_bytes=4 << 20)
    return documents.withColumn("toxicity", scores)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows with toxicity below ``threshold``, leaving their columns unchanged."""
    is_clean = col("toxicity") < threshold
    return filter_by_annotations(
        documents, lambda df: score_toxicity(df, model), is_clean
    )
