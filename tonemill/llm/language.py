"""Language identification using error-correcting output codes.

Each language has a codeword. For each bit, a linear classifier over character n-grams separates
the languages with that bit set from the rest. A text is assigned the codeword with the lowest loss,
weighting each bit by its classifier's reliability for that language (Escalera, Pujol and
Radeva, "On the Decoding Process in Ternary Error-Correcting Output Codes", 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tonemill.functions.arrow import shared
from tonemill.llm.arrays import sizes_to_offsets, owners, concat_ranges, reduce_rows
from tonemill.llm.frames import map_text_batches, returning_memory, with_struct_fields
from tonemill.llm.learning import Examples, SampleLimit, sample_examples, sigmoid
from tonemill.llm.subwords import NgramHasher, Windows
from tonemill.llm.words import slice_texts_by_size

UNDETERMINED = "und"
_SNIPPET_BATCH_SIZE = 256
_UNLIMITED_LENGTH = 1 << 40


@dataclass(frozen=True)
class LanguageSettings:
    """N-gram feature and training settings for the classifiers.

    Training uses snippets of ``snippet_words`` words so that the model also handles short texts. A
    text is ambiguous if its two best codewords differ in loss by less than ``min_lead``.
    """

    sample: SampleLimit = SampleLimit(max_documents=4_000, max_bytes=8 << 20)
    grams: NgramHasher = NgramHasher(shortest=1, longest=4, bucket_bits=17)
    snippet_words: int = 8
    steps_per_language: int = 25
    min_lead: float = 0.5
    seed: int = 0


def codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language; any two differ in at least half of their bits.

    Uses an exhaustive code for up to five languages, and rows of a Hadamard matrix otherwise.
    """
    languages = np.arange(n_languages)
    if n_languages <= 5:
        masks = 1 << languages
        splits = np.arange(1, 2 ** max(1, n_languages - 1))
    else:
        masks = languages
        splits = np.arange(1, 2 ** (n_languages - 1).bit_length())
    return 1.0 - 2 * (np.bitwise_count(masks[:, None] & splits) % 2)


@dataclass(frozen=True)
class LanguageModel:
    """The code matrix, weights per bit and n-gram bucket, and bit reliabilities per language."""

    settings: LanguageSettings
    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def fit(
        cls, examples: Examples, settings: LanguageSettings = LanguageSettings()
    ) -> LanguageModel:
        """Train the classifiers with AdaGrad on the logistic loss, sampling languages uniformly.

        Each snippet is scored before the weight update (progressive validation), and the results
        give the reliability weights in ``trust``.
        """
        names, doc_labels = np.unique(examples.labels.astype(str), return_inverse=True)
        code = codewords(len(names))
        n_buckets = settings.grams.n_buckets
        weights, grad_sq_sum = np.zeros((2, code.shape[1], n_buckets), np.float32)
        n_correct = np.ones_like(code)

        snippets = Windows.of(examples.texts, settings.snippet_words)
        snippet_labels = doc_labels[owners(np.diff(snippets.bounds))]
        by_language = np.argsort(snippet_labels, kind="stable")
        counts = np.bincount(snippet_labels)
        rng = np.random.default_rng(settings.seed)
        for _ in range(settings.steps_per_language * len(names)):
            labels = rng.integers(len(names), size=_SNIPPET_BATCH_SIZE)
            batch_idx = by_language[
                sizes_to_offsets(counts)[labels] + rng.integers(counts[labels])
            ]
            n_words = np.diff(snippets.cuts)[batch_idx]
            words = snippets.codes[concat_ranges(snippets.cuts[batch_idx], n_words)]
            ngrams = settings.grams.apply(snippets.vocabulary.take(words))
            bounds = ngrams.bounds[sizes_to_offsets(n_words)]
            snippet_idx = owners(np.diff(bounds))
            scale = _scale(np.diff(bounds))
            active_buckets, inverse = np.unique(ngrams.buckets, return_inverse=True)
            for bit, target in enumerate(code[labels].T):
                margins = (
                    target
                    * scale
                    * reduce_rows(np.add, weights[bit, ngrams.buckets], bounds)
                )
                n_correct[:, bit] += np.bincount(labels, margins > 0, len(names))
                neg_grad = np.bincount(
                    inverse, (target * scale * sigmoid(-margins))[snippet_idx]
                )
                grad_sq_sum[bit, active_buckets] += neg_grad**2
                weights[bit, active_buckets] += neg_grad / np.sqrt(
                    grad_sq_sum[bit, active_buckets] + 1
                )

        reliability = n_correct / n_correct.sum(axis=1, keepdims=True)
        return cls(settings, tuple(names.tolist()), code, weights, reliability)

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Compute each bit classifier's margin for each full text."""
        full_texts = Windows.of(texts, _UNLIMITED_LENGTH)
        word_stats = np.empty((len(self.weights) + 1, len(full_texts.vocabulary)))
        for part in slice_texts_by_size(full_texts.vocabulary):
            ngrams = self.settings.grams.apply(full_texts.vocabulary[part])
            word_stats[-1, part], buckets = ngrams.counts, ngrams.buckets.astype(
                np.intp
            )
            for bit, weights in enumerate(self.weights):
                word_stats[bit, part] = reduce_rows(
                    np.add, weights[buckets], ngrams.bounds
                )
        codes = full_texts.codes.astype(np.intp)
        *sums, ngram_counts = (
            reduce_rows(np.add, row[codes], full_texts.cuts) for row in word_stats
        )
        return np.column_stack(sums) * _scale(ngram_counts)[:, None]

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Compute the reliability-weighted logistic loss of each text against each codeword."""
        loss_if_set = np.logaddexp(0, -margins)
        loss_if_clear = np.logaddexp(0, margins)
        is_set = self.code > 0
        return (
            loss_if_set @ (self.trust * is_set).T
            + loss_if_clear @ (self.trust * ~is_set).T
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted language, softmax confidence and ambiguity flag."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        confidence, top_gap = np.zeros((2, len(texts)))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            is_valid = has_letter.to_numpy(zero_copy_only=False)
            losses = self.losses(self.margins(texts)[is_valid]).round(9)
            predictions[is_valid] = np.array(self.languages, object)[
                losses.argmin(axis=1)
            ]
            loss_gaps = np.sort(losses - losses.min(axis=1, keepdims=True), axis=1)
            confidence[is_valid] = 1 / np.exp(-loss_gaps).sum(axis=1)
            top_gap[is_valid] = loss_gaps[:, 1:].min(axis=1, initial=np.inf)
        return pa.StructArray.from_arrays(
            [
                pa.array(predictions, pa.string()),
                confidence,
                top_gap < self.settings.min_lead,
            ],
            ["language", "confidence", "ambiguous"],
        )


def _scale(ngram_counts: np.ndarray) -> np.ndarray:
    """Return the 1/sqrt(n) normalization factor, as noise grows with the square root of length."""
    return np.maximum(1, ngram_counts) ** -0.5


def fit_languages(
    documents: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    label_column: str = "lang",
) -> LanguageModel:
    """Train a model on a sample of the labelled documents, limited by ``settings.sample``."""
    with returning_memory():
        return LanguageModel.fit(
            sample_examples(documents, documents, label_column, settings.sample),
            settings,
        )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``language``, ``confidence`` (0 to 1) and ``ambiguous`` columns.

    Each row is classified independently from its full text, without a shuffle. A text that is null
    or has no letters is ``und`` and ambiguous with confidence 0, as is every text if the model has
    no languages. Ties are broken by language name, in ascending order. The model's size is checked
    before it is broadcast.
    """
    broadcast_model = shared(model)

    def language(texts: pa.Array) -> pa.StructArray:
        return broadcast_model.value.identify(texts)

    return_type = "language string, confidence double, ambiguous boolean"
    return with_struct_fields(
        documents, map_text_batches(language, return_type, "text", max_bytes=4 << 20)
    )
