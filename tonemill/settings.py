"""Names, defaults and size limits shared by the whole library."""

from __future__ import annotations

from dataclasses import dataclass

from tonemill.errors import UsageError

# The text fields of a review, in feature index order.
FIELDS = ("title", "review")

# The three classifiers, in voting order: ties are broken in favour of the earlier one.
MODELS = ("nb", "lr", "svm")
ENSEMBLE = "ensemble"
REPORT_NAMES = {
    "nb": "NaiveBayes",
    "lr": "LogisticRegression",
    "svm": "SVM",
    ENSEMBLE: "Ensemble",
}

NEGATIVE_LABEL = "1"
POSITIVE_LABEL = "2"
POLARITY_LABELS = (NEGATIVE_LABEL, POSITIVE_LABEL)

# Sentinel class index for a null or unknown label, or an ensemble prediction with no votes.
NO_CLASS = -1

SEED = 42

# Token patterns for lower-cased text. These are Java regexes, in which \w matches ASCII only.
ASCII_WORD = r"\w+"
UNICODE_WORD = r"[\p{L}\p{M}\p{Nd}_]+"

STEMMERS = ("porter", "extended", "none")

# Size limits for collected and broadcast data. None of them depends on the number of reviews.
MAX_STOP_WORDS = 100_000
MAX_BROADCAST_BYTES = 512 * 2**20
MAX_JOIN_BROADCAST_BYTES = 32 * 2**20


@dataclass(frozen=True)
class TextRules:
    """Text preprocessing settings. A bundle stores the rules it was trained with."""

    stop_words: frozenset[str] = frozenset()
    stemmer: str = "porter"
    token_pattern: str = ASCII_WORD

    def __post_init__(self) -> None:
        if self.stemmer not in STEMMERS:
            raise UsageError(
                f"unknown stemmer {self.stemmer!r}; choose from {STEMMERS}"
            )
        object.__setattr__(
            self, "stop_words", frozenset(map(str.lower, self.stop_words))
        )


@dataclass(frozen=True)
class FeatureSettings:
    """Vocabulary settings: per field, the most frequent terms in at least ``min_docs`` reviews."""

    rules: TextRules
    vocab_size: int = 30_000
    min_docs: int = 2
    fields: tuple[str, ...] = FIELDS
    use_idf: bool = True
