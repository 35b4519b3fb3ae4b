"""Column expressions that derive predictions, probabilities and labels from class scores."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_remove,
    coalesce,
    exists,
    exp,
    get,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from tonemill.settings import NO_CLASS, POSITIVE_LABEL


def argmax_class(scores: Column, tie_order: Sequence[int] | None = None) -> Column:
    """Return the top-scoring class, breaking ties by ``tie_order`` (default: lowest index)."""
    if not tie_order:
        return (array_position(scores, array_max(scores)) - 1).cast("int")
    max_score = array_max(scores)
    return coalesce(*(when(scores[idx] == max_score, idx) for idx in tie_order))


def class_indices_by_label(labels: Sequence[str]) -> list[int]:
    """Return class indices sorted by label: integers numerically, then other labels as strings."""

    def sort_key(idx: int) -> tuple[float, str]:
        label = labels[idx]
        return (int(label) if re.fullmatch(r"-?[0-9]+", label) else float("inf")), label

    return sorted(range(len(labels)), key=sort_key)


def argmax_with_min_margin(scores: Column, min_margin: float) -> Column:
    """Return the top class if it leads all others by at least ``min_margin``, otherwise null."""
    ranked = sort_array(scores, asc=False)
    meets_margin = coalesce(get(ranked, 0) - get(ranked, 1) >= min_margin, lit(True))
    return when(meets_margin, argmax_class(scores))


def margin(scores: Column) -> Column:
    """Return the class 1 score minus the class 0 score."""
    return scores[1] - scores[0]


def sigmoid(value: Column) -> Column:
    """Convert a margin to the probability of class 1."""
    return 1 / (1 + exp(-value))


def probability(score: Column, scores: Column) -> Column:
    """Return a score's softmax probability. Score differences keep it finite for long texts."""
    return 1 / aggregate(scores, lit(0.0), lambda acc, x: acc + exp(x - score))


def support(votes: Column, candidate: Column) -> Column:
    """Count the votes for ``candidate``."""
    return size(votes) - size(array_remove(votes, candidate))


def majority_vote(votes: Column) -> Column:
    """Return the most frequent vote, or -1 if there are none. Ties go to the earliest vote."""
    vote_counts = transform(votes, lambda vote: support(votes, vote))
    return coalesce(get(votes, argmax_class(vote_counts)), lit(NO_CLASS))


def is_tied(votes: Column, winner: Column) -> Column:
    """Check whether another class has as many votes as the winner."""
    winner_count = support(votes, winner)
    return exists(
        votes, lambda vote: (vote != winner) & (support(votes, vote) == winner_count)
    )


def _label_array(labels: Sequence[str]) -> Column:
    return lit(list(labels)).cast("array<string>")


def label_to_index(label: Column, labels: Sequence[str]) -> Column:
    """Return a label's index in ``labels`` by exact string match, or -1 if null or unknown."""
    idx = array_position(_label_array(labels), label.cast("string")) - 1
    return coalesce(idx.cast("int"), lit(NO_CLASS))


def index_to_label(class_idx: Column | str, labels: Sequence[str]) -> Column:
    """Return the label for a class index, or null for -1."""
    return get(_label_array(labels), class_idx)


def sentiment(label: Column) -> Column:
    """Return Positive or Negative based on the label, as class indices differ between bundles."""
    return when(label == POSITIVE_LABEL, "Positive").when(label.isNotNull(), "Negative")
