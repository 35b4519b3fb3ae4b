"""Training data preparation: label indexing, folds, the feature space and per-class term counts.

A single pass over the text computes the vocabularies, IDF and naive Bayes statistics for all
folds. Iterative models need a second pass, whose vectors are partitioned by fold and reused.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    nullif,
    size,
    unwrap_udt,
    when,
    xxhash64,
)

from tonemill.bundle import FeatureSpace
from tonemill.errors import UsageError
from tonemill.functions.decisions import label_to_index
from tonemill.functions.vectors import feature_vector, vector_entries
from tonemill.operators.vocabulary import count_terms, select_vocabulary, with_idf
from tonemill.runtime import (
    MemoryBudget,
    get_cache_capacity,
    collect_at_most,
    require_broadcastable,
    scratch_folder,
    write_and_reload,
    union_all,
)
from tonemill.settings import FIELDS, MAX_BROADCAST_BYTES, NO_CLASS, FeatureSettings
from tonemill.sources.files import SharedPath

# Each running fit caches its own copy of the rows: an index and a value per entry, an offset and a
# label per row. Fits run concurrently as long as their copies stay within a fraction of the cache.
_CACHED_BYTES_PER_ENTRY = 12
_FIT_CACHE_FRACTION = 0.75
_BYTES_PER_LABEL = 1024


@dataclass(frozen=True, eq=False)
class Corpus:
    """Reviews with label_idx and fold columns, plus row counts by fold and class.

    Models are fitted on reviews that have both a class and a fold. Other reviews only contribute
    to the vocabularies and IDF. ``checksum`` is independent of row order and file layout.
    """

    reviews: DataFrame
    labels: tuple[str, ...]
    n_reviews: int
    n_rows: np.ndarray
    checksum: int = 0

    def labelled(self) -> DataFrame:
        return self.reviews.where(
            (col("label_idx") != NO_CLASS) & col("fold").isNotNull()
        )


def index_corpus(
    reviews: DataFrame,
    fold: Column | None = None,
    n_folds: int = 1,
    labels: Sequence[str] | None = None,
    checksum_of: Sequence[str] = (),
) -> Corpus:
    """Index labels by frequency, or in ``labels`` order, and count rows by fold and class.

    ``fold`` ranges from 0 to ``n_folds`` - 1 and is null for reviews excluded from training. The
    same scan computes a checksum by summing the row hashes of the ``checksum_of`` columns.
    """
    with_fold = reviews.withColumn("fold", lit(0) if fold is None else fold)
    fold_counts = array(*(count_if(col("fold") == i) for i in range(n_folds)))
    is_known_label = col("label").cast("string").isin(*labels) if labels else lit(True)
    row_hash = xxhash64(lit(0), *checksum_of).cast("decimal(20,0)")
    stats_df = with_fold.groupBy(
        when(is_known_label, col("label").cast("string")).alias("label")
    ).agg(
        count("*").alias("n_rows"),
        fold_counts.alias("by_fold"),
        F.sum(row_hash).alias("checksum"),
    )
    stats = collect_at_most(
        stats_df, MAX_BROADCAST_BYTES // _BYTES_PER_LABEL, "distinct labels"
    )
    stats = stats.sort_by([("n_rows", "descending"), ("label", "ascending")])
    counts_by_label = dict(
        zip(stats["label"].to_pylist(), stats["by_fold"].to_pylist())
    )
    label_order = tuple(
        labels or (label for label in counts_by_label if label is not None)
    )
    n_rows = np.array(
        [counts_by_label.get(label, [0] * n_folds) for label in label_order], np.int64
    )
    return Corpus(
        with_fold.withColumn("label_idx", label_to_index(col("label"), label_order)),
        label_order,
        sum(stats["n_rows"].to_pylist()),
        n_rows.reshape(len(label_order), n_folds).T,
        sum(map(int, stats["checksum"].to_pylist())),
    )


class TrainingSet:
    """A corpus and its feature space, with intermediate results shared by concurrent fits."""

    def __init__(
        self, corpus: Corpus, space: FeatureSpace, mass: np.ndarray | None = None
    ):
        self.corpus = corpus
        self.space = space
        self.labels = corpus.labels
        self.spark = corpus.reviews.sparkSession
        self.all_folds = list(range(len(corpus.n_rows)))
        self.fit_memory = MemoryBudget(
            int(get_cache_capacity(self.spark) * _FIT_CACHE_FRACTION)
        )
        self._mass = mass
        self._stored_vectors: DataFrame | None = None
        self._entries_per_row = 0.0
        self._folder = ""
        self._lock = threading.Lock()

    def classes_in(self, folds: Sequence[int]) -> list[int]:
        """Return the class indices present in the given folds, or raise if there are none."""
        classes = np.flatnonzero(self.corpus.n_rows[list(folds)].sum(axis=0)).tolist()
        if not classes:
            raise UsageError("there are no labelled reviews to fit a model on")
        return classes

    def vectors(self) -> DataFrame:
        """Return label_idx, fold and features of the labelled reviews, for single-pass use."""
        if self._stored_vectors is not None:
            return self._stored_vectors
        features = feature_vector(self.space).alias("features")
        return self.corpus.labelled().select("label_idx", "fold", features)

    def stored_vectors(self) -> DataFrame:
        """Materialise ``vectors`` once, partitioned by fold so each fit reads only its own folds.

        Each file is sorted by number of vector entries. Fits iterate over every vector hundreds of
        times, and the CPU runs these short loops faster when consecutive lengths match.
        """
        with self._lock:
            if self._stored_vectors is None:
                self._folder = scratch_folder(self.spark, "vectors")
                observation = Observation()
                n_entries = size(unwrap_udt("features")["indices"])
                vectors = self.vectors().observe(
                    observation, avg(n_entries).alias("mean")
                )
                sorted_df = vectors.sortWithinPartitions("fold", n_entries)
                self._stored_vectors = write_and_reload(
                    sorted_df, f"{self._folder}/rows", ["fold"]
                )
                self._entries_per_row = observation.get["mean"] or 0.0
            return self._stored_vectors

    def stored_bytes(self, folds: Sequence[int]) -> int:
        """Return the on-disk size in bytes of the vectors in the given folds."""
        self.stored_vectors()
        paths = (
            SharedPath(self.spark, f"{self._folder}/rows/fold={fold}") for fold in folds
        )
        return sum(path.n_bytes() for path in paths if path.exists())

    def cached_bytes(self, folds: Sequence[int]) -> int:
        """Estimate the cache memory in bytes used while fitting on the given folds."""
        self.stored_vectors()
        n_rows = self.corpus.n_rows[list(folds)].sum()
        return math.ceil(n_rows * (self._entries_per_row + 1) * _CACHED_BYTES_PER_ENTRY)

    def close(self) -> None:
        """Delete the stored vectors without waiting for the application to exit."""
        with self._lock:
            if self._stored_vectors is not None:
                SharedPath(self.spark, self._folder).remove()
                self._stored_vectors = None

    def mass(self) -> np.ndarray:
        """Return feature values summed by fold, class and feature."""
        with self._lock:
            if self._mass is None:
                self._mass = self._sum_vectors()
            return self._mass

    def _sum_vectors(self) -> np.ndarray:
        shape = _validate_sums_shape(self.corpus, self.space.n_features)
        keys = ["fold", "label_idx", "feature"]
        entries = self.vectors().select(
            "fold", "label_idx", inline(vector_entries("features"))
        )
        sums = entries.groupBy(keys).agg(F.sum("value").alias("mass")).toArrow()
        dense_sums = np.zeros(shape)
        dense_sums[tuple(sums[key].to_numpy() for key in keys)] = sums[
            "mass"
        ].to_numpy()
        return dense_sums


def fit_features(corpus: Corpus, settings: FeatureSettings) -> TrainingSet:
    """Fit vocabularies and IDF on all reviews in a corpus."""
    return fit_feature_variants(corpus, [settings])[0]


def fit_feature_variants(
    corpus: Corpus, variants: Sequence[FeatureSettings]
) -> list[TrainingSet]:
    """Fit features for several settings, counting terms only once per set of text rules.

    Collects at most ``vocab_size`` rows per field and ranking to the driver, after a size check.
    """
    max_vocab_size = max(variant.vocab_size for variant in variants)
    _validate_sums_shape(corpus, len(FIELDS) * max_vocab_size)
    label_idx = nullif(col("label_idx"), lit(NO_CLASS))
    fold_class_idx = col("fold") * len(corpus.labels) + label_idx
    counts = {
        rules: count_terms(corpus.reviews, rules, fold_class_idx, corpus.n_rows.size)
        for rules in {variant.rules for variant in variants}
    }
    # A smaller vocabulary is a prefix of a larger one, so different sizes can share one ranking.
    variant_rankings = [
        FeatureSettings(v.rules, max_vocab_size, v.min_docs) for v in variants
    ]
    rankings = list(dict.fromkeys(variant_rankings))
    ranked_terms = union_all(
        select_vocabulary(counts[ranking.rules], ranking).withColumn("ranking", lit(i))
        for i, ranking in enumerate(rankings)
    )
    table = with_idf(ranked_terms, corpus.n_reviews).drop("group_doc_counts").toArrow()
    return [
        _build_training_set(
            corpus,
            variant,
            table.filter(pc.field("ranking") == rankings.index(ranking)),
        )
        for variant, ranking in zip(variants, variant_rankings)
    ]


def _validate_sums_shape(corpus: Corpus, n_features: int) -> tuple[int, ...]:
    """Return the (folds, classes, features) shape, or raise if the array won't fit in memory."""
    shape = (*corpus.n_rows.shape, n_features)
    description = "{} folds of {:,} distinct labels and {:,} features".format(*shape)
    require_broadcastable(math.prod(shape) * np.float64().nbytes, description)
    return shape


def _build_training_set(
    corpus: Corpus, settings: FeatureSettings, ranked_terms: pa.Table
) -> TrainingSet:
    in_vocab = (pc.field("idx") < settings.vocab_size) & pc.field("field").isin(
        settings.fields
    )
    vocabulary = FeatureSpace.in_feature_order(ranked_terms.filter(in_vocab))
    space = FeatureSpace.from_table(vocabulary, settings.rules)
    if not settings.use_idf:
        space = replace(space, idf=np.ones(space.n_features))
    term_counts = pc.list_flatten(vocabulary["group_term_counts"]).to_numpy()
    counts_by_feature = term_counts.reshape(space.n_features, *corpus.n_rows.shape)
    return TrainingSet(corpus, space, np.moveaxis(counts_by_feature, 0, -1) * space.idf)
