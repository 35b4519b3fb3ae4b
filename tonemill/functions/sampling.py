"""Deterministic sampling, train/holdout splits and fold assignment.

Random draws hash the row key instead of using a random number generator, so results are independent
of row order and partitioning, and are stable across task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, pmod, shiftrightunsigned, when, xxhash64

from tonemill.settings import SEED

TRAIN = "train"
HOLDOUT = "holdout"


def _uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Hash a key to a uniform value in [0, 1). Different salts give independent draws."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), key), 11) / float(2**53)


def split_part(
    key: Column | str, train_fraction: float = 0.8, seed: int = SEED
) -> Column:
    """Assign a row to 'train' with probability ``train_fraction``, otherwise to 'holdout'."""
    return when(_uniform(key, seed, "split") < train_fraction, TRAIN).otherwise(HOLDOUT)


def random_fold(key: Column | str, n_folds: int = 3, seed: int = SEED) -> Column:
    """Assign a fold from 0 to ``n_folds`` - 1 with uniform probability."""
    return floor(_uniform(key, seed, "fold") * n_folds).cast("int")


def round_robin_fold(key: Column | str, n_folds: int = 3) -> Column:
    """Assign folds round-robin, using an integer key modulo ``n_folds``."""
    return pmod(key, lit(n_folds)).cast("int")


def is_sampled(key: Column | str, fraction: float, seed: int = SEED) -> Column:
    """Return true with probability ``fraction``."""
    return _uniform(key, seed, "sample") < fraction
