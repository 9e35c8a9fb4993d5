"""Deterministic pseudo-random values, generated by hashing a seed and a row key.

Unlike ``rand()``, they don't depend on row order or partitioning, so reruns and retried tasks
produce the same values. Values generated with different salts are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_DOUBLE_BITS = 53


def random_bits(key: str | Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    key_col = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key_col.cast("bigint"))


def random_index(
    key: str, salt: str, size: int | Column, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniformly distributed integer in ``[0, size)``."""
    return F.pmod(random_bits(key, salt, seed), F.lit(size))


def random_fraction(key: str | Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    bits = F.shiftrightunsigned(random_bits(key, salt, seed), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)
