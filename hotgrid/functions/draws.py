"""Repeatable pseudo-random draws keyed by a row id.

Each draw hashes (seed, purpose, id) with xxhash64, so it depends on nothing
but the row: the same seed gives the same draws however the data is
partitioned or retried, unlike ``rand(seed)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT = 2**53


def _hash(key: Column, seed: int, purpose: str) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), key)


def uniform(key: Column | str, seed: int, purpose: str) -> Column:
    """A DOUBLE in [0, 1)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(_hash(key, seed, purpose), F.lit(_UNIT)).cast("double") / F.lit(float(_UNIT))


def index_below(key: Column | str, n: Column | int, seed: int, purpose: str) -> Column:
    """A BIGINT in [0, n)."""
    key = F.col(key) if isinstance(key, str) else key
    n = F.lit(n) if isinstance(n, int) else n
    return F.pmod(_hash(key, seed, purpose), n.cast("bigint"))
