"""Repeatable pseudo-random draws.

``rand(seed)`` depends on how rows are partitioned.  These draws hash the seed,
a purpose tag and the row's own key instead, so the same row gets the same
draw on every run and under any partitioning.  Rows with equal keys share a
draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT = 1 << 53


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def hash_draw(seed: int, tag: str, *key: str | Column) -> Column:
    """A non-negative 63-bit integer determined by (seed, tag, key)."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(tag), *_cols(key)), F.lit((1 << 63) - 1))


def uniform01(seed: int, tag: str, *key: str | Column) -> Column:
    """A double in [0, 1)."""
    return F.pmod(hash_draw(seed, tag, *key), F.lit(_UNIT)).cast("double") / F.lit(float(_UNIT))


def uniform_index(seed: int, tag: str, n: str | Column | int, *key: str | Column) -> Column:
    """An integer in [0, n), n being a column or a constant."""
    n = F.lit(n) if isinstance(n, int) else (F.col(n) if isinstance(n, str) else n)
    return F.pmod(hash_draw(seed, tag, *key), n.cast("bigint"))


def uniform_int(seed: int, tag: str, lo: int, hi: int, *key: str | Column) -> Column:
    """An integer in [lo, hi], both ends included."""
    return (F.lit(lo) + uniform_index(seed, tag, hi - lo + 1, *key)).cast("int")
