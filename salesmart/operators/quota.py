"""Capping each customer's accepted orders at a quota."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.aggregates import top_k_per_group


def cap_per_key(candidates: DataFrame, allowance: DataFrame, key: str, order_cols: Sequence[Column],
                max_allowance: int) -> DataFrame:
    """Keep each key's first ``allowance`` candidates in ``order_cols`` order.

    ``allowance`` has ``key`` and ``remaining`` (orders still allowed); keys
    missing from it accept nothing.  No key keeps more than
    ``max_allowance`` rows, so candidates are first cut to each key's top
    ``max_allowance`` with the two-stage salted ranking of
    :func:`top_k_per_group` (a very active customer is spread over many
    tasks); only those few rows per key meet the allowance table.
    """
    if max_allowance <= 0:
        return candidates.limit(0)
    top = top_k_per_group(candidates, [key], order_cols, max_allowance, rank_col="_rank")
    allowed = allowance.select(key, "remaining").where(F.col("remaining") > 0)
    return (top.join(allowed, key).where(F.col("_rank") <= F.col("remaining"))
            .drop("_rank", "remaining"))
