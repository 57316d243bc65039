"""Value mappings used by the customer and order jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Province (as stored in customers.region) to sales region.  Exact text: any
# other spelling, and a missing province, falls to DEFAULT_SALES_REGION.
PROVINCE_SALES_REGIONS = {
    "Нижегородская обл": "North",
    "Рязанская обл": "West",
    "респ Татарстан": "South",
}
DEFAULT_SALES_REGION = "East"

# The four sales regions.
SALES_REGIONS = ("North", "South", "East", "West")

# Inclusive upper bounds of activity tiers 0..3 on a 0-100 score; above the
# last bound is tier 4.
ACTIVITY_TIER_BOUNDS = (10, 30, 80, 97)

# A customer's lifetime order quota is category times this.
ORDERS_PER_CATEGORY = 5


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(c: str | Column, mapping: Mapping[str, str], default: str) -> Column:
    """Exact-text lookup with a default for unknown and null values."""
    c = _col(c)
    expr = None
    for key, value in mapping.items():
        expr = F.when(c == F.lit(key), F.lit(value)) if expr is None else expr.when(c == F.lit(key), F.lit(value))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def sales_region_of(province: str | Column) -> Column:
    return recode(province, PROVINCE_SALES_REGIONS, DEFAULT_SALES_REGION)


def bucketize(c: str | Column, upper_bounds: Sequence[int] = ACTIVITY_TIER_BOUNDS) -> Column:
    """Index of the first inclusive upper bound that holds ``c``; null stays null."""
    c = _col(c)
    expr = None
    for i, bound in enumerate(upper_bounds):
        expr = F.when(c <= bound, F.lit(i)) if expr is None else expr.when(c <= bound, F.lit(i))
    return expr.when(c.isNotNull(), F.lit(len(upper_bounds)))


def quota_of(category: str | Column, per_category: int = ORDERS_PER_CATEGORY) -> Column:
    return _col(category) * F.lit(per_category)
