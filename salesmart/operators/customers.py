"""Customer operators: quotas, eligibility, age and consistency checks, growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.codes import ORDERS_PER_CATEGORY, quota_of


def order_counts(orders: DataFrame, key: str = "customer_id") -> DataFrame:
    """``customer_id, orders_count`` with a map-side partial count (skew safe)."""
    return (orders.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("customer_id"))
            .agg(F.count(F.lit(1)).alias("orders_count")))


def combine_counts(*counts: DataFrame) -> DataFrame:
    """Sum several ``customer_id, orders_count`` tables."""
    merged = counts[0]
    for c in counts[1:]:
        merged = merged.unionByName(c)
    return merged.groupBy("customer_id").agg(F.sum("orders_count").alias("orders_count"))


def eligible_customers(customers: DataFrame, counts: DataFrame,
                       per_category: int = ORDERS_PER_CATEGORY) -> DataFrame:
    """Customers with fewer lifetime orders than ``category * per_category``.

    Customers without orders count 0; category 0 and a null category never
    qualify.  Orders are counted before the join.
    """
    joined = customers.select(F.col("id").alias("customer_id"), "region", "category").join(
        counts, "customer_id", "left")
    n = F.coalesce(F.col("orders_count"), F.lit(0)).cast("bigint")
    return (joined.select("customer_id", "region", "category", n.alias("orders_count"))
            .where(F.col("orders_count") < quota_of("category", per_category)))


def quota_violations(customers: DataFrame, counts: DataFrame,
                     per_category: int = ORDERS_PER_CATEGORY) -> DataFrame:
    """Customers whose order count exceeds ``category * per_category``."""
    quota = quota_of("category", per_category).cast("int")
    return (customers.where(F.col("category").isNotNull())
            .select(F.col("id").alias("customer_id"), "category", quota.alias("quota"))
            .join(counts, "customer_id")
            .where(F.col("orders_count") > F.col("quota"))
            .select("customer_id", "category", "quota", F.col("orders_count").cast("bigint")))


def adult_filter(df: DataFrame, birth_col: str = "birthdate", at_col: str = "registered_at",
                 min_years: int = 18, max_years: int = 87) -> DataFrame:
    """Rows aged ``min_years`` to ``max_years`` (exact birthdays) on the date of ``at_col``.

    Adding years to 29 February gives 28 February.  Null dates drop out.
    """
    at = F.to_date(F.col(at_col))
    birth = F.col(birth_col)
    return df.where((F.add_months(birth, 12 * min_years) <= at) & (F.add_months(birth, 12 * max_years) >= at))


def name_sex_check(customers: DataFrame, name_parts: DataFrame,
                   parts: Sequence[tuple[str, str]] = (("first_name", "first"),
                                                       ("second_name", "family"),
                                                       ("surname", "patronymic"))) -> DataFrame:
    """Per customer: ``unknown_parts`` (given but not listed) and ``sexes`` among found parts.

    Exact text lookup; a name listed for both sexes counts both.  The name
    lookup is a small dimension joined on (kind, name).
    """
    exploded = customers.select("id", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(col).alias("name")) for col, kind in parts
    ]))).where(F.col("name").isNotNull())
    lookup = name_parts.select("kind", "name", "sex").distinct()
    # An unknown part matches no lookup row and keeps one row with a null sex;
    # a known part yields one row per sex it is listed with.
    matched = exploded.join(lookup, ["kind", "name"], "left")
    return matched.groupBy("id").agg(
        F.count_if(F.col("sex").isNull()).cast("int").alias("unknown_parts"),
        F.countDistinct("sex").cast("int").alias("sexes"))


def address_check(customers: DataFrame, cities: DataFrame, addresses: DataFrame) -> DataFrame:
    """``id, problem``: 'city_not_in_province' or 'address_not_in_city' (exact text)."""
    known_cities = cities.select("province", "city").distinct().withColumn("_city_ok", F.lit(True))
    known_addr = addresses.select("province", "city", "address").distinct().withColumn("_addr_ok", F.lit(True))
    c = (customers.where(F.col("region").isNotNull() & F.col("city").isNotNull())
         .select("id", F.col("region").alias("province"), "city", "address"))
    joined = (c.join(known_cities, ["province", "city"], "left")
              .join(known_addr, ["province", "city", "address"], "left"))
    problem = (F.when(F.col("_city_ok").isNull(), F.lit("city_not_in_province"))
               .when(F.col("address").isNotNull() & F.col("_addr_ok").isNull(), F.lit("address_not_in_city")))
    return joined.select("id", problem.alias("problem")).where(F.col("problem").isNotNull())


def text_limit_violations(df: DataFrame, limits: dict[str, int]) -> Column:
    """Name of the first column longer than its limit (code points), else null."""
    expr = None
    for col, limit in limits.items():
        cond = F.char_length(F.col(col)) > limit
        expr = F.when(cond, F.lit(col)) if expr is None else expr.when(cond, F.lit(col))
    return expr


def running_total(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Running total of ``value_col`` in ``order_col`` order over a small aggregate.

    Meant for one row per period (weeks), so a single ordered window is cheap.
    """
    w = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out_col, F.sum(value_col).over(w))


def distribution(df: DataFrame, col: str, count_col: str = "customers",
                 share_col: str = "share") -> DataFrame:
    """Count and share of rows per value of ``col``, null being its own value."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    total = Window.partitionBy()
    return counts.withColumn(share_col, F.col(count_col) / F.sum(count_col).over(total))
