"""Sales aggregates: weekly (date, region, product) totals and their variants.

Money sums are exact decimals; ``aov`` is the average sale per line (not per
unit), computed as the exact sum divided by the line count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.parsing import MONEY_SUM
from salesmart.operators.quality import MIN_COMPLETE_PCT, gated_rollup, over_complete

AGG_KEYS = ("date", "region", "product_id")


def _finish(df: DataFrame, by: Sequence[str], count_col: str) -> DataFrame:
    return df.select(
        *by,
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("sale_amount").cast(MONEY_SUM).alias("sale_amount"),
        (F.col("sale_amount").cast("double") / F.col(count_col)).alias("aov"),
    )


def aggregate_sales(lines: DataFrame, by: Sequence[str] = AGG_KEYS) -> DataFrame:
    """quantity = sum, sale_amount = exact sum, aov = sale_amount / lines per group."""
    agg = lines.groupBy(*by).agg(
        F.sum("quantity").alias("quantity"),
        F.sum("sale_amount").alias("sale_amount"),
        F.count(F.lit(1)).alias("_n"),
    )
    return _finish(agg, by, "_n")


def gated_weekly_sales(lines: DataFrame, listing: DataFrame, min_pct: float = MIN_COMPLETE_PCT,
                       listing_rows: int | None = None, by: Sequence[str] = AGG_KEYS) -> DataFrame:
    """The weekly aggregate over complete lines of accepted files.

    Lines are scanned once: pre-aggregated per (file, region, product) with
    the gate decided on that small aggregate (see :func:`gated_rollup`), then
    rolled up to ``by``.  quantity and sale_amount are exact sums and
    aov = sale_amount / lines.
    """
    fine = gated_rollup(lines, listing, [c for c in by if c not in ("date", "file_name")],
                        {"quantity": F.sum(over_complete(F.col("quantity"))),
                         "sale_amount": F.sum(over_complete(F.col("sale_amount")))},
                        min_pct, listing_rows)
    rolled = fine.groupBy(*by).agg(F.sum("quantity").alias("quantity"),
                                   F.sum("sale_amount").alias("sale_amount"),
                                   F.sum("complete_lines").alias("_n"))
    return _finish(rolled, by, "_n")


def sales_summary(rolled: DataFrame, sales_col: str = "complete_lines",
                  amount_col: str = "sale_amount") -> DataFrame:
    """Sale count, total and average per region, per product and per pair, in one result.

    ``rolled`` holds partial counts and sums with ``region`` and
    ``product_id`` columns (lines, or any pre-aggregate of them).  One
    grouping-sets aggregation computes the three levels; ``grouping_level``
    names each row's level and the rolled-up key is null.
    """
    agg = rolled.groupingSets(
        [["region"], ["product_id"], ["region", "product_id"]], "region", "product_id"
    ).agg(F.grouping_id().alias("_gid"),
          F.sum(sales_col).alias("sales"),
          F.sum(amount_col).alias("total_amount"))
    level = (F.when(F.col("_gid") == 1, F.lit("region"))
             .when(F.col("_gid") == 2, F.lit("product"))
             .otherwise(F.lit("region_product")))
    return agg.select(level.alias("grouping_level"), "region", "product_id",
                      F.col("sales").cast("bigint").alias("sales"),
                      F.col("total_amount").cast(MONEY_SUM).alias("total_amount"),
                      (F.col("total_amount").cast("double") / F.col("sales")).alias("average_sale_amount"))


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], k: int,
                    rank_col: str = "rank", buckets: int = 64,
                    bucket_cols: Sequence[str] | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order_cols`` order, numbered 1..k.

    Two stages keep a hot group from landing in one task: rows are first
    ranked within (group, hash bucket) and only each bucket's top ``k``
    survive, then the survivors (at most ``k * buckets`` per group) are
    ranked within the group.  The result equals a single ranking as long as
    ``order_cols`` ends in a total order.
    """
    bucket_cols = list(bucket_cols) if bucket_cols is not None else df.columns
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in bucket_cols]), F.lit(buckets))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn("_bucket", bucket)
            .withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= k)
            .withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
            .drop("_bucket", "_local"))


def with_previous(df: DataFrame, keys: Sequence[str], date_col: str, value_col: str,
                  days: int = 7, prev_col: str = "prev", change_col: str = "change") -> DataFrame:
    """Add the value of the same ``keys`` ``days`` earlier and the change since then.

    An exact-date self join, so a missing earlier week gives null rather
    than the value of an older week.
    """
    prev = df.select(*keys, F.date_add(F.col(date_col), days).alias(date_col),
                     F.col(value_col).alias(prev_col))
    out = df.join(prev, [*keys, date_col], "left")
    return out.withColumn(change_col, F.col(value_col) - F.col(prev_col))
