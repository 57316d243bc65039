"""Pricing sales from the list price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.parsing import MONEY


def price_orders(lines: DataFrame, prices: DataFrame, key: str = "product_id") -> DataFrame:
    """Add ``list_price`` and ``priced_amount = quantity * list_price`` (null when unpriced).

    ``prices`` has one row per ``key`` (see ``goods_lookup``); pass it through
    ``bounded_broadcast`` when the price list is small.
    """
    priced = lines.join(prices.select(key, F.col("price").alias("list_price")), key, "left")
    return priced.withColumn("priced_amount", (F.col("quantity") * F.col("list_price")).cast(MONEY))
