"""Weekly sales jobs over the delivered extracts.

Each job reads the raw extract lines and the file listing from a folder of
Parquet tables, applies the fixed sales schema and the per-file 95% gate, and
returns one result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.parsing import MONEY_SUM
from salesmart.jobs.lines_sql import GATED_LINES_CTE, WEEKLY_AGGREGATE_CTE
from salesmart.operators.aggregates import (aggregate_sales, gated_weekly_sales, sales_summary,
                                            top_k_per_group, with_previous)
from salesmart.operators.batches import exclude_slices
from salesmart.operators.pricing import price_orders
from salesmart.operators.quality import (deduplicate, drop_incomplete, gated_rollup, listing_size,
                                         over_complete, quality_gate)
from salesmart.operators.sampling import sample_rows
from salesmart.schemas import SALES_LINE
from salesmart.session import bounded_broadcast, cut_lineage
from salesmart.sources.extracts import read_lines, read_listing
from salesmart.sources.lookups import goods_lookup
from salesmart.sources.tables import read_table


def weekly_sales_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue and average sale per batch week, sales region and product.

    Over complete lines of accepted files, repeats kept; a line counts in the
    week of the file it arrived in, whatever its sale time.  Region text is
    grouped as written.
    """
    listing = read_listing(spark, root)
    return gated_weekly_sales(read_lines(spark, root), listing, listing_rows=listing_size(listing))


WEEKLY_SALES_AGGREGATE_SQL = "WITH " + WEEKLY_AGGREGATE_CTE + """
SELECT date, region, product_id, quantity, sale_amount, aov FROM weekly"""


def _gated_inputs(spark: SparkSession, root: str):
    listing = read_listing(spark, root)
    return read_lines(spark, root), listing, listing_size(listing)


def sales_summary_grouping_sets(spark: SparkSession, root: str) -> DataFrame:
    """Sale count, total and average sale per region, per product and per pair, in one result."""
    lines, listing, rows = _gated_inputs(spark, root)
    fine = gated_rollup(lines, listing, ["region", "product_id"],
                        {"sale_amount": F.sum(over_complete(F.col("sale_amount")))},
                        listing_rows=rows)
    return sales_summary(fine)


SALES_SUMMARY_GROUPING_SETS_SQL = "WITH " + GATED_LINES_CTE + """
SELECT CASE grouping(region, product_id) WHEN 1 THEN 'region' WHEN 2 THEN 'product'
            ELSE 'region_product' END AS grouping_level,
       region, product_id, count(*) AS sales,
       sum(sale_amount)::DECIMAL(28,2) AS total_amount,
       sum(sale_amount)::DOUBLE / count(*) AS average_sale_amount
FROM gated
GROUP BY GROUPING SETS ((region), (product_id), (region, product_id))"""


def sales_with_group_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted line with its (date, region) group's sale count, total and average.

    Group totals come from a pre-aggregate (materialised in the shared
    folder) joined back to the lines, instead of a window that would put a
    whole hot region into one task.
    """
    lines, listing, rows = _gated_inputs(spark, root)
    fine = cut_lineage(gated_rollup(lines, listing, ["region"],
                                    {"sale_amount": F.sum(over_complete(F.col("sale_amount")))},
                                    listing_rows=rows))
    totals = (fine.groupBy("date", "region")
              .agg(F.sum("complete_lines").alias("group_sales"),
                   F.sum("sale_amount").cast(MONEY_SUM).alias("group_amount"))
              .withColumn("group_avg", F.col("group_amount").cast("double") / F.col("group_sales")))
    accepted = fine.select("file_name", "date").distinct()
    fine_rows = fine.count()
    gated = drop_incomplete(lines).join(bounded_broadcast(accepted, known_rows=fine_rows), "file_name")
    return (gated.join(bounded_broadcast(totals, known_rows=fine_rows), ["date", "region"])
            .select(*SALES_LINE.fieldNames(), "date", "group_sales", "group_amount", "group_avg"))


SALES_WITH_GROUP_TOTALS_SQL = "WITH " + GATED_LINES_CTE + """
SELECT file_name, customer_id, product_id, quantity, sale_amount, region, sale_time, date,
       count(*) OVER w AS group_sales,
       (sum(sale_amount) OVER w)::DECIMAL(28,2) AS group_amount,
       (sum(sale_amount) OVER w)::DOUBLE / count(*) OVER w AS group_avg
FROM gated
WINDOW w AS (PARTITION BY date, region)"""


def top_products_by_revenue(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by revenue per batch week and region."""
    weekly = weekly_sales_aggregate(spark, root)
    ranked = top_k_per_group(weekly, ["date", "region"],
                             [F.col("sale_amount").desc(), F.col("product_id").asc()], k,
                             bucket_cols=["product_id"])
    return ranked.select("date", "region", F.col("rank").cast("int"), "product_id", "sale_amount")


TOP_PRODUCTS_BY_REVENUE_SQL = "WITH " + WEEKLY_AGGREGATE_CTE + """,
ranked AS (
  SELECT date, region, product_id, sale_amount,
         row_number() OVER (PARTITION BY date, region ORDER BY sale_amount DESC, product_id ASC) AS rank
  FROM weekly
)
SELECT date, region, rank::INTEGER AS rank, product_id, sale_amount FROM ranked WHERE rank <= 5"""

OUTAGE_SLICES = ((12, "East"), (30, "North"))


def exclude_outage_slices(spark: SparkSession, root: str, slices=OUTAGE_SLICES) -> DataFrame:
    """Accepted lines per (date, file region) with listed (ISO week, region) slices removed."""
    lines, listing, rows = _gated_inputs(spark, root)
    per_file = gated_rollup(lines, listing, [], {}, listing_rows=rows)
    kept = exclude_slices(per_file, slices, "date", "file_region")
    return (kept.groupBy("date", F.col("file_region").alias("region"))
            .agg(F.sum("complete_lines").alias("lines")))


EXCLUDE_OUTAGE_SLICES_SQL = "WITH " + GATED_LINES_CTE + """
SELECT g.date, f.region, count(*) AS lines
FROM gated g JOIN extract_files f ON f.file_name = g.file_name
WHERE NOT ((weekofyear(g.date) = 12 AND f.region = 'East') OR (weekofyear(g.date) = 30 AND f.region = 'North'))
GROUP BY g.date, f.region"""


def _goods(spark: SparkSession, root: str) -> DataFrame:
    goods = read_table(spark, root, "goods")
    return bounded_broadcast(goods_lookup(goods), known_rows=goods.count())


def price_orders_from_list(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted line's list price and its priced amount, quantity times price."""
    lines, listing, rows = _gated_inputs(spark, root)
    gated = quality_gate(lines, listing, listing_rows=rows)
    return price_orders(gated, _goods(spark, root)).select(
        "file_name", "product_id", "quantity", "list_price", "priced_amount")


GOODS_PRICES_CTE = """
goods_prices AS (
  SELECT sku AS product_id,
         CASE WHEN count(*) = count(p) AND min(p) = max(p) THEN min(p) END AS price
  FROM (SELECT sku, CASE WHEN regexp_full_match(price, '[0-9]+,[0-9]{2}')
                         THEN replace(price, ',', '.')::DECIMAL(18,2) END AS p FROM goods)
  GROUP BY sku
)"""

PRICE_ORDERS_FROM_LIST_SQL = "WITH " + GATED_LINES_CTE + "," + GOODS_PRICES_CTE + """
SELECT g.file_name, g.product_id, g.quantity, p.price AS list_price,
       (g.quantity * p.price)::DECIMAL(18,2) AS priced_amount
FROM gated g LEFT JOIN goods_prices p ON p.product_id = g.product_id"""


def sale_amount_price_check(spark: SparkSession, root: str) -> DataFrame:
    """Per product: accepted lines, lines without a list price, and amounts that differ."""
    lines, listing, rows = _gated_inputs(spark, root)
    priced = lines.join(_goods(spark, root), "product_id", "left")
    unpriced = F.col("price").isNull()
    mismatched = F.col("price").isNotNull() & (F.col("sale_amount") != F.col("quantity") * F.col("price"))
    fine = gated_rollup(priced, listing, ["product_id"], {
        "unpriced_lines": F.count_if(over_complete(unpriced)),
        "mismatched_lines": F.count_if(over_complete(mismatched)),
    }, listing_rows=rows)
    return fine.groupBy("product_id").agg(
        F.sum("complete_lines").alias("lines"),
        F.sum("unpriced_lines").alias("unpriced_lines"),
        F.sum("mismatched_lines").alias("mismatched_lines"))


SALE_AMOUNT_PRICE_CHECK_SQL = "WITH " + GATED_LINES_CTE + "," + GOODS_PRICES_CTE + """
SELECT g.product_id, count(*) AS lines,
       count(*) FILTER (WHERE p.price IS NULL) AS unpriced_lines,
       count(*) FILTER (WHERE p.price IS NOT NULL AND g.sale_amount <> g.quantity * p.price) AS mismatched_lines
FROM gated g LEFT JOIN goods_prices p ON p.product_id = g.product_id
GROUP BY g.product_id"""


def weekly_sales_aggregate_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """The weekly aggregate where identical accepted lines of one file count once."""
    lines, listing, rows = _gated_inputs(spark, root)
    gated = quality_gate(lines, listing, listing_rows=rows)
    return aggregate_sales(deduplicate(gated, SALES_LINE.fieldNames()))


WEEKLY_SALES_AGGREGATE_DEDUPLICATED_SQL = "WITH " + GATED_LINES_CTE + """,
distinct_lines AS (SELECT DISTINCT * FROM gated)
SELECT date, region, product_id, sum(quantity)::BIGINT AS quantity,
       sum(sale_amount)::DECIMAL(28,2) AS sale_amount, sum(sale_amount)::DOUBLE / count(*) AS aov
FROM distinct_lines GROUP BY date, region, product_id"""


def weekly_region_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per batch week and region beside the previous week's and the change."""
    lines, listing, rows = _gated_inputs(spark, root)
    fine = gated_rollup(lines, listing, ["region"],
                        {"revenue": F.sum(over_complete(F.col("sale_amount")))}, listing_rows=rows)
    revenue = fine.groupBy("date", "region").agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    out = with_previous(revenue, ["region"], "date", "revenue", 7, "prev_revenue", "change")
    return out.select("date", "region", "revenue", "prev_revenue",
                      F.col("change").cast("decimal(29,2)").alias("change"))


WEEKLY_REGION_REVENUE_TREND_SQL = "WITH " + GATED_LINES_CTE + """,
revenue AS (SELECT date, region, sum(sale_amount)::DECIMAL(28,2) AS revenue FROM gated GROUP BY date, region)
SELECT r.date, r.region, r.revenue, p.revenue AS prev_revenue,
       (r.revenue - p.revenue)::DECIMAL(29,2) AS change
FROM revenue r LEFT JOIN revenue p ON p.region = r.region AND p.date = r.date - 7"""


def reconcile_aggregates_with_orders(spark: SparkSession, root: str) -> DataFrame:
    """Per (date, region): accepted-line totals beside the weekly aggregate's totals."""
    lines, listing, rows = _gated_inputs(spark, root)
    gated = quality_gate(lines, listing, listing_rows=rows)
    orders = gated.groupBy("date", "region").agg(
        F.count(F.lit(1)).alias("orders_lines"),
        F.sum("quantity").alias("orders_quantity"),
        F.sum("sale_amount").cast(MONEY_SUM).alias("orders_amount"))
    aggregates = (gated_weekly_sales(lines, listing, listing_rows=rows)
                  .groupBy("date", "region")
                  .agg(F.sum("quantity").alias("aggregate_quantity"),
                       F.sum("sale_amount").cast(MONEY_SUM).alias("aggregate_amount")))
    out = orders.join(aggregates, ["date", "region"], "left")
    matches = ((F.col("orders_quantity") == F.col("aggregate_quantity"))
               & (F.col("orders_amount") == F.col("aggregate_amount")))
    return out.select("date", "region", "orders_lines", "orders_quantity", "orders_amount",
                      "aggregate_quantity", "aggregate_amount",
                      F.coalesce(matches, F.lit(False)).alias("matches"))


RECONCILE_AGGREGATES_WITH_ORDERS_SQL = "WITH " + WEEKLY_AGGREGATE_CTE + """,
o AS (SELECT date, region, count(*) AS orders_lines, sum(quantity)::BIGINT AS orders_quantity,
             sum(sale_amount)::DECIMAL(28,2) AS orders_amount FROM gated GROUP BY date, region),
a AS (SELECT date, region, sum(quantity)::BIGINT AS aggregate_quantity,
             sum(sale_amount)::DECIMAL(28,2) AS aggregate_amount FROM weekly GROUP BY date, region)
SELECT o.date, o.region, o.orders_lines, o.orders_quantity, o.orders_amount,
       a.aggregate_quantity, a.aggregate_amount,
       coalesce(o.orders_quantity = a.aggregate_quantity AND o.orders_amount = a.aggregate_amount, false) AS matches
FROM o LEFT JOIN a ON a.date = o.date AND a.region = o.region"""


def approx_distinct_buyers_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buying customers per batch week and region.

    Each file-grain group carries an HLL sketch of its customers; sketches
    are merged per (date, region), so no distinct customer list is shuffled.
    """
    lines, listing, rows = _gated_inputs(spark, root)
    fine = gated_rollup(lines, listing, ["region"],
                        {"sketch": F.hll_sketch_agg(over_complete(F.col("customer_id")), 14)},
                        listing_rows=rows)
    return (fine.groupBy("date", "region")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("buyers")))


def approx_sale_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale amount per sales region.

    ``percentile_approx`` keeps a mergeable summary per task, so no region's
    values are gathered in one place.
    """
    lines, listing, rows = _gated_inputs(spark, root)
    gated = quality_gate(lines, listing, listing_rows=rows)
    q = F.percentile_approx(F.col("sale_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (gated.groupBy("region").agg(q.alias("_q"))
            .select("region", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def repeatable_line_sample(spark: SparkSession, root: str, seed: int = 7,
                           fraction: float = 0.01) -> DataFrame:
    """A repeatable sample of accepted lines: each kept with probability ``fraction``.

    The draw hashes the seed and the line's own fields, so reruns and any
    partitioning give the same sample; identical lines share their fate.
    """
    lines, listing, rows = _gated_inputs(spark, root)
    gated = quality_gate(lines, listing, listing_rows=rows)
    return sample_rows(gated, seed, fraction, SALES_LINE.fieldNames())


def weekly_region_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per batch week and region: sales, units, revenue, average sale and distinct products.

    The dashboard view of a week's load.  Lines are rolled up from the
    file-grain pre-aggregate per (region, product), so products are counted
    exactly without a distinct over the lines.
    """
    lines, listing, rows = _gated_inputs(spark, root)
    fine = gated_rollup(lines, listing, ["region", "product_id"],
                        {"quantity": F.sum(over_complete(F.col("quantity"))),
                         "sale_amount": F.sum(over_complete(F.col("sale_amount")))}, listing_rows=rows)
    per_product = fine.groupBy("date", "region", "product_id").agg(
        F.sum("complete_lines").alias("n"), F.sum("quantity").alias("q"), F.sum("sale_amount").alias("a"))
    out = per_product.groupBy("date", "region").agg(
        F.sum("n").alias("sales"), F.sum("q").alias("quantity"), F.sum("a").alias("revenue"),
        F.count(F.lit(1)).alias("products"))
    return out.select("date", "region", F.col("sales").cast("bigint"), F.col("quantity").cast("bigint"),
                      F.col("revenue").cast(MONEY_SUM),
                      (F.col("revenue").cast("double") / F.col("sales")).alias("average_sale"),
                      F.col("products").cast("bigint"))


WEEKLY_REGION_SUMMARY_SQL = "WITH " + GATED_LINES_CTE + """
SELECT date, region, count(*) AS sales, sum(quantity)::BIGINT AS quantity,
       sum(sale_amount)::DECIMAL(28,2) AS revenue, sum(sale_amount)::DOUBLE / count(*) AS average_sale,
       count(DISTINCT product_id) AS products
FROM gated GROUP BY date, region"""


def product_week_over_week_units(spark: SparkSession, root: str) -> DataFrame:
    """Units of each product per batch week beside those of the week before (null when it sold none)."""
    lines, listing, rows = _gated_inputs(spark, root)
    fine = gated_rollup(lines, listing, ["product_id"], {"units": F.sum(over_complete(F.col("quantity")))},
                        listing_rows=rows)
    weekly = fine.groupBy("date", "product_id").agg(F.sum("units").cast("bigint").alias("units"))
    # one row per week and product: a product's rows are few
    week_before = Window.partitionBy("product_id").orderBy(F.unix_date("date")).rangeBetween(-7, -7)
    return weekly.withColumn("prev_units", F.max("units").over(week_before))


PRODUCT_WEEK_OVER_WEEK_UNITS_SQL = "WITH " + GATED_LINES_CTE + """,
units AS (SELECT date, product_id, sum(quantity)::BIGINT AS units FROM gated GROUP BY date, product_id)
SELECT u.date, u.product_id, u.units, p.units AS prev_units
FROM units u LEFT JOIN units p ON p.product_id = u.product_id AND p.date = u.date - 7"""
