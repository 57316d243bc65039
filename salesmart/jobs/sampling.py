"""Jobs that draw, number and cap: weighted and uniform assignment, ids, quotas.

Draws hash a seed with each row's key, so results repeat exactly for a seed
whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.codes import ORDERS_PER_CATEGORY, quota_of
from salesmart.jobs.lines_sql import GATED_LINES_CTE
from salesmart.operators.customers import order_counts
from salesmart.operators.ids import assign_ids, max_id
from salesmart.operators.quality import listing_size, quality_gate
from salesmart.operators.quota import cap_per_key
from salesmart.operators.sampling import assign_uniform, assign_weighted, cumulative_weights
from salesmart.schemas import SALES_LINE
from salesmart.sources.extracts import read_lines, read_listing
from salesmart.sources.lookups import city_weights
from salesmart.sources.tables import read_table

SEED = 7
LINE_COLUMNS = [*SALES_LINE.fieldNames(), "date"]


def city_cumulative_weights(spark: SparkSession, root: str) -> DataFrame:
    """Running population ranges (lo, hi] of cities in (province, city) order, with the total."""
    weights = city_weights(read_table(spark, root, "cities"))
    return cumulative_weights(weights, "population", ["province", "city"]).select(
        "province", "city", F.col("lo").cast("bigint"), F.col("hi").cast("bigint"),
        F.col("total").cast("bigint"))


CITY_CUMULATIVE_WEIGHTS_SQL = """
WITH w AS (
  SELECT province, city, min(p) AS population
  FROM (SELECT province, city, CASE WHEN regexp_full_match(population, '[0-9]+')
                                   THEN TRY_CAST(population AS BIGINT) END AS p FROM cities)
  GROUP BY province, city
  HAVING count(*) = count(p) AND min(p) = max(p)
)
SELECT province, city,
       (sum(population) OVER (ORDER BY province, city) - population)::BIGINT AS lo,
       (sum(population) OVER (ORDER BY province, city))::BIGINT AS hi,
       (sum(population) OVER ())::BIGINT AS total
FROM w"""


def assign_city_by_population(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Every customer gets a (province, city) drawn with probability proportional to population."""
    weights = city_weights(read_table(spark, root, "cities"))
    customers = read_table(spark, root, "shop_customers").select("id")
    return assign_weighted(customers, ["id"], weights, "population", ["province", "city"],
                           seed, tag="city").select("id", "province", "city")


def assign_uniform_address(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Each customer gets an address drawn uniformly from their own (province, city)."""
    customers = (read_table(spark, root, "shop_customers")
                 .select("id", F.col("region").alias("province"), "city")
                 .where(F.col("province").isNotNull() & F.col("city").isNotNull()))
    addresses = read_table(spark, root, "addresses")
    return assign_uniform(customers, ["id"], addresses, ["province", "city"], ["address"],
                          seed, tag="address").select("id", "province", "city", "address")


# Order of surrogate keys for loaded sales.
SURROGATE_ORDER = ("date", "region", "sale_time", "customer_id", "product_id", "quantity",
                   "sale_amount", "file_name")


def _gated(spark: SparkSession, root: str) -> DataFrame:
    listing = read_listing(spark, root)
    return quality_gate(read_lines(spark, root), listing, listing_rows=listing_size(listing))


def assign_surrogate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive ids for accepted lines in a stated order, after the largest stored id."""
    base = max_id(read_table(spark, root, "store_orders").select("id"))
    return assign_ids(_gated(spark, root), SURROGATE_ORDER, base).select(*LINE_COLUMNS, "id")


ASSIGN_SURROGATE_IDS_SQL = "WITH " + GATED_LINES_CTE + """
SELECT file_name, customer_id, product_id, quantity, sale_amount, region, sale_time, date,
       (SELECT coalesce(max(id), 0) FROM store_orders)
       + row_number() OVER (ORDER BY date, region, sale_time, customer_id, product_id, quantity,
                                     sale_amount, file_name) AS id
FROM gated"""


def _allowance(spark: SparkSession, root: str, per_category: int = ORDERS_PER_CATEGORY):
    """``customer_id, remaining`` = quota minus stored orders, and the largest quota."""
    customers = read_table(spark, root, "shop_customers").where(F.col("category").isNotNull())
    stored = order_counts(read_table(spark, root, "store_orders"))
    allowance = (customers.select(F.col("id").alias("customer_id"),
                                  quota_of("category", per_category).alias("quota"))
                 .join(stored, "customer_id", "left")
                 .select("customer_id", (F.col("quota") - F.coalesce("orders_count", F.lit(0)))
                         .alias("remaining")))
    biggest = customers.agg(F.max(quota_of("category", per_category))).first()[0] or 0
    return allowance, int(biggest)


CANDIDATE_ORDER = ("sale_time", "product_id", "quantity", "sale_amount", "file_name", "region")


def cap_orders_to_quota(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's accepted lines, taken in sale order while within the quota."""
    allowance, biggest = _allowance(spark, root)
    order = [F.col(c).asc() for c in CANDIDATE_ORDER]
    return cap_per_key(_gated(spark, root), allowance, "customer_id", order, biggest).select(*LINE_COLUMNS)


def sequential_weekly_quota_acceptance(spark: SparkSession, root: str) -> DataFrame:
    """The quota applied batch after batch, each seeing the orders accepted before it.

    Accepting in batch order while used + accepted < quota is the same as
    taking each customer's candidates ordered by batch date first and
    accepting the first (quota - stored) of them, which runs as one job.
    """
    allowance, biggest = _allowance(spark, root)
    order = [F.col(c).asc() for c in ("date", *CANDIDATE_ORDER)]
    return cap_per_key(_gated(spark, root), allowance, "customer_id", order, biggest).select(*LINE_COLUMNS)


_CAP_SQL = "WITH " + GATED_LINES_CTE + """,
stored AS (SELECT customer_id, count(*) AS n FROM store_orders GROUP BY customer_id),
allowance AS (
  SELECT c.id AS customer_id, c.category * 5 - coalesce(s.n, 0) AS remaining
  FROM shop_customers c LEFT JOIN stored s ON s.customer_id = c.id
  WHERE c.category IS NOT NULL
),
ranked AS (
  SELECT g.*, row_number() OVER (PARTITION BY g.customer_id ORDER BY {order}) AS rn
  FROM gated g
)
SELECT r.file_name, r.customer_id, r.product_id, r.quantity, r.sale_amount, r.region, r.sale_time, r.date
FROM ranked r JOIN allowance a ON a.customer_id = r.customer_id
WHERE r.rn <= a.remaining"""

CAP_ORDERS_TO_QUOTA_SQL = _CAP_SQL.replace(
    "{order}", "sale_time, product_id, quantity, sale_amount, file_name, region")
SEQUENTIAL_WEEKLY_QUOTA_ACCEPTANCE_SQL = _CAP_SQL.replace(
    "{order}", "date, sale_time, product_id, quantity, sale_amount, file_name, region")
