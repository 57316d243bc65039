"""Jobs over the shop's customers and stored orders.

They read ``shop_customers``, ``store_orders`` and the lookup tables (and,
where stated, the gated extract lines) from a folder of Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.calendar import week_start
from salesmart.functions.codes import bucketize, sales_region_of
from salesmart.jobs.lines_sql import GATED_LINES_CTE
from salesmart.operators import customers as ops
from salesmart.operators.customers import (address_check, adult_filter, combine_counts,
                                           distribution, name_sex_check, order_counts,
                                           running_total)
from salesmart.operators.enrich import fill_missing
from salesmart.operators.quality import file_line_counts, gated_rollup, listing_size, over_complete, passes_gate
from salesmart.sources.extracts import read_lines, read_listing
from salesmart.sources.jdbc import one_day
from salesmart.sources.lookups import city_lookup, goods_lookup
from salesmart.sources.tables import read_table

ORDER_TARGET = 1_000_000
CUSTOMER_TARGET = 142_900

# Province to sales region as DuckDB SQL, used by the check queries below.
SALES_REGION_SQL = """CASE region WHEN 'Нижегородская обл' THEN 'North' WHEN 'Рязанская обл' THEN 'West'
     WHEN 'респ Татарстан' THEN 'South' ELSE 'East' END"""


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_customers")


def _stored_counts(spark: SparkSession, root: str) -> DataFrame:
    return order_counts(read_table(spark, root, "store_orders"))


def _loaded_counts(spark: SparkSession, root: str) -> DataFrame:
    """Complete lines of accepted files per customer (gate decided first, no window)."""
    listing = read_listing(spark, root)
    fine = gated_rollup(read_lines(spark, root), listing, ["customer_id"], {},
                        listing_rows=listing_size(listing), gate_first=True)
    return fine.groupBy("customer_id").agg(F.sum("complete_lines").alias("orders_count"))


def eligible_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers still under their lifetime quota of category x 5 stored orders."""
    return ops.eligible_customers(_customers(spark, root), _stored_counts(spark, root))


ELIGIBLE_CUSTOMERS_SQL = """
WITH counts AS (SELECT customer_id, count(*) AS n FROM store_orders GROUP BY customer_id)
SELECT c.id AS customer_id, c.region, c.category, coalesce(n.n, 0)::BIGINT AS orders_count
FROM shop_customers c LEFT JOIN counts n ON n.customer_id = c.id
WHERE coalesce(n.n, 0) < c.category * 5"""


def remaining_to_target(spark: SparkSession, root: str, order_target: int = ORDER_TARGET,
                        customer_target: int = CUSTOMER_TARGET) -> DataFrame:
    """Orders and customers still missing to reach the targets, floored at zero."""
    stored = read_table(spark, root, "store_orders").agg(F.count(F.lit(1)).alias("n"))
    files = read_listing(spark, root).join(file_line_counts(read_lines(spark, root)), "file_name")
    loaded = (files.where(passes_gate(F.col("lines"), F.col("complete_lines")))
              .agg(F.coalesce(F.sum("complete_lines"), F.lit(0)).alias("n")))
    orders_now = stored.unionByName(loaded).agg(F.sum("n").alias("n"))
    customers = _customers(spark, root).agg(F.count(F.lit(1)).alias("n"))
    rows = (orders_now.select(F.lit("orders").alias("measure"), F.lit(order_target).cast("bigint").alias("target"),
                              F.col("n").cast("bigint").alias("current"))
            .unionByName(customers.select(F.lit("customers").alias("measure"),
                                          F.lit(customer_target).cast("bigint").alias("target"),
                                          F.col("n").cast("bigint").alias("current"))))
    return rows.withColumn("remaining", F.greatest(F.col("target") - F.col("current"), F.lit(0)).cast("bigint"))


REMAINING_TO_TARGET_SQL = "WITH " + GATED_LINES_CTE + """,
cur AS (
  SELECT 'orders' AS measure, 1000000::BIGINT AS target,
         ((SELECT count(*) FROM store_orders) + (SELECT count(*) FROM gated))::BIGINT AS current
  UNION ALL
  SELECT 'customers', 142900::BIGINT, (SELECT count(*) FROM shop_customers)::BIGINT
)
SELECT measure, target, current, greatest(target - current, 0)::BIGINT AS remaining FROM cur"""


def quota_violations(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose stored plus newly loaded orders exceed category x 5."""
    counts = combine_counts(_stored_counts(spark, root), _loaded_counts(spark, root))
    return ops.quota_violations(_customers(spark, root), counts)


QUOTA_VIOLATIONS_SQL = "WITH " + GATED_LINES_CTE + """,
all_orders AS (
  SELECT customer_id FROM store_orders WHERE customer_id IS NOT NULL
  UNION ALL SELECT customer_id FROM gated
),
counts AS (SELECT customer_id, count(*) AS n FROM all_orders GROUP BY customer_id)
SELECT c.id AS customer_id, c.category, (c.category * 5)::INTEGER AS quota, n.n AS orders_count
FROM shop_customers c JOIN counts n ON n.customer_id = c.id
WHERE c.category IS NOT NULL AND n.n > c.category * 5"""


def province_to_sales_region(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's province mapped to North, West, South or (otherwise) East."""
    return _customers(spark, root).select(
        "id", F.col("region").alias("province"), sales_region_of("region").alias("sales_region"))


PROVINCE_TO_SALES_REGION_SQL = f"""
SELECT id, region AS province, {SALES_REGION_SQL} AS sales_region FROM shop_customers"""


def activity_tier_from_score(spark: SparkSession, root: str) -> DataFrame:
    """Activity tier 0-4 from a 0-100 score (stand-in score: id mod 101)."""
    score = F.pmod(F.col("id"), F.lit(101)).cast("int")
    return (_customers(spark, root).select("id", score.alias("score"))
            .withColumn("tier", bucketize("score").cast("int")))


ACTIVITY_TIER_FROM_SCORE_SQL = """
SELECT id, (id % 101)::INTEGER AS score,
       (CASE WHEN id % 101 <= 10 THEN 0 WHEN id % 101 <= 30 THEN 1 WHEN id % 101 <= 80 THEN 2
             WHEN id % 101 <= 97 THEN 3 ELSE 4 END)::INTEGER AS tier
FROM shop_customers"""


def adult_at_registration(spark: SparkSession, root: str) -> DataFrame:
    """Customers aged 18 to 87 on the day they registered, by exact birthdays."""
    return adult_filter(_customers(spark, root)).select("id", "birthdate", "registered_at")


ADULT_AT_REGISTRATION_SQL = """
SELECT id, birthdate, registered_at FROM shop_customers
WHERE birthdate + INTERVAL 18 YEAR <= registered_at::DATE
  AND birthdate + INTERVAL 87 YEAR >= registered_at::DATE"""


def name_parts_sex_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Customers with unknown name parts or parts of different sexes."""
    checked = name_sex_check(_customers(spark, root), read_table(spark, root, "name_parts"))
    return checked.where((F.col("unknown_parts") > 0) | (F.col("sexes") > 1))


NAME_PARTS_SEX_CONSISTENCY_SQL = """
WITH parts AS (
  SELECT id, 'first' AS kind, first_name AS name FROM shop_customers WHERE first_name IS NOT NULL
  UNION ALL SELECT id, 'family', second_name FROM shop_customers WHERE second_name IS NOT NULL
  UNION ALL SELECT id, 'patronymic', surname FROM shop_customers WHERE surname IS NOT NULL
),
lookup AS (SELECT DISTINCT kind, name, sex FROM name_parts),
per_part AS (
  SELECT p.id, p.kind, count(l.sex) AS found FROM parts p
  LEFT JOIN lookup l ON l.kind = p.kind AND l.name = p.name GROUP BY p.id, p.kind
),
sexes AS (
  SELECT p.id, count(DISTINCT l.sex) AS sexes FROM parts p
  JOIN lookup l ON l.kind = p.kind AND l.name = p.name GROUP BY p.id
),
agg AS (
  SELECT pp.id, count(*) FILTER (WHERE found = 0)::INTEGER AS unknown_parts,
         coalesce(max(s.sexes), 0)::INTEGER AS sexes
  FROM per_part pp LEFT JOIN sexes s ON s.id = pp.id GROUP BY pp.id
)
SELECT id, unknown_parts, sexes FROM agg WHERE unknown_parts > 0 OR sexes > 1"""


def address_city_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose city is not in their province or address not in their city."""
    return address_check(_customers(spark, root), read_table(spark, root, "cities"),
                         read_table(spark, root, "addresses"))


ADDRESS_CITY_CONSISTENCY_SQL = """
SELECT c.id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM cities k WHERE k.province = c.region AND k.city = c.city)
            THEN 'city_not_in_province'
            ELSE 'address_not_in_city' END AS problem
FROM shop_customers c
WHERE c.region IS NOT NULL AND c.city IS NOT NULL
  AND (NOT EXISTS (SELECT 1 FROM cities k WHERE k.province = c.region AND k.city = c.city)
       OR (c.address IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM addresses a WHERE a.province = c.region AND a.city = c.city AND a.address = c.address)))"""


def weekly_new_customers(spark: SparkSession, root: str) -> DataFrame:
    """New registrations per week (Monday start) and sales region."""
    c = _customers(spark, root).where(F.col("registered_at").isNotNull())
    return (c.groupBy(week_start("registered_at").alias("week_start"),
                      sales_region_of("region").alias("sales_region"))
            .agg(F.count(F.lit(1)).alias("new_customers")))


WEEKLY_NEW_CUSTOMERS_SQL = f"""
SELECT date_trunc('week', registered_at)::DATE AS week_start, {SALES_REGION_SQL} AS sales_region,
       count(*) AS new_customers
FROM shop_customers WHERE registered_at IS NOT NULL GROUP BY ALL"""


def cumulative_customer_growth(spark: SparkSession, root: str) -> DataFrame:
    """Registrations per week and the running total of registered customers."""
    c = _customers(spark, root).where(F.col("registered_at").isNotNull())
    weekly = c.groupBy(week_start("registered_at").alias("week_start")).agg(
        F.count(F.lit(1)).alias("new_customers"))
    return running_total(weekly, "week_start", "new_customers", "total_customers").select(
        "week_start", "new_customers", F.col("total_customers").cast("bigint"))


CUMULATIVE_CUSTOMER_GROWTH_SQL = """
WITH w AS (SELECT date_trunc('week', registered_at)::DATE AS week_start, count(*) AS new_customers
           FROM shop_customers WHERE registered_at IS NOT NULL GROUP BY 1)
SELECT week_start, new_customers,
       (sum(new_customers) OVER (ORDER BY week_start))::BIGINT AS total_customers FROM w"""


def category_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Number and share of customers in each activity category (null included)."""
    return distribution(_customers(spark, root), "category")


CATEGORY_DISTRIBUTION_SQL = """
SELECT category, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM shop_customers GROUP BY category"""


def double_loaded_orders(spark: SparkSession, root: str) -> DataFrame:
    """Sales stored more than once under different ids, with copies and the first id."""
    fields = ["customer_id", "product_id", "quantity", "sale_amount", "region", "sale_time"]
    return (read_table(spark, root, "store_orders").groupBy(*fields)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
            .where(F.col("copies") > 1))


DOUBLE_LOADED_ORDERS_SQL = """
SELECT customer_id, product_id, quantity, sale_amount, region, sale_time,
       count(*) AS copies, min(id) AS first_id
FROM store_orders GROUP BY customer_id, product_id, quantity, sale_amount, region, sale_time
HAVING count(*) > 1"""


def read_orders_for_date(spark: SparkSession, root: str, day: str = "2024-01-15") -> DataFrame:
    """Stored orders with sale_time on ``day`` (half-open day, pushed to the scan)."""
    return one_day(read_table(spark, root, "store_orders"), "sale_time", day)


READ_ORDERS_FOR_DATE_SQL = """
SELECT * FROM store_orders
WHERE sale_time >= TIMESTAMP '2024-01-15 00:00:00' AND sale_time < TIMESTAMP '2024-01-16 00:00:00'"""


def load_goods_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The price list as one row per SKU with a decimal price (null when unclear)."""
    return goods_lookup(read_table(spark, root, "goods"))


LOAD_GOODS_LOOKUP_SQL = """
SELECT sku AS product_id,
       CASE WHEN count(*) = count(p) AND min(p) = max(p) THEN min(p) END AS price
FROM (SELECT sku, CASE WHEN regexp_full_match(price, '[0-9]+,[0-9]{2}')
                       THEN replace(price, ',', '.')::DECIMAL(18,2) END AS p FROM goods)
GROUP BY sku"""


def load_city_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The city list as one row per (province, city) with an integer population."""
    return city_lookup(read_table(spark, root, "cities"))


LOAD_CITY_LOOKUP_SQL = """
SELECT province, city,
       CASE WHEN count(*) = count(p) AND min(p) = max(p) THEN min(p) END AS population
FROM (SELECT province, city, CASE WHEN regexp_full_match(population, '[0-9]+')
                                 THEN TRY_CAST(population AS BIGINT) END AS p FROM cities)
GROUP BY province, city"""


def line_region_vs_customer(spark: SparkSession, root: str) -> DataFrame:
    """Accepted lines whose region differs from the one derived from the customer's province.

    Lines are reduced to (customer, region) counts before meeting the
    customers table, so a very active customer does not skew the join.
    """
    listing = read_listing(spark, root)
    fine = gated_rollup(read_lines(spark, root), listing, ["customer_id", "region"], {},
                        listing_rows=listing_size(listing), gate_first=True)
    per_pair = fine.groupBy("customer_id", F.col("region").alias("line_region")).agg(
        F.sum("complete_lines").alias("lines"))
    expected = _customers(spark, root).select(F.col("id").alias("customer_id"),
                                              sales_region_of("region").alias("expected_region"))
    return (per_pair.join(expected, "customer_id")
            .where(F.col("line_region") != F.col("expected_region"))
            .select("customer_id", "line_region", "expected_region", "lines"))


LINE_REGION_VS_CUSTOMER_SQL = "WITH " + GATED_LINES_CTE + f""",
expected AS (SELECT id, {SALES_REGION_SQL} AS expected_region FROM shop_customers)
SELECT g.customer_id, g.region AS line_region, e.expected_region, count(*) AS lines
FROM gated g JOIN expected e ON e.id = g.customer_id
WHERE g.region <> e.expected_region
GROUP BY g.customer_id, g.region, e.expected_region"""


def fill_missing_customer_attributes(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Every customer with each missing attribute filled consistently from the lookups."""
    return fill_missing(_customers(spark, root), read_table(spark, root, "name_parts"),
                        city_lookup(read_table(spark, root, "cities")),
                        read_table(spark, root, "addresses"), seed)


def customer_lifetime_orders(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's stored and loaded orders, first and last sale, and what is left of the quota of category x 5."""
    listing, sold = read_listing(spark, root), over_complete(F.col("sale_time"))
    loaded = gated_rollup(read_lines(spark, root), listing, ["customer_id"], {"first": F.min(sold), "last": F.max(sold)},
                          listing_rows=listing_size(listing), gate_first=True)
    time = F.col("sale_time").cast("timestamp_ntz")
    stored = read_table(spark, root, "store_orders").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("complete_lines"), F.min(time).alias("first"), F.max(time).alias("last"))
    orders = stored.unionByName(loaded.select(stored.columns)).groupBy("customer_id").agg(
        F.sum("complete_lines").alias("orders_count"), F.min("first").alias("first_sale"), F.max("last").alias("last_sale"))
    count = F.coalesce("orders_count", F.lit(0)).cast("bigint")
    quota = F.col("category").cast("bigint") * 5
    return (_customers(spark, root).select(F.col("id").alias("customer_id"), "category")
            .join(orders, "customer_id", "left")
            .select("customer_id", count.alias("orders_count"), "first_sale", "last_sale",
                    F.when(quota.isNotNull(), F.greatest(quota - count, F.lit(0))).alias("remaining_quota")))


CUSTOMER_LIFETIME_ORDERS_SQL = "WITH " + GATED_LINES_CTE + """,
orders AS (SELECT customer_id, sale_time FROM store_orders UNION ALL SELECT customer_id, sale_time FROM gated),
per AS (SELECT customer_id, count(*) AS n, min(sale_time) AS first_sale, max(sale_time) AS last_sale
        FROM orders GROUP BY customer_id)
SELECT c.id AS customer_id, coalesce(p.n, 0)::BIGINT AS orders_count, first_sale, last_sale,
       CASE WHEN category IS NOT NULL THEN greatest(category * 5 - coalesce(p.n, 0), 0) END::BIGINT AS remaining_quota
FROM shop_customers c LEFT JOIN per p ON p.customer_id = c.id"""
