"""Jobs over the whole sales history: stored orders together with the loaded extract lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.calendar import batch_date_of, week_start
from salesmart.functions.parsing import MONEY
from salesmart.jobs.lines_sql import GATED_LINES_CTE
from salesmart.jobs.warehouse import CUSTOMERS_TABLE, STORE_ORDERS_TABLE, new_warehouse
from salesmart.operators.customers import order_counts
from salesmart.operators.quality import gated_rollup, listing_size, quality_gate
from salesmart.operators.survivors import best_of_each, person_ids
from salesmart.session import bounded_broadcast
from salesmart.sinks.tables import PartitionedTable
from salesmart.sources.extracts import read_lines, read_listing
from salesmart.sources.tables import read_table

# One row per sale, partitioned by the month of the sale.
SALES_TABLE = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("sale_amount", T.DecimalType(18, 2)),
    T.StructField("region", T.StringType()),
    T.StructField("sale_time", T.TimestampNTZType()),
    T.StructField("sale_month", T.DateType()),
])


def month_of(time: str) -> Column:
    return F.trunc(F.col(time).cast("date"), "month")


def unified_sales_history(spark: SparkSession, root: str) -> DataFrame:
    """Every sale once, from stored orders and loaded extract lines, written as one table.

    The same customer, product and time make one sale; a sale that lacks one of
    them matches no other.  A stored order wins over a line (the smallest id
    first), and among lines the one whose file landed first.
    """
    listing = read_listing(spark, root)
    rows = listing_size(listing)
    landed = bounded_broadcast(listing.select("file_name", F.unix_micros(F.col("landed_at").cast("timestamp")).alias("landed")),
                               known_rows=rows)
    fields = SALES_TABLE.fieldNames()[1:-1]
    lines = quality_gate(read_lines(spark, root), listing, listing_rows=rows).join(landed, "file_name")
    stored = read_table(spark, root, "store_orders").withColumn("sale_amount", F.col("sale_amount").try_cast(MONEY))
    sales = (stored.select(F.col("id").alias("order_id"), *fields, F.lit(None).cast("bigint").alias("landed"))
             .unionByName(lines.select(F.lit(None).cast("bigint").alias("order_id"), *fields, "landed")))
    once = best_of_each(sales, ["customer_id", "product_id", "sale_time"], [
        F.col("order_id").isNotNull(), -F.col("order_id"), -F.col("landed"), F.col("quantity"), F.col("sale_amount"), F.col("region")])
    wh = new_warehouse(spark, "history")
    table = PartitionedTable(spark, f"{wh.database}.sales", f"{wh.location}/sales", SALES_TABLE, "sale_month")
    table.append(once.withColumn("sale_month", month_of("sale_time")))
    return table.read().drop("sale_month")


UNIFIED_SALES_HISTORY_SQL = "WITH " + GATED_LINES_CTE + """,
sales AS (
  SELECT id AS order_id, customer_id, product_id, quantity, TRY_CAST(sale_amount AS DECIMAL(18,2)) AS sale_amount,
         region, sale_time, NULL AS landed_at FROM store_orders
  UNION ALL
  SELECT NULL, customer_id, product_id, quantity, sale_amount, g.region, sale_time, landed_at
  FROM gated g JOIN extract_files USING (file_name)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, product_id, sale_time
    ORDER BY order_id NULLS LAST, landed_at, quantity DESC, sale_amount DESC, region DESC) AS place FROM sales
)
SELECT order_id, customer_id, product_id, quantity, sale_amount, region, sale_time FROM ranked
WHERE place = 1 OR customer_id IS NULL OR product_id IS NULL OR sale_time IS NULL"""


def merge_repeated_customers(spark: SparkSession, root: str) -> DataFrame:
    """Merge people who registered more than once under their first id, and move their stored orders to it.

    Writes the customers with one row per person and the orders with the person's
    id.  Returns every customer id with its person and the person's orders.
    """
    customers, orders = read_table(spark, root, "shop_customers"), read_table(spark, root, "store_orders")
    wh = new_warehouse(spark, "people")
    repeated = wh.orders.stage(person_ids(customers), "repeated-customers")
    moved = bounded_broadcast(repeated)
    people = PartitionedTable(spark, f"{wh.database}.customers", f"{wh.location}/customers", CUSTOMERS_TABLE,
                              "registered_week")
    people.append(customers.join(moved, "id", "left_anti").withColumn("registered_week", week_start("registered_at")))
    table = PartitionedTable(spark, f"{wh.database}.store_orders", f"{wh.location}/store_orders", STORE_ORDERS_TABLE)
    of_person = orders.join(moved.withColumnRenamed("id", "customer_id"), "customer_id", "left").withColumn(
        "customer_id", F.coalesce("person_id", "customer_id"))
    table.append(of_person.withColumn("date", batch_date_of("sale_time")))
    counts = order_counts(table.read()).withColumnRenamed("customer_id", "person_id")
    return (customers.select("id").join(moved, "id", "left").select("id", F.coalesce("person_id", "id").alias("person_id"))
            .join(counts, "person_id", "left")
            .select("id", "person_id", F.coalesce("orders_count", F.lit(0)).cast("bigint").alias("person_orders")))


MERGE_REPEATED_CUSTOMERS_SQL = """
WITH keys AS (
  SELECT id, birthdate, nullif(nfc_normalize(lower(trim(replace(first_name, chr(8203), '')))), '') AS a,
         nullif(nfc_normalize(lower(trim(replace(second_name, chr(8203), '')))), '') AS b,
         nullif(nfc_normalize(lower(trim(replace(surname, chr(8203), '')))), '') AS c FROM shop_customers
),
people AS (
  SELECT id, CASE WHEN a IS NULL OR b IS NULL OR c IS NULL OR birthdate IS NULL THEN id
                  ELSE min(id) OVER (PARTITION BY a, b, c, birthdate) END AS person_id FROM keys
),
counts AS (
  SELECT person_id, count(*) AS n FROM store_orders o JOIN people p ON p.id = o.customer_id GROUP BY person_id
)
SELECT id, person_id, coalesce(n, 0)::BIGINT AS person_orders FROM people LEFT JOIN counts USING (person_id)"""


def buyer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month of registration and month of sale: all customers, those who bought, and their orders.

    Sales are counted per customer and month before they meet the customers, so
    buyers are exact and no task holds a whole month.
    """
    listing, month = read_listing(spark, root), month_of("sale_time").alias("sale_month")
    loaded = gated_rollup(read_lines(spark, root), listing, ["customer_id", month], {},
                          listing_rows=listing_size(listing), gate_first=True)
    stored = (read_table(spark, root, "store_orders").where("customer_id is not null and sale_time is not null")
              .groupBy("customer_id", month).agg(F.count(F.lit(1)).alias("complete_lines")))
    bought = stored.unionByName(loaded.select(stored.columns)).groupBy("customer_id", "sale_month").agg(
        F.sum("complete_lines").alias("orders"))
    registered = read_table(spark, root, "shop_customers").where("registered_at is not null").select(
        F.col("id").alias("customer_id"), month_of("registered_at").alias("cohort_month"))
    cohorts = registered.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers"))
    months = bought.join(registered, "customer_id").groupBy("cohort_month", "sale_month").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("orders").cast("bigint").alias("orders"))
    return months.join(cohorts, "cohort_month").select(
        "cohort_month", "sale_month", "customers", "buyers", "orders", (F.col("buyers") / F.col("customers")).alias("retention"))


BUYER_COHORT_RETENTION_SQL = "WITH " + GATED_LINES_CTE + """,
sales AS (
  SELECT customer_id, sale_time FROM store_orders WHERE sale_time IS NOT NULL
  UNION ALL SELECT customer_id, sale_time FROM gated
),
registered AS (
  SELECT id, date_trunc('month', registered_at)::DATE AS cohort_month FROM shop_customers WHERE registered_at IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(*) AS customers FROM registered GROUP BY cohort_month)
SELECT cohort_month, date_trunc('month', sale_time)::DATE AS sale_month, any_value(customers) AS customers,
       count(DISTINCT customer_id) AS buyers, count(*) AS orders,
       count(DISTINCT customer_id) / any_value(customers) AS retention
FROM sales JOIN registered ON id = customer_id JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, date_trunc('month', sale_time)::DATE"""
