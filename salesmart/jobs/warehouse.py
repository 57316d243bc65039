"""Warehouse jobs: the weekly load, publishing, backfills, reruns and deletes.

Each job builds its warehouse in a fresh folder under the cluster's shared
folder (``spark.checkpoint.dir``), registered in a fresh catalog database, and
returns the table the job is about, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import schemas
from salesmart.functions.calendar import batch_date_of, week_start
from salesmart.jobs.extracts import BATCH_COMPLETENESS_REPORT_SQL
from salesmart.jobs.lines_sql import ACCEPTED_FILES_CTE, GATED_LINES_CTE, WEEKLY_AGGREGATE_CTE
from salesmart.operators.customers import text_limit_violations
from salesmart.operators.ids import assign_ids, max_id
from salesmart.operators.quality import listing_size, quality_gate, quarantine
from salesmart.plans import maintenance
from salesmart.plans.warehouse import SalesWarehouse
from salesmart.session import new_run_dir
from salesmart.sinks.files import read_split_csv, write_split_csv
from salesmart.sinks.tables import PartitionedTable
from salesmart.sources.extracts import read_lines, read_listing, read_raw_lines
from salesmart.sources.tables import read_table

FIRST_BATCH, LAST_BATCH = "2024-03-12", "2024-09-03"

# Quarantined extract lines: the original text and why the line was not stored.
QUARANTINE_TABLE = T.StructType([*schemas.RAW_LINE.fields, T.StructField("reason", T.StringType())])

# Ids of appended orders increase with batch date and sale time.
ORDER_ID_ORDER_BY_TIME = ("date", "sale_time", "region", "customer_id", "product_id", "quantity",
                          "sale_amount", "file_name")


def batch_dates(first: str = FIRST_BATCH, last: str = LAST_BATCH) -> list[dt.date]:
    """Weekly batch dates from ``first`` to ``last`` (both Tuesdays)."""
    start, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [start + dt.timedelta(days=7 * i) for i in range((end - start).days // 7 + 1)]


def new_warehouse(spark: SparkSession, purpose: str) -> SalesWarehouse:
    """An empty warehouse in a fresh run folder and catalog database."""
    location = new_run_dir(spark, purpose)
    database = f"salesmart_{purpose.replace('-', '_')}_{uuid.uuid4().hex[:8]}"
    return SalesWarehouse(spark, location, database)


def weekly_load_and_aggregate(spark: SparkSession, root: str, ds: str = "2024-04-16") -> DataFrame:
    """The scheduled weekly job for batch ``ds``: gate, store orders, aggregate, replace ``ds``.

    Missing, empty and rejected files contribute nothing; running it again
    leaves the same stored rows.  Returns the stored aggregates of ``ds``.
    """
    wh = new_warehouse(spark, "weekly-load")
    wh.load_batches(read_raw_lines(spark, root), read_listing(spark, root), [ds], publish=False)
    return wh.aggregates([ds])


def publish_serving_aggregates(spark: SparkSession, root: str, ds: str = "2024-04-16") -> DataFrame:
    """Load batch ``ds`` and publish its aggregates to the serving table; return the serving rows."""
    wh = new_warehouse(spark, "publish")
    wh.load_batches(read_raw_lines(spark, root), read_listing(spark, root), [ds], publish=False)
    wh.publish([ds])
    return wh.serving.read().where(F.col("date") == F.to_date(F.lit(ds))).select(
        "region", "product_id", "quantity", "sale_amount", "aov", "date", "load_at")


def backfill_weeks(spark: SparkSession, root: str, first: str = FIRST_BATCH,
                   last: str = LAST_BATCH) -> DataFrame:
    """Load every weekly batch from ``first`` to ``last`` in one run; return the report."""
    wh = new_warehouse(spark, "backfill")
    return wh.load_batches(read_raw_lines(spark, root), read_listing(spark, root), batch_dates(first, last))


class _Stopped(Exception):
    pass


def resume_interrupted_backfill(spark: SparkSession, root: str, chunk_weeks: int = 9,
                                stop_in_chunk: int = 2) -> DataFrame:
    """A backfill stopped part-way (orders of one chunk written, nothing else) and restarted.

    The restart skips the chunks that finished and redoes the interrupted
    one; the returned aggregate table equals one uninterrupted run.
    """
    wh = new_warehouse(spark, "resume")
    raw, listing, dates = read_raw_lines(spark, root), read_listing(spark, root), batch_dates()
    seen = []

    def stop_mid_chunk(step: str, chunk: list) -> None:
        if step == "orders":
            seen.append(chunk)
            if len(seen) == stop_in_chunk:
                raise _Stopped()

    try:
        wh.load_batches(raw, listing, dates, chunk_weeks=chunk_weeks, on_step=stop_mid_chunk)
    except _Stopped:
        pass
    wh.load_batches(raw, listing, dates, chunk_weeks=chunk_weeks, resume=True)
    return wh.aggregates()


def incremental_new_files_load(spark: SparkSession, root: str,
                               cutoff: str = "2024-06-01 00:00:00") -> DataFrame:
    """Reload only the dates that received files after ``cutoff``; return their aggregates.

    The warehouse first holds what had landed by the cutoff; then every date
    with a file landed later is rebuilt from all of its files, late ones
    included, and the other dates are left as they were.
    """
    wh = new_warehouse(spark, "incremental")
    raw, listing = read_raw_lines(spark, root), read_listing(spark, root)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    wh.load_batches(raw, listing.where(F.col("landed_at") <= cut), batch_dates())
    affected = sorted(r.batch_date for r in
                      listing.where(F.col("landed_at") > cut).select("batch_date").distinct().collect())
    if affected:
        wh.load_batches(raw, listing, affected)
    return wh.aggregates(affected)


def customer_erasure_rebuild(spark: SparkSession, root: str, start: str = "2024-04-01 00:00:00",
                             end: str = "2024-04-08 00:00:00") -> DataFrame:
    """Erase customers registered in ``[start, end)`` with their loaded sales; rebuild affected dates.

    Gate decisions stay as made on the original files.  Returns the rebuilt
    aggregates of the affected dates.
    """
    wh = new_warehouse(spark, "erasure")
    wh.load_batches(read_raw_lines(spark, root), read_listing(spark, root), batch_dates(), publish=False)
    customers = _customers_table(spark, root, wh)
    reg = F.col("registered_at")
    chosen = customers.read().where((reg >= F.lit(start).cast("timestamp_ntz"))
                                    & (reg < F.lit(end).cast("timestamp_ntz")))
    dates = wh.erase_customers(chosen.select(F.col("id").alias("customer_id")), customers)
    return wh.aggregates(dates)


STORE_ORDERS_TABLE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("sale_amount", T.FloatType()),
    T.StructField("region", T.StringType()),
    T.StructField("sale_time", T.TimestampNTZType()),
    T.StructField("date", T.DateType()),
])
STORE_ORDER_COLUMNS = STORE_ORDERS_TABLE.fieldNames()[:-1]

CUSTOMERS_TABLE = T.StructType([*schemas.CUSTOMERS.fields, T.StructField("registered_week", T.DateType())])


def _store_orders_table(spark: SparkSession, root: str, wh: SalesWarehouse) -> PartitionedTable:
    """The shop's stored orders, partitioned by the batch date of their sale time."""
    table = PartitionedTable(spark, f"{wh.database}.store_orders", f"{wh.location}/store_orders",
                             STORE_ORDERS_TABLE).create()
    table.append(read_table(spark, root, "store_orders").withColumn("date", batch_date_of("sale_time")))
    return table


def _customers_table(spark: SparkSession, root: str, wh: SalesWarehouse) -> PartitionedTable:
    """The shop's customers, partitioned by registration week."""
    table = PartitionedTable(spark, f"{wh.database}.customers", f"{wh.location}/customers",
                             CUSTOMERS_TABLE, partition_col="registered_week").create()
    table.append(read_table(spark, root, "shop_customers")
                 .withColumn("registered_week", week_start("registered_at")))
    return table


def replace_time_range(spark: SparkSession, root: str, start: str = "2023-11-03 00:00:00",
                           end: str = "2023-11-10 00:00:00") -> DataFrame:
    """Replace the stored orders of ``[start, end)`` with one row per distinct sale.

    A week loaded twice holds each sale twice under new ids; the replacement
    keeps each distinct sale once, with its smallest id.  Only the touched
    date partitions are rewritten, from a staged copy.  Returns the whole
    table afterwards.
    """
    wh = new_warehouse(spark, "replace-range")
    table = _store_orders_table(spark, root, wh)
    fields = ["customer_id", "product_id", "quantity", "sale_amount", "region", "sale_time", "date"]

    def one_per_sale(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*fields).agg(F.min("id").alias("id"))

    maintenance.replace_time_range(table, "sale_time", start, end, one_per_sale)
    return table.read().select(*STORE_ORDER_COLUMNS)


def cascade_delete_customers(spark: SparkSession, root: str, start: str = "2023-10-02 00:00:00",
                             end: str = "2023-10-09 00:00:00") -> DataFrame:
    """Delete customers registered in ``[start, end)`` with all their orders.

    Both tables are rewritten only in the partitions they touch, each from a
    staged copy.  Returns the orders that remain.
    """
    wh = new_warehouse(spark, "cascade")
    orders = _store_orders_table(spark, root, wh)
    customers = _customers_table(spark, root, wh)
    reg = F.col("registered_at")
    chosen = (reg >= F.lit(start).cast("timestamp_ntz")) & (reg < F.lit(end).cast("timestamp_ntz"))
    maintenance.cascade_delete(customers, orders, "id", "customer_id", chosen)
    return orders.read().select(*STORE_ORDER_COLUMNS)


def load_customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Write customers that fit the operational column limits; quarantine the others.

    Lengths are counted in code points as stored.  Rejected rows go to a
    quarantine table with the first failing column.  Returns the accepted
    customers read back from the table.
    """
    wh = new_warehouse(spark, "customers")
    customers = read_table(spark, root, "shop_customers")
    failing = text_limit_violations(customers, schemas.CUSTOMER_TEXT_LIMITS)
    checked = customers.withColumn("_failing", failing)
    accepted = PartitionedTable(spark, f"{wh.database}.customers", f"{wh.location}/customers",
                                CUSTOMERS_TABLE, partition_col="registered_week")
    accepted.append(checked.where(F.col("_failing").isNull())
                    .withColumn("registered_week", week_start("registered_at")))
    quarantine = PartitionedTable(
        spark, f"{wh.database}.customers_quarantine", f"{wh.location}/customers_quarantine",
        T.StructType([*schemas.CUSTOMERS.fields, T.StructField("failing_column", T.StringType())]),
        partition_col=None)
    quarantine.append(checked.where(F.col("_failing").isNotNull())
                      .withColumnRenamed("_failing", "failing_column"))
    return accepted.read().select(*schemas.CUSTOMERS.fieldNames())


def append_orders_with_ids(spark: SparkSession, root: str) -> DataFrame:
    """Append accepted complete lines to the orders table with ids after the existing ones.

    The orders table is created on first use; ids continue after the larger
    of its own and the shop's stored order ids, increasing with (date,
    sale_time).  Returns the appended rows read back.
    """
    wh = new_warehouse(spark, "append-orders")
    listing = read_listing(spark, root)
    gated = quality_gate(read_lines(spark, root), listing, listing_rows=listing_size(listing))
    stored = max_id(read_table(spark, root, "store_orders").select("id"))

    def after_stored(n: int) -> int:
        last = wh.reserve_ids(wh.orders, 0)
        wh.reserve_ids(wh.orders, max(stored - last, 0) + n)
        return max(stored, last)

    wh.orders.append(assign_ids(gated, ORDER_ID_ORDER_BY_TIME, after_stored), arranged=True)
    return wh.orders.read().select(*schemas.ORDERS.fieldNames())


def quarantine_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every extract line the weekly load does not store, with its reason, in a side table."""
    wh = new_warehouse(spark, "quarantine")
    table = PartitionedTable(spark, f"{wh.database}.line_quarantine", f"{wh.location}/line_quarantine",
                             QUARANTINE_TABLE, partition_col="reason")
    table.append(quarantine(read_raw_lines(spark, root), read_listing(spark, root)))
    return table.read().select(*QUARANTINE_TABLE.fieldNames())




def split_extracts_to_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write listed files' lines as one headed CSV per (region, batch date); return the counts.

    Fields are written as their original text.  Only the (region, date)
    folders written are replaced.  Returns one row per written CSV with its
    number of data lines, counted from the written files.
    """
    out = new_run_dir(spark, "split-csv")
    listing = read_listing(spark, root)
    write_split_csv(read_raw_lines(spark, root), listing, out)
    back = read_split_csv(spark, out)
    return back.groupBy(F.col("file_region").alias("region"), "date").agg(F.count(F.lit(1)).alias("lines"))


WEEKLY_LOAD_AND_AGGREGATE_SQL = "WITH " + WEEKLY_AGGREGATE_CTE + """
SELECT date, region, product_id, quantity, sale_amount, aov FROM weekly WHERE date = DATE '2024-04-16'"""

BACKFILL_WEEKS_SQL = BATCH_COMPLETENESS_REPORT_SQL

RESUME_INTERRUPTED_BACKFILL_SQL = "WITH " + WEEKLY_AGGREGATE_CTE + """
SELECT date, region, product_id, quantity, sale_amount, aov FROM weekly
WHERE date BETWEEN DATE '2024-03-12' AND DATE '2024-09-03'"""

INCREMENTAL_NEW_FILES_LOAD_SQL = "WITH " + WEEKLY_AGGREGATE_CTE + """
SELECT date, region, product_id, quantity, sale_amount, aov FROM weekly
WHERE date IN (SELECT batch_date FROM extract_files WHERE landed_at > TIMESTAMP '2024-06-01 00:00:00')"""

CUSTOMER_ERASURE_REBUILD_SQL = "WITH " + GATED_LINES_CTE + """,
erased AS (
  SELECT id FROM shop_customers
  WHERE registered_at >= TIMESTAMP '2024-04-01 00:00:00' AND registered_at < TIMESTAMP '2024-04-08 00:00:00'
),
affected AS (SELECT DISTINCT date FROM gated WHERE customer_id IN (SELECT id FROM erased)),
remaining AS (
  SELECT * FROM gated
  WHERE date IN (SELECT date FROM affected) AND customer_id NOT IN (SELECT id FROM erased)
)
SELECT date, region, product_id, sum(quantity)::BIGINT AS quantity,
       sum(sale_amount)::DECIMAL(28,2) AS sale_amount, sum(sale_amount)::DOUBLE / count(*) AS aov
FROM remaining GROUP BY date, region, product_id"""

REPLACE_TIME_RANGE_SQL = """
WITH inside AS (
  SELECT * FROM store_orders
  WHERE sale_time >= TIMESTAMP '2023-11-03 00:00:00' AND sale_time < TIMESTAMP '2023-11-10 00:00:00'
)
SELECT * FROM store_orders
WHERE sale_time IS NULL OR sale_time < TIMESTAMP '2023-11-03 00:00:00'
   OR sale_time >= TIMESTAMP '2023-11-10 00:00:00'
UNION ALL
SELECT min(id) AS id, customer_id, product_id, quantity, sale_amount, region, sale_time
FROM inside GROUP BY customer_id, product_id, quantity, sale_amount, region, sale_time"""

CASCADE_DELETE_CUSTOMERS_SQL = """
SELECT * FROM store_orders
WHERE customer_id IS NULL OR customer_id NOT IN (
  SELECT id FROM shop_customers
  WHERE registered_at >= TIMESTAMP '2023-10-02 00:00:00' AND registered_at < TIMESTAMP '2023-10-09 00:00:00')"""

LOAD_CUSTOMER_DIMENSION_SQL = """
SELECT * FROM shop_customers
WHERE coalesce(length(first_name), 0) <= 50 AND coalesce(length(second_name), 0) <= 50
  AND coalesce(length(surname), 0) <= 50 AND coalesce(length(region), 0) <= 50
  AND coalesce(length(city), 0) <= 50 AND coalesce(length(address), 0) <= 200"""

QUARANTINE_REJECTED_LINES_SQL = "WITH " + ACCEPTED_FILES_CTE + """,
listed_counts AS (
  SELECT c.file_name, (f.file_name IS NOT NULL) AS listed,
         (c.lines > 0 AND c.complete_lines * 100 >= 95 * c.lines) AS passes
  FROM file_counts c LEFT JOIN extract_files f ON f.file_name = c.file_name
)
SELECT o.file_name, o.customer_id, o.product_id, o.quantity, o.sale_amount, o.region, o.sale_time,
       CASE WHEN NOT s.listed THEN 'unlisted_file' WHEN NOT s.passes THEN 'file_rejected'
            ELSE 'incomplete' END AS reason
FROM (SELECT *, row_number() OVER () AS rn FROM order_extracts) o
JOIN (SELECT *, row_number() OVER () AS rn FROM flagged) l ON l.rn = o.rn
JOIN listed_counts s ON s.file_name = o.file_name
WHERE NOT s.listed OR NOT s.passes OR NOT l.complete"""

SPLIT_EXTRACTS_TO_CSV_SQL = """
SELECT f.region, f.batch_date AS date, count(*) AS lines
FROM order_extracts o JOIN extract_files f ON f.file_name = o.file_name
GROUP BY f.region, f.batch_date"""

