"""The sales warehouse: weekly loads, backfills, publishing and erasure.

Tables (Parquet, partitioned by batch ``date``, registered in the catalog):

* ``orders``: accepted complete extract lines with surrogate ids;
* ``orders_agg``: weekly (date, region, product_id) aggregates with ids;
* ``serving_orders_agg``: the published copy, without id, with ``load_at``,
  stored sorted by (date, region, product_id);
* ``load_log``: the completeness report of the last load of each date;
* ``reserved_ids``: the last id given out for orders and aggregates, so that a
  load reads no other date's rows to continue after them.

Every load replaces whole dates, so rerunning a date, a range or an
interrupted backfill gives the same tables as one clean run (apart from
``load_at``, and the ids of dates whose number of rows changed).  Many weeks load in one plan: one scan of their files, one
shuffle per step, not one job per file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import schemas
from salesmart.functions.codes import SALES_REGIONS
from salesmart.functions.parsing import parse_long
from salesmart.operators.aggregates import AGG_KEYS, aggregate_sales
from salesmart.operators.ids import assign_ids, max_id
from salesmart.operators.quality import (ACCEPTED, MIN_COMPLETE_PCT, drop_incomplete,
                                         file_line_counts, report_from_counts)
from salesmart.plans.maintenance import rewrite_partitions
from salesmart.session import bounded_broadcast, cut_lineage, working_folder
from salesmart.sinks.tables import PartitionedTable
from salesmart.sources.extracts import parse_lines

ORDERS_AGG_TABLE = T.StructType([T.StructField("id", T.LongType()), *schemas.ORDERS_AGG.fields])

LOAD_LOG = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("lines", T.LongType()),
    T.StructField("complete_lines", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("date", T.DateType()),
])

RESERVED_IDS = T.StructType([
    T.StructField("sequence", T.StringType()),
    T.StructField("last_id", T.LongType()),
    T.StructField("ids", T.LongType()),
    T.StructField("dates", T.StringType()),
    T.StructField("reserved_at", T.TimestampType()),
])

REPORT_COLUMNS = ("date", "region", "file_name", "lines", "complete_lines", "status")

# Order in which loaded lines receive ids: by batch, region and sale time.
ORDER_ID_ORDER = ("date", "region", "sale_time", "customer_id", "product_id", "quantity",
                  "sale_amount", "file_name")

StepHook = Callable[[str, list], None]

# Up to this many file names are pushed into the scan as a literal filter.
MAX_PUSHED_FILES = 2_000


def _dates(values: Sequence) -> list[dt.date]:
    return sorted({v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v)) for v in values})


class SalesWarehouse:
    """The warehouse's tables under ``location``, registered in ``database``."""

    def __init__(self, spark: SparkSession, location: str, database: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

        def table(name, schema, partition_col="date", sort_cols=()):
            return PartitionedTable(spark, f"{database}.{name}", f"{self.location}/{name}", schema,
                                    partition_col, sort_cols).create()

        self.orders = table("orders", schemas.ORDERS)
        self.orders_agg = table("orders_agg", ORDERS_AGG_TABLE)
        self.serving = table("serving_orders_agg", schemas.SERVING_AGG,
                             sort_cols=("date", "region", "product_id"))
        self.load_log = table("load_log", LOAD_LOG)
        self.reserved_ids = table("reserved_ids", RESERVED_IDS, partition_col=None)

    def reserve_ids(self, table: PartitionedTable, n: int, dates: Sequence[dt.date] = ()) -> int:
        """Reserve ``n`` ids of ``table`` and return the id before them.

        Rows that replace all of ``dates`` get the ids reserved for these dates
        before, if there were as many.  Otherwise new ids follow; they are reserved
        before rows are written, so a load that stops leaves a gap.  Only one load
        may run at a time.  The first reservation of a table that holds rows
        already reads their ids once.
        """
        label = ",".join(map(str, sorted(dates)))
        found = self.reserved_ids.read().where(F.col("sequence") == table.name).agg(
            F.max("last_id"), F.max(F.when((F.col("dates") == label) & (F.col("ids") == n), F.col("last_id")))).first()
        if label and found[1] is not None:
            return found[1] - n
        last = found[0] if found[0] is not None else max_id(table.read().select("id"))
        if n:
            mark = self.spark.createDataFrame([(table.name, last + n, n, label)],
                                              "sequence string, last_id bigint, ids bigint, dates string")
            self.reserved_ids.append(mark.coalesce(1).withColumn("reserved_at", F.current_timestamp()))
        return last

    # -- loading ---------------------------------------------------------------

    def load_batches(self, raw: DataFrame, listing: DataFrame, dates: Sequence,
                     min_pct: float = MIN_COMPLETE_PCT, regions: Sequence[str] = SALES_REGIONS,
                     chunk_weeks: int | None = None, resume: bool = False, publish: bool = True,
                     on_step: StepHook | None = None) -> DataFrame:
        """Load (or reload) every batch date in ``dates``; return their completeness report.

        Each chunk of ``chunk_weeks`` dates (all at once by default) is read
        with one scan, gated per file, stored as orders, aggregated and
        published, replacing those dates in every table; a date without an
        accepted file ends empty.  Files of any region in the listing are
        loaded; ``regions`` are those that owe a file each week, and the ones
        that the returned report covers.  The chunk's report is logged last, so with
        ``resume`` a restarted run skips only dates whose chunk finished and
        redoes a chunk stopped part-way.  ``on_step(step, dates)`` is called
        after each step.
        """
        wanted = _dates(dates)
        done = {r.date for r in self.load_log.read().select("date").distinct().collect()}
        todo = [d for d in wanted if d not in done] if resume else wanted
        if not resume:
            # a reload that stops part-way must not look finished to a later resume
            self.load_log.replace_partitions(self.load_log.read(), done & set(wanted), set())
        size = chunk_weeks or max(len(todo), 1)
        for i in range(0, len(todo), size):
            with working_folder(self.spark):
                self._load_chunk(raw, listing, todo[i:i + size], min_pct, regions, publish, on_step)
        return self.report(wanted).where(F.col("region").isin(list(regions)))

    def _load_chunk(self, raw: DataFrame, listing: DataFrame, dates: list[dt.date], min_pct: float,
                    regions: Sequence[str], publish: bool, on_step: StepHook | None) -> None:
        spark = self.spark
        hook = on_step or (lambda step, ds: None)
        chunk_listing = listing.where(F.col("batch_date").isin(dates))
        names = [r.file_name for r in chunk_listing.select("file_name").distinct()
                 .limit(MAX_PUSHED_FILES + 1).collect()]
        n_files = len(names)
        if n_files <= MAX_PUSHED_FILES:
            # A literal list reaches the Parquet scan, where statistics skip other files' row groups.
            chunk_raw = raw.where(F.col("file_name").isin(names))
        else:
            n_files = chunk_listing.count()
            chunk_raw = raw.join(bounded_broadcast(chunk_listing.select("file_name"), known_rows=n_files),
                                 "file_name", "left_semi")
        lines = parse_lines(chunk_raw)

        counts = file_line_counts(lines)
        grid = spark.createDataFrame([(d, r) for d in dates for r in regions], "date date, region string")
        grid = grid.union(chunk_listing.select("batch_date", "region")).distinct()
        report = cut_lineage(report_from_counts(chunk_listing, counts, grid, min_pct))
        # One report row per expected or listed file of the chunk: a bounded size.
        report_rows = 2 * n_files + len(dates) * len(regions)
        accepted = report.where(F.col("status") == ACCEPTED).select("file_name", "date")
        nonempty = {r.date for r in accepted.select("date").distinct().collect()}
        accepted = bounded_broadcast(accepted, known_rows=report_rows)
        gated = drop_incomplete(lines).join(accepted, "file_name")

        orders = assign_ids(gated, ORDER_ID_ORDER, lambda n: self.reserve_ids(self.orders, n, dates))
        self.orders.replace_partitions(orders, dates, nonempty, arranged=True)
        hook("orders", dates)

        self.rebuild_aggregates(dates, nonempty)
        hook("aggregates", dates)
        if publish:
            self.publish(dates, nonempty=nonempty)
            hook("published", dates)

        self._log(report, dates)
        hook("logged", dates)

    def _log(self, report: DataFrame, dates: list) -> None:
        log = (report.select(*REPORT_COLUMNS).withColumn("run_id", F.lit(self.spark.sparkContext.applicationId))
               .withColumn("loaded_at", F.current_timestamp()))
        self.load_log.replace_partitions(log, dates, set(dates))

    def log_unloaded(self, files: DataFrame) -> None:
        """Keep the report rows of files that belong to no date, in place of those kept before."""
        if not files.isEmpty():
            self._log(files, [None])
        elif not self.load_log.read().where("date is null").isEmpty():
            self.load_log.clear_partition(None)

    def rebuild_aggregates(self, dates: Sequence, nonempty=None, orders: DataFrame | None = None) -> None:
        """Recompute the aggregates of ``dates`` from the stored (or the given) orders and replace them."""
        dates = _dates(dates)
        stored = (orders if orders is not None else self.orders.read()).where(F.col("date").isin(dates))
        agg = aggregate_sales(stored)
        numbered = assign_ids(agg, AGG_KEYS, lambda n: self.reserve_ids(self.orders_agg, n, dates))
        self.orders_agg.replace_partitions(numbered, dates, nonempty, arranged=True)

    def publish(self, dates: Sequence, load_at: dt.datetime | None = None, nonempty=None) -> None:
        """Copy the aggregates of ``dates`` to the serving table, replacing those dates.

        The operational id is dropped and every row gets the same ``load_at``,
        taken when publishing starts.
        """
        dates = _dates(dates)
        stamp = load_at or dt.datetime.now(dt.timezone.utc)
        rows = (self.orders_agg.read().where(F.col("date").isin(dates)).drop("id")
                .withColumn("load_at", F.lit(stamp).cast("timestamp")))
        self.serving.replace_partitions(rows, dates, nonempty)

    # -- reading ---------------------------------------------------------------

    def report(self, dates: Sequence) -> DataFrame:
        return self.load_log.read().where(F.col("date").isin(_dates(dates))).select(*REPORT_COLUMNS)

    def aggregates(self, dates: Sequence | None = None) -> DataFrame:
        """Operational aggregates without the id (optionally only some dates)."""
        df = self.orders_agg.read()
        if dates is not None:
            df = df.where(F.col("date").isin(_dates(dates)))
        return df.select(*schemas.ORDERS_AGG.fieldNames())

    # -- deletes ---------------------------------------------------------------

    def erase_customers(self, customer_ids: DataFrame, customers: PartitionedTable | None = None,
                        customer_key: str = "id", landed: PartitionedTable | None = None) -> list[dt.date]:
        """Remove the given customers, their orders, and rebuild every date their orders touched.

        ``customer_ids`` has one column ``customer_id``.  When a
        ``customers`` table is given, those customers are deleted from it
        too, and from ``landed``, a table of raw extract lines, their lines.
        Only touched partitions are rewritten, each from a staged copy, and these
        copies are deleted at the end: no file of the warehouse holds an erased row.
        What is derived from orders is replaced before the orders, and these
        before the customers, so a rerun after a stop still finds what is left
        to do.  Published dates are published again.
        Gate decisions are not revisited.  Returns the affected dates.
        """
        with working_folder(self.spark):
            ids = customer_ids.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
            ids = self.orders.stage(ids, "erased-ids")
            n_ids = ids.count()
            dates = self._erase_orders(bounded_broadcast(ids, known_rows=n_ids))
            for table, key in ((landed, parse_long("customer_id")), (customers, F.col(customer_key))):
                if table is not None and n_ids:
                    keyed = bounded_broadcast(ids.withColumnRenamed("customer_id", "_erased"), known_rows=n_ids)
                    match = key == F.col("_erased")
                    parts = [r[0] for r in table.read().join(keyed, match, "left_semi")
                             .select(table.partition_col).distinct().collect()]
                    rewrite_partitions(table, parts, lambda rows: rows.join(keyed, match, "left_anti"), "erase")
        return dates

    def _erase_orders(self, ids: DataFrame) -> list[dt.date]:
        orders = self.orders.read()
        dates = sorted(r.date for r in orders.select("date", "customer_id").join(ids, "customer_id", "left_semi")
                       .select("date").distinct().collect())
        if dates:
            kept = orders.where(F.col("date").isin(dates)).join(ids, "customer_id", "left_anti")
            staged = self.orders.stage(kept, "erase-orders")
            published = self.serving.read().where(F.col("date").isin(dates)).select("date").distinct()
            published = [r.date for r in published.collect()]
            self.rebuild_aggregates(dates, orders=staged)
            if published:
                self.publish(published)
            self.orders.replace_partitions(staged, dates)
        return dates
