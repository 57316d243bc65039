"""Keeping the weekly aggregates current while extract files arrive.

Delivered CSV files land in a folder.  A Structured Streaming query picks up
new files in arrival order (oldest modification time first,
``maxFilesPerTrigger`` per micro-batch).  Each micro-batch:

1. replaces the landed-lines table's partitions of the files it holds (one
   partition per delivered path, so a replayed micro-batch rewrites the same
   partitions and never double counts, and an extract may come in parts);
2. reloads every batch date those files belong to from all lines landed for
   that date, through the warehouse's regular gate-store-aggregate-publish
   load, so a late file for an old date updates that date.  Files that landed
   before they were listed wait in a small table and are loaded with the first
   micro-batch after that.

A file's gate is decided on all of its lines that have landed.  Progress lives
in the checkpoint folder; a restarted query continues with the files it has
not committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesmart import schemas
from salesmart.plans.warehouse import SalesWarehouse
from salesmart.session import bounded_broadcast, working_folder
from salesmart.sinks.files import CSV_READ_OPTIONS
from salesmart.sinks.tables import PartitionedTable
from salesmart.sources.extracts import delivered_name

Listing = DataFrame | Callable[[], DataFrame]


SOURCE = "source"  # the extract's name, a slash and a hash of the delivered path


def landed_lines_table(warehouse: SalesWarehouse) -> PartitionedTable:
    """Raw lines of every landed file, one partition per delivered path."""
    schema = T.StructType([*schemas.CSV_LINE.fields, T.StructField(SOURCE, T.StringType())])
    return PartitionedTable(warehouse.spark, f"{warehouse.database}.landed_parts",
                            f"{warehouse.location}/landed_parts", schema, partition_col=SOURCE).create()


def waiting_files_table(warehouse: SalesWarehouse) -> PartitionedTable:
    """Names of landed files that the listing did not hold yet."""
    schema = T.StructType([T.StructField("file_name", T.StringType())])
    return PartitionedTable(warehouse.spark, f"{warehouse.database}.waiting_files", f"{warehouse.location}/waiting_files",
                            schema, partition_col=None).create()


def read_landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1,
                        max_file_age: str = "1000000d") -> DataFrame:
    """New CSV files under ``landing`` as a stream of raw text lines with their source.

    Files may sit directly in ``landing`` or in ``file_name=<name>``
    folders; the name comes from the folder when present, else the file.
    The default ``max_file_age`` is longer than any file's age, so none is
    skipped for being older than the newest.
    """
    stream = (spark.readStream.options(**CSV_READ_OPTIONS).schema(schemas.CSV_LINE)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .option("maxFileAge", max_file_age)
              .option("recursiveFileLookup", "true")
              .csv(landing))
    source = F.concat(delivered_name(), F.lit("/"), F.hex(F.xxhash64("_metadata.file_path")))
    return stream.select(*schemas.CSV_LINE.fieldNames(), source.alias(SOURCE))


def apply_landed_batch(warehouse: SalesWarehouse, listing: Listing, batch: DataFrame,
                       min_pct: float = 95) -> list:
    """Land one micro-batch of lines and reload the batch dates it touches; return those dates."""
    landed = landed_lines_table(warehouse)
    batch = batch.persist()
    try:
        sources = [r[0] for r in batch.select(SOURCE).distinct().collect()]
        if sources:
            landed.replace_partitions(batch, sources, sources)
    finally:
        batch.unpersist()
    listing = listing() if callable(listing) else listing
    with working_folder(warehouse.spark):
        waiting = waiting_files_table(warehouse)
        arrived = warehouse.spark.createDataFrame([(s.rpartition("/")[0],) for s in sources], "file_name string")
        due = waiting.stage(waiting.read().union(arrived).distinct(), "due-files")
        listed = listing.join(bounded_broadcast(due), "file_name", "left_semi")
        dates = sorted(r.batch_date for r in listed.select("batch_date").where("batch_date is not null").distinct().collect())
        if dates:
            # a filter on the name prunes partitions, as it is part of the partition's value
            name = F.substring_index(SOURCE, "/", 1)
            lines = landed.read().select(name.alias("file_name"), *schemas.CSV_LINE.fieldNames())
            warehouse.load_batches(lines, listing, dates, min_pct=min_pct)
        waiting.overwrite(due.join(listing, "file_name", "left_anti"))
    return dates


def start_weekly_stream(spark: SparkSession, landing: str, listing: Listing, warehouse: SalesWarehouse,
                        checkpoint: str, max_files_per_trigger: int = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Start the streaming load; with ``available_now`` it stops once every present file is done.

    For a stream that keeps running, ``listing`` is a function that reads the listing anew.
    """
    stream = read_landing_stream(spark, landing, max_files_per_trigger)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        apply_landed_batch(warehouse, listing, batch)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
