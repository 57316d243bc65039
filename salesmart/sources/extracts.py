"""Regional sales extracts: raw lines, typed lines and one week's files.

Extract lines are read with a fixed text schema and parsed explicitly, never
by type inference, so a SKU such as '01729' keeps its leading zero and one bad
value cannot turn a whole column into text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import schemas
from salesmart.functions.calendar import batch_date_of_label
from salesmart.functions.parsing import parse_int, parse_long, parse_money, parse_timestamp
from salesmart.sinks.files import CSV_READ_OPTIONS
from salesmart.sources.headed import files_under, plain_path, read_headed
from salesmart.sources.tables import read_table

# Up to this many file names are pushed into the scan as a literal filter.
MAX_PUSHED_FILES = 2_000


def parse_lines(raw: DataFrame) -> DataFrame:
    """Typed view of raw text lines: the six sales fields parsed, nulls for bad values.

    product_id and region stay exactly as written (no trim, no case change).
    Any further columns of ``raw`` (such as ``date``) are kept after them.
    """
    extra = [c for c in raw.columns if c not in schemas.RAW_LINE.fieldNames()]
    return raw.select(
        "file_name",
        parse_long("customer_id").alias("customer_id"),
        F.col("product_id"),
        parse_int("quantity").alias("quantity"),
        parse_money("sale_amount").alias("sale_amount"),
        F.col("region"),
        parse_timestamp("sale_time").alias("sale_time"),
        *extra,
    )


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread rows over every core when the scan yields fewer splits than cores.

    A large table arrives in many more splits than the cluster has cores and
    is left as it is.  A table stored as a few big files (one row group
    cannot be split) would otherwise be parsed by a handful of tasks.  Rows
    are hashed on all their columns: deterministic on retry without the sort
    a round-robin repartition needs, and identical lines stay together.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    return df.repartition(cores, *[F.col(c) for c in df.columns]) if splits < cores else df


def read_raw_lines(spark: SparkSession, root: str, table: str = "order_extracts", spread: bool = False) -> DataFrame:
    """All delivered lines as text, one row per line, repeats kept.

    ``spread`` shuffles a table of fewer splits than cores over all cores.
    """
    lines = read_table(spark, root, table).select(*schemas.RAW_LINE.fieldNames())
    return spread_small_scan(lines) if spread else lines


def read_lines(spark: SparkSession, root: str, table: str = "order_extracts") -> DataFrame:
    """All delivered lines with the fixed sales schema applied."""
    return parse_lines(read_raw_lines(spark, root, table))


def read_listing(spark: SparkSession, root: str, table: str = "extract_files") -> DataFrame:
    """The listing of delivered files: file_name, region, batch_date, landed_at."""
    return read_table(spark, root, table).select(*schemas.EXTRACT_FILE.fieldNames())


def files_of_batch(listing: DataFrame, ds: str, regions: Iterable[str] | None = None) -> DataFrame:
    """Names of the files listed for batch ``ds`` (optionally only some regions)."""
    chosen = listing.where(F.col("batch_date") == F.to_date(F.lit(ds)))
    if regions is not None:
        chosen = chosen.where(F.col("region").isin(list(regions)))
    return chosen.select("file_name").distinct()


def read_batch_lines(spark: SparkSession, raw: DataFrame, listing: DataFrame, ds: str,
                     regions: Iterable[str] | None = None) -> DataFrame:
    """Typed lines of every file listed for batch ``ds``, with ``date = ds``.

    A region with no listed file, or a listed file without lines, adds no rows
    and raises no error; the other regions still load.  A few names are pushed
    into the scan; more are joined.
    """
    files = files_of_batch(listing, ds, regions)
    names = [r.file_name for r in files.limit(MAX_PUSHED_FILES + 1).collect()]
    if len(names) <= MAX_PUSHED_FILES:
        lines = raw.where(F.col("file_name").isin(names)) if names else raw.limit(0)
    else:
        lines = raw.join(files, "file_name", "left_semi").select(*raw.columns)
    return parse_lines(lines).withColumn("date", F.to_date(F.lit(ds)))


def delivered_name(path: Column | None = None) -> Column:
    """The name of the extract that a row was read from (or that ``path`` belongs to).

    A large extract may be a folder ``file_name={name}`` holding its parts.
    """
    path = plain_path() if path is None else path
    folder = F.regexp_extract(path, r"/file_name=([^/]+)/[^/]*$", 1)
    return (F.when(folder != "", F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B"))))
            .otherwise(F.substring_index(path, "/", -1)))


def read_csv_extracts(spark: SparkSession, paths: str | list[str], infer_types: bool = False) -> DataFrame:
    """Read regional CSV extracts into raw text lines, with columns matched by header name.

    ``file_name`` comes from each row's source file.  All files must have the
    same header; one that differs stops the read.  Values are text for
    :func:`parse_lines`.  ``infer_types`` returns the types that Spark infers
    instead, but a SKU stays text and keeps its leading zeros.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    found = reader.option("inferSchema", infer_types).csv(paths).schema
    missing = [c for c in schemas.CSV_LINE.fieldNames() if c not in found.fieldNames()]
    if missing:
        raise ValueError(f"the extracts have no column {', '.join(missing)}")
    kinds = [T.StructField(f.name, T.StringType() if f.name == "product_id" else f.dataType) for f in found]
    lines = (spark.read.options(**CSV_READ_OPTIONS).option("enforceSchema", False)
             .schema(T.StructType(kinds)).csv(paths))
    return lines.select(delivered_name().alias("file_name"), *schemas.CSV_LINE.fieldNames())


# Region, calendar year and ISO week (no leading zero) in the name of a delivered file.
DELIVERED_NAME = r"^(.+)_([0-9]{4})_([1-9][0-9]?)\.csv$"


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file in ``folder``: ``path, file_name, region, batch_date, landed_at``.

    A file named ``{region}_{year}_{ISO week}.csv`` belongs to the first Tuesday of that
    calendar year in that week; any other file has no region and no date.  A file
    landed when it was last modified.
    """
    part = lambda i: F.nullif(F.regexp_extract("file_name", DELIVERED_NAME, i), F.lit(""))
    files = files_under(spark, folder).select("path", delivered_name(F.col("path")).alias("file_name"), "modified")
    dated = files.withColumn("batch_date", batch_date_of_label(part(2), part(3)))
    return dated.select("path", "file_name", F.when(F.col("batch_date").isNotNull(), part(1)).alias("region"),
                        "batch_date", F.col("modified").cast("timestamp_ntz").alias("landed_at"))


def listing_of_files(files: DataFrame) -> DataFrame:
    """One row per extract among ``files``, however many parts it has; files without a date are left out."""
    return (files.where("batch_date is not null").groupBy("file_name", "region", "batch_date")
            .agg(F.max("landed_at").alias("landed_at")))


def listing_of_folder(spark: SparkSession, root: str) -> DataFrame:
    """The listing of a folder of ``{region}_{year}_{ISO week}.csv`` files; other names are left out."""
    return listing_of_files(delivered_files(spark, root))


def read_delivered(spark: SparkSession, paths: Sequence[str], multi_line: bool = False) -> DataFrame:
    """Raw text lines of extracts whose columns may stand in any order; a missing column is null."""
    rows = read_headed(spark, paths, schemas.CSV_LINE.fieldNames(), multi_line)
    return rows.select(delivered_name(F.col("path")).alias("file_name"), *schemas.CSV_LINE.fieldNames())


def read_csv_batch(spark: SparkSession, root: str, ds: str, regions: Iterable[str]) -> DataFrame:
    """Lines of the regional files of batch ``ds`` in a folder, with ``date = ds``.

    The folder is listed once; regions without a file are skipped and the
    others still load.
    """
    wanted = delivered_files(spark, root).where(
        (F.col("batch_date") == F.to_date(F.lit(ds))) & F.col("region").isin(list(regions)))
    lines = read_delivered(spark, [r.path for r in wanted.select("path").collect()])
    return parse_lines(lines).withColumn("date", F.to_date(F.lit(ds)))
