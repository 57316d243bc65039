"""Reading and appending to operational tables of a database over JDBC.

Spark's JDBC source pushes column selection and filters (such as one day of
``sale_time``) into the database's query and can split the read over a
numeric column.  The database's driver must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_options(url: str, table_or_query: str, partition_column: str | None = None, lower_bound: int | None = None,
                 upper_bound: int | None = None, num_partitions: int | None = None, **options: str) -> dict[str, str]:
    """Spark's options for a table or a parenthesised query, which may have an alias.

    A query is passed as a derived table, since Spark splits only those over a column.
    """
    source = table_or_query.strip()
    if source.startswith("(") and source.endswith(")"):
        source += " source_query"
    found = {"url": url, "dbtable": source}
    if partition_column:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("partition_column needs lower_bound, upper_bound and num_partitions")
        found |= {"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                  "upperBound": str(upper_bound), "numPartitions": str(num_partitions)}
    return found | options


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int | None = None,
              **options: str) -> DataFrame:
    """A database table (or a parenthesised query) as a DataFrame.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries that run in parallel.
    """
    if partition_column and num_partitions is None:
        num_partitions = spark.sparkContext.defaultParallelism
    return spark.read.format("jdbc").options(**jdbc_options(
        url, table_or_query, partition_column, lower_bound, upper_bound, num_partitions, **options)).load()


def append_jdbc(df: DataFrame, url: str, table: str, **options: str) -> None:
    """Append rows to a database table, matching columns by name; every partition writes over its own connection.

    A task that fails half-way and runs again may add rows twice: give the table a key, or load a
    staging table first.
    """
    df.write.format("jdbc").options(**jdbc_options(url, table, **options)).mode("append").save()


def one_day(df: DataFrame, ts_col: str, day: str) -> DataFrame:
    """Rows with ``ts_col`` in ``[day 00:00, next day 00:00)``; the filter reaches the source."""
    start = F.to_date(F.lit(day)).cast("timestamp_ntz")
    end = F.date_add(F.to_date(F.lit(day)), 1).cast("timestamp_ntz")
    return df.where((F.col(ts_col) >= start) & (F.col(ts_col) < end))
