"""Partitioned Parquet tables in the Spark catalog, replaced a partition at a time.

Tables are registered with ``CREATE TABLE ... USING parquet PARTITIONED BY
... LOCATION``.  Writes go through ``INSERT`` so that Spark itself manages the
files:

* ``append`` adds rows, aligning columns by name;
* ``replace_partitions`` overwrites exactly the partitions that receive rows
  (dynamic overwrite) and clears requested partitions that end up empty with a
  static ``INSERT OVERWRITE ... PARTITION`` of no rows, so a rerun never leaves
  stale rows behind;
* ``stage`` writes a frame under the shared folder first, for rewrites whose
  new content is computed from the table being replaced.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.session import staging_path

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


@contextlib.contextmanager
def dynamic_overwrite(spark: SparkSession):
    """Make ``INSERT OVERWRITE`` replace only the partitions it writes."""
    previous = spark.conf.get(_OVERWRITE_MODE)
    spark.conf.set(_OVERWRITE_MODE, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(_OVERWRITE_MODE, previous)


def _sql_literal(value, data_type: T.DataType) -> str:
    if value is None:
        return "NULL"
    if isinstance(data_type, T.DateType):
        return f"DATE'{value.isoformat() if isinstance(value, dt.date) else value}'"
    if isinstance(data_type, T.StringType):
        return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


class PartitionedTable:
    """A catalog table stored as Parquet under ``location``, partitioned by one column."""

    def __init__(self, spark: SparkSession, name: str, location: str, schema: T.StructType,
                 partition_col: str | None = "date", sort_cols: Sequence[str] = ()):
        self.spark = spark
        self.name = name
        self.location = location.rstrip("/")
        self.schema = schema
        self.partition_col = partition_col
        self.sort_cols = tuple(sort_cols)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def create(self) -> PartitionedTable:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        parts = f" PARTITIONED BY (`{self.partition_col}`)" if self.partition_col else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({cols}) USING parquet"
                       f"{parts} LOCATION '{self.location}'")
        return self

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _ordered(self, df: DataFrame, arranged: bool = False) -> DataFrame:
        """Columns by name in table order, partition column last (insert order).

        Rows already ``arranged`` by partition are not shuffled again.
        """
        cols = [c for c in self.columns if c != self.partition_col]
        if self.partition_col:
            cols.append(self.partition_col)
        out = df.select(*[F.col(c).cast(self.schema[c].dataType).alias(c) for c in cols])
        if self.sort_cols:
            out = out.repartitionByRange(*self.sort_cols).sortWithinPartitions(*self.sort_cols)
        elif self.partition_col and not arranged:
            # Few files per partition; adaptive execution still splits a hot partition.
            out = out.hint("rebalance", self.partition_col)
        return out

    def append(self, df: DataFrame, arranged: bool = False) -> None:
        """Append rows by column name; the table is created on first use."""
        self.create()
        self._ordered(df, arranged).write.insertInto(self.name)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table with ``df`` (``df`` must not read this table)."""
        self.create()
        self._ordered(df).write.insertInto(self.name, overwrite=True)

    def clear_partition(self, value) -> None:
        """Remove every row of one partition (Spark deletes the partition's files)."""
        cols = [f for f in self.schema.fields if f.name != self.partition_col]
        select = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in cols)
        lit = _sql_literal(value, self.schema[self.partition_col].dataType)
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION (`{self.partition_col}` = {lit}) "
                       f"SELECT {select} FROM range(0)")

    def replace_partitions(self, df: DataFrame, partitions: Iterable, nonempty: Iterable | None = None,
                           arranged: bool = False) -> None:
        """Make each listed partition hold exactly the rows of ``df`` for it.

        Partitions with rows in ``df`` are overwritten in one dynamic write;
        listed partitions without rows are cleared.  ``nonempty`` (the
        partitions known to have rows) saves a pass over ``df``; ``df`` must
        only hold rows of listed partitions and must not read this table
        (stage it first otherwise).  ``arranged`` rows already lie together by
        partition, as after ``assign_ids`` ordered by it first.
        """
        self.create()
        wanted = {_norm(p) for p in partitions}
        if nonempty is None:
            nonempty = [r[0] for r in df.select(self.partition_col).distinct().collect()]
        present = {_norm(p) for p in nonempty} & wanted
        if present:
            # The frame may belong to another session (a streaming micro-batch).
            with dynamic_overwrite(self.spark), dynamic_overwrite(df.sparkSession):
                self._ordered(df, arranged).write.insertInto(self.name, overwrite=True)
        for value in sorted(wanted - present, key=lambda v: (v is None, str(v))):
            self.clear_partition(value)
        self.spark.catalog.refreshTable(self.name)

    def stage(self, df: DataFrame, purpose: str = "stage") -> DataFrame:
        """Write ``df`` under the shared folder and return it read back.

        Used before overwriting a table with content derived from itself;
        the staged copy also cuts the lineage, so a lost executor does not
        recompute from a half-replaced table.
        """
        path = staging_path(self.spark, purpose)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def _norm(value):
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, str):
        try:
            return dt.date.fromisoformat(value)
        except ValueError:
            return value
    return value
