"""Ordered numbering and running sums without a single-partition window.

A global ``row_number()`` or running ``sum()`` in Spark needs one task for the
whole table.  Here rows are range-partitioned on the sort key (sampling
balances the ranges, so a hot leading value spreads over tasks), numbered or
summed within each range, and shifted by the totals of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import cut_lineage


def _ranges(df: DataFrame, cols: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition on ``cols``; without a count, adaptive execution sizes the ranges.

    Coalescing only merges neighbouring ranges, so range order is kept.
    """
    return df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)


def ordered_running_sum(df: DataFrame, order_cols: Sequence[str | Column], value: Column,
                        out_col: str, start: int | Column = 0, partitions: int | None = None) -> DataFrame:
    """Add ``out_col = start + sum(value)`` over all rows up to and including each row.

    The range-partitioned rows are checkpointed so that the per-range totals
    and the rows they shift come from the same layout.  Rows tied on
    ``order_cols`` are summed in an arbitrary but fixed order.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    within = (Window.partitionBy("_range").orderBy(*cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranged = (_ranges(df.withColumn("_value", value), cols, partitions)
              .withColumn("_range", F.spark_partition_id())
              .withColumn("_local", F.sum("_value").over(within)))
    ranged = cut_lineage(ranged)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: bounded by the partition count.
    offsets = (ranged.groupBy("_range").agg(F.sum("_value").alias("_total"))
               .withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0))))
    base = F.lit(start) if isinstance(start, int) else start
    return (ranged.join(F.broadcast(offsets.select("_range", "_offset")), "_range")
            .withColumn(out_col, base + F.col("_offset") + F.col("_local"))
            .drop("_range", "_value", "_local", "_offset"))


def assign_ids(df: DataFrame, order_cols: Sequence[str | Column], start_after: int | Callable[[int], int] = 0,
               id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Number rows ``start_after + 1, start_after + 2, ...`` in ``order_cols`` order.

    ``start_after`` may be a function that is given the number of rows, for
    example to reserve their ids.  Each range is sorted within its task and a
    row's position in its range comes from ``monotonically_increasing_id``
    (consecutive within a task), so numbering needs only the one range shuffle,
    and the result stays arranged in ``order_cols`` order.  Rows still tied on
    ``order_cols`` get consecutive ids in arbitrary order; make the order
    total, or tie only identical rows.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = (_ranges(df, cols, partitions).sortWithinPartitions(*cols)
              .withColumn("_range", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged)
    # One row per range: bounded by the partition count.
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("n"), F.min("_pos").alias("first")).collect()
    base = start_after(sum(r.n for r in sizes)) if callable(start_after) else start_after
    shifts = []
    for r in sorted(sizes, key=lambda r: r["_range"]):
        shifts.append((r["_range"], base + 1 - r.first))
        base += r.n
    shift = df.sparkSession.createDataFrame(shifts, "_range int, _shift bigint")
    return (ranged.join(F.broadcast(shift), "_range")
            .withColumn(id_col, F.col("_pos") + F.col("_shift")).drop("_range", "_pos", "_shift"))


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """Largest ``id_col`` of ``df`` (0 when empty); a column-pruned aggregate."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
