"""Batch calendar operators: batch dates, covered weeks, outages and lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import batch_date_of, covered_end, covered_start, midnight


def assign_batch(lines: DataFrame, ts_col: str | None = None, ds: str | None = None,
                 out_col: str = "date") -> DataFrame:
    """Give rows a batch date: the literal ``ds``, or the batch covering ``ts_col``."""
    if ds is not None:
        return lines.withColumn(out_col, F.to_date(F.lit(ds)))
    if ts_col is None:
        raise ValueError("give ts_col or ds")
    return lines.withColumn(out_col, batch_date_of(ts_col))


def clip_periods(batches: DataFrame, start: str, end: str, date_col: str = "date") -> DataFrame:
    """Covered week of each batch, trimmed to ``[start, end)``; batches outside are dropped."""
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    weeks = batches.select(F.col(date_col).alias("date"),
                           covered_start(date_col).alias("week_start"),
                           covered_end(date_col).alias("week_end"))
    return (weeks.where((F.col("week_start") < e) & (F.col("week_end") > s))
            .withColumn("clipped_start", F.greatest("week_start", s))
            .withColumn("clipped_end", F.least("week_end", e)))


def exclude_slices(df: DataFrame, slices: Sequence[tuple[int, str]], date_col: str = "date",
                   region_col: str = "region") -> DataFrame:
    """Drop rows whose (ISO week of ``date_col``, ``region_col``) is one of ``slices``.

    The slice list is a small parameter, joined as a broadcast anti join.
    """
    spark = df.sparkSession
    cut = spark.createDataFrame(list(slices), "_week int, _region string")
    cond = (F.weekofyear(F.col(date_col)) == F.col("_week")) & (F.col(region_col) == F.col("_region"))
    return df.join(F.broadcast(cut), cond, "left_anti")


def lateness(files: DataFrame, date_col: str = "batch_date", landed_col: str = "landed_at") -> DataFrame:
    """Hours between a batch date's midnight and the file's arrival, and a late flag.

    A file is late when it lands on or after the day after its batch date.
    """
    delay = (F.timestamp_diff("MICROSECOND", midnight(date_col), F.col(landed_col))
             / F.lit(3_600_000_000.0))
    late = F.col(landed_col) >= midnight(F.date_add(F.col(date_col), 1))
    return files.withColumn("delay_hours", delay).withColumn("late", late)
