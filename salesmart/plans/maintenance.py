"""Table maintenance on partitioned tables: range replacement and cascading deletes.

Parquet tables have no row-level delete.  Each operation finds the
partitions it touches, computes their new content, stages it under the
shared folder (the new content is read from the table being replaced) and
then replaces exactly those partitions.  Staged copies are deleted at the end,
so deleted rows are in no file any more.  Writes to two tables are not atomic
together; rerunning the operation converges to the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import bounded_broadcast, working_folder
from salesmart.sinks.tables import PartitionedTable


def _partitions_where(table: PartitionedTable, cond: Column) -> list:
    """Partition values holding at least one row matching ``cond`` (a small list)."""
    part = table.partition_col
    return [r[0] for r in table.read().where(cond).select(part).distinct().collect()]


def _in_partitions(table: PartitionedTable, values: list) -> Column:
    col = F.col(table.partition_col)
    non_null = [v for v in values if v is not None]
    cond = col.isin(non_null) if non_null else F.lit(False)
    if any(v is None for v in values):
        cond = cond | col.isNull()
    return cond


def rewrite_partitions(table: PartitionedTable, values: list,
                       transform: Callable[[DataFrame], DataFrame], purpose: str) -> None:
    """Replace partitions ``values`` with ``transform(their current rows)``, via staging."""
    if not values:
        return
    with working_folder(table.spark):
        current = table.read().where(_in_partitions(table, values))
        staged = table.stage(transform(current).select(*table.columns), purpose)
        table.replace_partitions(staged, values)


def replace_time_range(table: PartitionedTable, ts_col: str, start: str, end: str,
                       replacement: DataFrame | Callable[[DataFrame], DataFrame]) -> None:
    """Delete rows with ``ts_col`` in ``[start, end)`` and insert ``replacement``.

    ``replacement`` is the new rows, or a function that makes them of the
    deleted ones.  They may fall into any partition, also when the range was
    empty.  Rows outside the range, including one at exactly ``end``, stay.
    """
    ts = F.col(ts_col)
    in_range = (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))
    with working_folder(table.spark):
        rows = replacement(table.read().where(in_range)) if callable(replacement) else replacement
        new = table.stage(rows.select(*table.columns), "range-rows")
        touched = _partitions_where(table, in_range)
        touched += [v for v in (r[0] for r in new.select(table.partition_col).distinct().collect()) if v not in touched]
        rewrite_partitions(table, touched, lambda old: old.where(~in_range | ts.isNull()).unionByName(
            new.select(*old.columns)), "range")


def cascade_delete(parents: PartitionedTable, children: PartitionedTable, parent_key: str,
                   child_key: str, predicate: Column) -> int:
    """Delete parents matching ``predicate`` together with all their children; return how many keys went.

    The key set is materialised first; it is broadcast when counted small,
    otherwise the anti joins shuffle by key.
    """
    with working_folder(parents.spark):
        doomed = parents.stage(parents.read().where(predicate).select(F.col(parent_key).alias("_key"))
                               .where(F.col("_key").isNotNull()).distinct(), "doomed-keys")
        n = doomed.count()
        if n == 0:
            return 0
        keys = bounded_broadcast(doomed, known_rows=n)
        touched = [r[0] for r in children.read().join(keys, F.col(child_key) == F.col("_key"), "left_semi")
                   .select(children.partition_col).distinct().collect()]
        # both results are staged before either table changes; parents go last, so a rerun still finds them
        left = []
        for table, key, parts in ((children, child_key, touched), (parents, parent_key, _partitions_where(parents, predicate))):
            if parts:
                rows = table.read().where(_in_partitions(table, parts)).join(keys, F.col(key) == F.col("_key"), "left_anti")
                left.append((table, parts, table.stage(rows.select(*table.columns), "cascade")))
        for table, parts, staged in left:
            table.replace_partitions(staged, parts)
        return n
