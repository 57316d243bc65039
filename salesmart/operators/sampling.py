"""Repeatable sampling and weighted or uniform assignment of dimension members.

All draws hash a seed, a purpose tag and each row's key (see
``salesmart.functions.draws``), so results are identical on every run and
under any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.draws import uniform01, uniform_index
from salesmart.operators.ids import assign_ids, ordered_running_sum
from salesmart.session import bounded_broadcast, cut_lineage


def sample_rows(df: DataFrame, seed: int, fraction: float, key_cols: Sequence[str],
                tag: str = "sample") -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision depends only on the seed and the row's ``key_cols``; rows
    equal on those columns share their fate.
    """
    return df.where(uniform01(seed, tag, *key_cols) < F.lit(fraction))


def cumulative_weights(df: DataFrame, weight_col: str, order_cols: Sequence[str]) -> DataFrame:
    """Running weight ranges ``(lo, hi]`` in ``order_cols`` order, and the grand ``total``.

    A draw ``k`` in ``1..total`` selects the row with ``lo < k <= hi``, so
    each row is chosen with probability weight / total.
    """
    summed = ordered_running_sum(df, order_cols, F.col(weight_col).cast("bigint"), "hi")
    total = df.agg(F.sum(F.col(weight_col).cast("bigint"))).first()[0] or 0
    return (summed.withColumn("lo", F.col("hi") - F.col(weight_col).cast("bigint"))
            .withColumn("total", F.lit(total).cast("bigint")))


def weight_bins(ranges: DataFrame, total: int, bins: int) -> tuple[DataFrame, int]:
    """Explode ``(lo, hi]`` ranges onto equal-width bins of ``[1, total]``.

    Returns the exploded rows (``_bin`` added) and the bin width.  A range
    spanning several bins appears once per bin, so at most ``rows + bins``
    rows result and a draw's bin holds only the few ranges that can contain it.
    """
    width = max(1, -(-total // max(1, bins)))
    exploded = ranges.where(F.col("hi") > F.col("lo")).withColumn(
        "_bin", F.explode(F.sequence(F.floor(F.col("lo") / width).cast("bigint"),
                                     F.floor((F.col("hi") - 1) / width).cast("bigint"))))
    return exploded, width


def assign_weighted(df: DataFrame, key_cols: Sequence[str], dim: DataFrame, weight_col: str,
                    order_cols: Sequence[str], seed: int, tag: str = "weighted") -> DataFrame:
    """Give every row of ``df`` one ``dim`` row, chosen with probability proportional to weight.

    Exact: the draw ``k`` is uniform on ``1..total`` and picks the member with
    ``lo < k <= hi``.  Instead of a range (nested-loop) join, ranges are
    binned and the draw joins its bin on equality, then checks the range.
    The binned dimension (at most members + bins rows, counted) is broadcast.
    """
    ranges = cumulative_weights(dim, weight_col, order_cols)
    ranges = cut_lineage(ranges)
    n = ranges.count()
    if n == 0:
        return df.limit(0).select(*df.columns, *[F.lit(None).alias(c) for c in order_cols])
    total = ranges.select("total").first()[0]
    binned, width = weight_bins(ranges, total, n)
    k = uniform_index(seed, tag, F.lit(total), *key_cols) + 1
    drawn = df.withColumn("_k", k).withColumn("_bin", F.floor((F.col("_k") - 1) / width).cast("bigint"))
    members = bounded_broadcast(binned.select("_bin", "lo", "hi", *order_cols), known_rows=2 * n)
    return (drawn.join(members, "_bin")
            .where((F.col("lo") < F.col("_k")) & (F.col("_k") <= F.col("hi")))
            .drop("_bin", "_k", "lo", "hi"))


# Lookups up to this many rows are numbered with a per-group window.
WINDOW_INDEX_MAX_ROWS = 1_000_000


def index_within_groups(dim: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                        index_col: str = "_idx", size_col: str = "_size",
                        rows: int | None = None) -> DataFrame:
    """Number a dimension's rows 0..m-1 within each group and add the group size m.

    Small lookups (``rows`` known and at most ``WINDOW_INDEX_MAX_ROWS``) use a
    per-group window.  Larger ones are numbered globally in (group, order)
    order by range partitioning, so a very large group is spread over many
    tasks, and each row's index is its number minus its group's first.
    Rows with a null group key get no index.
    """
    if rows is not None and rows <= WINDOW_INDEX_MAX_ROWS:
        w = Window.partitionBy(*group_cols).orderBy(*order_cols)
        whole = Window.partitionBy(*group_cols)
        return (dim.withColumn(index_col, F.row_number().over(w) - 1)
                .withColumn(size_col, F.count(F.lit(1)).over(whole)))
    numbered = assign_ids(dim, [*group_cols, *order_cols], 0, id_col="_n")
    bounds = numbered.groupBy(*group_cols).agg(F.min("_n").alias("_first"),
                                               F.count(F.lit(1)).alias(size_col))
    return (numbered.join(bounds, list(group_cols))
            .withColumn(index_col, F.col("_n") - F.col("_first"))
            .drop("_n", "_first"))


def assign_uniform(df: DataFrame, key_cols: Sequence[str], dim: DataFrame, on: Sequence[str],
                   value_cols: Sequence[str], seed: int, tag: str = "uniform",
                   dim_rows: int | None = None, keep_unmatched: bool = False) -> DataFrame:
    """Give each row of ``df`` a uniformly drawn ``dim`` row of its own ``on`` group.

    Draws are with replacement; a member listed twice has double weight.
    Rows whose group is empty (or has a null key) drop out, or with
    ``keep_unmatched`` keep null values.  All columns of ``df`` are kept.
    The indexed dimension is broadcast when counted small.
    """
    how = "left" if keep_unmatched else "inner"
    rows = dim_rows if dim_rows is not None else dim.count()
    indexed = index_within_groups(dim.select(*on, *value_cols), on, [*value_cols], rows=rows)
    indexed = bounded_broadcast(indexed, known_rows=rows)
    sizes = indexed.select(*on, "_size").distinct()
    with_size = df.join(bounded_broadcast(sizes, known_rows=rows), list(on), how)
    drawn = with_size.withColumn("_idx", uniform_index(seed, tag, F.col("_size"), *key_cols))
    return drawn.join(indexed.drop("_size"), [*on, "_idx"], how).drop("_idx", "_size")
