"""Line- and file-level quality operators: completeness, the file gate, reports.

A line is complete when all six sales fields are present and parse.  A listed
file is accepted when it has lines and at least ``min_pct`` percent of them
are complete (repeats counted); exactly the threshold passes.  A rejected file
contributes no line at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.parsing import SALES_FIELDS, all_present
from salesmart.session import bounded_broadcast
from salesmart.sources.extracts import parse_lines

MIN_COMPLETE_PCT = 95

ACCEPTED, REJECTED, EMPTY, MISSING = "accepted", "rejected", "empty", "missing"


def is_complete(cols: Sequence[str] = SALES_FIELDS) -> Column:
    return all_present(cols)


def drop_incomplete(lines: DataFrame, cols: Sequence[str] = SALES_FIELDS) -> DataFrame:
    """Keep lines whose ``cols`` are all present (after parsing), repeats kept."""
    return lines.where(is_complete(cols))


def passes_gate(lines: Column, complete_lines: Column, min_pct: float = MIN_COMPLETE_PCT) -> Column:
    """True when a file has lines and at least ``min_pct`` percent are complete."""
    return (lines > 0) & (complete_lines * F.lit(100) >= F.lit(min_pct) * lines)


def gate_status(lines: Column, complete_lines: Column, listed: Column,
                min_pct: float = MIN_COMPLETE_PCT) -> Column:
    """missing / empty / accepted / rejected for one expected file."""
    return (F.when(~listed, F.lit(MISSING))
            .when(F.coalesce(lines, F.lit(0)) == 0, F.lit(EMPTY))
            .when(passes_gate(lines, complete_lines, min_pct), F.lit(ACCEPTED))
            .otherwise(F.lit(REJECTED)))


def file_line_counts(lines: DataFrame) -> DataFrame:
    """Per file: ``lines`` (all, repeats counted) and ``complete_lines``.

    A map-side partial aggregate: only one small row per file and task
    crosses the shuffle, however large or skewed a file is.
    """
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_complete()).alias("complete_lines"),
    )


def listing_size(listing: DataFrame) -> int:
    """Row count of a file listing; bounds every frame derived from it."""
    return listing.count()


def accepted_files(listing: DataFrame, counts: DataFrame, min_pct: float = MIN_COMPLETE_PCT,
                   listing_rows: int | None = None) -> DataFrame:
    """``file_name, date`` of listed files that pass the gate.

    The result has at most one row per listed file, so it is broadcast when
    the listing is proven small.
    """
    accepted = (listing.join(counts, "file_name")
                .where(passes_gate(F.col("lines"), F.col("complete_lines"), min_pct))
                .select("file_name", F.col("batch_date").alias("date")))
    rows = listing_rows if listing_rows is not None else listing_size(listing)
    return bounded_broadcast(accepted, known_rows=rows)


def quality_gate(lines: DataFrame, listing: DataFrame, min_pct: float = MIN_COMPLETE_PCT,
                 listing_rows: int | None = None) -> DataFrame:
    """Complete lines of accepted files, with their file's batch ``date``.

    Lines of unlisted files are ignored.  The gate decision is a small
    per-file aggregate joined back as a broadcast; the lines themselves are
    never shuffled.
    """
    counts = file_line_counts(lines)
    acc = accepted_files(listing, counts, min_pct, listing_rows)
    return drop_incomplete(lines).join(acc, "file_name")


def expected_grid(spark, first_ds: str, last_ds: str, regions: Sequence[str]) -> DataFrame:
    """Every (date, region) pair for weekly batch dates first_ds..last_ds."""
    dates = F.sequence(F.to_date(F.lit(first_ds)), F.to_date(F.lit(last_ds)), F.expr("INTERVAL 7 DAYS"))
    return (spark.range(1).select(F.explode(dates).alias("date"))
            .select("date", F.explode(F.array(*[F.lit(r) for r in regions])).alias("region")))


def completeness_report(listing: DataFrame, lines: DataFrame, grid: DataFrame,
                        min_pct: float = MIN_COMPLETE_PCT) -> DataFrame:
    """Outcome of every expected (date, region): missing, empty, rejected or accepted.

    ``lines`` and ``complete_lines`` are null when no file is listed and 0 for
    a listed file without lines.
    """
    return report_from_counts(listing, file_line_counts(lines), grid, min_pct)


def report_from_counts(listing: DataFrame, counts: DataFrame, grid: DataFrame,
                       min_pct: float = MIN_COMPLETE_PCT) -> DataFrame:
    """:func:`completeness_report` from per-file counts already computed."""
    files = listing.select(F.col("batch_date").alias("date"), "region", "file_name")
    per_file = files.join(counts, "file_name", "left").select(
        "date", "region", "file_name",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("complete_lines", F.lit(0)).alias("complete_lines"),
        F.lit(True).alias("listed"))
    joined = grid.join(per_file, ["date", "region"], "left")
    listed = F.coalesce(F.col("listed"), F.lit(False))
    return joined.select(
        "date", "region", "file_name",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("complete_lines").cast("bigint").alias("complete_lines"),
        gate_status(F.col("lines"), F.col("complete_lines"), listed, min_pct).alias("status"))


def load_report_with_reasons(listing: DataFrame, counts: DataFrame, min_pct: float = MIN_COMPLETE_PCT) -> DataFrame:
    """Files and lines per (date, region): loaded, or set aside as incomplete, file_rejected or unlisted_file.

    ``counts`` are those of :func:`file_line_counts`.
    """
    files = listing.select("file_name", F.col("batch_date").alias("date"), "region", F.lit(1).alias("files"))
    per_file = counts.join(files, "file_name", "full_outer").select(
        "date", "region", F.coalesce("files", F.lit(0)).alias("files"),
        F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("complete_lines", F.lit(0)).alias("complete_lines"))
    every = listing.agg(F.collect_set("batch_date").alias("dates"), F.collect_set("region").alias("regions"))
    grid = (every.select(F.explode("dates").alias("date"), "regions")
            .select("date", F.explode("regions").alias("region"), *(F.lit(0).alias(c) for c in per_file.columns[2:])))
    listed, lines, complete = F.col("files") > 0, F.col("lines"), F.col("complete_lines")
    accepted = listed & passes_gate(lines, complete, min_pct)
    total = lambda when, value: F.sum(F.when(when, value).otherwise(0)).cast("bigint")
    return per_file.union(grid).groupBy("date", "region").agg(
        F.sum("files").cast("bigint").alias("files"), F.sum("lines").cast("bigint").alias("lines"),
        total(accepted, complete).alias("loaded"), total(accepted, lines - complete).alias("incomplete"),
        total(listed & ~accepted, lines).alias("file_rejected"), total(~listed, lines).alias("unlisted_file"))


COMPLETE_FLAG = "_complete"


def over_complete(expr: Column) -> Column:
    """``expr`` for complete lines, null otherwise (for use inside aggregates)."""
    return F.when(F.col(COMPLETE_FLAG), expr)


def gated_rollup(lines: DataFrame, listing: DataFrame, keys: Sequence[str | Column],
                 measures: dict[str, Column], min_pct: float = MIN_COMPLETE_PCT,
                 listing_rows: int | None = None, gate_first: bool = False) -> DataFrame:
    """Aggregate complete lines of accepted files per (file_name, date, *keys).

    The listing is joined first (broadcast, bounded by the listing size) so
    each line carries ``date`` and ``file_region``; unlisted files drop out.
    Lines are then pre-aggregated at file grain together with each group's
    line counts, the file's gate is decided by a window over that small
    aggregate, and only groups of accepted files with complete lines remain.
    ``measures`` are aggregate expressions; wrap per-line values in
    :func:`over_complete` so incomplete lines do not contribute.  The
    ``complete_lines`` column holds each group's complete-line count.

    With ``gate_first`` the gate is decided by a separate per-file count
    before aggregating (one more scan, no window).  Use it when ``keys`` have
    high cardinality, such as customers, so that no file's groups gather in
    one window task.
    """
    rows = listing_rows if listing_rows is not None else listing_size(listing)
    files = listing.select("file_name", F.col("batch_date").alias("date"),
                          F.col("region").alias("file_region"))
    if gate_first:
        counts = file_line_counts(lines)
        files = files.join(counts.where(passes_gate(F.col("lines"), F.col("complete_lines"), min_pct))
                           .select("file_name"), "file_name", "left_semi")
    joined = (lines.join(bounded_broadcast(files, known_rows=rows), "file_name")
              .withColumn(COMPLETE_FLAG, is_complete()))
    fine = joined.groupBy("file_name", "date", "file_region", *keys).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(F.col(COMPLETE_FLAG)).alias("complete_lines"),
        *[agg.alias(name) for name, agg in measures.items()],
    )
    if gate_first:
        return fine.where(F.col("complete_lines") > 0).drop("_lines")
    per_file = Window.partitionBy("file_name")
    return (fine.withColumn("_file_lines", F.sum("_lines").over(per_file))
            .withColumn("_file_complete", F.sum("complete_lines").over(per_file))
            .where(passes_gate(F.col("_file_lines"), F.col("_file_complete"), min_pct)
                   & (F.col("complete_lines") > 0))
            .drop("_lines", "_file_lines", "_file_complete"))


def conform_report(lines: DataFrame, numeric: Sequence[tuple[str, Column]],
                   text_limits: dict[str, int],
                   narrow: dict[str, tuple[Column, str]] | None = None) -> DataFrame:
    """Values that do not fit their target column, with how many lines hold them.

    ``numeric`` pairs a raw text column with its parse expression: a
    non-null value that parses to null is 'unparsable'.  ``text_limits``
    gives maximum lengths in code points: longer values are 'too_long'.
    Empty (null) fields are missing values and are not reported.
    ``narrow`` maps a raw column to (its parsed value, a narrower SQL type):
    a parsed value that the narrower type cannot hold is 'out_of_range'.
    """
    checks = []
    for name, (parsed, narrow_type) in (narrow or {}).items():
        raw = F.col(name)
        checks.append(F.struct(F.lit(name).alias("column_name"), raw.alias("raw_value"),
                               F.when(parsed.isNotNull() & parsed.try_cast(narrow_type).isNull(),
                                      F.lit("out_of_range")).alias("problem")))
    for name, parsed in numeric:
        raw = F.col(name)
        checks.append(F.struct(F.lit(name).alias("column_name"), raw.alias("raw_value"),
                               F.when(raw.isNotNull() & parsed.isNull(), F.lit("unparsable")).alias("problem")))
    for name, limit in text_limits.items():
        raw = F.col(name)
        checks.append(F.struct(F.lit(name).alias("column_name"), raw.alias("raw_value"),
                               F.when(F.char_length(raw) > limit, F.lit("too_long")).alias("problem")))
    found = lines.select(F.inline(F.array(*checks))).where(F.col("problem").isNotNull())
    return (found.groupBy("column_name", "raw_value", "problem")
            .agg(F.count(F.lit(1)).alias("lines")))


def duplicate_counts(lines: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Per ``key``: lines, distinct ``fields`` tuples (nulls equal) and repeated lines.

    Two partial aggregations: first per distinct tuple, then per key.
    """
    tuples = lines.groupBy(key, *fields).agg(F.count(F.lit(1)).alias("_copies"))
    return (tuples.groupBy(key).agg(F.sum("_copies").alias("lines"),
                                    F.count(F.lit(1)).alias("distinct_lines"))
            .withColumn("repeated_lines", F.col("lines") - F.col("distinct_lines")))


def deduplicate(lines: DataFrame, keys: Sequence[str] | None = None, copies_col: str | None = None,
                order_by: Sequence[str] | None = None, descending: bool = False) -> DataFrame:
    """One row per distinct ``keys`` tuple (all columns by default).

    ``order_by`` names the columns that choose the survivor: the row with the
    smallest values stays, or with ``descending`` the largest.  Nulls are smaller
    than any value, and the other columns decide ties.  With ``copies_col`` the
    number of collapsed rows is kept.
    """
    keys = list(keys) if keys is not None else lines.columns
    if order_by is not None:
        pick = F.max_by if descending else F.min_by
        rank = F.struct(*order_by, *(c for c in lines.columns if c not in order_by))
        copies = [F.count(F.lit(1)).alias(copies_col)] if copies_col else []
        found = lines.select(F.struct(*lines.columns).alias("_row"), rank.alias("_rank"))
        return (found.groupBy(*(F.col("_row")[k].alias(f"_key{i}") for i, k in enumerate(keys)))
                .agg(pick("_row", "_rank").alias("_row"), *copies)
                .select("_row.*", *([copies_col] if copies_col else [])))
    if copies_col is None:
        return lines.dropDuplicates(keys)
    return lines.groupBy(*keys).agg(F.count(F.lit(1)).alias(copies_col))


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose non-null key matches no ``parent`` row.

    A null key is not an orphan.  The parent side is reduced to its distinct
    keys; the anti join shuffles by key (adaptive execution splits skew).
    """
    keys = parent.select(F.col(parent_key).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return (child.where(F.col(child_key).isNotNull())
            .join(keys, F.col(child_key) == F.col("_parent_key"), "left_anti"))


def quarantine(raw: DataFrame, listing: DataFrame, min_pct: float = MIN_COMPLETE_PCT) -> DataFrame:
    """Every line the weekly load does not store, as its original text, with the reason.

    'unlisted_file' when its file is not listed, else 'file_rejected' for any
    line of a rejected file, else 'incomplete'.
    """
    typed = parse_lines(raw.withColumn("_row", F.struct(*[F.col(c) for c in raw.columns])))
    counts = file_line_counts(typed)
    status = listing.select("file_name").distinct().join(counts, "file_name").select(
        "file_name", passes_gate(F.col("lines"), F.col("complete_lines"), min_pct).alias("_accepted"))
    # At most one row per listed file; a line without a match is of an unlisted one.
    joined = typed.join(bounded_broadcast(status, known_rows=listing_size(listing)), "file_name", "left")
    reason = (F.when(F.col("_accepted").isNull(), F.lit("unlisted_file"))
              .when(~F.col("_accepted"), F.lit("file_rejected"))
              .when(~is_complete(), F.lit("incomplete")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("_row.*", "reason"))
