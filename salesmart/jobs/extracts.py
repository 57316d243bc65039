"""Jobs that read, check and gate the delivered extract lines.

Every job reads the raw lines (``order_extracts``) and the file listing
(``extract_files``) from a folder of Parquet tables.  Lines are parsed with
the fixed sales schema; a line is complete when all six fields parse; a
listed file passes the gate when at least 95% of its lines are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.calendar import batch_date_of, covered_end, covered_start
from salesmart.operators.batches import clip_periods, lateness
from salesmart.functions.codes import SALES_REGIONS
from salesmart.functions.parsing import parse_int, parse_long, parse_money, parse_timestamp
from salesmart.jobs.lines_sql import GATED_LINES_CTE, PARSED_LINES_CTE
from salesmart.operators.quality import (conform_report, completeness_report, deduplicate,
                                         drop_incomplete, duplicate_counts, expected_grid,
                                         file_line_counts, gated_rollup, listing_size,
                                         load_report_with_reasons, orphans, over_complete,
                                         quality_gate)
from salesmart.schemas import ORDER_TEXT_LIMITS, SALES_LINE
from salesmart.session import bounded_broadcast
from salesmart.sources.extracts import (read_batch_lines, read_lines, read_listing,
                                        read_raw_lines)
from salesmart.sources.tables import read_table

LINE_COLUMNS = SALES_LINE.fieldNames()
FIRST_BATCH, LAST_BATCH = "2024-03-12", "2024-09-03"


def read_extracts_typed(spark: SparkSession, root: str) -> DataFrame:
    """Every extract line with the fixed sales schema; unparsable fields become null."""
    return read_lines(spark, root)


READ_EXTRACTS_TYPED_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT file_name, customer_id, product_id, quantity, sale_amount, region, sale_time FROM parsed"""


def drop_incomplete_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose six sales fields are all present and parse, before any file decision."""
    return drop_incomplete(read_lines(spark, root))


DROP_INCOMPLETE_LINES_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT file_name, customer_id, product_id, quantity, sale_amount, region, sale_time
FROM flagged WHERE complete"""


def file_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Complete lines of files that are at least 95% complete, with the batch date."""
    return quality_gate(read_lines(spark, root), read_listing(spark, root))


FILE_QUALITY_GATE_SQL = "WITH " + GATED_LINES_CTE + """
SELECT file_name, customer_id, product_id, quantity, sale_amount, region, sale_time, date FROM gated"""


def batch_completeness_report(spark: SparkSession, root: str, first_ds: str = FIRST_BATCH,
                              last_ds: str = LAST_BATCH) -> DataFrame:
    """Outcome of every expected (batch date, region): missing, empty, rejected or accepted."""
    grid = expected_grid(spark, first_ds, last_ds, SALES_REGIONS)
    return completeness_report(read_listing(spark, root), read_lines(spark, root), grid)


BATCH_COMPLETENESS_REPORT_SQL = "WITH " + PARSED_LINES_CTE + """,
grid AS (
  SELECT d::DATE AS date, r.region
  FROM generate_series(DATE '2024-03-12', DATE '2024-09-03', INTERVAL 7 DAY) g(d)
  CROSS JOIN (VALUES ('North'), ('South'), ('East'), ('West')) r(region)
),
counts AS (
  SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE complete) AS complete_lines
  FROM flagged GROUP BY file_name
),
files AS (
  SELECT f.batch_date AS date, f.region, f.file_name,
         coalesce(c.lines, 0) AS lines, coalesce(c.complete_lines, 0) AS complete_lines
  FROM extract_files f LEFT JOIN counts c ON c.file_name = f.file_name
)
SELECT g.date, g.region, f.file_name, f.lines::BIGINT AS lines,
       f.complete_lines::BIGINT AS complete_lines,
       CASE WHEN f.file_name IS NULL THEN 'missing'
            WHEN f.lines = 0 THEN 'empty'
            WHEN f.complete_lines * 100 >= 95 * f.lines THEN 'accepted'
            ELSE 'rejected' END AS status
FROM grid g LEFT JOIN files f ON f.date = g.date AND f.region = g.region"""


def read_week_batch(spark: SparkSession, root: str, ds: str = "2024-05-14") -> DataFrame:
    """Lines of the regional files listed for batch ``ds``; missing regions are skipped."""
    return read_batch_lines(spark, read_raw_lines(spark, root), read_listing(spark, root), ds)


READ_WEEK_BATCH_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT p.file_name, p.customer_id, p.product_id, p.quantity, p.sale_amount, p.region, p.sale_time,
       f.batch_date AS date
FROM parsed p JOIN extract_files f ON f.file_name = p.file_name
WHERE f.batch_date = DATE '2024-05-14'"""


def _listed(spark: SparkSession, root: str):
    listing = read_listing(spark, root)
    files = listing.select("file_name", F.col("batch_date").alias("date"))
    return bounded_broadcast(files, known_rows=listing_size(listing))


def combine_regional_loads(spark: SparkSession, root: str) -> DataFrame:
    """All lines of every listed file in one table, by column name, repeats kept."""
    return read_lines(spark, root).join(_listed(spark, root), "file_name").select(*LINE_COLUMNS, "date")


COMBINE_REGIONAL_LOADS_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT p.file_name, p.customer_id, p.product_id, p.quantity, p.sale_amount, p.region, p.sale_time,
       f.batch_date AS date
FROM parsed p JOIN extract_files f ON f.file_name = p.file_name"""


def assign_batch_date(spark: SparkSession, root: str) -> DataFrame:
    """Each line's batch date from its file and from its own sale time."""
    lines = read_lines(spark, root).where(F.col("sale_time").isNotNull())
    return (lines.join(_listed(spark, root), "file_name")
            .select("file_name", "sale_time", F.col("date").alias("file_date"),
                    batch_date_of("sale_time").alias("event_date")))


ASSIGN_BATCH_DATE_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT p.file_name, p.sale_time, f.batch_date AS file_date,
       (date_trunc('week', p.sale_time)::DATE + 8) AS event_date
FROM parsed p JOIN extract_files f ON f.file_name = p.file_name
WHERE p.sale_time IS NOT NULL"""


def conform_extract_values(spark: SparkSession, root: str) -> DataFrame:
    """Values that do not fit the target columns, with how many lines hold each."""
    raw = read_raw_lines(spark, root)
    numeric = [("customer_id", parse_long("customer_id")), ("quantity", parse_int("quantity")),
               ("sale_amount", parse_money("sale_amount")), ("sale_time", parse_timestamp("sale_time"))]
    return conform_report(raw, numeric, ORDER_TEXT_LIMITS)


CONFORM_EXTRACT_VALUES_SQL = """
WITH checks AS (
  SELECT 'customer_id' AS column_name, customer_id AS raw_value,
         CASE WHEN customer_id IS NOT NULL AND TRY_CAST(customer_id AS BIGINT) IS NULL THEN 'unparsable' END AS problem
  FROM order_extracts
  UNION ALL
  SELECT 'quantity', quantity,
         CASE WHEN quantity IS NOT NULL AND TRY_CAST(quantity AS INTEGER) IS NULL THEN 'unparsable' END
  FROM order_extracts
  UNION ALL
  SELECT 'sale_amount', sale_amount,
         CASE WHEN sale_amount IS NOT NULL AND TRY_CAST(sale_amount AS DECIMAL(18,2)) IS NULL THEN 'unparsable' END
  FROM order_extracts
  UNION ALL
  SELECT 'sale_time', sale_time,
         CASE WHEN sale_time IS NOT NULL AND NOT coalesce(
                regexp_full_match(sale_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                AND TRY_CAST(sale_time AS TIMESTAMP) IS NOT NULL, false) THEN 'unparsable' END
  FROM order_extracts
  UNION ALL
  SELECT 'product_id', product_id, CASE WHEN length(product_id) > 20 THEN 'too_long' END
  FROM order_extracts
  UNION ALL
  SELECT 'region', region, CASE WHEN length(region) > 50 THEN 'too_long' END
  FROM order_extracts
)
SELECT column_name, raw_value, problem, count(*) AS lines
FROM checks WHERE problem IS NOT NULL
GROUP BY column_name, raw_value, problem"""


def deduplicate_extract_lines(spark: SparkSession, root: str) -> DataFrame:
    """Identical accepted lines within a file collapsed into one, with their copy count."""
    gated = quality_gate(read_lines(spark, root), read_listing(spark, root))
    return deduplicate(gated, LINE_COLUMNS + ["date"], copies_col="copies")


DEDUPLICATE_EXTRACT_LINES_SQL = "WITH " + GATED_LINES_CTE + """
SELECT file_name, customer_id, product_id, quantity, sale_amount, region, sale_time, date,
       count(*) AS copies
FROM gated GROUP BY ALL"""


def duplicate_lines_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: lines, distinct lines and exactly repeated lines (raw text)."""
    raw = read_raw_lines(spark, root)
    return duplicate_counts(raw, "file_name", LINE_COLUMNS[1:])


DUPLICATE_LINES_PER_FILE_SQL = """
WITH tuples AS (
  SELECT file_name, count(*) AS copies
  FROM order_extracts
  GROUP BY file_name, customer_id, product_id, quantity, sale_amount, region, sale_time
)
SELECT file_name, sum(copies)::BIGINT AS lines, count(*) AS distinct_lines,
       (sum(copies) - count(*))::BIGINT AS repeated_lines
FROM tuples GROUP BY file_name"""


def late_sale_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted file: complete lines, lines before its week and lines after it."""
    early = F.col("sale_time") < covered_start("date").cast("timestamp_ntz")
    after = F.col("sale_time") >= covered_end("date").cast("timestamp_ntz")
    rolled = gated_rollup(read_lines(spark, root), read_listing(spark, root), [], {
        "early_lines": F.count_if(over_complete(early)),
        "after_lines": F.count_if(over_complete(after)),
    })
    return rolled.select("file_name", "date", F.col("complete_lines").alias("lines"),
                         "early_lines", "after_lines")


LATE_SALE_LINES_SQL = "WITH " + GATED_LINES_CTE + """
SELECT file_name, date, count(*) AS lines,
       count(*) FILTER (WHERE sale_time < (date - 8)::TIMESTAMP) AS early_lines,
       count(*) FILTER (WHERE sale_time >= (date - 1)::TIMESTAMP) AS after_lines
FROM gated GROUP BY file_name, date"""


def sale_region_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Accepted lines whose region text differs from their file's region, per file."""
    rolled = gated_rollup(read_lines(spark, root), read_listing(spark, root), ["region"], {})
    return (rolled.where(F.col("region") != F.col("file_region"))
            .select("file_name", F.col("region").alias("line_region"),
                    F.col("complete_lines").alias("lines")))


SALE_REGION_CONSISTENCY_SQL = "WITH " + GATED_LINES_CTE + """
SELECT g.file_name, g.region AS line_region, count(*) AS lines
FROM gated g JOIN extract_files f ON f.file_name = g.file_name
WHERE g.region <> f.region
GROUP BY g.file_name, g.region"""


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose customer id is given but unknown, counted per file and customer.

    Lines are first reduced to (file, customer) counts, so the anti join with
    the customers table shuffles one row per pair, not every line.
    """
    per_pair = (read_lines(spark, root).where(F.col("customer_id").isNotNull())
                .groupBy("file_name", "customer_id").agg(F.count(F.lit(1)).alias("lines")))
    customers = read_table(spark, root, "shop_customers")
    return orphans(per_pair, customers, "customer_id", "id")


ORPHAN_ORDER_LINES_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT file_name, customer_id, count(*) AS lines
FROM parsed
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM shop_customers WHERE id IS NOT NULL)
GROUP BY file_name, customer_id"""


ANALYSIS_START, ANALYSIS_END = "2023-09-01", "2024-09-01"


def clip_batches_to_period(spark: SparkSession, root: str, start: str = ANALYSIS_START,
                           end: str = ANALYSIS_END) -> DataFrame:
    """Each batch's covered week, trimmed to the analysis period; batches outside dropped."""
    batches = read_listing(spark, root).select(F.col("batch_date").alias("date")).distinct()
    return clip_periods(batches, start, end)


CLIP_BATCHES_TO_PERIOD_SQL = """
WITH b AS (SELECT DISTINCT batch_date AS date FROM extract_files),
w AS (SELECT date, date - 8 AS week_start, date - 1 AS week_end FROM b)
SELECT date, week_start, week_end,
       greatest(week_start, DATE '2023-09-01') AS clipped_start,
       least(week_end, DATE '2024-09-01') AS clipped_end
FROM w WHERE week_start < DATE '2024-09-01' AND week_end > DATE '2023-09-01'"""


def late_file_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """How many hours after its batch date's midnight each file landed, and whether it was late."""
    files = lateness(read_listing(spark, root))
    return files.select("file_name", "region", F.col("batch_date").alias("date"), "landed_at",
                        "delay_hours", "late")


LATE_FILE_ARRIVALS_SQL = """
SELECT file_name, region, batch_date AS date, landed_at,
       epoch_us(landed_at - batch_date::TIMESTAMP) / 3600000000.0 AS delay_hours,
       landed_at >= (batch_date + 1)::TIMESTAMP AS late
FROM extract_files"""


def batch_load_outcomes(spark: SparkSession, root: str, first_ds: str = FIRST_BATCH,
                        last_ds: str = LAST_BATCH) -> DataFrame:
    """Per expected batch date: how many regional files were accepted, rejected, empty or missing.

    Also the lines loaded (complete lines of accepted files) and the lines
    set aside (every other line of a listed file), the figures to check
    after each scheduled run.
    """
    report = batch_completeness_report(spark, root, first_ds, last_ds)
    status = F.col("status")
    loaded = F.when(status == "accepted", F.col("complete_lines")).otherwise(F.lit(0))
    return report.groupBy("date").agg(
        F.count_if(status == "accepted").alias("accepted_files"),
        F.count_if(status == "rejected").alias("rejected_files"),
        F.count_if(status == "empty").alias("empty_files"),
        F.count_if(status == "missing").alias("missing_files"),
        F.sum(loaded).cast("bigint").alias("loaded_lines"),
        F.sum(F.coalesce(F.col("lines"), F.lit(0)) - loaded).cast("bigint").alias("set_aside_lines"))


BATCH_LOAD_OUTCOMES_SQL = """
WITH report AS (""" + BATCH_COMPLETENESS_REPORT_SQL + """
)
SELECT date,
       count(*) FILTER (WHERE status = 'accepted') AS accepted_files,
       count(*) FILTER (WHERE status = 'rejected') AS rejected_files,
       count(*) FILTER (WHERE status = 'empty') AS empty_files,
       count(*) FILTER (WHERE status = 'missing') AS missing_files,
       sum(CASE WHEN status = 'accepted' THEN complete_lines ELSE 0 END)::BIGINT AS loaded_lines,
       sum(coalesce(lines, 0) - CASE WHEN status = 'accepted' THEN complete_lines ELSE 0 END)::BIGINT
         AS set_aside_lines
FROM report GROUP BY date"""


def weekly_load_report_with_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Per batch date and region, the lines loaded and those set aside for each reason.

    Every listed date is paired with every listed region, so a missing file
    shows as a row of zeros.  Lines of unlisted files share a row without date
    and region, and ``lines`` adds up to the whole table.
    """
    listing = read_listing(spark, root)
    return load_report_with_reasons(listing, file_line_counts(read_lines(spark, root)))


WEEKLY_LOAD_REPORT_WITH_REASONS_SQL = "WITH " + PARSED_LINES_CTE + """,
counts AS (
  SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE complete) AS complete_lines
  FROM flagged GROUP BY file_name
),
files AS (
  SELECT f.batch_date AS date, f.region, 1 AS files, coalesce(c.lines, 0) AS lines,
         coalesce(c.complete_lines, 0) AS complete_lines, true AS listed
  FROM extract_files f LEFT JOIN counts c ON c.file_name = f.file_name
  UNION ALL
  SELECT NULL, NULL, 0, lines, complete_lines, false FROM counts c
  WHERE NOT EXISTS (SELECT 1 FROM extract_files f WHERE f.file_name = c.file_name)
  UNION ALL
  SELECT d.batch_date, r.region, 0, 0, 0, true
  FROM (SELECT DISTINCT batch_date FROM extract_files WHERE batch_date IS NOT NULL) d
  CROSS JOIN (SELECT DISTINCT region FROM extract_files WHERE region IS NOT NULL) r
),
judged AS (SELECT *, listed AND complete_lines * 100 >= 95 * lines AS accepted FROM files)
SELECT date, region, sum(files)::BIGINT AS files, sum(lines)::BIGINT AS lines,
       coalesce(sum(complete_lines) FILTER (WHERE accepted), 0)::BIGINT AS loaded,
       coalesce(sum(lines - complete_lines) FILTER (WHERE accepted), 0)::BIGINT AS incomplete,
       coalesce(sum(lines) FILTER (WHERE listed AND NOT accepted), 0)::BIGINT AS file_rejected,
       coalesce(sum(lines) FILTER (WHERE NOT listed), 0)::BIGINT AS unlisted_file
FROM judged GROUP BY date, region"""
