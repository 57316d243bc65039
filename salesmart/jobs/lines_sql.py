"""DuckDB SQL that states what the extract-line jobs compute.

These common table expressions spell out, in plain SQL, how extract text is
parsed, which lines are complete and which files pass the 95% gate.  Job
modules build their reference SQL from them; tests run that SQL in DuckDB over
the same Parquet tables and compare it with the Spark result.
"""

# Typed extract lines and their completeness flag.
PARSED_LINES_CTE = """
parsed AS (
  SELECT file_name,
         TRY_CAST(customer_id AS BIGINT) AS customer_id,
         product_id,
         TRY_CAST(quantity AS INTEGER) AS quantity,
         TRY_CAST(sale_amount AS DECIMAL(18,2)) AS sale_amount,
         region,
         CASE WHEN regexp_full_match(sale_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(sale_time AS TIMESTAMP) END AS sale_time
  FROM order_extracts
),
flagged AS (
  SELECT *,
         (customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
          AND sale_amount IS NOT NULL AND region IS NOT NULL AND sale_time IS NOT NULL) AS complete
  FROM parsed
)"""

# Per-file line counts and the files that pass the gate, with their batch date.
ACCEPTED_FILES_CTE = PARSED_LINES_CTE + """,
file_counts AS (
  SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE complete) AS complete_lines
  FROM flagged GROUP BY file_name
),
accepted AS (
  SELECT f.file_name, f.batch_date AS date
  FROM extract_files f JOIN file_counts c ON c.file_name = f.file_name
  WHERE c.lines > 0 AND c.complete_lines * 100 >= 95 * c.lines
)"""

# Complete lines of accepted files, repeats kept, with their file's batch date.
GATED_LINES_CTE = ACCEPTED_FILES_CTE + """,
gated AS (
  SELECT l.file_name, l.customer_id, l.product_id, l.quantity, l.sale_amount, l.region,
         l.sale_time, a.date
  FROM flagged l JOIN accepted a ON a.file_name = l.file_name
  WHERE l.complete
)"""

# The weekly aggregate of the gated lines.
WEEKLY_AGGREGATE_CTE = GATED_LINES_CTE + """,
weekly AS (
  SELECT date, region, product_id,
         sum(quantity)::BIGINT AS quantity,
         sum(sale_amount)::DECIMAL(28,2) AS sale_amount,
         sum(sale_amount)::DOUBLE / count(*) AS aov
  FROM gated GROUP BY date, region, product_id
)"""
