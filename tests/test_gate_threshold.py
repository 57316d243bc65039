"""Gated operators on the odd tables with a lower threshold, so dirty files pass the gate."""

from pyspark.sql import functions as F

from salesmart.jobs.lines_sql import GATED_LINES_CTE, WEEKLY_AGGREGATE_CTE
from salesmart.operators.aggregates import gated_weekly_sales, sales_summary
from salesmart.operators.quality import gated_rollup, over_complete, quality_gate
from salesmart.sources.extracts import read_lines, read_listing
from tests.oracle import assert_same, duck

PCT = 80


def _sql(cte: str, select: str) -> str:
    return "WITH " + cte.replace("95 * c.lines", f"{PCT} * c.lines") + select


def test_gate_at_80_percent_keeps_dirty_files(spark, data_dir):
    root = f"{data_dir}/odd"
    gated = quality_gate(read_lines(spark, root), read_listing(spark, root), PCT)
    assert gated.count() > 0
    assert_same(gated, duck(root), _sql(GATED_LINES_CTE, """
SELECT file_name, customer_id, product_id, quantity, sale_amount, region, sale_time, date FROM gated"""))


def test_weekly_aggregate_at_80_percent(spark, data_dir):
    root = f"{data_dir}/odd"
    weekly = gated_weekly_sales(read_lines(spark, root), read_listing(spark, root), PCT)
    assert weekly.count() > 0
    assert_same(weekly, duck(root), _sql(WEEKLY_AGGREGATE_CTE, """
SELECT date, region, product_id, quantity, sale_amount, aov FROM weekly"""))


def test_summary_at_80_percent(spark, data_dir):
    root = f"{data_dir}/odd"
    fine = gated_rollup(read_lines(spark, root), read_listing(spark, root), ["region", "product_id"],
                        {"sale_amount": F.sum(over_complete(F.col("sale_amount")))}, PCT)
    assert_same(sales_summary(fine), duck(root), _sql(GATED_LINES_CTE, """
SELECT CASE grouping(region, product_id) WHEN 1 THEN 'region' WHEN 2 THEN 'product'
            ELSE 'region_product' END AS grouping_level,
       region, product_id, count(*) AS sales,
       sum(sale_amount)::DECIMAL(28,2) AS total_amount,
       sum(sale_amount)::DOUBLE / count(*) AS average_sale_amount
FROM gated GROUP BY GROUPING SETS ((region), (product_id), (region, product_id))"""))


def test_customer_keyed_rollup_gate_first_at_80_percent(spark, data_dir):
    root = f"{data_dir}/odd"
    fine = gated_rollup(read_lines(spark, root), read_listing(spark, root), ["customer_id"], {}, PCT,
                        gate_first=True)
    per_customer = fine.groupBy("customer_id").agg(F.sum("complete_lines").cast("bigint").alias("lines"))
    assert_same(per_customer, duck(root), _sql(GATED_LINES_CTE, """
SELECT customer_id, count(*) AS lines FROM gated GROUP BY customer_id"""))
