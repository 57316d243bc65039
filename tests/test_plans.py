"""Physical plan checks: pushdown, pruning, broadcasts, one scan, no Python UDFs."""

import pytest

from salesmart.jobs import customers, extracts, sales, sampling

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


def test_flagship_scans_the_lines_once_and_broadcasts_the_listing(spark, data_dir):
    text = plan(sales.weekly_sales_aggregate(spark, f"{data_dir}/sf0.001"))
    assert text.count("order_extracts.parquet]") == 1
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "SortMergeJoin" not in text


def test_day_filter_reaches_the_scan(spark, data_dir):
    text = plan(customers.read_orders_for_date(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(sale_time), GreaterThanOrEqual(sale_time" in text


def test_week_files_are_pushed_as_a_literal_list(spark, data_dir):
    text = plan(extracts.read_week_batch(spark, f"{data_dir}/sf0.001"))
    assert "In(file_name" in text


def test_order_counts_read_only_the_customer_column(spark, data_dir):
    text = plan(customers.eligible_customers(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<customer_id:bigint>" in text


JOBS = [sales.weekly_sales_aggregate, sales.sales_summary_grouping_sets, sales.top_products_by_revenue,
        sales.approx_distinct_buyers_weekly, sales.repeatable_line_sample, extracts.file_quality_gate,
        extracts.conform_extract_values, extracts.orphan_order_lines, customers.quota_violations,
        customers.line_region_vs_customer, customers.name_parts_sex_consistency,
        sampling.cap_orders_to_quota, sampling.assign_city_by_population]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_the_plan(spark, data_dir, job):
    text = plan(job(spark, f"{data_dir}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES)
