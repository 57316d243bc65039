"""The command line runs a job and writes its result."""

import tempfile

from salesmart.__main__ import available_jobs, main


def test_jobs_are_listed():
    jobs = available_jobs()
    assert {"weekly_sales_aggregate", "backfill_weeks", "fill_missing_customer_attributes"} <= set(jobs)
    assert "new_warehouse" not in jobs and "batch_dates" not in jobs


def test_job_result_is_written(spark, data_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/weekly"
    assert main(["late_file_arrivals", f"{data_dir}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() == 100
