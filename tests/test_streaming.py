"""The streaming load on CSV files the test writes, stopped and restarted."""

import os
import tempfile

from pyspark.sql import functions as F

from salesmart.jobs import sales
from salesmart.jobs.warehouse import new_warehouse
from salesmart.session import new_run_dir
from salesmart.streaming.weekly import start_weekly_stream
from tests.fixtures import FILES, RAW, d, line, ts, write_tables

HEADER = "customer_id,product_id,quantity,sale_amount,region,sale_time\n"


def _write_csv(folder, name, rows):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(HEADER)
        for r in rows:
            fh.write(",".join("" if v is None else v for v in r[1:]) + "\n")


def test_stream_restart_equals_batch(spark):
    files = {
        "North_2023_37.csv": [line("North_2023_37.csv", str(i), "00123", "2", "199.8") for i in range(5)],
        "South_2023_37.csv": [line("South_2023_37.csv", "9", "00456", "1", "10", "South")],
        "North_2023_38.csv": [line("North_2023_38.csv", "3", "00123", "1", "99.9", "north",
                                   "2023-09-12 08:00:00")],
    }
    listing = [("North_2023_37.csv", "North", d("2023-09-12"), ts("2023-09-12 01:00:00")),
               ("South_2023_37.csv", "South", d("2023-09-12"), ts("2023-09-25 01:00:00")),
               ("North_2023_38.csv", "North", d("2023-09-19"), ts("2023-09-19 01:00:00"))]
    all_rows = [r for rows in files.values() for r in rows]
    root = write_tables(spark, order_extracts=(all_rows, RAW), extract_files=(listing, FILES))
    expected = sorted(map(tuple, sales.weekly_sales_aggregate(spark, root).collect()))

    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    checkpoint = new_run_dir(spark, "test-stream") + "/checkpoint"
    wh = new_warehouse(spark, "test-stream")
    listing_df = spark.read.parquet(f"{root}/extract_files.parquet")
    arrival = sorted(listing, key=lambda f: f[3])
    for wave in (arrival[:2], arrival[2:]):
        for name, *_rest, landed in wave:
            _write_csv(landing, name, files[name])
            os.utime(os.path.join(landing, name), (landed.timestamp(), landed.timestamp()))
        start_weekly_stream(spark, landing, listing_df, wh, checkpoint, max_files_per_trigger=1).awaitTermination()
    got = sorted(map(tuple, wh.aggregates().collect()))
    assert got == expected
    assert wh.orders.read().count() == 7
    assert wh.aggregates().where(F.col("region") == "north").count() == 1
