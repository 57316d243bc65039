"""Small tables built by the tests, written as Parquet folders the jobs can read."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import types as T

RAW = "file_name string, customer_id string, product_id string, quantity string, sale_amount string, " \
      "region string, sale_time string"
FILES = "file_name string, region string, batch_date date, landed_at timestamp_ntz"
CUSTOMERS = ("id bigint, first_name string, second_name string, surname string, region string, "
             "city string, address string, birthdate date, registered_at timestamp_ntz, category int")
STORE_ORDERS = ("id bigint, customer_id bigint, product_id string, quantity int, sale_amount float, "
                "region string, sale_time timestamp_ntz")


def write_tables(spark, **tables) -> str:
    """Write ``name=(rows, ddl)`` pairs as ``{root}/{name}.parquet`` and return the root."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def line(file_name, customer_id="1", product_id="00123", quantity="1", sale_amount="99.9",
         region="North", sale_time="2023-09-05 10:15:00"):
    return (file_name, customer_id, product_id, quantity, sale_amount, region, sale_time)


EMPTY_CUSTOMERS = ([], CUSTOMERS)
EMPTY_ORDERS = ([], STORE_ORDERS)
EMPTY_SCHEMA = T.StructType([])
