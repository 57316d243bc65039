"""Table schemas of the sales warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# A delivered extract line as text, with the file it came from.
RAW_LINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("sale_amount", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("sale_time", T.StringType()),
])

# The header of a regional CSV extract (a line without its file name).
CSV_LINE = T.StructType(RAW_LINE.fields[1:])

# A parsed extract line.
SALES_LINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("sale_amount", T.DecimalType(18, 2)),
    T.StructField("region", T.StringType()),
    T.StructField("sale_time", T.TimestampNTZType()),
])

# The listing of delivered files.
EXTRACT_FILE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

# Loaded orders, partitioned by batch date.
ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("sale_amount", T.DecimalType(18, 2)),
    T.StructField("region", T.StringType()),
    T.StructField("sale_time", T.TimestampNTZType()),
    T.StructField("date", T.DateType()),
])

# Weekly aggregates, one row per (date, region, product_id).
ORDERS_AGG = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("region", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("sale_amount", T.DecimalType(28, 2)),
    T.StructField("aov", T.DoubleType()),
])

# The serving copy of the aggregates: no operational id, a load stamp.
SERVING_AGG = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("sale_amount", T.DecimalType(28, 2)),
    T.StructField("aov", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("load_at", T.TimestampType()),
])

CUSTOMERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("second_name", T.StringType()),
    T.StructField("surname", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("birthdate", T.DateType()),
    T.StructField("registered_at", T.TimestampNTZType()),
    T.StructField("category", T.IntegerType()),
])

# Column length limits of the operational customers table (code points).
CUSTOMER_TEXT_LIMITS = {
    "first_name": 50,
    "second_name": 50,
    "surname": 50,
    "region": 50,
    "city": 50,
    "address": 200,
}

# Column length limits of the operational orders table (code points).
ORDER_TEXT_LIMITS = {"product_id": 20, "region": 50}
