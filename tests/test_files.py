"""CSV files: columns by name, values as written, a warehouse loaded from a folder, and extracts that arrive in parts."""

import pytest
from pyspark.sql import functions as F

from salesmart.jobs.warehouse import new_warehouse
from salesmart.session import new_run_dir
from salesmart.sources.extracts import listing_of_folder, read_csv_extracts
from salesmart.sources.jdbc import jdbc_options
from salesmart.streaming.weekly import start_weekly_stream, waiting_files_table
from tests.fixtures import FILES, d, ts

HEADER = "customer_id,product_id,quantity,sale_amount,region,sale_time\n"
# Made-up sale lines in the delivered layout.
SALE = "1,00123,2,199.8,North,2023-09-04 00:00:00\n"


def test_columns_are_matched_by_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("product_id,customer_id,quantity,sale_amount,region,sale_time\n"
                                    "00123,7,2,199.8,North,2023-09-04 00:00:00\n")
    row = read_csv_extracts(spark, str(tmp_path)).first()
    assert (row.customer_id, row.product_id, row.quantity) == ("7", "00123", "2")
    row = read_csv_extracts(spark, str(tmp_path), infer_types=True).first()
    assert (row.customer_id, row.product_id, row.quantity) == (7, "00123", 2)


def test_files_with_other_headers_stop_the_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + SALE)
    (tmp_path / "b.csv").write_text("product_id,customer_id,quantity,sale_amount,region,sale_time\n" + SALE)
    with pytest.raises(Exception, match="header"):
        read_csv_extracts(spark, str(tmp_path)).collect()
    (tmp_path / "c").mkdir()
    (tmp_path / "c" / "c.csv").write_text("customer_id,quantity\n1,2\n")
    with pytest.raises(ValueError, match="product_id"):
        read_csv_extracts(spark, str(tmp_path / "c"))


def test_warehouse_loads_a_folder(spark, tmp_path):
    (tmp_path / "North_2023_37.csv").write_text(HEADER + SALE * 2)
    (tmp_path / "Far East_2023_37.csv").write_text(HEADER + SALE)
    (tmp_path / "notes.csv").write_text("text\nnothing\n")
    listing = listing_of_folder(spark, str(tmp_path))
    assert {(r.file_name, r.region, r.batch_date) for r in listing.collect()} == {
        ("North_2023_37.csv", "North", d("2023-09-12")), ("Far East_2023_37.csv", "Far East", d("2023-09-12"))}
    warehouse = new_warehouse(spark, "test-folder")
    warehouse.load_batches(read_csv_extracts(spark, f"{tmp_path}/*_*.csv"), listing, ["2023-09-12"])
    assert warehouse.orders.read().count() == 3


def test_stream_keeps_all_parts_and_loads_files_listed_later(spark, tmp_path):
    part = tmp_path / "landing" / "file_name=North_2023_37.csv"
    part.mkdir(parents=True)
    warehouse, checkpoint = new_warehouse(spark, "test-parts"), new_run_dir(spark, "test-parts") + "/checkpoint"
    listed = []

    def run():
        start_weekly_stream(spark, str(tmp_path / "landing"), lambda: spark.createDataFrame(listed, FILES), warehouse,
                            checkpoint).awaitTermination()
        return {r.date: r.n for r in warehouse.orders.read().groupBy("date").agg(F.count("*").alias("n")).collect()}

    (part / "1.csv").write_text(HEADER + SALE)
    assert run() == {}
    listed.append(("North_2023_37.csv", "North", d("2023-09-12"), ts("2023-09-12 01:00:00")))
    (part / "2.csv").write_text(HEADER + SALE * 2)
    assert run() == {d("2023-09-12"): 3}
    (tmp_path / "landing" / "North_2023_38.csv").write_text(HEADER + SALE)
    assert run() == {d("2023-09-12"): 3}
    assert [r.file_name for r in waiting_files_table(warehouse).read().collect()] == ["North_2023_38.csv"]
    listed.append(("North_2023_38.csv", "North", d("2023-09-19"), ts("2023-09-19 01:00:00")))
    (part / "3.csv").write_text(HEADER + SALE)
    assert run() == {d("2023-09-12"): 4, d("2023-09-19"): 1}
    assert waiting_files_table(warehouse).read().isEmpty()


def test_database_options():
    assert jdbc_options("jdbc:x", "orders", batchsize="5000") == {"url": "jdbc:x", "dbtable": "orders", "batchsize": "5000"}
