"""Loads, erasures and range replacements that stop part-way or meet unusual input."""

import os

import pytest
from pyspark.sql import functions as F

from salesmart.jobs.warehouse import new_warehouse
from salesmart.plans import maintenance
from salesmart.schemas import RAW_LINE
from salesmart.session import cut_lineage, shared_dir, working_folder
from salesmart.sinks.tables import PartitionedTable
from salesmart.sources.extracts import read_listing, read_raw_lines
from tests.fixtures import FILES, RAW, d, line, ts, write_tables

DS1, DS2 = "2023-09-12", "2023-09-19"


class Stopped(Exception):
    pass


def week_tables(spark, quantity="1"):
    rows = [line(f"{r}{n}.csv", str(n), quantity=quantity, region=r) for r in ("North", "Central") for n in (1, 2)]
    files = [(f"{r}{n}.csv", r, d(ds), ts(f"{ds} 01:00:00")) for r in ("North", "Central")
             for n, ds in ((1, DS1), (2, DS2))]
    return write_tables(spark, order_extracts=(rows, RAW), extract_files=(files, FILES))


def test_files_of_an_unexpected_region_are_loaded(spark):
    root, wh = week_tables(spark), new_warehouse(spark, "test-region")
    report = wh.load_batches(read_raw_lines(spark, root), read_listing(spark, root), [DS1, DS2])
    assert {r.region for r in wh.orders.read().collect()} == {"North", "Central"}
    assert report.count() == 8 and report.where("region = 'Central'").isEmpty()


@pytest.mark.parametrize("step", ["orders", "published"])
def test_a_stopped_reload_resumes_to_the_new_state(spark, step):
    wh = new_warehouse(spark, "test-reload")
    old, new = week_tables(spark), week_tables(spark, "5")
    wh.load_batches(read_raw_lines(spark, old), read_listing(spark, old), [DS1, DS2])

    def stop(done, dates):
        if done == step:
            raise Stopped

    with pytest.raises(Stopped):
        wh.load_batches(read_raw_lines(spark, new), read_listing(spark, new), [DS1, DS2], chunk_weeks=1, on_step=stop)
    wh.load_batches(read_raw_lines(spark, new), read_listing(spark, new), [DS1, DS2], chunk_weeks=1, resume=True)
    for table in (wh.orders, wh.orders_agg, wh.serving):
        rows = table.read().collect()
        assert len(rows) == 4 and {r.quantity for r in rows} == {5}


def test_a_stopped_erasure_can_be_run_again(spark, monkeypatch):
    root, wh = week_tables(spark), new_warehouse(spark, "test-stop-erase")
    wh.load_batches(read_raw_lines(spark, root), read_listing(spark, root), [DS1, DS2])
    schema = "id bigint, part int"
    people = PartitionedTable(spark, f"{wh.database}.people", f"{wh.location}/people",
                              spark.createDataFrame([], schema).schema, partition_col="part").create()
    people.append(spark.createDataFrame([(1, 0), (2, 0)], schema))
    erased = spark.createDataFrame([(2,)], "customer_id bigint")
    with monkeypatch.context() as patch:
        patch.setattr(type(wh), "publish", lambda *a, **k: (_ for _ in ()).throw(Stopped()))
        with pytest.raises(Stopped):
            wh.erase_customers(erased, people)
    wh.erase_customers(erased, people)
    assert [r.id for r in people.read().collect()] == [1]
    for table in (wh.orders, wh.orders_agg, wh.serving):
        assert {r.date for r in table.read().collect()} == {d(DS1)}


def test_new_rows_fill_an_empty_range_and_other_partitions(spark):
    wh, schema = new_warehouse(spark, "test-fill-range"), "id bigint, sale_time timestamp_ntz, date date"
    table = PartitionedTable(spark, f"{wh.database}.t", f"{wh.location}/t", spark.createDataFrame([], schema).schema).create()
    table.append(spark.createDataFrame([(1, ts("2023-09-20 00:00:00"), d(DS2))], schema))
    new = spark.createDataFrame([(2, ts("2023-09-05 00:00:00"), d(DS1)), (3, ts("2023-09-06 00:00:00"), d(DS2))], schema)
    maintenance.replace_time_range(table, "sale_time", "2023-09-04 00:00:00", "2023-09-11 00:00:00", new)
    assert sorted(r.id for r in table.read().collect()) == [1, 2, 3]


def test_ids_are_reserved_and_other_weeks_are_not_read(spark, monkeypatch):
    root, wh = week_tables(spark), new_warehouse(spark, "test-ids")
    raw, listing = read_raw_lines(spark, root), read_listing(spark, root)
    ids = lambda: {r.date: sorted(o.id for o in wh.orders.read().where(F.col("date") == r.date).collect())
                   for r in wh.orders.read().select("date").distinct().collect()}
    wh.load_batches(raw, listing, [DS1])
    assert ids() == {d(DS1): [1, 2]}
    # the ids continue without a look at the other week's rows
    monkeypatch.setattr("salesmart.plans.warehouse.max_id", lambda df: pytest.fail("the stored orders were read"))
    wh.load_batches(raw, listing, [DS2])
    wh.load_batches(raw, listing, [DS1])
    assert ids() == {d(DS1): [1, 2], d(DS2): [3, 4]}
    wh.load_batches(raw.where("region = 'North'"), listing, [DS1])
    assert ids() == {d(DS1): [5], d(DS2): [3, 4]}
    wh.load_batches(raw, listing, [DS1])
    assert ids() == {d(DS1): [1, 2], d(DS2): [3, 4]} and wh.reserve_ids(wh.orders, 0) == 5


def test_ids_continue_after_rows_that_were_there_before(spark):
    root, wh = week_tables(spark), new_warehouse(spark, "test-old-ids")
    old = spark.createDataFrame([(41, 1, "1", 1, "North", d(DS1))], "id bigint, customer_id bigint, product_id string, quantity int, region string, date date")
    wh.orders.append(old.withColumn("sale_amount", F.lit(1)).withColumn("sale_time", F.lit(None)))
    wh.load_batches(read_raw_lines(spark, root), read_listing(spark, root), [DS2])
    assert sorted(r.id for r in wh.orders.read().collect()) == [41, 42, 43]


def test_no_file_holds_an_erased_row(spark):
    """Neither the tables nor staged copies and checkpoints keep the erased customer's product."""
    rows = [line("a.csv", str(i), product_id="SKU-OF-ERASED" if i == 1 else "00123") for i in (1, 2)]
    files = [("a.csv", "North", d(DS1), ts(f"{DS1} 01:00:00"))]
    root = write_tables(spark, order_extracts=(rows, RAW), extract_files=(files, FILES))
    wh = new_warehouse(spark, "test-no-trace")
    landed = PartitionedTable(spark, f"{wh.database}.landed", f"{wh.location}/landed", RAW_LINE, "file_name").create()
    landed.append(read_raw_lines(spark, root))
    wh.load_batches(landed.read(), read_listing(spark, root), [DS1])

    def traces():
        found = [os.path.join(folder, name) for place in (shared_dir(spark), spark.sparkContext.getCheckpointDir())
                 for folder, _, names in os.walk(place.removeprefix("file:")) for name in names]
        return {path for path in found if b"SKU-OF-ERASED" in open(path, "rb").read()}

    assert traces() and all("/work-" not in path for path in traces())
    wh.erase_customers(spark.createDataFrame([(1,)], "customer_id bigint"), landed=landed)
    assert not traces()
    assert [r.product_id for r in wh.serving.read().collect()] == ["00123"] and landed.read().count() == 1


def test_the_working_folder_goes_and_the_checkpoint_folder_returns(spark):
    before = os.path.dirname(spark.sparkContext.getCheckpointDir() or shared_dir(spark) + "/checkpoints/x")
    with pytest.raises(Stopped), working_folder(spark) as folder:
        assert cut_lineage(spark.range(3)).count() == 3 and os.path.isdir(folder.removeprefix("file:"))
        raise Stopped
    assert not os.path.exists(folder.removeprefix("file:"))
    assert os.path.dirname(spark.sparkContext.getCheckpointDir()) == before
