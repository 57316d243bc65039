"""Reruns, partition replacement, deletes and publishing on small built tables."""

import datetime as dt

from pyspark.sql import functions as F

from salesmart.jobs.warehouse import new_warehouse
from salesmart.plans import maintenance
from salesmart.sinks.tables import PartitionedTable
from salesmart.sources.extracts import read_listing, read_raw_lines
from tests.fixtures import FILES, RAW, d, line, ts, write_tables

DS1, DS2 = "2023-09-12", "2023-09-19"


def _two_weeks(spark):
    rows = [line("N1.csv", "1", "00123", "2", "199.8", "North", "2023-09-04 00:00:00"),
            line("N1.csv", "2", "00123", "1", "99.9", "North", "2023-09-05 10:15:00"),
            line("N1.csv", "2", "00123", "1", "99.9", "North", "2023-09-05 10:15:00"),
            line("S1.csv", "3", "00456", "15", "757.5", "South", "2023-09-10 23:59:59"),
            line("N2.csv", "4", "00789", "1", "10", "North", "2023-09-12 00:00:00")]
    files = [("N1.csv", "North", d(DS1), ts("2023-09-12 01:00:00")),
             ("S1.csv", "South", d(DS1), ts("2023-09-12 01:00:00")),
             ("N2.csv", "North", d(DS2), ts("2023-09-19 01:00:00"))]
    return write_tables(spark, order_extracts=(rows, RAW), extract_files=(files, FILES))


def _snapshot(wh):
    orders = sorted(tuple(r) for r in wh.orders.read().collect())
    aggs = sorted(tuple(r) for r in wh.orders_agg.read().collect())
    serving = sorted(tuple(r)[:-1] for r in wh.serving.read().drop("load_at").collect())
    return orders, aggs, serving


def test_loading_twice_gives_the_same_tables(spark):
    root = _two_weeks(spark)
    raw, listing = read_raw_lines(spark, root), read_listing(spark, root)
    wh = new_warehouse(spark, "test-rerun")
    wh.load_batches(raw, listing, [DS1, DS2])
    first = _snapshot(wh)
    assert len(first[0]) == 5 and len(first[1]) == 3
    wh.load_batches(raw, listing, [DS1, DS2])
    assert _snapshot(wh) == first


def test_reload_without_a_file_leaves_no_stale_rows(spark):
    root = _two_weeks(spark)
    raw, listing = read_raw_lines(spark, root), read_listing(spark, root)
    wh = new_warehouse(spark, "test-reload")
    wh.load_batches(raw, listing, [DS1, DS2])
    wh.load_batches(raw, listing.where(F.col("file_name") != "S1.csv"), [DS1])
    regions = {(r.date.isoformat(), r.region) for r in wh.aggregates().collect()}
    assert regions == {(DS1, "North"), (DS2, "North")}
    wh.load_batches(raw, listing.where(F.col("batch_date") != d(DS2)), [DS2])
    assert {r.date.isoformat() for r in wh.aggregates().collect()} == {DS1}
    assert wh.orders.read().where(F.col("date") == d(DS2)).count() == 0
    assert wh.serving.read().where(F.col("date") == d(DS2)).count() == 0


def test_resume_after_a_stop_matches_one_run(spark):
    root = _two_weeks(spark)
    raw, listing = read_raw_lines(spark, root), read_listing(spark, root)
    clean = new_warehouse(spark, "test-clean")
    clean.load_batches(raw, listing, [DS1, DS2])

    class Stop(Exception):
        pass

    def stop(step, dates):
        if step == "orders" and dates == [d(DS2)]:
            raise Stop()

    wh = new_warehouse(spark, "test-resume")
    try:
        wh.load_batches(raw, listing, [DS1, DS2], chunk_weeks=1, on_step=stop)
    except Stop:
        pass
    wh.load_batches(raw, listing, [DS1, DS2], chunk_weeks=1, resume=True)
    assert _snapshot(wh)[:2] == _snapshot(clean)[:2]


def test_publish_stamps_one_load_time_and_replaces_the_date(spark):
    root = _two_weeks(spark)
    wh = new_warehouse(spark, "test-publish")
    wh.load_batches(read_raw_lines(spark, root), read_listing(spark, root), [DS1, DS2], publish=False)
    start = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    wh.publish([DS1])
    wh.publish([DS1])
    rows = wh.serving.read().collect()
    assert len(rows) == 2 and len({r.load_at for r in rows}) == 1
    assert all(r.load_at.replace(microsecond=0) >= start - dt.timedelta(seconds=1) for r in rows)


def test_range_replacement_keeps_the_row_at_the_end(spark):
    wh = new_warehouse(spark, "test-range")
    table = PartitionedTable(spark, f"{wh.database}.t", f"{wh.location}/t",
                             spark.createDataFrame([], "id bigint, sale_time timestamp_ntz, date date").schema).create()
    rows = [(1, ts("2023-09-04 00:00:00"), d(DS1)), (2, ts("2023-09-04 00:00:00"), d(DS1)),
            (3, ts("2023-09-11 00:00:00"), d(DS2)), (4, ts("2023-09-03 23:59:59"), d("2023-09-05"))]
    table.append(spark.createDataFrame(rows, "id bigint, sale_time timestamp_ntz, date date"))
    maintenance.replace_time_range(table, "sale_time", "2023-09-04 00:00:00", "2023-09-11 00:00:00",
                                   lambda r: r.groupBy("sale_time", "date").agg(F.min("id").alias("id")))
    assert sorted(r.id for r in table.read().collect()) == [1, 3, 4]


def test_cascade_delete_removes_children_of_deleted_parents(spark):
    wh = new_warehouse(spark, "test-cascade")
    parents = PartitionedTable(spark, f"{wh.database}.p", f"{wh.location}/p",
                               spark.createDataFrame([], "id bigint, flag boolean, part int").schema,
                               partition_col="part").create()
    children = PartitionedTable(spark, f"{wh.database}.c", f"{wh.location}/c",
                                spark.createDataFrame([], "cid bigint, customer_id bigint, part int").schema,
                                partition_col="part").create()
    parents.append(spark.createDataFrame([(1, False, 0), (2, True, 0), (3, False, 1)],
                                         "id bigint, flag boolean, part int"))
    children.append(spark.createDataFrame([(10, 1, 0), (11, 2, 0), (12, 2, 1), (13, 3, 1), (14, None, 1)],
                                          "cid bigint, customer_id bigint, part int"))
    maintenance.cascade_delete(parents, children, "id", "customer_id", F.col("flag"))
    assert sorted(r.id for r in parents.read().collect()) == [1, 3]
    assert sorted(r.cid for r in children.read().collect()) == [10, 13, 14]


def test_erasure_rebuilds_only_touched_dates(spark):
    root = _two_weeks(spark)
    wh = new_warehouse(spark, "test-erase")
    wh.load_batches(read_raw_lines(spark, root), read_listing(spark, root), [DS1, DS2], publish=False)
    before = {r.date: r for r in wh.aggregates([DS2]).collect()}
    people = PartitionedTable(spark, f"{wh.database}.people", f"{wh.location}/people",
                              spark.createDataFrame([], "id bigint, part int").schema, partition_col="part").create()
    people.append(spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "id bigint, part int"))
    dates = wh.erase_customers(spark.createDataFrame([(2,)], "customer_id bigint"), people)
    assert dates == [d(DS1)]
    assert sorted(r.id for r in people.read().collect()) == [1, 3]
    got = {(r.date, r.product_id): r.quantity for r in wh.aggregates().collect()}
    assert got[(d(DS1), "00123")] == 2
    assert {r.date: r for r in wh.aggregates([DS2]).collect()} == before


def test_replacing_partitions_clears_a_null_partition(spark):
    wh = new_warehouse(spark, "test-null-part")
    schema = spark.createDataFrame([], "v bigint, date date").schema
    table = PartitionedTable(spark, f"{wh.database}.n", f"{wh.location}/n", schema).create()
    table.append(spark.createDataFrame([(1, None), (2, None), (3, d(DS1))], schema))
    table.replace_partitions(spark.createDataFrame([(4, d(DS1))], schema), [None, d(DS1)], [d(DS1)])
    assert sorted(r.v for r in table.read().collect()) == [4]
