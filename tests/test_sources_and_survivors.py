"""Database options, and which of several rows with one key survives."""

import pytest

from salesmart.operators.quality import deduplicate
from salesmart.sources.jdbc import jdbc_options


def test_queries_are_derived_tables():
    assert jdbc_options("u", "orders") == {"url": "u", "dbtable": "orders"}
    assert jdbc_options("u", "(select 1 as a) t")["dbtable"] == "(select 1 as a) t"
    found = jdbc_options("u", " (select id from orders) ", "id", 0, 90, 3, fetchsize="500")
    assert found == {"url": "u", "dbtable": "(select id from orders) source_query", "partitionColumn": "id",
                     "lowerBound": "0", "upperBound": "90", "numPartitions": "3", "fetchsize": "500"}
    with pytest.raises(ValueError):
        jdbc_options("u", "orders", "id")


def test_order_chooses_the_survivor(spark):
    rows = [(1, 5, "a"), (1, 7, "b"), (1, 7, "c"), (None, None, "d"), (None, 2, "e")]
    lines = spark.createDataFrame(rows, "id int, day int, note string")
    first = deduplicate(lines, ["id"], order_by=["day"])
    assert first.columns == lines.columns
    assert {tuple(r) for r in first.collect()} == {(1, 5, "a"), (None, None, "d")}
    last = deduplicate(lines, ["id"], "copies", order_by=["day"], descending=True)
    assert {tuple(r) for r in last.collect()} == {(1, 7, "c", 3), (None, 2, "e", 2)}
