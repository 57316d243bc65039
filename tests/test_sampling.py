"""Seeded draws, weighted ranges, surrogate ids and two-stage top-k on built rows."""

import math
from collections import Counter

from pyspark.sql import functions as F

from salesmart.operators.aggregates import top_k_per_group
from salesmart.operators.ids import assign_ids
from salesmart.operators.sampling import (assign_uniform, assign_weighted, cumulative_weights,
                                          sample_rows, weight_bins)


def _cities(spark):
    return spark.createDataFrame([("P", "A", 2), ("P", "B", 3), ("P", "C", 4), ("P", "D", 1)],
                                 "province string, city string, population bigint")


def test_cumulative_ranges_pick_by_weight(spark):
    ranges = {r.city: (r.lo, r.hi, r.total) for r in
              cumulative_weights(_cities(spark), "population", ["province", "city"]).collect()}
    assert ranges == {"A": (0, 2, 10), "B": (2, 5, 10), "C": (5, 9, 10), "D": (9, 10, 10)}
    binned, width = weight_bins(cumulative_weights(_cities(spark), "population", ["province", "city"]), 10, 3)
    pick = {}
    for k in range(1, 11):
        b = (k - 1) // width
        pick[k] = [r.city for r in binned.where((F.col("_bin") == b) & (F.col("lo") < k) & (F.col("hi") >= k))
                   .collect()]
    assert pick == {1: ["A"], 2: ["A"], 3: ["B"], 4: ["B"], 5: ["B"], 6: ["C"], 7: ["C"], 8: ["C"], 9: ["C"],
                    10: ["D"]}


def test_weighted_assignment_is_proportional_and_partition_free(spark):
    people = spark.range(20000).withColumnRenamed("id", "cid")
    out = assign_weighted(people, ["cid"], _cities(spark), "population", ["province", "city"], seed=7)
    rows = out.collect()
    assert len(rows) == 20000
    counts = Counter(r.city for r in rows)
    for city, w in {"A": 2, "B": 3, "C": 4, "D": 1}.items():
        p = w / 10
        assert abs(counts[city] / 20000 - p) <= 4 * math.sqrt(p * (1 - p) / 20000) + 1 / 20000
    again = assign_weighted(people.repartition(7), ["cid"], _cities(spark), "population",
                            ["province", "city"], seed=7)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_uniform_assignment_stays_in_group(spark):
    dim = spark.createDataFrame([("X", "a1"), ("X", "a2"), ("X", "a2"), ("Y", "b1")], "g string, v string")
    people = spark.range(3000).withColumn("g", F.when(F.col("id") % 3 == 0, "Y")
                                          .when(F.col("id") % 3 == 1, "X").otherwise("Z"))
    out = assign_uniform(people, ["id"], dim, ["g"], ["v"], seed=3).collect()
    assert {r.g for r in out} == {"X", "Y"}
    assert all(r.v.startswith("a") if r.g == "X" else r.v == "b1" for r in out)
    share = Counter(r.v for r in out if r.g == "X")
    assert abs(share["a2"] / (share["a1"] + share["a2"]) - 2 / 3) < 0.06


def test_sample_is_repeatable_and_near_the_fraction(spark):
    df = spark.range(50000).withColumn("x", F.col("id") * 3)
    a = sample_rows(df, 7, 0.01, ["id", "x"])
    b = sample_rows(df.repartition(11), 7, 0.01, ["id", "x"])
    ids_a = sorted(r.id for r in a.collect())
    assert ids_a == sorted(r.id for r in b.collect())
    assert abs(len(ids_a) - 500) <= 4 * math.sqrt(0.01 * 0.99 * 50000) + 1


def test_ids_are_consecutive_in_order(spark):
    df = spark.createDataFrame([(i % 5, i) for i in range(1000)], "k int, v int")
    out = assign_ids(df, ["k", "v"], 41, partitions=7).collect()
    ordered = sorted(out, key=lambda r: (r.k, r.v))
    assert [r.id for r in ordered] == list(range(42, 1042))


def test_two_stage_top_k_equals_single_ranking(spark):
    # One hot group holds most rows.
    rows = [("hot", i, i % 97) for i in range(3000)] + [("cold", i, i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, i int, v int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("i").asc()], 5, buckets=8).collect()
    hot = sorted(rows[:3000], key=lambda r: (-r[2], r[1]))[:5]
    assert sorted((r.rank, r.i) for r in got if r.g == "hot") == [(k + 1, h[1]) for k, h in enumerate(hot)]
    assert len([r for r in got if r.g == "cold"]) == 3


def test_large_lookup_indexing_matches_the_window(spark):
    from salesmart.operators.sampling import index_within_groups
    dim = spark.createDataFrame([("X" if i % 10 else "Y", f"v{i:04d}") for i in range(500)] + [(None, "z")],
                                "g string, v string")
    small = {(r.g, r.v): (r._idx, r._size) for r in index_within_groups(dim, ["g"], ["v"], rows=10).collect()
             if r.g is not None}
    large = {(r.g, r.v): (r._idx, r._size) for r in index_within_groups(dim, ["g"], ["v"]).collect()}
    assert small == large and len(large) == 500
