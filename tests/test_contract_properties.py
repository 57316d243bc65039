"""Jobs whose result is not exact, checked against their stated tolerances on real tables."""

import math
from collections import Counter

from pyspark.sql import functions as F

from salesmart.jobs import customers, sales, sampling, warehouse
from salesmart.operators.quality import listing_size, quality_gate
from salesmart.sources.extracts import read_lines, read_listing


def _gated(spark, root):
    listing = read_listing(spark, root)
    return quality_gate(read_lines(spark, root), listing, listing_rows=listing_size(listing))


def test_city_draw_shares_within_tolerance(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = sampling.assign_city_by_population(spark, root).collect()
    n = spark.read.parquet(f"{root}/shop_customers.parquet").count()
    assert len(rows) == n == len({r.id for r in rows})
    weights = {(r.province, r.city): r.hi - r.lo for r in sampling.city_cumulative_weights(spark, root).collect()}
    total = sum(weights.values())
    counts = Counter((r.province, r.city) for r in rows)
    assert set(counts) <= set(weights)
    for key, w in weights.items():
        p = w / total
        assert abs(counts.get(key, 0) / n - p) <= 4 * math.sqrt(p * (1 - p) / n) + 1 / n


def test_address_draws_stay_in_city_and_repeat(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    a = sampling.assign_uniform_address(spark, root)
    rows = a.collect()
    listed = {(r.province, r.city, r.address) for r in spark.read.parquet(f"{root}/addresses.parquet").collect()}
    assert all((r.province, r.city, r.address) in listed for r in rows)
    assert len(rows) == len({r.id for r in rows})
    assert sorted(map(tuple, rows)) == sorted(map(tuple, sampling.assign_uniform_address(spark, root).collect()))


def test_line_sample_size_and_date_shares(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    population = _gated(spark, root)
    n = population.count()
    sample = sales.repeatable_line_sample(spark, root).collect()
    bound = 4 * math.sqrt(0.01 * 0.99 * n) + 1
    assert abs(len(sample) - 0.01 * n) <= bound
    per_date = Counter(r.date for r in population.select("date").collect())
    got = Counter(r.date for r in sample)
    for date, m in per_date.items():
        assert abs(got.get(date, 0) - 0.01 * m) <= bound
    assert sorted(map(tuple, sample)) == sorted(map(tuple, sales.repeatable_line_sample(spark, root).collect()))


def test_approx_buyers_close_to_exact(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {(r.date, r.region): r.n for r in _gated(spark, root).groupBy("date", "region")
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    approx = {(r.date, r.region): r.buyers for r in sales.approx_distinct_buyers_weekly(spark, root).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_are_values_near_the_exact_rank(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    values = {}
    for r in _gated(spark, root).select("region", "sale_amount").collect():
        values.setdefault(r.region, []).append(float(r.sale_amount))
    for r in sales.approx_sale_amount_quantiles(spark, root).collect():
        vals = sorted(values[r.region])
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n


def test_appended_ids_follow_existing_ones_and_time(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = warehouse.append_orders_with_ids(spark, root).collect()
    top = spark.read.parquet(f"{root}/store_orders.parquet").agg(F.max("id")).first()[0]
    assert len(rows) == len({r.id for r in rows}) == _gated(spark, root).count()
    assert min(r.id for r in rows) > top
    ordered = sorted(rows, key=lambda r: r.id)
    keys = [(r.date, r.sale_time) for r in ordered]
    assert keys == sorted(keys)


def test_filled_customers_repeat_for_a_seed(spark, data_dir):
    root = f"{data_dir}/odd"
    a = sorted(map(tuple, customers.fill_missing_customer_attributes(spark, root).collect()))
    b = sorted(map(tuple, customers.fill_missing_customer_attributes(spark, root).collect()))
    assert a == b and all(v is not None for row in a for v in row)


def test_filling_keeps_complete_and_repeated_customers(spark, data_dir):
    root = f"{data_dir}/odd"
    given = [tuple(r) for r in spark.read.parquet(f"{root}/shop_customers.parquet").collect()]
    got = [tuple(r) for r in customers.fill_missing_customer_attributes(spark, root).collect()]
    assert not Counter(r for r in given if None not in r) - Counter(got)
    assert Counter(r[0] for r in given if r[0] is not None) == Counter(r[0] for r in got if r[0] is not None)
