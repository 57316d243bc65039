"""Quotas, eligibility, age, tiers, region mapping and lookups on small built tables."""

from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions.codes import bucketize, sales_region_of
from salesmart.jobs import customers, sampling
from salesmart.operators.customers import adult_filter
from tests.fixtures import CUSTOMERS, FILES, RAW, STORE_ORDERS, d, line, ts, write_tables


def _customer(i, category, registered="2023-09-05 10:00:00", birth="1990-01-01", region="Рязанская обл"):
    return (i, "Имя", "Фамилия", "Отчество", region, "Город", "ул. 1", d(birth), ts(registered), category)


def _f3(spark):
    people = [_customer(1, 0), _customer(2, 1), _customer(3, 1), _customer(4, 2)]
    stored = [(100 + i, 2, "00123", 1, 1.0, "West", ts("2023-09-01 00:00:00")) for i in range(4)]
    stored += [(200 + i, 3, "00123", 1, 1.0, "West", ts("2023-09-01 00:00:00")) for i in range(5)]
    name = "West_2023_37.csv"
    lines = [line(name, str(c), quantity=str(q), region="West", sale_time=f"2023-09-0{4 + q} 10:00:00")
             for c in (1, 2, 3, 4) for q in (1, 2, 3)]
    files = [(name, "West", d("2023-09-12"), ts("2023-09-12 01:00:00"))]
    return write_tables(spark, shop_customers=(people, CUSTOMERS), store_orders=(stored, STORE_ORDERS),
                        order_extracts=(lines, RAW), extract_files=(files, FILES))


def test_eligibility_counts_customers_without_orders(spark):
    root = _f3(spark)
    got = {r.customer_id: r.orders_count for r in customers.eligible_customers(spark, root).collect()}
    assert got == {2: 4, 4: 0}


def test_cap_accepts_only_up_to_the_quota_in_sale_order(spark):
    root = _f3(spark)
    got = sampling.cap_orders_to_quota(spark, root).collect()
    per = {}
    for r in got:
        per.setdefault(r.customer_id, []).append(r.quantity)
    assert {k: sorted(v) for k, v in per.items()} == {2: [1], 4: [1, 2, 3]}
    seq = sampling.sequential_weekly_quota_acceptance(spark, root).count()
    assert seq == 4


def test_quota_violations_add_loaded_lines(spark):
    root = _f3(spark)
    got = {r.customer_id: (r.quota, r.orders_count) for r in customers.quota_violations(spark, root).collect()}
    # Customer 1 has quota 0 and three loaded lines; 2 has 4 + 3 > 5; 3 has 5 + 3 > 5.
    assert got == {1: (0, 3), 2: (5, 7), 3: (5, 8)}


def test_tiers_on_the_bounds(spark):
    df = spark.createDataFrame([(s,) for s in (0, 10, 11, 30, 31, 80, 81, 97, 98, 100)], "s int")
    assert [r.t for r in df.select(bucketize("s").alias("t")).collect()] == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]


def test_adult_by_exact_birthday(spark):
    df = spark.createDataFrame([(d("2005-09-05"),), (d("2005-09-30"),), (d("2005-10-01"),), (None,)],
                               "birthdate date").withColumn("registered_at", F.lit(ts("2023-09-05 12:00:00")))
    kept = [r.birthdate for r in adult_filter(df).collect()]
    assert kept == [d("2005-09-05")]


def test_province_mapping_is_exact_text(spark):
    values = ["Нижегородская обл", "Рязанская обл", "респ Татарстан", "рязанская обл", None]
    df = spark.createDataFrame([(v,) for v in values], "p string")
    assert [r.r for r in df.select(sales_region_of("p").alias("r")).collect()] == \
        ["North", "West", "South", "East", "East"]


def test_goods_lookup_parses_comma_prices_and_conflicts(spark):
    goods = [("00123", "99,90"), ("00124", "1 299,90"), ("00125", None), ("00126", "10,00"),
             ("00126", "10,00"), ("00127", "10,00"), ("00127", "11,00")]
    root = write_tables(spark, goods=(goods, "sku string, price string"))
    got = {r.product_id: r.price for r in customers.load_goods_lookup(spark, root).collect()}
    assert got == {"00123": Decimal("99.90"), "00124": None, "00125": None, "00126": Decimal("10.00"),
                   "00127": None}


def test_priced_amount_is_quantity_times_list_price(spark):
    from salesmart.operators.pricing import price_orders
    lines = spark.createDataFrame([("00123", 3)], "product_id string, quantity int")
    prices = spark.createDataFrame([("00123", Decimal("99.90"))], "product_id string, price decimal(18,2)")
    assert price_orders(lines, prices).first().priced_amount == Decimal("299.70")


def test_orphans_ignore_missing_customer_ids(spark):
    root = _f3(spark)
    extra = [line("x.csv", "99"), line("x.csv", None), line("x.csv", "1")]
    root2 = write_tables(spark, order_extracts=(extra, RAW),
                         shop_customers=([_customer(1, 1)], CUSTOMERS))
    from salesmart.jobs import extracts
    got = [(r.customer_id, r.lines) for r in extracts.orphan_order_lines(spark, root2).collect()]
    assert got == [(99, 1)] and root


def test_cap_with_a_customer_holding_a_third_of_all_rows(spark):
    from salesmart.operators.quota import cap_per_key
    rows = [(1 if i % 3 == 0 else 2 + i % 50, i, f"p{i % 7}") for i in range(3000)]
    candidates = spark.createDataFrame(rows, "customer_id bigint, t int, product_id string")
    allowance = spark.createDataFrame([(1, 17), (2, 3), (3, 0), (4, -2)], "customer_id bigint, remaining bigint")
    got = cap_per_key(candidates, allowance, "customer_id", [F.col("t").asc(), F.col("product_id").asc()], 20)
    kept = sorted((r.customer_id, r.t) for r in got.collect())
    # Brute force: each customer's earliest rows up to its allowance.
    want = []
    for cust, n in ((1, 17), (2, 3)):
        want += sorted((c, t) for c, t, _ in rows if c == cust)[:n]
    assert kept == sorted(want)
