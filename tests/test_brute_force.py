"""Randomised small extracts: the Spark gate and aggregate against a plain-Python version."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesmart.operators.aggregates import gated_weekly_sales
from salesmart.sources.extracts import parse_lines

FILES = [("A.csv", "North", dt.date(2024, 3, 12)), ("B.csv", "East", dt.date(2024, 3, 12)),
         ("C.csv", "West", dt.date(2024, 3, 19))]

# Made-up field values, clean and dirty.
customer = st.sampled_from(["1", "2", " ", None, "x"])
product = st.sampled_from(["00123", "00456", None])
quantity = st.sampled_from(["1", "2", "15", "n/a", None, "40000"])
amount = st.sampled_from(["99.9", "299.70000000000005", "10", "299,7", None])
region = st.sampled_from(["North", "north", " East", None])
when = st.sampled_from(["2024-03-05 10:00:00", "06.03.2024 09:29", None])
line = st.tuples(st.sampled_from(["A.csv", "B.csv", "C.csv", "D.csv"]), customer, product, quantity,
                 amount, region, when)


def _parse(v, kind):
    if v is None:
        return None
    try:
        if kind == "long":
            return int(v.strip()) if v.strip().lstrip("+-").isdigit() else None
        if kind == "money":
            return Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if kind == "time":
            return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S") if len(v) == 19 else None
    except (InvalidOperation, ValueError):
        return None
    return v


def brute_force(rows, min_pct=95):
    parsed = [(r[0], _parse(r[1], "long"), r[2], _parse(r[3], "long"), _parse(r[4], "money"), r[5],
               _parse(r[6], "time")) for r in rows]
    dates = {f: d for f, _, d in FILES}
    out = {}
    for f in dates:
        lines = [p for p in parsed if p[0] == f]
        complete = [p for p in lines if all(v is not None for v in p[1:])]
        if not lines or len(complete) * 100 < min_pct * len(lines):
            continue
        for p in complete:
            key = (dates[f], p[5], p[2])
            q, a, n = out.get(key, (0, Decimal(0), 0))
            out[key] = (q + p[3], a + p[4], n + 1)
    return {k: (q, a, round(float(a) / n, 6)) for k, (q, a, n) in out.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(line, min_size=0, max_size=40), pct=st.sampled_from([95, 80, 50]))
def test_gate_and_aggregate_match_brute_force(spark, rows, pct):
    raw = spark.createDataFrame(rows, "file_name string, customer_id string, product_id string, "
                                      "quantity string, sale_amount string, region string, sale_time string")
    listing = spark.createDataFrame([(f, r, d, dt.datetime(2024, 3, 20)) for f, r, d in FILES],
                                    "file_name string, region string, batch_date date, landed_at timestamp_ntz")
    got = {(r.date, r.region, r.product_id): (r.quantity, r.sale_amount, round(r.aov, 6))
           for r in gated_weekly_sales(parse_lines(raw), listing, pct).collect()}
    assert got == brute_force(rows, pct)
