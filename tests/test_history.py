"""The unified history and merged customers on small hand-worked rows."""

from salesmart.functions.names import comparable_name
from salesmart.jobs import history
from salesmart.jobs.warehouse import new_warehouse
from tests.fixtures import CUSTOMERS, FILES, RAW, STORE_ORDERS, d, line, ts, write_tables

NOON = "2023-09-05 12:00:00"


def test_each_sale_once_and_rows_without_a_key_all_stay(spark):
    stored = [(7, 1, "00123", 1, 5.0, "North", ts(NOON)), (3, 1, "00123", 2, 9.99, "East", ts(NOON)),
              (8, None, "00123", 1, 5.0, "North", ts(NOON)), (9, None, "00123", 1, 5.0, "North", ts(NOON)),
              (10, 5, "1", 1, 1e30, "North", None)]
    lines = [line("late.csv", "1", sale_time=NOON), line("late.csv", "2", quantity="9", sale_time=NOON),
             line("early.csv", "2", quantity="1", region="A", sale_time=NOON),
             line("early.csv", "2", quantity="1", region="Я", sale_time=NOON)]
    files = [("late.csv", "North", d("2023-09-12"), ts("2023-09-13 01:00:00")),
             ("early.csv", "South", d("2023-09-12"), ts("2023-09-12 01:00:00"))]
    root = write_tables(spark, store_orders=(stored, STORE_ORDERS), order_extracts=(lines, RAW), extract_files=(files, FILES))
    got = {(r.order_id, r.customer_id, r.quantity, str(r.sale_amount), r.region)
           for r in history.unified_sales_history(spark, root).collect()}
    assert got == {(3, 1, 2, "9.99", "East"), (None, 2, 1, "99.90", "Я"), (8, None, 1, "5.00", "North"),
                   (9, None, 1, "5.00", "North"), (10, 5, 1, "None", "North")}


def test_names_are_compared_as_people_read_them(spark):
    same = ["Сергей", " сергей ", "СЕРГЕ​Й", "​ Сергей"]
    other = ["Сергеи", "Серг ей"]
    rows = spark.createDataFrame([(n,) for n in [*same, *other, " ​ ", "", None, "Ế", "Ế"]], "name string")
    got = [r[0] for r in rows.select(comparable_name("name")).collect()]
    assert got == ["сергей"] * 4 + ["сергеи", "серг ей", None, None, None, "ế", "ế"]


def test_orders_move_to_the_first_registration(spark, monkeypatch):
    made = []
    monkeypatch.setattr(history, "new_warehouse", lambda *args: made.append(new_warehouse(*args)) or made[0])

    def person(i, first="Анна", born="1990-01-01", family="Ким"):
        return (i, first, family, "Ивановна", "x", None, None, d(born) if born else None, ts("2023-02-01 00:00:00"), 1)

    people = [person(4), person(2, "анна "), person(9, "АННА"), person(5, born="1990-01-02"), person(6, None), person(7, None),
              person(8, born=None), person(11, family=" ")]
    orders = [(i, c, "1", 1, 1.0, "North", ts(NOON)) for i, c in enumerate([2, 4, 9, 9, 5, None, 99])]
    root = write_tables(spark, shop_customers=(people, CUSTOMERS), store_orders=(orders, STORE_ORDERS))
    got = {tuple(r) for r in history.merge_repeated_customers(spark, root).collect()}
    assert got == {(2, 2, 4), (4, 2, 4), (9, 2, 4), (5, 5, 1), (6, 6, 0), (7, 7, 0), (8, 8, 0), (11, 11, 0)}
    assert sorted(r.id for r in spark.table(f"{made[0].database}.customers").collect()) == [2, 5, 6, 7, 8, 11]
    moved = {r.id: r.customer_id for r in spark.table(f"{made[0].database}.store_orders").collect()}
    assert moved == {0: 2, 1: 2, 2: 2, 3: 2, 4: 5, 5: None, 6: 99}


def test_cohorts_count_customers_who_never_bought(spark):
    people = [(i, "a", "b", "c", "x", None, None, None, ts(f"2023-0{m}-03 00:00:00") if m else None, 1)
              for i, m in ((1, 2), (2, 2), (3, 2), (4, 3), (5, None))]
    orders = [(i, c, "1", 1, 1.0, "North", ts(t) if t else None) for i, (c, t) in enumerate(
        [(1, NOON), (1, NOON), (2, NOON), (2, "2023-10-01 00:00:00"), (1, None), (5, NOON), (None, NOON), (77, NOON)])]
    root = write_tables(spark, shop_customers=(people, CUSTOMERS), store_orders=(orders, STORE_ORDERS),
                        order_extracts=([line("f.csv", "4", sale_time=NOON)], RAW),
                        extract_files=([("f.csv", "North", d("2023-09-12"), ts(NOON))], FILES))
    got = {(str(r[0]), str(r[1]), *r[2:]) for r in history.buyer_cohort_retention(spark, root).collect()}
    assert got == {("2023-02-01", "2023-09-01", 3, 2, 3, 2 / 3), ("2023-02-01", "2023-10-01", 3, 1, 1, 1 / 3),
                   ("2023-03-01", "2023-09-01", 1, 1, 1, 1.0)}
