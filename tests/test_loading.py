"""Parsing, the per-file gate, the completeness report and the weekly aggregate."""

from decimal import Decimal

from salesmart.jobs import extracts, sales
from tests.fixtures import FILES, RAW, d, line, ts, write_tables

DS = "2023-09-12"


def _f1(spark):
    name = "North_2023_37.csv"
    rows = [line(name, "1", "00123", "2", "199.8", "North", "2023-09-04 00:00:00"),
            line(name, "2", "00123", "1", "99.9", "North", "2023-09-05 10:15:00"),
            line(name, "2", "00123", "1", "99.9", "North", "2023-09-05 10:15:00"),
            line(name, "3", "00456", "15", "757.5", "North", "2023-09-10 23:59:59")]
    files = [(name, "North", d(DS), ts("2023-09-12 04:00:00"))]
    return write_tables(spark, order_extracts=(rows, RAW), extract_files=(files, FILES))


def test_parse_keeps_text_and_nulls_bad_values(spark):
    # Made-up dirty values of the kinds the extracts contain.
    rows = [line("a.csv", " ", "01729", "n/a", "299.70000000000005", " East", "06.03.2024 09:29"),
            line("a.csv", "7", "01729", "3", "299,7", "east", "2024-02-30 10:00:00"),
            line("a.csv", "8", "01729", "40000", "28399", "East", "2024-03-08 21:46:01")]
    root = write_tables(spark, order_extracts=(rows, RAW), extract_files=([], FILES))
    got = [tuple(r) for r in extracts.read_extracts_typed(spark, root).orderBy("sale_amount").collect()]
    by_amount = {r[4]: r for r in got}
    first = by_amount[Decimal("299.70")]
    assert first[1] is None and first[2] == "01729" and first[3] is None and first[5] == " East"
    assert first[6] is None
    assert by_amount[None][6] is None and by_amount[None][5] == "east"
    third = by_amount[Decimal("28399.00")]
    assert third[3] == 40000 and third[6] == ts("2024-03-08 21:46:01")


def test_weekly_aggregate_keeps_repeats_and_averages_per_line(spark):
    root = _f1(spark)
    got = {r.product_id: r for r in sales.weekly_sales_aggregate(spark, root).collect()}
    assert got["00123"].quantity == 4 and got["00123"].sale_amount == Decimal("399.60")
    assert abs(got["00123"].aov - 133.2) < 1e-9
    assert got["00456"].quantity == 15 and got["00456"].aov == 757.5


def test_deduplicated_aggregate_counts_identical_lines_once(spark):
    root = _f1(spark)
    got = {r.product_id: r for r in sales.weekly_sales_aggregate_deduplicated(spark, root).collect()}
    assert got["00123"].quantity == 3 and got["00123"].sale_amount == Decimal("299.70")
    assert abs(got["00123"].aov - 149.85) < 1e-9
    copies = {r.customer_id: r.copies for r in extracts.deduplicate_extract_lines(spark, root).collect()}
    assert copies == {1: 1, 2: 2, 3: 1}


def _f2(spark):
    rows = []
    for i in range(20):
        rows.append(line("North.csv", str(i), quantity="n/a" if i == 0 else "1"))
        rows.append(line("South.csv", str(i), quantity="n/a" if i < 2 else "1", region="South"))
    files = [("North.csv", "North", d(DS), ts("2023-09-12 01:00:00")),
             ("South.csv", "South", d(DS), ts("2023-09-12 01:00:00")),
             ("West.csv", "West", d(DS), ts("2023-09-12 01:00:00"))]
    rows.append(line("Unlisted.csv"))
    return write_tables(spark, order_extracts=(rows, RAW), extract_files=(files, FILES))


def test_gate_accepts_95_percent_and_rejects_whole_files(spark):
    root = _f2(spark)
    gated = extracts.file_quality_gate(spark, root).collect()
    assert {r.file_name for r in gated} == {"North.csv"}
    assert len(gated) == 19 and all(r.date == d(DS) for r in gated)


def test_completeness_report_statuses(spark):
    root = _f2(spark)
    report = {r.region: r for r in extracts.batch_completeness_report(spark, root, DS, DS).collect()}
    assert (report["North"].lines, report["North"].complete_lines, report["North"].status) == (20, 19, "accepted")
    assert (report["South"].lines, report["South"].complete_lines, report["South"].status) == (20, 18, "rejected")
    assert (report["West"].lines, report["West"].complete_lines, report["West"].status) == (0, 0, "empty")
    assert report["East"].status == "missing" and report["East"].lines is None
    assert report["East"].file_name is None


def test_quarantine_and_loaded_lines_cover_everything(spark):
    from salesmart.operators.quality import quarantine
    from salesmart.sources.extracts import read_listing, read_raw_lines
    root = _f2(spark)
    q = quarantine(read_raw_lines(spark, root), read_listing(spark, root)).collect()
    reasons = {}
    for r in q:
        reasons[r.reason] = reasons.get(r.reason, 0) + 1
    assert reasons == {"incomplete": 1, "file_rejected": 20, "unlisted_file": 1}
    loaded = extracts.file_quality_gate(spark, root).count()
    assert loaded + len(q) == 41


def test_week_batch_skips_missing_and_other_dates(spark):
    root = _f2(spark)
    got = extracts.read_week_batch(spark, root, DS).collect()
    assert {r.file_name for r in got} == {"North.csv", "South.csv"}
    assert extracts.read_week_batch(spark, root, "2023-09-19").count() == 0


def test_conform_reports_unparsable_and_too_long(spark):
    # Made-up values that do not fit the target columns.
    rows = [line("a.csv", " ", "X" * 21, "n/a", "299,7", "R" * 51, "06.03.2024 09:29"),
            line("a.csv", None, "00123", None, None, None, None)]
    root = write_tables(spark, order_extracts=(rows, RAW), extract_files=([], FILES))
    got = {(r.column_name, r.problem) for r in extracts.conform_extract_values(spark, root).collect()}
    assert got == {("customer_id", "unparsable"), ("quantity", "unparsable"), ("sale_amount", "unparsable"),
                   ("sale_time", "unparsable"), ("product_id", "too_long"), ("region", "too_long")}


def test_conform_reports_values_too_wide_for_a_narrow_type(spark):
    from salesmart.functions.parsing import parse_int
    from salesmart.operators.quality import conform_report
    df = spark.createDataFrame([("40000",), ("15",), (None,)], "quantity string")
    got = conform_report(df, [], {}, {"quantity": (parse_int("quantity"), "smallint")}).collect()
    assert [(r.raw_value, r.problem, r.lines) for r in got] == [("40000", "out_of_range", 1)]


def test_csv_batch_skips_missing_regions(spark, tmp_path):
    from salesmart.sources.extracts import read_csv_batch
    # Made-up regional extract in the delivered CSV layout.
    (tmp_path / "North_2023_37.csv").write_text(
        "customer_id,product_id,quantity,sale_amount,region,sale_time\n"
        "1,00123,2,199.8,North,2023-09-04 00:00:00\n", encoding="utf-8")
    (tmp_path / "West_2023_37.csv").write_text(
        "customer_id,product_id,quantity,sale_amount,region,sale_time\n", encoding="utf-8")
    got = read_csv_batch(spark, str(tmp_path), "2023-09-12", ["North", "South", "West"]).collect()
    assert len(got) == 1 and got[0].product_id == "00123" and got[0].file_name == "North_2023_37.csv"
    assert got[0].date == d("2023-09-12")
