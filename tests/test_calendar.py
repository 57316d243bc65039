"""Batch calendar: covered weeks, clipping to the analysis period, labels, event batch dates."""

from pyspark.sql import functions as F
from salesmart.operators.batches import clip_periods, lateness
from tests.fixtures import d, ts


def test_clip_to_analysis_period(spark):
    batches = spark.createDataFrame([(d(x),) for x in ("2023-08-29", "2023-09-05", "2024-09-03", "2024-12-31")],
                                    "date date")
    got = {r.date.isoformat(): (r.week_start.isoformat(), r.week_end.isoformat(),
                                r.clipped_start.isoformat(), r.clipped_end.isoformat())
           for r in clip_periods(batches, "2023-09-01", "2024-09-01").collect()}
    assert got == {"2023-09-05": ("2023-08-28", "2023-09-04", "2023-09-01", "2023-09-04"),
                   "2024-09-03": ("2024-08-26", "2024-09-02", "2024-08-26", "2024-09-01")}


def test_lateness_in_hours(spark):
    df = spark.createDataFrame([(d("2024-03-12"), ts("2024-03-12 04:30:00")),
                                (d("2024-03-12"), ts("2024-03-13 00:00:00"))],
                               "batch_date date, landed_at timestamp_ntz")
    got = [(r.delay_hours, r.late) for r in lateness(df).orderBy(F.col("landed_at")).collect()]
    assert got == [(4.5, False), (24.0, True)]
