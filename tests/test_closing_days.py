"""Days of a stream close once, by load time, and only the wells of open days are carried on. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from assayqc.plans.incremental import part_names, read_parts
from assayqc.schemas import PLATE_ACTIVITY
from assayqc.streaming.jobs import OPEN_WELLS, clock_tick, close_days

COUNTS = "instrument_id string, test_day date, wells bigint, error_wells bigint"


def batch(spark, *made):
    """Rows of (log_seq, test day, load day, errors)."""
    rows = spark.createDataFrame(made, "log_seq long, test_date string, loaded string, error_count double").withColumns(
        {"loaded_at": F.to_timestamp("loaded"), "instrument_id": F.lit("PX-1")})
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in PLATE_ACTIVITY.fields])


def test_days_close_once_by_load_time(spark, scratch):
    target = f"{scratch}/days"
    first = batch(spark, (1, "2023-01-01", "2023-01-01", 1.0), (2, "2035-01-01", "2023-01-01", 0.0), (3, "2023/01/02", "2023-01-03", 0.0))
    second = batch(spark, (3, "2023/01/02", "2023-01-03", 0.0), (4, "20230101", "2023-01-04", 0.0), (5, "2023-01-01", "2023-01-05", 1.0),
                   (6, "unknown", "2023-01-05", 1.0))

    def counted():
        return sorted((str(r.test_day), r.wells, r.error_wells) for r in read_parts(spark, target, COUNTS).collect())

    close_days(spark, first, 0, target)
    assert counted() == []  # a test day far ahead closes nothing
    for _ in range(2):
        close_days(spark, second, 1, target)
    assert counted() == [("2023-01-01", 2, 1)]
    waiting = part_names(spark, f"{target}/_open")
    left = spark.read.schema(OPEN_WELLS).parquet(f"{target}/_open/part={waiting[-1]}")
    assert {r.log_seq for r in left.collect()} == {2, 3}
    close_days(spark, clock_tick(spark, dt.date(9999, 12, 31)), 2, target)
    assert counted() == [("2023-01-01", 2, 1), ("2023-01-02", 1, 0), ("2035-01-01", 1, 0)]
