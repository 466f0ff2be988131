"""Registrations, idle periods, exports and typed logs on a few rows made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from assayqc.functions.columns import test_day as read_day
from assayqc.plans.exports import compare_exports
from assayqc.plans.history import instrument_idle_periods, site_at_test_time
from assayqc.schemas import PLATE_ACTIVITY, conform


def day(text):
    return dt.date.fromisoformat(text)


def test_moved_instruments_leave_their_history_behind(spark):
    time = dt.datetime
    master = spark.createDataFrame(
        [("A", "old®", "1", None, 0), ("A", "new", "2", time(2023, 5, 2, 10), 1), ("A", "New®", "3", time(2023, 5, 2, 10), 2),
         ("A", None, None, time(2023, 8, 1), 3), ("B", "b", "9", time(2024, 1, 1), 4)],
        "instrument_id string, instrument_model string, supplier_site_id string, updated_at timestamp, stored_pos long")
    wells = spark.createDataFrame(
        [(1, "A", "2023-05-01"), (2, "A", "20230502"), (2, "A", "20230502"), (3, "A", "2023/07/31"), (4, "A", "soon"),
         (5, "B", "2020-01-01"), (6, "C", None)], "log_seq long, instrument_id string, test_date string") \
        .withColumn("loaded_at", F.lit(time(2023, 8, 1, 23)))
    got = {r[0]: tuple(r)[2:] for r in site_at_test_time(wells, master).collect()}
    assert got == {1: (day("2023-05-01"), "1", "OLD"), 2: (day("2023-05-02"), "3", "NEW"), 3: (day("2023-07-31"), "3", "NEW"),
                   4: (day("2023-08-01"), None, None), 5: (day("2020-01-01"), "9", "B"), 6: (day("2023-08-01"), None, None)}


def test_idle_periods_end_with_the_next_test_or_stay_open(spark):
    plates = spark.createDataFrame(
        [("P", "2023-01-01"), ("P", "2023-01-31"), ("P", "2023-03-02"), ("Q", "2023-04-01"), ("P", "x"), (None, "2023-09-09")],
        "instrument_id string, test_date string")
    lists = spark.createDataFrame([("007", day("2023-01-01")), ("7", day("2023-02-01")), ("00", day("2023-02-02"))],
                                  "instrument_id string, test_date date")
    got = sorted(tuple(r) for r in instrument_idle_periods(plates, lists).collect())
    assert got == [("list", "7", day("2023-01-02"), day("2023-01-31"), 30, False),
                   ("plate", "P", day("2023-03-03"), day("2023-04-01"), 30, True)]
    assert instrument_idle_periods(plates, lists, min_days=29).where("instrument_key = 'P'").count() == 3


def test_exports_swap_added_and_removed(spark):
    nan = float("nan")
    old = spark.createDataFrame([(1, "a", 1.0), (1, "a", 1.0), (2, "b", nan), (3, None, None), (4, "d", 0.0), (None, "x", 0.0)],
                                "k long, `change` string, v double")
    new = spark.createDataFrame([(1, "a", 2.0), (2, "b", nan), (3, "", None), (5, "e", 0.0), (5, "e", 0.0)], "k long, `change` string, v double")
    there, back = ({tuple(r)[0]: tuple(r)[1:] for r in compare_exports(*pair, key="k").collect()} for pair in ((old, new), (new, old)))
    assert there == {1: ("changed", ["v"]), 3: ("changed", ["change"]), 4: ("removed", None), 5: ("added", None)}
    assert back == {**there, 4: ("added", None), 5: ("removed", None)}
    assert compare_exports(old, old, key="k").count() == 0
    assert [tuple(r) for r in compare_exports(old.where("k = 1"), old.where("k = 1").drop("v"), key="k").collect()] == [(1, "changed", ["v"])]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Lima"])
def test_typed_logs_become_text_in_any_time_zone(spark, zone):
    codes = {4457.0: "4457", 6282.30: "6282.3", 0.5: "0.5", 1e-14: "0.00000000000001", 999999999999999.0: "999999999999999",
             123456789012.345: "123456789012.345", 0.0: "0", 2e20: "200000000000000000000", 1e-60: "1.0E-60", None: None}
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        typed = spark.createDataFrame([(c,) for c in codes], "error_type_id double").select(
            *[F.timestamp_seconds(F.lit(19_000 * 86_400)).alias(f.name) if f.name == "test_date"
              else F.col("error_type_id") if f.name == "error_type_id" else F.lit(None).cast(f.dataType).alias(f.name)
              for f in PLATE_ACTIVITY.fields])
        once = conform(typed, "plate_activity")
        assert once.schema == conform(once, "plate_activity").schema
        assert [r.error_type_id for r in once.collect()] == list(codes.values())
        assert {r.test_date for r in once.collect()} == {"2022-01-08"}
        assert {r[0] for r in typed.select(read_day()).collect()} == {day("2022-01-08")}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
