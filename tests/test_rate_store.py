"""The kept rates equal the batch report over the log as it stands, after every load and change."""

import pytest
from pyspark.sql import functions as F

from assayqc.plans import rate_store
from assayqc.plans.incremental import part_names
from assayqc.plans.plate import plate_error_rates
from assayqc.plans.rate_store import COUNTS, RateStore
from assayqc.sources.tables import read_table
from tests.conftest import assert_same_rows, folder, spark_rows


@pytest.fixture(scope="module")
def tables(spark):
    return [read_table(spark, folder("sf0.001"), t) for t in ("plate_activity", "instrument_master", "site")]


def check(store, log, tables):
    assert_same_rows(spark_rows(store.rates()), spark_rows(plate_error_rates(log, *tables[1:])))


def test_ten_single_days(spark, scratch, tables):
    log = tables[0].withColumn("day", F.to_date("loaded_at")).cache()
    days = [r[0] for r in log.select("day").distinct().orderBy("day").limit(10).collect()]
    store = RateStore(spark, scratch, *tables[1:])
    for i, day in enumerate(days):
        store.load(log.where(F.col("day") == day), str(day))
        if i == 4:  # the same day again, under its own name and another
            store.load(log.where(F.col("day") == day), str(day))
            before = len(part_names(spark, f"{scratch}/counts"))
            store.load(log.where(F.col("day") == day), "again")
            written = part_names(spark, f"{scratch}/counts")
            assert len(written) == before + 1
            assert spark.read.schema(COUNTS).parquet(f"{scratch}/counts/part={written[-1]}").count() == 0
        check(store, log.where(F.col("day") <= day), tables)


def test_wells_are_merged_before_they_are_looked_up(spark, scratch, tables):
    plan = RateStore(spark, scratch, *tables[1:])._shares(tables[0])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate ") > plan.rindex("Join ")


def rows(spark, *made):
    """(log_seq, record, code, errors, day) and, for changes, whether the row is withdrawn; made up for the test."""
    names = ["log_seq", "test_record_id", "error_type_id", "error_count", "test_date", "withdrawn"]
    df = spark.createDataFrame(made, "log_seq long, test_record_id string, error_type_id string, error_count double, "
                                     "test_date string" + ", withdrawn boolean" * (len(made[0]) == 6))
    have = set(names) & set(df.columns)
    return df.select(*[F.col(f.name) if f.name in have else F.lit("PX-0001" if f.name == "instrument_id" else None).cast(f.dataType)
                       .alias(f.name) for f in rate_store.ROWS.fields], *(["withdrawn"] if "withdrawn" in have else []))


LOG = [(1, "A|1", "e", 1.0, "2023-01-31"), (1, "A|1", "e", 1.0, "2023-01-31"), (2, "A|2", "f", 1.0, "2023-02-01"),
       (3, "B|1", "e", 1.0, "2023-01-02"), (4, "C|1", None, 0.0, "2023-03-01"), (5, "D|1", "g", 2.0, None)]
FIRST = [(1, "A|1", "e", 1.0, "2023-01-31", True), (4, "C|1", "e", 1.0, "2023-03-01", False), (9, "Z|1", "e", 1.0, "2023-05-01", False)]
SECOND = [(3, "A|3", "e", 1.0, "2023-01-02", False), (4, "C|1", None, 0.0, "2023-04-01", False), (5, "D|1", "g", 2.0, None, True)]
# both applied: row 1 is gone, row 3 belongs to plate A, row 4 has no error and another month, row 5 is gone
LEFT = [(2, "A|2", "f", 1.0, "2023-02-01"), (3, "A|3", "e", 1.0, "2023-01-02"), (4, "C|1", None, 0.0, "2023-04-01")]


@pytest.mark.parametrize("order", [(1, 2), (2, 1, 2, 1)])
def test_changes_in_any_order(spark, scratch, tables, order):
    store = RateStore(spark, scratch, *tables[1:])
    store.load(rows(spark, *LOG), "all")
    for number in order:
        store.correct(rows(spark, *(FIRST, SECOND)[number - 1]), number)
    check(store, rows(spark, *LEFT), tables)
    assert_same_rows(spark_rows(store.log()), spark_rows(rows(spark, *LEFT)))


def test_a_change_before_its_row(spark, scratch, tables):
    store = RateStore(spark, scratch, *tables[1:])
    store.correct(rows(spark, *SECOND), 2)
    store.load(rows(spark, *LOG[:3]), "early")
    store.correct(rows(spark, *FIRST), 1)
    store.load(rows(spark, *LOG[3:]), "late")
    check(store, rows(spark, *LEFT), tables)


def test_other_months_keep_their_rows(spark, scratch, tables):
    store = RateStore(spark, scratch, *tables[1:])
    store.load(rows(spark, *LOG), "all")
    store.correct(rows(spark, (2, "A|2", "f", 0.0, "2023-02-01", False)), 1)
    last = part_names(spark, f"{scratch}/counts")[-1]
    written = spark.read.schema(COUNTS).parquet(f"{scratch}/counts/part={last}")
    assert {r[0] for r in written.select("test_month_year").collect()} == {"02-2023"}


@pytest.mark.parametrize("stop", [1, 2, 4, 5])
def test_any_stop_is_made_good(spark, scratch, tables, monkeypatch, stop):
    store, steps, commit = RateStore(spark, scratch, *tables[1:]), [], rate_store.append_part

    def stopping(*args):
        if len(steps) == stop:
            steps.append("stopped")
            raise InterruptedError
        steps.append(args)
        return commit(*args)

    monkeypatch.setattr(rate_store, "append_part", stopping)
    for _ in range(2):
        try:
            store.load(rows(spark, *LOG), "all")
            store.correct(rows(spark, *FIRST), 1)
        except InterruptedError:
            continue
    store.correct(rows(spark, *SECOND), 2)
    check(store, rows(spark, *LEFT), tables)
