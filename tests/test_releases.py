"""Country packages and report history on a few rows made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from assayqc.plans.releases import load_report_history, release_by_country
from assayqc.schemas import ERROR_CODES, MissingColumnError
from assayqc.sources import fs
from assayqc.sources.csv import read_csv_text, write_csv
from assayqc.sources.publish import publish_dated_report


def packages(spark, release):
    return {f"{report}/{p}" for report in fs.list_names(spark, release) if not report.startswith("_")
            for p in fs.list_names(spark, f"{release}/{report}") if p.startswith("country=")}


def test_a_rerun_leaves_exactly_its_own_packages(spark, scratch):
    rows = spark.createDataFrame([("KE", "a"), (" ke ", "b"), ("KE", "a"), ("UG", "two\nlines"), (None, "c"), ("  ", "d")],
                                 "country_code string, note string")
    other = rows.select(F.lit(1).alias("n"), "country_code").where("note = 'b'")
    day = dt.date(2025, 1, 31)
    release_by_country(spark, {"notes": rows, "other": other}, scratch, day + dt.timedelta(days=1))
    for kept in (rows, rows.where("country_code is null or country_code <> 'UG'")):
        counts = {tuple(r)[:2]: r[2] for r in release_by_country(spark, {"notes": kept, "other": other}, scratch, day).collect()}
    assert counts == {("notes", "KE"): 3, ("notes", None): 2, ("other", "KE"): 1}
    empty = "country=__HIVE_DEFAULT_PARTITION__"
    again = {"notes/country=KE", f"notes/{empty}", "other/country=KE"}
    assert packages(spark, f"{scratch}/country_reports_2025-01-31") == again
    assert packages(spark, f"{scratch}/country_reports_2025-02-01") == again | {"notes/country=UG"}
    kenya = read_csv_text(spark, f"{scratch}/country_reports_2025-01-31/notes/country=KE", trim=False)
    assert sorted(map(tuple, kenya.collect())) == [(" ke ", "b"), ("KE", "a"), ("KE", "a")]
    assert release_by_country(spark, {"notes": rows.limit(0)}, f"{scratch}/none", day).count() == 0


def test_history_binds_columns_and_names_what_a_copy_lacks(spark, scratch):
    def report(**values):
        return spark.range(2).select(*[F.lit(values.get(f.name)).cast("string").alias(f.name) for f in ERROR_CODES.fields])

    publish_dated_report(spark, report(error_type_id="0021", error_type_description=' a\n"b", c\t', error_count="2"), scratch,
                         "error_codes", "2024-12-31")
    backwards = report(error_type_id="6282.30", error_count="many")
    publish_dated_report(spark, backwards.select(backwards.columns[::-1]), scratch, "error_codes", "2025-12-31")
    publish_dated_report(spark, spark.range(1), scratch, "error_percentages", "2025-12-31")
    rows, unreadable = load_report_history(spark, scratch)
    got = sorted(map(tuple, rows.select("run_date", "error_type_id", "error_type_description", "error_count").collect()))
    assert got == [(dt.date(2024, 12, 31), "0021", 'a\n"b", c', 2.0)] * 2 + [(dt.date(2025, 12, 31), "6282.30", None, None)] * 2
    assert [r.bad_columns for r in unreadable.collect()] == [["error_count"]] * 2
    write_csv(report().drop("well_number"), f"{scratch}/error_codes_2026-12-31")
    with pytest.raises(MissingColumnError, match="error_codes_2026-12-31.*well_number"):
        load_report_history(spark, scratch)
