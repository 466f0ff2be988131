"""Written tables read back as they were, and fields as exports spell them."""

import datetime as dt
import io
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from assayqc.plans.code_list import code_list_errors
from assayqc.plans.incremental import append_code_list_errors, part_names
from assayqc.sources.csv import read_csv_text, type_columns, write_csv
from assayqc.sources.tables import read_table
from tests.conftest import assert_same_rows, folder, spark_rows


def test_times_line_breaks_and_blanks_in_folder_names(spark, scratch):
    path = f"{scratch}/a folder/table"
    write_csv(spark.createDataFrame([("two\nlines", dt.datetime(2021, 2, 24, 17, 26, 59))], "a string, b timestamp"), path)
    assert spark_rows(read_csv_text(spark, path)) == [("two\nlines", "2021-02-24 17:26:59")]


# made-up export lines
def test_blanks_inside_quotes(spark, scratch):
    with open(f"{scratch}/t.csv", "w") as out:
        out.write('a,b\n" KE "," NA "\n')
    assert spark_rows(read_csv_text(spark, f"{scratch}/t.csv")) == [("KE", None)]


def test_copies_on_both_sides_of_a_batch(spark, scratch):
    tests, *rest = (read_table(spark, folder("sf0.001"), t) for t in
                    ("list_activity", "instrument_master", "error_type", "site"))
    seq = tests.groupBy("log_seq").count().where("count > 1").agg({"log_seq": "min"}).first()[0]
    copies = tests.where(f"log_seq = {seq}")
    batches = [tests.where(f"log_seq < {seq}").unionByName(copies.limit(1)),
               copies.limit(copies.count() - 1).unionByName(tests.where(f"log_seq > {seq}"))]
    for i in (0, 0, 1, 0, 1):
        append_code_list_errors(spark, f"{scratch}/report", batches[i], *rest, i)
    got = spark.read.parquet(*[f"{scratch}/report/part={n}" for n in part_names(spark, f"{scratch}/report")])
    assert_same_rows(spark_rows(got), spark_rows(code_list_errors(tests, *rest)))


# made-up records: line breaks, quotes and commas inside fields, missing and empty values, records longer than a range
def test_ranges_give_the_records_of_whole_files(spark, scratch):
    dice = random.Random(5)
    pieces = ["a", "é", '"', ",", "\n", "\r\n", " ", "\t", "NA", "0021", "x" * 90]
    rows = [(i, *("".join(dice.choices(pieces, k=dice.randrange(5))) or dice.choice([None, ""]) for _ in range(2)))
            for i in range(400)]
    for name, end, columns in (("a", "\n", "n,t,u"), ("b", "\r\n", "u,n,t,more"), ("c", "\n", "n,t,u")):
        with open(f"{scratch}/{name}.csv", "w", newline="") as out:
            order = {c: i for i, c in enumerate("ntu")}
            field = lambda v: "" if v is None else '"{}"'.format(v.replace('"', '""')) if isinstance(v, str) else str(v)
            lines = [",".join(field(r[order[c]]) if c in order else "0" for c in columns.split(",")) for r in rows]
            out.write(end.join([columns, *lines]) + end * (name != "c"))
    clean = lambda v: None if v is None else v.strip(" \t") if v.strip(" \t") not in ("NA", "") else None
    expected = [(str(n), clean(t), clean(u)) for n, t, u in rows] * 3
    for size in (700, 1 << 20):
        got = read_csv_text(spark, scratch, stored_order=True, range_bytes=size)
        assert_same_rows(spark_rows(got.select("n", "t", "u")), expected, size)
        order = [int(r.n) for r in got.where(F.col("stored_pos.file").endswith("a.csv")).orderBy("stored_pos").collect()]
        assert order == list(range(400))


def test_a_large_file_is_read_by_several_tasks(spark, scratch):
    with open(f"{scratch}/log.csv", "w") as out:
        out.write("n,t\n" + "".join(f'{i},"line\nbreak"\n' for i in range(20_000)))
    rows = read_csv_text(spark, f"{scratch}/log.csv", range_bytes=40_000).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in rows) == 20_000 and len(rows) > 4 and max(r["count"] for r in rows) < 10_000


def test_only_typed_columns_are_checked_for_unreadable_values(spark):
    rows = spark.createDataFrame([("S1", "7", None), ("S2", "seven", "x")],  # made up for the test
                                 "instrument_id string, log_seq string, country_code string")
    typed, quarantine = type_columns(rows, "plate_activity", rows.columns)
    assert spark_rows(typed) == [("S1", 7, None), ("S2", None, "x")]
    assert spark_rows(quarantine) == [("S2", "seven", "x", ("log_seq",))]
    plan = quarantine._jdf.queryExecution().analyzed().toString()
    checked = next(line for line in plan.splitlines() if "Filter " in line)
    assert "log_seq" in checked and "country_code" not in checked
