"""Building blocks against brute-force versions on small rows built here."""

import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayqc.functions import columns as C
from assayqc.operators.joins import lookup_join
from assayqc.schemas import conform


def test_lookup_join_matches_missing_keys_and_fans_out(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "z")], "id int, k string")
    right = spark.createDataFrame([("a", 10), ("a", 11), (None, 20)], "k string, v int")
    got = sorted((r["id"], r["v"]) for r in lookup_join(left, right, "k").collect())
    assert got == [(1, 10), (1, 11), (2, 20), (3, None)]


def test_column_rules(spark):
    # Made-up record ids, dates and models covering each spelling the rules accept or reject.
    rows = [("RUN1|07", "2023-01-05", "Lumora® 6800", "0201"),
            ("RUN1|3|07", "2023/02/28", "quantix® 3000 ", "SN-9"),
            ("RUN2", "20231231", None, " 12 "),
            ("RUN3|", "2023-02-30", "straße", None),
            ("RUN4|x1", "0000-00-00", "", "1e2"),
            ("RUN5|12", "unknown", "a®b®", "12F")]
    df = spark.createDataFrame(rows, "id string, d string, m string, n string")
    got = [tuple(r) for r in df.select(C.plate_id("id"), C.well_number("id"), C.test_day("d"),
                                       C.normalize_model("m"), C.decimal_number("n")).collect()]
    import datetime as dt
    assert got == [("RUN1", "07", dt.date(2023, 1, 5), "LUMORA 6800", 201.0),
                   ("RUN1|3", "07", dt.date(2023, 2, 28), "QUANTIX 3000 ", None),
                   ("RUN2", None, dt.date(2023, 12, 31), None, 12.0),
                   ("RUN3|", None, None, "STRASSE", None),
                   ("RUN4|x1", None, None, "", 100.0),
                   ("RUN5", "12", None, "AB", None)]


def test_codes_stored_as_numbers_become_their_plain_text(spark):
    values = [4457.0, 6282.36, 100.0, 0.0, 12345678.0, 12345678.5, -3.10, None]
    for kind in ("double", "decimal(20,4)"):
        rows = spark.createDataFrame([(v,) for v in values], "error_type_id double").select(
            F.col("error_type_id").cast(kind))
        got = [r[0] for r in conform(rows, "error_type", ["error_type_id"]).collect()]
        assert got == ["4457", "6282.36", "100", "0", "12345678", "12345678.5", "-3.1", None]
