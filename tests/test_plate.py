"""Plate reports against their reference SQL, on the small and the odd tables."""

import pytest
from pyspark.sql import functions as F

from assayqc.plans import plate
from assayqc.plans.metrics import plate_error_summary
from tests.conftest import assert_same_rows, duck, duck_rows, folder, spark_rows

REPORTS = ["plate_error_detail", "plate_error_rates", "errors_per_plate", "plates_per_month",
           "instrument_enrichment", "plate_well_parse", "active_instruments", "model_name_normalize"]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_matches_reference_sql(spark, tables, name):
    df = getattr(plate, f"{name}_from_folder")(spark, folder(tables))
    expected = duck_rows(duck(folder(tables)), getattr(plate, f"{name.upper()}_SQL"))
    assert_same_rows(spark_rows(df), expected, name)


def test_rates_denominator_constant_per_month(spark):
    df = plate.plate_error_rates_from_folder(spark, folder("odd"))
    per_month = df.groupBy("test_month_year").agg(F.count_distinct("plates").alias("n")).collect()
    assert all(r["n"] <= 1 for r in per_month)


def test_summary_counts_log_positions_once(spark):
    # a plate over several blocks of positions, written twice; the second copy of a sound well has another code
    rows = [(n, "i", f"p|{n:03}", code if n % 50 else "e", float(n % 50 == 0), "2024-01-02")
            for n in range(30, 230) for code in ("x", None)]
    log = spark.createDataFrame(rows, "log_seq long, instrument_id string, test_record_id string, error_type_id string, "
                                      "error_count double, test_date string")
    assert [tuple(r) for r in plate_error_summary(log.repartition(5)).collect()] == [
        ("p", "i", 200, 4, 1, "p|050", "01-2024")]
