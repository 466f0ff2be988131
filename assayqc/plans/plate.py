"""Reports over the plate log: one row per well, at most one error code each.

Plate instruments log one row per well reading; ``test_record_id`` is the
plate id, a pipe and the well number. The two published reports are the error
detail (every erroring well of the viral-load and infant-diagnosis assays,
described) and the monthly error rates (share of each month's plates hit by
each code), plus the building blocks they share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayqc.functions.columns import month_label, normalize_model, plate_id, test_day, well_number
from assayqc.operators.joins import lookup_join, semi_join
from assayqc.plans.sql_fragments import model_sql, month_label_sql, plate_id_sql, test_day_sql, well_number_sql
from assayqc.schemas import FLAG_COLUMNS
from assayqc.sources.tables import read_table

# Assay groups of the error detail report, compared exactly (case and blanks count).
DEFAULT_ASSAYS = ("EID", "EID/VL", "VL")

PLATE_ERROR_DETAIL_COLUMNS = [
    "instrument_id", "instrument_model", "supplier_site_id", "supplier_site_name", "country_code",
    "well_number", "test_type_id", "test_type_psm", "error_type_id", "error_type_name",
    "error_type_description", "error_count", "test_date", *FLAG_COLUMNS, "excluded_tests",
    "test_month_year",
]
RATE_KEYS = ["test_month_year", "error_type_id", "instrument_model", "supplier_site_name", "country_code"]


# ---------------------------------------------------------------- enrichment

def enrich_instruments(activity: DataFrame, instruments: DataFrame) -> DataFrame:
    """Attach ``instrument_model`` (report form) and ``supplier_site_id`` to activity rows.

    Every master row with the same instrument id yields a row; an unknown
    instrument keeps its row with null model and site.
    """
    master = instruments.select("instrument_id", normalize_model().alias("instrument_model"), "supplier_site_id")
    return lookup_join(activity, master, "instrument_id")


def attach_site_names(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Attach ``supplier_site_name``; every site row with the id yields a row."""
    return lookup_join(df, sites.select("supplier_site_id", "supplier_site_name"), "supplier_site_id")


def instrument_enrichment(activity: DataFrame, instruments: DataFrame) -> DataFrame:
    """Each plate row with the model and site id of each registration of its instrument."""
    return enrich_instruments(activity.select("log_seq", "instrument_id"), instruments)


def plate_well_parse(activity: DataFrame) -> DataFrame:
    """Plate id, well number, test day and month label of every plate row."""
    day = test_day()
    return activity.select("log_seq", plate_id().alias("plate_id"), well_number().alias("well_number"),
                           day.alias("test_day"), month_label(day).alias("test_month_year"))


def active_instruments(instruments: DataFrame, activity: DataFrame) -> DataFrame:
    """Registrations whose instrument id occurs in the plate log (exact text)."""
    master = instruments.select("instrument_id", "instrument_model", "supplier_site_id", "updated_at")
    return semi_join(master, activity, "instrument_id")


def model_name_normalize(instruments: DataFrame) -> DataFrame:
    """Every distinct raw model spelling with its report form."""
    return (instruments.select("instrument_model").distinct()
            .select("instrument_model", normalize_model().alias("model_normalized")))


# ---------------------------------------------------------------- detail report

def plate_error_detail(activity: DataFrame, instruments: DataFrame, test_types: DataFrame,
                       error_types: DataFrame, sites: DataFrame, assays=DEFAULT_ASSAYS) -> DataFrame:
    """Every well of the chosen assay groups that carries an error code, described.

    ``error_count`` is not consulted: a logged code is an error. The catalogue
    is matched on the code alone, so a code two suppliers list gives two rows.
    The well number is reported, the plate id is not.
    """
    wells = activity.where(F.col("error_type_id").isNotNull())
    assay = test_types.where(F.col("test_type_psm").isin(list(assays))).select("test_type_id", "test_type_psm")
    wells = lookup_join(wells, assay, "test_type_id", how="inner")
    wells = enrich_instruments(wells, instruments)
    wells = lookup_join(wells, error_types.select("error_type_id", "error_type_name", "error_type_description"),
                        "error_type_id")
    wells = attach_site_names(wells, sites)
    return wells.select(
        *[well_number().alias(c) if c == "well_number"
          else month_label(test_day()).alias(c) if c == "test_month_year"
          else F.col(c) for c in PLATE_ERROR_DETAIL_COLUMNS])


# ---------------------------------------------------------------- rate report

def first_day_per_plate(activity: DataFrame) -> DataFrame:
    """(plate_id, first_day): the test day of each plate's first row in log order.

    ``min_by`` over a date keeps the aggregation hash-based and map-side
    combined; a plate whose first row is undated gets a null day.
    """
    return (activity.select(plate_id().alias("plate_id"), "log_seq", test_day().alias("day"))
            .groupBy("plate_id").agg(F.min_by("day", "log_seq").alias("first_day")))


def plates_per_month(activity: DataFrame) -> DataFrame:
    """Plates per 'MM-yyyy' month, each plate counted once in the month of its first row."""
    return (first_day_per_plate(activity)
            .groupBy(month_label(F.col("first_day")).alias("test_month_year"))
            .agg(F.count(F.lit(1)).alias("plates")))


def plate_error_rates(activity: DataFrame, instruments: DataFrame, sites: DataFrame) -> DataFrame:
    """Monthly share of plates hit by each code, per model, site name and country.

    Numerator: distinct plates with an ``error_count > 0`` row in the group,
    each row in its own month; no assay filter. Denominator: plates whose
    first row falls in the month, over all sites, models and countries, so a
    plate spanning two months can push a share above 100, and a month where no
    plate starts has no denominator (null percentage). Undated rows form a
    month of their own.
    """
    hits = activity.where(F.col("error_count") > 0).select(
        "test_record_id", "instrument_id", "country_code", "error_type_id", "test_date")
    hits = attach_site_names(enrich_instruments(hits, instruments), sites)
    hits = hits.select(month_label(test_day()).alias("test_month_year"), "error_type_id", "instrument_model",
                       "supplier_site_name", "country_code", plate_id().alias("plate_id"))
    affected = (hits.distinct()
                .groupBy(*RATE_KEYS).agg(F.count(F.lit(1)).alias("plates_affected")))
    # The denominator has one row per month; adaptive execution broadcasts it
    # at run time from its measured size.
    rates = lookup_join(affected, plates_per_month(activity), "test_month_year")
    return rates.select(*RATE_KEYS, "plates_affected", "plates",
                        F.try_divide(F.col("plates_affected") * F.lit(100.0), F.col("plates")).alias("percentage"))


def errors_per_plate(activity: DataFrame, instruments: DataFrame, sites: DataFrame,
                     error_types: DataFrame) -> DataFrame:
    """Error rows per plate, month, model, site name, country and code.

    Counts joined rows: repeats, registrations, site rows and catalogue rows
    of the code all multiply (``error_count`` is not summed). The catalogue
    only multiplies, so it joins as a per-code row count.
    """
    hits = activity.where(F.col("error_count") > 0).select(
        "test_record_id", "instrument_id", "country_code", "error_type_id", "test_date")
    hits = attach_site_names(enrich_instruments(hits, instruments), sites)
    per_code = error_types.groupBy("error_type_id").agg(F.count(F.lit(1)).alias("catalogue_rows"))
    hits = lookup_join(hits, per_code, "error_type_id")
    keys = ["plate_id", "test_month_year", "instrument_model", "supplier_site_name", "country_code",
            "error_type_id"]
    return (hits.select(plate_id().alias("plate_id"), month_label(test_day()).alias("test_month_year"),
                        "instrument_model", "supplier_site_name", "country_code", "error_type_id",
                        F.coalesce("catalogue_rows", F.lit(1)).alias("w"))
            .groupBy(*keys).agg(F.sum("w").cast("bigint").alias("errors")))


# ---------------------------------------------------------------- folder entry points

def _t(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def plate_error_detail_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return plate_error_detail(*_t(spark, folder, "plate_activity", "instrument_master", "test_type",
                                  "error_type", "site"))


def plate_error_rates_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return plate_error_rates(*_t(spark, folder, "plate_activity", "instrument_master", "site"))


def errors_per_plate_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return errors_per_plate(*_t(spark, folder, "plate_activity", "instrument_master", "site", "error_type"))


def plates_per_month_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return plates_per_month(*_t(spark, folder, "plate_activity"))


def instrument_enrichment_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return instrument_enrichment(*_t(spark, folder, "plate_activity", "instrument_master"))


def plate_well_parse_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return plate_well_parse(*_t(spark, folder, "plate_activity"))


def active_instruments_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return active_instruments(*_t(spark, folder, "instrument_master", "plate_activity"))


def model_name_normalize_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return model_name_normalize(*_t(spark, folder, "instrument_master"))


# ---------------------------------------------------------------- reference SQL

_DAY = test_day_sql("p.test_date")
_MASTER = f"SELECT instrument_id, {model_sql('instrument_model')} AS instrument_model, supplier_site_id FROM instrument_master"

PLATE_ERROR_DETAIL_SQL = f"""
WITH m AS ({_MASTER}),
a AS (
  SELECT p.*, t.test_type_psm FROM plate_activity p
  JOIN test_type t ON p.test_type_id IS NOT DISTINCT FROM t.test_type_id
  WHERE t.test_type_psm IN ('VL', 'EID', 'EID/VL') AND p.error_type_id IS NOT NULL)
SELECT p.instrument_id, m.instrument_model, m.supplier_site_id, s.supplier_site_name, p.country_code,
       {well_number_sql('p.test_record_id')} AS well_number, p.test_type_id, p.test_type_psm,
       p.error_type_id, e.error_type_name, e.error_type_description, p.error_count, p.test_date,
       p.is_patient_test, p.is_control_test, p.patient_test_error_flag, p.control_test_error_flag,
       p.excluded_tests, {month_label_sql(_DAY)} AS test_month_year
FROM a p
LEFT JOIN m ON p.instrument_id IS NOT DISTINCT FROM m.instrument_id
LEFT JOIN error_type e ON p.error_type_id IS NOT DISTINCT FROM e.error_type_id
LEFT JOIN site s ON m.supplier_site_id IS NOT DISTINCT FROM s.supplier_site_id
"""

PLATES_PER_MONTH_SQL = f"""
WITH r AS (
  SELECT {plate_id_sql('p.test_record_id')} AS plate_id, p.log_seq, {_DAY} AS d FROM plate_activity p),
f AS (SELECT plate_id, arg_min_null(d, log_seq) AS d FROM r GROUP BY plate_id)
SELECT {month_label_sql('d')} AS test_month_year, CAST(count(*) AS BIGINT) AS plates FROM f GROUP BY 1
"""

PLATE_ERROR_RATES_SQL = f"""
WITH m AS ({_MASTER}),
e AS (
  SELECT {month_label_sql(_DAY)} AS test_month_year, p.error_type_id, m.instrument_model, s.supplier_site_name,
         p.country_code, {plate_id_sql('p.test_record_id')} AS plate_id
  FROM plate_activity p
  LEFT JOIN m ON p.instrument_id IS NOT DISTINCT FROM m.instrument_id
  LEFT JOIN site s ON m.supplier_site_id IS NOT DISTINCT FROM s.supplier_site_id
  WHERE p.error_count > 0),
g AS (
  SELECT test_month_year, error_type_id, instrument_model, supplier_site_name, country_code,
         CAST(count(DISTINCT plate_id) AS BIGINT) AS plates_affected
  FROM e GROUP BY ALL),
d AS ({PLATES_PER_MONTH_SQL})
SELECT g.*, d.plates, CAST(g.plates_affected AS DOUBLE) * 100 / d.plates AS percentage
FROM g LEFT JOIN d ON g.test_month_year IS NOT DISTINCT FROM d.test_month_year
"""

ERRORS_PER_PLATE_SQL = f"""
WITH m AS ({_MASTER})
SELECT {plate_id_sql('p.test_record_id')} AS plate_id, {month_label_sql(_DAY)} AS test_month_year,
       m.instrument_model, s.supplier_site_name, p.country_code, p.error_type_id,
       CAST(count(*) AS BIGINT) AS errors
FROM plate_activity p
LEFT JOIN m ON p.instrument_id IS NOT DISTINCT FROM m.instrument_id
LEFT JOIN site s ON m.supplier_site_id IS NOT DISTINCT FROM s.supplier_site_id
LEFT JOIN error_type e ON p.error_type_id IS NOT DISTINCT FROM e.error_type_id
WHERE p.error_count > 0
GROUP BY ALL
"""

INSTRUMENT_ENRICHMENT_SQL = f"""
WITH m AS ({_MASTER})
SELECT p.log_seq, p.instrument_id, m.instrument_model, m.supplier_site_id
FROM plate_activity p LEFT JOIN m ON p.instrument_id IS NOT DISTINCT FROM m.instrument_id
"""

PLATE_WELL_PARSE_SQL = f"""
SELECT p.log_seq, {plate_id_sql('p.test_record_id')} AS plate_id, {well_number_sql('p.test_record_id')} AS well_number,
       {_DAY} AS test_day, {month_label_sql(_DAY)} AS test_month_year
FROM plate_activity p
"""

ACTIVE_INSTRUMENTS_SQL = """
SELECT instrument_id, instrument_model, supplier_site_id, updated_at FROM instrument_master m
WHERE instrument_id IN (SELECT instrument_id FROM plate_activity)
"""

MODEL_NAME_NORMALIZE_SQL = f"""
SELECT instrument_model, {model_sql('instrument_model')} AS model_normalized
FROM (SELECT DISTINCT instrument_model FROM instrument_master)
"""
