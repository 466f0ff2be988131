"""Intermediate steps of the published reports, exposed so each can be inspected on its own.

These are the stages the three reports are built from: the test numbering,
the nine-slot split of a code list in wide form, the duplicate flags that the
code-list report removes, each plate's first row, the numerator of the rate
report, the distinct instruments of each log, and the rate report in its
conventional order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayqc.functions.columns import SLOT_LETTERS, month_label, plate_id, slot_letter, test_day
from assayqc.plans.code_list import ID_PREFIX, MAX_SLOTS, numbered_tests, slot_pieces
from assayqc.plans.plate import RATE_KEYS, attach_site_names, enrich_instruments, plate_error_rates
from assayqc.plans.sql_fragments import model_sql, month_label_sql, plate_id_sql, test_day_sql
from assayqc.sources.tables import read_table


def dense_row_id(activity: DataFrame) -> DataFrame:
    """``INTERNAL-n`` for every code-list row in log order, repeated rows numbered consecutively."""
    tests = numbered_tests(activity.select("log_seq", F.lit(1).alias("__w")), "__w")
    return tests.select(F.concat(F.lit(ID_PREFIX), (F.col("offset_before") + 1).cast("string")).alias("internal_id"),
                        "log_seq")


def split_to_slots(activity: DataFrame, max_slots: int = MAX_SLOTS) -> DataFrame:
    """Each numbered test with its first nine pieces in columns ``a``..``i`` (missing when absent, untrimmed)."""
    tests = numbered_tests(activity.select("log_seq", "error_code_list", F.lit(1).alias("__w")), "__w")
    pieces = slot_pieces("error_code_list", max_slots)
    return tests.select(
        F.concat(F.lit(ID_PREFIX), (F.col("offset_before") + 1).cast("string")).alias("internal_id"), "log_seq",
        *[F.get(pieces, i).alias(SLOT_LETTERS[i]) for i in range(max_slots)])


def flag_duplicates(activity: DataFrame, max_slots: int = MAX_SLOTS) -> DataFrame:
    """Every used slot of every test, flagged when its code already appeared in an earlier slot of the test."""
    tests = numbered_tests(activity.select("log_seq", "error_code_list", F.lit(1).alias("__w")), "__w")
    rows = tests.withColumn("__pieces", slot_pieces("error_code_list", max_slots)).select(
        "*", F.posexplode("__pieces").alias("__pos", "error_code"))
    first = F.array_position("__pieces", F.col("error_code"))
    return rows.select(
        F.concat(F.lit(ID_PREFIX), (F.col("offset_before") + 1).cast("string")).alias("internal_id"),
        slot_letter(F.col("__pos")).alias("name"), "error_code",
        (F.col("error_code").isNotNull() & (first < F.col("__pos") + 1)).alias("is_duplicate"))


def keep_first(activity: DataFrame) -> DataFrame:
    """Each plate's first row in log order: its log position and raw test date."""
    rows = activity.select(plate_id().alias("plate_id"), "log_seq", "test_date")
    return rows.groupBy("plate_id").agg(F.min("log_seq").alias("first_log_seq"),
                                        F.min_by("test_date", "log_seq").alias("test_date"))


def plates_affected(activity: DataFrame, instruments: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct plates with an ``error_count > 0`` row per month, code, model, site name and country."""
    hits = activity.where(F.col("error_count") > 0).select(
        "test_record_id", "instrument_id", "country_code", "error_type_id", "test_date")
    hits = attach_site_names(enrich_instruments(hits, instruments), sites)
    return (hits.select(month_label(test_day()).alias("test_month_year"), "error_type_id", "instrument_model",
                        "supplier_site_name", "country_code", plate_id().alias("plate_id")).distinct()
            .groupBy(*RATE_KEYS).agg(F.count(F.lit(1)).alias("plates_affected")))


def distinct_values(plate: DataFrame, lists: DataFrame) -> DataFrame:
    """Distinct instrument ids found in each log (a missing id is one value)."""
    return (plate.select(F.lit("plate").alias("source"), "instrument_id").distinct()
            .unionByName(lists.select(F.lit("list").alias("source"), "instrument_id").distinct()))


def report_order(rates: DataFrame) -> DataFrame:
    """The rate report sorted by its five keys, missing values last (a range-partitioned sort)."""
    return rates.orderBy(*[F.col(c).asc_nulls_last() for c in RATE_KEYS])


# ---------------------------------------------------------------- folder entry points

def dense_row_id_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return dense_row_id(read_table(spark, folder, "list_activity"))


def split_to_slots_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return split_to_slots(read_table(spark, folder, "list_activity"))


def flag_duplicates_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return flag_duplicates(read_table(spark, folder, "list_activity"))


def keep_first_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return keep_first(read_table(spark, folder, "plate_activity"))


def plates_affected_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return plates_affected(*[read_table(spark, folder, n) for n in ("plate_activity", "instrument_master", "site")])


def distinct_values_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_values(read_table(spark, folder, "plate_activity"), read_table(spark, folder, "list_activity"))


def report_order_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return report_order(plate_error_rates(*[read_table(spark, folder, n)
                                            for n in ("plate_activity", "instrument_master", "site")]))


# ---------------------------------------------------------------- reference SQL

_PIECES = ("CASE WHEN error_code_list IS NULL OR error_code_list = '' THEN [NULL::VARCHAR] "
           "ELSE string_split(error_code_list, ',')[1:9] END")

DENSE_ROW_ID_SQL = "SELECT 'INTERNAL-' || row_number() OVER (ORDER BY log_seq) AS internal_id, log_seq FROM list_activity"

SPLIT_TO_SLOTS_SQL = f"""
WITH n AS (SELECT log_seq, row_number() OVER (ORDER BY log_seq) AS iid, {_PIECES} AS p FROM list_activity)
SELECT 'INTERNAL-' || iid AS internal_id, log_seq, p[1] AS a, p[2] AS b, p[3] AS c, p[4] AS d, p[5] AS e,
       p[6] AS f, p[7] AS g, p[8] AS h, p[9] AS i
FROM n
"""

FLAG_DUPLICATES_SQL = f"""
WITH n AS (SELECT log_seq, row_number() OVER (ORDER BY log_seq) AS iid, {_PIECES} AS p FROM list_activity)
SELECT 'INTERNAL-' || n.iid AS internal_id, chr(CAST(96 + r.pos AS INTEGER)) AS name, n.p[r.pos] AS error_code,
       n.p[r.pos] IS NOT NULL AND list_position(n.p, n.p[r.pos]) < r.pos AS is_duplicate
FROM n CROSS JOIN LATERAL (SELECT unnest(range(1, len(n.p) + 1)) AS pos) r
"""

KEEP_FIRST_SQL = f"""
SELECT {plate_id_sql('test_record_id')} AS plate_id, min(log_seq) AS first_log_seq,
       arg_min_null(test_date, log_seq) AS test_date
FROM plate_activity GROUP BY 1
"""

PLATES_AFFECTED_SQL = f"""
WITH m AS (SELECT instrument_id, {model_sql('instrument_model')} AS instrument_model, supplier_site_id FROM instrument_master)
SELECT {month_label_sql(test_day_sql('p.test_date'))} AS test_month_year, p.error_type_id, m.instrument_model,
       s.supplier_site_name, p.country_code,
       CAST(count(DISTINCT {plate_id_sql('p.test_record_id')}) AS BIGINT) AS plates_affected
FROM plate_activity p
LEFT JOIN m ON p.instrument_id IS NOT DISTINCT FROM m.instrument_id
LEFT JOIN site s ON m.supplier_site_id IS NOT DISTINCT FROM s.supplier_site_id
WHERE p.error_count > 0 GROUP BY ALL
"""

DISTINCT_VALUES_SQL = """
SELECT DISTINCT 'plate' AS source, instrument_id FROM plate_activity
UNION ALL SELECT DISTINCT 'list', instrument_id FROM list_activity
"""
