"""Reports over the code-list log: one row per test, with a list of codes.

Code-list instruments log one row per test with a comma-separated list of
error codes (null for an error-free test). The published report expands each
test into one row per distinct code among the first nine pieces, keeps
error-free tests as one empty row, numbers the tests ``INTERNAL-1``.. in log
order, and describes each code from the supplier's catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayqc.functions.columns import (code_pieces, decimal_number, normalize_model, slot_letter,
                                       trimmed_codes, year_month_label)
from assayqc.operators.joins import lookup_join
from assayqc.operators.ordering import first_per_key, running_offsets
from assayqc.schemas import FLAG_COLUMNS
from assayqc.sources.tables import STORED_POS, read_table

# Supplier whose catalogue describes the code-list instruments' codes.
CODE_LIST_SUPPLIER = 1000
# Instruments whose upper-cased model contains this text log code lists.
MODEL_PATTERN = "00"
# Pieces of a code list that the report keeps, named 'a'..'i'.
MAX_SLOTS = 9
# Descriptions that replace the catalogue's text for a code, whatever it says.
DEFAULT_OVERRIDES = {"6282.36": "Pipetted volume was not sufficient. Sample was not transferred"}
ID_PREFIX = "INTERNAL-"

CODE_LIST_ERROR_COLUMNS = [
    "internal_id", "name", "error_code_list", "error_type_description", "instrument_id", "instrument_model",
    "supplier_site_id", "supplier_site_name", "country_code", "test_type_id", "test_date", *FLAG_COLUMNS,
    "excluded_test", "test_month_year",
]


def apply_overrides(code: Column, description: Column, overrides: dict[str, str]) -> Column:
    for key, text in overrides.items():
        description = F.when(code == F.lit(key), F.lit(text)).otherwise(description)
    return description


def error_catalogue_lookup(error_types: DataFrame, supplier_id: int = CODE_LIST_SUPPLIER,
                           overrides: dict[str, str] = DEFAULT_OVERRIDES) -> DataFrame:
    """One description per code of one supplier: its first catalogue row, overrides applied."""
    rows = error_types.where(F.col("supplier_id") == F.lit(supplier_id))
    first = first_per_key(rows, "error_type_id", STORED_POS)
    return first.select("error_type_id", apply_overrides(F.col("error_type_id"), F.col("error_type_description"),
                                                         overrides).alias("error_type_description"))


def first_site_names(sites: DataFrame) -> DataFrame:
    """The first site row of each site id, in stored order."""
    return first_per_key(sites, "supplier_site_id", STORED_POS).select("supplier_site_id", "supplier_site_name")


def list_instrument_matches(instruments: DataFrame, model_pattern: str = MODEL_PATTERN) -> DataFrame:
    """Per instrument number, its qualifying registrations in stored order.

    Registrations qualify when the upper-cased model contains
    ``model_pattern``. A non-numeric master id has a null number, which the
    null-safe join matches to activity rows without an instrument id.
    """
    kept = instruments.where(F.upper("instrument_model").contains(model_pattern))
    return (kept.select(decimal_number("instrument_id").alias("instrument_number"),
                        F.struct(F.col(STORED_POS).alias("pos"), normalize_model().alias("instrument_model"),
                                 F.col("supplier_site_id")).alias("m"))
            .groupBy("instrument_number").agg(F.array_sort(F.collect_list("m")).alias("matches")))


def slot_pieces(col="error_code_list", max_slots: int = MAX_SLOTS) -> Column:
    """The first pieces of a list, untrimmed; a null or empty list is one null piece."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | (c == F.lit("")), F.array(F.lit(None).cast("string"))).otherwise(
        F.slice(code_pieces(c), 1, max_slots))


def matched_tests(activity: DataFrame, instruments: DataFrame, model_pattern: str = MODEL_PATTERN) -> DataFrame:
    """Tests joined to their qualifying registrations, with ``ids`` = ids the test takes (one per match)."""
    base = activity.select("log_seq", decimal_number("instrument_id").alias("instrument_number"))
    tests = lookup_join(base, list_instrument_matches(instruments, model_pattern), "instrument_number", how="inner")
    return tests.select("log_seq", F.size("matches").alias("ids"))


def numbered_tests(tests: DataFrame, weight: str) -> DataFrame:
    """Attach ``offset_before``: ids used by all tests earlier in log order.

    Each row (each repeated copy too) owns a block of ``weight`` consecutive
    ids; the numbering is a bucketed running sum, not a single-partition sort.
    """
    return running_offsets(tests, "log_seq", weight)


def code_list_errors(activity: DataFrame, instruments: DataFrame, error_types: DataFrame, sites: DataFrame,
                     model_pattern: str = MODEL_PATTERN, supplier_id: int = CODE_LIST_SUPPLIER,
                     max_slots: int = MAX_SLOTS, overrides: dict[str, str] = DEFAULT_OVERRIDES,
                     first_id: int = 1) -> DataFrame:
    """One row per test and distinct code, error-free tests kept, with ids, descriptions and sites.

    Tests join every qualifying registration whose id denotes the same number
    (``0201`` is ``201``); unmatched tests drop. Numbering follows log order,
    each repeated copy its own block, an instrument's registrations
    consecutive in stored order. Slots are the first ``max_slots`` pieces,
    untrimmed; per test only the first slot of each code survives, so slot
    letters keep their gaps. ``first_id`` is the number of the first id, so
    a report can be continued over later tests.
    """
    base = activity.select("log_seq", "instrument_id", "country_code", "test_type_id", "error_code_list",
                           "test_date", *FLAG_COLUMNS, "excluded_test",
                           decimal_number("instrument_id").alias("instrument_number"))
    tests = lookup_join(base, list_instrument_matches(instruments, model_pattern), "instrument_number", how="inner")
    tests = numbered_tests(tests.withColumn("__k", F.size("matches")), "__k")
    rows = tests.select("*", F.posexplode("matches").alias("__j", "__m"))
    rows = rows.withColumn("__pieces", slot_pieces("error_code_list", max_slots))
    rows = rows.select("*", F.posexplode("__pieces").alias("__pos", "__code"))
    rows = rows.where(F.col("__code").isNull()
                      | (F.array_position("__pieces", F.col("__code")) == F.col("__pos") + 1))
    rows = rows.select(
        F.concat(F.lit(ID_PREFIX), (F.col("offset_before") + F.col("__j") + F.lit(first_id)).cast("string"))
        .alias("internal_id"),
        slot_letter(F.col("__pos")).alias("name"),
        F.col("__code").alias("error_code_list"),
        F.col("instrument_number").alias("instrument_id"),
        F.col("__m.instrument_model").alias("instrument_model"),
        F.col("__m.supplier_site_id").alias("supplier_site_id"),
        "country_code", "test_type_id", "test_date", *FLAG_COLUMNS, "excluded_test")
    catalogue = error_catalogue_lookup(error_types, supplier_id, {})
    rows = lookup_join(rows, catalogue, [("error_code_list", "error_type_id")])
    rows = lookup_join(rows, first_site_names(sites), "supplier_site_id")
    return rows.select(*[
        apply_overrides(F.col("error_code_list"), F.col("error_type_description"), overrides).alias(c)
        if c == "error_type_description"
        else year_month_label(F.col("test_date")).alias(c) if c == "test_month_year"
        else F.col(c) for c in CODE_LIST_ERROR_COLUMNS])


def code_list_slots(activity: DataFrame, max_slots: int = MAX_SLOTS) -> DataFrame:
    """Every test numbered in log order and split into its first pieces, repeats kept."""
    tests = numbered_tests(activity.select("log_seq", "error_code_list", F.lit(1).alias("__w")), "__w")
    rows = tests.select("*", F.posexplode(slot_pieces("error_code_list", max_slots)).alias("__pos", "error_code"))
    return rows.select(
        F.concat(F.lit(ID_PREFIX), (F.col("offset_before") + 1).cast("string")).alias("internal_id"),
        "log_seq", slot_letter(F.col("__pos")).alias("name"), "error_code")


def code_list_error_rates(report: DataFrame) -> DataFrame:
    """Monthly share of tests hit by each code, per model, site name and country.

    ``report`` is the code-list error report. The denominator counts the
    month's tests over all groups; a null month is its own month.
    """
    keys = ["test_month_year", "error_code_list", "instrument_model", "supplier_site_name", "country_code"]
    affected = (report.where(F.col("error_code_list").isNotNull()).select(*keys, "internal_id").distinct()
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("tests_affected")))
    tests = (report.select("test_month_year", "internal_id").distinct()
             .groupBy("test_month_year").agg(F.count(F.lit(1)).alias("tests")))
    out = lookup_join(affected, tests, "test_month_year")
    return out.select(*keys, "tests_affected", "tests",
                      (F.col("tests_affected") * F.lit(100.0) / F.col("tests")).alias("percentage"))


def code_list_parse_issues(activity: DataFrame, max_slots: int = MAX_SLOTS) -> DataFrame:
    """Tests whose list the slot split would cut, pad, empty or repeat.

    Measures are computed row by row; only flagged rows shuffle to drop the
    repeated copies of a log position.
    """
    lst = F.col("error_code_list")
    pieces = code_pieces(lst)
    measured = activity.where(lst.isNotNull() & (lst != F.lit(""))).select(
        "log_seq",
        F.size(pieces).alias("pieces"),
        (F.size(pieces) > max_slots).alias("truncated"),
        F.size(F.filter(pieces, lambda p: F.length(p) == 0)).alias("empty_pieces"),
        F.size(F.filter(pieces, lambda p: (F.length(p) > 0) & p.rlike(r"^\s|\s\z"))).alias("padded_pieces"),
        (F.size(pieces) - F.size(F.array_distinct(pieces))).alias("repeated_pieces"))
    flagged = measured.where(F.col("truncated") | (F.col("empty_pieces") > 0) | (F.col("padded_pieces") > 0)
                             | (F.col("repeated_pieces") > 0))
    return flagged.dropDuplicates(["log_seq"])


def code_cooccurrence(activity: DataFrame) -> DataFrame:
    """Tests holding each unordered pair of different codes (trimmed, empty pieces ignored).

    Each log position counts once. Tests are first collapsed to their sorted
    code set and counted, so a code set shared by many tests expands into
    pairs once, not once per test.
    """
    codes = activity.select("log_seq", F.array_sort(trimmed_codes()).alias("codes")).where(F.size("codes") >= 2)
    per_set = codes.distinct().groupBy("codes").agg(F.count(F.lit(1)).alias("tests"))
    n = F.size("codes")
    pairs = F.flatten(F.transform(F.sequence(F.lit(0), n - 2), lambda i: F.transform(
        F.sequence(i + 1, n - 1), lambda j: F.struct(F.get("codes", i).alias("code_a"),
                                                      F.get("codes", j).alias("code_b")))))
    return (per_set.select(F.explode(pairs).alias("p"), "tests")
            .groupBy(F.col("p.code_a").alias("code_a"), F.col("p.code_b").alias("code_b"))
            .agg(F.sum("tests").cast("bigint").alias("tests")))


# ---------------------------------------------------------------- folder entry points

def _t(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def code_list_errors_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return code_list_errors(*_t(spark, folder, "list_activity", "instrument_master", "error_type", "site"))


def code_list_slots_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return code_list_slots(*_t(spark, folder, "list_activity"))


def error_catalogue_lookup_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return error_catalogue_lookup(*_t(spark, folder, "error_type"))


def code_list_error_rates_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return code_list_error_rates(code_list_errors_from_folder(spark, folder))


def code_list_parse_issues_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return code_list_parse_issues(*_t(spark, folder, "list_activity"))


def code_cooccurrence_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return code_cooccurrence(*_t(spark, folder, "list_activity"))


# ---------------------------------------------------------------- reference SQL

_NUMBER = (r"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
           r"THEN TRY_CAST(trim({c}) AS DOUBLE) END")
_PIECES = ("CASE WHEN error_code_list IS NULL OR error_code_list = '' THEN [NULL::VARCHAR] "
           "ELSE string_split(error_code_list, ',')[1:9] END")

ERROR_CATALOGUE_LOOKUP_SQL = """
WITH e AS (SELECT row_number() OVER () AS epos, * FROM error_type),
f AS (SELECT *, row_number() OVER (PARTITION BY error_type_id ORDER BY epos) AS rn FROM e WHERE supplier_id = 1000)
SELECT error_type_id,
       CASE WHEN error_type_id = '6282.36' THEN 'Pipetted volume was not sufficient. Sample was not transferred'
            ELSE error_type_description END AS error_type_description
FROM f WHERE rn = 1
"""

CODE_LIST_ERRORS_SQL = f"""
WITH m AS (SELECT row_number() OVER () AS mpos, * FROM instrument_master),
mk AS (SELECT mpos, {_NUMBER.format(c='instrument_id')} AS num,
              upper(replace(instrument_model, '®', '')) AS instrument_model, supplier_site_id
       FROM m WHERE upper(instrument_model) LIKE '%00%'),
la AS (SELECT *, {_NUMBER.format(c='instrument_id')} AS num,
              row_number() OVER (PARTITION BY log_seq) AS copy FROM list_activity),
j AS (SELECT la.*, mk.mpos, mk.instrument_model, mk.supplier_site_id
      FROM la JOIN mk ON la.num IS NOT DISTINCT FROM mk.num),
n AS (SELECT j.*, row_number() OVER (ORDER BY log_seq, copy, mpos) AS iid,
             {_PIECES} AS pieces FROM j),
x AS (SELECT n.*, r.pos, n.pieces[r.pos] AS code
      FROM n CROSS JOIN LATERAL (SELECT unnest(range(1, len(n.pieces) + 1)) AS pos) r),
k AS (SELECT * FROM x WHERE code IS NULL OR list_position(pieces, code) = pos),
e AS (SELECT row_number() OVER () AS epos, * FROM error_type),
cat AS (SELECT error_type_id, error_type_description FROM (
          SELECT *, row_number() OVER (PARTITION BY error_type_id ORDER BY epos) AS rn
          FROM e WHERE supplier_id = 1000) WHERE rn = 1),
s AS (SELECT row_number() OVER () AS spos, * FROM site),
st AS (SELECT supplier_site_id, supplier_site_name FROM (
         SELECT *, row_number() OVER (PARTITION BY supplier_site_id ORDER BY spos) AS rn FROM s) WHERE rn = 1)
SELECT 'INTERNAL-' || k.iid AS internal_id, chr(CAST(96 + k.pos AS INTEGER)) AS name, k.code AS error_code_list,
       CASE WHEN k.code = '6282.36' THEN 'Pipetted volume was not sufficient. Sample was not transferred'
            ELSE cat.error_type_description END AS error_type_description,
       k.num AS instrument_id, k.instrument_model, k.supplier_site_id, st.supplier_site_name, k.country_code,
       k.test_type_id, k.test_date, k.is_patient_test, k.is_control_test, k.patient_test_error_flag,
       k.control_test_error_flag, k.excluded_test, strftime(k.test_date, '%b %Y') AS test_month_year
FROM k
LEFT JOIN cat ON k.code IS NOT DISTINCT FROM cat.error_type_id
LEFT JOIN st ON k.supplier_site_id IS NOT DISTINCT FROM st.supplier_site_id
"""

CODE_LIST_SLOTS_SQL = f"""
WITH n AS (SELECT log_seq, row_number() OVER (ORDER BY log_seq) AS iid, {_PIECES} AS pieces FROM list_activity)
SELECT 'INTERNAL-' || n.iid AS internal_id, n.log_seq, chr(CAST(96 + r.pos AS INTEGER)) AS name, n.pieces[r.pos] AS error_code
FROM n CROSS JOIN LATERAL (SELECT unnest(range(1, len(n.pieces) + 1)) AS pos) r
"""

CODE_LIST_ERROR_RATES_SQL = f"""
WITH r AS ({CODE_LIST_ERRORS_SQL}),
t AS (SELECT test_month_year, count(DISTINCT internal_id) AS tests FROM r GROUP BY 1),
g AS (SELECT test_month_year, error_code_list, instrument_model, supplier_site_name, country_code,
             count(DISTINCT internal_id) AS tests_affected
      FROM r WHERE error_code_list IS NOT NULL GROUP BY ALL)
SELECT g.test_month_year, g.error_code_list, g.instrument_model, g.supplier_site_name, g.country_code,
       CAST(g.tests_affected AS BIGINT) AS tests_affected, CAST(t.tests AS BIGINT) AS tests,
       CAST(g.tests_affected AS DOUBLE) * 100 / t.tests AS percentage
FROM g LEFT JOIN t ON g.test_month_year IS NOT DISTINCT FROM t.test_month_year
"""

CODE_LIST_PARSE_ISSUES_SQL = r"""
WITH d AS (SELECT DISTINCT log_seq, string_split(error_code_list, ',') AS p FROM list_activity
           WHERE error_code_list IS NOT NULL AND error_code_list <> ''),
m AS (SELECT log_seq, CAST(len(p) AS INTEGER) AS pieces, len(p) > 9 AS truncated,
             CAST(len(list_filter(p, lambda x: length(x) = 0)) AS INTEGER) AS empty_pieces,
             CAST(len(list_filter(p, lambda x: length(x) > 0 AND regexp_matches(x, '^\s|\s$'))) AS INTEGER) AS padded_pieces,
             CAST(len(p) - len(list_distinct(p)) AS INTEGER) AS repeated_pieces FROM d)
SELECT * FROM m WHERE truncated OR empty_pieces > 0 OR padded_pieces > 0 OR repeated_pieces > 0
"""

CODE_COOCCURRENCE_SQL = """
WITH d AS (SELECT DISTINCT log_seq, error_code_list FROM list_activity WHERE error_code_list IS NOT NULL),
c AS (SELECT DISTINCT log_seq, trim(unnest(string_split(error_code_list, ','))) AS code FROM d),
k AS (SELECT * FROM c WHERE length(code) > 0)
SELECT a.code AS code_a, b.code AS code_b, CAST(count(*) AS BIGINT) AS tests
FROM k a JOIN k b ON a.log_seq = b.log_seq AND a.code < b.code
GROUP BY 1, 2
"""
