"""Operational metrics over the logs: rates, trends, series and summaries.

Counts of "wells" and "tests" are distinct log positions, because repeated
export rows are copies; they are computed with the two-stage distinct count
of ``assayqc.operators.counting`` so no group (a hot instrument, a common
code) is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayqc.functions.columns import month_start, plate_id, test_day, trimmed_codes, well_number
from assayqc.operators.counting import count_wells
from assayqc.operators.joins import lookup_join
from assayqc.plans.plate import attach_site_names, enrich_instruments
from assayqc.plans.sql_fragments import model_sql, month_label_sql, month_start_sql, plate_id_sql, test_day_sql, \
    well_number_sql
from assayqc.session import checkpoint_root
from assayqc.sources.tables import read_table



def _hit():
    """A well has an error when its error count is above zero."""
    return F.col("error_count") > 0

# Size of the frequent-code report per model.
DEFAULT_TOP_K = 5


def dated(activity: DataFrame) -> DataFrame:
    """Plate rows with a readable test day, with ``day`` and ``month`` (first day of month)."""
    return (activity.withColumn("day", test_day()).where(F.col("day").isNotNull())
            .withColumn("month", month_start(F.col("day"))))


# ---------------------------------------------------------------- monthly shares

def instrument_monthly_error_rate(activity: DataFrame) -> DataFrame:
    """Wells, wells with errors and their ratio per plate instrument and month."""
    out = count_wells(dated(activity), ["instrument_id", "month"], {"error_wells": _hit()})
    return out.select("instrument_id", "month", "wells", "error_wells",
                      (F.col("error_wells") / F.col("wells")).alias("error_rate"))


def control_failure_rate(activity: DataFrame) -> DataFrame:
    """Share of control wells that failed, per instrument and month."""
    controls = dated(activity).where(F.col("is_control_test") == 1)
    out = count_wells(controls, ["instrument_id", "month"], {"failed_controls": F.col("control_test_error_flag") == 1},
                      total="control_wells")
    return out.select("instrument_id", "month", "control_wells", "failed_controls",
                      (F.col("failed_controls") / F.col("control_wells")).alias("failure_rate"))


def excluded_test_share(activity: DataFrame, test_types: DataFrame) -> DataFrame:
    """Share of wells excluded from results, per assay group (as stored) and month."""
    rows = lookup_join(dated(activity), test_types.select("test_type_id", "test_type_psm"), "test_type_id")
    out = count_wells(rows, ["test_type_psm", "month"], {"excluded": F.col("excluded_tests") == 1})
    return out.select("test_type_psm", "month", "wells", "excluded",
                      (F.col("excluded") / F.col("wells")).alias("excluded_share"))


def patient_control_split(activity: DataFrame, instruments: DataFrame, sites: DataFrame) -> DataFrame:
    """Patient and control wells read and errored, per site name and month."""
    rows = attach_site_names(enrich_instruments(dated(activity), instruments), sites)
    flags = {"patient_wells": F.col("is_patient_test") == 1,
             "patient_errors": F.col("patient_test_error_flag") == 1,
             "control_wells": F.col("is_control_test") == 1,
             "control_errors": F.col("control_test_error_flag") == 1}
    return count_wells(rows, ["supplier_site_name", "month"], flags).drop("wells")


def country_month_cube(activity: DataFrame) -> DataFrame:
    """Wells and error wells for all eight groupings of country, assay and month.

    Each log position falls in exactly one finest group, so the wells are
    deduplicated and counted once, and the cube then sums those few counts.
    """
    rows = activity.select("country_code", "test_type_id", month_start(test_day()).alias("month"), "log_seq",
                           _hit().alias("hit"))
    per_well = rows.groupBy("country_code", "test_type_id", "month", "log_seq").agg(
        F.max(F.coalesce("hit", F.lit(False)).cast("int")).alias("hit"))
    finest = per_well.groupBy("country_code", "test_type_id", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("hit").alias("hits"))
    return (finest.cube("country_code", "test_type_id", "month")
            .agg(F.grouping_id().cast("int").alias("grouping_id"), F.sum("n").alias("wells"),
                 F.sum("hits").alias("error_wells")))


def error_rates_rollup(activity: DataFrame, instruments: DataFrame) -> DataFrame:
    """Well error rates by country and model, with per-country subtotals and a grand total.

    A well of an instrument with two models counts under each model but once
    in its country and once in the total. Each log position belongs to one
    instrument, so the wells are counted once per country and instrument, and
    all levels sum those few counts.
    """
    counted = count_wells(activity, ["country_code", "instrument_id"], {"error_wells": _hit()})
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("wells", "error_wells")]
    by_model = (enrich_instruments(counted, instruments)
                .select("country_code", "instrument_id", "instrument_model", "wells", "error_wells").distinct()
                .groupBy("country_code", "instrument_model").agg(*sums))
    by_country = counted.groupBy("country_code").agg(*sums)
    total = counted.agg(F.coalesce(F.sum("wells"), F.lit(0)).cast("bigint").alias("wells"), sums[1])
    levels = [
        by_model.select("country_code", "instrument_model", F.lit(0).alias("grouping_level"), "wells", "error_wells"),
        by_country.select("country_code", F.lit(None).cast("string").alias("instrument_model"),
                          F.lit(1).alias("grouping_level"), "wells", "error_wells"),
        total.select(F.lit(None).cast("string").alias("country_code"),
                     F.lit(None).cast("string").alias("instrument_model"),
                     F.lit(2).alias("grouping_level"), "wells", "error_wells"),
    ]
    out = levels[0].unionByName(levels[1]).unionByName(levels[2])
    return out.withColumn("error_percentage", F.col("error_wells") * F.lit(100.0) / F.col("wells"))


def well_position_error_map(activity: DataFrame) -> DataFrame:
    """Error rate per well position ('07' and '7' are one position) across all plates."""
    rows = activity.withColumn("well_position", well_number().try_cast("int")).where(
        F.col("well_position").isNotNull())
    out = count_wells(rows, ["well_position"], {"error_wells": _hit()})
    return out.select("well_position", "wells", "error_wells",
                      (F.col("error_wells") / F.col("wells")).alias("error_rate"))


# ---------------------------------------------------------------- codes

def _coded_hits(activity: DataFrame) -> DataFrame:
    return activity.where(_hit() & F.col("error_type_id").isNotNull())


def top_error_codes_per_model(activity: DataFrame, instruments: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` most frequent codes of each model by wells with errors (ties by code)."""
    rows = enrich_instruments(_coded_hits(activity), instruments)
    counts = count_wells(rows, ["instrument_model", "error_type_id"], total="error_wells")
    w = Window.partitionBy("instrument_model").orderBy(F.col("error_wells").desc(), F.col("error_type_id"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("instrument_model", "rank", "error_type_id", "error_wells"))


def error_code_month_trend(activity: DataFrame) -> DataFrame:
    """Wells with each code per month and the change from the previous calendar month."""
    counts = count_wells(dated(_coded_hits(activity)), ["error_type_id", "month"], total="error_wells")
    prev = counts.select("error_type_id", F.add_months("month", 1).alias("month"),
                         F.col("error_wells").alias("prev_error_wells"))
    out = counts.join(prev, ["error_type_id", "month"], "left")
    return out.select("error_type_id", "month", "error_wells",
                      F.coalesce("prev_error_wells", F.lit(0)).cast("bigint").alias("prev_error_wells"),
                      (F.col("error_wells") - F.coalesce("prev_error_wells", F.lit(0))).cast("bigint")
                      .alias("change"))


def error_code_first_seen(activity: DataFrame, instruments: DataFrame) -> DataFrame:
    """First and last month each code was seen on each model, and in how many months."""
    rows = enrich_instruments(dated(_coded_hits(activity)), instruments)
    per_month = rows.select("instrument_model", "error_type_id", "month").distinct()
    return per_month.groupBy("instrument_model", "error_type_id").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("months_active"))


# ---------------------------------------------------------------- time series

def rolling_error_rate_3m(activity: DataFrame, instruments: DataFrame, sites: DataFrame) -> DataFrame:
    """Error rate per site name over each month and the two calendar months before it.

    Every well belongs to one month, so a window's distinct wells are the sum
    of its months' distinct wells: each monthly count is sent to the three
    months whose window it falls in, then summed.
    """
    rows = attach_site_names(enrich_instruments(dated(activity), instruments), sites)
    monthly = count_wells(rows, ["supplier_site_name", "month"], {"error_wells": _hit()})
    spread = monthly.select("supplier_site_name", F.explode(F.array(*[
        F.add_months("month", i) for i in range(3)])).alias("month"), "wells", "error_wells")
    window = spread.groupBy("supplier_site_name", "month").agg(
        F.sum("wells").cast("bigint").alias("wells"), F.sum("error_wells").cast("bigint").alias("error_wells"))
    present = monthly.select("supplier_site_name", "month")
    out = lookup_join(present, window, ["supplier_site_name", "month"], how="inner")
    return out.select("supplier_site_name", "month", "wells", "error_wells",
                      (F.col("error_wells") / F.col("wells")).alias("error_rate"))


def daily_instrument_series(activity: DataFrame) -> DataFrame:
    """Daily wells and error wells per instrument, every day from its first to its last, zeros filled."""
    daily = count_wells(dated(activity), ["instrument_id", "day"], {"error_wells": _hit()})
    spans = daily.groupBy("instrument_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = spans.select("instrument_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    out = calendar.join(daily, ["instrument_id", "day"], "left")
    return out.select("instrument_id", "day", F.coalesce("wells", F.lit(0)).cast("bigint").alias("wells"),
                      F.coalesce("error_wells", F.lit(0)).cast("bigint").alias("error_wells"))


def instrument_error_streaks(activity: DataFrame) -> DataFrame:
    """Longest run of consecutive error days per instrument, its first day and the error-day count."""
    days = dated(activity.where(_hit())).select("instrument_id", "day").distinct()
    w = Window.partitionBy("instrument_id").orderBy("day")
    islands = days.withColumn("island", F.date_sub("day", F.row_number().over(w)))
    streaks = islands.groupBy("instrument_id", "island").agg(
        F.count(F.lit(1)).alias("length"), F.min("day").alias("start"))
    best = streaks.groupBy("instrument_id").agg(
        F.min(F.struct((-F.col("length")).alias("neg"), F.col("start"))).alias("best"),
        F.sum("length").cast("bigint").alias("error_days"))
    return best.select("instrument_id", (-F.col("best.neg")).cast("int").alias("longest_streak"),
                       F.col("best.start").alias("streak_start"), "error_days")


# ---------------------------------------------------------------- plates

def plate_error_summary(activity: DataFrame) -> DataFrame:
    """One row per plate: first instrument, wells, error wells, distinct codes, first failing well, month.

    Log positions are marked in blocks of 64 bits, where repeated rows fall together. A plate's wells lie close to each
    other in the log, so its sound wells are merged into a few rows by the tasks that read them.
    """
    hit = F.coalesce(_hit(), F.lit(False))
    blocks = (activity.select(plate_id().alias("plate_id"), "instrument_id", "log_seq", test_day().alias("day"), hit.alias("hit"),
                              F.when(hit, F.col("test_record_id")).alias("record"),
                              F.when(hit, F.col("error_type_id")).alias("code"),
                              F.shiftright("log_seq", 6).alias("block"))
              .groupBy("plate_id", "instrument_id", "hit", "record", "code", "block")
              .agg(F.bit_or(F.expr("shiftleft(1L, int(log_seq & 63))")).alias("marks"),
                   F.min("log_seq").alias("first"), F.min_by("day", "log_seq").alias("day")))
    wells = F.bit_count("marks")
    per_plate = blocks.groupBy("plate_id").agg(
        F.min_by("instrument_id", "first").alias("instrument_id"),
        F.sum(wells).cast("bigint").alias("wells"),
        F.sum(F.when(F.col("hit"), wells).otherwise(0)).cast("bigint").alias("error_wells"),
        F.count_distinct("code").alias("distinct_codes"),
        F.min_by("record", F.when(F.col("hit"), F.col("first"))).alias("first_error_record"),
        F.min_by("day", "first").alias("first_day"))
    return per_plate.select("plate_id", "instrument_id", "wells", "error_wells", "distinct_codes",
                            "first_error_record", F.date_format("first_day", "MM-yyyy").alias("first_month"))


def plate_error_rates_site_denominator(activity: DataFrame, instruments: DataFrame, sites: DataFrame) -> DataFrame:
    """Monthly share of a site's plates hit by each code, against that site's own plates."""
    rows = attach_site_names(enrich_instruments(dated(activity), instruments), sites).select(
        "month", "supplier_site_name", "error_type_id", plate_id().alias("plate_id"), _hit().alias("hit"))
    plates = (rows.select("month", "supplier_site_name", "plate_id").distinct()
              .groupBy("month", "supplier_site_name").agg(F.count(F.lit(1)).alias("plates")))
    affected = (rows.where("hit").select("month", "supplier_site_name", "error_type_id", "plate_id").distinct()
                .groupBy("month", "supplier_site_name", "error_type_id").agg(F.count(F.lit(1)).alias("plates_affected")))
    out = lookup_join(affected, plates, ["month", "supplier_site_name"])
    return out.select("month", "supplier_site_name", "error_type_id", "plates_affected", "plates",
                      (F.col("plates_affected") * F.lit(100.0) / F.col("plates")).alias("percentage"))


def combined_error_rates(plate: DataFrame, lists: DataFrame) -> DataFrame:
    """One monthly table for both instrument kinds: share of plates or tests hit by each code."""
    p = dated(plate).select("month", plate_id().alias("unit"), "error_type_id", _hit().alias("hit"))
    p_units = p.select("month", "unit").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("units"))
    p_hits = (p.where(F.col("hit") & F.col("error_type_id").isNotNull())
              .select("month", "error_type_id", "unit").distinct()
              .groupBy("month", "error_type_id").agg(F.count(F.lit(1)).alias("units_affected")))
    l_rows = lists.where(F.col("test_date").isNotNull()).select(
        month_start(F.col("test_date")).alias("month"), F.col("log_seq").alias("unit"), "error_code_list")
    l_units = l_rows.select("month", "unit").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("units"))
    l_hits = (l_rows.select("month", "unit", F.explode(trimmed_codes()).alias("error_type_id")).distinct()
              .groupBy("month", "error_type_id").agg(F.count(F.lit(1)).alias("units_affected")))
    parts = []
    for kind, hits, units in (("plate", p_hits, p_units), ("list", l_hits, l_units)):
        joined = hits.join(units, "month")
        parts.append(joined.select("month", F.lit(kind).alias("instrument_kind"), "error_type_id",
                                   "units_affected", "units"))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("percentage", F.col("units_affected") * F.lit(100.0) / F.col("units"))


# ---------------------------------------------------------------- registrations graph

def instrument_site_components(spark: SparkSession, instruments: DataFrame) -> DataFrame:
    """Clusters of instruments and sites linked by registrations.

    The graph has a node per instrument and per site and an edge per
    registration. Instruments take the smallest label of their sites and sites
    the smallest label of their instruments. A label is itself a site, so each
    round also follows it to that site's label, which halves long chains. It
    runs until no label changes; each round is checkpointed, and only a count
    of changed labels reaches the driver.
    """
    checkpoint_root(spark)
    edges = (instruments.where(F.col("instrument_id").isNotNull() & F.col("supplier_site_id").isNotNull())
             .select("instrument_id", "supplier_site_id").distinct()).checkpoint()
    labels = edges.groupBy("instrument_id").agg(F.min("supplier_site_id").alias("label")).checkpoint()
    changed = 1
    while changed:
        sites = (edges.join(labels, "instrument_id")
                 .groupBy("supplier_site_id").agg(F.min("label").alias("label")).checkpoint())
        nearest = (edges.join(sites, "supplier_site_id")
                   .groupBy("instrument_id").agg(F.min("label").alias("near")))
        new = (nearest.join(sites, F.col("near") == F.col("supplier_site_id"))
               .select("instrument_id", F.least("near", "label").alias("label"))).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "instrument_id").where(
            F.col("label") != F.col("old")).count()
        labels = new
    members = edges.join(labels, "instrument_id")
    sizes = members.groupBy("label").agg(F.count_distinct("instrument_id").alias("component_instruments"),
                                         F.count_distinct("supplier_site_id").alias("component_sites"))
    return labels.join(sizes, "label").select("instrument_id", F.col("label").alias("component_site_id"),
                                              "component_instruments", "component_sites")


# ---------------------------------------------------------------- folder entry points

def _t(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def instrument_monthly_error_rate_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return instrument_monthly_error_rate(*_t(spark, folder, "plate_activity"))


def control_failure_rate_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return control_failure_rate(*_t(spark, folder, "plate_activity"))


def excluded_test_share_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return excluded_test_share(*_t(spark, folder, "plate_activity", "test_type"))


def patient_control_split_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return patient_control_split(*_t(spark, folder, "plate_activity", "instrument_master", "site"))


def country_month_cube_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return country_month_cube(*_t(spark, folder, "plate_activity"))


def error_rates_rollup_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return error_rates_rollup(*_t(spark, folder, "plate_activity", "instrument_master"))


def well_position_error_map_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return well_position_error_map(*_t(spark, folder, "plate_activity"))


def top_error_codes_per_model_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return top_error_codes_per_model(*_t(spark, folder, "plate_activity", "instrument_master"))


def error_code_month_trend_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return error_code_month_trend(*_t(spark, folder, "plate_activity"))


def error_code_first_seen_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return error_code_first_seen(*_t(spark, folder, "plate_activity", "instrument_master"))


def rolling_error_rate_3m_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_error_rate_3m(*_t(spark, folder, "plate_activity", "instrument_master", "site"))


def daily_instrument_series_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return daily_instrument_series(*_t(spark, folder, "plate_activity"))


def instrument_error_streaks_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return instrument_error_streaks(*_t(spark, folder, "plate_activity"))


def plate_error_summary_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return plate_error_summary(*_t(spark, folder, "plate_activity"))


def plate_error_rates_site_denominator_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return plate_error_rates_site_denominator(*_t(spark, folder, "plate_activity", "instrument_master", "site"))


def combined_error_rates_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return combined_error_rates(*_t(spark, folder, "plate_activity", "list_activity"))


def instrument_site_components_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return instrument_site_components(spark, *_t(spark, folder, "instrument_master"))


# ---------------------------------------------------------------- reference SQL

_DAY = test_day_sql("p.test_date")
_MONTH = month_start_sql(_DAY)
_MASTER = f"SELECT instrument_id, {model_sql('instrument_model')} AS instrument_model, supplier_site_id FROM instrument_master"
_ENRICHED = f"""
  SELECT p.*, m.instrument_model, m.supplier_site_id, s.supplier_site_name, {_DAY} AS day, {_MONTH} AS month
  FROM plate_activity p
  LEFT JOIN ({_MASTER}) m ON p.instrument_id IS NOT DISTINCT FROM m.instrument_id
  LEFT JOIN site s ON m.supplier_site_id IS NOT DISTINCT FROM s.supplier_site_id"""
_PLAIN = f"SELECT p.*, {_DAY} AS day, {_MONTH} AS month FROM plate_activity p"
_WELLS = "CAST(count(DISTINCT log_seq) AS BIGINT)"
_ERROR_WELLS = "CAST(count(DISTINCT CASE WHEN error_count > 0 THEN log_seq END) AS BIGINT)"
_CODES = ("list_filter(list_distinct(list_transform(string_split(error_code_list, ','), lambda x: trim(x))), "
          "lambda x: length(x) > 0)")

INSTRUMENT_MONTHLY_ERROR_RATE_SQL = f"""
SELECT instrument_id, month, {_WELLS} AS wells, {_ERROR_WELLS} AS error_wells,
       CAST({_ERROR_WELLS} AS DOUBLE) / {_WELLS} AS error_rate
FROM ({_PLAIN}) WHERE day IS NOT NULL GROUP BY 1, 2
"""

CONTROL_FAILURE_RATE_SQL = f"""
SELECT instrument_id, month, {_WELLS} AS control_wells,
       CAST(count(DISTINCT CASE WHEN control_test_error_flag = 1 THEN log_seq END) AS BIGINT) AS failed_controls,
       count(DISTINCT CASE WHEN control_test_error_flag = 1 THEN log_seq END) / count(DISTINCT log_seq) AS failure_rate
FROM ({_PLAIN}) WHERE day IS NOT NULL AND is_control_test = 1 GROUP BY 1, 2
"""

EXCLUDED_TEST_SHARE_SQL = f"""
SELECT t.test_type_psm, month, {_WELLS} AS wells,
       CAST(count(DISTINCT CASE WHEN excluded_tests = 1 THEN log_seq END) AS BIGINT) AS excluded,
       count(DISTINCT CASE WHEN excluded_tests = 1 THEN log_seq END) / count(DISTINCT log_seq) AS excluded_share
FROM ({_PLAIN}) a LEFT JOIN test_type t ON a.test_type_id IS NOT DISTINCT FROM t.test_type_id
WHERE day IS NOT NULL GROUP BY 1, 2
"""

PATIENT_CONTROL_SPLIT_SQL = f"""
SELECT supplier_site_name, month,
       CAST(count(DISTINCT CASE WHEN is_patient_test = 1 THEN log_seq END) AS BIGINT) AS patient_wells,
       CAST(count(DISTINCT CASE WHEN patient_test_error_flag = 1 THEN log_seq END) AS BIGINT) AS patient_errors,
       CAST(count(DISTINCT CASE WHEN is_control_test = 1 THEN log_seq END) AS BIGINT) AS control_wells,
       CAST(count(DISTINCT CASE WHEN control_test_error_flag = 1 THEN log_seq END) AS BIGINT) AS control_errors
FROM ({_ENRICHED}) WHERE day IS NOT NULL GROUP BY 1, 2
"""

COUNTRY_MONTH_CUBE_SQL = f"""
SELECT country_code, test_type_id, month,
       CAST(GROUPING(country_code, test_type_id, month) AS INTEGER) AS grouping_id,
       {_WELLS} AS wells, {_ERROR_WELLS} AS error_wells
FROM ({_PLAIN}) GROUP BY CUBE (country_code, test_type_id, month)
"""

ERROR_RATES_ROLLUP_SQL = f"""
WITH e AS ({_ENRICHED})
SELECT country_code, instrument_model, 0 AS grouping_level, {_WELLS} AS wells, {_ERROR_WELLS} AS error_wells,
       {_ERROR_WELLS} * 100.0 / {_WELLS} AS error_percentage FROM e GROUP BY 1, 2
UNION ALL
SELECT country_code, NULL, 1, {_WELLS}, {_ERROR_WELLS}, {_ERROR_WELLS} * 100.0 / {_WELLS} FROM plate_activity GROUP BY 1
UNION ALL
SELECT NULL, NULL, 2, {_WELLS}, {_ERROR_WELLS}, {_ERROR_WELLS} * 100.0 / {_WELLS} FROM plate_activity
"""

WELL_POSITION_ERROR_MAP_SQL = f"""
SELECT well_position, {_WELLS} AS wells, {_ERROR_WELLS} AS error_wells,
       CAST({_ERROR_WELLS} AS DOUBLE) / {_WELLS} AS error_rate
FROM (SELECT p.*, TRY_CAST({well_number_sql('p.test_record_id')} AS INTEGER) AS well_position FROM plate_activity p)
WHERE well_position IS NOT NULL GROUP BY 1
"""

TOP_ERROR_CODES_PER_MODEL_SQL = f"""
WITH c AS (SELECT instrument_model, error_type_id, {_WELLS} AS error_wells
           FROM ({_ENRICHED}) WHERE error_count > 0 AND error_type_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY instrument_model
                     ORDER BY error_wells DESC, error_type_id COLLATE C) AS INTEGER) AS rank FROM c)
SELECT instrument_model, rank, error_type_id, error_wells FROM r WHERE rank <= 5
"""

ERROR_CODE_MONTH_TREND_SQL = f"""
WITH c AS (SELECT error_type_id, month, {_WELLS} AS error_wells FROM ({_PLAIN})
           WHERE day IS NOT NULL AND error_count > 0 AND error_type_id IS NOT NULL GROUP BY 1, 2)
SELECT c.error_type_id, c.month, c.error_wells, CAST(coalesce(p.error_wells, 0) AS BIGINT) AS prev_error_wells,
       CAST(c.error_wells - coalesce(p.error_wells, 0) AS BIGINT) AS change
FROM c LEFT JOIN c p ON p.error_type_id = c.error_type_id AND CAST(p.month + INTERVAL 1 MONTH AS DATE) = c.month
"""

ERROR_CODE_FIRST_SEEN_SQL = f"""
SELECT instrument_model, error_type_id, min(month) AS first_month, max(month) AS last_month,
       CAST(count(DISTINCT month) AS BIGINT) AS months_active
FROM ({_ENRICHED}) WHERE day IS NOT NULL AND error_count > 0 AND error_type_id IS NOT NULL GROUP BY 1, 2
"""

ROLLING_ERROR_RATE_3M_SQL = f"""
WITH e AS (SELECT * FROM ({_ENRICHED}) WHERE day IS NOT NULL),
m AS (SELECT DISTINCT supplier_site_name, month FROM e)
SELECT m.supplier_site_name, m.month, CAST(count(DISTINCT e.log_seq) AS BIGINT) AS wells,
       CAST(count(DISTINCT CASE WHEN e.error_count > 0 THEN e.log_seq END) AS BIGINT) AS error_wells,
       count(DISTINCT CASE WHEN e.error_count > 0 THEN e.log_seq END) / count(DISTINCT e.log_seq) AS error_rate
FROM m JOIN e ON e.supplier_site_name IS NOT DISTINCT FROM m.supplier_site_name
  AND e.month BETWEEN CAST(m.month - INTERVAL 2 MONTH AS DATE) AND m.month
GROUP BY 1, 2
"""

DAILY_INSTRUMENT_SERIES_SQL = f"""
WITH d AS (SELECT instrument_id, day, {_WELLS} AS wells, {_ERROR_WELLS} AS error_wells
           FROM ({_PLAIN}) WHERE day IS NOT NULL GROUP BY 1, 2),
s AS (SELECT instrument_id, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1),
c AS (SELECT instrument_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT c.instrument_id, c.day, CAST(coalesce(d.wells, 0) AS BIGINT) AS wells,
       CAST(coalesce(d.error_wells, 0) AS BIGINT) AS error_wells
FROM c LEFT JOIN d ON c.instrument_id = d.instrument_id AND c.day = d.day
"""

INSTRUMENT_ERROR_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT instrument_id, day FROM ({_PLAIN}) WHERE day IS NOT NULL AND error_count > 0),
i AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY instrument_id ORDER BY day) AS INTEGER) AS island FROM d),
s AS (SELECT instrument_id, island, count(*) AS length, min(day) AS start FROM i GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY length DESC, start) AS rn,
             sum(length) OVER (PARTITION BY instrument_id) AS error_days FROM s)
SELECT instrument_id, CAST(length AS INTEGER) AS longest_streak, start AS streak_start,
       CAST(error_days AS BIGINT) AS error_days FROM r WHERE rn = 1
"""

PLATE_ERROR_SUMMARY_SQL = f"""
WITH r AS (SELECT {plate_id_sql('p.test_record_id')} AS plate_id, p.*, {_DAY} AS day FROM plate_activity p)
SELECT plate_id, arg_min(instrument_id, log_seq) AS instrument_id, {_WELLS} AS wells, {_ERROR_WELLS} AS error_wells,
       CAST(count(DISTINCT CASE WHEN error_count > 0 THEN error_type_id END) AS BIGINT) AS distinct_codes,
       arg_min(test_record_id, CASE WHEN error_count > 0 THEN log_seq END) AS first_error_record,
       {month_label_sql('arg_min_null(day, log_seq)')} AS first_month
FROM r GROUP BY plate_id
"""

PLATE_ERROR_RATES_SITE_DENOMINATOR_SQL = f"""
WITH e AS (SELECT month, supplier_site_name, error_type_id, error_count, {plate_id_sql('test_record_id')} AS plate_id
           FROM ({_ENRICHED}) WHERE day IS NOT NULL),
d AS (SELECT month, supplier_site_name, count(DISTINCT plate_id) AS plates FROM e GROUP BY 1, 2),
g AS (SELECT month, supplier_site_name, error_type_id, count(DISTINCT plate_id) AS plates_affected
      FROM e WHERE error_count > 0 GROUP BY 1, 2, 3)
SELECT g.month, g.supplier_site_name, g.error_type_id, CAST(g.plates_affected AS BIGINT) AS plates_affected,
       CAST(d.plates AS BIGINT) AS plates, g.plates_affected * 100.0 / d.plates AS percentage
FROM g JOIN d ON g.month = d.month AND g.supplier_site_name IS NOT DISTINCT FROM d.supplier_site_name
"""

COMBINED_ERROR_RATES_SQL = f"""
WITH p AS (SELECT month, {plate_id_sql('test_record_id')} AS unit, error_type_id, error_count
           FROM ({_PLAIN}) WHERE day IS NOT NULL),
pu AS (SELECT month, count(DISTINCT unit) AS units FROM p GROUP BY 1),
ph AS (SELECT month, error_type_id, count(DISTINCT unit) AS a FROM p
       WHERE error_count > 0 AND error_type_id IS NOT NULL GROUP BY 1, 2),
l AS (SELECT {month_start_sql('test_date')} AS month, log_seq AS unit, error_code_list FROM list_activity
      WHERE test_date IS NOT NULL),
lu AS (SELECT month, count(DISTINCT unit) AS units FROM l GROUP BY 1),
lh AS (SELECT month, code AS error_type_id, count(DISTINCT unit) AS a
       FROM (SELECT month, unit, unnest({_CODES}) AS code FROM l) GROUP BY 1, 2)
SELECT ph.month, 'plate' AS instrument_kind, ph.error_type_id, CAST(ph.a AS BIGINT) AS units_affected,
       CAST(pu.units AS BIGINT) AS units, ph.a * 100.0 / pu.units AS percentage
FROM ph JOIN pu USING (month)
UNION ALL
SELECT lh.month, 'list', lh.error_type_id, CAST(lh.a AS BIGINT), CAST(lu.units AS BIGINT), lh.a * 100.0 / lu.units
FROM lh JOIN lu USING (month)
"""

INSTRUMENT_SITE_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT instrument_id AS i, supplier_site_id AS s FROM instrument_master
                     WHERE instrument_id IS NOT NULL AND supplier_site_id IS NOT NULL),
reach(i, s) AS (
  SELECT i, s FROM e
  UNION
  SELECT r.i, e2.s FROM reach r JOIN e e1 ON e1.s = r.s JOIN e e2 ON e2.i = e1.i),
lab AS (SELECT i, min(s COLLATE C) AS label FROM reach GROUP BY i),
mem AS (SELECT lab.label, e.i, e.s FROM lab JOIN e ON e.i = lab.i)
SELECT lab.i AS instrument_id, lab.label AS component_site_id,
       CAST(z.ci AS BIGINT) AS component_instruments, CAST(z.cs AS BIGINT) AS component_sites
FROM lab JOIN (SELECT label, count(DISTINCT i) AS ci, count(DISTINCT s) AS cs FROM mem GROUP BY label) z
  ON z.label = lab.label
"""
