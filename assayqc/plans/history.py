"""Reports that look back: where an instrument stood, how long it was idle, how reported rates moved since.

All of them take the log's own times: the test day, and ``loaded_at``, when a row reached the database.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayqc.functions.columns import (
    MONTH_LABEL_FORMAT,
    month_start,
    normalize_model,
    plate_id,
    test_day,
    utc_day,
    utc_midnight,
)
from assayqc.plans.plate import PLATE_ERROR_RATES_SQL, RATE_KEYS, attach_site_names, enrich_instruments
from assayqc.plans.sql_fragments import model_sql, month_label_sql, plate_id_sql, test_day_sql
from assayqc.sources.tables import STORED_POS, read_table

MIN_IDLE_DAYS = 30
REPORT_LAG_DAYS = 3


# ---------------------------------------------------------------- registrations in force

def site_at_test_time(activity: DataFrame, instruments: DataFrame) -> DataFrame:
    """Each well with the site and model that its instrument was registered under on the test day.

    A registration holds from ``updated_at`` (null: since ever) until the next one of the instrument; of several with
    the same time only the last in stored order counts. The one in force at the end of the test day is taken, in UTC;
    before the first one, the first. A well without a test day counts on the day it was loaded.

    Every instrument becomes one row with its registrations in order. The join key also holds a hash, so that this
    side is dealt out anew and adaptive execution can split an instrument with very many wells.
    """
    since = F.coalesce("updated_at", F.timestamp_seconds(F.lit(-(1 << 33))))
    registered = (instruments.groupBy("instrument_id", since.alias("since"))
                  .agg(F.max_by(F.struct("supplier_site_id", normalize_model().alias("instrument_model")), STORED_POS).alias("as"))
                  .groupBy("instrument_id").agg(F.array_sort(F.collect_list(F.struct("since", "as"))).alias("periods"))
                  .select(F.col("instrument_id").alias("id"), F.xxhash64("instrument_id").alias("hash"), "periods"))
    wells = activity.select("log_seq", "instrument_id", F.coalesce(test_day(), utc_day("loaded_at")).alias("day")) \
        .dropDuplicates(["log_seq"])
    end = utc_midnight(F.date_add("day", 1))
    begun = F.filter("periods", lambda p: p["since"] < end)
    place = F.greatest(F.size(begun) - 1, F.lit(0))
    return (wells.join(registered, (F.col("instrument_id") == F.col("id")) & (F.xxhash64("instrument_id") == F.col("hash")), "left")
            .withColumn("then", F.get("periods", place)["as"])
            .select("log_seq", "instrument_id", "day", "then.supplier_site_id", "then.instrument_model"))


# ---------------------------------------------------------------- idle instruments

def instrument_key() -> Column:
    """An all-digit instrument id without its leading zeros, any other as it is."""
    return F.when(F.col("instrument_id").rlike(r"^[0-9]+\z"), F.regexp_replace("instrument_id", "^0+(?=[0-9])", "")) \
        .otherwise(F.col("instrument_id"))


def instrument_idle_periods(plate_activity: DataFrame, list_activity: DataFrame, min_days: int = MIN_IDLE_DAYS) -> DataFrame:
    """Runs of at least ``min_days`` days on which an instrument ran no test, after its first active day.

    They end with the day before the next test or, still open, with the latest test day in the log. The logs are
    treated apart. Only active days are compared with the next one, so idle days make no rows.
    """
    active = (plate_activity.select(F.lit("plate").alias("source"), "instrument_id", test_day().alias("day"))
              .unionByName(list_activity.select(F.lit("list").alias("source"), "instrument_id", F.col("test_date").alias("day")))
              .where("day is not null and instrument_id is not null")
              .select("source", instrument_key().alias("instrument_key"), "day").distinct())
    # one row per log, from the latest day of each instrument
    latest = active.groupBy("source").agg(F.max("day").alias("latest"))
    following = F.lead("day").over(Window.partitionBy("source", "instrument_key").orderBy("day"))
    return (active.withColumn("next", following).join(latest, "source")
            .select("source", "instrument_key", F.date_add("day", 1).alias("idle_from"),
                    F.coalesce(F.date_sub("next", 1), "latest").alias("idle_until"), F.col("next").isNull().alias("still_idle"))
            .withColumn("idle_days", F.date_diff("idle_until", "idle_from").cast("long") + 1)
            .where(F.col("idle_days") >= min_days)
            .select("source", "instrument_key", "idle_from", "idle_until", "idle_days", "still_idle"))


# ---------------------------------------------------------------- restated rates

def rate_restatements(activity: DataFrame, instruments: DataFrame, sites: DataFrame, lag_days: int = REPORT_LAG_DAYS) -> DataFrame:
    """The monthly plate error rates beside those first published for each month.

    A month is first published ``lag_days`` after its end (UTC) from the rows loaded by then; groups it lacked then
    have no first figures. Rows without a test day form no month here.

    Instead of one report per month, each row gets the first month whose publication holds it. A group's plate, and
    a plate's first row, are then found for all publications at once.
    """
    rows = activity.select(
        "log_seq", "test_record_id", "instrument_id", "country_code", "error_type_id", "error_count",
        month_start(test_day()).alias("month"), month_start(F.date_sub(utc_day("loaded_at"), lag_days)).alias("known"))
    hits = attach_site_names(enrich_instruments(rows.where("error_count > 0 and month is not null"), instruments), sites)
    groups = ["month", *RATE_KEYS[1:]]
    affected = (hits.groupBy(*groups, plate_id().alias("plate_id")).agg(F.min("known").alias("known"))
                .groupBy(*groups).agg(F.count(F.lit(1)).alias("plates_affected"),
                                      F.count_if(F.col("known") <= F.col("month")).alias("first_plates_affected")))
    # the first row of each plate by month of testing and publication: few, however many wells it has
    firsts = (rows.groupBy(plate_id().alias("plate_id"), "month", "known").agg(F.min("log_seq").alias("log_seq"))
              .groupBy("plate_id").agg(F.collect_list(F.struct("log_seq", "month", "known")).alias("rows")))

    def first_of(rows: Column) -> Column:
        return F.array_min(rows)["month"]

    def at_publication(month: Column) -> Column:
        return first_of(F.filter("rows", lambda r: r["known"] <= month))

    months = F.array_distinct(F.transform("rows", lambda r: r["month"]))
    starts = firsts.select(F.explode(F.concat(
        F.array(F.struct(first_of(F.col("rows")).alias("month"), F.lit(1).alias("now"), F.lit(0).alias("then"))),
        F.transform(F.filter(months, lambda m: at_publication(m) == m),
                    lambda m: F.struct(m.alias("month"), F.lit(0).alias("now"), F.lit(1).alias("then"))))).alias("s")).select("s.*")
    plates = starts.groupBy(F.col("month").alias("started")).agg(F.nullif(F.sum("now"), F.lit(0)).alias("plates"),
                                                                 F.nullif(F.sum("then"), F.lit(0)).alias("first_plates"))
    known = F.col("first_plates_affected") > 0

    def share(part: str, whole: str) -> Column:
        return F.try_divide(F.col(part) * F.lit(100.0), F.col(whole))

    return affected.join(plates, F.col("month") == F.col("started"), "left").select(
        F.date_format("month", MONTH_LABEL_FORMAT).alias("test_month_year"), *RATE_KEYS[1:],
        F.when(known, F.col("first_plates_affected")).alias("first_plates_affected"),
        F.when(known, F.col("first_plates")).alias("first_plates"),
        F.when(known, share("first_plates_affected", "first_plates")).alias("first_percentage"),
        "plates_affected", "plates", share("plates_affected", "plates").alias("percentage"))


# ---------------------------------------------------------------- folder entry points

def site_at_test_time_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return site_at_test_time(*(read_table(spark, folder, t) for t in ("plate_activity", "instrument_master")))


def instrument_idle_periods_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return instrument_idle_periods(*(read_table(spark, folder, t) for t in ("plate_activity", "list_activity")))


def rate_restatements_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return rate_restatements(*(read_table(spark, folder, t) for t in ("plate_activity", "instrument_master", "site")))


# ---------------------------------------------------------------- reference SQL

SITE_AT_TEST_TIME_SQL = f"""
WITH m AS (SELECT *, row_number() OVER () AS pos FROM instrument_master),
r AS (SELECT instrument_id, supplier_site_id, {model_sql('instrument_model')} AS instrument_model, updated_at FROM m
      QUALIFY row_number() OVER (PARTITION BY instrument_id, updated_at ORDER BY pos DESC) = 1),
w AS (SELECT DISTINCT log_seq, instrument_id, coalesce({test_day_sql('test_date')}, CAST(loaded_at AS DATE)) AS day
      FROM plate_activity)
SELECT w.log_seq, w.instrument_id, w.day, r.supplier_site_id, r.instrument_model
FROM w LEFT JOIN r ON w.instrument_id = r.instrument_id
QUALIFY row_number() OVER (PARTITION BY w.log_seq ORDER BY
  coalesce(r.updated_at < CAST(w.day + INTERVAL 1 DAY AS TIMESTAMP), true) DESC,
  CASE WHEN r.updated_at < CAST(w.day + INTERVAL 1 DAY AS TIMESTAMP) THEN r.updated_at END DESC NULLS LAST,
  r.updated_at) = 1
"""

INSTRUMENT_IDLE_PERIODS_SQL = f"""
WITH a AS (
  SELECT 'plate' AS source, instrument_id, {test_day_sql('test_date')} AS day FROM plate_activity
  UNION SELECT 'list', instrument_id, test_date FROM list_activity),
k AS (SELECT DISTINCT source, day, CASE WHEN regexp_full_match(instrument_id, '[0-9]+')
        THEN coalesce(nullif(ltrim(instrument_id, '0'), ''), '0') ELSE instrument_id END AS instrument_key
      FROM a WHERE day IS NOT NULL AND instrument_id IS NOT NULL),
n AS (SELECT *, lead(day) OVER (PARTITION BY source, instrument_key ORDER BY day) AS next,
             max(day) OVER (PARTITION BY source) AS latest FROM k),
p AS (SELECT source, instrument_key, day + 1 AS idle_from, coalesce(next - 1, latest) AS idle_until, next IS NULL AS still_idle FROM n)
SELECT source, instrument_key, idle_from, idle_until, idle_until - idle_from + 1 AS idle_days, still_idle
FROM p WHERE idle_until - idle_from + 1 >= 30
"""

# The whole rate report once per month, over the rows loaded by its publication.
_PUBLISHED = [f"""
SELECT * FROM (WITH plate_activity AS (
  SELECT * FROM main.plate_activity WHERE loaded_at < TIMESTAMP '{year}-{month:02d}-01' + INTERVAL 1 MONTH + INTERVAL 3 DAY)
SELECT * FROM ({PLATE_ERROR_RATES_SQL})) WHERE test_month_year = '{month:02d}-{year}'""" for year in range(2021, 2025) for month in range(1, 13)]

RATE_RESTATEMENTS_SQL = f"""
WITH now AS ({PLATE_ERROR_RATES_SQL}), first AS ({' UNION ALL '.join(_PUBLISHED)})
SELECT now.test_month_year, now.error_type_id, now.instrument_model, now.supplier_site_name, now.country_code,
       first.plates_affected, first.plates, first.percentage, now.plates_affected, now.plates, now.percentage
FROM now LEFT JOIN first ON {' AND '.join(f'now.{c} IS NOT DISTINCT FROM first.{c}' for c in RATE_KEYS)}
WHERE now.test_month_year IS NOT NULL
"""
