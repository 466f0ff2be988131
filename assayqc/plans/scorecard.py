"""The monthly scorecard of each laboratory: how many of its plates and tests had errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayqc.functions.columns import decimal_number, month_start, plate_id, test_day, trimmed_codes
from assayqc.operators.joins import lookup_join
from assayqc.plans.code_list import MODEL_PATTERN, first_site_names
from assayqc.plans.sql_fragments import month_start_sql, plate_id_sql, test_day_sql
from assayqc.sources.tables import read_table


def site_month_scorecard(plates: DataFrame, tests: DataFrame, instruments: DataFrame, sites: DataFrame,
                         model_pattern: str = MODEL_PATTERN) -> DataFrame:
    """Plates and code-list tests per site id and month, those with errors, and both percentages.

    An instrument registered at several sites counts at each of them. Plates of unregistered instruments count for
    the missing site; tests only count if a registration whose model contains ``model_pattern`` has their number.
    Rows without a test day count nowhere. A percentage of no plates, or of no tests, is null.

    Both logs go through the same two aggregations. The first is keyed by the plate or test as well, so a large site
    is spread over all tasks, and repeated rows combine before the shuffle.
    """
    places = instruments.select("instrument_id", "supplier_site_id").distinct()
    numbered = (instruments.where(F.upper("instrument_model").contains(model_pattern))
                .select(decimal_number("instrument_id").alias("number"), "supplier_site_id").distinct())
    read = (lookup_join(plates.select("instrument_id", "test_record_id", "test_date", "error_count"), places,
                        "instrument_id")
            .select("supplier_site_id", month_start(test_day()).alias("month"), F.lit("plate").alias("kind"),
                    plate_id().alias("unit"), (F.col("error_count") > 0).alias("hit")))
    run = (tests.withColumn("number", decimal_number("instrument_id")).join(numbered, "number")
           .select("supplier_site_id", month_start(F.col("test_date")).alias("month"), F.lit("test").alias("kind"),
                   F.col("log_seq").cast("string").alias("unit"), (F.size(trimmed_codes()) > 0).alias("hit")))
    units = (read.unionByName(run).where(F.col("month").isNotNull())
             .groupBy("supplier_site_id", "month", "kind", "unit").agg(F.max(F.coalesce("hit", F.lit(False))).alias("hit")))

    def units_of(kind, condition=F.lit(True)):
        return F.count_if((F.col("kind") == kind) & F.col("unit").isNotNull() & condition)

    counts = units.groupBy("supplier_site_id", "month").agg(
        units_of("plate").alias("plates"), units_of("plate", F.col("hit")).alias("plates_with_errors"),
        units_of("test").alias("tests"), units_of("test", F.col("hit")).alias("tests_with_errors"))
    return lookup_join(counts, first_site_names(sites), "supplier_site_id").select(
        "supplier_site_id", "month", "supplier_site_name", "plates", "plates_with_errors",
        F.try_divide(F.col("plates_with_errors") * F.lit(100.0), "plates").alias("plate_error_percentage"),
        "tests", "tests_with_errors",
        F.try_divide(F.col("tests_with_errors") * F.lit(100.0), "tests").alias("test_error_percentage"))


def site_month_scorecard_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return site_month_scorecard(*(read_table(spark, folder, name)
                                  for name in ("plate_activity", "list_activity", "instrument_master", "site")))


SITE_MONTH_SCORECARD_SQL = f"""
WITH p AS (
  SELECT m.supplier_site_id AS site_id, {month_start_sql(test_day_sql('p.test_date'))} AS month,
         count(DISTINCT {plate_id_sql('test_record_id')}) AS n,
         count(DISTINCT CASE WHEN error_count > 0 THEN {plate_id_sql('test_record_id')} END) AS bad
  FROM plate_activity p LEFT JOIN instrument_master m USING (instrument_id) GROUP BY 1, 2),
t AS (
  SELECT m.supplier_site_id AS site_id, {month_start_sql('l.test_date')} AS month, count(DISTINCT log_seq) AS n,
         count(DISTINCT CASE WHEN regexp_matches(error_code_list, '[^, ]') THEN log_seq END) AS bad
  FROM list_activity l JOIN instrument_master m
    ON try_cast(l.instrument_id AS DOUBLE) = try_cast(m.instrument_id AS DOUBLE) AND m.instrument_model LIKE '%00%'
  GROUP BY 1, 2),
k AS (SELECT site_id, month FROM p UNION SELECT site_id, month FROM t),
s AS (SELECT supplier_site_id, supplier_site_name, row_number() OVER (PARTITION BY supplier_site_id ORDER BY pos) AS rank
      FROM (SELECT *, row_number() OVER () AS pos FROM site))
SELECT k.site_id AS supplier_site_id, k.month, s.supplier_site_name,
       coalesce(p.n, 0) AS plates, coalesce(p.bad, 0) AS plates_with_errors, p.bad * 100.0 / p.n AS plate_error_percentage,
       coalesce(t.n, 0) AS tests, coalesce(t.bad, 0) AS tests_with_errors, t.bad * 100.0 / t.n AS test_error_percentage
FROM k
LEFT JOIN p ON p.site_id IS NOT DISTINCT FROM k.site_id AND p.month = k.month
LEFT JOIN t ON t.site_id IS NOT DISTINCT FROM k.site_id AND t.month = k.month
LEFT JOIN s ON s.supplier_site_id = k.site_id AND s.rank = 1
WHERE k.month IS NOT NULL
"""
