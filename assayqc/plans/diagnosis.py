"""Why error rates differ: between sites, from month to month, before and after a day, and after an earlier code.

Each report first brings the log down to one row per instrument and day, month or assay, in aggregations that a busy
instrument cannot slow down (:func:`assayqc.operators.counting.count_wells`); all later steps work on those few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayqc.functions.columns import month_start, normalize_model, test_day
from assayqc.operators.counting import count_wells
from assayqc.operators.joins import lookup_join
from assayqc.plans.code_list import first_site_names
from assayqc.plans.incremental import INSTRUMENT_MASTER_UPSERT_SQL
from assayqc.plans.sql_fragments import model_sql, month_start_sql, test_day_sql
from assayqc.sources.tables import STORED_POS, read_table

HORIZON_DAYS = 7


def has_error() -> Column:
    return F.col("error_count") > 0


def current_registrations(instruments: DataFrame) -> DataFrame:
    """Site and model of each instrument's latest registration; of several with one time, the last in stored order."""
    latest = F.max_by(F.struct("supplier_site_id", normalize_model().alias("instrument_model")),
                      F.struct("updated_at", STORED_POS))
    return instruments.groupBy("instrument_id").agg(latest.alias("as")).select("instrument_id", "as.*")


# ---------------------------------------------------------------- sites

def site_adjusted_error_ratio(activity: DataFrame, instruments: DataFrame, sites: DataFrame) -> DataFrame:
    """Error wells of each site against the number expected from its instrument models and assays.

    Expected are as many as if each of the site's wells had failed at the rate of all wells of its model and assay.
    Wells of unregistered instruments belong to the missing site. Without expected errors there is no ratio.
    """
    wells = count_wells(activity, ["instrument_id", "test_type_id"], {"error_wells": has_error()})
    mix = (lookup_join(wells, current_registrations(instruments), "instrument_id")
           .groupBy("supplier_site_id", "instrument_model", "test_type_id")
           .agg(F.sum("wells").alias("wells"), F.sum("error_wells").alias("error_wells")))
    alike = Window.partitionBy("instrument_model", "test_type_id")
    rate = F.sum("error_wells").over(alike) / F.sum("wells").over(alike)
    totals = (mix.withColumn("expected", F.col("wells") * rate).groupBy("supplier_site_id")
              .agg(F.sum("wells").alias("wells"), F.sum("error_wells").alias("error_wells"),
                   F.sum("expected").alias("expected_error_wells")))
    return lookup_join(totals, first_site_names(sites), "supplier_site_id").select(
        "supplier_site_id", "supplier_site_name", "wells", "error_wells", "expected_error_wells",
        F.try_divide("error_wells", "expected_error_wells").alias("error_ratio"))


# ---------------------------------------------------------------- months

def rate_change_drivers(activity: DataFrame, instruments: DataFrame) -> DataFrame:
    """What each site added to the change of the overall error percentage since the month before.

    ``rate_effect`` is due to the site's own rate, ``mix_effect`` to its share of the wells; a month's effects add up
    to the overall change. A site without wells in one of the months is taken to have kept its rate. Months whose
    predecessor has no wells are left out, and so are wells without a test day.
    """
    dated = activity.select("log_seq", "instrument_id", "error_count", month_start(test_day()).alias("month"))
    wells = count_wells(dated.where("month is not null"), ["instrument_id", "month"], {"errors": has_error()})
    monthly = (lookup_join(wells, current_registrations(instruments), "instrument_id")
               .groupBy("month", "supplier_site_id").agg(F.sum("wells").alias("wells"), F.sum("errors").alias("errors")))
    counts = ["wells", "errors", "wells0", "errors0"]
    # each month's counts stand beside those of the next
    earlier = monthly.select(F.add_months("month", 1).alias("month"), "supplier_site_id", F.col("wells").alias("wells0"),
                             F.col("errors").alias("errors0"))
    pairs = (monthly.unionByName(earlier, allowMissingColumns=True).groupBy("month", "supplier_site_id")
             .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]))
    month = Window.partitionBy("month")
    pairs = pairs.select("*", *[F.sum(c).over(month).alias(f"all_{c}") for c in counts]).where("all_wells > 0 and all_wells0 > 0")

    def percentage(errors: str, wells: str) -> Column:
        return F.try_divide(F.col(errors) * F.lit(100.0), F.col(wells))

    own, own0 = percentage("errors", "wells"), percentage("errors0", "wells0")
    rate, rate0 = F.coalesce(own, own0), F.coalesce(own0, own)
    share, share0 = F.col("wells") / F.col("all_wells"), F.col("wells0") / F.col("all_wells0")
    overall = (percentage("all_errors", "all_wells") + percentage("all_errors0", "all_wells0")) / 2
    return pairs.select(
        "month", "supplier_site_id", "wells", F.col("wells0").alias("previous_wells"),
        F.round((share + share0) / 2 * (rate - rate0), 9).alias("rate_effect"),
        F.round((share - share0) * ((rate + rate0) / 2 - overall), 9).alias("mix_effect"))


# ---------------------------------------------------------------- days

def instrument_error_shift(activity: DataFrame) -> DataFrame:
    """The day that best divides each instrument's wells into two runs with different shares of error wells.

    That is the day before which the number of error wells is furthest from what the instrument's overall share gives;
    the earliest, if several are. ``strength`` does not depend on the unit of counting: it is the distance over the
    square root of wells * error wells * other wells. Instruments whose share never moves have no row.
    """
    dated = activity.select("log_seq", "instrument_id", "error_count", test_day().alias("day")).where("day is not null")
    days = count_wells(dated, ["instrument_id", "day"], {"errors": has_error()})
    whole = Window.partitionBy("instrument_id")
    before = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("instrument_id", "day", F.sum("wells").over(whole).alias("n"), F.sum("errors").over(whole).alias("e"),
                       F.coalesce(F.sum("wells").over(before), F.lit(0)).alias("n1"),
                       F.coalesce(F.sum("errors").over(before), F.lit(0)).alias("e1"))
    n, e, n1, e1 = (F.col(c).cast("decimal(18,0)") for c in ("n", "e", "n1", "e1"))  # products exceed 64 bits
    best = days.withColumn("shift", F.abs(e1 * n - e * n1)).groupBy("instrument_id").agg(
        F.max(F.struct("shift", (-F.unix_date("day")).alias("early"), "day", "n", "e", "n1", "e1")).alias("best"))
    spread = F.sqrt(F.col("n").cast("double") * F.col("e") * (F.col("n") - F.col("e")))
    return best.select("instrument_id", "best.*").where("shift > 0").select(
        "instrument_id", F.col("day").alias("changed_on"), F.col("n1").alias("wells_before"),
        F.col("e1").alias("error_wells_before"), (F.col("n") - F.col("n1")).alias("wells_after"),
        (F.col("e") - F.col("e1")).alias("error_wells_after"), (F.col("shift").cast("double") / spread).alias("strength"))


# ---------------------------------------------------------------- codes

def error_code_precursors(activity: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """How often one error code is followed by another on the same instrument within ``horizon`` days.

    Counted are days of instruments, not wells. ``lift`` compares the share of a code's days that the other code
    follows with the share of all days that it follows: above 1, the first code announces the second. Rows without a
    test day are left out.

    An instrument's day becomes one row with its codes, so a window over the next days holds few rows. The pair counts
    and the totals they are compared with come from one aggregation, in which a missing code stands for any.
    """
    days = (activity.select("instrument_id", test_day().alias("day"), "error_type_id").where("day is not null")
            .groupBy("instrument_id", "day").agg(F.collect_set("error_type_id").alias("codes")))
    ahead = Window.partitionBy("instrument_id").orderBy(F.unix_date("day")).rangeBetween(1, horizon)
    following = days.select("codes", F.array_distinct(F.flatten(F.collect_list("codes").over(ahead))).alias("next"))
    or_any = F.array(F.lit(None).cast("string"))
    counts = (following.select(F.explode(F.concat("codes", or_any)).alias("code"), "next")
              .select("code", F.explode(F.concat("next", or_any)).alias("next")).groupBy("code", "next").count())
    of_code = F.max(F.when(F.col("next").isNull(), F.col("count"))).over(Window.partitionBy("code"))
    # days that each code follows, whatever came before it; without a next code, all days
    of_next = counts.where("code is null").select(F.col("next").alias("then"), F.col("count").alias("next_days"))
    all_days = of_next.where("then is null").select("next_days").scalar()
    pairs = counts.withColumn("code_days", of_code).where("code <> next")
    share = F.col("count") * F.lit(100.0) / F.col("code_days")
    return pairs.join(of_next, F.col("next") == F.col("then")).select(
        F.col("code").alias("error_type_id"), F.col("next").alias("next_error_type_id"), "code_days",
        F.col("count").alias("followed_days"), share.alias("follow_percentage"),
        (share / (F.col("next_days") * F.lit(100.0) / all_days)).alias("lift"))


# ---------------------------------------------------------------- folder entry points

def site_adjusted_error_ratio_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return site_adjusted_error_ratio(*(read_table(spark, folder, t) for t in ("plate_activity", "instrument_master", "site")))


def rate_change_drivers_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return rate_change_drivers(*(read_table(spark, folder, t) for t in ("plate_activity", "instrument_master")))


def instrument_error_shift_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return instrument_error_shift(read_table(spark, folder, "plate_activity"))


def error_code_precursors_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return error_code_precursors(read_table(spark, folder, "plate_activity"))


# ---------------------------------------------------------------- reference SQL

_WELLS = f"""
r AS ({INSTRUMENT_MASTER_UPSERT_SQL}),
w AS (SELECT DISTINCT log_seq, p.instrument_id, test_type_id, {test_day_sql('test_date')} AS day, supplier_site_id AS site_id,
             {model_sql('instrument_model')} AS model, CASE WHEN error_count > 0 THEN 1 ELSE 0 END AS bad
      FROM plate_activity p LEFT JOIN r ON r.instrument_id = p.instrument_id)"""

SITE_ADJUSTED_ERROR_RATIO_SQL = f"""
WITH {_WELLS},
x AS (SELECT *, avg(bad) OVER (PARTITION BY model, test_type_id) AS rate FROM w),
s AS (SELECT supplier_site_id, supplier_site_name, row_number() OVER (PARTITION BY supplier_site_id ORDER BY pos) AS rank
      FROM (SELECT *, row_number() OVER () AS pos FROM site))
SELECT site_id, any_value(supplier_site_name), count(*), sum(bad), sum(rate), CASE WHEN sum(rate) > 0 THEN sum(bad) / sum(rate) END
FROM x LEFT JOIN s ON s.supplier_site_id = site_id AND s.rank = 1 GROUP BY site_id
"""

RATE_CHANGE_DRIVERS_SQL = f"""
WITH {_WELLS},
m AS (SELECT {month_start_sql('day')} AS month, site_id, count(*) AS n, 100.0 * avg(bad) AS rate FROM w WHERE day IS NOT NULL GROUP BY 1, 2),
t AS (SELECT {month_start_sql('day')} AS month, count(*) AS n, 100.0 * avg(bad) AS rate FROM w WHERE day IS NOT NULL GROUP BY 1),
k AS (SELECT DISTINCT a.month, b.month AS before, a.n, b.n AS n0, (a.rate + b.rate) / 2 AS overall, m.site_id
      FROM t a JOIN t b ON a.month = b.month + INTERVAL 1 MONTH JOIN m ON m.month IN (a.month, b.month)),
v AS (SELECT k.month, k.site_id, overall, coalesce(a.n, 0) AS wells, coalesce(b.n, 0) AS wells0, coalesce(a.n, 0) / k.n AS share,
             coalesce(b.n, 0) / k.n0 AS share0, coalesce(a.rate, b.rate) AS rate, coalesce(b.rate, a.rate) AS rate0
      FROM k LEFT JOIN m a ON a.month = k.month AND a.site_id IS NOT DISTINCT FROM k.site_id
      LEFT JOIN m b ON b.month = k.before AND b.site_id IS NOT DISTINCT FROM k.site_id)
SELECT month, site_id, wells, wells0, round((share + share0) / 2 * (rate - rate0), 9),
       round((share - share0) * ((rate + rate0) / 2 - overall), 9) FROM v
"""

INSTRUMENT_ERROR_SHIFT_SQL = f"""
WITH {_WELLS},
t AS (SELECT instrument_id, count(*) AS n, sum(bad) AS e FROM w WHERE day IS NOT NULL GROUP BY 1),
d AS (SELECT DISTINCT instrument_id, day FROM w WHERE day IS NOT NULL),
b AS (SELECT d.instrument_id, d.day, count(*) AS n1, sum(bad) AS e1 FROM d JOIN w ON w.instrument_id = d.instrument_id AND w.day < d.day
      GROUP BY 1, 2)
SELECT instrument_id, day, n1, e1, n - n1, e - e1, abs(e1 * n - e * n1) / sqrt(n * e * (n - e))
FROM b JOIN t USING (instrument_id) WHERE e1 * n <> e * n1
QUALIFY row_number() OVER (PARTITION BY instrument_id ORDER BY abs(e1 * n - e * n1) DESC, day) = 1
"""

ERROR_CODE_PRECURSORS_SQL = f"""
WITH c AS (SELECT DISTINCT instrument_id, {test_day_sql('test_date')} AS day, error_type_id AS code FROM plate_activity),
d AS (SELECT DISTINCT instrument_id, day FROM c WHERE day IS NOT NULL),
f AS (SELECT DISTINCT d.instrument_id, d.day, c.code AS next FROM d JOIN c
      ON c.instrument_id = d.instrument_id AND c.day > d.day AND c.day <= d.day + 7 WHERE c.code IS NOT NULL),
a AS (SELECT code, count(*) AS days FROM c WHERE day IS NOT NULL GROUP BY 1),
b AS (SELECT next, count(*) * 100.0 / (SELECT count(*) FROM d) AS base FROM f GROUP BY 1),
p AS (SELECT code, next, count(*) AS n FROM c JOIN f USING (instrument_id, day) WHERE code <> next GROUP BY 1, 2)
SELECT code, next, days, n, n * 100.0 / days, n * 100.0 / days / base FROM p JOIN a USING (code) JOIN b USING (next)
"""
