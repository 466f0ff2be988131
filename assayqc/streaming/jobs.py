"""Streaming jobs over the plate and code-list logs.

The logs arrive as files in log order (any number per micro-batch). Every job
keeps its progress in a checkpoint folder, so it can be stopped and started
again without losing or repeating rows:

* row-wise jobs (the error detail) use the file sink, which commits each
  micro-batch exactly once;
* day-closing jobs (daily counts, alerts) count a day once when it closes and
  carry only the wells of open days on to the next micro-batch;
* jobs that keep a keyed table or a report (deduplication, quarantine,
  monthly rates, code-list report) apply each micro-batch with
  ``foreachBatch`` through the idempotent merges of
  :mod:`assayqc.plans.incremental`, named after the batch id, so a replayed
  batch changes nothing.

A stream may carry *clock ticks*: rows without a log position
(:func:`clock_tick`). They close all days up to their test day when no newer
rows arrive, and are never counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayqc.functions.columns import test_day, utc_midnight
from assayqc.operators.counting import count_wells
from assayqc.plans.incremental import append_code_list_errors, append_part, merge_new_rows, part_names
from assayqc.plans.plate import plate_error_detail
from assayqc.plans.quality import DEFAULT_LATENESS_DAYS
from assayqc.plans.rate_store import RateStore
from assayqc.schemas import PLATE_ACTIVITY

# Alert thresholds: at least this many error wells, and at least this share of the day's wells.
MIN_ALERT_ERRORS = 20
MIN_ALERT_SHARE_PERCENT = 25


def log_stream(spark: SparkSession, source: str, schema=PLATE_ACTIVITY, files_per_batch: int | None = None) -> DataFrame:
    """A streaming frame over the Parquet files arriving under ``source``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def clock_tick(spark: SparkSession, day: dt.date) -> DataFrame:
    """A plate-log row that only closes the days up to ``day``."""
    return spark.createDataFrame([(day.isoformat(),)], "test_date string").select(
        *[F.col("test_date") if f.name == "test_date" else F.lit(None).cast(f.dataType).alias(f.name)
          for f in PLATE_ACTIVITY.fields])


def closing_time(day: Column, lateness_days: int) -> Column:
    """The end of a test day plus the allowed lateness (UTC)."""
    return utc_midnight(F.date_add(day, 1 + lateness_days))


def _start(df: DataFrame, checkpoint: str, once: bool, **sink) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    for key, value in sink.items():
        writer = getattr(writer, key)(*value) if isinstance(value, tuple) else getattr(writer, key)(value)
    return writer.start()


# ---------------------------------------------------------------- row-wise: error detail

def plate_error_detail_stream(stream: DataFrame, instruments: DataFrame, test_types: DataFrame,
                              error_types: DataFrame, sites: DataFrame, sink: str, checkpoint: str,
                              once: bool = True) -> StreamingQuery:
    """Append the error detail of arriving rows to Parquet at ``sink`` (stream-static joins)."""
    detail = plate_error_detail(stream.where(F.col("log_seq").isNotNull()), instruments, test_types,
                                error_types, sites)
    return _start(detail, checkpoint, once, format="parquet", outputMode="append", option=("path", sink))


# ---------------------------------------------------------------- day-closing: counts and alerts

# Wells of days that are still open, kept from one micro-batch to the next.
OPEN_WELLS = "instrument_id string, test_day date, log_seq bigint, failed boolean"


def close_days(spark: SparkSession, batch: DataFrame, batch_id: int, target: str,
               lateness_days: int = DEFAULT_LATENESS_DAYS, kept: Column | None = None) -> None:
    """Count the on-time wells of each (instrument, test day) that closes with this micro-batch, once, into ``target``.

    The clock is the newest load time so far. A day closes when the clock passes its lateness, since later rows of it
    are late. Wells of other days wait in ``<target>/_open``, whose parts are named after their batch and clock; that
    is all the state there is. ``kept`` selects among the counted days.
    """
    waiting = f"{target.rstrip('/')}/_open"
    parts = part_names(spark, waiting)
    done, before = (int(x) for x in parts[-1].split("_")) if parts else (-1, 0)
    if batch_id <= done:
        return
    tick = closing_time(test_day(), lateness_days)
    seen = batch.agg(F.max(F.unix_micros(F.when(F.col("log_seq").isNull(), tick).otherwise(F.col("loaded_at"))))).first()[0]
    clock = max(before, seen or 0)

    closing = F.unix_micros(closing_time(F.col("test_day"), lateness_days))
    # a generator reads each test day once, however often it is compared
    wells = (batch.where(F.col("log_seq").isNotNull())
             .select("instrument_id", "log_seq", "loaded_at", "error_count", F.explode(F.array(test_day())).alias("test_day"))
             .where((closing > F.unix_micros("loaded_at")) & (closing > before))
             .select("instrument_id", "test_day", "log_seq", (F.col("error_count") > 0).alias("failed")))
    if parts:
        wells = wells.unionByName(spark.read.schema(OPEN_WELLS).parquet(f"{waiting}/part={parts[-1]}"))
    # dealt by day, so that each well is shuffled once and counted where it arrives
    counts = count_wells(wells.where(closing <= clock).repartition("instrument_id", "test_day"),
                         ["instrument_id", "test_day"], {"error_wells": F.col("failed")})
    append_part(spark, target, _batch_name(batch_id), counts if kept is None else counts.where(kept))
    append_part(spark, waiting, f"{_batch_name(batch_id)}_{clock:020d}", wells.where(closing > clock))


def daily_error_counts_stream(stream: DataFrame, target: str, checkpoint: str,
                              lateness_days: int = DEFAULT_LATENESS_DAYS, once: bool = True) -> StreamingQuery:
    """Wells and error wells per (instrument, test day) over on-time rows, as a part of ``target`` once a day closes."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        close_days(stream.sparkSession, batch, batch_id, target, lateness_days)
    return _start(stream, checkpoint, once, foreachBatch=apply)


def instrument_error_alerts_stream(stream: DataFrame, target: str, checkpoint: str,
                                   lateness_days: int = DEFAULT_LATENESS_DAYS, min_errors: int = MIN_ALERT_ERRORS,
                                   min_share_percent: int = MIN_ALERT_SHARE_PERCENT, once: bool = True) -> StreamingQuery:
    """One alert per closed instrument day with enough error wells, by count and by share."""
    alarming = ((F.col("error_wells") >= min_errors)
                & (F.col("error_wells") * 100 >= F.col("wells") * min_share_percent))

    def apply(batch: DataFrame, batch_id: int) -> None:
        close_days(stream.sparkSession, batch, batch_id, target, lateness_days, alarming)
    return _start(stream, checkpoint, once, foreachBatch=apply)


# ---------------------------------------------------------------- keyed tables and reports, per micro-batch

def _batch_name(batch_id: int) -> str:
    return f"{batch_id:012d}"


def activity_stream_dedup(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str,
                          once: bool = True) -> StreamingQuery:
    """Pass each log position on once into ``target``, however far apart its copies arrive."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_new_rows(spark, target, batch.where(F.col("log_seq").isNotNull()), _batch_name(batch_id))
    return _start(stream, checkpoint, once, foreachBatch=apply)


def split_late_rows(rows: DataFrame, lateness_days: int = DEFAULT_LATENESS_DAYS) -> tuple[DataFrame, DataFrame]:
    """(accepted rows unchanged, quarantine with reason 'undated' or 'late')."""
    rows = rows.where(F.col("log_seq").isNotNull())
    # Null for undated rows, so that one reading of the test day decides; a row without a load time is never late.
    in_time = F.coalesce("loaded_at", F.timestamp_seconds(F.lit(-62_135_596_800))) < closing_time(test_day(), lateness_days)
    accepted = rows.where(F.coalesce(in_time, F.lit(False)))
    quarantine = rows.where(~F.coalesce(in_time, F.lit(False))).select(
        "log_seq", "test_record_id", "instrument_id", "test_date", "loaded_at",
        F.when(test_day().isNull(), F.lit("undated")).otherwise(F.lit("late")).alias("reason"))
    return accepted, quarantine


def late_row_quarantine_stream(spark: SparkSession, stream: DataFrame, accepted_root: str, quarantine_root: str,
                               checkpoint: str, lateness_days: int = DEFAULT_LATENESS_DAYS,
                               once: bool = True) -> StreamingQuery:
    """Route on-time rows to ``accepted_root`` and late or undated rows to ``quarantine_root``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        accepted, quarantine = split_late_rows(batch, lateness_days)
        append_part(spark, accepted_root, _batch_name(batch_id), accepted)
        append_part(spark, quarantine_root, _batch_name(batch_id), quarantine)
    return _start(stream, checkpoint, once, foreachBatch=apply)


def plate_error_rates_stream(stream: DataFrame, store: RateStore, checkpoint: str,
                             once: bool = True) -> StreamingQuery:
    """Keep the store's rates equal to the monthly rates over all rows arrived so far."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        store.load(batch.where(F.col("log_seq").isNotNull()), _batch_name(batch_id))
    return _start(stream, checkpoint, once, foreachBatch=apply)


def code_list_errors_stream(spark: SparkSession, stream: DataFrame, target: str, instruments: DataFrame,
                            error_types: DataFrame, sites: DataFrame, checkpoint: str,
                            once: bool = True) -> StreamingQuery:
    """Append the code-list report rows of arriving tests, ids continuing across batches."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        append_code_list_errors(spark, target, batch, instruments, error_types, sites, batch_id)
    return _start(stream, checkpoint, once, foreachBatch=apply)



# ---------------------------------------------------------------- reference SQL of the final stream results

_DAY = ("CASE WHEN regexp_full_match(test_date, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})') "
        "THEN CAST(try_strptime(replace(replace(test_date, '-', ''), '/', ''), '%Y%m%d') AS DATE) END")

DAILY_ON_TIME_COUNTS_SQL = f"""
WITH r AS (SELECT *, {_DAY} AS d FROM plate_activity)
SELECT instrument_id, d AS test_day, CAST(count(DISTINCT log_seq) AS BIGINT) AS wells,
       CAST(count(DISTINCT CASE WHEN error_count > 0 THEN log_seq END) AS BIGINT) AS error_wells
FROM r WHERE d IS NOT NULL AND loaded_at < CAST(d + INTERVAL 4 DAY AS TIMESTAMP)
GROUP BY 1, 2
"""

INSTRUMENT_ERROR_ALERTS_SQL = f"""
SELECT * FROM ({DAILY_ON_TIME_COUNTS_SQL}) WHERE error_wells >= 20 AND error_wells * 100 >= wells * 25
"""

LATE_ROW_QUARANTINE_SQL = f"""
WITH r AS (SELECT *, {_DAY} AS d FROM plate_activity)
SELECT log_seq, test_record_id, instrument_id, test_date, loaded_at,
       CASE WHEN d IS NULL THEN 'undated' ELSE 'late' END AS reason
FROM r WHERE d IS NULL OR loaded_at >= CAST(d + INTERVAL 4 DAY AS TIMESTAMP)
"""
