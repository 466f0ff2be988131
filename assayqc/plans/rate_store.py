"""Monthly plate error rates kept current as rows are loaded, corrected and withdrawn.

The store keeps four tables below its folder, each made of parts that are committed once and never changed:

* ``rows``    - the log as loaded;
* ``changes`` - numbered deliveries of corrected and withdrawn rows. Of all changes to a log position, the one of
  the highest delivery holds, in whatever order they arrive;
* ``plates``  - what each touched plate adds to the report, before and after;
* ``counts``  - for every month that changed, its plates and the plates of each of its groups.

A load reads its own rows and what is known of their plates; a correction also reads the rows of the plates that it
touches. The difference between before and after is added to the counts, so nothing else is counted again. Every
table is derived from those above it: after a stop, the next call finishes what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from assayqc.functions.columns import month_label, plate_id, test_day
from assayqc.plans.incremental import append_part, part_names, read_parts
from assayqc.plans.plate import RATE_KEYS, attach_site_names, enrich_instruments
from assayqc.schemas import PLATE_ACTIVITY, require_columns

ROWS = PLATE_ACTIVITY
CHANGES = StructType([*PLATE_ACTIVITY.fields]).add("withdrawn", "boolean").add("delivery", LongType())

_GROUP = "struct<{}>".format(", ".join(f"{c}: string" for c in RATE_KEYS))
_SHARE = f"struct<first: struct<log_seq: bigint, month: string>, hits: array<{_GROUP}>>"
PLATES = f"plate_id string, before {_SHARE}, after {_SHARE}, step int"

# One row per group with its plates, and one per month (``whole_month``) with all plates that start in it.
COUNT_KEYS = [*RATE_KEYS, "whole_month"]
COUNTS = ", ".join(f"{c} string" for c in RATE_KEYS) + ", whole_month boolean, n bigint, step int"


class RateStore:
    """The rates over a log that changes; ``instruments`` and ``sites`` are taken as fixed."""

    def __init__(self, spark: SparkSession, root: str, instruments: DataFrame, sites: DataFrame):
        self.spark, self.root = spark, root.rstrip("/")
        self.instruments, self.sites = instruments, sites

    # ------------------------------------------------------------ input

    def load(self, rows: DataFrame, name: str) -> None:
        """Add rows of the log. A load of a known name is not applied again; rows found before change nothing."""
        require_columns(rows, "plate_activity", ROWS.fieldNames())
        self._receive("rows", f"load-{name}", rows.select(ROWS.fieldNames()))

    def correct(self, changes: DataFrame, delivery: int) -> None:
        """Apply a numbered delivery: whole rows in their new form, or ``withdrawn``, for log positions loaded or to come.

        A change holds for every copy of its row. Applying a delivery again changes nothing.
        """
        require_columns(changes, "changes", [*ROWS.fieldNames(), "withdrawn"])
        self._receive("changes", f"delivery-{delivery}", changes.select(
            *ROWS.fieldNames(), "withdrawn", F.lit(delivery).cast("long").alias("delivery")))

    def _received(self) -> dict[str, str]:
        """Parts of loads and deliveries in the order of arrival, with the table that holds them."""
        return dict(sorted((part, table) for table in ("rows", "changes") for part in part_names(self.spark, f"{self.root}/{table}")))

    def _receive(self, table: str, name: str, rows: DataFrame) -> None:
        known = self._received()
        if not any(part.split("-", 1)[1] == name for part in known):
            append_part(self.spark, f"{self.root}/{table}", f"{len(known) + 1:08d}-{name}", rows)
        self._finish()

    def _finish(self) -> None:
        counted, listed = (set(part_names(self.spark, f"{self.root}/{table}")) for table in ("counts", "plates"))
        for part, table in self._received().items():
            if part not in counted:
                step = int(part.split("-")[0])
                if part not in listed:
                    append_part(self.spark, f"{self.root}/plates", part, self._touched_plates(table, part, step))
                append_part(self.spark, f"{self.root}/counts", part, self._new_counts(part, step))

    def _read(self, table: str, schema: StructType | str) -> DataFrame:
        return read_parts(self.spark, f"{self.root}/{table}", schema)

    # ------------------------------------------------------------ the log as it stands

    def _corrected(self, rows: DataFrame) -> DataFrame:
        """Rows of the log with the latest change of each applied, withdrawn ones left out."""
        if not part_names(self.spark, f"{self.root}/changes"):
            return rows
        latest = self._read("changes", CHANGES).groupBy(F.col("log_seq").alias("changed")).agg(
            F.max_by(F.struct(*ROWS.fieldNames(), "withdrawn"), "delivery").alias("new"))
        return (rows.join(latest, F.col("log_seq") == F.col("changed"), "left")
                .where(~F.coalesce("new.withdrawn", F.lit(False)))
                .select(*[F.when(F.col("changed").isNull(), F.col(c)).otherwise(F.col("new")[c]).alias(c)
                          for c in ROWS.fieldNames()]))

    def log(self) -> DataFrame:
        """The plate log with all changes applied, repeated rows kept."""
        return self._corrected(self._read("rows", ROWS))

    # ------------------------------------------------------------ what plates add to the report

    def _shares(self, rows: DataFrame) -> DataFrame:
        """(plate_id, share): the first row of each plate, and the groups of the report that it is counted in."""
        hit = F.coalesce(F.col("error_count") > 0, F.lit(False))
        # A plate's wells differ in little but their errors, so few rows are left to shuffle, look up and collect.
        kinds = (rows.select(plate_id().alias("plate_id"), test_day().alias("day"), hit.alias("hit"), "log_seq",
                             *[F.when(hit, F.col(c)).alias(c) for c in ("instrument_id", "country_code", "error_type_id")])
                 .groupBy("plate_id", "day", "hit", "instrument_id", "country_code", "error_type_id")
                 .agg(F.min("log_seq").alias("log_seq")))
        kinds = attach_site_names(enrich_instruments(kinds, self.instruments), self.sites).withColumn(
            "test_month_year", month_label(F.col("day")))
        return kinds.groupBy("plate_id").agg(F.struct(
            F.min(F.struct("log_seq", F.col("test_month_year").alias("month"))).alias("first"),
            F.array_sort(F.collect_set(F.when(F.col("hit"), F.struct(*RATE_KEYS)))).alias("hits")).cast(_SHARE).alias("share"))

    def _touched_plates(self, table: str, part: str, step: int) -> DataFrame:
        """Every plate that a load or delivery changes, before and after."""
        if table == "rows":
            rows = self.spark.read.schema(ROWS).parquet(f"{self.root}/rows/part={part}")
            found, known = self._shares(self._corrected(rows)), self._read("plates", PLATES)
        else:
            keys = self.spark.read.schema(CHANGES).parquet(f"{self.root}/changes/part={part}").select("log_seq").distinct()
            plates = (self._read("rows", ROWS).select("log_seq", "test_record_id")
                      .unionByName(self._read("changes", CHANGES).select("log_seq", "test_record_id"))
                      .join(keys, "log_seq", "left_semi").select(plate_id().alias("plate_id")).distinct())
            log = self.log().withColumn("of_plate", plate_id())
            found = self._shares(log.join(plates, F.col("of_plate") == F.col("plate_id"), "left_semi").drop("of_plate"))
            known = self._read("plates", PLATES).join(plates, "plate_id", "left_semi")
        known = known.groupBy("plate_id").agg(F.max_by("after", "step").alias("before"))
        # a load leaves other plates as they are, a correction may take all rows of a plate away
        both = known.join(found, "plate_id", "right" if table == "rows" else "full")
        if table == "rows":  # plates keep what earlier loads found
            after = F.when(F.col("before").isNull(), F.col("share")).otherwise(F.struct(
                F.least("before.first", "share.first").alias("first"),
                F.array_sort(F.array_union("before.hits", "share.hits")).alias("hits")))
        else:
            after = F.col("share")
        return (both.select("plate_id", "before", after.alias("after"), F.lit(step).alias("step"))
                .where(~F.col("before").eqNullSafe(F.col("after"))))

    # ------------------------------------------------------------ counts

    def _latest_counts(self) -> DataFrame:
        """The counts of each month as last written."""
        counts = self._read("counts", COUNTS)
        last = counts.groupBy(F.col("test_month_year").alias("month")).agg(F.max("step").alias("last"))
        return counts.join(last, F.col("test_month_year").eqNullSafe(F.col("month")) & (F.col("step") == F.col("last")),
                           "left_semi").drop("step")

    def _new_counts(self, part: str, step: int) -> DataFrame:
        """All counts of the months that a load or delivery changes. A month keeps a row of its own when it is empty."""
        plates = self.spark.read.schema(PLATES).parquet(f"{self.root}/plates/part={part}")
        sides = plates.select(F.explode(F.array(F.struct(F.lit(-1).alias("n"), F.col("before").alias("share")),
                                                F.struct(F.lit(1).alias("n"), F.col("after").alias("share")))).alias("s")
                              ).select("s.*").where("share is not null")
        missing = [F.lit(None).cast("string").alias(c) for c in RATE_KEYS[1:]]
        difference = (sides.select("n", F.explode("share.hits").alias("g")).select("g.*", F.lit(False).alias("whole_month"), "n")
                      .unionByName(sides.select(F.col("share.first.month").alias("test_month_year"), *missing,
                                                F.lit(True).alias("whole_month"), "n"))
                      .groupBy(*COUNT_KEYS).agg(F.sum("n").alias("n")).where("n <> 0"))
        months = difference.select("test_month_year").distinct()
        kept = self._latest_counts().alias("c").join(
            months.alias("m"), F.col("c.test_month_year").eqNullSafe(F.col("m.test_month_year")), "left_semi")
        return (kept.unionByName(difference)
                .unionByName(months.select("test_month_year", *missing, F.lit(True).alias("whole_month"), F.lit(0).alias("n")))
                .groupBy(*COUNT_KEYS).agg(F.sum("n").alias("n")).where("n <> 0 or whole_month")
                .withColumn("step", F.lit(step)))

    def rates(self) -> DataFrame:
        """The monthly plate error rates over the log as it stands, as :func:`assayqc.plans.plate.plate_error_rates`."""
        counts = self._latest_counts()
        months = counts.where("whole_month").select(F.col("test_month_year").alias("month"),
                                                    F.nullif("n", F.lit(0)).alias("plates"))
        return (counts.where("not whole_month").join(months, F.col("test_month_year").eqNullSafe(F.col("month")), "left")
                .select(*RATE_KEYS, F.col("n").alias("plates_affected"), "plates",
                        F.try_divide(F.col("n") * F.lit(100.0), F.col("plates")).alias("percentage")))
