"""Incremental maintenance of tables and reports as new log rows arrive.

Targets are folders of Parquet parts, ``<target>/part=<name>``, each part
written to staging and renamed into place in one step, with the name of the
batch recorded inside it. Applying a batch whose part is already in place
does nothing, and every merge is a set operation (insert keys not yet
present), so re-applying a delivery, re-running a stopped merge or
re-processing a micro-batch leaves the target as it was.

* ``merge_new_rows`` - insert rows whose key is not yet in the target.
* ``upsert_latest`` - keep one row per key, the latest by a timestamp.
* ``append_code_list_errors`` - expand new code-list tests, ids continuing.

The monthly rates have a store of their own, :mod:`assayqc.plans.rate_store`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayqc.plans.code_list import code_list_errors, matched_tests
from assayqc.sources import fs
from assayqc.sources.publish import published_by, write_atomically

PART = "part="


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def part_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the committed parts of a target, in name order."""
    return [n[len(PART):] for n in fs.list_names(spark, root) if n.startswith(PART)]


def read_parts(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame:
    """All committed parts of a target (an empty frame of ``schema`` if none)."""
    names = part_names(spark, root)
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/{PART}{n}" for n in names])


def append_part(spark: SparkSession, root: str, name: str, df: DataFrame) -> bool:
    """Commit ``df`` as part ``name`` of ``root``; False if that part is already committed."""
    final = f"{root.rstrip('/')}/{PART}{name}"
    if published_by(spark, final) == name:
        return False
    return write_atomically(spark, df, final, token=name, writer=write_parquet)


# ---------------------------------------------------------------- keyed inserts

def merge_new_rows(spark: SparkSession, target: str, rows: DataFrame, batch: str, key: str = "log_seq") -> bool:
    """Insert the rows of ``rows`` whose ``key`` is not yet in ``target``, once per key.

    Repeated rows within the batch collapse to one; keys already present are
    ignored. Only the key column of the target is read, and rows of the
    batch are matched against it by a join Spark plans by size. They are dealt
    by key first, so that no task sorts all that it reads.
    """
    existing = read_parts(spark, target, rows.schema).select(key)
    new = rows.repartition(key).dropDuplicates([key]).join(existing, key, "left_anti")
    return append_part(spark, target, batch, new)


def upsert_latest(spark: SparkSession, target: str, rows: DataFrame, batch: str, key: str = "instrument_id",
                  version: str = "updated_at", order: str = "stored_pos") -> DataFrame:
    """Merge ``rows`` into a table keyed by ``key``: per key the row with the greatest ``version`` wins.

    A null version is older than any time; on ties the row later in
    (batch, ``order``) order wins, so the current copy of a key is replaced
    by an equal incoming one. The whole current table is rewritten as a new
    part (a keyed reference table is small) and returned.
    """
    cols = [c for c in rows.columns if c != order]
    schema = T.StructType([f for f in rows.schema.fields if f.name in cols])
    names = part_names(spark, target)
    if names and names[-1].endswith(f"-{batch}"):
        return spark.read.schema(schema).parquet(f"{target}/{PART}{names[-1]}")
    current = (spark.read.schema(schema).parquet(f"{target}/{PART}{names[-1]}") if names
               else spark.createDataFrame([], schema))
    current = current.select(*cols, F.lit(0).alias("__batch"), F.lit(None).cast("long").alias("__pos"))
    incoming = rows.select(*cols, F.lit(1).alias("__batch"),
                           F.row_number().over(Window.orderBy(order)).cast("long").alias("__pos"))
    w = Window.partitionBy(key).orderBy(F.col(version).desc_nulls_last(), F.col("__batch").desc(),
                                        F.col("__pos").desc_nulls_last())
    latest = (current.unionByName(incoming).withColumn("__rn", F.row_number().over(w))
              .where("__rn = 1").select(*cols))
    name = f"{len(names) + 1:06d}-{batch}"
    append_part(spark, target, name, latest)
    return spark.read.schema(schema).parquet(f"{target}/{PART}{name}")


# ---------------------------------------------------------------- code-list report, continued

def _progress(names: list[str]) -> tuple[int, int]:
    """(latest batch, highest id) reported so far, from the part names."""
    if not names:
        return -1, 0
    last = max(names, key=lambda n: tuple(int(x) for x in n.split("_")))
    batch, ident = last.split("_")
    return int(batch), int(ident)


def append_code_list_errors(spark: SparkSession, target: str, tests: DataFrame, instruments: DataFrame,
                            error_types: DataFrame, sites: DataFrame, batch: int) -> int:
    """Expand the tests of a batch and append them, ids continuing.

    Batches arrive in log order and are numbered upwards; copies of one log
    position may lie on both sides of a cut. A batch up to the last reported
    one is skipped, so applying it twice changes nothing. Each part is named
    after its batch and last id, which is all the state there is. Returns the
    number of ids given.
    """
    target = target.rstrip("/")
    done, last_id = _progress(part_names(spark, target))
    if batch <= done or tests.isEmpty():
        return 0
    ids = int(matched_tests(tests, instruments).agg(F.sum("ids")).first()[0] or 0)
    report = code_list_errors(tests, instruments, error_types, sites, first_id=last_id + 1)
    append_part(spark, target, f"{batch:020d}_{last_id + ids:020d}", report)
    return ids


# ---------------------------------------------------------------- folder entry point and reference SQL

def instrument_master_upsert_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The current instrument table after upserting every registration row into a fresh keyed table."""
    from assayqc.session import fresh_work_dir
    from assayqc.sources.tables import read_table

    target = fresh_work_dir(spark, "instrument-master")
    return upsert_latest(spark, target, read_table(spark, folder, "instrument_master"), "registrations")


INSTRUMENT_MASTER_UPSERT_SQL = """
WITH m AS (SELECT row_number() OVER () AS pos, * FROM instrument_master)
SELECT instrument_id, instrument_model, supplier_site_id, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY updated_at DESC NULLS LAST, pos DESC) AS rn
  FROM m) WHERE rn = 1
"""
