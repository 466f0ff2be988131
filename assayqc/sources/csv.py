"""CSV tables in and out, bound by header name.

Reading: every field is read as text (so codes like ``0021`` and ``6282.30``
keep their form), fields are trimmed, ``NA`` and empty fields are missing,
columns are bound by each file's own header (files of one table may order
their columns differently or carry extra ones), and values are then cast to
the table's declared types. A value that does not convert becomes null and
its row is reported, with the column, in a quarantine frame.

Files are read in ranges, so a large one is shared by many tasks, line breaks
inside quoted fields included (:mod:`assayqc.sources.csv_ranges`). Only where
ranges cannot be read, as in compressed files, one task reads a whole file.

Writing: a header row, missing values as ``NA``, empty text as ``""``,
leading and trailing blanks kept.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayqc.schemas import REQUIRED_COLUMNS, TABLE_SCHEMAS, MissingColumnError
from assayqc.sources import fs
from assayqc.sources.csv_ranges import RANGE_BYTES, read_fields

# nullValue "NA": a quoted empty field stays empty text, while NA and an unquoted empty field are missing
# (with the default empty nullValue Spark would read "" as missing too).
READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "mode": "PERMISSIVE",
                "inferSchema": "false", "nullValue": "NA"}
WRITE_OPTIONS = {"header": "true", "escape": '"', "nullValue": "NA", "emptyValue": '""',
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
MISSING_MARKERS = ("NA",)
COMPRESSED = (".gz", ".bz2", ".zst", ".lz4", ".snappy", ".deflate")


def table_location(spark: SparkSession, folder: str, name: str) -> str:
    """``<folder>/<name>.csv`` (a file or folder), else the folder ``<folder>/<name>``."""
    base = folder.rstrip("/")
    for candidate in (f"{base}/{name}.csv", f"{base}/{name}"):
        if fs.exists(spark, candidate):
            return candidate
    raise FileNotFoundError(f"no CSV table {name!r} in {folder}")


HEADER_READ_BYTES = 1 << 16


def _ranges_readable(files: list[str]) -> bool:
    """Whether Arrow knows the store of the files (some, such as viewfs, only Spark does) and none is compressed."""
    try:
        arrow_fs.FileSystem.from_uri(files[0])
    except (pa.ArrowInvalid, OSError):
        return False
    return not any(f.endswith(COMPRESSED) for f in files)


def _first_lines(batches):
    """First line and size of each file, read through Arrow's filesystem (a few kilobytes per file)."""
    for batch in batches:
        heads, sizes = [], []
        for uri in batch.column(0).to_pylist():
            store, path = arrow_fs.FileSystem.from_uri(uri)
            data = b""
            with store.open_input_stream(path, compression=None) as stream:
                while b"\n" not in data and (chunk := stream.read(HEADER_READ_BYTES)):
                    data += chunk
            heads.append(data.split(b"\n", 1)[0].rstrip(b"\r").decode("utf-8-sig"))
            sizes.append(store.get_file_info(path).size)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(heads), pa.array(sizes, pa.int64())],
                                         names=["file", "header", "size"])


def file_headers(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, bool]:
    """(file, header, size) of the CSV files under ``paths``, and whether they can be read in ranges.

    Files are listed from Spark's file index (no data read). Where ranges
    cannot be read, Spark scans for each file's first line and sizes are 0.
    """
    files = spark.read.text(paths).inputFiles()
    if not files:
        raise FileNotFoundError(f"no CSV files under {', '.join(paths)}")
    if _ranges_readable(files):
        names = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 256))
        return names.mapInArrow(_first_lines, "file string, header string, size long"), True
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"), "value")
    return (lines.where(F.col("block") == 0).groupBy("file").agg(F.min_by("value", "pos").alias("header"))
            .withColumn("size", F.lit(0).cast("long"))), False


def header_columns(header: str) -> list[str]:
    return [name.strip() for name in next(csv.reader([header]), [])]


def read_csv_text(spark: SparkSession, path: str | list[str], empty_as_missing: bool = True,
                  stored_order: bool = False, trim: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All columns as text, bound by each file's header; missing markers become null.

    Files sharing a header are read together; groups with different headers
    are aligned by column name (a column absent from a group is null there).
    ``trim`` strips spaces and tabs at both ends of each field; ``empty_as_missing``
    reads an empty field as null (an unquoted empty field always is).
    ``stored_order`` adds ``stored_pos``, the (file, block, line) order.
    """
    frames = []
    flag = "true" if trim else "false"
    options = {**READ_OPTIONS, "ignoreLeadingWhiteSpace": flag, "ignoreTrailingWhiteSpace": flag}
    heads, in_ranges = file_headers(spark, [path] if isinstance(path, str) else path)
    ranges = F.sum(F.ceil(F.col("size") / range_bytes))
    for row in heads.groupBy("header").agg(ranges.alias("ranges"), F.sum("size").alias("size")).orderBy("header").collect():
        files = heads.where(F.col("header") == row.header)
        if in_ranges:
            # small files share tasks, but no fewer than can run at once
            tasks = min(row.ranges, max(-(-row["size"] // range_bytes), spark.sparkContext.defaultParallelism))
            columns = header_columns(row.header)
            df = read_fields(files, len(columns), max(tasks, 1), range_bytes).select(
                *[F.col(str(i)).alias(c) for i, c in enumerate(columns)],
                F.struct("file", F.lit(0).cast("long").alias("block"), F.col("at").alias("row")).alias("stored_pos"))
        else:
            df = spark.read.options(**options).csv([unquote(f.file) for f in files.select("file").collect()])
            df = df.withColumn("stored_pos", F.struct(
                F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("row")))
        frames.append(df if stored_order else df.drop("stored_pos"))
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cleaned = []
    for c in df.columns:
        if c == "stored_pos":
            cleaned.append(F.col(c))
            continue
        v = F.trim(F.col(f"`{c}`"), F.lit(" \t")) if trim else F.col(f"`{c}`")  # blanks inside quotes too
        missing = v.isin(*MISSING_MARKERS)
        if empty_as_missing:
            missing = missing | (v == F.lit(""))
        cleaned.append(F.when(missing, F.lit(None).cast("string")).otherwise(v).alias(c))
    return df.select(*cleaned)


def type_columns(df: DataFrame, table: str, columns=None) -> tuple[DataFrame, DataFrame]:
    """Cast text columns to the table's declared types by name.

    Returns (typed rows, quarantine). A value that does not convert is null in
    the typed rows, and its row appears in the quarantine with the offending
    ``columns`` listed and the raw text kept. A missing column raises
    :class:`MissingColumnError` naming table and column.
    """
    wanted = columns if columns is not None else REQUIRED_COLUMNS[table]
    present = set(df.columns)
    for c in wanted:
        if c not in present:
            raise MissingColumnError(table, c)
    types = {f.name: f.dataType for f in TABLE_SCHEMAS[table].fields}
    typed, unreadable = [], {}
    for c in wanted:
        if isinstance(types[c], T.StringType):  # any text will do
            typed.append(F.col(c))
        else:
            value = F.col(c).try_cast(types[c])
            typed.append(value.alias(c))
            unreadable[c] = F.col(c).isNotNull() & value.isNull()
    rows = df.select(*typed, *(c for c in df.columns if c == "stored_pos"))
    # the columns are named only for the few rows that have any
    names = F.array(*[F.when(bad, F.lit(c)) for c, bad in unreadable.items()]).cast("array<string>")
    quarantine = df.where(reduce(Column.__or__, unreadable.values(), F.lit(False))).select(
        *wanted, F.filter(names, lambda x: x.isNotNull()).alias("bad_columns"))
    return rows, quarantine


def load_csv_table(spark: SparkSession, path: str, table: str, columns=None, stored_order: bool = False,
                   empty_as_missing: bool = True, trim: bool = True) -> tuple[DataFrame, DataFrame]:
    """Load one table from CSV: bound by header name, typed, with its quarantine."""
    return type_columns(read_csv_text(spark, path, empty_as_missing, stored_order, trim), table, columns)


def write_quarantine(quarantine: DataFrame, path: str) -> None:
    """Write rows with unreadable values as CSV, the names of their columns separated by blanks."""
    write_csv(quarantine.withColumn("bad_columns", F.array_join("bad_columns", " ")), path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header to ``path``, replacing earlier output there.

    Times are written as their plain text, such as ``2021-02-24 17:26:59``.
    """
    times = {f.name: F.col(f"`{f.name}`").cast("string") for f in df.schema.fields
             if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))}
    df.withColumns(times).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
