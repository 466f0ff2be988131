"""Load the laboratory tables from a folder of Parquet files.

A table ``name`` is read from ``<folder>/<name>.parquet`` (a file or a folder
of parts). Reference tables also get ``stored_pos``: their stored row order,
which decides "the first row" of a key (first description of a code, first
name of a site, order of an instrument's registrations).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayqc.schemas import REFERENCE_TABLES, conform

STORED_POS = "stored_pos"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add ``stored_pos``: (file, row index within file) of each Parquet row."""
    return df.withColumn(STORED_POS, F.struct(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))


def read_table(spark: SparkSession, folder: str, name: str, stored_order: bool | None = None) -> DataFrame:
    """One table by name, bound to its declared columns and types."""
    df = spark.read.parquet(table_path(folder, name))
    if stored_order is None:
        stored_order = name in REFERENCE_TABLES
    if stored_order:
        df = with_stored_order(df)
    return conform(df, name)
