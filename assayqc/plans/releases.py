"""Published reports over time and by country: packages for each ministry, and the history of all dated copies."""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayqc.schemas import REQUIRED_COLUMNS, MissingColumnError
from assayqc.sources.csv import WRITE_OPTIONS, file_headers, header_columns, read_csv_text, type_columns
from assayqc.sources.publish import dated_name, published_copies, write_atomically

RELEASE = "country_reports"

# Folder names of a package are country=<code>; the rows keep their own country_code.
PACKAGE = "country"


def release_by_country(spark: SparkSession, reports: dict[str, DataFrame], destination: str,
                       run_date: dt.date | str | None = None, token: str | None = None) -> DataFrame:
    """Write each report once, as one package per country, below ``<destination>/country_reports_<run date>``.

    A package is the folder ``<report>/country=<code>`` of CSV files with a header. It holds the rows of one
    ``country_code``, upper-cased and without blanks at the ends; rows without one are in a package of their own.
    The whole release appears at once and replaces an earlier one of the same date; other dates stay.
    Returns (report, country_code, row_count), counted from what was written.

    Rows are dealt out by country, and adaptive execution splits a country with very many rows over several files.
    """
    final = f"{destination.rstrip('/')}/{dated_name(RELEASE, run_date)}"

    def write(rows: dict[str, DataFrame], path: str) -> None:
        for name, report in rows.items():
            code = F.nullif(F.upper(F.trim("country_code")), F.lit(""))
            (report.withColumn(PACKAGE, code).hint("rebalance", PACKAGE).write.mode("overwrite")
             .partitionBy(PACKAGE).options(**WRITE_OPTIONS).csv(f"{path}/{name}"))

    write_atomically(spark, reports, final, token, writer=write)
    counts = []
    for name, report in reports.items():
        # declared as text, so that codes such as 01 stay what they are
        written = spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in [*report.columns, PACKAGE]])) \
            .options(header="true", escape='"', multiLine="true").csv(f"{final}/{name}")
        counts.append(written.groupBy(F.col(PACKAGE).alias("country_code")).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("report"), "country_code", "row_count"))
    return reduce(DataFrame.unionByName, counts)


def load_report_history(spark: SparkSession, published: str, name: str = "error_codes") -> tuple[DataFrame, DataFrame]:
    """All dated copies of a published CSV report as one table, with ``run_date``, the date in each copy's name.

    Columns are bound by header name and typed as the report's own; codes stay text. Fields lose spaces and tabs at
    both ends, then empty ones and ``NA`` are missing; line breaks inside fields stay. Returns the rows and, as
    :func:`assayqc.sources.csv.type_columns` does, those with unreadable values. A column that a copy lacks stops the
    load with the names of both.
    """
    copy = re.compile(re.escape(name) + r"_(\d{4}-\d{2}-\d{2})(\.csv)?")
    copies = [c for c in published_copies(spark, published) if copy.fullmatch(c)]
    if not copies:
        raise FileNotFoundError(f"no copies of {name} in {published}")
    paths = [f"{published.rstrip('/')}/{c}" for c in copies]
    heads, _ = file_headers(spark, paths)
    for row in heads.groupBy("header").agg(F.min("file").alias("file")).collect():
        for column in REQUIRED_COLUMNS[name]:
            if column not in header_columns(row.header):
                raise MissingColumnError(copy.search(row.file)[0], column)
    rows, unreadable = type_columns(read_csv_text(spark, paths, stored_order=True), name)
    date = F.regexp_extract(F.col("stored_pos.file"), copy.pattern, 1).cast("date")
    return rows.select(date.alias("run_date"), *REQUIRED_COLUMNS[name]), unreadable
