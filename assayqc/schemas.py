"""Declared schemas of the six laboratory tables and the error detail report.

Each table is bound by column name. Extra columns are ignored; a missing
column fails with the table and column named, before any job runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayqc.functions.columns import utc_day

FLAG_COLUMNS = ["is_patient_test", "is_control_test", "patient_test_error_flag",
                "control_test_error_flag"]

PLATE_ACTIVITY = T.StructType([
    T.StructField("log_seq", T.LongType()),
    T.StructField("test_record_id", T.StringType()),
    T.StructField("instrument_id", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("test_type_id", T.StringType()),
    T.StructField("error_type_id", T.StringType()),
    T.StructField("error_count", T.DoubleType()),
    T.StructField("test_date", T.StringType()),
    *[T.StructField(c, T.IntegerType()) for c in FLAG_COLUMNS],
    T.StructField("excluded_tests", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

LIST_ACTIVITY = T.StructType([
    T.StructField("log_seq", T.LongType()),
    T.StructField("instrument_id", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("test_type_id", T.StringType()),
    T.StructField("error_code_list", T.StringType()),
    T.StructField("test_date", T.DateType()),
    *[T.StructField(c, T.IntegerType()) for c in FLAG_COLUMNS],
    T.StructField("excluded_test", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

INSTRUMENT_MASTER = T.StructType([
    T.StructField("instrument_id", T.StringType()),
    T.StructField("instrument_model", T.StringType()),
    T.StructField("supplier_site_id", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

SITE = T.StructType([
    T.StructField("supplier_site_id", T.StringType()),
    T.StructField("supplier_site_name", T.StringType()),
])

TEST_TYPE = T.StructType([
    T.StructField("test_type_id", T.StringType()),
    T.StructField("test_type_psm", T.StringType()),
])

ERROR_TYPE = T.StructType([
    T.StructField("error_type_id", T.StringType()),
    T.StructField("error_type_name", T.StringType()),
    T.StructField("error_type_description", T.StringType()),
    T.StructField("supplier_id", T.LongType()),
])

# The published error detail report; the files of its dated copies bear this name.
ERROR_CODES = T.StructType([
    *[T.StructField(c, T.StringType()) for c in (
        "instrument_id", "instrument_model", "supplier_site_id", "supplier_site_name", "country_code", "well_number",
        "test_type_id", "test_type_psm", "error_type_id", "error_type_name", "error_type_description")],
    T.StructField("error_count", T.DoubleType()),
    T.StructField("test_date", T.StringType()),
    *[T.StructField(c, T.IntegerType()) for c in [*FLAG_COLUMNS, "excluded_tests"]],
    T.StructField("test_month_year", T.StringType()),
])

TABLE_SCHEMAS = {
    "plate_activity": PLATE_ACTIVITY,
    "list_activity": LIST_ACTIVITY,
    "instrument_master": INSTRUMENT_MASTER,
    "site": SITE,
    "test_type": TEST_TYPE,
    "error_type": ERROR_TYPE,
    "error_codes": ERROR_CODES,
}

# The four reference tables: small, never growing with the logs, and read in
# their stored (catalogue) order where a job picks "the first" row of a key.
REFERENCE_TABLES = ("instrument_master", "site", "test_type", "error_type")
ACTIVITY_TABLES = ("plate_activity", "list_activity")

# Required columns per report input; a report needs no more than these.
REQUIRED_COLUMNS = {name: [f.name for f in schema.fields] for name, schema in TABLE_SCHEMAS.items()}


class MissingColumnError(ValueError):
    """A table lacks a column that a job needs."""

    def __init__(self, table: str, column: str):
        super().__init__(f"table {table!r} has no column {column!r}")
        self.table = table
        self.column = column


def require_columns(df: DataFrame, table: str, columns) -> None:
    present = set(df.columns)
    for column in columns:
        if column not in present:
            raise MissingColumnError(table, column)


def plain_number(number: Column) -> Column:
    """A number as decimal text without exponent, needless zeros or final point: 4457.0 is 4457, 1e-14 0.00000000000001.

    Numbers too large or too small for 38 digits keep their exponent.
    """
    text = number.cast("string")
    exact = [F.when(text.try_cast(t).cast("double") == number.cast("double"), text.try_cast(t).cast("string"))
             for t in ("decimal(38,20)", "decimal(38,37)", "decimal(38,0)")]
    digits = F.when(text.contains("E"), F.coalesce(*exact)).otherwise(text)
    return F.coalesce(F.regexp_replace(digits, r"\.0*$|(\.\d*?[1-9])0+$", "$1"), text)


def _converted(name: str, have: T.DataType, want: T.DataType) -> Column:
    """A column in its declared type; for text, numbers become plain digits and instants their UTC day."""
    if have == want:
        return F.col(name)
    if want == T.StringType() and isinstance(have, (T.FloatType, T.DoubleType, T.DecimalType)):
        return plain_number(F.col(name)).alias(name)
    if want == T.StringType() and have == T.TimestampType():
        return utc_day(name).cast("string").alias(name)
    if want == T.StringType() and have == T.TimestampNTZType():
        return F.col(name).cast("date").cast("string").alias(name)
    return F.col(name).try_cast(want).alias(name)


def conform(df: DataFrame, table: str, columns=None) -> DataFrame:
    """Select a table's declared columns by name, cast to their declared types.

    Columns outside the declared schema pass through after the declared ones, so
    helper columns such as a stored-order position survive.
    """
    schema = TABLE_SCHEMAS[table]
    wanted = columns if columns is not None else REQUIRED_COLUMNS[table]
    present = {f.name: f.dataType for f in df.schema.fields}
    for column in wanted:
        if column not in present:
            raise MissingColumnError(table, column)
    types = {f.name: f.dataType for f in schema.fields}
    extra = [c for c in present if c not in wanted and c not in types]
    if all(present[name] == types[name] for name in wanted):
        return df.select(*wanted, *extra)
    return df.select(*[_converted(name, present[name], types[name]) for name in wanted], *extra)
