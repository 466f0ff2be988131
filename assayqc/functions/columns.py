"""Column expressions for the laboratory reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The registered-trademark sign that instrument models carry inconsistently.
TRADEMARK_SIGN = "®"

# A plate record id is "<plate>|<well>": the well is the digits after the
# final pipe. \z anchors at the very end (Java's $ would also match before a
# trailing line break).
WELL_SUFFIX = r"\|([0-9]+)\z"

# Accepted spellings of a test day: YYYY-MM-DD, YYYY/MM/DD and YYYYMMDD.
TEST_DAY_SHAPE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})\z"

# A decimal number written as text, as an instrument id may be.
DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Month labels: plate reports print "01-2023", code-list reports "Jan 2023".
MONTH_LABEL_FORMAT = "MM-yyyy"
YEAR_MONTH_FORMAT = "MMM yyyy"

# Slot names of the first nine pieces of a code list.
SLOT_LETTERS = "abcdefghi"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_model(col="instrument_model") -> Column:
    """Report form of a model: upper case (full Unicode mapping), every '®' removed, untrimmed."""
    return F.upper(F.replace(_c(col), F.lit(TRADEMARK_SIGN), F.lit("")))


def well_number(col="test_record_id") -> Column:
    """Digits after the final '|' of a record id, leading zeros kept; null if absent."""
    return F.nullif(F.regexp_extract(_c(col), WELL_SUFFIX, 1), F.lit(""))


def plate_id(col="test_record_id") -> Column:
    """Record id with one final '|' plus digits removed; unchanged if there is none."""
    return F.regexp_replace(_c(col), WELL_SUFFIX, "")


def utc_day(col) -> Column:
    """The UTC day of an instant, whatever the session time zone."""
    day = 86_400_000_000
    instant = F.unix_micros(_c(col))
    return F.date_from_unix_date(((instant - F.pmod(instant, F.lit(day))) / day).cast("int"))


def test_day(col="test_date") -> Column:
    """Read a test day written YYYY-MM-DD, YYYY/MM/DD or YYYYMMDD.

    Any other text, a null, or an impossible day (2023-02-30, 0000-00-00)
    gives null rather than an error. A typed date is its own day, a timestamp
    the UTC day it falls in.
    """
    c = _c(col)
    text = F.when(F.typeof(c) == "timestamp", utc_day(c.try_cast("timestamp")).cast("string")).otherwise(c.cast("string"))
    return F.when(text.rlike(TEST_DAY_SHAPE), F.try_to_date(F.regexp_replace(text, "[-/]", ""), "yyyyMMdd"))


def month_label(day: Column) -> Column:
    """'MM-yyyy' label of a day; null for a null day."""
    return F.date_format(day, MONTH_LABEL_FORMAT)


def year_month_label(day: Column) -> Column:
    """English 'Jan 2023' label of a day; null for a null day."""
    return F.date_format(day, YEAR_MONTH_FORMAT)


def month_start(day: Column) -> Column:
    """First day of the day's month, as a date."""
    return F.trunc(day, "month")


def utc_midnight(day: Column) -> Column:
    """The instant 00:00 UTC of a day, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86_400))


def decimal_number(col) -> Column:
    """The decimal number a text denotes ('0201' is 201.0); null if it is not one."""
    c = F.trim(_c(col))
    return F.when(c.rlike(DECIMAL_SHAPE), c.try_cast("double"))


def slot_letter(pos: Column) -> Column:
    """Slot name 'a'..'i' of a zero-based piece position."""
    return F.substring(F.lit(SLOT_LETTERS), pos + 1, 1)


def code_pieces(col="error_code_list") -> Column:
    """All pieces of a comma-separated code list, untrimmed, empty pieces kept."""
    return F.split(_c(col), ",", -1)


def trimmed_codes(col="error_code_list") -> Column:
    """Distinct codes of a list: pieces trimmed, empty ones dropped (exact text otherwise)."""
    pieces = F.transform(code_pieces(col), lambda p: F.trim(p))
    return F.array_distinct(F.filter(pieces, lambda p: F.length(p) > 0))
