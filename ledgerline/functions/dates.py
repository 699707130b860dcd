"""Date rendering and calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# House text formats for dates: style 101 (US) and style 112 (compact ISO).
US_DATE_FORMAT = "MM/dd/yyyy"
COMPACT_DATE_FORMAT = "yyyyMMdd"
ISO_DATE_FORMAT = "yyyy-MM-dd"

# The open end of a validity range.
OPEN_END = "9999-12-31"


def ntz(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal (TIMESTAMP_NTZ), independent of the
    session time zone, for comparing with timestamp-without-zone columns."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def us_date(col: Column | str) -> Column:
    return F.date_format(F.to_date(col), US_DATE_FORMAT)


def compact_date(col: Column | str) -> Column:
    return F.date_format(F.to_date(col), COMPACT_DATE_FORMAT)


def open_end() -> Column:
    return F.lit(OPEN_END).cast("date")


def register_sql_functions(spark: SparkSession) -> None:
    """Make the two house date formatters callable by name in SQL."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION format_us_date(d TIMESTAMP_NTZ) "
              f"RETURNS STRING RETURN date_format(d, '{US_DATE_FORMAT}')")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION format_compact_date(d TIMESTAMP_NTZ) "
              f"RETURNS STRING RETURN date_format(d, '{COMPACT_DATE_FORMAT}')")
