"""The date dimension: seventeen calendar attributes per day.

Sunday is day 1 of the week, week numbers are ISO weeks, day and month names
are English full names, semester 1 is January to June, fiscal periods equal
calendar periods, and the weekend is Saturday and Sunday.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import ISO_DATE_FORMAT

DATE_DIMENSION_COLUMNS = [
    "date_key", "full_date_alternate_key", "day_number_of_week", "day_name_of_week",
    "day_number_of_month", "day_number_of_year", "week_number_of_year", "month_name",
    "month_number_of_year", "calendar_quarter", "calendar_year", "calendar_semester",
    "fiscal_quarter", "fiscal_year", "fiscal_semester", "is_weekend", "is_work_day",
]


def days_of_years(years: DataFrame, year_col: str = "year") -> DataFrame:
    """One row per day of each distinct year, both ends included."""
    y = F.col(year_col).cast("int")
    return (years.select(y.alias("_y")).where(F.col("_y").isNotNull()).distinct()
            .select(F.explode(F.sequence(F.make_date("_y", F.lit(1), F.lit(1)),
                                         F.make_date("_y", F.lit(12), F.lit(31))))
                    .alias("date_key")))


def date_attributes(days: DataFrame, day_col: str = "date_key") -> DataFrame:
    """The seventeen date-dimension columns for each day."""
    d = F.col(day_col)
    small = "smallint"
    dow = F.dayofweek(d)
    semester = F.when(F.month(d) <= 6, 1).otherwise(2)
    weekend = dow.isin(1, 7)
    return days.select(
        d.alias("date_key"),
        F.date_format(d, ISO_DATE_FORMAT).alias("full_date_alternate_key"),
        dow.cast(small).alias("day_number_of_week"),
        F.date_format(d, "EEEE").alias("day_name_of_week"),
        F.dayofmonth(d).cast(small).alias("day_number_of_month"),
        F.dayofyear(d).cast(small).alias("day_number_of_year"),
        F.weekofyear(d).cast(small).alias("week_number_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.month(d).cast(small).alias("month_number_of_year"),
        F.quarter(d).cast(small).alias("calendar_quarter"),
        F.year(d).cast(small).alias("calendar_year"),
        semester.cast(small).alias("calendar_semester"),
        F.quarter(d).cast(small).alias("fiscal_quarter"),
        F.year(d).cast(small).alias("fiscal_year"),
        semester.cast(small).alias("fiscal_semester"),
        weekend.alias("is_weekend"),
        (~weekend).alias("is_work_day"))


def date_dimension(years: DataFrame, year_col: str = "year") -> DataFrame:
    return date_attributes(days_of_years(years, year_col))
