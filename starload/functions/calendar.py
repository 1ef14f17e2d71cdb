"""Calendar and clock labels for the date and time dimensions.

Conventions:

* weekday numbers run from Sunday = 0 to Saturday = 6;
* week of year is ``(day_of_year - 1) div 7 + 1``, so 1-7 January is week 1
  (not ISO weeks);
* the long label pads weekday and month names with blanks to 9 characters,
  e.g. ``'Saturday  29 February  2020'``; ``month_name`` itself is unpadded;
* the 12-hour clock shows 12 for the hours 0 and 12.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_full(d: Column | str) -> Column:
    d = _col(d)
    return F.concat_ws(
        " ",
        F.rpad(F.date_format(d, "EEEE"), 9, " "),
        F.date_format(d, "dd"),
        F.rpad(F.date_format(d, "MMMM"), 9, " "),
        F.date_format(d, "yyyy"),
    )


def week_in_year(d: Column | str) -> Column:
    return (F.floor((F.dayofyear(_col(d)) - 1) / 7) + 1).cast("smallint")


def day_of_week(d: Column | str) -> Column:
    """Sunday = 0 ... Saturday = 6."""
    return (F.dayofweek(_col(d)) - 1).cast("smallint")


def date_labels(d: Column | str) -> list[Column]:
    """All calendar columns of one date, in dimension order after ``date_key``."""
    d = _col(d)
    quarter = F.quarter(d)
    return [
        d.alias("date_value"),
        date_full(d).alias("date_full"),
        F.year(d).cast("smallint").alias("year_number"),
        quarter.cast("smallint").alias("quarter"),
        F.concat(F.lit("Q"), quarter.cast("string")).alias("quarter_name"),
        F.concat(F.date_format(d, "yyyy"), F.lit("-Q"), quarter.cast("string")).alias("year_quarter"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.month(d).cast("smallint").alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).cast("smallint").alias("day_number"),
        F.dayofyear(d).cast("smallint").alias("day_in_year"),
        week_in_year(d).alias("week_in_year"),
        day_of_week(d).alias("day_of_week"),
    ]


def clock_labels(minute_of_day: Column | str) -> list[Column]:
    """Clock columns of one minute of the day, in dimension order after ``time_key``."""
    m = _col(minute_of_day)
    hours = F.floor(m / 60).cast("int")
    minutes = F.pmod(m, F.lit(60)).cast("int")
    return [
        F.concat_ws(":", F.lpad(hours.cast("string"), 2, "0"), F.lpad(minutes.cast("string"), 2, "0"), F.lit("00")).alias(
            "time_value"
        ),
        hours.cast("smallint").alias("hours24"),
        (F.pmod(hours + 11, F.lit(12)) + 1).cast("smallint").alias("hours12"),
        minutes.cast("smallint").alias("minutes"),
        F.when(hours < 12, F.lit("AM")).otherwise(F.lit("PM")).alias("am_pm"),
    ]
