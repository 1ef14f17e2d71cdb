"""Row generators: day and minute series, and the calendar and clock dimensions.

Rows come from ``spark.range``, which generates in parallel without a shuffle
or a recursive query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.calendar import clock_labels, date_labels
from starload.functions.temporal import date_key, minute_key

MINUTES_PER_DAY = 1440


def date_series(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day of ``[start, end]``, both ends included; a reversed range is an error."""
    if start > end:
        raise ValueError(f"reversed range: {start} is after {end}")
    n = (end - start).days + 1
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_value"))


def date_series_between(bounds: DataFrame, start: Column | str, end: Column | str) -> DataFrame:
    """Days from ``start`` to ``end`` of the rows of ``bounds`` (e.g. one row of min/max dates).

    ``sequence`` + ``explode`` keeps the bounds lazy, so the range can come from
    an aggregate over data without a round trip through the driver. A row with
    NULL bounds gives no days.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    days = F.when(s.isNotNull() & e.isNotNull(), F.sequence(s, e, F.expr("interval 1 day")))
    return bounds.select(F.explode(days).alias("date_value"))


def minute_series(spark: SparkSession) -> DataFrame:
    """One row per minute of the day: ``minute_of_day`` 0-1439 (midnight once)."""
    return spark.range(MINUTES_PER_DAY).select(F.col("id").cast("int").alias("minute_of_day"))


def dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """The calendar dimension: hashed ``date_key`` and labels for each day of ``[start, end]``."""
    days = date_series(spark, start, end)
    return days.select(date_key("date_value").alias("date_key"), *date_labels("date_value"))


def dim_time(spark: SparkSession) -> DataFrame:
    """The clock dimension: hashed ``time_key`` and 24/12-hour parts for each minute of the day."""
    return minute_series(spark).select(minute_key("minute_of_day").alias("time_key"), *clock_labels("minute_of_day"))
