"""Calendar and clock jobs, and their coverage of the rental dates.

The fact derives its date and time keys by hashing, without a join, so a
rental outside the calendar gets a key no calendar row carries. The coverage
checks here count such days and minutes.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.calendar import clock_labels
from starload.functions.temporal import utc_date, utc_minute_of_day
from starload.operators.generators import date_series_between, dim_date, dim_time, minute_series
from starload.plans.warehouse import Warehouse, union_all
from starload.sources.snapshots import SourceFolder
from starload.sources.storage import scratch_folder

log = logging.getLogger("starload")

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def rental_days_outside(rentals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct UTC days of ``rental_date`` or ``return_date`` with no calendar row."""
    days = rentals.select(F.explode(F.array(utc_date("rental_date"), utc_date("return_date"))).alias("date_value"))
    return days.where(F.col("date_value").isNotNull()).distinct().join(calendar.select("date_value"), "date_value", "left_anti")


def rental_minutes_unmatched(rentals: DataFrame, clock: DataFrame) -> DataFrame:
    """Rental and return minutes (UTC, seconds dropped) that match no clock row or several."""
    minutes = rentals.select(
        F.explode(F.array(utc_minute_of_day("rental_date"), utc_minute_of_day("return_date"))).alias("minute_of_day")
    ).where(F.col("minute_of_day").isNotNull())
    per_minute = clock.select(
        (F.col("hours24").cast("int") * 60 + F.col("minutes").cast("int")).alias("minute_of_day")
    ).groupBy("minute_of_day").agg(F.count("*").alias("_rows"))
    return minutes.join(per_minute, "minute_of_day", "left").where(F.coalesce(F.col("_rows"), F.lit(0)) != 1)


def _report(name: str, df: DataFrame) -> int:
    n = df.count()
    if n:
        log.warning("%s: %d rental values have no dimension row", name, n)
    return n


def dim_date_calendar(spark: SparkSession, source_dir: str, start: dt.date = CALENDAR_START,
                      end: dt.date = CALENDAR_END) -> DataFrame:
    """The calendar dimension for ``[start, end]``; logs how many rental days it does not cover."""
    calendar = dim_date(spark, start, end)
    _report("dim_date", rental_days_outside(SourceFolder(spark, source_dir).table("rental"), calendar))
    return calendar


def dim_time_clock(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clock dimension; logs how many rental minutes do not match exactly one clock row."""
    clock = dim_time(spark)
    _report("dim_time", rental_minutes_unmatched(SourceFolder(spark, source_dir).table("rental"), clock))
    return clock


def date_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day from the earliest to the latest UTC day of ``rental_date``, without gaps."""
    rentals = SourceFolder(spark, source_dir).table("rental")
    bounds = rentals.agg(F.min(utc_date("rental_date")).alias("lo"), F.max(utc_date("rental_date")).alias("hi"))
    return date_series_between(bounds, "lo", "hi")


def minute_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 1,440 minutes of the day with the distinct rentals starting in each (zeros included)."""
    from starload.operators.generators import minute_series as minutes

    rentals = SourceFolder(spark, source_dir).table("rental")
    per_minute = rentals.groupBy(utc_minute_of_day("rental_date").alias("minute_of_day")).agg(
        F.count_distinct("rental_id").alias("rentals")
    )
    clock = minutes(spark).select("minute_of_day", clock_labels("minute_of_day")[0])
    return clock.join(per_minute, "minute_of_day", "left").select(
        "minute_of_day", "time_value", F.coalesce("rentals", F.lit(0)).alias("rentals")
    )


def load_static_dimensions(spark: SparkSession, source_dir: str, start: dt.date = CALENDAR_START,
                           end: dt.date = CALENDAR_END, warehouse_root: str | None = None) -> DataFrame:
    """Replace the stored calendar and clock, check them against the rentals, and report what was written."""
    wh = Warehouse(spark, warehouse_root or scratch_folder(spark, "static"))
    wh.load_static(start, end)
    calendar, clock = wh.static_table("dim_date"), wh.static_table("dim_time")
    rentals = SourceFolder(spark, source_dir).table("rental")
    _report("dim_date", rental_days_outside(rentals, calendar))
    _report("dim_time", rental_minutes_unmatched(rentals, clock))
    return union_all(
        [
            calendar.agg(
                F.count("*").alias("rows"),
                F.min_by("date_key", "date_value").alias("first_key"),
                F.max_by("date_key", "date_value").alias("last_key"),
            ).select(F.lit("dim_date").alias("table_name"), "rows", "first_key", "last_key"),
            clock.agg(
                F.count("*").alias("rows"),
                F.min_by("time_key", "time_value").alias("first_key"),
                F.max_by("time_key", "time_value").alias("last_key"),
            ).select(F.lit("dim_time").alias("table_name"), "rows", "first_key", "last_key"),
        ]
    )


# -- expected results as SQL (DuckDB, source tables as views named src_<table>) -------

RENTAL_DAY_SPAN_SQL = """
SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS date_value
FROM (SELECT CAST(rental_date AT TIME ZONE 'UTC' AS DATE) AS d FROM src_rental)
"""

RENTALS_PER_MINUTE_SQL = """
WITH m AS (SELECT CAST(range AS INTEGER) AS minute_of_day FROM range(1440)),
r AS (SELECT CAST(hour(rental_date AT TIME ZONE 'UTC') * 60 + minute(rental_date AT TIME ZONE 'UTC') AS INTEGER) AS minute_of_day,
             count(DISTINCT rental_id) AS rentals
      FROM src_rental GROUP BY 1)
SELECT m.minute_of_day,
       lpad(CAST(m.minute_of_day // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(m.minute_of_day % 60 AS VARCHAR), 2, '0') || ':00' AS time_value,
       coalesce(r.rentals, 0) AS rentals
FROM m LEFT JOIN r ON m.minute_of_day = r.minute_of_day
"""

CALENDAR_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
SELECT md5(strftime(d, '%Y%m%d')) AS date_key, d AS date_value,
       rpad(strftime(d, '%A'), 9, ' ') || ' ' || strftime(d, '%d') || ' ' || rpad(strftime(d, '%B'), 9, ' ') || ' ' || strftime(d, '%Y') AS date_full,
       CAST(year(d) AS SMALLINT) AS year_number, CAST(quarter(d) AS SMALLINT) AS quarter,
       'Q' || CAST(quarter(d) AS VARCHAR) AS quarter_name,
       strftime(d, '%Y') || '-Q' || CAST(quarter(d) AS VARCHAR) AS year_quarter,
       strftime(d, '%Y-%m') AS year_month, CAST(month(d) AS SMALLINT) AS month_number, strftime(d, '%B') AS month_name,
       CAST(day(d) AS SMALLINT) AS day_number, CAST(dayofyear(d) AS SMALLINT) AS day_in_year,
       CAST((dayofyear(d) - 1) // 7 + 1 AS SMALLINT) AS week_in_year, CAST(dayofweek(d) AS SMALLINT) AS day_of_week
FROM d
"""

CLOCK_SQL = """
WITH m AS (SELECT CAST(range AS INTEGER) AS m FROM range(1440))
SELECT md5(lpad(CAST(m // 60 AS VARCHAR), 2, '0') || lpad(CAST(m % 60 AS VARCHAR), 2, '0')) AS time_key,
       lpad(CAST(m // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(m % 60 AS VARCHAR), 2, '0') || ':00' AS time_value,
       CAST(m // 60 AS SMALLINT) AS hours24,
       CAST(CASE WHEN (m // 60) % 12 = 0 THEN 12 ELSE (m // 60) % 12 END AS SMALLINT) AS hours12,
       CAST(m % 60 AS SMALLINT) AS minutes,
       CASE WHEN m < 720 THEN 'AM' ELSE 'PM' END AS am_pm
FROM m
"""
