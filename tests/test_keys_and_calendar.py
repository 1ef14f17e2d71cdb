"""Hash keys, UTC day and minute parts, and the calendar and clock dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starload.functions.hashing import content_key, row_hash
from starload.operators.generators import date_series, dim_date, dim_time


def test_content_key_known_value_and_collisions(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("ANNA", "LEE"), ("ANN", "ALEE")], "a string, b string")
    keys = {r[0] for r in df.select(content_key(["a", "b"])).collect()}
    assert keys == {"5d019a95d438b7c95d4c9779f72f0228"}


def test_row_hash_separates_adjacent_values_and_null_from_empty(spark):
    df = spark.createDataFrame(
        [("AB", "C"), ("A", "BC"), (None, "x"), ("", "x"), ("É", "x"), ("É", "x")], "a string, b string"
    )
    hashes = [r[0] for r in df.select(row_hash(["a", "b"])).collect()]
    assert len(set(hashes)) == len(hashes)


def test_content_key_booleans(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "f boolean")
    from pyspark.sql.types import BooleanType

    got = [r[0] for r in df.select(content_key(["f"], {"f": BooleanType()})).collect()]
    import hashlib

    assert got == [hashlib.md5(b"1").hexdigest(), hashlib.md5(b"0").hexdigest(), hashlib.md5(b"0").hexdigest()]


def test_calendar_golden_rows(spark):
    cal = {r["date_value"]: r for r in dim_date(spark, dt.date(2020, 1, 1), dt.date(2030, 12, 31)).collect()}
    assert len(cal) == 4018
    r = cal[dt.date(2020, 2, 29)]
    assert (r.date_key, r.date_full, r.week_in_year, r.day_of_week) == (
        "2d58a71d2ac6d8dee4435641a5f8e3ee", "Saturday  29 February  2020", 9, 6
    )
    r = cal[dt.date(2022, 1, 2)]
    assert (r.date_key, r.date_full, r.week_in_year, r.day_of_week) == (
        "b058359ae3fe4f28372e43c1bed5901f", "Sunday    02 January   2022", 1, 0
    )
    r = cal[dt.date(2030, 12, 31)]
    assert (r.date_key, r.week_in_year, r.day_of_week, r.month_name, r.year_quarter, r.year_month) == (
        "6aab732caad6ae4425509d3b9c9bddee", 53, 2, "December", "2030-Q4", "2030-12"
    )


def test_clock_golden_rows(spark):
    clock = {r["time_value"]: r for r in dim_time(spark).collect()}
    assert len(clock) == 1440
    assert (clock["00:00:00"].time_key, clock["00:00:00"].hours12, clock["00:00:00"].am_pm) == (
        "4a7d1ed414474e4033ac29ccb8653d9b", 12, "AM"
    )
    assert (clock["12:00:00"].time_key, clock["12:00:00"].hours12, clock["12:00:00"].am_pm) == (
        "fe2d010308a6b3799a3d9c728ee74244", 12, "PM"
    )
    assert (clock["23:59:00"].time_key, clock["23:59:00"].hours12, clock["23:59:00"].am_pm) == (
        "d69116f8b0140cdeb1f99a4d5096ffe4", 11, "PM"
    )


def test_reversed_range_is_an_error(spark):
    import pytest

    with pytest.raises(ValueError):
        date_series(spark, dt.date(2022, 1, 2), dt.date(2022, 1, 1))


def test_utc_parts_ignore_session_time_zone(spark):
    from starload.functions.temporal import utc_date, utc_minute_of_day

    ts = dt.datetime(2022, 2, 15, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(utc_date("t"), utc_minute_of_day("t")).first()
            assert (row[0], row[1]) == (dt.date(2022, 2, 15), 1439)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_delta_slice_boundaries(spark):
    from starload.sources.snapshots import extract_delta

    utc = dt.timezone.utc
    stamps = [
        dt.datetime(2022, 1, 3, tzinfo=utc),
        dt.datetime(2022, 1, 3, 23, 59, 59, 999999, tzinfo=utc),
        dt.datetime(2022, 1, 4, tzinfo=utc),
        None,
    ]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(stamps)], "id int, last_update timestamp")
    kept = sorted(r.id for r in extract_delta(df, "last_update", dt.date(2022, 1, 3)).collect())
    assert kept == [0, 1]
