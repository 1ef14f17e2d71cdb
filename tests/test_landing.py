"""CSV landing round trips and load failures."""

from __future__ import annotations

import datetime as dt

import pytest

from starload.sources.landing import read_landing, read_landing_text, write_landing
from starload.sources.schemas import source_schema

DAY = dt.date(2022, 1, 2)
UTC = dt.timezone.utc


def test_round_trip_keeps_every_value(spark, scratch):
    # Made-up address rows for the test, with awkward text on purpose.
    rows = [
        (1, "12 Main St", None, "North", 5, "", "555", dt.datetime(2022, 1, 2, 3, 4, 5, 123456, tzinfo=UTC)),
        (2, '  say "hi", ok  ', "", "line1\nline2", None, None, None, None),
        (3, "back\\slash,comma", " ", "Łódź Ørsted É", 7, "0", "x", dt.datetime(1999, 12, 31, 23, 59, 59, tzinfo=UTC)),
    ]
    df = spark.createDataFrame(rows, source_schema("address"))
    write_landing(df, scratch, "address", DAY)
    back = read_landing(spark, scratch, "address", DAY)
    assert sorted(back.collect()) == sorted(df.collect())


def test_rerun_replaces_the_day(spark, scratch):
    df = spark.createDataFrame([(1, 2, 3, dt.datetime(2022, 1, 1, tzinfo=UTC))], source_schema("store"))
    write_landing(df, scratch, "store", DAY)
    write_landing(df, scratch, "store", DAY)
    assert read_landing(spark, scratch, "store", DAY).count() == 1


def test_booleans_and_offsets_parse(spark, scratch):
    text = spark.createDataFrame(
        [("1", "t", "2022-02-15 09:34:33.5+05:30"), ("2", "false", None)], "a string, b string, c string"
    )
    write_landing(text, scratch, "flags", DAY)
    schema = source_schema("actor")  # any typed schema will do; bind three columns by position
    from pyspark.sql.types import BooleanType, LongType, StructField, StructType, TimestampType

    schema = StructType([StructField("id", LongType()), StructField("ok", BooleanType()), StructField("at", TimestampType())])
    rows = sorted(read_landing(spark, scratch, "flags", DAY, schema).collect())
    assert rows[0].ok is True and rows[1].ok is False
    assert rows[0].at.astimezone(UTC) == dt.datetime(2022, 2, 15, 4, 4, 33, 500000, tzinfo=UTC)
    assert rows[1].at is None


def test_unparseable_value_fails_the_read(spark, scratch):
    text = spark.createDataFrame([("1", "t", "not a time")], "a string, b string, c string")
    write_landing(text, scratch, "bad", DAY)
    from pyspark.sql.types import BooleanType, LongType, StructField, StructType, TimestampType

    schema = StructType([StructField("id", LongType()), StructField("ok", BooleanType()), StructField("at", TimestampType())])
    with pytest.raises(Exception):
        read_landing(spark, scratch, "bad", DAY, schema).collect()


def test_wrong_field_count_fails_the_read(spark, scratch):
    text = spark.createDataFrame([("1", "t")], "a string, b string")
    write_landing(text, scratch, "short", DAY)
    with pytest.raises(Exception):
        read_landing_text(spark, scratch, "short", DAY, ["a", "b", "c"]).collect()
