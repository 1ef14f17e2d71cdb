"""Genre flags and geography flattening."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starload.operators.shape import flatten_customer, with_genre_flags
from starload.sources.schemas import GENRE_FLAGS

DAY = dt.date(2022, 1, 1)


def test_genre_flags(spark):
    films = spark.createDataFrame([(1, DAY), (2, DAY), (3, DAY)], "film_id bigint, snapshot_date date")
    links = spark.createDataFrame(
        [(1, 1, DAY), (1, 5, DAY), (1, 5, DAY), (3, 17, DAY), (9, 2, DAY)],
        "film_id bigint, category_id bigint, snapshot_date date",
    )
    rows = {r["film_id"]: r for r in with_genre_flags(films, links).collect()}
    assert set(rows) == {1, 2, 3}
    true_flags = {f for f in GENRE_FLAGS if rows[1][f]}
    assert true_flags == {"category_action", "category_comedy"}
    assert not any(rows[2][f] for f in GENRE_FLAGS)
    assert not any(rows[3][f] for f in GENRE_FLAGS)
    assert all(rows[i][f] is not None for i in rows for f in GENRE_FLAGS)


def test_flatten_keeps_misses_with_upper_level_ids(spark):
    customers = spark.createDataFrame(
        [(1, 10, DAY), (2, 20, DAY), (3, None, DAY), (4, 30, DAY)], "customer_id bigint, address_id bigint, snapshot_date date"
    )
    address = spark.createDataFrame(
        [(10, "a", None, "d", 100, "p", "ph", DAY), (30, "c", "", "d", 999, None, "", DAY)],
        "address_id bigint, address string, address2 string, district string, city_id bigint, postal_code string, phone string, snapshot_date date",
    )
    city = spark.createDataFrame([(100, "Oslo", 7, DAY)], "city_id bigint, city string, country_id bigint, snapshot_date date")
    country = spark.createDataFrame([(8, "X", DAY)], "country_id bigint, country string, snapshot_date date")
    rows = {r["customer_id"]: r for r in flatten_customer(customers, address, city, country).collect()}
    assert (rows[1].city, rows[1].country_id, rows[1].country) == ("Oslo", 7, None)
    assert (rows[2].address, rows[2].city_id) == (None, None)
    assert rows[3].address is None
    assert (rows[4].city_id, rows[4].city, rows[4].address2) == (999, None, "")


def test_salted_lookup_equals_plain_left_join(spark):
    from starload.operators.facts import salted_lookup

    # One made-up hot key (1) holding most rows, a few cold keys, a key with no match and NULL keys.
    rows = spark.createDataFrame(
        [(i, 1 if i % 4 else (i % 7) + 2) for i in range(400)] + [(1000, None), (1001, 99)], "rid long, cid long"
    )
    side = spark.createDataFrame([(c, f"k{c}") for c in range(1, 9)], "cid long, key string")
    got = sorted(salted_lookup(rows, side, ["cid"], fanout=8, hot_share=0.1).collect(), key=repr)
    want = sorted(rows.join(side, ["cid"], "left").collect(), key=repr)
    assert got == want


def test_salted_range_lookup_equals_plain_range_join(spark):
    from starload.operators.facts import salted_lookup

    # Made-up rentals of a hot customer 1 and cold ones, against non-overlapping versions.
    rows = spark.createDataFrame(
        [(i, 1 if i % 5 else 2, i % 10) for i in range(300)] + [(999, 3, 4), (1000, None, 1)], "rid long, cid long, day int"
    )
    side = spark.createDataFrame(
        [(1, "a", 0, 3), (1, "b", 4, 6), (1, "c", 8, 100), (2, "d", 0, 100)], "cid long, key string, lo int, hi int"
    )
    got = salted_lookup(rows, side, ["cid"], fanout=8, hot_share=0.1, within=("day", "lo", "hi"))
    s = side.withColumnRenamed("cid", "scid")
    want = rows.join(s, (rows.cid == s.scid) & rows.day.between(s.lo, s.hi), "left").select("rid", "cid", "day", "key", "lo", "hi")
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
