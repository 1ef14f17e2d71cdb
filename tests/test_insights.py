"""Periods of use, linked items and groups against plain-Python versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from starload.operators.components import connected_components
from starload.operators.intervals import daily_use

UTC = dt.timezone.utc
HOUR = 3_600_000_000


def moment(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2022, 1, day, hour, tzinfo=UTC)


def test_use_counts_overlaps_once_and_runs_over_days(spark):
    periods = [
        (1, moment(1, 20), moment(3, 2)),  # runs over a day without any step
        (1, moment(3, 1), moment(3, 5)),  # overlaps for an hour
        (1, moment(3, 5), moment(3, 6)),  # follows without a gap
        (1, moment(4, 9), moment(4, 8)),  # ends before it begins
        (2, moment(3, 12), None),  # never ends
        (2, moment(3, 12), moment(3, 12)),  # takes no time
        (3, dt.datetime(2021, 12, 1, tzinfo=UTC), moment(2)),  # began before the range, ends at midnight
        (4, moment(9), None),  # begins after the range
        (5, moment(2, 6), None),
        (5, moment(2, 6), None),
        (6, None, moment(2)),
    ]
    rows = spark.createDataFrame(periods, "id long, a timestamp, b timestamp")
    use = daily_use(rows, "id", F.col("a"), F.col("b"), dt.date(2022, 1, 1), dt.date(2022, 1, 4))
    assert sorted((r.id, r.day.day, r.used / HOUR, r.contested / HOUR) for r in use.collect()) == [
        (1, 1, 4, 0), (1, 2, 24, 0), (1, 3, 6, 1), (2, 3, 12, 0), (2, 4, 24, 0), (3, 1, 24, 0),
        (5, 2, 18, 18), (5, 3, 24, 24), (5, 4, 24, 24),
    ]


def brute_force(uses: list[tuple[int, int]], most: int) -> dict[int, list[tuple[int, float]]]:
    items = defaultdict(set)
    for user, item in uses:
        items[user].add(item)
    strength = defaultdict(lambda: defaultdict(float))
    for own in items.values():
        for a in own:
            for b in own - {a}:
                strength[a][b] += 1 / (len(own) - 1)
    ranked = {a: sorted(((b, round(s, 9)) for b, s in found.items()), key=lambda x: (-x[1], x[0])) for a, found in strength.items()}
    return {a: found[:most] for a, found in ranked.items()}


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(300, 300), (None, 4)], "a long, b long")
    assert {(r.vertex, r.component) for r in connected_components(edges).collect()} == {(i, 0) for i in range(201)}
