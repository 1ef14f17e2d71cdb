"""Key ranges hold similar numbers of rows for any spread of ids, and their conditions cover every row once."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from starload.plans import warehouse_jobs
from starload.sources.landing import read_landing
from starload.sources.ranges import key_ranges, range_predicates
from starload.sources.snapshots import SourceFolder


def test_ranges_are_even(spark):
    rng = random.Random(1)
    parts = {
        "dense": list(range(-500, 40_000)),
        "far apart": [-(2**63), 2**63 - 1, *(2**62 + k for k in range(700)), *range(9)],
        "skewed": [*(int(10 ** rng.uniform(0, 18)) for _ in range(5000)), *[7] * 4000, *[8] * 900],
        "one key": [5] * 50,
        "few": [3, 1, 2],
    }
    rows = [(part, key) for part, keys in parts.items() for key in keys] + [("few", None), ("none", None)]
    found = key_ranges(spark.createDataFrame(rows, "part string, key long").repartition(6))
    assert set(found) == set(parts)
    for part, keys in parts.items():
        ranges, share = found[part], -(-len(keys) // 16)
        assert len(ranges) <= 16 and sum(n for _, _, n in ranges) == len(keys)
        assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
        counts = Counter(keys)
        for first, last, n in ranges:
            assert n == sum(c for key, c in counts.items() if first <= key <= last) and (n <= 2 * share or first == last)


def test_conditions_cover_each_row_once(spark):
    rows = spark.createDataFrame([(k,) for k in [None, *range(-5, 40)]], "id long")
    for ranges in ([], [(0, 9, 1)], [(0, 9, 1), (12, 20, 1)], [(0, 3, 1), (4, 9, 1), (12, 20, 1)]):
        conditions = range_predicates("id", ranges)
        assert len(conditions) == max(1, len(ranges))
        met = [r.id for c in conditions for r in rows.where(c).collect()]
        assert Counter(met) == Counter(r.id for r in rows.collect())


def test_ranges_land_whole_extracts(spark, small, scratch):
    day = dt.date(2022, 1, 2)
    source = SourceFolder(spark, small)
    ranges = warehouse_jobs.land_in_ranges(source, scratch, [day])
    totals = {r.table_name: r.n for r in ranges.groupBy("table_name").agg(F.sum("rows").alias("n")).collect()}
    for table in ("film_actor", "rental", "language"):
        rows = source.day_slice(table, day) if table == "rental" else source.snapshot(table, day).drop("snapshot_date")
        landed = read_landing(spark, scratch, table, day)
        assert landed.count() == totals[table] == rows.distinct().count() > 0
