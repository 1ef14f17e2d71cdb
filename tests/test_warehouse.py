"""Laws of the stored warehouse over the bundled extracts (smallest scale)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload.plans.closed_form import SnapshotStar
from starload.plans.specs import VERSIONED_TABLES
from starload.plans.warehouse import Warehouse
from starload.sources.snapshots import SourceFolder
from starload.sources.storage import scratch_folder

START, END = dt.date(2022, 1, 1), dt.date(2022, 1, 5)


def rows(df):
    return sorted(df.collect(), key=repr)


def stored(wh: Warehouse):
    out = {spec.table: rows(wh.history(spec).select(*spec.history_columns)) for spec in VERSIONED_TABLES}
    out["fact_rental"] = rows(wh.facts())
    return out


@pytest.fixture(scope="module")
def source(spark, small):
    return SourceFolder(spark, small)


@pytest.fixture(scope="module")
def backfilled(spark, source):
    wh = Warehouse(spark, scratch_folder(spark, "laws"))
    wh.backfill(source, START, END)
    return wh, stored(wh)


def test_backfill_equals_closed_form(spark, small, backfilled):
    _, tables = backfilled
    star = SnapshotStar(spark, small, START)
    for spec in VERSIONED_TABLES:
        assert tables[spec.table] == rows(star.history(spec, END).select(*spec.history_columns)), spec.table
    assert tables["fact_rental"] == rows(star.facts(END))


def test_histories_are_consistent(backfilled):
    _, tables = backfilled
    for spec in VERSIONED_TABLES:
        by_key = {}
        for r in tables[spec.table]:
            by_key.setdefault(tuple(r[k] for k in spec.natural_key), []).append((r["valid_from"], r["valid_to"]))
        for versions in by_key.values():
            versions.sort()
            assert sum(1 for _, t in versions if t == dt.date(9999, 12, 31)) <= 1
            for (_, t1), (f2, _) in zip(versions, versions[1:]):
                assert t1 < f2


def test_written_plus_rejected_equals_extract(spark, source, backfilled):
    wh, _ = backfilled
    for d in (START, END):
        extract = source.rental_slice(d).distinct().count()
        written = wh.facts(d).where(F.col("load_date") == d).count()
        rejected = wh.rejects(d).where(F.col("load_date") == d).count()
        assert written + rejected == extract


def test_rerun_of_a_day_changes_nothing(spark, source, backfilled):
    wh, tables = backfilled
    again = Warehouse(spark, scratch_folder(spark, "rerun"))
    again.backfill(source, START, END)
    again.load_day(source, END)
    assert stored(again) == tables


def test_rollback_and_replay_equals_backfill(spark, source, backfilled):
    _, tables = backfilled
    wh = Warehouse(spark, scratch_folder(spark, "replay"))
    wh.backfill(source, START, END)
    wh.rollback(dt.date(2022, 1, 3))
    assert wh.loaded_days() == [START, dt.date(2022, 1, 2)]
    wh.backfill(source, dt.date(2022, 1, 3), END)
    assert stored(wh) == tables


def test_stopped_load_is_recovered(spark, source, backfilled):
    _, tables = backfilled
    wh = Warehouse(spark, scratch_folder(spark, "stop"), parallel=False)
    wh.backfill(source, START, END - dt.timedelta(days=1))

    class Stop(RuntimeError):
        pass

    def stop_after_two(table, seen=[]):
        seen.append(table)
        if len(seen) == 2:
            raise Stop(table)

    with pytest.raises(Stop):
        wh.load_day(source, END, progress=stop_after_two)
    assert wh.incomplete_days() == [END]
    assert wh.loaded_days()[-1] == END - dt.timedelta(days=1)
    assert wh.recover(source) == [END]
    assert stored(wh) == tables
    assert wh.resume(source, START, END) == []
