"""Type 2 history semantics on a hand-built four-day actor case, in both the stored and the closed-form path."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload.functions.temporal import OPEN
from starload.operators import history as H
from starload.plans.specs import ACTOR
from starload.plans.warehouse import Warehouse
from tests.helpers import MemoryInputs, actor_days

D1, D2, D3, D4 = (dt.date(2022, 1, d) for d in range(1, 5))

# Made-up names for the test: actor 2 changes every day (and reverts), 3 disappears and returns, 4 comes and goes.
SNAPSHOTS = {
    D1: [(1, "ANNA", "LEE"), (2, "ADA", "STONE"), (3, "BO", "KIM")],
    D2: [(1, "ANNA", "LEE"), (2, "ADA", "REED"), (4, "CY", "FOX")],
    D3: [(1, "ANNA", "LEE"), (2, "ADA", "STONE"), (3, "BO", "KIM"), (4, "CY", "FOX")],
    D4: [(1, "ANNA", "LEE"), (2, "ADA", "WEST"), (3, "BO", "KIM")],
}

EXPECTED = {
    (1, "ANNA LEE", D1, OPEN),
    (2, "ADA STONE", D1, D1),
    (2, "ADA REED", D2, D2),
    (2, "ADA STONE", D3, D3),
    (2, "ADA WEST", D4, OPEN),
    (3, "BO KIM", D1, D1),
    (3, "BO KIM", D3, OPEN),
    (4, "CY FOX", D2, D3),
}


def as_set(history):
    rows = history.select("actor_id", F.concat_ws(" ", "first_name", "last_name"), "valid_from", "valid_to").collect()
    return {tuple(r) for r in rows}


@pytest.fixture(scope="module")
def loaded(spark):
    from starload.sources.storage import scratch_folder

    snaps = actor_days(spark, SNAPSHOTS)
    wh = Warehouse(spark, scratch_folder(spark, "golden"), dimensions=[ACTOR], bridge=False, fact=False)
    wh.backfill(MemoryInputs(spark, {"actor": snaps}), D1, D4)
    return wh, snaps


def test_stored_history_matches_expected(loaded):
    wh, _ = loaded
    assert as_set(wh.history(ACTOR)) == EXPECTED


def test_closed_form_equals_stored_history(loaded):
    wh, snaps = loaded
    bulk = H.history_from_snapshots(ACTOR.prepare(lambda t: snaps), ACTOR, D4)
    cols = list(ACTOR.history_columns)
    assert sorted(bulk.select(*cols).collect()) == sorted(wh.history(ACTOR).select(*cols).collect())


def test_daily_flags(loaded):
    wh, _ = loaded
    flags = {ds: {r["actor_id"]: r["chg_flag"] for r in wh.changes(ACTOR, ds).collect()} for ds in (D1, D2, D3, D4)}
    assert flags[D1] == {1: "I", 2: "I", 3: "I"}
    assert flags[D2] == {1: None, 2: "U", 3: "D", 4: "I"}
    assert flags[D3] == {1: None, 2: "U", 3: "I", 4: None}
    assert flags[D4] == {1: None, 2: "U", 3: None, 4: "D"}


def test_versioned_keys_are_per_version_and_content_keys_merge(loaded):
    wh, _ = loaded
    history = wh.history(ACTOR)
    assert history.select("actor_key").distinct().count() == 8
    from starload.functions.hashing import content_key

    assert history.select(content_key(["first_name", "last_name"])).distinct().count() == 6


def test_rollback_equals_history_of_earlier_day(spark, loaded):
    wh, snaps = loaded
    rolled = H.rollback(wh.history(ACTOR), D3)
    assert as_set(rolled) == as_set(wh.history(ACTOR, as_of=D2))
    # 4 was closed on day 3; rolling back to day 3 reopens it
    assert (4, "CY FOX", D2, OPEN) in as_set(rolled)


def test_rollback_to_first_day_empties(loaded):
    wh, _ = loaded
    assert H.rollback(wh.history(ACTOR), D1).count() == 0


def test_namesake_is_not_closed(spark):
    """Two actors share a name; one is renamed: the other's open row stays open."""
    days = {D1: [(1, "ANNA", "LEE"), (2, "ANNA", "LEE")], D2: [(1, "ANNA", "LEE"), (2, "ANNA", "LEA")]}
    snaps = actor_days(spark, days)

    def get(ds):
        return lambda table: snaps.where(F.col("snapshot_date") == ds)

    history = H.history_from_snapshots(ACTOR.prepare(get(D1)), ACTOR, D1)
    changes = H.diff_snapshot(ACTOR.prepare(get(D2)), H.current_rows(history), ACTOR, D2)
    merged = H.apply_changes(history, changes, ACTOR, D2)
    assert as_set(merged) == {(1, "ANNA LEE", D1, OPEN), (2, "ANNA LEE", D1, D1), (2, "ANNA LEA", D2, OPEN)}


def test_empty_snapshot_deletes_every_open_row(spark):
    snaps = actor_days(spark, {D1: [(1, "ANNA", "LEE"), (2, "ADA", "STONE")]})
    history = H.history_from_snapshots(ACTOR.prepare(lambda t: snaps), ACTOR, D1)
    empty = snaps.where(F.lit(False))
    changes = H.diff_snapshot(ACTOR.prepare(lambda t: empty), H.current_rows(history), ACTOR, D2)
    assert {r["chg_flag"] for r in changes.collect()} == {"D"}


def test_conflicting_keys_are_refused(spark):
    from starload.plans.warehouse import LoadError
    from starload.sources.storage import scratch_folder

    snaps = actor_days(spark, {D1: [(1, "ANNA", "LEE"), (1, "ANNA", "LEA")]})
    wh = Warehouse(spark, scratch_folder(spark, "conflict"), dimensions=[ACTOR], bridge=False, fact=False)
    with pytest.raises(LoadError):
        wh.load_day(MemoryInputs(spark, {"actor": snaps}), D1)
    assert wh.loaded_days() == []


def test_integrity_counts_on_a_broken_history(spark):
    from starload.plans.history_jobs import integrity_counts
    from starload.plans.warehouse import history_schema

    def d(day):
        return dt.date(2022, 1, day)

    # Made-up broken history: actor 1 has three mutually overlapping versions, two of them open;
    # actor 2 has a reversed range; actor 3 is open with a stale value; actor 4 is open but gone.
    rows = [
        ("k1", 1, "A", "B", None, d(1), OPEN, "h1"),
        ("k2", 1, "A", "B", None, d(3), OPEN, "h1"),
        ("k3", 1, "A", "B", None, d(3), d(4), "h1"),
        ("k4", 2, "A", "B", None, d(5), d(2), "h2"),
        ("k5", 3, "A", "B", None, d(1), OPEN, "old"),
        ("k6", 4, "A", "B", None, d(1), OPEN, "h4"),
    ]
    history = spark.createDataFrame(rows, history_schema(ACTOR))
    latest = spark.createDataFrame([(1, "h1"), (2, "h2"), (3, "new")], "actor_id bigint, row_hash string")
    r = integrity_counts(history, latest, ACTOR).first()
    assert (r.overlaps, r.multi_open, r.stale_open, r.bad_range) == (3, 1, 2, 1)
