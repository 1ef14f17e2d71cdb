"""Properties of the history over random snapshot sequences (made-up actors)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starload.functions.temporal import OPEN
from starload.operators import history as H
from starload.plans.specs import ACTOR
from starload.plans.warehouse import history_schema
from tests.helpers import actor_days

DAYS = [dt.date(2022, 1, d) for d in range(1, 5)]
NAMES = st.sampled_from(["ANNA", "ANN", "A", "", "É", "ANNA "])

snapshot = st.dictionaries(st.integers(1, 5), st.tuples(NAMES, NAMES), max_size=5)
sequences = st.lists(snapshot, min_size=len(DAYS), max_size=len(DAYS))


def day_rows(snaps, ds):
    return lambda table: snaps.where(F.col("snapshot_date") == F.lit(ds))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(sequences)
def test_incremental_and_closed_form_agree_and_hold_laws(spark, seq):
    days = {d: [(i, f, l) for i, (f, l) in sorted(s.items())] for d, s in zip(DAYS, seq)}
    snaps = actor_days(spark, days)
    history = spark.createDataFrame([], history_schema(ACTOR))
    after = {}
    for d in DAYS:
        changes = H.diff_snapshot(ACTOR.prepare(day_rows(snaps, d)), H.current_rows(history), ACTOR, d)
        history = spark.createDataFrame(H.apply_changes(history, changes, ACTOR, d).collect(), history_schema(ACTOR))
        after[d] = sorted(history.collect(), key=repr)

    cols = list(ACTOR.history_columns)
    closed_form = H.history_from_snapshots(ACTOR.prepare(lambda t: snaps), ACTOR, DAYS[-1]).select(*cols)
    assert sorted(closed_form.collect(), key=repr) == after[DAYS[-1]]

    rows = after[DAYS[-1]]
    by_id = {}
    for r in rows:
        by_id.setdefault(r.actor_id, []).append(r)
    last = {i: (f, l) for i, f, l in days[DAYS[-1]]}
    for i, versions in by_id.items():
        versions.sort(key=lambda r: r.valid_from)
        open_rows = [r for r in versions if r.valid_to == OPEN]
        assert len(open_rows) <= 1
        assert all(a.valid_to < b.valid_from for a, b in zip(versions, versions[1:]))
        if i in last:
            assert [(r.first_name, r.last_name) for r in open_rows] == [last[i]]
        else:
            assert open_rows == []
    for d in DAYS[1:]:
        rolled = H.rollback(history, d)
        assert sorted(rolled.collect(), key=repr) == after[d - dt.timedelta(days=1)]
