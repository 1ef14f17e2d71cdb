"""Day loads refuse gaps and bad keys, recovery respects rollbacks, and reports count days without rows."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from starload.plans import fact_jobs, history_jobs, report_jobs, source_jobs, warehouse_jobs
from starload.plans.specs import ACTOR, CUSTOMER
from starload.plans.warehouse import LoadError, StarBusy, Warehouse, when_free
from starload.operators.facts import hot_keys
from starload.sources.schemas import source_schema
from starload.sources.storage import list_names
from starload.streaming import rental_feed
from starload.streaming.snapshot_feed import maintain_history
from tests.helpers import MemoryInputs, actor_days

D1, D2, D3 = (dt.date(2022, 1, d) for d in (1, 2, 3))


class Stopped(Exception):
    pass


def stop(_table: str) -> None:
    raise Stopped


def actors_on_three_days(spark):
    return MemoryInputs(spark, {"actor": actor_days(spark, {D1: [(1, "A", "X")], D2: [(1, "B", "X")], D3: [(1, "C", "X"), (2, "N", "Y")]})})


def test_a_stopped_day_blocks_later_ones_until_recovered(spark, scratch):
    inputs, star = actors_on_three_days(spark), Warehouse(spark, scratch, [ACTOR], bridge=False, fact=False)
    star.load_day(inputs, D1)
    with pytest.raises(Stopped):
        star.load_day(inputs, D2, progress=stop)
    with pytest.raises(LoadError, match="stopped"):
        star.load_day(inputs, D3)
    assert star.recover(inputs) == [D2]
    star.load_day(inputs, D3)
    assert star.loaded_days() == [D1, D2, D3] and star.history(ACTOR).count() == 4


def test_gaps_are_refused(spark, scratch):
    inputs, star = actors_on_three_days(spark), Warehouse(spark, scratch, [ACTOR], bridge=False, fact=False)
    star.load_day(inputs, D1)
    with pytest.raises(LoadError, match="not loaded yet"):
        star.load_day(inputs, D3)
    assert star.loaded_days() == [D1]


def test_a_rolled_back_stop_is_not_recovered(spark, scratch):
    inputs, star = actors_on_three_days(spark), Warehouse(spark, scratch, [ACTOR], bridge=False, fact=False)
    star.load_day(inputs, D1)
    with pytest.raises(Stopped):
        star.load_day(inputs, D2, progress=stop)
    star.rollback(D2)
    assert star.incomplete_days() == [] and star.recover(inputs) == [] and star.loaded_days() == [D1]


def test_a_rollback_during_a_load_gets_it_refused(spark, scratch):
    inputs = actors_on_three_days(spark)
    star, other = (Warehouse(spark, scratch, [ACTOR], bridge=False, fact=False) for _ in range(2))
    star.backfill(inputs, D1, D2)
    with pytest.raises(StarBusy, match="rollback of 2022-01-02"):
        star.load_day(inputs, D3, progress=lambda _: other.rollback(D2))
    assert star.loaded_days() == [D1] and star.incomplete_days() == []
    assert list_names(spark, f"{scratch}/dim_actor/ds=2022-01-03") == []
    star.backfill(inputs, D2, D3)
    assert sorted((r.first_name, r.valid_from.day) for r in star.history(ACTOR).collect()) == [("A", 1), ("B", 2), ("C", 3), ("N", 3)]


def test_competing_loads_of_one_day_leave_one(spark, scratch):
    inputs = actors_on_three_days(spark)
    stars = [Warehouse(spark, scratch, [ACTOR], bridge=False, fact=False) for _ in range(3)]
    stars[0].load_day(inputs, D1)
    with ThreadPoolExecutor(3) as pool:
        done = [pool.submit(when_free, lambda star=star: star.load_day(inputs, D2), 0.2) for star in stars]
        assert all(d.result().count() for d in done)
    assert stars[0].loaded_days() == [D1, D2] and stars[0].history(ACTOR).count() == 2
    numbers = [e.seq for e in stars[0].events()]
    assert numbers == list(range(1, len(numbers) + 1))


def test_superseded_loads_are_removed_by_who_wrote_them(spark, scratch):
    inputs = actors_on_three_days(spark)
    star, other = (Warehouse(spark, scratch, [ACTOR], bridge=False, fact=False) for _ in range(2))
    star.backfill(inputs, D1, D3)
    assert star.superseded().count() == 0
    star.backfill(inputs, D2, D3)
    with pytest.raises(Stopped):
        star.load_day(inputs, D3, progress=stop)
    listed = {r.path for r in star.superseded().collect()}
    assert len(listed) == 4 and {r.own for r in other.superseded().collect()} == {False}
    assert other.remove_superseded().count() == 0
    star.recover(inputs)
    before = [sorted(map(tuple, star.history(ACTOR, d).collect())) for d in (D1, D2, D3)]
    removed = star.remove_superseded().collect()
    assert listed <= {r.path for r in removed} and all(r.bytes > 0 and r.table_name == "dim_actor" for r in removed)
    assert star.remove_superseded().count() == 0
    assert [sorted(map(tuple, star.history(ACTOR, d).collect())) for d in (D1, D2, D3)] == before
    star.rollback(D2)
    assert sorted(map(tuple, star.history(ACTOR).collect())) == before[0]


def test_conflict_in_an_untracked_column_stops_the_load(spark, scratch):
    stamp = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, store, "A", "B", None, None, True, D1, stamp, 1, D1) for store in (1, 2)]
    inputs = MemoryInputs(spark, {"customer": spark.createDataFrame(rows, source_schema("customer", with_snapshot_date=True))})
    star = Warehouse(spark, scratch, [CUSTOMER], bridge=False, fact=False)
    with pytest.raises(LoadError, match="customer: 1"):
        star.load_day(inputs, D1)
    assert star.loaded_days() == []


def test_keys_are_checked_without_reading_what_was_written(spark, scratch):
    class Unread(Warehouse):
        def _changes(self, spec, runs):
            return None if D2 in runs else super()._changes(spec, runs)

    days = actor_days(spark, {D1: [(1, "A", "X")], D2: [(1, "A", "X"), (2, "B", "Y"), (2, "B", "Y")], D3: [(None, "C", "Z"), (1, "A", "X")]})
    inputs = MemoryInputs(spark, {"actor": days})
    star = Unread(spark, scratch, [ACTOR], bridge=False, fact=False)
    star.backfill(inputs, D1, D2)
    assert star.loaded_days() == [D1, D2]
    with pytest.raises(LoadError, match="dim_actor: 1 NULL, 0 conflicting"):
        Warehouse(spark, scratch, [ACTOR], bridge=False, fact=False).load_day(inputs, D3)
    assert star.loaded_days() == [D1, D2]


def test_hot_keys_are_found_day_by_day(spark):
    rows = [(1 if k % 10 == 0 else day * 1000 + k, day) for day in range(12) for k in range(500)]
    found = hot_keys(spark.createDataFrame(rows, "id long, day int"), ["id", "day"], share=0.05, day="day").collect()
    assert sorted((r.id, r.day) for r in found) == [(1, d) for d in range(12)]


def test_reports_have_rows_for_every_day(spark, small):
    late = dt.date(2022, 1, 9)  # no snapshots after 2022-01-07
    report = source_jobs.dangling_reference_report(spark, small, end=late)
    assert report.count() == 9 * len(source_jobs.REFERENCES)
    assert report.where((F.col("snapshot_date") == F.lit(late)) & (F.col("reference") == "staff.store_id")).first()["rows"] == 0
    assert history_jobs.snapshot_change_summary(spark, small, dt.date(2022, 1, 2)).count() == 6 * 2 * 4


def test_audit_flags_add_up_to_the_summary(spark, small):
    audit = history_jobs.dimension_change_audit(spark, small).checkpoint()
    counts = {tuple(r)[:3]: r["count"] for r in audit.groupBy("table_name", "ds", "chg_flag").count().collect()}
    summary = {(r["table_name"], r["ds"], r["chg_flag"]): r["rows"] for r in history_jobs.snapshot_change_summary(spark, small).collect()}
    assert counts == {k: n for k, n in summary.items() if n and k[0] != "dim_film_actor"}
    assert audit.where("(chg_flag = 'U') != (changed != '')").count() == 0


def feed(spark, rows):
    def stamp(day: int) -> dt.datetime:
        return dt.datetime(2022, 1, day, 12, tzinfo=dt.timezone.utc)

    rows = [(i, stamp(a), 1, 1, stamp(b) if b else None, 1, stamp(c)) for i, a, b, c in rows]
    return spark.createDataFrame(rows, source_schema("rental")).coalesce(1)


def test_a_folder_read_in_two_batches_counts_every_return_day(spark, scratch):
    table = f"{scratch}/src_rental.parquet"
    feed(spark, [(1, 1, 2, 2)]).write.parquet(table)
    for more in ([], [(1, 1, 3, 3), (2, 2, None, 2)]):
        if more:
            feed(spark, more).write.mode("append").parquet(table)
        rental_feed.ingest_rental_day_events(rental_feed.rental_stream(spark, table), f"{scratch}/events", f"{scratch}/state")
    got = {(r.day.day, r.kind, r.rental_id) for r in spark.read.parquet(f"{scratch}/events").collect()}
    assert got == {(1, "start", 1), (2, "return", 1), (3, "return", 1), (2, "start", 2)}
    assert rental_feed.stream_rental_latest_state(spark, scratch).count() == 2
    late = fact_jobs.late_rental_rows(spark, scratch).collect()
    assert [(r.rental_id, r.days_late) for r in late] == [(2, 1)]


def test_revenue_counts_every_payment(spark, small):
    by_genre = report_jobs.revenue_by_store_and_genre(spark, small)
    assert by_genre.agg(F.sum("payments")).first()[0] >= spark.read.parquet(f"{small}/src_payment.parquet").where("payment_date between '2022-01-01' and '2022-01-07 23:59:59'").distinct().count()


def test_latest_state_is_merged_over_batches(spark, scratch):
    table = f"{scratch}/src_rental.parquet"
    for rows in ([(1, 1, 2, 2), (2, 1, None, 1)], [(1, 1, None, 1), (2, 1, 3, 3), (3, 3, None, 3)]):
        feed(spark, rows).write.mode("append").parquet(table)
        rental_feed.track_latest_rental_state(rental_feed.rental_stream(spark, table), f"{scratch}/state", f"{scratch}/log", bucket_ids=2)
    got = {r.rental_id: r.last_update.day for r in rental_feed.latest_rental_state(spark, f"{scratch}/state").collect()}
    assert got == {1: 2, 2: 3, 3: 3}


def test_latest_state_goes_on_with_a_new_checkpoint(spark, scratch):
    table = f"{scratch}/src_rental.parquet"
    for k, rows in enumerate([[(1, 1, None, 1)], [(2, 2, None, 2), (1, 1, 2, 2)], []]):
        feed(spark, rows).write.mode("append").parquet(table)
        rental_feed.track_latest_rental_state(rental_feed.rental_stream(spark, table), f"{scratch}/state", f"{scratch}/log{k}")
        got = {r.rental_id: r.last_update.day for r in rental_feed.latest_rental_state(spark, f"{scratch}/state").collect()}
        assert got == ({1: 2, 2: 2} if k else {1: 1})


def test_database_extracts_hold_every_distinct_row(spark, small):
    rows = warehouse_jobs.land_database_extracts(spark, small, D1, D2).collect()
    assert len(rows) == 2 * 15
    landed = {(r.ds, r.table_name): r.landed_rows for r in rows}
    for table in ("language", "customer"):
        source = spark.read.parquet(f"{small}/src_{table}.parquet").where(F.col("snapshot_date") == F.lit(D2))
        assert landed[(D2, table)] == source.distinct().count()


def test_payment_fact_keeps_every_payment(spark, small):
    facts = report_jobs.fact_payment_loads(spark, small)
    source = spark.read.parquet(f"{small}/src_payment.parquet").where("payment_date >= '2022-01-01' and payment_date < '2022-01-08'").distinct()
    total = [F.count("*"), F.count_distinct("payment_id"), F.sum("amount")]
    got = facts.agg(*total[:2], total[2]).first()
    assert tuple(got) == tuple(source.agg(*total).first())
    assert facts.where("film_id is not null and film_key is null").count() < 0.05 * got[0]
    assert facts.where("customer_key is not null").count() > 0.9 * got[0]


def test_snapshot_rows_that_come_after_their_day_is_loaded_are_an_error(spark, scratch):
    table = f"{scratch}/src_actor.parquet"
    actor_days(spark, {D1: [(1, "A", "X")]}).write.parquet(table)
    assert maintain_history(spark, scratch, f"{scratch}/out", ACTOR).history(ACTOR).count() == 1
    actor_days(spark, {D2: [(1, "B", "X")]}).write.mode("append").parquet(table)
    assert maintain_history(spark, scratch, f"{scratch}/out", ACTOR).history(ACTOR).count() == 2
    actor_days(spark, {D1: [(2, "N", "Y")]}).write.mode("append").parquet(table)
    with pytest.raises(Exception, match="which are loaded"):
        maintain_history(spark, scratch, f"{scratch}/out", ACTOR)
