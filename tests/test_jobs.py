"""Jobs without expected-result SQL, checked against brute-force or exact counterparts."""

from __future__ import annotations

import datetime as dt
import shutil

from pyspark.sql import functions as F

from starload.plans import calendar_jobs, fact_jobs, history_jobs, source_jobs, warehouse_jobs
from starload.plans.closed_form import SnapshotStar
from starload.plans.specs import ACTOR, CUSTOMER
from starload.sources.snapshots import SourceFolder
from starload.streaming import rental_feed, snapshot_feed


def as_rows(df):
    return sorted(df.collect(), key=repr)


def test_approximate_distinct_counts_are_within_five_percent(spark, small):
    rentals = SourceFolder(spark, small).table("rental")
    exact = {
        r["day"]: r["n"]
        for r in rentals.groupBy(F.to_date("rental_date").alias("day")).agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    approx = {r["day"]: r["renters"] for r in fact_jobs.approx_daily_distinct_renters(spark, small).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_row_hash_law(spark, small):
    hashed = source_jobs.versioned_row_hash(spark, small)
    rows = SourceFolder(spark, small).table("address").distinct()
    values = ["address", "address2", "district", "city_id", "postal_code", "phone"]
    joined = rows.join(hashed, ["address_id", "snapshot_date"])
    per_hash = joined.groupBy("row_hash").agg(F.count_distinct(F.to_json(F.struct(*values))).alias("n"))
    assert per_hash.where(F.col("n") > 1).count() == 0
    assert joined.select(F.to_json(F.struct(*values))).distinct().count() == hashed.select("row_hash").distinct().count()


def test_integrity_check_is_clean(spark, small):
    for r in history_jobs.history_integrity_check(spark, small).collect():
        assert (r.overlaps, r.multi_open, r.stale_open, r.bad_range) == (0, 0, 0, 0), r.table_name


def test_merge_equals_history_of_the_next_day(spark, small):
    ds = dt.date(2022, 1, 5)
    merged = history_jobs.merge_day_changes(spark, small, ds)
    star = SnapshotStar(spark, small, dt.date(2022, 1, 1))
    expected = star.history(ACTOR, ds).select(*merged.columns)
    assert as_rows(merged) == as_rows(expected)


def test_change_summary_equals_stored_change_sets(spark, small):
    from starload.plans.warehouse import Warehouse
    from starload.sources.storage import scratch_folder

    wh = Warehouse(spark, scratch_folder(spark, "summary"), dimensions=[ACTOR, CUSTOMER], bridge=False, fact=False)
    days = wh.backfill(SourceFolder(spark, small), dt.date(2022, 1, 1), dt.date(2022, 1, 3))
    summary = history_jobs.snapshot_change_summary(spark, small, end=dt.date(2022, 1, 3))
    for ds in days:
        stored = {(r.table_name, r.chg_flag): r.rows for r in wh.day_report(ds).collect()}
        got = {
            (r.table_name, r.chg_flag): r.rows
            for r in summary.where((F.col("ds") == ds) & F.col("table_name").isin("dim_actor", "dim_customer")).collect()
        }
        assert got == stored


def test_streamed_customer_history_equals_stored_history(spark, small):
    streamed = snapshot_feed.stream_snapshot_history(spark, small)
    stored = history_jobs.dim_customer_history(spark, small).select(*streamed.columns)
    assert as_rows(streamed) == as_rows(stored)


def test_rental_stream_resumes_without_loss_or_repeats(spark, small, tmp_path):
    from starload.sources.storage import scratch_folder

    feed = tmp_path / "feed"
    feed.mkdir()
    import pyarrow.parquet as pq

    rows = SourceFolder(spark, small).table("rental")
    table = pq.read_table(SourceFolder(spark, small).path("rental"))
    half = table.num_rows // 2
    root = scratch_folder(spark, "resume")
    pq.write_table(table.slice(0, half), feed / "part1.parquet")
    stream = rental_feed.rental_stream(spark, str(feed), "part*")
    rental_feed.ingest_rental_changes(stream, f"{root}/table", f"{root}/checkpoint")
    # The second half arrives later, and the first half is landed again.
    pq.write_table(table.slice(half), feed / "part2.parquet")
    shutil.copy(feed / "part1.parquet", feed / "part3.parquet")
    rental_feed.ingest_rental_changes(rental_feed.rental_stream(spark, str(feed), "part*"), f"{root}/table", f"{root}/checkpoint")
    landed = spark.read.parquet(f"{root}/table")
    assert landed.count() == rows.distinct().count()
    assert landed.select("rental_id", "last_update").distinct().count() == landed.count()


def test_create_tables_twice(spark, small, scratch):
    first = {r.table_name: r.created for r in warehouse_jobs.create_star_tables(spark, small, scratch).collect()}
    second = {r.table_name: r.created for r in warehouse_jobs.create_star_tables(spark, small, scratch).collect()}
    assert len(first) == 27 and all(first.values())
    assert set(second) == set(first) and not any(second.values())


def test_landing_round_trip_is_identity(spark, small):
    landed = warehouse_jobs.read_landing_csv(spark, small)
    src = SourceFolder(spark, small)
    from starload.sources.snapshots import extract_full

    expected = extract_full(src.table("customer"), dt.date(2022, 1, 5)).distinct()
    assert as_rows(landed) == as_rows(expected)


def test_fact_dates_inside_calendar_and_date_series_law(spark, small):
    assert fact_jobs.fact_dates_outside_calendar(spark, small).count() == 0
    days = [r.date_value for r in calendar_jobs.date_series(spark, small).collect()]
    assert len(days) == (max(days) - min(days)).days + 1 == len(set(days))


def test_landing_a_day_lands_every_table_whole(spark, small):
    from starload.sources.snapshots import extract_full

    ds = dt.date(2022, 1, 2)
    got = {r.table_name: r.landed_rows for r in warehouse_jobs.land_daily_extracts(spark, small, ds).collect()}
    src = SourceFolder(spark, small)
    want = {
        t: (src.rental_slice(ds) if t == "rental" else extract_full(src.table(t), ds)).distinct().count() for t in got
    }
    assert len(got) == 12 and got == want
