"""Rentals that arrive after their day was loaded end in the fact as if they had been on time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starload.functions.temporal import utc_date
from starload.plans.warehouse import Warehouse
from starload.sources.snapshots import ArrivedRentals, SourceFolder

D1, D2, D3 = (dt.date(2022, 1, d) for d in (1, 2, 3))


def test_late_rows_reach_their_own_day_once(spark, small, scratch):
    source = SourceFolder(spark, small)
    rows = source.table("rental").where(utc_date("last_update").between(F.lit(D1), F.lit(D2)))
    late = F.col("rental_id") % 5 == 0
    arrived = F.when(late, F.lit(D3)).otherwise(utc_date("last_update"))
    rows.withColumn("arrived", arrived).write.partitionBy("arrived").parquet(f"{scratch}/arrivals")

    def known(day):
        return ArrivedRentals(source, f"{scratch}/arrivals", day)

    star = Warehouse(spark, f"{scratch}/star")
    for day in (D1, D2):
        star.load_day(known(day), day)
        assert star.load_late_rentals(known(day)).count() == 0
    on_time = star.facts().count()
    other = Warehouse(spark, f"{scratch}/star")
    added = star.load_late_rentals(known(D3))
    distinct = rows.where(late).distinct()
    assert added.count() == distinct.count() > 0
    assert added.where("load_date > '2022-01-02' or load_date != cast(last_update as date)").isEmpty()
    assert star.load_late_rentals(known(D3)).count() == other.load_late_rentals(known(D3)).count() == 0

    clean = Warehouse(spark, f"{scratch}/clean")
    clean.backfill(known(D3), D1, D2)
    for got, want in ((star.facts(), clean.facts()), (star.rejects(), clean.rejects())):
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()

    star.rollback(D2)
    assert star.facts().where("load_date > '2022-01-01'").isEmpty()
    star.load_day(known(D2), D2)  # without the late rows, which are found again
    assert star.facts().count() < clean.facts().count() and on_time < clean.facts().count()
    star.load_late_rentals(known(D3))
    assert star.facts().exceptAll(clean.facts()).isEmpty() and star.facts().count() == clean.facts().count()


def test_only_facts_of_the_arrivals_days_are_read(spark, scratch):
    """Three loaded days; the one arrival, made up for the test, belongs to the last and is known already."""
    star = Warehouse(spark, scratch, dimensions=[], bridge=False, fact=False)
    days = [dt.date(2022, 1, d) for d in (1, 2, 3)]
    for day in days:
        star._log.append("commit", day, "a")
        spark.sql(f"select 1L rental_id, timestamp'{day}' last_update, date'{day}' load_date").write.parquet(f"{star._fact_path(day, 'a')}/status=loaded")

    class Arrivals:
        as_of = days[-1]

        def rentals(self, after=None):
            return spark.sql(f"select 1L rental_id, timestamp'{days[-1]}' last_update")

    read, files = star._read, []
    star._read = lambda paths, schema: files.extend(paths) or read(paths, schema)
    assert star.load_late_rentals(Arrivals()).isEmpty()
    assert files == [f"{star._fact_path(days[-1], 'a')}/status=loaded"]
