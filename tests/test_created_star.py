"""Created tables refuse NULLs in required columns, and a fact rebuilt at once equals the one loaded by day."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.operators.facts import compare_facts
from starload.operators.quality import CheckFailed
from starload.plans.fact_jobs import fact_rental_history_rebuild
from starload.plans.specs import CUSTOMER, VERSIONED_TABLES
from starload.plans.warehouse import Warehouse
from starload.plans.warehouse_jobs import create_star_tables, load_created_star
from starload.sources.schemas import DELTA_TABLES, FULL_TABLES, required_columns, star_schema
from starload.sources.snapshots import SourceFolder
from starload.sources.storage import scratch_folder
from starload.sources.tables import create_tables, load_created_table, read_created_table, read_table, replace_table

START, END = dt.date(2022, 1, 1), dt.date(2022, 1, 3)


@pytest.fixture(scope="module")
def by_day(spark, small):
    star = Warehouse(spark, scratch_folder(spark, "by_day"))
    star.backfill(SourceFolder(spark, small), START, END)
    return star


def test_null_in_a_required_column_stops_the_write(spark, scratch):
    replace_table(spark.createDataFrame([(1, "a")], "id int, name string"), scratch, ["name"])
    with pytest.raises(CheckFailed, match="name"):
        replace_table(spark.createDataFrame([(2, None), (3, "")], "id int, name string"), scratch, ["name"])
    assert read_table(spark, scratch).collect() == [(1, "a")]


def test_checked_writes_compute_their_input_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(50).mapInArrow(count, "id long")
    replace_table(rows, scratch, ["id"])
    assert computed.value == 50
    replace_table(rows.limit(0), scratch, ["id"])
    replace_table(spark.createDataFrame([], "id long"), scratch, ["id"])
    assert read_table(spark, scratch).count() == 0


def test_landing_tables_take_the_types_of_their_source(spark, scratch, small):
    folder = f"{scratch}/source"
    for table in (*FULL_TABLES, *DELTA_TABLES):
        SourceFolder(spark, small).table(table).limit(0).write.parquet(f"{folder}/src_{table}.parquet")
    narrow = spark.createDataFrame([], "actor_id int, first_name string, last_name string, last_update timestamp, stage_name string, snapshot_date date")
    narrow.write.mode("overwrite").parquet(f"{folder}/src_actor.parquet")
    created = {r.table_name: (r.columns, r.created) for r in create_star_tables(spark, folder, f"{scratch}/star").collect()}
    assert created["src_actor"] == (6, True) and created["dim_actor"] == (7, True)
    assert read_table(spark, f"{scratch}/star/src_actor").schema == narrow.schema
    assert not any(r.created for r in create_star_tables(spark, folder, f"{scratch}/star").collect())


def test_rows_without_a_required_value_are_quarantined(spark, scratch):
    schema = StructType.fromDDL("id long, name string, note string")
    create_tables(spark, scratch, {"t": schema})
    rows = spark.createDataFrame([(1, "a", None), (2, None, "x"), (None, None, None), (4, "", None)], schema)
    load_created_table(rows, f"{scratch}/t", schema, ["id", "name"])
    got = {r.id: (r.quarantined, r.missing_columns) for r in read_created_table(spark, f"{scratch}/t", schema).collect()}
    assert got == {1: (False, []), 2: (True, ["name"]), None: (True, ["id", "name"]), 4: (False, [])}
    load_created_table(rows.limit(0), f"{scratch}/t", schema, ["id", "name"])
    assert read_created_table(spark, f"{scratch}/t", schema).count() == 0
    with pytest.raises(FileNotFoundError):
        load_created_table(rows, f"{scratch}/other", schema, ["id"])


def test_created_star_holds_the_rows_loaded_by_day(spark, small, by_day):
    want = Counter()
    tables = {s.table: (by_day.history(s), "valid_from") for s in VERSIONED_TABLES}
    tables["fact_rental"] = (by_day.facts().unionByName(by_day.rejects().drop("missing_keys")), "load_date")
    for table, (rows, day) in tables.items():
        lacks = F.expr(" or ".join(f"{c} is null" for c in required_columns(table)))
        for r in rows.select(F.col(day).alias("day"), lacks.alias("lacks")).collect():
            want[table, r.day, r.lacks] += 1
    got = load_created_star(spark, small, START, END).collect()
    assert len(got) == 7 * 3
    assert {(r.table_name, r.load_day): (r.stored_rows, r.quarantined_rows) for r in got} == {
        (t, d): (want[t, d, False], want[t, d, True]) for t in tables for d in (START, dt.date(2022, 1, 2), END)
    }


def test_rebuilt_fact_equals_the_loaded_one(spark, small, by_day):
    rows = fact_rental_history_rebuild(spark, small, START, END).checkpoint()
    assert {r.status for r in rows.select("status").distinct().collect()} == {"same"}
    facts = by_day.facts()
    customers = by_day.history(CUSTOMER).select("customer_key", F.col("valid_from").alias("customer_from"))
    columns = ["rental_id", "last_update", "load_date", "customer_from", "return_count"]
    want = facts.join(customers, "customer_key").select(columns)
    assert rows.count() == want.count() > 0
    assert rows.select(columns).exceptAll(want).isEmpty()
    assert rows.where("store_id is null or film_id is null or store_from is null or film_from is null or staff_from is null").isEmpty()
    with pytest.raises(ValueError, match="reversed"):
        fact_rental_history_rebuild(spark, small, END, START)


def test_differences_between_facts_are_named(spark):
    stamp = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)

    def fact(rental_id, store):
        return (rental_id, "d", store, "c", "f", "s", None, None, 1, 0, stamp, START)

    schema = star_schema("fact_rental")
    rebuilt = spark.createDataFrame([fact(1, "a"), fact(2, "a"), fact(3, "a"), fact(None, "a")], schema)
    loaded = spark.createDataFrame([fact(1, "a"), fact(2, "b"), fact(4, "a"), fact(None, "a")], schema)
    got = {r.rental_id: (r.status, r.store_key) for r in compare_facts(rebuilt, loaded).collect()}
    assert got == {1: ("same", "a"), 2: ("differs", "a"), 3: ("rebuilt_only", "a"), 4: ("loaded_only", "a"), None: ("same", "a")}
