"""Steps over large tables shuffle and store no more than they need; rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from starload.functions.temporal import OPEN
from starload.operators.facts import compare_facts, keyed_facts, lookup_keys
from starload.operators.history import version_days
from starload.plans.closed_form import SnapshotStar
from starload.plans.specs import ACTOR, CUSTOMER
from starload.plans.warehouse import Warehouse
from starload.plans.warehouse_jobs import distinct_keys
from starload.sources.landing import write_landing
from starload.sources.schemas import star_schema
from starload.sources.storage import folder_sizes
from tests.helpers import MemoryInputs, actor_days


def test_versions_of_all_days_take_one_shuffle(spark):
    rows = spark.range(10).selectExpr("id actor_id", "'A' first_name", "'B' last_name", "now() last_update", "date'2022-01-01' snapshot_date")
    plan = version_days(rows, ACTOR)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_content_keys_name_the_customers_of_facts(spark, small):
    day = dt.date(2022, 1, 2)
    star = SnapshotStar(spark, small, dt.date(2022, 1, 1), key_style="content")
    facts, customers = star.facts(day), star.history(CUSTOMER, day)
    assert facts.count() > 0 and facts.join(customers, "customer_key", "left_anti").count() == 0


def test_distinct_rows_are_told_apart_by_all_values(spark):
    rows = spark.createDataFrame([(1, "a", None), (1, None, "a"), (1, None, "a"), (2, "", None), (2, None, None)], "id long, x string, y string")
    assert sorted(r.key for r in distinct_keys(rows, "id").collect()) == [1, 1, 2, 2]


def test_landed_files_are_compressed(spark, scratch):
    version = write_landing(spark.range(5), scratch, "numbers", dt.date(2022, 1, 2))
    assert all(name.endswith(".csv.gz") for name in spark.read.csv(version).inputFiles())


def test_a_load_stores_unchanged_rows_once(spark, scratch):
    """The second day repeats the first: it stores no names again, and the history still has them."""
    days = [dt.date(2022, 1, 1), dt.date(2022, 1, 2)]
    names = spark.range(2000).selectExpr("id actor_id", "concat(sha2(string(id), 512), sha2(string(-id), 512), sha2(string(id / 2), 512)) first_name", "'B' last_name", "timestamp'2022-01-01' last_update")

    class Source:
        def snapshot(self, table, ds):
            return names.withColumn("snapshot_date", F.lit(ds))

    star = Warehouse(spark, scratch, dimensions=[ACTOR], bridge=False, fact=False)
    star.backfill(Source(), *days)
    first, second = (sum(folder_sizes(spark, f"{scratch}/dim_actor/ds={day}/run=*").values()) for day in days)
    assert second < first / 4
    history = star.history(ACTOR)
    assert history.join(names, ["actor_id", "first_name", "last_name", "last_update"]).count() == history.count() == 2000


def shuffled_columns(rows, capsys) -> list[str]:
    """The columns of each shuffle in the plan, when no join is small enough to do without."""
    conf = rows.sparkSession.conf
    before = conf.get("spark.sql.autoBroadcastJoinThreshold")
    conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows.select("*").explain("formatted")
    finally:
        conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    return re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]", capsys.readouterr().out)


def test_rentals_are_shuffled_by_customer_staff_and_copy_only(spark, capsys):
    day = "date'2022-01-01' load_date"
    rentals = spark.range(6).selectExpr(
        "id div 2 rental_id", "timestamp'2022-01-01' rental_date", "id div 2 inventory_id", "id div 9 + 1 customer_id",
        "cast(null as timestamp) return_date", "id div 9 + 1 staff_id", "timestamp'2022-01-01' last_update", day,
    )
    inventory = spark.range(2).selectExpr("id inventory_id", "id film_id", "1L store_id", "date'2022-01-01' snapshot_date")
    keys = {f"{name}_key": spark.range(1, 2).selectExpr(f"id {name}_id", f"md5('{name}') {name}_key", day) for name in ("customer", "staff", "film", "store")}
    facts = keyed_facts(rentals, inventory, keys)
    assert sum("rental_id" in columns for columns in shuffled_columns(facts, capsys)) == 3
    assert {r.rental_id: r.missing_keys for r in facts.collect()} == {0: ["film_key"], 1: [], 2: ["film_key", "store_key"]}
    assert facts.count() == 3
    assert {r.film_key for r in facts.collect()} == {None, keys["film_key"].first().film_key}


def scans(rows, table: str = "") -> int:
    """How many scans of files, or of one table's, ran for ``rows``; a shuffle or broadcast that is used again reads nothing."""
    rows.collect()
    final = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return sum("FileScan" in line and table in line for line in final.splitlines())


def test_rentals_are_read_once_to_count_hot_customers(spark, scratch):
    """One more scan looks up the keys. Rentals without a customer stay, and so do repeated ones."""
    day = "date'2022-01-01' load_date"
    spark.range(60).selectExpr("id div 2 rental_id", "if(id < 4, null, id % 3) customer_id").write.parquet(scratch)
    rentals = spark.read.parquet(scratch).selectExpr("*", day)
    customers = spark.range(2).selectExpr("id customer_id", "md5(string(id)) customer_key", day)
    keyed = lookup_keys(rentals, {"customer_key": customers})
    assert scans(keyed) == 2
    found = [(r.rental_id, r.customer_key is None) for r in keyed.collect()]
    assert sorted(found) == sorted((k // 2, k < 4 or k % 3 == 2) for k in range(60))


def test_rentals_of_several_days_are_read_once_to_count_hot_customers(spark, small):
    facts = SnapshotStar(spark, small, dt.date(2022, 1, 1)).keyed_facts(dt.date(2022, 1, 3))
    assert scans(facts, "src_rental") == 2


def test_first_days_of_versions_are_read_without_their_ends(spark, scratch):
    """Actors who change, leave and come back; the ends are still right when asked for."""
    days = [dt.date(2022, 1, d) for d in (1, 2, 3, 4)]
    names = [{1: "A", 2: "B"}, {1: "C", 2: "B"}, {1: "C"}, {1: "A", 2: "B"}]
    inputs = MemoryInputs(spark, {"actor": actor_days(spark, {d: [(i, n, "X") for i, n in found.items()] for d, found in zip(days, names)})})
    star = Warehouse(spark, scratch, dimensions=[ACTOR], bridge=False, fact=False)
    star.backfill(inputs, days[0], days[-1])
    history = star.history(ACTOR)
    assert scans(history.select("actor_key", "valid_from")) == 1
    spans = sorted((r.actor_id, r.first_name, r.valid_from.day, r.valid_to.day if r.valid_to < OPEN else None) for r in history.collect())
    assert spans == [(1, "A", 1, 1), (1, "A", 4, None), (1, "C", 2, 3), (2, "B", 1, 2), (2, "B", 4, None)]


def test_facts_are_compared_by_hash_before_whole_rows_meet(spark, scratch):
    """Equal facts give a comparison that shuffles nothing more; a repeated row still counts once."""
    values = {"rental_id": "id", "last_update": "timestamp'2022-01-01'", "load_date": "date'2022-01-01'", "rental_count": "1", "return_count": "0"}
    types = {f.name: f.dataType.simpleString() for f in star_schema("fact_rental").fields}
    spark.range(100).selectExpr(*[f"cast({values.get(c, 'md5(string(id))')} as {t}) {c}" for c, t in types.items()]).write.parquet(scratch)
    facts = spark.read.parquet(scratch)
    compared = compare_facts(facts, facts)
    assert compared.where("status = 'same'").count() == compared.count() == 100
    alike = compared.where("status = 'same'")._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in alike
    repeated = compare_facts(facts.unionAll(facts.where("rental_id = 3")), facts)
    assert repeated.count() == 100 and repeated.where("status = 'same'").count() == 100
