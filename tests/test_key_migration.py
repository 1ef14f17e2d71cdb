"""Facts keyed by content hashes find their versions by load day; rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starload.functions.hashing import version_key
from starload.functions.temporal import OPEN
from starload.plans.closed_form import FACT_DIMENSIONS
from starload.plans.key_migration import migrate_star
from starload.sources.tables import read_table

D = [dt.date(2022, 1, d) for d in range(1, 8)]


def test_facts_name_the_version_of_their_day(spark, scratch):
    versions = {
        # 1 turns back to its first values; 2 and 3 are namesakes from the fourth day on
        "customer_key": [(1, "a", D[0], D[1]), (1, "b", D[2], D[3]), (1, "a", D[4], OPEN), (2, "n", D[0], OPEN), (3, "n", D[3], OPEN)],
        "staff_key": [(7, "s", D[0], OPEN)],
        "film_key": [(8, "f", D[0], OPEN)],
        "store_key": [(9, "t", D[0], OPEN)],
    }
    histories = {
        key: spark.createDataFrame(rows, f"{FACT_DIMENSIONS[key][1]} long, {key} string, valid_from date, valid_to date") for key, rows in versions.items()
    }
    loaded = [(1, "a", D[1]), (2, "b", D[2]), (3, "a", D[6]), (4, "n", D[2]), (5, "n", D[3]), (6, "unknown", D[3])]
    facts = spark.createDataFrame([(*row, "s", "f", "t") for row in loaded], "rental_id long, customer_key string, load_date date, staff_key string, film_key string, store_key string")
    moved = {r.rental_id: (r.customer_id, r.customer_from, r.staff_id) for r in migrate_star(facts, histories, scratch).collect()}
    assert moved == {1: (1, D[0], 7), 2: (1, D[2], 7), 3: (1, D[4], 7), 4: (2, D[0], 7), 5: (None, None, 7), 6: (None, None, 7)}
    stored = read_table(spark, f"{scratch}/fact_rental")
    customers = read_table(spark, f"{scratch}/dim_customer")
    assert customers.select("customer_key").distinct().count() == 5
    assert stored.join(customers, "customer_key").count() == stored.count() == 4
    assert {r.rental_id for r in read_table(spark, f"{scratch}/fact_rental_ambiguous").where(F.col("customer_key").isNull()).collect()} == {5, 6}
    assert stored.where(F.col("staff_key") != version_key([F.lit(7)], F.lit(D[0]))).count() == 0
