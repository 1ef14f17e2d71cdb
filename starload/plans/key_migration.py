"""Taking over a star whose surrogate keys are content hashes.

A content key is the same for namesakes and for a version that returns to earlier
values, so it may name several versions. With the day on which a fact was loaded it
mostly names one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.hashing import version_key
from starload.plans.closed_form import FACT_DIMENSIONS
from starload.sources.storage import stored
from starload.sources.tables import read_table, replace_table


def named_versions(facts: DataFrame, history: DataFrame, key: str, id_column: str) -> DataFrame:
    """For each ``key`` and ``load_date`` of the facts the version valid that day: its id and ``valid_from``.

    Both are NULL where no version fits, or more than one. Keys are looked up once a day, however many facts have them.
    """
    wanted = facts.select(key, "load_date").distinct()
    valid = F.col("load_date").between(F.col("valid_from"), F.col("valid_to"))
    found = wanted.join(history.select(key, id_column, "valid_from", "valid_to"), key).where(valid)
    single = found.groupBy(key, "load_date").agg(F.count("*").alias("n"), F.min(id_column).alias(id_column), F.min("valid_from").alias("valid_from"))
    return single.where("n = 1").drop("n")


def migrate_star(facts: DataFrame, histories: dict[str, DataFrame], root: str) -> DataFrame:
    """Store dimensions with one key per version under ``root``, and the facts with these keys.

    ``histories`` has the history of each fact key's dimension, by the key's name. Facts with a key that
    names no single version are written apart, to ``fact_rental_ambiguous``, with NULL for that key.
    Returns all facts with the ``<name>_id`` and ``<name>_from`` of the versions they name; each comes
    back once.
    """
    spark = facts.sparkSession
    rows, new_keys = facts, []
    # Few stores and staff: their lookups go to the facts, which then are narrower when shuffled for the others.
    for key in sorted(FACT_DIMENSIONS, key=("store_key", "staff_key", "film_key", "customer_key").index):
        spec, id_column = FACT_DIMENSIONS[key]
        replace_table(histories[key].withColumn(key, version_key([id_column], "valid_from")), f"{root}/{spec.table}", [key])
        start = key.replace("_key", "_from")
        versions = stored(named_versions(facts, histories[key], key, id_column).withColumnRenamed("valid_from", start), "named_versions")
        rows = rows.drop(id_column).join(versions, [key, "load_date"], "left")
        new_keys.append(F.when(F.col(id_column).isNotNull(), version_key([id_column], start)).alias(key))
    others = [c for c in rows.columns if c not in FACT_DIMENSIONS]
    rows = stored(rows.select(*others, *new_keys), "moved_facts")
    complete = F.lit(True)
    for key in FACT_DIMENSIONS:
        complete = complete & F.col(key).isNotNull()
    tables = {"fact_rental": complete, "fact_rental_ambiguous": ~complete}
    for table, condition in tables.items():
        replace_table(rows.where(condition), f"{root}/{table}")
    return read_table(spark, f"{root}/fact_rental", rows.schema).unionByName(read_table(spark, f"{root}/fact_rental_ambiguous", rows.schema))
