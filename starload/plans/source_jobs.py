"""Jobs over the source extracts: extraction, shaping, keys and input checks.

Each job takes ``(spark, source_dir)`` plus keyword parameters; see
``history_jobs`` for the conventions.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.hashing import content_key, row_hash
from starload.functions.temporal import utc_date
from starload.operators import shape
from starload.operators.quality import CheckFailed, dangling_rows, key_profile, null_counts
from starload.plans.history_jobs import FIRST_DAY, LAST_DAY
from starload.plans.warehouse import days_between, union_all
from starload.sources.schemas import GENRE_FLAGS, source_schema
from starload.sources.snapshots import SourceFolder, extract_delta, extract_full
from starload.sources.storage import scratch_folder
from starload.sources.tables import replace_table

log = logging.getLogger("starload")


def extract_full_snapshot(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 4)) -> DataFrame:
    """The full customer extract of ``ds``: every column, repeated copies once."""
    return extract_full(SourceFolder(spark, source_dir).table("customer"), ds).distinct()


def extract_rental_day(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 3)) -> DataFrame:
    """Rental rows whose ``last_update`` falls on ``ds`` (UTC), repeated copies once."""
    return extract_delta(SourceFolder(spark, source_dir).table("rental"), "last_update", ds).distinct()


def conform_customer_types(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 1)) -> DataFrame:
    """The ``ds`` customer snapshot selected and cast to the dimension's columns (``active`` as boolean)."""
    snap = extract_full(SourceFolder(spark, source_dir).table("customer"), ds).distinct()
    return shape.conform(
        snap,
        [
            ("customer_id", "customer_id"),
            ("first_name", "first_name"),
            ("last_name", "last_name"),
            ("email", "email"),
            ("create_date", "create_date"),
            ("active", "cast(active as boolean)"),
            ("address_id", "address_id"),
            ("last_update", "last_update"),
        ],
    )


def flatten_customer_address(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 2)) -> DataFrame:
    """Each customer of ``ds`` with the address, city and country of the same day (misses leave NULLs)."""
    src = SourceFolder(spark, source_dir)
    customers = src.snapshot("customer", ds).select("customer_id", "address_id", "snapshot_date").distinct()
    flat = shape.flatten_customer(customers, src.snapshot("address", ds), src.snapshot("city", ds), src.snapshot("country", ds))
    return flat.select(
        "customer_id", "address_id", "address", "address2", "district", "city_id", "city", "postal_code", "phone",
        "country_id", "country",
    ).distinct()


def flatten_store_manager(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 3)) -> DataFrame:
    """Each store of ``ds`` with its manager's names and flattened geography."""
    src = SourceFolder(spark, source_dir)
    stores = src.snapshot("store", ds).select("store_id", "manager_staff_id", "address_id", "snapshot_date").distinct()
    flat = shape.flatten_store(
        stores, src.snapshot("staff", ds), src.snapshot("address", ds), src.snapshot("city", ds), src.snapshot("country", ds)
    )
    return flat.select(
        "store_id", "manager_staff_id", "manager_first_name", "manager_last_name", "address_id", "address", "address2",
        "district", "city_id", "city", "postal_code", "phone", "country_id", "country",
    ).distinct()


def expand_film_categories(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 3)) -> DataFrame:
    """Films of ``ds`` expanded through their distinct genre links; a film with none gives a NULL genre."""
    src = SourceFolder(spark, source_dir)
    films = src.snapshot("film", ds).select("film_id", "snapshot_date").distinct()
    return shape.expand_links(films, src.snapshot("film_category", ds), "film_id", "category_id").select(
        "film_id", "category_id"
    )


def film_category_flags(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 3)) -> DataFrame:
    """Sixteen never-NULL genre flags for each film of ``ds``."""
    src = SourceFolder(spark, source_dir)
    films = src.snapshot("film", ds).select("film_id", "snapshot_date").distinct()
    return shape.with_genre_flags(films, src.snapshot("film_category", ds)).select("film_id", *GENRE_FLAGS)


def distinct_film_actor_links(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 6)) -> DataFrame:
    """Distinct ``(film_id, actor_id)`` links of the ``ds`` snapshot."""
    links = SourceFolder(spark, source_dir).snapshot("film_actor", ds)
    return shape.distinct_links(links.drop("snapshot_date"), ["film_id", "actor_id"])


def dedupe_snapshot_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct film-actor rows with the number of copies of each."""
    rows = SourceFolder(spark, source_dir).table("film_actor")
    return rows.groupBy("actor_id", "film_id", "last_update", "snapshot_date").agg(F.count("*").alias("copies"))


def content_hash_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The content key of each staff row and day (MD5 of the eight tracked columns' text)."""
    from starload.plans.specs import STAFF_TRACKED

    rows = SourceFolder(spark, source_dir).table("staff").distinct()
    types = {f.name: f.dataType for f in source_schema("staff").fields}
    return rows.select("staff_id", "snapshot_date", content_key(list(STAFF_TRACKED), types).alias("content_key")).distinct()


def versioned_row_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """An unambiguous change detector per address row and day (NULL differs from '', values never merge)."""
    rows = SourceFolder(spark, source_dir).table("address").distinct()
    cols = ["address", "address2", "district", "city_id", "postal_code", "phone"]
    return rows.select("address_id", "snapshot_date", row_hash(cols).alias("row_hash")).distinct()


REQUIRED_ADDRESS_COLUMNS = ("address_id", "address", "district", "city_id", "phone", "last_update")


def check_required_columns(spark: SparkSession, source_dir: str, required: Sequence[str] = REQUIRED_ADDRESS_COLUMNS) -> DataFrame:
    """Distinct address rows with a NULL in each required column ('' is not NULL).

    The rows are also stored, by a write that is refused if any count is above zero.
    """
    rows = SourceFolder(spark, source_dir).table("address").distinct()
    try:
        replace_table(rows, scratch_folder(spark, "address"), required)
    except CheckFailed as refused:
        log.warning("addresses are not stored: %s", refused)
    return null_counts(rows, required)


ENTITY_TABLES = ("actor", "customer", "film", "staff", "store")


def validate_snapshot_keys(spark: SparkSession, source_dir: str, tables: Sequence[str] = ENTITY_TABLES) -> DataFrame:
    """Per entity table and day: distinct rows, NULL natural keys, conflicting keys and whether the day passes."""
    src = SourceFolder(spark, source_dir)
    parts = [
        key_profile(src.table(t), src.table(t).columns[0]).select(F.lit(t).alias("table_name"), "*")
        for t in tables
    ]
    return union_all(parts)


# References checked by the dangling-reference report: (referring table, id column, referenced table, its id).
REFERENCES = (
    ("address", "city_id", "city", "city_id"),
    ("city", "country_id", "country", "country_id"),
    ("customer", "address_id", "address", "address_id"),
    ("customer", "store_id", "store", "store_id"),
    ("staff", "address_id", "address", "address_id"),
    ("staff", "store_id", "store", "store_id"),
    ("store", "address_id", "address", "address_id"),
    ("store", "manager_staff_id", "staff", "staff_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("inventory", "store_id", "store", "store_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("film_category", "category_id", None, None),
    ("rental", "customer_id", "customer", "customer_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "staff_id", "staff", "staff_id"),
)


def dangling_reference_report(spark: SparkSession, source_dir: str, start: dt.date = FIRST_DAY,
                              end: dt.date = LAST_DAY) -> DataFrame:
    """Per day and reference, distinct referring rows whose non-NULL id finds no row of the same day."""
    src = SourceFolder(spark, source_dir)
    genre_ids = spark.range(1, len(GENRE_FLAGS) + 1).select(F.col("id").alias("category_id"))
    parts = []
    for table, column, target, target_id in REFERENCES:
        if table == "rental":
            rows = src.rental_slices(start, end).drop("load_date").distinct().withColumn(
                "snapshot_date", utc_date("last_update")
            )
        else:
            rows = src.snapshots(table, start, end).distinct()
        if target is None:
            ids = genre_ids
            day_scoped = False
        else:
            ids = src.snapshots(target, start, end).select(F.col(target_id).alias(column), "snapshot_date")
            day_scoped = True
        counts = dangling_rows(rows, column, ids, day_scoped)
        parts.append(counts.select("snapshot_date", F.lit(f"{table}.{column}").alias("reference"), "rows"))
    cells = [(d, f"{table}.{column}") for d in days_between(start, end) for table, column, _, _ in REFERENCES]
    every = spark.createDataFrame(cells, "snapshot_date date, reference string")
    return every.join(union_all(parts), ["snapshot_date", "reference"], "left").fillna(0, ["rows"])


# -- expected results as SQL (DuckDB, source tables as views named src_<table>) -------

CUSTOMER_EXTRACT_SQL = """
SELECT DISTINCT customer_id, store_id, first_name, last_name, email, address_id, activebool, create_date,
       last_update, active
FROM src_customer WHERE snapshot_date = DATE '2022-01-04'
"""

RENTAL_DAY_SQL = """
SELECT DISTINCT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update
FROM src_rental
WHERE last_update >= TIMESTAMPTZ '2022-01-03 00:00:00+00' AND last_update < TIMESTAMPTZ '2022-01-04 00:00:00+00'
"""

CONFORMED_CUSTOMER_SQL = """
SELECT DISTINCT customer_id, first_name, last_name, email, create_date, CAST(active AS BOOLEAN) AS active,
       address_id, last_update
FROM src_customer WHERE snapshot_date = DATE '2022-01-01'
"""

CUSTOMER_GEOGRAPHY_SQL = """
WITH c AS (SELECT DISTINCT customer_id, address_id FROM src_customer WHERE snapshot_date = DATE '2022-01-02'),
a AS (SELECT DISTINCT address_id, address, address2, district, city_id, postal_code, phone
      FROM src_address WHERE snapshot_date = DATE '2022-01-02'),
ci AS (SELECT DISTINCT city_id, city, country_id FROM src_city WHERE snapshot_date = DATE '2022-01-02'),
co AS (SELECT DISTINCT country_id, country FROM src_country WHERE snapshot_date = DATE '2022-01-02')
SELECT c.customer_id, c.address_id, a.address, a.address2, a.district, a.city_id, ci.city, a.postal_code, a.phone,
       ci.country_id, co.country
FROM c LEFT JOIN a ON c.address_id = a.address_id
       LEFT JOIN ci ON a.city_id = ci.city_id
       LEFT JOIN co ON ci.country_id = co.country_id
"""

STORE_MANAGER_SQL = """
WITH s AS (SELECT DISTINCT store_id, manager_staff_id, address_id FROM src_store WHERE snapshot_date = DATE '2022-01-03'),
m AS (SELECT DISTINCT staff_id, first_name, last_name FROM src_staff WHERE snapshot_date = DATE '2022-01-03'),
a AS (SELECT DISTINCT address_id, address, address2, district, city_id, postal_code, phone
      FROM src_address WHERE snapshot_date = DATE '2022-01-03'),
ci AS (SELECT DISTINCT city_id, city, country_id FROM src_city WHERE snapshot_date = DATE '2022-01-03'),
co AS (SELECT DISTINCT country_id, country FROM src_country WHERE snapshot_date = DATE '2022-01-03')
SELECT s.store_id, s.manager_staff_id, m.first_name AS manager_first_name, m.last_name AS manager_last_name,
       s.address_id, a.address, a.address2, a.district, a.city_id, ci.city, a.postal_code, a.phone,
       ci.country_id, co.country
FROM s LEFT JOIN m ON s.manager_staff_id = m.staff_id
       LEFT JOIN a ON s.address_id = a.address_id
       LEFT JOIN ci ON a.city_id = ci.city_id
       LEFT JOIN co ON ci.country_id = co.country_id
"""

FILM_GENRE_LINKS_SQL = """
WITH f AS (SELECT DISTINCT film_id FROM src_film WHERE snapshot_date = DATE '2022-01-03'),
l AS (SELECT DISTINCT film_id, category_id FROM src_film_category WHERE snapshot_date = DATE '2022-01-03')
SELECT f.film_id, l.category_id FROM f LEFT JOIN l ON f.film_id = l.film_id
"""

FILM_GENRE_FLAGS_SQL = (
    "WITH f AS (SELECT DISTINCT film_id FROM src_film WHERE snapshot_date = DATE '2022-01-03'),\n"
    "l AS (SELECT DISTINCT film_id, category_id FROM src_film_category WHERE snapshot_date = DATE '2022-01-03')\n"
    "SELECT f.film_id, "
    + ", ".join(f"coalesce(bool_or(l.category_id = {i}), false) AS {flag}" for i, flag in enumerate(GENRE_FLAGS, 1))
    + "\nFROM f LEFT JOIN l ON f.film_id = l.film_id GROUP BY f.film_id"
)

FILM_ACTOR_LINKS_SQL = """
SELECT DISTINCT film_id, actor_id FROM src_film_actor WHERE snapshot_date = DATE '2022-01-06'
"""

FILM_ACTOR_COPIES_SQL = """
SELECT actor_id, film_id, last_update, snapshot_date, count(*) AS copies
FROM src_film_actor GROUP BY actor_id, film_id, last_update, snapshot_date
"""

STAFF_CONTENT_KEYS_SQL = """
SELECT DISTINCT staff_id, snapshot_date,
       md5(coalesce(first_name, '') || coalesce(last_name, '') || coalesce(CAST(address_id AS VARCHAR), '')
           || coalesce(email, '') || coalesce(CAST(store_id AS VARCHAR), '') || CASE WHEN active THEN '1' ELSE '0' END
           || coalesce(username, '') || coalesce(password, '')) AS content_key
FROM src_staff
"""

ADDRESS_NULLS_SQL = "WITH r AS (SELECT DISTINCT * FROM src_address)\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM r"
    for c in REQUIRED_ADDRESS_COLUMNS
)

SNAPSHOT_KEY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, snapshot_date, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE id IS NULL), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE id IS NOT NULL AND n > 1) AS conflicting_keys,
       coalesce(sum(n) FILTER (WHERE id IS NULL), 0) = 0 AND count(*) FILTER (WHERE id IS NOT NULL AND n > 1) = 0 AS passed
FROM (SELECT snapshot_date, {t}_id AS id, count(*) AS n FROM (SELECT DISTINCT * FROM src_{t}) GROUP BY ALL)
GROUP BY snapshot_date"""
    for t in ENTITY_TABLES
)
