"""Jobs over rentals and the rental fact: key lookups, fact loads, fact reports.

See ``history_jobs`` for the conventions. The kiosk account (one customer
holding a large share of all rentals) makes ``customer_id`` a skewed join and
grouping key: joins on it are left joins that adaptive execution can split,
and aggregations combine map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.temporal import day_bounds, utc_date
from starload.operators import facts as fx
from starload.operators.generators import dim_date
from starload.plans.closed_form import SnapshotStar
from starload.plans.history_jobs import FILM_HISTORY_SQL, FIRST_DAY, LAST_DAY, STORE_HISTORY_SQL
from starload.plans.specs import ACTOR, CUSTOMER, FILM, FILM_ACTOR, STAFF, STORE
from starload.plans.warehouse import Warehouse, days_between, union_all
from starload.sources.schemas import GENRE_FLAGS, GENRES, star_schema
from starload.sources.snapshots import SourceFolder, extract_delta
from starload.sources.storage import scratch_folder

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def _rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct rental row version."""
    return SourceFolder(spark, source_dir).table("rental").distinct()


def rental_inventory_lookup(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 6)) -> DataFrame:
    """Each rental row of ``ds`` with the film and store of its copy in the ``ds`` inventory (NULL if unknown)."""
    src = SourceFolder(spark, source_dir)
    rentals = extract_delta(src.table("rental"), "last_update", ds).distinct().withColumn("load_date", F.lit(ds))
    return fx.rental_inventory(rentals, src.snapshot("inventory", ds)).select(
        "rental_id", "last_update", "inventory_id", "film_id", "store_id"
    )


def rental_temporal_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date and time keys of every rental row, derived by hashing without a join."""
    return fx.temporal_keys(_rentals(spark, source_dir)).select(
        "rental_id", "last_update", "rental_date_key", "return_date_key", "return_time_key"
    )


def rental_count_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact's additive measures for every rental row."""
    return fx.count_measures(_rentals(spark, source_dir)).select("rental_id", "last_update", "rental_count", "return_count")


def rental_value_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rental rows returned before they were rented, or updated before they were rented."""
    rows = _rentals(spark, source_dir)
    checks = (
        ("return_before_rental", F.col("return_date") < F.col("rental_date")),
        ("update_before_rental", F.col("last_update") < F.col("rental_date")),
    )
    return union_all(
        [rows.where(cond).select("rental_id", "last_update", F.lit(name).alias("problem")) for name, cond in checks]
    )


def lookup_fact_keys(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 3)) -> DataFrame:
    """Rental rows of ``ds`` with the surrogate keys of the versions open after loading ``ds``."""
    keyed = SnapshotStar(spark, source_dir, FIRST_DAY).keyed_facts(ds).where(F.col("load_date") == F.lit(ds))
    return keyed.select("rental_id", "last_update", "customer_key", "staff_key", "film_key", "store_key")


def fact_reject_summary(spark: SparkSession, source_dir: str, end: dt.date = LAST_DAY) -> DataFrame:
    """Rental rows that could not be keyed, per load day and missing key (a row can count under several)."""
    keyed = SnapshotStar(spark, source_dir, FIRST_DAY).keyed_facts(end)
    missing = keyed.select("load_date", F.explode("missing_keys").alias("missing_key"))
    return missing.groupBy("load_date", "missing_key").agg(F.count("*").alias("rows"))


def fact_rental_loads(spark: SparkSession, source_dir: str, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    """The rental fact after loading every day of ``[start, end]``: one row per rental row version and load day."""
    wh = Warehouse(spark, scratch_folder(spark, "fact_rental"))
    wh.backfill(SourceFolder(spark, source_dir), start, end)
    return wh.facts()


def rebuild_facts(star: SnapshotStar, end: dt.date, folder: str) -> DataFrame:
    """Write the fact of every load day up to ``end`` in one pass and return it.

    Rows without all four keys go to ``status=rejected`` of the folder, with the names of the missing keys.
    """
    keyed = star.keyed_facts(end)
    status = F.when(F.size("missing_keys") == 0, "loaded").otherwise("rejected")
    keyed.withColumn("status", status).write.mode("errorifexists").partitionBy("status").parquet(folder)
    written = star.spark.read.schema(star_schema("fact_rental").add("status", "string")).parquet(folder)
    return written.where("status = 'loaded'").drop("status")


def fact_rental_history_rebuild(spark: SparkSession, source_dir: str, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    """Rebuild the rental fact from archived snapshots and compare it with the fact loaded day by day.

    Each row tells the store and film rented, the first day of each version that
    its keys name, and whether both facts hold it alike.
    """
    days_between(start, end)
    root = scratch_folder(spark, "fact_rebuild")
    loaded = Warehouse(spark, f"{root}/star")
    loaded.backfill(SourceFolder(spark, source_dir), start, end)
    star = SnapshotStar(spark, source_dir, start)
    rebuilt = rebuild_facts(star, end, f"{root}/rebuilt")
    compared = fx.compare_facts(rebuilt, loaded.facts())
    out = with_version_starts(compared, loaded, ids=("store_id", "film_id"), source=rebuilt)
    return out.select(
        "rental_id", "last_update", "load_date", "store_id", "film_id", "store_from", "customer_from", "film_from",
        "staff_from", "rental_count", "return_count", "status",
    )


def with_version_starts(facts: DataFrame, star: Warehouse, ids: Sequence[str] = (), source: DataFrame | None = None) -> DataFrame:
    """Fact rows with ``store_from``, ``customer_from``, ``film_from`` and ``staff_from``: the first day of each version named, NULL for missing keys.

    Also adds those ``ids`` that the versions have. Customers with many rows are counted in ``source``, by default ``facts``.
    """
    hot = fx.hot_keys(fx.packed_keys(facts if source is None else source), [CUSTOMER.key_column])
    out = fx.packed_keys(facts)
    for spec in (STORE, STAFF, FILM, CUSTOMER):
        key, name = spec.key_column, spec.table.removeprefix("dim_")
        versions = star.history(spec).select(key, *[c for c in spec.natural_key if c in ids], F.col("valid_from").alias(f"{name}_from"))
        versions = fx.packed_keys(versions)
        out = fx.salted_lookup(out, versions, [key], hot=hot) if spec is CUSTOMER else out.join(versions, key, "left")
    return fx.unpacked_keys(out)


def append_fact_partition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load 2022-01-02, then 2022-01-03 twice: the stored fact holds each day's rows once."""
    wh = Warehouse(spark, scratch_folder(spark, "fact_partition"))
    src = SourceFolder(spark, source_dir)
    for ds in (dt.date(2022, 1, 2), dt.date(2022, 1, 3), dt.date(2022, 1, 3)):
        wh.load_day(src, ds)
    return wh.facts().select("rental_id", "last_update", "load_date", "rental_count", "return_count")


def fact_versions_at_rental_time(spark: SparkSession, source_dir: str, end: dt.date = LAST_DAY) -> DataFrame:
    """Rental rows keyed to the customer and film versions valid on the rental's own day.

    An equi-join on the id with a range condition on the validity dates; the
    versions of one id never overlap, so each rental finds at most one. The
    customer side is salted, since one customer can hold a large share of rentals.
    """
    star = SnapshotStar(spark, source_dir, FIRST_DAY)
    rentals = fx.rental_inventory(star.rentals(end), star.snapshots(end)("inventory")).withColumn(
        "rental_day", utc_date("rental_date")
    )
    customers = star.history(CUSTOMER, end).select(
        "customer_id", "customer_key", F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to")
    )
    out = fx.salted_lookup(rentals, customers, ["customer_id"], within=("rental_day", "_from", "_to"))
    films = star.history(FILM, end).select(
        F.col("film_id").alias("_film_id"), "film_key", F.col("valid_from").alias("_ffrom"), F.col("valid_to").alias("_fto")
    )
    cond = (out["film_id"] == films["_film_id"]) & out["rental_day"].between(films["_ffrom"], films["_fto"])
    out = out.join(films, cond, "left")
    return out.select("rental_id", "last_update", "rental_day", "customer_key", "film_key")


def fact_dates_outside_calendar(spark: SparkSession, source_dir: str, end: dt.date = LAST_DAY) -> DataFrame:
    """Fact date keys (rental or return) with no calendar row, with the number of fact rows carrying each."""
    facts = SnapshotStar(spark, source_dir, FIRST_DAY).facts(end)
    keys = facts.select(
        "rental_id", "last_update", "load_date",
        F.explode(F.array_distinct(F.array("rental_date_key", "return_date_key"))).alias("date_key"),
    ).where(F.col("date_key").isNotNull())
    calendar = dim_date(spark, CALENDAR_START, CALENDAR_END).select("date_key")
    return keys.join(calendar, "date_key", "left_anti").groupBy("date_key").agg(F.count("*").alias("fact_rows"))


def daily_rentals_by_store(spark: SparkSession, source_dir: str, end: dt.date = LAST_DAY) -> DataFrame:
    """Rentals and returns loaded per day and store (through the store version the fact row names)."""
    star = SnapshotStar(spark, source_dir, FIRST_DAY)
    stores = star.history(STORE, end).select("store_key", "store_id")
    return (
        star.facts(end)
        .join(stores, "store_key", "inner")
        .groupBy("load_date", "store_id")
        .agg(F.sum("rental_count").cast("bigint").alias("rentals"), F.sum("return_count").cast("bigint").alias("returns"))
    )


def rentals_by_genre(spark: SparkSession, source_dir: str, end: dt.date = LAST_DAY) -> DataFrame:
    """Loaded rentals per genre, from the genre flags of the film version each fact row names."""
    star = SnapshotStar(spark, source_dir, FIRST_DAY)
    films = star.history(FILM, end).select("film_key", *GENRE_FLAGS)
    joined = star.facts(end).select("film_key", "rental_count").join(films, "film_key", "inner")
    sums = joined.agg(
        *[F.coalesce(F.sum(F.when(F.col(f), F.col("rental_count"))), F.lit(0)).cast("bigint").alias(f) for f in GENRE_FLAGS]
    )
    pairs = [x for g, f in zip(GENRES, GENRE_FLAGS) for x in (F.lit(g), F.col(f))]
    return sums.select(F.stack(F.lit(len(GENRES)), *pairs).alias("genre", "rentals"))


def current_film_cast(spark: SparkSession, source_dir: str, end: dt.date = LAST_DAY) -> DataFrame:
    """Each open film-actor link with the open film's title and the open actor's names."""
    star = SnapshotStar(spark, source_dir, FIRST_DAY)
    links = star.open_rows(FILM_ACTOR, end).select("film_id", "actor_id")
    films = star.open_rows(FILM, end).select("film_id", "title")
    actors = star.open_rows(ACTOR, end).select("actor_id", "first_name", "last_name")
    return links.join(films, "film_id", "left").join(actors, "actor_id", "left").select(
        "film_id", "title", "actor_id", "first_name", "last_name"
    )


def outstanding_rentals(spark: SparkSession, source_dir: str, as_of: dt.date = LAST_DAY) -> DataFrame:
    """Rentals whose latest version up to the end of ``as_of`` is not returned, with days out."""
    _, end = day_bounds(as_of)
    rows = SourceFolder(spark, source_dir).table("rental").where(F.col("last_update") < F.lit(end))
    cols = ["customer_id", "inventory_id", "rental_date", "return_date"]
    latest = rows.groupBy("rental_id").agg(F.max_by(F.struct(*cols), F.col("last_update")).alias("v")).select(
        "rental_id", "v.*"
    )
    return latest.where(F.col("return_date").isNull()).select(
        "rental_id", "customer_id", "inventory_id", "rental_date",
        F.datediff(F.lit(as_of), utc_date("rental_date")).alias("days_out"),
    )


def top_renting_customers(spark: SparkSession, source_dir: str, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY,
                          top: int = 10) -> DataFrame:
    """The ``top`` customers by distinct rentals started in ``[start, end]``, with their share of all of them."""
    lo, _ = day_bounds(start)
    _, hi = day_bounds(end)
    rows = SourceFolder(spark, source_dir).table("rental").where(
        (F.col("rental_date") >= F.lit(lo)) & (F.col("rental_date") < F.lit(hi))
    ).select("customer_id", "rental_id")
    total = rows.select(F.count_distinct("rental_id")).scalar()
    per_customer = rows.groupBy("customer_id").agg(F.count_distinct("rental_id").alias("rentals"))
    best = per_customer.orderBy(F.col("rentals").desc(), F.col("customer_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("rentals").desc(), F.col("customer_id").asc()))
    return best.select(rank.alias("rank"), "customer_id", "rentals", (F.col("rentals") / total).alias("share"))


ARRIVAL_BLOCK = 1_000_000  # rows of one file whose order of arrival one task looks at


def late_rental_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rental rows that arrived after a row of a later day, so a daily slice taken then missed them.

    Files arrive in the order in which they were written, then by name; rows in
    their order in the file. The latest day seen before each row is a running
    maximum: within blocks of ``ARRIVAL_BLOCK`` rows by a window, across blocks
    from one maximum per block. ``arrival`` is the row's position in its file.
    """
    rows = SourceFolder(spark, source_dir).table("rental").select(
        "rental_id", "last_update", F.col("_metadata.row_index").alias("arrival"),
        F.struct("_metadata.file_modification_time", "_metadata.file_path", F.floor(F.col("_metadata.row_index") / ARRIVAL_BLOCK)).alias("_part"),
    )
    rows = rows.withColumn("load_day", utc_date("last_update"))
    within = Window.partitionBy("_part").orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_seen_here", F.max("load_day").over(within))
    per_part = rows.groupBy("_part").agg(F.max("load_day").alias("_part_max"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before_parts = per_part.select("_part", F.max("_part_max").over(earlier).alias("_seen_before"))
    seen = rows.join(F.broadcast(before_parts), "_part", "left").withColumn(
        "latest_day_seen", F.greatest("_seen_here", "_seen_before")
    )
    return seen.where(F.col("latest_day_seen") > F.col("load_day")).select(
        "rental_id", "last_update", "load_day", "latest_day_seen",
        F.datediff("latest_day_seen", "load_day").alias("days_late"), "arrival",
    )


def approx_daily_distinct_renters(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct renters per UTC day of ``rental_date`` (HyperLogLog++, relative error ``rsd``)."""
    rows = SourceFolder(spark, source_dir).table("rental")
    return rows.groupBy(utc_date("rental_date").alias("day")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("renters")
    )


def approx_snapshot_key_profile(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct natural keys per entity snapshot and per day of the rental feed."""
    src = SourceFolder(spark, source_dir)
    parts = []
    for table in ("customer", "film", "actor"):
        df = src.table(table)
        parts.append(
            df.groupBy("snapshot_date").agg(F.approx_count_distinct(df.columns[0], rsd).cast("double").alias("distinct_ids"))
            .select(F.lit(table).alias("table_name"), "snapshot_date", "distinct_ids")
        )
    rental = src.table("rental")
    parts.append(
        rental.groupBy(utc_date("last_update").alias("snapshot_date"))
        .agg(F.approx_count_distinct("rental_id", rsd).cast("double").alias("distinct_ids"))
        .select(F.lit("rental").alias("table_name"), "snapshot_date", "distinct_ids")
    )
    return union_all(parts)


# -- expected results as SQL (DuckDB, source tables as views named src_<table>) -------

RENTAL_TEMPORAL_KEYS_SQL = """
SELECT DISTINCT rental_id, last_update,
       md5(strftime(rental_date AT TIME ZONE 'UTC', '%Y%m%d')) AS rental_date_key,
       md5(strftime(return_date AT TIME ZONE 'UTC', '%Y%m%d')) AS return_date_key,
       md5(strftime(return_date AT TIME ZONE 'UTC', '%H%M')) AS return_time_key
FROM src_rental
"""

RENTAL_MEASURES_SQL = """
SELECT DISTINCT rental_id, last_update, 1 AS rental_count,
       CASE WHEN return_date IS NULL THEN 0 ELSE 1 END AS return_count
FROM src_rental
"""

RENTAL_ANOMALIES_SQL = """
WITH r AS (SELECT DISTINCT * FROM src_rental)
SELECT rental_id, last_update, 'return_before_rental' AS problem FROM r WHERE return_date < rental_date
UNION ALL
SELECT rental_id, last_update, 'update_before_rental' AS problem FROM r WHERE last_update < rental_date
"""

RENTAL_INVENTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM src_rental
           WHERE last_update >= TIMESTAMPTZ '2022-01-06 00:00:00+00' AND last_update < TIMESTAMPTZ '2022-01-07 00:00:00+00'),
i AS (SELECT DISTINCT inventory_id, film_id, store_id FROM src_inventory WHERE snapshot_date = DATE '2022-01-06')
SELECT r.rental_id, r.last_update, r.inventory_id, i.film_id, i.store_id FROM r LEFT JOIN i ON r.inventory_id = i.inventory_id
"""

OUTSTANDING_RENTALS_SQL = """
WITH r AS (SELECT * FROM src_rental WHERE last_update < TIMESTAMPTZ '2022-01-08 00:00:00+00'),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT rental_id, customer_id, inventory_id, rental_date,
       CAST(DATE '2022-01-07' - CAST(rental_date AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS days_out
FROM l WHERE return_date IS NULL
"""

TOP_RENTERS_SQL = """
WITH r AS (SELECT customer_id, rental_id FROM src_rental
           WHERE rental_date >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND rental_date < TIMESTAMPTZ '2022-01-08 00:00:00+00'),
c AS (SELECT customer_id, count(DISTINCT rental_id) AS rentals FROM r GROUP BY customer_id),
t AS (SELECT count(DISTINCT rental_id) AS total FROM r)
SELECT CAST(row_number() OVER (ORDER BY rentals DESC, customer_id) AS INTEGER) AS rank, customer_id, rentals,
       rentals / total AS share
FROM c, t ORDER BY rentals DESC, customer_id LIMIT 10
"""

DAILY_DISTINCT_RENTERS_SQL = """
SELECT CAST(rental_date AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(DISTINCT customer_id) AS DOUBLE) AS renters
FROM src_rental GROUP BY 1
"""


def _keyed_rentals_sql(first: str, last: str) -> str:
    """Rental rows of the load days ``[first, last]`` with the keys of the versions open after each load day."""
    from starload.plans.history_jobs import (
        FILM_TRACKED_SQL,
        _CUSTOMER_TRACKED,
        _flat_customers_sql,
        day_keys_sql,
        flat_films_sql,
        flat_stores_sql,
    )
    from starload.plans.specs import STAFF_TRACKED, STORE_TRACKED

    days = f"snapshot_date BETWEEN DATE '{first}' AND DATE '{last}'"
    staff_rows = f"SELECT DISTINCT * EXCLUDE (picture) FROM src_staff WHERE {days}"
    return f"""
WITH r AS (SELECT DISTINCT *, CAST(last_update AT TIME ZONE 'UTC' AS DATE) AS load_date FROM src_rental
           WHERE last_update >= TIMESTAMPTZ '{first} 00:00:00+00'
             AND last_update < TIMESTAMPTZ '{last} 00:00:00+00' + INTERVAL 1 DAY),
i AS (SELECT DISTINCT inventory_id, film_id, store_id, snapshot_date FROM src_inventory),
ck AS ({day_keys_sql(_flat_customers_sql(days), "customer_id", _CUSTOMER_TRACKED, "customer_key")}),
sk AS ({day_keys_sql(staff_rows, "staff_id", STAFF_TRACKED, "staff_key")}),
fk AS ({day_keys_sql(flat_films_sql(days), "film_id", (*FILM_TRACKED_SQL, *GENRE_FLAGS), "film_key")}),
stk AS ({day_keys_sql(flat_stores_sql(days), "store_id", STORE_TRACKED, "store_key")})
SELECT r.rental_id, r.last_update, r.load_date, r.rental_date, r.return_date,
       ck.customer_key, sk.staff_key, fk.film_key, stk.store_key
FROM r LEFT JOIN i ON r.inventory_id = i.inventory_id AND r.load_date = i.snapshot_date
       LEFT JOIN ck ON r.customer_id = ck.customer_id AND r.load_date = ck.snapshot_date
       LEFT JOIN sk ON r.staff_id = sk.staff_id AND r.load_date = sk.snapshot_date
       LEFT JOIN fk ON i.film_id = fk.film_id AND r.load_date = fk.snapshot_date
       LEFT JOIN stk ON i.store_id = stk.store_id AND r.load_date = stk.snapshot_date
"""


FACT_ROWS_SQL = f"""
SELECT rental_id, md5(strftime(rental_date AT TIME ZONE 'UTC', '%Y%m%d')) AS rental_date_key, store_key, customer_key,
       film_key, staff_key, md5(strftime(return_date AT TIME ZONE 'UTC', '%Y%m%d')) AS return_date_key,
       md5(strftime(return_date AT TIME ZONE 'UTC', '%H%M')) AS return_time_key, 1 AS rental_count,
       CASE WHEN return_date IS NULL THEN 0 ELSE 1 END AS return_count, last_update, load_date
FROM ({_keyed_rentals_sql("2022-01-01", "2022-01-07")})
WHERE customer_key IS NOT NULL AND staff_key IS NOT NULL AND film_key IS NOT NULL AND store_key IS NOT NULL
"""

FACT_REJECTS_SQL = f"""
WITH k AS ({_keyed_rentals_sql("2022-01-01", "2022-01-07")})
SELECT load_date, missing_key, count(*) AS "rows" FROM (
  SELECT load_date, 'customer_key' AS missing_key FROM k WHERE customer_key IS NULL
  UNION ALL SELECT load_date, 'staff_key' FROM k WHERE staff_key IS NULL
  UNION ALL SELECT load_date, 'film_key' FROM k WHERE film_key IS NULL
  UNION ALL SELECT load_date, 'store_key' FROM k WHERE store_key IS NULL)
GROUP BY load_date, missing_key
"""

FACT_KEYS_SQL = f"""
SELECT rental_id, last_update, customer_key, staff_key, film_key, store_key
FROM ({_keyed_rentals_sql("2022-01-01", "2022-01-03")}) WHERE load_date = DATE '2022-01-03'
"""

RENTALS_BY_STORE_SQL = f"""
WITH f AS ({FACT_ROWS_SQL}),
s AS (SELECT DISTINCT store_key, store_id FROM ({STORE_HISTORY_SQL}))
SELECT f.load_date, s.store_id, CAST(sum(f.rental_count) AS BIGINT) AS rentals, CAST(sum(f.return_count) AS BIGINT) AS returns
FROM f JOIN s ON f.store_key = s.store_key GROUP BY f.load_date, s.store_id
"""

RENTALS_BY_GENRE_SQL = (
    f"WITH f AS ({FACT_ROWS_SQL}),\n"
    f"h AS ({FILM_HISTORY_SQL}),\n"
    "j AS (SELECT f.rental_count, h.* FROM f JOIN h ON f.film_key = h.film_key)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{g}' AS genre, CAST(coalesce(sum(rental_count) FILTER (WHERE {flag}), 0) AS BIGINT) AS rentals FROM j"
        for g, flag in zip(GENRES, GENRE_FLAGS)
    )
)
