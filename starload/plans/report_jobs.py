"""Reports over payments, loans and the catalogue, read straight from the extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.temporal import date_key, day_bounds, utc_date
from starload.operators.facts import lookup_keys, rental_inventory
from starload.plans.closed_form import FACT_DIMENSIONS, SnapshotStar
from starload.plans.history_jobs import FIRST_DAY, LAST_DAY
from starload.plans.warehouse import days_between, union_all
from starload.sources.snapshots import SourceFolder
from starload.sources.storage import scratch_folder
from starload.sources.tables import read_table, replace_table


def latest_rentals(source: SourceFolder) -> DataFrame:
    """Each rental's version with the greatest ``last_update`` in the whole feed."""
    rows = source.table("rental")
    newest = F.max_by(F.struct(*[c for c in rows.columns if c != "rental_id"]), "last_update")
    return rows.groupBy("rental_id").agg(newest.alias("v")).select("rental_id", "v.*")


def film_catalogue(spark: SparkSession, source_dir: str, ds: dt.date = LAST_DAY) -> DataFrame:
    """Each film of day ``ds`` with its languages' and genres' names, the size of its cast and its copies."""
    day = SourceFolder(spark, source_dir)
    names = day.snapshot("language", ds).select("language_id", F.rtrim("name").alias("language")).distinct()
    originals = names.select(F.col("language_id").alias("original_language_id"), F.col("language").alias("original_language"))
    categories = day.snapshot("category", ds).select("category_id", "name").distinct()
    links = day.snapshot("film_category", ds).select("film_id", "category_id").distinct().join(categories, "category_id")
    genres = links.groupBy("film_id").agg(F.sort_array(F.collect_list(F.struct("category_id", "name")))["name"].alias("genres"))
    actors = day.snapshot("film_actor", ds).groupBy("film_id").agg(F.count_distinct("actor_id").alias("actors"))
    copies = day.snapshot("inventory", ds).groupBy("film_id").agg(F.count_distinct("inventory_id").alias("copies"))
    films = day.snapshot("film", ds).select("film_id", "title", "language_id", "original_language_id").distinct()
    for side, key in ((names, "language_id"), (originals, "original_language_id"), (genres, "film_id"), (actors, "film_id"), (copies, "film_id")):
        films = films.join(side, key, "left")
    return films.select(
        "film_id", "title", "language", "original_language", F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        F.coalesce("actors", F.lit(0)).alias("actors"), F.coalesce("copies", F.lit(0)).alias("copies"),
    )


def daily_loan_balance(spark: SparkSession, source_dir: str, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    """Rentals out at the end of each day per store, and how many are out for longer than the film's rental duration.

    Each rental is turned into the days of the report that it is out; the copy's
    store and the film's duration are those of the same day.
    """
    source = SourceFolder(spark, source_dir)
    began, back = utc_date("rental_date"), utc_date("return_date")
    first, last = F.greatest(began, F.lit(start)), F.least(F.date_sub(back, 1), F.lit(end))
    out = latest_rentals(source).select("inventory_id", began.alias("began"), first.alias("first"), F.coalesce(last, F.lit(end)).alias("last"))
    out = out.where("first <= last").select("inventory_id", "began", F.explode(F.sequence("first", "last")).alias("day"))
    copies = source.snapshots("inventory", start, end).select("inventory_id", "film_id", "store_id", F.col("snapshot_date").alias("day")).distinct()
    films = source.snapshots("film", start, end).select("film_id", "rental_duration", F.col("snapshot_date").alias("day")).distinct()
    late = F.datediff("day", "began") > F.col("rental_duration")
    counts = out.join(copies, ["inventory_id", "day"]).join(films, ["film_id", "day"], "left").groupBy("day", "store_id")
    counts = counts.agg(F.count("*").alias("on_loan"), F.count_if(late).alias("overdue"))
    return copies.select("day", "store_id").distinct().join(counts, ["day", "store_id"], "left").fillna(0, ["on_loan", "overdue"])


def payment_rental_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments that fit no rental or name another customer, and rentals that nobody paid for."""
    source = SourceFolder(spark, source_dir)
    payments = source.table("payment").select("payment_id", "customer_id", "rental_id", "amount").distinct()
    rentals = latest_rentals(source).select("rental_id", F.col("customer_id").alias("renter"))
    issue = (
        F.when(F.col("rental_id").isNull(), "no_rental_id")
        .when(F.col("renter").isNull(), "unknown_rental")
        .when(F.col("renter") != F.col("customer_id"), "other_customer")
    )
    found = payments.join(rentals, "rental_id", "left").select(issue.alias("issue"), F.col("payment_id").alias("record_id"), "customer_id", "amount")
    unpaid = rentals.join(payments, "rental_id", "left_anti")
    unpaid = unpaid.select(F.lit("unpaid").alias("issue"), F.col("rental_id").alias("record_id"), F.col("renter").alias("customer_id"), F.lit(None).cast("decimal(5,2)").alias("amount"))
    return found.where("issue is not null").unionByName(unpaid)


def revenue_by_store_and_genre(spark: SparkSession, source_dir: str, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    """Takings per day, store and genre; a payment counts in full under each genre of its film, and once without any.

    Payments are summed per day and copy before the day's copies and genres are looked up.
    """
    source = SourceFolder(spark, source_dir)
    low, high = day_bounds(start)[0], day_bounds(end)[1]
    paid = source.table("payment").where((F.col("payment_date") >= F.lit(low)) & (F.col("payment_date") < F.lit(high))).distinct()
    paid = paid.withColumn("payment_day", utc_date("payment_date")).join(latest_rentals(source).select("rental_id", "inventory_id"), "rental_id", "left")
    paid = paid.groupBy("payment_day", "inventory_id").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    copies = source.snapshots("inventory", start, end).select("inventory_id", "film_id", "store_id", F.col("snapshot_date").alias("payment_day")).distinct()
    names = source.snapshots("category", start, end).select("category_id", F.col("name").alias("genre"), "snapshot_date").distinct()
    links = source.snapshots("film_category", start, end).select("film_id", "category_id", "snapshot_date").distinct()
    genres = links.join(names, ["category_id", "snapshot_date"]).withColumnRenamed("snapshot_date", "payment_day")
    rows = paid.join(copies, ["inventory_id", "payment_day"], "left").join(genres, ["film_id", "payment_day"], "left")
    return rows.groupBy("payment_day", "store_id", "category_id", "genre").agg(
        F.sum("n").alias("payments"), F.sum("amount").cast("decimal(15,2)").alias("revenue")
    )


def keyed_payments(star: SnapshotStar, end: dt.date) -> DataFrame:
    """Payments of every load day up to ``end`` with the keys of the versions open after that day's load.

    Film and store are reached through the rental as it stood at the end of the
    day. What isn't found stays NULL; the payment is loaded all the same.
    """
    low, high = day_bounds(star.start)[0], day_bounds(end)[1]
    paid = star.source.table("payment").where((F.col("payment_date") >= F.lit(low)) & (F.col("payment_date") < F.lit(high))).distinct()
    paid = paid.withColumn("load_date", utc_date("payment_date"))
    rentals = star.source.table("rental").select("rental_id", "inventory_id", "last_update")
    known = paid.select("payment_id", "rental_id", "load_date").join(rentals, "rental_id").where(utc_date("last_update") <= F.col("load_date"))
    copy = known.groupBy("payment_id").agg(F.max_by("inventory_id", "last_update").alias("inventory_id"))
    rows = rental_inventory(paid.join(copy, "payment_id", "left"), star.snapshots(end)("inventory"))
    keys = {
        key: star.day_keys(spec, end).withColumnRenamed("snapshot_date", "load_date") for key, (spec, _) in FACT_DIMENSIONS.items()
    }
    return lookup_keys(rows, keys, paid).select(
        "payment_id", "rental_id", "film_id", "store_id", date_key(utc_date("payment_date")).alias("payment_date_key"),
        "store_key", "customer_key", "film_key", "staff_key", "amount", "payment_date", "load_date",
    )


def fact_payment_loads(spark: SparkSession, source_dir: str, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    """Write the payment fact, one replaceable table for each load day, and read it back."""
    root = scratch_folder(spark, "fact_payment")
    facts = keyed_payments(SnapshotStar(spark, source_dir, start), end).checkpoint()
    days = days_between(start, end)
    for ds in days:
        replace_table(facts.where(F.col("load_date") == F.lit(ds)), f"{root}/load_date={ds}")
    return union_all([read_table(spark, f"{root}/load_date={ds}", facts.schema) for ds in days])


# -- expected results as SQL (DuckDB, source tables as views named src_<table>) -------

FILM_CATALOGUE_SQL = """
WITH g AS (SELECT film_id, list(name ORDER BY category_id) AS genres FROM (
             SELECT DISTINCT l.film_id, c.category_id, c.name FROM src_film_category l JOIN src_category c
             ON l.category_id = c.category_id AND l.snapshot_date = c.snapshot_date WHERE l.snapshot_date = DATE '2022-01-07') GROUP BY film_id)
SELECT DISTINCT f.film_id, f.title, rtrim(a.name) AS language, rtrim(b.name) AS original_language, coalesce(g.genres, []) AS genres,
  (SELECT count(DISTINCT actor_id) FROM src_film_actor x WHERE x.film_id = f.film_id AND x.snapshot_date = f.snapshot_date) AS actors,
  (SELECT count(DISTINCT inventory_id) FROM src_inventory x WHERE x.film_id = f.film_id AND x.snapshot_date = f.snapshot_date) AS copies
FROM src_film f LEFT JOIN g ON g.film_id = f.film_id
LEFT JOIN src_language a ON a.language_id = f.language_id AND a.snapshot_date = f.snapshot_date
LEFT JOIN src_language b ON b.language_id = f.original_language_id AND b.snapshot_date = f.snapshot_date
WHERE f.snapshot_date = DATE '2022-01-07'
"""

LATEST_RENTALS_SQL = """
r AS (SELECT * FROM src_rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
"""

LOAN_BALANCE_SQL = f"""
WITH {LATEST_RENTALS_SQL},
i AS (SELECT DISTINCT inventory_id, film_id, store_id, snapshot_date AS day FROM src_inventory),
f AS (SELECT DISTINCT film_id, rental_duration, snapshot_date AS day FROM src_film),
o AS (SELECT i.day, i.store_id, i.film_id, date_diff('day', CAST(r.rental_date AT TIME ZONE 'UTC' AS DATE), i.day) AS days
      FROM i JOIN r ON r.inventory_id = i.inventory_id AND CAST(r.rental_date AT TIME ZONE 'UTC' AS DATE) <= i.day
        AND (r.return_date IS NULL OR CAST(r.return_date AT TIME ZONE 'UTC' AS DATE) > i.day)),
n AS (SELECT o.day, o.store_id, count(*) AS on_loan, count(*) FILTER (WHERE o.days > f.rental_duration) AS overdue
      FROM o LEFT JOIN f ON f.film_id = o.film_id AND f.day = o.day GROUP BY ALL)
SELECT s.day, s.store_id, coalesce(on_loan, 0) AS on_loan, coalesce(overdue, 0) AS overdue
FROM (SELECT DISTINCT day, store_id FROM i) s LEFT JOIN n ON n.day = s.day AND n.store_id = s.store_id
"""

RECONCILIATION_SQL = f"""
WITH {LATEST_RENTALS_SQL}, p AS (SELECT DISTINCT * FROM src_payment)
SELECT CASE WHEN p.rental_id IS NULL THEN 'no_rental_id' WHEN r.rental_id IS NULL THEN 'unknown_rental' ELSE 'other_customer' END AS issue,
       p.payment_id AS record_id, p.customer_id, p.amount
FROM p LEFT JOIN r ON r.rental_id = p.rental_id WHERE r.rental_id IS NULL OR r.customer_id <> p.customer_id
UNION ALL
SELECT 'unpaid', r.rental_id, r.customer_id, NULL FROM r WHERE r.rental_id NOT IN (SELECT rental_id FROM p WHERE rental_id IS NOT NULL)
"""

REVENUE_SQL = f"""
WITH {LATEST_RENTALS_SQL},
p AS (SELECT DISTINCT *, CAST(payment_date AT TIME ZONE 'UTC' AS DATE) AS day FROM src_payment),
i AS (SELECT DISTINCT inventory_id, film_id, store_id, snapshot_date AS day FROM src_inventory),
g AS (SELECT DISTINCT l.film_id, l.category_id, c.name, l.snapshot_date AS day FROM src_film_category l
      JOIN src_category c ON c.category_id = l.category_id AND c.snapshot_date = l.snapshot_date)
SELECT p.day AS payment_day, i.store_id, g.category_id, g.name AS genre, count(*) AS payments, CAST(sum(p.amount) AS DECIMAL(15,2)) AS revenue
FROM p LEFT JOIN r ON r.rental_id = p.rental_id LEFT JOIN i ON i.inventory_id = r.inventory_id AND i.day = p.day
LEFT JOIN g ON g.film_id = i.film_id AND g.day = p.day
WHERE p.day BETWEEN DATE '2022-01-01' AND DATE '2022-01-07' GROUP BY ALL
"""
