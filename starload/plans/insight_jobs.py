"""What rentals and customer records tell about films and customers, read straight from the extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.affinity import linked_items
from starload.operators.components import connected_components
from starload.operators.intervals import daily_use
from starload.plans.history_jobs import FIRST_DAY, LAST_DAY
from starload.plans.report_jobs import LATEST_RENTALS_SQL
from starload.sources.snapshots import SourceFolder


def _rentals(source: SourceFolder, *columns: str) -> DataFrame:
    """The given columns of each rental as last updated."""
    newest = F.max_by(F.struct(*columns), "last_update").alias("v")
    return source.table("rental").groupBy("rental_id").agg(newest).select("rental_id", "v.*")


def film_stock_utilisation(spark: SparkSession, source_dir: str, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    """The share of time that each store's copies of a film were on loan, to decide what to buy, move or retire.

    A copy counts for the store and film of that day's snapshot. Time in which several rentals hold one
    copy counts once; it is also given as ``conflict_hours``, since only one of them can be right.
    """
    source = SourceFolder(spark, source_dir)
    copies = source.snapshots("inventory", start, end).select("inventory_id", "film_id", "store_id", F.col("snapshot_date").alias("day")).distinct()
    rentals = _rentals(source, "inventory_id", "rental_date", "return_date")
    use = daily_use(rentals, "inventory_id", F.col("rental_date"), F.col("return_date"), start, end)
    per_copy = copies.join(use, ["inventory_id", "day"], "left").groupBy("inventory_id", "store_id", "film_id").agg(
        F.count("*").alias("days"), F.sum("used").alias("used"), F.sum("contested").alias("contested")
    )
    loan, conflict = (F.coalesce(F.sum(c), F.lit(0)) / F.lit(3_600_000_000) for c in ("used", "contested"))
    hours = F.sum("days") * 24
    return per_copy.groupBy("store_id", "film_id").agg(
        F.count("*").alias("copies"), hours.alias("available_hours"), loan.alias("loan_hours"), (loan / hours).alias("share"), conflict.alias("conflict_hours")
    )


def films_rented_together(spark: SparkSession, source_dir: str, most: int = 10) -> DataFrame:
    """The films most strongly linked to each film by shared renters, for recommendations and shelf plans.

    Renters of many films say little about any two of them, and count accordingly.
    """
    source = SourceFolder(spark, source_dir)
    films = source.table("inventory").groupBy("inventory_id").agg(F.max_by("film_id", "snapshot_date").alias("film_id"))
    rented = _rentals(source, "customer_id", "inventory_id").join(films, "inventory_id")
    linked = linked_items(rented, "customer_id", "film_id", most)
    return linked.select(F.col("item").alias("film_id"), "rank", F.col("companion").alias("companion_id"), "strength")


def customer_contact_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who ever shared an address or email, directly or through others: households and double registrations.

    Everyone with the same contact is linked to the smallest customer who has it, so a contact of very many
    customers makes as many links as it has customers.
    """
    customers = SourceFolder(spark, source_dir).table("customer")
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    contacts = F.array(
        F.struct(F.lit("address").alias("kind"), F.col("address_id").cast("string").alias("contact")), F.struct(F.lit("email").alias("kind"), email.alias("contact"))
    )
    known = customers.select("customer_id", F.inline(contacts)).where("contact <> ''").distinct()
    first = known.groupBy("kind", "contact").agg(F.min("customer_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    edges = known.join(first, ["kind", "contact"]).select(F.col("customer_id").alias("a"), "b")
    groups = connected_components(edges)
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(F.col("vertex").alias("customer_id"), F.col("component").alias("group_id"), "group_size")


# -- expected results as SQL (DuckDB, source tables as views named src_<table>) -------

STOCK_UTILISATION_SQL = f"""
WITH {LATEST_RENTALS_SQL},
i AS (SELECT DISTINCT inventory_id, film_id, store_id, snapshot_date AS day, epoch_us(CAST(snapshot_date AS TIMESTAMP)) AS low
      FROM src_inventory WHERE snapshot_date BETWEEN DATE '2022-01-01' AND DATE '2022-01-07'),
u AS (SELECT i.*, greatest(low, epoch_us(rental_date)) AS a, least(low + 86400000000, coalesce(epoch_us(return_date), low + 86400000000)) AS b
      FROM i JOIN r ON r.inventory_id = i.inventory_id WHERE return_date IS NULL OR return_date > rental_date),
v AS (SELECT * FROM u WHERE a < b),
cuts AS (SELECT inventory_id, day, a AS cut FROM v UNION SELECT inventory_id, day, b FROM v),
parts AS (SELECT *, lead(cut) OVER (PARTITION BY inventory_id, day ORDER BY cut) AS until FROM cuts),
held AS (SELECT p.inventory_id, p.day, p.until - p.cut AS length, count(*) AS rentals FROM parts p
         JOIN v ON v.inventory_id = p.inventory_id AND v.day = p.day AND v.a <= p.cut AND v.b >= p.until GROUP BY p.inventory_id, p.day, p.cut, p.until),
days AS (SELECT inventory_id, day, sum(length) AS used, sum(length) FILTER (WHERE rentals > 1) AS contested FROM held GROUP BY ALL)
SELECT i.store_id, i.film_id, count(DISTINCT i.inventory_id) AS copies, 24 * count(*) AS available_hours,
       coalesce(sum(used), 0) / 3600000000 AS loan_hours, coalesce(sum(used), 0) / 3600000000 / (24 * count(*)) AS share,
       coalesce(sum(contested), 0) / 3600000000 AS conflict_hours
FROM i LEFT JOIN days d ON d.inventory_id = i.inventory_id AND d.day = i.day GROUP BY i.store_id, i.film_id
"""

RENTED_TOGETHER_SQL = f"""
WITH {LATEST_RENTALS_SQL},
f AS (SELECT inventory_id, max_by(film_id, snapshot_date) AS film_id FROM src_inventory GROUP BY ALL),
c AS (SELECT DISTINCT customer_id, film_id FROM r JOIN f USING (inventory_id)),
n AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS n FROM c),
s AS (SELECT a.film_id, b.film_id AS companion_id, round(sum(1 / (a.n - 1)), 9) AS strength
      FROM n a JOIN n b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY ALL)
SELECT film_id, CAST(row_number() OVER (PARTITION BY film_id ORDER BY strength DESC, companion_id) AS INTEGER) AS rank, companion_id, strength
FROM s QUALIFY rank <= 10
"""

CONTACT_GROUPS_SQL = """
WITH RECURSIVE c AS (
  SELECT customer_id, 'a' || address_id AS contact FROM src_customer
  UNION SELECT customer_id, 'e' || lower(trim(email)) FROM src_customer WHERE trim(email) <> ''),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM c a JOIN c b USING (contact)),
reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b)
SELECT a AS customer_id, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY a HAVING count(*) > 1
"""
