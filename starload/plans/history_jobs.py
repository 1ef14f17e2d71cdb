"""Jobs over dimension histories: diffs, merges, rollbacks and history reports.

Each job takes ``(spark, source_dir)`` where ``source_dir`` holds the
``src_<table>.parquet`` extracts, plus keyword parameters for the days it
looks at (their defaults are days of the bundled extracts, 2022-01-01 to
2022-01-07). Jobs that only inspect a history compute it in closed form
(``SnapshotStar``); jobs that keep a history write it with the ``Warehouse``,
day by day, under a fresh folder of the shared checkpoint directory.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.hashing import content_key
from starload.functions.temporal import OPEN
from starload.operators import history as H
from starload.plans.closed_form import SnapshotStar
from starload.plans.specs import ACTOR, CUSTOMER, DIMENSIONS, FILM, FILM_ACTOR, STAFF, STORE, VERSIONED_TABLES, DimensionSpec
from starload.plans.warehouse import Warehouse, days_between, union_all
from starload.sources.schemas import GENRE_FLAGS
from starload.sources.snapshots import SourceFolder
from starload.sources.storage import scratch_folder

FIRST_DAY = dt.date(2022, 1, 1)
LAST_DAY = dt.date(2022, 1, 7)
DAY = dt.timedelta(days=1)


def _out(spec: DimensionSpec) -> list[str]:
    """History columns as published (without the internal ``row_hash``)."""
    return [*spec.columns, "valid_from", "valid_to"]


# -- building blocks on the actor dimension ----------------------------------


def diff_actor_snapshot(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 4)) -> DataFrame:
    """Flag each actor I/U/D/unchanged by comparing the ``ds`` snapshot with the open rows of ``ds - 1``."""
    changes = SnapshotStar(spark, source_dir, FIRST_DAY).change_set(ACTOR, ds)
    return changes.select("actor_id", "first_name", "last_name", "last_update", H.FLAG)


def diff_customer_snapshot(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 2)) -> DataFrame:
    """Flag each customer's change on ``ds`` over the fifteen tracked (flattened) attributes."""
    changes = SnapshotStar(spark, source_dir, FIRST_DAY).change_set(CUSTOMER, ds)
    return changes.select("customer_id", H.FLAG)


def select_change_rows(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 4)) -> DataFrame:
    """Change-set rows to close (U, D) and to open (I, U); a U row appears under both actions."""
    changes = SnapshotStar(spark, source_dir, FIRST_DAY).change_set(ACTOR, ds)
    return union_all(
        [
            H.select_changes(changes, action).select("actor_id", H.FLAG, F.lit(action).alias("action"))
            for action in ("close", "open")
        ]
    )


def match_rows_to_close(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 5)) -> DataFrame:
    """Every actor history row after ``ds - 1`` with ``to_close`` for the ``ds`` change set."""
    star = SnapshotStar(spark, source_dir, FIRST_DAY)
    matched = H.match_rows_to_close(star.history(ACTOR, ds - DAY), star.change_set(ACTOR, ds), ACTOR.natural_key)
    return matched.select("actor_id", "valid_from", "to_close")


def close_versions(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 5)) -> DataFrame:
    """The actor history after ``ds - 1`` with the versions closed by ``ds``'s updates and deletions."""
    star = SnapshotStar(spark, source_dir, FIRST_DAY)
    closed = H.close_versions(star.history(ACTOR, ds - DAY), star.change_set(ACTOR, ds), ACTOR.natural_key, ds)
    return closed.select("actor_id", "first_name", "last_name", "valid_from", "valid_to")


def open_versions(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 5)) -> DataFrame:
    """New ``[ds, 9999-12-31]`` actor versions for inserts and updates of ``ds``."""
    changes = SnapshotStar(spark, source_dir, FIRST_DAY).change_set(ACTOR, ds)
    return H.open_versions(changes, ACTOR, ds).select(*_out(ACTOR))


def merge_day_changes(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 5)) -> DataFrame:
    """Apply ``ds``'s change set to the actor history of ``ds - 1``: close, then open."""
    star = SnapshotStar(spark, source_dir, FIRST_DAY)
    merged = H.apply_changes(star.history(ACTOR, ds - DAY), star.change_set(ACTOR, ds), ACTOR, ds)
    return merged.select(*_out(ACTOR))


def open_rows(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2022, 1, 5)) -> DataFrame:
    """The open actor versions after loading ``as_of``."""
    return SnapshotStar(spark, source_dir, FIRST_DAY).open_rows(ACTOR, as_of).select(*_out(ACTOR))


def rollback_history(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 4)) -> DataFrame:
    """Undo every change of the customer history (after ``LAST_DAY``) made on or after ``ds``."""
    history = SnapshotStar(spark, source_dir, FIRST_DAY).history(CUSTOMER, LAST_DAY)
    return H.rollback(history, ds).select("customer_id", "valid_from", "valid_to", "customer_key")


def align_snapshot_open_rows(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 4)) -> DataFrame:
    """Line up the ``ds`` actor snapshot with the open rows of ``ds - 1`` by ``actor_id``."""
    star = SnapshotStar(spark, source_dir, FIRST_DAY)
    snap = star.day(ds)("actor").select(
        "actor_id",
        F.col("first_name").alias("new_first_name"),
        F.col("last_name").alias("new_last_name"),
        F.lit(True).alias("_s"),
    ).distinct()
    old = star.open_rows(ACTOR, ds - DAY).select(
        "actor_id",
        F.col("first_name").alias("old_first_name"),
        F.col("last_name").alias("old_last_name"),
        F.lit(True).alias("_h"),
    )
    aligned = H.align(snap, old, ["actor_id"])
    return aligned.select(
        "actor_id",
        F.col("_s").isNotNull().alias("in_snapshot"),
        F.col("_h").isNotNull().alias("in_history"),
        "new_first_name",
        "new_last_name",
        "old_first_name",
        "old_last_name",
    )


def align_link_open_rows(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 5)) -> DataFrame:
    """Line up the distinct ``ds`` film-actor links with the open bridge rows of ``ds - 1`` on both ids."""
    star = SnapshotStar(spark, source_dir, FIRST_DAY)
    links = star.day(ds)("film_actor").select("film_id", "actor_id").distinct().withColumn("_s", F.lit(True))
    bridge = star.open_rows(FILM_ACTOR, ds - DAY).select("film_id", "actor_id", F.lit(True).alias("_h"))
    aligned = H.align(links, bridge, ["film_id", "actor_id"])
    return aligned.select(
        "film_id", "actor_id", F.col("_s").isNotNull().alias("in_snapshot"), F.col("_h").isNotNull().alias("in_history")
    )


def diff_film_actor_links(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 5)) -> DataFrame:
    """Flag each film-actor link of ``ds``; a new version of either parent makes a ``U``."""
    changes = SnapshotStar(spark, source_dir, FIRST_DAY).change_set(FILM_ACTOR, ds)
    return changes.select("film_id", "actor_id", H.FLAG)


def resolve_link_parent_keys(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 5)) -> DataFrame:
    """Each distinct link of ``ds`` with its parents' open keys after loading ``ds`` (NULL when not open)."""
    star = SnapshotStar(spark, source_dir, FIRST_DAY)
    links = star.day(ds)("film_actor").select("film_id", "actor_id").distinct()
    films = star.open_rows(FILM, ds).select("film_id", "film_key")
    actors = star.open_rows(ACTOR, ds).select("actor_id", "actor_key")
    return links.join(films, "film_id", "left").join(actors, "actor_id", "left").select(
        "film_id", "actor_id", "film_key", "actor_key"
    )


def compare_key_styles(spark: SparkSession, source_dir: str, end: dt.date = LAST_DAY) -> DataFrame:
    """How many actor versions content keys (a hash of the names) merge, against per-version keys."""
    history = SnapshotStar(spark, source_dir, FIRST_DAY).history(ACTOR, end)
    per_content = history.withColumn("_ck", content_key(["first_name", "last_name"])).groupBy("_ck").agg(
        F.count("*").alias("n"), F.count_distinct("actor_key").alias("k")
    )
    return per_content.agg(
        F.sum("n").cast("bigint").alias("versions"),
        F.sum("k").cast("bigint").alias("versioned_keys"),
        F.count("*").alias("content_keys"),
        F.count_if(F.col("n") > 1).alias("shared_content_keys"),
    )


# -- stored histories, loaded day by day -------------------------------------


def _loaded(spark: SparkSession, source_dir: str, name: str, dims: Sequence[DimensionSpec], bridge: bool,
            start: dt.date, end: dt.date) -> Warehouse:
    wh = Warehouse(spark, scratch_folder(spark, name), dimensions=dims, bridge=bridge, fact=False)
    wh.backfill(SourceFolder(spark, source_dir), start, end)
    return wh


def dim_actor_history(spark: SparkSession, source_dir: str, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    """Type 2 history of actors, loaded and stored day by day over ``[start, end]``."""
    return _loaded(spark, source_dir, "dim_actor", [ACTOR], False, start, end).history(ACTOR).select(*_out(ACTOR))


def dim_customer_history(spark: SparkSession, source_dir: str, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    """Type 2 history of customers with flattened address, city and country."""
    wh = _loaded(spark, source_dir, "dim_customer", [CUSTOMER], False, start, end)
    return wh.history(CUSTOMER).select(*_out(CUSTOMER))


def dim_film_history(spark: SparkSession, source_dir: str, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    """Type 2 history of films with their sixteen genre flags."""
    return _loaded(spark, source_dir, "dim_film", [FILM], False, start, end).history(FILM).select(*_out(FILM))


def dim_staff_history(spark: SparkSession, source_dir: str, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    """Type 2 history of staff: eight tracked attributes, four stored."""
    return _loaded(spark, source_dir, "dim_staff", [STAFF], False, start, end).history(STAFF).select(*_out(STAFF))


def dim_store_history(spark: SparkSession, source_dir: str, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    """Type 2 history of stores with manager names and flattened geography."""
    return _loaded(spark, source_dir, "dim_store", [STORE], False, start, end).history(STORE).select(*_out(STORE))


def dim_film_actor_history(spark: SparkSession, source_dir: str, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    """Type 2 history of film-actor links, loaded after both parent dimensions each day."""
    wh = _loaded(spark, source_dir, "dim_film_actor", [ACTOR, FILM], True, start, end)
    return wh.history(FILM_ACTOR).select(*_out(FILM_ACTOR))


# -- reports over histories --------------------------------------------------


def snapshot_change_summary(spark: SparkSession, source_dir: str, end: dt.date = LAST_DAY) -> DataFrame:
    """Inserts, updates, deletions and unchanged rows per versioned table and day (zeros included)."""
    star = SnapshotStar(spark, source_dir, FIRST_DAY)
    parts = [
        H.flag_counts(star.change_flags(spec, end), by=["ds"]).select(
            F.lit(spec.table).alias("table_name"), "ds", H.FLAG, "rows"
        )
        for spec in VERSIONED_TABLES
    ]
    cells = [(s.table, d, f) for s in VERSIONED_TABLES for d in days_between(FIRST_DAY, end) for f in ("I", "U", "D", "N")]
    every = spark.createDataFrame(cells, f"table_name string, ds date, {H.FLAG} string")
    return every.join(union_all(parts), ["table_name", "ds", H.FLAG], "left").fillna(0, ["rows"])


def dimension_change_audit(spark: SparkSession, source_dir: str, end: dt.date = LAST_DAY) -> DataFrame:
    """What each day's load did to every entity of the five dimensions, and which tracked columns changed.

    Each day's rows meet those of the day before by natural key; values are compared, never shown.
    """
    star = SnapshotStar(spark, source_dir, FIRST_DAY)
    parts = []
    for spec in DIMENSIONS:
        key = spec.natural_key[0]
        rows = star.prepared(spec, end).select(key, "snapshot_date", *spec.tracked).distinct()
        today = rows.select(F.col(key).alias("id"), F.col("snapshot_date").alias("ds"), F.struct(*spec.tracked).alias("new"))
        before = rows.select(F.col(key).alias("id"), F.date_add("snapshot_date", 1).alias("ds"), F.struct(*spec.tracked).alias("old"))
        differing = F.concat_ws(",", *[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), c) for c in spec.tracked])
        both = today.join(before.where(F.col("ds") <= F.lit(end)), ["id", "ds"], "full")
        changed = F.when(F.col("old").isNotNull() & F.col("new").isNotNull(), differing).otherwise("")
        flag = F.when(F.col("old").isNull(), "I").when(F.col("new").isNull(), "D").when(changed != "", "U").otherwise("N")
        parts.append(both.select(F.lit(spec.table).alias("table_name"), "id", "ds", flag.alias(H.FLAG), changed.alias("changed")))
    return union_all(parts)


def integrity_counts(history: DataFrame, latest: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row: ``overlaps``, ``multi_open``, ``stale_open`` and ``bad_range`` of one history.

    ``latest`` holds the natural key and ``row_hash`` of the last snapshot's rows.
    Overlaps are counted by a sweep over start and end events per natural key
    (a window sorted by day, starts before ends on the same day): at each start,
    the versions still open overlap it. No pairs are generated, and one pass
    over the history gives the first three counts; stale open rows come from
    one join with ``latest``.
    """
    keys = list(spec.natural_key)
    is_open = F.col("valid_to") == F.lit(OPEN)

    # A reversed range covers no day: it takes part in the sweep with weight 0.
    weight = F.when(F.col("valid_to") >= F.col("valid_from"), 1).otherwise(0)

    def event(day, kind, other, opened, bad):
        return F.struct(
            day.alias("_day"), F.lit(kind).alias("_kind"), other.alias("_other"), weight.alias("_w"),
            opened.alias("_open"), bad.alias("_bad"),
        )

    events = history.select(
        *keys,
        F.explode(
            F.array(
                event(F.col("valid_from"), 0, F.col("valid_to"), is_open, F.col("valid_to") < F.col("valid_from")),
                event(F.col("valid_to"), 1, F.col("valid_from"), F.lit(False), F.lit(False)),
            )
        ).alias("_e"),
    ).select(*keys, "_e.*")
    w = Window.partitionBy(*keys).orderBy("_day", "_kind", "_other").rowsBetween(Window.unboundedPreceding, -1)
    delta = F.when(F.col("_kind") == 0, F.col("_w")).otherwise(-F.col("_w"))
    active = F.coalesce(F.sum(delta).over(w), F.lit(0))
    starts = (F.col("_kind") == 0) & (F.col("_w") == 1)
    per_key = events.select("*", active.alias("_active")).groupBy(*keys).agg(
        F.sum(F.when(starts, F.col("_active")).otherwise(0)).alias("_overlaps"),
        F.count_if(F.col("_open")).alias("_opens"),
        F.count_if(F.col("_bad")).alias("_bad"),
    )
    latest = latest.select(*keys, F.col(H.HASH).alias("_latest"))
    stale = (
        history.where(is_open).join(latest, keys, "left")
        .select(F.count_if(F.col("_latest").isNull() | (F.col("_latest") != F.col(H.HASH))))
        .scalar()
    )
    return per_key.agg(
        F.coalesce(F.sum("_overlaps"), F.lit(0)).cast("bigint").alias("overlaps"),
        F.count_if(F.col("_opens") > 1).alias("multi_open"),
        stale.cast("bigint").alias("stale_open"),
        F.coalesce(F.sum("_bad"), F.lit(0)).cast("bigint").alias("bad_range"),
    )


def history_integrity_check(spark: SparkSession, source_dir: str, end: dt.date = LAST_DAY) -> DataFrame:
    """Overlapping versions, ids with several open rows, stale open rows and reversed ranges, per table."""
    star = SnapshotStar(spark, source_dir, FIRST_DAY)
    star.store_version_days(end, VERSIONED_TABLES)
    parts = []
    for spec in VERSIONED_TABLES:
        # The last day's rows and their hashes, from the same per-day view the history is built from.
        latest_rows = star.version_days(spec, end).where(F.col("snapshot_date") == F.lit(end))
        counts = integrity_counts(star.history(spec, end), latest_rows, spec)
        parts.append(counts.select(F.lit(spec.table).alias("table_name"), "*"))
    return union_all(parts)


def dimension_as_of_date(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2022, 1, 4),
                         end: dt.date = LAST_DAY) -> DataFrame:
    """Each customer's version valid on ``as_of``, read from the history after ``end``."""
    history = SnapshotStar(spark, source_dir, FIRST_DAY).history(CUSTOMER, end)
    valid = history.where((F.col("valid_from") <= F.lit(as_of)) & (F.col("valid_to") >= F.lit(as_of)))
    return valid.select(
        "customer_key", "customer_id", "first_name", "last_name", "email", "city", "country", "valid_from", "valid_to"
    )


def customer_version_counts(spark: SparkSession, source_dir: str, end: dt.date = LAST_DAY) -> DataFrame:
    """Versions per customer, whether one is open, and the first ``valid_from``."""
    history = SnapshotStar(spark, source_dir, FIRST_DAY).history(CUSTOMER, end)
    return history.groupBy("customer_id").agg(
        F.count("*").alias("versions"),
        F.bool_or(F.col("valid_to") == F.lit(OPEN)).alias("is_open"),
        F.min("valid_from").alias("first_seen"),
    )


def _consecutive(rows: DataFrame, key: str) -> DataFrame:
    """Join each day's rows to the previous day's rows of the same key (columns of day d - 1 prefixed ``prev_``)."""
    prev = rows.select(
        key,
        F.date_add("snapshot_date", 1).alias("snapshot_date"),
        *[F.col(c).alias(f"prev_{c}") for c in rows.columns if c not in (key, "snapshot_date")],
    )
    return rows.join(prev, [key, "snapshot_date"], "inner")


def untracked_only_changes(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2022, 1, 2),
                           end: dt.date = LAST_DAY) -> DataFrame:
    """Customers whose source row changed from one day to the next with no tracked attribute changed."""
    source = SourceFolder(spark, source_dir)
    rows = source.snapshots("customer", start - DAY, end).distinct()
    pairs = _consecutive(rows, "customer_id").where(F.col("snapshot_date") >= F.lit(start))
    tracked = ("first_name", "last_name", "email", "create_date", "active", "address_id")
    untracked = ("store_id", "activebool", "last_update")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    differs = [~F.col(c).eqNullSafe(F.col(f"prev_{c}")) for c in untracked]
    changed = F.concat_ws(",", *[F.when(d, F.lit(c)) for c, d in zip(untracked, differs)])
    any_diff = differs[0] | differs[1] | differs[2]
    return pairs.where(same & any_diff).select("snapshot_date", "customer_id", changed.alias("changed"))


def city_rename_impact(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2022, 1, 2),
                       end: dt.date = LAST_DAY) -> DataFrame:
    """Cities renamed between consecutive days, with the customers and stores whose rows they touch."""
    source = SourceFolder(spark, source_dir)
    cities = source.snapshots("city", start - DAY, end).select("city_id", "city", "snapshot_date").distinct()
    renamed = (
        _consecutive(cities, "city_id")
        .where((F.col("snapshot_date") >= F.lit(start)) & (F.col("city") != F.col("prev_city")))
        .select("snapshot_date", "city_id", F.col("prev_city").alias("old_city"), F.col("city").alias("new_city"))
    )
    address = source.snapshots("address", start, end).select("address_id", "city_id", "snapshot_date").distinct()

    def touched(table: str, key: str) -> DataFrame:
        ids = source.snapshots(table, start - DAY, end).select(key, "address_id", "snapshot_date").distinct()
        both = _consecutive(ids.select(key, "snapshot_date", "address_id"), key)
        return (
            both.join(address, ["address_id", "snapshot_date"], "inner")
            .groupBy("snapshot_date", "city_id")
            .agg(F.count_distinct(key).alias(f"{table}s"))
        )

    out = renamed.join(touched("customer", "customer_id"), ["snapshot_date", "city_id"], "left").join(
        touched("store", "store_id"), ["snapshot_date", "city_id"], "left"
    )
    return out.select(
        "snapshot_date", "city_id", "old_city", "new_city",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("stores", F.lit(0)).cast("bigint").alias("stores"),
    )


# -- expected results as SQL (DuckDB, source tables as views named src_<table>) -------
#
# These state the same results another way: a diff compares two consecutive
# snapshots (after loading day d - 1 the open rows hold day d - 1's tracked
# values), and a history is a gaps-and-islands query over all days.


def _token_sql(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL THEN '-' ELSE CAST(strlen(CAST({expr} AS VARCHAR)) AS VARCHAR) || ':' || CAST({expr} AS VARCHAR) END"


def _version_key_sql(id_col: str, day: str) -> str:
    return f"md5({_token_sql(id_col)} || {_token_sql(day)})"


def _islands_sql(rows: str, id_col: str, tracked: Sequence[str], out: Sequence[str], key: str, end: str) -> str:
    """History of ``rows`` (one per id and day): a version opens where the id was absent the day before or its tracked values changed."""
    track = "ROW(" + ", ".join(tracked) + ")"
    cols = ", ".join(out)
    return f"""
WITH s AS ({rows}),
m AS (SELECT *, lag(snapshot_date) OVER w AS _pd, lag({track}) OVER w AS _pt, {track} AS _t
      FROM s WINDOW w AS (PARTITION BY {id_col} ORDER BY snapshot_date)),
g AS (SELECT *, _pd IS NULL OR _pd <> snapshot_date - 1 OR _pt IS DISTINCT FROM _t AS _start FROM m),
v AS (SELECT *, sum(CASE WHEN _start THEN 1 ELSE 0 END) OVER (PARTITION BY {id_col} ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS _v FROM g),
e AS (SELECT {id_col}, _v, max(snapshot_date) AS _last FROM v GROUP BY {id_col}, _v)
SELECT {_version_key_sql('o.' + id_col, 'o.snapshot_date')} AS {key}, {', '.join('o.' + c for c in out)},
       o.snapshot_date AS valid_from,
       CASE WHEN e._last >= DATE '{end}' THEN DATE '9999-12-31' ELSE e._last END AS valid_to
FROM v o JOIN e ON o.{id_col} = e.{id_col} AND o._v = e._v
WHERE o._start
""".replace("{cols}", cols)


_ACTOR_ROWS = "SELECT DISTINCT actor_id, first_name, last_name, last_update, snapshot_date FROM src_actor WHERE snapshot_date BETWEEN DATE '2022-01-01' AND DATE '{end}'"

ACTOR_HISTORY_SQL = _islands_sql(
    _ACTOR_ROWS.format(end="2022-01-07"), "actor_id", ("first_name", "last_name"),
    ("actor_id", "first_name", "last_name", "last_update"), "actor_key", "2022-01-07",
)

OPEN_ACTORS_SQL = (
    "SELECT * FROM ("
    + _islands_sql(
        _ACTOR_ROWS.format(end="2022-01-05"), "actor_id", ("first_name", "last_name"),
        ("actor_id", "first_name", "last_name", "last_update"), "actor_key", "2022-01-05",
    )
    + ") WHERE valid_to = DATE '9999-12-31'"
)

STAFF_HISTORY_SQL = _islands_sql(
    "SELECT DISTINCT staff_id, first_name, last_name, address_id, email, store_id, active, username, password, "
    "last_update, snapshot_date FROM src_staff WHERE snapshot_date BETWEEN DATE '2022-01-01' AND DATE '2022-01-07'",
    "staff_id", ("first_name", "last_name", "address_id", "email", "store_id", "active", "username", "password"),
    ("staff_id", "first_name", "last_name", "store_id", "active", "last_update"), "staff_key", "2022-01-07",
)


def _flat_customers_sql(day_filter: str) -> str:
    return f"""
SELECT c.customer_id, c.first_name, c.last_name, c.email, c.create_date, c.active, c.address_id, a.address,
       a.address2, a.district, a.city_id, ci.city, a.postal_code, ci.country_id, co.country, a.phone,
       c.last_update, c.snapshot_date
FROM (SELECT DISTINCT customer_id, first_name, last_name, email, create_date, active, address_id, last_update, snapshot_date
      FROM src_customer WHERE {day_filter}) c
LEFT JOIN (SELECT DISTINCT * EXCLUDE (last_update) FROM src_address) a
       ON c.address_id = a.address_id AND c.snapshot_date = a.snapshot_date
LEFT JOIN (SELECT DISTINCT * EXCLUDE (last_update) FROM src_city) ci
       ON a.city_id = ci.city_id AND c.snapshot_date = ci.snapshot_date
LEFT JOIN (SELECT DISTINCT * EXCLUDE (last_update) FROM src_country) co
       ON ci.country_id = co.country_id AND c.snapshot_date = co.snapshot_date
"""


_CUSTOMER_TRACKED = (
    "first_name", "last_name", "email", "create_date", "active", "address_id", "address", "address2", "district",
    "city_id", "city", "postal_code", "country_id", "country", "phone",
)

CUSTOMER_HISTORY_SQL = f"""
SELECT customer_key, customer_id, first_name, last_name, email, create_date, CAST(active AS BOOLEAN) AS active,
       address_id, address, address2, district, city_id, city, postal_code, country_id, country, phone, last_update,
       valid_from, valid_to
FROM ({_islands_sql(_flat_customers_sql("snapshot_date BETWEEN DATE '2022-01-01' AND DATE '2022-01-07'"), "customer_id",
                    _CUSTOMER_TRACKED, ("customer_id", *_CUSTOMER_TRACKED, "last_update"), "customer_key", "2022-01-07")})
"""

ACTOR_CHANGES_SQL = """
WITH cur AS (SELECT DISTINCT actor_id, first_name, last_name, last_update FROM src_actor WHERE snapshot_date = DATE '2022-01-04'),
prev AS (SELECT DISTINCT actor_id, first_name, last_name FROM src_actor WHERE snapshot_date = DATE '2022-01-03')
SELECT coalesce(cur.actor_id, prev.actor_id) AS actor_id, cur.first_name, cur.last_name, cur.last_update,
       CASE WHEN prev.actor_id IS NULL THEN 'I' WHEN cur.actor_id IS NULL THEN 'D'
            WHEN cur.first_name IS DISTINCT FROM prev.first_name OR cur.last_name IS DISTINCT FROM prev.last_name THEN 'U'
       END AS chg_flag
FROM cur FULL OUTER JOIN prev ON cur.actor_id = prev.actor_id
"""

CUSTOMER_CHANGES_SQL = f"""
WITH cur AS ({_flat_customers_sql("snapshot_date = DATE '2022-01-02'")}),
prev AS ({_flat_customers_sql("snapshot_date = DATE '2022-01-01'")})
SELECT coalesce(cur.customer_id, prev.customer_id) AS customer_id,
       CASE WHEN prev.customer_id IS NULL THEN 'I' WHEN cur.customer_id IS NULL THEN 'D'
            WHEN ROW({', '.join('cur.' + c for c in _CUSTOMER_TRACKED)}) IS DISTINCT FROM ROW({', '.join('prev.' + c for c in _CUSTOMER_TRACKED)}) THEN 'U'
       END AS chg_flag
FROM cur FULL OUTER JOIN prev ON cur.customer_id = prev.customer_id
"""

UNTRACKED_CUSTOMER_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM src_customer WHERE snapshot_date BETWEEN DATE '2022-01-01' AND DATE '2022-01-07')
SELECT cur.snapshot_date, cur.customer_id,
       concat_ws(',', CASE WHEN cur.store_id IS DISTINCT FROM p.store_id THEN 'store_id' END,
                      CASE WHEN cur.activebool IS DISTINCT FROM p.activebool THEN 'activebool' END,
                      CASE WHEN cur.last_update IS DISTINCT FROM p.last_update THEN 'last_update' END) AS changed
FROM c cur JOIN c p ON cur.customer_id = p.customer_id AND p.snapshot_date = cur.snapshot_date - 1
WHERE cur.snapshot_date >= DATE '2022-01-02'
  AND cur.first_name IS NOT DISTINCT FROM p.first_name AND cur.last_name IS NOT DISTINCT FROM p.last_name
  AND cur.email IS NOT DISTINCT FROM p.email AND cur.create_date IS NOT DISTINCT FROM p.create_date
  AND cur.active IS NOT DISTINCT FROM p.active AND cur.address_id IS NOT DISTINCT FROM p.address_id
  AND (cur.store_id IS DISTINCT FROM p.store_id OR cur.activebool IS DISTINCT FROM p.activebool
       OR cur.last_update IS DISTINCT FROM p.last_update)
"""

CITY_RENAMES_SQL = """
WITH ci AS (SELECT DISTINCT city_id, city, snapshot_date FROM src_city),
r AS (SELECT cur.snapshot_date, cur.city_id, p.city AS old_city, cur.city AS new_city
      FROM ci cur JOIN ci p ON cur.city_id = p.city_id AND p.snapshot_date = cur.snapshot_date - 1
      WHERE cur.snapshot_date BETWEEN DATE '2022-01-02' AND DATE '2022-01-07' AND cur.city <> p.city),
a AS (SELECT DISTINCT address_id, city_id, snapshot_date FROM src_address),
cu AS (SELECT DISTINCT cur.snapshot_date, cur.customer_id AS id, cur.address_id
       FROM src_customer cur JOIN src_customer p ON cur.customer_id = p.customer_id AND p.snapshot_date = cur.snapshot_date - 1),
st AS (SELECT DISTINCT cur.snapshot_date, cur.store_id AS id, cur.address_id
       FROM src_store cur JOIN src_store p ON cur.store_id = p.store_id AND p.snapshot_date = cur.snapshot_date - 1),
cc AS (SELECT x.snapshot_date, a.city_id, count(DISTINCT x.id) AS n FROM cu x
       JOIN a ON x.address_id = a.address_id AND x.snapshot_date = a.snapshot_date GROUP BY ALL),
sc AS (SELECT x.snapshot_date, a.city_id, count(DISTINCT x.id) AS n FROM st x
       JOIN a ON x.address_id = a.address_id AND x.snapshot_date = a.snapshot_date GROUP BY ALL)
SELECT r.snapshot_date, r.city_id, r.old_city, r.new_city, coalesce(cc.n, 0) AS customers, coalesce(sc.n, 0) AS stores
FROM r LEFT JOIN cc ON r.snapshot_date = cc.snapshot_date AND r.city_id = cc.city_id
       LEFT JOIN sc ON r.snapshot_date = sc.snapshot_date AND r.city_id = sc.city_id
"""


def day_keys_sql(rows: str, id_col: str, tracked: Sequence[str], key: str) -> str:
    """``(id, snapshot_date, key)``: the key of the version each present day belongs to."""
    track = "ROW(" + ", ".join(tracked) + ")"
    return f"""
WITH s AS ({rows}),
m AS (SELECT *, lag(snapshot_date) OVER w AS _pd, lag({track}) OVER w AS _pt, {track} AS _t
      FROM s WINDOW w AS (PARTITION BY {id_col} ORDER BY snapshot_date)),
g AS (SELECT *, _pd IS NULL OR _pd <> snapshot_date - 1 OR _pt IS DISTINCT FROM _t AS _start FROM m),
v AS (SELECT *, sum(CASE WHEN _start THEN 1 ELSE 0 END) OVER (PARTITION BY {id_col} ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS _v FROM g),
o AS (SELECT {id_col}, _v, snapshot_date AS _from FROM v WHERE _start)
SELECT v.{id_col}, v.snapshot_date, {_version_key_sql('v.' + id_col, 'o._from')} AS {key}
FROM v JOIN o ON v.{id_col} = o.{id_col} AND v._v = o._v
"""


_GEOGRAPHY_JOINS = """
LEFT JOIN (SELECT DISTINCT * EXCLUDE (last_update) FROM src_address) a
       ON b.address_id = a.address_id AND b.snapshot_date = a.snapshot_date
LEFT JOIN (SELECT DISTINCT * EXCLUDE (last_update) FROM src_city) ci
       ON a.city_id = ci.city_id AND b.snapshot_date = ci.snapshot_date
LEFT JOIN (SELECT DISTINCT * EXCLUDE (last_update) FROM src_country) co
       ON ci.country_id = co.country_id AND b.snapshot_date = co.snapshot_date
"""


def flat_stores_sql(day_filter: str) -> str:
    return f"""
SELECT b.store_id, b.manager_staff_id, m.first_name AS manager_first_name, m.last_name AS manager_last_name,
       b.address_id, a.address, a.address2, a.district, a.city_id, ci.city, a.postal_code, ci.country_id,
       co.country, a.phone, b.last_update, b.snapshot_date
FROM (SELECT DISTINCT store_id, manager_staff_id, address_id, last_update, snapshot_date FROM src_store WHERE {day_filter}) b
LEFT JOIN (SELECT DISTINCT staff_id, first_name, last_name, snapshot_date FROM src_staff) m
       ON b.manager_staff_id = m.staff_id AND b.snapshot_date = m.snapshot_date
{_GEOGRAPHY_JOINS}"""


FILM_TRACKED_SQL = (
    "title", "description", "release_year", "language_id", "original_language_id", "rental_duration", "rental_rate",
    "film_length", "replacement_cost", "rating", "special_features",
)


def flat_films_sql(day_filter: str) -> str:
    flags = ", ".join(f"bool_or(category_id = {i}) AS {f}" for i, f in enumerate(GENRE_FLAGS, 1))
    filled = ", ".join(f"coalesce(fl.{f}, false) AS {f}" for f in GENRE_FLAGS)
    return f"""
SELECT f.film_id, f.title, f.description, f.release_year, f.language_id, f.original_language_id, f.rental_duration,
       f.rental_rate, f.length AS film_length, f.replacement_cost, f.rating, f.special_features, {filled},
       f.last_update, f.snapshot_date
FROM (SELECT DISTINCT * EXCLUDE (fulltext) FROM src_film WHERE {day_filter}) f
LEFT JOIN (SELECT film_id, snapshot_date, {flags} FROM src_film_category GROUP BY film_id, snapshot_date) fl
       ON f.film_id = fl.film_id AND f.snapshot_date = fl.snapshot_date
"""


FILM_HISTORY_SQL = _islands_sql(
    flat_films_sql("snapshot_date BETWEEN DATE '2022-01-01' AND DATE '2022-01-07'"), "film_id",
    (*FILM_TRACKED_SQL, *GENRE_FLAGS),
    ("film_id", *FILM_TRACKED_SQL, *GENRE_FLAGS, "last_update"), "film_key", "2022-01-07",
)

STORE_HISTORY_SQL = _islands_sql(
    flat_stores_sql("snapshot_date BETWEEN DATE '2022-01-01' AND DATE '2022-01-07'"), "store_id",
    STORE.tracked, ("store_id", *STORE.tracked, "last_update"), "store_key", "2022-01-07",
)

CUSTOMER_VERSION_COUNTS_SQL = f"""
SELECT customer_id, count(*) AS versions, bool_or(valid_to = DATE '9999-12-31') AS is_open, min(valid_from) AS first_seen
FROM ({CUSTOMER_HISTORY_SQL}) GROUP BY customer_id
"""

CUSTOMERS_AS_OF_SQL = f"""
SELECT customer_key, customer_id, first_name, last_name, email, city, country, valid_from, valid_to
FROM ({CUSTOMER_HISTORY_SQL}) WHERE valid_from <= DATE '2022-01-04' AND valid_to >= DATE '2022-01-04'
"""

# Rolling the history back to 2022-01-04 must give the history as loaded through 2022-01-03.
CUSTOMER_HISTORY_BEFORE_SQL = f"""
SELECT customer_id, valid_from, valid_to, customer_key
FROM ({_islands_sql(_flat_customers_sql("snapshot_date BETWEEN DATE '2022-01-01' AND DATE '2022-01-03'"), "customer_id",
                    _CUSTOMER_TRACKED, ("customer_id", *_CUSTOMER_TRACKED, "last_update"), "customer_key", "2022-01-03")})
"""


def _flag_counts_sql(table: str, rows: str, ids: Sequence[str], tracked: Sequence[str], first: str, last: str) -> str:
    """Per day of ``[first, last]`` and flag, the change-set rows of consecutive snapshots ``rows``."""
    same_id = " AND ".join(f"c.{i} = p.{i}" for i in ids)
    t = "ROW(" + ", ".join(tracked) + ")"
    return f"""
SELECT '{table}' AS table_name, g.ds, g.chg_flag, count(a.f) AS "rows"
FROM (SELECT CAST(d AS DATE) AS ds, f.chg_flag FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) AS t(d),
      (VALUES ('I'), ('U'), ('D'), ('N')) AS f(chg_flag)) g
LEFT JOIN (
  WITH s AS (SELECT *, {t} AS _t FROM ({rows}))
  SELECT c.snapshot_date AS ds,
         CASE WHEN p.snapshot_date IS NULL THEN 'I' WHEN c._t IS DISTINCT FROM p._t THEN 'U' ELSE 'N' END AS f
  FROM s c LEFT JOIN s p ON {same_id} AND p.snapshot_date = c.snapshot_date - 1
  UNION ALL
  SELECT p.snapshot_date + 1 AS ds, 'D' AS f
  FROM s p LEFT JOIN s c ON {same_id} AND c.snapshot_date = p.snapshot_date + 1
  WHERE c.snapshot_date IS NULL AND p.snapshot_date < DATE '{last}'
) a ON a.ds = g.ds AND a.f = g.chg_flag
GROUP BY g.ds, g.chg_flag
"""


def _change_summary_sql(first: str, last: str) -> str:
    days = f"snapshot_date BETWEEN DATE '{first}' AND DATE '{last}'"
    staff = f"SELECT DISTINCT * EXCLUDE (picture) FROM src_staff WHERE {days}"
    actors = f"SELECT DISTINCT actor_id, first_name, last_name, snapshot_date FROM src_actor WHERE {days}"
    links = f"""
SELECT l.film_id, l.actor_id, f.film_key, a.actor_key, l.snapshot_date
FROM (SELECT DISTINCT film_id, actor_id, snapshot_date FROM src_film_actor WHERE {days}) l
JOIN ({day_keys_sql(flat_films_sql(days), "film_id", (*FILM_TRACKED_SQL, *GENRE_FLAGS), "film_key")}) f
  ON l.film_id = f.film_id AND l.snapshot_date = f.snapshot_date
JOIN ({day_keys_sql(actors, "actor_id", ("first_name", "last_name"), "actor_key")}) a
  ON l.actor_id = a.actor_id AND l.snapshot_date = a.snapshot_date
"""
    parts = [
        _flag_counts_sql("dim_actor", actors, ["actor_id"], ["first_name", "last_name"], first, last),
        _flag_counts_sql("dim_customer", _flat_customers_sql(days), ["customer_id"], _CUSTOMER_TRACKED, first, last),
        _flag_counts_sql("dim_film", flat_films_sql(days), ["film_id"], (*FILM_TRACKED_SQL, *GENRE_FLAGS), first, last),
        _flag_counts_sql("dim_staff", staff, ["staff_id"], STAFF.tracked, first, last),
        _flag_counts_sql("dim_store", flat_stores_sql(days), ["store_id"], STORE.tracked, first, last),
        _flag_counts_sql("dim_film_actor", links, ["film_id", "actor_id"], ["film_key", "actor_key"], first, last),
    ]
    return "\nUNION ALL\n".join(f"({p})" for p in parts)


CHANGE_SUMMARY_SQL = _change_summary_sql("2022-01-01", "2022-01-07")

KEY_STYLE_COUNTS_SQL = f"""
WITH h AS ({ACTOR_HISTORY_SQL}),
c AS (SELECT md5(coalesce(first_name, '') || coalesce(last_name, '')) AS ck, count(*) AS n, count(DISTINCT actor_key) AS k
      FROM h GROUP BY 1)
SELECT CAST(sum(n) AS BIGINT) AS versions, CAST(sum(k) AS BIGINT) AS versioned_keys, count(*) AS content_keys,
       count(*) FILTER (WHERE n > 1) AS shared_content_keys
FROM c
"""

ACTOR_ALIGNMENT_SQL = """
WITH s AS (SELECT DISTINCT actor_id, first_name, last_name FROM src_actor WHERE snapshot_date = DATE '2022-01-04'),
h AS (SELECT DISTINCT actor_id, first_name, last_name FROM src_actor WHERE snapshot_date = DATE '2022-01-03')
SELECT coalesce(s.actor_id, h.actor_id) AS actor_id, s.actor_id IS NOT NULL AS in_snapshot, h.actor_id IS NOT NULL AS in_history,
       s.first_name AS new_first_name, s.last_name AS new_last_name, h.first_name AS old_first_name, h.last_name AS old_last_name
FROM s FULL OUTER JOIN h ON s.actor_id = h.actor_id
"""

ACTOR_CHANGE_ACTIONS_SQL = f"""
WITH c AS ({ACTOR_CHANGES_SQL})
SELECT actor_id, chg_flag, 'close' AS action FROM c WHERE chg_flag IN ('U', 'D')
UNION ALL
SELECT actor_id, chg_flag, 'open' AS action FROM c WHERE chg_flag IN ('I', 'U')
"""

_ACTOR_CHANGES_0105_SQL = ACTOR_CHANGES_SQL.replace("2022-01-04", "2022-01-05").replace("2022-01-03", "2022-01-04")

NEW_ACTOR_VERSIONS_SQL = f"""
SELECT {_version_key_sql('actor_id', "DATE '2022-01-05'")} AS actor_key, actor_id, first_name, last_name, last_update,
       DATE '2022-01-05' AS valid_from, DATE '9999-12-31' AS valid_to
FROM ({_ACTOR_CHANGES_0105_SQL}) WHERE chg_flag IN ('I', 'U')
"""

CLOSED_ACTOR_VERSIONS_SQL = f"""
WITH h AS ({_islands_sql(_ACTOR_ROWS.format(end="2022-01-04"), "actor_id", ("first_name", "last_name"),
                         ("actor_id", "first_name", "last_name", "last_update"), "actor_key", "2022-01-04")}),
c AS (SELECT actor_id FROM ({_ACTOR_CHANGES_0105_SQL}) WHERE chg_flag IN ('U', 'D'))
SELECT h.actor_id, h.first_name, h.last_name, h.valid_from,
       CASE WHEN h.valid_to = DATE '9999-12-31' AND c.actor_id IS NOT NULL THEN DATE '2022-01-04' ELSE h.valid_to END AS valid_to
FROM h LEFT JOIN c ON h.actor_id = c.actor_id
"""

ACTOR_HISTORY_0105_SQL = _islands_sql(
    _ACTOR_ROWS.format(end="2022-01-05"), "actor_id", ("first_name", "last_name"),
    ("actor_id", "first_name", "last_name", "last_update"), "actor_key", "2022-01-05",
)

ACTOR_ROWS_TO_CLOSE_SQL = f"""
WITH h AS ({_islands_sql(_ACTOR_ROWS.format(end="2022-01-04"), "actor_id", ("first_name", "last_name"),
                         ("actor_id", "first_name", "last_name", "last_update"), "actor_key", "2022-01-04")}),
c AS (SELECT actor_id FROM ({_ACTOR_CHANGES_0105_SQL}) WHERE chg_flag IN ('U', 'D'))
SELECT h.actor_id, h.valid_from, h.valid_to = DATE '9999-12-31' AND c.actor_id IS NOT NULL AS to_close
FROM h LEFT JOIN c ON h.actor_id = c.actor_id
"""

_DAYS_TO_0105 = "snapshot_date BETWEEN DATE '2022-01-01' AND DATE '2022-01-05'"

LINK_PARENT_KEYS_SQL = f"""
WITH l AS (SELECT DISTINCT film_id, actor_id FROM src_film_actor WHERE snapshot_date = DATE '2022-01-05'),
f AS (SELECT film_id, film_key FROM ({day_keys_sql(flat_films_sql(_DAYS_TO_0105), "film_id", (*FILM_TRACKED_SQL, *GENRE_FLAGS), "film_key")})
      WHERE snapshot_date = DATE '2022-01-05'),
a AS (SELECT actor_id, actor_key FROM ({day_keys_sql(_ACTOR_ROWS.format(end="2022-01-05"), "actor_id", ("first_name", "last_name"), "actor_key")})
      WHERE snapshot_date = DATE '2022-01-05')
SELECT l.film_id, l.actor_id, f.film_key, a.actor_key
FROM l LEFT JOIN f ON l.film_id = f.film_id LEFT JOIN a ON l.actor_id = a.actor_id
"""
