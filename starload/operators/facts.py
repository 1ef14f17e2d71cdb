"""Rental fact: inventory lookup, surrogate-key lookups, date/time keys and counts.

A fact row is one rental row version per load day. Its dimension keys are
those of the versions open after the day's load (not the versions valid on
the rental date). Keys that cannot be found stay NULL here; the load then
routes such rows to a reject output instead of the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.hashing import row_hash
from starload.functions.temporal import date_key, minute_key, utc_date, utc_minute_of_day
from starload.sources.storage import stored

# Fact key lookups: (fact key, id column on the keyed rental row, dimension id column).
KEY_LOOKUPS = (
    ("customer_key", "customer_id", "customer_id"),
    ("staff_key", "staff_id", "staff_id"),
    ("film_key", "film_id", "film_id"),
    ("store_key", "store_id", "store_id"),
)
FACT_KEYS = tuple(k for k, _, _ in KEY_LOOKUPS)

FACT_COLUMNS = (
    "rental_id", "rental_date_key", "store_key", "customer_key", "film_key", "staff_key",
    "return_date_key", "return_time_key", "rental_count", "return_count", "last_update", "load_date",
)


def inventory_copies(inventory: DataFrame) -> DataFrame:
    """The film and store of each copy, day by day."""
    return inventory.select("inventory_id", "film_id", "store_id", F.col("snapshot_date").alias("load_date")).distinct()


def rental_inventory(rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Give each rental the film and store of its copy from the load day's inventory snapshot.

    ``rentals`` carry ``load_date``; ``inventory`` carries ``snapshot_date``.
    Rentals of unknown copies keep NULL ``film_id``/``store_id``.
    """
    return rentals.join(inventory_copies(inventory), ["inventory_id", "load_date"], "left")


def temporal_keys(rentals: DataFrame) -> DataFrame:
    """Date and time keys derived without a join: MD5 of the UTC ``YYYYMMDD`` and ``HHMI``."""
    return rentals.withColumns(
        {
            "rental_date_key": date_key(utc_date("rental_date")),
            "return_date_key": date_key(utc_date("return_date")),
            "return_time_key": minute_key(utc_minute_of_day("return_date")),
        }
    )


def count_measures(rentals: DataFrame) -> DataFrame:
    """``rental_count`` is always 1; ``return_count`` is 1 when ``return_date`` is set."""
    return rentals.withColumns(
        {
            "rental_count": F.lit(1).cast("int"),
            "return_count": F.col("return_date").isNotNull().cast("int"),
        }
    )


def hot_keys(rows: DataFrame, on: list[str], share: float = 0.01, day: str | None = None) -> DataFrame:
    """Keys that hold at least ``share`` of the rows with a key, or with ``day`` (one of ``on``) of their own day's.

    At most ``1 / share`` keys (for each day), so the list is small whatever the
    size of ``rows``. Only the columns ``on`` are read, and only once: joins on the keys add
    the same filters as are named here, so Spark counts once for the keys and their totals.
    """
    keyed = rows.select(*on)
    for c in on:
        keyed = keyed.where(F.col(c).isNotNull())
    counts = keyed.groupBy(*on).agg(F.count(F.lit(1)).alias("_n"))
    if day is None:
        total = counts.select(F.sum("_n")).scalar()
        return counts.where(F.col("_n") >= total * F.lit(share)).select(*on)
    totals = counts.groupBy(day).agg(F.sum("_n").alias("_all"))
    return counts.join(totals, day).where(F.col("_n") >= F.col("_all") * F.lit(share)).select(*on)


def salted_lookup(
    rows: DataFrame,
    side: DataFrame,
    on: list[str],
    fanout: int = 32,
    hot_share: float = 0.01,
    within: tuple[str, str, str] | None = None,
    hot: DataFrame | None = None,
    merge: bool = False,
) -> DataFrame:
    """Left join ``rows`` to ``side`` on ``on`` without sending a hot key to one task.

    ``hot`` lists the hot keys (see ``hot_keys``); by default those holding at least
    ``hot_share`` of ``rows``. The list is of proven small size and broadcast to both sides. A hot key's rows are spread over ``fanout`` salts
    and its ``side`` rows are copied once per salt; every other key joins on salt
    0 as in a plain left join. Without ``within`` the result equals
    ``rows.join(side, on, "left")`` (``side`` holding at most one row per key).
    ``within = (value, low, high)`` also requires ``low <= value <= high``
    (a row column and two side columns), e.g. the version valid on a date; the
    result then has ``rows``' columns followed by ``side``'s other columns.
    With ``merge``, equal rows of the result become one; they meet in the join's shuffle.
    """
    hot = (hot_keys(rows, on, hot_share) if hot is None else hot).withColumn("_hot", F.lit(True))
    spread = F.pmod(F.xxhash64(*rows.columns), F.lit(fanout))
    salted_rows = rows.join(F.broadcast(hot), on, "left").select(
        *rows.columns, F.when(F.col("_hot"), spread).otherwise(F.lit(0)).cast("int").alias("_salt")
    )
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(fanout - 1))).otherwise(F.array(F.lit(0)))
    salted_side = side.join(F.broadcast(hot), on, "left").select(*side.columns, F.explode(copies).alias("_salt"))
    if within is None:
        joined = salted_rows.join(salted_side, [*on, "_salt"], "left")
        return (joined.distinct() if merge else joined).drop("_salt")
    value, low, high = within
    renamed = salted_side.select(*[F.col(c).alias(f"_side_{c}") for c in salted_side.columns])
    cond = F.col(value).between(F.col(f"_side_{low}"), F.col(f"_side_{high}"))
    for c in [*on, "_salt"]:
        cond = cond & (F.col(c) == F.col(f"_side_{c}"))
    joined = salted_rows.join(renamed, cond, "left")
    return joined.select(*rows.columns, *[F.col(f"_side_{c}").alias(c) for c in side.columns if c not in on])


# Fact keys looked up with skew protection: a single customer (a kiosk account) can hold a large share of rentals.
SKEWED_KEYS = ("customer_key",)
# Fact keys that follow from the rented copy.
COPY_KEYS = ("film_key", "store_key")


def lookup_keys(rentals: DataFrame, keys: dict[str, DataFrame], source: DataFrame | None = None, merge: bool = False) -> DataFrame:
    """Left-join the ``(id, load_date, key)`` rows of each dimension in ``keys``; unmatched rentals keep NULL keys.

    ``keys`` maps a fact key name to a DataFrame with that key, the dimension
    id and ``load_date``; each holds at most one row per id and day, so the row
    count of ``rentals`` is kept. Keys in ``SKEWED_KEYS`` use ``salted_lookup``; their hot
    values are counted in ``source``, the rental rows before any join, day by day.
    ``merge`` is handed on to it.
    """
    out = rentals
    for key, fact_id, dim_id in KEY_LOOKUPS:
        if key not in keys:
            continue
        side = keys[key].select(F.col(dim_id).alias(fact_id), "load_date", key)
        if key in SKEWED_KEYS:
            hot = hot_keys(rentals if source is None else source, [fact_id, "load_date"], day="load_date")
            out = salted_lookup(out, side, [fact_id, "load_date"], hot=hot, merge=merge)
        else:
            out = out.join(side, [fact_id, "load_date"], "left")
    return out


def packed_keys(rows: DataFrame) -> DataFrame:
    """The same rows with surrogate keys, which are 32 hex digits, as 16 bytes: half as much to shuffle."""
    return rows.withColumns({k: F.unhex(k) for k in FACT_KEYS if k in rows.columns})


def unpacked_keys(rows: DataFrame) -> DataFrame:
    """Undoes ``packed_keys``."""
    return rows.withColumns({k: F.lower(F.hex(k)) for k in FACT_KEYS if k in rows.columns})


def missing_keys(df: DataFrame) -> DataFrame:
    """Adds ``missing_keys``: names of the fact keys that are NULL, in lookup order."""
    names = F.array(*[F.when(F.col(k).isNull(), F.lit(k)) for k in FACT_KEYS])
    return df.withColumn("missing_keys", F.filter(names, lambda x: x.isNotNull()))


def keyed_facts(rentals: DataFrame, inventory: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
    """Fact rows of every load day in ``rentals``, with ``missing_keys`` telling rejects apart; repeated copies of a rental row count once.

    Film and store are looked up for each copy in stock, not for each rental: there are
    fewer of them, and rentals are shuffled only by customer and by copy.
    """
    copies = lookup_keys(inventory_copies(inventory), {k: keys[k] for k in COPY_KEYS})
    copies = packed_keys(copies.select("inventory_id", "load_date", *COPY_KEYS))
    rows = packed_keys(lookup_keys(rentals, {k: side for k, side in keys.items() if k not in COPY_KEYS}, merge=True))
    rows = unpacked_keys(rows.join(copies, ["inventory_id", "load_date"], "left"))
    return missing_keys(count_measures(temporal_keys(rows))).select(*FACT_COLUMNS, "missing_keys")


def unlike_rows(rebuilt: DataFrame, loaded: DataFrame) -> DataFrame:
    """Each ``rental_id`` and ``last_update`` that doesn't have exactly one row on both sides, equal in all fact columns.

    Only ids and a hash of the other values are shuffled. Hashes are compared within one id, so 64 bits tell rows apart.
    """
    digest = F.xxhash64(row_hash(FACT_COLUMNS)).alias("digest")
    sides = [rows.select("rental_id", "last_update", digest, F.lit(side).alias("side")) for rows, side in ((rebuilt, 1), (loaded, -1))]
    found = sides[0].unionByName(sides[1]).groupBy("rental_id", "last_update").agg(
        F.count("*").alias("n"), F.sum("side").alias("surplus"), F.min("digest").alias("lo"), F.max("digest").alias("hi")
    )
    return found.where("n != 2 or surplus != 0 or lo != hi").select(F.col("rental_id").alias("unlike_id"), F.col("last_update").alias("unlike_update"))


def compare_facts(rebuilt: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row per ``rental_id`` and ``last_update`` of two facts, with ``status``.

    ``same`` if all fact columns agree, else ``differs``; ``rebuilt_only`` or
    ``loaded_only`` if one side lacks the row. Columns are the rebuilt row's
    where there is one. NULL ids match each other. Hashes of all rows are compared
    first, so whole rows meet only where the facts are unlike.
    """
    unlike = stored(unlike_rows(rebuilt, loaded), "unlike_facts")
    listed = F.col("rental_id").eqNullSafe(F.col("unlike_id")) & F.col("last_update").eqNullSafe(F.col("unlike_update"))
    alike = rebuilt.join(unlike, listed, "left_anti").select(*FACT_COLUMNS, F.lit("same").alias("status"))
    return alike.unionByName(_compare_rows(*[rows.join(unlike, listed, "left_semi") for rows in (rebuilt, loaded)]))


def _compare_rows(rebuilt: DataFrame, loaded: DataFrame) -> DataFrame:
    fact = F.struct(*FACT_COLUMNS)
    sides = rebuilt.select("rental_id", "last_update", fact.alias("rebuilt"), F.lit(None).alias("loaded")).unionByName(
        loaded.select("rental_id", "last_update", F.lit(None).alias("rebuilt"), fact.alias("loaded"))
    )
    both = sides.groupBy("rental_id", "last_update").agg(F.max("rebuilt").alias("rebuilt"), F.max("loaded").alias("loaded"))
    status = (
        F.when(F.col("loaded").isNull(), "rebuilt_only")
        .when(F.col("rebuilt").isNull(), "loaded_only")
        .when(F.col("rebuilt") == F.col("loaded"), "same")
        .otherwise("differs")
    )
    return both.select(F.coalesce("rebuilt", "loaded").alias("row"), status.alias("status")).select("row.*", "status")
