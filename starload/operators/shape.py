"""Flattening, role lookups, many-to-many expansion and genre flags.

Every operator here works on one or many days at once: rows carry
``snapshot_date`` and lookups join on ``(id, snapshot_date)``, so a customer
meets the address, city and country of the same day. All joins are left
joins: rows whose lookups miss survive with NULLs, and NULL ids match nothing.
Lookups are not deduplicated before joining (that would cost a shuffle per
lookup); repeated copies only repeat joined rows, which are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.sources.schemas import GENRE_FLAGS

DAY = "snapshot_date"

ADDRESS_COLUMNS = ("address", "address2", "district", "city_id", "postal_code", "phone")


def _day_keys(df: DataFrame, key: str) -> list[str]:
    return [key, DAY] if DAY in df.columns else [key]


def lookup(base: DataFrame, table: DataFrame, key: str, columns: Sequence[str], renames: dict[str, str] | None = None) -> DataFrame:
    """Left join ``base`` to the ``(key, columns)`` rows of ``table`` of the same day.

    Identical repeated lookup rows repeat the joined row; callers that need one
    row per base row dedupe afterwards (the history diff merges such copies by
    natural key, and flags lookups whose copies differ as conflicts).
    """
    renames = renames or {}
    keys = [renames.get(c, c) for c in _day_keys(table, key)]
    side = table.select(*[F.col(c).alias(renames.get(c, c)) for c in [*_day_keys(table, key), *columns]])
    return base.join(side, keys, "left")


def flatten_geography(base: DataFrame, address: DataFrame, city: DataFrame, country: DataFrame) -> DataFrame:
    """Chain ``address_id -> address -> city -> country``.

    A missing level leaves its own columns NULL; ``city_id`` then comes from
    the address and ``country_id`` from the city.
    """
    out = lookup(base, address, "address_id", ADDRESS_COLUMNS)
    out = lookup(out, city, "city_id", ("city", "country_id"))
    return lookup(out, country, "country_id", ("country",))


def flatten_customer(customer: DataFrame, address: DataFrame, city: DataFrame, country: DataFrame) -> DataFrame:
    """Customers with their address, city and country of the same day."""
    return flatten_geography(customer, address, city, country)


def flatten_store(store: DataFrame, staff: DataFrame, address: DataFrame, city: DataFrame, country: DataFrame) -> DataFrame:
    """Stores with their manager's names and flattened geography of the same day."""
    with_manager = lookup(
        store,
        staff,
        "staff_id",
        ("first_name", "last_name"),
        renames={"staff_id": "manager_staff_id", "first_name": "manager_first_name", "last_name": "manager_last_name"},
    )
    return flatten_geography(with_manager, address, city, country)


def expand_links(base: DataFrame, links: DataFrame, key: str, linked: str) -> DataFrame:
    """Expand ``base`` through a link table; rows with no link keep one row with NULL ``linked``."""
    keys = _day_keys(links, key)
    return base.join(links.select(*keys, linked).distinct(), keys, "left")


def genre_flags(film_category: DataFrame, genre_ids: Sequence[int] = tuple(range(1, 17))) -> DataFrame:
    """Per film and day, one boolean per known genre id: is the film linked to it?

    Links are aggregated per film before any join (``bool_or`` is idempotent,
    so repeated link rows need no dedupe); ids outside ``genre_ids`` set no flag.
    """
    keys = _day_keys(film_category, "film_id")
    cat = F.col("category_id")
    return film_category.groupBy(*keys).agg(
        *[F.bool_or(F.coalesce(cat == F.lit(i), F.lit(False))).alias(name) for i, name in zip(genre_ids, GENRE_FLAGS)]
    )


def with_genre_flags(film: DataFrame, film_category: DataFrame) -> DataFrame:
    """Films with sixteen never-NULL genre flags; films with no known genre get all false."""
    flags = genre_flags(film_category)
    joined = film.join(flags, _day_keys(film_category, "film_id"), "left")
    return joined.select(
        *[c for c in joined.columns if c not in GENRE_FLAGS],
        *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in GENRE_FLAGS],
    )


def conform(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Select, rename and cast: ``columns`` are ``(target name, SQL expression)`` pairs."""
    return df.select(*[F.expr(expr).alias(name) for name, expr in columns])


def distinct_links(links: DataFrame, pair: Sequence[str]) -> DataFrame:
    """Distinct ``pair`` values (plus the day when present), whatever the copies or ``last_update``."""
    cols = [*pair, DAY] if DAY in links.columns else list(pair)
    return links.select(*cols).distinct()
