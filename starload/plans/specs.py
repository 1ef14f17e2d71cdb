"""The rental star: how each dimension is prepared, tracked and stored.

Each ``prepare_*`` function takes a snapshot accessor (source table name ->
rows carrying ``snapshot_date``, for one day or many) and returns the rows the
dimension versions: natural key, ``snapshot_date``, tracked and stored columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.history import DimensionSpec
from starload.operators.shape import flatten_customer, flatten_store, with_genre_flags
from starload.sources.schemas import GENRE_FLAGS

Snapshots = Callable[[str], DataFrame]

CUSTOMER_TRACKED = (
    "first_name", "last_name", "email", "create_date", "active", "address_id", "address", "address2",
    "district", "city_id", "city", "postal_code", "country_id", "country", "phone",
)
FILM_TRACKED = (
    "title", "description", "release_year", "language_id", "original_language_id", "rental_duration",
    "rental_rate", "film_length", "replacement_cost", "rating", "special_features", *GENRE_FLAGS,
)
STAFF_TRACKED = ("first_name", "last_name", "address_id", "email", "store_id", "active", "username", "password")
STORE_TRACKED = (
    "manager_staff_id", "manager_first_name", "manager_last_name", "address_id", "address", "address2",
    "district", "city_id", "city", "postal_code", "country_id", "country", "phone",
)


def prepare_actor(get: Snapshots) -> DataFrame:
    return get("actor").select("actor_id", "first_name", "last_name", "last_update", "snapshot_date")


def prepare_customer(get: Snapshots) -> DataFrame:
    customer = get("customer").select(
        "customer_id", "first_name", "last_name", "email", "create_date", "active", "address_id",
        "last_update", "snapshot_date",
    )
    return flatten_customer(customer, get("address"), get("city"), get("country"))


def prepare_film(get: Snapshots) -> DataFrame:
    film = get("film").select(
        "film_id", "title", "description", "release_year", "language_id", "original_language_id",
        "rental_duration", "rental_rate", F.col("length").alias("film_length"), "replacement_cost", "rating",
        "special_features", "last_update", "snapshot_date",
    )
    return with_genre_flags(film, get("film_category"))


def prepare_staff(get: Snapshots) -> DataFrame:
    return get("staff").select("staff_id", *STAFF_TRACKED, "last_update", "snapshot_date")


def prepare_store(get: Snapshots) -> DataFrame:
    store = get("store").select("store_id", "manager_staff_id", "address_id", "last_update", "snapshot_date")
    return flatten_store(store, get("staff"), get("address"), get("city"), get("country"))


ACTOR = DimensionSpec(
    table="dim_actor",
    natural_key=("actor_id",),
    tracked=("first_name", "last_name"),
    columns=("actor_key", "actor_id", "first_name", "last_name", "last_update"),
    key_column="actor_key",
    prepare=prepare_actor,
)

CUSTOMER = DimensionSpec(
    table="dim_customer",
    natural_key=("customer_id",),
    tracked=CUSTOMER_TRACKED,
    columns=("customer_key", "customer_id", *CUSTOMER_TRACKED, "last_update"),
    key_column="customer_key",
    # Tracked as the source integer, stored as boolean: 0 false, other values true, NULL NULL.
    conversions=(("active", "cast(active as boolean)"),),
    prepare=prepare_customer,
)

FILM = DimensionSpec(
    table="dim_film",
    natural_key=("film_id",),
    tracked=FILM_TRACKED,
    columns=("film_key", "film_id", *FILM_TRACKED, "last_update"),
    key_column="film_key",
    prepare=prepare_film,
)

STAFF = DimensionSpec(
    table="dim_staff",
    natural_key=("staff_id",),
    tracked=STAFF_TRACKED,
    columns=("staff_key", "staff_id", "first_name", "last_name", "store_id", "active", "last_update"),
    key_column="staff_key",
    prepare=prepare_staff,
)

STORE = DimensionSpec(
    table="dim_store",
    natural_key=("store_id",),
    tracked=STORE_TRACKED,
    columns=("store_key", "store_id", *STORE_TRACKED, "last_update"),
    key_column="store_key",
    prepare=prepare_store,
)

# The bridge has no key of its own: a link version is identified by both
# parents' version keys, which are also what it tracks.
FILM_ACTOR = DimensionSpec(
    table="dim_film_actor",
    natural_key=("film_id", "actor_id"),
    tracked=("film_key", "actor_key"),
    columns=("film_key", "actor_key", "film_id", "actor_id"),
)

DIMENSIONS = (ACTOR, CUSTOMER, FILM, STAFF, STORE)
VERSIONED_TABLES = (*DIMENSIONS, FILM_ACTOR)
BY_TABLE = {s.table: s for s in VERSIONED_TABLES}

# Source tables each dimension reads.
DIMENSION_SOURCES = {
    "dim_actor": ("actor",),
    "dim_customer": ("customer", "address", "city", "country"),
    "dim_film": ("film", "film_category"),
    "dim_staff": ("staff",),
    "dim_store": ("store", "staff", "address", "city", "country"),
    "dim_film_actor": ("film_actor",),
}


def present_links(links: DataFrame, film_keys: DataFrame, actor_keys: DataFrame) -> DataFrame:
    """Links of the day whose both parents have open versions, with those versions' keys.

    ``film_keys``/``actor_keys`` hold ``(id, snapshot_date, key)`` of the open
    parent versions; inner joins drop links with a missing parent.
    """
    pairs = links.select("film_id", "actor_id", "snapshot_date").distinct()
    return pairs.join(film_keys, ["film_id", "snapshot_date"], "inner").join(
        actor_keys, ["actor_id", "snapshot_date"], "inner"
    )
