"""Fixed schemas of the source extracts and of the star tables.

Source extracts bind by position, so column order matters. Snapshot tables carry
``snapshot_date`` (the day the full extract stands for); the landing files of a
day do not, since their folder names the day.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Source tables and their columns, in extract order (snapshot_date excluded).
SOURCE_DDL = {
    "actor": "actor_id bigint, first_name string, last_name string, last_update timestamp",
    "address": (
        "address_id bigint, address string, address2 string, district string, city_id bigint, "
        "postal_code string, phone string, last_update timestamp"
    ),
    "city": "city_id bigint, city string, country_id bigint, last_update timestamp",
    "country": "country_id bigint, country string, last_update timestamp",
    "customer": (
        "customer_id bigint, store_id bigint, first_name string, last_name string, email string, "
        "address_id bigint, activebool boolean, create_date date, last_update timestamp, active int"
    ),
    "film": (
        "film_id bigint, title string, description string, release_year int, language_id bigint, "
        "original_language_id bigint, rental_duration smallint, rental_rate decimal(4,2), length smallint, "
        "replacement_cost decimal(5,2), rating string, last_update timestamp, special_features string, "
        "fulltext string"
    ),
    "film_actor": "actor_id bigint, film_id bigint, last_update timestamp",
    "film_category": "film_id bigint, category_id bigint, last_update timestamp",
    "inventory": "inventory_id bigint, film_id bigint, store_id bigint, last_update timestamp",
    "staff": (
        "staff_id bigint, first_name string, last_name string, address_id bigint, email string, "
        "store_id bigint, active boolean, username string, password string, last_update timestamp, "
        "picture string"
    ),
    "category": "category_id bigint, name string, last_update timestamp",
    "language": "language_id bigint, name string, last_update timestamp",
    "payment": (
        "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, amount decimal(5,2), "
        "payment_date timestamp"
    ),
    "store": "store_id bigint, manager_staff_id bigint, address_id bigint, last_update timestamp",
    "rental": (
        "rental_id bigint, rental_date timestamp, inventory_id bigint, customer_id bigint, "
        "return_date timestamp, staff_id bigint, last_update timestamp"
    ),
}

# Tables extracted whole every day, and the one extracted as a daily change slice.
FULL_TABLES = (
    "actor",
    "address",
    "city",
    "country",
    "customer",
    "film",
    "film_actor",
    "film_category",
    "inventory",
    "staff",
    "store",
)
NAME_TABLES = ("category", "language")  # also whole every day, read by reports only
DELTA_TABLES = {"rental": "last_update"}
SLICED_TABLES = {"rental": "last_update", "payment": "payment_date"}  # by the column that dates a row

# Natural key of each entity table (the first column).
NATURAL_KEYS = {
    "actor": ("actor_id",),
    "address": ("address_id",),
    "city": ("city_id",),
    "country": ("country_id",),
    "customer": ("customer_id",),
    "film": ("film_id",),
    "film_actor": ("actor_id", "film_id"),
    "film_category": ("film_id", "category_id"),
    "inventory": ("inventory_id",),
    "staff": ("staff_id",),
    "store": ("store_id",),
    "rental": ("rental_id", "last_update"),
}


def source_schema(table: str, with_snapshot_date: bool = False) -> StructType:
    ddl = SOURCE_DDL[table]
    if with_snapshot_date and table in (*FULL_TABLES, *NAME_TABLES):
        ddl += ", snapshot_date date"
    return StructType.fromDDL(ddl)


def source_columns(table: str) -> list[str]:
    """Column names in extract order (parsed from the DDL text, so no session is needed)."""
    return [field.split()[0] for field in SOURCE_DDL[table].split(", ")]


# Star tables as stored. Entity dimensions also keep ``row_hash``, their change detector.
GENRES = (
    # Film genre names for category ids 1 to 16, in id order.
    "action", "animation", "children", "classics", "comedy", "documentary", "drama", "family",
    "foreign", "games", "horror", "music", "new", "scifi", "sports", "travel",
)
GENRE_FLAGS = tuple(f"category_{g}" for g in GENRES)

_VALIDITY = "valid_from date, valid_to date"

STAR_DDL = {
    "dim_actor": f"actor_key string, actor_id bigint, first_name string, last_name string, last_update timestamp, {_VALIDITY}",
    "dim_customer": (
        "customer_key string, customer_id bigint, first_name string, last_name string, email string, "
        "create_date date, active boolean, address_id bigint, address string, address2 string, district string, "
        "city_id bigint, city string, postal_code string, country_id bigint, country string, phone string, "
        f"last_update timestamp, {_VALIDITY}"
    ),
    "dim_film": (
        "film_key string, film_id bigint, title string, description string, release_year int, "
        "language_id bigint, original_language_id bigint, rental_duration smallint, rental_rate decimal(4,2), "
        "film_length smallint, replacement_cost decimal(5,2), rating string, special_features string, "
        + ", ".join(f"{f} boolean" for f in GENRE_FLAGS)
        + f", last_update timestamp, {_VALIDITY}"
    ),
    "dim_staff": (
        "staff_key string, staff_id bigint, first_name string, last_name string, store_id bigint, "
        f"active boolean, last_update timestamp, {_VALIDITY}"
    ),
    "dim_store": (
        "store_key string, store_id bigint, manager_staff_id bigint, manager_first_name string, "
        "manager_last_name string, address_id bigint, address string, address2 string, district string, "
        "city_id bigint, city string, postal_code string, country_id bigint, country string, phone string, "
        f"last_update timestamp, {_VALIDITY}"
    ),
    "dim_film_actor": f"film_key string, actor_key string, film_id bigint, actor_id bigint, {_VALIDITY}",
    "dim_date": (
        "date_key string, date_value date, date_full string, year_number smallint, quarter smallint, "
        "quarter_name string, year_quarter string, year_month string, month_number smallint, month_name string, "
        "day_number smallint, day_in_year smallint, week_in_year smallint, day_of_week smallint"
    ),
    "dim_time": "time_key string, time_value string, hours24 smallint, hours12 smallint, minutes smallint, am_pm string",
    "fact_rental": (
        "rental_id bigint, rental_date_key string, store_key string, customer_key string, film_key string, "
        "staff_key string, return_date_key string, return_time_key string, rental_count int, return_count int, "
        "last_update timestamp, load_date date"
    ),
}

# Star columns that may be NULL; all others are required.
OPTIONAL_COLUMNS = {
    "dim_customer": ("email", "address2", "postal_code"),
    "dim_film": (
        "description", "release_year", "original_language_id", "film_length", "rating", "special_features", *GENRE_FLAGS,
    ),
    "dim_store": ("address2",),
    "fact_rental": ("return_date_key", "return_time_key"),
}


def star_schema(table: str) -> StructType:
    return StructType.fromDDL(STAR_DDL[table])


def required_columns(table: str) -> list[str]:
    """Columns of a star table in which no stored row may hold NULL."""
    return [c for c in star_schema(table).fieldNames() if c not in OPTIONAL_COLUMNS.get(table, ())]
