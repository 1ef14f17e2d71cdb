"""Whole-warehouse jobs: landing, daily loads, backfills, rollback and replay.

See ``history_jobs`` for the conventions. Each job writes under a fresh
folder of the shared checkpoint directory and returns what it reads back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starload.functions.hashing import row_hash
from starload.operators.history import FLAG
from starload.plans.closed_form import SnapshotStar
from starload.plans.history_jobs import FIRST_DAY, LAST_DAY
from starload.plans.specs import VERSIONED_TABLES
from starload.plans.warehouse import STAR_TABLES, Warehouse, days_between, union_all
from starload.sources.landing import LandingFolder, read_landing, read_landing_text, write_landing
from starload.sources.ranges import key_ranges, range_predicates
from starload.sources.schemas import DELTA_TABLES, FULL_TABLES, NAME_TABLES, SLICED_TABLES, required_columns, source_columns, star_schema
from starload.sources.snapshots import DayInputs, JdbcSource, SourceFolder, extract_delta, extract_full
from starload.sources.storage import scratch_folder, stored
from starload.sources.tables import create_tables, load_created_table, read_created_table, read_table, replace_table

DAY = dt.timedelta(days=1)


# -- landing -------------------------------------------------------------------


def land_sources(source: DayInputs, landing_root: str, ds: dt.date, parallel: bool = True) -> DataFrame:
    """Land day ``ds`` of every source table: full snapshots and the rental slice, repeated copies once.

    Tables are independent, so they land as parallel Spark jobs. Returns, per
    table, the rows read back from the landing files.
    """
    spark = source.spark
    tables = (*FULL_TABLES, *DELTA_TABLES)

    def land(table: str) -> None:
        rows = source.rental_slice(ds) if table in DELTA_TABLES else source.snapshot(table, ds).drop("snapshot_date")
        write_landing(rows.distinct(), landing_root, table, ds)

    with ThreadPoolExecutor(max_workers=len(tables) if parallel else 1) as pool:
        for done in [pool.submit(land, t) for t in tables]:
            done.result()
    parts = [
        read_landing(spark, landing_root, table, ds)
        .agg(F.count("*").alias("landed_rows"))
        .select(F.lit(table).alias("table_name"), "landed_rows", F.lit(ds).alias("ds"))
        for table in tables
    ]
    return union_all(parts)


def land_daily_extracts(spark: SparkSession, source_dir: str, ds: dt.date = FIRST_DAY) -> DataFrame:
    """Land day ``ds`` of the eleven full extracts and the rental slice as typed CSV landing data."""
    return land_sources(SourceFolder(spark, source_dir), scratch_folder(spark, "landing"), ds)


def land_database(source: SourceFolder | JdbcSource, landing_root: str, days: Sequence[dt.date]) -> DataFrame:
    """Land all fifteen tables of the operational database for each day and count what the files hold.

    Thirteen tables are landed whole, rentals and payments as the day's slice.
    Landing a day again replaces that day's files only.
    """
    kinds = {t: "full" for t in (*FULL_TABLES, *NAME_TABLES)} | {t: "delta" for t in SLICED_TABLES}

    def land(task: tuple[dt.date, str]) -> tuple[dt.date, str, str, int]:
        ds, table = task
        whole = kinds[table] == "full"
        rows = source.snapshot(table, ds).drop("snapshot_date") if whole else source.day_slice(table, ds)
        write_landing(rows.distinct(), landing_root, table, ds)
        return ds, table, kinds[table], read_landing(source.spark, landing_root, table, ds).count()

    with ThreadPoolExecutor(max_workers=len(kinds)) as pool:
        landed = list(pool.map(land, [(ds, table) for ds in days for table in kinds]))
    return source.spark.createDataFrame(landed, "ds date, table_name string, extract_type string, landed_rows long")


def land_database_extracts(spark: SparkSession, source_dir: str, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    """Land every table for each day of the range as typed CSV landing data."""
    return land_database(SourceFolder(spark, source_dir), scratch_folder(spark, "landing"), days_between(start, end))


def distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    """The ``key`` of each distinct row; rows are told apart by a hash of their values, so that only these are shuffled."""
    return rows.select(F.col(key).alias("key"), F.unhex(row_hash(rows.columns)).alias("values")).distinct()


def land_in_ranges(source: SourceFolder | JdbcSource, landing_root: str, days: Sequence[dt.date], parts: int = 16) -> DataFrame:
    """Land all fifteen tables for each day, each extract read in up to ``parts`` ranges of its first column.

    Ranges hold similar numbers of distinct rows, however the ids are spread (see
    ``key_ranges``). Each is read by itself, and all of a table land as one extract.
    """

    def extract(rows: DataFrame, table: str, ds: dt.date) -> DataFrame:
        if table in SLICED_TABLES:
            return extract_delta(rows, SLICED_TABLES[table], ds)
        return extract_full(rows, ds) if "snapshot_date" in rows.columns else rows

    def land(table: str) -> list[tuple[dt.date, str, int, int, int]]:
        key = source_columns(table)[0]
        every = source.read_parts(table, ["1 = 1"])
        keys = [distinct_keys(extract(every, table, ds), key).select(F.lit(str(ds)).alias("part"), "key") for ds in days]
        found = key_ranges(stored(union_all(keys), "keys"), parts)
        for ds in days:
            rows = source.read_parts(table, range_predicates(key, found.get(str(ds), [])))
            write_landing(extract(rows, table, ds).distinct(), landing_root, table, ds)
        return [(ds, table, *r) for ds in days for r in found.get(str(ds), [])]

    with ThreadPoolExecutor(max_workers=8) as pool:
        landed = [row for rows in pool.map(land, (*FULL_TABLES, *NAME_TABLES, *SLICED_TABLES)) for row in rows]
    return source.spark.createDataFrame(landed, "ds date, table_name string, first_id long, last_id long, rows long")


def extract_database_in_ranges(spark: SparkSession, source_dir: str, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    """Land every table for each day of the range, read in parallel key ranges of similar size."""
    return land_in_ranges(SourceFolder(spark, source_dir), scratch_folder(spark, "landing"), days_between(start, end))


def write_landing_csv(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 2)) -> DataFrame:
    """Land the ``ds`` address snapshot twice (the second replaces the first) and read it back as text."""
    root = scratch_folder(spark, "landing")
    rows = extract_full(SourceFolder(spark, source_dir).table("address"), ds).distinct()
    for _ in range(2):
        write_landing(rows, root, "address", ds)
    return read_landing_text(spark, root, "address", ds, rows.columns)


def read_landing_csv(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 5)) -> DataFrame:
    """Land the ``ds`` customer snapshot and load it back by position into the typed source schema."""
    root = scratch_folder(spark, "landing")
    rows = extract_full(SourceFolder(spark, source_dir).table("customer"), ds).distinct()
    write_landing(rows, root, "customer", ds)
    return read_landing(spark, root, "customer", ds)


def replace_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the 2022-01-01 store snapshot into a table, then replace it with the 2022-01-02 snapshot."""
    target = scratch_folder(spark, "store")
    source = SourceFolder(spark, source_dir).table("store")
    for ds in (dt.date(2022, 1, 1), dt.date(2022, 1, 2)):
        replace_table(extract_full(source, ds).distinct(), target)
    return read_table(spark, target)


# -- table creation -------------------------------------------------------------


def change_set_schema(table: str) -> StructType:
    """Columns of a change set: the dimension's, with keys split into ``src_``/``tgt_`` and validity replaced by ``chg_flag``."""
    spec = next(s for s in VERSIONED_TABLES if s.table == table)
    dim = {f.name: f for f in star_schema(table).fields}
    keys = [spec.key_column] if spec.key_column else [c for c in spec.columns if c.endswith("_key")]
    fields = [StructField(f"{p}_{k}", StringType()) for k in keys for p in ("src", "tgt")]
    fields += [dim[c] for c in spec.columns if c not in keys]
    fields.append(StructField(FLAG, StringType()))
    return StructType(fields)


def star_table_schemas(source: SourceFolder) -> dict[str, StructType]:
    """Landing tables with the source's own columns and types; change-set and star tables with their fixed ones."""
    schemas = {f"src_{t}": source.stored_schema(t) for t in (*FULL_TABLES, *DELTA_TABLES)}
    schemas.update({s.table.replace("dim_", "stg_"): change_set_schema(s.table) for s in VERSIONED_TABLES})
    for t in ("dim_actor", "dim_customer", "dim_film", "dim_staff", "dim_store", "dim_film_actor", "dim_date", "dim_time"):
        schemas[t] = star_schema(t)
    schemas["fact_rental"] = star_schema("fact_rental")
    return schemas


def create_star_tables(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Create the missing landing, change-set and star tables; report each with ``created``."""
    created = create_tables(spark, root or scratch_folder(spark, "tables"), star_table_schemas(SourceFolder(spark, source_dir)))
    return spark.createDataFrame(created, "table_name string, columns int, created boolean")


def load_created_star(spark: SparkSession, source_dir: str, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY,
                      root: str | None = None) -> DataFrame:
    """Set up a star from nothing: create its tables, then load ``[start, end]`` into them at once.

    A row with NULL in a required column is quarantined with the names of those
    columns. Returns stored and quarantined rows per table and day
    (``valid_from``, or the fact's ``load_date``), days without rows included.
    """
    days = days_between(start, end)
    root = root or scratch_folder(spark, "created_star")
    schemas = {table: star_schema(table) for table in STAR_TABLES}
    create_tables(spark, root, schemas)
    star = SnapshotStar(spark, source_dir, start)
    star.store_version_days(end, VERSIONED_TABLES)
    rows = {spec.table: star.history(spec, end) for spec in VERSIONED_TABLES} | {"fact_rental": star.keyed_facts(end)}

    def load(table: str) -> DataFrame:
        load_created_table(rows[table], f"{root}/{table}", schemas[table], required_columns(table))
        day = "load_date" if table == "fact_rental" else "valid_from"
        loaded = read_created_table(spark, f"{root}/{table}", schemas[table])
        return loaded.select(F.lit(table).alias("table_name"), F.col(day).alias("load_day"), "quarantined")

    with ThreadPoolExecutor(max_workers=len(STAR_TABLES)) as pool:
        loaded = union_all(list(pool.map(load, STAR_TABLES)))
    counts = loaded.groupBy("table_name", "load_day").agg(
        F.count_if(~F.col("quarantined")).alias("stored_rows"), F.count_if("quarantined").alias("quarantined_rows")
    )
    grid = spark.createDataFrame([(t, d) for t in STAR_TABLES for d in days], "table_name string, load_day date")
    return grid.join(counts, ["table_name", "load_day"], "left").fillna(0, ["stored_rows", "quarantined_rows"])


# -- loads -----------------------------------------------------------------------


def load_star_day(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 4)) -> DataFrame:
    """Load day ``ds`` on top of the earlier days (loaded first) and return its change counts."""
    wh = Warehouse(spark, scratch_folder(spark, "star"))
    src = SourceFolder(spark, source_dir)
    if ds > FIRST_DAY:
        wh.backfill(src, FIRST_DAY, ds - DAY)
    return wh.load_day(src, ds)


def backfill_star(spark: SparkSession, source_dir: str, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    """Build the whole star over ``[start, end]`` day by day; total and open rows per table."""
    wh = Warehouse(spark, scratch_folder(spark, "star"))
    wh.backfill(SourceFolder(spark, source_dir), start, end)
    return wh.table_counts()


def rollback_and_replay_days(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 3),
                             start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    """Load ``[start, end]``, roll the star back to ``ds``, replay ``ds .. end``; row counts after each step."""
    wh = Warehouse(spark, scratch_folder(spark, "star"))
    src = SourceFolder(spark, source_dir)
    wh.backfill(src, start, end)
    wh.rollback(ds)
    after_rollback = wh.table_counts().select("table_name", F.col("total_rows").alias("rows_after_rollback"))
    wh.backfill(src, ds, end)
    after_replay = wh.table_counts().select("table_name", F.col("total_rows").alias("rows_after_replay"))
    return after_rollback.join(after_replay, "table_name", "full_outer")


def remove_superseded_loads(spark: SparkSession, source_dir: str, ds: dt.date = dt.date(2022, 1, 3),
                            start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY) -> DataFrame:
    """Load ``[start, end]``, replay it from ``ds`` on, and delete what neither the star nor a rollback needs.

    Returns the rows of each star table after the deletion and the bytes that were deleted for it.
    """
    wh = Warehouse(spark, scratch_folder(spark, "star"))
    src = SourceFolder(spark, source_dir)
    wh.backfill(src, start, end)
    wh.rollback(ds)
    wh.backfill(src, ds, end)
    removed = wh.remove_superseded().groupBy("table_name").agg(F.sum("bytes").alias("removed_bytes"))
    return wh.table_counts().join(removed, "table_name", "left").fillna(0, ["removed_bytes"])


def run_daily_etl(spark: SparkSession, source_dir: str, ds: dt.date = FIRST_DAY, root: str | None = None) -> DataFrame:
    """The daily entry point for logical date ``ds``: land every extract, then load the star from the landing.

    Returns rows landed per table (stage ``land``) and rows the load wrote or
    changed per star table (stage ``load``: change-set ``I``/``U``/``D`` rows, fact rows).
    """
    root = root or scratch_folder(spark, "etl")
    landed = land_sources(SourceFolder(spark, source_dir), f"{root}/landing", ds)
    wh = Warehouse(spark, f"{root}/star")
    report = wh.load_day(LandingFolder(spark, f"{root}/landing"), ds)
    loaded = (
        report.where(F.col(FLAG) != "N")
        .groupBy("table_name")
        .agg(F.sum("rows").cast("bigint").alias("rows"))
    )
    return union_all(
        [
            landed.select(F.lit("land").alias("stage"), "table_name", F.col("landed_rows").alias("rows")),
            loaded.select(F.lit("load").alias("stage"), "table_name", "rows"),
        ]
    )
