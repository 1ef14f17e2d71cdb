"""Daily inputs: full snapshots of entity tables and the one-day rental slice.

A full extract holds one complete snapshot per day, told apart by
``snapshot_date``; an id missing from a day's snapshot was deleted that day. The
rental table is a change feed sliced into days by ``last_update``.

``DayInputs`` is what a daily load reads. ``SourceFolder`` serves it from Parquet
extracts that hold many days; the landing module serves it from landed CSV
files. Filters on ``snapshot_date`` and ``last_update`` are plain comparisons
with literals, so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from starload.functions.temporal import day_bounds, in_utc_day, utc_date
from starload.sources.schemas import DELTA_TABLES, FULL_TABLES, SLICED_TABLES, source_columns, source_schema


def extract_full(table: DataFrame, ds: dt.date) -> DataFrame:
    """The snapshot of ``ds`` of a full extract, every column but ``snapshot_date``."""
    cols = [c for c in table.columns if c != "snapshot_date"]
    return table.where(F.col("snapshot_date") == F.lit(ds)).select(*cols)


def extract_delta(table: DataFrame, column: str, ds: dt.date) -> DataFrame:
    """Rows whose ``column`` falls on the UTC day ``ds`` (half-open); NULLs drop out."""
    return table.where(in_utc_day(column, ds))


class DayInputs(Protocol):
    """What one day's load reads: raw rows, possibly with repeated copies."""

    def snapshot(self, table: str, ds: dt.date) -> DataFrame:
        """Rows of a full table for ``ds``, with a ``snapshot_date`` column equal to ``ds``."""
        ...

    def rental_slice(self, ds: dt.date) -> DataFrame:
        """Rental rows whose ``last_update`` falls on ``ds`` (UTC)."""
        ...


class SourceFolder:
    """Extract tables stored as ``<folder>/src_<table>.parquet``, each holding many days."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/src_{table}.parquet"

    def table(self, table: str) -> DataFrame:
        """All rows of a source table, columns in extract order (plus ``snapshot_date``)."""
        schema = source_schema(table, with_snapshot_date=True)
        return self.spark.read.schema(schema).parquet(self.path(table))

    def read_parts(self, table: str, conditions: Sequence[str]) -> DataFrame:
        """A table read by one scan for each condition."""
        return reduce(DataFrame.unionAll, [self.table(table).where(c) for c in conditions])

    def stored_schema(self, table: str) -> StructType:
        """Columns and types as the files have them, which may be more or other than the loads read."""
        return self.spark.read.parquet(self.path(table)).schema

    def snapshot(self, table: str, ds: dt.date) -> DataFrame:
        return self.table(table).where(F.col("snapshot_date") == F.lit(ds))

    def snapshots(self, table: str, start: dt.date, end: dt.date) -> DataFrame:
        """Snapshots of every day in ``[start, end]``."""
        return self.table(table).where(F.col("snapshot_date").between(F.lit(start), F.lit(end)))

    def rental_slice(self, ds: dt.date) -> DataFrame:
        return self.day_slice("rental", ds)

    def day_slice(self, table: str, ds: dt.date) -> DataFrame:
        """Rows of an accumulated table that are dated ``ds`` (UTC)."""
        return extract_delta(self.table(table), SLICED_TABLES[table], ds)

    def rental_slices(self, start: dt.date, end: dt.date) -> DataFrame:
        """Distinct rental rows of every day in ``[start, end]`` with their ``load_date``."""
        return self.raw_rental_slices(start, end).distinct()

    def raw_rental_slices(self, start: dt.date, end: dt.date) -> DataFrame:
        """The same rows with repeated copies."""
        lo, _ = day_bounds(start)
        _, hi = day_bounds(end)
        col = F.col(DELTA_TABLES["rental"])
        return (
            self.table("rental")
            .where((col >= F.lit(lo)) & (col < F.lit(hi)))
            .withColumn("load_date", utc_date(col))
        )


class ArrivedRentals:
    """``DayInputs`` as they were known at the end of ``as_of``, while rentals may arrive after their day.

    ``arrivals`` is a folder of rental rows, partitioned by the day ``arrived`` on which they
    came in. Other tables come from ``source``.
    """

    def __init__(self, source: DayInputs, arrivals: str, as_of: dt.date):
        self.spark = source.spark
        self.source = source
        self.folder = arrivals
        self.as_of = as_of

    def snapshot(self, table: str, ds: dt.date) -> DataFrame:
        return self.source.snapshot(table, ds)

    def rentals(self, after: dt.date | None = None) -> DataFrame:
        """Rental rows that arrived by ``as_of``, and after a day if one is given; only the folders of these days are read."""
        schema = StructType([*source_schema("rental").fields, StructField("arrived", DateType())])
        rows = self.spark.read.schema(schema).parquet(self.folder).where(F.col("arrived") <= F.lit(self.as_of))
        return (rows if after is None else rows.where(F.col("arrived") > F.lit(after))).drop("arrived")

    def rental_slice(self, ds: dt.date) -> DataFrame:
        return extract_delta(self.rentals(), DELTA_TABLES["rental"], ds)


class JdbcSource:
    """``DayInputs`` read straight from the operational database over JDBC.

    A full extract is the table as it stands when read, stamped with the logical
    date; the rental slice is a range on ``last_update`` that Spark pushes down to
    the database. When ``id_bounds`` gives ``(lower, upper)`` for a table, the read
    is split into ``partitions`` parallel range queries on its first column. ``read_parts``
    takes conditions instead, such as those of ``range_predicates``: unlike equal
    steps between two bounds they suit unevenly spread ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str] | None = None,
        prefix: str = "",
        partitions: int = 8,
        id_bounds: dict[str, tuple[int, int]] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.prefix = prefix
        self.partitions = partitions
        self.id_bounds = dict(id_bounds or {})

    def read_parts(self, table: str, conditions: Sequence[str]) -> DataFrame:
        """A table read by one query for each condition, each over a connection of its own."""
        rows = self.spark.read.jdbc(self.url, f"{self.prefix}{table}", predicates=list(conditions), properties=self.properties)
        return rows.select(*source_columns(table))

    def read(self, table: str) -> DataFrame:
        cols = source_columns(table)
        reader = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", f"{self.prefix}{table}")
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        if table in self.id_bounds:
            lower, upper = self.id_bounds[table]
            reader = (
                reader.option("partitionColumn", cols[0])
                .option("lowerBound", lower)
                .option("upperBound", upper)
                .option("numPartitions", self.partitions)
            )
        return reader.load().select(*cols)

    def snapshot(self, table: str, ds: dt.date) -> DataFrame:
        return self.read(table).withColumn("snapshot_date", F.lit(ds))

    def rental_slice(self, ds: dt.date) -> DataFrame:
        return self.day_slice("rental", ds)

    def day_slice(self, table: str, ds: dt.date) -> DataFrame:
        """Rows of an accumulated table that are dated ``ds`` (UTC)."""
        return extract_delta(self.read(table), SLICED_TABLES[table], ds)
