"""Small in-memory inputs for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.sources.schemas import source_schema


class MemoryInputs:
    """``DayInputs`` over DataFrames that hold many days (``snapshot_date``) and a rental feed."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame]):
        self.spark = spark
        self.tables = tables

    def snapshot(self, table: str, ds: dt.date) -> DataFrame:
        df = self.tables.get(table)
        if df is None:
            df = self.spark.createDataFrame([], source_schema(table, with_snapshot_date=True))
        return df.where(F.col("snapshot_date") == F.lit(ds))

    def rental_slice(self, ds: dt.date) -> DataFrame:
        from starload.sources.snapshots import extract_delta

        df = self.tables.get("rental") or self.spark.createDataFrame([], source_schema("rental"))
        return extract_delta(df, "last_update", ds)


def actor_days(spark: SparkSession, days: dict[dt.date, list[tuple[int, str, str]]]) -> DataFrame:
    """Actor snapshots from ``{day: [(id, first, last), ...]}``; last_update is the day's midnight."""
    rows = []
    for day, actors in days.items():
        stamp = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        rows += [(i, f, l, stamp, day) for i, f, l in actors]
    return spark.createDataFrame(rows, source_schema("actor", with_snapshot_date=True))
