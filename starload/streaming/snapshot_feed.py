"""Maintaining a dimension history as daily snapshots arrive as streams.

The snapshot tables a dimension reads arrive as one stream of envelopes
(``table``, ``snapshot_date`` and the row in a column named for its table). Each micro-batch appends the
rows to a staging table per source table, partitioned by day, then loads, in
date order, every day whose snapshots of all tables have arrived and that is
not loaded yet, stopping at the first incomplete day. Loaded days are kept in
the warehouse's load log, so a restarted stream continues at the next
unprocessed day. New rows for a day already loaded are an error, not dropped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.specs import CUSTOMER, DIMENSION_SOURCES, DimensionSpec
from starload.plans.warehouse import LoadError, Warehouse
from starload.sources.schemas import source_schema
from starload.sources.storage import is_folder, list_names, scratch_folder


def snapshot_envelopes(spark: SparkSession, source_dir: str, tables: Sequence[str]) -> DataFrame:
    """The snapshot tables as one stream of ``table``, ``snapshot_date`` and one typed column for each table's rows."""
    out = None
    for t in tables:
        schema = source_schema(t, with_snapshot_date=True)
        path = f"{source_dir}/src_{t}.parquet"
        reader = spark.readStream.schema(schema)
        s = reader.parquet(path) if is_folder(spark, path) else reader.option("pathGlobFilter", f"src_{t}.parquet").parquet(source_dir)
        env = s.select(
            F.lit(t).alias("table"),
            "snapshot_date",
            F.struct(*[c for c in schema.fieldNames() if c != "snapshot_date"]).alias(t),
        )
        out = env if out is None else out.unionByName(env, allowMissingColumns=True)
    return out


class StagedSnapshots:
    """``DayInputs`` read from the staging tables the stream fills."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def all_days(self, table: str) -> DataFrame:
        return self.spark.read.schema(source_schema(table, with_snapshot_date=True)).parquet(f"{self.root}/{table}")

    def snapshot(self, table: str, ds: dt.date) -> DataFrame:
        return self.all_days(table).where(F.col("snapshot_date") == F.lit(ds))

    def rental_slice(self, ds: dt.date) -> DataFrame:
        raise NotImplementedError("snapshot streams carry no rental feed")

    def days(self, table: str) -> set[dt.date]:
        names = list_names(self.spark, f"{self.root}/{table}")
        return {dt.date.fromisoformat(n.split("=", 1)[1]) for n in names if n.startswith("snapshot_date=")}


def rows_of(batch: DataFrame, table: str) -> DataFrame:
    """One table's rows of a micro-batch, with ``snapshot_date``."""
    return batch.where(F.col("table") == table).select(f"{table}.*", "snapshot_date")


def refuse_late_rows(batch: DataFrame, staged: StagedSnapshots, tables: Sequence[str], last: dt.date) -> None:
    """Raise if a batch brings rows for days up to ``last`` that those days were loaded without.

    Rows staged before are let through: a batch that is repeated after a stop brings them again.
    """
    for t in tables:
        late = rows_of(batch, t).where(F.col("snapshot_date") <= F.lit(last))
        if late.isEmpty():
            continue
        known = staged.all_days(t).where(F.col("snapshot_date") <= F.lit(last))
        if not late.subtract(known).isEmpty():
            raise LoadError(f"{t}: new rows for days up to {last}, which are loaded; roll those days back first")


def stage_batch(batch: DataFrame, staging: str, tables: Sequence[str]) -> None:
    """Append each table's rows of one micro-batch to its staging table."""
    for t in tables:
        rows_of(batch, t).write.mode("append").partitionBy("snapshot_date").parquet(f"{staging}/{t}")


def load_complete_days(warehouse: Warehouse, staged: StagedSnapshots, tables: Sequence[str]) -> list[dt.date]:
    """Load, in date order, the days every table has arrived for and that are not loaded yet."""
    complete = set.intersection(*[staged.days(t) for t in tables])
    loaded = warehouse.loaded_days()
    todo = sorted(d for d in complete if not loaded or d > loaded[-1])
    done = []
    for d in todo:
        if done and d != done[-1] + dt.timedelta(days=1):
            break
        if not done and loaded and d != loaded[-1] + dt.timedelta(days=1):
            break
        warehouse.load_day(staged, d)
        done.append(d)
    return done


def maintain_history(
    spark: SparkSession, source_dir: str, root: str, spec: DimensionSpec = CUSTOMER, available_now: bool = True
):
    """Run the snapshot stream for ``spec``'s source tables into a warehouse under ``root``."""
    tables = DIMENSION_SOURCES[spec.table]
    staged = StagedSnapshots(spark, f"{root}/staging")
    warehouse = Warehouse(spark, f"{root}/star", dimensions=[spec], bridge=False, fact=False)

    def batch(df: DataFrame, _batch_id: int) -> None:
        loaded = warehouse.loaded_days()
        if loaded:
            refuse_late_rows(df, staged, tables, loaded[-1])
        stage_batch(df, staged.root, tables)
        load_complete_days(warehouse, staged, tables)

    writer = snapshot_envelopes(spark, source_dir, tables).writeStream.foreachBatch(batch)
    writer = writer.option("checkpointLocation", f"{root}/checkpoint")
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception():
            raise RuntimeError(f"stream failed: {query.exception()}")
    return warehouse


def stream_snapshot_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer history maintained from the four snapshot tables read as streams."""
    warehouse = maintain_history(spark, source_dir, scratch_folder(spark, "customer_stream"))
    return warehouse.history(CUSTOMER).select("customer_id", "valid_from", "valid_to", "email", "city")
