"""Structured Streaming over the rental change feed.

The feed repeats rows (a landing loaded twice) and delivers some rows days
late. Rather than keeping every key seen in streaming state, the ingest jobs
write through ``foreachBatch`` into an append-only Parquet table partitioned by
day, and each micro-batch first removes the rows that table already holds for
the days the batch touches. That makes every batch idempotent: a batch
replayed after a failure adds nothing twice, a restart resumes from the
checkpoint without loss, and a row arriving late still lands under its own
day. State stays on storage, bounded per day rather than per stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.functions.temporal import utc_date
from starload.plans.warehouse import union_all
from starload.sources.schemas import source_columns, source_schema
from starload.sources.storage import is_folder, list_names, path_exists, scratch_folder, touch

RENTAL_COLUMNS = tuple(source_columns("rental"))
BUCKET_IDS = 1_000_000  # successive rental ids that share a part of the latest-state table
MOST_BUCKETS = 4096  # beyond that, parts take in further ranges of ids


def rental_stream(spark: SparkSession, folder: str, file_glob: str = "*", max_files_per_trigger: int | None = None) -> DataFrame:
    """The rental feed: Parquet files of ``folder`` whose names match ``file_glob``, as a streaming DataFrame."""
    reader = spark.readStream.schema(source_schema("rental")).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def append_new_rows(rows: DataFrame, sink: str, keys: Sequence[str], day: str) -> None:
    """Append the distinct ``rows`` whose ``keys`` the sink does not hold yet, partitioned by ``day``.

    Only the sink partitions of the batch's days are read (the list of days in
    one micro-batch is small and bounded by the feed's date range).
    """
    spark = rows.sparkSession
    rows = rows.distinct()
    if path_exists(spark, sink):
        days = [r[0] for r in rows.select(day).distinct().collect()]
        held = spark.read.schema(rows.schema).parquet(sink).where(F.col(day).isin(days)).select(*keys)
        rows = rows.join(held, list(keys), "left_anti")
    rows.write.mode("append").partitionBy(day).parquet(sink)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def ingest_rental_changes(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land each distinct rental row version under ``load_date`` = UTC day of ``last_update``."""

    def batch(df: DataFrame, _batch_id: int) -> None:
        append_new_rows(df.withColumn("load_date", utc_date("last_update")), sink, ["rental_id", "last_update"], "load_date")

    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    return _run(query) if available_now else query


def ingest_rental_day_events(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land distinct ``(day, kind, rental_id)`` events: a rental started (``start``) or returned (``return``) that UTC day."""

    def batch(df: DataFrame, _batch_id: int) -> None:
        events = df.select(
            "rental_id",
            F.explode(
                F.array(
                    F.struct(F.lit("start").alias("kind"), utc_date("rental_date").alias("day")),
                    F.struct(F.lit("return").alias("kind"), utc_date("return_date").alias("day")),
                )
            ).alias("e"),
        ).select("e.day", "e.kind", "rental_id")
        append_new_rows(events.where(F.col("day").isNotNull()), sink, ["day", "kind", "rental_id"], "day")

    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    return _run(query) if available_now else query


def newest_versions(rows: DataFrame) -> DataFrame:
    """One row per rental: its version with the greatest ``last_update``, whatever the order of arrival."""
    return rows.groupBy("rental_id").agg(F.max_by(F.struct(*RENTAL_COLUMNS), F.col("last_update")).alias("v")).select("v.*")


def current_buckets(spark: SparkSession, table: str) -> dict[int, str]:
    """The newest complete folder of each bucket of a table that ``track_latest_rental_state`` keeps."""
    found: dict[int, str] = {}
    for done in list_names(spark, f"{table}/_merged"):
        batch = f"{table}/run={done.partition('_')[2]}"
        found |= {int(name.removeprefix("bucket=")): f"{batch}/{name}" for name in list_names(spark, batch) if name.startswith("bucket=")}
    return found


def track_latest_rental_state(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, bucket_ids: int = BUCKET_IDS
) -> StreamingQuery:
    """Keep a table of each rental's latest version, upserted by ``rental_id``.

    Each ``bucket_ids`` successive ids are a bucket, so the number of buckets grows with
    the table, and a batch of new rentals and recent returns touches few of them. A
    micro-batch reads the buckets that its rentals fall in, merges them and writes them
    anew; a marker then makes them current. No state is held in memory. A batch that is
    replayed is merged again, which changes nothing, so the stream may also start over
    with a new checkpoint. One stream at a time may write the table.
    """
    bucket = F.pmod(F.floor(F.col("rental_id") / bucket_ids), F.lit(MOST_BUCKETS)).cast("int")

    def merge(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        number = 1 + max((int(name.partition("_")[0]) for name in list_names(spark, f"{table}/_merged")), default=0)
        run = uuid.uuid4().hex
        new = newest_versions(rows).withColumn("bucket", bucket)
        touched = {r.bucket for r in new.select("bucket").distinct().collect()}
        held = [path for bucket, path in current_buckets(spark, table).items() if bucket in touched]
        schema = source_schema("rental")
        both = union_all([new.select(*RENTAL_COLUMNS), *([spark.read.schema(schema).parquet(*held)] if held else [])])
        merged = newest_versions(both).withColumn("bucket", bucket)
        merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{table}/run={run}")
        touch(spark, f"{table}/_merged/{number:012d}_{run}")

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    return _run(query) if available_now else query


def latest_rental_state(spark: SparkSession, table: str) -> DataFrame:
    """The upserted table: one row per rental with its latest version."""
    paths = list(current_buckets(spark, table).values())
    schema = source_schema("rental")
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


# -- jobs ------------------------------------------------------------------------


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    table = f"{source_dir}/src_rental.parquet"
    return rental_stream(spark, table) if is_folder(spark, table) else rental_stream(spark, source_dir, "src_rental.parquet")


def stream_rental_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the rental feed as a stream into day slices; every distinct version once, under its own day."""
    root = scratch_folder(spark, "rental_changes")
    ingest_rental_changes(_feed(spark, source_dir), f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table").select(*RENTAL_COLUMNS, "load_date")


def stream_rental_latest_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rental's latest state, kept from the rental feed read as a stream."""
    root = scratch_folder(spark, "rental_state")
    track_latest_rental_state(_feed(spark, source_dir), f"{root}/table", f"{root}/checkpoint")
    return latest_rental_state(spark, f"{root}/table")


def stream_daily_rental_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct rentals started and returned per UTC day, from the feed read as a stream."""
    root = scratch_folder(spark, "rental_days")
    ingest_rental_day_events(_feed(spark, source_dir), f"{root}/events", f"{root}/checkpoint")
    events = spark.read.parquet(f"{root}/events")
    return events.groupBy("day").agg(
        F.count_if(F.col("kind") == "start").alias("started"),
        F.count_if(F.col("kind") == "return").alias("returned"),
    )


# -- expected results as SQL (DuckDB, source tables as views named src_<table>) -------

RENTAL_VERSIONS_BY_DAY_SQL = """
SELECT DISTINCT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update,
       CAST(last_update AT TIME ZONE 'UTC' AS DATE) AS load_date
FROM src_rental
"""

LATEST_RENTAL_STATE_SQL = """
SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update
FROM src_rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
"""

DAILY_RENTAL_COUNTS_SQL = """
WITH e AS (SELECT CAST(rental_date AT TIME ZONE 'UTC' AS DATE) AS day, 'start' AS kind, rental_id FROM src_rental
           UNION SELECT CAST(return_date AT TIME ZONE 'UTC' AS DATE), 'return', rental_id FROM src_rental WHERE return_date IS NOT NULL)
SELECT day, count(*) FILTER (WHERE kind = 'start') AS started, count(*) FILTER (WHERE kind = 'return') AS returned
FROM e GROUP BY day
"""
