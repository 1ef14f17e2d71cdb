"""Input and output checks: required columns, natural keys and dangling references."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class CheckFailed(ValueError):
    """A guarded write refused its input."""


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name`` and ``null_rows`` (rows where it is NULL). One pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = [x for c in columns for x in (F.lit(c), F.col(c))]
    return agg.select(F.stack(F.lit(len(columns)), *pairs).alias("column_name", "null_rows"))


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``df`` when no required column holds a NULL; raise ``CheckFailed`` otherwise.

    Runs one aggregation; guard a write with ``require_not_null(df, cols).write...``.
    """
    bad = {r["column_name"]: r["null_rows"] for r in null_counts(df, columns).collect() if r["null_rows"]}
    if bad:
        raise CheckFailed(f"NULL in required columns: {bad}")
    return df


def observe_nulls(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, Callable[[], None]]:
    """``df`` with a count of NULLs in the required columns that runs along, and a check for after the job.

    The check raises ``CheckFailed`` if the one job that has run over the returned rows met a NULL.
    """
    if not columns:
        return df, lambda: None
    seen = Observation()

    def check() -> None:
        bad = {column: rows for column, rows in seen.get.items() if rows}
        if bad:
            raise CheckFailed(f"NULL in required columns: {bad}")

    return df.observe(seen, *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]), check


def key_profile(table: DataFrame, key: str, day: str = "snapshot_date") -> DataFrame:
    """Per day: ``rows`` (distinct rows), ``null_keys``, ``conflicting_keys`` and ``passed``.

    A conflicting key is a non-NULL key value held by two or more different rows.
    """
    per_key = table.distinct().groupBy(day, key).agg(F.count("*").alias("n"))
    return per_key.groupBy(day).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("conflicting_keys"),
    ).withColumn("passed", (F.col("null_keys") == 0) & (F.col("conflicting_keys") == 0))


def require_valid_keys(table: DataFrame, key: str, day: str = "snapshot_date") -> DataFrame:
    """Return ``table`` when every day passes ``key_profile``; raise ``CheckFailed`` otherwise."""
    failed = key_profile(table, key, day).where(~F.col("passed")).collect()
    if failed:
        raise CheckFailed(f"snapshot keys refused for {[(r[day], r['null_keys'], r['conflicting_keys']) for r in failed]}")
    return table


def dangling_rows(rows: DataFrame, column: str, ids: DataFrame, day_scoped: bool = True, day: str = "snapshot_date") -> DataFrame:
    """Per day of ``rows``: how many rows have a non-NULL ``column`` found nowhere in ``ids``.

    Rows are counted per id and day before the join, so an id that many rows name counts once there.

    ``ids`` holds ``column`` (and ``day`` when ``day_scoped``: ids must exist on the same day).
    Days present in ``rows`` get a row even when the count is 0.
    """
    on = [column, day] if day_scoped else [column]
    found = ids.select(*on).distinct().withColumn("_found", F.lit(True))
    named = rows.groupBy(day, column).agg(F.count(F.lit(1)).alias("_n"))
    missing = F.col(column).isNotNull() & F.col("_found").isNull()
    return named.join(found, on, "left").groupBy(day).agg(F.sum(F.when(missing, F.col("_n")).otherwise(0)).alias("rows"))
