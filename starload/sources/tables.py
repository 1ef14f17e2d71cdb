"""Creating and replacing stored tables (Parquet folders)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.operators.quality import CheckFailed, observe_nulls
from starload.sources.storage import OwnFolders, VersionedFolder, path_exists


def replace_table(df: DataFrame, target: str, required: Sequence[str] = ()) -> str:
    """Empty and reload ``target`` with ``df``: the new rows become the whole table at once.

    A NULL in a ``required`` column fails the write with ``CheckFailed`` and leaves the table as it was.
    NULLs are counted while the rows are written, so the input is computed once.
    """
    folder = VersionedFolder(df.sparkSession, target)
    own = OwnFolders(df.sparkSession)
    version = own.new(folder.new_version())
    rows, nulls = observe_nulls(df, required)
    rows.write.mode("errorifexists").parquet(version)
    try:
        nulls()
    except CheckFailed:
        own.delete(version)
        raise
    folder.publish(version)
    return version


def read_table(spark: SparkSession, target: str, schema: StructType | None = None) -> DataFrame:
    """The current rows of a table written by ``replace_table`` (empty when ``schema`` is given and none exist)."""
    version = VersionedFolder(spark, target).current()
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"no table at {target}")
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version)


def create_tables(spark: SparkSession, root: str, schemas: dict[str, StructType]) -> list[tuple[str, int, bool]]:
    """Create each missing table under ``root`` as an empty typed table; leave existing ones alone.

    Returns ``(table_name, number of columns, created)`` per table.
    """
    out = []
    for name, schema in schemas.items():
        target = f"{root.rstrip('/')}/{name}"
        exists = path_exists(spark, f"{target}/_versions")
        if not exists:
            replace_table(spark.createDataFrame([], schema), target)
        out.append((name, len(schema.fields), not exists))
    return out


def load_created_table(df: DataFrame, target: str, schema: StructType, required: Sequence[str]) -> None:
    """Make ``df`` the content of a table made by ``create_tables``, with rows that lack a required value set aside.

    Good and quarantined rows are written in one pass; the latter name the
    columns they lack. ``read_created_table`` tells them apart.
    """
    folder = VersionedFolder(df.sparkSession, target)
    if folder.current() is None:
        raise FileNotFoundError(f"no table at {target}")
    lacking = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    rows = df.select(*schema.fieldNames()).to(schema).withColumn("missing_columns", lacking)
    version = folder.new_version()
    rows.withColumn("quarantined", F.size("missing_columns") > 0).write.mode("errorifexists").partitionBy("quarantined").parquet(version)
    folder.publish(version)


def read_created_table(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Every row last loaded into a created table, with ``missing_columns`` and ``quarantined``.

    Rows of the table proper are those where ``quarantined`` is false.
    """
    marks = StructType.fromDDL("missing_columns array<string>, quarantined boolean")
    return read_table(spark, target, StructType([*schema.fields, *marks.fields]))
