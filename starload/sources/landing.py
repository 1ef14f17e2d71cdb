"""Landing files: a day's extract of a table as CSV with a header, compressed with gzip.

Files live under ``<root>/<YYYYMMDD>/<table>``; landing a day again replaces
that folder's content (a new version is published, see ``VersionedFolder``).
The CSV dialect keeps every value intact: NULL is an empty field and ``''`` a
quoted empty field, quotes are doubled, blanks are not trimmed, fields may
hold commas and newlines, and timestamps carry microseconds and a UTC offset.
Reading binds columns by position into the table's fixed schema and fails the
whole read on a row with the wrong number of fields or a value that does not
parse as its type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StringType, StructField, StructType

from starload.sources.schemas import source_schema
from starload.sources.storage import VersionedFolder

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "header": "true",
    "compression": "gzip",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}

READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    # A marker that never occurs, so a quoted empty field reads as '' and only an empty field as NULL.
    "nullValue": "\u0001",
}


class LandingError(ValueError):
    """A landing folder is missing."""


def landing_folder(root: str, table: str, ds: dt.date) -> str:
    return f"{root.rstrip('/')}/{ds:%Y%m%d}/{table}"


def write_landing(df: DataFrame, root: str, table: str, ds: dt.date) -> str:
    """Write ``df`` as the landing CSV of ``table`` for ``ds``, replacing an earlier landing; returns its path."""
    folder = VersionedFolder(df.sparkSession, landing_folder(root, table, ds))
    version = folder.new_version()
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(version)
    folder.publish(version)
    return version


def read_landing_text(spark: SparkSession, root: str, table: str, ds: dt.date, columns: list[str]) -> DataFrame:
    """The landed rows as text, bound to ``columns`` by position (the header is skipped)."""
    version = VersionedFolder(spark, landing_folder(root, table, ds)).current()
    if version is None:
        raise LandingError(f"nothing landed for {table} on {ds}")
    schema = StructType([StructField(c, StringType()) for c in columns])
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(version)


def parse_text(text: Column, name: str, dtype: DataType) -> Column:
    """Parse landed text into ``dtype``; a non-NULL value that does not parse raises an error."""
    if isinstance(dtype, StringType):
        return text.alias(name)
    if isinstance(dtype, BooleanType):
        v = F.lower(text)
        parsed = F.when(v.isin("t", "true"), F.lit(True)).when(v.isin("f", "false"), F.lit(False))
    else:
        parsed = text.try_cast(dtype)
    bad = F.raise_error(F.concat(F.lit(f"landing value does not parse as {dtype.simpleString()} in {name}: "), text))
    return F.when(text.isNotNull() & parsed.isNull(), bad).otherwise(parsed).cast(dtype).alias(name)


def read_landing(spark: SparkSession, root: str, table: str, ds: dt.date, schema: StructType | None = None) -> DataFrame:
    """The landed rows of ``table`` for ``ds`` typed by ``schema`` (the table's source schema by default)."""
    schema = schema or source_schema(table)
    text = read_landing_text(spark, root, table, ds, schema.fieldNames())
    return text.select(*[parse_text(F.col(f.name), f.name, f.dataType) for f in schema.fields])


class LandingFolder:
    """``DayInputs`` served from landing files, so a load reads only what was landed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def snapshot(self, table: str, ds: dt.date) -> DataFrame:
        return read_landing(self.spark, self.root, table, ds).withColumn("snapshot_date", F.lit(ds))

    def rental_slice(self, ds: dt.date) -> DataFrame:
        return read_landing(self.spark, self.root, "rental", ds)
