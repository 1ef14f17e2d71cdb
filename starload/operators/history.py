"""Type 2 slowly changing dimension (SCD2) operators.

A history table holds one row per version of an entity: the natural key, the
stored attributes, a surrogate key, ``row_hash`` (the change detector over the
tracked attributes) and the inclusive validity range ``[valid_from, valid_to]``.
The open version has ``valid_to = 9999-12-31``.

A daily load compares the day's full snapshot with the open rows:

* ``diff_snapshot`` lines both up by natural key and flags each key
  ``I`` (new), ``D`` (gone), ``U`` (tracked values differ) or NULL (unchanged);
* ``close_versions`` ends the open versions of ``U``/``D`` keys on ``ds - 1``;
* ``open_versions`` starts ``[ds, OPEN]`` versions for ``I``/``U`` keys;
* ``apply_changes`` is the merge of both; ``rollback`` undoes a day and later days.

Matching is always by natural key and only against open rows, so an unchanged
namesake is never closed and closed versions never move.

``history_from_snapshots`` computes the same history in closed form from many
days of snapshots at once (one shuffle by natural key, window functions over
the days), which is how an initial or repair load avoids replaying days one by
one. Both paths give identical rows and keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.functions.hashing import content_key, row_hash, version_key
from starload.functions.temporal import OPEN

HASH = "row_hash"
FLAG = "chg_flag"
OLD = "old"
CONFLICT = "key_conflict"
KEY_STYLES = ("versioned", "content")


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is versioned.

    ``prepare`` turns a snapshot accessor (table name -> rows with
    ``snapshot_date``) into one row per natural key and day holding the natural
    key, ``snapshot_date``, every tracked column and every stored attribute.
    ``columns`` lists the stored columns in table order (surrogate key, natural
    key, attributes); ``conversions`` maps a stored attribute to a SQL
    expression over the prepared row when it is stored in another form than it
    is tracked (e.g. an integer flag stored as boolean).
    """

    table: str
    natural_key: tuple[str, ...]
    tracked: tuple[str, ...]
    columns: tuple[str, ...]
    key_column: str | None = None
    conversions: tuple[tuple[str, str], ...] = ()
    prepare: Callable[[Callable[[str], DataFrame]], DataFrame] | None = field(default=None, compare=False)

    @property
    def attributes(self) -> tuple[str, ...]:
        skip = set(self.natural_key) | {self.key_column}
        return tuple(c for c in self.columns if c not in skip)

    @property
    def history_columns(self) -> tuple[str, ...]:
        return (*self.columns, "valid_from", "valid_to", HASH)

    def stored_attribute(self, name: str) -> Column:
        conv = dict(self.conversions)
        return (F.expr(conv[name]) if name in conv else F.col(name)).alias(name)


# ---------------------------------------------------------------------------
# Building blocks


def current_rows(history: DataFrame) -> DataFrame:
    """Open versions only (``valid_to = 9999-12-31``)."""
    return history.where(F.col("valid_to") == F.lit(OPEN))


def keyed_rows(prepared: DataFrame, keys: Sequence[str], day: str | None = None) -> DataFrame:
    """One row per value of ``keys`` (and ``day``, if named); repeated copies merge into one.

    Adds ``key_conflict``: true when rows sharing the key differ in any column,
    which a diff must refuse. The pick among differing rows is deterministic.
    Rows are shuffled once, by ``keys`` alone, so joins and windows by them need no other shuffle.
    """
    by = [*keys, day] if day else list(keys)
    others = [c for c in prepared.columns if c not in by]
    values = F.struct(*others)
    return prepared.repartition(*keys).groupBy(*by).agg(
        F.min(values).alias("_row"),
        (F.min(values) != F.max(values)).alias(CONFLICT),
    ).select(*by, *[F.col(f"_row.{c}").alias(c) for c in others], CONFLICT)


def _surrogate(spec: DimensionSpec, valid_from: Column, key_style: str) -> Column:
    if key_style == "versioned":
        return version_key(list(spec.natural_key), valid_from)
    if key_style == "content":
        return F.col("_content_key")
    raise ValueError(f"key_style must be one of {KEY_STYLES}")


def _with_hashes(rows: DataFrame, spec: DimensionSpec, key_style: str) -> DataFrame:
    extra = [row_hash(list(spec.tracked)).alias(HASH)]
    if key_style == "content" and spec.key_column:
        types = {f.name: f.dataType for f in rows.schema.fields}
        extra.append(content_key(list(spec.tracked), types).alias("_content_key"))
    return rows.select("*", *extra)


def align(snapshot: DataFrame, current: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join of a snapshot with open rows on the natural key.

    Joining by column names coalesces the key from both sides, so the key is
    never NULL for a non-NULL input key. Rows of either side survive.
    """
    return snapshot.join(current, list(keys), "full_outer")


def diff_snapshot(
    prepared: DataFrame,
    open_rows: DataFrame,
    spec: DimensionSpec,
    ds: dt.date,
    key_style: str = "versioned",
) -> DataFrame:
    """The change set of day ``ds``: one row per natural key in the snapshot or the open rows.

    Columns: the natural key, ``chg_flag``, ``src_<key>`` (the new version's
    surrogate key for ``I``/``U``) and ``tgt_<key>`` (the open version's),
    the snapshot's stored attributes (NULL for ``D``), ``row_hash``,
    ``key_conflict`` and ``old`` (the open history row as a struct, with those of
    its columns that ``open_rows`` have; the keys, ``valid_from`` and ``row_hash`` are enough for a diff).
    Flags, first match wins: no open row -> ``I``; not in the snapshot -> ``D``;
    tracked values differ -> ``U``; else NULL.
    """
    keys = list(spec.natural_key)
    new = _with_hashes(keyed_rows(prepared.drop("snapshot_date"), keys), spec, key_style)
    new_cols = [*keys, F.lit(True).alias("_new"), HASH, CONFLICT, *[spec.stored_attribute(a) for a in spec.attributes]]
    if key_style == "content" and spec.key_column:
        new_cols.append("_content_key")
    new = new.select(*new_cols)
    old = open_rows.select(*keys, F.struct(*[c for c in spec.history_columns if c in open_rows.columns]).alias(OLD))
    joined = align(new, old, keys)

    flag = (
        F.when(F.col(OLD).isNull(), F.lit("I"))
        .when(F.col("_new").isNull(), F.lit("D"))
        .when(F.col(HASH) != F.col(f"{OLD}.{HASH}"), F.lit("U"))
    )
    out = [*keys, flag.alias(FLAG)]
    if spec.key_column:
        k = spec.key_column
        opens = flag.isin("I", "U")
        out += [
            F.when(opens, _surrogate(spec, F.lit(ds), key_style)).alias(f"src_{k}"),
            F.col(f"{OLD}.{k}").alias(f"tgt_{k}"),
        ]
    out += [*spec.attributes, HASH, F.coalesce(F.col(CONFLICT), F.lit(False)).alias(CONFLICT), OLD]
    return joined.select(*out)


def select_changes(changes: DataFrame, action: str) -> DataFrame:
    """Rows whose versions must be closed (``U``, ``D``) or opened (``I``, ``U``). NULL flags match neither."""
    flags = {"close": ("U", "D"), "open": ("I", "U")}[action]
    return changes.where(F.col(FLAG).isin(*flags))


def match_rows_to_close(history: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every history row with ``to_close``: open, and its key flagged ``U`` or ``D``.

    A semi-join on the natural key against the (one-row-per-key) change set;
    attribute values play no part, so namesakes stay open.
    """
    hits = select_changes(changes, "close").select(*keys).distinct().withColumn("_hit", F.lit(True))
    return (
        history.join(hits, list(keys), "left")
        .withColumn("to_close", (F.col("valid_to") == F.lit(OPEN)) & F.col("_hit").isNotNull())
        .drop("_hit")
    )


def close_versions(history: DataFrame, changes: DataFrame, keys: Sequence[str], ds: dt.date) -> DataFrame:
    """All history rows; open rows of ``U``/``D`` keys end on ``ds - 1``. No row is added or removed."""
    cols = history.columns
    matched = match_rows_to_close(history, changes, keys)
    end = F.when(F.col("to_close"), F.lit(ds - dt.timedelta(days=1))).otherwise(F.col("valid_to"))
    return matched.withColumn("valid_to", end).select(*cols)


def open_versions(changes: DataFrame, spec: DimensionSpec, ds: dt.date | None = None) -> DataFrame:
    """New ``[ds, OPEN]`` versions for keys flagged ``I`` or ``U``, in history column order; without ``ds`` they start on the rows' ``valid_from``."""
    rows = select_changes(changes, "open")
    cols = []
    for c in spec.history_columns:
        if c == spec.key_column:
            cols.append(F.col(f"src_{c}").alias(c))
        elif c == "valid_from" and ds:
            cols.append(F.lit(ds).alias(c))
        elif c == "valid_to":
            cols.append(F.lit(OPEN).alias(c))
        else:
            cols.append(F.col(c))
    return rows.select(*cols)


def apply_changes(history: DataFrame, changes: DataFrame, spec: DimensionSpec, ds: dt.date) -> DataFrame:
    """The SCD2 merge of one day: close first, then open."""
    closed = close_versions(history.select(*spec.history_columns), changes, spec.natural_key, ds)
    return closed.unionByName(open_versions(changes, spec, ds))


def closed_from_changes(changes: DataFrame, ds: dt.date) -> DataFrame:
    """The open rows that day ``ds`` closes, read from the change set's ``old`` struct."""
    return (
        select_changes(changes, "close")
        .select(f"{OLD}.*")
        .withColumn("valid_to", F.lit(ds - dt.timedelta(days=1)))
    )


def current_from_changes(changes: DataFrame, spec: DimensionSpec, ds: dt.date) -> DataFrame:
    """Open rows after day ``ds``: untouched open rows plus the versions it opens."""
    kept = changes.where(F.col(FLAG).isNull()).select(f"{OLD}.*")
    return kept.unionByName(open_versions(changes, spec, ds))


def stored_changes(changes: DataFrame, spec: DimensionSpec, ds: dt.date) -> DataFrame:
    """What the load of ``ds`` keeps of its change set: one row per natural key.

    ``old_from`` tells on which day the version that was open before began. An
    unchanged entity keeps no attributes: they are stored with the day that opened its version.
    """
    changed = F.col(FLAG).isNotNull()
    cols = [F.when(changed, F.col(c)).alias(c) if c in spec.attributes else F.col(c) for c in changes.columns if c != OLD]
    return changes.select(*cols, F.col(f"{OLD}.valid_from").alias("old_from"), F.lit(ds).alias("ds"))


def open_after(stored: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The versions open after a day, from its ``stored_changes``: natural key, surrogate key, ``valid_from`` and ``row_hash``."""
    rows = stored.where(F.col(FLAG).isNull() | (F.col(FLAG) != "D"))
    k = spec.key_column
    key = [F.coalesce(f"src_{k}", f"tgt_{k}").alias(k)] if k else []
    started = F.when(F.col(FLAG).isNull(), F.col("old_from")).otherwise(F.col("ds"))
    return rows.select(*spec.natural_key, *key, started.alias("valid_from"), HASH)


def history_from_changes(stored: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Every version, from the ``stored_changes`` of all days: opened by one day, and closed by a later one or still open.

    Ends are grouped by version, though each has one at most: so Spark knows that they add
    no rows and doesn't look for them where ``valid_to`` isn't needed.
    """
    keys = [*spec.natural_key, "valid_from"]
    opened = open_versions(stored.withColumnRenamed("ds", "valid_from"), spec).drop("valid_to")
    closed = select_changes(stored, "close").groupBy(*spec.natural_key, F.col("old_from").alias("valid_from")).agg(
        F.date_sub(F.min("ds"), 1).alias("valid_to")
    )
    rows = opened.join(closed, keys, "left").withColumn("valid_to", F.coalesce("valid_to", F.lit(OPEN)))
    return rows.select(*spec.history_columns)


def rollback(history: DataFrame, ds: dt.date) -> DataFrame:
    """Undo every change made on or after ``ds``.

    Versions starting on or after ``ds`` are removed, and every surviving
    version that ends on or after ``ds - 1`` is reopened.
    """
    before = F.lit(ds - dt.timedelta(days=1))
    return history.where(F.col("valid_from") < F.lit(ds)).withColumn(
        "valid_to", F.when(F.col("valid_to") >= before, F.lit(OPEN)).otherwise(F.col("valid_to"))
    )


# ---------------------------------------------------------------------------
# Closed form over many days of snapshots


def version_days(prepared_days: DataFrame, spec: DimensionSpec, key_style: str = "versioned") -> DataFrame:
    """One row per natural key and day present, with the version that day belongs to.

    Adds ``row_hash``, ``is_start`` (a version opens that day: the key was
    absent the day before, or its tracked values changed) and ``valid_from``
    (the opening day of that day's version) and the version's surrogate key.
    Partitioned by natural key; the window sorts each key's days.
    """
    keys = list(spec.natural_key)
    rows = _with_hashes(keyed_rows(prepared_days, keys, "snapshot_date"), spec, key_style)
    w = Window.partitionBy(*keys).orderBy("snapshot_date")
    day = F.col("snapshot_date")
    prev_day = F.lag(day).over(w)
    is_start = prev_day.isNull() | (prev_day != F.date_sub(day, 1)) | (F.lag(HASH).over(w) != F.col(HASH))
    rows = rows.select("*", is_start.alias("is_start"))
    opened = F.last(F.when(F.col("is_start"), day), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    extra = [opened.alias("valid_from")]
    if spec.key_column:
        # A content key is the same on every day of a version; a versioned key hashes the opening day.
        key = F.col("_content_key") if key_style == "content" else version_key(keys, opened)
        extra.append(key.alias(spec.key_column))
    return rows.select("*", *extra)


def history_from_snapshots(
    prepared_days: DataFrame, spec: DimensionSpec, end: dt.date, key_style: str = "versioned"
) -> DataFrame:
    """The history after loading every day of ``prepared_days`` in order, ending with ``end``.

    Values come from each version's opening day; a version ends the day before
    its successor or the key's first absent day, or stays open when the key is
    present on ``end``.
    """
    return history_from_version_days(version_days(prepared_days, spec, key_style), spec, end)


def history_from_version_days(days: DataFrame, spec: DimensionSpec, end: dt.date) -> DataFrame:
    """``history_from_snapshots`` from the output of ``version_days``: one row per version."""
    keys = list(spec.natural_key)
    payload = [spec.stored_attribute(a) for a in spec.attributes] + [F.col(HASH)]
    if spec.key_column:
        payload.append(F.col(spec.key_column))
    versions = days.groupBy(*keys, "valid_from").agg(
        F.min_by(F.struct(*payload), F.col("snapshot_date")).alias("_v"),
        F.max("snapshot_date").alias("_last"),
    )
    valid_to = F.when(F.col("_last") >= F.lit(end), F.lit(OPEN)).otherwise(F.col("_last"))
    cols = {c: F.col(c) for c in keys} | {"valid_from": F.col("valid_from"), "valid_to": valid_to}
    return versions.select(*[cols.get(c, F.col(f"_v.{c}")).alias(c) for c in spec.history_columns])


def change_flags_from_snapshots(prepared_days: DataFrame, spec: DimensionSpec, end: dt.date) -> DataFrame:
    """Change-set flags of every day in closed form: ``(natural key, ds, chg_flag)``.

    ``I``, ``U`` and NULL rows are the present keys; a ``D`` row is added on the
    day after a key's last present day of a run, when that day is not after ``end``.
    The first day of ``prepared_days`` flags every present key ``I``.
    """
    return change_flags_from_version_days(version_days(prepared_days, spec), spec, end)


def change_flags_from_version_days(days: DataFrame, spec: DimensionSpec, end: dt.date) -> DataFrame:
    """``change_flags_from_snapshots`` from the output of ``version_days``."""
    keys = list(spec.natural_key)
    w = Window.partitionBy(*keys).orderBy("snapshot_date")
    prev_day = F.lag("snapshot_date").over(w)
    next_day = F.lead("snapshot_date").over(w)
    present_flag = (
        F.when(prev_day.isNull() | (prev_day != F.date_sub(F.col("snapshot_date"), 1)), F.lit("I"))
        .when(F.col("is_start"), F.lit("U"))
    )
    gone = next_day.isNull() | (next_day != F.date_add(F.col("snapshot_date"), 1))
    flagged = days.select(
        *keys,
        F.col("snapshot_date").alias("ds"),
        present_flag.alias(FLAG),
        F.when(gone & (F.col("snapshot_date") < F.lit(end)), F.date_add(F.col("snapshot_date"), 1)).alias("_gone_on"),
    )
    present = flagged.select(*keys, "ds", FLAG)
    deleted = flagged.where(F.col("_gone_on").isNotNull()).select(
        *keys, F.col("_gone_on").alias("ds"), F.lit("D").alias(FLAG)
    )
    return present.unionByName(deleted)


def flag_counts(changes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counts of ``I``, ``U``, ``D`` and unchanged (``N``) rows, one row per flag (zeros included)."""
    agg = changes.groupBy(*by).agg(
        *[F.count_if(F.col(FLAG) == F.lit(f)).alias(f) for f in ("I", "U", "D")],
        F.count_if(F.col(FLAG).isNull()).alias("N"),
    )
    return agg.select(
        *by,
        F.stack(F.lit(4), *[x for f in ("I", "U", "D", "N") for x in (F.lit(f), F.col(f))]).alias(FLAG, "rows"),
    )
