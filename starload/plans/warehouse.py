"""The stored star: daily loads, rollback, reruns, backfills and resumption.

Layout under the warehouse root (plain Parquet, nothing is ever updated in place):

``<table>/ds=<day>/run=<run>``   the change set of a day's load, see ``stored_changes``
``fact_rental/load_date=<day>/run=<run>/status=loaded|rejected``
``fact_rental/run=<run>/day=<day>/status=loaded|rejected``   rows added after their day was loaded
``dim_date/run=<run>``, ``dim_time/run=<run>``
``_loads/<number>``     the load log, see ``load_log``

Every attempt at a day writes under a fresh ``run`` id and becomes visible
only when its ``commit`` marker is written, after all its tables. A stopped
attempt is therefore never read; rerunning the day simply starts a new
attempt. ``rollback`` appends a marker that voids the commits of a day and all
later days, which gives exactly the history of the rollback operator: the
state after the day before. A version is stored once, by the day that opens it, and the
history after day ``D`` comes from the change sets of the committed days up to ``D``. Each of them also
names the version that every unchanged entity has, so a load reads the keys and hashes of one
earlier day and its cost does not grow with history. Superseded attempts stay on storage; ``superseded`` lists them.

Several runs may work on one star. A load commits only if no other run has
started, committed or rolled back a day since it started; otherwise it is refused, removes
what it wrote and may be repeated.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType

from starload.functions.temporal import OPEN, utc_date
from starload.operators.facts import FACT_COLUMNS, keyed_facts
from starload.operators.history import (
    CONFLICT,
    FLAG,
    HASH,
    DimensionSpec,
    current_rows,
    diff_snapshot,
    flag_counts,
    history_from_changes,
    open_after,
    stored_changes,
)
from starload.operators.generators import dim_date, dim_time
from starload.plans.load_log import LoadEvent, LoadLog, committed_runs, late_runs, rentals_seen, unfinished_runs
from starload.plans.specs import BY_TABLE, DIMENSIONS, FILM_ACTOR, present_links
from starload.sources.schemas import star_schema
from starload.sources.snapshots import ArrivedRentals, DayInputs
from starload.sources.storage import OwnFolders, folder_sizes, path_exists

STAR_TABLES = ("dim_actor", "dim_customer", "dim_film", "dim_staff", "dim_store", "dim_film_actor", "fact_rental")


class LoadError(RuntimeError):
    """A day's input failed a check; nothing of the attempt becomes visible."""


class StarBusy(LoadError):
    """Another run works on the star, or changed it during a load; the refused load leaves nothing behind and may be repeated."""


def when_free(step: Callable[[], object], pause: float = 1.0, patience: float = 3600.0) -> object:
    """Run ``step``, again after each ``pause`` seconds while it raises ``StarBusy``; give up after ``patience`` seconds."""
    until = time.monotonic() + patience
    while True:
        try:
            return step()
        except StarBusy:
            if time.monotonic() > until:
                raise
            time.sleep(pause)


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    if start > end:
        raise ValueError(f"reversed range: {start} is after {end}")
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def history_schema(spec: DimensionSpec) -> StructType:
    base = star_schema(spec.table)
    return StructType([*base.fields, StructField(HASH, StringType())])


def change_schema(spec: DimensionSpec) -> StructType:
    """Columns of a day's ``stored_changes``."""
    known = history_schema(spec)
    keys = [StructField(f"{side}_{spec.key_column}", StringType()) for side in ("src", "tgt") if spec.key_column]
    days = [StructField("old_from", DateType()), StructField("ds", DateType())]
    values = [known[c] for c in (*spec.attributes, HASH)]
    return StructType([*[known[c] for c in spec.natural_key], StructField(FLAG, StringType()), *keys, *values, StructField(CONFLICT, BooleanType()), *days])


class Warehouse:
    """A star schema stored under ``root``, loaded one day at a time.

    ``dimensions`` are loaded (in parallel threads when ``parallel``) before the
    bridge and the fact, which need their open versions of the day.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dimensions: Sequence[DimensionSpec] = DIMENSIONS,
        bridge: bool = True,
        fact: bool = True,
        key_style: str = "versioned",
        parallel: bool = True,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dimensions = tuple(dimensions)
        self.bridge = bridge
        self.fact = fact
        self.key_style = key_style
        self.parallel = parallel
        self._log = LoadLog(spark, f"{self.root}/_loads")
        self._own = OwnFolders(spark)
        self._running: set[str] = set()

    # -- load log -----------------------------------------------------------

    def events(self) -> list[LoadEvent]:
        """The load log in order."""
        return self._log.events()

    def committed(self) -> dict[dt.date, str]:
        """The visible attempt of every loaded day."""
        return committed_runs(self.events())

    def loaded_days(self) -> list[dt.date]:
        return sorted(self.committed())

    def incomplete_days(self) -> list[dt.date]:
        """Days whose latest attempt started but never committed (e.g. a stopped load) and wasn't rolled back."""
        return sorted(unfinished_runs(self.events()))

    def _latest(self, state: dict[dt.date, str], as_of: dt.date | None) -> dt.date | None:
        days = [d for d in state if as_of is None or d <= as_of]
        return max(days) if days else None

    # -- reading ------------------------------------------------------------

    def _day_path(self, table: str, ds: dt.date, run: str) -> str:
        return f"{self.root}/{table}/ds={ds.isoformat()}/run={run}"

    def _fact_path(self, ds: dt.date, run: str) -> str:
        return f"{self.root}/fact_rental/load_date={ds.isoformat()}/run={run}"

    def _late_path(self, ds: dt.date, run: str) -> str:
        return f"{self.root}/fact_rental/run={run}/day={ds.isoformat()}"

    def _read(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        paths = [p for p in paths if path_exists(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _changes(self, spec: DimensionSpec, runs: dict[dt.date, str]) -> DataFrame:
        return self._read([self._day_path(spec.table, d, run) for d, run in sorted(runs.items())], change_schema(spec))

    def open_rows(self, spec: DimensionSpec, as_of: dt.date | None = None) -> DataFrame:
        """Open versions after the latest loaded day not after ``as_of``."""
        return current_rows(self.history(spec, as_of))

    def history(self, spec: DimensionSpec, as_of: dt.date | None = None) -> DataFrame:
        """Every version after the latest loaded day not after ``as_of`` (with ``row_hash``)."""
        days = {d: run for d, run in self.committed().items() if as_of is None or d <= as_of}
        return history_from_changes(self._changes(spec, days), spec)

    def changes(self, spec: DimensionSpec, ds: dt.date) -> DataFrame:
        """The stored change set of loaded day ``ds``."""
        return self._changes(spec, {ds: self.committed()[ds]})

    def _fact_parts(self, status: str, as_of: dt.date | None, only: Sequence[dt.date] | None = None) -> list[str]:
        events = self.events()
        late = late_runs(events)
        days = [(d, run) for d, run in sorted(committed_runs(events).items()) if (as_of is None or d <= as_of) and (only is None or d in only)]
        paths = [f"{path}/status={status}" for d, run in days for path in (self._fact_path(d, run), *(self._late_path(d, r) for r in late.get(d, [])))]
        return [p for p in paths if path_exists(self.spark, p)]

    def facts(self, as_of: dt.date | None = None) -> DataFrame:
        """Fact rows of every loaded day up to ``as_of``."""
        schema = star_schema("fact_rental")
        return self._read(self._fact_parts("loaded", as_of), schema).select(*FACT_COLUMNS)

    def rejects(self, as_of: dt.date | None = None) -> DataFrame:
        """Rental rows that a load could not key, with ``missing_keys``."""
        schema = StructType.fromDDL(
            ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in star_schema("fact_rental").fields)
            + ", missing_keys array<string>"
        )
        return self._read(self._fact_parts("rejected", as_of), schema)

    def static_table(self, table: str) -> DataFrame:
        """The latest written calendar (``dim_date``) or clock (``dim_time``)."""
        event = {"dim_date": "calendar", "dim_time": "clock"}[table]
        runs = [e.run for e in self.events() if e.event == event]
        paths = [f"{self.root}/{table}/run={runs[-1]}"] if runs else []
        return self._read(paths, star_schema(table))

    # -- writing ------------------------------------------------------------

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        """Write to a fresh folder and read it back: the result no longer depends on the inputs' lineage."""
        schema = df.schema
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def _check(self, seen: dict[str, Observation], ds: dt.date) -> None:
        """Refuse NULL or conflicting natural keys, which were counted while the day's change sets were written."""
        found = {table: counts.get for table, counts in seen.items()}
        bad = [f"{table}: {n['nulls']} NULL, {n['conflicts']} conflicting" for table, n in found.items() if n["nulls"] or n["conflicts"]]
        if bad:
            raise LoadError(f"{ds}: snapshot keys refused ({'; '.join(bad)})")

    def _check_sources(self, inputs: DayInputs, ds: dt.date) -> None:
        """Refuse a snapshot in which two different rows share a natural key, in any column."""
        parts = []
        for spec in self.dimensions:
            table = spec.table.removeprefix("dim_")
            rows = inputs.snapshot(table, ds)
            keys = list(spec.natural_key)
            row = F.xxhash64(*[c for c in rows.columns if c not in keys])
            per_key = rows.dropna(subset=keys).groupBy(*keys).agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
            parts.append(per_key.agg(F.count_if(F.col("lo") != F.col("hi")).alias("conflicts")).select(F.lit(table).alias("table_name"), "conflicts"))
        bad = [f"{r['table_name']}: {r['conflicts']}" for r in union_all(parts).collect() if r["conflicts"]]
        if bad:
            raise LoadError(f"{ds}: different rows share a key ({'; '.join(bad)})")

    def _load_versions(self, spec: DimensionSpec, prepared: DataFrame, prev: DataFrame, ds: dt.date, run: str, seen: Observation) -> DataFrame:
        """Write the day's change set of one table, given the versions open before, and return it; ``seen`` gets what ``_check`` needs."""
        changes = diff_snapshot(prepared, prev, spec, ds, self.key_style if spec.key_column else "versioned")
        folder = self._own.new(self._day_path(spec.table, ds, run))
        null_key = reduce(or_, [F.col(k).isNull() for k in spec.natural_key])
        rows = stored_changes(changes, spec, ds).observe(
            seen, F.count_if(null_key).alias("nulls"), F.count_if(F.col(CONFLICT)).alias("conflicts")
        )
        rows.write.mode("errorifexists").option("compression", "zstd").parquet(folder)
        return self._changes(spec, {ds: run})

    def rollback(self, ds: dt.date) -> None:
        """Undo the loads of ``ds`` and every later day, stopped ones included (no-op when there are none)."""
        if any(d >= ds for d in (*self.committed(), *self.incomplete_days())):
            self._log.append("rollback", ds, uuid.uuid4().hex)

    def load_day(
        self, inputs: DayInputs, ds: dt.date, progress: Callable[[str], None] | None = None
    ) -> DataFrame:
        """Load day ``ds`` on top of the earlier loaded days and return its change counts.

        Rolls back ``ds`` and later days first, so running a day again gives
        the same tables. ``progress`` is called with each table name once that
        table's data for the day is written. A day that would leave a gap after
        the loaded days, or follow a load that stopped, is refused.
        """
        self._load(inputs, ds, progress)
        return self.day_report(ds)

    @staticmethod
    def _require_no_gap(events: Sequence[LoadEvent], ds: dt.date) -> None:
        stopped = [d for d in unfinished_runs(events) if d < ds]
        loaded = [d for d in committed_runs(events) if d < ds]
        if stopped:
            raise StarBusy(f"{ds}: the load of {min(stopped)} still runs or stopped; if it stopped, recover or roll it back first")
        if loaded and max(loaded) != ds - dt.timedelta(days=1):
            raise LoadError(f"{ds}: days after {max(loaded)} are not loaded yet")

    def _load(self, inputs: DayInputs, ds: dt.date, progress: Callable[[str], None] | None = None) -> None:
        self._require_no_gap(self.events(), ds)
        self.rollback(ds)
        run = uuid.uuid4().hex
        self._running.add(run)
        try:
            events = self._log.append("start", ds, run, lambda events: self._require_no_gap(events, ds))
            self._load_tables(inputs, ds, run, committed_runs(events), progress)
            self._log.append("commit", ds, run, lambda now: self._require_unchanged(now, events[-1]))
        except StarBusy:
            self._remove([path for path in self._run_folders() if path.endswith(f"run={run}")])
            raise
        finally:
            self._running.discard(run)

    @staticmethod
    def _require_unchanged(events: Sequence[LoadEvent], start: LoadEvent) -> None:
        others = [e for e in events if e.seq > start.seq and e.event in ("start", "commit", "rollback")]
        if others:
            raise StarBusy(f"{start.ds}: refused, another run had a {others[0].event} of {others[0].ds} during the load")

    def _load_tables(self, inputs: DayInputs, ds: dt.date, run: str, state: dict[dt.date, str], progress: Callable[[str], None] | None) -> None:
        prev_day = self._latest(state, ds - dt.timedelta(days=1))

        def previous(spec: DimensionSpec) -> DataFrame:
            return open_after(self._changes(spec, {prev_day: state[prev_day]} if prev_day else {}), spec)

        def get(table: str) -> DataFrame:
            return inputs.snapshot(table, ds)

        def load(spec: DimensionSpec) -> DataFrame:
            out = self._load_versions(spec, spec.prepare(get), previous(spec), ds, run, seen[spec.table])
            if progress:
                progress(spec.table)
            return out

        seen = {spec.table: Observation() for spec in self.versioned_specs()}
        loaded: dict[str, Future] = {}

        def keys(table: str, id_col: str, key_col: str, day_col: str) -> DataFrame:
            return open_after(loaded[table].result(), BY_TABLE[table]).select(id_col, key_col, F.lit(ds).alias(day_col))

        def load_bridge() -> None:
            links = present_links(
                get("film_actor"),
                keys("dim_film", "film_id", "film_key", "snapshot_date"),
                keys("dim_actor", "actor_id", "actor_key", "snapshot_date"),
            )
            self._load_versions(FILM_ACTOR, links, previous(FILM_ACTOR), ds, run, seen[FILM_ACTOR.table])
            if progress:
                progress(FILM_ACTOR.table)

        def load_fact() -> None:
            landed = inputs.rental_slice(ds).withColumn("load_date", F.lit(ds))
            lookups = {
                "customer_key": keys("dim_customer", "customer_id", "customer_key", "load_date"),
                "staff_key": keys("dim_staff", "staff_id", "staff_key", "load_date"),
                "film_key": keys("dim_film", "film_id", "film_key", "load_date"),
                "store_key": keys("dim_store", "store_id", "store_key", "load_date"),
            }
            facts = keyed_facts(landed, get("inventory"), lookups)
            status = F.when(F.size("missing_keys") == 0, F.lit("loaded")).otherwise(F.lit("rejected"))
            facts.withColumn("status", status).write.mode("errorifexists").option("compression", "zstd").partitionBy("status").parquet(
                self._own.new(self._fact_path(ds, run))
            )
            if progress:
                progress("fact_rental")

        # Each dimension is its own Spark job; the bridge starts once film and actor
        # are written and the fact once its four dimensions are, all in parallel.
        with ThreadPoolExecutor(max_workers=len(self.dimensions) + 3 if self.parallel else 1) as pool:
            checked = pool.submit(self._check_sources, inputs, ds)
            for spec in self.dimensions:
                loaded[spec.table] = pool.submit(load, spec)
            after = [f for f, on in ((load_bridge, self.bridge), (load_fact, self.fact)) if on]
            tasks = [checked, *loaded.values(), *[pool.submit(step) for step in after]]
            for t in tasks:
                t.result()

        self._check(seen, ds)

    def load_late_rentals(self, inputs: ArrivedRentals) -> DataFrame:
        """Add rental rows that arrived after their day was loaded to the fact, under their own day.

        Reads what arrived since the last such run, up to ``inputs.as_of``. Rows get the keys of
        the versions open after their day's load, as if they had been on time; those that miss
        a key are rejected. Rows of days that aren't loaded wait for that day's load. Running again
        adds nothing. Returns the added rows with ``missing_keys``.
        """
        events = self.events()
        state, run = committed_runs(events), uuid.uuid4().hex
        rows = inputs.rentals(after=rentals_seen(events)).withColumn("load_date", utc_date("last_update"))
        rows = rows.where(F.col("load_date").isin(list(state)))
        arrived = [r.load_date for r in rows.select("load_date").distinct().collect()]
        known = self._fact_rows("loaded", arrived).unionByName(self._fact_rows("rejected", arrived))
        rows = rows.join(known, ["rental_id", "last_update", "load_date"], "left_anti").distinct().checkpoint()
        days = sorted(r.load_date for r in rows.select("load_date").distinct().collect())
        schema = StructType([*star_schema("fact_rental").fields, *StructType.fromDDL("missing_keys array<string>").fields])
        if days:

            def keys(table: str, id_col: str, key_col: str) -> DataFrame:
                return union_all([open_after(self._changes(BY_TABLE[table], {d: state[d]}), BY_TABLE[table]).select(id_col, key_col, F.lit(d).alias("load_date")) for d in days])

            lookups = {f"{name}_key": keys(f"dim_{name}", f"{name}_id", f"{name}_key") for name in ("customer", "staff", "film", "store")}
            facts = keyed_facts(rows, union_all([inputs.snapshot("inventory", d) for d in days]), lookups)
            status = F.when(F.size("missing_keys") == 0, F.lit("loaded")).otherwise(F.lit("rejected"))
            target = self._own.new(f"{self.root}/fact_rental/run={run}")
            facts.withColumns({"day": F.col("load_date"), "status": status}).write.partitionBy("day", "status").parquet(target)

        def unchanged(now: Sequence[LoadEvent]) -> None:
            if any(e.seq > (events[-1].seq if events else 0) and e.run != run and e.event != "start" for e in now):
                raise StarBusy(f"{inputs.as_of}: refused, another run changed the star while late rentals were loaded")

        for day in days:
            self._log.append("late", day, run, unchanged)
        self._log.append("seen", inputs.as_of, run, unchanged)
        return self._read([f"{self._late_path(d, run)}/status={status}" for d in days for status in ("loaded", "rejected")], schema)

    def _fact_rows(self, status: str, days: Sequence[dt.date]) -> DataFrame:
        """Ids of the fact rows of some load days; other days' files aren't read."""
        return self._read(self._fact_parts(status, None, days), star_schema("fact_rental")).select("rental_id", "last_update", "load_date")

    def backfill(self, inputs: DayInputs, start: dt.date, end: dt.date) -> list[dt.date]:
        """Load every day of ``[start, end]`` in order, each on top of the one before."""
        days = days_between(start, end)
        for d in days:
            self._load(inputs, d)
        return days

    def resume(self, inputs: DayInputs, start: dt.date, end: dt.date) -> list[dt.date]:
        """Continue a backfill of ``[start, end]`` from its first day not loaded; returns the days loaded now."""
        done = self.committed()
        days = days_between(start, end)
        todo = next((i for i, d in enumerate(days) if d not in done), None)
        if todo is None:
            return []
        for d in days[todo:]:
            self._load(inputs, d)
        return days[todo:]

    def recover(self, inputs: DayInputs) -> list[dt.date]:
        """Reload every day whose latest attempt stopped before committing; returns those days.

        A stopped attempt left only uncommitted folders, which no reader sees;
        loading the day again rolls back that day and later days first, so the
        star ends as if the day had run once.
        """
        days = self.incomplete_days()
        for d in days:
            self._load(inputs, d)
        return days

    # -- superseded data ----------------------------------------------------

    def _run_folders(self) -> dict[str, int]:
        """Every attempt's folder of every table, with its bytes."""
        return folder_sizes(self.spark, f"{self.root}/*/run=*") | folder_sizes(self.spark, f"{self.root}/*/*/run=*")

    def superseded(self) -> DataFrame:
        """Folders that no state of the star reads any more: ``table_name``, ``path``, ``bytes``, and ``own`` for those written by this object.

        These are loads that were rolled back or replaced. What the star or a rollback to any
        loaded day reads is in use. So is all that never committed, because its run may be
        under way, except for stopped loads of this object.
        """
        return self.spark.createDataFrame(self._superseded(), "table_name string, path string, bytes long, own boolean")

    def _superseded(self) -> list[tuple[str, str, int, bool]]:
        folders = self._run_folders()  # read before the log, which then knows how each of them ended
        events = self.events()
        latest = {e.event: e.run for e in events if e.event in ("calendar", "clock")}
        used = {*committed_runs(events).values(), *latest.values(), *(run for runs in late_runs(events).values() for run in runs)}
        ended = {e.run for e in events if e.event not in ("start", "rollback")} - used
        out = []
        for path, size in sorted(folders.items()):
            *above, last = path.split("/")
            run, own = last.removeprefix("run="), path in self._own
            if run in ended or own and run not in used | self._running:
                out.append((next(name for name in reversed(above) if "=" not in name), path, size, own))
        return out

    def remove_superseded(self) -> DataFrame:
        """Delete the superseded folders that this object wrote and return them, as listed before.

        Folders of other runs are never deleted here: ``superseded`` lists them for whoever owns the storage.
        """
        gone = [row for row in self._superseded() if row[3]]
        self._remove([path for _, path, _, _ in gone])
        return self.spark.createDataFrame(gone, "table_name string, path string, bytes long, own boolean")

    def _remove(self, paths: Sequence[str]) -> None:
        for path in paths:
            if path in self._own:
                self._own.delete(path)

    def load_static(self, start: dt.date, end: dt.date) -> None:
        """Write the calendar for ``[start, end]`` and the clock, replacing earlier ones."""
        if start > end:
            raise ValueError(f"reversed range: {start} is after {end}")
        for table, event, df in (("dim_date", "calendar", dim_date(self.spark, start, end)), ("dim_time", "clock", dim_time(self.spark))):
            run = uuid.uuid4().hex
            df.write.mode("errorifexists").parquet(self._own.new(f"{self.root}/{table}/run={run}"))
            self._log.append(event, None, run)

    # -- reports ------------------------------------------------------------

    def versioned_specs(self) -> list[DimensionSpec]:
        return [*self.dimensions, *([FILM_ACTOR] if self.bridge else [])]

    def day_report(self, ds: dt.date) -> DataFrame:
        """Per table: the day's change-set rows by flag (``N`` = unchanged), plus fact rows written."""
        run = self.committed()[ds]
        flags = StructType([StructField(FLAG, StringType())])
        parts = [
            flag_counts(self._read([self._day_path(spec.table, ds, run)], flags)).select(
                F.lit(spec.table).alias("table_name"), FLAG, "rows"
            )
            for spec in self.versioned_specs()
        ]
        if self.fact:
            parts.append(
                self._read([f"{self._fact_path(ds, run)}/status=loaded"], star_schema("fact_rental"))
                .agg(F.count("*").alias("rows"))
                .select(F.lit("fact_rental").alias("table_name"), F.lit("I").alias(FLAG), "rows")
            )
        return union_all(parts)

    def table_counts(self, as_of: dt.date | None = None) -> DataFrame:
        """Per star table: total rows and open rows (fact rows count as open)."""
        parts = [
            self.history(spec, as_of).agg(
                F.count("*").alias("total_rows"), F.count_if(F.col("valid_to") == F.lit(OPEN)).alias("open_rows")
            ).select(F.lit(spec.table).alias("table_name"), "total_rows", "open_rows")
            for spec in self.versioned_specs()
        ]
        if self.fact:
            parts.append(
                self.facts(as_of).agg(F.count("*").alias("total_rows"))
                .select(F.lit("fact_rental").alias("table_name"), "total_rows", F.col("total_rows").alias("open_rows"))
            )
        return union_all(parts)
