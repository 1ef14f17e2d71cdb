"""The star computed in closed form from a range of daily snapshots.

Loading days one by one is what a daily run does. To ask "what did the star
look like after day X" over archived snapshots, the same rows can be computed
at once: every dimension's versions come from one window pass over its
snapshots (see ``history_from_snapshots``), the bridge from the parents' daily
version keys, and the fact from equi-joins on ``(id, load day)``. The results
equal those of loading the days in order from an empty star, keys included.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.facts import keyed_facts
from starload.operators.history import (
    DimensionSpec,
    change_flags_from_version_days,
    current_rows,
    diff_snapshot,
    history_from_version_days,
    version_days,
)
from starload.plans.specs import ACTOR, CUSTOMER, FILM, FILM_ACTOR, STAFF, STORE, present_links
from starload.plans.warehouse import history_schema
from starload.sources.snapshots import SourceFolder
from starload.sources.storage import stored

# Fact key -> (dimension spec, id column).
FACT_DIMENSIONS = {
    "customer_key": (CUSTOMER, "customer_id"),
    "staff_key": (STAFF, "staff_id"),
    "film_key": (FILM, "film_id"),
    "store_key": (STORE, "store_id"),
}


class SnapshotStar:
    """Star tables as they stand after loading ``start`` .. ``end`` from ``SourceFolder`` snapshots.

    With ``key_style="content"`` their surrogate keys are content keys.
    """

    def __init__(self, spark: SparkSession, source_dir: str, start: dt.date, key_style: str = "versioned"):
        self.spark = spark
        self.source = SourceFolder(spark, source_dir)
        self.start = start
        self.key_style = key_style
        self._memo: dict[tuple, DataFrame] = {}

    def _once(self, key: tuple, build: Callable[[], DataFrame]) -> DataFrame:
        """Build each DataFrame once per star, so jobs combining several views share one plan object."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def snapshots(self, end: dt.date) -> Callable[[str], DataFrame]:
        return lambda table: self.source.snapshots(table, self.start, end)

    def day(self, ds: dt.date) -> Callable[[str], DataFrame]:
        return lambda table: self.source.snapshot(table, ds)

    def prepared(self, spec: DimensionSpec, end: dt.date) -> DataFrame:
        """Rows the dimension versions, for every day of ``[start, end]``."""
        if spec is FILM_ACTOR:
            return self.bridge_prepared(end)
        return self._once(("prepared", spec.table, end), lambda: spec.prepare(self.snapshots(end)))

    def version_days(self, spec: DimensionSpec, end: dt.date) -> DataFrame:
        return self._once(("days", spec.table, end), lambda: version_days(self.prepared(spec, end), spec, self.key_style))

    def store_version_days(self, end: dt.date, specs: Sequence[DimensionSpec]) -> None:
        """Write the per-day view of each table once, for jobs that read it several times."""
        for spec in specs:
            self._memo[("days", spec.table, end)] = stored(self.version_days(spec, end), "version_days")

    def day_keys(self, spec: DimensionSpec, end: dt.date) -> DataFrame:
        """``(id, snapshot_date, key)``: the open version's key after loading each day."""
        return self.version_days(spec, end).select(*spec.natural_key, "snapshot_date", spec.key_column)

    def bridge_prepared(self, end: dt.date) -> DataFrame:
        return self._once(
            ("prepared", FILM_ACTOR.table, end),
            lambda: present_links(self.snapshots(end)("film_actor"), self.day_keys(FILM, end), self.day_keys(ACTOR, end)),
        )

    def empty(self, spec: DimensionSpec) -> DataFrame:
        return self.spark.createDataFrame([], history_schema(spec))

    def history(self, spec: DimensionSpec, end: dt.date) -> DataFrame:
        """Every version (with ``row_hash``) after loading ``end``; empty before ``start``."""
        if end < self.start:
            return self.empty(spec)
        return self._once(("history", spec.table, end), lambda: history_from_version_days(self.version_days(spec, end), spec, end))

    def open_rows(self, spec: DimensionSpec, as_of: dt.date) -> DataFrame:
        return current_rows(self.history(spec, as_of))

    def change_set(self, spec: DimensionSpec, ds: dt.date) -> DataFrame:
        """The change set that loading ``ds`` on top of ``ds - 1`` produces."""
        if spec is FILM_ACTOR:
            prepared = present_links(
                self.day(ds)("film_actor"),
                self.open_rows(FILM, ds).select("film_id", "film_key", F.lit(ds).alias("snapshot_date")),
                self.open_rows(ACTOR, ds).select("actor_id", "actor_key", F.lit(ds).alias("snapshot_date")),
            )
        else:
            prepared = spec.prepare(self.day(ds))
        return diff_snapshot(prepared, self.open_rows(spec, ds - dt.timedelta(days=1)), spec, ds)

    def change_flags(self, spec: DimensionSpec, end: dt.date) -> DataFrame:
        """``(natural key, ds, chg_flag)`` of every day's change set up to ``end``."""
        return change_flags_from_version_days(self.version_days(spec, end), spec, end)

    def rentals(self, end: dt.date) -> DataFrame:
        """Distinct rental rows of each load day ``start .. end``, with ``load_date``."""
        return self.source.rental_slices(self.start, end)

    def keyed_facts(self, end: dt.date) -> DataFrame:
        """Fact rows of every load day up to ``end``, with ``missing_keys`` (empty for loaded rows)."""
        keys = {
            key: self.day_keys(spec, end).select(
                F.col(id_col), F.col("snapshot_date").alias("load_date"), F.col(key)
            )
            for key, (spec, id_col) in FACT_DIMENSIONS.items()
        }
        # The keys' days are bounded alike, so joins on them filter nothing more and the rentals of customers are counted once.
        rentals = self.source.raw_rental_slices(self.start, end).where(F.col("load_date").between(F.lit(self.start), F.lit(end)))
        return keyed_facts(rentals, self.snapshots(end)("inventory"), keys)

    def facts(self, end: dt.date) -> DataFrame:
        """Loaded fact rows (all four keys found) of every load day up to ``end``."""
        return self.keyed_facts(end).where(F.size("missing_keys") == 0).drop("missing_keys")
