"""The load log of a stored star: what was loaded or undone, one numbered file per entry.

An entry's number can be taken only once. A writer reads the log, decides, and
writes under the next number; if another run took it meanwhile, the
writer reads and decides again. So no entry rests on a state that has changed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from starload.sources.storage import list_names, read_text, write_once


@dataclass(frozen=True)
class LoadEvent:
    seq: int
    event: str
    ds: dt.date | None
    run: str


class LoadLog:
    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._known: dict[int, LoadEvent] = {}  # entries never change, so each is read once

    def events(self) -> list[LoadEvent]:
        """All entries in order."""
        for name in list_names(self._spark, self._folder):
            if name.isdigit() and int(name) not in self._known:
                event, day, run = read_text(self._spark, f"{self._folder}/{name}").split()
                self._known[int(name)] = LoadEvent(int(name), event, None if day == "-" else dt.date.fromisoformat(day), run)
        return [self._known[seq] for seq in sorted(self._known)]

    def append(self, event: str, ds: dt.date | None, run: str, check: Callable[[Sequence[LoadEvent]], None] = lambda events: None) -> list[LoadEvent]:
        """Add an entry and return the log up to it; ``check`` sees all entries before it and may raise instead."""
        while True:
            events = self.events()
            check(events)
            seq = events[-1].seq + 1 if events else 1
            if write_once(self._spark, f"{self._folder}/{seq:012d}", f"{event} {ds or '-'} {run}"):
                return [*events, LoadEvent(seq, event, ds, run)]


def committed_runs(events: Sequence[LoadEvent]) -> dict[dt.date, str]:
    """The visible attempt of every loaded day."""
    state: dict[dt.date, str] = {}
    for e in events:
        if e.event == "commit":
            state[e.ds] = e.run
        elif e.event == "rollback":
            state = {d: r for d, r in state.items() if d < e.ds}
    return state


def late_runs(events: Sequence[LoadEvent]) -> dict[dt.date, list[str]]:
    """For every loaded day the runs that added late fact rows since it was loaded."""
    added: dict[dt.date, list[str]] = {}
    for e in events:
        if e.event == "late":
            added.setdefault(e.ds, []).append(e.run)
        elif e.event == "commit":
            added.pop(e.ds, None)
        elif e.event == "rollback":
            added = {d: runs for d, runs in added.items() if d < e.ds}
    return added


def rentals_seen(events: Sequence[LoadEvent]) -> dt.date | None:
    """The last day whose arrivals were searched for late rentals; a rollback takes it back to before that day."""
    mark = None
    for e in events:
        if e.event == "seen":
            mark = e.ds
        elif e.event == "rollback" and mark is not None:
            mark = min(mark, e.ds - dt.timedelta(days=1))
    return mark


def unfinished_runs(events: Sequence[LoadEvent]) -> dict[dt.date, str]:
    """Attempts that started and neither committed nor were rolled back: they stopped or still run."""
    last: dict[dt.date, LoadEvent] = {}
    for e in events:
        if e.event in ("start", "commit"):
            last[e.ds] = e
        elif e.event == "rollback":
            last = {d: entry for d, entry in last.items() if d < e.ds}
    return {d: e.run for d, e in last.items() if e.event == "start"}
