"""Key ranges of similar size, by which a table is read in parallel however unevenly its ids are spread."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_KEYS = 20_000  # keys of each part that are looked at to place fine cuts
FINE_CUTS = 1024
HEAVY_SHARE = 64  # a key with at least this fraction of all rows is counted by itself

Range = tuple[int, int, int]  # first key, last key, rows


def key_ranges(keys: DataFrame, parts: int = 16) -> dict[str, list[Range]]:
    """For each ``part`` (a string) of a table up to ``parts`` ranges of its ``key``, in order.

    No range has over twice its share of the rows, unless it is a single key. Rows are
    counted exactly in fine slices between sampled keys, and the slices joined to ranges,
    so the driver sees only the sample and the slices' counts. NULL keys are ignored.
    """
    keys = keys.select("part", F.col("key").cast("long").alias("key")).dropna()
    sizes = {r.part: r["count"] for r in keys.groupBy("part").count().collect()}
    if not sizes:
        return {}
    sample = keys.sampleBy("part", {part: min(1.0, SAMPLE_KEYS / n) for part, n in sizes.items()}, seed=1).toArrow()
    total = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("part")]
    heavy = keys.groupBy("part", "key").count().where(F.col("count") * HEAVY_SHARE >= total).collect()
    cuts = {}
    for part in sizes:
        own = np.sort(sample["key"].to_numpy()[np.array(sample["part"]) == part])
        fine = own[np.linspace(0, len(own), FINE_CUTS, endpoint=False).astype(int)] if len(own) else own
        single = np.array([r.key for r in heavy if r.part == part], np.int64)
        after = single[single < np.iinfo(np.int64).max] + 1
        cuts[part] = np.unique(np.concatenate((fine, single, after)))  # each slice starts at a cut

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, key = np.array(batch["part"]), batch["key"].to_numpy()
            for name in set(part.tolist()):
                own = np.sort(key[part == name])
                slices = np.searchsorted(cuts[name], own, "right")
                first = np.flatnonzero(np.diff(slices, prepend=-1))
                last = np.append(first[1:], len(own))
                yield pa.record_batch([pa.array([name] * len(first)), pa.array(slices[first]), pa.array(own[first]), pa.array(own[last - 1]), pa.array(last - first)], ["part", "slice", "first", "last", "rows"])

    counted = keys.mapInArrow(count, "part string, slice long, first long, last long, rows long").groupBy("part", "slice")
    found: dict[str, list[Range]] = {}
    for r in counted.agg(F.min("first").alias("lo"), F.max("last").alias("hi"), F.sum("rows").alias("n")).orderBy("part", "slice").collect():
        ranges = found.setdefault(r.part, [])
        most = 2 * -(-sizes[r.part] // parts)
        if ranges and ranges[-1][2] + r.n <= most:
            ranges[-1] = (ranges[-1][0], r.hi, ranges[-1][2] + r.n)
        else:
            ranges.append((r.lo, r.hi, r.n))
    return found


def range_predicates(column: str, ranges: Sequence[Range]) -> list[str]:
    """A condition for each range that a database or Spark can evaluate; every row, new and NULL keys included, meets exactly one."""
    ends = [last for _, last, _ in ranges[:-1]]
    if not ends:
        return ["1 = 1"]
    middle = [f"{column} > {a} AND {column} <= {b}" for a, b in zip(ends, ends[1:])]
    return [f"{column} <= {ends[0]} OR {column} IS NULL", *middle, f"{column} > {ends[-1]}"]
