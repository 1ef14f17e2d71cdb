"""Hard negatives: vectors of another label that score close below an anchor's positives.

Anchors are searched for in clusters. For each cluster the rows are sorted once, by
the highest score that any member can reach with them given the angles to the
cluster's centre. Every member walks that list until no later row can matter to it.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUND_BYTES = 16 << 20  # of anchor vectors that all tasks hold at a time
CLUSTER = 256  # anchors, about, that share a list
BLOCK_BYTES = 32 << 20  # of vectors that are sorted at a time
FIRST_SHARE = 0.05  # of the rows, searched first: what they reach, the others must reach too
LARGEST = 1 << 20  # components from here on could make scores inexact
NONE = np.iinfo(np.int64).min


@dataclasses.dataclass
class Targets:
    """What is searched for, a row for each list of results wanted.

    ``anchor`` is a row of ``vectors`` (several targets may share one); scores lie
    from ``low`` to ``high``. ``same`` tells whether labels must be equal or differ.
    """

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool

    def part(self, anchors: np.ndarray) -> tuple[np.ndarray, Targets]:
        """The places of the targets of some anchors, and these alone."""
        place = np.full(len(self.ids), -1)
        place[anchors] = np.arange(len(anchors))
        own = np.flatnonzero(place[self.anchor] >= 0)
        return own, Targets(self.vectors[anchors], self.ids[anchors], self.labels[anchors], place[self.anchor[own]], self.low[own], self.high[own], self.same)


def whole_vectors(column: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down: scores are exact then. NULL for a vector with a missing, endless or far too large component."""
    sound = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < LARGEST / scale))
    return F.when(F.coalesce(sound, F.lit(False)), F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    size = np.diff(np.asarray(vectors.offsets))
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < size[:, None]] = vectors.flatten().to_numpy()
    return out


def _angles(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(vectors, axis=1) * np.linalg.norm(centre)
    return np.arccos(np.clip(vectors @ centre / np.maximum(size, 1e-12), -1, 1))


def clusters(vectors: np.ndarray, size: int = CLUSTER, rounds: int = 4) -> list[np.ndarray]:
    """Places of the vectors in clusters of similar direction, none larger than twice ``size``."""
    if not len(vectors):
        return []
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    k = -(-len(unit) // size)
    centres = unit[np.random.default_rng(7).choice(len(unit), k, replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([(unit[i : i + 4096] @ centres.T).argmax(1) for i in range(0, len(unit), 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    order = np.argsort(nearest, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(nearest[order])) + 1)
    return [part for group in groups for part in np.array_split(group, -(-len(group) // (2 * size)))]


class Best:
    """The ``most`` best rows found so far for each target: by falling score, then by id. A repeated id counts once."""

    def __init__(self, targets: int, most: int):
        self.most = most
        self.target, self.score, self.row = (np.zeros(0, np.int64) for _ in range(3))
        self.last_score, self.last_row = np.full(targets, NONE), np.full(targets, NONE)  # of full lists

    def add(self, target: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        if not len(target):
            return
        target, score, row = (np.concatenate(x) for x in ((self.target, target), (self.score, score), (self.row, row)))
        order = np.lexsort((-score, row, target))
        new = (np.diff(target[order], prepend=-1) != 0) | (np.diff(row[order], prepend=0) != 0)
        order = order[new]
        order = order[np.lexsort((row[order], -score[order], target[order]))]
        heads = np.flatnonzero(np.diff(target[order], prepend=-1))
        rank = np.arange(len(order)) - np.repeat(heads, np.diff(np.append(heads, len(order))))
        full = order[rank == self.most - 1]
        self.last_score[target[full]], self.last_row[target[full]] = score[full], row[full]
        order = order[rank < self.most]
        self.target, self.score, self.row = target[order], score[order], row[order]


def walk(wanted: Targets, best: Best, places: np.ndarray, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> int:
    """Let one cluster's targets, at ``places`` of ``best``, search a block of rows; returns how many rows were scored."""
    sizes = np.linalg.norm(wanted.vectors, axis=1)
    centre = (wanted.vectors / np.maximum(sizes[:, None], 1e-12)).mean(0)
    if np.linalg.norm(centre) < 1e-6:
        centre = wanted.vectors[sizes.argmax()]
    spread = _angles(wanted.vectors, centre)[sizes > 0].max(initial=0)
    reach = np.linalg.norm(vectors, axis=1) * (np.cos(np.maximum(0, _angles(vectors, centre) - spread)) + 1e-6)
    if not centre.any():
        reach[:] = 0
    order = np.lexsort((ids, -reach))
    active, start, step = np.arange(len(places)), 0, 128
    while start < len(order):
        least = np.maximum(wanted.low[active], best.last_score[places[active]])
        active = active[sizes[wanted.anchor[active]] * reach[order[start]] + 1e-3 >= least]
        if not len(active):
            break
        rows = order[start : start + step]
        members, which = np.unique(wanted.anchor[active], return_inverse=True)
        scores = (wanted.vectors[members] @ vectors[rows].T).astype(np.int64)
        fits = (wanted.labels[members, None] == labels[rows]) == wanted.same
        fits &= wanted.ids[members, None] != ids[rows]
        scores, fits, at = scores[which], fits[which], places[active]
        last = best.last_score[at, None]
        fits &= (scores >= wanted.low[active, None]) & (scores <= wanted.high[active, None])
        fits &= (scores > last) | ((scores == last) & (ids[rows] < best.last_row[at, None]))
        found, column = np.nonzero(fits)
        best.add(at[found], scores[found, column], ids[rows[column]])
        start, step = start + step, min(2 * step, 2048)
    return start


def search(rows: DataFrame, targets: Targets, groups: list[np.ndarray], most: int) -> DataFrame:
    """Per task of ``rows``, the best ``most`` for each target: columns ``target``, ``score``, ``row``."""
    parts = [targets.part(group) for group in groups]
    total, width = len(targets.anchor), targets.vectors.shape[1]
    shared = rows.sparkSession.sparkContext.broadcast((parts, total))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, total = shared.value
        best = Best(total, most)
        for block in _blocks(batches, BLOCK_BYTES // (8 * width)):
            vectors, ids, labels = matrix(block["vector"], width), block["id"].to_numpy(), block["label"].to_numpy()
            for places, wanted in parts:
                walk(wanted, best, places, vectors, ids, labels)
        yield pa.record_batch([pa.array(x) for x in (best.target, best.score, best.row)], ["target", "score", "row"])

    return rows.select("id", "label", "vector").mapInArrow(scan, "target long, score long, row long")


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[dict[str, pa.Array]]:
    held, count = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            part = batch.slice(start, size)
            held.append(part)
            count += part.num_rows
            if count >= size:
                yield _joined(held)
                held, count = [], 0
    if count:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> dict[str, pa.Array]:
    table = pa.Table.from_batches(batches).combine_chunks()
    return {name: pa.concat_arrays(table[name].chunks) for name in table.column_names}


def first_found(found: DataFrame, most: int) -> DataFrame:
    """The best ``most`` of all tasks for each target, with their ``rank`` from 1."""
    order = Window.partitionBy("target").orderBy(F.desc("score"), "row")
    return found.groupBy("target", "row").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def best_rows(rows: DataFrame, targets: Targets, groups: list[np.ndarray], most: int) -> DataFrame:
    """The first ``most`` rows for each target, by falling score, then by id: ``target``, ``row``, ``score``, ``rank``.

    A small share of the rows is searched first. Its last places are a lower bound for the
    rest, so that tasks return few rows for each target, however many tasks there are.
    """
    early = first_found(search(rows.sample(FIRST_SHARE, seed=3), targets, groups, most), most).where(F.col("rank") == most).toArrow()
    low = targets.low.copy()
    at = early["target"].to_numpy()
    low[at] = np.maximum(low[at], early["score"].to_numpy())
    return first_found(search(rows, dataclasses.replace(targets, low=low), groups, most), most)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, vector: str = "embedding", positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    ``rows`` have ``vec_id``, ``label`` and a ``vector``, whose components are multiplied by
    ``scale`` and rounded down. A score is an inner product; higher ones come first, ties by
    smaller id. Positives are an anchor's first ``positives`` other rows of its label. Negatives
    are the first ``negatives`` rows of other labels whose score is ``least`` to ``most``
    percent of the positive's. There may be fewer of both, and no row for a positive without negatives.

    Rows without an id, a label or a whole vector take no part, nor do those with a component
    of 2**20 or more after scaling. Shorter vectors are filled up with zeros. A repeated id
    counts once, with its highest score. Other columns are ignored.

    Anchors are taken in rounds whose vectors fit in ``ROUND_BYTES``; a round passes over all rows.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole_vectors(F.col(vector), scale).alias("vector"), is_anchor.alias("anchor"))
    rows = rows.dropna(subset=["id", "label", "vector"])
    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*").checkpoint()
    count, width = anchors.agg(F.count("*"), F.max(F.size("vector"))).first()
    rounds = -(-count * 8 * max(width or 0, 1) // ROUND_BYTES)
    width = rows.agg(F.max(F.size("vector"))).first()[0] if count else 0
    out = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for k in range(rounds):
        chosen = anchors.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == k).toArrow().sort_by("id").combine_chunks()
        if not chosen.num_rows:
            continue
        vectors, ids, labels = matrix(pa.concat_arrays(chosen["vector"].chunks), width), chosen["id"].to_numpy(), chosen["label"].to_numpy()
        groups = clusters(vectors)
        every, no_bound = np.arange(len(ids)), np.iinfo(np.int64).max
        near = Targets(vectors, ids, labels, every, np.full(len(ids), NONE), np.full(len(ids), no_bound), True)
        pairs = best_rows(rows, near, groups, positives).toArrow().sort_by([("target", "ascending"), ("rank", "ascending")])
        anchor, row, score = (pairs[name].to_numpy() for name in ("target", "row", "score"))
        hard = Targets(vectors, ids, labels, anchor, -(-least * score // 100), most * score // 100, False)
        names = pa.table({"target": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": row, "positive_score": score})
        found = best_rows(rows, hard, groups, negatives).join(spark.createDataFrame(names), "target")
        out = out.unionByName(found.select("anchor_id", "positive_id", "rank", F.col("row").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).checkpoint())
    return out
