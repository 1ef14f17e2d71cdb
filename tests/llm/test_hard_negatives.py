"""Hard-negative mining against scoring every pair. All vectors are made up for the test."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from starload.llm import hard_negatives
from starload.llm.hard_negatives import Best, Targets, clusters, mine_hard_negatives, walk

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def by_all_pairs(rows: list[tuple], every: int, positives: int = 5, negatives: int = 5) -> list[tuple]:
    sound = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label, _ in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in sorted(i for i in sound if i % every == 0):
        scored = sorted((-sum(x * y for x, y in zip(sound[a][1], v)), i) for i, (_, v) in sound.items() if i != a)
        for p, i in [x for x in scored if sound[x[1]][0] == sound[a][0]][:positives]:
            hard = [x for x in scored if sound[x[1]][0] != sound[a][0] and 80 * -p <= 100 * -x[0] <= 100 * -p][:negatives]
            out += [(a, i, rank + 1, j, -p, -n) for rank, (n, j) in enumerate(hard)]
    return sorted(out)


def invented(seed: int, size: int) -> list[tuple]:
    """Directions of few kinds, many copies of one vector, and odd rows."""
    rng = np.random.default_rng(seed)
    kinds = rng.normal(size=(6, 12))
    common = (kinds[0] / 6).tolist()
    rows = [(i, common if rng.random() < 0.3 else ((kinds[rng.integers(6)] + rng.normal(size=12) * 0.7) / 6).tolist(), int(rng.integers(4)), 0) for i in range(-size // 2, size // 2)]
    odd = [None, [], [0.0] * 12, [0.1, None], [float("nan")] * 12, [float("inf")], [0.5, -0.5], [1e30] * 12]
    rows += [(10 * (size + k), v, 1, 0) for k, v in enumerate(odd[:-1])] + [(None, common, 1, 0), (10 * size - 10, common, None, 0)]
    return rows


def test_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROUND_BYTES", 4000)
    for seed, size, parts in ((1, 700, 7), (2, 60, 2)):
        rows = invented(seed, size)
        expected = by_all_pairs(rows, 10)
        assert len(expected) > 20
        table = spark.createDataFrame(rows + rows[:50], SCHEMA).repartition(parts)
        assert sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect())) == expected


def test_nothing_to_mine(spark):
    rows = spark.createDataFrame([(1, [1.0], 1, 0), (2, [1e30], 1, 0)], SCHEMA)
    assert mine_hard_negatives(rows, F.col("vec_id") == 7).collect() == []
    assert mine_hard_negatives(rows, F.lit(True)).collect() == []
    assert mine_hard_negatives(rows.limit(0), F.lit(True)).collect() == []


def test_walks_end_early():
    """Members of a narrow cluster leave most of the list unread and miss nothing."""
    rng = np.random.default_rng(4)
    rows = np.floor(rng.normal(size=(20_000, 8)) * 100)
    anchors = np.floor(np.array([100.0] * 4 + [0] * 4) + rng.normal(size=(20, 8)))
    ids, same = np.arange(20_000), np.zeros(20_000, int)
    wanted = Targets(anchors, np.arange(-20, 0), np.zeros(20, int), np.arange(20), np.full(20, -(1 << 62)), np.full(20, 1 << 62), True)
    best = Best(20, 5)
    assert walk(wanted, best, np.arange(20), rows, ids, same) < 5_000
    scores = anchors @ rows.T
    for k in range(20):
        assert best.row[best.target == k].tolist() == np.lexsort((ids, -scores[k]))[:5].tolist()


def test_clusters_hold_every_vector_once():
    vectors = np.concatenate([np.ones((900, 3)), np.random.default_rng(1).normal(size=(300, 3)), np.zeros((5, 3))])
    groups = clusters(vectors, size=100)
    assert sorted(np.concatenate(groups).tolist()) == list(range(1205)) and max(map(len, groups)) <= 200
