"""Document fingerprints against plain loops; texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from starload.llm.fingerprints import block_tables, close_fingerprints, document_fingerprints, likeness
from starload.llm.text_arrays import bit_sums


def signed(x: int) -> int:
    return x - (x >> 63 << 64)


def test_votes_of_each_bit():
    rng = np.random.default_rng(1)
    size = [0, 3, 9_000, 1, 0]
    hashes = rng.integers(0, 2**64, sum(size), np.uint64)
    weights = rng.integers(1, 16, sum(size)).astype(np.uint64)
    first = np.cumsum([0, *size])
    want = [[int(weights[a:b][(hashes[a:b] >> np.uint64(k)) & np.uint64(1) == 1].sum()) for k in range(64)] for a, b in zip(first, first[1:])]
    assert bit_sums(hashes, first, weights).tolist() == want


def test_equal_and_edited_texts(spark):
    rng = random.Random(4)
    words = [" ".join(rng.choice(["river", "stone", "of", "light", "and", "glass", "winter"]) + str(rng.randint(0, 99)) for _ in range(300)) for _ in range(2)]
    texts = [None, "", " \n", words[0], words[0].replace(" ", "\n"), words[0] + " more words", words[1]]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, other string").repartition(2)
    bits = {r.doc_id: r.bits for r in document_fingerprints(docs).where("other = 'kept'").collect()}
    assert bits[0] == bits[1] == bits[2] == 0 and bits[3] == bits[4]
    pairs = spark.createDataFrame([(bits[3], bits[5], bits[6])], "a long, b long, c long")
    near, far = pairs.select(likeness(pairs.a, pairs.b), likeness(pairs.a, pairs.c)).first()
    assert near > 0.9 and far < 0.75


def test_tables_find_all_close_fingerprints(spark):
    rng = random.Random(9)
    prints = [rng.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), k)) for p in prints[:30] for k in (1, 3, 4)]
    table = spark.createDataFrame([(signed(p),) for p in [*prints, prints[0]]] + [(None,)], "bits long")
    got = sorted((r.query, r.bits, r.distance) for r in close_fingerprints(table.limit(40), table, radius=3).collect())
    queries = {signed(p) for p in prints[:40]}
    want = sorted({(signed(q), signed(p), (p ^ q).bit_count()) for q in prints for p in prints if (p ^ q).bit_count() <= 3 and signed(q) in queries})
    assert got == want and len(block_tables(3, 5)) == 10
