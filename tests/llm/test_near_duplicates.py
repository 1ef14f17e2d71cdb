"""SimHash near-duplicates against a brute-force version, on texts made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from starload.llm.near_duplicates import fingerprint_links, near_duplicate_components, near_groups
from starload.operators.components import connected_components


def brute_fingerprint(text: str | None, words: int = 4) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(ids: list[int], prints: list[int], distance: int) -> dict[int, int]:
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i, x in zip(ids, prints):
            for j, y in zip(ids, prints):
                if (x ^ y).bit_count() <= distance and root[i] > root[j]:
                    root[i], changed = root[j], True
    return root


def test_components_equal_brute_force(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "one  two\x0bthree", "É é " * 9, "x\x00y z"]
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(3, 300))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "edited"
            texts.append("\n".join(copy).upper())
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, bits string").repartition(3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_components(docs).collect()}
    prints = [brute_fingerprint(t) for t in texts]
    roots = brute_components(ids, prints, 4)
    assert got == {i: (f"{p:016x}", roots[i]) for i, p in zip(ids, prints)}
    assert len(set(roots.values())) < len(ids) - 10


@pytest.mark.parametrize("bucket_rows, distance", [(20_000, 4), (25, 4), (20_000, 0), (20_000, 7)])
def test_links_connect_all_close_fingerprints(spark, bucket_rows, distance):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for base in list(prints)[:12]:
        for _ in range(rng.choice([3, 60])):
            prints.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, distance + 1))))
    ids, prints = list(range(len(prints))), sorted(prints)
    nodes = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in zip(ids, prints)], "vertex long, bits long")
    got = {r.vertex: r.component for r in connected_components(fingerprint_links(nodes, distance, bucket_rows)).collect()}
    roots = brute_components(ids, prints, distance)
    assert {i: got.get(i, i) for i in ids} == roots


def test_empty_table_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_components(empty).collect() == []
    odd = spark.createDataFrame([(None, "a b c d e"), (None, "only here"), (4, "a b c d e"), (4, "a b c d e")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicate_components(odd).collect())
    assert got == [(0, 0), (0, 4), (4, 4), (4, 4)]


def test_dense_group_in_memory():
    assert near_groups(np.array([0, 1, 3, 0xFFFF, 7], np.uint64), 1).tolist() == [0, 0, 0, 3, 0]
