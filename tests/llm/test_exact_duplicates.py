"""Exact duplicates against grouping by text in memory; texts are made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from starload.llm.exact_duplicates import counted, exact_duplicates, partition_filters, repeated_fingerprints, sift

TEXTS = [None, "", "a", "a ", "A", "é", "é", "a", "long " * 50_000, "long " * 50_000, "a"]


def test_groups_equal_those_in_memory(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string, fp int").repartition(4)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(docs).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        same = [k for k, t in enumerate(TEXTS) if (t or "") == (text or "")]
        assert got[i] == (max(same), len(same), i == max(same), hashlib.sha256((text or "").encode()).hexdigest())


def test_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a"), (2, "a"), (None, "b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_duplicates(docs).collect()) == [(0, 0, 1, True), (0, 2, 2, False), (2, 2, 2, True)]
    assert exact_duplicates(docs.where("false")).collect() == []


def test_merged_filters_count_every_fingerprint(spark):
    values = [random.Random(1).getrandbits(6) - 32 for _ in range(300)] + [2**63 - 1, -(2**63), -(2**63)]
    prints = spark.createDataFrame([(v,) for v in values], "fp long").repartition(5)
    got = sorted(r.fp for r in repeated_fingerprints(partition_filters(prints, 6), 6).collect())
    assert got == sorted(v for v in set(values) if values.count(v) > 1)


def test_counted():
    values, counts = counted(np.array([3, 1, 3], np.uint64), np.array([2, 1, 5]))
    assert values.tolist() == [1, 3] and counts.tolist() == [1, 7]


def test_unrepeated_rows_go_before_the_shuffle(spark):
    random.seed(3)
    values = [random.getrandbits(64) - 2**63 for _ in range(3000)] + [2**63 - 1, -(2**63), 0, -1]
    rows = spark.createDataFrame([(v, k) for k, v in enumerate(values)], "fp long, part int")
    repeated = spark.createDataFrame([(v,) for v in values[::10] + values[-4:]], "fp long")
    left = {r.fp for r in sift(rows.withColumnRenamed("part", "n"), repeated).collect()}
    assert {*values[::10], *values[-4:]} <= left and len(left) < 310
