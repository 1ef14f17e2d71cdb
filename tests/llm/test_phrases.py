"""Phrase mining against plain counting of every phrase. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from starload.llm.phrases import FILTER_BITS, closed, mine_phrases, short_texts, summed_counts

ODD = [None, "", " ", ",;.", "one", "Été ÉTÉ x", "a\tb\x0bc  d", "tie tie tie tie tie tie tie"]


def counted(rows: list[tuple], least: int, most: int) -> list[tuple]:
    """The same phrases by counting all of them in one dictionary per language."""
    out = []
    for lang in sorted({lang or "und" for _, lang in rows}):
        counts, n = Counter(), 0
        for text, of in rows:
            if (of or "und") != lang:
                continue
            text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                counts.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        found = [p for p, a in counts.items() if len(p) > 1 and a >= least]
        inside = {q[i : i + k] for q in found for k in range(2, len(q)) for i in range(len(q) - k + 1) if counts[q[i : i + k]] == counts[q]}
        scored = []
        for p in set(found) - inside:
            cuts = [(1000 * counts[p] * n // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            scored.append((-score, -counts[p], " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most])]
    return out


def invented(seed: int, size: int) -> list[tuple]:
    rng = random.Random(seed)
    words = [f"W{i}" if i % 3 else f"w{i}é" for i in range(40)]
    fixed = ["new york city hall", "of the", "at the end of the day", "to be or not to be"]

    def text() -> str:
        return "".join(rng.choice([rng.choice(words), rng.choice(fixed)]) + rng.choice([" "] * 8 + [", ", ".\n", "\t ", "!"]) for _ in range(rng.randint(0, 60)))

    return [(text(), rng.choice(["en", "en", "de", None])) for _ in range(size)]


def test_equals_plain_counts(spark):
    rows = invented(1, 250) + [(t, "en") for t in ODD] * 2
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "text string, lang string, n int, words int").repartition(5)
    for least, most in ((12, 2000), (40, 5)):
        expected = counted(rows, least, most)
        assert len(expected) > 10
        assert sorted(map(tuple, mine_phrases(docs, least, most).collect())) == expected


def test_border_failures_are_made_good(spark):
    """A phrase that no sample proposed is still found, with all that it leads to."""
    rows = invented(2, 200)
    docs = spark.createDataFrame(rows, "text string, lang string").fillna("und")
    nothing = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    full = closed(docs, 20, nothing)
    assert full.any() and np.array_equal(closed(docs, 20, full), full)
    half = full & np.uint8(0b01010101)
    assert np.array_equal(closed(docs, 20, half), full)
    assert np.array_equal(closed(docs, 20, half, follow=True), full)
    assert np.array_equal(closed(docs, 20, nothing, follow=True), full)


def test_no_documents(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_long_texts_are_cut_between_phrases():
    text = "a b, c d e. " * 50 + "x" * 300 + " y, z"
    parts, langs = short_texts(pa.array([text, "", "b"]), pa.array(["en", "de", "fr"]), 100)
    assert "".join(parts.to_pylist()) == text + "b" and len(langs) == len(parts) > 5
    assert all(p[-1:] in ",. " or p.endswith(("z", "b", "")) for p in parts.to_pylist())
    assert all(len(p) <= 100 or "x" * 300 in p for p in parts.to_pylist())


def test_counts_are_added_up_in_parts():
    batch = pa.record_batch([pa.array(["x", "y", "x"]), pa.array([1, 2, 3])], ["phrase", "a"])
    for most in (1, 4, 100):
        parts = [row for part in summed_counts(iter([batch] * 5), most) for row in part.to_pylist()]
        assert {p: sum(r["a"] for r in parts if r["phrase"] == p) for p in "xy"} == {"x": 20, "y": 10}
    assert len(parts) == 2 and not list(summed_counts(iter([])))
