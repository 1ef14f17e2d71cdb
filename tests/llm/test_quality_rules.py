"""Document statistics against plain string code, and trees that keep to their constraints. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from starload.llm.quality_rules import FALLING, FEATURES, fit_trees, judge_documents, learn_rules, text_statistics

ODD = [None, "", " \n\t", "one", "a a a a", "x\nx\n\n\nx \nx", "a b c\na b c", "été été été été", "é" * 3000 + "\n" + "é" * 3000, "#<|>&$%* \x0b\x0c\r."]


def by_hand(text: str | None) -> list[int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def prose(rng: random.Random, size: int) -> str:
    return "".join(rng.choice("the of and to in was his with from which had not are but have".split()) + rng.choice("      \n") for _ in range(size))


def test_statistics():
    rng = random.Random(3)
    texts = [t or "" for t in ODD] + [prose(rng, rng.randint(0, 90)) for _ in range(80)]
    assert text_statistics(pa.array(texts))[:, :5].tolist() == [by_hand(t) for t in texts]
    assert text_statistics(pa.array(["", ""])).tolist() == [[0] * 9] * 2


def test_verdicts(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        words = [rng.choice("abcdefgh") + str(rng.randrange(5000)) for _ in range(rng.randint(60, 120))]
        good = rng.random() < 0.6
        rows.append((i, " ".join(words) if good else rng.choice(["$$ ", "!! | ", "### "]).join(words), "x"))
        labels.append((i, int(good)))
    rows += [(900 + i, t, "x") for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    marks = spark.createDataFrame([*labels[:400], (901, None), (None, 1), (7_777, 1)], "doc_id long, quality int")
    got = {r.doc_id: r for r in judge_documents(docs, learn_rules(docs, marks)).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        r = got[i]
        assert [r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words] == by_hand(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed and r.score >= 0.5)
    assert np.mean([got[i].kept == good for i, good in labels[400:]]) > 0.97
    assert {r.score for r in judge_documents(docs, learn_rules(docs, marks.limit(0))).collect()} == {0.5}


def test_scores_never_rise_with_constrained_features():
    rng = np.random.default_rng(5)
    falling = np.array([name in FALLING for name in FEATURES])
    x = rng.random((3000, len(FEATURES)))
    y = ((x[:, 2] + np.sin(9 * x[:, 0]) + rng.normal(size=3000) * 0.4) > 0.7).astype(float)  # rises with the third, against its constraint
    trees = fit_trees(x, y, falling)
    free = fit_trees(x, y, np.zeros_like(falling))
    probe = x[:200]
    for j in np.flatnonzero(falling):
        steps = []
        for value in np.linspace(0, 1, 21):
            moved = probe.copy()
            moved[:, j] = value
            steps.append(trees.scores(moved))
        assert (np.diff(steps, axis=0) <= 1e-12).all()
    assert ((free.scores(x) > 0.5) == y).mean() > ((trees.scores(x) > 0.5) == y).mean() > 0.6
