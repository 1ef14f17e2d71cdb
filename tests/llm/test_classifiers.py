"""Language and quality classifiers: accuracy on held-out texts, and odd rows. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from starload.llm.language import UNKNOWN, identify_languages, in_fold, learn_languages, mixtures
from starload.llm.quality import best_temperature, features, learn_quality, score_quality
from starload.llm.samples import bounded_sample

WORDS = {
    "en": "the of and to in that was for with his which this from had not are but have they would their been one were what there".split(),
    "de": "der die und das nicht ein ist auch sich mit dem auf für eine wird nach über werden haben oder zwischen müssen können schön".split(),
    "fr": "les des une est dans pour que qui sur pas plus avec être fait cette été même tout après où très leurs était aussi".split(),
}
ODD = [None, "", " ", "1234 !!", "été"]


def sentence(rng: random.Random, lang: str, size: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) for _ in range(size)).capitalize() + "."


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang, rng.randint(8, 60)), lang, 0) for i in range(300) for lang in [rng.choice(list(WORDS))]]
    rows += [(900 + i, t, "fr" if i else None, 0) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int").repartition(3)
    model = learn_languages(docs.where(~in_fold(docs.doc_id, 3, 1)))
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert len(got) == len(rows)
    assert np.mean([got[i].lang_pred == lang for i, _, lang, _ in rows[:300]]) > 0.97
    assert [got[900 + i].lang_pred for i in range(5)] == [UNKNOWN] * 4 + ["fr"]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[900].score == 0
    mixed = pa.array([sentence(rng, "en", 90) + sentence(rng, "de", 45), sentence(rng, "fr", 50)])
    shares, _, _ = mixtures(model, mixed)
    assert np.abs(shares - [[0.38, 0.62, 0], [0, 0, 1]]).max() < 0.15


def test_no_languages_to_learn(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    rows = identify_languages(docs, learn_languages(docs), ("doc_id", "text", "lang")).collect()
    assert [(r.text, r.lang, r.lang_pred, r.score) for r in rows] == [("text", None, UNKNOWN, 0.0)]


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(500):
        text = sentence(rng, "en", rng.randint(5, 80))
        good = rng.random() < 0.7
        if not good:
            text = rng.choice([text.upper() + "!!", text.replace(" ", "$$$ "), " ".join([text[:4]] * 40)])
        rows.append((i, text, "x"))
        labels.append((i, int(good), i))
    rows += [(900 + i, t, "x") for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string").repartition(3)
    marks = spark.createDataFrame([*labels, (901, None, 0), (None, 1, 0), (7_777, 1, 0)], "doc_id long, quality int, text int")
    model = learn_quality(docs, marks.where(~in_fold(marks.doc_id, 4, 2)))
    got = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    unseen = [i for (i,) in marks.where(in_fold(marks.doc_id, 4, 2) & marks.doc_id.between(0, 499)).select("doc_id").collect()]
    assert len(got) == len(rows) and np.mean([(got[i] >= 0.5) == labels[i][1] for i in unseen]) > 0.95
    assert all(0 <= s <= 1 for s in got.values())
    blank = learn_quality(docs, marks.where("false"))
    assert {r.score for r in score_quality(docs, blank).collect()} == {0.5}


def test_features_see_repetition():
    rows = features(pa.array(["a b c d", "a a a a", ""]), np.zeros((2 << 14, 32), np.float32))
    assert rows[:, -2:].tolist() == [[0, 1], [0.75, 0.25], [0, 0]]


def test_temperature_softens_overconfident_outputs():
    outputs, y = np.array([6.0] * 9 + [6.0]), np.array([1] * 9 + [0])
    assert best_temperature(outputs, y) > 2


def test_sample_is_bounded_and_steady(spark):
    rows = spark.range(3_000).withColumnRenamed("id", "doc_id")
    taken = [sorted(r.doc_id for r in bounded_sample(rows.repartition(k), "doc_id", 500).collect()) for k in (1, 5)]
    assert taken[0] == taken[1] and 400 < len(taken[0]) <= 525
