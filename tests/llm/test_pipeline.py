"""The corpus pipeline on a small corpus: each stage keeps the documents it should."""

from __future__ import annotations

import os
import sys

from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from starload.llm.packing import END_ID, WordTokenizer


def test_stages(spark, small, scratch):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    extra = [(-1, None), (-2, "12 34 !!"), (-3, "")]  # made up: texts without a letter
    docs = docs.unionByName(spark.createDataFrame(extra, "doc_id long, text string"), allowMissingColumns=True).checkpoint()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    kept = [{r.doc_id: r.text for r in docs.collect()}]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, small)
        assert result.columns == docs.columns, name
        docs = result.checkpoint()
        kept.append({r.doc_id: r.text for r in docs.collect()})
        assert kept[-1].items() <= kept[-2].items(), name
    every, named, good, single, apart = kept
    assert set(every) - set(named) == {-1, -2, -3}
    right = [(doc_id in good) == (labels[doc_id] == 1) for doc_id in named if labels.get(doc_id) is not None]
    assert sum(right) > 0.95 * len(right)
    assert len(single) == len(set(good.values())) and set(good.values()) == set(single.values())
    assert len(apart) < len(single)
    corpus_pipeline.pack(spark, docs, small).write.parquet(f"{scratch}/packed")
    packed = spark.read.parquet(f"{scratch}/packed")
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(apart)
    assert packed.groupBy("doc_id").agg((F.sum("length") == F.max("doc_tokens")).alias("whole")).where("not whole").count() == 0
    words = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = {}
    for r in packed.where("doc_id % 7 = 0").orderBy("start").collect():
        pieces.setdefault(r.doc_id, []).extend(r.ids)
    assert pieces and all(ids == [*words.encode(apart[doc_id])[0].tolist(), END_ID] for doc_id, ids in pieces.items())


def test_texts_in_other_languages_go(spark, small):
    others = [  # texts chosen for the test, the last one made up
        "Все люди рождаются свободными и равными в своем достоинстве и правах.",
        "人人生而自由,在尊严和权利上一律平等。",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
        "xkcd bqrt zzvk wpqf hgfd mnbv kljh trwq",
    ]
    known = ["The and of", "Und der die das", "All human beings are born free and equal in dignity and rights."]
    extra = spark.createDataFrame([(-1 - k, t) for k, t in enumerate(others + known)], "doc_id long, text string")
    docs = spark.read.parquet(f"{small}/documents.parquet").unionByName(extra, allowMissingColumns=True)
    kept = corpus_pipeline.keep_identified(spark, docs, small)
    assert {r.text for r in kept.where("doc_id < 0").collect()} == set(known)


def test_copies_go_without_other_documents_of_their_id(spark):
    words = " ".join(f"word{k}" for k in range(400))  # made up, like all texts here
    rows = [(1, "copy"), (2, "copy"), (1, "own text"), (3, "twice"), (3, "twice"), (None, "copy"), (4, None), (5, "")]
    near = [(6, words), (7, words + " end"), (7, "another text that only shares the id")]
    docs = spark.createDataFrame([(i, t, k) for k, (i, t) in enumerate(rows + near)], "doc_id long, text string, again_id int").checkpoint()
    single = corpus_pipeline.drop_exact_copies(spark, docs, "").checkpoint()
    assert single.columns == docs.columns
    want = [(1, "own text"), (2, "copy"), (3, "twice"), (5, ""), *near]
    assert sorted((r.doc_id, r.text) for r in single.collect()) == sorted(want)
    apart = corpus_pipeline.drop_near_copies(spark, single, "").collect()
    assert sorted((r.doc_id, r.text) for r in apart) == sorted(set(want) - {near[1]})
