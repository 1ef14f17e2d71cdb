"""Document fingerprints: weighted term hashes vote on 64 bits; permuted block tables find close ones."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.text_arrays import bit_sums, mixed, packed_bits, span_hashes, text_bytes, text_slices, word_spans


def document_fingerprints(docs: DataFrame, column: str = "text", name: str = "bits") -> DataFrame:
    """Replace a text column by ``name``, the 64-bit SimHash of each whole text; other columns stay.

    Terms are the words and the pairs of neighbouring words, each as often as it
    occurs. A pair weighs as many votes as its words have letters in all, a word
    half its letters (15 at most): long terms are rarer and say more about a
    text. Each term's hash votes for its set bits and against the others. NULL
    and wordless texts get zero.
    """
    others = [c for c in docs.columns if c != column]
    schema = docs.select(*others, F.lit(0).cast("long").alias(name)).schema

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, column):
            data, offsets = text_bytes(batch.column(column))
            starts, ends, first = word_spans(data, offsets)
            words, size = span_hashes(data, starts, ends), ends - starts
            pairs = mixed(words[:-1] * np.uint64(3) + words[1:]) if len(words) else words
            inner = np.ones(len(pairs), bool)
            inner[first[(first > 0) & (first < len(words))] - 1] = False
            where = np.flatnonzero(inner)
            hashes, weights = np.empty(2 * len(words), np.uint64), np.zeros(2 * len(words), np.uint64)
            hashes[::2], weights[::2] = words, np.clip(size // 2, 1, 15)
            hashes[2 * where + 1], weights[2 * where + 1] = pairs[where], np.clip(size[where] + size[where + 1], 1, 15)
            used = weights > 0
            groups = np.concatenate(([0], np.cumsum(used)))[2 * first]
            hashes, weights = hashes[used], weights[used]
            votes = np.concatenate(([0], np.cumsum(weights.astype(np.int64))))[groups]
            bits = packed_bits(2 * bit_sums(hashes, groups, weights) > np.diff(votes)[:, None])
            yield pa.record_batch([*(batch.column(c) for c in others), pa.array(bits)], [*others, name])

    return docs.select(*others, column).mapInArrow(fingerprints, schema)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits of two fingerprints: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(64.0)


def block_tables(radius: int, blocks: int) -> list[int]:
    """Masks of the leading blocks of each permuted table, as signed 64-bit numbers.

    Of ``blocks`` blocks at most ``radius`` hold a differing bit, so two close
    fingerprints agree on all bits of at least one choice of the others.
    """
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    parts = [sum(1 << b for b in range(lo, hi)) for lo, hi in itertools.pairwise(edges)]
    masks = [sum(c) for c in itertools.combinations(parts, blocks - radius)]
    return [m - (m >> 63 << 64) for m in masks]


def close_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """All fingerprints within ``radius`` bits of each query: ``query``, ``bits``, ``distance``.

    Both tables hold fingerprints in ``bits``; repeated and NULL ones count once
    and never. Each pair is found in every table whose leading blocks agree and
    reported once.
    """
    masks = F.array(*[F.lit(m) for m in block_tables(radius, blocks)])
    numbered = F.transform(masks, lambda m, i: F.struct(i.alias("table"), m.alias("mask")))

    def filed(df: DataFrame, name: str) -> DataFrame:
        rows = df.where("bits is not null").select(F.col("bits").alias(name)).distinct().select(name, F.explode(numbered).alias("t"))
        return rows.select(name, "t.table", F.col(name).bitwiseAND(F.col("t.mask")).alias("key"))

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("bits")))
    met = filed(queries, "query").join(filed(prints, "bits"), ["table", "key"])
    return met.select("query", "bits", distance.alias("distance")).where(F.col("distance") <= radius).distinct()


def close_documents(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """For each query (``doc_id``, ``bits``) the fingerprints within ``radius`` bits and how many other documents have them: ``doc_id``, ``close_bits``, ``close_documents``.

    ``prints`` holds all documents, the queries among them. Equal fingerprints are
    counted before the search, so copies are never paired with each other.
    """
    sizes = prints.groupBy("bits").agg(F.count("*").alias("n"))
    near = close_fingerprints(queries, prints, radius).join(sizes, "bits").groupBy("query").agg(F.sort_array(F.collect_set("bits")).alias("close_bits"), (F.sum("n") - 1).alias("close_documents"))
    return queries.select("doc_id", F.col("bits").alias("query")).join(near, "query").select("doc_id", "close_bits", "close_documents")
