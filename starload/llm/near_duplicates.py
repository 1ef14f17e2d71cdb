"""Near-duplicate documents: SimHash fingerprints of word shingles, linked when few bits differ."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.text_arrays import bit_sums, packed_bits, text_bytes, text_slices, word_spans
from starload.operators.components import connected_components

PLAN_SAMPLE = 4_000  # fingerprints on which the split into parts is planned; every fingerprint is searched
BUCKET_ROWS = 20_000  # fingerprints of a bucket that one task compares at once; larger buckets are compared in blocks
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def shingle_fingerprints(docs: DataFrame, words: int = 4, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns to ``keep`` and ``bits``, the 64-bit SimHash of each whole text.

    Text is lower-cased (A to Z) and split at ASCII white space. Each run of
    ``words`` words, repeats included, is hashed with XXH64 (seed 42); a bit is
    set if it is set in over half of the hashes. A text with fewer words is one
    run; NULL and wordless texts get zero.
    """

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in text_slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            whole = data.tobytes().translate(_LOWER)
            texts = [b" ".join(whole[a:b].split()) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
            joined = b"".join(texts)
            starts, ends, first = word_spans(np.frombuffer(joined, np.uint8), np.cumsum([0, *map(len, texts)]))
            count = np.diff(first)
            runs = np.where(count > 0, np.maximum(count - words + 1, 1), 0)
            groups = np.concatenate(([0], np.cumsum(runs)))
            at = np.arange(groups[-1]) - np.repeat(groups[:-1] - first[:-1], runs)
            last = np.minimum(at + words, np.repeat(first[1:], runs)) - 1
            hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at].tolist(), ends[last].tolist())], np.uint64)
            bits = 2 * bit_sums(hashes, groups) > runs[:, None]
            yield pa.record_batch([*(batch.column(c) for c in own), pa.array(packed_bits(bits))], [*own, "bits"])

    own = ("doc_id", *keep)
    return docs.select(*own, "text").mapInArrow(fingerprints, docs.select(*own, F.lit(0).cast("long").alias("bits")).schema)


def correlated_parts(sample: np.ndarray, count: int) -> list[list[int]]:
    """The 64 bit positions in ``count`` groups of nearly equal size, each of bits that tend to agree."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(0)
    spread = np.sqrt((bits**2).sum(0)) + 1e-9
    tie = np.abs(bits.T @ bits) / np.outer(spread, spread)
    left, parts = list(range(64)), []
    for k in range(count):
        part = [max(left, key=lambda b: tie[b, left].sum())]
        left.remove(part[0])
        while len(part) < 64 // count + (k < 64 % count):
            part.append(max(left, key=lambda b: tie[b, part].sum()))
            left.remove(part[-1])
        parts.append(part)
    return parts


def part_thresholds(sample: np.ndarray, parts: list[list[int]], distance: int, rows: int) -> tuple[float, list[int]]:
    """The cheapest bit distance to search in each part, and its estimated cost; -1 leaves a part out.

    Two fingerprints within ``distance`` bits are within t bits in some part if
    the sum of all t + 1 is ``distance`` + 1. Dynamic programming over the parts
    picks the t whose rows to shuffle plus pairs to compare, scaled from the
    sample to ``rows`` fingerprints, are fewest.
    """
    scale = (rows / max(len(sample), 1)) ** 2
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in parts:
        mask = np.uint64(sum(1 << b for b in part))
        own = sample & mask
        apart = np.zeros(65)
        for block in np.array_split(own, max(1, len(own) // 500)):
            apart += np.bincount(np.bitwise_count(block[:, None] ^ own).ravel(), minlength=65)
        apart[0] -= len(own)
        costs = [0.0]
        for t in range(min(2, distance) + 1):
            probes = sum(math.comb(len(part), k) for k in range(t + 1))
            costs.append(100.0 * probes * rows + scale * apart[: 2 * t + 1].sum() / 2)
        best = min_plus(best, costs, distance + 1)
    return best.get(distance + 1, (math.inf, []))  # too few parts for this distance


def min_plus(best: dict[int, tuple[float, list[int]]], costs: list[float], most: int) -> dict[int, tuple[float, list[int]]]:
    """Extend the cheapest choice for each sum by one more part."""
    out: dict[int, tuple[float, list[int]]] = {}
    for total, (cost, chosen) in best.items():
        for more, extra in enumerate(costs):
            if total + more <= most and cost + extra < out.get(total + more, (math.inf, []))[0]:
                out[total + more] = (cost + extra, [*chosen, more - 1])
    return out


def search_keys(bits: Column, sample: np.ndarray, distance: int, rows: int) -> Column:
    """The (part, value) buckets in which a fingerprint meets all others within ``distance`` bits."""
    plans = []
    for count in range(min(2, distance + 1), distance + 2):
        parts = correlated_parts(sample, count)
        plans.append((*part_thresholds(sample, parts, distance, rows), parts))
    _, chosen, parts = min(plans, key=lambda p: p[0])
    keys = []
    for k, (t, part) in enumerate(zip(chosen, parts)):
        mask = np.array([sum(1 << b for b in part)], np.uint64).view(np.int64)[0]
        flips = [sum(1 << b for b in c) for n in range(t + 1) for c in itertools.combinations(part, n)]
        if flips:
            flips = F.array(*[F.lit(f) for f in np.array(flips, np.uint64).view(np.int64).tolist()])
            values = F.transform(flips, lambda f: bits.bitwiseXOR(f).bitwiseAND(F.lit(int(mask))))
            keys.append(F.transform(values, lambda v: F.struct(F.lit(k).alias("part"), v.alias("value"))))
    return F.concat(*keys)


def near_groups(bits: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the index of one that all linked to it share, directly or through others.

    Each fingerprint is compared with those not yet reached only, so a dense
    group of copies costs little more than its size.
    """
    root = np.arange(len(bits))
    left = np.arange(len(bits))
    while len(left) > 1:
        first, left = left[0], left[1:]
        queue = [first]
        while queue and len(left):
            near = np.bitwise_count(bits[left] ^ bits[queue.pop()]) <= distance
            found, left = left[near], left[~near]
            root[found] = first
            queue.extend(found.tolist())
    return root


def _links(distance: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column("members")
            offsets = groups.offsets.to_numpy()
            members = groups.values
            bits = members.field("bits").to_numpy().view(np.uint64)
            ids = members.field("vertex").to_numpy()
            a, b = [], []
            small = np.diff(offsets) <= 32
            owner = np.zeros(len(bits), np.int64)
            owner[offsets[0] : offsets[-1]] = np.repeat(np.where(small, np.arange(len(small)), -1 - np.arange(len(small))), np.diff(offsets))
            for lag in range(1, 32):
                here = np.flatnonzero((owner[:-lag] == owner[lag:]) & (owner[lag:] >= 0)) if lag < len(owner) else np.zeros(0, int)
                here = here[(here >= offsets[0]) & (here + lag < offsets[-1])]
                if not len(here):
                    break
                here = here[np.bitwise_count(bits[here] ^ bits[here + lag]) <= distance]
                a.append(ids[here])
                b.append(ids[here + lag])
            for k in np.flatnonzero(~small):
                at = slice(offsets[k], offsets[k + 1])
                a.append(ids[at])
                b.append(ids[at][near_groups(bits[at], distance)])
            a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (a, b))
            yield pa.record_batch([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return links


def fingerprint_links(nodes: DataFrame, distance: int = 4, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints (``vertex``, ``bits``) within ``distance`` bits.

    Fingerprints meet in buckets of equal, or nearly equal, groups of correlated
    bits. A bucket yields links that connect its members as all its close
    pairs would, not the pairs themselves. Buckets over ``bucket_rows`` are cut
    into blocks and every two blocks compared, so no task holds more than two.
    """
    rows = nodes.count()
    taken = nodes.where(F.pmod(F.xxhash64("bits"), F.lit(1 << 20)) <= math.ceil((1 << 20) * 2 * PLAN_SAMPLE / max(rows, 1)))
    sample = np.array([r.bits for r in taken.select("bits").limit(PLAN_SAMPLE).collect()] or [0], np.int64).view(np.uint64)
    met = nodes.select("vertex", "bits", F.explode(search_keys(F.col("bits"), sample, distance, rows)).alias("key"))
    crowded = met.groupBy("key").count().where(F.col("count") > bucket_rows).select("key", F.ceil(F.col("count") / bucket_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("bits"), F.coalesce("blocks", F.lit(1))).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1), lambda other: F.struct(F.least("own", other), F.greatest("own", other)))
    blocks = met.join(crowded, "key", "left").withColumn("own", own).withColumn("pair", F.explode(pairs))
    groups = blocks.groupBy("key", "pair").agg(F.collect_list(F.struct("vertex", "bits")).alias("members")).where(F.size("members") > 1)
    return groups.select("members").mapInArrow(_links(distance), "a long, b long")


def near_duplicate_components(docs: DataFrame, words: int = 4, distance: int = 4, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` and the columns to ``keep`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id reachable over links, the document's own
    included. Equal fingerprints are merged before the search, so any number of
    copies counts once. An empty table gives no rows. Different texts with the
    same id are different documents. Those without an id take part like any
    other; a component is NULL if none of its documents has one. Other columns are left out.
    """
    prints = shingle_fingerprints(docs, words, keep).checkpoint()
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")).withColumn("vertex", F.col("bits")).checkpoint()
    roots = connected_components(fingerprint_links(nodes, distance))
    smallest = roots.join(nodes, "vertex").groupBy("component").agg(F.min("first_id").alias("smallest"))
    linked = roots.join(smallest, "component").select("vertex", "smallest", F.lit(True).alias("linked"))
    own = F.when(F.col("linked"), F.col("smallest")).otherwise(F.col("first_id"))
    named = nodes.join(linked, "vertex", "left").select("bits", own.alias("component_id"))
    return prints.join(named, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id", *keep)
