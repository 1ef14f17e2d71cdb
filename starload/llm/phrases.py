"""Frequent phrases and how firmly their words stick together, mined with a sample that proposes what to count."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.text_arrays import SPACES, mixed, text_bytes, text_slices, word_hashes, word_spans

LONGEST = 5  # words of a phrase
FILTER_BITS = 26  # the filter of proposed phrases has two to this power bits: 8 MB
KEY_BITS = 40  # of a phrase's hash, by which it is counted for the filter
SAMPLE_SHARE = 0.1  # of the documents, on which phrases are proposed
CAUTION = 0.5  # a phrase is proposed from this share of the count that it should have in the sample
UNMARKED = "und"  # stands for a missing language

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\v\f\r")] = True
_GAPS = SPACES | _BREAKS
_STEP = np.uint64(0x9E3779B97F4A7C15)


def short_texts(texts: pa.Array, langs: pa.Array, size: int) -> tuple[pa.Array, pa.Array]:
    """The same texts with those above ``size`` bytes cut in parts, each after the last break between phrases in its ``size`` bytes.

    A stretch without any break stays whole.
    """
    data, offsets = text_bytes(texts)
    if not len(data) or np.diff(offsets).max() <= size:
        return texts, langs
    cuts, owner = [], []
    for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        while end - start > size:
            breaks = np.flatnonzero(_BREAKS[data[start : start + size]])
            if not len(breaks):
                breaks = np.flatnonzero(_BREAKS[data[start:end]])[:1]
            if not len(breaks):
                break
            cuts.append(start)
            owner.append(i)
            start += int(breaks[-1]) + 1
        cuts.append(start)
        owner.append(i)
    cuts.append(len(data))
    return string_array(data, np.array(cuts)), langs.take(pa.array(owner))


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Strings from their UTF-8 bytes and n + 1 offsets."""
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))


def phrase_hashes(texts: pa.Array, langs: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray], tuple[np.ndarray, ...]]:
    """For 1, 2, ... ``LONGEST`` words, a hash of the phrase that starts at each word and whether no break cuts it.

    Then the lower-cased bytes of all texts, the words' starts and ends in them
    and the texts' n + 1 offsets in the words.
    """
    data, offsets = text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends, first = word_spans(data, offsets, _GAPS)
    known = langs.dictionary_encode()
    names, bounds = text_bytes(known.dictionary)
    salts = word_hashes(names, bounds[:-1], bounds[1:])[known.indices.to_numpy()]
    hashes = [mixed(word_hashes(data, starts, ends) + np.repeat(salts, np.diff(first)))]
    cut = np.zeros(len(starts) + 1, bool)
    cut[np.searchsorted(starts, np.flatnonzero(_BREAKS[data]))] = True
    cut[first] = True
    whole = [np.ones(len(starts), bool)]
    for k in range(1, LONGEST):
        size = max(0, len(starts) - k)
        hashes.append(mixed(hashes[-1][:size] * _STEP + hashes[0][k:]))
        whole.append(whole[-1][:size] & ~cut[k:-1])
    return hashes, whole, (data, starts, ends, first)


def phrase_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray, size: np.ndarray) -> pa.Array:
    """The phrases of ``size`` words from the words ``at``, with one blank between words."""
    keep = ~_GAPS[data]
    after = ends[ends < len(data)]
    data = np.where(keep, data, np.uint8(32))
    keep[after] = True
    place = np.concatenate(([0], np.cumsum(keep)))
    begin, end = place[starts[at]], place[ends[at + size - 1]]
    offsets = np.concatenate(([0], np.cumsum(end - begin)))
    return string_array(data[keep][np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], end - begin)], offsets)


def has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter holds each hash; it may also say so of a few others."""
    slots = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    for batch in text_slices(batches, size=1 << 21):
        yield short_texts(*batch.columns, 1 << 21)


def frequent(docs: DataFrame, least: int, proposed: np.ndarray, before: np.ndarray | None = None, follow: bool = False) -> np.ndarray:
    """A filter of the phrases that occur ``least`` times, among those ``proposed`` and their border.

    The border are phrases that aren't proposed, but all their parts are. It is
    counted as it occurs: each phrase whose first and whose last words but one are
    proposed. With ``before``, a filter whose border has been counted, only what
    lies outside that is counted. With ``follow``, new phrases of the border count as
    proposed, so the longer ones around them are counted at once. Phrases are told apart by ``KEY_BITS`` of their hash; where two
    share these, the filter may hold a phrase too many, never one too few.
    The driver gets as many bits as the filter has, however many phrases there are.
    """
    shared = docs.sparkSession.sparkContext.broadcast((proposed, before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proposed, before = shared.value
        held, size = [], 0
        for texts, langs in _slices(batches):
            hashes, whole, _ = phrase_hashes(texts, langs)
            if before is None:
                held.append(hashes[0])
            inside, done = has(proposed, hashes[0]), before is not None and has(before, hashes[0])
            for k in range(1, LONGEST):
                new = inside[:-1] & inside[1:] & whole[k]
                inside = has(proposed, hashes[k])
                if before is not None:
                    new &= ~(done[:-1] & done[1:])
                    inside |= new & follow
                    done = has(before, hashes[k])
                held.append(hashes[k][new])
            size += sum(map(len, held[-LONGEST:]))
            if size > 1 << 22:
                yield counted(held)
                held, size = [], 0
        yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]) >> np.uint64(64 - KEY_BITS), return_counts=True)
        return pa.record_batch([pa.array(found.view(np.int64)), pa.array(counts)], ["phrase", "a"])

    often = docs.select("text", "lang").mapInArrow(count, "phrase long, a long").groupBy("phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least)
    slot = F.shiftright("phrase", KEY_BITS - FILTER_BITS) + 1
    parts = often.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for row in parts.toLocalIterator():
        bits = np.frombuffer(row.bits, np.uint8)
        out[(row.part - 1) * len(bits) : row.part * len(bits)] = bits
    shared.destroy()
    return out


def closed(docs: DataFrame, least: int, proposed: np.ndarray, follow: bool = False) -> np.ndarray:
    """A filter of all phrases found ``least`` times.

    One pass counts those ``proposed`` and their border. A frequent phrase of the border
    widens it: as long as there are new ones, a further pass counts what lies around them.
    With ``follow`` one such pass counts all that can be frequent, but also more that isn't.
    """
    found, before = frequent(docs, least, proposed), proposed
    wider = proposed | found
    while not np.array_equal(wider, before):
        more = frequent(docs, least, wider, before, follow)
        found, before, wider = found | more, wider, wider | more
        if follow:
            break
    return found


def summed_counts(batches: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same counts ``a``, added up for rows that are equal otherwise; it holds about ``most`` rows at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size > most:
            held = _summed(held)
            size = sum(map(len, held))
            if size > most // 2:
                yield from held
                held, size = [], 0
    if held:
        yield from _summed(held)


def _summed(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    names = held[0].schema.names
    sums = pa.Table.from_batches(held).group_by([c for c in names if c != "a"]).aggregate([("a", "sum")])
    return sums.rename_columns([c.removesuffix("_sum") for c in sums.column_names]).select(names).combine_chunks().to_batches()


def count_phrases(docs: DataFrame, least: int, wanted: np.ndarray) -> DataFrame:
    """Exact occurrences ``a`` of each phrase that the filter holds and that is found ``least`` times; all words count as the empty phrase."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, langs in _slices(batches):
            hashes, whole, (data, starts, ends, first) = phrase_hashes(texts, langs)
            at = [np.flatnonzero(has(shared.value, hashes[k]) & whole[k]) for k in range(LONGEST)]
            size = np.repeat(np.arange(LONGEST), [len(x) for x in at]) + 1
            _, chosen, counts = np.unique(np.concatenate([h[x] for h, x in zip(hashes, at)]), return_index=True, return_counts=True)
            at, size = np.concatenate(at)[chosen], size[chosen]
            owner = np.searchsorted(first, at, "right") - 1
            rows = [langs.take(pa.array(owner)), phrase_texts(data, starts, ends, at, size), size, counts]
            totals = [langs, pa.array([""] * len(langs), pa.large_string()), np.zeros(len(langs), np.int64), np.diff(first)]
            for lang, phrase, words, a in (rows, totals):
                yield pa.record_batch([lang.cast(pa.string()), phrase.cast(pa.string()), pa.array(words), pa.array(a)], ["lang", "phrase", "words", "a"])

    summed = lambda batches: summed_counts(count(batches))
    parts = docs.select("text", "lang").mapInArrow(summed, "lang string, phrase string, words long, a long")
    return parts.groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a")).where((F.col("a") >= least) | (F.col("words") == 0))


def score_cuts(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """For each phrase of several words its weakest cut: counts ``l`` and ``r`` of both parts, all words ``n`` and ``score``."""
    counts = phrases.select("lang", "phrase", "a")
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = (
        phrases.where("words > 1")
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - 1)))
        .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
        .withColumn("right", F.expr("substring_index(phrase, ' ', cut - cast(words as int))"))
        .join(counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
        .join(totals, "lang")
        .withColumns({"above": exact("a") * exact("n") * 1000, "below": exact("l") * exact("r")})
    )
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r", "n"))
    return cuts.groupBy("lang", "phrase", "words", "a").agg(weakest.alias("w")).select("lang", "phrase", "words", "a", "w.l", "w.r", "w.n", "w.score")


def without_parts(phrases: DataFrame) -> DataFrame:
    """The phrases that also occur outside every longer phrase.

    A longer phrase is never found more often than what it contains, so it is
    enough to compare each phrase with those that have one word more.
    """
    longer = phrases.where("words > 2").select(
        "lang",
        F.col("a").alias("around"),
        F.explode(F.array(F.expr("substring_index(phrase, ' ', cast(words as int) - 1)"), F.expr("substring_index(phrase, ' ', 1 - cast(words as int))"))).alias("phrase"),
    )
    longer = longer.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    return phrases.join(longer, ["lang", "phrase"], "left").where("around is null or around < a").drop("around")


def first_rows(rows: DataFrame, group: str, order: list[Column], most: int, rank: str = "rank") -> DataFrame:
    """The first ``most`` rows of each ``group`` with their ``rank`` from 1; large groups are thinned in parts first."""
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(256))
    rows = rows.withColumn("part", part).withColumn(rank, F.row_number().over(Window.partitionBy(group, "part").orderBy(*order)))
    rows = rows.where(F.col(rank) <= most).drop("part")
    return rows.withColumn(rank, F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col(rank) <= most)


def mine_phrases(docs: DataFrame, least: int = 100, most: int = 2000, share: float = SAMPLE_SHARE) -> DataFrame:
    """The ``most`` phrases of two to five words that stick together best, for each ``lang``.

    Words are lower-cased (A-Z) and lie between blanks, tabs and the breaks
    ``.,;:!?`` and line ends, which no phrase crosses. A phrase counts each time
    it occurs, also where it overlaps itself, and must be found ``least`` times.
    ``a``, ``l`` and ``r`` count the phrase and the two parts of its weakest cut,
    ``n`` all words of the language; ``score`` is 1000 * a * n / (l * r), rounded
    down. Phrases that only occur inside a longer one are left out.

    A ``share`` of the documents proposes phrases (Toivonen's method); passes over all
    documents then count them and their border exactly, so the sample affects the
    number of passes, not the result. NULL texts are empty, a NULL language is
    ``und``, repeated rows count again, other columns are ignored.
    """
    docs = docs.select(F.coalesce(docs["text"], F.lit("")).alias("text"), F.coalesce(docs["lang"], F.lit(UNMARKED)).alias("lang"))
    sample = docs.sample(share, seed=5).checkpoint()
    proposed = closed(sample, max(2, int(CAUTION * share * least)), np.zeros(1 << FILTER_BITS - 3, np.uint8))
    found = count_phrases(docs, least, closed(docs, least, proposed, follow=True)).checkpoint()
    totals = found.where("words = 0").select("lang", F.col("a").alias("n"))
    phrases = found.where("words > 0")
    scored = score_cuts(phrases, totals).join(without_parts(phrases.where("words > 1")).select("lang", "phrase"), ["lang", "phrase"], "left_semi")
    rows = first_rows(scored, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
    return rows.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
