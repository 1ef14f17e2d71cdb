"""Quality rules on document statistics: fixed limits first, then boosted trees whose verdict can't improve as a text gets worse."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.samples import bounded_sample
from starload.llm.text_arrays import SPACES, mixed, text_bytes, text_slices, word_hashes, word_spans

TRAINING_ROWS = 20_000  # labelled documents on which the trees are fitted
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits", "n_marks")
FEATURES = ("words", "word length", "symbols", "equal lines", "repeated words", "capitals", "digits", "marks")
FALLING = frozenset({"symbols", "equal lines", "repeated words", "capitals"})  # more of these never raises a score
WINDOW = 3  # words that count as repeated when found in the same order elsewhere in a text
DEPTH = 3
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _bytes(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOLS = _bytes(b"#*$%&|<>")
_CAPITALS = _bytes(bytes(range(65, 91)))
_DIGITS = _bytes(b"0123456789")
_MARKS = _bytes(b"!?.,;:")


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    often, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:][same]] = True
    often[order[1:][same]] = often[order[:-1][same]] = True
    return often, before


def text_statistics(texts: pa.Array) -> np.ndarray:
    """The ``STATISTICS`` of each text, a row for each.

    ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` words in runs of three that occur twice or more in the text.
    """
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))

    def per_text(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marked)))[offsets])

    breaks = np.flatnonzero(data == 10)
    line = np.searchsorted(breaks, starts)
    heads = np.flatnonzero((np.diff(line, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    line, of = line[heads], owner[heads]
    begin = np.maximum(offsets[of], np.concatenate(([0], breaks + 1))[line])
    end = np.minimum(offsets[of + 1], np.concatenate((breaks, [len(data)]))[line])
    salts = mixed(np.arange(len(texts), dtype=np.uint64))
    _, again = repeats(word_hashes(data, begin, end) ^ salts[of])

    words = word_hashes(data, starts, ends)
    size = max(0, len(words) - WINDOW + 1)
    at = np.flatnonzero(owner[:size] == owner[WINDOW - 1 :])
    runs = salts[owner[at]]
    for k in range(WINDOW):
        runs = mixed(runs * _STEP + words[at + k])
    often, _ = repeats(runs)
    covered = np.zeros(len(words), bool)
    for k in range(WINDOW):
        covered[at[often] + k] = True

    def counted(of: np.ndarray) -> np.ndarray:
        return np.bincount(of, minlength=len(texts))

    return np.column_stack(
        [
            np.diff(first),
            per_text(~SPACES[data] & (data & 0xC0 != 0x80)),
            per_text(_SYMBOLS[data]),
            counted(of[again]),
            counted(owner[covered]),
            counted(of),
            *(per_text(table[data]) for table in (_CAPITALS, _DIGITS, _MARKS)),
        ]
    ).astype(np.int64)


def text_features(statistics: np.ndarray) -> np.ndarray:
    """The ``FEATURES`` that rules look at: the number of words, their length, and shares of the text."""
    words, chars, symbols, equal, repeated, lines, capitals, digits, marks = statistics.T.astype(float)
    some, letters = np.maximum(words, 1), np.maximum(chars, 1)
    return np.column_stack([words, chars / some, symbols / letters, equal / np.maximum(lines, 1), repeated / some, capitals / letters, digits / letters, marks / some])


@dataclasses.dataclass(frozen=True)
class Trees:
    """Boosted trees as flat arrays, a place for each node; a leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    children: np.ndarray  # two columns: for values up to the cut, and above it
    value: np.ndarray
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality; all rows go down all trees at once."""
        at = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        rows = np.arange(len(x))[:, None]
        for _ in range(DEPTH):
            at = self.children[at, (x[rows, self.feature[at]] > self.cut[at]).astype(int)]
        return 1 / (1 + np.exp(-self.start - self.value[at].sum(1)))


def fit_trees(x: np.ndarray, y: np.ndarray, falling: np.ndarray, rounds: int = 60, rate: float = 0.2, bins: int = 32, weight: float = 1.0) -> Trees:
    """Fit trees one after another to the slope of the logistic loss.

    On a ``falling`` feature a split must not give the upper side a higher value, and
    bounds halfway between both values hold for everything below, so that
    the whole sum of trees falls with that feature. Values are cut at up to ``bins`` quantiles.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T] if len(x) else []
    places = [np.searchsorted(c, column) for c, column in zip(cuts, x.T)]
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    output, nodes, roots = np.full(len(x), start), [], []

    def grow(rows: np.ndarray, slope: np.ndarray, bend: np.ndarray, low: float, high: float, depth: int) -> int:
        best = (1e-6, None)
        total, all_bend = slope[rows].sum(), bend[rows].sum()
        for j, place in enumerate(places if depth < DEPTH else []):
            sums = [np.cumsum(np.bincount(place[rows], v[rows], len(cuts[j]) + 1))[:-1] for v in (slope, bend)]
            sides = [(sums[0], sums[1]), (total - sums[0], all_bend - sums[1])]
            below, above = (np.clip(g / (h + weight), low, high) for g, h in sides)
            gain = sum(v * g - v * v * (h + weight) / 2 for v, (g, h) in zip((below, above), sides))
            gain = np.where((np.minimum(sides[0][1], sides[1][1]) > 0.5) & ~(falling[j] & (above > below)), gain, -np.inf)
            if len(gain) and gain.max() - total**2 / (all_bend + weight) / 2 > best[0]:
                k = int(gain.argmax())
                best = (gain[k] - total**2 / (all_bend + weight) / 2, (j, k, (below[k] + above[k]) / 2))
        node = len(nodes)
        value = float(np.clip(total / (all_bend + weight), low, high))
        nodes.append([0, np.inf, node, node, rate * value])
        if best[1] is None:
            output[rows] += rate * value
            return node
        j, k, middle = best[1]
        under = places[j][rows] <= k
        bounds = ((middle, high), (low, middle)) if falling[j] else ((low, high), (low, high))
        nodes[node] = [j, cuts[j][k], grow(rows[under], slope, bend, *bounds[0], depth + 1), grow(rows[~under], slope, bend, *bounds[1], depth + 1), 0.0]
        return node

    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-output))
        roots.append(grow(np.arange(len(x)), y - chance, chance * (1 - chance), -4.0, 4.0, 0))
    feature, cut, below, above, value = np.array(nodes).T
    return Trees(np.array(roots), feature.astype(int), cut, np.column_stack([below, above]).astype(int), value, start)


def learn_rules(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> Trees:
    """Fit the trees on documents (``doc_id``, ``text``) with a ``quality`` label of 0 or 1.

    A sample of about ``most_rows`` labels is used; the driver gets a row of counts for
    each. Labels without a value or a document say nothing; without any label all texts score 0.5.
    """
    chosen = bounded_sample(labels.where("quality is not null").select("doc_id", "quality"), "doc_id", most_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = text_statistics(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), batch.column("quality"), pa.array(list(rows), pa.list_(pa.int64()))], ["doc_id", "quality", "x"])

    rows = sample.select("doc_id", "quality", "text").mapInArrow(measure, "doc_id long, quality int, x array<long>").toArrow().sort_by("doc_id")
    x = text_features(pc.list_flatten(rows.column("x")).to_numpy().reshape(-1, len(STATISTICS)))
    return fit_trees(x, rows.column("quality").to_numpy().astype(float), np.array([name in FALLING for name in FEATURES]))


def fails_limits(least_words: int, most_repeated: int) -> Column:
    """Whether a text has under ``least_words`` words or over ``most_repeated`` percent of them are repeated."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def judge_documents(docs: DataFrame, rules: Trees, least_score: float = 0.5, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """The statistics of every whole text, its ``score``, and whether it is ``kept``.

    ``base_failed`` marks texts beyond the fixed limits; they go whatever their score.
    Others stay with a score of ``least_score`` or more. A NULL text has no words. Each
    row is judged by itself, so repeated rows and other columns don't matter.
    """
    names = STATISTICS[:5]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = text_statistics(batch.column("text"))
            columns = [pa.array(rows[:, k]) for k in range(len(names))]
            yield pa.record_batch([batch.column("doc_id"), *columns, pa.array(rules.scores(text_features(rows)))], ["doc_id", *names, "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, {', '.join(f'{n} long' for n in names)}, score double")
    return rows.withColumn("base_failed", fails_limits(least_words, most_repeated)).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))
