"""Document quality: random-indexing word vectors, pooled per text, feed a small calibrated network."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.samples import bounded_sample
from starload.llm.text_arrays import span_hashes, text_bytes, text_slices, word_spans

TRAINING_ROWS = 20_000  # labelled documents on which vectors and network are fitted
DIMENSIONS = 32
WORD_BITS = 14  # words, and shapes of words, are told apart by so many bits of a hash
REACH = 2  # words on either side that count as context
WIDTH = 2 * DIMENSIONS + 3  # features of a text

_KIND = np.arange(256, dtype=np.uint8)  # letters by case, digits as one; other characters are themselves
_KIND[ord("a") : ord("z") + 1] = ord("a")
_KIND[ord("A") : ord("Z") + 1] = ord("A")
_KIND[ord("0") : ord("9") + 1] = ord("0")
_KIND[128:] = ord("a")


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """Word vectors, the network's layers and the temperature that its outputs are divided by."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.spread, -8, 8)
        return 1 / (1 + np.exp(-_output(x, self.layers)[1] / self.temperature))


def index_vectors() -> np.ndarray:
    """A fixed sparse random vector of -1, 0 and 1 for each word and each shape of words."""
    random = np.random.default_rng(11)
    return random.choice(np.array([-1, 0, 1], np.float32), (2 << WORD_BITS, DIMENSIONS), p=[0.1, 0.8, 0.1])


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the texts' words without regard to case, codes of their shapes, and the texts' n + 1 offsets.

    A shape is the order of the kinds of characters in a word, as in ``Aa.`` or ``a***`` (written ``a*``).
    """
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    lower = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    words = span_hashes(lower, starts, ends) >> np.uint64(64 - WORD_BITS)
    kinds = _KIND[data]
    change = np.concatenate(([True], kinds[1:] != kinds[:-1])) if len(kinds) else np.zeros(0, bool)
    change[starts] = True
    place = np.concatenate(([0], np.cumsum(change)))
    shapes = span_hashes(kinds[change], place[starts], place[ends]) >> np.uint64(64 - WORD_BITS)
    return words.astype(np.int64), shapes.astype(np.int64) + (1 << WORD_BITS), first


def contexts(codes: np.ndarray, first: np.ndarray, index: np.ndarray, out: np.ndarray) -> None:
    """Add to each word's row of ``out`` the index vectors of the words near it."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    near = np.zeros((len(codes), DIMENSIONS), np.float32)
    for lag in range(1, REACH + 1):
        same = (owner[lag:] == owner[:-lag])[:, None]
        near[lag:] += index[codes[:-lag]] * same
        near[:-lag] += index[codes[lag:]] * same
    order = np.argsort(codes, kind="stable")
    begins = np.flatnonzero(np.diff(codes[order], prepend=-1))
    if len(begins):
        out[codes[order][begins]] += np.add.reduceat(near[order], begins, axis=0)


def features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of each text's words and of their shapes, and how long and how repetitive the text is.

    The last three are the logarithm of the word count, the share of words equal
    to the one before, and the share of the text's words that are different.
    """
    words, shapes, first = word_codes(texts)
    size = np.diff(first)
    out = np.zeros((len(size), WIDTH))
    full = np.flatnonzero(size)
    for k, codes in enumerate((words, shapes)):
        if len(full):
            out[full, k * DIMENSIONS : (k + 1) * DIMENSIONS] = np.add.reduceat(vectors[codes], first[full], axis=0) / size[full, None]
    if len(full):
        owner = np.repeat(np.arange(len(size)), size)
        again = np.concatenate(([False], (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])))
        different = np.diff(np.sort(owner << WORD_BITS | words), prepend=-1) > 0
        out[full, -3] = np.log(size[full])
        out[full, -2] = np.add.reduceat(again.astype(float), first[full]) / size[full]
        out[full, -1] = np.add.reduceat(different.astype(float), first[full]) / size[full]
    return out


def _output(x: np.ndarray, layers: tuple) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3]


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, rounds: int = 40, decay: float = 1e-4) -> tuple:
    """Fit a two-layer network by stochastic gradient descent with momentum estimates (Adam)."""
    random = np.random.default_rng(5)
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(rounds):
        order = random.permutation(len(x))
        for start in range(0, len(x), 128):
            at = order[start : start + 128]
            inner, out = _output(x[at], (*layers[:3], layers[3][0]))
            error = (1 / (1 + np.exp(-out)) - y[at]) / len(at)
            back = np.outer(error, layers[2]) * (1 - inner**2)
            slopes = [x[at].T @ back + decay * layers[0], back.sum(0), inner.T @ error + decay * layers[2], np.array([error.sum()])]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.001 * (slope**2 - second[k])
                layers[k] -= 0.004 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return (*layers[:3], float(layers[3][0]))


def best_temperature(outputs: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the network's outputs that makes its probabilities fit unseen labels best."""
    tries = np.geomspace(0.25, 8, 60)
    loss = [np.logaddexp(0, np.where(y == 1, -outputs, outputs) / t).mean() for t in tries] if len(y) else [0]
    return float(tries[int(np.argmin(loss))]) if len(y) else 1.0


def learn_quality(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit the classifier on documents (``doc_id``, ``text``) with a ``quality`` label of 0 or 1.

    A sample of about ``most_rows`` labels is used; labels without a value or a
    document say nothing. Word vectors are added up by Spark tasks; the driver
    gets eight partial sums and one row of features per sampled document. Four
    fifths of the sample train the network, the rest set its temperature.
    Without labels every text scores 0.5.
    """
    chosen = bounded_sample(labels.where("quality is not null").select("doc_id", "quality"), "doc_id", most_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(8, "doc_id").persist()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = index_vectors(), np.zeros((2 << WORD_BITS, DIMENSIONS), np.float32)
        for batch in text_slices(batches):
            words, shapes, first = word_codes(batch.column("text"))
            contexts(words, first, index, total)
            contexts(shapes, first, index, total)
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = sample.select("text").mapInArrow(gather, "total binary").toLocalIterator()
    total = sum((np.frombuffer(r.total, np.float32).reshape(-1, DIMENSIONS) for r in parts), np.zeros((2 << WORD_BITS, DIMENSIONS), np.float32))
    vectors = total / (np.linalg.norm(total, axis=1, keepdims=True) + 1e-6) + index_vectors() / DIMENSIONS**0.5
    vectors = vectors.astype(np.float32)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = features(batch.column("text"), vectors)
            yield pa.record_batch([batch.column("doc_id"), batch.column("quality"), pa.array(list(rows), pa.list_(pa.float64()))], ["doc_id", "quality", "x"])

    rows = sample.select("doc_id", "quality", "text").mapInArrow(pool, "doc_id long, quality int, x array<double>").toArrow().sort_by("doc_id")
    sample.unpersist()
    if not rows.num_rows:
        return QualityModel(vectors, np.zeros(WIDTH), np.ones(WIDTH), (np.zeros((WIDTH, 1)), np.zeros(1), np.zeros(1), 0.0), 1.0)
    x = pc.list_flatten(rows.column("x")).to_numpy().reshape(-1, WIDTH)
    y = rows.column("quality").to_numpy().astype(float)
    mean, spread = x.mean(0), x.std(0) + 1e-6
    x = np.clip((x - mean) / spread, -8, 8)
    held = np.arange(len(x)) % 5 == 4
    layers = train_network(x[~held], y[~held])
    return QualityModel(vectors, mean, spread, layers, best_temperature(_output(x[held], layers)[1], y[held]))


def score_quality(docs: DataFrame, model: QualityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``score``, the probability that a whole text is of good quality, beside the columns to ``keep``; NULL counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, nulls=True):
            scores = model.scores(features(pc.fill_null(batch.column("text"), ""), model.vectors))
            yield pa.record_batch([*(batch.column(c) for c in keep), pa.array(scores)], [*keep, "score"])

    rows = docs.select(*dict.fromkeys((*keep, "text")))
    return rows.mapInArrow(score, rows.select(*keep, F.lit(0.0).alias("score")).schema)
