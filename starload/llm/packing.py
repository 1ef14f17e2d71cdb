"""Packing of tokenised documents into training sequences, in order and with little padding."""

from __future__ import annotations

import os
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from starload.llm.text_arrays import text_slices
from starload.llm.token_cache import PieceCache

END_ID = 2  # follows the last token of every document
SENTENCE_CUT = 24  # padding tokens that a cut between sentences of one document is worth
FORCED_CUT = 256  # padding tokens that a cut inside a sentence is worth

# Letters for which Python's and the tokenizer's rules for case and word classes agree.
_PLAIN = re.compile(r"[\x00-\x1b\x21-\x7f À-ÖØ-öø-ÿ]*")
# The word tokenizer's published split pattern, for lower-cased plain text.
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")


class WordTokenizer:
    """Ids of a lower-casing word-end BPE tokenizer file, equal to those the library gives for each whole text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(33, 256)]
        self._bytes = str.maketrans({c: level.pre_tokenize_str(c)[0][0] for c in letters})
        self._cache = PieceCache(self._encode)

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        tokenize = self.tokenizer.model.tokenize
        return [[t.id for t in tokenize(p.translate(self._bytes))] for p in pieces]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The text's ids, and the counts of ids after which a sentence ends."""
        if "<|" in text or not _PLAIN.fullmatch(text):
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            return ids, np.flatnonzero(np.isin(ids, self._stops())) + 1
        pieces = _PIECES.findall(text.lower())
        ids, ends = self._cache.encode(pieces)
        return ids, ends[[k for k, p in enumerate(pieces) if p[0] in ".!?"]] if pieces else ends

    @cache
    def _stops(self) -> np.ndarray:
        return np.array([i for stop in ".!?" for i in self.tokenizer.encode(stop, add_special_tokens=False).ids])


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each process and file."""
    return WordTokenizer(path)


def cut_windows(cuts: np.ndarray, penalties: np.ndarray, length: int) -> np.ndarray:
    """Choose the window ends among ``cuts`` (increasing token counts from 0 to the total) that cost least.

    A window holds at most ``length`` tokens. It costs its padding, none if its
    size is a power of two, plus the penalty of its end. With f(j) the least
    cost up to cut j, f(j) + cuts[j] less its penalty is ``length`` plus the
    least f(i) + cuts[i] over the cuts i within reach, which a monotone queue
    keeps at its head; sizes of a power of two are looked up besides. Two
    neighbouring cuts must be at most ``length`` apart.
    """
    place = cuts.tolist()
    at = {c: k for k, c in enumerate(place)}
    powers = [1 << k for k in range(length.bit_length()) if 1 << k <= length]
    cost, back, queue = [0.0] * len(place), [0] * len(place), deque([0])
    for j in range(1, len(place)):
        here = place[j]
        while place[queue[0]] < here - length:
            queue.popleft()
        i = queue[0]
        best, origin = cost[i] + place[i] + length - here, i
        for size in powers:
            k = at.get(here - size)
            if k is not None and cost[k] < best:
                best, origin = cost[k], k
        cost[j], back[j] = best + penalties[j], origin
        while queue and cost[queue[-1]] + place[queue[-1]] >= cost[j] + here:
            queue.pop()
        queue.append(j)
    chosen, j = [], len(place) - 1
    while j > 0:
        chosen.append(place[j])
        j = back[j]
    return np.array(chosen[::-1], np.int64)


def _allowed_cuts(sizes: list[int], stops: list[np.ndarray], length: int, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where windows may end, and the penalty of each place."""
    ends = np.cumsum(sizes)
    inner = np.concatenate([s + e - n for s, e, n in zip(stops, ends, sizes)])
    total = int(ends[-1])
    forced = np.arange(0, total, max(1, length // 8))
    tail = np.arange(max(0, total - length), total) if last else forced[:0]  # the rest can be cut into powers of two
    cuts = np.concatenate((ends, inner, forced, tail))
    penalties = np.concatenate((np.zeros(len(ends)), np.full(len(inner), SENTENCE_CUT), np.full(len(forced) + len(tail), FORCED_CUT)))
    order = np.lexsort((penalties, cuts))
    cuts, penalties = cuts[order], penalties[order]
    first = np.concatenate(([True], cuts[1:] != cuts[:-1]))
    return cuts[first], penalties[first]


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 4096, keep_ids: bool = False) -> DataFrame:
    """Cut the token stream of all documents into sequences of at most ``length`` tokens.

    Documents keep the order in which they are read; each part of the table is
    packed by itself, a stretch of about 64 sequences at a time, so nothing is
    shuffled and memory is bounded by the longest document. Window ends fall
    between documents or sentences where that costs little padding. A sequence
    shorter than ``length`` is to be padded to it unless its size is a power of two.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and, with ``keep_ids``, the piece's
    ``ids``. NULL and empty texts consist of the end token alone. Rows with the
    same or no id are packed like any other. ``tokenizer`` is the path of a word
    tokenizer file, by default the one in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def rows(held: list[tuple[int, np.ndarray, np.ndarray, int]], first_id: int, last: bool) -> tuple[pa.RecordBatch, int, int]:
        """Pieces of the windows cut from the held documents, the next window's id, and the tokens used."""
        sizes = [len(ids) for _, ids, _, _ in held]
        cuts, penalties = _allowed_cuts(sizes, [s for _, _, s, _ in held], length, last)
        windows = cut_windows(cuts, penalties, length)
        if not last and len(windows) > 1:  # the last windows are decided with what follows
            windows = windows[: max(1, len(windows) - 2)]
        ends = np.cumsum(sizes)
        bounds = np.unique(np.concatenate(([0], windows, ends[ends < windows[-1]])))
        lo, hi = bounds[:-1], bounds[1:]
        owner = np.searchsorted(ends, lo, "right")
        window = np.searchsorted(windows, lo, "right")
        opened = np.concatenate(([0], windows))[window]
        begun = ends[owner] - np.array(sizes)[owner]
        pieces = [held[d][1][a:b] for d, a, b in zip(owner.tolist(), (lo - begun).tolist(), (hi - begun).tolist())]
        moved = np.array([h[3] for h in held])[owner]
        columns = [
            pa.array([held[d][0] for d in owner], pa.int64()),
            pa.array(lo - begun + moved),
            pa.array(hi - lo),
            pa.array([zlib.crc32(p.astype("<u4").tobytes()) for p in pieces], pa.int64()),
            pa.array(np.array(sizes)[owner] + moved),
            pa.array(first_id + window),
            pa.array(lo - opened),
        ]
        if keep_ids:
            columns.append(pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(hi - lo))).astype(np.int32), np.concatenate(pieces).astype(np.int32)))
        return pa.record_batch(columns, [*names, *["ids"] * keep_ids]), first_id + len(windows), int(windows[-1])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(path)
        next_id = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
        held, tokens = [], 0
        for batch in text_slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids, stops = words.encode(text)
                held.append((doc_id, np.append(ids, np.uint32(END_ID)), stops, 0))
                tokens += len(ids) + 1
                if tokens >= 64 * length:
                    out, next_id, used = rows(held, next_id, False)
                    yield out
                    tokens -= used
                    held = _after(held, used)
        if held:
            yield rows(held, next_id, True)[0]

    schema = ", ".join(f"{n} long" for n in names) + ", ids array<int>" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def _after(held: list[tuple[int, np.ndarray, np.ndarray, int]], used: int) -> list[tuple[int, np.ndarray, np.ndarray, int]]:
    """What is left of the held documents when ``used`` tokens have gone."""
    out = []
    for doc_id, ids, stops, moved in held:
        gone = min(used, len(ids))
        used -= gone
        if gone < len(ids):
            out.append((doc_id, ids[gone:], stops[stops > gone] - gone, moved + gone))
    return out
