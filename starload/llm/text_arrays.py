"""Whole-batch work on Arrow text columns with numpy: no Python object per word or byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_LANES = np.uint64(0x0001000100010001)
_RUN = 4096  # hashes per run: with weights up to 15 their sum fits in 16 bits


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 20, nulls: bool = False) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``column``; NULL texts become empty unless ``nulls``.

    A text longer than ``size`` comes alone and whole, so memory is bounded by the longest text.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(column)
        filled = pc.fill_null(batch.column(at), b"" if pa.types.is_binary(batch.column(at).type) else "")
        if not nulls:
            batch = batch.set_column(at, column, filled)
        _, offsets = text_bytes(filled)
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a column without NULLs, and the n + 1 offsets of the texts in them."""
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words between ``gaps``, white space by default, and the n + 1 offsets of the texts in them."""
    solid = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1])) if len(data) else solid
    after = np.concatenate((solid[1:], [False])) if len(data) else solid
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans are in order and don't overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = ends - starts
    first = np.cumsum(size) - size
    place = np.arange(int(size.sum())) - np.repeat(first, size)
    powers = np.multiply.accumulate(np.full(int(size.max()), _PRIME))
    terms = (data[place + np.repeat(starts, size)].astype(np.uint64) + np.uint64(1)) * powers[place]
    return mixed(np.add.reduceat(terms, first))


_FIRST_BYTES = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, read eight bytes at a time: faster than ``span_hashes`` for words.

    What a span has beyond its first 512 bytes is hashed at once.
    """
    eights = np.lib.stride_tricks.sliding_window_view(np.concatenate((data, np.zeros(8, np.uint8))), 8)
    out, at, left = np.zeros(len(starts), np.uint64), np.arange(len(starts)), ends - starts
    for _ in range(64):
        size = np.minimum(left, 8)
        part = eights[starts].view(np.uint64).reshape(-1) & _FIRST_BYTES[size]
        out[at] = mixed(out[at] + size.astype(np.uint64) + part * _PRIME)
        more = left > 8
        at, starts, left = at[more], starts[more] + 8, left[more] - 8
    if len(at):
        rest = [xxhash.xxh64_intdigest(data[i : i + n]) for i, n in zip(starts.tolist(), left.tolist())]
        out[at] = mixed(out[at] + np.array(rest, np.uint64))
    return out


def bit_sums(hashes: np.ndarray, first: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """For each group of 64-bit hashes, the summed weight of those with bit 0, 1, ... 63 set.

    ``first`` holds the n + 1 offsets of the groups; weights are whole numbers from 1 to 15.
    Four bits are added at a time, each in 16 bits of its own.
    """
    size = np.diff(first)
    runs = -(-size // _RUN)
    owner = np.repeat(np.arange(len(size)), runs)
    out = np.zeros((len(size), 64), np.int64)
    if not len(owner):
        return out
    starts = first[owner] + _RUN * (np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs))
    lanes = np.empty((len(starts), 16), np.uint64)
    for j in range(16):
        part = (hashes >> np.uint64(j)) & _LANES
        if weights is not None:
            part *= weights
        lanes[:, j] = np.add.reduceat(part, starts)
    sums = lanes.view(np.uint16).reshape(-1, 16, 4).transpose(0, 2, 1).reshape(-1, 64)
    np.add.at(out, owner, sums.astype(np.int64))
    return out


def packed_bits(bits: np.ndarray) -> np.ndarray:
    """Rows of 64 booleans, bit 0 first, as signed 64-bit integers."""
    return np.packbits(bits, axis=1, bitorder="little").view(np.int64).reshape(-1)
