"""Token ids of whole texts, put together from those of their pieces."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


class PieceCache:
    """Encodes texts given as lists of pieces that no token crosses.

    Natural text repeats its pieces, so most are looked up and not encoded
    again. The cache starts anew when it holds ``most`` pieces; that bounds
    memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], most: int = 600_000):
        self._encode, self._most = encode, most
        self._clear()

    def _clear(self) -> None:
        self._code: dict[str, int] = {}
        self._ids = np.empty(1 << 16, np.uint32)
        self._ends = np.zeros(1 << 12, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        ids = self._encode(pieces)
        known, end = len(self._code), int(self._ends[len(self._code)])
        ends = end + np.cumsum([len(x) for x in ids])
        while len(self._ids) < ends[-1]:
            self._ids = np.concatenate((self._ids, np.empty_like(self._ids)))
        while len(self._ends) <= known + len(pieces):
            self._ends = np.concatenate((self._ends, np.zeros_like(self._ends)))
        self._ids[end : ends[-1]] = [i for x in ids for i in x]
        self._ends[known + 1 : known + 1 + len(pieces)] = ends
        self._code.update(zip(pieces, range(known, known + len(pieces))))

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and the end of each piece's ids among them."""
        new = set(pieces).difference(self._code)
        if new:
            if len(self._code) + len(new) > self._most:
                self._clear()
                new = set(pieces)
            self._learn(sorted(new))
        codes = np.fromiter(map(self._code.__getitem__, pieces), np.int64, len(pieces))
        start = self._ends[codes]
        size = self._ends[codes + 1] - start
        ends = np.cumsum(size)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)
        return self._ids[at], ends
