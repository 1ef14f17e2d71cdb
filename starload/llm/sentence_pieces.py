"""SentencePiece models on the tokenizers library: encoding, decoding and a parity check."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer, decoders, models, normalizers

from starload.llm.text_arrays import text_slices

MARK = "▁"  # stands for a blank inside pieces
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)  # piece types of the model format
UNIGRAM, BPE = 1, 2  # model types of the model format
PART = 1 << 16  # characters after which a long text may be cut

_BETWEEN_WORDS = re.compile("(?<=[!-~]) (?=[!-~])")


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of the fields of a protobuf message; fixed-width values stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield key >> 3, data[at : at + size]
        at += size


class PieceModel:
    """What a SentencePiece model file says: pieces, model type and normaliser."""

    def __init__(self, data: bytes):
        self.pieces: list[tuple[str, float, int]] = []
        trainer: dict[int, int | bytes] = {}
        normaliser: dict[int, int | bytes] = {}
        for number, value in fields(data):
            if number == 1:
                piece = dict(fields(value))
                score = float(np.frombuffer(piece.get(2, b"\0\0\0\0"), "<f4")[0])
                self.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(fields(value))
            elif number == 3:
                normaliser = dict(fields(value))
        self.kind = trainer.get(3, UNIGRAM)
        self.byte_fallback = bool(trainer.get(35, 0))
        self.charsmap = normaliser.get(2, b"")
        self.dummy_prefix = bool(normaliser.get(3, 1))
        self.squeeze_blanks = bool(normaliser.get(4, 1))
        self.unknown = next(i for i, (_, _, kind) in enumerate(self.pieces) if kind == UNKNOWN)

    def merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces that make up a piece, in the order in which they are merged: best score first."""
        score = {p: s for p, s, kind in self.pieces if kind in (NORMAL, USER_DEFINED)}
        found = []
        for piece, s in score.items():
            parts = [(piece[:k], piece[k:]) for k in range(1, len(piece))]
            found += [(-s, k, pair) for k, pair in enumerate(parts) if pair[0] in score and pair[1] in score]
        return [pair for _, _, pair in sorted(found, key=lambda x: x[:2])]

    def tokenizer(self) -> Tokenizer:
        """The same model as a tokenizer of the tokenizers library."""
        name = self.pieces[self.unknown][0]
        if self.kind == BPE:
            vocabulary = {p: i for i, (p, _, _) in enumerate(self.pieces)}
            model = models.BPE(vocabulary, self.merges(), unk_token=name, fuse_unk=True, byte_fallback=self.byte_fallback)
        else:
            model = models.Unigram([(p, s) for p, s, _ in self.pieces], self.unknown, self.byte_fallback)
        out = Tokenizer(model)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        steps += [normalizers.Strip(), normalizers.Replace(_regex(" {2,}"), " ")] * self.squeeze_blanks
        steps += [normalizers.Prepend(MARK)] * self.dummy_prefix + [normalizers.Replace(" ", MARK)]
        out.normalizer = normalizers.Sequence(steps)
        out.decoder = decoders.Sequence(
            [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()] + [decoders.Strip(" ", 1, 0)] * self.dummy_prefix
        )
        out.add_special_tokens([AddedToken(p, normalized=False) for p, _, kind in self.pieces if kind == CONTROL])
        out.encode_special_tokens = True
        return out


def _regex(pattern: str):
    from tokenizers import Regex

    return Regex(pattern)


class PieceTokenizer:
    """Encodes whole texts in multithreaded batches, and decodes them.

    Where no piece of the model runs into the next word, long texts are cut between words, so that their parts
    are encoded side by side and in bounded memory. A later part loses the blank before it:
    the mark that the model puts before a text stands for it.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = PieceModel(file.read())
        self.tokenizer = self.model.tokenizer()
        self.reference = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [p for p, _, kind in self.model.pieces if kind in (NORMAL, USER_DEFINED)]
        self.by_part = self.model.dummy_prefix and not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces)
        self._bytes = [self._spelled(p, kind) for p, _, kind in self.model.pieces]
        self._ends = np.cumsum([0, *map(len, self._bytes)])
        self._all = np.frombuffer(b"".join(self._bytes), np.uint8)

    @staticmethod
    def _spelled(piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[3:5], 16)])
        return b"" if kind == CONTROL else " ⁇ ".encode() if kind == UNKNOWN else piece.replace(MARK, " ").encode()

    def parts(self, text: str) -> list[str]:
        """The text in parts of little over ``PART`` characters that are encoded as the whole would be."""
        if not self.by_part or len(text) <= PART:
            return [text]
        out, start = [], 0
        while cut := _BETWEEN_WORDS.search(text, start + PART):
            out.append(text[start : cut.start()])
            start = cut.end()
        return [*out, text[start:]]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the n + 1 offsets of the texts in them."""
        parts = [self.parts(t) for t in texts]
        found = self.tokenizer.encode_batch_fast([p for ps in parts for p in ps], add_special_tokens=False)
        ids = [np.array(e.ids, np.uint32) for e in found]
        ends = np.cumsum([0, *map(len, ids)])
        return np.concatenate(ids or [np.zeros(0, np.uint32)]), ends[np.cumsum([0, *map(len, parts)])]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts that slices of ``ids`` stand for."""
        size = np.diff(self._ends)[ids]
        ends = np.cumsum(size)
        data = self._all[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._ends[ids] - ends + size, size)].tobytes()
        at = np.concatenate(([0], ends))[offsets].tolist()
        skip = int(self.model.dummy_prefix)
        return [data[a + skip * (b > a) : b].decode(errors="replace") for a, b in zip(at, at[1:])]


@cache
def piece_tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer for each process and model file."""
    return PieceTokenizer(path)


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``ids``, ``n_tokens``, ``round_trip`` and ``parity``.

    ``round_trip`` says whether the ids decode to the text again, ``parity``
    whether the SentencePiece library gives the same ids. NULL and empty texts
    have no ids. ``model`` is the path of a SentencePiece model, by default the
    one in the folder that TOKENIZER_DIR names.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(path)
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            ids, offsets = tokenizer.encode(texts)
            same = [a == b for a, b in zip(tokenizer.decode(ids, offsets), texts)]
            wanted = tokenizer.reference.encode(texts, num_threads=2)
            parity = [ids[a:b].tolist() == want for a, b, want in zip(offsets, offsets[1:], wanted)]
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
            columns = [batch.column("doc_id"), lists, pa.array(np.diff(offsets)), pa.array(same, pa.bool_()), pa.array(parity, pa.bool_())]
            yield pa.record_batch(columns, ["doc_id", "ids", "n_tokens", "round_trip", "parity"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, n_tokens long, round_trip boolean, parity boolean")


def decode_documents(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``ids``; NULL ids give an empty text."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(path)
        for batch in batches:
            lists = [x or [] for x in batch.column("ids").to_pylist()]
            flat = np.array([i for x in lists for i in x], np.int64)
            texts = tokenizer.decode(flat, np.cumsum([0, *map(len, lists)]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")
