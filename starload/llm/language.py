"""Language identification: each text is a mixture of languages, inferred from letter n-grams."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.samples import bounded_sample
from starload.llm.text_arrays import SPACES, text_bytes, text_slices

GRAM_BITS = 15  # n-grams are told apart by so many bits of a hash
TRAINING_ROWS = 20_000  # labelled documents that the n-gram counts are taken from
PIECE = 64  # bytes of text that are taken to be of one language
UNKNOWN = "und"

_LETTER = np.ones(256, bool)
_LETTER[:128] = [chr(c).isalpha() for c in range(128)]


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """Known languages and the log-probability of each n-gram in each of them (n-grams by languages)."""

    languages: list[str]
    grams: np.ndarray


def letter_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed three-byte n-grams of lower-cased letters at every byte, and the texts' n + 1 offsets.

    Everything that isn't a letter counts as a blank; n-grams around a blank are -1.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts))
    letters = np.where(_LETTER[data], data, 32).astype(np.uint32)
    around = np.concatenate(([32], letters, [32])).astype(np.uint32)
    around_next = around[2:]
    grams = ((around[:-2] << np.uint32(16) | letters << np.uint32(8) | around_next) * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
    return np.where(SPACES[letters.astype(np.uint8)], -1, grams.astype(np.int32)), offsets


def learn_languages(docs: DataFrame, most_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit n-gram probabilities on documents with a ``text`` and a ``lang``.

    Counts come from a sample of about ``most_rows`` of them and are added up by
    Spark; the driver gets one number per language and n-gram.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in text_slices(batches):
            grams, offsets = letter_grams(batch.column("text"))
            langs = np.array(batch.column("lang").to_pylist(), object)
            owner = np.repeat(np.arange(len(langs)), np.diff(offsets))
            for lang in set(langs):
                own = grams[(langs == lang)[owner] & (grams >= 0)]
                total[lang] = total.get(lang, 0) + np.bincount(own, minlength=1 << GRAM_BITS)
        for lang, n in total.items():
            seen = np.flatnonzero(n)
            yield pa.record_batch([pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(n[seen])], ["lang", "gram", "n"])

    labelled = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sample = bounded_sample(labelled, "doc_id", most_rows).select("text", "lang")
    rows = sample.mapInArrow(counts, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(rows.column("lang").to_pylist()))
    table = np.full((1 << GRAM_BITS, max(len(languages), 1)), 0.5)
    at = np.searchsorted(np.array(languages), np.array(rows.column("lang").to_pylist())) if languages else []
    table[rows.column("gram").to_numpy(), at] += rows.column("n").to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(0)).astype(np.float32))


def language_shares(pieces: np.ndarray, first: np.ndarray, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of each text's language proportions, and the log-likelihood reached.

    ``pieces`` holds likelihoods (pieces by languages), ``first`` the start of
    each text's pieces, ``allowed`` the languages that each text may use.
    """
    size = np.diff(np.append(first, len(pieces)))
    owner = np.repeat(np.arange(len(first)), size)
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(rounds):
        joint = pieces * shares[owner]
        joint /= joint.sum(1, keepdims=True) + 1e-300
        shares = np.add.reduceat(joint, first) / size[:, None]
    return shares, np.add.reduceat(np.log((pieces * shares[owner]).sum(1) + 1e-300), first)


def mixtures(model: LanguageModel, texts: pa.Array, penalty: float = 4.0, rounds: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: the chosen languages' proportions, the certainty of the main one, and how well they fit.

    Likelihoods are gathered over pieces of text. Languages are ranked by their
    proportion in a mixture of all; of the sets of the first 1, 2, ... of them
    the one with the highest log-likelihood less ``penalty`` for each language
    is chosen. Sets grow for as long as that is better for some text. The certainty is the mean posterior of the main language over the pieces.
    The fit is the log-likelihood per n-gram above that of a background in which all
    n-grams are equally likely; texts without a letter have -inf.
    """
    grams, offsets = letter_grams(texts)
    count, kinds = len(offsets) - 1, len(model.languages)
    shares, certain, fits = np.zeros((count, kinds)), np.zeros(count), np.full(count, -np.inf)
    found = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
    size = np.diff(offsets)
    used = np.flatnonzero(found & (size > 0))
    if not len(used) or not kinds:
        return shares, certain, fits
    pieces = np.where(size > 0, -(-size // PIECE), 0)
    owner = np.repeat(np.arange(count), pieces)
    starts = offsets[owner] + PIECE * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    table = np.vstack((model.grams, np.zeros((1, kinds), np.float32)))  # the last row is for -1
    logs = np.add.reduceat(table[grams], starts, axis=0).astype(float) / 2  # neighbouring n-grams share letters
    keep = (found & (size > 0))[owner]
    logs, owner = logs[keep], owner[keep]
    top = logs.max(1, keepdims=True)
    likely = np.exp(logs - top)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    every, _ = language_shares(likely, first, np.ones((len(used), kinds)), rounds)
    rank = np.argsort(np.argsort(-every, axis=1, kind="stable"), axis=1)
    best = np.full(len(used), -np.inf)
    chosen, reached = np.zeros((len(used), kinds)), np.zeros(len(used))
    for k in range(1, kinds + 1):
        own, fit = language_shares(likely, first, (rank < k).astype(float), rounds if k > 1 else 1)
        better = fit - penalty * k > best
        if not better.any():
            break
        best[better], chosen[better], reached[better] = (fit - penalty * k)[better], own[better], fit[better]
    shares[used] = chosen
    posterior = likely / likely.sum(1, keepdims=True)
    main = chosen.argmax(1)
    size = np.diff(np.append(first, len(owner)))
    certain[used] = np.add.reduceat(posterior[np.arange(len(owner)), np.repeat(main, size)], first) / size
    seen = np.concatenate(([0], np.cumsum(grams >= 0)))[offsets]
    fits[used] = 2 * (np.add.reduceat(top[:, 0], first) + reached) / np.diff(seen)[used] + GRAM_BITS * np.log(2)
    return shares, certain, fits


def identify_languages(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``lang_pred``, ``score``, ``languages`` (language to proportion) and ``fit`` of every whole text, beside the columns to ``keep``.

    ``lang_pred`` is the language with the largest proportion, ``score`` (0 to 1)
    the certainty that the text's pieces are in it and in no other known language.
    ``fit`` is above 0 if the known languages explain the text better than n-grams
    at random would; texts in other languages are below. NULL texts, texts without a
    letter and, if the model knows no language, all texts are ``und`` with score 0.
    """
    kind = pa.map_(pa.string(), pa.float64())

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, nulls=True):
            shares, certain, fits = mixtures(model, pc.fill_null(batch.column("text"), ""))
            known = shares.sum(1) > 0
            main = [model.languages[k] if ok else UNKNOWN for ok, k in zip(known, shares.argmax(1) if shares.size else known)]
            sets = [[(model.languages[k], float(row[k])) for k in np.flatnonzero(row > 0)] for row in shares]
            new = [pa.array(main, pa.string()), pa.array(certain), pa.array(sets, kind), pa.array(fits)]
            yield pa.record_batch([*(batch.column(c) for c in keep), *new], [*keep, "lang_pred", "score", "languages", "fit"])

    rows = docs.select(*dict.fromkeys((*keep, "text")))
    new = {"lang_pred": F.lit(""), "score": F.lit(0.0), "languages": F.create_map(F.lit(""), F.lit(0.0)), "fit": F.lit(0.0)}
    return rows.mapInArrow(identify, rows.select(*keep, *(c.alias(n) for n, c in new.items())).schema)


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a row falls in a fold, by the CRC32 of its key as text; rows without a key fall in none."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))
