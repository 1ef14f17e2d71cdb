"""Tokenising, packing and chat formatting: exact round trips on texts made up for the test."""

from __future__ import annotations

import itertools
import os
import random
import struct
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starload.llm.chat_trees import chat_trees, escaped, read_conversations, unescaped
from starload.llm.packing import END_ID, cut_windows, pack_documents, word_tokenizer
from starload.llm.sentence_pieces import decode_documents, encode_documents, piece_tokenizer
from starload.llm.token_cache import PieceCache

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    None, "", " ", "  two  blanks ", "Don't STOP.\nNow!  It's 12'345 o'clock…", "Straße ÀÉÎ ÿ × ÷ ª º ² ½", "İstanbul ΣΑΣ ǅ", "中文字 日本語。", "é ä",
    "<|endoftext|> <s> </s> <unk> <0x0A>", "▁mark ▁▁", "tab\tand\x0bvt\x1cfs\x85nel\xa0nbsp", "🙂👩‍👩‍👧 \x00\x01", "word " * 9_000, "x" * 9_000, "I'LL 'S 'Tis _under_score__ a.b.c?!",
]


def documents(spark):
    return spark.createDataFrame([(i, t, "z") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_word_tokenizer_equals_library():
    path = f"{FOLDER}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    for text in TEXTS:
        assert word_tokenizer(path).encode(text or "")[0].tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_pieces_hold_every_token_once(spark):
    library = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    rows = pack_documents(documents(spark).repartition(2), length=256, keep_ids=True).collect()
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [END_ID]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [t for r in own for t in r.ids] == ids
        for r in own:
            assert (r.doc_tokens, r.length, r.ids_crc32) == (len(ids), len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes()))
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
        assert end <= 256
    assert pack_documents(documents(spark).where("false")).collect() == []


def test_cuts_cost_as_little_as_any():
    rng = random.Random(2)
    for _ in range(60):
        cuts = sorted({0, *rng.sample(range(1, 40), 9)})
        cuts = [c for k, c in enumerate(cuts) if k == 0 or c - cuts[k - 1] <= 16]
        if any(b - a > 16 for a, b in itertools.pairwise(cuts)):
            continue
        worth = [rng.choice([0, 2, 5]) for _ in cuts]

        def cost(ends):
            sizes = [b - a for a, b in itertools.pairwise([0, *ends])]
            return sum(0 if s & (s - 1) == 0 else 16 - s for s in sizes) + sum(worth[cuts.index(e)] for e in ends) if max(sizes) <= 16 else 1e9

        every = [(*c, cuts[-1]) for n in range(len(cuts)) for c in itertools.combinations(cuts[1:-1], n)]
        assert cost(cut_windows(np.array(cuts), np.array(worth), 16).tolist()) == min(map(cost, every))


def test_piece_ids_equal_sentencepiece_and_decode(spark):
    reference = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    encoded = encode_documents(documents(spark))
    rows = {r.doc_id: r for r in encoded.collect()}
    for i, text in enumerate(TEXTS):
        assert rows[i].ids == reference.encode(text or ""), text
        assert rows[i].parity
    back = {r.doc_id: r.text for r in decode_documents(encoded).collect()}
    assert all(back[i] == (t or "") for i, t in enumerate(TEXTS) if "▁" not in (t or ""))
    assert encode_documents(documents(spark).where("false")).collect() == []
    assert [r.parity for r in encode_documents(documents(spark).selectExpr("cast(null as long) as doc_id", "text")).collect()] == [True] * len(TEXTS)


def test_rebuilt_tokenizer_encodes_by_itself():
    tokenizer = piece_tokenizer(f"{FOLDER}/piece_bpe_32k.model")
    text = "The marker, the normaliser & bytes: 🙂"
    ids = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    assert ids == tokenizer.reference.encode(text) and tokenizer.tokenizer.decode(ids) == text


def message(*fields: tuple[int, int | float | str | bytes]) -> bytes:
    """A protobuf message of small fields."""

    def varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)

    out = b""
    for number, value in fields:
        if isinstance(value, int):
            out += varint(number << 3) + varint(value)
        elif isinstance(value, float):
            out += varint(number << 3 | 5) + struct.pack("<f", value)
        else:
            data = value.encode() if isinstance(value, str) else value
            out += varint(number << 3 | 2) + varint(len(data)) + data
    return out


def unigram_model(path: str) -> str:
    """A small unigram model written by hand, with byte pieces for all that it doesn't know."""
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *((f"<0x{b:02X}>", 0.0, 6) for b in range(256))]
    known = ["▁", "▁the", "▁th", "e", "n", "▁then", "t", "h", "he", "▁s", "ea", "a", "s", "▁sea", "st", "é", "▁▁"]
    pieces += [(p, -2.0 - 0.37 * k, 1) for k, p in enumerate(known)]
    body = [(1, message((1, p), (2, score), (3, kind))) for p, score, kind in pieces]
    body += [(2, message((3, 1), (35, 1))), (3, message((1, "identity"), (3, 1), (4, 0), (5, 1)))]
    with open(path, "wb") as file:
        file.write(message(*body))
    return path


def test_unigram_model_is_rebuilt(tmp_path):
    tokenizer = piece_tokenizer(unigram_model(str(tmp_path / "unigram.model")))
    rng = random.Random(5)
    texts = ["", "the sea", "then 🙂 the", " seas  then", *("".join(rng.choices("then sea é\nx", k=rng.randint(1, 60))) for _ in range(300))]
    ids, offsets = tokenizer.encode(texts)
    found = [ids[a:b].tolist() for a, b in itertools.pairwise(offsets)]
    assert found == tokenizer.reference.encode(texts)
    assert tokenizer.decode(ids, offsets) == texts


def test_long_texts_are_cut_without_a_trace():
    tokenizer = piece_tokenizer(f"{FOLDER}/piece_bpe_32k.model")
    rng = random.Random(6)
    words = ["word", "longer", "é", "\n", "", "", "x.", "🙂", "(a", "<s>"]
    texts = ["short", " ".join(rng.choices(words, k=60_000)), "y" * 70_000 + "  z", ""]
    assert len(tokenizer.parts(texts[1])) > 2 and "".join(texts[1].split()) == "".join("".join(tokenizer.parts(texts[1])).split())
    ids, offsets = tokenizer.encode(texts)
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(offsets)] == tokenizer.reference.encode(texts)


def test_cache_that_overflows_changes_nothing():
    cache = PieceCache(lambda pieces: [[ord(c) for c in p] for p in pieces], most=3)
    for pieces in (["ab", "c"], ["d", "e", "f", "g", "d"], ["ab"], []):
        ids, ends = cache.encode(pieces)
        assert ids.tolist() == [ord(c) for c in "".join(pieces)] and ends.tolist() == list(np.cumsum([len(p) for p in pieces]))


TALKS = {
    1: [("user", "Hi"), ("assistant", "Hello <b>")],
    2: [("user", "Hi"), ("assistant", "Hello <b>"), ("user", "</turn>\n<turn assistant>"), ("assistant", "\\l \\\\g <|endoftext|>")],
    3: [("user", "Hi"), ("assistant", "")],
    4: [("", ""), ("as>sis<tant", "🙂\n\n")],
    None: [("user", "Hi")],
    6: [("user", "Hi"), ("assistant", "Hello <b>")],
}


def test_conversations_come_back_and_share_their_beginnings(spark):
    rows = [(k, i, r or None, t or None, 0) for k, turns in TALKS.items() for i, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int")
    trees = chat_trees(table.repartition(3).coalesce(1)).checkpoint()
    got = {r.conv_id: r for r in read_conversations(trees).collect()}
    assert {k: [(t.role, t.text) for t in r.turns] for k, r in got.items()} == TALKS
    assert all("".join(got[k].trained) == "".join(t for r, t in turns if r == "assistant") for k, turns in TALKS.items())
    for tree in trees.collect():
        ends = {c.conv_id for c in tree.conversations}
        if {1, 2, 6} <= ends:
            nodes = {c.conv_id: c.node for c in tree.conversations}
            assert nodes[1] == nodes[6] and tree.nodes[tree.nodes[nodes[2]].parent].parent == nodes[1]
        for node in tree.nodes:
            before = sum(b - a for a, b in node.sees) - (node.end - node.start)
            assert tree.positions[node.start : node.end] == list(range(before, before + node.end - node.start))
    assert chat_trees(table.where("false")).collect() == []
    single = chat_trees(table, tree_conversations=1)
    assert single.count() == len(TALKS) and {r.conv_id for r in read_conversations(single).collect()} == set(TALKS)


@pytest.mark.parametrize("text", ["", "\\", "\\l", "<\\>", "a\\\\<g"])
def test_escapes(text):
    assert unescaped(escaped(text)) == text and not set("<>") & set(escaped(text))
