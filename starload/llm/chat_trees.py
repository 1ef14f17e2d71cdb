"""Chat formatting: conversations that begin alike share one copy of their first turns."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starload.llm.token_cache import PieceCache

SORTED_TURNS = 8  # turns whose hashes say in which task a conversation is formatted

_ESCAPES = {"\\": "\\\\", "<": "\\l", ">": "\\g"}
_MEANINGS = {e: c for c, e in _ESCAPES.items()}
_CHUNKS = re.compile(r"\s+(?!\S)| ?\S+|\s")  # the tokenizer's own pattern never crosses the ends of these
_TURN = re.compile(r"<turn ([^<>]*)>([^<>]*)</turn>\n")

NODE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("parent", pa.int32()), ("sees", pa.list_(pa.list_(pa.int32())))])
LEAF = pa.struct([("conv_id", pa.int64()), ("node", pa.int32())])


def escaped(text: str) -> str:
    """The text without angle brackets, which only the template's marks have."""
    return re.sub(r"[\\<>]", lambda m: _ESCAPES[m[0]], text)


def unescaped(text: str) -> str:
    """The text that was escaped."""
    return re.sub(r"\\[\\lg]", lambda m: _MEANINGS[m[0]], text)


class _Tokens:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self._cache = PieceCache(lambda pieces: [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        chunks = [_CHUNKS.findall(t) for t in texts]
        ids, ends = self._cache.encode([c for cs in chunks for c in cs])
        at = np.concatenate(([0], ends))[np.cumsum([0, *map(len, chunks)])]
        return [ids[a:b] for a, b in zip(at[:-1], at[1:])]


@cache
def _tokens(path: str) -> _Tokens:
    return _Tokens(path)


def _path(tokenizer: str | None) -> str:
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Tree:
    """One prefix tree, its turns' tokens in depth-first order."""

    def __init__(self) -> None:
        self.ids: list[np.ndarray] = []
        self.positions: list[np.ndarray] = []
        self.loss: list[np.ndarray] = []
        self.nodes: list[dict] = []
        self.leaves: list[dict] = []
        self.path: list[tuple[tuple, int, int]] = []  # turn, node and next position of the last conversation
        self.size = 0

    def add(self, conv_id: int | None, turns: list[tuple[str, str]], encode) -> None:
        """Append the turns that the conversation before this one didn't have."""
        shared = 0
        while shared < min(len(self.path), len(turns)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        marks = [p for role, text in turns[shared:] for p in (f"<turn {escaped(role)}>", escaped(text), "</turn>\n")]
        parts = encode(marks)
        for k, turn in enumerate(turns[shared:]):
            own = parts[3 * k : 3 * k + 3]
            _, parent, position = self.path[-1] if self.path else (None, -1, 0)
            count = sum(map(len, own))
            sees = [list(x) for x in self.nodes[parent]["sees"]] if parent >= 0 else []
            if sees and sees[-1][1] == self.size:
                sees[-1][1] += count
            else:
                sees.append([self.size, self.size + count])
            self.nodes.append({"start": self.size, "end": self.size + count, "parent": parent, "sees": sees})
            self.ids += own
            self.positions.append(np.arange(position, position + count, dtype=np.int32))
            self.loss += [np.full(len(p), turn[0] == "assistant" and i == 1) for i, p in enumerate(own)]
            self.size += count
            self.path.append((turn, len(self.nodes) - 1, position + count))
        self.leaves.append({"conv_id": conv_id, "node": self.path[-1][1]})

    def row(self) -> list:
        return [np.concatenate(x) for x in (self.ids, self.positions, self.loss)] + [self.nodes, self.leaves]


def chat_trees(conversations: DataFrame, tokenizer: str | None = None, tree_tokens: int = 16_384, tree_conversations: int = 1_024) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) for training, shared beginnings once.

    Conversations are sorted over all tasks by the hashes of their first turns, so that those that
    begin alike stand together; each task merges them into prefix trees. A tree takes no further
    conversation once it holds ``tree_tokens`` tokens or ``tree_conversations`` conversations, so a
    very common beginning is stored once in each tree that has it, not once in all. Each row is a tree: ``ids`` and, for each token, ``positions``
    (its place in its own conversation) and ``loss`` (whether it belongs to an
    assistant's text); ``nodes``, one for each turn, with the intervals of tokens
    that it ``sees`` (its ancestors and itself, each token only what is before it);
    and ``conversations`` with the node that each ends in.

    Turns are ordered by turn, role and text, NULLs first; a NULL role or text
    is empty and repeated rows are repeated turns. Rows without a ``conv_id`` form
    one conversation. A conversation must fit in a task's memory, but any number of
    them may be equal. ``tokenizer`` is the path of a byte-level BPE file, by
    default the one in the folder that TOKENIZER_DIR names.
    """
    path = _path(tokenizer)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    ranges = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = whole.withColumn("begins", F.transform(F.slice("turns", 1, SORTED_TURNS), lambda t: F.xxhash64(t["role"], t["text"])))
    ordered = whole.repartitionByRange(ranges, "begins", "conv_id").sortWithinPartitions("begins", "turns", "conv_id").select("conv_id", "turns")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, tree = _tokens(path).encode, Tree()
        for batch in batches:
            for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
                if tree.size >= tree_tokens or len(tree.leaves) >= tree_conversations:
                    yield _tree_batch(tree)
                    tree = Tree()
                tree.add(conv_id, [(t["role"], t["text"]) for t in turns], encode)
        if tree.leaves:
            yield _tree_batch(tree)

    schema = (
        "ids array<int>, positions array<int>, loss array<boolean>, "
        "nodes array<struct<start:int,end:int,parent:int,sees:array<array<int>>>>, conversations array<struct<conv_id:long,node:int>>"
    )
    return ordered.mapInArrow(build, schema)


def _tree_batch(tree: Tree) -> pa.RecordBatch:
    ids, positions, loss, nodes, leaves = tree.row()
    columns = [pa.array([ids.astype(np.int32)], pa.list_(pa.int32())), pa.array([positions], pa.list_(pa.int32())), pa.array([loss], pa.list_(pa.bool_()))]
    columns += [pa.array([nodes], pa.list_(NODE)), pa.array([leaves], pa.list_(LEAF))]
    return pa.record_batch(columns, ["ids", "positions", "loss", "nodes", "conversations"])


def read_conversations(trees: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every conversation in its trees, decoded from the tokens that its last turn sees.

    Returns ``conv_id``, ``formatted`` (with the template's marks), ``turns``
    (``role`` and ``text`` as they were) and ``trained``, the texts under the loss mask.
    """
    path = _path(tokenizer)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(path).tokenizer
        for batch in batches:
            for row in range(batch.num_rows):
                ids, loss = (batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("ids", "loss"))
                nodes = batch.column("nodes")[row].as_py()
                starts = [n["start"] for n in nodes]
                turns = tokens.decode_batch([ids[n["start"] : n["end"]].tolist() for n in nodes], skip_special_tokens=False)
                masked = [ids[n["start"] : n["end"]][loss[n["start"] : n["end"]]].tolist() for n in nodes]
                learned = [unescaped(t) for t in tokens.decode_batch(masked, skip_special_tokens=False)]
                place = {s: k for k, s in enumerate(starts)}
                out = []
                for leaf in batch.column("conversations")[row].as_py():
                    own = []
                    for start, end in nodes[leaf["node"]]["sees"]:
                        while start < end:
                            own.append(place[start])
                            start = nodes[place[start]]["end"]
                    text = "".join(turns[k] for k in own)
                    said = [{"role": unescaped(r), "text": unescaped(t)} for r, t in _TURN.findall(text)]
                    out.append((leaf["conv_id"], text, said, [learned[k] for k in own if learned[k]]))
                columns = list(zip(*out))
                said = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
                kinds = [pa.int64(), pa.string(), said, pa.list_(pa.string())]
                for at in range(0, len(out), 64):
                    yield pa.record_batch([pa.array(c[at : at + 64], k) for c, k in zip(columns, kinds)], ["conv_id", "formatted", "turns", "trained"])

    return trees.mapInArrow(read, "conv_id long, formatted string, turns array<struct<role:string,text:string>>, trained array<string>")
