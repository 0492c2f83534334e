"""Conversations as training sequences that share common beginnings.

Conversations that begin with the same turns form a tree. Sorted by their
turns, they visit the tree depth first, and each adds only the turns that it
does not share with the one before. A sequence holds every shared turn once;
position ids and attention intervals make each branch read as if it stood
alone.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Strings that steer a model or the parser. Inside texts they are escaped.
CONTROLS = ["<|turn|>", "<|text|>", "<|end|>", "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]"]
TURN, TEXT, END = CONTROLS[:3]
ESCAPE = "\\"
_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_TURN = re.compile(rf"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)
LEARNED_ROLE = "assistant"
SEQUENCE = "ids array<int>, positions array<int>, loss array<boolean>"
NODES = "nodes array<struct<start: int, end: int, ancestors: array<struct<start: int, end: int>>>>"
BRANCHES = "conversations array<struct<conv_id: long, node: int>>"


def escape(text: str) -> str:
    """The text with a backslash inside every control string; ``unescape`` undoes it."""
    return _PLAIN.sub(lambda m: m[0] + ESCAPE, text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0], text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """A byte-level tokenizer that reads special strings in texts as plain text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _merged(intervals: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Adjoining intervals as one."""
    out: list[tuple[int, int]] = []
    for start, end in intervals:
        if out and out[-1][1] == start:
            out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
    return out


class TreeSequence:
    """One training sequence, filled with conversations in sorted order."""

    def __init__(self) -> None:
        self.ids: list[np.ndarray] = []
        self.positions: list[np.ndarray] = []
        self.loss: list[np.ndarray] = []
        self.nodes: list[tuple] = []
        self.conversations: list[tuple[int, int]] = []
        self.path: list[tuple[tuple, int, int, int]] = []  # turn, node, start, end
        self.length = 0

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many first turns the latest conversation has in common."""
        common = 0
        while common < min(len(turns), len(self.path)) and self.path[common][0] == turns[common]:
            common += 1
        return common

    def add(self, conv_id: int, turns: list[tuple[str, str]], encoded: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Append the turns that are new; ``encoded`` has ids and loss mask of those."""
        del self.path[len(turns) - len(encoded) :]
        depth = sum(end - start for _, _, start, end in self.path)
        for turn, (ids, loss) in zip(turns[len(self.path) :], encoded):
            start, end = self.length, self.length + len(ids)
            self.nodes.append((start, end, _merged([(a, b) for _, _, a, b in self.path])))
            self.path.append((turn, len(self.nodes) - 1, start, end))
            self.ids.append(ids)
            self.loss.append(loss)
            self.positions.append(np.arange(depth, depth + len(ids), dtype=np.int32))
            depth += len(ids)
            self.length = end
        self.conversations.append((conv_id, self.path[-1][1]))

    def row(self) -> tuple:
        arrays = (np.concatenate(x) for x in (self.ids, self.positions, self.loss))
        return (*arrays, self.nodes, self.conversations)


def format_chats(conversations: DataFrame, tokenizer_path: str, sequence_tokens: int = 8192) -> DataFrame:
    """Training sequences of all conversations.

    Per sequence: ``ids``; ``positions``, each token's place in its own
    conversation; ``loss``, true on the text of assistant turns; ``nodes``,
    the turns with their interval and the intervals of the ancestors that
    they attend to besides themselves; ``conversations``, each with its last
    node. A sequence is closed before it would exceed ``sequence_tokens``; a
    longer conversation has one of its own.

    Rows of a ``conv_id`` are its turns in the order of ``turn``, ``role`` and
    ``text``, repeated rows included. Null roles and texts are empty. Other
    columns are ignored.
    """
    blank = F.lit("")
    turn = F.struct("turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    chats = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    chats = chats.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_path)
        sequence = TreeSequence()

        def encode(turns: list[tuple[str, str]]) -> list[tuple[np.ndarray, np.ndarray]]:
            texts = [part for role, text in turns for part in (TURN + escape(role) + TEXT, escape(text), END)]
            ids = [np.array(e.ids, np.int32) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
            out = []
            for (role, _), head, body, tail in zip(turns, ids[::3], ids[1::3], ids[2::3]):
                loss = np.zeros(len(head) + len(body) + len(tail), bool)
                loss[len(head) : len(head) + len(body)] = role == LEARNED_ROLE
                out.append((np.concatenate([head, body, tail]), loss))
            return out

        columns = ["ids", "positions", "loss", "nodes", "conversations"]
        for frame in frames:
            rows = []
            for conv_id, turns in zip(frame["conv_id"], frame["turns"]):
                turns = [(t["role"], t["text"]) for t in turns]
                common = sequence.shared(turns)
                new = encode(turns[common:])
                if sequence.length and sequence.length + sum(len(ids) for ids, _ in new) > sequence_tokens:
                    rows.append(sequence.row())
                    sequence, new = TreeSequence(), encode(turns[:common]) + new
                sequence.add(None if pd.isna(conv_id) else int(conv_id), turns, new)
            yield pd.DataFrame(rows, columns=columns)
        if sequence.length:
            yield pd.DataFrame([sequence.row()], columns=columns)

    ordered = chats.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("conv_id", "turns")
    return ordered.mapInPandas(run, f"{SEQUENCE}, {NODES}, {BRANCHES}")


def read_chats(sequences: DataFrame, tokenizer_path: str) -> DataFrame:
    """Each conversation read back from ``format_chats``' sequences.

    ``turns`` are roles and texts as parsed from the formatted text, ``loss``
    the text under the loss mask, unescaped, and ``formatted_chars`` the
    length of the formatted text. A token reads what its node's ancestor
    intervals and its own node hold, as attention would.
    """

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_path)
        for frame in frames:
            rows = []
            for ids, loss, nodes, conversations in zip(frame["ids"], frame["loss"], frame["nodes"], frame["conversations"]):
                for chat in conversations:
                    node = nodes[chat["node"]]
                    seen = [(a["start"], a["end"]) for a in node["ancestors"]] + [(node["start"], node["end"])]
                    own = np.concatenate([ids[a:b] for a, b in seen])
                    mask = np.concatenate([loss[a:b] for a, b in seen])
                    text = tokenizer.decode(own.tolist(), skip_special_tokens=False)
                    edges = np.flatnonzero(np.diff(np.r_[False, mask, False]))
                    learned = [unescape(tokenizer.decode(own[a:b].tolist(), skip_special_tokens=False)) for a, b in zip(edges[::2], edges[1::2])]
                    rows.append((chat["conv_id"], parse_turns(text), "".join(learned), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "turns", "loss", "formatted_chars"])

    columns = "conv_id long, turns array<struct<role: string, text: string>>, loss string, formatted_chars long"
    return sequences.select("ids", "loss", "nodes", "conversations").mapInPandas(run, columns)
