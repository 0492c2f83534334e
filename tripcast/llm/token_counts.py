"""Token counts that follow edits without encoding whole documents again.

A document's text is cut into leaves where no token can reach across: before
a space that follows a visible character. A segment tree over the leaves
keeps characters and tokens per subtree. An edit encodes only the leaves
that it touches and the characters beside it, and updates the sums above.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

LEAF_CHARACTERS = 512
LEAF_END = re.compile(r"(?<=\S)(?=[ \n])")
# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def load_encoding(path: str):
    """The byte-level BPE of a rank file."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class CountTree:
    """Characters and tokens per subtree; the root is at 1, the leaves fill the second half."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray) -> None:
        self.chars, self.tokens = chars, tokens
        self.size = len(chars) // 2

    @classmethod
    def of(cls, text: str, encoding) -> CountTree:
        """The tree of a whole text."""
        cuts = [0]
        while (end := LEAF_END.search(text, cuts[-1] + LEAF_CHARACTERS)) is not None:
            cuts.append(end.start())
        cuts.append(len(text))
        size = 1 << (len(cuts) - 2).bit_length()
        tree = cls(np.zeros(2 * size, np.int64), np.zeros(2 * size, np.int64))
        for leaf, (a, b) in enumerate(zip(cuts, cuts[1:]), size):
            tree.chars[leaf], tree.tokens[leaf] = b - a, len(encoding.encode_ordinary(text[a:b]))
        for node in range(size - 1, 0, -1):
            tree._add_up(node)
        return tree

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _leaf(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if position >= start + self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def edit(self, text: str, start: int, end: int, replacement: str, encoding) -> tuple[str, int]:
        """Put ``replacement`` for text[start:end]; the new text, and how many characters were encoded."""
        first, begin = self._leaf(max(min(start, len(text)) - 1, 0))
        last, last_begin = self._leaf(max(min(end, len(text) - 1), 0))
        stop = last_begin + int(self.chars[last])
        region = text[begin:start] + replacement + text[end:stop]
        self.chars[first : last + 1] = 0
        self.tokens[first : last + 1] = 0
        self.chars[first], self.tokens[first] = len(region), len(encoding.encode_ordinary(region))
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self._add_up(node)
        return text[:begin] + region + text[stop:], len(region)


TREE = "n_tokens long, tree struct<chars: array<long>, tokens: array<long>>"


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs``' ``doc_id`` and ``text`` with ``n_tokens`` and the count ``tree``.

    A null or empty text has no tokens. Columns other than ``doc_id``,
    ``text`` and ``edits`` are left out.
    """
    kept = [c for c in ("doc_id", "text", "edits") if c in docs.columns]

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks_path)
        for frame in frames:
            trees = [CountTree.of(text or "", encoding) for text in frame["text"]]
            yield frame.assign(n_tokens=[int(t.tokens[1]) for t in trees], tree=[{"chars": t.chars, "tokens": t.tokens} for t in trees])

    docs = docs.select(*kept)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInPandas(run, f"{columns}, {TREE}")


def recount_tokens(counted: DataFrame, ranks_path: str) -> DataFrame:
    """The outcome of ``edits`` on ``count_tokens``' rows: new ``text``, ``n_tokens`` and ``tree``.

    ``edits`` are structs of ``start``, ``end`` and ``replacement`` in code
    points, applied in turn, each to the text that the one before left.
    Places beyond the text mean its end; null edits change nothing, and a null
    replacement deletes. ``encoded_chars`` says how many characters were
    encoded.
    """

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks_path)
        for frame in frames:
            rows = []
            for doc_id, text, edits, tree in zip(frame["doc_id"], frame["text"], frame["edits"], frame["tree"]):
                text, encoded = text or "", 0
                tree = CountTree(tree["chars"].copy(), tree["tokens"].copy())
                for edit in edits if edits is not None else []:
                    start = min(edit["start"], len(text))
                    end = min(max(edit["end"], start), len(text))
                    text, size = tree.edit(text, start, end, edit["replacement"] or "", encoding)
                    encoded += size
                rows.append((doc_id, text, int(tree.tokens[1]), {"chars": tree.chars, "tokens": tree.tokens}, encoded))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "n_tokens", "tree", "encoded_chars"])

    kind = counted.schema["doc_id"].dataType.simpleString()
    return counted.select("doc_id", "text", "edits", "tree").mapInPandas(run, f"doc_id {kind}, text string, {TREE}, encoded_chars long")
