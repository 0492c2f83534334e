"""Ids of a lower-casing word BPE, computed once per distinct word."""

from __future__ import annotations

import functools
import itertools
import json
import os
import re

import numpy as np

from tripcast.llm.batches import Memo
from tripcast.llm.merges import PairMerger, cut_words

# The word pattern of the vocabulary file, written out for lower-case Latin-1 text.
LETTERS, NUMBERS = "a-zªµºß-öø-ÿ", "0-9²³¹¼-¾"
LATIN_PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^\s{LETTERS}{NUMBERS}]+")
# Such text needs no Unicode normalisation; any other goes to the tokenizer.
LATIN = re.compile("[\t-\r -~¡-¬®-ÿ]*")


def byte_characters() -> list[str]:
    """The character by which byte-level vocabularies write each byte.

    Printable Latin-1 bytes stand for themselves, the others take the
    characters from U+0100 on.
    """
    plain = [33 <= b <= 126 or 161 <= b <= 172 or b >= 174 for b in range(256)]
    others = iter(range(256, 512))
    return [chr(b) if plain[b] else chr(next(others)) for b in range(256)]


class WordTokenizer:
    """Encodes UTF-8 texts as the ``tokenizers`` library does with the same file.

    White space only separates words in this vocabulary, so a text's ids are
    those of its words in a row.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        pairs = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            pairs[vocab[left], vocab[right]] = (rank, vocab[left + right])
        self.merger = PairMerger(pairs)
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters], np.int32)
        self.last = np.array([vocab[c + end] for c in characters], np.int32)
        self.parts = Memo(self._merge_parts)
        self.words = Memo(self._encode_words)

    def _merge_parts(self, parts: list[str]) -> list[bytes]:
        data = [p.encode() for p in parts]
        count = np.fromiter(map(len, data), np.int64, len(data))
        flat = np.frombuffer(b"".join(data), np.uint8)
        symbols = self.inner[flat]
        ends = np.cumsum(count) - 1
        symbols[ends] = self.last[flat[ends]]
        return cut_words(*self.merger.merge(symbols, count))

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        encoded = self.library.encode_batch([w.decode() for w in words], add_special_tokens=False)
        return [np.array(e.ids, "<i4").tobytes() for e in encoded]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        parts, words = [], []
        for data in texts:
            text = data.decode()
            latin = LATIN.fullmatch(text) is not None and "<|" not in text
            parts.append(LATIN_PARTS.findall(text.lower()) if latin else [])
            words.append([] if latin else data.split())
        by_part = self.parts.cover(itertools.chain.from_iterable(parts))
        by_word = self.words.cover(itertools.chain.from_iterable(words))
        return [
            b"".join(map(by_word.__getitem__, others) if others else map(by_part.__getitem__, own))
            for own, others in zip(parts, words)
        ]


@functools.lru_cache(maxsize=2)
def load_words(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, loaded once per Python process."""
    return WordTokenizer(path)
