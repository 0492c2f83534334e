"""Small odd document tables for the corpus tests. All texts are made up."""

from __future__ import annotations

import os
import random

import pytest

WORDS = ["the", "river", "runs", "quietly", "past", "old", "mills", "and", "under", "seven", "stone", "bridges", "towards", "sea"]


def prose(seed: int, words: int) -> str:
    """Invented prose, the same for the same seed."""
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and empty texts, repeated rows, a long text, no id, and columns named like the operators' own."""
    rows = [(i, prose(i, 40)) for i in range(6)]
    rows += [(6, None), (7, ""), (8, " \n "), (9, prose(1, 40)), (10, prose(3, 60_000)), (11, "é 日本 \x00 x"), (None, prose(2, 40)), (4, prose(4, 40))]
    wide = [(i, t, "en", "a", 1, 2, 3, 4, "b", 5.0) for i, t in rows]
    names = "doc_id long, text string, lang string, source string, n_chars long, node long, key long, code long, word string, score double"
    return spark.createDataFrame(wide, names)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
