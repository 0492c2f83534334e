"""Phrases against counting every n-gram. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tripcast.llm.phrases import count_windows, frequent_places, mine_phrases


def made_up_texts(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    fixed = ["new york city hall", "Of The", "point of view", "é ü", "a\xa0b c"]
    rows = []
    for i in range(120):
        words = [draw.choice(fixed) if draw.random() < 0.3 else f"w{int(draw.paretovariate(0.7)) % 40}" for _ in range(draw.randrange(80))]
        rows.append((draw.choice(["en", "en", "de", None]), "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", "? "]) for w in words)))
    return [*rows, ("en", None), ("en", ""), ("fr", " . "), ("xx", "one"), rows[0], rows[0], ("de", "again and again " * 3000)]


def by_counting(rows: list[tuple], least: int, most: int) -> list[tuple]:
    """All n-grams of a piece, counted one by one."""
    counts: dict = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + size]) for size in range(1, 5) for i in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        n = sum(c for phrase, c in own.items() if len(phrase) == 1)
        phrases = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in phrases.items():
            around = [b for q, b in phrases.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in around):
                score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


def test_phrases_equal_counting_every_one(spark):
    for seed, least, most in [(1, 30, 2000), (2, 4, 12), (3, 2, 5000)]:
        rows = made_up_texts(seed)
        docs = spark.createDataFrame([(*r, "x", 3) for r in rows], "lang string, text string, phrase string, n int").repartition(5)
        expected = by_counting(rows, least, most)
        assert len(expected) > 10
        assert sorted(tuple(r) for r in mine_phrases(docs, least, most).collect()) == expected
    assert mine_phrases(docs.limit(0)).count() == 0


def test_windows_end_where_words_are_rare_together(spark):
    docs = spark.createDataFrame([("en", "a b c d e f")] * 3 + [("en", "a b x. b c")], "lang string, text string")
    words = frequent_places(docs, 4, [])
    assert np.unpackbits(words).sum() == 5  # a, b, c and two pairs
    three = frequent_places(docs, 3, [words])
    assert np.unpackbits(three).sum() == 1
    for known, longest in [([words, three], ("a", "b", "c", "")), ([words, frequent_places(docs, 4, [words])], ("a", "b", "", ""))]:
        windows = {tuple(r)[1:5] for r in count_windows(docs, known).collect()}
        assert windows == {longest, ("a", "b", "", ""), ("b", "c", "", ""), *((w, "", "", "") for w in ("b", "c", ""))}
