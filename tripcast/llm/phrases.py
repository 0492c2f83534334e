"""Collocations: phrases of two to four words that occur together more than apart.

Only the longest window from each word on is counted, padded where a piece of
text ends. A rollup over its words then sums the windows to all their
beginnings, which gives the count of every shorter phrase and word. Before
that, windows are cut where their words are certainly too rare together for
any phrase.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.batches import store, text_slices

LONGEST = 4
UNKNOWN = "und"
# Ends of pieces become full stops, capitals small letters.
CAPITALS, SMALL = bytes(range(65, 91)), bytes(range(97, 123))
ENDS = b",;:!?\n\x0b\x0c\r"
READ_AS = bytes.maketrans(ENDS + CAPITALS, b"." * len(ENDS) + SMALL)
# Before the exact counts, words in a row are counted in 2^26 places: 1024 blocks of 2^16.
PLACE_BITS, BLOCK_BITS = 26, 16
# Words a task holds before it passes on what it has counted.
WORDS_AT_ONCE = 4_000_000
ROWS_AT_ONCE = 100_000
# Parts in which each language's phrases are ranked before the last ranking.
RANKED_APART = 64


def numbered_words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    """Per slice of ``lang`` and ``text`` and language: word numbers, 0 between pieces, and the words."""
    for part, texts in text_slices(batches):
        langs = part.column(0).to_pylist()
        for lang in dict.fromkeys(langs):
            own = b" . ".join(t for t, name in zip(texts, langs) if name == lang)
            words = pa.array([b".", *own.translate(READ_AS).replace(b".", b" . ").split(), b"."], pa.binary()).dictionary_encode()
            yield lang, words.indices.to_numpy(), words.dictionary


def window_places(lang: str, words: np.ndarray, names: pa.Array) -> list[np.ndarray]:
    """The places in which the first one, two and three words from each word on are counted."""
    own = pd.util.hash_array(np.array(names.to_pylist(), object), categorize=False)
    alone = (own + pd.util.hash_array(np.array([lang], object)))[words]
    mixed = [alone]
    for step in (1, 2):
        mixed.append((mixed[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) ^ alone[step:]) * np.uint64(0xC2B2AE3D27D4EB4F))
    return [(x >> np.uint64(64 - PLACE_BITS)).astype(np.uint32) for x in mixed]


def maybe_frequent(places: list[np.ndarray], words: np.ndarray, known: list[np.ndarray]) -> list[np.ndarray]:
    """Per length, whether the words from each word on may be frequent, as far as ``known`` tells.

    ``known`` holds the bits of ``frequent_places``: those of words and pairs,
    then those of three words.
    """
    found = []
    for own, bits in zip(places, [known[0], *known]):
        found.append(bits[own >> 3] >> (own & 7).astype(np.uint8) & 1 > 0)
    found[0] &= words > 0
    for longer, shorter in zip(found[1:], found):
        longer &= shorter[:-1] & shorter[1:]
    return found


def frequent_places(docs: DataFrame, least: int, known: list[np.ndarray]) -> np.ndarray:
    """One bit per place: whether what is counted there occurs ``least`` times or more in all texts.

    Words and pairs are counted first; with their bits as ``known``, all three
    words in a row whose pairs may be frequent. Several may share a place, so
    what is in a place without the bit is rarer than that; the rest is counted
    exactly later. The bits take 8 MB whatever the corpus.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            places, n = np.unique(np.concatenate(found), return_counts=True)
            blocks, first = np.unique(places >> BLOCK_BITS, return_index=True)
            parts = [np.split(x, first[1:]) for x in ((places & 0xFFFF).astype("<u2"), n.astype("<u4"))]
            return pa.RecordBatch.from_arrays([pa.array(blocks.astype(np.int32)), *[pa.array([p.tobytes() for p in x], pa.binary()) for x in parts]], names=["block", "places", "n"])

        found: list[np.ndarray] = []
        for lang, words, names in numbered_words(batches):
            alone, pairs, three = window_places(lang, words, names)
            if known := shared.value:
                together = maybe_frequent([alone, pairs], words, known)[1]
                found.append(three[together[:-1] & together[1:]])
            else:
                found += [alone[words > 0], pairs[(words[:-1] > 0) & (words[1:] > 0)]]
            if sum(map(len, found)) > WORDS_AT_ONCE:
                yield counted()
                found.clear()
        if sum(map(len, found)):
            yield counted()

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, places, n in zip(*[c.to_pylist() for c in batch.columns]):
                own = total.setdefault(block, np.zeros(1 << BLOCK_BITS, np.int64))
                own[np.frombuffer(places, "<u2")] += np.frombuffer(n, "<u4")
        bits = [np.packbits(n >= least, bitorder="little").tobytes() for n in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array(bits, pa.binary())], names=["block", "bits"])

    counts = docs.select("lang", "text").mapInArrow(count, "block int, places binary, n binary")
    frequent = np.zeros((1 << PLACE_BITS - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
    for row in counts.repartition(64, "block").mapInArrow(mark, "block int, bits binary").collect():
        frequent[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return frequent.ravel()


class Windows:
    """Counts the windows of one language that a task has seen."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {b".": 0}
        self.parts: list[np.ndarray] = []
        self.rare = 0

    def add(self, words: np.ndarray, names: list[bytes], likely: list[np.ndarray]) -> None:
        """A window from each ``likely`` word on, as long as it stays so; the other words only count."""
        size = len(words)
        alone, pairs, three = (np.r_[x, [False] * (size + LONGEST - len(x))] for x in likely)
        used = np.unique(words[alone[:size]])
        numbers = np.zeros(len(names), np.int64)
        numbers[used] = [self.numbers.setdefault(names[i], len(self.numbers)) for i in used.tolist()]
        own = np.r_[np.where(alone[:size], numbers[words], 0), [0] * LONGEST]
        self.rare += int(((own[:size] == 0) & (words > 0)).sum())
        window = [own[:size]]
        for step, open_ in enumerate((pairs[:size], three[:size], three[:size] & three[1 : size + 1]), 1):
            window.append(np.where(open_, own[step : step + size], 0))
        pairs = np.stack([window[0] << 32 | window[1], window[2] << 32 | window[3]])
        self.parts.append(pairs[:, window[0] > 0])

    def counted(self, lang: str) -> Iterator[pa.RecordBatch]:
        """``lang``, the words of each different window and its number."""
        first, second = np.concatenate(self.parts, axis=1)
        alone = first & 0xFFFFFFFF == 0
        words, single = np.unique(first[alone], return_counts=True)
        first, second = first[~alone], second[~alone]
        order = np.lexsort((second, first))
        first, second = first[order], second[order]
        new = np.flatnonzero(np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])][: len(first)])
        n = np.r_[self.rare, single, np.diff(np.r_[new, len(first)])]
        first, second = np.r_[0, words, first[new]], np.r_[0, np.zeros_like(words), second[new]]
        names = pa.array([b"", *list(self.numbers)[1:]], pa.binary()).cast(pa.string())
        for at in range(0, len(n), ROWS_AT_ONCE):
            a, b = first[at : at + ROWS_AT_ONCE], second[at : at + ROWS_AT_ONCE]
            columns = [names.take(pa.array(x)) for x in (a >> 32, a & 0xFFFFFFFF, b >> 32, b & 0xFFFFFFFF)]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a)), *columns, pa.array(n[at : at + ROWS_AT_ONCE])], names=["lang", "w1", "w2", "w3", "w4", "n"])


def count_windows(docs: DataFrame, known: list[np.ndarray]) -> DataFrame:
    """``lang``, ``w1`` to ``w4`` and ``n``: the windows of all texts, counted per task.

    Every word begins one window. It ends where ``known`` says that the words
    so far, or the last three of them, are too rare; empty words fill it up.
    Words that are too rare themselves share an empty window.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen = 0, {}
        for lang, words, names in numbered_words(batches):
            likely = maybe_frequent(window_places(lang, words, names), words, shared.value)
            seen.setdefault(lang, Windows()).add(words, names.to_pylist(), likely)
            held += len(words)
            if held > WORDS_AT_ONCE:
                for name, windows in seen.items():
                    yield from windows.counted(name)
                held, seen = 0, {}
        for name, windows in seen.items():
            yield from windows.counted(name)

    return docs.select("lang", "text").mapInArrow(run, "lang string, w1 string, w2 string, w3 string, w4 string, n long")


# Every beginning of the windows with its number, from single words on; the
# empty phrase has the number of all words of its language. Windows of one
# word have no shorter ones and skip the rollup.
BEGINNINGS = """
SELECT lang, phrase, max(words) AS words, sum(n) AS n
FROM (
    SELECT lang, concat_ws(' ', w1, w2, w3, w4) AS phrase, size(array_compact(array(w1, w2, w3, w4))) AS words, n
    FROM (
        SELECT lang, w1, w2, w3, w4, sum(n) AS n
        FROM {windows} WHERE w2 <> ''
        GROUP BY lang, ROLLUP (w1, w2, w3, w4)
        HAVING n >= {least} OR w2 IS NULL)
    WHERE coalesce(w4, w3, w2, w1, 'all') <> ''
    UNION ALL
    SELECT lang, w1, 1, n FROM {windows} WHERE w2 = '' AND w1 <> ''
    UNION ALL
    SELECT lang, '', 0, n FROM {windows} WHERE w2 = '')
GROUP BY lang, phrase
HAVING n >= {least} OR phrase = ''
"""

# The cut with the lowest score of each phrase. Parts of a phrase are at least
# as frequent as the phrase, so both are found. Products may pass 64 bits.
LOWEST_CUTS = """
SELECT lang, phrase, a, min(struct(CAST(a AS DECIMAL(20)) * 2000000 div (l.n + r.n) AS score, k, l.n AS l, r.n AS r)) AS cut
FROM (
    SELECT lang, phrase, a, k, substring_index(phrase, ' ', k) AS first, substring_index(phrase, ' ', k - words) AS rest
    FROM (SELECT lang, phrase, words, n AS a, explode(sequence(1, words - 1)) AS k FROM {counts} WHERE words > 1)) cuts
JOIN (SELECT lang AS l_lang, phrase AS l_phrase, n FROM {counts}) l ON lang = l_lang AND first = l_phrase
JOIN (SELECT lang AS r_lang, phrase AS r_phrase, n FROM {counts}) r ON lang = r_lang AND rest = r_phrase
GROUP BY lang, phrase, a
"""

# The most frequent longer phrase around each phrase.
AROUND = """
SELECT lang AS in_lang, array_join(slice(own, at, size), ' ') AS inner_phrase, max(n) AS around
FROM (
    SELECT lang, own, n, size, explode(sequence(1, words - size + 1)) AS at
    FROM (SELECT lang, split(phrase, ' ') AS own, words, n, explode(sequence(2, words - 1)) AS size FROM {counts} WHERE words > 2))
GROUP BY lang, inner_phrase
"""

RANKED = """
SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY score DESC, a DESC, phrase) AS rank FROM {phrases}
"""


def mine_phrases(docs: DataFrame, least: int = 30, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases per language.

    Per row: ``lang`` (``und`` where null), ``rank``, ``phrase`` (words in
    small letters), its number ``a``, the numbers ``l`` and ``r`` of the two
    parts at its weakest cut, ``n`` words in all, and ``score``, two million
    times ``a`` over ``l + r``, rounded down. Phrases lie within a piece of
    text, between punctuation marks or line ends, and occur ``least`` times or
    more. One that lies inside a longer one in four of five cases is left out.
    A null text is empty; repeated rows count each time; other columns are
    ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    known: list[np.ndarray] = []
    for _ in range(2):
        known.append(frequent_places(docs, least, known[:]))
    windows = store(count_windows(docs, known))
    counts = store(spark.sql(BEGINNINGS, windows=windows, least=least))
    cuts = spark.sql(LOWEST_CUTS, counts=counts)
    around = spark.sql(AROUND, counts=counts)
    inside = (F.col("lang") == F.col("in_lang")) & (F.col("phrase") == F.col("inner_phrase"))
    alone = cuts.join(around, inside, "left").where("around is null or 100 * around < 80 * a").select("lang", "phrase", "a", "cut.*")
    # A language may have most phrases, so its parts are ranked first.
    apart = alone.withColumn("part", F.xxhash64("phrase") % RANKED_APART)
    best = spark.sql(RANKED.replace("{keys}", "lang, part"), phrases=apart).where(F.col("rank") <= most).drop("rank")
    best = spark.sql(RANKED.replace("{keys}", "lang"), phrases=best).where(F.col("rank") <= most)
    total = counts.where("words = 0").select(F.col("lang").alias("of_lang"), "n")
    return best.join(total, F.col("lang") == F.col("of_lang")).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return mine_phrases(spark.read.parquet(f"{tables_dir}/documents.parquet"))
