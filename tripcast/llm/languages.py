"""Languages of documents and of the spans inside them.

Every word gets a score per language from the letter groups it contains.
The scripts of its letters narrow the candidates first. The best path over a
text's words, where each change of language costs a penalty, labels the
spans; the language with most letters labels the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.batches import SLICE_BYTES, Memo, text_slices

UNKNOWN = "und"
LETTER_GROUPS = 1 << 16
SWITCH_PENALTY = 12.0
FOREIGN_SCRIPT = -30.0
# First code points of script ranges, and the script from there on (0: shared by all).
SCRIPT_STARTS = [0x0, 0x41, 0x250, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0x980, 0xA00, 0xA80, 0xB00, 0xB80, 0xC00, 0xC80, 0xD00, 0xD80, 0xE00, 0xE80, 0xF00, 0x1000, 0x10A0, 0x1100, 0x1200, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x3100, 0x3400, 0xAC00, 0xD800]
SCRIPTS = [0, 1, 0, 2, 3, 4, 5, 6, 7, 12, 13, 14, 15, 16, 17, 18, 19, 20, 8, 21, 22, 23, 24, 9, 0, 1, 2, 0, 10, 0, 11, 9, 0]
N_SCRIPTS = max(SCRIPTS) + 1
# Numbers that are no decimal digits, such as fractions and circled ones; they are no letters.
NUMERALS = "".join(c for c in map(chr, range(0x110000)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
WORDS = re.compile(rf"[^\W\d_{''.join(c for c in NUMERALS if c <= '\uffff')}]+")
# Rare characters beyond 16 bits would slow the pattern above, so theirs are blanked first.
RARE = re.compile("[\U00010000-\U0010ffff]")
RARE_NUMERALS = re.compile(f"[{''.join(c for c in NUMERALS if c > '\uffff')}]")


def without_rare_numerals(text: str) -> str:
    """``text`` of the same length, in which ``WORDS`` finds letters only."""
    return text if text.isascii() or not RARE.search(text) else RARE_NUMERALS.sub(" ", text)


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed three-letter groups of all words in a row, the words' first group, and their script.

    Each word is read in lower case with a mark at both ends, so it has as
    many groups as letters.
    """
    text = "".join(f"\n{w}\n" for w in words).lower()
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    inner = np.flatnonzero(points[1:-1] != 10) + 1
    mixed = (points[inner - 1] * np.uint64(0x9E3779B1) + points[inner] * np.uint64(0x85EBCA77) + points[inner + 1] * np.uint64(0xC2B2AE3D)) * np.uint64(0x9E3779B97F4A7C15)
    first = np.flatnonzero(points[inner - 1] == 10)
    script = np.array(SCRIPTS)[np.searchsorted(SCRIPT_STARTS, points[inner[first]], side="right") - 1]
    return (mixed >> np.uint64(48)).astype(np.int64), first, script


class LanguageModel:
    """Scores of words per language, from the letter groups and scripts of labelled text."""

    def __init__(self, languages: list[str], groups: np.ndarray, scripts: np.ndarray) -> None:
        self.languages = languages
        share = (groups + 0.1) / (groups + 0.1).sum(axis=1, keepdims=True)
        self.score = np.log(share).T.astype(np.float32)
        used = scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
        used[:, 0] = True
        used |= ~used.any(axis=0)  # a script that no language uses excludes none
        self.script = np.where(used, 0.0, FOREIGN_SCRIPT).T.astype(np.float32)
        self.memo = Memo(self._score_words)

    def _score_words(self, words: list[str]) -> list[bytes]:
        groups, first, script = word_features(words)
        scores = np.add.reduceat(self.score[groups], first, axis=0) + self.script[script]
        return [row.tobytes() for row in scores]

    def label(self, words: list[list[str]]) -> list[np.ndarray]:
        """The language number of every word of every text, all texts side by side.

        This is the best path through the words' scores with
        ``SWITCH_PENALTY`` for each change of language.
        """
        count = np.fromiter(map(len, words), np.int64, len(words))
        found = self.memo.cover(chain.from_iterable(words))
        scores = np.frombuffer(b"".join(map(found.__getitem__, chain.from_iterable(words))), np.float32)
        scores = scores.reshape(-1, len(self.languages))
        order = np.argsort(-count, kind="stable")
        start = (np.cumsum(count) - count)[order]
        open_texts = np.searchsorted(-count[order], -np.arange(count.max(initial=0)), side="left")
        own = np.arange(len(self.languages), dtype=np.int16)
        came = np.empty(scores.shape, np.int16)
        best = np.zeros((len(words), len(own)), np.float32)
        for step, n in enumerate(open_texts.tolist()):
            at = start[:n] + step
            now = best[:n]
            top = now.argmax(axis=1)
            switched = now[np.arange(n), top] - SWITCH_PENALTY
            stay = now >= switched[:, None]
            came[at] = np.where(stay, own, top[:, None])
            best[:n] = np.where(stay, now, switched[:, None]) + scores[at]
        state = best.argmax(axis=1).astype(np.int16)
        labels = np.empty(len(scores), np.int16)
        for step in range(len(open_texts) - 1, -1, -1):
            n = open_texts[step]
            at = start[:n] + step
            labels[at] = state[:n]
            state[:n] = came[at, state[:n]]
        return np.split(labels, np.cumsum(count)[:-1])


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Count letter groups and scripts per ``lang`` over all labelled texts.

    Rows with a null ``text`` or ``lang`` are ignored. The counts collected
    are bounded by the number of languages times ``LETTER_GROUPS``.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part, texts in text_slices(batches):
            names = part.column(1).to_pylist()
            for name in set(names):
                words = list(chain.from_iterable(WORDS.findall(without_rare_numerals(t.decode())) for t, n in zip(texts, names) if n == name))
                total = sums.setdefault(name, np.zeros(LETTER_GROUPS + N_SCRIPTS, np.int64))
                if words:
                    groups, first, script = word_features(words)
                    total[:LETTER_GROUPS] += np.bincount(groups, minlength=LETTER_GROUPS)
                    letters = np.diff(np.r_[first, len(groups)])
                    total[LETTER_GROUPS:] += np.bincount(script, letters, N_SCRIPTS).astype(np.int64)
        for name, total in sums.items():
            used = np.flatnonzero(total)
            columns = [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(total[used])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "item", "n"])

    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = labelled.mapInArrow(count, "lang string, item long, n long").groupBy("lang", "item").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(counts["lang"]))
    table = np.zeros((len(languages), LETTER_GROUPS + N_SCRIPTS))
    table[np.searchsorted(languages, counts["lang"].to_numpy(str)) if len(counts) else [], counts["item"].astype(int)] = counts["n"]
    return LanguageModel(languages, table[:, :LETTER_GROUPS], table[:, LETTER_GROUPS:])


def _spans(text: str, labels: np.ndarray, names: list[str]) -> tuple[list[dict], str, float]:
    """Spans of one language each, the language with most letters and its share of them."""
    bounds = np.array([m.span() for m in WORDS.finditer(text)]).reshape(-1, 2)
    first = np.flatnonzero(np.r_[True, labels[1:] != labels[:-1]])
    last = np.r_[first[1:], len(labels)] - 1
    letters = np.bincount(labels, bounds[:, 1] - bounds[:, 0], len(names))
    spans = [{"lang": names[k], "start": a, "end": b} for k, a, b in zip(labels[first].tolist(), bounds[first, 0].tolist(), bounds[last, 1].tolist())]
    return spans, names[int(letters.argmax())], float(letters.max() / letters.sum())


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred``, ``score`` and ``spans`` in place of any such columns.

    ``score`` is the share of the text's letters in words labelled with the
    document's language; ``spans`` hold ``lang``, ``start`` and ``end`` in code
    points. A text that is null or has no letter, and any text if no language
    was learned, is ``und`` with score 0 and no spans.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, spans array<struct<lang: string, start: int, end: int>>")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = model.value
        for texts in batches:
            texts = texts.fillna("")
            size = texts.str.len().to_numpy()
            # A slice takes as many steps as its longest text has words, so texts of like length share one.
            order = np.argsort(size, kind="stable")
            rows: list = [None] * len(texts)
            for part in np.split(order, np.flatnonzero(np.diff(np.cumsum(size[order]) // SLICE_BYTES)) + 1):
                own_texts = [without_rare_numerals(t) for t in texts.iloc[part]]
                words = [WORDS.findall(t) if own.languages else [] for t in own_texts]
                for row, text, labels in zip(part, own_texts, own.label(words) if any(words) else words):
                    rows[row] = _spans(text, labels, own.languages) if len(labels) else ([], UNKNOWN, 0.0)
            yield pd.DataFrame({"lang_pred": [r[1] for r in rows], "score": [r[2] for r in rows], "spans": [r[0] for r in rows]})
        own.memo.clear()

    # Marked so, a filter on the result cannot make Spark label every text twice.
    label = label.asNondeterministic()
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "spans")]
    return docs.select(*kept, label("text").alias("found")).select(*kept, "found.*")


def held_out(folds: int) -> Column:
    """Whether a document is in the one of ``folds`` parts that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` in a recognised language, with ``lang`` set to it.

    The languages are learned from the labels that ``docs`` has. Rows whose
    text is null or has no letter go; if no row has a label, all others stay
    as they are.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = label_languages(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return found.select(*[F.col("lang_pred").alias("lang") if c == "lang" else c for c in docs.columns])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out(5)))
    found = label_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(5).alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))
