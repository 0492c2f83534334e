"""Scoring texts with a class-based bigram model.

Words belong to classes. A text's probability is the product of the class
transitions between neighbouring words and of each word within its class.
Exchange clustering gives a start: it moves frequent words and common word
endings, one at a time, to the class that raises the likelihood of the
neighbouring pairs most. Two sweeps over the whole corpus follow: the first moves the frequent words,
the second every word, to the class that suits its own neighbours best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.batches import store, text_slices
from tripcast.llm.languages import held_out

SMOOTHING = 0.1
ENDING_BYTES = 3
END = b"\n"  # stands for the end of a text; no word contains it
COUNTED_AT_ONCE = 400_000
PRESENT_CLASS_WEIGHT = 2.0  # a word's present class counts as much as this many of its neighbours


def words_of(text: bytes) -> list[bytes]:
    """The A-Z lower-cased words of a UTF-8 text, then its end."""
    return [*text.lower().split(), END]


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (UTF-8 bytes) and its number ``n`` over all texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], names=["word", "n"])

        total: Counter = Counter()
        for _, texts in text_slices(batches):
            for text in texts:
                total.update(words_of(text))
            if len(total) > COUNTED_AT_ONCE:
                yield found()
                total.clear()
        yield found()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> dict[bytes, int]:
    """The words above some frequency, at most ``most``, from frequent to rare.

    The frequency is found on a logarithmic scale of 16 steps per doubling, so
    only the words that are wanted reach the driver.
    """
    level = F.floor(F.log2("n") * 16)
    total, least = 0, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    found = counts.where(level >= least).collect() if least is not None else []
    return {bytes(r["word"]): r["n"] for r in sorted(found, key=lambda r: (-r["n"], r["word"]))}


def exchange_classes(pairs: np.ndarray, fixed: int, classes: int, sweeps: int = 20) -> np.ndarray:
    """The class of each unit, given how often each follows each other one.

    ``fixed`` units at the start keep a class of their own. The others start
    in turn, by frequency, and are then moved one at a time to the class with
    the highest likelihood of all pairs, until a sweep moves none.
    """
    size = len(pairs)
    total = pairs.sum(axis=0) + pairs.sum(axis=1)
    own = np.arange(size)
    order = fixed + np.argsort(-total[fixed:], kind="stable")
    own[order] = fixed + np.arange(size - fixed) % max(classes - fixed, 1)
    classes = max(classes, fixed + 1)
    member = np.zeros((size, classes))
    member[np.arange(size), own] = 1
    after, before = pairs @ member, pairs.T @ member  # unit followed by class, class before unit
    between = member.T @ after

    def part(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(sweeps):
        moved = 0
        for unit in order[total[order] > 0].tolist():
            old, out, into, itself = own[unit], after[unit].copy(), before[unit].copy(), pairs[unit, unit]
            out[old] -= itself
            into[old] -= itself
            between[old] -= out
            between[:, old] -= into
            between[old, old] -= itself
            left, right = between.sum(axis=1) + into, between.sum(axis=0) + out
            gain = (part(between + out) - part(between)).sum(axis=1) + (part(between + into[:, None]) - part(between)).sum(axis=0)
            loop = np.diagonal(between)
            gain += part(loop + out + into + itself) - part(loop + out) - part(loop + into) + part(loop)
            gain -= part(left + out.sum() + itself) - part(left) + part(right + into.sum() + itself) - part(right)
            gain[:fixed] = -np.inf
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-6:
                new = old
            between[new] += out
            between[:, new] += into
            between[new, new] += itself
            if new != old:
                moved += 1
                own[unit] = new
                after[:, old] -= pairs[:, unit]
                after[:, new] += pairs[:, unit]
                before[:, old] -= pairs[unit]
                before[:, new] += pairs[unit]
        if not moved:
            break
    return own


class Units:
    """Numbers the units that are clustered: text end, other endings, frequent words, endings."""

    def __init__(self, words: list[bytes], endings: list[bytes]) -> None:
        names = [w for w in words if w != END]
        self.words = {END: 0} | {w: i for i, w in enumerate(names, 2)}
        self.endings = {e: i for i, e in enumerate(endings, 2 + len(names))}
        self.size = 2 + len(names) + len(endings)

    def number(self, words: Iterable[bytes]) -> np.ndarray:
        word, ending = self.words.get, self.endings.get
        return np.array([u if (u := word(w)) is not None else ending(w[-ENDING_BYTES:], 1) for w in words], np.int64)


def count_pairs(docs: DataFrame, units: Units) -> np.ndarray:
    """How often each unit follows each other one in all texts; a text begins after an end."""
    size = units.size

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for _, texts in text_slices(batches):
            own = np.r_[0, units.number(w for text in texts for w in words_of(text))]
            total += np.bincount(own[:-1] * size + own[1:], minlength=size * size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["pair", "n"])

    found = docs.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(size * size)
    pairs[found["pair"].astype(int)] = found["n"]
    return pairs.reshape(size, size)


@dataclass
class Labels:
    """The class by which a word counts as a neighbour: its own, or its ending's beyond the frequent words."""

    units: Units
    starts: np.ndarray
    words: dict[bytes, int]

    def of(self, words: list[bytes]) -> np.ndarray:
        own = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        other = np.flatnonzero(own < 0)
        own[other] = self.starts[self.units.number(words[i] for i in other.tolist())]
        return own


def count_neighbours(docs: DataFrame, labels: Labels, classes: int, after: bool, only: dict | None = None) -> DataFrame:
    """How often each word, or each of ``only`` some, has neighbours of each class.

    Per word: its present class ``label``, and the lists ``cells`` and
    ``times``. Cell c counts words of class c before it and, with ``after``,
    cell ``classes`` + c those after it. A text begins after an end.
    """
    width = classes * (1 + after)
    schema = "word binary, label int, cells array<int>, times array<int>"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = {}
        seen: list[np.ndarray] = []
        label_of = np.empty(0, np.int64)  # by word number

        def found() -> pa.RecordBatch:
            keys, times = np.unique(np.concatenate(seen), return_counts=True)
            starts = pa.array(np.searchsorted(keys, np.arange(len(numbers) + 1) * width), pa.int32())
            cells = pa.ListArray.from_arrays(starts, pa.array(keys % width, pa.int32()))
            columns = [pa.array(numbers, pa.binary()), pa.array(label_of, pa.int32()), cells, pa.ListArray.from_arrays(starts, pa.array(times, pa.int32()))]
            batch = pa.RecordBatch.from_arrays(columns, names=["word", "label", "cells", "times"])
            return batch if only is None else batch.filter(pa.array([w in only for w in numbers]))

        for _, texts in text_slices(batches):
            words = [w for text in texts for w in words_of(text)]
            number = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
            label_of = np.r_[label_of, labels.of(list(islice(numbers, len(label_of), None)))]
            label, at = label_of[number], number * width
            seen.append(at + np.r_[0, label[:-1]])
            if after:
                seen.append(at + classes + np.r_[label[1:], 0])
            if len(numbers) > COUNTED_AT_ONCE or sum(map(len, seen)) > 10 * COUNTED_AT_ONCE:
                yield found()
                numbers, seen, label_of = {}, [], label_of[:0]
        if numbers:
            yield found()

    parts = docs.select("text").mapInArrow(run, schema).repartition("word")
    cells = parts.select("word", "label", F.explode(F.arrays_zip("cells", "times")).alias("c")).groupBy("word", "label", "c.cells")
    sums = cells.agg(F.sum("c.times").alias("times")).groupBy("word", "label")
    return sums.agg(F.collect_list(F.struct("cells", "times")).alias("c")).select("word", "label", F.col("c.cells").alias("cells"), F.col("c.times").alias("times"))


def neighbour_table(words: DataFrame, own: str, classes: int, width: int) -> np.ndarray:
    """The neighbours of all words per class ``own``: one row per cell, one column per class."""
    cells = words.select(own, F.explode(F.arrays_zip("cells", "times")).alias("c"))
    found = cells.groupBy(own, "c.cells").agg(F.sum("c.times").alias("n")).toPandas()
    table = np.zeros((width, classes))
    table[found["cells"].astype(int), found[own].astype(int)] = found["n"]
    return table


def move_words(training: DataFrame, labels: Labels, classes: int, after: bool, only: dict | None = None) -> DataFrame:
    """One sweep: every word of ``training`` (or of ``only``) with its count ``n`` and the ``class`` its neighbours suggest.

    A word goes where its neighbours are likeliest, given those that each class
    has now. ``PRESENT_CLASS_WEIGHT`` typical neighbours of its present class
    are added, so that a rare word needs some evidence to leave.
    """
    width = classes * (1 + after)
    words = store(count_neighbours(training, labels, classes, after, only))
    table = neighbour_table(words, "label", classes, width)
    likely = np.log((table + SMOOTHING) / (table + SMOOTHING).sum(axis=0))
    stay = PRESENT_CLASS_WEIGHT * (table / np.maximum(table.sum(axis=0), 1)).T @ likely

    @F.pandas_udf("int")
    def best(label: pd.Series, cells: pd.Series, times: pd.Series) -> pd.Series:
        if label.empty:
            return pd.Series([], dtype="int32")
        starts = np.cumsum([0, *map(len, cells[:-1])])
        fit = np.add.reduceat(likely[np.concatenate(cells.to_list())] * np.concatenate(times.to_list())[:, None], starts) + stay[label]
        fit[:, 0] = -np.inf  # the class of the text end
        return pd.Series(np.where(label == 0, 0, fit.argmax(axis=1)), dtype="int32")

    before = F.aggregate(F.arrays_zip("cells", "times"), F.lit(0).cast("long"), lambda n, c: n + F.when(c.cells < classes, c.times).otherwise(0))
    return words.select("word", before.alias("n"), best("label", "cells", "times").alias("class"), "cells", "times")


@dataclass
class ClassModel:
    """``words`` holds ``word``, ``n`` and ``class`` of every training word, ``common`` the count and class of frequent ones.

    ``path[b, c]`` is the log10 probability of class c after a word of class b,
    less the log10 size of class c; with log10 of a word's smoothed count it
    gives the word's probability.
    """

    labels: Labels
    words: DataFrame
    common: dict[bytes, tuple[int, int]]
    path: np.ndarray
    tokens: int
    kinds: int


def learn_classes(training: DataFrame, frequent: int = 600, endings: int = 400, classes: int = 64, looked_up: int = 100_000) -> ClassModel:
    """The classes of all words in ``training`` and how they follow each other.

    Exchange clustering starts with ``frequent`` words and ``endings``. As a
    neighbour, a word beyond the ``looked_up`` most frequent counts by its
    ending; its own class always comes from its own neighbours.
    """
    counts = store(count_words(training))
    common = most_frequent(counts, looked_up)
    ending = F.expr(f"substring(word, greatest(length(word) - {ENDING_BYTES - 1}, 1), {ENDING_BYTES})")
    by_ending = counts.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ending").limit(endings).collect()
    units = Units(list(common)[:frequent], [bytes(r["ending"]) for r in by_ending])
    starts = exchange_classes(count_pairs(training, units), 1, min(classes, units.size))
    classes = int(starts.max()) + 1
    least = min(common.values(), default=math.inf)

    def frequent_classes(words: DataFrame) -> dict[bytes, int]:
        return {bytes(r["word"]): r["class"] for r in words.where(F.col("n") >= least).select("word", "class").collect()}

    labels = Labels(units, starts, frequent_classes(move_words(training, Labels(units, starts, {}), classes, after=True, only=common)))
    words = store(move_words(training, labels, classes, after=False))
    follows = neighbour_table(words, "class", classes, classes) + SMOOTHING
    sizes = words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
    tokens, kinds = np.zeros(classes), np.zeros(classes)
    tokens[sizes["class"]], kinds[sizes["class"]] = sizes["n"], sizes["v"]
    class_total = np.log10(tokens + SMOOTHING * (kinds + 1))
    class_total[0] = np.log10(tokens[0] + SMOOTHING)  # the end of a text is never unseen in its class
    path = np.log10(follows / follows.sum(axis=1, keepdims=True)) - class_total
    own = frequent_classes(words)
    return ClassModel(labels, words.select("word", "n", "class"), {w: (n, own[w]) for w, n in common.items()}, path, int(tokens.sum()), int(kinds.sum()))


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Scores of all ``docs`` under ``model``.

    Per row: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (log10 probability
    under smoothed word counts alone) and ``score`` (under the class model).
    Both smooth with ``SMOOTHING`` and keep one place for unseen words, the
    class model in every class; an unseen word has its ending's class. A null
    text counts as empty; repeated rows are scored once each. Counts and
    classes of frequent words travel with the tasks, all others are joined by
    word.
    """
    labels, path = model.labels, model.path
    classes = len(path)
    base_total = float(np.log10(model.tokens + SMOOTHING * (model.kinds + 1)))
    index = {w: i for i, w in enumerate(model.common)}
    # By place in the index; the last entry stands for all rarer words.
    n, own = np.array([*model.common.values(), (1 - SMOOTHING, 0)]).T
    log_n, own, label = np.log10(n + SMOOTHING), own.astype(np.int64), np.r_[labels.of(list(index)), 0]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text: a row of what needs no other counts, and one per rarer word and class before it."""
        done = 0
        for part, texts in text_slices(batches):
            split = [words_of(t) for t in texts]
            size = np.array([len(text) for text in split])
            starts, words = np.cumsum(size) - size, list(chain.from_iterable(split))
            at = np.fromiter(map(index.get, words, repeat(-1)), np.int64, len(words))
            rare = np.flatnonzero(at < 0)
            rare_words = [words[i] for i in rare.tolist()]
            history = label[at]
            history[rare] = labels.of(rare_words)
            before = np.r_[0, history[:-1]]
            places = before[rare] * classes + history[rare]
            tally = Counter(zip(np.repeat(np.arange(len(texts)), size)[rare].tolist(), rare_words, places.tolist()))
            row, word, place = zip(*tally) if tally else ((), (), ())
            none = np.zeros(len(tally))
            log_path = np.where(at < 0, 0.0, path[before, own[at]])
            known, counted, along = (np.add.reduceat(x, starts) for x in ((at >= 0).astype(np.int64), log_n[at], log_path))
            rows = pa.array([*range(len(texts)), *row], pa.int64())
            columns = {
                "doc_id": part.column(0).take(rows),
                "text_key": part.column(1).take(rows),
                "word": pa.array([*(b"\n%d" % (done + i) for i in range(len(texts))), *word], pa.binary()),  # no word's key, another for each text
                "place": pa.array([*repeat(None, len(texts)), *place], pa.int32()),
                "times": pa.array([*size.tolist(), *tally.values()], pa.int64()),
                "known": pa.array(np.r_[known, none].astype(np.int64)),
                "base": pa.array(np.r_[counted - size * base_total, none]),
                "score": pa.array(np.r_[counted + along, none]),
            }
            done += len(texts)
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    columns = f"doc_id {kind}, text_key long, word binary, place int, times long, known long, base double, score double"
    joined = keyed.mapInArrow(run, columns).join(model.words, "word", "left")
    whole, unseen = F.col("place").isNull(), F.coalesce("n", F.lit(0))
    log_count = F.when(whole, 0.0).otherwise(F.col("times") * F.log10(unseen + SMOOTHING))
    cell = F.when(F.col("class").isNull(), F.col("place")).otherwise(F.col("place") - F.col("place") % classes + F.col("class"))
    log_path = F.when(whole, 0.0).otherwise(F.col("times") * F.get(F.lit(path.ravel()), cell))
    sums = joined.groupBy("doc_id", "text_key").agg(
        F.count(F.when(whole, 1)).alias("copies"),
        F.sum(F.when(whole, F.col("times"))).alias("n_tokens"),
        F.sum(F.col("known") + F.when(unseen > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + log_count).alias("base_score"),
        F.sum(F.col("score") + log_count + log_path).alias("score"),
    )
    each = sums.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return each.select(
        "doc_id",
        F.expr("n_tokens div copies").alias("n_tokens"),
        F.expr("n_known div copies").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") / F.col("copies")).alias("base_score"),
        (F.col("score") / F.col("copies")).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents under a model of nine tenths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scored = score_texts(docs, learn_classes(docs.where(~held_out(10))))
    return scored.select("doc_id", held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
