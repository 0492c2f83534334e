"""How quality filters interact: what each removes alone, in any order, and on average.

Every document is reduced to the set of filters it fails. Per part of the
corpus, the removals of all sets of filters (coalitions) are tabulated once;
the counts of every filter order follow as differences between two
coalitions, and each filter's Shapley value is the exact solution of a
constrained least-squares problem over the same table.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.batches import text_slices

# Each filter's letter and what fails it, in the order of the bits of a document's set.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "fewer than half of the words are distinct",
    "C": "over 2 % of the characters are capitals A-Z",
    "D": "holds one of # $ % & * |",
    "E": "repeats the text of a document with a smaller id",
}
REPEATS = 1 << list(FILTERS).index("E")
SHORTEST = 200
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = re.compile(rb"[#$%&*|]")


def _own_failures(text: bytes) -> int:
    """The filters a text fails by itself, as bits."""
    words = text.split()
    size = len(text.decode())
    capitals = len(text) - len(text.translate(None, CAPITALS))
    fails = (len(words) < SHORTEST, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * size, SYMBOLS.search(text) is not None)
    return sum(1 << bit for bit, failed in enumerate(fails) if failed)


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``fails`` (bits of ``FILTERS``) with the number ``n`` of such rows.

    ``part`` is the source, empty where it is null. A null text is an empty
    text. Rows repeated with the same id and text are not repeats of each
    other; a null id counts as the smallest.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            fails = pa.array([_own_failures(t) for t in texts], pa.int32())
            keys = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), keys, fails], names=["doc_id", "part", "text_key", "fails"])

    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    rows = rows.mapInArrow(run, f"doc_id {kind}, part string, text_key binary, fails int")
    return rows.groupBy("doc_id", "part", "text_key", "fails").agg(F.count("*").alias("n"))


def tabulate_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and set of failed filters: ``n``, ``good`` and ``toxic`` ones.

    ``labels`` has ``quality`` and ``toxic`` per ``doc_id``; a document with
    several labels has a mark if any of them does. The first document of each
    text is found from counts per text and part, so a text with many copies
    costs one row per task and part.
    """
    marks = labels.groupBy(F.col("doc_id").alias("marked")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("bad"))
    rows = failed_filters(docs).join(marks, F.col("doc_id") == F.col("marked"), "left")
    good, bad = F.coalesce("good", F.lit(0)), F.coalesce("bad", F.lit(0))
    rows = rows.select("doc_id", "part", "text_key", "fails", "n", good.alias("good"), bad.alias("bad"))
    groups = rows.groupBy("text_key", "part", "fails", "good", "bad").agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    # Of each text: the smallest id, and per group the rows that have it.
    first = groups.groupBy("text_key").agg(F.min("first.doc_id").alias("id"), F.max(F.col("first.doc_id").isNull()).alias("none"))
    first = first.select(F.col("text_key").alias("k"), F.when(~F.col("none"), F.col("id")).alias("id"))
    groups = groups.join(first, F.col("text_key") == F.col("k"))
    kept = F.when(F.col("first.doc_id").eqNullSafe(F.col("id")), F.col("first.n")).otherwise(0)
    both = F.array(F.struct(F.col("fails"), kept.alias("n")), F.struct((F.col("fails") + REPEATS).alias("fails"), (F.col("n") - kept).alias("n")))
    return groups.select("part", "good", "bad", F.inline(both)).groupBy("part", "fails").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("bad")).alias("toxic"))


def shapley_weights(filters: int) -> list[list[int]]:
    """What each coalition's removals add to each filter's Shapley value, times the number of orders.

    The values minimise the squared error of a sum of one value per filter
    over all proper coalitions, weighted by the Shapley kernel
    (m - 1) / (C(m, s) s (m - s)), given that they add up to what all filters
    remove. The normal equations with that constraint are solved in
    fractions, for the removals of all coalitions at once.
    """
    everything = (1 << filters) - 1
    rows = [[Fraction(0)] * (filters + 1 + everything + 1) for _ in range(filters + 1)]
    for coalition in range(1, everything):
        size = coalition.bit_count()
        weight = Fraction(filters - 1, comb(filters, size) * size * (filters - size))
        inside = [i for i in range(filters) if coalition >> i & 1]
        for i in inside:
            for j in inside:
                rows[i][j] += weight
            rows[i][filters + 1 + coalition] += weight
    for i in range(filters):
        rows[i][filters] = rows[filters][i] = Fraction(1)
    rows[filters][filters + 1 + everything] = Fraction(1)
    for i in range(filters + 1):
        pivot = next(r for r in range(i, filters + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(filters + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [[int(x * factorial(filters)) for x in row[filters + 1 :]] for row in rows[:filters]]


def audit_orders(failures: DataFrame, names: str) -> DataFrame:
    """Per ``part``, ``filter_order`` and ``step``: what the step's filter does there.

    ``failures`` holds ``part``, ``fails`` (one bit per letter of ``names``),
    ``n``, ``good`` and ``toxic``. ``kept`` documents are left after the
    step, ``removed`` ones go in it, ``redundant`` ones fail its filter but
    went before, ``unique_fails`` fail no other filter; ``good_lost`` and
    ``toxic_lost`` are among the removed. ``shapley`` is what the filter
    removes, summed over all orders.
    """
    count = 1 << len(names)
    coalition = F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    table = failures.withColumn("coalition", coalition)
    hit = (F.col("fails").bitwiseAND(F.col("coalition")) != 0).cast("long")
    sums = [F.sum(hit * F.col(c)).alias(c) for c in ("n", "good", "toxic")]
    table = table.groupBy("part", "coalition").agg(*sums, F.sum("n").alias("total"))
    # The coalitions of a part as arrays, from none to all filters.
    table = table.groupBy("part").agg(F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("coalition", "n", "good", "toxic"))).alias("gone"))
    steps = []
    for order in permutations(range(len(names))):
        before = 0
        for step, bit in enumerate(order, 1):
            steps.append({"filter_order": "".join(names[i] for i in order), "step": step, "bit": bit, "own": 1 << bit, "before": before, "after": before | 1 << bit})
            before |= 1 << bit
    every_step = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, bit: int, own: int, before: int, after: int>>")
    values = F.array(*[sum((F.lit(w) * F.col("gone.n")[c] for c, w in enumerate(weights) if w), F.lit(0).cast("long")) for weights in shapley_weights(len(names))])
    table = table.select("part", "total", "gone", values.alias("values"), F.inline(every_step))

    def gone(what: str, coalition: Column) -> Column:
        return F.get(F.col(f"gone.{what}"), coalition)

    removed = gone("n", F.col("after")) - gone("n", F.col("before"))
    return table.select(
        "part", "filter_order", "step",
        (F.col("total") - gone("n", F.col("after"))).alias("kept"),
        removed.alias("removed"),
        (gone("n", F.col("own")) - removed).alias("redundant"),
        (gone("n", F.lit(count - 1)) - gone("n", F.lit(count - 1) - F.col("own"))).alias("unique_fails"),
        (gone("good", F.col("after")) - gone("good", F.col("before"))).alias("good_lost"),
        (gone("toxic", F.col("after")) - gone("toxic", F.col("before"))).alias("toxic_lost"),
        F.get("values", F.col("bit")).alias("shapley"),
    )


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five filters in all their orders, per source of the documents."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_orders(tabulate_failures(docs, labels), "".join(FILTERS))
