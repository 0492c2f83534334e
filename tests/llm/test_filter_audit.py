"""The filter audit against filters applied one after the other. All texts are made up."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from tests.llm.conftest import prose
from tripcast.llm.filter_audit import FILTERS, audit_orders, filter_audit, shapley_weights, tabulate_failures


def made_up_rows(seed: int) -> list[tuple]:
    """Texts that fail different filters, copies, odd rows and repeated rows."""
    draw = random.Random(seed)
    rows = [(i, " ".join(f"w{draw.randrange(size)}" for _ in range(words)), draw.choice(["a", "b", None, ""]))
            for i, (words, size) in enumerate(draw.choices([(250, 9999), (250, 60), (90, 9999), (90, 9)], k=60))]
    rows += [(100 + i, f"{text} {draw.choice(['$', 'ABCDEFGHIJKLMNOP' * 9, 'é ' * 30])}", part) for i, text, part in rows[:30]]
    rows += [(200 + i, text, draw.choice(["a", "b"])) for i, text, _ in draw.choices(rows, k=40)]
    return [*rows, (300, None, "a"), (301, "", "b"), (302, " \n", None), rows[3], rows[3], (303, prose(1, 30_000), "a")]


def one_after_the_other(docs: list[tuple], marks: dict) -> dict:
    """Every order of the filters, applied document by document."""
    first: dict = {}
    for i, text, _ in docs:
        first[text or ""] = min(first.get(text or "", i), i)
    rows = []
    for i, text, part in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < i}
        rows.append((part or "", {f for f, failed in fails.items() if failed}, marks.get(i, (0, 0))))
    found = {}
    for part in {p for p, _, _ in rows}:
        own, total = [r for r in rows if r[0] == part], dict.fromkeys(FILTERS, 0)
        for order in map("".join, permutations(FILTERS)):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[1]]
                left = [r for r in left if letter not in r[1]]
                failing = sum(letter in r[1] for r in own)
                total[letter] += len(gone)
                found[part, order, step] = [len(left), len(gone), failing - len(gone), sum(r[1] == {letter} for r in own), sum(r[2][0] for r in gone), sum(r[2][1] for r in gone)]
        for (p, order, step), row in found.items():
            if p == part:
                row.append(total[order[step - 1]])
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_counts_equal_applying_the_filters_in_turn(spark, seed, tmp_path):
    rows = made_up_rows(seed)
    marks = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, 300, 2)}
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, n long, fails string")
    labels = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in marks.items()], "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    found = {(r.part, r.filter_order, r.step): list(r[3:]) for r in filter_audit(spark, str(tmp_path)).collect()}
    assert found == one_after_the_other(rows, marks)
    assert audit_orders(tabulate_failures(docs.limit(0), labels), "ABCDE").count() == 0


def test_documents_without_id_count_as_the_smallest(spark):
    docs = spark.createDataFrame([(None, "same", "a"), (1, "same", "a"), (2, "same", "b")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = {(r["part"], r["fails"]): r["n"] for r in tabulate_failures(docs, labels).where("n > 0").collect()}
    assert rows == {("a", 1): 1, ("a", 17): 1, ("b", 17): 1}


def test_shapley_weights_are_those_of_all_orders():
    for size in (2, 3, 5):
        expected = [[0] * (1 << size) for _ in range(size)]
        for order in permutations(range(size)):
            before = 0
            for bit in order:
                expected[bit][before | 1 << bit] += 1
                expected[bit][before] -= 1
                before |= 1 << bit
        assert [row[1:] for row in shapley_weights(size)] == [row[1:] for row in expected]
