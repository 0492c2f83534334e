"""Personal data against the patterns applied one by one. All names, addresses and numbers are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tripcast.llm.personal import KINDS, personal_data_report, redact_personal_data, train_judge

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def card(draw: random.Random) -> str:
    head = "4" + "".join(draw.choices("0123456789", k=14))
    return next(head + d for d in "0123456789" if luhn(head + d))


def strict_spans(text: str) -> list[str]:
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            sound = {"email": True, "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255, "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}
            if sound[kind]:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [f for _, _, f in sorted(found)]


def made_up_docs() -> list[tuple]:
    draw = random.Random(3)
    rows = []
    for i in range(400):
        parts = {0: f"user{i}@mail{i % 9}.example.com", 1: ".".join(str(draw.randrange(256)) for _ in range(4)), 2: card(draw), 3: f"+1 ({draw.randrange(100, 999)}) 555-{draw.randrange(1000, 9999)}",
                 4: f"order {draw.randrange(10**12, 10**13)}", 5: "".join(draw.choices("0123456789abcdef", k=40)), 6: "300.1.2.3"}
        rows.append((i, f"é {prose(i, 9)} {parts[i % 7]} {prose(i + 1, 5)}"))
    odd = ["".join(draw.choices("01+@. -()a,", k=60)) for _ in range(300)]
    odd += ["a@b.c%d@e.f@g.h", "1.2.3.4.5.6.7.8", "0255.1.1.1 256.1.1.1", "+1 (555) 010-0199 10.0.0.1", "7" * 9000, "x" * 9000 + "@", "1 " * 9000, "+" * 3000, None, "", "+12-3(456).7890)"]
    return rows + [(1000 + i, t) for i, t in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in made_up_docs()], "doc_id long, text string, n_chars long, kind string")


def test_strict_finds_equal_the_patterns(spark, docs, tmp_path):
    inner = [(5000, f"pay {card(random.Random(8))} {card(random.Random(9))} now"), (5001, "the +1 (123) 555-0100 10.20.30.40 old"), (5002, "old user217 (at) mail3.example.com the")]
    more = spark.createDataFrame([(i, t, len(t), "x") for i, t in inner], docs.schema)
    everything = docs.union(more).union(docs.where("doc_id = 3"))
    everything.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in personal_data_report(spark, str(tmp_path)).collect()}
    for i, text in [*made_up_docs(), *inner]:
        spans = strict_spans(text or "")
        assert [found[i][f"n_{kind}"] for kind in KINDS] == [sum(s.startswith(kind) for s in spans) for kind in KINDS], text
        assert found[i]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest(), text
        assert set(spans) <= set(filter(None, found[i]["spans"].split(",")))
        if i < 1000:
            assert found[i]["spans"] == ",".join(spans)  # nothing is added to ordinary text
    assert [found[i]["spans"] for i in (5000, 5001, 5002)] == ["card:4:20,card:21:37", "phone:4:21,ip:22:33", "email:4:34"]
    assert personal_data_report(spark, str(tmp_path)).count() == everything.count()


def test_redacted_texts_keep_the_rest(spark, docs):
    redacted = {r["doc_id"]: r for r in redact_personal_data(docs).collect()}
    for i, text in made_up_docs()[:400]:
        expected, at = "", 0
        for kind, start, end in (s.split(":") for s in strict_spans(text)):
            expected, at = expected + text[at : int(start)] + f"[{kind}]", int(end)
        assert redacted[i]["text"] == expected + text[at:]
        assert redacted[i]["n_chars"] == len(redacted[i]["text"])
    assert redact_personal_data(docs.limit(0)).count() == 0
    assert len(redacted) == docs.count()


def test_judge_learns_from_every_match(spark):
    """Strict finds in few of many documents still count, whatever the documents' hashes."""
    hashed = F.xxhash64("doc_id", "text_key")
    spans = spark.range(24_000).select(F.col("id").alias("doc_id"), F.col("id").alias("text_key"), F.lit(1).cast("long").alias("copies"), F.lit(3).alias("kind"))
    spans = spans.withColumn("equal", hashed > int(0.8 * 2**63)).withColumns({
        "start": F.lit(4), "end": F.lit(16), "strict": F.lit(False), "sound": F.lit(True), "before": F.when(F.col("equal"), "call ").otherwise("order no. "),
        "match": F.lit("555 010 0199"), "after": F.lit(" ")})
    judge = train_judge(spans, rounds=1)
    assert judge is not None and set(judge.thresholds) == {3}
    assert judge.choose(spans).count() == spans.where("equal").count() > 1000
