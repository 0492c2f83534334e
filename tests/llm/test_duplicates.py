"""Near-duplicate groups against brute force over all pairs."""

from __future__ import annotations

import itertools
import math
import random
import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tripcast.llm import embeddings, graph
from tripcast.llm.edit_prints import alike_components, edit_fingerprint, edit_prints, likeness
from tripcast.llm.simhash import covering_masks, drop_near_duplicates, simhash_components


def smallest_reachable(nodes, links) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_long_chains_and_stars(spark):
    draw = random.Random(1)
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1400)] + [(draw.randint(2000, 2400), draw.randint(2000, 2400)) for _ in range(150)]
    draw.shuffle(links)
    expected = smallest_reachable({n for pair in links for n in pair}, links)
    found = graph.connected_components(spark.createDataFrame(links, "node long, root long")).collect()
    assert {r["node"]: r["component"] for r in found} == {n: c for n, c in expected.items() if n != c}


def broadcast_joins(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin")


def test_bucket_members_do_not_pass_through_the_driver(spark):
    """Spark takes exploded rows for a small table, however many there are."""
    codes = spark.range(50).select(F.col("id").alias("node"), F.col("id").alias("code"))
    tables = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(30).cast("long"))).alias("table")
    members = codes.select(tables, (F.col("code") % 5).alias("key"), "node")
    links = graph.bucket_links(members, codes, lambda a, b: a == b + 5)
    assert broadcast_joins(links) == 0
    assert broadcast_joins(members.join(codes, "node")) == 1  # what Spark does by itself


def test_no_four_bits_are_in_every_mask():
    masks = covering_masks(4)
    draw = random.Random(2)
    for _ in range(5000):
        bits = sum(1 << b for b in draw.sample(range(64), 4))
        assert any(not mask & bits for mask in masks)


def fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(graph, "BLOCK_ROWS", 7)  # buckets then span several blocks
    near = [(100 + i, prose(50, 400) + f" ending {i}") for i in range(60)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(near, "doc_id long, text string"))
    codes = {r["doc_id"]: fingerprint(r["text"]) for r in docs.where("doc_id is not null").collect()}
    links = [(a, b) for a, b in itertools.combinations(codes, 2) if (codes[a] ^ codes[b]).bit_count() <= 4]
    expected = smallest_reachable(codes, links)
    found = simhash_components(docs).collect()
    assert len(found) == docs.count()
    for row in found:
        if row["doc_id"] is not None:
            assert row["fingerprint"] == format(codes[row["doc_id"]], "016x")
            assert row["component_id"] == expected[row["doc_id"]]


def test_one_document_of_each_group_stays(odd_docs):
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in kept.collect()) == [-1, 0, 1, 2, 3, 4, 5, 6, 10, 11]
    assert drop_near_duplicates(odd_docs.limit(0)).count() == 0


def vector_links(rows) -> tuple[dict, dict]:
    usable = {i: np.array(v, float) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    units = {i: (v / abs(v).max()) / np.linalg.norm(v / abs(v).max()) for i, v in usable.items()}
    links = [(a, b) for a, b in itertools.combinations(units, 2) if len(units[a]) == len(units[b]) and units[a] @ units[b] >= 0.9]
    count = {i: sum(i in pair for pair in links) for i, _ in rows}
    return count, smallest_reachable([i for i, _ in rows], links)


def test_visits_are_made_in_bounded_frames():
    """Vectors without clusters visit nearly every cell; a task never holds all those rows."""
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(300, 64))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    frame = pd.DataFrame({"node": range(1000), "copies": 1, "v": list(draw.normal(size=(1000, 64)))})
    sizes = [len(part) for part in embeddings.cell_visits([frame], centres, 0.9)]
    assert sum(sizes) > 100_000
    assert max(sizes) <= 1.1 * embeddings.VISITS_AT_ONCE


def test_unrelated_texts_with_one_id_both_stay(spark):
    one, other = prose(1, 80), prose(2, 80)
    rows = [(7, one), (7, other), (7, one), (9, other), (3, None), (3, prose(3, 60))]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(7, one), (7, other), (3, None), rows[5]], key=str)


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 25)
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 10)
    draw = random.Random(3)
    rows = [(1, [1.0, 0.0, 0.0, 0.0]), (2, None), (3, []), (4, [0.0] * 4), (5, [math.nan, 1.0, 1.0, 1.0]), (6, [None, 1.0, 1.0, 1.0]), (7, [math.inf, 0.0, 0.0, 0.0])]
    rows += [(8, [1.0, 0.0]), (9, [2.0, 0.1]), (10, [1e300, 1e299, 0.0, 0.0]), (11, [1.0, 0.0, 0.0, 0.0])]
    rows += [(i, [draw.gauss(0, 1) for _ in range(4)]) for i in range(12, 260)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("node", F.lit("x"))
    count, group = vector_links(rows)
    found = embeddings.link_vectors(vectors).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == {i: (count[i], group[i], i == group[i]) for i, _ in rows}
    assert embeddings.link_vectors(vectors.limit(0)).count() == 0


def test_edit_fingerprints_follow_likeness(spark, odd_docs):
    text = prose(5, 900)
    prints = edit_prints([text, "Now " + text, text[:2500] + prose(6, 900), prose(7, 900)])
    same = [(prints[0] == other).mean() for other in prints]
    assert same[0] == 1 and same[1] > 0.8 and 0.15 < same[2] < same[1] and same[3] < same[2]
    found = odd_docs.select("doc_id", "text", edit_fingerprint("text").alias("fingerprint"))
    assert found.groupBy(F.coalesce("text", F.lit(""))).agg(F.countDistinct("fingerprint").alias("n")).where("n > 1").count() == 0
    assert found.select(likeness("fingerprint", "fingerprint").alias("s")).where("s < 1").count() == 0
    groups = {r["fingerprint"]: r["component_id"] for r in alike_components(found).collect()}
    assert {r["doc_id"]: groups[r["fingerprint"]] for r in found.collect()}[9] == 1
    assert alike_components(found.limit(0)).count() == 0
