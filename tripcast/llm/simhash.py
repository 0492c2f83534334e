"""Near-duplicate documents by SimHash fingerprints and a covering search.

The search hashes each fingerprint under bit masks built so that any few
positions are all left out by at least one mask: every pair of fingerprints
within the radius shares a bucket, none is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.batches import store, text_slices
from tripcast.llm.graph import bucket_links, connected_components

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 65_536


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text: each bit set in over half the shingles' hashes.

    Shingles are runs of ``shingle_words`` words in A-Z lower-cased text, all
    words if there are fewer; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size + 1) - 1
    starts = ends - size
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = map(slice, starts[at : at + SHINGLES_AT_ONCE].tolist(), ends[at : at + SHINGLES_AT_ONCE].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(starts), bitorder="little").tobytes(), "little")


def covering_masks(radius: int) -> list[int]:
    """2^(radius+1) - 1 masks; any ``radius`` bit positions are absent from one of them.

    Each position gets a non-zero vector of ``radius`` + 1 bits. The mask of a
    vector v keeps the positions whose vector has an odd overlap with v. Any
    ``radius`` vectors leave some v that overlaps all of them evenly.
    """
    vectors = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(BITS) if (v & (1 + i % vectors)).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


TEXT_KEY = "xxhash64(text)"  # tells apart texts that share an id


def fingerprint_groups(docs: DataFrame, shingle_words: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of every document, and what each fingerprint is linked to.

    The first table has ``doc_id`` and ``code`` per document, the second
    ``code`` and ``first`` per fingerprint: the smallest (``doc_id``,
    ``text_key``) reachable over links. Fingerprints are linked, not ids, so
    unrelated texts with the same id stay apart. Rows without an id link nothing.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            codes = np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(codes)], names=["doc_id", "text_key", "code"])

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count((a ^ b).view(np.uint64)) <= radius

    coded = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.expr(TEXT_KEY).alias("text_key"), "text")
    coded = store(coded.mapInArrow(run, "doc_id long, text_key long, code long"))
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key"))
    distinct = store(coded.groupBy("code").agg(F.min(named).alias("first")).withColumn("node", F.col("code")))
    masks = F.array(*[
        F.struct(F.lit(i).cast("long").alias("table"), F.col("code").bitwiseAND(F.lit(_signed(mask))).alias("key"))
        for i, mask in enumerate(covering_masks(radius))
    ])
    members = distinct.where("first is not null").select("node", F.explode(masks).alias("m")).select("m.table", "m.key", "node")
    stars = connected_components(bucket_links(members, distinct.select("node", "code"), near))
    grouped = distinct.join(stars, "node", "left").select("code", "first", F.coalesce("component", "node").alias("component"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("first"))
    return coded, grouped.drop("first").join(firsts, "component").select("code", "first")


def simhash_components(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` per document.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id reachable over links, the own one if
    there are none. A null text counts as empty, and empty texts link like any
    others. Repeated rows come out once each. A row without an id takes the
    component of its fingerprint. Other columns are ignored.
    """
    coded, groups = fingerprint_groups(docs, shingle_words, radius)
    fingerprint = F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint")
    return coded.join(groups, "code").select("doc_id", fingerprint, F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Of repeated rows of that document one stays. Unrelated texts that share an
    id are different documents. Rows without an id cannot stand for a group
    and all stay.
    """
    _, groups = fingerprint_groups(docs, shingle_words, radius)
    kept = groups.where("first is not null").select("first.doc_id", "first.text_key").distinct()
    keyed = docs.where("doc_id is not null").select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.expr(TEXT_KEY).alias("text_key"))
    named = keyed.join(kept, ["doc_id", "text_key"], "left_semi").dropDuplicates(["doc_id", "text_key"])
    return named.select("row.*").unionByName(docs.where("doc_id is null"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles, 4 bits."""
    return simhash_components(spark.read.parquet(f"{tables_dir}/documents.parquet"))
