"""Links between rows that are near, and the groups that links form."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.batches import store

BLOCK_ROWS = 4096
PAIRS_AT_ONCE = 2_000_000


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For rows 0 to ``size`` - 1 linked by index pairs: the first row of each one's group."""
    root = np.arange(size)
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, higher := root[root]):
            root = higher


def whole_groups(frames: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Frames sorted by ``keys``, cut anew so that no group spans two of them."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        values = frame[keys].to_numpy()
        change = np.flatnonzero((values[1:] != values[:-1]).any(axis=1))
        if held and (held[-1][keys].iloc[-1].to_numpy() != values[0]).any():
            yield pd.concat(held, ignore_index=True)
            held = []
        if len(change):
            yield pd.concat([*held, frame.iloc[: change[-1] + 1]], ignore_index=True)
            held = [frame.iloc[change[-1] + 1 :]]
        else:
            held.append(frame)
    if held:
        yield pd.concat(held, ignore_index=True)


def bucket_links(members: DataFrame, codes: DataFrame, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Links that connect what is near within each bucket: ``node``, ``root``.

    ``members`` has the long columns ``table`` and ``key``, which name a
    bucket, and ``node``; ``codes`` has the ``code`` (long or binary) of each
    ``node``; ``near`` tells for two arrays of codes which rows are near. All pairs of a bucket are compared,
    but a group of near members leaves one link per member, not one per pair.
    Buckets above ``BLOCK_ROWS`` are split into blocks that meet pairwise, so
    no task holds more than two blocks of one bucket.

    The joins are merge joins: a node has a row per table, which Spark's size
    estimate leaves out, so it would send far too many rows through the driver.
    """
    bucket = ["table", "key"]
    sizes = members.groupBy(*bucket).agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK_ROWS)
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    meet = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(F.least("own", other).alias("a"), F.greatest("own", other).alias("b")),
    )
    dealt = members.join(sizes.hint("merge"), bucket).join(codes.hint("merge"), "node").withColumn("blocks", blocks).withColumn("own", own)
    dealt = dealt.select(*bucket, "node", "code", F.explode(meet).alias("pair")).select(*bucket, "pair.a", "pair.b", "node", "code")
    keys = [*bucket, "a", "b"]

    def compare(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, keys):
            values = frame[keys].to_numpy()
            codes, nodes = frame["code"].to_numpy(), frame["node"].to_numpy()
            if codes.dtype == object:
                codes = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
            starts = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]).any(axis=1)])
            ends = np.repeat(np.r_[starts[1:], len(values)], np.diff(np.r_[starts, len(values)]))
            found, held = [np.empty((2, 0), np.int64)], 0
            first, step = np.arange(len(values)), 1
            while len(first := first[first + step < ends[first]]):
                for part in np.array_split(first, 1 + len(first) // PAIRS_AT_ONCE):
                    hits = part[near(codes[part], codes[part + step])]
                    found.append(np.stack([hits, hits + step]))
                    held += len(hits)
                if held > PAIRS_AT_ONCE:
                    root = local_roots(len(values), *np.concatenate(found, axis=1))
                    rest = np.flatnonzero(root != np.arange(len(root)))
                    found, held = [np.stack([rest, root[rest]])], 0
                step += 1
            root = local_roots(len(values), *np.concatenate(found, axis=1))
            rest = np.flatnonzero(nodes != nodes[root])
            yield pd.DataFrame({"node": nodes[rest], "root": nodes[root[rest]]})

    grouped = dealt.repartition(*keys).sortWithinPartitions(*keys)
    return grouped.mapInPandas(compare, "node long, root long").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every linked node but the smallest of each group.

    ``component`` is the smallest node reachable over ``links`` (long columns
    ``node`` and ``root``). Neighbours move to their smallest neighbour,
    alternately on the side of larger and of smaller ones, until every group
    is a star. Each step is written to the shared workspace. Its files hold
    many repeated roots and are much smaller than their rows, so no join
    decides by file size to send one side through the driver.
    """
    pair = [F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")]
    stars = store(links.where("node != root").select(*pair).distinct())
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return stars.withColumnRenamed("root", "component")
        state = now
        both = stars.union(stars.select("root", "node"))
        low = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        larger = both.where("root > node").join(low.hint("merge"), "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        low = larger.groupBy("node").agg(F.min("root").alias("low"))
        moved = larger.join(low.hint("merge"), "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("low").alias("root"))
        stars = store(moved.where("node != root").distinct())
