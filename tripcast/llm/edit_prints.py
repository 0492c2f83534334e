"""Document fingerprints that stay alike under edits.

A text is cut into blocks where its own characters say so. Over each block
runs a walk that repeats or passes each character by shared random bits: two
blocks a few edits apart soon walk in step again, so their walks differ in
few places. Short runs of the walks are sampled into a fixed number of
slots; the share of equal slots tells how alike two texts are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.llm.graph import bucket_links, connected_components

SLOTS = 128
RUN_STEPS = 8
LONGEST_BLOCK = 512
CHARACTERS_AT_ONCE = 2_000_000
BANDS, BAND_SLOTS = 12, 3
SEED = 20_240_229

_random = np.random.default_rng(SEED)
# Whether the walk passes a character, per step and character class; it stays on class 0, a block's end.
_PASS = _random.integers(0, 2, (3 * LONGEST_BLOCK, 256), np.int32)
_PASS[:, 0] = 0
_BAND = [_random.choice(SLOTS, BAND_SLOTS, replace=False).tolist() for _ in range(BANDS)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _blocks(points: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of blocks: cut after about every 64th group of three characters."""
    cut = np.zeros(len(points), bool)
    groups = points[:-2] * np.uint64(0x9E3779B97F4A7C15) + points[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + points[2:] * np.uint64(0x165667B19E3779F9)
    cut[2:] = _mixed(groups) >> np.uint64(58) == 0
    starts = np.r_[0, ends[:-1]]
    for early in (starts, starts + 1):  # there a group would reach into the text before
        cut[early[early < len(points)]] = False
    cut[ends[ends > starts] - 1] = True
    stops = np.flatnonzero(cut) + 1
    begins = np.r_[0, stops[:-1]]
    parts = -(-(stops - begins) // LONGEST_BLOCK)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begins = np.repeat(begins, parts) + number * LONGEST_BLOCK
    return begins, np.minimum(begins + LONGEST_BLOCK, np.repeat(stops, parts))


def edit_prints(texts: list[str]) -> np.ndarray:
    """One row of ``SLOTS`` bytes per text; a slot that nothing was sampled into is 0."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    ends = np.cumsum([len(t) for t in texts])
    least = np.full(len(texts) * SLOTS, np.iinfo(np.uint64).max)
    if len(points):
        start, stop = _blocks(points, ends)
        text = np.searchsorted(ends, start, side="right") * SLOTS
        order = np.arange(len(start))
        walked = np.zeros(len(points) + len(start), np.uint8)
        walked[np.arange(len(points)) + np.repeat(order, stop - start)] = _mixed(points) % np.uint64(255) + np.uint64(1)
        at = start + order
        for step in range(0, len(_PASS), RUN_STEPS):
            run = np.full(len(at), step + 1, np.uint64)
            for passes in _PASS[step : step + RUN_STEPS]:
                here = walked[at]
                run *= np.uint64(0x100000001B3)
                run += here
                at += passes[here]
            run = _mixed(run * np.uint64(0x9E3779B97F4A7C15))
            np.minimum.at(least, text + (run % np.uint64(SLOTS)).astype(np.int64), run >> np.uint64(7))
            walking = walked[at] > 0
            at, text = at[walking], text[walking]
            if not len(at):
                break
    empty = least == np.iinfo(np.uint64).max
    return np.where(empty, 0, least % np.uint64(255) + np.uint64(1)).astype(np.uint8).reshape(len(texts), SLOTS)


@F.pandas_udf(T.StringType())
def edit_fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of each text as hex digits; a null text counts as empty."""
    texts = texts.fillna("")
    rows = []
    for _, part in texts.groupby(texts.str.len().cumsum() // CHARACTERS_AT_ONCE):
        rows += [row.tobytes().hex() for row in edit_prints(part.tolist())]
    return pd.Series(rows, dtype=object)


def _slots(prints: pd.Series) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(prints)), np.uint8).reshape(-1, SLOTS)


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    used = ((a > 0) | (b > 0)).sum(axis=1)
    return np.where(used == 0, 1.0, ((a == b) & (a > 0)).sum(axis=1) / np.maximum(used, 1))


@F.pandas_udf(T.DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """Share of equal slots of two fingerprints, 0 to 1; two empty texts are alike."""
    return pd.Series(_alike(_slots(one), _slots(other)))


@F.pandas_udf(T.ArrayType(T.LongType()))
def band_keys(prints: pd.Series) -> pd.Series:
    """One key per band of each fingerprint, from the band's slots.

    A slot that is empty takes the value of the next one that is not, so that
    short texts do not all share the keys of empty slots.
    """
    slots = _slots(prints)
    around = np.where(np.hstack([slots, slots]) > 0, np.arange(2 * SLOTS), 2 * SLOTS - 1)
    following = np.minimum.accumulate(around[:, ::-1], axis=1)[:, ::-1][:, :SLOTS] % SLOTS
    filled = np.take_along_axis(slots, following, axis=1).astype(np.int64)
    keys = filled[:, np.array(_BAND)] @ (256 ** np.arange(BAND_SLOTS))
    return pd.Series(list(keys))


def alike_components(prints: DataFrame, least_alike: float = 0.8) -> DataFrame:
    """``fingerprint`` and ``component_id`` of each different fingerprint.

    ``prints`` has ``doc_id`` and ``fingerprint``. Fingerprints that agree in
    one of ``BANDS`` samples of ``BAND_SLOTS`` slots are compared in full and
    link from ``least_alike`` on; a pair right at that likeness meets in some
    sample with a probability of 99.98 %. ``component_id`` is the smallest
    doc_id reachable over links.
    """
    distinct = prints.groupBy("fingerprint").agg(F.min(F.col("doc_id").cast("long")).alias("node"))

    members = distinct.where("node is not null").select("node", F.posexplode(band_keys("fingerprint")).alias("table", "key"))
    members = members.select(F.col("table").cast("long").alias("table"), "key", "node")
    codes = distinct.select("node", F.unhex("fingerprint").alias("code"))
    links = bucket_links(members, codes, lambda a, b: _alike(a, b) >= least_alike)
    groups = connected_components(links)
    return distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
