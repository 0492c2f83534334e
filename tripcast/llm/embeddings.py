"""Near-duplicate embeddings by spherical k-means cells.

Every vector belongs to the cell of its nearest centre. Two vectors within
the search angle can lie in different cells, but then at least one of them is
within half that angle of the border between the two: it visits the other's
cell. All pairs within the angle therefore meet in a cell, none is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.batches import store
from tripcast.llm.graph import connected_components, local_roots

# A vector is written once for every cell it visits. Without clusters in the data
# that is most cells, so they are as large as a task can well compare.
CELL_ROWS = 20_000
MOST_CELLS = 1024
BLOCK_ROWS = 16_384
ROWS_AT_ONCE = 512
VISITS_AT_ONCE = 32_768
# The centres are fitted on about this many vectors; they decide the speed, not the result.
SAMPLE_ROWS = 50_000
ROUNDING = 1e-9


def fit_centres(vectors: DataFrame, size: int, rows: int, seed: int) -> np.ndarray:
    """Unit centres of spherical k-means cells for the ``rows`` vectors of length ``size``."""
    cells = min(MOST_CELLS, max(1, rows // CELL_ROWS))
    if cells == 1:
        return np.eye(1, size)
    features = vectors.where(F.size("v") == size).select(array_to_vector("v").alias("features")).sample(min(1.0, SAMPLE_ROWS / rows), seed)
    centres = np.array(KMeans(k=cells, distanceMeasure="cosine", maxIter=10, seed=seed).fit(features).clusterCenters())
    return centres / np.linalg.norm(centres, axis=1, keepdims=True)


def cell_visits(frames: Iterable[pd.DataFrame], centres: np.ndarray, least_cosine: float) -> Iterator[pd.DataFrame]:
    """The rows of ``assign_cells`` for frames of vectors, about ``VISITS_AT_ONCE`` at a time."""
    half_chord = np.sqrt((1 - least_cosine) / 2)
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)
    for frame in frames:
        sizes = frame["v"].map(len).to_numpy()
        slices = np.arange(len(frame)) // max(1, VISITS_AT_ONCE // len(centres))  # each vector may visit every cell
        for (size, _), part in frame.groupby([sizes, slices]):
            units = np.stack(part["v"].to_numpy())
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            own, goes = np.full(len(units), -size), np.zeros((len(units), 1), bool)
            if size == centres.shape[1]:
                near = units @ centres.T
                own = near.argmax(axis=1)
                goes = near.max(axis=1, keepdims=True) - near <= half_chord * apart[own] + ROUNDING
                goes[np.arange(len(own)), own] = False
            visitor, cell = np.nonzero(goes)
            row = np.r_[np.arange(len(own)), visitor]
            bits = [b.tobytes() for b in np.packbits(goes, axis=1)]
            yield pd.DataFrame({
                "cell": np.r_[own, cell], "home": own[row], "node": part["node"].to_numpy()[row], "copies": part["copies"].to_numpy()[row],
                "visits": [bits[r] for r in row], "unit": [units[r] for r in row],
            })


def assign_cells(vectors: DataFrame, centres: np.ndarray, least_cosine: float) -> DataFrame:
    """A row per vector and cell that it lives in or visits.

    ``home`` is the vector's own cell and ``visits`` marks all cells it goes
    to, one bit each. Vectors of another length than the centres' share a cell
    of their own length, numbered below zero.
    """
    columns = "cell long, home long, node long, copies long, visits binary, unit array<double>"
    return vectors.select("node", "copies", "v").mapInPandas(lambda frames: cell_visits(frames, centres, least_cosine), columns)


def compare_cells(assigned: DataFrame, least_cosine: float) -> DataFrame:
    """Links found in the cells: per ``node`` a number of ``links`` and the ``root`` of its group there.

    Each cell is dealt into blocks of about ``BLOCK_ROWS`` rows, and every
    block that lives there meets every other one. A pair that meets in two
    cells counts in the lower one only.
    """
    at_home = F.col("cell") == F.col("home")
    sizes = assigned.groupBy("cell").agg(F.count(F.when(at_home, 1)).alias("living"), F.count(F.when(~at_home, 1)).alias("visiting"))
    sizes = sizes.select("cell", F.ceil(F.col("living") / BLOCK_ROWS).alias("h"), F.ceil(F.col("visiting") / BLOCK_ROWS).alias("w")).where("h > 0")
    block = F.when(at_home, F.pmod(F.xxhash64("node"), "h")).otherwise(F.col("h") + F.pmod(F.xxhash64("node"), "w"))
    others = F.sequence(F.lit(0).cast("long"), F.when(at_home, F.col("h") + F.col("w")).otherwise(F.col("h")) - 1)
    meet = F.transform(others, lambda o: F.struct(F.least("block", o).alias("a"), F.greatest("block", o).alias("b")))
    dealt = assigned.join(sizes, "cell").withColumn("block", block).withColumn("pair", F.explode(meet)).select(*assigned.columns, "block", "pair.a", "pair.b")

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        cell, a, b = key
        left = np.flatnonzero(frame["block"] == a)
        right = np.flatnonzero(frame["block"] == b)
        units, copies, home = np.stack(frame["unit"].to_numpy()), frame["copies"].to_numpy(), frame["home"].to_numpy()
        visits = np.unpackbits(np.frombuffer(b"".join(frame["visits"]), np.uint8).reshape(len(frame), -1), axis=1)
        links, root = np.zeros(len(frame), np.int64), np.arange(len(frame))
        for at in range(0, len(left), ROWS_AT_ONCE):
            rows = left[at : at + ROWS_AT_ONCE]
            i, j = np.nonzero(units[rows] @ units[right].T >= least_cosine)
            i, j = rows[i], right[j]
            once = i < j if a == b else ~((home[j] < cell) & (visits[i, np.maximum(home[j], 0)] > 0))
            i, j = i[once], j[once]
            links += np.bincount(i, copies[j], len(links)).astype(np.int64) + np.bincount(j, copies[i], len(links)).astype(np.int64)
            root = local_roots(len(root), np.r_[i, np.arange(len(root))], np.r_[j, root])
        linked = links > 0
        nodes = frame["node"].to_numpy()
        return pd.DataFrame({"node": nodes[linked], "links": links[linked], "root": nodes[root[linked]]})

    return dealt.groupBy("cell", "a", "b").applyInPandas(compare, "node long, links long, root long")


def link_vectors(vectors: DataFrame, least_cosine: float = 0.9, seed: int = 0) -> DataFrame:
    """Links and groups of ``vectors`` (``vec_id``, ``embedding``).

    Per row: ``vec_id``; ``n_links``, how many other rows have a cosine of at
    least ``least_cosine`` in double precision; ``component_id``, the smallest
    id reachable over links, itself included; ``kept``, true for the id that
    represents its group. Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, nor do vectors of different
    lengths. Exact copies are compared once and counted. Rows without an id
    and other columns are ignored.
    """
    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = F.array_max(F.transform("v", F.abs))
    rows = rows.withColumn("largest", largest).withColumn("v", F.when(finite & (F.col("largest") > 0), F.transform("v", lambda x: x / F.col("largest"))))
    distinct = store(rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    commonest = distinct.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "size").first()
    found = distinct.select("node", F.lit(0).cast("long").alias("links"), F.col("node").alias("root"))
    if commonest:
        centres = fit_centres(distinct, commonest["size"], commonest["rows"], seed)
        assigned = store(assign_cells(distinct, centres, least_cosine))
        found = store(compare_cells(assigned, least_cosine))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "root"))
    nodes = distinct.join(links, "node", "left").join(groups, "node", "left")
    joined = rows.select("vec_id", "v").join(nodes, "v", "left")
    component = F.coalesce("component", "node", "vec_id")
    return joined.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9."""
    return link_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
