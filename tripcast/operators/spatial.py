"""Endpoint point clouds, the fitted rotation and the fitted zones.

The rotation is the principal-axes transform of all trip endpoints, fitted in
one aggregate (means, sample variances and covariance) and applied as linear
column expressions. Zones are k-means centroids on raw degrees; trips are
assigned to the nearest centroid by a vectorised search over the k centroids
inside each task, so assignment needs no join and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_endpoints(df: DataFrame) -> DataFrame:
    """Pickup and dropoff points as one table (id, split, end, lat, lon).

    A single scan emits two rows per trip (``UNION ALL`` without reading the
    table twice); null and (0, 0) points are kept.
    """
    ends = F.array(
        F.struct(F.lit("pickup").alias("end"), F.col("pickup_latitude").alias("lat"),
                 F.col("pickup_longitude").alias("lon")),
        F.struct(F.lit("dropoff").alias("end"), F.col("dropoff_latitude").alias("lat"),
                 F.col("dropoff_longitude").alias("lon")),
    )
    keep = [c for c in ("id", "split") if c in df.columns]
    return df.select(*keep, F.inline(ends))


def valid_points(df: DataFrame) -> DataFrame:
    """Endpoints with both coordinates present."""
    return stack_endpoints(df).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def _oriented(a: Column, b: Column) -> tuple[Column, Column]:
    """Negate the axis (a, b) when its larger-magnitude loading is negative."""
    sign = F.when(F.abs(a) >= F.abs(b), F.signum(a)).otherwise(F.signum(b))
    return a * sign, b * sign


def fit_rotation(df: DataFrame) -> DataFrame:
    """Principal axes of all endpoints, centred and unscaled, as one row.

    theta = 1/2 atan2(2 cov(lat, lon), var(lat) - var(lon)) with sample
    statistics; axis0 = (cos theta, sin theta), axis1 = (-sin theta, cos theta)
    as (lat, lon) loadings, each oriented so its larger loading is positive.
    """
    stats = valid_points(df).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("lat").alias("mean_lat"),
        F.avg("lon").alias("mean_lon"),
        F.var_samp("lat").alias("var_lat"),
        F.var_samp("lon").alias("var_lon"),
        F.covar_samp("lat", "lon").alias("cov"),
    )
    theta = 0.5 * F.atan2(2.0 * F.col("cov"), F.col("var_lat") - F.col("var_lon"))
    a0 = _oriented(F.cos(theta), F.sin(theta))
    a1 = _oriented(-F.sin(theta), F.cos(theta))
    return stats.select(
        "n_points", "mean_lat", "mean_lon",
        a0[0].alias("axis0_lat"), a0[1].alias("axis0_lon"),
        a1[0].alias("axis1_lat"), a1[1].alias("axis1_lon"),
    )


@dataclass(frozen=True)
class Rotation:
    mean_lat: float
    mean_lon: float
    axis0_lat: float
    axis0_lon: float
    axis1_lat: float
    axis1_lon: float

    @classmethod
    def from_row(cls, row) -> "Rotation":
        return cls(*(float(row[f]) if row[f] is not None else math.nan for f in
                     ("mean_lat", "mean_lon", "axis0_lat", "axis0_lon", "axis1_lat", "axis1_lon")))

    def project(self, lat: Column, lon: Column) -> tuple[Column, Column]:
        dlat = lat - F.lit(self.mean_lat)
        dlon = lon - F.lit(self.mean_lon)
        return (dlat * self.axis0_lat + dlon * self.axis0_lon,
                dlat * self.axis1_lat + dlon * self.axis1_lon)


def rotate_endpoints(df: DataFrame, rotation: Rotation) -> DataFrame:
    """Add pickup and dropoff coordinates in the fitted axes, and ``pca_manhattan``."""
    p0, p1 = rotation.project(F.col("pickup_latitude"), F.col("pickup_longitude"))
    d0, d1 = rotation.project(F.col("dropoff_latitude"), F.col("dropoff_longitude"))
    return (
        df.withColumn("pickup_pca0", p0).withColumn("pickup_pca1", p1)
        .withColumn("dropoff_pca0", d0).withColumn("dropoff_pca1", d1)
        .withColumn("pca_manhattan", F.abs(F.col("dropoff_pca1") - F.col("pickup_pca1"))
                    + F.abs(F.col("dropoff_pca0") - F.col("pickup_pca0")))
    )


def sample_points(points: DataFrame, n: int = 500_000, seed: int = 42) -> DataFrame:
    """Uniform sample without replacement of exactly min(n, N) points, as (lat, lon).

    Every point draws a key from a hash of the seed, its own columns and a
    running number among exact repeats, and the n smallest keys win. The
    sample so depends on the points alone, not on how they are partitioned.
    To avoid sorting the whole population, only keys below a threshold are
    sorted, chosen so that more than n survive with overwhelming probability;
    if too few do, the sort runs over all points, so the size is always exact.
    """
    pop = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    total = pop.count()
    if total <= n:
        return pop.select("lat", "lon")
    repeat = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("_copy")
    copies = pop.groupBy(*pop.columns).agg(F.count(F.lit(1)).alias("_copies")).select(*pop.columns, repeat)
    keyed = copies.select("lat", "lon", F.xxhash64(F.lit(seed), *copies.columns).alias("_key"))
    # Expected survivors n + 10 standard deviations + a constant margin.
    share = min(1.0, (n + 10.0 * math.sqrt(n) + 1000.0) / total)
    threshold = int(-(2**63) + share * (2**64 - 1025))
    drawn = keyed.where(F.col("_key") <= threshold).orderBy("_key", "lat", "lon").limit(n).select("lat", "lon")
    drawn = drawn.persist(StorageLevel.MEMORY_AND_DISK)
    if drawn.count() == n:
        return drawn
    drawn.unpersist()
    return keyed.orderBy("_key", "lat", "lon").limit(n).select("lat", "lon")


# Points per block of the nearest-centroid search: a block's distance matrix
# holds NEAREST_BLOCK x k doubles.
NEAREST_BLOCK = 8192


def nearest_zone(lat: Column, lon: Column, centroids: list[tuple[int, float, float]]) -> Column:
    """Cluster id of the nearest centroid by squared degrees, ties to the lowest id.

    An Arrow-batched pandas UDF: each batch of points is compared with all k
    centroids at once in NumPy (dy*dy + dx*dx, the first minimum in id order),
    in blocks so that memory stays at a block times k. The centroids travel
    with the function; no join and no shuffle. A null or NaN coordinate gives
    a null cluster.
    """
    if not centroids:
        return F.lit(None).cast("int")
    ordered = sorted(centroids)
    ids = np.array([c for c, _, _ in ordered], dtype=np.int64)
    clat = np.array([a for _, a, _ in ordered], dtype=np.float64)
    clon = np.array([b for _, _, b in ordered], dtype=np.float64)

    @F.pandas_udf("int")
    def nearest(la: pd.Series, lo: pd.Series) -> pd.Series:
        y = la.to_numpy(dtype=np.float64, na_value=np.nan)
        x = lo.to_numpy(dtype=np.float64, na_value=np.nan)
        out = np.zeros(len(y), dtype=np.int64)
        for start in range(0, len(y), NEAREST_BLOCK):
            dy = y[start:start + NEAREST_BLOCK, None] - clat[None, :]
            dx = x[start:start + NEAREST_BLOCK, None] - clon[None, :]
            out[start:start + NEAREST_BLOCK] = ids[np.argmin(dy * dy + dx * dx, axis=1)]
        result = pd.Series(out, dtype="Int32")
        result[np.isnan(y) | np.isnan(x)] = pd.NA
        return result

    return nearest(lat, lon)


def assign_zones(df: DataFrame, centroids: list[tuple[int, float, float]]) -> DataFrame:
    """Add ``pickup_cluster`` and ``dropoff_cluster`` by nearest centroid."""
    return df.withColumn(
        "pickup_cluster", nearest_zone(F.col("pickup_latitude"), F.col("pickup_longitude"), centroids)
    ).withColumn(
        "dropoff_cluster", nearest_zone(F.col("dropoff_latitude"), F.col("dropoff_longitude"), centroids)
    )


# Sample points per k-means partition. The sample is bounded, so its
# partition count follows from its size alone and the fit does not depend on
# the cluster's size.
POINTS_PER_PARTITION = 32_768


# Rounds that each partition runs on its own points before centres are merged.
LOCAL_ROUNDS = 20
MERGES = 30
# How far a step over all points goes towards the means. Below 2 every step still
# brings the points closer to their centres, and above 1 fewer steps are needed.
OVERSHOOT = 1.7


def moved_centres(points: DataFrame, centres: np.ndarray, rounds: int) -> np.ndarray:
    """Where ``rounds`` of k-means on each partition's own points take ``centres``, merged by point counts.

    With one round this is one exact step of k-means over all points. A task
    holds its own partition and returns at most one row per centre; a centre
    without points stays where it is.
    """
    k = len(centres)

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = np.concatenate([np.empty((0, 2)), *(f.to_numpy() for f in frames)])
        now = centres
        for _ in range(rounds):
            near = np.empty(len(own), np.int64)
            for start in range(0, len(own), NEAREST_BLOCK // 4):
                part = own[start:start + NEAREST_BLOCK // 4]
                near[start:start + len(part)] = ((part[:, :1] - now[:, 0]) ** 2 + (part[:, 1:] - now[:, 1]) ** 2).argmin(axis=1)
            n = np.bincount(near, minlength=k)
            sums = np.stack([np.bincount(near, own[:, i], k) for i in range(2)], axis=1)
            now = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], now)
        yield pd.DataFrame({"centre": np.arange(k), "n": n, "lat": sums[:, 0], "lon": sums[:, 1]}).query("n > 0")

    found = points.mapInPandas(run, "centre int, n long, lat double, lon double").toPandas().groupby("centre").sum()
    moved = centres.copy()
    moved[found.index] = found[["lat", "lon"]].to_numpy() / found[["n"]].to_numpy()
    return moved


def fit_zones(sample: DataFrame, k: int = 100, seed: int = 42, max_iter: int = 1000,
              tol: float = 3e-4, init_steps: int = 10) -> DataFrame:
    """k-means zones on raw degrees, numbered by ascending (lat, lon).

    The k-means|| start runs ``init_steps`` sampling rounds: far-off points
    (such as (0, 0)) dominate the first round's distances, and later rounds,
    once those are covered, draw candidates inside the city, so the start has
    k distinct centres. Each partition, a random part of the sample, then moves
    the centres by itself for some rounds, and the results are merged, until
    merging no longer brings them closer together. Steps over all points follow
    until no centre moves more than ``tol`` degrees (a local optimum: each
    centre is then the mean of its nearest points). The result has one row per
    zone with the number of sample points nearest to it.
    """
    sample = sample.select("lat", "lon").persist(StorageLevel.MEMORY_AND_DISK)
    parts = max(1, math.ceil(sample.count() / POINTS_PER_PARTITION))
    vec = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(sample.repartition(parts))
    vec = vec.persist(StorageLevel.MEMORY_AND_DISK)
    start = KMeans(k=k, seed=seed, maxIter=1, featuresCol="features", initMode="k-means||", initSteps=init_steps).fit(vec)
    points, now = vec.select("lat", "lon"), np.array(start.clusterCenters())
    rounds, least = LOCAL_ROUNDS, math.inf
    for step in range(max_iter):
        means = moved_centres(points, now, rounds)
        move = float(np.sqrt(((means - now) ** 2).sum(axis=1)).max())
        if rounds == 1 and move <= tol:
            now = means
            break
        now = means if rounds > 1 else now + OVERSHOOT * (means - now)
        if move <= tol or move >= least or step + 1 >= MERGES:
            rounds = 1
        least = min(least, move)
    centers = sorted((float(c[0]), float(c[1])) for c in now)
    centroids = [(i, lat, lon) for i, (lat, lon) in enumerate(centers)]
    # Points per zone: one aggregate with at most k result rows.
    counts = dict(
        vec.select(nearest_zone(F.col("lat"), F.col("lon"), centroids).alias("cluster"))
        .groupBy("cluster").count().collect()
    )
    vec.unpersist()
    sample.unpersist()
    rows = [(c, lat, lon, int(counts.get(c, 0))) for c, lat, lon in centroids]
    return sample.sparkSession.createDataFrame(rows, "cluster int, lat double, lon double, n_points bigint")
