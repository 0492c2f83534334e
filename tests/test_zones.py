"""Zones and sampling against brute-force computations in NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tripcast.operators import spatial
from tripcast.sources.tables import load_all_trips


def test_nearest_zone_matches_brute_force(spark, odd):
    # Made-up centroids for the test.
    rng = np.random.default_rng(5)
    centroids = [(i, 40.6 + 0.3 * rng.random(), -74.1 + 0.4 * rng.random()) for i in range(37)]
    # A duplicated centre: ties must go to the lower id.
    centroids.append((37, centroids[3][1], centroids[3][2]))
    trips = load_all_trips(spark, odd)
    got = spatial.assign_zones(trips, centroids).select(
        "pickup_latitude", "pickup_longitude", "pickup_cluster").collect()
    c = np.array([(lat, lon) for _, lat, lon in centroids])
    for r in got:
        if r.pickup_latitude is None or r.pickup_longitude is None:
            assert r.pickup_cluster is None
            continue
        d = (c[:, 0] - r.pickup_latitude) ** 2 + (c[:, 1] - r.pickup_longitude) ** 2
        assert r.pickup_cluster == int(np.argmin(d))


def test_sample_is_without_replacement_and_exact_size(spark):
    points = spark.range(50000).select((F.col("id") * 1.0).alias("lat"), F.lit(0.0).alias("lon"))
    sample = spatial.sample_points(points, 1000, seed=11)
    rows = sample.collect()
    assert len(rows) == 1000 and len({r.lat for r in rows}) == 1000
    again = spatial.sample_points(points, 1000, seed=11).collect()
    assert sorted(r.lat for r in rows) == sorted(r.lat for r in again)
    assert spatial.sample_points(points, 60000, seed=11).count() == 50000


def test_sample_does_not_depend_on_partitions(spark):
    points = spark.range(20000).select((F.col("id") % 9000).cast("double").alias("lat"), F.lit(0.0).alias("lon"))
    draws = []
    for parts in (3, 32):
        draws.append(sorted(r.lat for r in spatial.sample_points(points.repartition(parts), 1000, seed=11).collect()))
        spark.catalog.clearCache()
    assert draws[0] == draws[1] and len(set(draws[0])) > 900


def test_fit_zones_numbers_zones_by_position(spark, small):
    points = spatial.valid_points(load_all_trips(spark, small))
    zones = spatial.fit_zones(points, k=10, seed=1).orderBy("cluster").collect()
    assert [z.cluster for z in zones] == list(range(10))
    assert [(z.lat, z.lon) for z in zones] == sorted((z.lat, z.lon) for z in zones)
    assert sum(z.n_points for z in zones) == points.count()


def test_fitted_zones_are_a_local_optimum(spark, small):
    points = spatial.sample_points(spatial.valid_points(load_all_trips(spark, small)), 500_000, 42)
    zones = spatial.fit_zones(points, k=100, seed=42).orderBy("cluster").collect()
    p = np.array([(r.lat, r.lon) for r in points.collect()])
    c = np.array([(z.lat, z.lon) for z in zones])
    nearest = ((p[:, None, :] - c[None, :, :]) ** 2).sum(-1).argmin(1)
    assert len({(z.lat, z.lon) for z in zones}) == 100
    assert all(z.n_points > 0 for z in zones)
    assert [z.n_points for z in zones] == [int((nearest == i).sum()) for i in range(100)]
    for i in range(100):
        assert np.abs(p[nearest == i].mean(0) - c[i]).max() <= 1e-3
