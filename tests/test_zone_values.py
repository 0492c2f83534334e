"""Zone counts, flows and training statistics against the same figures computed in pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripcast.operators import aggregates, windows
from tripcast.plans import trip_reports as jobs
from tripcast.sources.tables import load_all_trips

HOUR = 3_600_000_000
MIN_COUNT = 5


@pytest.fixture(scope="module")
def trips(spark, small):
    """All trips in pandas with their zones and keys, worked out anew from the raw columns."""
    model = jobs.feature_model(spark, small)
    table = load_all_trips(spark, small).toPandas()
    centres = np.array([(lat, lon) for _, lat, lon in model.centroids])

    def zone(end: str) -> pd.Series:
        place = table[[f"{end}_latitude", f"{end}_longitude"]].to_numpy(float)
        nearest = ((place[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1).astype(float)
        return pd.Series(np.where(np.isnan(place).any(axis=1), np.nan, nearest))

    table["pickup_cluster"], table["dropoff_cluster"] = zone("pickup"), zone("dropoff")
    at = table["pickup_datetime"]
    table["hour_start"], table["nearest"] = at.dt.floor("h"), at.dt.round("h")
    table["pickup_hour"], table["pickup_date"] = at.dt.hour, at.dt.date.astype(str)
    table["log_trip_duration"] = np.log1p(table["trip_duration"].astype(float))
    return table


def zone_counts(trips: pd.DataFrame) -> dict:
    counts = {}
    for side in ("pickup", "dropoff"):
        for key, n in trips.groupby(["hour_start", f"{side}_cluster"]).size().items():
            counts[side, *key] = n
    return counts


def flow(counts: dict, side: str, nearest: pd.Timestamp, cluster: float) -> float:
    hours = [nearest + pd.Timedelta(hours=h) for h in (-1, 0, 1, 2)]
    found = [counts.get((side, h, cluster), 0) for h in hours]
    return float(np.mean([n for n in found if n])) if found[-1] else 0.0


def test_hourly_zone_counts(spark, small, trips):
    found = {(r.side, pd.Timestamp(r.hour_start), r.cluster): r.n_trips for r in jobs.hourly_zone_counts_report(spark, small).collect()}
    assert found == zone_counts(trips)


def test_zone_flow_of_a_worked_example(spark):
    hourly = spark.createDataFrame([("pickup", h * HOUR, 1, n) for h, n in [(8, 2), (9, 4), (11, 6), (13, 1)]],
                                   "side string, pickup_hour_start long, cluster int, n_trips long")
    found = {r.nearest_hour_start // HOUR: r.flow for r in windows.zone_flow(hourly).collect()}
    assert found == {6: 2.0, 7: 3.0, 9: 4.0, 11: 3.5}


def test_zone_flow_and_its_features(spark, small, trips):
    counts = zone_counts(trips)
    for r in jobs.zone_flow_report(spark, small).collect():
        assert r.flow == pytest.approx(flow(counts, r.side, pd.Timestamp(r.nearest_hour), r.cluster))
    found = jobs.zone_flow_features_report(spark, small).collect()
    expected = [(t.id, t.split, *(flow(counts, s, t.nearest, getattr(t, f"{s}_cluster")) for s in ("pickup", "dropoff"))) for t in trips.itertuples()]
    assert [tuple(r[:2]) for r in sorted(found)] == [e[:2] for e in sorted(expected)]
    assert np.allclose([r[2:] for r in sorted(found)], [e[2:] for e in sorted(expected)])


def test_zone_pickup_counts(spark, small, trips):
    city = trips[trips.pickup_longitude.between(-74.03, -73.75) & trips.pickup_latitude.between(40.63, 40.85)]
    found = {(r.split, r.cluster): r.n_trips for r in jobs.zone_pickup_counts_report(spark, small).collect()}
    assert found == city.groupby(["split", "pickup_cluster"]).size().to_dict()


@pytest.mark.parametrize("key", ["pickup_hour", "pickup_date", "pickup_cluster", "dropoff_cluster"])
def test_target_means_and_their_join(spark, small, trips, key):
    means = trips[trips.split == "train"].groupby(key)["log_trip_duration"].mean()
    rows = jobs.target_means_report(spark, small).where(F.col("key_name") == key).collect()
    kind = str if key == "pickup_date" else int
    assert {r.key_value: pytest.approx(r.log_trip_duration) for r in rows} == {str(kind(k)): m for k, m in means.items()}
    column = f"log_trip_duration_gby_{key}"
    found = jobs.join_target_means_report(spark, small).select("id", "split", column).toPandas()
    expected = trips[["id", "split"]].assign(mean=trips[key].map(means))
    found, expected = (t.sort_values(list(t.columns)).iloc[:, 2].to_numpy(float) for t in (found, expected))
    assert np.allclose(found, expected, equal_nan=True)


def test_group_stats_and_their_join(spark, small, trips):
    keys = ["pickup_hour", "pickup_cluster"]
    sizes = trips[trips.split == "train"].groupby(keys).size()
    sizes = sizes[sizes > MIN_COUNT]
    stats = jobs.supported_group_stats_report(spark, small, MIN_COUNT).where("key_set = 'pickup_hour_pickup_cluster'").collect()
    assert {(r.pickup_hour, r.pickup_cluster): r.n_trips for r in stats} == sizes.to_dict()
    found = jobs.join_group_stats_report(spark, small, MIN_COUNT).select("id", "split", "cnt_pickup_hour_pickup_cluster").toPandas()
    expected = trips[["id", "split"]].assign(n=[sizes.get((t.pickup_hour, t.pickup_cluster), np.nan) for t in trips.itertuples()])
    found, expected = (t.sort_values(list(t.columns)).iloc[:, 2].to_numpy(float) for t in (found, expected))
    assert np.allclose(found, expected, equal_nan=True)


def test_a_group_needs_more_than_the_least_count(spark):
    rows = spark.range(201).select(
        F.when(F.col("id") < 100, 1).otherwise(2).alias("pickup_hour"), F.lit(0.5).alias("center_lat_bin"), F.lit(0.5).alias("center_long_bin"),
        F.lit(None).cast("int").alias("pickup_cluster"), F.lit(None).cast("int").alias("dropoff_cluster"), F.lit(3.0).alias("avg_speed_h"))
    found = aggregates.supported_group_stats(rows, 100).where("pickup_hour is not null").collect()
    assert [(r.pickup_hour, r.n_trips, r.avg_speed_h) for r in found] == [(2, 101, 3.0)]
