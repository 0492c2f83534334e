"""The feature model: fitted state plus the transforms that build feature tables.

Fitting collects three small things to the driver: the time origin (one
scalar), the rotation (one row) and the zone centroids (k rows). The transform
that builds the 25 base features is then a single projection over the trips:
no join, no shuffle, so it scores batches and streams alike.

The 56 full features add training-fold target statistics (joined by
broadcast after a size check), a city-wide trailing count and zone flows.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.time import epoch_micros, floor_hour_micros, nearest_hour_micros
from tripcast.operators import aggregates, calendar, geometry, joins, prepare, spatial, windows
from tripcast.plans.workspace import cut_lineage
from tripcast.sources.tables import combine_splits

# The 25 base features in model input order.
BASE_FEATURES = [
    "vendor_id", "passenger_count", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
    "dropoff_latitude", "store_and_fwd_flag", "pickup_weekday", "pickup_hour_weekofyear", "pickup_hour",
    "pickup_minute", "pickup_dt", "pickup_week_hour", "pickup_pca0", "pickup_pca1", "dropoff_pca0",
    "dropoff_pca1", "distance_haversine", "distance_dummy_manhattan", "direction", "pca_manhattan",
    "center_latitude", "center_longitude", "pickup_cluster", "dropoff_cluster",
]

TARGET_FEATURES = [f"{v}_gby_{k}" for k in aggregates.TARGET_KEYS for v in aggregates.TARGET_VALUES]
GROUP_FEATURES = [c for keys in aggregates.GROUP_KEY_SETS
                  for c in (f"avg_speed_h_{aggregates.key_set_name(keys)}", f"cnt_{aggregates.key_set_name(keys)}")]
TRAFFIC_FEATURES = ["count_60min", "dropoff_cluster_count", "pickup_cluster_count"]

# The 56 full features: base, target means, supported group statistics, traffic.
FULL_FEATURES = BASE_FEATURES + TARGET_FEATURES + GROUP_FEATURES + TRAFFIC_FEATURES
ROUTE_FEATURES = ["total_distance", "total_travel_time", "number_of_steps"]
FULL_ROUTE_FEATURES = FULL_FEATURES + ROUTE_FEATURES

FEATURE_SETS = {"base": BASE_FEATURES, "full": FULL_FEATURES, "full_routes": FULL_ROUTE_FEATURES}


@dataclass
class FeatureModel:
    """Fitted feature state: origin, rotation and zones (cluster, lat, lon, sample points)."""

    origin_micros: int | None
    rotation: spatial.Rotation
    zones: list[tuple[int, float, float, int]] = field(default_factory=list)

    @property
    def centroids(self) -> list[tuple[int, float, float]]:
        return [(c, lat, lon) for c, lat, lon, _ in self.zones]

    @classmethod
    def fit(cls, train: DataFrame, test: DataFrame, k: int = 100, seed: int = 42,
            sample_size: int = 500_000) -> "FeatureModel":
        """Fit once on both splits: origin from train, rotation and zones from all endpoints."""
        both = combine_splits(train, test)
        origin = calendar.fit_origin(train)
        rotation = spatial.Rotation.from_row(spatial.fit_rotation(both).first())
        sample = spatial.sample_points(spatial.valid_points(both), sample_size, seed)
        zones = spatial.fit_zones(sample, k=k, seed=seed)
        return cls(origin, rotation, [tuple(z) for z in zones.orderBy("cluster").collect()])

    # Persistence: one JSON document written and read through Spark, so the
    # model can live on any file system the cluster uses.
    def to_json(self) -> str:
        r = self.rotation
        return json.dumps({
            "origin_micros": self.origin_micros,
            "rotation": [r.mean_lat, r.mean_lon, r.axis0_lat, r.axis0_lon, r.axis1_lat, r.axis1_lon],
            "zones": [list(z) for z in self.zones],
        })

    @classmethod
    def from_json(cls, text: str) -> "FeatureModel":
        d = json.loads(text)
        return cls(d["origin_micros"], spatial.Rotation(*d["rotation"]),
                   [(int(c), float(a), float(b), int(n)) for c, a, b, n in d["zones"]])

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1) \
            .write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        return cls.from_json(spark.read.text(path).first()[0])

    # Transforms.
    def enrich(self, trips: DataFrame) -> DataFrame:
        """All per-trip columns that need no other row: base features and helpers."""
        out = prepare.prepare_trips(trips)
        out = calendar.calendar_features(out, self.origin_micros)
        out = spatial.rotate_endpoints(out, self.rotation)
        out = geometry.trip_geometry(out)
        out = geometry.grid_bins(out)
        out = geometry.trip_speeds(out)
        out = spatial.assign_zones(out, self.centroids)
        t = epoch_micros(F.col("pickup_datetime"))
        return (out.withColumn("pickup_nearest_hour", nearest_hour_micros(t))
                .withColumn("pickup_hour_start", floor_hour_micros(t)))

    def base_features(self, trips: DataFrame) -> DataFrame:
        """id, split, the 25 base features in order, then trip_duration."""
        out = self.enrich(trips)
        label = F.col("trip_duration") if "trip_duration" in out.columns else F.lit(None).cast("bigint")
        keep = [c for c in ("id", "split") if c in out.columns]
        return out.select(*keep, *BASE_FEATURES, label.alias("trip_duration"))


def full_features(model: FeatureModel, trips: DataFrame, fit_on: Column | None = None,
                  routes: DataFrame | None = None, min_count: int = 100) -> DataFrame:
    """The 56 full features (59 with routes) for every trip, keeping every row.

    ``trips`` is the combined table of all splits; ``fit_on`` says which
    rows the target statistics are fitted on (default: the train split). The
    trailing count and zone flows use all trips, as the features describe
    traffic regardless of labels. The enriched table is written to the checkpoint
    folder once, because the statistics, windows and final joins all read it.
    """
    enriched = cut_lineage(model.enrich(trips))
    fit = enriched.where(F.col("split") == "train" if fit_on is None else fit_on)
    means = aggregates.target_means(fit)
    stats = aggregates.supported_group_stats(fit, min_count)
    out = joins.join_target_means(enriched, means)
    out = joins.join_group_stats(out, stats)
    out = windows.trailing_trip_count(out)
    flow = windows.zone_flow(aggregates.hourly_zone_counts(enriched))
    out = joins.join_zone_flow(out, flow)
    columns = FULL_FEATURES
    if routes is not None:
        out = joins.join_routes(out, routes)
        columns = FULL_ROUTE_FEATURES
    label = F.col("trip_duration") if "trip_duration" in out.columns else F.lit(None).cast("bigint")
    return out.select("id", "split", *columns, label.alias("trip_duration"))
