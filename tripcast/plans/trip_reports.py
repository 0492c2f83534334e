"""Per-trip feature tables and the statistics built on them.

Queries that depend only on the data have reference SQL beside them. Queries
that depend on the fitted zones use the feature model saved for the tables
directory (fitted on first use), so every such query sees the same zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.time import micros_to_ntz
from tripcast.operators import aggregates, calendar, geometry, joins, prepare, profile, spatial, traffic, windows
from tripcast.plans.features import GROUP_FEATURES, TARGET_FEATURES, FeatureModel
from tripcast.plans.reports import COMBINE_SPLITS_SQL
from tripcast.plans.workspace import cut_lineage, mark_saved, saved_folder
from tripcast.sources.tables import combine_splits, load_trips, read_table

# Zones and sampling used by every query of a tables directory.
ZONES = 100
SEED = 42
SAMPLE_SIZE = 500_000
# The city box of the maps: longitude and latitude bounds, inclusive.
CITY_LON = (-74.03, -73.75)
CITY_LAT = (40.63, 40.85)


def feature_model(spark: SparkSession, tables_dir: str, refit: bool = False) -> FeatureModel:
    """The feature model of a tables directory: loaded if saved, else fitted and saved.

    With ``refit`` a model fitted on earlier contents of the tables does not count.
    """
    folder, saved = saved_folder(spark, tables_dir, "feature_model", refit)
    if saved:
        return FeatureModel.load(spark, f"{folder}/model")
    train, test = load_trips(spark, tables_dir)
    model = FeatureModel.fit(train, test, k=ZONES, seed=SEED, sample_size=SAMPLE_SIZE)
    model.save(spark, f"{folder}/model")
    mark_saved(spark, folder)
    return model


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return combine_splits(*load_trips(spark, tables_dir))


def _origin(spark: SparkSession, tables_dir: str) -> int | None:
    return calendar.fit_origin(read_table(spark, tables_dir, "train_trips"))


# ---------------------------------------------------------------- SQL pieces
_TRIPS_CTE = f"WITH trips AS ({COMBINE_SPLITS_SQL})"
_ORIGIN_SQL = "(SELECT min(epoch_us(pickup_datetime)) FROM train_trips)"


def _hav_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    d = (f"(pow(sin((radians({lat2}) - radians({lat1})) * 0.5), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) * 0.5), 2))")
    return f"(2 * 6371.0 * asin(sqrt(CASE WHEN {d} > 1 THEN 1.0 ELSE {d} END)))"


_P = ("pickup_latitude", "pickup_longitude")
_D = ("dropoff_latitude", "dropoff_longitude")
_HAVERSINE_SQL = _hav_sql(*_P, *_D)
_MANHATTAN_SQL = f"({_hav_sql(_P[0], _P[1], _P[0], _D[1])} + {_hav_sql(_P[0], _P[1], _D[0], _P[1])})"
_BEARING_SQL = ("degrees(atan2(sin(radians(dropoff_longitude - pickup_longitude)) * cos(radians(dropoff_latitude)), "
                "cos(radians(pickup_latitude)) * sin(radians(dropoff_latitude)) - sin(radians(pickup_latitude)) * "
                "cos(radians(dropoff_latitude)) * cos(radians(dropoff_longitude - pickup_longitude))))")
_CALENDAR_SQL = f"""
  CAST(isodow(pickup_datetime) - 1 AS INTEGER) AS pickup_weekday,
  CAST(weekofyear(pickup_datetime) AS INTEGER) AS pickup_hour_weekofyear,
  CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
  CAST(minute(pickup_datetime) AS INTEGER) AS pickup_minute,
  (epoch_us(pickup_datetime) - {_ORIGIN_SQL}) / 1e6 AS pickup_dt,
  CAST((isodow(pickup_datetime) - 1) * 24 + hour(pickup_datetime) AS INTEGER) AS pickup_week_hour,
  CAST(floor((epoch_us(pickup_datetime) - {_ORIGIN_SQL}) / 1e6 / 10800) AS BIGINT) AS pickup_dt_bin"""
_SPEED_SQL = ("CASE WHEN trip_duration <> 0 THEN 1000 * {d} / trip_duration END")
# Every derived per-trip column the statistics below group or average.
_FEATURES_CTE = f"""{_TRIPS_CTE},
feats AS (
  SELECT *, {_CALENDAR_SQL},
    {_HAVERSINE_SQL} AS distance_haversine, {_MANHATTAN_SQL} AS distance_dummy_manhattan,
    {_BEARING_SQL} AS direction,
    (pickup_latitude + dropoff_latitude) / 2 AS center_latitude,
    (pickup_longitude + dropoff_longitude) / 2 AS center_longitude,
    round_even(pickup_latitude * 1000, 0) / 1000 AS pickup_lat_bin,
    round_even(pickup_longitude * 1000, 0) / 1000 AS pickup_long_bin,
    {_SPEED_SQL.format(d=_HAVERSINE_SQL)} AS avg_speed_h,
    {_SPEED_SQL.format(d=_MANHATTAN_SQL)} AS avg_speed_m,
    CASE WHEN trip_duration >= 0 THEN ln(trip_duration + 1) END AS log_trip_duration
  FROM trips)"""


# ------------------------------------------------------------ per-trip tables
def calendar_features_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip: weekday, ISO week, hour, minute, seconds since origin, week-hour, 3-hour bin."""
    out = calendar.calendar_features(_trips(spark, tables_dir), _origin(spark, tables_dir))
    return out.select("id", "split", "pickup_weekday", "pickup_hour_weekofyear", "pickup_hour",
                      "pickup_minute", "pickup_dt", "pickup_week_hour", "pickup_dt_bin")


CALENDAR_FEATURES_SQL = f"""{_FEATURES_CTE}
SELECT id, split, pickup_weekday, pickup_hour_weekofyear, pickup_hour, pickup_minute, pickup_dt,
       pickup_week_hour, pickup_dt_bin FROM feats"""


def nearest_pickup_hour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip: pickup time rounded to the nearest hour, halves to the even hour."""
    return calendar.with_nearest_hour(_trips(spark, tables_dir)).select(
        "id", "split", "pickup_datetime", "pickup_datetime_group")


NEAREST_PICKUP_HOUR_SQL = f"""{_TRIPS_CTE},
h AS (SELECT id, split, pickup_datetime, epoch_us(pickup_datetime) AS us FROM trips),
r AS (SELECT *, us - ((us % 3600000000) + 3600000000) % 3600000000 AS base,
             ((us % 3600000000) + 3600000000) % 3600000000 AS rem FROM h)
SELECT id, split, pickup_datetime,
       make_timestamp(base + CASE WHEN rem > 1800000000 OR (rem = 1800000000 AND
         ((base // 3600000000) % 2 + 2) % 2 = 1) THEN 3600000000 ELSE 0 END) AS pickup_datetime_group
FROM r"""


def trip_geometry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip: great-circle and two-leg distance, bearing and midpoint."""
    return geometry.trip_geometry(_trips(spark, tables_dir)).select(
        "id", "split", "distance_haversine", "distance_dummy_manhattan", "direction",
        "center_latitude", "center_longitude")


TRIP_GEOMETRY_SQL = f"""{_FEATURES_CTE}
SELECT id, split, distance_haversine, distance_dummy_manhattan, direction, center_latitude, center_longitude
FROM feats"""


def grid_bins_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip: pickup cell at 3 decimals and centre cell at 2 decimals."""
    return geometry.grid_bins(_trips(spark, tables_dir)).select(
        "id", "split", "pickup_lat_bin", "pickup_long_bin", "center_lat_bin", "center_long_bin")


GRID_BINS_SQL = f"""{_FEATURES_CTE}
SELECT id, split, pickup_lat_bin, pickup_long_bin,
       round_even(center_latitude * 100, 0) / 100 AS center_lat_bin,
       round_even(center_longitude * 100, 0) / 100 AS center_long_bin
FROM feats"""


def trip_speeds_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip: average speed in m/s along both distances; null without a label."""
    return geometry.trip_speeds(_trips(spark, tables_dir)).select(
        "id", "split", "trip_duration", "avg_speed_h", "avg_speed_m")


TRIP_SPEEDS_SQL = f"""{_FEATURES_CTE}
SELECT id, split, trip_duration, avg_speed_h, avg_speed_m FROM feats"""


def stack_endpoints_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pickup and dropoff points of both tables as one point table."""
    return spatial.stack_endpoints(_trips(spark, tables_dir))


STACK_ENDPOINTS_SQL = f"""{_TRIPS_CTE}
SELECT id, split, 'pickup' AS "end", pickup_latitude AS lat, pickup_longitude AS lon FROM trips
UNION ALL
SELECT id, split, 'dropoff', dropoff_latitude, dropoff_longitude FROM trips"""


def fit_rotation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principal axes of all endpoints as one row of means and loadings."""
    return spatial.fit_rotation(_trips(spark, tables_dir))


_POINTS_SQL = f"""{_TRIPS_CTE},
pts AS (SELECT pickup_latitude AS lat, pickup_longitude AS lon FROM trips
        UNION ALL SELECT dropoff_latitude, dropoff_longitude FROM trips),
s AS (SELECT count(*) AS n_points, avg(lat) AS mean_lat, avg(lon) AS mean_lon,
             0.5 * atan2(2 * covar_samp(lat, lon), var_samp(lat) - var_samp(lon)) AS theta
      FROM pts WHERE lat IS NOT NULL AND lon IS NOT NULL),
a AS (SELECT *, cos(theta) AS c0, sin(theta) AS s0, -sin(theta) AS c1, cos(theta) AS s1 FROM s),
rot AS (SELECT n_points, mean_lat, mean_lon,
   c0 * (CASE WHEN abs(c0) >= abs(s0) THEN sign(c0) ELSE sign(s0) END) AS axis0_lat,
   s0 * (CASE WHEN abs(c0) >= abs(s0) THEN sign(c0) ELSE sign(s0) END) AS axis0_lon,
   c1 * (CASE WHEN abs(c1) >= abs(s1) THEN sign(c1) ELSE sign(s1) END) AS axis1_lat,
   s1 * (CASE WHEN abs(c1) >= abs(s1) THEN sign(c1) ELSE sign(s1) END) AS axis1_lon FROM a)"""

FIT_ROTATION_SQL = f"""{_POINTS_SQL}
SELECT n_points, mean_lat, mean_lon, axis0_lat, axis0_lon, axis1_lat, axis1_lon FROM rot"""


def rotate_endpoints_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip: both endpoints in the fitted principal axes and their axis-aligned distance."""
    trips = _trips(spark, tables_dir)
    rotation = spatial.Rotation.from_row(spatial.fit_rotation(trips).first())
    return spatial.rotate_endpoints(trips, rotation).select(
        "id", "split", "pickup_pca0", "pickup_pca1", "dropoff_pca0", "dropoff_pca1", "pca_manhattan")


ROTATE_ENDPOINTS_SQL = f"""{_POINTS_SQL},
p AS (SELECT t.id, t.split,
  (t.pickup_latitude - r.mean_lat) * r.axis0_lat + (t.pickup_longitude - r.mean_lon) * r.axis0_lon AS pickup_pca0,
  (t.pickup_latitude - r.mean_lat) * r.axis1_lat + (t.pickup_longitude - r.mean_lon) * r.axis1_lon AS pickup_pca1,
  (t.dropoff_latitude - r.mean_lat) * r.axis0_lat + (t.dropoff_longitude - r.mean_lon) * r.axis0_lon AS dropoff_pca0,
  (t.dropoff_latitude - r.mean_lat) * r.axis1_lat + (t.dropoff_longitude - r.mean_lon) * r.axis1_lon AS dropoff_pca1
  FROM trips t, rot r)
SELECT id, split, pickup_pca0, pickup_pca1, dropoff_pca0, dropoff_pca1,
       abs(dropoff_pca1 - pickup_pca1) + abs(dropoff_pca0 - pickup_pca0) AS pca_manhattan FROM p"""


def trailing_trip_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip: city-wide pickups in the 60 minutes up to and including it."""
    return windows.trailing_trip_count(_trips(spark, tables_dir)).select(
        "id", "split", "pickup_datetime", "count_60min")


TRAILING_TRIP_COUNT_SQL = f"""{_TRIPS_CTE},
per AS (SELECT epoch_us(pickup_datetime) AS t, count(*) AS n FROM trips GROUP BY 1),
before AS (SELECT t, coalesce(sum(n) OVER (ORDER BY t RANGE BETWEEN 3599999999 PRECEDING AND 1 PRECEDING), 0)
           AS b FROM per)
SELECT id, split, pickup_datetime,
       CAST(b + row_number() OVER (PARTITION BY pickup_datetime ORDER BY id) AS BIGINT) AS count_60min
FROM trips JOIN before ON epoch_us(pickup_datetime) = before.t"""


# ------------------------------------------------------------- statistics
def _in_city(lat: str = "pickup_latitude", lon: str = "pickup_longitude"):
    return F.col(lon).between(*CITY_LON) & F.col(lat).between(*CITY_LAT)


def spatial_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per 3-decimal cell inside the city box, per split."""
    trips = _trips(spark, tables_dir).where(_in_city())
    return geometry.grid_bins(trips).groupBy("split", "pickup_lat_bin", "pickup_long_bin").agg(
        F.count(F.lit(1)).alias("n_trips"))


SPATIAL_COVERAGE_SQL = f"""{_FEATURES_CTE}
SELECT split, pickup_lat_bin, pickup_long_bin, count(*) AS n_trips FROM feats
WHERE pickup_longitude BETWEEN -74.03 AND -73.75 AND pickup_latitude BETWEEN 40.63 AND 40.85
GROUP BY ALL"""


def _train_speeds(spark: SparkSession, tables_dir: str, origin: bool = False) -> DataFrame:
    train = read_table(spark, tables_dir, "train_trips").withColumn("split", F.lit("train"))
    out = geometry.trip_speeds(geometry.grid_bins(train))
    if origin:
        out = calendar.calendar_features(out, _origin(spark, tables_dir))
    return out


def speed_grid_report(spark: SparkSession, tables_dir: str, min_count: int = 100) -> DataFrame:
    """Mean speed per 3-decimal pickup cell with more than ``min_count`` trips."""
    return aggregates.speed_grid(_train_speeds(spark, tables_dir), min_count)


SPEED_GRID_SQL = f"""{_FEATURES_CTE}
SELECT pickup_lat_bin, pickup_long_bin, avg(avg_speed_h) AS avg_speed_h, count(*) AS n_trips
FROM feats WHERE split = 'train' GROUP BY ALL HAVING count(*) > 100"""


def speed_by_time_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trip speed by hour of day, weekday and hour of week."""
    return aggregates.speed_by_time(_train_speeds(spark, tables_dir, origin=True))


SPEED_BY_TIME_SQL = f"""{_FEATURES_CTE}
SELECT 'hour' AS grouping, pickup_hour AS value, avg(avg_speed_h) AS avg_speed_h, count(*) AS n_trips
FROM feats WHERE split = 'train' GROUP BY pickup_hour
UNION ALL
SELECT 'weekday', pickup_weekday, avg(avg_speed_h), count(*) FROM feats WHERE split = 'train' GROUP BY pickup_weekday
UNION ALL
SELECT 'week_hour', pickup_week_hour, avg(avg_speed_h), count(*) FROM feats WHERE split = 'train'
GROUP BY pickup_week_hour"""


def duration_histogram_report(spark: SparkSession, tables_dir: str, bins: int = 100) -> DataFrame:
    """Counts of labelled trips in equal-width bins of log duration."""
    train = prepare.with_label(read_table(spark, tables_dir, "train_trips"))
    return aggregates.equal_width_histogram(train, "log_trip_duration", bins)


DURATION_HISTOGRAM_SQL = """
WITH x AS (SELECT ln(trip_duration + 1) AS x FROM train_trips WHERE trip_duration >= 0),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 100 AS w FROM x),
e AS (SELECT CAST(range + 1 AS INTEGER) AS bin, lo + range * w AS lower, lo + (range + 1) * w AS upper, w
      FROM range(100), b)
SELECT e.bin, e.lower, e.upper, count(x.x) AS n_trips
FROM e LEFT JOIN x ON (e.w > 0 AND ((x.x >= e.lower AND x.x < e.upper) OR (e.bin = 100 AND x.x >= e.upper)))
                   OR (e.w = 0 AND e.bin = 1)
GROUP BY e.bin, e.lower, e.upper"""


def _drift_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    origin = _origin(spark, tables_dir)
    train, test = load_trips(spark, tables_dir)

    def feats(df: DataFrame) -> DataFrame:
        return geometry.trip_geometry(calendar.calendar_features(prepare.encode_flag(df), origin))
    return feats(train), feats(test)


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature: rounded mean, std and missing rate per split, and their gaps."""
    return profile.feature_drift(*_drift_inputs(spark, tables_dir))


def top_drift_report(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k features with the largest mean gap and the k with the largest missing gap."""
    return profile.top_drift(profile.feature_drift(*_drift_inputs(spark, tables_dir)), k)


def _drift_sql() -> str:
    rows = []
    for f in profile.DRIFT_FEATURES:
        col = "CASE WHEN store_and_fwd_flag = 'Y' THEN 1 ELSE 0 END" if f == "store_and_fwd_flag" else f
        rows.append(f"""SELECT '{f}' AS feature, split,
  round_even(avg(CAST({col} AS DOUBLE)) * 10000, 0) / 10000 AS m,
  round_even(stddev_pop(CAST({col} AS DOUBLE)) * 10000, 0) / 10000 AS s,
  round_even(avg(CASE WHEN {col} IS NULL THEN 1.0 ELSE 0.0 END) * 1000, 0) / 1000 AS miss
FROM feats GROUP BY split""")
    long = "\nUNION ALL\n".join(rows)
    return f"""{_FEATURES_CTE},
long AS ({long}),
w AS (SELECT a.feature, a.m AS train_mean, b.m AS test_mean, a.s AS train_std, b.s AS test_std,
             a.miss AS train_missing, b.miss AS test_missing
      FROM long a JOIN long b ON a.feature = b.feature AND a.split = 'train' AND b.split = 'test')
SELECT *, CASE WHEN train_std + test_std <> 0 THEN 2 * abs(train_mean - test_mean) / (train_std + test_std) END
          AS mean_gap,
       abs(train_missing - test_missing) AS missing_gap
FROM w"""


FEATURE_DRIFT_SQL = _drift_sql()

TOP_DRIFT_SQL = f"""WITH d AS ({FEATURE_DRIFT_SQL}),
r AS (SELECT 'mean_gap' AS measure, feature, mean_gap AS gap FROM d
      UNION ALL SELECT 'missing_gap', feature, missing_gap FROM d),
k AS (SELECT *, row_number() OVER (PARTITION BY measure ORDER BY gap DESC NULLS LAST, feature) AS rank FROM r)
SELECT measure, CAST(rank AS INTEGER) AS rank, feature, gap FROM k WHERE rank <= 5"""


def baseline_rmsle(train: DataFrame) -> DataFrame:
    """Error of the per-hour mean log duration against the overall mean.

    Predicting each row's hour mean leaves exactly the within-hour spread, so
    mean((p - y)^2) = sum over hours of n_h * var_pop_h / N; predicting the
    overall mean leaves var_pop(y). One aggregate per hour (24 rows) and one
    over those: no join back to the trips and no window over them.
    """
    y = prepare.with_label(train).where(F.col("trip_duration") >= 0) \
        .withColumn("pickup_hour", F.hour("pickup_datetime"))
    hours = y.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("log_trip_duration").alias("v"),
        F.sum("log_trip_duration").alias("s"), F.sum(F.col("log_trip_duration") ** 2).alias("ss"))
    total = hours.agg(
        F.sum("n").alias("n_rows"), F.sum(F.col("n") * F.col("v")).alias("within"),
        F.sum("s").alias("s"), F.sum("ss").alias("ss"))
    mean = F.col("s") / F.col("n_rows")
    overall = F.greatest(F.col("ss") / F.col("n_rows") - mean * mean, F.lit(0.0))
    return total.select(
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.sqrt(F.col("within") / F.col("n_rows")).alias("rmsle"),
        F.sqrt(overall).alias("constant_rmsle"),
    )


def baseline_rmsle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baseline_rmsle(read_table(spark, tables_dir, "train_trips"))


BASELINE_RMSLE_SQL = """
WITH y AS (SELECT hour(pickup_datetime) AS h, ln(trip_duration + 1) AS y FROM train_trips WHERE trip_duration >= 0),
p AS (SELECT *, avg(y) OVER (PARTITION BY h) AS p, avg(y) OVER () AS c FROM y)
SELECT count(*) AS n_rows, sqrt(avg((p - y) * (p - y))) AS rmsle, sqrt(avg((c - y) * (c - y))) AS constant_rmsle
FROM p"""


def join_routes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip: route distance, travel time and steps from the matching route file."""
    routes = read_table(spark, tables_dir, "trip_routes")
    return joins.join_routes(_trips(spark, tables_dir).select("id", "split"), routes).select(
        "id", "split", "total_distance", "total_travel_time", "number_of_steps")


JOIN_ROUTES_SQL = f"""{_TRIPS_CTE},
r AS (SELECT id, CASE WHEN route_file = 'test' THEN 'test' ELSE 'train' END AS split,
             total_distance, total_travel_time, number_of_steps,
             row_number() OVER (PARTITION BY id, CASE WHEN route_file = 'test' THEN 'test' ELSE 'train' END
                                ORDER BY route_file, total_distance, total_travel_time, number_of_steps) AS k
      FROM trip_routes WHERE route_file IN ('test', 'train_part_1', 'train_part_2'))
SELECT t.id, t.split, r.total_distance, r.total_travel_time, r.number_of_steps
FROM trips t LEFT JOIN r ON t.id = r.id AND t.split = r.split AND r.k = 1"""


# ----------------------------------------------------- queries over the zones
def sample_points_report(spark: SparkSession, tables_dir: str, n: int = SAMPLE_SIZE,
                         seed: int = SEED) -> DataFrame:
    """Uniform sample without replacement of at most n endpoints."""
    return spatial.sample_points(spatial.valid_points(_trips(spark, tables_dir)), n, seed)


def fit_zones_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature model's k-means zones with the sampled endpoints nearest to each."""
    model = feature_model(spark, tables_dir, refit=True)
    return spark.createDataFrame(model.zones, "cluster int, lat double, lon double, n_points bigint")


def _zoned(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, FeatureModel]:
    model = feature_model(spark, tables_dir)
    return model.enrich(_trips(spark, tables_dir)), model


def assign_zones_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip: nearest zone of the pickup and of the dropoff."""
    model = feature_model(spark, tables_dir)
    return spatial.assign_zones(_trips(spark, tables_dir), model.centroids).select(
        "id", "split", "pickup_cluster", "dropoff_cluster")


def hourly_zone_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup hour and zone, for pickup and dropoff zones."""
    enriched, _ = _zoned(spark, tables_dir)
    return aggregates.hourly_zone_counts(enriched).select(
        "side", micros_to_ntz(F.col("pickup_hour_start")).alias("hour_start"), "cluster", "n_trips")


def zone_flow_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling four-hour mean of hourly zone counts, shifted two hours earlier."""
    enriched, _ = _zoned(spark, tables_dir)
    flow = windows.zone_flow(aggregates.hourly_zone_counts(enriched))
    return flow.select("side", micros_to_ntz(F.col("nearest_hour_start")).alias("nearest_hour"), "cluster", "flow")


def zone_flow_features_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip: trip volume around its pickup hour in its pickup and dropoff zones."""
    enriched, _ = _zoned(spark, tables_dir)
    flow = windows.zone_flow(aggregates.hourly_zone_counts(enriched))
    return joins.join_zone_flow(enriched, flow).select(
        "id", "split", "pickup_cluster_count", "dropoff_cluster_count")


def live_traffic_features_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip: speed of the trips that ended in the hour before its pickup, city-wide and per zone."""
    enriched, _ = _zoned(spark, tables_dir)
    trips = cut_lineage(enriched.select(
        "id", "split", "pickup_datetime", "dropoff_datetime", "avg_speed_h", "pickup_cluster", "dropoff_cluster"))
    return traffic.live_speeds(trips, trips.where("split = 'train'")).select(
        "id", "split", "pickup_datetime", "n_finished", "speed_finished", "pickup_cluster_speed", "dropoff_cluster_speed")


def zone_pickup_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per split and pickup zone inside the city box."""
    model = feature_model(spark, tables_dir)
    trips = _trips(spark, tables_dir).where(_in_city())
    return spatial.assign_zones(trips, model.centroids).groupBy(
        "split", F.col("pickup_cluster").alias("cluster")).agg(F.count(F.lit(1)).alias("n_trips"))


def target_means_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speeds and log duration of labelled trips per value of six keys."""
    enriched, _ = _zoned(spark, tables_dir)
    return aggregates.target_means(enriched.where(F.col("split") == "train"))


def supported_group_stats_report(spark: SparkSession, tables_dir: str, min_count: int = 100) -> DataFrame:
    """Mean speed and count per well-supported group of five key sets."""
    enriched, _ = _zoned(spark, tables_dir)
    stats = aggregates.supported_group_stats(enriched.where(F.col("split") == "train"), min_count)
    return stats.select("key_set", *aggregates.GROUP_KEY_COLUMNS, "avg_speed_h", "n_trips")


def join_target_means_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip: training means of its hour, date, bin, week-hour and zones."""
    enriched, _ = _zoned(spark, tables_dir)
    means = aggregates.target_means(enriched.where(F.col("split") == "train"))
    out = joins.join_target_means(enriched, means)
    return out.select("id", "split", *TARGET_FEATURES)


def join_group_stats_report(spark: SparkSession, tables_dir: str, min_count: int = 100) -> DataFrame:
    """Per trip: speed and count of its well-supported groups."""
    enriched, _ = _zoned(spark, tables_dir)
    stats = aggregates.supported_group_stats(enriched.where(F.col("split") == "train"), min_count)
    out = joins.join_group_stats(enriched, stats)
    return out.select("id", "split", *GROUP_FEATURES)
