"""Jobs over fastest-route estimates: step features, and routes against real durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.sources.tables import load_all_trips, read_table


def _known(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value)


def route_step_features_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip: longest step by distance and by time, and the speed of the slowest one.

    Unknown distances and times are skipped. Trips without a route of their
    split have nulls.
    """
    steps = F.arrays_zip(F.col("step_distances").alias("metres"), F.col("step_times").alias("seconds"))
    moving = F.filter(steps, lambda s: _known(s["metres"]) & _known(s["seconds"]) & (s["metres"] > 0) & (s["seconds"] > 0))
    features = read_table(spark, tables_dir, "route_steps").select(
        "id", "split",
        F.array_max(F.filter("step_distances", _known)).alias("longest_step_distance"),
        F.array_max(F.filter("step_times", _known)).alias("longest_step_time"),
        F.array_min(F.transform(moving, lambda s: s["metres"] / s["seconds"])).alias("slowest_step_speed"),
    )
    return load_all_trips(spark, tables_dir).select("id", "split").join(features, ["id", "split"], "left")


ROUTE_STEP_FEATURES_SQL = """
WITH trips AS (SELECT id, 'train' AS split FROM train_trips UNION ALL SELECT id, 'test' FROM test_trips),
steps AS (SELECT id, split, unnest(step_distances) AS d, unnest(step_times) AS t FROM route_steps),
known AS (SELECT id, split, CASE WHEN NOT isnan(d) THEN d END AS d, CASE WHEN NOT isnan(t) THEN t END AS t FROM steps),
features AS (SELECT id, split, max(d) AS longest_step_distance, max(t) AS longest_step_time,
                    min(CASE WHEN d > 0 AND t > 0 THEN d / t END) AS slowest_step_speed
             FROM known GROUP BY id, split)
SELECT id, split, longest_step_distance, longest_step_time, slowest_step_speed
FROM trips LEFT JOIN features USING (id, split)"""


def route_time_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup hour: trips with a route, how much longer they take, and the log error of the route time.

    A trip in both train files takes the first file's estimate.
    """
    routes = read_table(spark, tables_dir, "trip_routes").where(F.col("route_file").isin("train_part_1", "train_part_2"))
    first = F.min(F.struct("route_file", "total_travel_time"))["total_travel_time"]
    times = routes.groupBy("id").agg(first.alias("route_time"))
    times = times.where((F.col("route_time") >= 0) & (F.col("route_time") < float("inf")))
    trips = read_table(spark, tables_dir, "train_trips").where("trip_duration >= 0")
    longer = F.log1p(F.col("trip_duration").cast("double")) - F.log1p("route_time")
    return trips.join(times, "id").groupBy(F.hour("pickup_datetime").alias("pickup_hour")).agg(
        F.count("*").alias("n_trips"), F.exp(F.avg(longer)).alias("slowdown"), F.sqrt(F.avg(longer * longer)).alias("rmsle"))


ROUTE_TIME_ERROR_SQL = """
WITH routes AS (SELECT id, total_travel_time AS r,
                       row_number() OVER (PARTITION BY id ORDER BY route_file, total_travel_time) AS k
                FROM trip_routes WHERE route_file IN ('train_part_1', 'train_part_2')),
pairs AS (SELECT hour(pickup_datetime) AS h, ln(trip_duration + 1) - ln(r + 1) AS e
          FROM train_trips JOIN routes USING (id) WHERE k = 1 AND trip_duration >= 0 AND r >= 0 AND isfinite(r))
SELECT CAST(h AS INTEGER) AS pickup_hour, count(*) AS n_trips, exp(avg(e)) AS slowdown, sqrt(avg(e * e)) AS rmsle
FROM pairs GROUP BY h"""
