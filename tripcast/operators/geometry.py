"""Trip geometry: distances, bearing, midpoint, grid cells and speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.geo import bearing_deg, haversine_km, round_half_even, two_leg_km


def _pickup():
    return F.col("pickup_latitude"), F.col("pickup_longitude")


def _dropoff():
    return F.col("dropoff_latitude"), F.col("dropoff_longitude")


def trip_geometry(df: DataFrame) -> DataFrame:
    """Add great-circle and two-leg distances (km), bearing (degrees) and midpoint.

    Null coordinates give nulls; (0, 0) and far-off points are computed as
    they are, never removed.
    """
    p, d = _pickup(), _dropoff()
    return (
        df.withColumn("distance_haversine", haversine_km(*p, *d))
        .withColumn("distance_dummy_manhattan", two_leg_km(*p, *d))
        .withColumn("direction", bearing_deg(*p, *d))
        .withColumn("center_latitude", (p[0] + d[0]) / 2.0)
        .withColumn("center_longitude", (p[1] + d[1]) / 2.0)
    )


def _ensure_geometry(df: DataFrame) -> DataFrame:
    return df if "distance_haversine" in df.columns else trip_geometry(df)


def grid_bins(df: DataFrame, pickup_digits: int = 3, center_digits: int = 2) -> DataFrame:
    """Add pickup cells at ``pickup_digits`` and centre cells at ``center_digits`` decimals."""
    df = df if "center_latitude" in df.columns else trip_geometry(df)
    p = _pickup()
    return (
        df.withColumn("pickup_lat_bin", round_half_even(p[0], pickup_digits))
        .withColumn("pickup_long_bin", round_half_even(p[1], pickup_digits))
        .withColumn("center_lat_bin", round_half_even(F.col("center_latitude"), center_digits))
        .withColumn("center_long_bin", round_half_even(F.col("center_longitude"), center_digits))
    )


def trip_speeds(df: DataFrame) -> DataFrame:
    """Add ``avg_speed_h`` and ``avg_speed_m`` in m/s along the two distances.

    Unlabelled trips and zero durations give null, never infinity or NaN.
    """
    df = _ensure_geometry(df)
    if "trip_duration" not in df.columns:
        none = F.lit(None).cast("double")
        return df.withColumn("avg_speed_h", none).withColumn("avg_speed_m", none)
    dur = F.col("trip_duration").cast("double")
    ok = dur != 0.0
    return (
        df.withColumn("avg_speed_h", F.when(ok, 1000.0 * F.col("distance_haversine") / dur))
        .withColumn("avg_speed_m", F.when(ok, 1000.0 * F.col("distance_dummy_manhattan") / dur))
    )
