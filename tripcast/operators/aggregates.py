"""Grouped statistics of trips.

Several groupings of one table are computed in a single scan: each row is
expanded into one (grouping, key) row per grouping with ``inline`` and one
``groupBy`` aggregates them all. Spark aggregates partially before the
shuffle, so only one row per group and task crosses the network however skewed
a key is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

# Keys of the per-key target statistics, in output order.
TARGET_KEYS = ["pickup_hour", "pickup_date", "pickup_dt_bin", "pickup_week_hour",
               "pickup_cluster", "dropoff_cluster"]

# Key sets of the supported group statistics, in output order.
GROUP_KEY_SETS = [
    ["center_lat_bin", "center_long_bin"],
    ["pickup_hour", "center_lat_bin", "center_long_bin"],
    ["pickup_hour", "pickup_cluster"],
    ["pickup_hour", "dropoff_cluster"],
    ["pickup_cluster", "dropoff_cluster"],
]
GROUP_KEY_COLUMNS = ["pickup_hour", "center_lat_bin", "center_long_bin", "pickup_cluster", "dropoff_cluster"]
GROUP_KEY_TYPES = {"pickup_hour": "int", "center_lat_bin": "double", "center_long_bin": "double",
                   "pickup_cluster": "int", "dropoff_cluster": "int"}

TARGET_VALUES = ["avg_speed_h", "avg_speed_m", "log_trip_duration"]


def key_set_name(keys: list[str]) -> str:
    return "_".join(keys)


def target_means(df: DataFrame, keys: list[str] = TARGET_KEYS) -> DataFrame:
    """Mean speeds and mean log duration per value of each key, in long form.

    Output (key_name, key_value, avg_speed_h, avg_speed_m, log_trip_duration)
    with key_value as text (dates as YYYY-MM-DD). Null key values are left
    out; each mean skips nulls. No support threshold.
    """
    entries = F.array(*[
        F.struct(F.lit(k).alias("key_name"), F.col(k).cast("string").alias("key_value"))
        for k in keys
    ])
    return (
        df.select(*TARGET_VALUES, F.inline(entries))
        .where(F.col("key_value").isNotNull())
        .groupBy("key_name", "key_value")
        .agg(*[F.avg(v).alias(v) for v in TARGET_VALUES])
    )


def supported_group_stats(df: DataFrame, min_count: int = 100,
                          key_sets: list[list[str]] = GROUP_KEY_SETS) -> DataFrame:
    """Mean ``avg_speed_h`` and trip count per group of each key set.

    Only groups with strictly more than ``min_count`` trips are kept; groups
    with a null key are left out. Columns outside a row's key set are null.
    """
    entries = []
    for keys in key_set_name_pairs(key_sets):
        name, members = keys
        complete = F.lit(True)
        for k in members:
            complete = complete & F.col(k).isNotNull()
        fields = [F.lit(name).alias("key_set")] + [
            (F.col(c) if c in members else F.lit(None)).cast(GROUP_KEY_TYPES[c]).alias(c)
            for c in GROUP_KEY_COLUMNS
        ]
        entries.append(F.when(complete, F.struct(*fields)))
    expanded = df.select("avg_speed_h", F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull())))
    return (
        expanded.groupBy("key_set", *GROUP_KEY_COLUMNS)
        .agg(F.avg("avg_speed_h").alias("avg_speed_h"), F.count(F.lit(1)).alias("n_trips"))
        .where(F.col("n_trips") > min_count)
    )


def key_set_name_pairs(key_sets: list[list[str]]) -> list[tuple[str, list[str]]]:
    return [(key_set_name(k), k) for k in key_sets]


def speed_by_time(df: DataFrame) -> DataFrame:
    """Mean ``avg_speed_h`` and trip count by hour, by weekday and by week-hour."""
    groupings = [("hour", "pickup_hour"), ("weekday", "pickup_weekday"), ("week_hour", "pickup_week_hour")]
    entries = F.array(*[
        F.struct(F.lit(g).alias("grouping"), F.col(c).cast(IntegerType()).alias("value"))
        for g, c in groupings
    ])
    return (
        df.select("avg_speed_h", F.inline(entries))
        .groupBy("grouping", "value")
        .agg(F.avg("avg_speed_h").alias("avg_speed_h"), F.count(F.lit(1)).alias("n_trips"))
    )


def speed_grid(df: DataFrame, min_count: int = 100) -> DataFrame:
    """Mean ``avg_speed_h`` per pickup cell, for cells with more than ``min_count`` trips."""
    return (
        df.groupBy("pickup_lat_bin", "pickup_long_bin")
        .agg(F.avg("avg_speed_h").alias("avg_speed_h"), F.count(F.lit(1)).alias("n_trips"))
        .where(F.col("n_trips") > min_count)
    )


def hourly_zone_counts(df: DataFrame) -> DataFrame:
    """Trips per floored pickup hour and zone, for the pickup and the dropoff zone.

    Both sides are keyed by pickup time. Rows with a null zone are left out.
    Input needs ``pickup_hour_start`` (epoch microseconds) and both clusters.
    """
    sides = F.array(
        F.struct(F.lit("pickup").alias("side"), F.col("pickup_cluster").alias("cluster")),
        F.struct(F.lit("dropoff").alias("side"), F.col("dropoff_cluster").alias("cluster")),
    )
    return (
        df.select("pickup_hour_start", F.inline(sides))
        .where(F.col("cluster").isNotNull())
        .groupBy("side", "pickup_hour_start", "cluster")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )


def equal_width_histogram(df: DataFrame, value: str, bins: int = 100,
                          group: str | None = None) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins between its min and max.

    Per group (or overall): bin b covers [lo + (b-1) w, lo + b w), the last bin
    also holds the maximum, and empty bins are listed with 0. Bin membership is
    decided by those exact bounds, so a value on a boundary is never counted
    in the wrong bin because of rounding in the division. The bounds table has
    one row per group and is joined by broadcast; the counts are aggregated
    map-side, so at most ``bins`` rows per group and task are shuffled.
    """
    keys = [group] if group else ["_all"]
    vals = df.select(*([F.col(group)] if group else [F.lit(0).alias("_all")]),
                     F.col(value).alias("_x")).where(F.col("_x").isNotNull())
    bounds = (
        vals.groupBy(*keys).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
        .withColumn("_w", (F.col("_hi") - F.col("_lo")) / float(bins))
    )
    x, lo, w = F.col("_x"), F.col("_lo"), F.col("_w")

    def lower_of(b: Column) -> Column:
        return lo + (b - 1) * w

    b = F.when(w <= 0, F.lit(1)).otherwise(F.floor((x - lo) / w).cast("int") + 1)
    b = F.when((w > 0) & (x < lower_of(b)), b - 1).otherwise(b)
    b = F.when((w > 0) & (x >= lower_of(b + 1)), b + 1).otherwise(b)
    b = F.least(F.greatest(b, F.lit(1)), F.lit(bins))
    counted = (
        vals.join(F.broadcast(bounds), keys, "inner")
        .select(*keys, b.alias("bin"))
        .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n_trips"))
    )
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    out = grid.join(counted, keys + ["bin"], "left").select(
        *([group] if group else []), "bin",
        (lo + (F.col("bin") - 1) * w).alias("lower"),
        (lo + F.col("bin") * w).alias("upper"),
        F.coalesce(F.col("n_trips"), F.lit(0)).cast("bigint").alias("n_trips"),
    )
    return out
