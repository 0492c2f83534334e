"""Left joins of per-trip features from lookup tables.

Lookup tables (group statistics, zone flows) are aggregates whose size is
bounded by their key domain, not by the trip count. Each is still counted
before it is broadcast: below ``max_broadcast_rows`` the trip side streams
through a broadcast hash join with no shuffle, above it the join falls back to
a shuffled sort-merge join that Spark's adaptive execution can split on skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.operators.aggregates import GROUP_KEY_SETS, TARGET_KEYS, TARGET_VALUES, key_set_name
from tripcast.plans.workspace import cut_lineage

# Largest lookup, in rows, that is broadcast to every executor.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def lookup_join(df: DataFrame, lookup: DataFrame, keys: list[str],
                max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Left-join ``lookup`` on ``keys``, broadcasting it only if it is small enough.

    The lookup is counted first, so callers pass one that is written or cheap.
    Null keys never match, as in any equi-join.
    """
    if lookup.count() <= max_broadcast_rows:
        lookup = F.broadcast(lookup)
    return df.join(lookup, keys, "left")


def join_target_means(df: DataFrame, means: DataFrame, keys: list[str] = TARGET_KEYS,
                      max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``{value}_gby_{key}`` for each key from the long table of ``target_means``.

    A key value absent from the table, or null, gives nulls. The row's own key
    is compared as text, the form in which the table stores it.
    """
    means = cut_lineage(means)
    out = df
    for k in keys:
        table = means.where(F.col("key_name") == k).select(
            F.col("key_value").alias(f"_key_{k}"),
            *[F.col(v).alias(f"{v}_gby_{k}") for v in TARGET_VALUES],
        )
        out = lookup_join(out.withColumn(f"_key_{k}", F.col(k).cast("string")), table,
                          [f"_key_{k}"], max_broadcast_rows).drop(f"_key_{k}")
    return out


def join_group_stats(df: DataFrame, stats: DataFrame, key_sets: list[list[str]] = GROUP_KEY_SETS,
                     max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``avg_speed_h_<keys>`` and ``cnt_<keys>`` for each key set.

    ``stats`` holds only supported groups, so a thin group gives null in both
    columns, never 0.
    """
    stats = cut_lineage(stats)
    out = df
    for keys in key_sets:
        name = key_set_name(keys)
        table = stats.where(F.col("key_set") == name).select(
            *keys, F.col("avg_speed_h").alias(f"avg_speed_h_{name}"), F.col("n_trips").alias(f"cnt_{name}"))
        out = lookup_join(out, table, keys, max_broadcast_rows)
    return out


def route_split(route_file):
    """The trip split a route file belongs to."""
    return F.when(route_file == "test", F.lit("test")).when(
        route_file.isin("train_part_1", "train_part_2"), F.lit("train"))


def best_routes(routes: DataFrame) -> DataFrame:
    """One route per (id, split): the row of the smallest route file name."""
    chosen = F.min(F.struct("route_file", "total_distance", "total_travel_time", "number_of_steps"))
    return (
        routes.withColumn("split", route_split(F.col("route_file")))
        .where(F.col("split").isNotNull())
        .groupBy("id", "split").agg(chosen.alias("_r"))
        .select("id", "split", "_r.total_distance", "_r.total_travel_time", "_r.number_of_steps")
    )


def join_routes(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Add route distance, travel time and steps from the route files, by id and split.

    Both sides grow with the trips, so this is a shuffled join; the route
    side's de-duplication and the join share the partitioning on (id, split).
    """
    return df.join(best_routes(routes), ["id", "split"], "left")


def join_zone_flow(df: DataFrame, flow: DataFrame,
                   max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``pickup_cluster_count`` and ``dropoff_cluster_count`` from ``zone_flow``.

    Both are looked up at the trip's nearest pickup hour (epoch microseconds in
    ``pickup_nearest_hour``); a missing entry or a null zone gives 0.
    """
    flow = cut_lineage(flow)
    out = df
    for side in ("pickup", "dropoff"):
        table = flow.where(F.col("side") == side).select(
            F.col("nearest_hour_start").alias("pickup_nearest_hour"),
            F.col("cluster").alias(f"{side}_cluster"),
            F.col("flow").alias(f"{side}_cluster_count"),
        )
        out = lookup_join(out, table, ["pickup_nearest_hour", f"{side}_cluster"], max_broadcast_rows)
        out = out.withColumn(f"{side}_cluster_count", F.coalesce(F.col(f"{side}_cluster_count"), F.lit(0.0)))
    return out
