"""Rolling counts over pickup time.

Neither operator runs a window over the raw trip table without a partition
key. Trips are first counted per timestamp (or per hour and zone), which
shrinks the input to at most one row per distinct time, and the range windows
run over those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros


def trailing_trip_count(df: DataFrame, minutes: int = 60, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Add ``count_60min``: trips in the trailing window up to and including this one.

    For pickup time t the count is the trips with pickup in the open interval
    (t - minutes, t) plus the trip's 1-based rank by id among trips picked up
    exactly at t, so tied trips get consecutive counts.

    Plan:

    1. Count trips per distinct pickup time (map-side partial aggregation).
    2. Put each time in a bucket of ``bucket_micros`` and copy the times in
       the last window length of a bucket into the next bucket, so every
       window lies inside one bucket. Each count enters a running sum at its
       time and leaves it a window length later, so the work per row does not
       depend on how many trips a window holds. Buckets bound the window's
       partitions, where a window without a partition key would run in one
       task.
    3. Rank tied trips by id within each pickup time and join the sums back on
       the time. The rank window and the join share the hash partitioning on
       the time, so the trip table is shuffled once.
    """
    span = minutes * 60 * 1_000_000
    if span >= bucket_micros:
        raise ValueError("the window must be shorter than a bucket")
    keyed = df.withColumn("_t", epoch_micros(F.col("pickup_datetime")))
    per_time = keyed.where(F.col("_t").isNotNull()).groupBy("_t").agg(F.count(F.lit(1)).alias("_n"))
    bucket = F.floor(F.col("_t") / bucket_micros)
    own = per_time.select("_t", "_n", bucket.alias("_b"), F.lit(False).alias("_copy"))
    spill = per_time.where(F.col("_t") >= (bucket + 1) * bucket_micros - span).select(
        "_t", "_n", (bucket + 1).alias("_b"), F.lit(True).alias("_copy"))
    changes = F.array(
        F.struct((F.col("_t") + span).alias("at"), F.lit(0).alias("enters"), (-F.col("_n")).alias("change")),
        F.struct(F.col("_t").alias("at"), F.lit(1).alias("enters"), F.col("_n").alias("change")),
    )
    w = Window.partitionBy("_b").orderBy("at", "enters").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        own.unionByName(spill)
        .select("_b", "_t", "_copy", F.inline(changes))
        .withColumn("_before", F.coalesce(F.sum("change").over(w), F.lit(0)))
        .where(~F.col("_copy") & (F.col("enters") == 1))
        .select("_t", "_before")
    )
    tie = Window.partitionBy("_t").orderBy("id")
    ranked = keyed.withColumn("_rank", F.row_number().over(tie))
    return (
        ranked.join(earlier, "_t", "left")
        .withColumn("count_60min", F.when(F.col("_t").isNotNull(),
                                          F.col("_before") + F.col("_rank")).cast("bigint"))
        .drop("_t", "_rank", "_before")
    )


def zone_flow(hourly: DataFrame) -> DataFrame:
    """Four-hour rolling mean of hourly zone counts, moved two hours earlier.

    Input: (side, pickup_hour_start, cluster, n_trips) from
    ``hourly_zone_counts`` with only non-empty hours. For nearest hour g the
    flow is the mean of the non-empty hours among g-1 .. g+2 and exists only
    when hour g+2 is non-empty; an absent row means 0. The window partitions by
    (side, cluster), so each partition holds at most one row per hour.
    """
    w = (Window.partitionBy("side", "cluster").orderBy("pickup_hour_start")
         .rangeBetween(-3 * MICROS_PER_HOUR, 0))
    return hourly.select(
        "side",
        (F.col("pickup_hour_start") - 2 * MICROS_PER_HOUR).alias("nearest_hour_start"),
        "cluster",
        F.avg("n_trips").over(w).alias("flow"),
    )
