"""A gate before training: raw trips that pass all data checks, and the others with what they fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.functions.time import seconds_between
from tripcast.plans.workspace import mark_saved, saved_folder
from tripcast.sources.tables import load_trips

DURATION_TOLERANCE = 1.0


def screen_trips(train: DataFrame, test: DataFrame) -> DataFrame:
    """Distinct trips of both tables with ``failed``, the checks that each fails, or null.

    The checks, in the order listed: ``repeated_id`` (another row of the same
    table has the id), ``both_splits`` (so has one of the other table),
    ``missing_value``, ``flag`` (neither N nor Y) and ``duration`` (meter times
    and label are over a second apart).
    """
    def incomplete(table: DataFrame) -> DataFrame:
        missing = F.greatest(*[F.col(c).isNull() for c in table.columns])
        return table.distinct().withColumn("_missing", missing)

    train, test = incomplete(train), incomplete(test)
    marks = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")), allowMissingColumns=True)
    in_table, anywhere = Window.partitionBy("id", "split"), Window.partitionBy("id")
    apart = F.abs(seconds_between(F.col("pickup_datetime"), F.col("dropoff_datetime")) - F.col("trip_duration"))
    checks = {
        "repeated_id": F.count("*").over(in_table) > 1,
        "both_splits": F.min("split").over(anywhere) != F.max("split").over(anywhere),
        "missing_value": F.col("_missing"),
        "flag": ~F.col("store_and_fwd_flag").isin("N", "Y"),
        "duration": apart > DURATION_TOLERANCE,
    }
    failed = F.concat_ws(",", *[F.when(fails, F.lit(name)) for name, fails in checks.items()])
    return marks.withColumn("failed", F.nullif(failed, F.lit(""))).drop("_missing")


def screen_trips_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write passing trips by split and quarantine the others; id, split and failed checks of all."""
    folder, saved = saved_folder(spark, tables_dir, "screened_trips", refit=True)
    if not saved:
        screened = screen_trips(*load_trips(spark, tables_dir))
        screened.withColumn("passed", F.col("failed").isNull()).write.mode("overwrite").partitionBy("passed", "split").parquet(folder)
        mark_saved(spark, folder)
    return spark.read.parquet(folder).select("id", "split", "failed")


SCREEN_TRIPS_SQL = """
WITH rows AS (
    SELECT DISTINCT 'train' AS split, *, id IS NULL OR vendor_id IS NULL OR pickup_datetime IS NULL
        OR dropoff_datetime IS NULL OR passenger_count IS NULL OR pickup_longitude IS NULL OR pickup_latitude IS NULL
        OR dropoff_longitude IS NULL OR dropoff_latitude IS NULL OR store_and_fwd_flag IS NULL OR trip_duration IS NULL AS missing
    FROM train_trips
    UNION ALL BY NAME
    SELECT DISTINCT 'test' AS split, *, id IS NULL OR vendor_id IS NULL OR pickup_datetime IS NULL
        OR passenger_count IS NULL OR pickup_longitude IS NULL OR pickup_latitude IS NULL
        OR dropoff_longitude IS NULL OR dropoff_latitude IS NULL OR store_and_fwd_flag IS NULL AS missing
    FROM test_trips)
SELECT id, split, nullif(concat_ws(',',
    CASE WHEN count(*) OVER (PARTITION BY id, split) > 1 THEN 'repeated_id' END,
    CASE WHEN min(split) OVER (PARTITION BY id) <> max(split) OVER (PARTITION BY id) THEN 'both_splits' END,
    CASE WHEN missing THEN 'missing_value' END,
    CASE WHEN store_and_fwd_flag NOT IN ('N', 'Y') THEN 'flag' END,
    CASE WHEN abs(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) - trip_duration * 1000000) > 1000000
         THEN 'duration' END), '') AS failed
FROM rows"""
