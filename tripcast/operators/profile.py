"""Data-quality and train/test comparison reports over raw and featured trips.

Reports are aggregates: each scans its input once per table and returns a
small table. Wide per-column statistics are computed in one ``agg`` and turned
into rows with ``unpivot`` (or ``stack``), never one job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.geo import round_half_even
from tripcast.operators.prepare import duration_mismatches

# Features compared between train and test, in report order.
DRIFT_FEATURES = [
    "vendor_id", "passenger_count", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
    "dropoff_latitude", "store_and_fwd_flag", "pickup_weekday", "pickup_hour_weekofyear",
    "pickup_hour", "pickup_minute", "pickup_dt", "pickup_week_hour", "distance_haversine",
    "distance_dummy_manhattan", "direction", "center_latitude", "center_longitude",
]


def profile_split(df: DataFrame, split: str) -> DataFrame:
    """Rows, exact distinct ids, id uniqueness and the longest trip in whole hours."""
    longest = (F.floor(F.max("trip_duration") / 3600).cast("bigint") if "trip_duration" in df.columns
               else F.lit(None).cast("bigint"))
    return df.agg(
        F.lit(split).alias("split"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_distinct_ids"),
        longest.alias("max_duration_hours"),
    ).select("split", "n_rows", "n_distinct_ids",
             (F.col("n_rows") == F.col("n_distinct_ids")).alias("ids_unique"), "max_duration_hours")


def profile_trips(train: DataFrame, test: DataFrame) -> DataFrame:
    return profile_split(train, "train").unionByName(profile_split(test, "test"))


def column_completeness_split(df: DataFrame, split: str) -> DataFrame:
    """Per column: non-null count, row count and whether any value is missing."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(c)).alias(c) for c in df.columns])
    long = counts.unpivot("_rows", df.columns, "column_name", "non_null")
    return long.select(
        F.lit(split).alias("split"), "column_name", F.col("non_null").cast("bigint").alias("non_null"),
        F.col("_rows").cast("bigint").alias("n_rows"),
        (F.col("non_null") < F.col("_rows")).alias("has_missing"),
    )


def column_completeness(train: DataFrame, test: DataFrame) -> DataFrame:
    return column_completeness_split(train, "train").unionByName(column_completeness_split(test, "test"))


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per split and pickup date (input: ``combine_splits`` output)."""
    return trips.groupBy("split", F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n_trips"))


def value_domain(trips: DataFrame, column: str = "store_and_fwd_flag") -> DataFrame:
    """Distinct raw values of a column over all rows with their counts; null is one value."""
    return trips.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))


def split_overlap(train: DataFrame, test: DataFrame) -> DataFrame:
    """Distinct ids present in both tables, compared exactly."""
    return train.select("id").intersect(test.select("id"))


def _moments(df: DataFrame, split: str, features: list[str]) -> DataFrame:
    """Per feature: mean, population std and missing rate, rounded, in long form."""
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"{f}__mean"), F.stddev_pop(x).alias(f"{f}__std"),
                 F.avg(F.when(x.isNull(), 1.0).otherwise(0.0)).alias(f"{f}__miss")]
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f).alias("feature"),
                 round_half_even(F.col(f"{f}__mean"), 4).alias("mean"),
                 round_half_even(F.col(f"{f}__std"), 4).alias("std"),
                 round_half_even(F.col(f"{f}__miss"), 3).alias("missing"))
        for f in features
    ])
    return wide.select(F.inline(entries)).select(
        "feature", *[F.col(c).alias(f"{split}_{c}") for c in ("mean", "std", "missing")])


def feature_drift(train_features: DataFrame, test_features: DataFrame,
                  features: list[str] = DRIFT_FEATURES) -> DataFrame:
    """Mean gap (in units of the mean std) and missing-rate gap per feature.

    Means and stds are rounded to 4 decimals and missing rates to 3 before the
    gaps are taken; a zero std sum gives a null mean gap.
    """
    joined = _moments(train_features, "train", features).join(_moments(test_features, "test", features), "feature")
    std_sum = F.col("train_std") + F.col("test_std")
    return joined.select(
        "feature", "train_mean", "test_mean", "train_std", "test_std", "train_missing", "test_missing",
        F.when(std_sum != 0, 2.0 * F.abs(F.col("train_mean") - F.col("test_mean")) / std_sum).alias("mean_gap"),
        F.abs(F.col("train_missing") - F.col("test_missing")).alias("missing_gap"),
    )


def top_drift(drift: DataFrame, k: int = 5) -> DataFrame:
    """The k features with the largest mean gap and the k with the largest missing gap.

    Ties go to the feature name first in byte order; null gaps rank last. The
    drift table has one row per feature, so the ranking is over a tiny table.
    """
    parts = []
    for measure in ("mean_gap", "missing_gap"):
        ranked = drift.select(F.lit(measure).alias("measure"), "feature", F.col(measure).alias("gap"))
        parts.append(ranked)
    both = parts[0].unionByName(parts[1])
    w = Window.partitionBy("measure").orderBy(F.col("gap").desc_nulls_last(), F.col("feature").asc())
    return (both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("measure", F.col("rank").cast("int").alias("rank"), "feature", "gap"))


def preview_trips(df: DataFrame, n: int = 10) -> DataFrame:
    """The n rows with the smallest ids (a top-n, not a full sort)."""
    return df.orderBy("id").limit(n)


def trip_quality_report(train: DataFrame, test: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Data checks on raw trips as (check, split, value) rows.

    Per split: rows, distinct ids, repeated-id rows and a null count per
    column, from one aggregate per table. Across splits: ids in both tables
    and distinct raw flag values (null counting as one); for train: trips
    whose meter times disagree with the recorded duration.
    """
    def per_split(df: DataFrame, split: str) -> DataFrame:
        wide = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("id").alias("distinct_ids"),
            *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in df.columns],
        ).withColumn("repeated_id_rows", F.col("rows") - F.col("distinct_ids"))
        names = ["rows", "distinct_ids", "repeated_id_rows"] + [f"null_{c}" for c in df.columns]
        return wide.select(*[F.col(c).cast("bigint").alias(c) for c in names]).unpivot(
            [], names, "check", "value").select("check", F.lit(split).alias("split"), "value")

    flags = train.select("store_and_fwd_flag").unionByName(test.select("store_and_fwd_flag"))
    flag_values = flags.agg(
        (F.count_distinct("store_and_fwd_flag")
         + F.max(F.when(F.col("store_and_fwd_flag").isNull(), 1).otherwise(0))).cast("bigint").alias("value")
    ).select(F.lit("flag_values").alias("check"), F.lit("both").alias("split"), "value")
    overlap = split_overlap(train, test).agg(F.count(F.lit(1)).cast("bigint").alias("value")).select(
        F.lit("ids_in_both_splits").alias("check"), F.lit("both").alias("split"), "value")
    mismatches = duration_mismatches(train, tolerance).agg(F.count(F.lit(1)).cast("bigint").alias("value")).select(
        F.lit("duration_mismatches").alias("check"), F.lit("train").alias("split"), "value")
    return (per_split(train, "train").unionByName(per_split(test, "test"))
            .unionByName(overlap).unionByName(flag_values).unionByName(mismatches))
