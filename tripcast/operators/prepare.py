"""Row-level preparation of raw trips: flag, dates, elapsed time and label.

Each function adds columns and keeps every row; nothing is filtered, so an odd
value in one row never affects another row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.time import seconds_between


def has_column(df: DataFrame, name: str) -> bool:
    return name in df.columns


def encode_flag(df: DataFrame) -> DataFrame:
    """``store_and_fwd_flag`` as 1 when the raw flag is exactly ``'Y'``, else 0.

    Lower case, padded values and null all give 0.
    """
    flag = F.col("store_and_fwd_flag")
    return df.withColumn("store_and_fwd_flag", F.when(flag == "Y", 1).otherwise(0).cast("int"))


def with_label(df: DataFrame) -> DataFrame:
    """``log_trip_duration = ln(trip_duration + 1)``; null without a usable label."""
    if not has_column(df, "trip_duration"):
        return df.withColumn("log_trip_duration", F.lit(None).cast("double"))
    d = F.col("trip_duration")
    return df.withColumn("log_trip_duration", F.when(d >= 0, F.log1p(d.cast("double"))))


def prepare_trips(df: DataFrame) -> DataFrame:
    """Encode the flag and add pickup_date, check_trip_duration and the label.

    ``check_trip_duration`` is the meter's elapsed time in seconds; it is null
    where the dropoff time is missing (always for unlabelled trips).
    """
    out = encode_flag(df).withColumn("pickup_date", F.to_date("pickup_datetime"))
    if has_column(df, "dropoff_datetime"):
        elapsed = seconds_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    else:
        elapsed = F.lit(None).cast("double")
    return with_label(out.withColumn("check_trip_duration", elapsed))


def duration_mismatches(train: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Labelled trips whose meter times and recorded duration disagree.

    A row is reported when ``|elapsed - trip_duration| > tolerance`` seconds;
    rows without a dropoff time cannot be checked and are not reported.
    """
    elapsed = seconds_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    return (
        train.select("id", "pickup_datetime", "dropoff_datetime", "trip_duration")
        .withColumn("elapsed_seconds", elapsed)
        .withColumn("difference", F.col("elapsed_seconds") - F.col("trip_duration"))
        .where(F.abs(F.col("difference")) > F.lit(float(tolerance)))
    )
