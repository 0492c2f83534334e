"""Calendar features of the pickup time.

All parts are wall-clock values of a ``TIMESTAMP_NTZ``: weekday with Monday 0,
ISO week, hour and minute, plus seconds since a fitted origin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.time import MICROS_PER_SECOND, epoch_micros, nearest_hour

# Width of the origin-aligned time bins, in seconds (three hours).
TIME_BIN_SECONDS = 3 * 3600


def fit_origin(train: DataFrame) -> int | None:
    """The earliest pickup of the labelled trips, in epoch microseconds.

    One aggregate over the pickup column; the scalar is the only value that
    comes back to the driver.
    """
    row = train.agg(F.min(epoch_micros(F.col("pickup_datetime"))).alias("origin")).first()
    return None if row is None else row["origin"]


def calendar_features(df: DataFrame, origin_micros: int | None) -> DataFrame:
    """Add pickup weekday, ISO week, hour, minute, week-hour, pickup_dt and its bin.

    ``pickup_dt`` is seconds since the origin, so trips before it (possible
    for unlabelled trips) get negative values; ``pickup_dt_bin`` floors, so
    -1 s is in bin -1.
    """
    ts = F.col("pickup_datetime")
    origin = F.lit(origin_micros).cast("bigint")
    dt = (epoch_micros(ts) - origin) / float(MICROS_PER_SECOND)
    return (
        df.withColumn("pickup_weekday", F.weekday(ts))
        .withColumn("pickup_hour_weekofyear", F.weekofyear(ts))
        .withColumn("pickup_hour", F.hour(ts))
        .withColumn("pickup_minute", F.minute(ts))
        .withColumn("pickup_dt", dt)
        .withColumn("pickup_week_hour", F.col("pickup_weekday") * 24 + F.col("pickup_hour"))
        .withColumn("pickup_dt_bin", F.floor(F.col("pickup_dt") / float(TIME_BIN_SECONDS)).cast("bigint"))
    )


def with_nearest_hour(df: DataFrame) -> DataFrame:
    """Add ``pickup_datetime_group``: pickup rounded to the hour, halves to even."""
    return df.withColumn("pickup_datetime_group", nearest_hour(F.col("pickup_datetime")))
