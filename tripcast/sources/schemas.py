"""Declared schemas of the trip tables.

Every table is read with an explicit schema so that a malformed file fails at
read time instead of silently changing a column's type downstream. Times are
wall-clock meter times without a time zone, hence ``TimestampNTZType``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRAIN_TRIPS = _schema(
    ("id", StringType()),
    ("vendor_id", IntegerType()),
    ("pickup_datetime", TimestampNTZType()),
    ("dropoff_datetime", TimestampNTZType()),
    ("passenger_count", IntegerType()),
    ("pickup_longitude", DoubleType()),
    ("pickup_latitude", DoubleType()),
    ("dropoff_longitude", DoubleType()),
    ("dropoff_latitude", DoubleType()),
    ("store_and_fwd_flag", StringType()),
    ("trip_duration", LongType()),
)

TEST_TRIPS = StructType(
    [f for f in TRAIN_TRIPS.fields if f.name not in ("dropoff_datetime", "trip_duration")]
)

TRIP_ROUTES = _schema(
    ("id", StringType()),
    ("route_file", StringType()),
    ("total_distance", DoubleType()),
    ("total_travel_time", DoubleType()),
    ("number_of_steps", IntegerType()),
    ("starting_street", StringType()),
    ("end_street", StringType()),
    ("step_maneuvers", StringType()),
)

ROUTE_STEPS = _schema(
    ("id", StringType()),
    ("split", StringType()),
    ("step_distances", ArrayType(DoubleType())),
    ("step_times", ArrayType(DoubleType())),
)

SCORE_REQUESTS = _schema(
    ("request_id", LongType()),
    ("sent_at", TimestampNTZType()),
    ("received_at", TimestampNTZType()),
    ("body", StringType()),
)

TUNING_TRIALS = _schema(
    ("trial_id", IntegerType()),
    ("started_at", TimestampNTZType()),
    ("eta", DoubleType()),
    ("max_depth", IntegerType()),
    ("min_child_weight", IntegerType()),
    ("subsample", DoubleType()),
    ("colsample_bytree", DoubleType()),
    ("reg_lambda", DoubleType()),
    ("best_round", IntegerType()),
    ("valid_rmsle", DoubleType()),
)

MODEL_RUNS = _schema(
    ("run_id", IntegerType()),
    ("submitted_at", TimestampNTZType()),
    ("feature_set", StringType()),
    ("cv_rmsle", DoubleType()),
    ("lb_rmsle", DoubleType()),
)

# Raw trip columns in table order, with the split column after the id.
TRIP_COLUMNS = [f.name for f in TRAIN_TRIPS.fields]

SCHEMAS = {
    "train_trips": TRAIN_TRIPS,
    "test_trips": TEST_TRIPS,
    "trip_routes": TRIP_ROUTES,
    "route_steps": ROUTE_STEPS,
    "score_requests": SCORE_REQUESTS,
    "tuning_trials": TUNING_TRIALS,
    "model_runs": MODEL_RUNS,
}


# The processed base feature table written per split by the feature job.
BASE_FEATURE_TABLE = _schema(
    ("id", StringType()),
    ("vendor_id", IntegerType()),
    ("passenger_count", IntegerType()),
    ("pickup_longitude", DoubleType()),
    ("pickup_latitude", DoubleType()),
    ("dropoff_longitude", DoubleType()),
    ("dropoff_latitude", DoubleType()),
    ("store_and_fwd_flag", IntegerType()),
    ("pickup_weekday", IntegerType()),
    ("pickup_hour_weekofyear", IntegerType()),
    ("pickup_hour", IntegerType()),
    ("pickup_minute", IntegerType()),
    ("pickup_dt", DoubleType()),
    ("pickup_week_hour", IntegerType()),
    ("pickup_pca0", DoubleType()),
    ("pickup_pca1", DoubleType()),
    ("dropoff_pca0", DoubleType()),
    ("dropoff_pca1", DoubleType()),
    ("distance_haversine", DoubleType()),
    ("distance_dummy_manhattan", DoubleType()),
    ("direction", DoubleType()),
    ("pca_manhattan", DoubleType()),
    ("center_latitude", DoubleType()),
    ("center_longitude", DoubleType()),
    ("pickup_cluster", IntegerType()),
    ("dropoff_cluster", IntegerType()),
    ("trip_duration", LongType()),
)
