"""Reports over the raw trip, tuning and submission tables.

Each ``*_report`` function takes a session and a tables directory and returns
a lazy DataFrame. Where a report's result can be stated in plain SQL, the SQL
sits beside it as a constant over views named after the tables; the test suite
runs it in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import profile
from tripcast.operators.prepare import duration_mismatches, prepare_trips
from tripcast.sources.tables import combine_splits, load_trips, read_table


def profile_trips_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split: rows, distinct ids, id uniqueness, longest trip in hours."""
    return profile.profile_trips(*load_trips(spark, tables_dir))


PROFILE_TRIPS_SQL = """
SELECT 'train' AS split, count(*) AS n_rows, count(DISTINCT id) AS n_distinct_ids,
       count(*) = count(DISTINCT id) AS ids_unique,
       CAST(floor(max(trip_duration) / 3600) AS BIGINT) AS max_duration_hours
FROM train_trips
UNION ALL
SELECT 'test', count(*), count(DISTINCT id), count(*) = count(DISTINCT id), CAST(NULL AS BIGINT)
FROM test_trips
"""


def column_completeness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split and column: present values, rows and whether any is missing."""
    return profile.column_completeness(*load_trips(spark, tables_dir))


def _completeness_sql(table: str, split: str, columns: list[str]) -> str:
    parts = [f"SELECT '{split}' AS split, '{c}' AS column_name, count({c}) AS non_null, "
             f"count(*) AS n_rows, count({c}) < count(*) AS has_missing FROM {table}" for c in columns]
    return "\nUNION ALL\n".join(parts)


_TRAIN_COLUMNS = ["id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
                  "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
                  "store_and_fwd_flag", "trip_duration"]
_TEST_COLUMNS = [c for c in _TRAIN_COLUMNS if c not in ("dropoff_datetime", "trip_duration")]

COLUMN_COMPLETENESS_SQL = (_completeness_sql("train_trips", "train", _TRAIN_COLUMNS) + "\nUNION ALL\n"
                           + _completeness_sql("test_trips", "test", _TEST_COLUMNS))


def daily_trip_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per split and pickup date."""
    return profile.daily_trip_counts(combine_splits(*load_trips(spark, tables_dir)))


DAILY_TRIP_COUNTS_SQL = """
SELECT split, pickup_date, count(*) AS n_trips FROM (
  SELECT 'train' AS split, CAST(pickup_datetime AS DATE) AS pickup_date FROM train_trips
  UNION ALL
  SELECT 'test', CAST(pickup_datetime AS DATE) FROM test_trips) t
GROUP BY split, pickup_date
"""


def value_domain_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw store-and-forward flags over both splits with their counts."""
    return profile.value_domain(combine_splits(*load_trips(spark, tables_dir)))


VALUE_DOMAIN_SQL = """
SELECT store_and_fwd_flag, count(*) AS n_rows FROM (
  SELECT store_and_fwd_flag FROM train_trips UNION ALL SELECT store_and_fwd_flag FROM test_trips) t
GROUP BY store_and_fwd_flag
"""


def preview_trips_report(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first n labelled trips by id, all raw columns."""
    return profile.preview_trips(read_table(spark, tables_dir, "train_trips"), n)


def split_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids present in both the train and the test table."""
    return profile.split_overlap(*load_trips(spark, tables_dir))


SPLIT_OVERLAP_SQL = """
SELECT DISTINCT id FROM train_trips WHERE id IN (SELECT id FROM test_trips)
"""


def trip_quality_report(spark: SparkSession, tables_dir: str, tolerance: float = 1.0) -> DataFrame:
    """All raw-data checks as (check, split, value) rows."""
    return profile.trip_quality_report(*load_trips(spark, tables_dir), tolerance=tolerance)


def _nulls_sql(table: str, split: str, columns: list[str]) -> str:
    rows = [f"SELECT 'null_{c}' AS check, '{split}' AS split, count(*) - count({c}) AS value FROM {table}"
            for c in columns]
    rows += [
        f"SELECT 'rows', '{split}', count(*) FROM {table}",
        f"SELECT 'distinct_ids', '{split}', count(DISTINCT id) FROM {table}",
        f"SELECT 'repeated_id_rows', '{split}', count(*) - count(DISTINCT id) FROM {table}",
    ]
    return "\nUNION ALL\n".join(rows)


TRIP_QUALITY_REPORT_SQL = "\nUNION ALL\n".join([
    _nulls_sql("train_trips", "train", _TRAIN_COLUMNS),
    _nulls_sql("test_trips", "test", _TEST_COLUMNS),
    "SELECT 'ids_in_both_splits', 'both', count(*) FROM "
    "(SELECT DISTINCT id FROM train_trips WHERE id IN (SELECT id FROM test_trips)) o",
    "SELECT 'flag_values', 'both', count(DISTINCT store_and_fwd_flag) + max(CASE WHEN store_and_fwd_flag IS NULL "
    "THEN 1 ELSE 0 END) FROM (SELECT store_and_fwd_flag FROM train_trips UNION ALL "
    "SELECT store_and_fwd_flag FROM test_trips) f",
    "SELECT 'duration_mismatches', 'train', count(*) FROM train_trips WHERE "
    "abs((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 - trip_duration) > 1",
])


def duration_mismatches_report(spark: SparkSession, tables_dir: str, tolerance: float = 1.0) -> DataFrame:
    """Labelled trips whose meter times disagree with the duration by more than ``tolerance``."""
    return duration_mismatches(read_table(spark, tables_dir, "train_trips"), tolerance)


DURATION_MISMATCHES_SQL = """
SELECT id, pickup_datetime, dropoff_datetime, trip_duration, elapsed_seconds,
       elapsed_seconds - trip_duration AS difference
FROM (SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 AS elapsed_seconds
      FROM train_trips) t
WHERE abs(elapsed_seconds - trip_duration) > 1
"""


def combine_splits_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test trips stacked by name with a split column."""
    return combine_splits(*load_trips(spark, tables_dir))


COMBINE_SPLITS_SQL = """
SELECT id, 'train' AS split, vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
       pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration
FROM train_trips
UNION ALL
SELECT id, 'test', vendor_id, pickup_datetime, NULL, passenger_count, pickup_longitude, pickup_latitude,
       dropoff_longitude, dropoff_latitude, store_and_fwd_flag, NULL
FROM test_trips
"""


def prepare_trips_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip: encoded flag, pickup date, elapsed seconds and log-duration label."""
    return prepare_trips(combine_splits(*load_trips(spark, tables_dir))).select(
        "id", "split", "store_and_fwd_flag", "pickup_date", "check_trip_duration", "log_trip_duration")


PREPARE_TRIPS_SQL = """
SELECT id, 'train' AS split, CASE WHEN store_and_fwd_flag = 'Y' THEN 1 ELSE 0 END AS store_and_fwd_flag,
       CAST(pickup_datetime AS DATE) AS pickup_date,
       (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 AS check_trip_duration,
       CASE WHEN trip_duration >= 0 THEN ln(trip_duration + 1) END AS log_trip_duration
FROM train_trips
UNION ALL
SELECT id, 'test', CASE WHEN store_and_fwd_flag = 'Y' THEN 1 ELSE 0 END, CAST(pickup_datetime AS DATE),
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM test_trips
"""


# Tuning parameters of the search log, in report order.
SEARCH_PARAMETERS = ["eta", "max_depth", "min_child_weight", "subsample", "colsample_bytree", "reg_lambda"]


def trial_summary(trials: DataFrame) -> DataFrame:
    """Per tuning parameter and value: trials, mean, min, quartiles and max of the error.

    A trial logged twice counts once; failed trials (no error) are left out.
    Quartiles interpolate linearly between sorted values (Spark's exact
    ``percentile``). The trial log is small, but nothing here assumes it.
    """
    done = trials.dropDuplicates(["trial_id"]).where(F.col("valid_rmsle").isNotNull())
    long = done.select(
        "valid_rmsle",
        F.inline(F.array(*[F.struct(F.lit(p).alias("parameter"), F.col(p).cast("double").alias("value"))
                           for p in SEARCH_PARAMETERS])),
    )
    q = F.percentile("valid_rmsle", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return long.groupBy("parameter", "value").agg(
        F.count(F.lit(1)).alias("n_trials"), F.avg("valid_rmsle").alias("mean_rmsle"),
        F.min("valid_rmsle").alias("min_rmsle"), q.alias("_q"), F.max("valid_rmsle").alias("max_rmsle"),
    ).select("parameter", "value", "n_trials", "mean_rmsle", "min_rmsle",
             F.col("_q")[0].alias("q1_rmsle"), F.col("_q")[1].alias("median_rmsle"),
             F.col("_q")[2].alias("q3_rmsle"), "max_rmsle")


def trial_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trial_summary(read_table(spark, tables_dir, "tuning_trials"))


TRIAL_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{p}' AS parameter, CAST({p} AS DOUBLE) AS value, count(*) AS n_trials,
       avg(valid_rmsle) AS mean_rmsle, min(valid_rmsle) AS min_rmsle,
       quantile_cont(valid_rmsle, 0.25) AS q1_rmsle, quantile_cont(valid_rmsle, 0.5) AS median_rmsle,
       quantile_cont(valid_rmsle, 0.75) AS q3_rmsle, max(valid_rmsle) AS max_rmsle
FROM (SELECT DISTINCT * FROM tuning_trials) t WHERE valid_rmsle IS NOT NULL GROUP BY {p}"""
    for p in SEARCH_PARAMETERS)


def validation_gap(runs: DataFrame) -> DataFrame:
    """Mean leaderboard-minus-validation gap and the least-squares line between them."""
    scored = runs.where(F.col("cv_rmsle").isNotNull() & F.col("lb_rmsle").isNotNull())
    fitted = (F.count(F.lit(1)) >= 2) & (F.var_pop("cv_rmsle") > 0)
    return scored.agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg(F.col("lb_rmsle") - F.col("cv_rmsle")).alias("mean_gap"),
        F.when(fitted, F.regr_slope("lb_rmsle", "cv_rmsle")).alias("slope"),
        F.when(fitted, F.regr_intercept("lb_rmsle", "cv_rmsle")).alias("intercept"),
        F.when(fitted, F.pow(F.corr("cv_rmsle", "lb_rmsle"), 2)).alias("r2"),
    )


def validation_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation_gap(read_table(spark, tables_dir, "model_runs"))


VALIDATION_GAP_SQL = """
SELECT count(*) AS n_runs, avg(lb_rmsle - cv_rmsle) AS mean_gap,
       CASE WHEN count(*) >= 2 AND var_pop(cv_rmsle) > 0 THEN regr_slope(lb_rmsle, cv_rmsle) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(cv_rmsle) > 0 THEN regr_intercept(lb_rmsle, cv_rmsle) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(cv_rmsle) > 0 THEN power(corr(cv_rmsle, lb_rmsle), 2) END AS r2
FROM model_runs WHERE cv_rmsle IS NOT NULL AND lb_rmsle IS NOT NULL
"""
