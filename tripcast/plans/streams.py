"""Streaming jobs over a tables directory, run until caught up.

Each job keeps its checkpoint and outputs in its run folder, so running it
again resumes where it stopped: rows already processed are neither lost nor
written twice. The returned table is the job's whole output so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType, \
    TimestampNTZType

from tripcast.plans.features import BASE_FEATURES
from tripcast.plans.models import PIPELINE_SPEC, train
from tripcast.plans.trip_reports import feature_model
from tripcast.plans.workspace import run_folder
from tripcast.sources import schemas
from tripcast.sources.tables import table_path
from tripcast.streaming import scoring

CHECKED_SCHEMA = StructType(
    [StructField("request_id", LongType()), StructField("received_at", TimestampNTZType()),
     StructField("valid", BooleanType()), StructField("reason", StringType())]
    + [StructField(f, DoubleType()) for f in BASE_FEATURES])
SCORE_SCHEMA = "request_id bigint, received_at timestamp_ntz, prediction double"
QUARANTINE_SCHEMA = "request_id bigint, received_at timestamp_ntz, reason string"
TRIP_SCORE_SCHEMA = "id string, trip_duration double"


def request_validation_stream_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate requests as they arrive; accepted and quarantined rows together."""
    folder = run_folder(spark, tables_dir, "request_validation_stream")
    source = scoring.read_stream(spark, table_path(tables_dir, "score_requests"), schemas.SCORE_REQUESTS)
    scoring.validation_stream(source, BASE_FEATURES, f"{folder}/out", f"{folder}/checkpoint")
    accepted = scoring.read_batches(spark, f"{folder}/out/accepted", CHECKED_SCHEMA)
    quarantined = scoring.read_batches(spark, f"{folder}/out/quarantine", CHECKED_SCHEMA)
    return accepted.unionByName(quarantined)


def score_request_stream_report(spark: SparkSession, tables_dir: str, inverse: str = "expm1") -> DataFrame:
    """Scores of the valid requests of the stream, with the saved duration model."""
    run = train(spark, tables_dir, PIPELINE_SPEC)
    folder = run_folder(spark, tables_dir, f"score_request_stream_{inverse}")
    source = scoring.read_stream(spark, table_path(tables_dir, "score_requests"), schemas.SCORE_REQUESTS)
    scoring.request_scoring_stream(source, run.features, run.load_model(), f"{folder}/out",
                                   f"{folder}/checkpoint", inverse)
    return scoring.read_batches(spark, f"{folder}/out/scores", StructType.fromDDL(SCORE_SCHEMA))


def request_quarantine(spark: SparkSession, tables_dir: str, inverse: str = "expm1") -> DataFrame:
    """The invalid requests the scoring stream set aside, with their reason."""
    folder = run_folder(spark, tables_dir, f"score_request_stream_{inverse}")
    return scoring.read_batches(spark, f"{folder}/out/quarantine", StructType.fromDDL(QUARANTINE_SCHEMA))


def score_trip_stream_report(spark: SparkSession, tables_dir: str, inverse: str = "expm1") -> DataFrame:
    """Raw test trips scored as they arrive with the saved feature and duration models."""
    run = train(spark, tables_dir, PIPELINE_SPEC)
    fm = feature_model(spark, tables_dir)
    folder = run_folder(spark, tables_dir, f"score_trip_stream_{inverse}")
    source = scoring.read_stream(spark, table_path(tables_dir, "test_trips"), schemas.TEST_TRIPS)
    scoring.trip_scoring_stream(source, fm, run.features, run.load_model(), f"{folder}/out",
                                f"{folder}/checkpoint", inverse)
    return spark.read.schema(TRIP_SCORE_SCHEMA).parquet(f"{folder}/out").select(
        "id", F.col("trip_duration"))


def request_health_stream_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour sent: requests, distinct ones, invalid ones by reason, and the longest delay."""
    folder = run_folder(spark, tables_dir, "request_health_stream")
    source = scoring.read_stream(spark, table_path(tables_dir, "score_requests"), schemas.SCORE_REQUESTS)
    scoring.request_health_stream(source, BASE_FEATURES, f"{folder}/out", f"{folder}/checkpoint")
    return scoring.request_health(scoring.read_batches(spark, f"{folder}/out", StructType.fromDDL(scoring.HEALTH_PARTS)))
