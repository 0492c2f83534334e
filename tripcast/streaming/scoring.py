"""Structured Streaming jobs: validate and score requests, score raw trips.

Every job reads its input with ``readStream`` and a declared schema, keeps
its progress in a checkpoint folder and writes outputs that a restart can
neither lose nor repeat:

* single-output jobs use the file sink, whose commit log makes each
  micro-batch's files appear exactly once;
* two-output jobs (accepted and quarantined rows) use ``foreachBatch`` and
  write each micro-batch to a folder named after its batch id, replacing it;
  a batch that is replayed after a failure rewrites the same folder with the
  same rows.

Validation and scoring are per-row projections (JSON functions, the base
feature projection, the tree ensemble), so no state is kept between batches.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripcast.functions.time import seconds_between
from tripcast.operators.model import assemble, to_seconds
from tripcast.operators.requests import validate_requests
from tripcast.plans.features import FeatureModel

BATCH_COLUMN = "batch_id"


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(
        hadoop_path).isDirectory()


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder, or one Parquet file, as a stream of new files, oldest first.

    The file source watches folders; a single file is watched through its
    folder with a filter on its name. Without a limit a micro-batch takes all
    files that are there.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_until_caught_up(writer) -> None:
    """Process everything available now, then stop (a restart resumes from here)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All micro-batch folders of an output, as one table (batch id dropped)."""
    return spark.read.schema(schema).parquet(folder).drop(BATCH_COLUMN)


def validation_stream(requests: DataFrame, features: list[str], out: str, checkpoint: str) -> None:
    """Validate a stream of requests: valid rows to ``out/accepted``, the rest to ``out/quarantine``."""
    checked = validate_requests(requests, features)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(batch.where(F.col("valid")), f"{out}/accepted", batch_id)
        _write_batch(batch.where(~F.col("valid")), f"{out}/quarantine", batch_id)
        batch.unpersist()

    run_until_caught_up(checked.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint))


def request_scoring_stream(requests: DataFrame, features: list[str], model: GBTRegressionModel,
                           out: str, checkpoint: str, inverse: str = "expm1") -> None:
    """Score valid requests from their 25 values as given; quarantine the rest.

    Scores go to ``out/scores`` (request_id, received_at, prediction), invalid
    rows with their reason to ``out/quarantine``.
    """
    checked = validate_requests(requests, features)
    assembler = VectorAssembler(inputCols=features, outputCol="features")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid = assembler.transform(batch.where(F.col("valid")))
        scored = model.transform(valid).select(
            "request_id", "received_at", to_seconds(F.col("prediction"), inverse).alias("prediction"))
        _write_batch(scored, f"{out}/scores", batch_id)
        _write_batch(batch.where(~F.col("valid")).select("request_id", "received_at", "reason"),
                     f"{out}/quarantine", batch_id)
        batch.unpersist()

    run_until_caught_up(checked.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint))


def trip_scoring_stream(trips: DataFrame, feature_model: FeatureModel, features: list[str],
                        model: GBTRegressionModel, out: str, checkpoint: str, inverse: str = "expm1") -> None:
    """Score raw trips as they arrive: (id, trip_duration) appended to ``out``.

    The base features are one projection with the saved feature fit, so each
    row is scored on its own; the file sink commits each batch exactly once.
    """
    assembled = assemble(feature_model.base_features(trips).drop("trip_duration"), features)
    scored = model.transform(assembled).select(
        "id", to_seconds(F.col("prediction"), inverse).alias("trip_duration"))
    run_until_caught_up(scored.writeStream.format("parquet").outputMode("append")
                        .option("checkpointLocation", checkpoint).option("path", out))


HEALTH_PARTS = ("hour timestamp_ntz, request_id bigint, n_rows bigint, n_malformed bigint, n_missing bigint, "
                "n_not_numeric bigint, max_delay double")


def request_health_stream(requests: DataFrame, features: list[str], out: str, checkpoint: str) -> None:
    """Count a stream of requests per hour sent and request id, one folder of ``out`` per micro-batch.

    The counts of all folders add up whatever the batches were, and request
    ids sent again in a later batch can still be told from new ones.
    """
    checked = validate_requests(requests, features, keep=("request_id", "sent_at", "received_at"))
    hour = F.date_trunc("hour", F.col("sent_at")).cast("timestamp_ntz").alias("hour")
    reasons = {"n_malformed": "malformed", "n_missing": "missing:", "n_not_numeric": "not_numeric:"}

    def sink(batch: DataFrame, batch_id: int) -> None:
        parts = batch.groupBy(hour, "request_id").agg(
            F.count("*").alias("n_rows"),
            *[F.count(F.when(F.col("reason").startswith(start), 1)).alias(name) for name, start in reasons.items()],
            F.max(seconds_between(F.col("sent_at"), F.col("received_at"))).alias("max_delay"))
        _write_batch(parts, out, batch_id)

    run_until_caught_up(checked.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint))


def request_health(parts: DataFrame) -> DataFrame:
    """The hourly table of ``request_health_stream``'s counts so far."""
    sums = [F.sum(c).alias(c) for c in ("n_malformed", "n_missing", "n_not_numeric")]
    return parts.groupBy("hour").agg(
        F.sum("n_rows").alias("n_rows"), F.countDistinct("request_id").alias("n_requests"), *sums, F.max("max_delay").alias("max_delay"))
