"""Feature tables, duration model training, scoring and evaluation jobs.

The jobs share their artefacts through the run folders of a tables
directory (see ``workspace``): the feature job fits and saves the feature
model and writes the feature table per split; the training job reads that
table with its declared schema, trains the boosted-tree model with a
hold-out and early stopping, and saves the model, its metrics and its
learning curve. Scoring and evaluation jobs load what was saved, so every
one of them sees the same model. A job whose artefacts are missing runs the
jobs it depends on first.

Fitting happens on the executors (Spark ML); the driver only keeps the
fitted parameters: three small feature fits and the tree ensemble.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from tripcast.functions.time import micros_to_ntz
from tripcast.operators import aggregates, model as booster
from tripcast.operators.requests import validate_requests
from tripcast.plans.features import BASE_FEATURES, FEATURE_SETS, FeatureModel, full_features
from tripcast.plans.trip_reports import feature_model
from tripcast.plans.workspace import cut_lineage, mark_saved, run_folder, saved_folder, tables_version
from tripcast.sources import schemas
from tripcast.sources.tables import combine_splits, load_trips, read_table

PIPELINE_SEED = 42
NOTEBOOK_SEED = 1987


# ------------------------------------------------------------ feature tables
def base_feature_folder(spark: SparkSession, tables_dir: str, refit: bool = False) -> str:
    """The folder with the base features of the present tables, written if it is missing.

    ``<folder>/train`` holds the train rows with ``trip_duration``,
    ``<folder>/test`` the test rows without it. The features come from the
    saved feature model; with ``refit`` from one fitted on these tables.
    """
    model = feature_model(spark, tables_dir, refit)
    fit = hashlib.sha1(model.to_json().encode()).hexdigest()[:16]
    folder, saved = saved_folder(spark, tables_dir, f"base_features/{fit}", refit=True)
    if not saved:
        train, test = load_trips(spark, tables_dir)
        model.base_features(train).drop("split").write.mode("overwrite").parquet(f"{folder}/train")
        model.base_features(test).drop("split", "trip_duration").write.mode("overwrite").parquet(f"{folder}/test")
        mark_saved(spark, folder)
    return folder


def read_base_features(spark: SparkSession, folder: str) -> DataFrame:
    """Both splits of a base feature folder, read with the declared schema."""
    train = spark.read.schema(schemas.BASE_FEATURE_TABLE).parquet(f"{folder}/train")
    test_schema = StructType([f for f in schemas.BASE_FEATURE_TABLE.fields if f.name != "trip_duration"])
    test = spark.read.schema(test_schema).parquet(f"{folder}/test")
    return combine_features(train, test)


def combine_features(train: DataFrame, test: DataFrame) -> DataFrame:
    both = train.withColumn("split", F.lit("train")).unionByName(
        test.withColumn("split", F.lit("test")), allowMissingColumns=True)
    return both.select("id", "split", *BASE_FEATURES, "trip_duration")


def build_base_features_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips to the 25 base features with one fit shared by both splits."""
    return read_base_features(spark, base_feature_folder(spark, tables_dir, refit=True))


def full_feature_folder(spark: SparkSession, tables_dir: str, routes: bool = False, holdout_seed: int | None = None) -> str:
    """The folder with the full features of the present tables, by split, written if it is missing.

    The trailing count and zone flows use the trips of both splits. Target
    means and group statistics are fitted on all labelled trips, or with a
    ``holdout_seed`` on the training fold of that hold-out alone, so that no
    validation label leaks into a feature.
    """
    name = "full_features" + ("_routes" if routes else "") + (f"_fold{holdout_seed}" if holdout_seed is not None else "")
    folder, saved = saved_folder(spark, tables_dir, name, refit=True)
    if not saved:
        fit_on = F.col("split") == "train"
        if holdout_seed is not None:
            fit_on = fit_on & (booster.holdout_fold(F.col("id"), seed=holdout_seed) == "train")
        route_table = read_table(spark, tables_dir, "trip_routes") if routes else None
        trips = combine_splits(*load_trips(spark, tables_dir))
        features = full_features(feature_model(spark, tables_dir, refit=True), trips, fit_on, route_table)
        features.write.mode("overwrite").partitionBy("split").parquet(f"{folder}/trips")
        mark_saved(spark, folder)
    return folder


def read_full_features(spark: SparkSession, folder: str, routes: bool = False) -> DataFrame:
    names = FEATURE_SETS["full_routes" if routes else "full"]
    return spark.read.parquet(f"{folder}/trips").select("id", "split", *names, "trip_duration")


def build_full_features_report(spark: SparkSession, tables_dir: str, routes: bool = False) -> DataFrame:
    """The 56 full features (59 with routes) of every trip, written per split."""
    return read_full_features(spark, full_feature_folder(spark, tables_dir, routes), routes)


# ------------------------------------------------------------- hold-out split
def holdout_split_report(spark: SparkSession, tables_dir: str, fraction: float = 0.2,
                         seed: int = PIPELINE_SEED) -> DataFrame:
    """One row per distinct train id with its fold, from a hash of seed and id."""
    ids = read_table(spark, tables_dir, "train_trips").select("id").distinct()
    return booster.holdout_split(ids, fraction, seed)


HOLDOUT_SPLIT_SQL = """
SELECT id, CASE WHEN CAST(('0x' || substr(md5('42:' || id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.2
                THEN 'valid' ELSE 'train' END AS fold
FROM (SELECT DISTINCT id FROM train_trips)"""


# ------------------------------------------------------------------ training
@dataclass(frozen=True)
class TrainingSpec:
    """What a training job fits: feature set, hold-out seed and booster settings."""

    name: str
    feature_set: str = "base"
    holdout_seed: int = PIPELINE_SEED
    params: booster.BoosterParams = booster.PIPELINE_PARAMS


PIPELINE_SPEC = TrainingSpec("duration_model")
NOTEBOOK_SPEC = TrainingSpec("notebook_model", feature_set="full", holdout_seed=NOTEBOOK_SEED,
                             params=booster.NOTEBOOK_PARAMS)
ROUTES_SPEC = TrainingSpec("notebook_model_routes", feature_set="full_routes", holdout_seed=NOTEBOOK_SEED,
                           params=booster.NOTEBOOK_PARAMS)


def feature_rows(spark: SparkSession, tables_dir: str, spec: TrainingSpec, refit: bool = False) -> DataFrame:
    """The written feature table that a training job reads: all rows of both splits."""
    if spec.feature_set == "base":
        return read_base_features(spark, base_feature_folder(spark, tables_dir, refit))
    routes = spec.feature_set == "full_routes"
    return read_full_features(spark, full_feature_folder(spark, tables_dir, routes, spec.holdout_seed), routes)


def training_frame(spark: SparkSession, tables_dir: str, spec: TrainingSpec) -> DataFrame:
    """Train rows with ``fold``, the feature columns and the label, assembled."""
    rows = feature_rows(spark, tables_dir, spec, refit=True).where(F.col("split") == "train")
    return booster.assemble(booster.holdout_split(rows, seed=spec.holdout_seed), FEATURE_SETS[spec.feature_set])


@dataclass
class TrainedRun:
    """A saved training run: where it lives and what it logged."""

    folder: str
    features: list[str]
    best_iteration: int
    best_score: float

    @property
    def model_path(self) -> str:
        return f"{self.folder}/model"

    def load_model(self) -> GBTRegressionModel:
        return GBTRegressionModel.load(self.model_path)


def _save_run(spark: SparkSession, folder: str, trained: booster.TrainedBooster, spec: TrainingSpec) -> None:
    trained.model.write().overwrite().save(f"{folder}/model")
    metrics = {"best_iteration": trained.best_iteration, "best_score": trained.best_score,
               "features": trained.features, "spec": {"feature_set": spec.feature_set,
                                                      "holdout_seed": spec.holdout_seed,
                                                      "params": spec.params.as_dict()}}
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").coalesce(1) \
        .write.mode("overwrite").text(f"{folder}/metrics")
    spark.createDataFrame(trained.curve, "round int, train_rmse double, valid_rmse double") \
        .coalesce(1).write.mode("overwrite").parquet(f"{folder}/curve")
    mark_saved(spark, folder)


def _load_run(spark: SparkSession, folder: str) -> TrainedRun:
    metrics = json.loads(spark.read.text(f"{folder}/metrics").first()[0])
    return TrainedRun(folder, metrics["features"], int(metrics["best_iteration"]), float(metrics["best_score"]))


def train(spark: SparkSession, tables_dir: str, spec: TrainingSpec = PIPELINE_SPEC,
          refit: bool = False) -> TrainedRun:
    """The saved run of ``spec``, trained and saved first if there is none.

    With ``refit`` a run on earlier contents of the tables does not count.
    """
    folder, saved = saved_folder(spark, tables_dir, spec.name, refit)
    if saved:
        return _load_run(spark, folder)
    data = training_frame(spark, tables_dir, spec).where(F.col("label").isNotNull())
    data = data.select("id", "fold", "features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        trained = booster.fit_booster(data.where(F.col("fold") == "train"), data.where(F.col("fold") == "valid"),
                                      FEATURE_SETS[spec.feature_set], spec.params)
    finally:
        data.unpersist()
    _save_run(spark, folder, trained, spec)
    return _load_run(spark, folder)


def _metrics_frame(spark: SparkSession, run: TrainedRun) -> DataFrame:
    return spark.createDataFrame([(run.best_iteration, run.best_score)], "best_iteration int, best_score double")


def train_duration_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best round and hold-out RMSLE of the pipeline's boosted-tree model."""
    return _metrics_frame(spark, train(spark, tables_dir, PIPELINE_SPEC, refit=True))


def train_notebook_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best round and hold-out RMSLE of the notebook's model on the 56 full features."""
    return _metrics_frame(spark, train(spark, tables_dir, NOTEBOOK_SPEC, refit=True))


def train_full_routes_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best round and hold-out RMSLE of the notebook's model on the 59 features with routes.

    Same hold-out and settings as the 56-feature notebook model, so the two
    scores measure what the route estimates add.
    """
    return _metrics_frame(spark, train(spark, tables_dir, ROUTES_SPEC, refit=True))


def learning_curve_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and validation RMSE after each round, the best round marked."""
    run = train(spark, tables_dir, PIPELINE_SPEC, refit=True)
    curve = spark.read.parquet(f"{run.folder}/curve")
    return curve.select("round", "train_rmse", "valid_rmse",
                        (F.col("round") == F.lit(run.best_iteration)).alias("is_best"))


def feature_split_counts_report(spark: SparkSession, tables_dir: str, model: str = "pipeline") -> DataFrame:
    """Tree splits per input feature of a saved model, ranked.

    ``model`` is 'pipeline' (the 25-feature duration model) or 'notebook'
    (the 56-feature notebook model).
    """
    specs = {"pipeline": PIPELINE_SPEC, "notebook": NOTEBOOK_SPEC}
    run = train(spark, tables_dir, specs[model])
    return booster.split_counts(spark, run.model_path, run.features)


def top_split_features_report(spark: SparkSession, tables_dir: str, k: int = 5,
                              model: str = "pipeline") -> DataFrame:
    """The k features with the most tree splits in a saved model (ranks 1 to k)."""
    return feature_split_counts_report(spark, tables_dir, model).where(F.col("rank") <= k)


# ------------------------------------------------------------------- scoring
def score_features(model: GBTRegressionModel, features: DataFrame, names: list[str],
                   keep: list[str], inverse: str = "expm1") -> DataFrame:
    """``keep`` columns, ``log_prediction`` and ``prediction`` (seconds) per row."""
    scored = booster.predict_log(model, booster.assemble(features, names))
    return scored.select(*keep, "log_prediction",
                         booster.to_seconds(F.col("log_prediction"), inverse).alias("prediction"))


def _scored_folds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(validation rows, test rows) of the base feature table, scored."""
    run = train(spark, tables_dir, PIPELINE_SPEC)
    model = run.load_model()
    feats = read_base_features(spark, base_feature_folder(spark, tables_dir))
    valid = booster.holdout_split(feats.where(F.col("split") == "train"), seed=PIPELINE_SEED) \
        .where(F.col("fold") == "valid")
    valid = score_features(model, valid, run.features, ["id", "trip_duration"])
    test = score_features(model, feats.where(F.col("split") == "test"), run.features, ["id"])
    return valid, test


def validation_predictions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per validation row: actual and predicted duration in seconds and in log space."""
    valid, _ = _scored_folds(spark, tables_dir)
    return valid.select("id", F.col("trip_duration").alias("actual"), F.col("prediction").alias("predicted"),
                        F.log1p(F.col("trip_duration").cast("double")).alias("log_actual"),
                        F.col("log_prediction").alias("log_predicted"))


def prediction_diagnostics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, mean predictions and (for validation) error of both scored sets."""
    valid, test = _scored_folds(spark, tables_dir)
    log_actual = F.log1p(F.col("trip_duration").cast("double"))
    v = valid.agg(F.lit("valid").alias("set"), F.count(F.lit(1)).alias("n_rows"),
                  F.avg("log_prediction").alias("mean_log_prediction"), F.avg("prediction").alias("mean_prediction"),
                  F.avg(log_actual).alias("mean_log_actual"),
                  F.sqrt(F.avg(F.pow(F.col("log_prediction") - log_actual, 2))).alias("rmsle"))
    t = test.agg(F.lit("test").alias("set"), F.count(F.lit(1)).alias("n_rows"),
                 F.avg("log_prediction").alias("mean_log_prediction"), F.avg("prediction").alias("mean_prediction"),
                 F.lit(None).cast("double").alias("mean_log_actual"), F.lit(None).cast("double").alias("rmsle"))
    return v.unionByName(t)


def prediction_distribution_report(spark: SparkSession, tables_dir: str, bins: int = 100) -> DataFrame:
    """Equal-width histograms of predicted log duration for validation and test rows."""
    valid, test = _scored_folds(spark, tables_dir)
    both = valid.select(F.lit("valid").alias("set"), "log_prediction").unionByName(
        test.select(F.lit("test").alias("set"), "log_prediction"))
    both = cut_lineage(both)  # the bounds and the counts both read the scores
    return aggregates.equal_width_histogram(both, "log_prediction", bins, group="set")


SEGMENTS = ["pickup_hour", "pickup_weekday", "passenger_count", "vendor_id", "pickup_cluster"]


def error_by_segment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out error and bias of the duration model per value of each of ``SEGMENTS``.

    ``mean_log_error`` is above 0 where durations are overestimated.
    """
    run = train(spark, tables_dir, PIPELINE_SPEC)
    rows = feature_rows(spark, tables_dir, PIPELINE_SPEC).where((F.col("split") == "train") & (F.col("trip_duration") >= 0))
    valid = booster.holdout_split(rows, seed=PIPELINE_SEED).where(F.col("fold") == "valid")
    scored = score_features(run.load_model(), valid, run.features, ["trip_duration", *SEGMENTS])
    error = F.col("log_prediction") - F.log1p(F.col("trip_duration").cast("double"))
    values = F.array(*[F.struct(F.lit(s).alias("segment"), F.col(s).cast("int").alias("value")) for s in SEGMENTS])
    return scored.select(error.alias("error"), F.inline(values)).groupBy("segment", "value").agg(
        F.count("*").alias("n_trips"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmsle"),
        F.avg("error").alias("mean_log_error"))


def spot_check_report(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = PIPELINE_SEED) -> DataFrame:
    """Predicted and actual minutes for n random labelled rows.

    Rows are drawn by the smallest hash of the seed and the whole row, a
    top-n that each task answers for its own rows before one merge; the same
    seed and table draw the same rows whatever the partitioning.
    """
    run = train(spark, tables_dir, PIPELINE_SPEC)
    raw = read_table(spark, tables_dir, "train_trips")
    drawn = raw.withColumn("_draw", F.xxhash64(F.lit(seed), *[F.col(c) for c in raw.columns])) \
        .orderBy("_draw", "id").limit(n).drop("_draw")
    scored = score_trips(spark, tables_dir, drawn, run)
    return scored.select("id", (F.col("prediction") / 60.0).alias("predicted_minutes"),
                         (F.col("trip_duration") / 60.0).alias("actual_minutes"))


def score_trips(spark: SparkSession, tables_dir: str, trips: DataFrame, run: TrainedRun | None = None,
                inverse: str = "expm1", model: GBTRegressionModel | None = None) -> DataFrame:
    """Raw trips scored with the saved feature model and duration model.

    The 25 base features are one projection over each row, so this scores any
    batch or stream of raw trips without touching other rows.
    """
    run = run or train(spark, tables_dir, PIPELINE_SPEC)
    model = model or run.load_model()
    fm = feature_model(spark, tables_dir)
    feats = fm.base_features(trips)
    keep = ["id"] + (["trip_duration"] if "trip_duration" in trips.columns else [])
    return score_features(model, feats, run.features, keep, inverse)


PREDICTION_SCHEMA = "id string, trip_duration double"
# Ids come back as they were written, spaces and line breaks included.
CSV_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def write_predictions(predictions: DataFrame, path: str) -> None:
    """(id, trip_duration) as gzip-compressed CSV with a header, overwriting."""
    predictions.select("id", "trip_duration").write.mode("overwrite") \
        .options(header=True, compression="gzip", **CSV_TEXT).csv(path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PREDICTION_SCHEMA).options(header=True, multiLine=True, **CSV_TEXT).csv(path)


def score_test_trips_report(spark: SparkSession, tables_dir: str, inverse: str = "expm1") -> DataFrame:
    """Every test trip scored in batch with the saved models, written as the prediction file."""
    test = read_table(spark, tables_dir, "test_trips")
    scored = score_trips(spark, tables_dir, test, inverse=inverse)
    path = run_folder(spark, tables_dir, f"predictions_{inverse}")
    write_predictions(scored.select("id", F.col("prediction").alias("trip_duration")), path)
    return read_predictions(spark, path)


def train_and_score_report(spark: SparkSession, tables_dir: str, feature_set: str = "base") -> DataFrame:
    """Raw trips to features, a trained model, metrics and test predictions in one job.

    The job reads the feature table that it writes; the target statistics of
    the full sets are fitted on the training fold only. The prediction file is
    written beside the model.
    """
    spec = PIPELINE_SPEC
    if feature_set != "base":
        spec = replace(spec, name=f"duration_model_{feature_set}", feature_set=feature_set)
    run = train(spark, tables_dir, spec, refit=True)
    test = feature_rows(spark, tables_dir, spec, refit=True).where(F.col("split") == "test")
    scored = score_features(run.load_model(), test, run.features, ["id"])
    path = f"{run.folder}/predictions"
    write_predictions(scored.select("id", F.col("prediction").alias("trip_duration")), path)
    return read_predictions(spark, path)


# ------------------------------------------------------- requests and search
def validate_requests_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity, reason and the 25 values of every scoring request."""
    return validate_requests(read_table(spark, tables_dir, "score_requests"), BASE_FEATURES)


def score_requests_exp_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests scored by e^p - 1 and by e^p, and how far the second is above the first."""
    run = train(spark, tables_dir, PIPELINE_SPEC)
    valid = validate_requests_report(spark, tables_dir).where("valid")
    scored = score_features(run.load_model(), valid, run.features, ["request_id", "received_at"])
    above = (F.col("prediction_exp") - F.col("prediction")) / F.nullif(F.col("prediction"), F.lit(0.0))
    return scored.select(
        "request_id", "received_at", "prediction", booster.to_seconds(F.col("log_prediction"), "exp").alias("prediction_exp"),
    ).withColumn("relative_bias", above)


# What a request is taken at its word for; the other features follow from these.
RAW_FEATURES = ["vendor_id", "passenger_count", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
                "dropoff_latitude", "store_and_fwd_flag", "pickup_dt"]
LATEST_PICKUP = 2.5e11  # seconds from the origin; the calendar ends soon after


def audit_requests(valid: DataFrame, features: FeatureModel, model: GBTRegressionModel, tolerance: float = 1e-4) -> DataFrame:
    """Valid requests whose derived features may contradict their raw values, and what that does to the prediction.

    Every row of ``valid`` (``request_id``, ``received_at`` and the 25 base
    features) comes out once. ``differing`` lists the features that are more
    than ``tolerance`` away from their value computed anew from
    ``RAW_FEATURES``, or that cannot be computed (null: none).
    ``prediction`` is made from the request as it came,
    ``prediction_recomputed`` from the raw and the recomputed values.
    Everything is a projection of each row.
    """
    seconds = F.when(F.abs("pickup_dt") < LATEST_PICKUP, F.col("pickup_dt"))
    pickup = micros_to_ntz(F.round(seconds * 1e6).cast("bigint") + F.lit(features.origin_micros))
    raw = valid.select("request_id", "received_at", F.struct(*BASE_FEATURES).alias("given"), *RAW_FEATURES[:-2],
                       F.lit(None).cast("string").alias("store_and_fwd_flag"), pickup.alias("pickup_datetime"))
    derived = [f for f in BASE_FEATURES if f not in RAW_FEATURES]
    anew = features.enrich(raw).withColumns({f: F.col(f"given.{f}") for f in RAW_FEATURES})
    same = [F.coalesce(F.abs(F.col(f"given.{f}") - F.col(f)) <= tolerance, F.lit(False)) for f in derived]
    named = F.concat_ws(",", *[F.when(~s, F.lit(f)) for s, f in zip(same, derived)])
    anew = anew.select("request_id", "received_at", F.nullif(named, F.lit("")).alias("differing"), "given", *BASE_FEATURES)
    recomputed = score_features(model, anew, BASE_FEATURES, ["request_id", "received_at", "differing", "given"])
    given = recomputed.select("request_id", "received_at", "differing", F.col("prediction").alias("prediction_recomputed"), "given.*")
    scored = score_features(model, given, BASE_FEATURES, ["request_id", "received_at", "differing", "prediction_recomputed"])
    return scored.select("request_id", "received_at", "differing", "prediction", "prediction_recomputed")


def audit_requests_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid scoring requests against their own raw values, under the saved models."""
    run = train(spark, tables_dir, PIPELINE_SPEC)
    valid = validate_requests_report(spark, tables_dir).where("valid")
    return audit_requests(valid, feature_model(spark, tables_dir), run.load_model())


# Random search grid of six booster settings (5,625 points).
SEARCH_GRID = {
    "eta": [0.05, 0.1, 0.15],
    "max_depth": [6, 8, 10, 12, 15],
    "min_child_weight": [10, 20, 50, 75, 100],
    "subsample": [0.5, 0.6, 0.7, 0.8, 0.9],
    "colsample_bytree": [0.3, 0.4, 0.5],
    "reg_lambda": [0.5, 1.0, 1.5, 2.0, 3.0],
}
SEARCH_ROUNDS = 2000
SEARCH_PATIENCE = 50

TRIAL_SCHEMA = ("trial_id int, eta double, max_depth int, min_child_weight int, subsample double, "
                "colsample_bytree double, reg_lambda double, best_round int, valid_rmsle double")


def draw_grid_points(trials: int, seed: int) -> list[dict]:
    """``trials`` distinct points of the search grid, the same for the same seed.

    The grid is shuffled once by the seed and the first ``trials`` points are
    taken, so trial k is the same point whatever number of trials is asked,
    and a search resumed with more trials extends the one it continues.
    """
    names = list(SEARCH_GRID)
    points = list(itertools.product(*[SEARCH_GRID[n] for n in names]))
    if trials > len(points):
        raise ValueError(f"the grid has {len(points)} points, {trials} trials asked")
    order = list(range(len(points)))
    random.Random(seed).shuffle(order)
    return [dict(zip(names, points[i])) for i in order[:trials]]


def finished(spark: SparkSession, folder: str, schema: str, key: str) -> set:
    """Keys of the fits already written under ``folder`` (none if it is missing)."""
    try:
        return {r[0] for r in spark.read.schema(schema).parquet(folder).select(key).collect()}
    except AnalysisException:
        return set()


def fit_many(jobs: list, run_one, parallelism: int) -> None:
    """Run independent fits from a few driver threads, as Spark ML's tuners do.

    Each fit is a sequence of distributed jobs; running several at once keeps
    the executors busy while one fit's driver-side split choice runs.
    """
    if parallelism <= 1:
        for job in jobs:
            run_one(job)
        return
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for f in [pool.submit(run_one, job) for job in jobs]:
            f.result()


def hyperparameter_search(spark: SparkSession, tables_dir: str, trials: int = 2, seed: int = PIPELINE_SEED,
                          parallelism: int = 2) -> DataFrame:
    """Random search: one early-stopped model per drawn grid point.

    Each finished trial is written to its own folder of the trial table, so a
    restarted search skips finished trials and never rewrites them.
    """
    folder = run_folder(spark, tables_dir, f"hyperparameter_search_seed{seed}/{tables_version(spark, tables_dir)}")
    points = draw_grid_points(trials, seed)
    done = finished(spark, f"{folder}/trials", TRIAL_SCHEMA, "trial_id")
    data = training_frame(spark, tables_dir, PIPELINE_SPEC).where(F.col("label").isNotNull())
    data = data.select("fold", "features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    data.count()  # fill the cache once, before parallel fits read it
    tr, va = data.where(F.col("fold") == "train"), data.where(F.col("fold") == "valid")

    def run_one(job: tuple[int, dict]) -> None:
        trial_id, point = job
        params = replace(booster.PIPELINE_PARAMS, rounds=SEARCH_ROUNDS, early_stopping=SEARCH_PATIENCE, **point)
        fitted = booster.fit_booster(tr, va, BASE_FEATURES, params)
        row = (trial_id, point["eta"], point["max_depth"], point["min_child_weight"], point["subsample"],
               point["colsample_bytree"], point["reg_lambda"], fitted.best_iteration, fitted.best_score)
        spark.createDataFrame([row], TRIAL_SCHEMA).drop("trial_id").coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/trials/trial_id={trial_id}")

    try:
        fit_many([(i + 1, p) for i, p in enumerate(points) if i + 1 not in done], run_one, parallelism)
    finally:
        data.unpersist()
    wanted = spark.createDataFrame([(i + 1,) for i in range(trials)], "trial_id int")
    return spark.read.schema(TRIAL_SCHEMA).parquet(f"{folder}/trials").join(wanted, "trial_id") \
        .select(*[c.split()[0] for c in TRIAL_SCHEMA.split(", ")])


def drop_one_ablation(spark: SparkSession, tables_dir: str, features: list[str] | None = None,
                      params: booster.BoosterParams = booster.NOTEBOOK_PARAMS, parallelism: int = 4) -> DataFrame:
    """Hold-out error of the notebook model retrained without each of ``features``.

    By default every one of the 56 full features is left out once. One cached
    training frame serves all fits; the left-out feature is removed by slicing
    the assembled vector. Each finished fit is written to its own folder, by
    tables and ``params``, so a restart only runs the missing ones.
    """
    from pyspark.ml.feature import VectorSlicer

    spec = NOTEBOOK_SPEC
    every = FEATURE_SETS[spec.feature_set]
    wanted = ["none", *(every if features is None else features)]
    settings = hashlib.sha1(json.dumps(params.as_dict()).encode()).hexdigest()[:16]
    folder = run_folder(spark, tables_dir, f"drop_one_ablation/{tables_version(spark, tables_dir)}/{settings}")
    schema = "dropped_feature string, valid_rmsle double"
    done = finished(spark, f"{folder}/fits", schema, "dropped_feature")
    data = training_frame(spark, tables_dir, spec).where(F.col("label").isNotNull())
    data = data.select("fold", "features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    data.count()  # fill the cache once, before parallel fits read it

    def run_one(dropped: str) -> None:
        kept = [i for i, f in enumerate(every) if f != dropped]
        sliced = VectorSlicer(inputCol="features", outputCol="kept", indices=kept).transform(data) \
            .drop("features").withColumnRenamed("kept", "features")
        fitted = booster.fit_booster(sliced.where(F.col("fold") == "train"), sliced.where(F.col("fold") == "valid"),
                                     [f for f in every if f != dropped], params)
        spark.createDataFrame([(fitted.best_score,)], "valid_rmsle double").coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/fits/dropped_feature={dropped}")

    try:
        fit_many([f for f in wanted if f not in done], run_one, parallelism)
    finally:
        data.unpersist()
    fits = spark.read.schema(schema).parquet(f"{folder}/fits").where(F.col("dropped_feature").isin(wanted))
    # One row per fitted model (features + 1), so one window over all of them.
    everything = Window.partitionBy()
    none = F.max(F.when(F.col("dropped_feature") == "none", F.col("valid_rmsle"))).over(everything)
    w = Window.orderBy(F.col("valid_rmsle").desc(), F.col("dropped_feature").asc())
    return fits.select(
        "dropped_feature", "valid_rmsle", (F.col("valid_rmsle") - none).alias("delta"),
        F.row_number().over(w).cast("int").alias("rank"))


def hyperparameter_search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trial table of a two-trial random search with the default seed."""
    return hyperparameter_search(spark, tables_dir)


def drop_one_ablation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out error without each of the 56 full features, ranked."""
    return drop_one_ablation(spark, tables_dir)
