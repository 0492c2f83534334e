"""Training, scoring and streaming jobs on the small tables.

The first test to need the duration model trains and saves it; the others
load the saved run, as the jobs themselves do.
"""

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from tripcast.operators import model as booster
from tripcast.plans import models, streams
from tripcast.plans.features import BASE_FEATURES
from tripcast.plans.trip_reports import feature_model
from tripcast.plans.workspace import saved_folder
from tripcast.sources.tables import read_table


@pytest.fixture(scope="module")
def run(spark, small):
    return models.train(spark, small, models.PIPELINE_SPEC)


def _collect_sorted(df, *keys):
    return sorted(df.collect(), key=lambda r: tuple(str(r[k]) for k in keys))


def test_holdout_split_is_a_function_of_id_and_seed(spark):
    # Made-up trip ids for the test.
    ids = spark.range(20000).select(F.concat(F.lit("id"), F.lpad(F.col("id").cast("string"), 10, "0")).alias("id"))
    a = booster.holdout_split(ids, 0.2, 42)
    b = booster.holdout_split(ids.repartition(7).union(ids.limit(100)), 0.2, 42).distinct()
    assert a.count() == b.count() == 20000
    assert a.exceptAll(b).count() == 0
    share = a.where(F.col("fold") == "valid").count() / 20000
    assert abs(share - 0.2) < 0.01
    other = booster.holdout_split(ids, 0.2, 7)
    assert a.join(other, "id").where(a.fold != other.fold).count() > 0


def test_holdout_report_one_row_per_id(spark, small):
    out = models.holdout_split_report(spark, small)
    n_ids = read_table(spark, small, "train_trips").select("id").distinct().count()
    assert out.count() == out.select("id").distinct().count() == n_ids
    assert {r[0] for r in out.select("fold").distinct().collect()} <= {"train", "valid"}


def test_base_features_shape(spark, small):
    out = models.build_base_features_report(spark, small)
    assert out.columns == ["id", "split", *BASE_FEATURES, "trip_duration"]
    train, test = read_table(spark, small, "train_trips"), read_table(spark, small, "test_trips")
    assert out.where("split = 'train'").count() == train.count()
    assert out.where("split = 'test'").count() == test.count()
    assert out.where("split = 'test' AND trip_duration IS NOT NULL").count() == 0


def test_model_beats_the_constant_and_logs_its_curve(spark, small, run):
    assert 1 <= run.best_iteration <= 2000
    data = models.training_frame(spark, small, models.PIPELINE_SPEC).where("label IS NOT NULL")
    mean = data.where("fold = 'train'").agg(F.avg("label")).first()[0]
    constant = data.where("fold = 'valid'").agg(F.sqrt(F.avg(F.pow(F.col("label") - mean, 2)))).first()[0]
    assert run.best_score < constant
    curve = models.learning_curve_report(spark, small).orderBy("round").collect()
    assert [r["round"] for r in curve] == list(range(1, len(curve) + 1))
    assert len(curve) == min(2000, run.best_iteration + 100)
    best = [r for r in curve if r.is_best]
    assert len(best) == 1 and best[0]["round"] == run.best_iteration
    assert math.isclose(best[0].valid_rmse, run.best_score, rel_tol=1e-12)
    assert min(r.valid_rmse for r in curve) == best[0].valid_rmse
    assert all(r.valid_rmse > best[0].valid_rmse for r in curve[: run.best_iteration - 1])
    train_drops = sum(b.train_rmse <= a.train_rmse for a, b in zip(curve, curve[1:]))
    assert train_drops >= 0.9 * (len(curve) - 1)


def test_patience_ends_the_search_before_a_later_dip():
    curve = [2.0 - 0.01 * i for i in range(31)] + [1.9] * 169 + [0.5]
    for patience in (50, 100):
        ends = [n for n in range(1, len(curve) + 1) if booster.best_round(curve[:n], patience)[1]]
        assert ends[0] == 31 + patience
        assert booster.best_round(curve, patience) == (31, True)
    assert booster.best_round(curve[:100], 100) == (31, False)


def test_saved_model_has_best_round_and_counts_splits(spark, small, run):
    model = run.load_model()
    assert model.getNumTrees == 1 + run.best_iteration  # the first tree is the mean label
    assert model.treeWeights == [1.0] + [models.PIPELINE_SPEC.params.eta] * run.best_iteration
    counts = models.feature_split_counts_report(spark, small).collect()
    assert sorted(r.feature for r in counts) == sorted(BASE_FEATURES)
    internal = sum((t.numNodes - 1) // 2 for t in model.trees)
    assert sum(r.n_splits for r in counts) == internal
    ranked = sorted(counts, key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(BASE_FEATURES) + 1))
    assert ranked == sorted(counts, key=lambda r: (-r.n_splits, r.feature))
    top = models.top_split_features_report(spark, small).collect()
    assert sorted(top, key=lambda r: r["rank"]) == ranked[:5]


def test_validation_predictions_reproduce_best_score(spark, small, run):
    out = models.validation_predictions_report(spark, small)
    err = out.agg(F.sqrt(F.avg(F.pow(F.col("log_predicted") - F.col("log_actual"), 2)))).first()[0]
    assert math.isclose(err, run.best_score, rel_tol=1e-9)
    feats = models.read_base_features(spark, models.base_feature_folder(spark, small)).where("split = 'train'")
    fold = booster.holdout_split(feats, seed=42).where("fold = 'valid'")
    assert out.count() == fold.count()


def test_diagnostics_and_distribution(spark, small, run):
    diag = {r.set: r for r in models.prediction_diagnostics_report(spark, small).collect()}
    assert diag["test"].n_rows == read_table(spark, small, "test_trips").count()
    assert math.isclose(diag["valid"].rmsle, run.best_score, rel_tol=1e-9)
    assert diag["test"].rmsle is None and diag["test"].mean_log_actual is None
    hist = models.prediction_distribution_report(spark, small)
    sums = {r.set: r.n for r in hist.groupBy("set").agg(F.sum("n_trips").alias("n")).collect()}
    assert sums == {"valid": diag["valid"].n_rows, "test": diag["test"].n_rows}
    assert hist.groupBy("set").count().where("count <> 100").count() == 0


def test_batch_stream_and_reload_scores_agree(spark, small, run):
    batch = models.score_test_trips_report(spark, small)
    assert batch.count() == read_table(spark, small, "test_trips").count()
    assert batch.where("trip_duration IS NULL OR isnan(trip_duration)").count() == 0
    stream = streams.score_trip_stream_report(spark, small)
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0
    again = models.score_trips(spark, small, read_table(spark, small, "test_trips"), run,
                               model=booster.GBTRegressionModel.load(run.model_path))
    again = again.select("id", F.col("prediction").alias("trip_duration"))
    assert batch.exceptAll(again).count() == 0


def test_train_and_score_covers_every_test_row(spark, small):
    out = models.train_and_score_report(spark, small)
    assert out.columns == ["id", "trip_duration"]
    assert out.count() == read_table(spark, small, "test_trips").count()


def test_spot_check_draws_real_rows(spark, small):
    a = models.spot_check_report(spark, small, n=5, seed=3).collect()
    b = models.spot_check_report(spark, small, n=5, seed=3).collect()
    assert len(a) == 5 and sorted(a) == sorted(b)
    train = {r.id: r.trip_duration for r in read_table(spark, small, "train_trips").collect()}
    assert all(math.isclose(r.actual_minutes * 60, train[r.id]) for r in a)


def test_request_streams_match_batch_validation(spark, small, run):
    checked = models.validate_requests_report(spark, small)
    streamed = streams.request_validation_stream_report(spark, small)
    assert checked.exceptAll(streamed).count() == 0 and streamed.exceptAll(checked).count() == 0
    scores = streams.score_request_stream_report(spark, small)
    valid = checked.where("valid")
    assert scores.count() == valid.count()
    batch = models.score_features(run.load_model(), valid, run.features, ["request_id", "received_at"])
    batch = batch.select("request_id", "received_at", "prediction")
    assert batch.exceptAll(scores).count() == 0
    # Running the stream again processes nothing new and writes nothing twice.
    assert streams.score_request_stream_report(spark, small).count() == valid.count()


def test_errors_by_segment_add_up_to_the_hold_out_error(spark, small, run):
    rows = models.error_by_segment_report(spark, small).collect()
    assert {r.segment for r in rows} == set(models.SEGMENTS)
    for segment in models.SEGMENTS:
        own = [r for r in rows if r.segment == segment]
        total = sum(r.n_trips for r in own)
        assert math.isclose(sum(r.n_trips * r.rmsle**2 for r in own) / total, run.best_score**2, rel_tol=1e-9)
        assert all(abs(r.mean_log_error) <= r.rmsle + 1e-12 for r in own)


def test_exponential_scores_are_one_second_above(spark, small, run):
    rows = models.score_requests_exp_report(spark, small).collect()
    assert len(rows) == models.validate_requests_report(spark, small).where("valid").count()
    assert all(math.isclose(r.prediction_exp, r.prediction + 1, rel_tol=1e-9) for r in rows)
    assert all(math.isclose(r.relative_bias, 1 / r.prediction, rel_tol=1e-6) for r in rows if r.prediction)


def test_base_features_keep_odd_rows(spark, odd):
    out = models.build_base_features_report(spark, odd)
    train, test = read_table(spark, odd, "train_trips"), read_table(spark, odd, "test_trips")
    assert out.count() == train.count() + test.count()
    nulls = out.where("dropoff_latitude IS NULL OR dropoff_longitude IS NULL")
    assert nulls.where("dropoff_cluster IS NOT NULL OR distance_haversine IS NOT NULL").count() == 0
    assert out.where("pickup_cluster IS NULL").count() == 0
    flags = {r[0] for r in out.select("store_and_fwd_flag").distinct().collect()}
    assert flags <= {0, 1}


def test_full_features_shape(spark, small):
    from tripcast.plans.features import FULL_FEATURES

    out = models.build_full_features_report(spark, small)
    assert out.columns == ["id", "split", *FULL_FEATURES, "trip_duration"]
    train, test = read_table(spark, small, "train_trips"), read_table(spark, small, "test_trips")
    assert out.where("split = 'train'").count() == train.count()
    assert out.where("split = 'test'").count() == test.count()
    # Every trip has an hour, so its hour means are found; counts are never negative.
    assert out.where("log_trip_duration_gby_pickup_hour IS NULL").count() == 0
    assert out.where("count_60min < 1 OR pickup_cluster_count < 0").count() == 0


def test_odd_trips_are_scored_not_dropped(spark, small, odd, run):
    trips = read_table(spark, odd, "test_trips")
    scored = models.score_trips(spark, small, trips, run)
    assert scored.count() == trips.count()
    assert scored.where("prediction IS NULL OR isnan(prediction) OR prediction < 0").count() == 0
    feats = feature_model(spark, small).base_features(trips)
    per_row = models.score_features(run.load_model(), feats, run.features, ["id", *BASE_FEATURES])
    keys = ["id", *BASE_FEATURES]
    assert per_row.groupBy(*keys).agg(F.countDistinct("prediction").alias("n")).where("n > 1").count() == 0


def test_train_and_score_leaves_its_artefacts(spark, small):
    import os

    models.train_and_score_report(spark, small)
    local = {name: saved_folder(spark, small, name)[0].replace("file:", "") for name in ("feature_model", "duration_model")}
    features = models.base_feature_folder(spark, small).replace("file:", "")
    assert os.path.isdir(f"{features}/train") and os.path.isdir(f"{features}/test")
    assert os.path.isdir(f"{local['feature_model']}/model")
    for part in ("model", "metrics", "curve", "predictions"):
        assert os.path.isdir(f"{local['duration_model']}/{part}")
    files = os.listdir(f"{local['duration_model']}/predictions")
    assert any(f.endswith(".csv.gz") for f in files)
    assert GBTRegressionModel.load(f"{local['duration_model']}/model").getNumTrees >= 1


def test_jobs_follow_replaced_tables(spark, small, tmp_path, monkeypatch):
    # A few rounds are enough to see which rows the jobs read.
    spec = replace(models.PIPELINE_SPEC, params=replace(models.PIPELINE_SPEC.params, rounds=3))
    monkeypatch.setattr(models, "PIPELINE_SPEC", spec)
    train, test = read_table(spark, small, "train_trips"), read_table(spark, small, "test_trips")
    train.write.parquet(f"{tmp_path}/train_trips.parquet")
    test.limit(50).write.parquet(f"{tmp_path}/test_trips.parquet")
    tables = str(tmp_path)
    assert models.train_and_score_report(spark, tables).count() == 50
    first = models.train(spark, tables, spec)
    test.limit(80).write.mode("overwrite").parquet(f"{tmp_path}/test_trips.parquet")
    rows = {r["set"]: r["n_rows"] for r in models.prediction_diagnostics_report(spark, tables).collect()}
    assert rows["test"] == 80
    assert models.train(spark, tables, spec).folder == first.folder  # scoring keeps the saved model
    assert models.train_and_score_report(spark, tables).count() == 80
    assert models.train(spark, tables, spec).folder != first.folder


def test_train_and_score_on_the_features_with_routes(spark, small, tmp_path, monkeypatch):
    for name in ("train_trips", "test_trips", "trip_routes"):
        read_table(spark, small, name).write.parquet(f"{tmp_path}/{name}.parquet")
    spec = replace(models.PIPELINE_SPEC, params=replace(models.PIPELINE_SPEC.params, rounds=3))
    monkeypatch.setattr(models, "PIPELINE_SPEC", spec)
    out = models.train_and_score_report(spark, str(tmp_path), "full_routes")
    assert out.count() == read_table(spark, small, "test_trips").count()
    assert out.where("trip_duration is null or isnan(trip_duration)").count() == 0
    folder, saved = saved_folder(spark, str(tmp_path), f"full_features_routes_fold{models.PIPELINE_SEED}")
    assert saved and spark.read.parquet(f"{folder}/trips").where("total_distance is not null").count() > 0


def test_prediction_file_keeps_ids_as_they_are(spark, tmp_path):
    # Made-up ids with spaces, quotes and line breaks.
    rows = [(" id 1 ", 1.5), ('a"b,c', 2.0), ("two\nlines", 3.0), ("id2", 4.0)]
    models.write_predictions(spark.createDataFrame(rows, models.PREDICTION_SCHEMA), f"{tmp_path}/out")
    assert sorted(tuple(r) for r in models.read_predictions(spark, f"{tmp_path}/out").collect()) == sorted(rows)
