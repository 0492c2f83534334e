"""Requests whose derived features contradict their raw values."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tripcast.operators import model as booster
from tripcast.plans import models
from tripcast.plans.features import BASE_FEATURES
from tripcast.plans.trip_reports import feature_model
from tripcast.sources.tables import load_all_trips


@pytest.fixture(scope="module")
def saved(spark, small):
    """The fitted features, a model of two rounds, and requests that hold real trips' features."""
    features = feature_model(spark, small)
    rows = features.base_features(load_all_trips(spark, small).where("split = 'train'")).cache()
    data = booster.assemble(rows, BASE_FEATURES).where("label is not null")
    trained = booster.fit_booster(data, data, BASE_FEATURES, booster.BoosterParams(rounds=2, max_depth=5))
    values = [F.col(f).cast("double").alias(f) for f in BASE_FEATURES]
    complete = rows.dropna(subset=BASE_FEATURES)
    requests = complete.select(F.xxhash64("id").alias("request_id"), F.lit(datetime(2016, 7, 1)).alias("received_at"), *values)
    return features, trained.model, requests.orderBy("request_id").limit(200).cache()


def test_features_of_real_trips_agree(saved):
    features, model, requests = saved
    found = models.audit_requests(requests, features, model).collect()
    assert len(found) == requests.count() > 100
    assert all(r["differing"] is None and math.isclose(r["prediction"], r["prediction_recomputed"]) for r in found)


def test_contradictions_are_named_in_order(saved):
    features, model, requests = saved
    wrong = requests.withColumns({"center_latitude": F.col("center_latitude") + 1, "pickup_hour": F.lit(30.0)})
    found = models.audit_requests(wrong.union(wrong), features, model).collect()
    assert len(found) == 2 * requests.count()
    assert {r["differing"] for r in found} == {"pickup_hour,center_latitude"}
    honest = {r["request_id"]: r["prediction"] for r in models.audit_requests(requests, features, model).collect()}
    assert all(math.isclose(r["prediction_recomputed"], honest[r["request_id"]]) for r in found)


def test_pickup_beyond_the_calendar(saved):
    """What follows from an impossible time differs; the request is still scored."""
    features, model, requests = saved
    found = models.audit_requests(requests.limit(1).withColumn("pickup_dt", F.lit(1e300)), features, model).first()
    assert found["differing"] == "pickup_weekday,pickup_hour_weekofyear,pickup_hour,pickup_minute,pickup_week_hour"
    assert found["prediction"] is not None and found["prediction_recomputed"] is not None
