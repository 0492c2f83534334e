"""Boosted trees: leaf penalty, features drawn per tree, and the saved model."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from tripcast.operators import model as booster
from tripcast.operators import trees
from tripcast.operators.trees import deal_nodes

NAMES = ["a", "b", "c", "d", "e", "f"]
SMALL = booster.BoosterParams(eta=0.5, max_depth=3, min_child_weight=5, subsample=1.0, colsample_bytree=0.5, reg_lambda=0.0,
                              rounds=6, early_stopping=6)


@pytest.fixture(scope="module")
def rows(spark):
    """400 made-up trips whose duration follows from all six features."""
    made = [(i, *[float((i * (7 + 6 * j)) % 31) for j in range(6)]) for i in range(400)]
    wide = spark.createDataFrame(made, "id int, a double, b double, c double, d double, e double, f double")
    wide = wide.withColumn("trip_duration", F.round(300 + 20 * F.col("a") + 10 * F.col("b") * (F.col("c") > 12).cast("int") + 5 * F.col("d") + F.col("e") * F.col("f")))
    return booster.assemble(wide, NAMES).select("id", "features", "label").cache()


def fit(rows, **settings):
    return booster.fit_booster(rows.where("id % 5 > 0"), rows.where("id % 5 = 0"), NAMES, replace(SMALL, **settings))


def rmse(model, rows):
    scored = booster.predict_log(model, rows)
    return scored.agg(F.sqrt(F.avg(F.pow(F.col("log_prediction") - F.col("label"), 2)))).first()[0]


def test_curve_equals_the_errors_of_the_model(rows):
    trained = fit(rows, reg_lambda=2.0)
    _, train, valid = trained.curve[trained.best_iteration - 1]
    assert trained.best_iteration > 1
    assert math.isclose(rmse(trained.model, rows.where("id % 5 > 0")), train, rel_tol=1e-9)
    assert math.isclose(rmse(trained.model, rows.where("id % 5 = 0")), valid, rel_tol=1e-9)


def test_leaf_values_are_sums_over_count_plus_penalty(rows):
    """With one tree, each leaf moves its rows by eta * sum / (count + penalty)."""
    penalty = 25.0
    trained = fit(rows, reg_lambda=penalty, rounds=1)
    tree = trained.model.trees[1]
    own = tree.setLeafCol("leaf").transform(rows.where("id % 5 > 0")).select("id", "leaf", "label").toPandas()
    step = booster.predict_log(trained.model, rows.where("id % 5 > 0")).select("id", "log_prediction").toPandas().set_index("id")["log_prediction"]
    mean = own["label"].mean()
    assert own["leaf"].nunique() > 2
    for _, leaf in own.groupby("leaf"):
        expected = mean + SMALL.eta * (leaf["label"] - mean).sum() / (len(leaf) + penalty)
        assert step[leaf["id"]].to_numpy() == pytest.approx(expected, abs=1e-9)


def test_trees_split_only_on_their_own_draw(spark, rows, tmp_path):
    trained = fit(rows)
    trained.model.save(str(tmp_path / "model"))
    nodes = spark.read.parquet(str(tmp_path / "model" / "data")).where("nodeData.leftChild >= 0")
    used = {r["treeID"]: set(r["f"]) for r in nodes.groupBy("treeID").agg(F.collect_set("nodeData.split.featureIndex").alias("f")).collect()}
    assert len(used) == trained.best_iteration
    for number, features in used.items():
        drawn = SMALL.drawn_features(number, len(NAMES))
        assert len(drawn) == 3 and features <= set(drawn)
    assert len(set().union(*used.values())) > 3  # draws differ between trees
    again = GBTRegressionModel.load(str(tmp_path / "model"))
    assert rmse(again, rows) == pytest.approx(rmse(trained.model, rows), abs=1e-12)


def test_trees_do_not_depend_on_where_their_nodes_are_grown(rows, monkeypatch):
    """Nodes split by sums over all partitions equal those that one task grows from their rows."""
    alone = fit(rows, reg_lambda=1.0, rounds=3)
    monkeypatch.setattr(booster, "ROWS_PER_TASK", 40)
    spread = fit(rows, reg_lambda=1.0, rounds=3)
    assert [e for c in spread.curve for e in c] == pytest.approx([e for c in alone.curve for e in c], abs=1e-9)
    assert [t.numNodes for t in spread.model.trees] == [t.numNodes for t in alone.model.trees]


def test_no_task_grows_most_of_the_rows():
    task = deal_nodes({4: 50, 8: 40, 12: 30, 16: 20}, 2)
    assert task[4] == task[16] != task[8] == task[12]


def test_only_the_smaller_of_two_children_is_summed(monkeypatch):
    draw = np.random.default_rng(5)
    bins = draw.integers(0, 32, (3, 30_000)).astype(np.uint8)
    rest = bins[0] + 0.3 * bins[1] + draw.normal(size=30_000)
    summed, bin_sums = [], trees.bin_sums
    monkeypatch.setattr(trees, "bin_sums", lambda bins, rest, *more: summed.append(len(rest)) or bin_sums(bins, rest, *more))
    trees.grow_below(1, bins, rest, 32, replace(SMALL, max_depth=6))
    assert len(summed) == 6 and summed[0] == 30_000 and max(summed[1:]) <= 15_000
