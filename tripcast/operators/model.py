"""Hold-out split, feature assembly, boosted-tree training, scoring and evaluation.

Training grows one tree per round on the executors, each on its own draw of
the features and rows. Feature values are put into bins once, so a row takes a
byte per feature and a split follows from sums per bin. Large nodes are split
by sums over all partitions; then the rows of each smaller node go to one task,
which grows the rest of the tree below it. Training ends as soon as the
validation error has not improved for the given number of rounds. The result is
a Spark ML boosted-tree model of the rounds up to the best one, behind a first
tree that is the mean label.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor, GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.operators.trees import NODE, Block, BoosterParams, Tree, bin_sums, deal_nodes, grow_below, node_sums, split_nodes
from tripcast.plans.workspace import workspace

# Stand-in for missing feature values. Trees need a number; every feature's
# real values lie far above it, so a split can still separate missing rows.
MISSING = -999.0


# Settings of the 25-feature pipeline model and of the 56-feature notebook model.
PIPELINE_PARAMS = BoosterParams()
NOTEBOOK_PARAMS = BoosterParams(eta=0.3, max_depth=10, min_child_weight=50, subsample=0.8,
                                colsample_bytree=0.3, reg_lambda=1.0, rounds=60, early_stopping=50)


def holdout_fold(ids, fraction: float = 0.2, seed: int = 42):
    """'valid' with probability ``fraction``, from a hash of the seed and the id alone.

    The first 32 bits of md5('<seed>:<id>') as a fraction of 2^32 decide, so a
    trip's fold never depends on row order, partitioning or other rows.
    """
    bits = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), ids)), 1, 8), 16, 10).cast("bigint")
    return F.when(bits / float(2**32) < fraction, F.lit("valid")).otherwise(F.lit("train"))


def holdout_split(df: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``fold`` ('train' or 'valid') to every row."""
    return df.withColumn("fold", holdout_fold(F.col("id"), fraction, seed))


def assemble(df: DataFrame, features: list[str]) -> DataFrame:
    """Add the ``features`` vector (missing values as ``MISSING``) and the log label."""
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c) for c in features]
    label = (F.when(F.col("trip_duration") >= 0, F.log1p(F.col("trip_duration").cast("double")))
             if "trip_duration" in df.columns else F.lit(None).cast("double"))
    keep = [c for c in df.columns if c not in features]
    wide = df.select(*keep, *filled, label.alias("label"))
    return VectorAssembler(inputCols=features, outputCol="features").transform(wide)


@dataclass
class TrainedBooster:
    model: GBTRegressionModel
    features: list[str]
    best_iteration: int
    best_score: float
    curve: list[tuple[int, float, float]]


def best_round(errors: list[float], patience: int) -> tuple[int, bool]:
    """The 1-based round with the lowest error so far, and whether patience has run out.

    Patience runs out at the first round that comes ``patience`` rounds after
    the best one before it; later errors would not be looked at.
    """
    best = 0
    for i, error in enumerate(errors):
        if error < errors[best]:
            best = i
        elif i - best >= patience:
            return best + 1, True
    return best + 1, False


# Rows from which the borders between bins are taken.
BORDER_ROWS = 50_000
# A node with fewer rows is grown further by one task.
ROWS_PER_TASK = 300_000
ROWS_PER_PARTITION = 20_000
MOST_ROWS_PER_PARTITION = 1_000_000
# Rounds after which the running errors are written to the checkpoint folder.
CHECKPOINT_ROUNDS = 10


def bin_borders(rows: DataFrame, count: int, params: BoosterParams) -> list[np.ndarray]:
    """Per feature the at most ``max_bins`` - 1 values between its bins, from a sample of ``rows``."""
    sample = rows.sample(min(1.0, BORDER_ROWS / max(1, count)), seed=params.seed) if count > BORDER_ROWS else rows
    values = sample.select(vector_to_array("features").alias("x")).toArrow()["x"].combine_chunks()
    borders = []
    for own in values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1).T:
        known = np.unique(own)
        if len(known) > params.max_bins:
            known = np.unique(np.quantile(own, np.linspace(0, 1, params.max_bins), method="lower"))
        borders.append((known[:-1] + known[1:]) / 2)
    return borders


def binned_blocks(rows: DataFrame, start: float, borders: list[np.ndarray]) -> RDD:
    """``rows`` (``held``, ``features``, ``label``) as a ``Block`` per partition."""
    def pack(batches):
        for b in batches:
            x = b["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(b["x"]), -1)
            bins = np.array([np.searchsorted(own, x[:, i]) for i, own in enumerate(borders)], np.uint8)
            yield pa.RecordBatch.from_pydict({
                "bins": [bins.tobytes()], "rest": [(b["label"].to_numpy() - start).tobytes()],
                "held": [b["held"].to_numpy(zero_copy_only=False).tobytes()]})

    def join(number, parts):
        own = [(np.frombuffer(p["bins"], np.uint8).reshape(len(borders), -1), np.frombuffer(p["rest"]), np.frombuffer(p["held"], bool)) for p in parts]
        if own:
            bins, rest, held = zip(*own)
            yield Block(number, np.concatenate(bins, axis=1), np.concatenate(rest), np.concatenate(held))

    packed = rows.select("held", vector_to_array("features").alias("x"), F.col("label").cast("double")).mapInArrow(pack, "bins binary, rest binary, held binary")
    return packed.rdd.mapPartitionsWithIndex(join)


def grow_tree(blocks: RDD, number: int, count: int, drawn: list[int], width: int, params: BoosterParams) -> tuple[Tree, np.ndarray]:
    """The next tree, and the errors (see ``Block``) that the trees before it leave."""
    tree = Tree(np.zeros(2 ** (params.max_depth + 1), NODE), drawn)
    nodes = tree.nodes
    nodes["feature"] = -1
    # Nodes to split by sums over all partitions, and those to sum. Of two children only the
    # one with fewer rows is summed; the other has what is left of their parent's sums.
    large, summed = ([1], [1]) if count > ROWS_PER_TASK else ([], [])
    small = {} if large else {1: count}  # the nodes that tasks grow further, with their rows
    above: dict[int, tuple] = {}
    while large:
        def sums(block: Block, summed=summed) -> tuple[np.ndarray, np.ndarray]:
            bins, rest = zip(*block.rows_below(tree, summed, block.drawn_rows(number, params)))
            at, rest = np.repeat(np.arange(len(summed)), [len(r) for r in rest]), np.concatenate(rest)
            return bin_sums(np.concatenate(bins, axis=1), rest, at, len(summed), width), node_sums(rest, at, len(summed))

        per_bin, per_node = blocks.map(sums).treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]), depth=1 if blocks.getNumPartitions() <= 32 else 2)
        found = {node: (per_bin[:, i], per_node[:, i]) for i, node in enumerate(summed)}
        for node in large:
            if node not in found:
                found[node] = tuple(whole - part for whole, part in zip(above[node // 2], found[node ^ 1]))
        above, ids = {node: found[node] for node in large}, np.array(large)
        nodes["n"][ids], nodes["total"][ids], nodes["squares"][ids] = np.stack([own for _, own in above.values()], axis=1)
        if large[0] >= 2**params.max_depth:
            break
        split_nodes(nodes, ids, np.stack([own for own, _ in above.values()], axis=1), params)
        large, summed = [], []
        for parent, (own, _) in above.items():
            if nodes["feature"][parent] >= 0:
                to_left = own[0, nodes["feature"][parent], :nodes["last"][parent] + 1].sum()
                sizes = {2 * parent: to_left, 2 * parent + 1: nodes["n"][parent] - to_left}
                small |= {child: n for child, n in sizes.items() if n <= ROWS_PER_TASK}
                if max(sizes.values()) > ROWS_PER_TASK:
                    large += [child for child, n in sizes.items() if n > ROWS_PER_TASK]
                    summed.append(min(sizes, key=sizes.get))

    def parts(block: Block):
        yield 0, block.errors()
        for node, part in zip(small, block.rows_below(tree, list(small), block.drawn_rows(number, params))):
            if len(part[1]):
                yield node, part

    def grown(pairs):
        by_node: dict[int, list] = {}
        for node, part in pairs:
            by_node.setdefault(node, []).append(part)
        for node, own in by_node.items():
            if node == 0:
                yield node, sum(own)
            else:
                yield node, grow_below(node, np.concatenate([b for b, _ in own], axis=1), np.concatenate([r for _, r in own]), width, params)

    tasks = max(1, min(blocks.getNumPartitions(), len(small)))
    task = deal_nodes(small, tasks) | {0: tasks - 1}  # 0: the errors
    errors = np.zeros((2, 2))
    for node, found in blocks.flatMap(parts).partitionBy(tasks, task.get).mapPartitions(grown).collect():
        if node == 0:
            errors = found
        else:
            nodes[found[0]] = found[1]
    return tree, errors


def boosted_model(mean: DecisionTreeRegressionModel, start: float, trees: list[Tree], borders: list[np.ndarray],
                  params: BoosterParams) -> GBTRegressionModel:
    """The mean label and the trees after it as one Spark ML boosted-tree model.

    Spark ML keeps a model's nodes in a table. A model of as many trees is
    saved, the nodes of ``trees`` take the place of its own, and the model is
    loaded from there.
    """
    spark = SparkSession.active()
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    own = gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, len(trees) + 1)
    shares = gateway.new_array(jvm.double, len(trees) + 1)
    for i in range(len(trees) + 1):
        own[i], shares[i] = mean._java_obj, params.eta if i else 1.0
    uid = jvm.org.apache.spark.ml.util.Identifiable.randomUID("gbtr")
    folder = f"{workspace(spark)}/boosters/{uuid.uuid4().hex}"
    for name in ("grown", "final"):
        GBTRegressionModel(jvm.org.apache.spark.ml.regression.GBTRegressionModel(uid, own, shares, len(borders))).save(f"{folder}/{name}")
    saved = spark.read.parquet(f"{folder}/grown/data")
    tables = []
    for number, tree in enumerate(trees, 1):
        ids = np.flatnonzero(tree.nodes["n"] > 0)  # parents come before their children
        n = tree.nodes[ids]
        inner = n["feature"] >= 0
        feature = np.where(inner, np.array(tree.drawn)[n["feature"]], -1)
        threshold = [float(borders[f][b]) if f >= 0 else 0.0 for f, b in zip(feature, n["last"])]
        left, right = (np.where(inner, np.searchsorted(ids, 2 * ids + side), -1) for side in (0, 1))
        tables.append(pa.table({
            "treeID": np.full(len(ids), number), "id": np.arange(len(ids)), "prediction": n["total"] / np.maximum(n["n"] + params.reg_lambda, 1e-12),
            "n": n["n"], "total": n["total"], "squares": n["squares"], "gain": n["gain"] / n["n"], "left": left, "right": right,
            "feature": feature, "threshold": threshold}))
    impurity = F.greatest(F.lit(0.0), F.col("squares") / F.col("n") - F.pow(F.col("total") / F.col("n"), 2))
    inner = F.col("left") >= 0
    split = F.struct(F.col("feature").alias("featureIndex"), F.when(inner, F.array("threshold")).otherwise(F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"),
                     F.lit(-1).alias("numCategories"))
    values = {"id": F.col("id"), "prediction": F.col("prediction"), "impurity": impurity, "impurityStats": F.array("n", "total", "squares"),
              "rawCount": F.col("n"), "gain": F.when(inner, F.col("gain")).otherwise(-1.0), "leftChild": F.col("left"), "rightChild": F.col("right"), "split": split}
    kind = saved.schema["nodeData"].dataType
    node = F.struct(*[values[f.name].cast(f.dataType).alias(f.name) for f in kind.fields])
    grown = spark.createDataFrame(pa.concat_tables(tables)).select(F.col("treeID").cast(saved.schema["treeID"].dataType), node.alias("nodeData"))
    saved.where("treeID = 0").select("treeID", "nodeData").unionByName(grown).write.mode("overwrite").parquet(f"{folder}/final/data")
    return GBTRegressionModel.load(f"{folder}/final")


def fit_booster(train: DataFrame, valid: DataFrame, features: list[str],
                params: BoosterParams = PIPELINE_PARAMS) -> TrainedBooster:
    """Boosted trees on log duration with early stopping on the validation fold.

    ``train`` and ``valid`` are assembled frames with a non-null label, cached
    by the caller (several fits may share them). Round r adds ``eta`` times a
    tree grown on the residuals; training ends after ``early_stopping`` rounds
    without a lower validation RMSE, or after ``rounds``. The best round is the
    earliest with the lowest one, and the model holds the rounds up to it.
    """
    spark = train.sparkSession
    workspace(spark)  # the checkpoint folder
    mean = DecisionTreeRegressor(labelCol="label", maxDepth=0).fit(train)
    start = float(mean.predict(train.first()["features"]))
    both = train.withColumn("held", F.lit(False)).unionByName(valid.withColumn("held", F.lit(True)), allowMissingColumns=True)
    count, total = train.count(), both.count()
    borders = bin_borders(train, count, params)
    width = 1 + max(map(len, borders))
    # Many rounds over few rows cost mostly task starts.
    tasks = max(min(spark.sparkContext.defaultParallelism, 1 + total // ROWS_PER_PARTITION), 1 + total // MOST_ROWS_PER_PARTITION)
    blocks = binned_blocks(both.coalesce(tasks), start, borders).persist(StorageLevel.MEMORY_AND_DISK)
    trees, curve, best, stopped, before = [], [], 0, False, blocks
    while True:
        drawn = params.drawn_features(len(trees) + 1, len(borders))
        tree, (n, squares) = grow_tree(blocks, len(trees) + 1, count, drawn, width, params)
        if trees:
            curve.append((len(trees), *[math.sqrt(s / c) if c else math.nan for s, c in zip(squares.tolist(), n.tolist())]))
            best, stopped = best_round([e for _, _, e in curve], params.early_stopping)
        if stopped or len(trees) == params.rounds:
            break
        trees.append(tree)
        left = blocks.map(lambda block, tree=tree: block.after(tree, params)).persist(StorageLevel.MEMORY_AND_DISK)
        if len(trees) % CHECKPOINT_ROUNDS == 0:
            left.checkpoint()
            left.count()
        if before is not blocks:
            before.unpersist()
        before, blocks = blocks, left
    blocks.unpersist()
    before.unpersist()
    model = boosted_model(mean, start, trees[:best], borders, params)
    return TrainedBooster(model, features, best, curve[best - 1][2], curve)


def predict_log(model: GBTRegressionModel, assembled: DataFrame) -> DataFrame:
    """Add ``log_prediction``, the predicted log(1 + duration)."""
    return model.transform(assembled).withColumnRenamed("prediction", "log_prediction")


def to_seconds(log_prediction, inverse: str = "expm1"):
    """Predicted seconds: e^p - 1 (the label's inverse), or e^p with ``inverse='exp'``."""
    if inverse == "exp":
        return F.exp(log_prediction)
    if inverse == "expm1":
        return F.expm1(log_prediction)
    raise ValueError(f"unknown inverse {inverse!r}")


def split_counts(spark: SparkSession, model_path: str, features: list[str]) -> DataFrame:
    """Internal nodes per feature over all trees of a saved boosted-tree model.

    Read from the model's node table (Parquet, one row per node), so it is a
    plain aggregate; features never split on are listed with 0. Ranked by
    count descending, ties by name.
    """
    nodes = spark.read.parquet(f"{model_path}/data")
    used = (nodes.where(F.col("nodeData.leftChild") >= 0)
            .groupBy(F.col("nodeData.split.featureIndex").alias("feature_index"))
            .agg(F.count(F.lit(1)).alias("n_splits")))
    names = spark.createDataFrame(list(enumerate(features)), "feature_index int, feature string")
    counted = names.join(used, "feature_index", "left").select(
        "feature", F.coalesce(F.col("n_splits"), F.lit(0)).cast("bigint").alias("n_splits"))
    w = Window.orderBy(F.col("n_splits").desc(), F.col("feature").asc())
    return counted.withColumn("rank", F.row_number().over(w).cast("int"))
