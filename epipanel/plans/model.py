"""The forecasting model: a standardized random-forest regressor and its bundle.

Training uses MLlib's distributed tree learner: split statistics are
aggregated on the executors and the driver only picks splits level by level.
The bundle stores four parts side by side: the forest, the scaler statistics,
the feature order and the ranked feature names.  Loading checks each part and
scoring selects features by the saved names.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.plans.evaluation import collect_stats, scaled_columns

BUNDLE_PARTS = ("forest", "scaler", "features", "ranking")


class BundleError(RuntimeError):
    """A model bundle is incomplete or does not fit the rows to score."""


@dataclass
class ForestParams:
    num_trees: int = 100
    seed: int = 42
    max_depth: int = 8
    max_bins: int = 32
    min_instances_per_node: int = 1
    subsampling_rate: float = 1.0
    # Memory for split statistics per pass: more nodes are split per pass over the data.
    max_memory_mb: int = 1024
    # Keep each row's node ids cached between levels instead of re-walking the trees.
    cache_node_ids: bool = True
    checkpoint_interval: int = 10


@dataclass
class Bundle:
    forest: RandomForestRegressionModel
    stats: dict[str, tuple[float, float]]
    features: list[str]
    ranking: DataFrame | None = None


def assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


def standardized(rows: DataFrame, stats: dict[str, tuple[float, float]], features: Sequence[str],
                 keep: Sequence[str]) -> DataFrame:
    missing = [f for f in features if f not in rows.columns]
    if missing:
        raise BundleError(f"rows lack saved features: {missing}")
    return rows.select(*keep, *scaled_columns(stats, features))


def fit_rows(train_scaled: DataFrame, features: Sequence[str], label: str = "label") -> DataFrame:
    """Features and label for the tree learners, in at most as many partitions as the cluster has cores.

    At each level every partition sends statistics of all tree nodes, however few
    rows it has, so more partitions only add to what is shuffled and merged.
    """
    data = assembler(features).transform(train_scaled).select("features", label)
    return data.coalesce(data.sparkSession.sparkContext.defaultParallelism)


def fit_forest(train_scaled: DataFrame, features: Sequence[str], params: ForestParams,
               label: str = "label") -> RandomForestRegressionModel:
    """Bootstrap trees, every feature at every split, variance impurity."""
    rf = RandomForestRegressor(
        featuresCol="features", labelCol=label, predictionCol="prediction",
        numTrees=params.num_trees, seed=params.seed, maxDepth=params.max_depth,
        maxBins=params.max_bins, minInstancesPerNode=params.min_instances_per_node,
        featureSubsetStrategy="all", bootstrap=True, subsamplingRate=params.subsampling_rate,
        impurity="variance", maxMemoryInMB=params.max_memory_mb,
        cacheNodeIds=params.cache_node_ids, checkpointInterval=params.checkpoint_interval,
    )
    return rf.fit(fit_rows(train_scaled, features, label))


def predict_at_depths(forest: RandomForestRegressionModel, assembled: DataFrame, depths: Sequence[int], path: str) -> DataFrame:
    """Add ``at_depths``: for each of the ``depths``, the prediction if the trees had only been allowed to grow that deep.

    Every feature is considered at every split, so a tree grown less deep has the
    same splits down to its last level.  The forest is saved at ``path``; its nodes
    are as many as the settings allow, whatever the number of rows.
    """
    spark = assembled.sparkSession
    forest.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild")
    nodes = nodes.toPandas().sort_values(["treeID", "id"])
    first = np.searchsorted(nodes["treeID"], np.arange(forest.getNumTrees))
    left, right = (nodes[c].to_numpy() for c in ("leftChild", "rightChild"))
    base, inner = first[nodes["treeID"].to_numpy()], left >= 0
    # From the roots down, a node below a depth takes over what its parent says there.
    told = np.repeat(nodes["prediction"].to_numpy()[:, None], len(depths), axis=1)
    level, parents = 0, first[inner[first]]
    while len(parents):
        level += 1
        below, children = level > np.array(depths), [base[parents] + side[parents] for side in (left, right)]
        for child in children:
            told[child] = np.where(below, told[parents], told[child])
        parents = np.concatenate(children)
        parents = parents[inner[parents]]
    # MLlib numbers the leaves of each tree in the order of its nodes.
    start = np.concatenate([[0], np.cumsum(~inner)])[first]
    shared = spark.sparkContext.broadcast((told[~inner], start))

    @F.pandas_udf("array<double>")
    def means(leaves: pd.Series) -> pd.Series:
        told, start = shared.value
        return pd.Series([told[start + leaf.astype(int)].mean(axis=0) for leaf in leaves])

    found = forest.copy({forest.leafCol: "leaves"}).transform(assembled)
    return found.withColumn("at_depths", means(vector_to_array("leaves"))).drop("leaves")


def predict(bundle: Bundle, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Standardize the saved features of ``rows`` and add the forest's prediction."""
    scaled = standardized(rows, bundle.stats, bundle.features, keep)
    assembled = assembler(bundle.features).transform(scaled)
    return bundle.forest.transform(assembled).select(*keep, "prediction")


def fit_linear(train_scaled: DataFrame, features: Sequence[str], label: str = "label"):
    """Least squares with an intercept."""
    return LinearRegression(labelCol=label).fit(assembler(features).transform(train_scaled).select("features", label))


def fit_boosted(train_scaled: DataFrame, features: Sequence[str], seed: int = 42, label: str = "label"):
    """Gradient-boosted trees for squared error: 50 trees of depth 4, each a tenth of its fit."""
    trees = GBTRegressor(labelCol=label, maxIter=50, maxDepth=4, stepSize=0.1, seed=seed, cacheNodeIds=True, maxMemoryInMB=1024)
    return trees.fit(fit_rows(train_scaled, features, label))


def importance_ranking(spark: SparkSession, forest: RandomForestRegressionModel,
                       features: Sequence[str]) -> DataFrame:
    """Impurity importance per feature (summing to 1) with a 1-based rank, ties by name."""
    imp = forest.featureImportances.toArray()
    rows = sorted(((f, float(imp[i])) for i, f in enumerate(features)), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(f, v, r + 1) for r, (f, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")


def save_bundle(spark: SparkSession, bundle: Bundle, path: str, parts: Sequence[str] = BUNDLE_PARTS) -> None:
    """Write the bundle's parts (all four by default) side by side under ``path``.

    The scaler, feature order and ranking are one row per feature.
    """
    if "forest" in parts:
        bundle.forest.write().overwrite().save(f"{path}/forest")
    if "scaler" in parts:
        spark.createDataFrame([(f, m, s) for f, (m, s) in bundle.stats.items()],
                              "feature string, mean double, scale double").coalesce(1).write.mode("overwrite").parquet(f"{path}/scaler")
    if "features" in parts:
        spark.createDataFrame([(i + 1, f) for i, f in enumerate(bundle.features)],
                              "position int, feature string").coalesce(1).write.mode("overwrite").parquet(f"{path}/features")
    if "ranking" in parts and bundle.ranking is not None:
        bundle.ranking.coalesce(1).write.mode("overwrite").parquet(f"{path}/ranking")


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Load all parts of a bundle, raising a ``BundleError`` that names a missing part."""
    try:
        forest = RandomForestRegressionModel.load(f"{path}/forest")
    except Exception as exc:
        raise BundleError(f"model bundle at {path} has no readable forest") from exc
    parts = {}
    for part in ("scaler", "features", "ranking"):
        try:
            parts[part] = spark.read.parquet(f"{path}/{part}")
            parts[part].schema
        except Exception as exc:
            raise BundleError(f"model bundle at {path} has no readable {part} part") from exc
    stats = {r["feature"]: (r["mean"], r["scale"]) for r in parts["scaler"].collect()}
    features = [r["feature"] for r in parts["features"].orderBy("position").collect()]
    if not features:
        raise BundleError(f"model bundle at {path} has an empty feature order")
    missing = [f for f in features if f not in stats]
    if missing:
        raise BundleError(f"model bundle at {path} has no scaler statistics for {missing}")
    if forest.numFeatures != len(features):
        raise BundleError(f"model bundle at {path}: forest expects {forest.numFeatures} features, order lists {len(features)}")
    return Bundle(forest=forest, stats=stats, features=features, ranking=parts["ranking"])


def train(spark: SparkSession, train_rows: DataFrame, features: Sequence[str], stats: DataFrame,
          params: ForestParams | None = None) -> Bundle:
    """Fit the forest on standardized training rows (cached while the trees grow)."""
    params = params or ForestParams()
    st = collect_stats(stats)
    scaled = standardized(train_rows, st, features, ["label"]).cache()
    try:
        forest = fit_forest(scaled, features, params)
    finally:
        scaled.unpersist()
    ranking = importance_ranking(spark, forest, features)
    return Bundle(forest=forest, stats=st, features=list(features), ranking=ranking)


def label_range(train_rows: DataFrame) -> tuple[float, float]:
    r = train_rows.agg(F.min("label"), F.max("label")).first()
    return float(r[0]), float(r[1])
