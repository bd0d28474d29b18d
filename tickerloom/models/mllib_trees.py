"""Get split thresholds from MLlib and convert trees trained on them to a standard MLlib model."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from math import nan

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from tickerloom.runtime import files
from tickerloom.runtime.literals import create_literal_df
from tickerloom.runtime.scratch import ensure_shared_folder

_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_DATA_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)


@dataclass
class Node:
    """A tree node with children at indices ``left`` and ``left + 1``. Leaves have ``left == 0``."""

    value: float = 0.0
    weight: float = 0.0
    left: int = 0
    feature: int = -1
    last_bin: int = -1
    gain: float = -1.0


def candidate_cuts(
    learner: GBTClassifier,
    examples: DataFrame,
    row_count: int,
    total_weight: float,
    features: int,
) -> list[np.ndarray]:
    """Return each feature's candidate split thresholds, which MLlib only exposes in the JVM.

    Supplying the size of ``examples`` saves MLlib an extra pass over the data.
    """
    jvm = examples.sparkSession._jvm
    estimator = learner._to_java()

    def get_scala_object(name: str):
        return getattr(getattr(jvm, f"org.apache.spark.{name}$"), "MODULE$")

    num_classes = jvm.scala.Option.apply(2)
    empty_map = jvm.PythonUtils.toScalaMap({})
    instances = get_scala_object("ml.util.DatasetUtils").extractInstances(
        estimator, examples._jdf, num_classes
    )
    regression = get_scala_object("mllib.tree.configuration.Algo").Regression()
    strategy = estimator.getOldBoostingStrategy(empty_map, regression).treeStrategy()
    num_bins = min(learner.getMaxBins(), row_count)
    bins_by_feature = examples.sparkSession.sparkContext._gateway.new_array(
        jvm.int, features
    )
    bins_by_feature[:] = [num_bins] * features
    metadata = jvm.org.apache.spark.ml.tree.impl.DecisionTreeMetadata(
        features,
        row_count,
        total_weight,
        0,
        num_bins,
        empty_map,
        empty_map.keySet(),
        bins_by_feature,
        strategy.impurity(),
        strategy.quantileCalculationStrategy(),
        strategy.maxDepth(),
        strategy.minInstancesPerNode(),
        strategy.minWeightFractionPerNode(),
        strategy.minInfoGain(),
        1,
        features,
    )
    splits = get_scala_object("ml.tree.impl.RandomForest").findSplits(
        instances, metadata, learner.getSeed()
    )
    return [
        np.array([split.threshold() for split in feature_splits])
        for feature_splits in splits
    ]


def get_tree_weights(learner: GBTClassifier) -> list[float]:
    """Return each tree's weight in the margin: 1.0 for the first and the step size for the rest."""
    return [1.0] + [learner.getStepSize()] * (learner.getMaxIter() - 1)


def _serialize_node(node_id: int, node: Node, cuts: Sequence[np.ndarray]) -> dict:
    """Serialize a node. Variance and row count are stubbed: scores and importances ignore them."""
    threshold = [cuts[node.feature][node.last_bin]] if node.left else []
    return {
        "id": node_id,
        "prediction": node.value,
        "impurity": nan,
        "impurityStats": [node.weight, node.weight * node.value, nan],
        "rawCount": -1,
        "gain": node.gain,
        "leftChild": node.left or -1,
        "rightChild": node.left + 1 if node.left else -1,
        "split": {
            "featureIndex": node.feature,
            "leftCategoriesOrThreshold": threshold,
            "numCategories": -1,
        },
    }


def to_mllib_model(
    spark: SparkSession,
    learner: GBTClassifier,
    trees: Sequence[Sequence[Node]],
    cuts: Sequence[np.ndarray],
) -> GBTClassificationModel:
    """Build a model from ``trees`` and ``learner``'s params via MLlib's persistence format."""

    def build_metadata(class_name: str, param_map: dict, **extra: int) -> str:
        identity = {"class": f"org.apache.spark.ml.{class_name}", "uid": learner.uid}
        provenance = {"timestamp": 0, "sparkVersion": spark.version}
        return json.dumps(
            identity
            | provenance
            | {"paramMap": param_map, "defaultParamMap": {}}
            | extra
        )

    params = {param.name: value for param, value in learner.extractParamMap().items()}
    sizes = {"numFeatures": len(cuts), "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", params, **sizes
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    tree_rows = [
        {"treeID": tree_id, "metadata": tree_metadata, "weights": weight}
        for tree_id, weight in enumerate(get_tree_weights(learner))
    ]
    node_rows = [
        {"treeID": tree_id, "nodeData": _serialize_node(node_id, node, cuts)}
        for tree_id, tree in enumerate(trees)
        for node_id, node in enumerate(tree)
    ]
    with files.temporary_folder(
        spark, ensure_shared_folder(spark), "trees"
    ) as temp_dir:
        files.write_new(
            spark, f"{temp_dir}/metadata/part-00000", model_metadata.encode()
        )
        create_literal_df(spark, tree_rows, _TREE_METADATA_SCHEMA).write.parquet(
            f"{temp_dir}/treesMetadata"
        )
        create_literal_df(spark, node_rows, _NODE_DATA_SCHEMA).write.parquet(
            f"{temp_dir}/data"
        )
        return GBTClassificationModel.load(temp_dir)
