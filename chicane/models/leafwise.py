"""Gradient boosting with leaf-wise trees, limited by leaf count rather than depth.

Spark ML grows trees level-wise. A node's best split does not depend on the order of splitting, so
a deep Spark tree contains every split that leaf-wise growth could choose. Each iteration fits a
deep tree and keeps its splits in best-first order until the leaf limit is reached.
"""

import heapq
import json
import random
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.runtime import checkpoint
from chicane.sources.folders import Folder

_TREES_TYPE = "array<array<array<double>>>"


class Node(NamedTuple):
    """A tree node. Feature values up to ``threshold`` go to ``left``, and others to ``left + 1``.

    A leaf has ``left == 0`` and adds its ``value`` to the log odds.
    """

    value: float
    left: int = 0
    feature: int = 0
    threshold: float = 0.0


@dataclass(frozen=True)
class LeafwiseModel:
    trees: list[list[Node]]

    @classmethod
    def fit(cls, df: DataFrame, params: Mapping[str, Any]) -> "LeafwiseModel":
        """Fit with log loss on the ``row_id``, ``features``, ``label`` and ``weight`` columns.

        Parameters not consumed here are passed to ``DecisionTreeRegressor``.
        """
        params = dict(params)
        n_trees, learning_rate, max_leaves, row_fraction, feature_fraction = map(
            params.pop,
            ("maxIter", "stepSize", "maxLeaves", "subsamplingRate", "featureShare"),
        )
        rng = random.Random(f"leafwise:{params.pop('seed')}")
        n_features = df.schema["features"].metadata["ml_attr"]["num_attrs"]
        regressor = DecisionTreeRegressor(
            featuresCol="drawn", labelCol="response", weightCol="curvature", **params
        )
        df = df.withColumn("margin", F.lit(0.0))
        trees = []
        for _ in range(n_trees):
            seed = rng.getrandbits(31)
            feature_indices = sorted(
                rng.sample(
                    range(n_features), max(1, round(feature_fraction * n_features))
                )
            )
            sample_df = df.where(
                F.pmod(F.hash("row_id", F.lit(seed)), 1000) < 1000 * row_fraction
            )
            slicer = VectorSlicer(
                inputCol="features", outputCol="drawn", indices=feature_indices
            )
            # Clear the ML attribute metadata so one-hot features are split as continuous values.
            sample_df = slicer.transform(_with_newton_targets(sample_df)).withMetadata(
                "drawn", {}
            )
            full_tree = regressor.setSeed(seed).fit(sample_df)
            trees.append(
                _prune_best_first(full_tree, feature_indices, max_leaves, learning_rate)
            )
            df = checkpoint(
                df.withColumn("margin", _margin(trees[-1:], "features", "margin"))
            )
        return cls(trees)

    @classmethod
    def load(cls, folder: Folder) -> "LeafwiseModel":
        trees = folder.read_json("trees.json")["trees"]
        return cls([[Node(*node) for node in tree] for tree in trees])

    def save(self, folder: Folder) -> None:
        folder.write_json("trees.json", {"trees": self.trees})

    @property
    def max_leaves(self) -> int:
        return max((len(tree) + 1) // 2 for tree in self.trees)

    def probability(self, features_col: str) -> Column:
        return _sigmoid(_margin(self.trees, features_col, F.lit(0.0)))


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def _with_newton_targets(df: DataFrame) -> DataFrame:
    """Add least-squares targets and weights such that each leaf's mean equals its Newton step."""
    probability = _sigmoid(F.col("margin"))
    variance = F.greatest(probability * (1 - probability), F.lit(1e-3))
    response = (F.col("label") - probability) / variance
    return df.withColumns(
        {"response": response, "curvature": F.col("weight") * variance}
    )


def _prune_best_first(
    full_tree: DecisionTreeRegressionModel,
    feature_indices: list[int],
    max_leaves: int,
    learning_rate: float,
) -> list[Node]:
    nodes, split_heap = [], []

    def add_leaf(java_node: Any) -> None:
        nodes.append(Node(learning_rate * java_node.prediction()))
        if java_node.numDescendants():
            total_gain = java_node.gain() * java_node.impurityStats().count()
            heapq.heappush(split_heap, (-total_gain, len(nodes) - 1, java_node))

    # PySpark does not expose tree nodes, so read them from the underlying Java model.
    add_leaf(full_tree._java_obj.rootNode())
    while split_heap and len(nodes) < 2 * max_leaves - 1:
        _, index, java_node = heapq.heappop(split_heap)
        split = java_node.split()
        nodes[index] = Node(
            0.0, len(nodes), feature_indices[split.featureIndex()], split.threshold()
        )
        add_leaf(java_node.leftChild())
        add_leaf(java_node.rightChild())
    return nodes


def _depth(tree: list[Node], index: int = 0) -> int:
    left = tree[index].left
    return 1 + max(_depth(tree, left), _depth(tree, left + 1)) if left else 0


def _margin(
    trees: list[list[Node]], features_col: str, base_margin: Column | str
) -> Column:
    """Add each tree's leaf value to ``base_margin``. Trees are a literal, not generated code."""
    ensemble = F.parse_json(F.lit(json.dumps(trees))).cast(_TREES_TYPE)
    steps = F.array_repeat(F.lit(0), max(map(_depth, trees)))

    def predict_tree(tree: Column, features: Column) -> Column:
        def descend(current: Column, _: Column) -> Column:
            node = Node(*(current[field] for field in range(len(Node._fields))))
            goes_right = (features[node.feature.cast("int")] > node.threshold).cast(
                "int"
            )
            return F.when(
                node.left > 0, tree[node.left.cast("int") + goes_right]
            ).otherwise(current)

        return F.aggregate(steps, tree[0], descend)[0]

    def sum_predictions(features: Column) -> Column:
        return F.aggregate(
            ensemble, base_margin, lambda acc, tree: acc + predict_tree(tree, features)
        )

    return F.transform(F.array(vector_to_array(features_col)), sum_predictions)[0]
