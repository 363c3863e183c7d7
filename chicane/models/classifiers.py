"""Registry of trainable classifiers. To register a new one, add an entry to ``CLASSIFIERS``."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame

from chicane.models import sparse_trees
from chicane.models.leafwise import LeafwiseModel
from chicane.models.preparation import (
    COMPACT_VECTOR,
    PLAIN_VECTOR,
    SCALED_VECTOR,
    Preparation,
)
from chicane.models.sparse_trees import SharedBins
from chicane.models.tree_ensemble import TreeEnsemble, check_forest_fits_in_memory
from chicane.operators.labels import LABEL
from chicane.operators.splits import ClassBalance
from chicane.sources.folders import Folder

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
LEAFWISE_BOOSTING = "boost_leafy"

# Maximum tree depth supported by Spark ML.
MAX_TREE_DEPTH = 30

MAX_PARTITION_ROWS = 250_000
MAX_SMALL_PARTITIONS = 8
# Spark ML trees use four bytes per row per feature in each task and keep all nodes on the driver.
MAX_TREE_PARTITION_BYTES = 2**31
BYTES_PER_NODE = 400
# Switch to ``sparse_trees`` above this many cells (rows x encoded features) or forest nodes.
MAX_DENSE_CELLS = 2**26
MAX_DENSE_NODES = 1_000_000

type Classifier = Model | LeafwiseModel | TreeEnsemble


@dataclass(frozen=True)
class ClassifierKind:
    """A Spark ML estimator with its default parameters.

    Parameters use their Spark ML names. The only addition is ``C``, the inverse L2 regularisation
    strength relative to the summed loss. ``size_param`` names the parameter for the tree count.
    Training takes hundreds of passes, so ``min_partition_rows`` limits per-task overhead.
    ``sparse_fit`` trains the same type of trees when the matrix is too large for the estimator.
    """

    estimator: type[Estimator] | None
    model: type[Classifier]
    defaults: Mapping[str, Any]
    size_param: str | None = None
    vector: str = PLAIN_VECTOR
    balanced_weights: bool = False
    min_partition_rows: int = 50_000
    sparse_fit: Callable[..., TreeEnsemble] | None = None

    def partition_count(self, n_rows: int) -> int:
        """Return a partition count that ignores cluster size, since Spark samples per partition."""
        min_partitions = min(
            MAX_SMALL_PARTITIONS, math.ceil(n_rows / self.min_partition_rows)
        )
        return max(min_partitions, math.ceil(n_rows / MAX_PARTITION_ROWS))

    def learner(
        self,
        params: Mapping[str, Any],
        balance: ClassBalance,
        preparation: Preparation,
        bins: SharedBins,
    ) -> "ClassifierKind | SparseLearner":
        """Select the dense or sparse learner from the data and parameters, ignoring cluster size."""
        is_large = (
            balance.n_rows * preparation.width > MAX_DENSE_CELLS
            or _estimate_forest_nodes(params, balance) > MAX_DENSE_NODES
        )
        params_supported = params.keys() <= {
            *self.defaults,
            *sparse_trees.SUPPORTED_PARAMS,
        }
        if self.sparse_fit and is_large and params_supported:
            n_categories = [
                encoding.n_categories for encoding in preparation.categorical
            ]
            return SparseLearner(self, n_categories, bins)
        return self

    def require_room(
        self,
        params: Mapping[str, Any],
        balance: ClassBalance,
        width: int,
        heap_bytes: int,
    ) -> None:
        """Fail fast if fitting a tree model would exhaust task memory or the heap."""
        partition_rows = balance.n_rows / self.partition_count(balance.n_rows)
        if self.size_param and 4 * width * partition_rows > MAX_TREE_PARTITION_BYTES:
            raise ValueError(
                f"{width} encoded features are too many for trees; set max_categories"
            )
        check_forest_fits_in_memory(
            _estimate_forest_nodes(params, balance), BYTES_PER_NODE, heap_bytes
        )

    def weight(self, balance: ClassBalance) -> Column:
        return balance.balanced_weight() if self.balanced_weights else balance.weight()

    def fit(
        self,
        features_df: DataFrame,
        params: Mapping[str, Any],
        balance: ClassBalance,
        seed: int,
    ) -> Classifier:
        estimator = self.estimator(
            featuresCol=self.vector, labelCol=LABEL, weightCol="_weight"
        )
        params = (
            {"seed": seed, **params} if estimator.hasParam("seed") else dict(params)
        )
        if "C" in params:
            # Spark regularises relative to the mean loss, so divide the strength by total weight.
            total_weight = (
                balance.n_rows if self.balanced_weights else 2 * balance.n_others
            )
            params.setdefault("regParam", 1 / (params.pop("C") * total_weight))
        weighted_df = features_df.withColumn("_weight", self.weight(balance))
        return estimator.setParams(**params).fit(weighted_df)

    def with_probability(
        self, features_df: DataFrame, fitted: Classifier, output: str
    ) -> DataFrame:
        if isinstance(fitted, TreeEnsemble):
            return features_df.withColumn(output, fitted.probability(COMPACT_VECTOR))
        if isinstance(fitted, LeafwiseModel):
            return features_df.withColumn(output, fitted.probability(self.vector))
        disabled_outputs = {fitted.rawPredictionCol: "", fitted.predictionCol: ""}
        scored_df = fitted.transform(
            features_df, {fitted.probabilityCol: output, **disabled_outputs}
        )
        return scored_df.withColumn(output, vector_to_array(output)[1])

    def count_trees(self, fitted: Classifier) -> int | None:
        if not self.size_param:
            return None
        return fitted.getNumTrees if isinstance(fitted, Model) else len(fitted.trees)

    def save(self, fitted: Classifier, folder: Folder) -> None:
        fitted.save(folder.path if isinstance(fitted, Model) else folder)

    def load(self, folder: Folder) -> Classifier:
        model_cls = TreeEnsemble if TreeEnsemble.is_stored_in(folder) else self.model
        return model_cls.load(folder.path if issubclass(model_cls, Model) else folder)


@dataclass(frozen=True)
class SparseLearner:
    """Fits a tree ensemble on compact vectors, given each categorical feature's cardinality."""

    kind: ClassifierKind
    n_categories: list[int]
    bins: SharedBins
    vector: str = COMPACT_VECTOR

    def require_room(
        self,
        params: Mapping[str, Any],
        balance: ClassBalance,
        width: int,
        heap_bytes: int,
    ) -> None:
        """No-op: any feature count fits, and a forest's heap check uses its actual node count."""

    def fit(
        self,
        features_df: DataFrame,
        params: Mapping[str, Any],
        balance: ClassBalance,
        seed: int,
    ) -> TreeEnsemble:
        train_df = features_df.selectExpr(
            f"{self.vector} AS features", f"{LABEL} AS label", "1D AS weight"
        )
        binning_fn = partial(
            self.bins.weighted, balance.by_label(self.kind.balanced_weights)
        )
        return self.kind.sparse_fit(
            train_df, self.n_categories, {"seed": seed, **params}, binning_fn
        )


class _LeafwiseKind(ClassifierKind):
    def fit(
        self,
        features_df: DataFrame,
        params: Mapping[str, Any],
        balance: ClassBalance,
        seed: int,
    ) -> Classifier:
        train_df = features_df.select("result_id", self.vector, LABEL, balance.weight())
        train_df = train_df.toDF("row_id", "features", "label", "weight")
        return LeafwiseModel.fit(train_df, {"seed": seed, **params})


def _estimate_forest_nodes(params: Mapping[str, Any], balance: ClassBalance) -> int:
    if "numTrees" not in params:
        return 0
    # A fully grown tree has roughly one leaf per minority-class row.
    n_leaves = min(
        balance.n_winners,
        balance.n_others,
        2 ** params["maxDepth"],
        balance.n_rows // params["minInstancesPerNode"],
    )
    return 2 * n_leaves * params["numTrees"]


def _make_gbt_kind(n_trees: int, sampled: bool) -> ClassifierKind:
    defaults = {"maxIter": n_trees, "stepSize": 0.05, "maxDepth": 6}
    if sampled:
        defaults |= {"subsamplingRate": 0.8, "featureSubsetStrategy": "0.8"}
    return ClassifierKind(
        GBTClassifier,
        GBTClassificationModel,
        defaults,
        size_param="maxIter",
        sparse_fit=sparse_trees.fit_boosted,
    )


CLASSIFIERS = {
    LEAFWISE_BOOSTING: _LeafwiseKind(
        None,
        LeafwiseModel,
        {
            "maxIter": 800,
            "stepSize": 0.05,
            "maxLeaves": 63,
            "subsamplingRate": 0.8,
            "featureShare": 0.8,
            "maxDepth": MAX_TREE_DEPTH,
            "minInstancesPerNode": 20,
            # Cap each iteration's unpruned tree at 2,000 leaves, regardless of the row count.
            "minWeightFractionPerNode": 0.0005,
        },
        size_param="maxIter",
        sparse_fit=sparse_trees.fit_leafwise,
    ),
    "boost_long": _make_gbt_kind(1_000, sampled=False),
    "boost_sampled": _make_gbt_kind(500, sampled=True),
    LOGISTIC: ClassifierKind(
        LogisticRegression,
        LogisticRegressionModel,
        {"C": 1.0, "maxIter": 2_000, "standardization": False},
        vector=SCALED_VECTOR,
        min_partition_rows=50_000,
    ),
    FOREST: ClassifierKind(
        RandomForestClassifier,
        RandomForestClassificationModel,
        {
            "numTrees": 600,
            "maxDepth": MAX_TREE_DEPTH,
            "minInstancesPerNode": 1,
            "featureSubsetStrategy": "sqrt",
            "cacheNodeIds": True,
        },
        size_param="numTrees",
        balanced_weights=True,
        min_partition_rows=5_000,
        sparse_fit=sparse_trees.fit_forest,
    ),
}


def get_classifier_kind(name: str) -> ClassifierKind:
    if name not in CLASSIFIERS:
        raise ValueError(
            f"Unknown model {name!r}; choose from {', '.join(CLASSIFIERS)}"
        )
    return CLASSIFIERS[name]
