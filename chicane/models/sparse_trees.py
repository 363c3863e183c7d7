"""Random forests and gradient-boosted trees for one-hot matrices too large to store densely.

Spark ML's trees store and scan a value per row and indicator, and cardinality grows with the data.
Here each row stores one value per feature, while every indicator remains a split candidate. Each
level is one Spark job: partitions build histograms, which are shuffled by node to select splits.
"""

import heapq
import math
import pickle
import random
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from threading import Lock
from types import SimpleNamespace
from typing import Any

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession

from chicane.models.histograms import (
    NODE_DTYPE,
    find_best_splits,
    build_histogram,
    predict_leaf_indices,
)
from chicane.models.tree_ensemble import TreeEnsemble, check_forest_fits_in_memory
from chicane.runtime import heap_bytes, get_checkpoint_folder
from chicane.sources.folders import RollingCheckpoints

# Matches the Spark ML defaults.
DEFAULT_PARAMS = {
    "maxBins": 32,
    "minInstancesPerNode": 1,
    "minWeightFractionPerNode": 0.0,
    "subsamplingRate": 1.0,
    "featureSubsetStrategy": "auto",
}
SUPPORTED_PARAMS = {
    *DEFAULT_PARAMS,
    "seed",
    "bootstrap",
    "cacheNodeIds",
    "maxMemoryInMB",
}
ROUNDS_PER_CHECKPOINT = 10
TREES_PER_PASS = 64
QUANTILES_PER_BIN = 8
# Blocks are read at every tree level, so cache them deserialised to avoid repeated decompression.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER
# The JVM allocates arrays of 512 KB or more in contiguous regions and does not relocate them.
# Caching whole blocks every round can therefore fragment the heap and cause out-of-memory errors.
CHUNK_BYTES = 2**16

type Params = Mapping[str, Any]
type Binning = Callable[[DataFrame, Sequence[int], int], tuple[Blocks, SimpleNamespace]]


@dataclass(frozen=True)
class Blocks:
    """One block of rows per partition. ``cache`` is the backing RDD, or None if that is shared."""

    rdd: RDD
    cache: RDD | None = None

    @classmethod
    def cached(cls, blocks: RDD) -> "Blocks":
        """Cache blocks in small chunks, downcasting each feature's bins to the smallest dtype."""

        def serialise(block: SimpleNamespace) -> Iterator[bytes]:
            feature_bins = [
                bins.astype(np.min_scalar_type(bins.max())) for bins in block.bins
            ]
            payload = pickle.dumps(
                (vars(block) | {"bins": feature_bins}, block.bins.dtype), protocol=5
            )
            return (
                payload[i : i + CHUNK_BYTES]
                for i in range(0, len(payload), CHUNK_BYTES)
            )

        def deserialise(partition: Iterable[bytes]) -> Iterator[SimpleNamespace]:
            if payload := b"".join(partition):
                fields, bin_dtype = pickle.loads(payload)
                yield SimpleNamespace(
                    **fields | {"bins": np.array(fields["bins"], bin_dtype)}
                )

        cache = blocks.flatMap(serialise).persist(BLOCK_STORAGE)
        return cls(cache.mapPartitions(deserialise), cache)

    def unpersist(self) -> None:
        if self.cache:
            self.cache.unpersist()


class SharedBins:
    """A cache of binned data, shared by sequential or concurrent fits until it is closed."""

    def __init__(self) -> None:
        self._binning = Lock()
        self._made: list[tuple[DataFrame, int, Blocks, SimpleNamespace]] = []

    def weighted(
        self,
        class_weights: Sequence[float],
        rows: DataFrame,
        n_categories: Sequence[int],
        max_bins: int,
    ) -> tuple[Blocks, SimpleNamespace]:
        """Return the blocks and their layout, multiplying each row's weight by its class weight."""

        def apply_class_weights(block: SimpleNamespace) -> SimpleNamespace:
            block.weight = block.class_weight = block.class_weight * np.take(
                class_weights, block.label
            )
            return block

        with self._binning:
            blocks, layout = self._blocks(rows, n_categories, max_bins)
            return Blocks(blocks.rdd.map(apply_class_weights)), layout

    def close(self) -> None:
        for *_, blocks, _ in self._made:
            blocks.unpersist()
        self._made = []

    def _blocks(
        self, rows: DataFrame, n_categories: Sequence[int], max_bins: int
    ) -> tuple[Blocks, SimpleNamespace]:
        for source_df, n_bins, blocks, layout in self._made:
            if n_bins == max_bins and source_df.sameSemantics(rows):
                return blocks, layout
        blocks, layout = _binned(rows, n_categories, max_bins)
        self._made.append((rows, max_bins, blocks, layout))
        # Materialise the cache so concurrent fits do not recompute the blocks on different executors.
        blocks.cache.count()
        return blocks, layout


def fit_forest(
    rows: DataFrame,
    n_categories: Sequence[int],
    params: Params,
    binned: Binning | None = None,
) -> TreeEnsemble:
    """Fit a random forest on rows with compact ``features``, ``label`` and ``weight`` columns."""
    params = {**DEFAULT_PARAMS, "bootstrap": True, **params}
    blocks, layout = (binned or _binned)(rows, n_categories, params["maxBins"])
    subset_size = _feature_subset_size(
        params["featureSubsetStrategy"], layout.width, auto="sqrt"
    )
    tree_config = _build_tree_config(params, subset_size)
    rng = random.Random(f"forest:{params['seed']}")
    seeds = [rng.getrandbits(31) for _ in range(params["numTrees"])]
    trees = []
    for start in range(0, len(seeds), TREES_PER_PASS):
        batch = [
            _ClassificationTree(seed, layout, params)
            for seed in seeds[start : start + TREES_PER_PASS]
        ]
        trees += _grow(batch, blocks.rdd, layout, tree_config)
        estimated_nodes = sum(map(len, trees)) * len(seeds) // len(trees)
        check_forest_fits_in_memory(
            estimated_nodes, NODE_DTYPE.itemsize, heap_bytes(rows.sparkSession)
        )
    blocks.unpersist()
    return _build_ensemble(rows, trees, layout, boosted=False)


def fit_boosted(
    rows: DataFrame,
    n_categories: Sequence[int],
    params: Params,
    binned: Binning | None = None,
) -> TreeEnsemble:
    """Fit boosted trees like Spark's ``GBTClassifier``, whose first tree has no shrinkage."""

    def compute_gradient_targets(
        label: np.ndarray, proba: np.ndarray
    ) -> tuple[np.ndarray, int]:
        return 8 * (label - proba), 1

    params = {**DEFAULT_PARAMS, **params}
    blocks, layout = (binned or _binned)(rows, n_categories, params["maxBins"])
    tree_config = _build_tree_config(
        params,
        _feature_subset_size(params["featureSubsetStrategy"], layout.width, auto="all"),
    )
    rng = random.Random(f"boosted:{params['seed']}")
    step_sizes = [0.5] + [params["stepSize"]] * (params["maxIter"] - 1)
    rounds = (
        (_Tree(rng.getrandbits(31), layout, params), step_size)
        for step_size in step_sizes
    )
    trees = _boost(
        rows.sparkSession, rounds, compute_gradient_targets, blocks, layout, tree_config
    )
    return _build_ensemble(rows, trees, layout, boosted=True)


def fit_leafwise(
    rows: DataFrame,
    n_categories: Sequence[int],
    params: Params,
    binned: Binning | None = None,
) -> TreeEnsemble:
    """Fit best-first trees with Newton boosting, as in ``LeafwiseModel``."""

    def compute_newton_targets(
        label: np.ndarray, proba: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hessian = np.maximum(proba * (1 - proba), 1e-3)
        return (label - proba) / hessian, hessian

    params = {**DEFAULT_PARAMS, **params}
    blocks, layout = (binned or _binned)(rows, n_categories, params["maxBins"])
    tree_config = _build_tree_config(
        params, max(1, round(params["featureShare"] * layout.width))
    )
    rng = random.Random(f"leafwise:{params['seed']}")
    step_sizes = [params["stepSize"]] * params["maxIter"]
    rounds = (
        (_BestFirstTree(rng.getrandbits(31), layout, params), step_size)
        for step_size in step_sizes
    )
    trees = _boost(
        rows.sparkSession, rounds, compute_newton_targets, blocks, layout, tree_config
    )
    return _build_ensemble(rows, trees, layout, boosted=True)


class _Tree:
    """A tree grown level by level. ``open`` holds the frontier nodes to evaluate for splits next."""

    def __init__(self, seed: int, layout: SimpleNamespace, params: Params) -> None:
        self.seed = seed
        self.width = layout.width
        self.params = params
        self.draws = np.random.default_rng(seed).spawn(1)[0]
        self.nodes = np.zeros(1, NODE_DTYPE)
        self.open = np.zeros(1, int)
        self.depth = np.zeros(1, "i1")
        self.root_weight = 0.0

    def request(self) -> SimpleNamespace:
        stride, shift = self._feature_orders(len(self.open))
        return SimpleNamespace(
            seed=self.seed, nodes=self.nodes, open=self.open, stride=stride, shift=shift
        )

    def extend(self, splits: np.ndarray) -> None:
        if not self.root_weight:
            self.root_weight, self.nodes["value"] = splits["weight"][0], splits["value"]
        splits = splits[splits["gain"] > 0]
        splits = splits[np.argsort(splits["place"])]
        parents = self.open[splits["place"]]
        child_ids = len(self.nodes) + np.arange(2 * len(splits))
        self.nodes["left"][parents] = child_ids[::2]
        for name in ("column", "threshold"):
            self.nodes[name][parents] = splits[name]
        children = np.zeros(len(child_ids), NODE_DTYPE)
        children["value"] = np.column_stack(
            [splits["on_left"], splits["on_right"]]
        ).ravel()
        self.nodes = np.concatenate([self.nodes, children])
        self.depth = np.concatenate([self.depth, np.repeat(self.depth[parents] + 1, 2)])
        candidates = self._worth_splitting(child_ids, parents, splits["gain"])
        self.open = candidates[self.depth[candidates] < self.params["maxDepth"]]

    def finished(self) -> np.ndarray:
        return self.nodes

    def _feature_orders(self, n_nodes: int) -> np.ndarray:
        """Sample a feature permutation ``(stride * feature + shift) % width`` for each node.

        A node's feature subset consists of the first features in its permutation.
        """
        strides = 1 + np.flatnonzero(np.gcd(1 + np.arange(self.width), self.width) == 1)
        return np.array(
            [
                self.draws.choice(population, n_nodes)
                for population in (strides, self.width)
            ]
        )

    def _worth_splitting(self, child_ids: np.ndarray, *_: np.ndarray) -> np.ndarray:
        return child_ids


class _ClassificationTree(_Tree):
    """A tree fitted directly to the labels, in which pure nodes are not split further."""

    def finished(self) -> np.ndarray:
        """Return the nodes after merging sibling leaves that predict the same class, as in Spark ML."""
        left = self.nodes["left"]
        predictions = self.nodes["value"] > 0.5
        for depth in reversed(range(self.depth[-1])):
            parents = np.flatnonzero((self.depth == depth) & (left > 0))
            left_ids = left[parents]
            right_ids = left[parents] + 1
            left[
                parents[
                    (left[left_ids] + left[right_ids] == 0)
                    & (predictions[left_ids] == predictions[right_ids])
                ]
            ] = 0
        children = left[left > 0]
        return _prune_tree(
            self.nodes, np.sort(np.concatenate([[0], children, children + 1]))
        )

    def _worth_splitting(self, child_ids: np.ndarray, *_: np.ndarray) -> np.ndarray:
        positive_rate = self.nodes["value"][child_ids]
        return child_ids[np.minimum(positive_rate, 1 - positive_rate) > 1e-9]


class _BestFirstTree(_Tree):
    """Selects known splits best-first and expands the resulting leaves until all are evaluated."""

    def __init__(self, seed: int, layout: SimpleNamespace, params: Params) -> None:
        super().__init__(seed, layout, params)
        self.order = super()._feature_orders(1)
        self.gains = {}
        self.kept = [0]

    def finished(self) -> np.ndarray:
        return _prune_tree(self.nodes, self.kept)

    def _feature_orders(self, n_nodes: int) -> np.ndarray:
        return np.repeat(self.order, n_nodes, axis=1)

    def _worth_splitting(
        self, _: np.ndarray, parents: np.ndarray, gains: np.ndarray
    ) -> np.ndarray:
        self.gains |= dict.fromkeys(self.open, 0) | dict(zip(parents, gains))
        self.kept, split_heap = [0], [(0, 0)] if self.gains[0] else []
        while split_heap and len(self.kept) < 2 * self.params["maxLeaves"] - 1:
            left = self.nodes["left"][heapq.heappop(split_heap)[1]]
            for child in (left, left + 1):
                self.kept.append(child)
                if self.gains.get(child):
                    heapq.heappush(split_heap, (-self.gains[child], child))
        return np.array([node for node in self.kept if node not in self.gains], int)


def _prune_tree(nodes: np.ndarray, kept: Sequence[int]) -> np.ndarray:
    """Return the ``kept`` nodes, reindexed. Nodes whose children are pruned become leaves."""
    new_ids = np.zeros(len(nodes), int)
    new_ids[kept] = np.arange(len(kept))
    nodes = nodes[kept]
    nodes["left"] = new_ids[nodes["left"]]
    return nodes


def _grow(
    trees: Sequence[_Tree], blocks: RDD, layout: SimpleNamespace, rules: SimpleNamespace
) -> list[np.ndarray]:
    active_trees = dict(enumerate(trees))
    while active_trees:
        splits_by_tree = _find_next_splits(active_trees, blocks, layout, rules)
        for tree_id, splits in splits_by_tree.items():
            trees[tree_id].extend(np.concatenate(splits))
        active_trees = {
            tree_id: trees[tree_id]
            for tree_id in splits_by_tree
            if trees[tree_id].open.size
        }
    return [tree.finished() for tree in trees]


def _find_next_splits(
    trees: Mapping[int, _Tree],
    blocks: RDD,
    layout: SimpleNamespace,
    rules: SimpleNamespace,
) -> dict[int, list[np.ndarray]]:
    """Find each frontier node's best split. Node groups per tree scale with the partition count."""
    n_groups = math.ceil(blocks.getNumPartitions() / 4)
    n_tasks = min(len(trees) * n_groups, blocks.getNumPartitions())
    requests = blocks.context.broadcast(
        {tree_id: tree.request() for tree_id, tree in trees.items()}
    )
    root_weights = {tree_id: tree.root_weight for tree_id, tree in trees.items()}

    def build_partial_histograms(block: SimpleNamespace) -> Iterator[tuple]:
        for tree_id, request in requests.value.items():
            keys, sums = build_histogram(block, request, layout, rules)
            groups = keys // layout.n_cells % n_groups
            for group in np.flatnonzero(np.bincount(groups)).tolist():
                indices = np.flatnonzero(groups == group)
                yield tree_id * n_groups + group, (
                    block.index,
                    keys[indices],
                    sums.take(indices, axis=1),
                )

    def select_splits(keyed_group: tuple) -> tuple[int, np.ndarray]:
        # Sum in block order so that floating-point results are identical on any cluster.
        tree_id = keyed_group[0] // n_groups
        partials = [entry[1:] for entry in sorted(keyed_group[1])]
        return tree_id, find_best_splits(partials, layout, rules, root_weights[tree_id])

    splits_by_tree = defaultdict(list)
    for tree_id, splits in (
        blocks.flatMap(build_partial_histograms)
        .groupByKey(n_tasks)
        .map(select_splits)
        .collect()
    ):
        splits_by_tree[tree_id].append(splits)
    requests.destroy()
    return splits_by_tree


def _boost(
    spark: SparkSession,
    rounds: Iterable[tuple[_Tree, float]],
    targets: Callable[[np.ndarray, np.ndarray], tuple],
    blocks: Blocks,
    layout: SimpleNamespace,
    rules: SimpleNamespace,
) -> list[np.ndarray]:
    """Fit one tree per boosting round. ``targets`` returns each row's target and weight multiplier."""

    def update_blocks(previous_blocks: Blocks, new_trees: list[np.ndarray]) -> Blocks:
        def update_block(block: SimpleNamespace) -> SimpleNamespace:
            row_indices = np.arange(len(block.label))
            for nodes in new_trees:
                leaf_indices = predict_leaf_indices(
                    nodes, block.bins, row_indices, layout.n_categorical
                )
                block.margin = block.margin + nodes["value"][leaf_indices]
            block.target, multiplier = targets(
                block.label, np.exp(-np.logaddexp(0, -block.margin))
            )
            block.weight = block.class_weight * multiplier
            return block

        return Blocks.cached(previous_blocks.rdd.map(update_block))

    trees, checkpoints = [], RollingCheckpoints(spark)
    for tree, step_size in rounds:
        previous_blocks, blocks = blocks, update_blocks(blocks, trees[-1:])
        if (len(trees) + 1) % ROUNDS_PER_CHECKPOINT == 0:
            checkpoints.add(blocks.cache)
        trees += _grow([tree], blocks.rdd, layout, rules)
        trees[-1]["value"] *= step_size
        previous_blocks.unpersist()
    blocks.unpersist()
    checkpoints.close()
    return trees


def _binned(
    rows: DataFrame, n_categories: Sequence[int], max_bins: int
) -> tuple[Blocks, SimpleNamespace]:
    """Bin the features and return one block per partition, along with the histogram layout."""
    n_categorical = len(n_categories)
    n_columns = rows.selectExpr("size(features)").first()[0]
    quantile_levels = np.linspace(0, 1, QUANTILES_PER_BIN * max_bins + 1)

    def stack_rows(partition: Iterable[Row]) -> list[np.ndarray]:
        matrix = np.fromiter((row[0] for row in partition), (float, n_columns + 2)).T
        return [matrix] if matrix.size else []

    def compute_quantiles(matrix: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for column in range(n_categorical, n_columns):
            yield column, np.quantile(matrix[column], quantile_levels, method="nearest")

    def compute_bin_edges(partition_quantiles: Iterable[np.ndarray]) -> np.ndarray:
        quantiles = np.sort(np.concatenate(list(partition_quantiles)))
        distinct = cut_points = np.unique(quantiles)
        if len(distinct) > max_bins:
            cut_points = np.unique(
                quantiles[np.arange(1, max_bins) * len(quantiles) // max_bins]
            )
        indices = np.unique(
            np.minimum(np.searchsorted(distinct, cut_points), len(distinct) - 2)
        )
        return np.append((distinct[indices] + distinct[indices + 1]) / 2, np.inf)

    def build_block(
        index: int, partition: Iterable[np.ndarray]
    ) -> Iterator[SimpleNamespace]:
        for matrix in partition:
            bins = np.empty(
                (n_columns, matrix.shape[1]), np.min_scalar_type(max(sizes))
            )
            for column, upper_edges in enumerate(edges):
                bins[column] = np.searchsorted(upper_edges, matrix[column])
            label = matrix[-2].astype("i1")
            weight = matrix[-1].copy()
            static_fields = {
                "index": index,
                "bins": bins,
                "label": label,
                "class_weight": weight,
            }
            yield SimpleNamespace(
                **static_fields, margin=0.0, target=label, weight=weight
            )

    get_checkpoint_folder(rows.sparkSession)
    matrices = rows.selectExpr(
        "concat(features, array(label, weight))"
    ).rdd.mapPartitions(stack_rows)
    numeric_edges = (
        matrices.flatMap(compute_quantiles)
        .groupByKey()
        .mapValues(compute_bin_edges)
        .collect()
    )
    edges = [
        *map(np.arange, n_categories),
        *(upper_edges for _, upper_edges in sorted(numeric_edges)),
    ]
    sizes = list(map(len, edges))
    n_features = [*n_categories, *[1] * len(numeric_edges)]
    layout = SimpleNamespace(
        n_categorical=n_categorical,
        sizes=sizes,
        edges=np.concatenate([[0.0], *edges]),
        first_cell=np.cumsum([1, *sizes[:-1]]),
        n_cells=1 + sum(sizes),
        first_feature=np.cumsum([0, *n_features[:-1]]),
        width=sum(n_features),
    )
    return Blocks.cached(matrices.mapPartitionsWithIndex(build_block)), layout


def _build_ensemble(
    rows: DataFrame, trees: list[np.ndarray], layout: SimpleNamespace, boosted: bool
) -> TreeEnsemble:
    """Build the ensemble, converting split thresholds from bin indices to upper bin edges."""
    for tree in trees:
        edge_indices = layout.first_cell[tree["column"]] + tree["threshold"].astype(int)
        tree["threshold"] = np.where(tree["left"] > 0, layout.edges[edge_indices], 0)
    return TreeEnsemble(rows.sparkSession, trees, layout.n_categorical, boosted)


def _build_tree_config(params: Params, n_drawn: int) -> SimpleNamespace:
    constraints = {
        "maxDepth is from 1 to 30": 1 <= params["maxDepth"] <= 30,
        "maxBins is at least 2": params["maxBins"] >= 2,
        "subsamplingRate is above 0 and at most 1": 0 < params["subsamplingRate"] <= 1,
        "a node draws a feature": n_drawn > 0,
    }
    if violations := [
        constraint for constraint, satisfied in constraints.items() if not satisfied
    ]:
        raise ValueError(f"Tree parameters must be such that {'; '.join(violations)}")
    return SimpleNamespace(
        n_drawn=n_drawn,
        row_share=params["subsamplingRate"],
        bootstrap=params.get("bootstrap", False),
        min_rows=params["minInstancesPerNode"],
        min_weight_share=params["minWeightFractionPerNode"],
    )


def _feature_subset_size(strategy: str, width: int, auto: str) -> int:
    """Return the number of features sampled per node for a Spark ML ``featureSubsetStrategy``."""
    sizes = {
        "all": width,
        "sqrt": width**0.5,
        "log2": math.log2(width) or 1,
        "onethird": width / 3,
    }
    strategy = auto if strategy.lower() == "auto" else strategy.lower()
    if strategy.isdigit():
        return min(int(strategy), width)
    return math.ceil(sizes[strategy] if strategy in sizes else float(strategy) * width)
