"""Tree ensembles stored as flat arrays, so that millions of nodes can be broadcast and saved."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chicane.models import histograms
from chicane.models.histograms import NODE_DTYPE, predict_leaf_indices
from chicane.sources.folders import Folder

# Pickle the module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(histograms)

METADATA_FILE = "ensemble.json"
_NODES_SCHEMA = (
    "value double, threshold double, left int, column int, tree int, node int"
)
# About 8 MB. A forest that fits in memory can still exceed ``spark.driver.maxResultSize``.
NODES_PER_READ = 250_000


def check_forest_fits_in_memory(n_nodes: int, node_bytes: int, heap_bytes: int) -> None:
    if n_nodes * node_bytes > heap_bytes:
        raise ValueError(
            f"A forest of about {n_nodes} nodes does not fit in spark.driver.memory; "
            "raise that or minInstancesPerNode, or lower maxDepth or numTrees"
        )


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Fitted trees whose leaf values are summed as log odds if ``boosted``, otherwise averaged."""

    spark: SparkSession
    trees: list[np.ndarray]
    n_categorical: int
    boosted: bool

    @staticmethod
    def is_stored_in(folder: Folder) -> bool:
        return (folder / METADATA_FILE).exists()

    @classmethod
    def load(cls, folder: Folder) -> "TreeEnsemble":
        nodes_df = folder.spark.read.schema(_NODES_SCHEMA).parquet(
            (folder / "nodes").path
        )
        tree_sizes = sorted(nodes_df.groupBy("tree").count().collect())
        offsets = np.cumsum([0, *(size for _, size in tree_sizes)])
        nodes = np.empty(offsets[-1], NODE_DTYPE)

        def is_at_or_after(position: int) -> Column:
            tree_id = np.searchsorted(offsets, position, side="right") - 1
            return F.expr(
                f"tree > {tree_id} OR tree = {tree_id} AND node >= {position - offsets[tree_id]}"
            )

        for start in range(0, len(nodes), NODES_PER_READ):
            batch = nodes_df.where(
                is_at_or_after(start) & ~is_at_or_after(start + NODES_PER_READ)
            ).toArrow()
            positions = offsets[batch["tree"].to_numpy()] + batch["node"].to_numpy()
            for name in NODE_DTYPE.names:
                nodes[name][positions] = batch[name].to_numpy()
        return cls(
            folder.spark,
            np.split(nodes, offsets[1:-1]),
            **folder.read_json(METADATA_FILE),
        )

    def save(self, folder: Folder) -> None:
        broadcast_trees = self._shared_trees

        def generate_node_rows(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            for tree_id in (tree_id for batch in batches for tree_id in batch["id"]):
                tree = broadcast_trees.value[tree_id]
                yield pd.DataFrame(tree).assign(tree=tree_id, node=np.arange(len(tree)))

        nodes_df = self.spark.range(len(self.trees)).mapInPandas(
            generate_node_rows, _NODES_SCHEMA
        )
        nodes_df.write.parquet((folder / "nodes").path)
        folder.write_json(
            METADATA_FILE,
            {"n_categorical": self.n_categorical, "boosted": self.boosted},
        )

    @property
    def max_leaves(self) -> int:
        return max((len(tree) + 1) // 2 for tree in self.trees)

    def probability(self, compact_column: str) -> Column:
        broadcast_trees = self._shared_trees
        n_categorical = self.n_categorical
        boosted = self.boosted

        @F.pandas_udf("double")
        def predict_proba(features: pd.Series) -> pd.Series:
            matrix = np.ascontiguousarray(np.array(features.tolist()).T)
            row_indices = np.arange(len(features))
            trees = broadcast_trees.value
            leaf_sum = sum(
                tree["value"][
                    predict_leaf_indices(tree, matrix, row_indices, n_categorical)
                ]
                for tree in trees
            )
            proba = (
                np.exp(-np.logaddexp(0, -leaf_sum))
                if boosted
                else leaf_sum / len(trees)
            )
            return pd.Series(proba.clip(0, 1))

        return predict_proba(compact_column)

    @cached_property
    def _shared_trees(self) -> Broadcast:
        return self.spark.sparkContext.broadcast(self.trees)
