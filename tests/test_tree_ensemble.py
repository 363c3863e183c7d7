import numpy as np
import pytest

from chicane.models.histograms import NODE_DTYPE
from chicane.models.tree_ensemble import TreeEnsemble


@pytest.fixture
def small_results(spark):
    """Lower spark.driver.maxResultSize for the duration of a test."""
    conf = spark.sparkContext._conf
    conf_key = "spark.driver.maxResultSize"
    original_limit = conf.get(conf_key, "1g")
    conf.set(conf_key, "12m")
    yield
    conf.set(conf_key, original_limit)


def test_loads_forest_larger_than_max_result_size(spark, folder, small_results):
    # Synthetic nodes: the values only need to be distinct.
    nodes = np.zeros(600_000, NODE_DTYPE)
    for offset, name in enumerate(NODE_DTYPE.names):
        nodes[name] = offset + np.arange(len(nodes))
    trees = np.split(nodes, [1, 100_000, 500_000])
    TreeEnsemble(spark, trees, n_categorical=0, boosted=False).save(folder)
    loaded = TreeEnsemble.load(folder).trees
    assert all(np.array_equal(*pair) for pair in zip(loaded, trees, strict=True))
