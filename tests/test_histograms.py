from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pytest

from chicane.models.histograms import NODE_DTYPE, build_histogram

# One categorical column with six categories (index 6 means unseen), then two numeric columns.
LAYOUT = SimpleNamespace(
    n_categorical=1,
    sizes=[6, 4, 3],
    first_cell=np.array([1, 7, 11]),
    n_cells=14,
    first_feature=np.array([0, 6, 7]),
    width=8,
)


@pytest.mark.parametrize("row_share", [0.8, 1])
@pytest.mark.parametrize("n_drawn", [1, 6, 8])
def test_histogram_covers_exactly_the_sampled_rows_and_features(n_drawn, row_share):
    rng = np.random.default_rng(3)
    bins = np.array([rng.integers(size, size=200) for size in (7, 4, 3)], "u1")
    block = SimpleNamespace(
        index=0, bins=bins, weight=rng.random(200), target=rng.random(200)
    )
    nodes = np.array([(0, 1, 1, 1), (0, 0, 0, 0), (0, 0, 0, 0)], NODE_DTYPE)
    stride, shift = np.array([[1, 3], [2, 3]])
    tree = SimpleNamespace(
        seed=5, nodes=nodes, open=np.array([1, 2]), stride=stride, shift=shift
    )
    params = SimpleNamespace(n_drawn=n_drawn, row_share=row_share, bootstrap=False)

    expected = defaultdict(lambda: np.zeros(3))
    for row in np.flatnonzero(np.random.default_rng([5, 0]).random(200) < row_share):
        category, first_bin, second_bin = bins[:, row].tolist()
        node_index = int(first_bin > 1)
        weight = block.weight[row]
        cells = {6: 7 + first_bin, 7: 11 + second_bin} | (
            {category: 1 + category} if category < 6 else {}
        )
        order = (stride[node_index] * np.arange(8) + shift[node_index]) % 8
        for cell in [
            0,
            *(cell for feature, cell in cells.items() if order[feature] < n_drawn),
        ]:
            expected[14 * node_index + cell] += [1, weight, weight * block.target[row]]

    keys, sums = build_histogram(block, tree, LAYOUT, params)
    assert sorted(keys) == sorted(expected)
    assert sums.T.tolist() == [expected[key].tolist() for key in keys]
