"""Per-task routines for tree training: build node histograms and find the best splits.

Matrices are feature-major and not one-hot encoded: category indices first, then numeric features.
A node's histogram has one cell for its totals, one per category and one per numeric feature bin.
Only non-empty cells are stored. Each holds the row count, weight sum and weighted target sum.
"""

from collections.abc import Iterable, Iterator, Sequence
from types import SimpleNamespace

import numpy as np

# A row goes to the right child (``left + 1``) if its category index equals the threshold or its
# numeric value exceeds it, and to ``left`` otherwise. Leaves have ``left == 0``.
NODE_DTYPE = np.dtype(
    [("value", "f8"), ("threshold", "f8"), ("left", "i4"), ("column", "i4")]
)
SPLIT_FIELDS = [
    "place",
    "column",
    "threshold",
    "gain",
    "weight",
    "value",
    "on_left",
    "on_right",
]
# Differences between means below this tolerance are treated as rounding error.
MEAN_TOLERANCE = 1e-7
# Filtering out rows that have reached a leaf costs more than a traversal step, so batch the steps.
STEPS_PER_SWEEP = 3


def predict_leaf_indices(
    tree: np.ndarray, matrix: np.ndarray, rows: np.ndarray, n_categorical: int
) -> np.ndarray:
    """Return the index of the leaf node that each row reaches."""
    is_split = tree["left"] > 0
    offsets = tree["column"].astype(int) * matrix.shape[1]
    flat_matrix = matrix.ravel()
    thresholds = tree["threshold"].astype(matrix.dtype)
    # Build a next-node table for values below, at and above the threshold. Leaves self-loop.
    left = np.where(is_split, tree["left"], np.arange(len(tree)))
    is_categorical = is_split & (tree["column"] < n_categorical)
    transitions = np.column_stack(
        [left, left + is_categorical, left + (is_split & ~is_categorical)]
    ).ravel()
    leaf_indices = np.zeros(len(rows), int)
    active = np.arange(len(rows))
    node = leaf_indices
    while active.size:
        for _ in range(STEPS_PER_SWEEP):
            value = flat_matrix.take(offsets.take(node) + rows)
            threshold = thresholds.take(node)
            node = transitions.take(
                3 * node + ((value >= threshold).view("i1") + (value > threshold))
            )
        leaf_indices[active] = node
        remaining = np.flatnonzero(is_split.take(node))
        active = active.take(remaining)
        rows = rows.take(remaining)
        node = node.take(remaining)
    return leaf_indices


def build_histogram(
    block: SimpleNamespace,
    tree: SimpleNamespace,
    layout: SimpleNamespace,
    config: SimpleNamespace,
) -> tuple[np.ndarray, np.ndarray]:
    """Build a block's partial histogram for each open node, over that node's sampled features."""
    rng = np.random.default_rng([tree.seed, block.index])
    n_rows = len(block.target)
    sample_rate = config.row_share
    sample_counts = (
        rng.poisson(sample_rate, n_rows)
        if config.bootstrap
        else rng.random(n_rows) < sample_rate
    )
    rows = np.flatnonzero(sample_counts > 0)
    open_positions = np.full(len(tree.nodes), -1)
    open_positions[tree.open] = np.arange(len(tree.open))
    node_pos = open_positions[
        predict_leaf_indices(tree.nodes, block.bins, rows, layout.n_categorical)
    ]
    active = np.flatnonzero(node_pos >= 0)
    rows, node_pos = rows[active], node_pos[active]
    sample_counts = sample_counts[rows].astype(float)
    weight = sample_counts * block.weight[rows]
    sums = [sample_counts, weight, weight * block.target[rows]]

    def is_feature_sampled(pos: np.ndarray | slice, feature: np.ndarray) -> np.ndarray:
        return (
            tree.stride[pos] * feature + tree.shift[pos]
        ) % layout.width < config.n_drawn

    unique_keys, totals = _sum_by_key(node_pos, sums)
    histograms = [(unique_keys * layout.n_cells, totals)]
    for column, size in enumerate(layout.sizes[: layout.n_categorical]):
        categories = block.bins[column].take(rows).astype(int)
        mask = categories < size
        if config.n_drawn < layout.width:
            mask &= is_feature_sampled(
                node_pos, layout.first_feature[column] + categories
            )
        idx = slice(None) if mask.all() else np.flatnonzero(mask)
        unique_keys, bin_sums = _sum_by_key(
            node_pos[idx] * size + categories[idx], [stat[idx] for stat in sums]
        )
        histograms.append((_cells(unique_keys, size, column, layout), bin_sums))
    feature_mask = is_feature_sampled(
        slice(None), layout.first_feature[layout.n_categorical :, None]
    )
    n_bins = len(tree.open) * max(layout.sizes[layout.n_categorical :], default=0)
    is_dense = 4 * config.n_drawn >= layout.width and n_bins < 8 * len(rows)
    aggregate_numeric = _numeric_cells_dense if is_dense else _numeric_cells_sparse
    return _concat_histograms(
        [
            *histograms,
            *aggregate_numeric(block.bins, rows, node_pos, sums, feature_mask, layout),
        ]
    )


def find_best_splits(
    histograms: Iterable[tuple],
    layout: SimpleNamespace,
    config: SimpleNamespace,
    root_weight: float,
) -> np.ndarray:
    """Return each node's best split by weighted variance reduction, with gain 0 if it has none.

    For binary targets this is equivalent to Gini impurity. ``root_weight`` is 0 for a root node.
    """
    keys, sums = _sum_by_key(*_concat_histograms(histograms))
    node_pos, cell = np.divmod(keys, layout.n_cells)
    column = np.searchsorted(layout.first_cell, cell, side="right") - 1
    starts = np.flatnonzero(cell == 0)
    node = np.cumsum(cell == 0) - 1
    total = sums[:, starts[node]]
    cumulative = np.cumsum(sums, axis=1)
    is_column_start = (np.diff(column, prepend=-1) != 0) | (cell == 0)
    prefix_sums = (
        cumulative
        - (cumulative - sums)[
            :, np.flatnonzero(is_column_start)[np.cumsum(is_column_start) - 1]
        ]
    )
    left = np.where(column < layout.n_categorical, total - sums, prefix_sums)
    right = total - left

    min_weight = config.min_weight_share * (root_weight or total[1])
    min_child_rows, min_child_weight = np.minimum(left[:2], right[:2])
    is_valid = (
        (min_child_rows >= config.min_rows)
        & (min_child_weight >= min_weight)
        & (min_child_weight > 0)
    )
    left_mean, right_mean = (
        child[2] / np.where(is_valid, child[1], np.inf) for child in (left, right)
    )
    mean_diff = np.abs(left_mean - right_mean)
    gain = np.where(
        mean_diff > MEAN_TOLERANCE, left[1] * right[1] / total[1] * mean_diff**2, 0
    )
    max_gain_idx = np.flatnonzero(gain == np.maximum.reduceat(gain, starts)[node])
    best = max_gain_idx[np.searchsorted(max_gain_idx, starts)]
    threshold = cell - layout.first_cell[column]
    fields = (
        node_pos,
        column,
        threshold,
        gain,
        total[1],
        total[2] / total[1],
        left_mean,
        right_mean,
    )
    return np.rec.fromarrays([field[best] for field in fields], names=SPLIT_FIELDS)


def _numeric_cells_sparse(
    bins: np.ndarray,
    rows: np.ndarray,
    place: np.ndarray,
    sums: Sequence[np.ndarray],
    drawn: np.ndarray,
    layout: SimpleNamespace,
) -> Iterator[tuple]:
    """Yield each numeric feature's histogram, scanning only the rows of nodes that sampled it."""
    n_nodes = drawn.shape[1]
    node_order = np.argsort(place.astype(np.min_scalar_type(n_nodes)), kind="stable")
    counts = np.bincount(place, minlength=n_nodes)
    ends = np.cumsum(counts)
    for column, node_mask in enumerate(drawn, layout.n_categorical):
        offsets = np.repeat(
            ends[node_mask] - np.cumsum(counts[node_mask]), counts[node_mask]
        )
        if offsets.size:
            idx, size = (
                node_order[offsets + np.arange(len(offsets))],
                layout.sizes[column],
            )
            keys = place[idx] * size + bins[column].take(rows[idx])
            unique_keys, bin_sums = _sum_by_key(keys, [stat[idx] for stat in sums])
            yield _cells(unique_keys, size, column, layout), bin_sums


def _numeric_cells_dense(
    bins: np.ndarray,
    rows: np.ndarray,
    place: np.ndarray,
    sums: Sequence[np.ndarray],
    drawn: np.ndarray,
    layout: SimpleNamespace,
) -> Iterator[tuple]:
    """Yield numeric histograms using a full scan, which is cheaper if most features are sampled."""
    size = max(layout.sizes[layout.n_categorical :], default=0)
    key_offsets = place * size
    n_keys = drawn.shape[1] * size
    # Pack two statistics into one complex number to aggregate both in a single pass.
    packed_stats = sums[1] + 1j * sums[2]
    for column, node_mask in enumerate(drawn, layout.n_categorical):
        if node_mask.any():
            column_bins = bins[column]
            keys = key_offsets + (
                column_bins if len(rows) == len(column_bins) else column_bins.take(rows)
            )
            counts = np.bincount(keys, sums[0], n_keys)
            packed_sums = np.zeros(n_keys, complex)
            np.add.at(packed_sums, keys, packed_stats)
            unique_keys = np.flatnonzero((counts > 0) & np.repeat(node_mask, size))
            bin_sums = np.array(
                [
                    counts[unique_keys],
                    packed_sums.real[unique_keys],
                    packed_sums.imag[unique_keys],
                ]
            )
            yield _cells(unique_keys, size, column, layout), bin_sums


def _cells(
    keys: np.ndarray, size: int, column: int, layout: SimpleNamespace
) -> np.ndarray:
    """Convert a column's keys, encoded as ``node * size + bin``, to global histogram cell keys."""
    node_pos, bin_idx = np.divmod(keys, size)
    return node_pos * layout.n_cells + layout.first_cell[column] + bin_idx


def _concat_histograms(histograms: Iterable[tuple]) -> tuple[np.ndarray, np.ndarray]:
    keys, sums = zip(*histograms)
    return np.concatenate(keys), np.concatenate(sums, axis=1)


def _sum_by_key(
    keys: np.ndarray, sums: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their sums, avoiding a sort if the key range is small."""
    if keys.size and keys.max() < 8 * keys.size:
        totals = [np.bincount(keys, stat) for stat in sums]
        unique_keys = np.flatnonzero(totals[0])
        return unique_keys, np.array([stat[unique_keys] for stat in totals])
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.array([np.bincount(inverse, stat) for stat in sums], float)
