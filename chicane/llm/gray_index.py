"""A hierarchical index for Hamming search over fingerprints in Gray order (Tang et al., 2015).

Fingerprints adjacent in Gray order share many bits. Each node stores the masked bit pattern common
to all fingerprints in its subtree, excluding bits already stored by an ancestor. A search
accumulates the Hamming distance as it descends, and prunes a subtree once the limit is exceeded.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from chicane.llm.batches import group_start_mask, expand_ranges

FAN_OUT = 4
QUERIES_PER_CHUNK = 512


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


@dataclass
class _Level:
    """One tree level. The children of node i are ``range(children[i], children[i + 1])``."""

    mask: np.ndarray
    pattern: np.ndarray
    first_leaf: np.ndarray
    children: np.ndarray | None = None


class GrayIndex:
    """Index of unsigned fingerprints with one tree per cell. Cell ids must be contiguous from 0."""

    def __init__(self, fingerprints: np.ndarray, cells: np.ndarray) -> None:
        self._order = np.lexsort((gray_rank(fingerprints), cells))
        self._leaves, self._cells = fingerprints[self._order], cells[self._order]

        level = _Level(
            ~np.zeros_like(self._leaves), self._leaves, np.arange(len(cells))
        )
        self._levels, cells = [level], self._cells
        while not group_start_mask(cells).all():
            rank_in_cell = np.arange(len(cells)) - np.searchsorted(cells, cells)
            group_starts = np.flatnonzero(rank_in_cell % FAN_OUT == 0)
            level = _build_parent_level(level, group_starts)
            cells = cells[group_starts]
            self._levels.insert(0, level)

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of same-cell pairs within ``max_distance``, in bounded chunks."""
        for start in range(0, len(self._leaves), QUERIES_PER_CHUNK):
            query = np.arange(start, min(start + QUERIES_PER_CHUNK, len(self._leaves)))
            node = self._cells[query]
            distance = np.zeros(len(query), np.uint8)
            for level in self._levels:
                diff_bits = (self._leaves[query] ^ level.pattern[node]) & level.mask[
                    node
                ]
                distance = distance + np.bitwise_count(diff_bits)
                active = (distance <= max_distance) & (level.first_leaf[node] < query)
                query = query[active]
                node = node[active]
                distance = distance[active]
                if level.children is not None:
                    parent, node = expand_ranges(
                        level.children[node], level.children[node + 1]
                    )
                    query, distance = query[parent], distance[parent]
            yield self._order[query], self._order[node]


def _build_parent_level(level: _Level, group_starts: np.ndarray) -> _Level:
    """Create a parent for each group of nodes and move the group's shared bits into it."""
    ones = np.bitwise_and.reduceat(level.pattern & level.mask, group_starts)
    zeros = np.bitwise_and.reduceat(~level.pattern & level.mask, group_starts)
    children = np.append(group_starts, len(level.mask))
    level.mask = level.mask & ~np.repeat(ones | zeros, np.diff(children))
    return _Level(ones | zeros, ones, level.first_leaf[group_starts], children)
