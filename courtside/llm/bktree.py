"""BK-trees over 64-bit fingerprints, many trees at a time.

In a BK-tree each child hangs from its parent by an edge that carries their
Hamming distance, one child per distance.  By the triangle inequality, a
search of radius r at a node of distance d needs to follow only the edges from
d - r to d + r.  All trees of a batch are kept in two arrays: the sorted edge
keys (parent and distance) and the child behind each edge.
"""

from __future__ import annotations

import numpy as np

_EDGES = 65


class Forest:
    """One BK-tree for each distinct value of ``tree`` over the fingerprints ``points``."""

    def __init__(self, points: np.ndarray, tree: np.ndarray):
        self.points = points
        self.trees, self.roots = np.unique(tree, return_index=True)
        at = self.roots[np.searchsorted(self.trees, tree)]
        keys, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        falling = np.flatnonzero(at != np.arange(len(points)))
        while len(falling):
            parent = at[falling]
            edge = parent * _EDGES + np.bitwise_count(points[falling] ^ points[parent])
            new, first, which = np.unique(edge, return_index=True, return_inverse=True)
            keys.append(new)
            children.append(falling[first])
            at[falling] = falling[first][which]
            falling = falling[at[falling] != falling]
        order = np.argsort(keys := np.concatenate(keys))
        self.keys, self.children = keys[order], np.concatenate(children)[order]

    def within(self, queries: np.ndarray, tree: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query index, point index) at most ``radius`` bits apart, each query in its own tree."""
        place = np.minimum(np.searchsorted(self.trees, tree), max(len(self.trees) - 1, 0))
        query = np.flatnonzero(self.trees[place] == tree) if len(self.trees) else np.empty(0, np.int64)
        node = self.roots[place[query]] if len(query) else query
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        while len(query):
            d = np.bitwise_count(queries[query] ^ self.points[node]).astype(np.int64)
            hit = d <= radius
            found.append((query[hit], node[hit]))
            start = np.searchsorted(self.keys, node * _EDGES + np.maximum(d - radius, 0))
            n = np.searchsorted(self.keys, node * _EDGES + np.minimum(d + radius, _EDGES - 1), "right") - start
            query = np.repeat(query, n)
            node = self.children[np.arange(len(query)) + np.repeat(start - np.cumsum(n) + n, n)]
        return tuple(np.concatenate(x) for x in zip(*found))
