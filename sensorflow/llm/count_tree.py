"""A tree over count vectors that finds the sets which may overlap enough.

A set's tokens are hashed into groups; the numbers of tokens per group are its
point.  Two sets share at most the sum of the smaller counts, and the same sum
taken with the largest counts of a tree node bounds the overlap with every set
below the node.
"""

from __future__ import annotations

import numpy as np

LEAF = 16


def least_overlap(a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray:
    """How many tokens sets of these sizes share at least if they are similar by ``percent`` (Jaccard)."""
    return -(-percent * (a + b) // (100 + percent))


class CountTree:
    """The points of one group of sets, halved again and again where they spread most."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int) -> None:
        self.percent, rows = percent, len(points)
        depth = max(0, int(np.ceil(np.log2(max(rows, 1) / LEAF))))
        cuts = [np.arange(2**level + 1) * rows // 2**level for level in range(depth + 1)]
        order = np.arange(rows)
        for level in range(depth):
            for i in range(2**level):
                low, middle, high = cuts[level + 1][2 * i : 2 * i + 3]
                block = order[low:high]
                widest = int(np.argmax(np.ptp(points[block], axis=0)))
                order[low:high] = block[np.argpartition(points[block, widest], middle - low)]
        self.order, self.points, self.sizes, self.cuts = order, points[order], sizes[order], cuts
        self.most = [np.maximum.reduceat(self.points, cut[:-1]) for cut in cuts]
        self.smallest = [np.minimum.reduceat(self.sizes, cut[:-1]) for cut in cuts]
        self.alive = np.ones(rows, dtype=bool)
        self.place = np.empty(rows, np.int64)
        self.place[order] = np.arange(rows)

    def _reached(self, point: np.ndarray, size: int, most: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.minimum(most, point).sum(axis=1) >= least_overlap(size, sizes, self.percent)

    def search(self, row: int) -> np.ndarray:
        """Rows not yet taken out whose overlap with ``row`` may be large enough."""
        point, size = self.points[self.place[row]], self.sizes[self.place[row]]
        nodes = np.zeros(1, np.int64)
        for level, (most, smallest) in enumerate(zip(self.most, self.smallest, strict=True)):
            if level:
                nodes = np.r_[2 * nodes, 2 * nodes + 1]
            nodes = nodes[self._reached(point, size, most[nodes], smallest[nodes])]
        starts, stops = self.cuts[-1][nodes], self.cuts[-1][nodes + 1]
        lengths = stops - starts
        at = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        at = at[self.alive[at]]
        return self.order[at[self._reached(point, size, self.points[at], self.sizes[at])]]

    def take_out(self, rows: np.ndarray | int) -> None:
        self.alive[self.place[rows]] = False


def spanning_pairs(points: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """``(row, reached rows)``: pairs that connect all sets which may be similar, directly or through others.

    The search starts at the sets nearest to the middle, where the original of
    many altered copies lies.
    """
    tree, pairs = CountTree(points, sizes, percent), []
    middle = np.median(points, axis=0)
    for start in np.argsort(np.abs(points - middle).sum(axis=1), kind="stable").tolist():
        if not tree.alive[tree.place[start]]:
            continue
        tree.take_out(start)
        waiting = [start]
        while waiting and tree.alive.any():
            row = waiting.pop(0)
            reached = tree.search(row)
            if len(reached):
                tree.take_out(reached)
                pairs.append((row, reached))
                waiting.extend(reached.tolist())
    return pairs


def pairs_between(points: np.ndarray, sizes: np.ndarray, labels: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """All pairs of sets with different labels that may be similar."""
    tree, pairs = CountTree(points, sizes, percent), []
    names, counts = np.unique(labels, return_counts=True)
    tree_rows = np.flatnonzero(labels != names[np.argmax(counts)])  # every such pair has one of these
    for row in tree_rows.tolist():
        reached = tree.search(row)
        reached = reached[labels[reached] != labels[row]]
        if len(reached):
            pairs.append((row, reached))
        tree.take_out(row)
    return pairs
