"""A kd-tree for incremental nearest-neighbor search."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

_INITIAL_LEAVES = 4


@dataclass(frozen=True)
class KdTree:
    """Median splits that partition the whole space into one cell per leaf.

    The tree is complete: the children of node ``i`` are ``2i + 1`` and ``2i + 2``. A point that
    lies exactly on a split goes to the left child.
    """

    axes: np.ndarray
    cuts: np.ndarray
    # Lower and upper bounds of each leaf's cell. The outermost cells are unbounded.
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, min_leaves: int) -> Self:
        """Build a tree with at least ``min_leaves`` leaves, splitting on highest-variance axes."""
        groups, axes, splits = [points], [], []
        lows, highs = (
            np.full((1, points.shape[1]), bound) for bound in (-np.inf, np.inf)
        )
        while len(groups) < min_leaves:
            lows = np.repeat(lows, 2, axis=0)
            highs = np.repeat(highs, 2, axis=0)
            children = []
            for group in groups:
                axis = group.var(axis=0).argmax() if len(group) else 0
                split = np.median(group[:, axis]) if len(group) else np.inf
                left, right = len(children), len(children) + 1
                highs[left, axis], lows[right, axis] = (
                    min(split, highs[left, axis]),
                    split,
                )
                children += (
                    group[group[:, axis] <= split],
                    group[group[:, axis] > split],
                )
                axes.append(axis)
                splits.append(split)
            groups = children
        return cls(np.array(axes, np.intp), np.array(splits), lows, highs)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        for _ in range(len(self.cuts).bit_length()):
            nodes = 2 * nodes + 1 + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - len(self.cuts)

    def leaf_distances(self, query: np.ndarray) -> np.ndarray:
        """Return the squared distance from ``query`` to each leaf's cell."""
        return squared_lengths(
            np.maximum(np.maximum(self.lows - query, query - self.highs), 0)
        )


class PointIndex:
    """A spatial index that buckets points by kd-tree leaf."""

    def __init__(self, points: np.ndarray, leaf_points: int = 64) -> None:
        self._tree = KdTree.build(points, len(points) // leaf_points)
        leaves = self._tree.leaf_of(points)
        ends = np.cumsum(np.bincount(leaves, minlength=len(self._tree.lows)))
        self._points = points
        self._members = np.split(np.argsort(leaves, kind="stable"), ends[:-1])

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield all points in batches of increasing distance (Hjaltason and Samet, 1999).

        Each batch holds the point indices, their squared distances to ``query``, and a lower bound
        on the squared distance of all remaining points. Leaves are visited nearest first, in
        growing groups, and a point is buffered until no unvisited leaf could contain a closer one.
        """
        bounds = self._tree.leaf_distances(query)
        leaves = np.argsort(bounds)
        pending_ids = np.empty(0, np.intp)
        distances = np.empty(0)
        start, end = 0, _INITIAL_LEAVES
        while start < len(leaves):
            new_ids = np.concatenate(
                [self._members[leaf] for leaf in leaves[start:end]]
            )
            pending_ids = np.append(pending_ids, new_ids)
            distances = np.append(
                distances, squared_lengths(self._points[new_ids] - query)
            )
            lower_bound = bounds[leaves[end]] if end < len(leaves) else np.inf
            is_ready = distances <= lower_bound
            ready_idx = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            yield pending_ids[ready_idx], distances[ready_idx], lower_bound
            pending_ids = pending_ids[~is_ready]
            distances = distances[~is_ready]
            start, end = end, 4 * end


def squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
