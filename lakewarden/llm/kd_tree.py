"""A kd-tree over low-dimensional points with support for batched queries."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class _Split:
    axis: int
    value: float
    below: "_Split | int"
    above: "_Split | int"


class KdTree:
    """A kd-tree that splits at the median of the highest-variance axis.

    Each of the ``leaves`` holds at most ``leaf_size`` point indices. The leaf cells partition the
    whole space, so a tree built on a sample can assign any other point to a leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.leaves: list[np.ndarray] = []
        self._root = self._grow(points, np.arange(len(points)), leaf_size)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point, or the last match on a boundary."""
        leaf_ids = np.zeros(len(points), np.int64)
        for leaf_id, point_idx in self.reached(points, np.zeros(len(points))):
            leaf_ids[point_idx] = leaf_id
        return leaf_ids

    def reached(
        self, queries: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the queries whose search radius intersects its cell."""
        stack = [(self._root, np.arange(len(queries)), np.zeros(queries.shape))]
        while stack:
            node, query_idx, axis_dists = stack.pop()
            if isinstance(node, int):
                yield node, query_idx
                continue
            signed_dist = queries[query_idx, node.axis] - node.value
            for child, split_dist in (
                (node.above, -signed_dist),
                (node.below, signed_dist),
            ):
                child_dists = axis_dists.copy()
                child_dists[:, node.axis] = np.maximum(
                    axis_dists[:, node.axis], split_dist
                )
                in_range = (
                    np.einsum("ij,ij->i", child_dists, child_dists)
                    <= squared_radii[query_idx]
                )
                if in_range.any():
                    stack.append((child, query_idx[in_range], child_dists[in_range]))

    def _grow(
        self, points: np.ndarray, indices: np.ndarray, leaf_size: int
    ) -> "_Split | int":
        if len(indices) <= leaf_size:
            self.leaves.append(indices)
            return len(self.leaves) - 1
        axis = int(points[indices].var(axis=0).argmax())
        mid = len(indices) // 2
        indices = indices[np.argpartition(points[indices, axis], mid)]
        children = [
            self._grow(points, subset, leaf_size)
            for subset in (indices[:mid], indices[mid:])
        ]
        return _Split(axis, float(points[indices[mid], axis]), *children)
