"""A k-d tree that supports batched radius queries."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np


class KdTree(NamedTuple):
    """A complete binary tree in heap order. Node n splits at `cuts[n]` along `axes[n]` into children 2n and 2n + 1."""

    axes: np.ndarray
    cuts: np.ndarray
    leaves: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray, depth: int) -> Self:
        """Split at the median of the highest-variance axis for `depth` levels, or until a leaf has a single point."""
        depth = min(depth, len(points).bit_length() - 1)
        axes = [0]
        cuts = [0.0]
        level = [np.arange(len(points))]
        for _ in range(depth):
            parents, level = level, []
            for indices in parents:
                axis = points[indices].var(axis=0).argmax()
                mid = len(indices) // 2
                indices = indices[np.argpartition(points[indices, axis], mid)]
                axes.append(axis)
                cuts.append(points[indices[mid], axis])
                level += [indices[:mid], indices[mid:]]
        return cls(np.array(axes), np.array(cuts), level)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(len(self.axes).bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] >= self.cuts[nodes])
        return nodes - len(self.axes)

    def leaves_within(
        self, centres: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf index, query indices) for each leaf that intersects at least one query ball."""
        stack = [(1, np.arange(len(centres)), np.zeros_like(centres))]
        while stack:
            node, query_indices, squared_dists = stack.pop()
            if node >= len(self.axes):
                yield node - len(self.axes), query_indices
                continue
            axis = self.axes[node]
            signed_dists = centres[query_indices, axis] - self.cuts[node]
            for child, is_far_side in (
                (2 * node, signed_dists > 0),
                (2 * node + 1, signed_dists < 0),
            ):
                child_squared_dists = squared_dists.copy()
                child_squared_dists[is_far_side, axis] = signed_dists[is_far_side] ** 2
                in_range = (
                    child_squared_dists.sum(axis=1) <= squared_radii[query_indices]
                )
                if in_range.any():
                    stack.append(
                        (child, query_indices[in_range], child_squared_dists[in_range])
                    )
