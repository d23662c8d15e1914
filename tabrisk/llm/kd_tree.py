"""A balanced kd-tree for low-dimensional points."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """A complete binary tree in which node n splits on one axis and has children 2n and 2n + 1. Node 0 is unused."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, min_leaves: float
    ) -> tuple["KdTree", list[np.ndarray]]:
        """Return the tree and the row indices of each leaf.

        Nodes are split at the median of their highest-variance axis until there are ``min_leaves`` leaves or too few
        points to split further.
        """
        axes = [0]
        cuts = [0.0]
        leaves = [np.arange(len(points))]
        while len(leaves) < min_leaves and 2 * len(leaves) <= len(points):
            children = []
            for rows in leaves:
                axes.append(int(points[rows].var(axis=0).argmax()))
                lower, upper = np.array_split(
                    rows[np.argsort(points[rows, axes[-1]], kind="stable")], 2
                )
                cuts.append(
                    (points[lower[-1], axes[-1]] + points[upper[0], axes[-1]]) / 2
                )
                children += [lower, upper]
            leaves = children
        return cls(np.array(axes), np.array(cuts)), leaves

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        nodes = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(len(self.axes).bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - len(self.axes)


def box_distances(
    points: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to each bounding box."""
    squared_distances = np.zeros((len(points), len(lower_bounds)))
    for coords, lower, upper in zip(
        points.T[:, :, None], lower_bounds.T, upper_bounds.T, strict=True
    ):
        squared_distances += (
            np.maximum(np.maximum(lower - coords, coords - upper), 0) ** 2
        )
    return squared_distances
