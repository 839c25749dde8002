"""A balanced, array-backed kd-tree with vectorized batch queries."""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np


def select_by_row_rank(
    rows: np.ndarray, costs: np.ndarray, rank_range: slice
) -> np.ndarray:
    """Return the indices whose cost rank within their row is in range. Ties keep input order."""
    order = np.lexsort((costs, rows))
    ranks = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
    return order[(rank_range.start <= ranks) & (ranks < rank_range.stop)]


@dataclass(frozen=True)
class KdTree:
    """A kd-tree where node n splits along `axes[n]` at `cuts[n]` into children 2n + 1 and 2n + 2.

    `extents[n]` holds the node's bounds along that axis. Each leaf has a row in `low` and `high`,
    the corners of its bounding box, and a row in `members`, its point indices padded with -1.
    """

    axes: np.ndarray
    cuts: np.ndarray
    extents: np.ndarray
    low: np.ndarray
    high: np.ndarray
    members: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: float) -> KdTree:
        """Median-split non-empty `points` on the highest-variance axis down to `leaf_size`."""
        num_leaves = 1
        while num_leaves * leaf_size < len(points) and 2 * num_leaves <= len(points):
            num_leaves *= 2
        unbounded = np.full(points.shape[1], np.inf)
        nodes = deque([(np.arange(len(points)), -unbounded, unbounded)])
        axes, cuts, extents = [], [], []
        while len(nodes) < num_leaves:
            indices, low, high = nodes.popleft()
            axes.append(axis := points[indices].var(axis=0).argmax())
            left, right = np.array_split(
                indices[points[indices, axis].argsort(kind="stable")], 2
            )
            cuts.append(cut := points[right[0], axis])
            extents.append((low[axis], high[axis]))
            axis_mask = np.arange(len(low)) == axis
            nodes.append((left, low, np.where(axis_mask, cut, high)))
            nodes.append((right, np.where(axis_mask, cut, low), high))
        indices, low, high = zip(*nodes, strict=True)
        members = np.full((num_leaves, max(map(len, indices))), -1)
        for leaf, point_indices in enumerate(indices):
            members[leaf, : len(point_indices)] = point_indices
        return cls(
            np.array(axes, int), *map(np.array, (cuts, extents, low, high)), members
        )

    def __len__(self) -> int:
        return len(self.members)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return, for each point, the index of a leaf whose bounding box contains it."""
        nodes = np.zeros(len(points), int)
        rows = np.arange(len(points))
        for _ in range(len(self).bit_length() - 1):
            nodes = 2 * nodes + 1 + (points[rows, self.axes[nodes]] >= self.cuts[nodes])
        return nodes - len(self.cuts)

    def nearest_leaves(
        self, points: np.ndarray, squared_radii: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each point's `k` nearest leaves within its squared search radius.

        Returns point indices in ascending order, their leaves from nearest to farthest, and the
        squared distances to the leaves' bounding boxes. Ties go to the lower leaf index. A node's
        distance equals that of its nearest leaf, so at most `k` nodes per level are expanded.
        """
        rows = np.flatnonzero(squared_radii >= 0)
        nodes = np.zeros(len(rows), int)
        distances = np.zeros(len(rows))
        for level in range(1, len(self).bit_length()):
            coords = points[rows, self.axes[nodes]]
            cuts = self.cuts[nodes]
            box_offsets = coords - coords.clip(*self.extents[nodes].T)
            is_far_child = np.column_stack([coords >= cuts, coords < cuts])
            child_distances = (
                distances[:, None]
                + is_far_child * ((coords - cuts) ** 2 - box_offsets**2)[:, None]
            )
            parents, sides = np.nonzero(child_distances <= squared_radii[rows, None])
            rows = rows[parents]
            nodes = 2 * nodes[parents] + 1 + sides
            distances = child_distances[parents, sides]
            if 2**level > k:
                top_k = np.sort(select_by_row_rank(rows, distances, slice(0, k)))
                rows = rows[top_k]
                nodes = nodes[top_k]
                distances = distances[top_k]
        order = np.lexsort((distances, rows))
        return rows[order], nodes[order] - len(self.cuts), distances[order]
