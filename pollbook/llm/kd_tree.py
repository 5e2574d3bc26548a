"""A balanced, array-backed kd-tree with vectorised batch queries."""

import numpy as np


class KdTree:
    """Splits ``points`` at the median of the highest-variance axis, recursively for ``depth`` levels.

    Node ``n`` has children 2n and 2n + 1.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self._depth, self.leaves = depth, 1 << depth
        self._axis, self._split = np.zeros(self.leaves, np.int64), np.zeros(self.leaves)
        self._low = np.full((2 * self.leaves, points.shape[1]), -np.inf)
        self._high = -self._low
        points_by_node = {1: points}
        for node in range(1, self.leaves):
            node_points = points_by_node.pop(node)
            if len(node_points):
                self._axis[node] = node_points.var(axis=0).argmax()
                self._split[node] = np.median(node_points[:, self._axis[node]])
            else:
                self._axis[node], self._split[node] = (
                    self._axis[node // 2],
                    self._split[node // 2],
                )
            axis = self._axis[node]
            children = slice(2 * node, 2 * node + 2)
            self._low[children], self._high[children] = (
                self._low[node],
                self._high[node],
            )
            self._high[2 * node, axis] = self._low[2 * node + 1, axis] = self._split[
                node
            ]
            is_above = node_points[:, axis] > self._split[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_above],
                node_points[is_above],
            )

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self._depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self._axis[nodes]] > self._split[nodes]
            )
        return nodes - self.leaves

    def near(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return point indices, leaf indices and squared distances for all leaves within each point's squared radius."""
        indices = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        sq_dists = np.zeros(len(points))
        for _ in range(self._depth):
            axis = self._axis[nodes]
            coords = points[indices, axis]
            split_offset = coords - self._split[nodes]
            # The distance to the far child differs from the distance to its parent only along the split axis.
            box_offset = coords - np.clip(
                coords, self._low[nodes, axis], self._high[nodes, axis]
            )
            far_sq_dists = sq_dists - np.square(box_offset) + np.square(split_offset)
            visit_far = far_sq_dists <= sq_radii[indices]
            nodes = 2 * nodes + (split_offset > 0)
            indices = np.append(indices, indices[visit_far])
            nodes = np.append(nodes, nodes[visit_far] ^ 1)
            sq_dists = np.append(sq_dists, far_sq_dists[visit_far])
        return indices, nodes - self.leaves, sq_dists
