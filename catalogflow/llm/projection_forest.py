"""Random-projection forest used by the nearest-neighbour index for maximum inner product search."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Number of levels below the fitted trees that get a random direction. This is enough for any table size.
LOWER_LEVELS = 40


@dataclass(frozen=True)
class ProjectionForest:
    """Complete binary trees in which node n (1-based) routes a point to child 2n or 2n + 1 by a hyperplane split.

    Indexed vectors are augmented with a coordinate that equalizes their norms, while queries are padded with 0. The
    largest inner product then corresponds to the smallest distance (Bachrach et al., 2014). Leaf ids are unique across
    trees. `directions` holds one normal per tree for each extra level that `leaf_splits` may add.
    """

    normals: np.ndarray
    thresholds: np.ndarray
    directions: np.ndarray
    max_norm: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_norm: float, n_trees: int, depth: int, seed: int
    ) -> "ProjectionForest":
        """Fit the forest, splitting each node at the median projection onto the line between two random members."""
        rng = np.random.default_rng(seed)
        points = _augment_vectors(sample, max_norm)
        # Small noise keeps the normal non-zero when the two points are equal or the node is empty.
        normals = rng.normal(
            scale=1e-9, size=(n_trees, 1 << depth, points.shape[1])
        ).astype(np.float32)
        thresholds = np.zeros((n_trees, 1 << depth))
        for tree in range(n_trees):
            points_by_node = {1: points}
            for node in range(1, 1 << depth):
                members = points_by_node.pop(node)
                normal = normals[tree, node]
                if len(members) > 1:
                    normal += np.subtract(*rng.choice(members, 2, replace=False))
                normal /= np.linalg.norm(normal)
                projections = members @ normal
                thresholds[tree, node] = np.median(projections) if len(members) else 0
                above_threshold = projections > thresholds[tree, node]
                points_by_node[2 * node], points_by_node[2 * node + 1] = (
                    members[~above_threshold],
                    members[above_threshold],
                )
        directions = rng.normal(size=(n_trees, LOWER_LEVELS, points.shape[1]))
        return cls(
            normals,
            thresholds,
            directions / np.linalg.norm(directions, axis=2, keepdims=True),
            max_norm,
        )

    @property
    def dimensions(self) -> int:
        """Dimensionality of the input vectors."""
        return self.normals.shape[2] - 1

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        points, (n_trees, n_leaves) = (
            _augment_vectors(vectors, self.max_norm),
            self.thresholds.shape,
        )
        leaf_ids = np.empty((len(points), n_trees), np.int64)
        for tree in range(n_trees):
            nodes = np.ones(len(points), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                projections = np.einsum("ij,ij->i", points, self.normals[tree, nodes])
                nodes = 2 * nodes + (projections > self.thresholds[tree, nodes])
            leaf_ids[:, tree] = (tree - 1) * n_leaves + nodes
        return leaf_ids

    def heights(self, vectors: np.ndarray, n_levels: int) -> np.ndarray:
        """Project indexed vectors onto the first `n_levels` lower-level directions of each tree."""
        return np.inner(
            _augment_vectors(vectors, self.max_norm), self.directions[:, :n_levels]
        ).astype(np.float32)

    def query_heights(self, query: np.ndarray, n_levels: int) -> np.ndarray:
        """Project a query onto the first `n_levels` lower-level directions of each tree."""
        return (self.directions[:, :n_levels] @ _augment_query(query)).astype(
            np.float32
        )

    def visit(self, query: np.ndarray) -> Iterator[tuple[int, float]]:
        """Yield (leaf id, cost) pairs across all trees in best-first order.

        A single priority queue holds the unexplored branches of all trees, ordered by the sum of squared distances
        from the query to the hyperplanes that must be crossed to reach them.
        """
        point, (n_trees, n_leaves) = _augment_query(query), self.thresholds.shape
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_leaves:
                margin = float(
                    self.normals[tree, node] @ point - self.thresholds[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * n_leaves + node, cost


def _augment_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        (scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0)))
    )


def _augment_query(query: np.ndarray) -> np.ndarray:
    return np.append(query / (np.linalg.norm(query) or 1), 0)
