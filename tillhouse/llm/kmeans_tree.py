"""A hierarchical k-means tree over unit vectors with best-bin-first search (Muja and Lowe, 2014)."""

import heapq
from collections.abc import Iterator

import numpy as np

_LLOYD_STEPS = 12


class KMeansTree:
    """A k-means tree rooted at node 0. Leaves are numbered depth first, so leaves with close ids are close in space."""

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ):
        self.leaves = 0
        self._children: dict[int, tuple[np.ndarray, list[int]]] = {}
        self._leaf_of: dict[int, int] = {}
        rng = np.random.default_rng(seed)
        stack, n_nodes = [(0, sample)], 1
        while stack:
            node, points = stack.pop()
            centroids = _k_means(
                points, min(branching, -(-len(points) // leaf_size)), rng
            )
            if len(centroids) < 2:
                self._leaf_of[node] = self.leaves
                self.leaves += 1
                continue
            children, nearest = list(
                range(n_nodes, n_nodes + len(centroids))
            ), _nearest_centroid(points, centroids)
            n_nodes += len(children)
            self._children[node] = centroids, children
            stack += [(child, points[nearest == i]) for i, child in enumerate(children)]

    def assign(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf id, found by descending to the nearest centroid at every level."""
        leaf_ids = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if node in self._leaf_of:
                leaf_ids[indices] = self._leaf_of[node]
            elif len(indices):
                centroids, children = self._children[node]
                nearest = _nearest_centroid(points[indices], centroids)
                stack += [
                    (child, indices[nearest == i]) for i, child in enumerate(children)
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order, prioritizing unexplored branches by distance to the query."""
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            while node not in self._leaf_of:
                centroids, children = self._children[node]
                (_, node), *siblings = sorted(
                    zip((-centroids @ query).tolist(), children)
                )
                for branch in siblings:
                    heapq.heappush(heap, branch)
            yield self._leaf_of[node]


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T, axis=1)


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Return the unit centroids of up to k non-empty clusters, or fewer than two if all points are nearly identical."""
    if k < 2 or np.allclose(points, points[0]):
        return points[:0]
    centroids = np.unique(points[rng.choice(len(points), k, replace=False)], axis=0)
    if len(centroids) < 2:
        centroids = np.stack([centroids[0], points[np.argmin(points @ centroids[0])]])
    for _ in range(_LLOYD_STEPS):
        sums = np.eye(len(centroids))[_nearest_centroid(points, centroids)].T @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids[np.unique(_nearest_centroid(points, centroids))]
