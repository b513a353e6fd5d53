"""Branch-and-bound maximum inner product search within one shard (Ram and Gray, 2012)."""

import numpy as np

# Sentinel that is lower than any score and can be negated without overflow.
NO_SCORE = -(2**63) + 1

_LEAF_ROWS = 128


class BallNode:
    """A tree node of integer vectors within `radius` of `centre`. Non-leaves have two children."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        points = vectors.astype(np.float64)
        self.centre = points.mean(axis=0)
        distances = np.linalg.norm(points - self.centre, axis=1)
        self.reach = np.linalg.norm(self.centre) + distances.max()
        # Pad the radius so that rounding error can never make an upper bound too low.
        self.radius = distances.max() + 1e-9 * self.reach
        if len(ids) <= _LEAF_ROWS:
            self.halves = ()
            self.vectors = vectors
            self.ids = ids
        else:
            left_pivot = points[distances.argmax()]
            right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
            child_indices = np.array_split(
                np.argsort(points @ (right_pivot - left_pivot)), 2
            )
            self.halves = tuple(
                BallNode(vectors[indices], ids[indices]) for indices in child_indices
            )


class TreeSearch:
    """Tracks the top `k` `ids` and `scores` for a batch of queries traversing a tree together.

    Each query has already reached its threshold `k` times elsewhere, so lower scores can be pruned.
    """

    def __init__(self, queries: np.ndarray, thresholds: np.ndarray, k: int):
        self._queries = queries
        self._points = queries.astype(np.float64)
        self._norms = np.linalg.norm(self._points, axis=1)
        self._floors = thresholds.copy()
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.pairs_scored = 0

    def visit(self, node: BallNode, query_indices: np.ndarray) -> None:
        """Search `node` for the given queries, pruning those whose bound is below their threshold."""
        query_indices = query_indices[
            self._bounds(node, query_indices) >= self._floors[query_indices]
        ]
        if not len(query_indices):
            return
        if not node.halves:
            self._score(node, query_indices)
            return
        # Three batched calls let each query visit the child with its higher upper bound first.
        left, right = node.halves
        left_first = self._bounds(left, query_indices) >= self._bounds(
            right, query_indices
        )
        self.visit(left, query_indices[left_first])
        self.visit(right, query_indices)
        self.visit(left, query_indices[~left_first])

    def _bounds(self, node: BallNode, query_indices: np.ndarray) -> np.ndarray:
        return (
            self._points[query_indices] @ node.centre
            + self._norms[query_indices] * node.radius
        )

    def _score(self, leaf: BallNode, query_indices: np.ndarray) -> None:
        is_exact_in_float64 = self._norms[query_indices].max() * leaf.reach < 2**52
        query_vectors = self._points if is_exact_in_float64 else self._queries
        scores = (
            query_vectors[query_indices] @ leaf.vectors.T.astype(query_vectors.dtype)
        ).astype(np.int64)
        self.pairs_scored += scores.size
        meets_threshold = scores.max(axis=1) >= self._floors[query_indices]
        query_indices = query_indices[meets_threshold]
        scores = np.hstack([self.scores[query_indices], scores[meets_threshold]])
        ids = np.hstack(
            [self.ids[query_indices], np.tile(leaf.ids, (len(query_indices), 1))]
        )
        top_k_indices = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[query_indices] = np.take_along_axis(ids, top_k_indices, axis=1)
        self.scores[query_indices] = np.take_along_axis(scores, top_k_indices, axis=1)
        self._floors[query_indices] = np.maximum(
            self._floors[query_indices], self.scores[query_indices, -1]
        )
