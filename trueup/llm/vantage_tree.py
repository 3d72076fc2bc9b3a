"""Vantage-point tree for batched maximum inner product search over one shard of vectors.

The inner product is not a metric, so vectors are scaled into the unit ball and lifted onto the
unit sphere with an extra coordinate, which is 0 for queries. On the sphere, a smaller distance
corresponds to a larger inner product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from trueup.llm.texts import expand_counts, counts_to_offsets

_LEAF_SIZE = 64
_MAX_SCORED_VALUES = 2**20

# Tolerances keep rounding error from breaking ties. Distances need a looser one because they are
# derived from rounded cosines by a square root.
_COSINE_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class VantageTree:
    """An array-backed vantage-point tree.

    Each node is a slice of ``points``: its vantage point, inner subtree, then outer subtree.

    Attributes:
        points: The deduplicated vectors, unscaled.
        radii: The split distance between the two subtrees of each vantage point.
        copies: The number of rows that share each point.
        ids: The ids of those rows, grouped by point and ascending within each group.
    """

    points: np.ndarray
    radii: np.ndarray
    copies: np.ndarray
    ids: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> VantageTree:
        points, row_to_point = np.unique(vectors, axis=0, return_inverse=True)
        lifted = _lift_to_unit_sphere(points)
        order = np.arange(len(points))
        radii = np.zeros(len(points))
        stack = [(0, len(points))]
        while stack:
            low, high = stack.pop()
            if high - low > _LEAF_SIZE:
                # Pick the point farthest from the parent vantage point: boundary points split best.
                order[[low, high - 1]] = order[[high - 1, low]]
                descendants = order[low + 1 : high]
                distances = _cosine_to_euclidean(
                    lifted[descendants] @ lifted[order[low]]
                )
                by_distance = np.argsort(distances, kind="stable")
                middle = _split_index(low, high)
                radii[low] = distances[by_distance[middle - low - 1]]
                descendants[:] = descendants[by_distance]
                stack += [(low + 1, middle), (middle, high)]
        row_to_position = np.argsort(order)[row_to_point]
        by_position = np.lexsort((ids, row_to_position))
        return cls(points[order], radii, np.bincount(row_to_position), ids[by_position])

    def nearest(
        self, queries: np.ndarray, count: int, factor: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top ``count`` rows found per query as (query indices, ids, inner products)."""
        dim = self.points.shape[1]
        search = TreeSearch(
            self, _pad_or_truncate(_directions(queries), dim), count, factor
        )
        queries = _pad_or_truncate(queries, dim)
        id_offsets = counts_to_offsets(self.copies)
        hit_queries, hit_points = search.run()
        splits = np.searchsorted(
            hit_queries, hit_queries[:: _MAX_SCORED_VALUES // max(dim, count) + 1]
        )
        results = []
        for batch in np.split(np.arange(len(hit_queries)), np.unique(splits)[1:]):
            query_idx = hit_queries[batch]
            point_idx = hit_points[batch]
            # Sum sequentially so that identical vectors get identical scores in every shard.
            scores = np.cumsum(queries[query_idx] * self.points[point_idx], axis=1)[
                :, -1
            ]
            hit_idx, copy_idx = expand_counts(np.minimum(self.copies[point_idx], count))
            query_idx = query_idx[hit_idx]
            ids = self.ids[id_offsets[point_idx[hit_idx]] + copy_idx]
            scores = scores[hit_idx]
            ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
            top_k = np.lexsort((ids, -scores, query_idx))[ranks < count]
            results.append((query_idx[top_k], ids[top_k], scores[top_k]))
        return tuple(map(np.concatenate, zip(*results, strict=True)))


class TreeSearch:
    """A single batched tree traversal. Each node is visited only by queries that cannot prune it.

    Attributes:
        compared: The number of query-point pairs scanned so far.
    """

    def __init__(
        self, tree: VantageTree, directions: np.ndarray, count: int, factor: float
    ):
        self._points = _lift_to_unit_sphere(tree.points)[:, :-1]
        self._radii = tree.radii
        self._directions = directions
        self._factor = factor
        self._best = np.full((len(directions), count), -np.inf)
        self._home = np.zeros(len(directions), np.int64)
        self._hits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.compared = 0

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and point indices of the top-k hits, including ties, sorted by query."""
        all_queries = np.arange(len(self._directions), dtype=np.int32)
        self._descend(0, len(self._points), all_queries)
        self._visit(0, len(self._points), all_queries)
        queries, points, cosines = map(np.concatenate, zip(*self._hits, strict=True))
        top_k = np.flatnonzero(cosines >= self._best[queries, 0] - _COSINE_TOLERANCE)
        top_k = top_k[np.argsort(queries[top_k], kind="stable")]
        return queries[top_k], points[top_k]

    def _descend(self, low: int, high: int, queries: np.ndarray) -> None:
        """Scan each query's own leaf first, so the traversal starts with a tight pruning bound."""
        if high - low <= _LEAF_SIZE:
            self._home[queries] = low
            self._scan(low, high, queries)
        elif len(queries):
            is_inside = (
                _cosine_to_euclidean(self._directions[queries] @ self._points[low])
                < self._radii[low]
            )
            self._descend(low + 1, _split_index(low, high), queries[is_inside])
            self._descend(_split_index(low, high), high, queries[~is_inside])

    def _visit(self, low: int, high: int, queries: np.ndarray) -> None:
        if high - low <= _LEAF_SIZE:
            self._scan(low, high, queries[self._home[queries] != low])
        elif len(queries):
            distances = _cosine_to_euclidean(self._scan(low, low + 1, queries)[:, 0])
            radius = self._radii[low]
            self._visit(
                low + 1,
                _split_index(low, high),
                queries[distances <= self._reach(queries, radius)],
            )
            self._visit(
                _split_index(low, high),
                high,
                queries[radius <= self._reach(queries, distances)],
            )

    def _reach(self, queries: np.ndarray, distance: np.ndarray | float) -> np.ndarray:
        """Compute the pruning threshold from ``distance`` and each query's k-th best distance.

        The triangle inequality gives their sum. The approximation factor discounts the shorter of
        the two, so its effect is similar whether queries lie among the points or far from them all.
        """
        bound = _cosine_to_euclidean(self._best[queries, 0])
        return (
            np.maximum(distance, bound)
            + np.minimum(distance, bound) / self._factor
            + _DISTANCE_TOLERANCE
        )

    def _scan(self, low: int, high: int, queries: np.ndarray) -> np.ndarray:
        cosines = self._directions[queries] @ self._points[low:high].T
        self.compared += cosines.size
        partitioned = np.partition(
            np.hstack((self._best[queries], cosines)), high - low, axis=1
        )
        self._best[queries] = partitioned[:, high - low :]
        query_idx, point_idx = np.nonzero(
            cosines >= partitioned[:, high - low, None] - _COSINE_TOLERANCE
        )
        self._hits.append(
            (
                queries[query_idx],
                (low + point_idx).astype(np.int32),
                cosines[query_idx, point_idx],
            )
        )
        return cosines


def _split_index(low: int, high: int) -> int:
    return (low + 1 + high) // 2


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _lift_to_unit_sphere(points: np.ndarray) -> np.ndarray:
    points = points / np.abs(points).max()
    sq_norms = np.square(points).sum(axis=1)
    return np.column_stack(
        (points / np.sqrt(sq_norms.max()), np.sqrt(1 - sq_norms / sq_norms.max()))
    )


def _directions(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pad_or_truncate(vectors: np.ndarray, dim: int) -> np.ndarray:
    return np.pad(vectors[:, :dim], ((0, 0), (0, max(dim - vectors.shape[1], 0))))
