"""An inverted multi-index (Babenko and Lempitsky, 2012) for maximum inner product search.

The two halves of a vector are quantised separately, and the centroid pair identifies its cell. A
query sorts each half's centroids by distance (the negated inner product), then uses a heap to
enumerate pairs lazily in order of total distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 15


@dataclass(frozen=True)
class MultiIndex:
    """Centroids for the ``left`` and ``right`` subvectors. Cell ids are in row-major order."""

    left: np.ndarray
    right: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> MultiIndex:
        return cls(
            *(
                _fit_kmeans(subvectors, num_centroids)
                for subvectors in _split_subvectors(sample)
            )
        )

    @property
    def cell_count(self) -> int:
        return len(self.left) * len(self.right)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        left, right = _split_subvectors(vectors)
        return _find_nearest_centroids(left, self.left) * len(
            self.right
        ) + _find_nearest_centroids(right, self.right)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first. A pair is pushed once its predecessor has been popped."""
        left, right = _split_subvectors(query)
        row_distances, rows = _sort_distances(-(self.left @ left))
        column_distances, columns = _sort_distances(-(self.right @ right))
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                distance = row_distances[row] + column_distances[column + 1]
                heapq.heappush(heap, (distance, row, column + 1))
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )

    def probe(
        self, query: np.ndarray, cell_sizes: list[int], num_candidates: int
    ) -> list[int]:
        """Collect the nearest non-empty cells until they cover ``num_candidates`` entries."""
        cells = []
        for cell in self.traverse(query):
            if cell_sizes[cell]:
                cells.append(cell)
                if (num_candidates := num_candidates - cell_sizes[cell]) <= 0:
                    break
        return cells


class TopKCandidates:
    """Track the running top ``k`` entries for each query, ranked by exact inner product."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._norms = np.linalg.norm(queries, axis=1)
        self._floors = np.full(len(queries), -np.inf)
        self._found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._unsorted = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Rerank entries for the queries at ``query_indices``, in tiles of bounded size."""
        queries_per_tile = max(1, (1 << 17) // max(len(ids), 1))
        for start in range(0, len(query_indices), queries_per_tile):
            self._offer_tile(
                query_indices[start : start + queries_per_tile], ids, vectors
            )

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, entry ids and scores. Ties are broken by the smaller entry id."""
        self._trim()
        query, ids, scores = self._found[0]
        return self._query_ids[query], ids, scores

    def _offer_tile(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        # Matrix product rounding varies by position, which would break ties arbitrarily. Use it
        # only to shortlist candidates within a tolerance, then rescore in a fixed summation order.
        approx_scores = self._queries[query_indices] @ vectors.T
        thresholds = self._floors[query_indices]
        if len(ids) > self._k:
            thresholds = np.maximum(
                thresholds, np.partition(approx_scores, -self._k - 1)[:, -self._k - 1]
            )
        tolerance = (
            1e-12 * self._norms[query_indices] * np.linalg.norm(vectors, axis=1).max()
        )
        row, entry = np.nonzero(approx_scores >= (thresholds - tolerance)[:, None])
        not_self_match = self._query_ids[query_indices[row]] != ids[entry]
        query = query_indices[row[not_self_match]]
        entry = entry[not_self_match]
        self._found.append(
            (query, ids[entry], (self._queries[query] * vectors[entry]).sum(axis=1))
        )
        self._unsorted += len(query)
        if self._unsorted > self._k * len(self._queries):
            self._trim()

    def _trim(self) -> None:
        query, ids, scores = map(np.concatenate, zip(*self._found))
        order = np.lexsort((ids, -scores, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        top_k = order[rank < self._k]
        kth = order[rank == self._k - 1]
        self._floors[query[kth]] = scores[kth]
        self._found, self._unsorted = [(query[top_k], ids[top_k], scores[top_k])], 0


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _sort_distances(distances: np.ndarray) -> tuple[list[float], list[int]]:
    order = np.argsort(distances, kind="stable")
    return distances[order].tolist(), order.tolist()


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised from distinct points to avoid duplicate centroids."""
    if not points.shape[1]:
        return np.zeros((1, 0))
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[
        :num_centroids
    ]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T]
        )
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
