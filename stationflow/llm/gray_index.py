"""A hierarchical index of 64-bit fingerprints in Gray code order for Hamming distance search.

Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Neighbours in Gray order share many bits. Each node stores the bits common to all
fingerprints in its subtree, excluding those covered by its parent. A search therefore counts each
differing bit once as it descends, and prunes a subtree as soon as the distance exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_FAN_OUT = 4
_EXPANSION_BATCH_SIZE = 1 << 15


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit fingerprint in the reflected binary Gray code."""
    rank = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A single tree over the ``fingerprints`` of many buckets, sorted by bucket, then Gray rank."""

    def __init__(self, buckets: np.ndarray, fingerprints: np.ndarray):
        order = np.lexsort((gray_rank(fingerprints), buckets))
        self.fingerprints = fingerprints[order]
        self._bucket_start = np.searchsorted(buckets[order], buckets[order])

        ones, zeros = self.fingerprints, ~self.fingerprints
        self._patterns = [ones]
        self._masks = [ones | zeros]
        while len(ones) > 1:
            num_children = len(ones)
            group_starts = np.arange(0, num_children, _FAN_OUT)
            ones, zeros = (
                np.bitwise_and.reduceat(bits, group_starts) for bits in (ones, zeros)
            )
            self._masks[-1] &= ~np.repeat(ones | zeros, _FAN_OUT)[:num_children]
            self._patterns.append(ones)
            self._masks.append(ones | zeros)

    def near_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of index pairs whose fingerprints are within ``max_distance``.

        Each pair holds an entry and an earlier entry in the same bucket.
        """
        indices = np.arange(len(self.fingerprints))
        root = np.zeros_like(indices)
        initial_distance = np.zeros(len(indices), np.uint8)
        stack = [(len(self._masks) - 1, indices, root, initial_distance)]
        while stack:
            level, query, node, distance = stack.pop()
            width = _FAN_OUT**level
            in_range = (node * width < query) & (
                (node + 1) * width > self._bucket_start[query]
            )
            query = query[in_range]
            node = node[in_range]
            distance = distance[in_range]
            diff_bits = self.fingerprints[query] ^ self._patterns[level][node]
            distance = distance + np.bitwise_count(diff_bits & self._masks[level][node])
            matches = np.flatnonzero(distance <= max_distance)
            if level == 0:
                yield query[matches], node[matches]
                continue
            for start in range(0, len(matches), _EXPANSION_BATCH_SIZE):
                parents = np.repeat(
                    matches[start : start + _EXPANSION_BATCH_SIZE], _FAN_OUT
                )
                child = node[parents] * _FAN_OUT + np.arange(len(parents)) % _FAN_OUT
                stack.append((level - 1, query[parents], child, distance[parents]))

    def spanning_links(self, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Return at most one edge per entry, preserving the near pairs' connected components."""
        indices = np.arange(len(self.fingerprints))
        parent = indices.copy()
        for left, right in self.near_pairs(max_distance):
            while len(left):
                left = _find_roots(parent, left)
                right = _find_roots(parent, right)
                roots_differ = left != right
                left = left[roots_differ]
                right = right[roots_differ]
                np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        roots = _find_roots(parent, indices)
        is_non_root = roots != indices
        return self.fingerprints[is_non_root], self.fingerprints[roots[is_non_root]]


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Find each node's root in a union-find forest, using path halving."""
    while not np.array_equal(grandparents := parent[parent[nodes]], nodes):
        parent[nodes] = grandparents
        nodes = grandparents
    return nodes
