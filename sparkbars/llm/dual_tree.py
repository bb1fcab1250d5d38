"""Exact top-k inner product search between two sets of sparse, non-negative vectors (Ram and Gray, KDD 2012).

Both sets are indexed in trees whose nodes store the element-wise maximum of their descendants. The inner product of
two nodes is an upper bound for every pair beneath them. If that bound is below the minimum kth-best score among the
node's queries, none of those pairs can enter the top k and all of them are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from sparkbars.llm.batches import lengths_to_offsets, expand_ranges

QUERY_FAN_OUT = 4
DOCUMENT_FAN_OUT = 8

# Query indices, document indices and their scores.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR format. Vector `i` has the coordinates and values in `bounds[i]:bounds[i + 1]`."""

    bounds: np.ndarray
    coordinates: np.ndarray
    values: np.ndarray

    @property
    def size(self) -> int:
        return len(self.bounds) - 1

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(self.size), np.diff(self.bounds))

    def take(self, indices: np.ndarray) -> SparseVectors:
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        entries = expand_ranges(self.bounds[indices], lengths)
        return SparseVectors(
            lengths_to_offsets(lengths), self.coordinates[entries], self.values[entries]
        )

    def where(self, mask: np.ndarray) -> SparseVectors:
        """Return the same vectors with only the entries selected by `mask`."""
        return SparseVectors(
            lengths_to_offsets(mask)[self.bounds],
            self.coordinates[mask],
            self.values[mask],
        )

    def alike_together(self) -> np.ndarray:
        """Return the indices of the non-empty vectors, sorted by most frequent coordinate and then by entry count.

        Adjacent vectors in this order tend to have the same language and length, which keeps the upper bounds tight.
        """
        lengths = np.diff(self.bounds)
        non_empty = np.flatnonzero(lengths)
        frequency_keys = (
            np.bincount(self.coordinates)[self.coordinates] << 32 | self.coordinates
        )
        return non_empty[
            np.lexsort(
                (
                    lengths[non_empty],
                    np.maximum.reduceat(frequency_keys, self.bounds[non_empty]),
                )
            )
        ]

    def maxima(self, fan_out: int) -> SparseVectors:
        """Build the parent tree level: the element-wise maximum of each group of `fan_out` consecutive vectors."""
        keys = self.owners // fan_out << 32 | self.coordinates
        order = np.argsort(keys)
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        keys = keys[order[group_starts]]
        offsets = np.searchsorted(keys >> 32, np.arange(-(-self.size // fan_out) + 1))
        return SparseVectors(
            offsets,
            keys & 0xFFFFFFFF,
            np.maximum.reduceat(self.values[order], group_starts),
        )


class MaximaTree:
    """A tree of element-wise maxima. `levels[0]` holds the non-empty vectors in `numbers` order; the last is the root."""

    def __init__(self, vectors: SparseVectors, fan_out: int) -> None:
        self.fan_out = fan_out
        self.numbers = vectors.alike_together()
        self.levels = [vectors.take(self.numbers)]
        while len(self.levels) == 1 or self.levels[-1].size > 1:
            self.levels.append(self.levels[-1].maxima(fan_out))

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        child_indices = np.add.outer(
            nodes * self.fan_out, np.arange(self.fan_out)
        ).ravel()
        return child_indices[child_indices < self.levels[level - 1].size]


class DualTreeSearch:
    """Searches document batches in sequence, pruning each with the kth-best scores from earlier batches.

    `min_scores` holds each query's minimum accepted score, at least 1. `scored_pairs` counts the pairs not pruned.
    """

    def __init__(
        self, queries: SparseVectors, dimensions: int, k: int, min_scores: np.ndarray
    ) -> None:
        self._queries = MaximaTree(queries, QUERY_FAN_OUT)
        self._best = np.repeat(min_scores[self._queries.numbers, None], k, axis=1)
        self._dense = np.zeros((dimensions, DOCUMENT_FAN_OUT), np.int64)
        self._update_weakest()
        self.scored_pairs = 0

    def search(self, documents: SparseVectors) -> Hits:
        """Return the pairs that score at least their query's kth-best score so far, including this batch."""
        tree = MaximaTree(documents, DOCUMENT_FAN_OUT)
        root = np.zeros(1, np.int64)
        candidates = [(root[:0],) * 3]
        if len(tree.numbers) and len(self._queries.numbers):
            candidates += self._descend(
                len(self._queries.levels) - 1, root, tree, len(tree.levels) - 1, root
            )
        queries, leaves, scores = map(np.concatenate, zip(*candidates))
        in_top_k = scores >= self._weakest[0][queries]
        return (
            self._queries.numbers[queries[in_top_k]],
            tree.numbers[leaves[in_top_k]],
            scores[in_top_k],
        )

    def _descend(
        self,
        query_level: int,
        queries: np.ndarray,
        tree: MaximaTree,
        level: int,
        node: np.ndarray,
    ) -> Iterator[Hits]:
        """Recursively expand a document node and its unpruned query nodes. The query tree reaches its leaves first."""
        children = tree.children(level, node)
        level = level - 1
        while query_level > max(level - 1, 0):
            queries = self._queries.children(query_level, queries)
            query_level = query_level - 1
        upper_bounds = self._products(
            self._queries.levels[query_level].take(queries),
            tree.levels[level].take(children),
        )
        if level == 0:
            yield self._offer(queries, children, upper_bounds)
            return
        for child in np.argsort(-upper_bounds.max(axis=0)):
            is_candidate = upper_bounds[:, child] >= self._weakest[query_level][queries]
            if is_candidate.any():
                yield from self._descend(
                    query_level,
                    queries[is_candidate],
                    tree,
                    level,
                    children[child : child + 1],
                )

    def _products(self, queries: SparseVectors, documents: SparseVectors) -> np.ndarray:
        dense_indices = documents.coordinates, documents.owners
        self._dense[dense_indices] = documents.values
        terms = self._dense.take(queries.coordinates, axis=0) * queries.values[:, None]
        self._dense[dense_indices] = 0
        return np.add.reduceat(terms, queries.bounds[:-1])[:, : documents.size]

    def _offer(
        self, queries: np.ndarray, leaves: np.ndarray, scores: np.ndarray
    ) -> Hits:
        self.scored_pairs += scores.size
        improved = np.flatnonzero(scores.max(axis=1) > self._weakest[0][queries])
        if len(improved):
            merged = np.sort(
                np.hstack([self._best[queries[improved]], scores[improved]])
            )
            self._best[queries[improved]] = merged[:, len(leaves) :]
            self._update_weakest()
        rows, columns = np.nonzero(scores >= self._weakest[0][queries, None])
        return queries[rows], leaves[columns], scores[rows, columns]

    def _update_weakest(self) -> None:
        self._weakest = [self._best[:, 0]]
        for level in self._queries.levels[:-1]:
            self._weakest.append(
                np.minimum.reduceat(
                    self._weakest[-1], np.arange(0, level.size, QUERY_FAN_OUT)
                )
            )
