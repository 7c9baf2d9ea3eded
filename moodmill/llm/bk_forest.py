"""Array-backed Burkhard-Keller trees (BK-trees) for Hamming distance search on 64-bit values."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from moodmill.llm.texts import concatenated_ranges

BITS = 64
_NUM_DISTANCES = BITS + 1
# Limits the (query, node) pairs held in memory, even if each query visits every node of its tree.
_MAX_VISITS = 1 << 20


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKForest(NamedTuple):
    """A forest with one BK-tree per key. Each node has at most one child per distance.

    Nodes are indexed in level order, starting with the roots sorted by key. ``edges`` stores
    ``parent * 65 + distance`` for each non-root node. It is sorted, so a node's children within
    a distance range have contiguous indices.
    """

    keys: np.ndarray
    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> BKForest:
        """Bulk-load the forest. When values map to the same edge, the first becomes the child."""
        pending = np.arange(len(values))
        _, inserted, parents = np.unique(keys, return_index=True, return_inverse=True)
        levels = [inserted]
        edges = [np.empty(0, np.int64)]
        level_start = 0
        while len(inserted) < len(pending):
            pending = np.delete(pending, inserted)
            parents = np.delete(parents, inserted)
            distances = hamming_distance(values[pending], values[levels[-1][parents]])
            edge_ids = (level_start + parents) * _NUM_DISTANCES + distances
            new_edges, inserted, parents = np.unique(
                edge_ids, return_index=True, return_inverse=True
            )
            level_start += len(levels[-1])
            levels.append(pending[inserted])
            edges.append(new_edges)
        order = np.concatenate(levels)
        return cls(keys[order], values[order], np.concatenate(edges))

    def search(
        self, keys: np.ndarray, values: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, node indices) of matches within ``radius`` in each query's tree."""
        num_roots = len(self.values) - len(self.edges)
        query_roots = np.searchsorted(self.keys[:num_roots], keys).clip(
            max=num_roots - 1
        )
        valid_queries = np.flatnonzero(self.keys[query_roots] == keys)
        batch_size = max(1, _MAX_VISITS // np.unique_counts(self.keys).counts.max())
        for offset in range(0, len(valid_queries), batch_size):
            queries = valid_queries[offset : offset + batch_size]
            nodes = query_roots[queries]
            while len(queries):
                distances = hamming_distance(values[queries], self.values[nodes])
                yield queries[distances <= radius], nodes[distances <= radius]
                # By the triangle inequality, only edges in this range can lead to a match.
                min_edge = nodes * _NUM_DISTANCES + (distances - radius).clip(min=0)
                max_edge = nodes * _NUM_DISTANCES + (distances + radius).clip(max=BITS)
                edge_starts = np.searchsorted(self.edges, min_edge)
                edge_counts = (
                    np.searchsorted(self.edges, max_edge, side="right") - edge_starts
                )
                queries = np.repeat(queries, edge_counts)
                nodes = num_roots + concatenated_ranges(edge_starts, edge_counts)
