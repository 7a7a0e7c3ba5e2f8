"""A forest of Burkhard-Keller trees (BK-trees) over 64-bit fingerprints, built and searched level by level."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from stockwright.llm.arrays import concat_ranges
from stockwright.operators.components import union_sets

_NO_PARENT = -1
_NUM_DISTANCES = 65
_MAX_FRONTIER_SIZE = 1 << 16


@dataclass(frozen=True)
class Forest:
    """One BK-tree per bucket. Each child of a node is at a distinct Hamming distance from that node."""

    fingerprints: np.ndarray
    buckets: np.ndarray
    parents: np.ndarray

    @classmethod
    def grow(cls, fingerprints: np.ndarray, buckets: np.ndarray) -> "Forest":
        """Bulk-insert fingerprints level by level. The first one to reach an unused edge becomes its child node."""
        _, roots, tree_ids = np.unique(buckets, return_index=True, return_inverse=True)
        parents = roots[tree_ids]
        parents[roots] = _NO_PARENT
        pending = np.flatnonzero(parents != _NO_PARENT)
        while len(pending):
            edges = _edge_keys(fingerprints, parents, pending)
            _, first_indices, group_ids = np.unique(
                edges, return_index=True, return_inverse=True
            )
            children = pending[first_indices][group_ids]
            pending, children = (
                pending[pending != children],
                children[pending != children],
            )
            parents[pending] = children
        return cls(fingerprints, buckets, parents)

    def search(
        self, queries: np.ndarray, buckets: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query indices, node indices) for matches within ``radius`` in the same bucket.

        At a node with Hamming distance d, only the edges from d - radius to d + radius can lead to a match.
        """
        # Sort the roots first, by bucket, followed by the other nodes, by incoming edge key.
        edges = np.where(
            self.parents == _NO_PARENT,
            -1,
            _edge_keys(self.fingerprints, self.parents, slice(None)),
        )
        order = np.lexsort([self.buckets, edges])
        edges, roots = edges[order], order[: np.count_nonzero(edges < 0)]
        query_roots = roots.take(
            np.searchsorted(self.buckets[roots], buckets), mode="clip"
        )
        query_ids = np.flatnonzero(self.buckets[query_roots] == buckets)
        stack = [(query_ids, query_roots[query_ids])]
        while stack:
            query_ids, nodes = stack.pop()
            if len(query_ids) > _MAX_FRONTIER_SIZE:
                stack.append(
                    (query_ids[_MAX_FRONTIER_SIZE:], nodes[_MAX_FRONTIER_SIZE:])
                )
                query_ids = query_ids[:_MAX_FRONTIER_SIZE]
                nodes = nodes[:_MAX_FRONTIER_SIZE]
            distances = hamming_distance(queries[query_ids], self.fingerprints[nodes])
            yield query_ids[distances <= radius], nodes[distances <= radius]
            low = np.searchsorted(
                edges, nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            )
            high = np.searchsorted(
                edges,
                nodes * _NUM_DISTANCES
                + np.minimum(distances + radius + 1, _NUM_DISTANCES),
            )
            if (low < high).any():
                stack.append(
                    (
                        np.repeat(query_ids, high - low),
                        order[concat_ranges(low, high - low)],
                    )
                )

    def spanning_links(
        self, queries: np.ndarray, buckets: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return at most one edge per fingerprint, preserving the connected components of the full match graph."""
        values, value_ids = np.unique(
            np.concatenate([queries, self.fingerprints]), return_inverse=True
        )
        roots = np.arange(len(values))
        for query_ids, nodes in self.search(queries, buckets, radius):
            roots = union_sets(
                roots, value_ids[query_ids], value_ids[len(queries) + nodes]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(values)))
        return values[non_roots], values[roots[non_roots]]


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _edge_keys(
    fingerprints: np.ndarray, parents: np.ndarray, nodes: np.ndarray | slice
) -> np.ndarray:
    return parents[nodes].astype(np.int64) * _NUM_DISTANCES + hamming_distance(
        fingerprints[nodes], fingerprints[parents[nodes]]
    )
