"""Shingle sets, tensored MinHash keys and exact Jaccard similarity edges, computed locally within a task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from storepulse.llm.arrays import RaggedArray, run_offsets, splitmix64_mix
from storepulse.llm.words import hash_shingles, hash_whitespace_tokens

_COLUMNS_PER_MATMUL = 4096


@dataclass(frozen=True)
class TensoredBanding:
    """Tensored LSH with two collections of ``halves`` half keys, each built from ``rows`` minhashes.

    Every left-right pair forms a hash table key. The defaults produce 400 tables with six-minhash keys from 120
    minhashes, where independent bands would need 2,400. See Christiani, "Fast Locality-Sensitive Hashing Frameworks
    for Approximate Near Neighbor Search" (2019).
    """

    halves: int = 20
    rows: int = 3

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two sets share a table key: 0.99996 at similarity 0.75 with the defaults."""
        return (1 - (1 - similarity**self.rows) ** self.halves) ** 2

    def half_keys(self, sets: RaggedArray) -> RaggedArray:
        """Compute the half keys of each set. Keys are even for the left collection and odd for the right."""
        hashes = sets.values.astype(np.uint32)
        starts = sets.offsets[:-1][sets.lengths > 0]
        slots = np.arange(2 * self.halves, dtype=np.uint64)
        multipliers = (
            splitmix64_mix(np.arange(1, len(slots) * self.rows + 1)).astype(np.uint32)
            | 1
        )
        minhashes = np.array(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        keys = splitmix64_mix(slots + 1)
        for row in np.split(minhashes, self.rows):
            keys = splitmix64_mix(keys + row.T)
        keys = (keys << 1) | (slots & 1)
        return RaggedArray.from_lengths(
            keys.ravel().view(np.int64), (sets.lengths > 0) * len(slots)
        )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text in ascending order."""
    shingles = hash_shingles(hash_whitespace_tokens(texts), shingle_size)
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first = np.zeros(len(shingles.values), bool)
    is_first[run_offsets(shingles.values, shingles.owners)[:-1]] = True
    return shingles.where(is_first)


def find_similarity_edges(
    nodes: np.ndarray, sets: RaggedArray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each node to the smallest node in its connected component, excluding self-loops.

    Two nodes are adjacent if their Jaccard similarity is at least ``threshold_pct`` percent.
    """
    intersections = _intersection_sizes(sets)
    adjacency = 100 * intersections >= threshold_pct * (
        sets.lengths[:, None] + sets.lengths - intersections
    )
    np.fill_diagonal(adjacency, True)
    labels = nodes
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, nodes.max()).min(axis=1)
    ):
        labels = new_labels
    is_non_root = labels != nodes
    return nodes[is_non_root], labels[is_non_root]


def contract_to_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the given edges with edges from each node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_non_root = nodes[roots] != nodes
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes as the incidence matrix times its transpose. Valid off the diagonal only."""
    order = np.argsort(sets.values)
    inverted_index = RaggedArray(sets.owners[order], run_offsets(sets.values[order]))
    shared_shingles = np.flatnonzero(inverted_index.lengths > 1)
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(shared_shingles), _COLUMNS_PER_MATMUL):
        columns = inverted_index.take(
            shared_shingles[start : start + _COLUMNS_PER_MATMUL]
        )
        incidence = np.zeros((len(sets), len(columns)), np.float32)
        incidence[columns.values, columns.owners] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
