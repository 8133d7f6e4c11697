"""Batched BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

A node's children are keyed by their Hamming distance to it. A tree is stored as two arrays: its nodes in level order,
and a bitmask per node in which bit ``d - 1`` is set if it has a child at distance ``d``. A node's children are
contiguous in level order, so they can be located by popcount.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from mailgauge.llm.arrays import lengths_to_offsets, is_run_start, concat_ranges

# Entry d is the bitmask of all edges with distance <= d.
_DISTANCE_MASKS = np.array([(1 << distance) - 1 for distance in range(65)], np.uint64)
_VISIT_BATCH_SIZE = 1 << 16


class BKForest(NamedTuple):
    nodes: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray  # offsets of the trees; each tree's first node is its root


def build_forest(fingerprints: np.ndarray, offsets: np.ndarray) -> BKForest:
    """Build one tree per segment of distinct fingerprints. The first fingerprint to reach an edge becomes the child."""
    tree_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    levels = [offsets[:-1]]
    edges = np.zeros(len(fingerprints), np.uint64)
    pending = np.flatnonzero(~is_run_start(tree_ids))
    parents = tree_ids[pending]
    while len(pending):
        distances = np.bitwise_count(
            fingerprints[pending] ^ fingerprints[levels[-1][parents]]
        )
        order = np.lexsort([distances, parents])
        pending = pending[order]
        parents = parents[order]
        distances = distances[order]
        is_child = is_run_start(parents, distances)
        np.bitwise_or.at(
            edges,
            levels[-1][parents[is_child]],
            _DISTANCE_MASKS[distances[is_child] - 1] + np.uint64(1),
        )
        levels.append(pending[is_child])
        pending = pending[~is_child]
        parents = (np.cumsum(is_child) - 1)[~is_child]
    order = np.concatenate(levels)
    order = order[np.argsort(tree_ids[order], kind="stable")]
    return BKForest(fingerprints[order], edges[order], offsets)


def search(
    forest: BKForest, queries: np.ndarray, tree_ids: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query and node indices that match within ``radius``. ``tree_ids`` gives each query's tree.

    By the triangle inequality, only the edges within the radius of a query's distance to a node can lead to a match.
    """
    child_offsets = lengths_to_offsets(np.bitwise_count(forest.edges))[:-1]
    first_child = child_offsets + np.repeat(
        np.arange(1, len(forest.bounds)), np.diff(forest.bounds)
    )
    stack = [(np.arange(len(queries)), forest.bounds[tree_ids])]
    while stack:
        query_ids, nodes = stack.pop()
        if len(query_ids) > _VISIT_BATCH_SIZE:
            stack.append((query_ids[_VISIT_BATCH_SIZE:], nodes[_VISIT_BATCH_SIZE:]))
            query_ids = query_ids[:_VISIT_BATCH_SIZE]
            nodes = nodes[:_VISIT_BATCH_SIZE]
        distances = np.bitwise_count(queries[query_ids] ^ forest.nodes[nodes]).astype(
            np.int64
        )
        yield query_ids[distances <= radius], nodes[distances <= radius]

        edges = forest.edges[nodes]
        n_skipped = np.bitwise_count(
            edges & _DISTANCE_MASKS[np.maximum(distances - radius - 1, 0)]
        ).astype(np.int64)
        n_to_visit = (
            np.bitwise_count(
                edges & _DISTANCE_MASKS[np.minimum(distances + radius, 64)]
            )
            - n_skipped
        )
        if n_to_visit.any():
            stack.append(
                (
                    np.repeat(query_ids, n_to_visit),
                    concat_ranges(first_child[nodes] + n_skipped, n_to_visit),
                )
            )
