"""Vantage-point trees (Yianilos, SODA 1993) over distinct 64-bit fingerprints.

Each fingerprint has one primary leaf. The neighbor search also checks other leaves that the
triangle inequality cannot prune. When a split separates two fingerprints, only the outer one
searches across the boundary, so each pair is found exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wardwatch.llm.links import AdjacencyTile

# Number of query fingerprints compared against a leaf per batch.
_PROBES_PER_STEP = 4096


@dataclass(frozen=True)
class SplitNode:
    """Internal node whose ``inner`` child holds the fingerprints within ``radius`` of ``vantage``.

    Leaves are arrays of row indices.
    """

    vantage: np.uint64
    radius: int
    inner: SplitNode | np.ndarray
    outer: SplitNode | np.ndarray


def build_tree(points: np.ndarray, leaf_size: int) -> SplitNode | np.ndarray:
    def build_subtree(indices: np.ndarray) -> SplitNode | np.ndarray:
        if len(indices) <= leaf_size:
            return indices
        vantage = points[indices[len(indices) // 2]]
        distances = np.bitwise_count(points[indices] ^ vantage)
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.argmin(np.abs(2 * cumulative_counts - len(indices))))
        is_inner = distances <= radius
        return SplitNode(
            vantage,
            radius,
            build_subtree(indices[is_inner]),
            build_subtree(indices[~is_inner]),
        )

    return build_subtree(np.arange(len(points)))


def traverse_tree(
    tree: SplitNode | np.ndarray, queries: np.ndarray, max_distance: int, at_home: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each visited leaf, the indices of the queries that reach it, and a primary-leaf mask.

    ``at_home`` is true if the queries belong to this tree, and false for replicas from another.
    """
    stack = [(tree, np.arange(len(queries)), np.full(len(queries), at_home))]
    while stack:
        node, indices, is_primary = stack.pop()
        if not len(indices):
            continue
        if not isinstance(node, SplitNode):
            yield node, indices, is_primary
            continue
        boundary_offset = (
            np.bitwise_count(queries[indices] ^ node.vantage).astype(np.int16)
            - node.radius
        )
        search_inner = boundary_offset <= max_distance
        search_outer = boundary_offset > np.where(is_primary, 0, -max_distance)
        stack.append(
            (
                node.inner,
                indices[search_inner],
                (is_primary & (boundary_offset <= 0))[search_inner],
            )
        )
        stack.append((node.outer, indices[search_outer], is_primary[search_outer]))


def find_neighbor_tiles(
    tree: SplitNode | np.ndarray,
    points: np.ndarray,
    queries: np.ndarray,
    max_distance: int,
    at_home: bool,
) -> Iterator[AdjacencyTile]:
    """Yield adjacency tiles linking ``points`` and ``queries`` at most ``max_distance`` bits apart.

    If ``at_home`` is true, this is a self-join of ``points`` and each pair is emitted once.
    """
    for leaf, indices, is_primary in traverse_tree(
        tree, queries, max_distance, at_home
    ):
        for start in range(0, len(indices), _PROBES_PER_STEP):
            batch = slice(start, start + _PROBES_PER_STEP)
            is_neighbor = (
                np.bitwise_count(points[leaf, None] ^ queries[indices[batch]])
                <= max_distance
            )
            if is_neighbor.any():
                yield AdjacencyTile(
                    leaf,
                    indices[batch],
                    is_neighbor
                    & (~is_primary[batch] | (leaf[:, None] < indices[batch])),
                )
