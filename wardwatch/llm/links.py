"""Build duplicate clusters from similarity links between distinct items.

Exact duplicates are collapsed into one item before the search. Each task loads one shard into
memory (the build side) and streams probe rows, flagged by ``visitor``, against it. It emits one row
per linked item rather than per pair: the item (``vertex``), its neighbor row count (``partners``),
and the representative of its connected component within that task (``leader``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.operators.components import with_component
from wardwatch.operators.joins import lookup_join
from wardwatch.operators.parallel import repartition_without_coalescing
from wardwatch.sources.scratch import leaves_only_its_result, materialize

LINK_SCHEMA = "vertex bigint, leader bigint, partners bigint"


class AdjacencyTile(NamedTuple):
    """Adjacency matrix tile: ``linked[i, j]`` is true if shard row ``held[i]`` links to ``probes[j]``."""

    held: np.ndarray
    probes: np.ndarray
    linked: np.ndarray


class Shard(Protocol):
    """A searchable in-memory shard of items. Each link appears in at most one tile."""

    def own_tiles(self) -> Iterable[AdjacencyTile]: ...

    def tiles_with(self, probes: pa.RecordBatch) -> Iterable[AdjacencyTile]: ...


def search_shards(
    sharded_items: DataFrame, shard_factory: Callable[[pa.RecordBatch], Shard]
) -> DataFrame:
    """Search each shard for links and return rows matching :data:`LINK_SCHEMA`.

    ``sharded_items`` must have ``shard``, ``visitor``, ``vertex`` and ``copies`` columns. Only the
    build-side rows (``visitor`` is false) need to fit in memory, one shard at a time.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_slices in groupby(_iter_shard_slices(batches), key=itemgetter(0)):
            for is_probe, slices in groupby(shard_slices, key=itemgetter(1)):
                if not is_probe:
                    build_batch = pa.concat_batches([batch for *_, batch in slices])
                    shard, accumulator = shard_factory(build_batch), LinkAccumulator(
                        build_batch
                    )
                    yield accumulator.add(build_batch, shard.own_tiles())
                else:
                    yield from (
                        accumulator.add(batch, shard.tiles_with(batch))
                        for *_, batch in slices
                    )
            yield accumulator.of_held()

    sorted_items = repartition_without_coalescing(
        sharded_items, "shard"
    ).sortWithinPartitions("shard", "visitor", "vertex")
    return sorted_items.mapInArrow(search_partition, LINK_SCHEMA)


def _iter_shard_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Split sorted batches into slices that each have a single (``shard``, ``visitor``) key."""
    for batch in batches:
        keys = 2 * batch["shard"].to_numpy() + batch["visitor"].to_numpy(
            zero_copy_only=False
        )
        for key, offset, count in zip(
            *np.unique(keys, return_index=True, return_counts=True)
        ):
            yield *divmod(key, 2), batch.slice(offset, count)


class LinkAccumulator:
    """Tracks neighbor counts and connected components (union-find) for build-side items."""

    def __init__(self, build_batch: pa.RecordBatch):
        self._vertices = build_batch["vertex"].to_numpy()
        self._copies = build_batch["copies"].to_numpy()
        self._parent = np.arange(len(build_batch))
        self._partners = np.zeros(len(build_batch), np.int64)

    def add(
        self, probes: pa.RecordBatch, tiles: Iterable[AdjacencyTile]
    ) -> pa.RecordBatch:
        """Accumulate a probe batch's tiles and return an output row for each linked probe."""
        copies = probes["copies"].to_numpy()
        neighbor_counts, anchors = np.zeros((2, len(probes)), np.int64)
        for build_idx, probe_idx, linked in (
            _trim_tile(tile) for tile in tiles if tile.linked.any()
        ):
            # A probe's first neighbor is its anchor, which represents it in all union operations.
            anchors[probe_idx] = np.where(
                neighbor_counts[probe_idx],
                anchors[probe_idx],
                build_idx[linked.argmax(axis=0)],
            )
            neighbor_counts[probe_idx] += np.einsum(
                "ij,i->j", linked, self._copies[build_idx]
            )
            self._partners[build_idx] += np.einsum("ij,j->i", linked, copies[probe_idx])
            _merge_linked_components(
                self._parent, build_idx, anchors[probe_idx], linked
            )
        return self._rows(probes["vertex"].to_numpy(), anchors, neighbor_counts)

    def of_held(self) -> pa.RecordBatch:
        """Return an output row for each linked build-side item."""
        return self._rows(self._vertices, self._parent, self._partners)

    def _rows(
        self, items: np.ndarray, anchors: np.ndarray, neighbor_counts: np.ndarray
    ) -> pa.RecordBatch:
        linked_idx = np.flatnonzero(neighbor_counts)
        representatives = self._vertices[_find_roots(self._parent, anchors[linked_idx])]
        columns = [items[linked_idx], representatives, neighbor_counts[linked_idx]]
        return pa.record_batch(columns, names=["vertex", "leader", "partners"])


def _trim_tile(tile: AdjacencyTile) -> AdjacencyTile:
    row_mask = tile.linked.any(axis=1)
    col_mask = tile.linked.any(axis=0)
    return AdjacencyTile(
        tile.held[row_mask],
        tile.probes[col_mask],
        tile.linked[row_mask].compress(col_mask, axis=1),
    )


def _merge_linked_components(
    parent: np.ndarray, left: np.ndarray, right: np.ndarray, linked: np.ndarray
) -> None:
    """Merge along one unmerged link per node per pass, to avoid listing all pairs in dense clusters."""
    while (
        unmerged := linked
        & (_find_roots(parent, left)[:, None] != _find_roots(parent, right))
    ).any():
        row_mask = unmerged.any(axis=1)
        col_mask = unmerged.any(axis=0)
        _union_components(
            parent, left[row_mask], right[unmerged.argmax(axis=1)[row_mask]]
        )
        _union_components(
            parent, left[unmerged.argmax(axis=0)[col_mask]], right[col_mask]
        )


def _union_components(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parent, left)
        right = _find_roots(parent, right)
        unmerged = left != right
        left, right = (
            np.minimum(left, right)[unmerged],
            np.maximum(left, right)[unmerged],
        )
        np.minimum.at(parent, right, left)


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parent[nodes]
    while ((ancestors := parent[roots]) != roots).any():
        parent[nodes] = roots = ancestors
    return roots


@leaves_only_its_result
def duplicate_classes(items: DataFrame, links: DataFrame) -> DataFrame:
    """Return the items that have exact duplicates or links, adding ``n_links`` and ``component_id``.

    ``items`` must have ``vertex``, ``copies`` and ``first_id`` (the minimum id among the copies).
    ``n_links`` is the number of other rows directly linked to each copy, and ``component_id`` is
    the minimum id in its connected component.
    """
    links = materialize(links)
    link_counts = links.groupBy("vertex").agg(F.sum("partners").alias("n_links"))
    duplicates = (
        items.join(link_counts, "vertex", "left")
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1)
        .filter(F.col("n_links") > 0)
    )
    edges = links.select(F.col("vertex").alias("a"), F.col("leader").alias("b"))
    labeled = materialize(with_component(duplicates, edges))
    component_ids = labeled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(labeled, materialize(component_ids), ["component"]).drop(
        "component"
    )
