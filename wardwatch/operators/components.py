"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.operators.joins import lookup_join
from wardwatch.settings import EDGES_PER_TASK
from wardwatch.sources.scratch import materialize


def with_component(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column with the id of each ``vertex``'s component representative.

    ``edges`` holds undirected edges in columns ``a`` and ``b``. Each iteration splits the edges
    into partitions of bounded size and contracts every vertex into the lowest-hash vertex it is
    connected to in any partition. This shrinks the graph by at least a constant factor, so even
    long chains converge in a few iterations. Convergence is faster when adjacent vertices have
    similar ids, as grid cells do.
    """
    mappings: list[DataFrame] = []
    edges = materialize(_distinct_edges(edges))
    while num_partitions := math.ceil(
        edges.count() / EDGES_PER_TASK.of(edges.sparkSession)
    ):
        representatives = materialize(
            _choose_representatives(
                edges.repartitionByRange(num_partitions, "a", "b"), seed=len(mappings)
            )
        )
        mappings.append(representatives)
        if num_partitions == 1:
            break
        edges = materialize(
            _distinct_edges(
                _replace_with_representatives(
                    _replace_with_representatives(edges, "a", representatives),
                    "b",
                    representatives,
                )
            )
        )

    if not mappings:
        return vertices.withColumn("component", F.col("vertex"))
    # Compose the mappings in reverse, so each join is only as large as that iteration's mapping.
    final_mapping = mappings.pop()
    for mapping in reversed(mappings):
        final_mapping = materialize(
            _replace_with_representatives(mapping, "leader", final_mapping)
        )
    labeled = vertices.join(final_mapping, "vertex", "left")
    return labeled.withColumn("component", F.coalesce("leader", "vertex")).drop(
        "leader"
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _replace_with_representatives(
    df: DataFrame, vertex_col: str, representatives: DataFrame
) -> DataFrame:
    """Replace each vertex in ``vertex_col`` with its representative, if it has one."""
    lookup = representatives.select(
        F.col("vertex").alias(vertex_col), F.col("leader").alias("_leader")
    )
    joined = lookup_join(df, lookup, [vertex_col], "left")
    return joined.withColumn(vertex_col, F.coalesce("_leader", vertex_col)).drop(
        "_leader"
    )


def _choose_representatives(partitioned_edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``vertex`` to a ``leader``: its lowest-hash connected vertex in any partition."""

    # Nested functions are pickled by value, so executors don't need the package installed.
    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (batches := list(batches)):
            return
        edges = pd.concat(batches)
        hashes = pd.concat(
            [edges.set_index(endpoint)[f"lot_{endpoint}"] for endpoint in "ab"]
        )
        hashes = hashes[~hashes.index.duplicated()].sort_values()
        a, b = (hashes.index.get_indexer(edges[endpoint]) for endpoint in "ab")
        root = np.arange(len(hashes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pd.DataFrame(
            {
                "vertex": hashes.index,
                "leader": hashes.index[root],
                "lot": hashes.to_numpy()[root],
            }
        )

    id_type = partitioned_edges.schema["a"].dataType.simpleString()
    return (
        partitioned_edges.withColumns(
            {f"lot_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
        )
        .mapInPandas(
            contract_partition, f"vertex {id_type}, leader {id_type}, lot bigint"
        )
        .groupBy("vertex")
        .agg(F.min_by("leader", "lot").alias("leader"))
    )
