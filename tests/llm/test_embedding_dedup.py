"""Test the grid order join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from tests.llm.corpus import collect_linked_pairs, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.graphs import reference_connected_components
from wardwatch.llm import grid_order
from wardwatch.llm.embedding_dedup import (
    find_candidate_block_pairs,
    embedding_duplicates,
    assign_blocks_to_shards,
)
from wardwatch.llm.grid_order import Interval, IntervalJoin

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_dedup(vectors: np.ndarray, min_cosine: float = 0.95) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    groups = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(linked).tolist()
    )
    return [
        (n, linked[n].sum(), min(group), n == min(group))
        for group in groups
        for n in group
    ]


def test_links_and_components_match_brute_force(spark, any_size):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(150, 8))
    neighbors = base[:40] * 3 + rng.normal(size=(40, 8))
    cluster = base[50] + 0.05 * rng.normal(size=(60, 8))
    angles = np.arange(12) * 0.25
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 6)])
    vectors = rng.permutation(
        np.vstack([base, neighbors, cluster, chain, [base[60]] * 100])
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    assert_same_rows(
        embedding_duplicates(df).collect(),
        [
            (n, int(n_links), min_id, kept)
            for n, n_links, min_id, kept in brute_force_dedup(vectors)
        ],
    )


def test_edge_case_vectors(spark):
    isolated = [None, None, [], [0.0, 0.0], [0.0, 0.0], [1.0, None], [1.0, None]]
    isolated += [[math.nan, 1.0], [math.nan, 1.0], [math.inf, 1.0], [1.0, 1.0, 0.0]]
    rows = list(enumerate(isolated)) + [(20, [1e-300, 1e-300]), (21, [1e300, 1e300])]
    rows += [
        (None, [2.0, 2.0]),
        (30, [1.0, -1.0]),
        (30, [1.0, -1.0]),
        (None, [-1.0, 0.0]),
    ]
    result = embedding_duplicates(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    expected = [(n, 0, n, True) for n in range(len(isolated))]
    expected += [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    expected += [(30, 1, 30, True), (30, 1, 30, True), (None, 0, None, False)]
    assert_same_rows(result.collect(), expected)


def test_cosine_threshold_boundary(spark):
    def unit_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    rows = [
        (0, [1.0, 0.0]),
        (1, unit_vector(0.95 + 1e-12)),
        (2, [0.95 - 1e-12, -unit_vector(0.95 - 1e-12)[1]]),
    ]
    result = embedding_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert_same_rows(
        result.collect(), [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)]
    )


def test_empty_input(spark):
    result = embedding_duplicates(spark.createDataFrame([], SCHEMA))
    assert result.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert result.isEmpty()


def test_distant_blocks_are_never_paired(spark):
    bounding_boxes = spark.range(100).selectExpr(
        "id AS `interval`",
        "array(id * 0.25D) AS low",
        "array(id * 0.25D + 0.1D) AS high",
    )
    expected = [(a, b) for a in range(100) for b in (a, a + 1) if b < 100]
    assert_same_rows(
        find_candidate_block_pairs(bounding_boxes, 100, 1, 0.95).collect(), expected
    )


def test_each_block_pair_is_assigned_once_with_low_replication(spark):
    pairs = [(a, b) for a in range(200) for b in range(a, 200)]
    assigned = assign_blocks_to_shards(
        spark.createDataFrame(pairs, "a bigint, b bigint"), 200
    ).collect()
    build_blocks = {row.shard: row.block for row in assigned if not row.visitor}
    assert (
        sorted(
            (build_blocks[r.shard], r.block) for r in assigned if r.visitor or r.first
        )
        == pairs
    )
    assert len(assigned) < 1.1 * len(pairs)


@pytest.mark.parametrize("min_cosine", [0.95, 0.999])
def test_interval_join_prunes_most_pairs_without_missing_matches(
    monkeypatch, min_cosine
):
    vectors = np.random.default_rng(2).normal(size=(3000, 3))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = vectors[
        np.lexsort(np.floor(vectors / grid_order.epsilon(min_cosine)).T[::-1])
    ]
    pair_counts = []
    original_compare = IntervalJoin._compare
    monkeypatch.setattr(grid_order, "LEAF_ROWS", 32)
    monkeypatch.setattr(
        IntervalJoin,
        "_compare",
        lambda join, a, b, *args: pair_counts.append(len(a) * len(b))
        or original_compare(join, a, b, *args),
    )
    actual = collect_linked_pairs(
        IntervalJoin(min_cosine).within(Interval(np.arange(3000), vectors, vectors))
    )
    assert actual == np.argwhere(np.triu(vectors @ vectors.T >= min_cosine, 1)).tolist()
    assert sum(pair_counts) < 0.15 * 3000**2 / 2
