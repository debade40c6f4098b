"""Test SimHash against a reference implementation, and the VP-tree search against brute force."""

import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    documents,
    collect_linked_pairs,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import assert_same_rows
from tests.support.graphs import reference_connected_components
from wardwatch.llm import jobs
from wardwatch.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    near_duplicates,
)
from wardwatch.llm.vantage import build_tree, find_neighbor_tiles, traverse_tree


def reference_simhash(text: str | None) -> int:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def generate_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate random fingerprints, a dense cluster around one, and a long chain of neighbors."""
    rng = np.random.default_rng(3)
    uniform = rng.integers(0, 2**64, count, np.uint64)

    def random_masks(rows, bits):
        return np.bitwise_or.reduce(
            1 << rng.integers(0, 64, (rows, bits), np.uint64), axis=1
        )

    cluster = uniform[0] ^ random_masks(count // 2, 3)
    chain = np.bitwise_xor.accumulate(random_masks(count // 4, 2))
    return np.unique(
        np.concatenate([uniform, uniform ^ random_masks(count, 2), cluster, chain])
    )


def brute_force_pairs(points: np.ndarray, radius: int) -> list[list[int]]:
    return np.argwhere(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
    ).tolist()


@pytest.mark.parametrize("reach", [0, 1, 2, 5])
def test_tree_finds_each_pair_exactly_once(reach):
    points = generate_clustered_fingerprints(1000)
    tiles = find_neighbor_tiles(
        build_tree(points, 16), points, points, reach, at_home=True
    )
    assert collect_linked_pairs(tiles) == brute_force_pairs(points, reach)


def test_tree_prunes_most_pairs():
    points = np.random.default_rng(4).integers(0, 2**64, 20_000, np.uint64)
    visits = traverse_tree(build_tree(points, 32), points, 2, at_home=True)
    assert (
        sum(len(leaf) * len(rows) for leaf, rows, _ in visits)
        < 0.05 * len(points) ** 2 / 2
    )


def test_finds_edges_across_shard_boundaries(spark, as_if_huge_corpus):
    points = generate_clustered_fingerprints(800)
    vertices = points.view(np.int64).tolist()
    vertices_df = spark.createDataFrame(
        [(n, 1) for n in vertices], "vertex bigint, copies bigint"
    )
    edges = find_fingerprint_edges(vertices_df, 2).collect()

    pairs = [(vertices[a], vertices[b]) for a, b in brute_force_pairs(points, 2)]
    degrees = sum((Counter({edge.vertex: edge.partners}) for edge in edges), Counter())
    assert degrees == Counter(vertex for pair in pairs for vertex in pair)
    assert reference_connected_components(
        vertices, [edge[:2] for edge in edges]
    ) == reference_connected_components(vertices, pairs)


def test_clusters_match_brute_force(spark, any_size, tmp_path):
    texts = [generate_text(n, 300) for n in range(20)] + [
        generate_text(0, 300).upper(),
        generate_text(1, 300),
    ] * 15
    texts += [generate_text(n % 4, 300) + f" edit{n}" for n in range(60)]
    rows = list(enumerate(texts)) + edge_case_rows(long_words=20_000)
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    fingerprints = [reference_simhash(text) for _, text in rows]
    pairs = brute_force_pairs(np.array(fingerprints, np.uint64), 2)
    assert any(fingerprints[a] != fingerprints[b] for a, b in pairs)
    degrees = Counter(vertex for pair in pairs for vertex in pair)
    expected = [
        (
            rows[n][0],
            f"{fingerprints[n]:016x}",
            min(ids - {None}, default=None),
            degrees[n],
        )
        for component in reference_connected_components(range(len(rows)), pairs)
        for ids in [{rows[member][0] for member in component}]
        for n in component
    ]
    result_df = jobs.simhash_near_duplicates(spark, str(tmp_path)).drop("kept")
    assert_same_rows(result_df.collect(), expected)


def test_deduplication_keeps_one_row_per_cluster(spark, any_size):
    first, second, third = (generate_text(n, 80) for n in range(3))
    rows = [(5, first), (3, first), (None, first), (7, second), (7, second), (7, third)]
    rows += [
        (9, None),
        (8, ""),
        (4, "same id"),
        (4, "SAME ID"),
        (None, "no id"),
        (None, "no id"),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows)).selectExpr(
        "doc_id", "lower(text)"
    )
    expected = [
        (3, first),
        (7, second),
        (7, third),
        (8, ""),
        (4, "same id"),
        (None, "no id"),
    ]
    assert_same_rows(deduped_df.collect(), expected)


def test_empty_input(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()
