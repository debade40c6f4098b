"""Test per-shard link accumulation against the full edge list."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support.graphs import reference_connected_components
from wardwatch.llm.links import LinkAccumulator, AdjacencyTile


@pytest.mark.parametrize("density", [0, 0.004, 0.02, 0.5, 1])
def test_one_row_per_linked_vertex_preserves_degrees_and_components(density):
    rng = np.random.default_rng(5)
    copies = rng.integers(1, 9, 300)
    linked = rng.random((100, 200)) < density
    vertices = pa.record_batch({"vertex": np.arange(300), "copies": copies})

    accumulator, rows = LinkAccumulator(vertices[:100]), []
    for start in range(0, 200, 50):
        chunks = np.array_split(np.arange(100), 3)
        tiles = [
            AdjacencyTile(chunk, np.arange(50), linked[chunk, start : start + 50])
            for chunk in chunks
        ]
        rows += accumulator.add(vertices.slice(100 + start, 50), tiles).to_pylist()
    rows += accumulator.of_held().to_pylist()

    weighted_degrees = np.concatenate([linked @ copies[100:], copies[:100] @ linked])
    expected = [
        (vertex, degree) for vertex, degree in enumerate(weighted_degrees) if degree
    ]
    assert sorted((row["vertex"], row["partners"]) for row in rows) == expected
    pairs = (np.argwhere(linked) + [0, 100]).tolist()
    edges = [(row["vertex"], row["leader"]) for row in rows]
    assert reference_connected_components(
        range(300), edges
    ) == reference_connected_components(range(300), pairs)
