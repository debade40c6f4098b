"""Test connected components against an in-memory reference implementation."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support.graphs import reference_connected_components
from tests.support.session import configured
from wardwatch.operators.components import with_component
from wardwatch.settings import EDGES_PER_TASK


@pytest.mark.parametrize("edges_per_task", [25, 1000])
def test_labels_long_path_star_loops_and_isolated_vertices(spark, edges_per_task):
    rng = random.Random(3)
    path_vertices = rng.sample(range(400), 400)
    edges = list(zip(path_vertices, path_vertices[1:]))
    edges += [(400, leaf) for leaf in range(401, 450)]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    edges += [(460, 460), (461, 462), (462, 461)]

    with configured(spark, {EDGES_PER_TASK.key: edges_per_task}):
        labeled_df = with_component(
            spark.range(700).toDF("vertex"),
            spark.createDataFrame(edges, "a bigint, b bigint"),
        )
    components = labeled_df.groupBy("component").agg(F.collect_list("vertex")).collect()

    assert {
        frozenset(members) for _, members in components
    } == reference_connected_components(range(700), edges)
    assert sum(len(members) for _, members in components) == 700
    assert all(component_id in members for component_id, members in components)
