"""Standby site selection for response units, using k-means on past accident locations."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardwatch.sources.scratch import materialize, scratch_scope

SEED_CELL_FEET = 500.0
TOLERANCE_FEET = 250.0
MAX_ITERATIONS = 500

Site = tuple[float, float]


def response_unit_sites(accidents: DataFrame, k: int = 12) -> DataFrame:
    """Return ``k`` sites in local planar coordinates (feet) and their assigned accident counts.

    Most k-means iterations run on a grid, whose size scales with the city's area rather than the
    number of accidents. The result is then checked against every accident and refined if needed.
    Fewer than ``k`` sites are returned only if there are fewer than ``k`` distinct points.
    """
    x, y = F.col("geo_x"), F.col("geo_y")
    is_valid = (F.abs(x) < math.inf) & (F.abs(y) < math.inf) & ((x != 0) | (y != 0))
    points = accidents.filter(is_valid).select(x.alias("x"), y.alias("y"))
    with scratch_scope(accidents.sparkSession):
        sites = _refine_sites(points, _init_sites_from_grid(points, k), k)
    return (
        _assign_nearest_site(points, sites)
        .groupBy("site_no", "site_x", "site_y")
        .agg(F.count("*").alias("accidents"))
    )


def _init_sites_from_grid(points: DataFrame, k: int) -> list[Site]:
    cells = materialize(
        points.groupBy(*(F.rint(F.col(axis) / SEED_CELL_FEET) for axis in "xy"))
        .agg(
            F.array(F.avg("x"), F.avg("y")).alias("center"),
            F.count("*").alias("weight"),
        )
        .select("center", "weight")
    )
    if min(k, cells.count()) < 2:
        return [(0.0, 0.0)]
    kmeans = KMeans(
        k=k, weightCol="weight", maxIter=100, tol=TOLERANCE_FEET / 2, seed=1
    )
    model = kmeans.fit(cells.withColumn("features", array_to_vector("center")))
    return sorted({tuple(center.tolist()) for center in model.clusterCenters()})


def _refine_sites(points: DataFrame, sites: list[Site], k: int) -> list[Site]:
    """Drop empty clusters, recenter sites too far from their centroid, and add sites up to ``k``."""
    for _ in range(MAX_ITERATIONS):
        assignments = _assign_nearest_site(points, sites)
        clusters = (
            assignments.groupBy("site_no", "site_x", "site_y")
            .agg(
                F.struct(F.avg("x"), F.avg("y")).alias("mean"),
                ((F.min("x") < F.max("x")) | (F.min("y") < F.max("y"))).alias(
                    "splittable"
                ),
            )
            .collect()
        )
        updated_sites = {_update_site(cluster) for cluster in clusters}
        if updated_sites == set(sites):
            splittable_ids = [
                cluster.site_no for cluster in clusters if cluster.splittable
            ]
            if len(sites) == k or not splittable_ids:
                return sites
            candidates = assignments.filter(F.col("site_no").isin(splittable_ids))
            farthest = candidates.orderBy(
                ["squared_distance", "x", "y"], ascending=False
            ).first()
            updated_sites.add((farthest.x, farthest.y))
        if not updated_sites:
            return sites
        sites = sorted(updated_sites)
    raise RuntimeError(f"The sites did not settle within {MAX_ITERATIONS} passes")


def _update_site(cluster: Row) -> Site:
    site = (cluster.site_x, cluster.site_y)
    centroid = tuple(cluster.mean)
    return site if math.dist(site, centroid) <= TOLERANCE_FEET else centroid


def _assign_nearest_site(points: DataFrame, sites: list[Site]) -> DataFrame:
    """Assign each point to its nearest site, breaking ties by the lowest site number."""
    distances = [
        f"(x - {x!r}D) * (x - {x!r}D) + (y - {y!r}D) * (y - {y!r}D)" for x, y in sites
    ]
    nearest = (
        points.withColumn("distances", F.expr(f"array({', '.join(distances)})"))
        .withColumn("squared_distance", F.array_min("distances"))
        .withColumn(
            "site_no", F.expr("int(array_position(distances, squared_distance))")
        )
    )
    xs, ys = (F.lit(list(values)) for values in zip(*sites))
    return nearest.withColumns(
        {
            "site_x": F.element_at(xs, F.col("site_no")),
            "site_y": F.element_at(ys, F.col("site_no")),
        }
    )
