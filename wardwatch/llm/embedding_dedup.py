"""Find near-duplicate embeddings with an epsilon grid order join (Böhm et al., SIGMOD 2001).

Distinct vectors are sorted by grid cell on the leading principal axes and split into equal-sized
blocks. Intervals of blocks are joined recursively, pruning pairs whose bounding boxes are too far
apart to contain a match. Each task keeps one build block in memory, streams its candidate probe
blocks, and continues the recursion locally. The result is exact; pruning effectiveness depends on
how much variance the leading axes explain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.grid_order import (
    PrincipalAxes,
    Interval,
    IntervalJoin,
    epsilon,
    normalize_vectors,
)
from wardwatch.llm.links import AdjacencyTile, duplicate_classes, search_shards
from wardwatch.operators.joins import lookup_join
from wardwatch.operators.parallel import repartition_without_coalescing
from wardwatch.operators.running import with_position
from wardwatch.settings import Setting
from wardwatch.sources.scratch import leaves_only_its_result, materialize

# Maximum number of vector components per block. Each task keeps one block in memory.
VALUES_PER_BLOCK = Setting("spark.wardwatch.llm.valuesPerBlock", 8 * 1024**2)
# Maximum probe blocks per shard. Beyond this, the build block is replicated across shards.
MAX_PROBE_BLOCKS = 16
# Fit the principal axes on at most this many leading dimensions to bound the covariance matrix.
# Cosine similarity always uses all dimensions.
MAX_COVARIANCE_DIM = 512
# Number of subintervals that an interval of blocks is split into at each recursion level.
INTERVAL_FANOUT = 32

_DIGEST_COLUMNS = ["digest_high", "digest_low"]


@leaves_only_its_result
def embedding_duplicates(
    vectors: DataFrame, min_cosine: float = 0.95, grid_axes: int = 24
) -> DataFrame:
    """Link all (``vec_id``, ``embedding``) rows with cosine similarity of at least ``min_cosine``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked
    directly), ``component_id`` (the smallest id in the connected component) and ``kept`` (whether
    the row has that id).

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked.
    Vectors of different lengths are not linked to each other; exact duplicate rows are. A null id
    is never chosen as a component's id and is never kept. Other columns are ignored, and empty
    input produces empty output.
    """
    input_df = vectors.select(
        "vec_id", _valid_vector_or_null(F.col("embedding")).alias("vector")
    )
    distinct_df = materialize(
        input_df.filter(F.col("vector").isNotNull())
        .groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumns(_digest_columns())
    )
    num_vectors, max_dim = distinct_df.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    axes = _compute_principal_axes(
        distinct_df, min(max_dim or 1, MAX_COVARIANCE_DIM), grid_axes
    )
    rows_per_block = _choose_rows_per_block(vectors, num_vectors, max_dim or 1)
    num_blocks = math.ceil(num_vectors / rows_per_block)
    ordered_df = _with_grid_order(distinct_df, axes, epsilon(min_cosine))
    ordered_df = ordered_df.withColumn("block", F.expr(f"vertex div {rows_per_block}"))

    boxes_df = materialize(
        _compute_bounding_boxes(
            ordered_df, "block", "place", "place", axes.basis.shape[1]
        )
    )
    pairs_df = find_candidate_block_pairs(
        boxes_df, num_blocks, axes.basis.shape[1], min_cosine
    )
    vertices_df = ordered_df.select("block", "vertex", "copies", "vector")
    sharded_df = lookup_join(
        vertices_df,
        materialize(assign_blocks_to_shards(pairs_df, num_blocks)),
        ["block"],
    )
    links = search_shards(
        sharded_df.drop("block"),
        lambda build_batch: _EmbeddingShard(build_batch, axes, min_cosine),
    )
    components_df = duplicate_classes(
        ordered_df.select("vertex", "copies", "first_id", *_DIGEST_COLUMNS), links
    )

    digests_df = input_df.withColumns(_digest_columns()).drop("vector")
    joined_df = lookup_join(
        digests_df,
        components_df.drop("vertex", "copies", "first_id"),
        _DIGEST_COLUMNS,
        "left",
    )
    component_id = F.coalesce("component_id", "vec_id")
    return joined_df.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def _valid_vector_or_null(vector: Column) -> Column:
    all_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return F.when(all_finite & F.exists(vector, lambda value: value != 0), vector)


def _digest_columns() -> dict[str, Column]:
    """Return two 64-bit hashes of ``vector`` that form a 128-bit join key."""
    return {name: F.xxhash64(F.lit(name), "vector") for name in _DIGEST_COLUMNS}


def _compute_principal_axes(
    vectors: DataFrame, dim: int, num_axes: int
) -> PrincipalAxes:
    matrix_size = dim + 1

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((matrix_size, matrix_size))
        for batch in batches:
            for _, unit_vectors in normalize_vectors(batch["vector"]):
                augmented = np.hstack(
                    [np.ones((len(unit_vectors), 1)), unit_vectors[:, :dim]]
                )
                moments[: augmented.shape[1], : augmented.shape[1]] += (
                    augmented.T @ augmented
                )
        nonzero_indices = np.flatnonzero(moments)
        yield pa.record_batch(
            {"cell": nonzero_indices, "moment": moments.ravel()[nonzero_indices]}
        )

    partial_df = vectors.select("vector").mapInArrow(
        compute_partition_moments, "cell bigint, moment double"
    )
    totals = partial_df.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    moments = np.zeros(matrix_size * matrix_size)
    moments[totals["cell"].to_numpy()] = totals["moment"].to_numpy()
    return PrincipalAxes.from_moments(
        moments.reshape(matrix_size, matrix_size), num_axes
    )


def _choose_rows_per_block(vectors: DataFrame, num_vectors: int, dim: int) -> int:
    """Choose the largest allowed block size that still yields enough block pairs for all cores."""
    max_rows_for_parallelism = math.ceil(
        num_vectors / math.isqrt(2 * _target_shard_count(vectors))
    )
    return max(
        min(VALUES_PER_BLOCK.of(vectors.sparkSession) // dim, max_rows_for_parallelism),
        1,
    )


def _target_shard_count(df: DataFrame) -> int:
    return 2 * df.sparkSession.sparkContext.defaultParallelism


def _with_grid_order(
    vectors: DataFrame, axes: PrincipalAxes, cell_width: float
) -> DataFrame:
    """Add each vector's projection onto the axes (``place``) and grid order index (``vertex``)."""

    @F.arrow_udf("array<double>")
    def project_vectors(column: pa.Array) -> pa.Array:
        projections = np.empty((len(column), axes.basis.shape[1]))
        for row_indices, unit_vectors in normalize_vectors(column):
            projections[row_indices] = axes.project(unit_vectors)
        offsets = np.arange(
            0, projections.size + 1, projections.shape[1], dtype=np.int32
        )
        return pa.ListArray.from_arrays(offsets, projections.ravel())

    cell = F.transform(
        "place", lambda coordinate: F.floor(coordinate / cell_width).cast("int")
    )
    projected_df = vectors.withColumn("place", project_vectors("vector")).withColumn(
        "cell", cell
    )
    return with_position(projected_df, ["cell", *_DIGEST_COLUMNS], "vertex")


def _compute_bounding_boxes(
    df: DataFrame, interval_expr: str, low_col: str, high_col: str, num_axes: int
) -> DataFrame:
    """Compute the ``low`` and ``high`` corners of the bounding box for each ``interval``."""
    return df.groupBy(F.expr(interval_expr).alias("interval")).agg(
        F.array(*(F.min(F.col(low_col)[axis]) for axis in range(num_axes))).alias(
            "low"
        ),
        F.array(*(F.max(F.col(high_col)[axis]) for axis in range(num_axes))).alias(
            "high"
        ),
    )


def find_candidate_block_pairs(
    boxes_df: DataFrame, num_blocks: int, num_axes: int, min_cosine: float
) -> DataFrame:
    """Search top-down for block pairs ``a`` <= ``b`` whose bounding boxes are within epsilon."""

    def explode_subintervals(interval_col: str) -> Column:
        start = F.col(interval_col) * INTERVAL_FANOUT
        return F.explode(F.sequence(start, start + INTERVAL_FANOUT - 1)).alias(
            interval_col
        )

    def sum_squared_gaps(low_col: str, high_col: str) -> Column:
        gaps = F.zip_with(
            low_col, high_col, lambda low, high: F.greatest(low - high, F.lit(0.0))
        )
        return F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap)

    distance = F.sqrt(
        sum_squared_gaps("a_low", "b_high") + sum_squared_gaps("b_low", "a_high")
    )
    interval_sizes = [1]
    while interval_sizes[-1] * INTERVAL_FANOUT < num_blocks:
        interval_sizes.append(interval_sizes[-1] * INTERVAL_FANOUT)
    pairs_df = boxes_df.sparkSession.range(1).selectExpr("id AS a", "id AS b")
    for interval_size in reversed(interval_sizes):
        intervals_df = _compute_bounding_boxes(
            boxes_df, f"`interval` div {interval_size}", "low", "high", num_axes
        )
        pairs_df = materialize(
            repartition_without_coalescing(
                pairs_df.select(explode_subintervals("a"), "b"), "a", "b"
            )
            .select("a", explode_subintervals("b"))
            .filter(F.col("a") <= F.col("b"))
            .join(intervals_df.toDF("a", "a_low", "a_high"), "a")
            .join(intervals_df.toDF("b", "b_low", "b_high"), "b")
            .filter(distance <= epsilon(min_cosine))
            .select("a", "b")
        )
    return pairs_df


def assign_blocks_to_shards(pairs_df: DataFrame, num_blocks: int) -> DataFrame:
    """Map each ``block`` to every ``shard`` that needs it as a build or probe (``visitor``) block.

    Each block pair is compared in exactly one shard. A block is self-joined in its ``first`` shard.
    """
    probes_per_shard = min(
        max(pairs_df.count() // _target_shard_count(pairs_df), 1), MAX_PROBE_BLOCKS
    )
    replica_index = F.expr(f"(b - a) div {probes_per_shard}")
    shard_cols = [
        (F.col("a") * num_blocks + replica_index).alias("shard"),
        (replica_index == 0).alias("first"),
    ]
    exploded_df = pairs_df.withColumn("block", F.explode(F.array("a", "b")))
    return exploded_df.select(
        "block", *shard_cols, (F.col("block") != F.col("a")).alias("visitor")
    ).distinct()


class _EmbeddingShard:
    """A task's in-memory build block, stored as one interval per vector length."""

    def __init__(
        self, build_batch: pa.RecordBatch, axes: PrincipalAxes, min_cosine: float
    ):
        self.axes = axes
        self.join = IntervalJoin(min_cosine)
        self.first = build_batch["first"][0].as_py()
        self.intervals = dict(self._by_length(build_batch))

    def own_tiles(self) -> Iterator[AdjacencyTile]:
        if self.first:
            for interval in self.intervals.values():
                yield from self.join.within(interval)

    def tiles_with(self, probe_batch: pa.RecordBatch) -> Iterator[AdjacencyTile]:
        for length, interval in self._by_length(probe_batch):
            if length in self.intervals:
                yield from self.join.between(self.intervals[length], interval)

    def _by_length(self, batch: pa.RecordBatch) -> Iterator[tuple[int, Interval]]:
        for row_indices, unit_vectors in normalize_vectors(batch["vector"]):
            yield unit_vectors.shape[1], Interval(
                row_indices, unit_vectors, self.axes.project(unit_vectors)
            )
