"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and vantage-point trees.

A top-level tree partitions the distinct fingerprints into shards and replicates those near a
boundary to neighboring shards, flagged as ``visitor``. Each shard builds its own subtree and
streams the replicas through it as queries. Every pair within the Hamming distance limit is found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardwatch.functions.names import unique_column_name
from wardwatch.llm.batches import materialize_in_small_batches
from wardwatch.llm.identity import (
    DOCUMENT_KEY,
    key_columns,
    text_hash,
    join_on_document_key,
)
from wardwatch.llm.links import AdjacencyTile, duplicate_classes, search_shards
from wardwatch.llm.vantage import (
    SplitNode,
    build_tree,
    find_neighbor_tiles,
    traverse_tree,
)
from wardwatch.operators.joins import lookup_join
from wardwatch.settings import Setting
from wardwatch.sources.scratch import leaves_only_its_result, materialize

SHINGLE_SEED = 42

# Approximate maximum number of distinct fingerprints per shard, excluding replicas.
FINGERPRINTS_PER_SHARD = Setting("spark.wardwatch.llm.fingerprintsPerShard", 1_000_000)
# Fingerprints sampled per shard to choose shard boundaries. Together with the shard count, this
# bounds the sample size. It affects shard balance but never the results.
SAMPLES_PER_SHARD = 32
MAX_SHARDS = 100_000
LEAF_SIZE = 512


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as a signed long, setting bits found in over half the shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. Text with too few words
    forms a single shingle. Null text or text without words has fingerprint 0.
    """

    def compute_fingerprint(data: bytes) -> int:
        words = data.lower().split()
        shifted = [words[shift:] for shift in range(min(shingle_words, len(words)))]
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]

    @F.arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(value.as_py() or b"") for value in texts], pa.int64()
        )

    return fingerprint_udf(text.cast("binary"))


@leaves_only_its_result
def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster documents by linking fingerprints that differ in at most ``max_distance`` bits.

    Returns, for every row, ``doc_id``, ``text_hash``, ``fingerprint``, ``n_links`` (the number of
    other rows linked directly), ``component_id`` (the smallest id in the connected component) and
    ``kept`` (whether the row is that canonical document).

    Texts without words, including nulls, link to each other, as do duplicate rows. Null ids are
    ignored when choosing a component id. Other columns are ignored. Empty input produces an empty
    result.
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("vertex")
    doc_fingerprints = materialize_in_small_batches(
        docs.select(*key_columns(), fingerprint)
    )
    # Sort null ids last so that the canonical document has an id whenever possible.
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), *DOCUMENT_KEY)
    vertices = materialize(
        doc_fingerprints.groupBy("vertex").agg(
            F.count("*").alias("copies"), F.min(sort_key).alias("first_id")
        )
    )
    components = duplicate_classes(
        vertices, find_fingerprint_edges(vertices, max_distance)
    ).select(
        "vertex",
        "n_links",
        F.col("component_id.doc_id").alias("first_id"),
        F.col("component_id.text_hash").alias("first_hash"),
    )
    is_singleton = F.col("n_links").isNull()
    is_canonical = F.expr("doc_id <=> first_id AND text_hash = first_hash")
    return lookup_join(doc_fingerprints, components, ["vertex"], "left").select(
        *DOCUMENT_KEY,
        F.col("vertex").alias("fingerprint"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("first_id", "doc_id").alias("component_id"),
        (is_singleton | is_canonical).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicates` component, preserving all input columns.

    The row with the smallest id is kept, with ties broken by text hash.
    """
    decisions = _get_dedup_decisions(docs, shingle_words, max_distance)
    temp_col = unique_column_name("kept", docs)
    remaining = join_on_document_key(docs, decisions, "kept", temp_col).filter(
        ~F.col(temp_col).eqNullSafe(False)
    )
    if not decisions.filter("kept").isEmpty():
        remaining = remaining.withColumn(temp_col, text_hash()).dropDuplicates(
            ["doc_id", temp_col]
        )
    return remaining.drop(temp_col)


@leaves_only_its_result
def _get_dedup_decisions(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the documents to drop, plus the ``kept`` documents that have duplicate rows."""
    linked = near_duplicates(docs, shingle_words, max_distance).filter(
        F.col("n_links") > 0
    )
    row_counts = linked.groupBy(*DOCUMENT_KEY, "kept").count()
    return row_counts.filter(~F.col("kept") | (F.col("count") > 1))


def find_fingerprint_edges(vertices: DataFrame, max_distance: int) -> DataFrame:
    """Find the edges between distinct fingerprints, given as ``vertex`` and ``copies`` columns."""
    shard_tree = _build_shard_tree(vertices)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves, indices, primary_masks = zip(
                *traverse_tree(
                    shard_tree, _to_fingerprint_array(batch), max_distance, at_home=True
                )
            )
            shard_ids = np.repeat([leaf[0] for leaf in leaves], list(map(len, indices)))
            sharded_batch = batch.take(np.concatenate(indices)).append_column(
                "shard", pa.array(shard_ids)
            )
            yield sharded_batch.append_column(
                "visitor", pa.array(~np.concatenate(primary_masks))
            )

    sharded = vertices.select("vertex", "copies").mapInArrow(
        assign_shards, "vertex bigint, copies bigint, shard bigint, visitor boolean"
    )
    return search_shards(
        sharded, lambda primary_rows: _Shard(primary_rows, max_distance)
    )


def _build_shard_tree(vertices: DataFrame) -> SplitNode | np.ndarray:
    """Build the partitioning tree from a sample of fingerprints. Each leaf defines a shard."""
    spark = vertices.sparkSession
    n_vertices = max(vertices.count(), 1)
    required_shards = math.ceil(n_vertices / FINGERPRINTS_PER_SHARD.of(spark))
    n_shards = min(
        max(required_shards, spark.sparkContext.defaultParallelism), MAX_SHARDS
    )
    sample = vertices.select("vertex").sample(
        min(n_shards * SAMPLES_PER_SHARD / n_vertices, 0.5), seed=0
    )
    return build_tree(_to_fingerprint_array(sample.toArrow()), SAMPLES_PER_SHARD)


def _to_fingerprint_array(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["vertex"].to_numpy().view(np.uint64)


class _Shard:
    """Vantage-point tree index over one shard's primary (non-replica) fingerprints."""

    def __init__(self, primary_rows: pa.RecordBatch, max_distance: int):
        self.points = _to_fingerprint_array(primary_rows)
        self.reach = max_distance
        self.tree = build_tree(self.points, LEAF_SIZE)

    def own_tiles(self) -> Iterator[AdjacencyTile]:
        return find_neighbor_tiles(
            self.tree, self.points, self.points, self.reach, at_home=True
        )

    def tiles_with(self, replicas: pa.RecordBatch) -> Iterator[AdjacencyTile]:
        return find_neighbor_tiles(
            self.tree,
            self.points,
            _to_fingerprint_array(replicas),
            self.reach,
            at_home=False,
        )
