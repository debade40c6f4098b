"""Equi-joins that handle skewed join keys.

These joins scan their inputs eagerly, so pass inputs that are cheap to re-read: a plain scan, or
a table from :func:`wardwatch.sources.scratch.materialize`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from wardwatch.functions.logic import all_not_null
from wardwatch.functions.names import column, unique_column_name
from wardwatch.settings import BROADCAST_BYTES, ROWS_PER_FILE, ROWS_PER_SLICE
from wardwatch.sources.scratch import materialize

# Caps the broadcast list of hot keys. Any key past the cap has under 1/100,000 of the rows and
# is joined without salting.
MAX_HOT_KEYS = 100_000
# Caps the replication of each lookup row. The hottest keys get larger buckets instead of more.
MAX_SALT_BUCKETS = 10_000
# Approximate number of rows sampled per salt bucket to estimate key counts.
SAMPLE_ROWS_PER_BUCKET = 50
# Skip size estimation when the input files exceed the broadcast threshold by this factor.
MAX_FILE_TO_BROADCAST_RATIO = 32

SUPPORTED_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    Broadcasts the lookup if it is small enough, and otherwise falls back to :func:`salted_join`.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how in SUPPORTED_JOIN_TYPES and fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with hot keys salted across several tasks, replicating their lookup rows to each."""
    if how not in SUPPORTED_JOIN_TYPES:
        raise ValueError(f"A {how} join would repeat unmatched lookup rows")
    salt_col = unique_column_name("slice", df, lookup)
    df, lookup = salt_join_inputs(df, lookup, on, salt_col)
    return df.join(lookup.hint("merge"), [*on, salt_col], how).drop(salt_col)


def salted_join_for_write(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], label: Column
) -> DataFrame:
    """Run a salted left join that leaves about one file's rows of one ``label`` per partition.

    A write partitioned by label can then reuse the join's shuffle. The lookup must have at most
    one row per key. ``label`` must be a non-null, low-cardinality string determined by the key.
    """
    rows_per_partition = ROWS_PER_FILE.of(df.sparkSession)
    label_counts, key_counts = _count_labels_and_sample_keys(df, on, label)
    offsets = list(
        accumulate(
            (math.ceil(n / rows_per_partition) for n in label_counts.values()),
            initial=0,
        )
    )
    label_pos = F.array_position(
        F.lit(list(label_counts)).cast("array<string>"), label
    ).cast("int")
    start_partition = F.get(F.lit(offsets), label_pos - 1)
    end_partition = F.get(F.lit(offsets), label_pos)

    salt_col, partition_col, payload_col, match_col = (
        unique_column_name(base_name, df, lookup)
        for base_name in ("slice", "task", "offer", "match")
    )
    payload = F.struct(*(column(name) for name in lookup.columns if name not in on))
    packed_lookup = lookup.filter(all_not_null(on) & (label_pos > 0)).select(
        *on, payload.alias(payload_col)
    )
    salted, packed_lookup = salt_join_inputs(
        df, packed_lookup, on, salt_col, key_counts
    )
    partition_id = start_partition + F.pmod(
        F.xxhash64(*on, salt_col), end_partition - start_partition
    )
    # A window reuses the existing partitioning, whereas a join would shuffle again by its keys.
    lookup_first_window = Window.partitionBy(partition_col, *on, salt_col).orderBy(
        F.isnull(payload_col)
    )
    return (
        salted.unionByName(packed_lookup, allowMissingColumns=True)
        .withColumn(partition_col, partition_id.cast("int"))
        .repartitionById(max(offsets[-1], 1), partition_col)
        .withColumn(match_col, F.first(payload_col).over(lookup_first_window))
        .filter(F.isnull(payload_col))
        .select(*map(column, df.columns), f"{match_col}.*")
    )


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either or both sides."""
    left, right = salt_join_inputs(left, right, on, "_left_slice")
    on = [*on, "_left_slice"]
    right, left = salt_join_inputs(right, left, on, "_right_slice")
    return left.join(right, [*on, "_right_slice"]).drop("_left_slice", "_right_slice")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Array columns must be numeric."""
    threshold = BROADCAST_BYTES.of(df.sparkSession)
    if _get_input_file_bytes(df) > MAX_FILE_TO_BROADCAST_RATIO * threshold:
        return False
    column_sizes = [
        _estimate_value_bytes(column(field.name), field.dataType) for field in df.schema
    ]
    (total_bytes,) = df.select(
        F.sum(sum(column_sizes, F.lit(8).cast("bigint")))
    ).first()
    return (total_bytes or 0) <= threshold


def _get_input_file_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df``, using Spark's existing file listing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = map(leaves.apply, range(leaves.size()))
    relation_nodes = (node for node in nodes if node.nodeName() == "LogicalRelation")
    return sum(node.relation().sizeInBytes() for node in relation_nodes)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            16,
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return 8 + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return 24 + 8 * F.coalesce(F.array_size(value), F.lit(0)).cast("bigint")
    if isinstance(data_type, AtomicType):
        return 8
    raise TypeError(
        f"Cannot measure a nested column of type {data_type.simpleString()}"
    )


def salt_join_inputs(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    salt_col: str,
    key_counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Assign each ``df`` row to one of its key's salt buckets, and replicate ``other`` to all.

    To save a scan, pass an existing :func:`_sample_key_counts` result for ``df`` as ``key_counts``.
    """
    hash_col, num_buckets_col = (
        unique_column_name(base_name, df, other) for base_name in ("key", "slices")
    )
    key_hash = F.xxhash64(*on)
    key_counts = _sample_key_counts(df, on) if key_counts is None else key_counts
    hot_keys = materialize(_find_hot_keys(key_counts)).toDF(hash_col, num_buckets_col)

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.withColumn(hash_col, key_hash).join(
            F.broadcast(hot_keys), hash_col, "left"
        )
        return joined.withColumn(salt_col, salt).drop(hash_col, num_buckets_col)

    num_buckets = F.coalesce(num_buckets_col, F.lit(1))
    all_buckets = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    return with_salt(df, _salt_bucket(df, num_buckets)), with_salt(other, all_buckets)


def with_slice(
    df: DataFrame, on: Sequence[str], salt_col: str, keys_df: DataFrame
) -> DataFrame:
    """Add a salt bucket to rows whose key is hot in ``keys_df``. Other rows get a null salt.

    Only ``keys_df`` is scanned eagerly, so ``df`` can be expensive to compute.
    """
    hash_col, num_buckets_col = (
        unique_column_name(base_name, df) for base_name in ("key", "slices")
    )
    hot_keys = materialize(_find_hot_keys(_sample_key_counts(keys_df, on))).toDF(
        hash_col, num_buckets_col
    )
    joined = df.withColumn(hash_col, F.xxhash64(*on)).join(
        F.broadcast(hot_keys), hash_col, "left"
    )
    return joined.withColumn(salt_col, _salt_bucket(df, F.col(num_buckets_col))).drop(
        hash_col, num_buckets_col
    )


def _salt_bucket(df: DataFrame, num_buckets: Column) -> Column:
    atomic_cols = [
        column(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    # Hashing the partition id also spreads exact duplicates. Unlike a random salt, it is
    # deterministic across task retries.
    return F.pmod(F.xxhash64(F.spark_partition_id(), *atomic_cols), num_buckets)


def _get_sample_fraction(spark: SparkSession) -> float:
    return min(SAMPLE_ROWS_PER_BUCKET / ROWS_PER_SLICE.of(spark), 1.0)


def _sample_key_counts(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each join key hash in a sample of ``df``."""
    key_hashes = df.select(F.xxhash64(*on).alias("_key"))
    return (
        key_hashes.sample(fraction=_get_sample_fraction(df.sparkSession), seed=0)
        .groupBy("_key")
        .count()
    )


def _count_labels_and_sample_keys(
    df: DataFrame, on: Sequence[str], label: Column
) -> tuple[dict[str, int], DataFrame]:
    """Compute exact row counts per label and :func:`_sample_key_counts` in a single scan."""
    sampled_key = F.when(
        F.rand(seed=0) < _get_sample_fraction(df.sparkSession), F.xxhash64(*on)
    )
    labeled = df.select(label.alias("label"), sampled_key.alias("_key"))
    counts = materialize(labeled.groupBy("label", "_key").count())
    key_counts = (
        counts.dropna(subset="_key").groupBy("_key").agg(F.sum("count").alias("count"))
    )
    return dict(sorted(counts.groupBy("label").sum("count").collect())), key_counts


def _find_hot_keys(key_counts: DataFrame) -> DataFrame:
    """Find keys that need multiple salt buckets. Poor estimates affect balance, not correctness."""
    samples_per_bucket = min(
        SAMPLE_ROWS_PER_BUCKET, ROWS_PER_SLICE.of(key_counts.sparkSession)
    )
    num_buckets = F.least(
        F.ceil(F.col("count") / samples_per_bucket), F.lit(MAX_SALT_BUCKETS)
    )
    return (
        key_counts.select("_key", num_buckets.alias("_slices"))
        .filter(F.col("_slices") > 1)
        .orderBy(F.desc("_slices"))
        .limit(MAX_HOT_KEYS)
    )
