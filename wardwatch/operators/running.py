"""Global row numbers and running totals without a single-partition sort.

Rows are range-partitioned, sorted and materialized once. Each partition then needs only an offset,
the total of the preceding partitions, so there is at most one offset per shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.names import unique_column_name
from wardwatch.sources.scratch import materialize

# Low bits of monotonically_increasing_id() that hold the row number. The rest are the partition id.
ROW_BITS = 33


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 0-based row number in the given order. Tied rows get consecutive numbers."""
    sorted_df, row_id_col = _materialize_sorted(df, order_by)
    return _with_offsets(
        sorted_df, row_id_col, F.lit(1), F.col(row_id_col) % 2**ROW_BITS, output_col
    )


def with_total_before(
    df: DataFrame, order_by: Sequence[Column | str], amount_col: str, output_col: str
) -> DataFrame:
    """Add a running total of ``amount_col`` in the given order, excluding the current row."""
    sorted_df, row_id_col = _materialize_sorted(df, order_by)
    partition_window = Window.partitionBy(F.shiftright(row_id_col, ROW_BITS)).orderBy(
        row_id_col
    )
    return _with_offsets(
        sorted_df,
        row_id_col,
        F.col(amount_col),
        _sum_before(amount_col, partition_window),
        output_col,
    )


def _materialize_sorted(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, str]:
    row_id_col = unique_column_name("serial", df)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return (
        materialize(sorted_df.withColumn(row_id_col, F.monotonically_increasing_id())),
        row_id_col,
    )


def _with_offsets(
    df: DataFrame, row_id_col: str, amount: Column, local_total: Column, output_col: str
) -> DataFrame:
    partition_col = unique_column_name("range", df)
    offset_col = unique_column_name("offset", df)
    df = df.withColumn(partition_col, F.shiftright(row_id_col, ROW_BITS))
    totals = df.groupBy(partition_col).agg(F.sum(amount).alias(offset_col))
    offsets = totals.withColumn(
        offset_col, _sum_before(offset_col, Window.orderBy(partition_col))
    )
    joined = df.join(F.broadcast(offsets), partition_col)
    return joined.withColumn(output_col, F.col(offset_col) + local_total).drop(
        row_id_col, partition_col, offset_col
    )


def _sum_before(amount_col: str, window) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(amount_col).over(preceding_window), F.lit(0))
