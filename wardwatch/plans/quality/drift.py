"""Per-column distribution drift between each staged load and the stored table.

A positional load does not reject swapped columns or changed codes, but both shift the distribution.

The distinct values of both sides are range-partitioned and compared within each partition in one
pass. Only the loads' values and one total per range then remain to be aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.logic import any_of
from wardwatch.operators.joins import lookup_join
from wardwatch.operators.running import with_total_before
from wardwatch.schemas import DOUBLE, TIMESTAMP, Field, TableSpec
from wardwatch.sources.scratch import leaves_only_its_result, materialize

LOAD_COLUMN_KEY = ["load_id", "column_no"]
LOAD_RANGE_KEY = [*LOAD_COLUMN_KEY, "range"]
VALUE_COLUMNS = ["as_string", "as_double", "as_timestamp_ntz"]


@leaves_only_its_result
def column_drift(stored: DataFrame, staged: DataFrame, spec: TableSpec) -> DataFrame:
    """Return null and unseen-value row counts and a drift ``distance`` per load and column.

    Text and int columns use the total variation distance between the non-null value distributions.
    Doubles and timestamps use the Kolmogorov-Smirnov distance. Both need evaluating only at the
    load's own values, so stored values are counted once regardless of the number of loads.
    """
    unpivoted_values = F.inline(
        F.array(
            *(
                _typed_value_struct(index, field)
                for index, field in enumerate(spec.fields)
            )
        )
    )
    combined = stored.select(
        F.lit(None).cast("bigint").alias("load_id"), unpivoted_values
    ).union(staged.select("load_id", unpivoted_values))
    value_counts = combined.groupBy(*combined.columns).agg(F.count("*").alias("rows"))
    value_stats = materialize(_compare_within_ranges(value_counts))
    is_stored = F.col("load_id").isNull()
    is_not_null = F.col("is_filled")
    range_totals = value_stats.groupBy(*LOAD_RANGE_KEY).agg(
        F.sum("rows").alias("rows"), _count_rows_where(is_not_null).alias("filled")
    )
    range_offsets = materialize(_compute_range_offsets(range_totals))

    def frequency_diff(load_count: Column, stored_count: Column) -> Column:
        stored_frequency = F.try_divide(stored_count, F.col("stored_filled"))
        return F.when(is_not_null, load_count / F.col("filled") - stored_frequency)

    pmf_diff = frequency_diff(F.col("rows"), F.col("stored"))
    cdf_diff_before = frequency_diff(
        F.col("load_below_range") + F.col("load_below"),
        F.col("stored_below_range") + F.col("stored_below"),
    )
    is_ordered = F.col("column_no").isin(
        [n for n, f in enumerate(spec.fields) if _is_ordered(f)]
    )
    # A load's CDF jumps only at its own values, so the maximum difference is at or just before one.
    ks_distance = F.max(
        F.when(
            is_ordered,
            F.greatest(F.abs(cdf_diff_before), F.abs(cdf_diff_before + pmf_diff)),
        )
    )
    metrics = (
        lookup_join(value_stats.filter(~is_stored), range_offsets, LOAD_RANGE_KEY)
        .groupBy(*LOAD_COLUMN_KEY, "load_rows", "filled", "stored_null_share")
        .agg(
            _count_rows_where(is_not_null & (F.col("stored") == 0)).alias(
                "unseen_rows"
            ),
            F.coalesce(ks_distance, F.sum((pmf_diff + F.abs(pmf_diff)) / 2)).alias(
                "distance"
            ),
        )
    )
    return metrics.select(
        "load_id",
        F.lit(spec.columns)[F.col("column_no")].alias("column_name"),
        "load_rows",
        (F.col("load_rows") - F.col("filled")).alias("null_rows"),
        "unseen_rows",
        "stored_null_share",
        F.when(F.col("distance") > 1, 1.0)
        .otherwise(F.col("distance"))
        .alias("distance"),
    )


def _is_ordered(field: Field) -> bool:
    return field.type in (DOUBLE, TIMESTAMP)


def _typed_value_struct(column_index: int, field: Field) -> Column:
    """Build a struct of a column's index and its value, placed in the field for its type."""
    exprs_by_type = {"string": "NULL", "double": "NULL", "timestamp_ntz": "NULL"}
    exprs_by_type[field.type.simpleString() if _is_ordered(field) else "string"] = (
        field.name
    )
    casts = ", ".join(
        f"cast({expr} AS {sql_type}) AS as_{sql_type}"
        for sql_type, expr in exprs_by_type.items()
    )
    return F.expr(f"struct({column_index} AS column_no, {casts})")


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("rows")).otherwise(0))


def _compare_within_ranges(value_counts: DataFrame) -> DataFrame:
    """Count each load value's ``stored`` rows and both sides' rows below it within its ``range``.

    The non-null stored values of a column and range are aggregated into one row, as is each run of
    a load's unseen values. Range boundaries are nondeterministic across evaluations, so materialize
    the result before reusing it.
    """
    num_partitions = int(
        value_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = (
        value_counts.repartitionByRange(num_partitions, "column_no", *VALUE_COLUMNS)
        .withColumn("range", F.spark_partition_id())
        # Avoid skew: the window would hash-partition the ranges and give some tasks several.
        .repartitionById(num_partitions, "range")
        .withColumn(
            "is_filled", any_of([F.col(name).isNotNull() for name in VALUE_COLUMNS])
        )
    )
    is_stored = F.col("load_id").isNull()
    is_not_null = F.col("is_filled")
    first = Window.unboundedPreceding
    current = Window.currentRow
    last = Window.unboundedFollowing
    range_window = Window.partitionBy("range", "column_no").orderBy(*VALUE_COLUMNS)
    stored_count = _count_rows_where(is_stored & is_not_null)
    with_stored_counts = partitioned.withColumns(
        {
            "stored": stored_count.over(range_window.rangeBetween(current, current)),
            "stored_up_to": stored_count.over(
                range_window.rangeBetween(first, current)
            ),
            "stored_in_range": stored_count.over(range_window.rowsBetween(first, last)),
        }
    )
    is_highest = F.col("stored_up_to") == F.col("stored_in_range")
    value_stats = with_stored_counts.filter(
        ~is_stored | ~is_not_null | is_highest
    ).withColumn("stored_below", F.col("stored_up_to") - F.col("stored"))
    return _collapse_unseen_values(value_stats).select(
        *LOAD_RANGE_KEY,
        "is_filled",
        F.when(is_stored & is_not_null, F.col("stored_in_range"))
        .otherwise(F.col("rows"))
        .alias("rows"),
        "stored",
        "stored_below",
        "load_below",
    )


def _collapse_unseen_values(value_stats: DataFrame) -> DataFrame:
    """Collapse each run of load values between two consecutive stored values into one row.

    Only the load's CDF increases along such a run, so treating it as one value preserves both
    distances. ``load_below`` counts the load's non-null rows before each remaining row, within its
    range.
    """
    is_not_null = F.col("is_filled")
    load_window = Window.partitionBy(*LOAD_RANGE_KEY).orderBy(*VALUE_COLUMNS)
    cumulative_window = load_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    no_stored_through_next = (
        F.lead("stored_up_to").over(load_window).eqNullSafe(F.col("stored_below"))
    )
    run_ends = value_stats.withColumns(
        {
            "load_up_to": _count_rows_where(is_not_null).over(cumulative_window),
            "goes_on": F.col("load_id").isNotNull()
            & is_not_null
            & no_stored_through_next,
        }
    ).filter(~F.col("goes_on"))
    runs = run_ends.withColumn(
        "load_below", F.lag("load_up_to", default=0).over(load_window)
    )
    run_row_count = F.col("load_up_to") - F.col("load_below")
    return runs.withColumn(
        "rows", F.when(is_not_null, run_row_count).otherwise(F.col("rows"))
    )


def _compute_range_offsets(range_totals: DataFrame) -> DataFrame:
    """Count both sides' rows in preceding ranges and in the whole column, per load and range.

    The input has at most one row per column, load and range, regardless of data volume.
    """
    is_stored = F.col("load_id").isNull()
    with_stored_counts = range_totals.withColumn(
        "stored", F.when(is_stored, F.col("filled")).otherwise(0)
    )
    column_window = Window.partitionBy("column_no")
    stored_non_null = F.sum("stored").over(column_window)
    stored_total = _count_rows_where(is_stored).over(column_window)
    column_stats = [
        stored_non_null.alias("stored_filled"),
        (1 - F.try_divide(stored_non_null, stored_total)).alias("stored_null_share"),
    ]
    order_by = [F.col("range"), is_stored]
    with_stored_offsets = _with_running_total(
        with_stored_counts, ["column_no"], order_by, "stored", column_stats
    )
    load_window = Window.partitionBy("column_no", "load_id")
    return with_stored_offsets.filter(~is_stored).select(
        *LOAD_RANGE_KEY,
        (F.sum("filled").over(load_window.orderBy("range")) - F.col("filled")).alias(
            "load_below_range"
        ),
        F.col("below").alias("stored_below_range"),
        F.sum("rows").over(load_window).alias("load_rows"),
        F.sum("filled").over(load_window).alias("filled"),
        "stored_filled",
        "stored_null_share",
    )


def _with_running_total(
    df: DataFrame,
    group_cols: list[str],
    order_by: list[Column],
    value_col: str,
    window_exprs: list[Column],
) -> DataFrame:
    """Add ``below``, the exclusive running total of ``value_col`` per group, and ``window_exprs``."""
    running_totals = with_total_before(
        df, [*group_cols, *order_by], value_col, "before"
    )
    group_running_total = F.col("before") - F.min("before").over(
        Window.partitionBy(*group_cols)
    )
    # Sort once for both the per-group windows and the downstream per-load windows.
    sorted_by_load = running_totals.repartition(*group_cols).sortWithinPartitions(
        *group_cols, "load_id", "range"
    )
    return sorted_by_load.select(
        *df.columns, group_running_total.alias("below"), *window_exprs
    )
