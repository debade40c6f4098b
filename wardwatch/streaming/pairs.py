"""Streaming join of service requests to nearby accidents that occurred shortly before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardwatch.functions.dates import month_label
from wardwatch.functions.geo import AXES
from wardwatch.operators.stacking import union_with_label, union_all
from wardwatch.plans.places import nearby
from wardwatch.schemas import ACCIDENTS, REQUESTS
from wardwatch.sources.snapshots import SnapshotTable, Transaction
from wardwatch.streaming.batches import commit_batch_once, start

ACCIDENT_DETAIL_COLUMNS = ("incident_id", "offense_type_id")
REQUEST_DETAIL_COLUMNS = ("case_summary", "topic")
PAIR_COLUMNS = (
    "incident_id",
    "offense_type_id",
    "first_occurrence_date",
    "case_summary",
    "case_created_dttm",
    "topic",
)


def accident_request_pairs(
    requests_df: DataFrame,
    accidents_df: DataFrame,
    output_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each pair to ``output_path`` in the micro-batch in which its second row arrives.

    Either row can arrive arbitrarily late, so all rows must be retained. They are stored in a
    table partitioned by month rather than in stream-stream join state, where a high-volume
    location would be skewed onto a single task.
    """
    spark = requests_df.sparkSession
    located_by_source = {
        ACCIDENTS.source: nearby.get_located_accidents(
            accidents_df, *ACCIDENT_DETAIL_COLUMNS
        ),
        REQUESTS.source: nearby.get_located_requests(
            requests_df, *REQUEST_DETAIL_COLUMNS
        ),
    }
    history = SnapshotTable(spark, f"{output_path}/seen", month_label("at"))
    pairs_table = SnapshotTable(spark, output_path, F.year("first_occurrence_date"))
    fields_by_name = {
        field.name: field for field in [*ACCIDENTS.schema(), *REQUESTS.schema()]
    }
    pairs_table.create_if_missing(
        StructType([fields_by_name[name] for name in PAIR_COLUMNS])
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append_pairs(txn: Transaction) -> None:
            ts, period = F.col("at"), nearby.FOLLOW_UP_PERIOD
            bounds_df = batch_df.select(
                F.explode(F.array(ts - period, ts + period)).alias("at")
            )
            txn.append(
                _find_new_pairs(
                    history.read(history.partitions_of(bounds_df)), batch_id
                )
            )

        tagged_df = batch_df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        commit_batch_once(history, batch_id, lambda txn: txn.append(tagged_df))
        commit_batch_once(pairs_table, batch_id, append_pairs)

    return start(
        union_with_label(located_by_source, "source"), process_batch, output_path, every
    )


def _find_new_pairs(df: DataFrame, batch_id: int) -> DataFrame:
    def find_pairs(requests_df: DataFrame, accidents_df: DataFrame) -> DataFrame:
        requests_df = requests_df.filter(F.col("source") == REQUESTS.source)
        accidents_df = accidents_df.filter(F.col("source") == ACCIDENTS.source)
        return nearby.find_follow_up_pairs(
            requests_df.select(*AXES, "at", *REQUEST_DETAIL_COLUMNS),
            accidents_df.select(*AXES, "at", *ACCIDENT_DETAIL_COLUMNS),
        )

    new_df = df.filter(F.col("batch") == batch_id)
    old_df = df.filter(F.col("batch") < batch_id)
    pair_dfs = [find_pairs(requests_df=df, accidents_df=new_df)]
    if batch_id > 0:
        pair_dfs.append(find_pairs(requests_df=new_df, accidents_df=old_df))
    return union_all(pair_dfs).select(*PAIR_COLUMNS)
