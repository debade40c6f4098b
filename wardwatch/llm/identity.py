"""Composite key for identifying documents whose ids may be null or duplicated.

Results are computed on narrow tables and joined back to the documents on ``doc_id`` and
``text_hash``. Rows that match on both are treated as the same document and get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.names import unique_column_name
from wardwatch.operators.joins import fits_broadcast

DOCUMENT_KEY = ("doc_id", "text_hash")


def text_hash() -> Column:
    return F.xxhash64("text")


def key_columns() -> list[Column]:
    """Return the expressions that compute :data:`DOCUMENT_KEY` from a documents table."""
    return [F.col("doc_id"), text_hash().alias("text_hash")]


def join_on_document_key(
    docs: DataFrame, results: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Left join ``value_col`` from ``results`` as ``output_col``; unmatched documents get null.

    ``results`` must have at most one row per document key and be cheap to read twice. It is
    broadcast when its measured size allows, which avoids shuffling the document text.
    """
    id_col, hash_col, result_col = (
        unique_column_name(base, docs) for base in (*DOCUMENT_KEY, "decision")
    )
    lookup = results.select(*DOCUMENT_KEY, value_col).toDF(id_col, hash_col, result_col)
    if fits_broadcast(lookup):
        lookup = F.broadcast(lookup)
    join_condition = F.col("doc_id").eqNullSafe(F.col(id_col)) & (
        text_hash() == F.col(hash_col)
    )
    joined = docs.drop(output_col).join(lookup, join_condition, "left")
    return joined.drop(id_col, hash_col).withColumnRenamed(result_col, output_col)
