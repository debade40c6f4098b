"""Per-document token counts, computed without materializing each document's token ids.

Each distinct pre-token in the corpus is tokenized once to get its subword count. A document's token
count is the sum of those counts, weighted by each pre-token's frequency in the document. The most
frequent pre-tokens would be skewed join keys, so they use a map-side broadcast lookup; only the
rare ones go through a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardwatch.llm.pretokens import (
    PreTokenSplitter,
    encode_pre_tokens,
    load_tokenizer,
    build_splitter,
    rebatch_by_text_size,
)
from wardwatch.settings import Setting
from wardwatch.sources.scratch import leaves_only_its_result, materialize

# Limits on the number and byte length of the frequent pre-tokens that are broadcast.
MAX_FREQUENT_PRE_TOKENS = Setting("spark.wardwatch.llm.frequentPreTokens", 500_000)
MAX_BROADCAST_PRE_TOKEN_LENGTH = 128


@leaves_only_its_result
def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching full-text tokenization.

    No special tokens are added, and any already in the text count as one token each. Null text is
    treated as empty. Rows are counted independently, even with null or duplicate ids. Other columns
    are ignored. Empty input produces an empty result.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    splitter = build_splitter(tokenizer)
    vocabulary = materialize(count_subwords(docs, tokenizer, splitter))
    partial_counts = materialize(
        _aggregate_token_counts(
            docs, splitter, _collect_frequent_pre_tokens(vocabulary)
        )
    )

    rare_counts = (
        partial_counts.select("row", F.inline("rare"))
        .join(
            vocabulary.select("pre_token", "pieces").hint("shuffle_hash"), "pre_token"
        )
        .groupBy("row")
        .agg(F.sum(F.col("frequency") * F.col("pieces")).alias("rare_tokens"))
    )
    n_tokens = F.col("frequent_tokens") + F.coalesce("rare_tokens", F.lit(0))
    joined = partial_counts.join(rare_counts, "row", "left")
    return joined.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"))


def count_subwords(
    docs: DataFrame, tokenizer: Tokenizer, splitter: PreTokenSplitter
) -> DataFrame:
    """Return each distinct ``pre_token``, its total ``occurrences`` and subword count (``pieces``)."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            pre_tokens = splitter.split(batch["text"])
            counts = np.bincount(pre_tokens.codes)
            yield pa.record_batch(
                {"pre_token": pre_tokens.distinct, "occurrences": counts}
            )

    @F.arrow_udf("bigint")
    def subword_count_udf(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(
            map(
                len,
                encode_pre_tokens(broadcast_tokenizer.value, pre_tokens.to_pylist()),
            ),
            pa.int64(),
        )

    batch_counts = docs.select("text").mapInArrow(
        count_occurrences, "pre_token string, occurrences bigint"
    )
    vocabulary = batch_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return vocabulary.withColumn("pieces", subword_count_udf("pre_token"))


def _collect_frequent_pre_tokens(vocabulary: DataFrame) -> dict[str, int]:
    """Collect subword counts for the top frequency buckets that fit within the broadcast limit."""
    candidates = vocabulary.filter(
        F.octet_length("pre_token") <= MAX_BROADCAST_PRE_TOKEN_LENGTH
    )
    # Four buckets per power of two give at most 256 buckets in total.
    frequency_bucket = F.floor(4 * F.log2("occurrences"))
    remaining_capacity = MAX_FREQUENT_PRE_TOKENS.of(vocabulary.sparkSession)
    cutoff_bucket = -1
    for bucket, count in sorted(
        candidates.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        remaining_capacity -= count
        if remaining_capacity < 0:
            cutoff_bucket = bucket
            break
    frequent = (
        candidates.filter(frequency_bucket > cutoff_bucket)
        .select("pre_token", "pieces")
        .toArrow()
    )
    return dict(zip(frequent["pre_token"].to_pylist(), frequent["pieces"].to_pylist()))


def _aggregate_token_counts(
    docs: DataFrame, splitter: PreTokenSplitter, frequent_lookup: dict[str, int]
) -> DataFrame:
    """Return the ``frequent_tokens`` subtotal and ``rare`` pre-token frequencies for each ``row``."""
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(frequent_lookup)

    def count_batch(texts: pa.Array) -> pa.Array:
        pre_tokens = splitter.split(texts)
        lookup = broadcast_lookup.value.get
        subword_counts = np.array(
            [lookup(pre_token, -1) for pre_token in pre_tokens.distinct.to_pylist()],
            np.int64,
        )
        subword_counts = subword_counts[pre_tokens.codes]
        text_indices = np.repeat(np.arange(len(texts)), np.diff(pre_tokens.offsets))
        frequent_totals = np.bincount(
            text_indices, np.maximum(subword_counts, 0), len(texts)
        ).astype(np.int64)

        packed_keys = text_indices << 32 | pre_tokens.codes
        rare_keys, frequencies = np.unique(
            packed_keys[subword_counts < 0], return_counts=True
        )
        rare_fields = [pre_tokens.distinct.take(rare_keys & 0xFFFFFFFF), frequencies]
        rare_pre_tokens = pa.ListArray.from_arrays(
            np.searchsorted(rare_keys >> 32, np.arange(len(texts) + 1)).astype(
                np.int32
            ),
            pa.StructArray.from_arrays(rare_fields, ["pre_token", "frequency"]),
        )
        return pa.StructArray.from_arrays(
            [frequent_totals, rare_pre_tokens], ["frequent_tokens", "rare"]
        )

    @F.arrow_udf(
        "frequent_tokens bigint, rare array<struct<pre_token: string, frequency: bigint>>"
    )
    def partial_counts_udf(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size(iter([pa.record_batch({"text": texts})]))
        return pa.concat_arrays([count_batch(batch["text"]) for batch in batches])

    n_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    )
    partial_counts = docs.select(
        "doc_id", n_bytes, partial_counts_udf("text").alias("tally")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    return partial_counts.select(row_id, "doc_id", "n_bytes", "tally.*")
