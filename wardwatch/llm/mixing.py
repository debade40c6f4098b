"""Mix sources to target weights using Sainte-Laguë apportionment.

Each source's documents are shuffled by the seed, concatenated and split into fixed-size blocks.
The blocks of a source with weight ``w`` get the quotients ``w/1, w/3, w/5, ...`` and are selected
in descending quotient order until the token budget is reached. Consecutive blocks form a shard, so
every shard has integer quotas and every prefix of the mix is also proportional. When a source is
exhausted, its remaining share is redistributed to the others by weight.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.names import unique_column_name
from wardwatch.llm.identity import DOCUMENT_KEY, key_columns, join_on_document_key
from wardwatch.operators.joins import lookup_join
from wardwatch.operators.parallel import repartition_without_coalescing
from wardwatch.operators.running import with_position, with_total_before
from wardwatch.sources.scratch import materialize

# The block size is reduced if a source's share would otherwise have fewer blocks than this, which
# limits the error from rounding to whole blocks.
MIN_BLOCKS_PER_SHARE = 200
_BIDS_PER_ROW = 10_000

_SOURCE_COLUMNS = ("source_key", "source", "source_start", "source_size")


@dataclass(frozen=True)
class MixConfig:
    """Settings to sample ``budget_share`` of all tokens, each at most ``max_epochs`` times."""

    budget_share: float = 1.0
    max_epochs: int = 1
    block_tokens: int = 2048
    blocks_per_shard: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    ``documents``: every document with ``size``, ``source_size``, ``target`` and tokens ``taken``.
    ``quotas``: the number of blocks (``quota``) per ``source`` and ``shard``.
    ``spans``: the token range ``start`` to ``start + length`` of a document that a ``shard`` reads.
    """

    documents: DataFrame
    quotas: DataFrame
    spans: DataFrame


def document_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Materialize each document's key, source and size for planning. Null sizes become 0."""
    size_col = F.coalesce(size, F.lit(0)).cast("bigint").alias("size")
    return materialize(docs.select(*key_columns(), "source", size_col))


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources in code point order, nulls last."""
    sources = sizes.select("source").distinct()
    numbered = with_position(sources, [F.asc_nulls_last("source")], "number")
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return numbered.select(
        "source", weights[F.col("number") % len(weight_cycle)].alias("weight")
    )


def plan_mix(sizes: DataFrame, weights: DataFrame, config: MixConfig) -> MixPlan:
    """Allocate the token budget across the sources of :func:`document_sizes` by ``weight``.

    Null is treated as its own source. Sources without a positive weight get no tokens, and multiple
    weights for one source are summed. Documents of size 0 are never sampled, and duplicate rows
    count as separate documents. Tied quotients are broken by source order. The plan is
    deterministic for the given rows and config, and empty input produces an empty plan.
    """
    shuffle_key = F.xxhash64(F.lit(config.seed), *DOCUMENT_KEY)
    keyed = sizes.select(
        *DOCUMENT_KEY, "source", "size", _source_key(), shuffle_key.alias("lot")
    )
    doc_offsets = materialize(
        with_total_before(keyed, ["source_key", "lot"], "size", "place")
    )
    sources = materialize(_build_source_stats(doc_offsets, weights, config.max_epochs))

    active_sources = sources.filter(F.col("weight") > 0)
    total_tokens, min_weight = sources.agg(
        F.sum("source_size"), F.min(F.nullifzero("weight"))
    ).first()
    budget = config.budget_share * (total_tokens or 0)
    tokens_per_weight = _tokens_per_weight(active_sources, budget)
    min_share = int(tokens_per_weight * (min_weight or 0))
    block_size = min(config.block_tokens, max(min_share // MIN_BLOCKS_PER_SHARE, 1))
    quotas = materialize(_allocate_quotas(active_sources, budget, block_size, config))

    target = F.least(
        F.col("supply").cast("double"), tokens_per_weight * F.col("weight")
    ).alias("target")
    source_lookup = sources.select("source_key", "source_start", "source_size", target)
    documents = lookup_join(doc_offsets, source_lookup, ["source_key"])
    spans = materialize(
        _compute_document_spans(
            documents, _sample_blocks(quotas, block_size, config.seed), block_size
        )
    )
    sampled_tokens = spans.groupBy("place", "size").agg(F.sum("length").alias("taken"))
    return MixPlan(
        documents.join(sampled_tokens, ["place", "size"], "left")
        .fillna(0, "taken")
        .select(*DOCUMENT_KEY, "source", "size", "source_size", "target", "taken"),
        quotas.select("shard", "source", "quota"),
        spans.select(*DOCUMENT_KEY, "shard", "epoch", "start", "length"),
    )


def repeat_documents(docs: DataFrame, planned_docs: DataFrame) -> DataFrame:
    """Emit each row, unchanged, as often as ``planned_docs`` (``MixPlan.documents``) samples it.

    The few partially sampled documents at the edges of a source's sample are rounded to whole
    copies. Copies are divided evenly among duplicate rows.
    """
    epochs = F.coalesce(F.try_divide(F.sum("taken"), F.sum("size")), F.lit(0))
    copies = planned_docs.groupBy(*DOCUMENT_KEY).agg(
        F.round(epochs).cast("int").alias("copies")
    )
    copies_col = unique_column_name("copies", docs)
    with_copies = join_on_document_key(
        docs, materialize(copies.filter(F.col("copies") != 1)), "copies", copies_col
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.coalesce(copies_col, F.lit(1))))
    return with_copies.withColumn(copies_col, repeats).drop(copies_col)


def _source_key() -> Column:
    """Return a non-null join key for ``source``."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("null")).alias("source_key")


def _build_source_stats(
    doc_offsets: DataFrame, weights: DataFrame, max_epochs: int
) -> DataFrame:
    source_ranges = doc_offsets.groupBy("source_key", "source").agg(
        F.min("place").alias("source_start"), F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy(_source_key()).agg(F.sum("weight").alias("weight"))
    return source_ranges.join(source_weights, "source_key", "left").withColumns(
        {
            "weight": F.greatest("weight", F.lit(0.0)),
            "supply": max_epochs * F.col("source_size"),
        }
    )


def _tokens_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute tokens per unit of weight, redistributing the unused share of exhausted sources."""
    rate = 0.0
    while True:
        is_exhausted = F.col("supply") <= rate * F.col("weight")
        exhausted_tokens, remaining_weight = sources.agg(
            F.sum(F.when(is_exhausted, F.col("supply"))),
            F.sum(F.when(~is_exhausted, F.col("weight"))),
        ).first()
        if (
            not remaining_weight
            or (next_rate := (budget - (exhausted_tokens or 0)) / remaining_weight)
            <= rate
        ):
            return rate
        rate = next_rate


def _blocks_per_epoch(block_size: int) -> Column:
    return F.expr(f"(source_size + {block_size - 1}) div {block_size}")


def _allocate_quotas(
    sources: DataFrame, budget: float, block_size: int, config: MixConfig
) -> DataFrame:
    """Return the block count (``quota``) and first index (``first_turn``) per shard and source."""
    last_index = config.max_epochs * _blocks_per_epoch(block_size) - 1
    # Explode in two stages so that a very large source's blocks are generated across many tasks.
    chunk_starts = F.explode(F.sequence(F.lit(0), last_index, F.lit(_BIDS_PER_ROW)))
    block_indices = F.explode(
        F.sequence("turn", F.least(F.col("turn") + _BIDS_PER_ROW - 1, last_index))
    )
    chunks = sources.filter(F.col("supply") > 0).withColumn("turn", chunk_starts)
    remaining_tokens = (
        F.col("source_size")
        - F.col("turn") % _blocks_per_epoch(block_size) * block_size
    )
    candidates = (
        repartition_without_coalescing(chunks, "source_key", "turn")
        .withColumn("turn", block_indices)
        .select(
            *_SOURCE_COLUMNS,
            "turn",
            (F.col("weight") / (2 * F.col("turn") + 1)).alias("quotient"),
            F.least(remaining_tokens, F.lit(block_size)).alias("tokens"),
        )
    )
    ranked = with_total_before(
        candidates, [F.desc("quotient"), "source_key", "turn"], "tokens", "spent"
    )
    selected = ranked.filter(F.col("spent") + F.col("tokens") / 2 <= budget)
    shard = F.expr(f"spent div {block_size * config.blocks_per_shard}").alias("shard")
    return selected.groupBy(shard, *_SOURCE_COLUMNS).agg(
        F.count("*").alias("quota"), F.min("turn").alias("first_turn")
    )


def _sample_blocks(quotas: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Return the ``block_start`` and ``epoch`` of every block allocated to each ``shard``.

    Each epoch starts at a seeded offset and wraps around the source's full blocks, with the partial
    block last. Because the documents are already shuffled, this samples them uniformly while
    splitting very few of them.
    """
    full_blocks = F.expr(f"source_size div {block_size}")
    index_in_epoch = F.col("turn") % _blocks_per_epoch(block_size)
    epoch = F.floor(F.col("turn") / _blocks_per_epoch(block_size))
    start_block = F.pmod(F.xxhash64(F.lit(seed), "source_key", epoch), full_blocks)
    sampled_block = F.when(
        index_in_epoch < full_blocks, (start_block + index_in_epoch) % full_blocks
    ).otherwise(full_blocks)
    block_indices = F.explode(
        F.sequence("first_turn", F.col("first_turn") + F.col("quota") - 1)
    )
    return quotas.withColumn("turn", block_indices).select(
        "shard",
        epoch.alias("epoch"),
        (F.col("source_start") + sampled_block * block_size).alias("block_start"),
    )


def _compute_document_spans(
    documents: DataFrame, sampled_blocks: DataFrame, block_size: int
) -> DataFrame:
    doc_start = F.col("place")
    doc_end = F.col("place") + F.col("size")
    first_block_start = doc_start - (doc_start - F.col("source_start")) % block_size
    overlaps = documents.filter(F.col("size") > 0).select(
        *DOCUMENT_KEY,
        "place",
        "size",
        F.explode(F.sequence(first_block_start, doc_end - 1, F.lit(block_size))).alias(
            "block_start"
        ),
    )
    span_start = F.greatest(doc_start, "block_start")
    return overlaps.join(sampled_blocks, "block_start").withColumns(
        {
            "start": span_start - doc_start,
            "length": F.least(doc_end, F.col("block_start") + block_size) - span_start,
        }
    )
