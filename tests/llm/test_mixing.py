"""Test source mixing against sequential Sainte-Lague apportionment and per-source targets."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import assert_same_rows
from wardwatch.llm import jobs
from wardwatch.llm.mixing import MixConfig, document_sizes, plan_mix, repeat_documents


def reference_capped_targets(sizes: dict) -> dict:
    """Split 150% of the total size by weights 5, 2, 1; cap sources at 2x and reallocate excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            over_cap := [name for name in uncapped if shares[name] > 2 * sizes[name]]
        ):
            return capped | shares
        capped |= {name: 2.0 * sizes[name] for name in over_cap}


def create_sizes_df(spark, sizes_by_source: dict):
    entries = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (doc_id, str(size), source) for doc_id, (source, size) in enumerate(entries)
    ]
    return document_sizes(documents(spark, rows), F.col("text").cast("bigint"))


def create_weights_df(spark, weights: dict):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


def test_sampled_source_sizes_approximate_targets(spark, any_size):
    rng = random.Random(5)
    sources = (
        ["hot"] * 10
        + ["a", "B"] * 2
        + ["é", "😀", "\N{FULLWIDTH TILDE}", "", "null", None]
    )
    rows = [(n, "w " * rng.randint(0, 400), rng.choice(sources)) for n in range(600)]
    rows += edge_case_rows(long_words=30_000) + [
        (900, "tiny one", "tiny"),
        (901, None, "void"),
    ]
    mixed = jobs.words_taken(with_conflicting_columns(documents(spark, rows))).collect()

    expected_sizes = [(doc_id, len(words_of(text))) for doc_id, text, *_ in rows]
    assert_same_rows([(row.doc_id, row.size) for row in mixed], expected_sizes)
    sizes, sampled_sizes = Counter(), Counter()
    for row in mixed:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_capped_targets(sizes)
    for row in mixed:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.01)


def test_quotas_match_sequential_apportionment(spark, any_size):
    weights = {"a": 5, "b": 3, "c": 1, "d": 9}
    blocks = {"a": 4000, "b": 4000, "c": 4000, "d": 150}
    sizes = create_sizes_df(
        spark, {source: [count] * 10 for source, count in blocks.items()}
    )
    config = MixConfig(budget_share=0.2, block_tokens=10, blocks_per_shard=64)
    mix = plan_mix(sizes, create_weights_df(spark, weights), config)

    allocated, expected = Counter(), Counter()
    for block_index in range(round(0.2 * sum(blocks.values()))):
        eligible = [source for source in weights if allocated[source] < blocks[source]]
        selected = max(
            eligible,
            key=lambda source: Fraction(weights[source], 2 * allocated[source] + 1),
        )
        allocated[selected] += 1
        expected[block_index // 64, selected] += 1
    assert {
        (row.shard, row.source): row.quota for row in mix.quotas.collect()
    } == expected
    token_totals = (
        mix.spans.join(sizes, "doc_id")
        .groupBy("shard", "source")
        .sum("length")
        .collect()
    )
    assert {
        (shard, source): tokens / 10 for shard, source, tokens in token_totals
    } == expected


def test_spans_are_disjoint_per_epoch_and_deterministic_per_seed(spark):
    sizes = create_sizes_df(
        spark, {"a": range(1, 200), "b": range(50, 150), "unweighted": [500]}
    )
    weights = create_weights_df(spark, {"a": 1, "b": 1, "absent": 3})

    def collect_spans(df, seed):
        return sorted(
            plan_mix(df, weights, MixConfig(1.0, 3, seed=seed)).spans.collect()
        )

    spans = collect_spans(sizes, seed=1)
    assert (
        spans
        == collect_spans(sizes.repartition(5), seed=1)
        != collect_spans(sizes, seed=2)
    )
    used = defaultdict(list)
    for span in spans:
        used[span.doc_id, span.epoch] += range(span.start, span.start + span.length)
    doc_sizes = {
        row.doc_id: row.size for row in sizes.filter("source != 'unweighted'").collect()
    }
    for (doc_id, _), tokens in used.items():
        assert (
            len(set(tokens)) == len(tokens)
            and 0 <= min(tokens) <= max(tokens) < doc_sizes[doc_id]
        )
    assert (
        sum(len(tokens) < doc_sizes[doc_id] for (doc_id, _), tokens in used.items())
        <= 6
    )


def test_budget_exceeding_available_tokens_selects_all(spark):
    mix = plan_mix(
        create_sizes_df(spark, {"a": [7, 9]}),
        create_weights_df(spark, {"a": 1}),
        MixConfig(5.0, 2),
    )
    assert_same_rows(
        mix.documents.select("target", "taken").collect(), [(32.0, 14), (32.0, 18)]
    )


def test_documents_are_repeated_in_whole_copies(spark):
    docs = documents(spark, [(n, f"text {n}") for n in (0, 4, 5, 10, 20, 20)])
    allocations = document_sizes(docs, F.lit(10)).withColumn("taken", F.col("doc_id"))
    repeated = repeat_documents(docs, allocations).collect()
    assert Counter(row.doc_id for row in repeated) == {5: 1, 10: 1, 20: 4}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input(spark, rows):
    mixed = jobs.words_taken(documents(spark, rows)).select("doc_id", "target", "taken")
    assert_same_rows(mixed.collect(), [(doc_id, 0.0, 0) for doc_id, _ in rows])
