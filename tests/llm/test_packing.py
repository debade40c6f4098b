"""Test bin packing against exhaustive search, and the exact text-to-sequence round trip."""

import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from wardwatch.llm import jobs
from wardwatch.llm.packing import (
    assemble_sequences,
    generate_bin_patterns,
    find_fullest_bin,
    pack,
)
from wardwatch.llm.pieces import encode_packed_ids, tokenize_into_pieces

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def assert_contiguous_packing(pieces, capacity: int) -> int:
    """Assert that pieces are contiguous and within capacity; return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path(jobs.PACKING_TOKENIZER))

    def encode_text(text: str | None) -> bytes:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        return struct.pack(f"<{len(ids)}I", *ids)

    return encode_text


@given(st.lists(st.integers(1, 40), min_size=1, max_size=10))
def test_finds_fullest_bin_containing_longest_piece(lengths):
    longest, *rest = ordered = sorted(lengths, reverse=True)
    sums = (
        longest + sum(subset)
        for k in range(len(ordered))
        for subset in combinations(rest, k)
    )
    best_bin = find_fullest_bin(Counter(ordered), 40)
    assert best_bin <= Counter(lengths) and best_bin[longest]
    assert sum(best_bin.elements()) == max(total for total in sums if total <= 40)


def test_uses_fewer_bins_than_greedy_packing():
    assert sum(n_bins for _, n_bins in generate_bin_patterns({4: 2, 3: 4}, 10)) == 2


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    density = {n: math.exp(-(math.log(n / 600) ** 2) / 2) / n for n in range(1, 2049)}
    counts = {length: math.ceil(1e10 * weight) for length, weight in density.items()}
    plan = list(generate_bin_patterns(counts, 2048))
    packed_counts = Counter()
    for pattern, n_bins in plan:
        packed_counts.update(
            {length: per_bin * n_bins for length, per_bin in pattern.items()}
        )
    assert packed_counts == counts and len(plan) < 10_000
    assert (
        sum(n_bins for _, n_bins in plan)
        < 1.002 * sum(n * k for n, k in counts.items()) / 2048
    )


def test_batch_encoding_matches_individual_encoding(ids_of):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path(jobs.PACKING_TOKENIZER))
    pre_tokens = [f" a{chr(codepoint)}b" for codepoint in range(0x3400)] + [
        " ",
        " 42",
        "Word",
        "\nWord",
    ]
    for start in range(0, len(pre_tokens), 50):
        batch = pre_tokens[start : start + 50]
        assert encode_packed_ids(tokenizer, batch) == [
            ids_of(pre_token)[:-4] for pre_token in batch
        ]


def test_full_cache_and_small_slices_do_not_change_token_ids(
    spark, monkeypatch, ids_of
):
    monkeypatch.setattr("wardwatch.llm.pieces.MOST_REMEMBERED", 50)
    monkeypatch.setattr("wardwatch.llm.pretokens.SLICE_BYTES", 200)
    texts = [f"{generate_text(n, 40)} {'long' * n}" for n in range(100)]
    path = jobs.tokenizer_path(jobs.PACKING_TOKENIZER)
    pieces = tokenize_into_pieces(
        documents(spark, enumerate(texts), partitions=1), path, 2048, 0
    )
    assert [piece.ids for piece in pieces.collect()] == list(map(ids_of, texts))


def test_pieces_match_tokenizer_output(spark, any_size, ids_of):
    rng = random.Random(6)
    texts = [generate_text(n, rng.randint(1, 700)) for n in range(150)]
    texts += ["a " * size for size in (2046, 2047, 2048, 4095)]
    rows = list(enumerate(texts)) + edge_case_rows()
    manifest = jobs.packing_manifest(
        with_conflicting_columns(documents(spark, rows))
    ).collect()

    expected = [
        (
            doc_id,
            byte_offset // 8192,
            byte_offset // 4,
            len(piece) // 4,
            zlib.crc32(piece),
        )
        for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in rows)
        for byte_offset in range(0, len(ids), 8192)
        for piece in [ids[byte_offset : byte_offset + 8192]]
    ]
    assert_same_rows([piece[:5] for piece in manifest], expected)
    assert (
        assert_contiguous_packing(manifest, 2048)
        <= math.ceil(sum(row[3] for row in expected) / 2048) + 1
    )


def test_documents_round_trip_through_sequences(spark, ids_of):
    texts = [generate_text(n, 3 * n) for n in range(40)]
    path = jobs.tokenizer_path(jobs.PACKING_TOKENIZER)
    packed = pack(
        tokenize_into_pieces(documents(spark, enumerate(texts)), path, 64, 0), 64
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    restored = defaultdict(bytes)
    for piece in packed.orderBy("piece").collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
        restored[piece.doc_id] += sequence.ids[
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
    assert restored == dict(enumerate(map(ids_of, texts)))


def test_duplicate_pieces_are_packed_into_different_sequences(spark):
    pieces = spark.createDataFrame([(n, 0, 5) for n in range(10)] * 2, PIECE_SCHEMA)
    packed = pack(
        pieces.selectExpr("*", "'old' AS offset", "'mine' AS _rank"), 20
    ).collect()
    assert assert_contiguous_packing(packed, 20) == 5
    assert (
        len({(piece.doc_id, piece.sequence_id, piece._rank) for piece in packed}) == 20
    )


@pytest.mark.parametrize("length", [None, 0, 21])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length from 1 to 20"):
        pack(spark.createDataFrame([(1, 0, length), (2, 0, 20)], PIECE_SCHEMA), 20)


def test_empty_input(spark):
    assert jobs.packing_manifest(documents(spark, [])).isEmpty()
