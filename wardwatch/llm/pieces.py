"""Tokenize documents into pieces that fit in a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wardwatch.llm.batches import release_freed_memory, system_allocator
from wardwatch.llm.pretokens import (
    PreTokens,
    encode_pre_tokens,
    load_tokenizer,
    build_splitter,
    rebatch_by_text_size,
)

ID_TYPE = np.dtype("<u4")

# Limits on each Python worker's token id cache: number of entries and pre-token length in bytes.
MOST_REMEMBERED = 1_000_000
MAX_CACHED_PRE_TOKEN_LENGTH = 32
# A lookup scans the entire cache, so several text slices are batched into one lookup.
_SLICES_PER_LOOKUP = 5
_PRE_TOKENS_PER_CALL = 400
_CACHE_SCHEMA = pa.schema({"pre_token": pa.string(), "ids": pa.binary()})


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into pieces of at most ``max_length``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Only a document's last piece can be shorter than the limit.

    Null or empty text produces one piece containing only ``eos_id``. Each row is tokenized
    independently, even if its id is null or duplicated. Other columns are ignored, and empty input
    produces empty output.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    splitter = build_splitter(tokenizer)
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
    # Each worker deserializes a broadcast once, so all its tasks share the same cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer, []))

    def pre_tokenize(batch: pa.RecordBatch) -> tuple[pa.Array, PreTokens]:
        # Copy the document ids, since a view would keep the whole batch's texts in memory.
        return pa.concat_arrays([batch["doc_id"]]), splitter.split(batch["text"])

    def encode_group(
        group: list[tuple[pa.Array, PreTokens]],
    ) -> Iterator[pa.RecordBatch]:
        encoded = _encode_with_cache(
            pa.concat_arrays([pre_tokens.distinct for _, pre_tokens in group]),
            *broadcast_state.value,
        )
        for doc_ids, pre_tokens in group:
            parts = pa.LargeListArray.from_arrays(
                pre_tokens.offsets, encoded.take(pre_tokens.codes)
            )
            ids = pc.binary_join_element_wise(
                pc.binary_join(parts, b""), eos_bytes, b""
            )
            yield _split_into_pieces(doc_ids, ids, max_length)
            encoded = encoded[len(pre_tokens.distinct) :]

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with system_allocator():
            slices = map(pre_tokenize, rebatch_by_text_size(batches))
            while group := list(islice(slices, _SLICES_PER_LOOKUP)):
                release_freed_memory()
                yield from encode_group(group)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        tokenize,
        f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary",
    )


def _encode_with_cache(
    pre_tokens: pa.Array, tokenizer: Tokenizer, cache: list[pa.RecordBatch]
) -> pa.Array:
    """Return each pre-token's ids, encoding cache misses and caching them within the limits."""
    dict_encoded = pre_tokens.dictionary_encode()
    distinct = dict_encoded.dictionary
    cached = pa.Table.from_batches(cache, _CACHE_SCHEMA)
    match_indices = pc.index_in(cached["pre_token"], distinct)
    hits = match_indices.drop_null().to_numpy()
    misses = np.delete(np.arange(len(distinct)), hits)

    uncached, encoded = distinct.take(misses), []
    for start in range(0, len(uncached), _PRE_TOKENS_PER_CALL):
        batch = uncached.slice(start, _PRE_TOKENS_PER_CALL).to_pylist()
        encoded.append(pa.array(encode_packed_ids(tokenizer, batch), pa.binary()))
    new_ids = pa.chunked_array(encoded, pa.binary()).combine_chunks()
    if free_slots := MOST_REMEMBERED - len(cached):
        cacheable = pc.indices_nonzero(
            pc.less_equal(pc.binary_length(uncached), MAX_CACHED_PRE_TOKEN_LENGTH)
        )
        cache.append(
            pa.record_batch([uncached, new_ids], _CACHE_SCHEMA).take(
                cacheable[:free_slots]
            )
        )

    ids = pa.concat_arrays(
        [*cached["ids"].filter(match_indices.is_valid()).chunks, new_ids]
    )
    return ids.take(
        np.argsort(np.concatenate([hits, misses]))[dict_encoded.indices.to_numpy()]
    )


def encode_packed_ids(tokenizer: Tokenizer, pre_tokens: list[str]) -> list[bytes]:
    """Return each pre-token's ids as bytes. Encoding plain words as one text halves their cost."""
    words = [
        pre_token
        for pre_token in pre_tokens
        if pre_token[0] == " " and pre_token[1:].isalpha()
    ]
    words_encoding = tokenizer.encode("".join(words), add_special_tokens=False)
    end_offsets = (
        np.bincount(np.array(words_encoding.word_ids, int)).cumsum() * ID_TYPE.itemsize
    ).tolist()
    ids_by_pre_token = {}
    if len(end_offsets) == len(words):
        ids = np.array(words_encoding.ids, ID_TYPE).tobytes()
        ids_by_pre_token.update(
            zip(words, [ids[start:end] for start, end in pairwise([0, *end_offsets])])
        )
    remaining = [
        pre_token for pre_token in pre_tokens if pre_token not in ids_by_pre_token
    ]
    for pre_token, encoding in zip(remaining, encode_pre_tokens(tokenizer, remaining)):
        ids_by_pre_token[pre_token] = np.array(encoding.ids, ID_TYPE).tobytes()
    return [ids_by_pre_token[pre_token] for pre_token in pre_tokens]


def _split_into_pieces(
    doc_ids: pa.Array, encoded_docs: pa.Array, max_length: int
) -> pa.RecordBatch:
    max_bytes = max_length * ID_TYPE.itemsize
    row_indices, piece_indices, ids = zip(
        *(
            (row_index, start // max_bytes, data[start : start + max_bytes])
            for row_index, data in enumerate(encoded_docs.to_pylist())
            for start in range(0, len(data), max_bytes)
        )
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(pa.array(row_indices)),
            "piece": pa.array(piece_indices, pa.int32()),
            "start": np.array(piece_indices, np.int64) * max_length,
            "length": np.array(list(map(len, ids)), np.int64) // ID_TYPE.itemsize,
            "ids": pa.array(ids, pa.binary()),
        }
    )
