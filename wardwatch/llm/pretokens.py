"""Split texts into pre-tokens so that each distinct pre-token is encoded only once.

GPT-2 and CLIP style BPE tokenizers never merge across the start of whitespace, or across a
transition between letters, numbers and punctuation, so texts are split at those boundaries.
Boundaries that depend on the tokenizer or its Unicode version are left for the tokenizer to handle.
Either way, the tokens are the same as when encoding the whole text.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

# Texts are processed in slices of about this size to bound each task's working memory.
SLICE_BYTES = 1024**2
_PRE_TOKENS_PER_CALL = 10_000

UNSURE, SPACE, LETTER, NUMBER, PUNCTUATION = range(5)
_KIND_OF_CATEGORY = {"L": LETTER, "N": NUMBER, "P": PUNCTUATION, "S": PUNCTUATION}
_MAX_CLASSIFIED_CODE_POINT = 0xFFFF
# Unicode's White_Space characters.
_WHITESPACE_CODE_POINTS = {
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
}
_WHITESPACE_CODE_POINTS |= {0x2028, 0x2029, 0x202F, 0x205F, 0x3000}
# Sample text covering every boundary type, used to validate that a tokenizer is compatible.
_PROBE_TEXT = "It's 9am,  e.g.\n\n(42.5%) x1y; Été!\tA-b_c.\n(Über)\xa0 中文。end.  "


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` file without truncation or padding. Only the caller needs the file."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_pre_tokens(
    tokenizer: Tokenizer, pre_tokens: Sequence[str]
) -> Iterator[Encoding]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for start in range(0, len(pre_tokens), _PRE_TOKENS_PER_CALL):
        batch = pre_tokens[start : start + _PRE_TOKENS_PER_CALL]
        yield from tokenizer.encode_batch_fast(batch, add_special_tokens=False)


def rebatch_by_text_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about :data:`SLICE_BYTES` of ``text``."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        _, start_rows, row_counts = np.unique(
            end_offsets // SLICE_BYTES, return_index=True, return_counts=True
        )
        yield from map(batch.slice, start_rows, row_counts)


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens.

    Text ``i`` consists of ``distinct[code]`` for each code in ``codes[offsets[i]:offsets[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class PreTokenSplitter:
    """Splits texts into pre-tokens at character class boundaries."""

    kinds: np.ndarray

    def split(self, texts: pa.Array) -> PreTokens:
        """Return the pre-tokens of each text. Null and empty texts have none."""
        byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
        text_offsets = np.concatenate([[0], np.cumsum(byte_lengths, dtype=np.int64)])
        joined = "".join(texts.drop_null().to_pylist())
        data = joined.encode()

        char_classes = self.kinds.take(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), mode="clip"
        )
        before = char_classes[:-1]
        after = char_classes[1:]
        split_mask = np.ones(len(char_classes) + 1, bool)
        split_mask[1:-1] = (before != after) & (
            (after == SPACE) | ((before > SPACE) & (after > SPACE))
        )
        is_boundary = np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
        is_boundary[is_boundary.copy()] = split_mask
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        pre_tokens = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
        )
        encoded = pre_tokens.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.string())
        return PreTokens(
            distinct,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )


def build_splitter(tokenizer: Tokenizer) -> PreTokenSplitter:
    """Build a splitter. Raises ValueError if the tokenizer merges across the probe's splits."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    char_classes = _build_char_class_table().copy()
    # Contractions and special tokens mix punctuation with letters and must not be split.
    protected_code_points = [
        ord(char)
        for char in "'" + "".join(added_tokens)
        if ord(char) <= _MAX_CLASSIFIED_CODE_POINT
    ]
    char_classes[
        [
            code_point
            for code_point in protected_code_points
            if char_classes[code_point] in (NUMBER, PUNCTUATION)
        ]
    ] = UNSURE
    splitter = PreTokenSplitter(char_classes)

    probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
    pre_tokens = splitter.split(pa.array([probe]))
    expected, *parts = encode_pre_tokens(
        tokenizer, [probe, *pre_tokens.distinct.take(pre_tokens.codes).to_pylist()]
    )
    if expected.ids != [token_id for part in parts for token_id in part.ids]:
        raise ValueError(
            "This tokenizer merges across white space or kinds of characters"
        )
    return splitter


@cache
def _build_char_class_table() -> np.ndarray:
    return np.array(
        [
            _classify_char(chr(code_point))
            for code_point in range(_MAX_CLASSIFIED_CODE_POINT + 1)
        ],
        np.uint8,
    )


def _classify_char(char: str) -> int:
    """Return a character's class, or ``UNSURE`` if Unicode version or normalization affects it."""
    if ord(char) in _WHITESPACE_CODE_POINTS:
        return SPACE
    forms = char + unicodedata.normalize("NFC", char).lower()
    categories = [
        unicodedata.ucd_3_2_0.category(char),
        *map(unicodedata.category, forms),
    ]
    char_classes = {
        _KIND_OF_CATEGORY.get(category[0], UNSURE) for category in categories
    }
    return char_classes.pop() if len(char_classes) == 1 else UNSURE
