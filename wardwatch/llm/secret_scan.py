"""Secret detection using known patterns and sliding-window Shannon entropy.

The scan is a single per-row expression that runs entirely in the JVM and needs no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.expressions import let, cumulative_sums

# Matches an assignment to a credential keyword. Group 2 captures the value.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 6
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
LONG_HEX_PATTERN = r"[0-9a-f]{24,}"
PATTERN_KINDS = ("assign", "access", "hex")

# Fixed-point scale for sums of c * log2(c), so sliding the window accumulates no rounding error.
_UNITS_PER_BIT = 10**9


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule: flag a run of ``alphabet`` if any ``window`` reaches ``min_bits`` per character.

    Classes of the same kind share an alphabet, and their findings are deduplicated.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


_BASE32 = string.ascii_uppercase + "234567"
_BASE64 = string.ascii_letters + string.digits + "+/_-"
_LOWER36 = string.ascii_lowercase + string.digits
_UPPER36 = string.ascii_uppercase + string.digits

# Each threshold is somewhat below the mean entropy of a random window. By kind, the means are 3.4,
# 3.8, 4.0, 3.8 and 3.8 bits for 20 characters, and 3.2, 3.6, 3.8, 3.6 and 3.6 bits for 16.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_hex", string.hexdigits, 16, 2.7),
    CharacterClass("entropy_base32", _BASE32, 20, 3.5),
    CharacterClass("entropy_base32", _BASE32, 16, 3.1),
    CharacterClass("entropy_base64", _BASE64, 20, 3.8),
    CharacterClass("entropy_base64", _BASE64, 16, 3.45),
    CharacterClass("entropy_lower36", _LOWER36, 20, 3.4),
    CharacterClass("entropy_lower36", _LOWER36, 16, 3.15),
    CharacterClass("entropy_upper36", _UPPER36, 20, 3.4),
    CharacterClass("entropy_upper36", _UPPER36, 16, 3.15),
)

ALLOW_LIST = (
    # Numbers, and single-case words or constants.
    r"^[0-9/_+-]+$",
    r"^[A-Z/_+-]+$",
    r"^[A-Z]?[a-z/_+-]+$",
    # Identifiers and paths made of words and short numbers.
    r"^(?:[A-Z]{1,5}[a-z]{2,}+|[a-z]{3,}+|v?[0-9]{1,8}+(?![A-Za-z])|[/_+-])++$",
    # UUIDs, and Subresource Integrity hashes in web pages and lock files.
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(?:1|256|384|512)-",
    # Placeholders, and sequential digits or letters.
    r"(?i)example|sample|dummy|placeholder|changeme",
    r"(?i)012345678|123456789|abcdefghi",
)


def with_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of every finding in the full ``text``.

    Offsets are in code points and ``end`` is exclusive. Findings are sorted by start, then by kind:
    :data:`PATTERN_KINDS` first, then ``char_classes``. Findings of the same kind never overlap. A
    pattern finding spans the full match. An entropy finding spans a full run of the class's
    alphabet, and is suppressed if any ``allow_list`` regex matches within that run.

    Null or empty text has no findings. Rows are scanned independently, including duplicates. An
    existing ``secrets`` column is replaced; other columns are preserved.
    """
    text = F.coalesce("text", F.lit(""))

    def has_min_value_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    span_arrays = [
        _find_match_spans(text, ASSIGNMENT_PATTERN, has_min_value_length),
        _find_match_spans(text, ACCESS_KEY_PATTERN),
        _find_match_spans(text, LONG_HEX_PATTERN),
    ]
    span_arrays += [
        _find_high_entropy_spans(text, char_class, allow_list)
        for char_class in char_classes
    ]
    kinds = F.lit([*PATTERN_KINDS, *(char_class.kind for char_class in char_classes)])

    def add_kind_rank(spans: Column, index: Column) -> Column:
        rank = F.array_position(kinds, kinds[index]).cast("int") - 1
        return F.transform(
            spans, lambda span: _struct(start=span["start"], rank=rank, end=span["end"])
        )

    def deduplicate_sorted(spans: Column) -> Column:
        return F.filter(spans, lambda span, i: ~span.eqNullSafe(F.get(spans, i - 1)))

    def to_finding(span: Column) -> Column:
        return _struct(kind=kinds[span["rank"]], start=span["start"], end=span["end"])

    sorted_spans = F.sort_array(
        F.flatten(F.transform(F.array(*span_arrays), add_kind_rank))
    )
    return docs.withColumn(
        "secrets", F.transform(let(sorted_spans, deduplicate_sorted), to_finding)
    )


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum entropy, in bits per character, over all windows of ``run``.

    ``run`` must be at least one window long. Each step updates the counts of the incoming and
    outgoing characters and adjusts the sum of ``c * log2(c)``. The initial window is all padding.
    """
    size = char_class.window
    alphabet = char_class.alphabet
    terms = [
        round(count * math.log2(count or 1) * _UNITS_PER_BIT)
        for count in range(size + 1)
    ]
    increments = F.lit([terms[count + 1] - terms[count] for count in range(size)]).cast(
        "array<bigint>"
    )
    initial_total = F.lit(terms[size]).cast("bigint")

    def find_min_total(codes: Column) -> Column:
        def advance_window(state: Column, index: Column) -> Column:
            incoming = codes[index + size]
            outgoing = codes[index]
            counts = state["counts"]
            delta = increments[counts[incoming]] - increments[counts[outgoing] - 1]
            total = state["total"] + F.when(incoming != outgoing, delta).otherwise(0)
            updated_counts = F.transform(
                counts,
                lambda n, code: n
                + (code == incoming).cast("int")
                - (code == outgoing).cast("int"),
            )
            min_total = F.least(state["lowest"], F.when(index >= size - 1, total))
            return _struct(counts=updated_counts, total=total, lowest=min_total)

        initial_counts = F.concat(
            F.lit([size]), F.array_repeat(F.lit(0), len(alphabet))
        )
        initial_state = _struct(
            counts=initial_counts, total=initial_total, lowest=initial_total
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.length(run) - 1), initial_state, advance_window
        )["lowest"]

    codes = F.transform(
        F.split(run, ""), lambda char: F.position(char, F.lit(alphabet))
    )
    min_total = let(F.concat(F.array_repeat(F.lit(0), size), codes), find_min_total)
    return math.log2(size) - min_total / (size * _UNITS_PER_BIT)


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def is_secret(run: Column) -> Column:
        return ~run.rlike(allow_pattern) & (
            max_window_entropy(run, char_class) >= char_class.min_bits
        )

    return _find_match_spans(
        text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", is_secret
    )


def _find_match_spans(
    text: Column,
    pattern: str,
    predicate: Callable[[Column], Column] = lambda _: F.lit(True),
) -> Column:
    """Return ``start`` and ``end`` of each leftmost non-overlapping match passing ``predicate``."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        end_offsets = cumulative_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.zip_with(
            matches,
            end_offsets,
            lambda match, end: F.when(
                predicate(match), _struct(start=end - F.length(match), end=end)
            ),
        )
        accepted = F.filter(spans, lambda span: span.isNotNull())
        return F.when(F.size(matches) > 0, accepted).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
