"""Column expressions for operators that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters, and the regex that matches a single word.
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_RARE_WHITESPACE = "\t\v\f\r"
_CUMSUM_CHUNK_SIZE = 128


def word_count(text: Column) -> Column:
    """Count the words in the text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def split_words(text: Column) -> Column:
    """Split text into words. Splitting on a single literal character avoids the regex engine."""
    normalized = text
    for char in _RARE_WHITESPACE:
        normalized = F.replace(normalized, F.lit(char), F.lit(" "))
    # Check first: ``contains`` is much cheaper than ``replace``, even when there is no match.
    normalized = F.when(
        reduce(or_, map(text.contains, _RARE_WHITESPACE)), normalized
    ).otherwise(text)
    return F.array_remove(
        F.split(F.replace(normalized, F.lit("\n"), F.lit(" ")), " "), ""
    )


def slice_array(items: Column, start: Column, end: Column) -> Column:
    """Return ``items[start:end]``, which must be non-empty.

    Avoids ``slice``, which copies the whole array when used inside a lambda.
    """
    return F.transform(F.sequence(start, end - 1), lambda index: items[index])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if lambdas in the body reuse it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def cumulative_sums(numbers: Column) -> Column:
    """Compute the cumulative sums of a non-empty integer array.

    Appending to an array copies it, so long arrays are summed in chunks.
    """

    def get_last(items: Column) -> Column:
        return F.element_at(items, -1)

    def append_running_sum(sums: Column, number: Column) -> Column:
        return F.array_append(sums, get_last(sums) + number)

    def compute_chunked_sums(values: Column) -> Column:
        def append_chunk_sums(chunks: Column, start: Column) -> Column:
            chunk = F.slice(values, start, _CUMSUM_CHUNK_SIZE)
            sums = F.aggregate(
                chunk, F.array(get_last(get_last(chunks))), append_running_sum
            )
            return F.array_append(chunks, F.slice(sums, 2, _CUMSUM_CHUNK_SIZE))

        chunk_starts = F.sequence(F.lit(1), F.size(values), F.lit(_CUMSUM_CHUNK_SIZE))
        chunks = F.aggregate(
            chunk_starts, F.array(F.array(F.lit(0))), append_chunk_sums
        )
        return F.slice(F.flatten(chunks), 2, F.size(values))

    return let(numbers, compute_chunked_sums)
