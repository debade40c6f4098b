"""Normalization of names, addresses and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def neighborhood_key(name: Column | str) -> Column:
    """Build a join key by lowercasing the name and removing spaces and hyphens.

    Requests use ``Zedmere Quay`` while accidents use ``zedmere-quay``; both map to the same key.
    All other characters are preserved, including dots and non-breaking spaces.
    """
    return F.lower(F.replace(F.replace(name, F.lit(" ")), F.lit("-")))


def normalize_address(address: Column | str) -> Column:
    """Trim and uppercase the address, returning null if the result is empty."""
    return F.nullif(F.upper(F.trim(address)), F.lit(""))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphabetic words, dropping non-letters such as case numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def word_ngrams(word_column: str, most_words: Column | int) -> Column:
    """Return the distinct space-separated n-grams of 1 to ``most_words`` words."""
    num_words = F.size(word_column)

    def build_ngrams_at(_word: Column, index: Column) -> Column:
        lengths = F.sequence(F.lit(1), F.least(num_words - index, F.lit(most_words)))
        return F.transform(
            lengths, lambda n: F.array_join(F.slice(word_column, index + 1, n), " ")
        )

    return F.array_distinct(F.flatten(F.transform(word_column, build_ngrams_at)))
