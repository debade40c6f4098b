"""Fuzzy string matching by edit distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.operators.parallel import repartition_without_coalescing

WILDCARD = " "


def find_closest_match(
    texts: DataFrame, candidates: DataFrame, max_edits: int, within: Sequence[str] = ()
) -> DataFrame:
    """Find the closest ``candidate`` for each ``text``, using ``within`` as the blocking key.

    Strings on both sides must not contain spaces. Ties go to the lexicographically smallest
    candidate, and texts with no candidate within ``max_edits`` are dropped.

    Two strings are within k edits if and only if they match a common pattern with k wildcards,
    each matching zero or one character. Only the smallest candidate per pattern is needed, which
    avoids pairwise comparisons no matter how many strings are similar.
    """
    pattern_index = (
        _generate_wildcard_patterns(
            candidates.select(*within, "candidate"), "candidate", max_edits
        )
        .groupBy(*within, "pattern")
        .agg(F.min("candidate").alias("candidate"))
    )
    edit_distance = F.length("pattern") - F.length(
        F.replace("pattern", F.lit(WILDCARD))
    )
    return (
        _generate_wildcard_patterns(texts.select(*within, "text"), "text", max_edits)
        .join(pattern_index, [*within, "pattern"])
        .groupBy(*within, "text")
        .agg(
            F.min(F.struct(edit_distance.alias("edit_distance"), "candidate")).alias(
                "nearest"
            )
        )
        .select(*within, "text", "nearest.candidate", "nearest.edit_distance")
    )


def _generate_wildcard_patterns(
    df: DataFrame, text_col: str, max_wildcards: int
) -> DataFrame:
    """Explode each string into every ``pattern`` it matches, adding wildcards left to right."""
    pattern = F.col("pattern")
    wildcard = F.lit(WILDCARD)
    end = F.length(pattern) + 1
    positions = F.sequence(
        end - F.length(F.substring_index(pattern, WILDCARD, -1)), end
    )
    insertions = F.transform(
        positions, lambda pos: F.overlay(pattern, wildcard, pos, 0)
    )
    substitutions = F.transform(
        positions, lambda pos: F.overlay(pattern, wildcard, pos, 1)
    )
    next_patterns = F.array_union(F.array_prepend(insertions, pattern), substitutions)

    # Repartition before exploding, because even a small input generates many patterns.
    patterns = repartition_without_coalescing(df, text_col).withColumn(
        "pattern", F.col(text_col)
    )
    for _ in range(max_wildcards):
        patterns = patterns.withColumn("pattern", F.explode(next_patterns))
    return patterns
