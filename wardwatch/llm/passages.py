"""Detect duplicate passages by winnowing, regardless of line boundaries.

A window is a passage of the minimum match length. Its fingerprint is its minimizer, the first word
n-gram that starts with the smallest word hash, so identical windows always share a fingerprint.
Consecutive windows with the same minimizer position form a span; each has the minimizer at a
different offset, so no two are identical. A span that matches an earlier one is a full duplicate.
Windows are compared individually only when spans with the same fingerprint differ, such as at
passage boundaries.

Spark interprets lambdas but compiles generators and filters, so windows are exploded into rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.llm.expressions import let, split_words
from wardwatch.llm.identity import DOCUMENT_KEY, key_columns, join_on_document_key
from wardwatch.operators.joins import with_slice
from wardwatch.sources.scratch import leaves_only_its_result, materialize

# Longer n-grams give more fingerprints and fewer spurious matches. The result is unaffected.
_NGRAM_SIZE = 20
# Longer texts are winnowed in overlapping chunks so that no window row references the full text.
_WINDOWS_PER_CHUNK = 4096
# For most windows, comparing this many words is enough to show that the minimizer is unchanged.
_FAST_PATH_CHECKS = 8
_CONTENT_KEY = ("digest", "fingerprint")


@leaves_only_its_result
def repeated_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return the key and ``bounds`` of documents that repeat ``window`` or more consecutive words.

    ``bounds`` is a flat array of the start (inclusive) and end (exclusive) word offsets of each
    passage, in order. Overlapping passages are merged.
    """
    winnowed = materialize(winnow_spans(docs, window))
    spans = _find_shared_spans(winnowed)
    candidates = spans.filter(~F.col("repeated")).groupBy(*DOCUMENT_KEY)
    ranges = F.struct(
        _collect_window_ranges()["first"].alias("firsts"),
        _collect_window_ranges()["last"].alias("lasts"),
    )
    windows = _hash_candidate_windows(
        docs, materialize(candidates.agg(ranges.alias("ranges"))), window
    )
    windows = find_later_duplicates(windows, "first", winnowed)
    windows = windows.select(*DOCUMENT_KEY, "first", F.col("first").alias("last"))

    def merge_ranges(sorted_ranges: Column) -> Column:
        def get_outer_bounds(current: Column, index: Column) -> Column:
            start = current["first"]
            end = current["last"] + window
            overlaps_previous = F.get(sorted_ranges, index - 1)["last"] + window > start
            overlaps_next = F.get(sorted_ranges, index + 1)["first"] < end
            return F.array(
                F.when(overlaps_previous, None).otherwise(start),
                F.when(overlaps_next, None).otherwise(end),
            )

        return F.array_compact(F.flatten(F.transform(sorted_ranges, get_outer_bounds)))

    duplicates = spans.filter("repeated").select(windows.columns).union(windows)
    return duplicates.groupBy(*DOCUMENT_KEY).agg(
        let(_collect_window_ranges(), merge_ranges).alias("bounds")
    )


def find_later_duplicates(
    df: DataFrame, position_col: str, fingerprints: DataFrame
) -> DataFrame:
    """Return rows whose ``digest`` and ``fingerprint`` occur in an earlier document or position.

    To handle skew, rows whose fingerprint is a hot key in ``fingerprints`` are ranked within
    slices, and the first rows of the slices are then ranked against each other.
    """
    salted = with_slice(df, ["fingerprint"], "slice", fingerprints)
    flagged = salted.withColumn(
        "repeated", _is_later_occurrence([*_CONTENT_KEY, "slice"], position_col)
    )
    flagged = materialize(
        flagged.filter(F.col("repeated") | F.isnotnull("slice")).drop("slice")
    )
    first_per_slice = flagged.filter("NOT repeated").withColumn(
        "repeated", _is_later_occurrence(_CONTENT_KEY, position_col)
    )
    return flagged.union(first_per_slice).filter("repeated").drop("repeated")


def _is_later_occurrence(partition_cols: Sequence[str], position_col: str) -> Column:
    """Flag later occurrences. Copies of one document tie, so they do not flag each other."""
    return (
        F.rank().over(
            Window.partitionBy(*partition_cols).orderBy(*DOCUMENT_KEY, position_col)
        )
        > 1
    )


def winnow_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return each span's ``fingerprint``, ``digest``, and ``first`` and ``last`` window offsets."""
    hashes, first, last, minimizer_pos = map(
        F.col, ("hashes", "first", "last", "chosen")
    )
    last_window = F.size(hashes) - window
    incoming_pos = first + (_ngrams_per_window(window) - 1)
    # When the minimizer changes, skip the scan if the incoming hash is less than the outgoing one.
    incoming_is_min = F.get(hashes, incoming_pos) < F.get(hashes, first - 1)
    new_minimizer_pos = F.when(incoming_is_min, incoming_pos).otherwise(
        _minimizer_position(hashes, first, window)
    )
    spans = (
        _hash_word_chunks(docs, window)
        .withColumn("first", F.explode(F.sequence(F.lit(0), last_window)))
        .filter((first == 0) | _minimizer_changes(hashes, first, window))
        .withColumns({"chosen": new_minimizer_pos, "last": first})
        .withColumn("smallest", F.get(hashes, minimizer_pos))
    )
    # Binary search for the span's end, just before its minimizer leaves or a smaller hash enters.
    for power in reversed(range((_ngrams_per_window(window) - 1).bit_length())):
        incoming_hashes = F.slice(
            hashes, last + (_ngrams_per_window(window) + 1), 2**power
        )
        can_extend = (last + 2**power <= minimizer_pos) & (
            F.array_min(incoming_hashes) >= F.col("smallest")
        )
        spans = spans.withColumn(
            "last", F.when(can_extend, last + 2**power).otherwise(last)
        )

    return spans.withColumn("last", F.least(last, last_window)).select(
        *DOCUMENT_KEY,
        _fingerprint(hashes, minimizer_pos, window),
        _digest(hashes, first, last, minimizer_pos, window),
        (F.col("start") + first).alias("first"),
        (F.col("start") + last).alias("last"),
    )


@leaves_only_its_result
def _find_shared_spans(winnowed: DataFrame) -> DataFrame:
    """Return spans that are full duplicates (``repeated``) or may contain duplicate windows."""
    spans = with_slice(winnowed, ["fingerprint"], "slice", winnowed)
    location_cols = [*DOCUMENT_KEY, "first"]
    window_spec = Window.partitionBy("fingerprint", "slice").orderBy(
        "digest", *location_cols
    )
    full_partition = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def matches_previous(*names: str) -> Column:
        return reduce(
            and_,
            (F.lag(name).over(window_spec).eqNullSafe(F.col(name)) for name in names),
        )

    # Spans unresolved within a slice fall back to the per-window comparison across all slices.
    is_candidate = F.isnotnull("slice") | (
        F.min("digest").over(full_partition) != F.max("digest").over(full_partition)
    )
    flags = {
        "varied": is_candidate,
        "repeated": matches_previous("digest"),
        "same_place": matches_previous(*location_cols),
    }
    return (
        spans.withColumns(flags)
        .filter("(repeated OR varied) AND NOT same_place")
        .select(*location_cols, "last", "repeated")
    )


def _hash_candidate_windows(
    docs: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Compute ``fingerprint`` and ``digest`` for each window in the candidates' ``ranges``."""

    def hash_ranges(words: Column) -> Column:
        def hash_range(first: Column, last: Column) -> Column:
            positions = F.sequence(first, last + (window - 1))
            word_hashes = F.transform(
                positions, lambda position: F.xxhash64(words[position])
            )
            return F.struct(first.alias("start"), word_hashes.alias("hashes"))

        return F.zip_with("ranges.firsts", "ranges.lasts", hash_range)

    hashes, offset, minimizer_pos = map(F.col, ("hashes", "at", "chosen"))
    docs_with_ranges = join_on_document_key(
        docs.select("doc_id", "text"), candidates, "ranges", "ranges"
    )
    return (
        docs_with_ranges.filter(F.col("ranges").isNotNull())
        .select(*key_columns(), "text", "ranges")
        .select(*DOCUMENT_KEY, F.inline(let(split_words(F.col("text")), hash_ranges)))
        .withColumn("chosen", _minimizer_position(hashes, F.lit(0), window))
        .select("*", _fingerprint(hashes, minimizer_pos, window))
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.size(hashes) - window)))
        .select("*", _digest(hashes, offset, offset, minimizer_pos, window))
        .select(*DOCUMENT_KEY, *_CONTENT_KEY, (F.col("start") + offset).alias("first"))
    )


def _collect_window_ranges() -> Column:
    """Collect a document's window ranges in order, identifying windows by start word offset."""

    def unpack_range(packed_range: Column) -> Column:
        first = F.shiftright(packed_range, 32).cast("int")
        delta = (packed_range % 2**32).cast("int")
        return F.struct(first.alias("first"), (first + delta).alias("last"))

    # Pack each range into a bigint, which is much cheaper to collect and sort than a struct.
    packed = F.shiftleft(F.col("first").cast("bigint"), 32) + (
        F.col("last") - F.col("first")
    )
    return F.transform(F.sort_array(F.collect_set(packed)), unpack_range)


def _hash_word_chunks(docs: DataFrame, window: int) -> DataFrame:
    """Return chunks of word ``hashes`` and their ``start``. Each window is in exactly one chunk."""
    hashes = F.transform(split_words(F.col("text")), lambda word: F.xxhash64(word))
    starts = F.sequence(F.lit(0), F.size("hashes") - window, F.lit(_WINDOWS_PER_CHUNK))
    chunk = F.slice("hashes", F.col("start") + 1, _WINDOWS_PER_CHUNK + window - 1)
    chunk = F.when(F.size("hashes") > _WINDOWS_PER_CHUNK, chunk).otherwise(
        F.col("hashes")
    )
    # Wrap the hashes in a generator, or the pushed-down filter would split and hash the text again.
    return (
        docs.select(*key_columns(), "text")
        .select(*DOCUMENT_KEY, F.explode(F.array(hashes)).alias("hashes"))
        .filter(F.size("hashes") >= window)
        .withColumn("start", F.explode(starts))
        .select(*DOCUMENT_KEY, "start", chunk.alias("hashes"))
    )


def _minimizer_position(hashes: Column, first: Column, window: int) -> Column:
    """Return the position of the fingerprint n-gram for the window starting at ``first``."""
    candidates = F.slice(hashes, first + 1, _ngrams_per_window(window))
    return first + F.array_position(candidates, F.array_min(candidates)).cast("int") - 1


def _minimizer_changes(hashes: Column, first: Column, window: int) -> Column:
    """Check whether :func:`_minimizer_position` at ``first`` differs from the previous window's."""
    num_shared = _ngrams_per_window(window) - 1
    if not num_shared:
        return F.lit(True)
    outgoing = F.get(hashes, first - 1)
    incoming = F.get(hashes, first + num_shared)
    fast_path_min = F.least(
        incoming,
        *(F.get(hashes, first + i) for i in range(min(num_shared, _FAST_PATH_CHECKS))),
    )
    shared_min = F.array_min(F.slice(hashes, first + 1, num_shared))
    has_changed = F.when(outgoing <= incoming, outgoing <= shared_min).otherwise(
        incoming < shared_min
    )
    return F.when(F.least(outgoing, incoming) <= fast_path_min, has_changed).otherwise(
        False
    )


def _fingerprint(hashes: Column, minimizer_pos: Column, window: int) -> Column:
    return F.xxhash64(
        F.slice(hashes, minimizer_pos + 1, min(window, _NGRAM_SIZE))
    ).alias("fingerprint")


def _digest(
    hashes: Column, first: Column, last: Column, minimizer_pos: Column, window: int
) -> Column:
    """Hash the words surrounding the fingerprint in the windows from ``first`` to ``last``."""
    ngram_size = min(window, _NGRAM_SIZE)
    prefix = F.slice(hashes, first + 1, minimizer_pos - first)
    suffix = F.slice(
        hashes,
        minimizer_pos + (ngram_size + 1),
        last - minimizer_pos + (window - ngram_size),
    )
    return F.xxhash64(minimizer_pos - first, prefix, suffix).alias("digest")


def _ngrams_per_window(window: int) -> int:
    return window - min(window, _NGRAM_SIZE) + 1
