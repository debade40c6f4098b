"""Pack pieces into training sequences using the minimum bin slack heuristic.

Each bin starts with the longest remaining piece (Fleszar and Hindi, 2002). A bitset subset-sum over
the available lengths finds the fullest way to complete it (Gupta and Ho, 1999), and those pieces
are removed. The search needs only a histogram of piece lengths, whose size is bounded by the
sequence length, so one global plan covers a corpus of any size and avoids a partially filled bin
per shard. Pieces are then assigned to slots by rank.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.names import column, unique_column_name
from wardwatch.llm.batches import materialize_in_small_batches
from wardwatch.operators.joins import lookup_join
from wardwatch.operators.running import with_position
from wardwatch.sources.scratch import leaves_only_its_result

_SLOT_FIELDS = ("first_rank", "end_rank", "first_sequence", "bins", "offset")


def find_fullest_bin(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return piece counts by length for the fullest bin that contains the longest piece.

    ``available`` must be ordered by descending length. Ties favor longer pieces, because short ones
    are more useful for filling later bins.
    """
    longest = next(iter(available))
    free_space = capacity - longest
    mask, reachable_sums = (2 << free_space) - 1, 1
    steps = []
    for length, count in available.items():
        if reachable_sums >> free_space:
            break
        remaining = min(count - (length == longest), free_space // length)
        group_size = 1
        # Binary splitting: groups of 1, 2, 4, ... pieces can represent any count.
        while group_size := min(group_size, remaining):
            steps.append((length, group_size, reachable_sums))
            reachable_sums |= (reachable_sums << length * group_size) & mask
            remaining = remaining - group_size
            group_size = 2 * group_size

    pattern = Counter({longest: 1})
    target_sum = reachable_sums.bit_length() - 1
    for length, group_size, previous_sums in reversed(steps):
        if not previous_sums >> target_sum & 1:
            pattern[length] += group_size
            target_sum -= length * group_size
    return pattern


def generate_bin_patterns(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield ``(pattern, num_bins)`` pairs until all pieces in ``counts`` are packed.

    A pattern stays optimal while enough of its pieces remain, so all its bins are emitted at once.
    """
    available = dict(sorted(counts.items(), reverse=True))
    while available:
        pattern = find_fullest_bin(available, capacity)
        num_bins = min(
            available[length] // per_bin for length, per_bin in pattern.items()
        )
        for length, per_bin in pattern.items():
            available[length] -= per_bin * num_bins
            if not available[length]:
                del available[length]
        yield pattern, num_bins


@leaves_only_its_result
def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by ``length``, adding zero-based, contiguous ``sequence_id`` and ``offset``.

    Every row, including duplicates, is assigned exactly once. Rows of equal length are ordered by
    ``doc_id`` and ``piece``, so the result is deterministic. Other columns are preserved unless
    they share a name with an added column. Empty input produces empty output. Raises ValueError if
    a length is null or outside 1 to ``capacity``.
    """
    df = materialize_in_small_batches(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    rank_col = unique_column_name("rank", df)
    slot_col = unique_column_name("slot", df)
    slots = df.sparkSession.createDataFrame(_build_slot_table(counts, capacity))
    slots = slots.select("length", F.struct(*_SLOT_FIELDS).alias(slot_col))
    ranked = with_position(df, ["length", "doc_id", "piece"], rank_col)
    first_rank, end_rank, first_sequence, num_bins, offset = (
        F.col(slot_col)[name] for name in _SLOT_FIELDS
    )
    # Copies of a document have adjacent ranks, so round-robin puts them in different sequences.
    relative_rank = F.col(rank_col) - first_rank
    return (
        lookup_join(ranked, slots, ["length"])
        .filter((F.col(rank_col) >= first_rank) & (F.col(rank_col) < end_rank))
        .select(
            *map(column, df.columns),
            (first_sequence + relative_rank % num_bins).alias("sequence_id"),
            (offset + F.floor(relative_rank / num_bins) * F.col("length")).alias(
                "offset"
            ),
        )
    )


def _build_slot_table(counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Map rank ranges to sequences and start offsets, with one row per pattern and length."""
    lengths = sorted(counts)
    next_rank = dict(
        zip(lengths, accumulate((counts[length] for length in lengths), initial=0))
    )
    slots, first_sequence = [], 0
    for pattern, num_bins in generate_bin_patterns(counts, capacity):
        offset = 0
        for length, per_bin in pattern.items():
            first_rank = next_rank[length]
            next_rank[length] += per_bin * num_bins
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    first_sequence,
                    num_bins,
                    offset,
                )
            )
            offset += per_bin * length
        first_sequence += num_bins
    names = ["length", *_SLOT_FIELDS]
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(names)).T), names=names
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece offsets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("parts.offset").alias("offsets"),
            F.col("parts.doc_id").alias("doc_ids"),
        )
    )
