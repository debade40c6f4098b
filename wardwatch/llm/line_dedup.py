"""Deduplicate runs of lines using winnowing (Schleimer et al., SIGMOD 2003).

A window is a run of lines of the minimum qualifying length. The minimum line hash in each window
is selected as a fingerprint, so identical runs are guaranteed to share one. Positions are joined
on fingerprint, and only those with a repeated fingerprint are extended to the surrounding lines.
Grouping identical extensions finds each first occurrence without pairwise comparison, and
overlapping extensions together cover longer runs.

Runs that meet the word threshold, whole lines or not, are found by :mod:`wardwatch.llm.passages`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.expressions import (
    WHITE_SPACE,
    WORD_PATTERN,
    slice_array,
    let,
    cumulative_sums,
    split_words,
)
from wardwatch.llm.identity import DOCUMENT_KEY, key_columns, join_on_document_key
from wardwatch.llm.passages import find_later_duplicates, repeated_passages
from wardwatch.operators.joins import salted_join
from wardwatch.sources.scratch import leaves_only_its_result, materialize

_KEPT, _OPENS, _CONTINUES = range(3)


@dataclass(frozen=True)
class MinRunLength:
    """Line and word thresholds. A run qualifies for deduplication if it meets either one."""

    lines: int = 3
    words: int = 50

    @property
    def window(self) -> int:
        """Window size in lines. A run this long always qualifies, as each line has a word."""
        return min(self.lines, self.words)

    @property
    def longest_extension(self) -> int:
        """Maximum extension length in lines: enough to qualify and to cover longer runs by overlap."""
        return max(self.window, 2)


def delete_repeated_lines(
    docs: DataFrame,
    shortest: MinRunLength = MinRunLength(),
    name: str = "deleted_lines",
) -> DataFrame:
    """Remove runs of lines or words from ``text`` that meet ``shortest`` and also occur earlier.

    Occurrences are ordered by ``doc_id`` (nulls first), then text hash, then position in the text.
    Lines are compared after trimming, and words regardless of the whitespace or line breaks between
    them. Blank lines neither count toward a run nor break it, and are removed only when inside one.
    A line where a run of words starts or ends keeps its remaining words. The added column ``name``
    holds the zero-based numbers of the lines that were fully or partially removed.

    All rows are returned. Null text stays null, and fully duplicated text becomes empty. Rows with
    the same id and text are treated as one document. Other columns are unchanged.
    """
    joined = join_on_document_key(docs, _find_repeats(docs, shortest), "repeats", name)
    dedup_col = F.col(name)
    rewritten = let(
        F.split("text", "\n"), lambda lines: _remove_repeats(lines, dedup_col)
    )
    # Use a generator (explode) so downstream filters do not each re-evaluate the rewrite.
    cleaned = joined.withColumn(
        name, F.explode(F.array(F.when(dedup_col.isNotNull(), rewritten)))
    )
    return cleaned.withColumns(
        {
            "text": F.coalesce(dedup_col["text"], "text"),
            name: F.coalesce(dedup_col["deleted"], F.array()),
        }
    )


@leaves_only_its_result
def _find_repeats(docs: DataFrame, shortest: MinRunLength) -> DataFrame:
    """Return document keys with a ``repeats`` struct of duplicate ``lines`` and passage ``bounds``."""
    passages = repeated_passages(docs, shortest.words)
    repeats = repeated_lines(docs, shortest).unionByName(
        passages, allowMissingColumns=True
    )
    fields = (
        F.flatten(F.collect_list(field)).alias(field) for field in ("lines", "bounds")
    )
    return repeats.groupBy(*DOCUMENT_KEY).agg(F.struct(*fields).alias("repeats"))


def _remove_repeats(lines: Column, repeats: Column) -> Column:
    """Return a struct of the remaining ``text`` and fully or partially ``deleted`` line numbers."""
    line_numbers = F.sequence(F.lit(0), F.size(lines) - 1)

    def clean_lines(end_offsets: Column) -> Column:
        def clean_line(line_number: Column, marks: Column) -> Column:
            start = F.coalesce(F.get(end_offsets, line_number - 1), F.lit(0))
            line = lines[line_number]
            line_marks = slice_array(marks, start, end_offsets[line_number])
            blank_line = F.when(~F.get(marks, start).eqNullSafe(_CONTINUES), line)
            filtered_line = let(
                line_marks, lambda line_marks: _remove_marked_words(line, line_marks)
            )
            text = F.when(end_offsets[line_number] == start, blank_line).otherwise(
                filtered_line
            )
            return F.struct(line_number.alias("number"), text.alias("text"))

        remaining_numbers = F.array_except(line_numbers, repeats["lines"])
        return let(
            _mark_passage_words(repeats["bounds"], F.element_at(end_offsets, -1)),
            lambda marks: F.transform(
                remaining_numbers, lambda line_number: clean_line(line_number, marks)
            ),
        )

    def build_result(cleaned_lines: Column) -> Column:
        unchanged_lines = F.filter(
            cleaned_lines, lambda line: line["text"] == lines[line["number"]]
        )
        return F.struct(
            F.array_join(cleaned_lines["text"], "\n").alias("text"),
            F.array_except(line_numbers, unchanged_lines["number"]).alias("deleted"),
        )

    return let(
        let(cumulative_sums(F.transform(lines, _line_word_count)), clean_lines),
        build_result,
    )


def _line_word_count(line: Column) -> Column:
    return F.size(split_words(line))


def _mark_passage_words(bounds: Column, n_words: Column) -> Column:
    """Mark each of ``n_words`` words as kept, starting a duplicate passage, or continuing one."""

    def mark_segment(end: Column, index: Column) -> Column:
        count = end - F.coalesce(F.get(bounds, index - 1), F.lit(0))
        passage_marks = F.concat(
            F.lit([_OPENS]), F.array_repeat(F.lit(_CONTINUES), count - 1)
        )
        return F.when(index % 2 == 1, passage_marks).otherwise(
            F.array_repeat(F.lit(_KEPT), count)
        )

    return F.flatten(F.transform(F.array_append(bounds, n_words), mark_segment))


def _remove_marked_words(line: Column, marks: Column) -> Column:
    """Remove marked words, keeping leading and trailing whitespace; return null if no words remain."""
    whitespace = F.lit(WHITE_SPACE)
    words = F.regexp_extract_all(line, F.lit(f"{WORD_PATTERN}[{WHITE_SPACE}]*"), 0)
    kept_text = F.array_join(
        F.filter(words, lambda _, index: marks[index] == _KEPT), ""
    )
    leading = F.left(line, F.length(line) - F.length(F.ltrim(line, whitespace)))
    trailing = F.right(line, F.length(line) - F.length(F.rtrim(line, whitespace)))
    filtered_line = F.concat(leading, F.rtrim(kept_text, whitespace), trailing)
    return F.when(F.array_max(marks) == _KEPT, line).when(
        F.array_min(marks) == _KEPT, filtered_line
    )


@leaves_only_its_result
def repeated_lines(
    docs: DataFrame, shortest: MinRunLength = MinRunLength()
) -> DataFrame:
    """Return the key and duplicate ``lines`` of each document with a qualifying repeated run."""
    positions = materialize(fingerprint_positions(docs, shortest))
    shared_fingerprints = (
        positions.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    matches = salted_join(
        positions, materialize(shared_fingerprints), ["fingerprint"], "left_semi"
    )
    extensions = F.inline(_candidate_extensions(shortest))
    runs = materialize(matches.select(*DOCUMENT_KEY, "fingerprint", extensions))

    duplicate_runs = find_later_duplicates(runs, "first_line", runs)
    lines = duplicate_runs.withColumn(
        "line", F.explode(F.sequence("first_line", "last_line"))
    )
    return lines.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("line")).alias("lines")
    )


def fingerprint_positions(docs: DataFrame, shortest: MinRunLength) -> DataFrame:
    """Return the ``fingerprint`` and surrounding context of each line selected by winnowing.

    ``numbers`` and ``checks`` hold the context's line numbers and secondary hashes, and ``own`` is
    the selected line's index in those arrays.
    """

    def select_fingerprints(lines: Column) -> Column:
        def build_position(index: Column) -> Column:
            start = F.greatest(index - (shortest.longest_extension - 1), F.lit(0))
            end = F.least(index + shortest.longest_extension, F.size(lines))
            return let(
                slice_array(lines, start, end),
                lambda context: F.struct(
                    lines[index]["hash"].alias("fingerprint"),
                    (index - start).alias("own"),
                    context["number"].alias("numbers"),
                    context["check"].alias("checks"),
                ),
            )

        window_starts = F.sequence(F.lit(0), F.size(lines) - shortest.window)
        min_indices = F.transform(
            window_starts, lambda start: _window_argmin(lines, start, shortest)
        )
        positions = F.transform(F.array_distinct(min_indices), build_position)
        return F.when(F.size(lines) >= shortest.window, positions)

    # Compute the key in a separate select to avoid rehashing the full text for every position.
    keyed = docs.select(*key_columns(), "text")
    return keyed.select(
        *DOCUMENT_KEY, F.inline(let(_hash_lines(F.col("text")), select_fingerprints))
    )


def _hash_lines(text: Column) -> Column:
    """Hash each non-blank line. Lines must match on both ``hash`` and the secondary hash ``check``."""

    def hash_line(line: Column, line_number: Column) -> Column:
        hashes = F.xxhash64(line).alias("hash"), F.xxhash64(F.lit("check"), line).alias(
            "check"
        )
        return F.when(line != "", F.struct(line_number.alias("number"), *hashes))

    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.trim(line, F.lit(WHITE_SPACE))
    )
    return F.array_compact(F.transform(trimmed, hash_line))


def _window_argmin(lines: Column, start: Column, shortest: MinRunLength) -> Column:
    """Return the index of the rightmost minimum hash in the window beginning at ``start``."""

    def update_argmin(min_index: Column, index: Column) -> Column:
        return F.when(
            lines[index]["hash"] <= lines[min_index]["hash"], index
        ).otherwise(min_index)

    return F.aggregate(
        F.sequence(start, start + (shortest.window - 1)), start, update_argmin
    )


def _candidate_extensions(shortest: MinRunLength) -> Column:
    """Enumerate the qualifying runs formed by extending a position backward and forward."""
    anchor_index = F.col("own")
    line_numbers = F.col("numbers")

    def build_extensions(length: int) -> Column:
        def build_run(start: Column) -> Column:
            return F.struct(
                F.xxhash64(F.slice("checks", start + 1, length)).alias("digest"),
                line_numbers[start].alias("first_line"),
                line_numbers[start + (length - 1)].alias("last_line"),
            )

        starts = F.sequence(anchor_index - (length - 1), anchor_index)
        valid_starts = F.filter(
            starts, lambda start: start.between(0, F.size(line_numbers) - length)
        )
        return F.transform(valid_starts, build_run)

    return F.concat(
        *map(build_extensions, range(shortest.window, shortest.longest_extension + 1))
    )
