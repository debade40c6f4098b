"""Render table cells as aligned plain-text columns."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

COLUMN_GAP = 2
# Upper bounds on a column's width and start offset. Longer text is never truncated: it shifts
# the rest of its own line to the right.
MAX_COLUMN_WIDTH = 80
MAX_ALIGNED_POSITION = 1000


@dataclass(frozen=True)
class Cell:
    lines: list[str]
    columns: int = 1
    rows: int = 1
    align: str = "left"


def display_width(text: str) -> int:
    """Return the display width of the text in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = [char for char in text if not unicodedata.combining(char)]
    return len(base_chars) + sum(
        unicodedata.east_asian_width(char) in "WF" for char in base_chars
    )


def render_table_lines(rows: Sequence[Sequence[Cell]]) -> list[str]:
    """Render a table as lines of text with aligned columns."""
    indexed_rows = list(_assign_column_indices(rows))
    offsets = _compute_column_offsets([entry for row in indexed_rows for entry in row])
    lines = []
    for row in indexed_rows:
        line_parts: dict[int, list[str]] = defaultdict(list)
        line_widths: dict[int, int] = {}
        for column, cell in row:
            available_width = (
                offsets[column + cell.columns] - offsets[column] - COLUMN_GAP
            )
            for line_index, text in enumerate(filter(None, cell.lines)):
                width = display_width(text)
                padding = max(available_width - width, 0)
                start = offsets[column] + {
                    "right": padding,
                    "center": padding // 2,
                }.get(cell.align, 0)
                gap = (
                    max(start - line_widths[line_index], COLUMN_GAP)
                    if line_index in line_widths
                    else start
                )
                line_parts[line_index].append(" " * gap + text)
                line_widths[line_index] = line_widths.get(line_index, 0) + gap + width
        lines += map("".join, line_parts.values())
    return lines


def _assign_column_indices(
    rows: Sequence[Sequence[Cell]],
) -> Iterator[list[tuple[int, Cell]]]:
    """Yield each row as (start column, cell) pairs, skipping columns occupied by a rowspan."""
    rowspan_ends: dict[int, int] = {}
    for row_index, row in enumerate(rows):
        indexed_cells, column = [], 0
        for cell in row:
            while rowspan_ends.get(column, 0) > row_index:
                column += 1
            indexed_cells.append((column, cell))
            if cell.rows > 1:
                spanned_columns = range(
                    column, min(column + cell.columns, MAX_ALIGNED_POSITION)
                )
                rowspan_ends.update(
                    dict.fromkeys(spanned_columns, row_index + cell.rows)
                )
            column += cell.columns
        yield indexed_cells


def _compute_column_offsets(cells: list[tuple[int, Cell]]) -> dict[int, int]:
    spans_by_end = defaultdict(list)
    for column, cell in cells:
        width = min(max(map(display_width, cell.lines), default=0), MAX_COLUMN_WIDTH)
        spans_by_end[column + cell.columns].append(
            (column, width and width + COLUMN_GAP)
        )
    offsets, offset = {}, 0
    for boundary in sorted({column for column, _ in cells}.union(spans_by_end)):
        offset = max(
            [
                offset,
                *(offsets[column] + width for column, width in spans_by_end[boundary]),
            ]
        )
        offsets[boundary] = min(offset, MAX_ALIGNED_POSITION)
    return offsets
