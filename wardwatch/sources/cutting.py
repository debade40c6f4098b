"""Parse the lines of one CSV input split into records, within the task that reads them.

A quote opens a quoted field only at the start of the field. Consecutive lines form one record if
together they have valid quoting and contain at most ``max_line_breaks`` line breaks. Any other line
is a separate record, so a stray or unclosed quote does not corrupt subsequent records.

Only *boundary lines*, whose record may span splits, are left unparsed. Combining them with those of
the adjacent splits and parsing again gives the same result as reading the whole file.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from itertools import chain

from pyspark import cloudpickle

# Serialize this module with the tasks so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTED_TEXT = rb'[^"]*(?:""[^"]*)*'
_FIELD = rb'(?:"%s"|[^",\r]*)' % _QUOTED_TEXT
_UP_TO_OPEN_FIELD = rb'(?:%s,)*"%s' % (_FIELD, _QUOTED_TEXT)
# Match the first, middle and last lines of a multiline record with valid quoting.
OPEN_QUOTE_PATTERN = re.compile(_UP_TO_OPEN_FIELD)
CONTINUED_QUOTE_PATTERN = re.compile(
    rb'%s(?:",%s)?' % (_QUOTED_TEXT, _UP_TO_OPEN_FIELD)
)
CLOSE_QUOTE_PATTERN = re.compile(rb'%s"(?:,%s)*\r?' % (_QUOTED_TEXT, _FIELD))

# A line number and the text of that line, or of the record that starts on it.
Line = tuple[int, bytes]


class Split:
    """Parser that separates an input split into complete records and boundary lines.

    Attributes:
        head: leading lines that may belong to a record from an earlier split.
        settled: whether the line after the head is guaranteed to start a record.
        tail: trailing lines of a possibly incomplete record, once :meth:`records` is exhausted.
    """

    def __init__(
        self, lines: Iterable[Line], max_line_breaks: int, starts_a_record: bool
    ):
        self._lines = iter(lines)
        self._most_breaks = max_line_breaks
        self.head: list[Line] = []
        self.tail: list[Line] = []
        self.settled = starts_a_record or self._skip_head()

    def records(self) -> Iterator[Line]:
        for line_no, text in self._lines:
            if self.tail:
                within_limit = len(self.tail) <= self._most_breaks
                if within_limit and CONTINUED_QUOTE_PATTERN.fullmatch(text):
                    self.tail.append((line_no, text))
                    continue
                buffered, self.tail = self.tail, []
                if within_limit and CLOSE_QUOTE_PATTERN.fullmatch(text):
                    yield buffered[0][0], b"\n".join(
                        [*(part for _, part in buffered), text]
                    )
                    continue
                yield from buffered
            if text.count(b'"') % 2 and OPEN_QUOTE_PATTERN.fullmatch(text):
                self.tail = [(line_no, text)]
            else:
                yield line_no, text

    def _skip_head(self) -> bool:
        buffered: list[Line] = []
        for line_no, text in self._lines:
            buffered.append((line_no, text))
            if len(buffered) <= self._most_breaks and CLOSE_QUOTE_PATTERN.fullmatch(
                text
            ):
                self.head += buffered
                buffered = []
                if not OPEN_QUOTE_PATTERN.fullmatch(text):
                    return True
            elif len(
                buffered
            ) > self._most_breaks or not CONTINUED_QUOTE_PATTERN.fullmatch(text):
                self._lines = chain(buffered, self._lines)
                return True
        self.head += buffered
        return False


def parse_records(lines: Iterable[Line], max_line_breaks: int) -> Iterator[Line]:
    """Yield records from a sequence of lines that starts and ends on a record boundary."""
    split = Split(lines, max_line_breaks, starts_a_record=True)
    yield from split.records()
    yield from split.tail
