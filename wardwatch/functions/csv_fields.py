"""SQL expressions that parse the extracts' CSV dialect from string columns.

Spark's CSV parser is too permissive for a strict load: it silently repairs malformed quoting,
parses ``1d`` and ``NaN`` as numbers, and treats some characters as special that are literal here.

Each function takes and returns a SQL string. Several expressions are needed per table column, and
a string reaches the JVM in one Py4J call, whereas building a ``Column`` tree takes hundreds.
"""

from __future__ import annotations

# A field is either fully quoted, with embedded quotes doubled, or unquoted.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
RECORD_PATTERN = rf"^{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"

INTEGER = r"^ *[+-]?\d+ *\z"
DECIMAL_PATTERN = r"^ *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d+)? *\z"

# Matches 2025-01-02, 2025-01-02 15:04:05 and 2025-01-02T15:04:05.
ISO_TIMESTAMP_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)? *\z"

# Matches 1/2/2025, 1/2/2025 15:04, 1/2/2025 15:04:05 and 1/2/2025 3:04:05 PM.
MONTH_FIRST_TIMESTAMP_PATTERN = (
    r"^ *\d\d?/\d\d?/(?!0000)\d{4}"
    r"( \d\d?:\d\d(:[0-5]\d)?| (0?[1-9]|1[0-2]):\d\d:[0-5]\d [AP]M)? *\z"
)


def has_valid_quoting(record: str) -> str:
    return f"({record} RLIKE r'{RECORD_PATTERN}')"


def split_fields(record: str) -> str:
    """Split a record into fields, preserving quotes. Malformed quoting yields null."""
    has_special_chars = " OR ".join(
        f"contains({record}, '{char}')" for char in ('"', r"\r", r"\n")
    )
    return rf"""CASE
        WHEN NOT ({has_special_chars}) THEN split({record}, ',')
        WHEN {has_valid_quoting(record)} THEN regexp_extract_all({record} || ',', r'({FIELD_PATTERN}),', 1) END"""


def unquote_field(field: str) -> str:
    """Unquote and unescape a field. An unquoted empty field yields null."""
    return f"""CASE
        WHEN startswith({field}, '"')
            THEN replace(substring({field}, 2, length({field}) - 2), '""', '"')
        WHEN {field} <> '' THEN {field} END"""


def to_int(text: str) -> str:
    """Parse the text as a 32-bit integer. Invalid input yields null."""
    return f"if({text} RLIKE r'{INTEGER}', try_cast({text} AS int), NULL)"


def to_double(text: str) -> str:
    """Parse the text as a finite double. Invalid input yields null."""
    number = f"try_cast({text} AS double)"
    is_finite = f"abs({number}) < double('Infinity')"
    return f"if({text} RLIKE r'{DECIMAL_PATTERN}' AND {is_finite}, {number}, NULL)"


def to_timestamp(text: str) -> str:
    """Parse the text as ``timestamp_ntz``. Invalid input yields null."""
    return f"""CASE
        WHEN {text} RLIKE r'{ISO_TIMESTAMP_PATTERN}' THEN try_cast({text} AS timestamp_ntz)
        WHEN {text} RLIKE r'{MONTH_FIRST_TIMESTAMP_PATTERN}' THEN {_parse_month_first_timestamp(text)} END"""


def _parse_month_first_timestamp(text: str) -> str:
    """Reorder to year-month-day for the cast, then convert 12-hour time to 24-hour time."""
    year_first = (
        rf"regexp_replace({text}, r'(\d+)/(\d+)/(\d+)( [\d:]+)?.*', '$3-$1-$2$4')"
    )
    am_pm_offset = f"""int(contains({text}, 'PM'))
        - int(contains({text}, 'M') AND contains({text}, ' 12:'))"""
    return f"try_cast({year_first} AS timestamp_ntz) + INTERVAL '12' HOUR * ({am_pm_offset})"
