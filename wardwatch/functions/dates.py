"""Date and time expressions for ``timestamp_ntz`` columns.

Results are independent of the session time zone. ``date_format`` and ``timestampdiff`` are avoided
because they convert their arguments to the session time zone first.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardwatch.functions.logic import any_of

# Inclusive start and end of each season, encoded as month * 100 + day. All other days are winter.
SEASONS = {
    "spring": (320, 620),
    "summer": (621, 921),
    "fall": (922, 1220),
}
MAX_MONTH_RANGES = 8


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def month_day(timestamp: Column | str) -> Column:
    """Encode the calendar day as month * 100 + day, a cheaper grouping key than a string."""
    return F.month(timestamp) * 100 + F.dayofmonth(timestamp)


def month_day_label(day: Column) -> Column:
    """Format a :func:`month_day` value as zero-padded ``MM-dd``."""
    return F.concat(
        _zero_pad(F.floor(day / 100), 2), F.lit("-"), _zero_pad(day % 100, 2)
    )


def month_start(timestamp: Column | str) -> Column:
    """Return the first date of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format the timestamp as ``yyyy-MM``."""
    date_str = F.to_date(timestamp).cast("string")
    return F.left(date_str, F.length(date_str) - len("-dd"))


def month_range_predicate(timestamp: str, labels: Collection[str | None]) -> Column:
    """Build a predicate matching the given :func:`month_label` months, and possibly some between.

    Uses a few range filters on the raw column so predicate pushdown can skip Parquet row groups.
    """
    year_months = (label.rsplit("-", 1) for label in labels if label)
    months = sorted(int(year) * 12 + int(month) - 1 for year, month in year_months)
    gaps = [
        (prev_end, next_start)
        for prev_end, next_start in pairwise(months)
        if next_start - prev_end > 1
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_MONTH_RANGES - 1]
    )
    starts = months[:1] + [next_start for _, next_start in largest_gaps]
    ends = [prev_end for prev_end, _ in largest_gaps] + months[-1:]

    def to_month_start(month: int) -> Column:
        return F.expr(
            f"cast(make_date({month // 12}, {month % 12 + 1}, 1) AS timestamp_ntz)"
        )

    ts = F.col(timestamp)
    ranges = [
        (ts >= to_month_start(start)) & (ts < to_month_start(end + 1))
        for start, end in zip(starts, ends)
    ]
    return any_of([*ranges, ts.isNull()] if None in labels else ranges)


def season_of(timestamp: Column | str) -> Column:
    """Return the season for the timestamp's month and day. Null timestamps map to winter."""
    day = month_day(timestamp)
    season_cases = [
        F.when(day.between(start, end), name) for name, (start, end) in SEASONS.items()
    ]
    return F.coalesce(*season_cases, F.lit("winter"))


def season_year(timestamp: Column | str) -> Column:
    """Return the season's year. Late December maps to the next year to avoid splitting winter."""
    _, end_of_fall = SEASONS["fall"]
    return F.year(timestamp) + (month_day(timestamp) > end_of_fall).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(19,6)")


def time_bucket(timestamp: Column, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp."""
    seconds = (timestamp - timestamp_ntz_literal(datetime.min)).cast("bigint")
    return F.floor(seconds / int(bucket_width.total_seconds()))


def _zero_pad(number: Column, digits: int) -> Column:
    return F.lpad(number.cast("string"), digits, "0")
