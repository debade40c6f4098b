"""Column expressions for service requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def response_days() -> Column:
    """Return signed calendar days from creation to closure, or null if either timestamp is null."""
    return F.datediff("case_closed_dttm", "case_created_dttm")


def is_open() -> Column:
    """Return true if the case has no closed timestamp, regardless of its status."""
    return F.col("case_closed_dttm").isNull()
