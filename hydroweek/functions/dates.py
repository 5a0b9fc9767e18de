"""ISO-8601 week-numbering calendar.

Late December can belong to week 1 of the next ISO year and early January to week
52 or 53 of the previous one, so the ISO year is not ``year(date)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_year(date: Column | str) -> Column:
    """ISO week-numbering year of a date, as int."""
    return F.extract(F.lit("YEAROFWEEK"), _col(date)).cast("int")


def iso_week(date: Column | str) -> Column:
    """ISO week (1-53) of a date, as int."""
    return F.weekofyear(_col(date)).cast("int")
