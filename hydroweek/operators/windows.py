"""Window functions over weekly panels.

Year-to-date measures use a RANGE frame on the week, so rows of the same week count
together; moving means use a ROWS frame that counts rows, not weeks, across gaps and
year ends. Windows partitioned by area and by area and year are planned on a single
shuffle by area, because the first is a prefix of the second.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from hydroweek.functions.numeric import exact, rounded


def _year_to_date(keys: Sequence[str], year_col: str, week_col: str):
    # NULL weeks sort last, so they never fall inside the frame of a row with a week.
    return (Window.partitionBy(*keys, year_col).orderBy(F.col(week_col).asc_nulls_last())
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))


def _dated(expr: Column, year_col: str, week_col: str) -> Column:
    """A row without a year or week compares with no row, so its year-to-date value is NULL."""
    return F.when(F.col(year_col).isNotNull() & F.col(week_col).isNotNull(), expr)


def ytd_min(value: str, keys: Sequence[str], year_col: str = "iso_year", week_col: str = "iso_week") -> Column:
    """Lowest non-NULL value so far in the ISO year of the series."""
    return _dated(F.min(value).over(_year_to_date(keys, year_col, week_col)), year_col, week_col)


def ytd_max(value: str, keys: Sequence[str], year_col: str = "iso_year", week_col: str = "iso_week") -> Column:
    """Highest non-NULL value so far in the ISO year of the series."""
    return _dated(F.max(value).over(_year_to_date(keys, year_col, week_col)), year_col, week_col)


def ytd_sum(value: str, keys: Sequence[str], places: int, year_col: str = "iso_year",
            week_col: str = "iso_week") -> Column:
    """Running total reset each ISO year, summed on exact decimals and rounded."""
    total = F.sum(exact(value)).over(_year_to_date(keys, year_col, week_col))
    return _dated(rounded(total, places), year_col, week_col)


def moving_average(value: str, keys: Sequence[str], order: Sequence[str | Column], places: int,
                   n: int = 12) -> Column:
    """Mean of the non-NULL values of this row and up to ``n - 1`` rows before it.

    Rows, not weeks: the frame crosses gaps and years, and short frames at the start
    of a series are allowed.
    """
    ordering = [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in order]
    w = Window.partitionBy(*keys).orderBy(*ordering).rowsBetween(-(n - 1), Window.currentRow)
    return rounded(F.avg(exact(value)).over(w), places)


def previous_year(value: str, keys: Sequence[str], year_col: str = "iso_year") -> Column:
    """``value`` of the same keys exactly one year earlier, NULL when that year is missing.

    For a panel unique on (keys, year) this equals the equi-join to a copy shifted by a
    year, without computing the panel twice: a ``lag`` over the keys ordered by year,
    kept only when the previous row is the year just before.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(year_col).asc_nulls_last())
    before = F.lag(F.struct(F.col(year_col).alias("y"), F.col(value).alias("v"))).over(w)
    return F.when(before["y"] == F.col(year_col) - 1, before["v"])
