"""Projections, filters and predicates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydroweek.functions.areas import area_code
from hydroweek.functions.dates import iso_week, iso_year
from hydroweek.functions.numeric import exact, percent_of

# Fill statuses in the order they are tested.
FILL_STATUSES = ("historic_low", "below_normal", "normal", "above_normal", "historic_high")


def project(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select, rename and cast: ``{output name: expression}`` in output order."""
    return df.select(*[(F.col(e) if isinstance(e, str) else e).alias(name) for name, e in mapping.items()])


def electricity_areas(df: DataFrame, type_col: str = "omr_type", number_col: str = "omrnr") -> DataFrame:
    """Rows of electricity price areas (type exactly ``EL``) with their code ``NO<n>`` as ``el_area``."""
    return df.filter(F.col(type_col) == "EL").withColumn("el_area", area_code(number_col))


def drop_missing(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose ``col`` is NULL."""
    return df.filter(F.col(col).isNotNull())


def verified_flag(code: Column | str = "quality_code") -> Column:
    """True for quality code 0; NULL when the code is NULL."""
    c = F.col(code) if isinstance(code, str) else code
    return c == 0


def quality_gate(df: DataFrame, flag: str = "is_verified") -> DataFrame:
    """Keep verified rows; a NULL flag is dropped."""
    return df.filter(F.col(flag))


def fraction_to_percent(df: DataFrame, cols: Sequence[str], places: int = 2) -> DataFrame:
    """Replace fraction columns (0-1) by percentages rounded on exact decimals."""
    return df.withColumns({c: percent_of(c, places) for c in cols})


def band_status(value: Column | str, low: Column | str, median: Column | str, high: Column | str,
                margin: float = 10) -> Column:
    """Status of a value against a band, first match wins, compared on exact decimals.

    at or under the minimum -> historic_low; under median - margin -> below_normal;
    at or under median + margin -> normal; under the maximum -> above_normal;
    otherwise (including a missing band or value) -> historic_high.
    """
    v, lo, mid, hi = (exact(c) for c in (value, low, median, high))
    m = F.lit(margin).cast("decimal(24,12)")
    return (
        F.when(v <= lo, F.lit(FILL_STATUSES[0]))
        .when(v < mid - m, F.lit(FILL_STATUSES[1]))
        .when(v <= mid + m, F.lit(FILL_STATUSES[2]))
        .when(v < hi, F.lit(FILL_STATUSES[3]))
        .otherwise(F.lit(FILL_STATUSES[4]))
    )


def slice_area_years(df: DataFrame, area: str | Column | None, from_year: int | None = None,
                     to_year: int | None = None, area_col: str = "area_name",
                     year_col: str = "iso_year") -> DataFrame:
    """Report filter: one area name (exact match) and an inclusive year range.

    ``None`` leaves a bound open. The year bounds stay typed literals so the filter is
    pushed down to the scan of a stored mart.
    """
    cond = F.lit(True)
    if area is not None:
        cond = cond & (F.col(area_col) == (area if isinstance(area, Column) else F.lit(area)))
    if from_year is not None:
        cond = cond & (F.col(year_col) >= F.lit(int(from_year)))
    if to_year is not None:
        cond = cond & (F.col(year_col) <= F.lit(int(to_year)))
    return df.filter(cond)


def latest_period(df: DataFrame, col: str) -> DataFrame:
    """Rows at the table-wide latest ``col`` (not each group's latest)."""
    return df.filter(F.col(col) == df.agg(F.max(col)).scalar())


def recent_years(df: DataFrame, n: int = 3, year_col: str = "iso_year") -> DataFrame:
    """Rows of the last ``n`` years, counted back from the table-wide maximum."""
    return df.filter(F.col(year_col) >= df.agg(F.max(year_col)).scalar() - F.lit(n - 1))


def with_iso_week(df: DataFrame, date_col: str, year_name: str = "iso_year",
                  week_name: str = "iso_week") -> DataFrame:
    """Add the ISO week-numbering year and week of ``date_col``."""
    return df.withColumns({year_name: iso_year(date_col), week_name: iso_week(date_col)})
