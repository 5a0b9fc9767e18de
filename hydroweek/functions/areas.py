"""Electricity price areas: codes, parsing and the county keyword rules."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five Norwegian electricity price areas.
AREA_CODES: tuple[str, ...] = ("NO1", "NO2", "NO3", "NO4", "NO5")

# Area given to stations that are not in the registry.
UNKNOWN_AREA = "??"
UNKNOWN_STATION_NAME = "Unknown"

# County keywords per price area, tried in this order; the first area with a keyword
# contained in the upper-cased county wins.
COUNTY_KEYWORDS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("NO1", ("OSLO", "AKERSHUS", "ØSTFOLD", "BUSKERUD", "HEDMARK", "OPPLAND",
             "VESTFOLD", "TELEMARK", "VIKEN", "INNLANDET")),
    ("NO2", ("AGDER", "ROGALAND")),
    ("NO3", ("TRØNDELAG", "MØRE OG ROMSDAL")),
    ("NO4", ("NORDLAND", "TROMS", "FINNMARK")),
    ("NO5", ("HORDALAND", "SOGN OG FJORDANE", "VESTLAND")),
)


class AreaError(ValueError):
    """An area code outside NO1-NO5, or a selection that matches nothing."""


def parse_areas(areas: Iterable[str] | None) -> list[str]:
    """Validate area codes, ignoring case; ``None`` means all five.

    ``'no1'`` is NO1, but surrounding spaces are not allowed (``' NO1'`` is invalid).
    """
    if areas is None:
        return list(AREA_CODES)
    if isinstance(areas, str):
        areas = [areas]
    parsed: list[str] = []
    for code in areas:
        upper = str(code).upper()
        if upper not in AREA_CODES:
            raise AreaError(f"unknown electricity area {code!r}; expected one of {', '.join(AREA_CODES)}")
        if upper not in parsed:
            parsed.append(upper)
    if not parsed:
        raise AreaError("no electricity area selected")
    return parsed


def area_code(number: Column | str) -> Column:
    """``'NO'`` followed by the area number."""
    n = F.col(number) if isinstance(number, str) else number
    return F.concat(F.lit("NO"), n.cast("string"))


def area_for_county(county: Column | str, rules: Sequence[tuple[str, Sequence[str]]] = COUNTY_KEYWORDS) -> Column:
    """The first area whose keyword occurs in the upper-cased county; NULL if none.

    The rule list folds into one CASE expression, so it stays inside whole-stage codegen.
    """
    c = F.upper(F.col(county) if isinstance(county, str) else county)
    expr = None
    for area, keywords in rules:
        for kw in keywords:
            cond = c.contains(kw)
            expr = F.when(cond, F.lit(area)) if expr is None else expr.when(cond, F.lit(area))
    return expr.otherwise(F.lit(None).cast("string"))
