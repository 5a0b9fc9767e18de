"""Column expressions shared by the operators and models."""

from hydroweek.functions.dates import iso_week, iso_year
from hydroweek.functions.numeric import exact, percent_of, rounded
from hydroweek.functions.text import before_first, first_sentence, snake_case

__all__ = [
    "before_first",
    "exact",
    "first_sentence",
    "iso_week",
    "iso_year",
    "percent_of",
    "rounded",
    "snake_case",
]
