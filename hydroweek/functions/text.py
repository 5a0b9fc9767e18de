"""Text helpers: prefixes, first sentences and snake-case field names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def before_first(c: Column | str, sep: str) -> Column:
    """Text before the first ``sep``; the whole text when ``sep`` is absent."""
    return F.substring_index(_col(c), sep, 1)


def first_sentence(c: Column | str) -> Column:
    """Text before the first full stop with surrounding spaces removed.

    The whole text, trimmed, when there is no full stop; NULL stays NULL.
    """
    return F.trim(before_first(c, "."))


# An upper-case letter after a lower-case letter or digit starts a new word, and so
# does the last capital of a run of capitals followed by a lower-case letter.
_WORD_START = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def snake_case(name: str) -> str:
    """Field name as snake case: ``omrType`` -> ``omr_type``, ``kapasitet_TWh`` -> ``kapasitet_t_wh``."""
    return _WORD_START.sub("_", name).lower()
