"""Exact decimal arithmetic for measures.

Measures are stored as doubles but every rounding point in the models is defined on
exact decimals: inputs are taken to 12 decimal places, sums, means and differences
are computed as decimals, and the result is rounded half away from zero before it is
returned as a double. Doing the arithmetic on doubles would make ties (0.15, 1.005)
depend on binary representation and on the order rows are summed in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Scale at which double inputs are read as exact decimals.
EXACT = DecimalType(24, 12)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """The value as DECIMAL(24,12); NULL stays NULL."""
    return _col(c).cast(EXACT)


def rounded(c: Column | str, places: int) -> Column:
    """Round an exact (decimal) expression half away from zero and return a double.

    Spark's ``round`` on decimals uses HALF_UP, which is half away from zero.
    """
    return F.round(_col(c), places).cast("double")


def percent_of(fraction: Column | str, places: int = 2) -> Column:
    """A fraction (0-1) as a percentage rounded to ``places`` decimals."""
    return rounded(exact(fraction) * F.lit(100), places)


def exact_mean(c: Column | str) -> Column:
    """Mean of a double column computed on exact decimals (NULLs ignored)."""
    return F.avg(exact(c))


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column computed on exact decimals (NULLs ignored)."""
    return F.sum(exact(c))
