"""Joins.

Strategy: the area dimension and the seasonal bands have a bound that does not grow
with the data (one row per price area, and per price area and ISO week), so they are
broadcast explicitly. Every other join is left to adaptive query execution, which
turns a sort-merge join into a broadcast join at runtime only when the measured size
of a side is under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and otherwise
keeps the shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroweek.functions.areas import UNKNOWN_AREA, UNKNOWN_STATION_NAME
from hydroweek.functions.numeric import exact, rounded


def attach_dimension(df: DataFrame, dim: DataFrame, key: str | Sequence[str],
                     cols: Sequence[str] = ("area_name",)) -> DataFrame:
    """Left join adding ``cols`` of a bounded dimension; an unknown key keeps NULLs.

    ``dim`` must be unique on ``key``. Spark decides by its size whether it is broadcast.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(dim.select(*keys, *cols), keys, "left")


def attach_seasonal_band(df: DataFrame, bands: DataFrame, keys: Sequence[str],
                         cols: Sequence[str]) -> DataFrame:
    """Left join to a seasonal band on area and week, ignoring the year.

    Bands hold at most one row per area and ISO week.
    """
    return df.join(bands.select(*keys, *cols), list(keys), "left")


def year_over_year(df: DataFrame, keys: Sequence[str], value: str, prev_name: str,
                   change_name: str | None = None, places: int | None = None,
                   year_col: str = "iso_year") -> DataFrame:
    """Add the value of the same ``keys`` one year earlier and the rounded change.

    An equi-join to a copy whose year is shifted by one, so a gap or a missing week 53
    gives NULL (a ``lag`` of 52 rows would pick the wrong week). Several earlier rows
    with the same key each give a row, as a join does.
    """
    prior = df.select(*keys, (F.col(year_col) + 1).alias(year_col), F.col(value).alias(prev_name))
    out = df.join(prior, [*keys, year_col], "left")
    if change_name is not None:
        out = out.withColumn(change_name, rounded(exact(value) - exact(prev_name), places))
    return out


def attach_counts(dim: DataFrame, counts: DataFrame, key: str, count_col: str) -> DataFrame:
    """Left join to an aggregate; a key without a count gets 0."""
    return dim.join(counts, key, "left").withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0).cast("bigint")))


def align_weekly(left: DataFrame, right: DataFrame, keys: Sequence[str] = ("el_area", "iso_year", "iso_week")) -> DataFrame:
    """Inner equi-join of two weekly panels on area, ISO year and week (never on dates)."""
    return left.join(right, list(keys), "inner")


def lookup_station(df: DataFrame, registry: DataFrame, id_col: str = "station_id") -> DataFrame:
    """Add ``station_name`` and ``el_area`` from the registry by station id.

    A station missing from the registry keeps its row with name ``Unknown`` and area ``??``.
    The registry grows with the number of stations, so the join strategy is left to AQE.
    """
    reg = registry.select(
        F.col("station_id").alias("__reg_id"),
        F.col("station_name").alias("__reg_name"),
        F.col("el_area").alias("__reg_area"),
    )
    return (
        df.join(reg, F.col(id_col) == F.col("__reg_id"), "left")
        .withColumn("station_name", F.coalesce("__reg_name", F.lit(UNKNOWN_STATION_NAME)))
        .withColumn("el_area", F.coalesce("__reg_area", F.lit(UNKNOWN_AREA)))
        .drop("__reg_id", "__reg_name", "__reg_area")
    )
