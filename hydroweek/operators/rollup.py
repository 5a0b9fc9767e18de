"""Aggregations.

Spark plans every ``groupBy().agg()`` here as a partial aggregation in each task
followed by a final one after the shuffle, so a hot key (one station reporting many
gauges) is reduced before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydroweek.functions.numeric import exact, rounded


def station_weekly(daily: DataFrame, value: str = "precipitation_mm", date_col: str = "observation_date",
                   keys: Sequence[str] = ("el_area", "station_id"), places: int = 1) -> DataFrame:
    """Per series and ISO week: first and last date, rows, sum, mean, maximum, rows above 0.

    ``daily`` must already carry ``iso_year`` and ``iso_week`` and no NULL ``value``.
    Sum and mean are exact decimals rounded half away from zero; the mean is the exact
    sum divided by the row count, so one decimal buffer serves both. The maximum is
    taken on the doubles and converted once, which gives the same value.
    """
    total = F.sum(exact(value))
    days = F.count(F.lit(1))
    return daily.groupBy(*keys, "iso_year", "iso_week").agg(
        F.min(date_col).alias("week_start_date"),
        F.max(date_col).alias("week_end_date"),
        days.alias("days_with_data"),
        rounded(total, places).alias("weekly_precipitation_mm"),
        rounded(total / days, places).alias("avg_daily_precipitation_mm"),
        rounded(exact(F.max(value)), places).alias("max_daily_precipitation_mm"),
        F.count_if(F.col(value) > 0).alias("rainy_days"),
    )


def exact_mean(col: str) -> Column:
    """Mean of the non-NULL values on exact decimals: exact sum over count."""
    return F.sum(exact(col)) / F.count(col)


def area_weekly(station_weeks: DataFrame, keys: Sequence[str] = ("el_area",), places: int = 1) -> DataFrame:
    """Per area and ISO week, each station weighted equally, from the rounded station values.

    ``station_weeks`` holds one row per station and week, so counting rows counts
    distinct stations without a second distinct-aggregation stage. The two levels must
    stay separate: merging them would weight stations by their number of readings.
    """
    return station_weeks.groupBy(*keys, "iso_year", "iso_week").agg(
        F.min("week_start_date").alias("week_start_date"),
        F.max("week_end_date").alias("week_end_date"),
        F.count("station_id").alias("station_count"),
        rounded(exact_mean("weekly_precipitation_mm"), places).alias("weekly_precipitation_mm"),
        rounded(exact_mean("avg_daily_precipitation_mm"), places).alias("avg_daily_precipitation_mm"),
        rounded(exact(F.max("max_daily_precipitation_mm")), places).alias("max_daily_precipitation_mm"),
        rounded(exact_mean("rainy_days"), places).alias("avg_rainy_days"),
        rounded(exact(F.min("weekly_precipitation_mm")), places).alias("min_station_weekly_mm"),
        rounded(exact(F.max("weekly_precipitation_mm")), places).alias("max_station_weekly_mm"),
        rounded(exact_mean("days_with_data"), places).alias("avg_days_with_data"),
    )


def count_distinct_by(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Exact number of distinct non-NULL ``col`` per key.

    Planned as a distinct on (keys, col) with partial aggregation, then a count.
    """
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(name))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``."""
    return df.select(*cols).distinct()


def summarize(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Ungrouped aggregate: always exactly one row, NULLs for empty input."""
    return df.agg(*[m.alias(name) for name, m in measures.items()])


def table_row_counts(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count``."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables]
    return reduce(lambda a, b: a.unionByName(b), counts)


def counts_with_total(df: DataFrame, key: str, missing_label: str, count_name: str = "count") -> DataFrame:
    """Rows per ``key`` (NULL counted under ``missing_label``) plus a grand total.

    The total row has ``key`` NULL and ``is_total`` true, and is there for an empty table too.
    It adds up the counts per key.
    """
    counts = (df.groupBy(F.coalesce(F.col(key), F.lit(missing_label)).alias(key))
              .agg(F.count(F.lit(1)).alias(count_name)))
    total = counts.agg(F.coalesce(F.sum(count_name), F.lit(0)).cast("bigint").alias(count_name))
    return counts.select(key, F.lit(False).alias("is_total"), count_name).union(
        total.select(F.lit(None).cast("string"), F.lit(True), count_name))
