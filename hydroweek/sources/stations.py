"""Station registry and catalogue, and the yearly work chunks of a backfill."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.functions.areas import COUNTY_KEYWORDS, AreaError, UNKNOWN_AREA, area_for_county, parse_areas
from hydroweek.operators.rollup import counts_with_total
from hydroweek.sources.tables import read_table

# A station is active when it has no end date or one that sorts after this text.
ACTIVE_CUTOFF = "2024-01-01"


def registry_for_areas(registry: DataFrame, areas: Iterable[str] | None = None) -> DataFrame:
    """Registry rows of the chosen areas (codes matched ignoring case; default all five).

    Fails on an unknown code, and when no station matches (checked with a one-row probe).
    """
    chosen = parse_areas(areas)
    rows = registry.filter(F.col("el_area").isin(chosen))
    if rows.isEmpty():
        raise AreaError(f"no registry station in {', '.join(chosen)}")
    return rows


def county_area_mapping(catalogue: DataFrame) -> DataFrame:
    """Each catalogue station's county and the area its county maps to (NULL if none)."""
    return catalogue.select("station_id", "county", area_for_county("county").alias("el_area"))


def discover_stations(catalogue: DataFrame, active_only: bool = True, areas: Iterable[str] | None = None,
                      cutoff: str = ACTIVE_CUTOFF) -> DataFrame:
    """The station catalogue flattened for listing: missing text becomes '', area and activity added.

    Active means no end date, or an end date that sorts after ``cutoff`` as text (so a
    timestamp text on the cutoff day is active). Listed with unmapped stations first,
    then by area and name.
    """
    rows = catalogue.select(
        F.col("station_id").alias("id"),
        F.coalesce("station_name", F.lit("")).alias("name"),
        F.coalesce("county", F.lit("")).alias("county"),
        F.coalesce("municipality", F.lit("")).alias("municipality"),
        area_for_county("county").alias("el_area"),
        (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(cutoff))).alias("is_active"),
    )
    if active_only:
        rows = rows.filter("is_active")
    if areas is not None:
        rows = rows.filter(F.col("el_area").isin(parse_areas(areas)))
    return rows.orderBy(F.col("el_area").asc_nulls_first(), F.col("name").asc())


def station_counts_by_area(stations: DataFrame) -> DataFrame:
    """Listed stations per area, unmapped ones under '??', plus a grand total row."""
    return counts_with_total(stations, "el_area", UNKNOWN_AREA, "station_count").select(
        "el_area", "is_total", "station_count")


def year_chunks(start: Column, end: Column) -> Column:
    """Array of (chunk_start, chunk_end) structs cutting ``[start, end)`` at each 1 January.

    An empty or reversed range gives an empty array.
    """
    years = F.sequence(F.year(start), F.year(F.date_sub(end, 1)))
    chunks = F.transform(years, lambda y: F.struct(
        F.greatest(start, F.make_date(y, F.lit(1), F.lit(1))).alias("chunk_start"),
        F.least(end, F.make_date(y + 1, F.lit(1), F.lit(1))).alias("chunk_end")))
    return F.when(start < end, chunks).otherwise(F.array().cast("array<struct<chunk_start:date,chunk_end:date>>"))


def split_ranges_by_year(df: DataFrame, id_col: str = "request_id", start_col: str = "period_start",
                         end_col: str = "period_end") -> DataFrame:
    """One row per range and calendar year it touches, clipped to the range."""
    return (df.filter(F.col(start_col) < F.col(end_col))
            .select(id_col, F.inline(year_chunks(F.col(start_col), F.col(end_col)))))


def plan_backfill(registry: DataFrame, start: dt.date | str, end: dt.date | str,
                  areas: Iterable[str] | None = None) -> DataFrame:
    """Every registry station of the areas with every yearly chunk of ``[start, end)``.

    The chunks come from the two dates alone, so each station row generates its own
    chunks; no join is needed.
    """
    stations = registry_for_areas(registry, areas)
    s, e = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    return stations.select("station_id", "el_area", F.inline(year_chunks(s, e)))


def run_registry_for_areas(spark: SparkSession, data_dir: str, areas: Iterable[str] | None = None) -> DataFrame:
    return registry_for_areas(read_table(spark, data_dir, "station_registry"), areas)


def run_county_area_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return county_area_mapping(read_table(spark, data_dir, "weather_stations"))


def run_discover_stations(spark: SparkSession, data_dir: str, active_only: bool = True,
                          areas: Iterable[str] | None = None, cutoff: str = ACTIVE_CUTOFF) -> DataFrame:
    return discover_stations(read_table(spark, data_dir, "weather_stations"), active_only, areas, cutoff)


def run_station_counts_by_area(spark: SparkSession, data_dir: str, active_only: bool = True,
                               areas: Iterable[str] | None = None) -> DataFrame:
    return station_counts_by_area(discover_stations(read_table(spark, data_dir, "weather_stations"),
                                                    active_only, areas))


def run_split_ranges_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_ranges_by_year(read_table(spark, data_dir, "obs_responses"))


# Default range of a full backfill: the whole rainfall history.
BACKFILL_START, BACKFILL_END = "2015-01-01", "2027-01-01"


def run_plan_backfill(spark: SparkSession, data_dir: str, start: str = BACKFILL_START, end: str = BACKFILL_END,
                      areas: Iterable[str] | None = None) -> DataFrame:
    return plan_backfill(read_table(spark, data_dir, "station_registry"), start, end, areas)


def _county_case(col: str) -> str:
    whens = " ".join(f"WHEN contains(upper({col}), '{kw}') THEN '{area}'"
                     for area, kws in COUNTY_KEYWORDS for kw in kws)
    return f"CASE {whens} END"


# Reference SQL (DuckDB dialect) over the raw tables registered as views.
COUNTY_AREA_MAPPING_SQL = f"SELECT station_id, county, {_county_case('county')} AS el_area FROM weather_stations"

DISCOVER_STATIONS_SQL = f"""
SELECT station_id AS id, coalesce(station_name, '') AS name, coalesce(county, '') AS county,
       coalesce(municipality, '') AS municipality, {_county_case('county')} AS el_area,
       valid_to IS NULL OR valid_to > '{ACTIVE_CUTOFF}' AS is_active
FROM weather_stations WHERE valid_to IS NULL OR valid_to > '{ACTIVE_CUTOFF}'"""

STATION_COUNTS_BY_AREA_SQL = f"""
WITH listed AS ({DISCOVER_STATIONS_SQL})
SELECT coalesce(el_area, '??') AS el_area, false AS is_total, count(*) AS station_count
FROM listed GROUP BY coalesce(el_area, '??')
UNION ALL SELECT NULL, true, count(*) FROM listed"""

SPLIT_RANGES_BY_YEAR_SQL = """
SELECT request_id, greatest(period_start, make_date(y, 1, 1)) AS chunk_start,
       least(period_end, make_date(y + 1, 1, 1)) AS chunk_end
FROM (SELECT request_id, period_start, period_end,
             unnest(range(year(period_start), year(period_end - INTERVAL 1 DAY) + 1)) AS y
      FROM obs_responses WHERE period_start < period_end) t"""

REGISTRY_FOR_AREAS_SQL = """
SELECT * FROM station_registry WHERE el_area IN ('NO1', 'NO2', 'NO3', 'NO4', 'NO5')"""

PLAN_BACKFILL_SQL = f"""
SELECT station_id, el_area, greatest(DATE '{BACKFILL_START}', make_date(y, 1, 1)) AS chunk_start,
       least(DATE '{BACKFILL_END}', make_date(y + 1, 1, 1)) AS chunk_end
FROM station_registry,
     (SELECT unnest(range(year(DATE '{BACKFILL_START}'), year(DATE '{BACKFILL_END}' - INTERVAL 1 DAY) + 1)) AS y) c
WHERE el_area IN ('NO1', 'NO2', 'NO3', 'NO4', 'NO5')"""
