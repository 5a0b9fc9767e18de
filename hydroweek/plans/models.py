"""The layered models: staging views, intermediate views and the five marts.

Model graph (each arrow reads the model on its right):

    staging        stg_areas <- power_areas        stg_precipitation <- precipitation_daily
                   stg_reservoir_stats <- reservoir_stats
                   stg_reservoir_bands <- reservoir_bands
    intermediate   int_stations, int_dimensions, station_weekly_precipitation,
                   int_precipitation_weekly <- stg_precipitation (+ stg_areas)
                   int_reservoir_enriched <- stg_reservoir_stats, stg_reservoir_bands
    marts          dim_el_area <- int_dimensions
                   fct_reservoir_weekly <- int_reservoir_enriched
                   rpt_reservoir_trends <- fct_reservoir_weekly, dim_el_area
                   rpt_precipitation_trends <- int_precipitation_weekly, dim_el_area
                   rpt_biggest_changes <- fct_reservoir_weekly, int_precipitation_weekly, dim_el_area

Every function maps DataFrames to a DataFrame and triggers no action. ``Models``
binds them to the raw tables of one data folder and builds each model once per
instance, so models that feed several others share one logical plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.functions.areas import area_code
from hydroweek.functions.numeric import exact, percent_of, rounded
from hydroweek.functions.text import first_sentence
from hydroweek.operators.clean import band_status, drop_missing, electricity_areas, verified_flag, with_iso_week
from hydroweek.operators.joins import attach_counts, attach_dimension, attach_seasonal_band, year_over_year
from hydroweek.operators.rollup import area_weekly, count_distinct_by, distinct_rows, station_weekly
from hydroweek.operators.sets import tagged_union
from hydroweek.operators.windows import moving_average, previous_year, ytd_max, ytd_min, ytd_sum
from hydroweek.sources.reservoir import unnest_area_document
from hydroweek.sources.tables import RawTables

MART_NAMES = (
    "dim_el_area",
    "fct_reservoir_weekly",
    "rpt_reservoir_trends",
    "rpt_precipitation_trends",
    "rpt_biggest_changes",
)

CHANGE_TYPES = ("reservoir_fill_change", "precipitation_peak")

# ---------------------------------------------------------------- staging


def stg_areas(areas_elspot: DataFrame) -> DataFrame:
    """Price areas: code ``NO<n>``, number, short name (first sentence) and description."""
    return areas_elspot.select(
        area_code("omrnr").alias("el_area"),
        F.col("omrnr").cast("int").alias("area_number"),
        first_sentence("beskrivelse").alias("area_name"),
        F.col("beskrivelse").alias("area_description"),
    )


def stg_precipitation(precipitation: DataFrame) -> DataFrame:
    """Daily readings with a value; unverified rows are flagged, not dropped."""
    return drop_missing(precipitation, "precipitation_mm").select(
        "station_id",
        "el_area",
        "station_name",
        F.col("reference_time").alias("observation_date"),
        "precipitation_mm",
        "quality_code",
        verified_flag("quality_code").alias("is_verified"),
        "ingested_at",
    )


def stg_reservoir_stats(reservoir_stats: DataFrame) -> DataFrame:
    """Weekly levels of the electricity areas as percentages and TWh.

    The ISO year and week come from the feed, not from the date.
    """
    return electricity_areas(reservoir_stats).select(
        "el_area",
        F.col("omrnr").cast("int").alias("area_number"),
        F.col("dato_id").try_cast("date").alias("observation_date"),
        F.col("iso_aar").cast("int").alias("iso_year"),
        F.col("iso_uke").cast("int").alias("iso_week"),
        percent_of("fyllingsgrad").alias("fill_pct"),
        percent_of("fyllingsgrad_forrige_uke").alias("fill_pct_prev_week"),
        percent_of("endring_fyllingsgrad").alias("fill_pct_change"),
        rounded(exact("kapasitet_t_wh"), 3).alias("capacity_twh"),
        rounded(exact("fylling_t_wh"), 3).alias("fill_twh"),
    )


def stg_reservoir_bands(reservoir_bands: DataFrame) -> DataFrame:
    """Published seasonal bands of the electricity areas as percentages per ISO week."""
    return electricity_areas(reservoir_bands).select(
        "el_area",
        F.col("iso_uke").cast("int").alias("iso_week"),
        percent_of("min_fyllingsgrad").alias("min_fill_pct"),
        percent_of("max_fyllingsgrad").alias("max_fill_pct"),
        percent_of("median_fyllings_grad").alias("median_fill_pct"),
    )


# ---------------------------------------------------------------- intermediate


def int_stations(stg_precip: DataFrame) -> DataFrame:
    """Distinct (station, name, area); a renamed station appears once per name."""
    return distinct_rows(stg_precip, ["station_id", "station_name", "el_area"])


def int_dimensions(stg_area: DataFrame, stg_precip: DataFrame) -> DataFrame:
    """Price areas with the number of distinct stations that have any reading.

    Unverified readings count here (the weekly rollup needs a verified one).
    """
    counts = count_distinct_by(stg_precip, ["el_area"], "station_id", "weather_station_count")
    return attach_counts(stg_area, counts, "el_area", "weather_station_count").select(
        "el_area", "area_number", "area_name", "area_description", "weather_station_count"
    )


def station_weekly_precipitation(stg_precip: DataFrame) -> DataFrame:
    """Verified daily rainfall rolled up to one row per station and ISO week."""
    verified = stg_precip.filter(F.col("is_verified"))
    weekly = station_weekly(with_iso_week(verified, "observation_date"))
    return weekly.select(
        "el_area", "station_id", "iso_year", "iso_week", "week_start_date", "week_end_date",
        "days_with_data", "weekly_precipitation_mm", "avg_daily_precipitation_mm",
        "max_daily_precipitation_mm", "rainy_days",
    )


def int_precipitation_weekly(station_weeks: DataFrame) -> DataFrame:
    """Weekly rainfall per price area with every station weighted equally."""
    return area_weekly(station_weeks).select(
        "el_area", "iso_year", "iso_week", "week_start_date", "week_end_date", "station_count",
        "weekly_precipitation_mm", "avg_daily_precipitation_mm", "max_daily_precipitation_mm",
        "avg_rainy_days", "min_station_weekly_mm", "max_station_weekly_mm", "avg_days_with_data",
    )


def int_reservoir_enriched(stg_stats: DataFrame, stg_bands: DataFrame) -> DataFrame:
    """Weekly levels with seasonal band, previous-year level, deviation and status."""
    with_prev = year_over_year(stg_stats, ["el_area", "iso_week"], "fill_pct", "fill_pct_prev_year",
                               "fill_pct_yoy_change", 2)
    banded = attach_seasonal_band(
        with_prev, stg_bands, ["el_area", "iso_week"],
        [F.col("min_fill_pct").alias("hist_min_fill_pct"),
         F.col("max_fill_pct").alias("hist_max_fill_pct"),
         F.col("median_fill_pct").alias("hist_median_fill_pct")],
    )
    return banded.select(
        "el_area", "area_number", "observation_date", "iso_year", "iso_week", "fill_pct",
        "fill_pct_prev_week", "fill_pct_change", "capacity_twh", "fill_twh",
        "hist_min_fill_pct", "hist_max_fill_pct", "hist_median_fill_pct",
        rounded(exact("fill_pct") - exact("hist_median_fill_pct"), 2).alias("fill_pct_vs_median"),
        band_status("fill_pct", "hist_min_fill_pct", "hist_median_fill_pct", "hist_max_fill_pct").alias("fill_status"),
        "fill_pct_prev_year", "fill_pct_yoy_change",
    )


# ---------------------------------------------------------------- marts


def dim_el_area(int_dim: DataFrame) -> DataFrame:
    """The stored area dimension."""
    return int_dim.select("el_area", "area_number", "area_name", "area_description", "weather_station_count")


def fct_reservoir_weekly(enriched: DataFrame) -> DataFrame:
    """The stored weekly reservoir fact: enriched levels without area number and previous week."""
    return enriched.select(
        "el_area", "observation_date", "iso_year", "iso_week", "fill_pct", "fill_twh", "capacity_twh",
        "fill_pct_change", "hist_min_fill_pct", "hist_max_fill_pct", "hist_median_fill_pct",
        "fill_pct_vs_median", "fill_status", "fill_pct_prev_year", "fill_pct_yoy_change",
    )


def rpt_reservoir_trends(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """Reservoir trend report: area name, year-to-date extremes, twelve-row moving mean."""
    named = attach_dimension(fct, dim, "el_area")
    return named.select(
        "el_area", "area_name", "iso_year", "iso_week", "observation_date", "fill_pct", "fill_twh",
        "capacity_twh", "fill_pct_change", "fill_status", "hist_min_fill_pct", "hist_max_fill_pct",
        "hist_median_fill_pct", "fill_pct_vs_median", "fill_pct_prev_year", "fill_pct_yoy_change",
        ytd_min("fill_pct", ["el_area"]).alias("ytd_min_fill_pct"),
        ytd_max("fill_pct", ["el_area"]).alias("ytd_max_fill_pct"),
        moving_average("fill_pct", ["el_area"], ["observation_date"], 2).alias("fill_pct_12w_avg"),
    )


def rpt_precipitation_trends(weekly: DataFrame, dim: DataFrame) -> DataFrame:
    """Rainfall trend report: previous year, year-to-date total, twelve-week moving mean."""
    # The weekly panel is unique per area, year and week, so the previous year is a lag
    # over (area, week) instead of a self-join that would compute the panel twice.
    prev = previous_year("weekly_precipitation_mm", ["el_area", "iso_week"])
    with_prev = (weekly.withColumn("precip_mm_prev_year", prev)
                 .withColumn("precip_yoy_change_mm",
                             rounded(exact("weekly_precipitation_mm") - exact("precip_mm_prev_year"), 1)))
    named = attach_dimension(with_prev, dim, "el_area")
    return named.select(
        "el_area", "area_name", "iso_year", "iso_week", "week_start_date", "week_end_date",
        "station_count", "weekly_precipitation_mm", "avg_daily_precipitation_mm",
        "max_daily_precipitation_mm", "avg_rainy_days", "avg_days_with_data",
        "precip_mm_prev_year", "precip_yoy_change_mm",
        ytd_sum("weekly_precipitation_mm", ["el_area"], 1).alias("ytd_cumulative_precipitation_mm"),
        moving_average("weekly_precipitation_mm", ["el_area"], ["iso_year", "iso_week"], 1).alias("precip_12w_avg_mm"),
    )


def rpt_biggest_changes(fct: DataFrame, weekly: DataFrame, dim: DataFrame) -> DataFrame:
    """Unranked weekly reservoir changes and weekly rainfall totals, tagged by kind."""
    changes = drop_missing(fct, "fill_pct_change").select(
        "el_area", "iso_year", "iso_week", "observation_date", "fill_pct_change", "fill_pct")
    peaks = weekly.select(
        "el_area", "iso_year", "iso_week", F.col("week_start_date").alias("observation_date"),
        "weekly_precipitation_mm")
    union = tagged_union(
        [(CHANGE_TYPES[0], changes), (CHANGE_TYPES[1], peaks)], "change_type",
        ["el_area", "iso_year", "iso_week", "observation_date", "change_type",
         "fill_pct_change", "fill_pct", "weekly_precipitation_mm"],
    )
    return attach_dimension(union, dim, "el_area").select(
        "el_area", "area_name", "iso_year", "iso_week", "observation_date", "change_type",
        "fill_pct_change", "fill_pct", "weekly_precipitation_mm",
    )


class Models:
    """All models over one set of raw tables, each built once per instance."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "Models":
        return cls(RawTables(spark, data_dir))

    def for_areas(self, codes: Sequence[str]) -> "Models":
        """The same models with the rainfall readings of these areas alone."""
        narrowed = Models(self.raw)
        narrowed.stg_precipitation = self.stg_precipitation.filter(F.col("el_area").isin(list(codes)))
        return narrowed

    @cached_property
    def areas_elspot(self) -> DataFrame:
        return unnest_area_document(self.raw.power_areas, "elspot")

    @cached_property
    def stg_areas(self) -> DataFrame:
        return stg_areas(self.areas_elspot)

    @cached_property
    def stg_precipitation(self) -> DataFrame:
        return stg_precipitation(self.raw.precipitation_daily)

    @cached_property
    def stg_reservoir_stats(self) -> DataFrame:
        return stg_reservoir_stats(self.raw.reservoir_stats)

    @cached_property
    def stg_reservoir_bands(self) -> DataFrame:
        return stg_reservoir_bands(self.raw.reservoir_bands)

    @cached_property
    def int_stations(self) -> DataFrame:
        return int_stations(self.stg_precipitation)

    @cached_property
    def int_dimensions(self) -> DataFrame:
        return int_dimensions(self.stg_areas, self.stg_precipitation)

    @cached_property
    def station_weekly_precipitation(self) -> DataFrame:
        return station_weekly_precipitation(self.stg_precipitation)

    @cached_property
    def int_precipitation_weekly(self) -> DataFrame:
        return int_precipitation_weekly(self.station_weekly_precipitation)

    @cached_property
    def int_reservoir_enriched(self) -> DataFrame:
        return int_reservoir_enriched(self.stg_reservoir_stats, self.stg_reservoir_bands)

    @cached_property
    def dim_el_area(self) -> DataFrame:
        return dim_el_area(self.int_dimensions)

    @cached_property
    def fct_reservoir_weekly(self) -> DataFrame:
        return fct_reservoir_weekly(self.int_reservoir_enriched)

    @cached_property
    def rpt_reservoir_trends(self) -> DataFrame:
        return rpt_reservoir_trends(self.fct_reservoir_weekly, self.dim_el_area)

    @cached_property
    def rpt_precipitation_trends(self) -> DataFrame:
        return rpt_precipitation_trends(self.int_precipitation_weekly, self.dim_el_area)

    @cached_property
    def rpt_biggest_changes(self) -> DataFrame:
        return rpt_biggest_changes(self.fct_reservoir_weekly, self.int_precipitation_weekly, self.dim_el_area)

    def model(self, name: str) -> DataFrame:
        """A model by name (``stg_reservoir_min_max_median`` is ``stg_reservoir_bands``)."""
        if name == "stg_reservoir_min_max_median":
            name = "stg_reservoir_bands"
        return getattr(self, name)


# ---------------------------------------------------------------- runnable models over a data folder


def run_stg_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models.from_dir(spark, data_dir).stg_areas


def run_stg_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models.from_dir(spark, data_dir).stg_precipitation


def run_stg_reservoir_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models.from_dir(spark, data_dir).stg_reservoir_stats


def run_stg_reservoir_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models.from_dir(spark, data_dir).stg_reservoir_bands


def run_int_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models.from_dir(spark, data_dir).int_stations


def run_station_weekly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models.from_dir(spark, data_dir).station_weekly_precipitation


def run_int_precipitation_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models.from_dir(spark, data_dir).int_precipitation_weekly


def run_int_reservoir_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models.from_dir(spark, data_dir).int_reservoir_enriched
