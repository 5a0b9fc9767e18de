"""Findings across years and areas: unusual rain, the national balance, and what rain does to the reservoirs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroweek.functions.areas import AREA_CODES
from hydroweek.functions.numeric import exact
from hydroweek.plans.model_sql import MODEL_CTES
from hydroweek.plans.models import Models

MAX_LAG = 12
LEAST_PAIRS = 30


def area_weekly_anomalies(weekly: DataFrame) -> DataFrame:
    """Area weeks drier or wetter than any station was in the same ISO week of all earlier years."""
    earlier = (Window.partitionBy("el_area", "iso_week").orderBy("iso_year")
               .rangeBetween(Window.unboundedPreceding, -1))
    rain = F.col("weekly_precipitation_mm")
    kind = F.when(rain < F.col("spread_min_mm"), "dry").when(rain > F.col("spread_max_mm"), "wet")
    return weekly.select(
        "el_area", "iso_year", "iso_week", "week_start_date", "weekly_precipitation_mm",
        F.min("min_station_weekly_mm").over(earlier).alias("spread_min_mm"),
        F.max("max_station_weekly_mm").over(earlier).alias("spread_max_mm"),
        F.count(F.lit(1)).over(earlier).alias("earlier_years"),
    ).withColumn("kind", kind).filter(F.col("kind").isNotNull())


def national_reservoir_balance(stats: DataFrame, bands: DataFrame) -> DataFrame:
    """Energy stored in all areas per week, beside what their median levels would hold."""
    rows = stats.join(bands.select("el_area", "iso_week", "median_fill_pct"), ["el_area", "iso_week"]).dropna(
        subset=["iso_year", "fill_twh", "capacity_twh", "median_fill_pct"])
    return rows.groupBy("iso_year", "iso_week").agg(
        F.count_distinct("el_area").alias("area_count"),
        F.sum("fill_twh").alias("fill_twh"),
        F.sum("capacity_twh").alias("capacity_twh"),
        F.sum(F.col("capacity_twh") * F.col("median_fill_pct") / 100).alias("normal_twh"),
    ).withColumn("balance_twh", F.col("fill_twh") - F.col("normal_twh"))


def _week_number() -> Column:
    """Weeks on one running calendar, so that week 1 follows the last week of the year before."""
    first_week = F.trunc(F.make_date("iso_year", F.lit(1), F.lit(4)), "week")
    return (F.datediff(first_week, F.lit("1970-01-05").cast("date")) / 7).cast("int") + F.col("iso_week") - 1


def _without_season(df: DataFrame, value: str, name: str) -> DataFrame:
    """``value`` less its mean over all years for the same area and ISO week."""
    usual = F.avg(exact(value)).over(Window.partitionBy("el_area", "iso_week"))
    return df.select("el_area", _week_number().alias("week"), (exact(value) - usual).cast("double").alias(name))


def rain_fill_response(weekly: DataFrame, stats: DataFrame) -> DataFrame:
    """Correlation of unusual rain with the unusual level change 0 to 12 weeks later, per price area."""
    lags = F.explode(F.sequence(F.lit(0), F.lit(MAX_LAG))).alias("lag_weeks")
    rain = _without_season(weekly.filter(F.col("el_area").isin(*AREA_CODES)), "weekly_precipitation_mm", "rain")
    change = _without_season(stats.dropna(subset=["fill_pct_change", "iso_year", "iso_week"]), "fill_pct_change", "change")
    pairs = (rain.select("el_area", "rain", "week", lags).withColumn("week", F.col("week") + F.col("lag_weeks"))
             .join(change, ["el_area", "week"]))
    strength = F.try_divide(F.covar_pop("rain", "change"), F.stddev_pop("rain") * F.stddev_pop("change"))
    found = pairs.groupBy("el_area", "lag_weeks").agg(F.count(F.lit(1)).alias("n"), strength.alias("r"))
    grid = (weekly.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, AREA_CODES))).alias("el_area"))
            .select("el_area", lags))
    return grid.join(found, ["el_area", "lag_weeks"], "left").select(
        "el_area", "lag_weeks", F.coalesce("n", F.lit(0)).alias("n_weeks"),
        F.when(F.col("n") >= LEAST_PAIRS, F.col("r")).alias("correlation"))


def run_area_weekly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_weekly_anomalies(Models.from_dir(spark, data_dir).int_precipitation_weekly)


def run_national_reservoir_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    models = Models.from_dir(spark, data_dir)
    return national_reservoir_balance(models.stg_reservoir_stats, models.stg_reservoir_bands)


def run_rain_fill_response(spark: SparkSession, data_dir: str) -> DataFrame:
    models = Models.from_dir(spark, data_dir)
    return rain_fill_response(models.int_precipitation_weekly, models.stg_reservoir_stats)


# Reference SQL (DuckDB dialect) over the raw tables registered as views.
AREA_WEEKLY_ANOMALIES_SQL = MODEL_CTES + """
SELECT w.el_area, w.iso_year, w.iso_week, any_value(w.week_start_date) AS week_start_date,
       any_value(w.weekly_precipitation_mm) AS weekly_precipitation_mm, min(e.min_station_weekly_mm) AS spread_min_mm,
       max(e.max_station_weekly_mm) AS spread_max_mm, count(*) AS earlier_years,
       CASE WHEN any_value(w.weekly_precipitation_mm) < min(e.min_station_weekly_mm) THEN 'dry' ELSE 'wet' END AS kind
FROM int_precipitation_weekly w JOIN int_precipitation_weekly e
  ON e.el_area = w.el_area AND e.iso_week = w.iso_week AND e.iso_year < w.iso_year
GROUP BY w.el_area, w.iso_year, w.iso_week
HAVING any_value(w.weekly_precipitation_mm) < min(e.min_station_weekly_mm)
    OR any_value(w.weekly_precipitation_mm) > max(e.max_station_weekly_mm)
"""

NATIONAL_RESERVOIR_BALANCE_SQL = MODEL_CTES + """
SELECT iso_year, iso_week, count(DISTINCT el_area) AS area_count, sum(fill_twh) AS fill_twh,
       sum(capacity_twh) AS capacity_twh, sum(capacity_twh * median_fill_pct / 100) AS normal_twh,
       sum(fill_twh) - sum(capacity_twh * median_fill_pct / 100) AS balance_twh
FROM stg_reservoir_stats JOIN stg_reservoir_bands USING (el_area, iso_week)
WHERE iso_year IS NOT NULL AND fill_twh IS NOT NULL AND capacity_twh IS NOT NULL AND median_fill_pct IS NOT NULL
GROUP BY iso_year, iso_week
"""
