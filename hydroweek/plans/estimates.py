"""Estimates of values that no one measured: rainfall on missing days, and reservoir levels to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroweek.plans.models import Models
from hydroweek.sources.tables import read_table

AHEAD_DAYS = 28
PAST_WEEKS = 51


def complete_daily_rainfall(readings: DataFrame) -> DataFrame:
    """Every day of each station's span, with the days it lacks estimated from its area.

    ``readings`` are verified ones. An estimate is the mean of the area's stations on that day
    times how wet the station is, compared with its area on the days it did report.
    """
    station, day = ["el_area", "station_id"], "observation_date"
    values = readings.groupBy(*station, day).agg(F.avg("precipitation_mm").alias("value"))
    areas = values.groupBy("el_area", day).agg(F.avg("value").alias("area_value"))
    # Each day with a value also gives the days without one that follow it.
    last = F.coalesce(F.date_sub(F.lead(day).over(Window.partitionBy(*station).orderBy(day)), 1), F.col(day))
    days = (values.withColumn("last", last)
            .select(*station, F.col(day).alias("seen"), "value", F.explode(F.sequence(day, "last")).alias(day))
            .withColumn("value", F.when(F.col("seen") == F.col(day), F.col("value"))))
    own = Window.partitionBy(*station)
    usual = F.sum(F.when(F.col("value").isNotNull(), F.col("area_value"))).over(own)
    ratio = F.when(usual == 0, F.lit(1.0)).otherwise(F.try_divide(F.sum("value").over(own), usual))
    source = (F.when(F.col("value").isNotNull(), "observed").when(F.col("area_value").isNotNull(), "estimated")
              .otherwise("missing"))
    return (days.join(areas, ["el_area", day], "left").withColumn("ratio", ratio)
            .select(*station, day, F.coalesce("value", F.col("area_value") * F.col("ratio")).alias("precipitation_mm"),
                    source.alias("source")))


def reservoir_fill_forecast(stats: DataFrame) -> DataFrame:
    """Fill of every reservoir series four weeks ahead, with a year of past forecasts to judge it by.

    A forecast is the newest level known four weeks before (``naive_pct``) plus the mean change
    between the same two weeks in all earlier years.
    """
    series = ["omr_type", "omrnr"]
    levels = stats.select(*series, F.to_date("dato_id").alias("date"), (F.col("fyllingsgrad") * 100).alias("pct"))
    newest = levels.agg(F.max("date")).scalar()
    targets = levels.select(*series).distinct().withColumn("target_date", F.explode(F.sequence(
        F.date_sub(newest, 7 * PAST_WEEKS), F.date_add(newest, AHEAD_DAYS), F.expr("interval 7 days"))))
    dated = levels.join(targets.withColumnRenamed("target_date", "date"), [*series, "date"], "full")
    known = (Window.partitionBy(*series).orderBy(F.unix_date("date"))
             .rangeBetween(Window.unboundedPreceding, -AHEAD_DAYS))
    level = F.when(F.col("pct").isNotNull(), F.struct("date", "pct"))
    rows = dated.select(
        *series, F.col("date").alias("target_date"), F.col("pct").alias("actual_pct"),
        F.last(level, ignorenulls=True).over(known).alias("base"), F.min("date").over(known).alias("since"),
    ).join(targets, [*series, "target_date"], "left_semi")

    # The same place in the season, a whole number of weeks earlier.
    years = F.sequence(F.lit(1), F.greatest(F.lit(1), F.ceil(F.datediff("target_date", "since") / 364).cast("int")))
    back = (F.round(F.col("year") * 365.2425 / 7) * 7).cast("int")
    earlier = (rows.filter("base is not null").select(*series, "target_date", "base.date", F.explode(years).alias("year"))
               .select(*series, "target_date", F.date_sub("date", back).alias("from_date"),
                       F.date_sub("target_date", back).alias("to_date")))
    for end in ("from", "to"):
        past = levels.select(*series, F.col("date").alias(f"{end}_date"), F.col("pct").alias(f"{end}_pct"))
        earlier = earlier.join(past, [*series, f"{end}_date"])
    change = earlier.groupBy(*series, "target_date").agg(F.avg(F.col("to_pct") - F.col("from_pct")).alias("change"))
    expected = F.col("base.pct") + F.coalesce("change", F.lit(0.0))
    return rows.join(change, [*series, "target_date"], "left").select(
        *series, "target_date", "actual_pct", F.col("base.pct").alias("naive_pct"),
        F.when(expected.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(100.0), expected))).alias("forecast_pct"))


def run_complete_daily_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_daily_rainfall(Models.from_dir(spark, data_dir).stg_precipitation.filter("is_verified"))


def run_reservoir_fill_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return reservoir_fill_forecast(read_table(spark, data_dir, "reservoir_stats"))


# Reference SQL (DuckDB dialect) over the raw tables registered as views.
COMPLETE_DAILY_RAINFALL_SQL = """
WITH own AS (
    SELECT el_area, station_id, reference_time AS day, avg(precipitation_mm) AS value
    FROM precipitation_daily WHERE precipitation_mm IS NOT NULL AND quality_code = 0 GROUP BY ALL),
area AS (SELECT el_area, day, avg(value) AS area_value FROM own GROUP BY ALL),
ratios AS (
    SELECT el_area, station_id, min(day) AS first_day, max(day) AS last_day,
           CASE WHEN sum(area_value) = 0 THEN 1 ELSE sum(value) / sum(area_value) END AS ratio
    FROM own JOIN area USING (el_area, day) GROUP BY ALL),
days AS (
    SELECT el_area, station_id, ratio, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM ratios)
SELECT el_area, station_id, day AS observation_date, coalesce(value, area_value * ratio) AS precipitation_mm,
       CASE WHEN value IS NOT NULL THEN 'observed' WHEN area_value IS NOT NULL THEN 'estimated' ELSE 'missing' END AS source
FROM days LEFT JOIN own USING (el_area, station_id, day) LEFT JOIN area USING (el_area, day)
"""
