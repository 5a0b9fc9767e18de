"""The year of every reservoir series: how far it is drawn down and refilled, and what past years say of the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroweek.functions.dates import iso_week
from hydroweek.sources.tables import RawTables

SERIES = ["omr_type", "omrnr"]
WEEKS_AHEAD = 52


def reservoir_seasons(stats: DataFrame) -> DataFrame:
    """The lowest level of each series and year, and the highest one after it.

    Of equal levels the earliest counts. A year whose lowest level is its last has no peak.
    """
    levels = stats.filter("fyllingsgrad is not null and iso_aar is not null").select(
        *SERIES, F.col("iso_aar").cast("int").alias("iso_year"), F.col("dato_id").try_cast("date").alias("day"),
        F.col("fyllingsgrad").alias("fill"), F.col("fylling_t_wh").alias("twh"))
    year = [*SERIES, "iso_year"]
    low = F.min(F.struct("fill", "day", "twh")).over(Window.partitionBy(*year))
    peak = F.max(F.when(F.col("day") > F.col("low.day"), F.struct("fill", -F.unix_date("day"), "day", "twh")))
    found = levels.withColumn("low", low).groupBy(*year).agg(F.any_value("low").alias("low"), peak.alias("peak"))
    return found.select(
        *year, F.col("low.day").alias("low_date"), (F.col("low.fill") * 100).alias("low_pct"),
        F.col("peak.day").alias("peak_date"), (F.col("peak.fill") * 100).alias("peak_pct"),
        (F.col("peak.twh") - F.col("low.twh")).alias("refill_twh"))


RESERVOIR_SEASONS_SQL = """
WITH levels AS (
  SELECT omr_type, omrnr, iso_aar::INT AS iso_year, dato_id::DATE AS day, fyllingsgrad AS fill, fylling_t_wh AS twh
  FROM reservoir_stats WHERE fyllingsgrad IS NOT NULL AND iso_aar IS NOT NULL
), lows AS (
  SELECT * FROM levels QUALIFY row_number() OVER (PARTITION BY omr_type, omrnr, iso_year ORDER BY fill, day) = 1
), peaks AS (
  SELECT v.* FROM levels v JOIN lows l USING (omr_type, omrnr, iso_year) WHERE v.day > l.day
  QUALIFY row_number() OVER (PARTITION BY omr_type, omrnr, iso_year ORDER BY v.fill DESC, v.day) = 1
)
SELECT omr_type, omrnr, iso_year, l.day AS low_date, l.fill * 100 AS low_pct, p.day AS peak_date,
       p.fill * 100 AS peak_pct, p.twh - l.twh AS refill_twh
FROM lows l LEFT JOIN peaks p USING (omr_type, omrnr, iso_year)
"""


def reservoir_outlook(stats: DataFrame, bands: DataFrame) -> DataFrame:
    """Levels of each series in the weeks to come, if they changed as they did after the same time of past years.

    The n-th scenario starts n years before the newest level, in whole weeks. Levels stay between 0
    and 1. ``below_minimum`` counts those below the published minimum of the week.
    """
    levels = stats.filter("fyllingsgrad is not null").select(
        *SERIES, F.col("dato_id").try_cast("date").alias("day"), F.col("fyllingsgrad").alias("fill")).distinct()
    newest = levels.groupBy(*SERIES).agg(F.max(F.struct("day", "fill")).alias("now"))
    ages = (levels.join(newest, SERIES).withColumn("days", F.datediff("now.day", "day")).filter("days % 7 = 0")
            .withColumn("age", F.expr("days div 7")))
    # A year has 1461 / 28 weeks. An age is that of a scenario if its number of years gives it back.
    years = F.expr("(28 * age + 1460) div 1461")
    starts = (ages.filter("age > 0").withColumn("years", years).filter("years * 1461 div 28 = age")
              .select(*SERIES, "now", F.col("fill").alias("start"), F.col("age").alias("start_age"),
                      F.explode(F.sequence(F.lit(1), F.lit(WEEKS_AHEAD))).alias("weeks_ahead"))
              .withColumn("age", F.col("start_age") - F.col("weeks_ahead")))
    level = F.least(F.greatest(F.col("now.fill") + F.col("fill") - F.col("start"), F.lit(0.0)), F.lit(1.0))
    ahead = (starts.join(ages.select(*SERIES, "age", "fill"), [*SERIES, "age"])
             .withColumn("target_date", F.date_add("now.day", F.col("weeks_ahead") * 7)).withColumn("level", level))
    minima = bands.select(*SERIES, F.col("iso_uke").alias("week"), "min_fyllingsgrad").distinct()
    return (ahead.withColumn("week", iso_week("target_date").cast("long")).join(minima, [*SERIES, "week"], "left")
            .groupBy(*SERIES, "weeks_ahead", "target_date").agg(
                F.count("*").alias("scenarios"), F.min(F.col("level") * 100).alias("lowest_pct"),
                F.avg(F.col("level") * 100).alias("mean_pct"), F.max(F.col("level") * 100).alias("highest_pct"),
                F.sum((F.col("level") < F.col("min_fyllingsgrad")).cast("long")).alias("below_minimum")))


RESERVOIR_OUTLOOK_SQL = """
WITH levels AS (
  SELECT DISTINCT omr_type, omrnr, dato_id::DATE AS day, fyllingsgrad AS fill
  FROM reservoir_stats WHERE fyllingsgrad IS NOT NULL
), newest AS (
  SELECT omr_type, omrnr, max(day) AS now, arg_max(fill, day) AS fill FROM levels GROUP BY ALL
), scenarios AS (
  SELECT omr_type, omrnr, now, fill, k, now - 7 * floor(n * 365.25 / 7)::INT AS start
  FROM newest, range(1, 100) years(n), range(1, 53) weeks(k)
), ahead AS (
  SELECT s.omr_type, s.omrnr, s.k::INT AS weeks_ahead, s.now + 7 * s.k::INT AS target_date,
         least(greatest(s.fill + b.fill - a.fill, 0), 1) AS level
  FROM scenarios s
  JOIN levels a ON a.omr_type = s.omr_type AND a.omrnr = s.omrnr AND a.day = s.start
  JOIN levels b ON b.omr_type = s.omr_type AND b.omrnr = s.omrnr AND b.day = s.start + 7 * s.k::INT
)
SELECT omr_type, omrnr, weeks_ahead, target_date, count(*) AS scenarios, min(level * 100) AS lowest_pct,
       avg(level * 100) AS mean_pct, max(level * 100) AS highest_pct,
       sum((level < min_fyllingsgrad)::BIGINT)::BIGINT AS below_minimum
FROM (SELECT *, week(target_date) AS iso_uke FROM ahead)
LEFT JOIN (SELECT DISTINCT omr_type, omrnr, iso_uke, min_fyllingsgrad FROM reservoir_bands) USING (omr_type, omrnr, iso_uke)
GROUP BY ALL
"""


def run_reservoir_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return reservoir_seasons(RawTables(spark, data_dir).reservoir_stats)


def run_reservoir_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return reservoir_outlook(raw.reservoir_stats, raw.reservoir_bands)
