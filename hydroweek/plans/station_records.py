"""What the readings tell of their stations: names and areas over time, and the area whose rain they follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroweek.functions.areas import AREA_CODES
from hydroweek.functions.numeric import exact
from hydroweek.plans.model_sql import MODEL_CTES
from hydroweek.plans.models import Models
from hydroweek.sources.tables import read_table

LEAST_DAYS = 30


def station_history(precipitation: DataFrame) -> DataFrame:
    """The periods in which each station's readings carried one name and area; the last is current.

    The row loaded last decides for a day, then the first name and area by code points.
    """
    loaded = F.coalesce(F.unix_micros("ingested_at"), F.lit(-(1 << 62)))
    days = (precipitation.groupBy("station_id", "reference_time")
            .agg(F.min(F.struct((-loaded).alias("loaded"), "station_name", "el_area")).alias("row"))
            .select("station_id", "reference_time", F.struct("row.station_name", "row.el_area").alias("label")))
    # A station has at most one row a day here, whatever the number of its readings.
    by_day = Window.partitionBy("station_id").orderBy("reference_time")
    starts = (days.withColumn("before", F.lag("label").over(by_day)).filter(~F.col("label").eqNullSafe(F.col("before")))
              .withColumn("valid_to", F.lead("reference_time").over(by_day)))
    return starts.select("station_id", "label.station_name", "label.el_area", F.col("reference_time").alias("valid_from"),
                         "valid_to", F.col("valid_to").isNull().alias("is_current"))


STATION_HISTORY_SQL = """
WITH days AS (
  SELECT station_id, reference_time AS day, station_name, el_area FROM precipitation_daily
  QUALIFY row_number() OVER (PARTITION BY station_id, reference_time
                             ORDER BY ingested_at DESC NULLS LAST, station_name, el_area) = 1
), starts AS (
  SELECT * FROM days WINDOW w AS (PARTITION BY station_id ORDER BY day)
  QUALIFY station_name IS DISTINCT FROM lag(station_name) OVER w OR el_area IS DISTINCT FROM lag(el_area) OVER w
)
SELECT station_id, station_name, el_area, day AS valid_from, lead(day) OVER w AS valid_to, lead(day) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY station_id ORDER BY day)
"""


def station_area_fit(readings: DataFrame) -> DataFrame:
    """For each station the price area whose daily rainfall correlates most with its own.

    ``readings`` are staged ones. A station isn't compared with readings of its own id, which are
    taken out of the area's mean. Fewer than LEAST_DAYS common days, or rain that never changes,
    give no correlation.
    """
    values = (readings.filter("is_verified").groupBy("el_area", "station_id", "observation_date")
              .agg(F.avg(exact("precipitation_mm")).cast("decimal(24,12)").alias("mm")))
    areas = (values.filter(F.col("el_area").isin(list(AREA_CODES))).groupBy("observation_date", F.col("el_area").alias("area"))
             .agg(F.sum("mm").alias("total"), F.count("*").alias("stations")))
    # All values that one id has on a day: one for each area that it was loaded under.
    by_id = values.groupBy("station_id", "observation_date").agg(
        F.map_from_entries(F.collect_list(F.struct("el_area", "mm"))).alias("own"))
    pairs = (by_id.select("station_id", "observation_date", "own", F.explode("own").alias("el_area", "mm"))
             .join(areas, "observation_date"))
    mine = F.try_element_at("own", F.col("area"))
    others = F.col("stations") - mine.isNotNull().cast("int")
    rest = (F.col("total") - F.coalesce(mine, F.lit(0).cast("decimal(24,12)"))).cast("double")
    pairs = pairs.select("el_area", "station_id", "area", F.col("mm").cast("double").alias("x"),
                         F.try_divide(rest, others).alias("y")).filter("y is not null")
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y")) & (F.count("*") >= LEAST_DAYS)
    r = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))  # corr() fails without variance
    fits = pairs.groupBy("el_area", "station_id", "area").agg(F.when(varies, r).alias("r"), F.count("*").alias("days"))
    # Of equal correlations the lower area number wins.
    best = F.max(F.when(F.col("r").isNotNull(), F.struct("r", -F.substring("area", 3, 1).cast("int"), "area", "days")))
    found = fits.groupBy("el_area", "station_id").agg(
        best.alias("best"), F.max(F.when(F.col("area") == F.col("el_area"), F.col("r"))).alias("own_correlation"))
    return values.select("el_area", "station_id").distinct().join(found, ["el_area", "station_id"], "left").select(
        "el_area", "station_id", F.col("best.area").alias("best_area"), F.col("best.r").alias("best_correlation"),
        F.col("best.days").alias("best_days"), "own_correlation")


STATION_AREA_FIT_SQL = f"""
{MODEL_CTES}, vals AS (
  SELECT el_area, station_id, observation_date AS day, avg(precipitation_mm) AS mm
  FROM stg_precipitation WHERE is_verified GROUP BY ALL
), pairs AS (
  SELECT s.el_area, s.station_id, o.el_area AS area, s.day, any_value(s.mm) AS x, avg(o.mm) AS y
  FROM vals s JOIN vals o ON o.day = s.day AND o.station_id <> s.station_id AND o.el_area IN ('NO1', 'NO2', 'NO3', 'NO4', 'NO5')
  GROUP BY ALL
), fits AS (
  SELECT el_area, station_id, area, count(*) AS days,
         CASE WHEN count(*) >= 30 AND max(x) - min(x) > 1e-9 AND max(y) - min(y) > 1e-9 THEN corr(x, y) END AS r
  FROM pairs GROUP BY ALL
), best AS (
  SELECT * FROM fits WHERE r IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY el_area, station_id ORDER BY r DESC, area) = 1
)
SELECT s.el_area, s.station_id, b.area AS best_area, b.r AS best_correlation, b.days AS best_days, f.r AS own_correlation
FROM (SELECT DISTINCT el_area, station_id FROM vals) s
LEFT JOIN best b USING (el_area, station_id)
LEFT JOIN fits f ON f.el_area = s.el_area AND f.station_id = s.station_id AND f.area = s.el_area
"""


def run_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_history(read_table(spark, data_dir, "precipitation_daily"))


def run_station_area_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_area_fit(Models.from_dir(spark, data_dir).stg_precipitation)
