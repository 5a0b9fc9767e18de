"""Landed responses held against each other and against the raw rainfall table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroweek.functions.numeric import exact
from hydroweek.session import staged
from hydroweek.sources.observations import OUTCOME_OK, observation_rows, outcome, with_decoded
from hydroweek.sources.tables import RawTables, read_table

WEEK_SECONDS = 7 * 24 * 3600
DAY = ["station_id", "reference_time"]


def reading_revisions(responses: DataFrame) -> DataFrame:
    """How often a fetched daily sum differs from the last one fetched for its day, by its age in weeks.

    Only readings of the requested station count. Days fetched once have nothing to compare.
    """
    rows = observation_rows(with_decoded(responses).withColumnRenamed("station_id", "asked"),
                            ("asked", "request_id", "fetched_at"))
    sums = (rows.filter("station_id = asked and reference_time is not null and precipitation_mm is not null")
            .groupBy(*DAY, "fetched_at", "request_id").agg(F.round(F.sum(exact("precipitation_mm")), 1).alias("mm")))
    fetch = F.struct("fetched_at", "request_id")
    day = Window.partitionBy(*DAY)
    compared = sums.withColumn("last", F.max(F.struct("fetched_at", "request_id", "mm")).over(day)).filter(
        fetch < F.struct("last.fetched_at", "last.request_id"))
    age = F.floor((F.unix_seconds("fetched_at") - F.unix_date("reference_time").cast("long") * 86400) / WEEK_SECONDS)
    change = F.abs(F.col("mm") - F.col("last.mm"))
    return compared.groupBy(age.cast("int").alias("age_weeks")).agg(
        F.count("*").alias("compared"), F.count_if(change > 0).alias("changed"),
        F.avg(change.cast("double")).alias("mean_change_mm"))


def reconcile_rainfall(precipitation: DataFrame, responses: DataFrame, registry: DataFrame) -> DataFrame:
    """For each registry station and year, how many days of the raw table agree with the newest response for them.

    Readings agree if value and quality code occur equally often on both sides.
    """
    asked = responses.join(registry.select("station_id").distinct(), "station_id", "left_semi")
    good = staged(with_decoded(asked).filter(outcome() == OUTCOME_OK).drop("body"), "good-responses")
    days = F.explode(F.sequence("period_start", F.date_sub("period_end", 1)))
    deciding = (good.filter("period_start < period_end").select("station_id", days.alias("reference_time"), "fetched_at", "request_id")
                .groupBy(*DAY).agg(F.max(F.struct("fetched_at", "request_id")).alias("fetch"))
                .select(*DAY, F.col("fetch.request_id").alias("request_id")))
    expected = observation_rows(good).join(deciding, [*DAY, "request_id"], "left_semi")
    reading = [*DAY, "precipitation_mm", "quality_code"]
    both = (expected.select(*reading, F.lit(1).alias("expected"), F.lit(0).alias("stored"))
            .unionByName(precipitation.select(*reading, F.lit(0).alias("expected"), F.lit(1).alias("stored"))))
    # Equal readings are counted first, so a station with very many of them is no burden.
    found = (both.groupBy(*reading).agg(F.sum("expected").alias("expected"), F.sum("stored").alias("stored"))
             .groupBy(*DAY).agg(F.sum("expected").alias("expected"), F.sum("stored").alias("stored"),
                                F.bool_or(F.col("expected") != F.col("stored")).alias("differs")))
    judged = deciding.join(found, DAY, "left")
    missing, surplus = F.col("stored") == 0, F.col("expected") == 0
    kinds = {"same": ~F.coalesce("differs", F.lit(False)), "different": F.col("differs") & ~missing & ~surplus,
             "missing": F.col("differs") & missing, "surplus": F.col("differs") & surplus}
    return judged.groupBy("station_id", F.year("reference_time").alias("load_year")).agg(
        *(F.count_if(kind).alias(f"days_{name}") for name, kind in kinds.items()))


def run_reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reading_revisions(read_table(spark, data_dir, "obs_responses"))


def run_reconcile_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return reconcile_rainfall(raw.precipitation_daily, raw.obs_responses, raw.station_registry)
