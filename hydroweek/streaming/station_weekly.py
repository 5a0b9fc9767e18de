"""Per-station weekly rainfall kept up to date while daily readings arrive.

Every micro-batch is aggregated on its own into the mergeable parts of the weekly figures
(first and last date, row count, exact sum, maximum, rainy days) and stored under its batch
id. A batch repeated after a stop overwrites its own parts, so no reading is lost or counted
twice. The parts are merged when read, so the result equals the batch rollup over all rows
that have arrived, however late, and the stream keeps no state. ``compact_station_weeks``
merges the stored parts now and then. A target belongs to one stream and its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.functions.numeric import exact, rounded
from hydroweek.jobs.raw_store import PRECIPITATION_SCHEMA
from hydroweek.jobs.store import finish_publish, publish
from hydroweek.operators.clean import with_iso_week
from hydroweek.plans.models import stg_precipitation
from hydroweek.session import new_work_dir
from hydroweek.sources.tables import stream_path

KEYS = ("el_area", "station_id", "iso_year", "iso_week")
MERGED = -1  # the batch id that compacted parts are stored under


def station_week_parts(daily: DataFrame) -> DataFrame:
    """Mergeable weekly parts of verified readings."""
    verified = stg_precipitation(daily).filter(F.col("is_verified"))
    return with_iso_week(verified, "observation_date").groupBy(*KEYS).agg(
        F.min("observation_date").alias("week_start_date"),
        F.max("observation_date").alias("week_end_date"),
        F.count(F.lit(1)).alias("days_with_data"),
        F.sum(exact("precipitation_mm")).alias("sum_exact"),
        F.max(exact("precipitation_mm")).alias("max_exact"),
        F.count_if(F.col("precipitation_mm") > 0).alias("rainy_days"),
    )


def merge_parts(parts: DataFrame) -> DataFrame:
    """One part per station week from the parts of many batches."""
    return parts.groupBy(*KEYS).agg(
        F.min("week_start_date").alias("week_start_date"),
        F.max("week_end_date").alias("week_end_date"),
        F.sum("days_with_data").alias("days_with_data"),
        F.sum("sum_exact").cast("decimal(34,12)").alias("sum_exact"),
        F.max("max_exact").alias("max_exact"),
        F.sum("rainy_days").alias("rainy_days"),
    )


def finish_station_weeks(parts: DataFrame) -> DataFrame:
    """The station weekly figures from stored parts, rounded half away from zero."""
    return parts.select(
        *KEYS, "week_start_date", "week_end_date", "days_with_data",
        rounded("sum_exact", 1).alias("weekly_precipitation_mm"),
        rounded(F.col("sum_exact") / F.col("days_with_data"), 1).alias("avg_daily_precipitation_mm"),
        rounded("max_exact", 1).alias("max_daily_precipitation_mm"),
        "rainy_days",
    )


def _replace_parts(spark: SparkSession, target: str, staging: str, months: list[str] | None = None) -> None:
    spark.read.parquet(staging).write.mode("overwrite").partitionBy("batch_id").parquet(target)


def store_parts(target: str):
    """A ``foreachBatch`` function storing the weekly parts of one batch under its id."""

    def store(batch: DataFrame, batch_id: int) -> None:
        (station_week_parts(batch).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(target))

    return store


def compact_station_weeks(spark: SparkSession, target: str) -> None:
    """Merge the stored parts of all batches but the newest, which a restart may repeat.

    Run it while the stream is stopped.
    """
    finish_publish(spark, target, _replace_parts)
    parts = spark.read.parquet(target)
    newest = F.col("batch_id") == parts.agg(F.max("batch_id")).scalar()
    merged = merge_parts(parts.filter(~newest)).withColumn("batch_id", F.lit(MERGED))
    staging = new_work_dir(spark, "station-weeks")
    merged.unionByName(parts.filter(newest)).write.parquet(staging)
    publish(spark, target, staging, _replace_parts)


def run_station_weekly_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed daily-reading file not yet seen, then return the current station weeks."""
    finish_publish(spark, target, _replace_parts)
    reader = spark.readStream.schema(PRECIPITATION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(landing).writeStream
             .foreachBatch(store_parts(target))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return finish_station_weeks(merge_parts(spark.read.parquet(target)))


def run_stream_station_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the daily readings of a data folder into a new table of station weeks."""
    folder = new_work_dir(spark, "stream-station-weekly")
    return run_station_weekly_stream(spark, stream_path(data_dir, "precipitation_daily"), f"{folder}/parts",
                                     f"{folder}/checkpoint")
