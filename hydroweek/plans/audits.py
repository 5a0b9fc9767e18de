"""Audits of what was loaded: gaps in the rainfall of each station, what a backfill still lacks, and how
load runs ended."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroweek.operators.joins import lookup_station
from hydroweek.plans.models import Models
from hydroweek.sources.observations import outcome, with_decoded
from hydroweek.sources.stations import plan_backfill
from hydroweek.sources.tables import RawTables, read_table


def station_data_gaps(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per station and unbroken run of days without a reading between two with one.

    ``readings`` has ``station_id`` and ``observation_date``. ``[gap_start, gap_end)`` is a range that
    a load takes.
    """
    days = readings.select("station_id", "observation_date").distinct()
    before = F.lag("observation_date").over(Window.partitionBy("station_id").orderBy("observation_date"))
    missing = F.datediff("gap_end", "gap_start")
    gaps = (days.select("station_id", F.date_add(before, 1).alias("gap_start"), F.col("observation_date").alias("gap_end"))
            .withColumn("missing_days", missing).filter("missing_days > 0"))
    return lookup_station(gaps, registry).select(
        "station_id", "station_name", "el_area", "gap_start", "gap_end", "missing_days")


def backfill_status(responses: DataFrame, registry: DataFrame, start: dt.date | str, end: dt.date | str,
                    areas: Iterable[str] | None = None) -> DataFrame:
    """One row per station and yearly chunk of a backfill: how its latest request ended, and why.

    ``state`` is 'missing' where nothing was fetched. Only responses for exactly the chunk count.
    """
    chunk = ["station_id", "chunk_start", "chunk_end"]
    inside = responses.filter((F.col("period_start") >= F.lit(str(start)).cast("date"))
                              & (F.col("period_end") <= F.lit(str(end)).cast("date")))
    answer = F.struct("fetched_at", "request_id", outcome().alias("state"), "status",
                      F.col("doc")["error"]["reason"].alias("reason"))
    answers = (with_decoded(inside)
               .select("station_id", F.col("period_start").alias("chunk_start"), F.col("period_end").alias("chunk_end"),
                       answer.alias("answer"))
               .groupBy(*chunk).agg(F.max("answer").alias("latest"), F.count("*").alias("attempts")))
    return plan_backfill(registry, start, end, areas).join(answers, chunk, "left").select(
        "station_id", "el_area", "chunk_start", "chunk_end",
        F.coalesce("latest.state", F.lit("missing")).alias("state"), "latest.status", "latest.reason",
        F.coalesce("attempts", F.lit(0)).alias("attempts"))


def load_audit(log: DataFrame) -> DataFrame:
    """One row per load run: its status, and the rows that its published parts wrote and replaced.

    A part counts by its newest attempt. Only a run that ends with success publishes, so any
    other has written and replaced nothing.
    """
    run = ["run_id", "job_name"]
    newest = F.struct("attempt", "logged_at", "record_id")
    runs = log.groupBy(*run).agg(
        F.max("attempt").alias("attempts"), F.min("logged_at").alias("started_at"),
        F.max(F.when(F.col("record_type") == "RunEnd", F.struct("attempt", "logged_at", "record_id", "outcome")))
        .alias("ended"))
    ended = F.when(F.col("ended.attempt") == F.col("attempts"), F.col("ended.outcome"))
    counts = ["rows_written", "rows_rejected", "rows_replaced"]
    parts = (log.filter("record_type = 'PartStaged'").groupBy(*run, "target_table", "part_key")
             .agg(F.max_by(F.struct(*counts), newest).alias("part"))
             .groupBy(*run).agg(F.count("*").alias("parts"), *(F.sum(f"part.{name}").alias(name) for name in counts)))
    found = runs.join(parts, run, "left").withColumn("status", F.coalesce(ended, F.lit("unfinished")))
    published = F.col("status") == "success"
    return found.select(
        *run, "attempts", "started_at", "status", F.coalesce("parts", F.lit(0)).alias("parts"),
        F.when(published, F.coalesce("rows_written", F.lit(0))).otherwise(0).alias("rows_written"),
        F.coalesce("rows_rejected", F.lit(0)).alias("rows_rejected"),
        F.when(published, F.coalesce("rows_replaced", F.lit(0))).otherwise(0).alias("rows_replaced"))


def run_station_data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_data_gaps(Models.from_dir(spark, data_dir).stg_precipitation,
                             RawTables(spark, data_dir).station_registry)


def run_backfill_status(spark: SparkSession, data_dir: str, start: dt.date | str = "2015-01-01",
                        end: dt.date | str = "2027-01-01", areas: Iterable[str] | None = None) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return backfill_status(raw.obs_responses, raw.station_registry, start, end, areas)


def run_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_audit(read_table(spark, data_dir, "load_log"))
