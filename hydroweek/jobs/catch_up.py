"""The daily rainfall loads of all days of an outage, in one pass.

A daily load replaces its own day only, from responses for just that day. So all days can be
judged together, and the raw table is written once. A day with a failed response stays as it was.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.jobs.load_log import FAILED, LoadLog, Run
from hydroweek.jobs.precipitation import (
    LOAD_JOB, _load_time, as_date, batch_failures, batch_rows, decoded_once, precipitation_batch,
)
from hydroweek.jobs.raw_store import COLUMNS, create_raw_precipitation, read_raw_precipitation, rewrite_months
from hydroweek.jobs.store import work_folder
from hydroweek.session import staged

DAYS = "load_date date, outcome string, failed_requests long, rows_written long, rows_replaced long"


@dataclass
class CatchUp:
    """``days`` has a row for each day with its outcome, ``failures`` lists every failed request."""

    days: DataFrame
    failures: DataFrame


def catch_up_daily_loads(spark: SparkSession, target: str, responses: DataFrame, registry: DataFrame,
                         first_day: dt.date | str, last_day: dt.date | str,
                         load_time: dt.datetime | str | None = None, log: LoadLog | None = None) -> CatchUp:
    """Apply the daily load of every day from ``first_day`` to ``last_day`` to the raw table.

    A day is 'missing' without any response, 'failed' if a response failed, 'empty' if there is
    nothing to write, else 'loaded'. Only loaded days change. ``log`` gets a run for each day, as
    if it had been loaded by itself.
    """
    first, end = as_date(first_day), as_date(last_day) + dt.timedelta(days=1)
    log = log or LoadLog(spark, None)
    days = [first + dt.timedelta(days=i) for i in range((end - first).days)]
    runs = {day: Run(LOAD_JOB) for day in days}
    log.begin(runs.values())
    create_raw_precipitation(spark, target)

    def per_day(rows: DataFrame, day: str) -> dict[dt.date, int]:
        """Row counts by day: as many numbers as the outage has days."""
        return {row[0]: row[1] for row in rows.groupBy(day).count().collect()}

    with work_folder(spark, "catch-up") as work:
        daily = responses.filter(F.col("period_end") == F.date_add("period_start", 1))
        batch = decoded_once(precipitation_batch(daily, registry, first, end), work)
        failures = staged(batch_failures(batch), "failures")
        asked, failed = per_day(batch, "period_start"), per_day(failures, "period_start")
        good = batch.join(failures.select("period_start").distinct(), "period_start", "left_anti")
        # A response may hold readings of other days, which belong to those days' loads.
        rows = staged(batch_rows(good, registry, first, end, own_period=True)
                      .withColumn("ingested_at", _load_time(load_time)), "rows", work)
        new = rows.filter("valid").select(*COLUMNS)
        written, rejected = per_day(new, "reference_time"), per_day(rows.filter("NOT valid"), "reference_time")
        replaced: dict[dt.date, int] = {}
        if written:
            months = sorted({f"{day:%Y-%m}" for day in written})
            current = read_raw_precipitation(spark, target, months)
            loaded = F.col("reference_time").isin(list(written))
            replaced = per_day(current.filter(loaded), "reference_time")
            rewrite_months(spark, target, months, current.filter(~loaded).unionByName(new))

    for day, run in runs.items():
        if day in failed:
            run.outcome = FAILED
        else:
            run.add_part(target, f"{day}/{day + dt.timedelta(days=1)}", written.get(day, 0), rejected.get(day, 0),
                         replaced.get(day, 0))
    log.end(runs.values())

    def outcome(day: dt.date) -> str:
        return ("missing" if day not in asked else "failed" if day in failed
                else "loaded" if day in written else "empty")

    return CatchUp(spark.createDataFrame([(day, outcome(day), failed.get(day, 0), written.get(day, 0), replaced.get(day, 0))
                                          for day in days], DAYS), failures)
