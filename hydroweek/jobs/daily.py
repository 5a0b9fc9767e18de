"""The daily run: load the reservoir feeds and yesterday's rainfall, then rebuild and check the marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hydroweek.jobs.marts import refresh_marts
from hydroweek.jobs.precipitation import LoadFailed, daily_precipitation_load
from hydroweek.jobs.reservoir import load_reservoir_feeds
from hydroweek.plans.models import Models
from hydroweek.sources.tables import RawTables, table_path


def daily_refresh(spark: SparkSession, store: str, landed: RawTables, run_date: dt.date | str | None = None,
                  load_time: dt.datetime | str | None = None) -> DataFrame:
    """Load the ``landed`` feeds and responses into the tables of ``store``, then refresh ``store``/marts.

    A step that fails raises and stops the run: later steps don't start. Returns a row per mart.
    """
    load_reservoir_feeds(spark, store, landed.reservoir_feed, landed.reservoir_latest_week, landed.reservoir_bands,
                         landed.power_areas)
    rainfall = table_path(store, "precipitation_daily")
    result = daily_precipitation_load(spark, rainfall, landed.obs_responses, landed.station_registry, run_date, load_time)
    if result.status == "failed":
        raise LoadFailed(result)
    loaded = RawTables(spark, store, {"reservoir_bands": table_path(store, "reservoir_min_max_median"),
                                      "power_areas": table_path(store, "areas")})
    return refresh_marts(Models(loaded), f"{store.rstrip('/')}/marts")
