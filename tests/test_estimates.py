"""Estimated rainfall and reservoir levels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hydroweek.plans.estimates import complete_daily_rainfall, reservoir_fill_forecast


def day(n):
    return dt.date(2024, 1, n)


def test_missing_days_follow_the_area_and_the_station(spark):
    readings = [("A", 1, 2.0), ("A", 1, 4.0), ("A", 4, 3.0), ("B", 1, 1.0), ("B", 2, 5.0), ("B", 4, 1.0), ("C", 3, 9.0)]
    rows = [("NO1" if name != "C" else "NO2", name, day(n), mm) for name, n, mm in readings]
    found = complete_daily_rainfall(spark.createDataFrame(
        rows, "el_area string, station_id string, observation_date date, precipitation_mm double")).collect()
    # Station A had 6 mm on days when the area had 4, so it gets 1.5 times the area's 5 mm.
    assert sorted((r.station_id, r.observation_date.day, r.precipitation_mm, r.source) for r in found if r.station_id != "B") == [
        ("A", 1, 3.0, "observed"), ("A", 2, 7.5, "estimated"), ("A", 3, None, "missing"), ("A", 4, 3.0, "observed"),
        ("C", 3, 9.0, "observed")]


def test_forecasts_beat_the_last_level_and_ignore_later_rows(spark, data_root):
    stats = spark.read.parquet(f"{data_root}/sf0.01/reservoir_stats.parquet")
    forecast = {(r.omr_type, r.omrnr, r.target_date): r for r in reservoir_fill_forecast(stats).collect()}
    assert len(forecast) == 56 * stats.select("omr_type", "omrnr").distinct().count()
    judged = [r for r in forecast.values() if None not in tuple(r)]
    assert (sum(abs(r.forecast_pct - r.actual_pct) for r in judged)
            <= 0.75 * sum(abs(r.naive_pct - r.actual_pct) for r in judged))
    since = "2026-08-03"
    changed = stats.withColumn("fyllingsgrad", F.when(F.col("dato_id") > since, 0.5).otherwise(F.col("fyllingsgrad")))
    last = dt.date.fromisoformat(since) + dt.timedelta(days=28)
    for row in reservoir_fill_forecast(changed).filter(F.col("target_date") <= F.lit(last)).collect():
        before = forecast[row.omr_type, row.omrnr, row.target_date]
        assert (row.naive_pct, row.forecast_pct) == (before.naive_pct, before.forecast_pct)
