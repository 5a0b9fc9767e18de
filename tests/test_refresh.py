"""The mart refresh: stored marts equal their queries, and a failed check skips the marts downstream."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hydroweek.jobs.daily import daily_refresh
from hydroweek.jobs.marts import mart_path, publish_with_feed, refresh_marts
from hydroweek.jobs.reservoir import ConflictingDuplicatesError
from hydroweek.jobs.versions import table_folders
from hydroweek.plans import model_sql as S
from hydroweek.operators.quality import ACCEPTED_VALUES, Check
from hydroweek.plans.checks import MODEL_CHECKS, model_checks, run_model_checks, summarise_rainfall
from hydroweek.plans.models import MART_NAMES, Models
from hydroweek.sources.tables import RawTables
from tests.helpers import duck, rows_of_spark, rows_of_sql

MART_SQL = {
    "dim_el_area": S.DIM_EL_AREA_SQL,
    "fct_reservoir_weekly": S.FCT_RESERVOIR_WEEKLY_SQL,
    "rpt_reservoir_trends": S.RPT_RESERVOIR_TRENDS_SQL,
    "rpt_precipitation_trends": S.RPT_PRECIPITATION_TRENDS_SQL,
    "rpt_biggest_changes": S.RPT_BIGGEST_CHANGES_SQL,
}


def test_refresh_stores_every_mart_and_is_repeatable(spark, sf001, tmp_path):
    marts = str(tmp_path / "marts")
    con = duck(sf001)
    spark.sql("CREATE DATABASE IF NOT EXISTS refreshed")
    for _ in range(2):
        status = {r.table_name: (r.status, r.row_count) for r in
                  refresh_marts(Models.from_dir(spark, sf001), marts, "refreshed").collect()}
        assert set(status) == set(MART_NAMES)
        for name in MART_NAMES:
            stored = spark.read.parquet(mart_path(marts, name))
            assert status[name] == ("success", stored.count())
            assert rows_of_spark(stored) == rows_of_sql(con, MART_SQL[name]), name
            assert spark.table(f"refreshed.{name}").count() == stored.count()


def test_failed_check_skips_downstream_marts(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    # A reservoir row with an unreadable date: the not-null check on its staging model fails.
    bad = str(tmp_path / "reservoir_stats.parquet")
    stats = RawTables(spark, folder).reservoir_stats
    stats.unionByName(stats.limit(1).withColumn("dato_id", F.lit("not a date"))).write.parquet(bad)
    models = Models(RawTables(spark, folder, {"reservoir_stats": bad}))
    checks = {r.check_name: r.failures for r in model_checks(models).collect()}
    assert checks["not_null_stg_reservoir_stats_observation_date"] == 1
    status = {r.table_name: r.status for r in refresh_marts(models, str(tmp_path / "marts")).collect()}
    assert status == {"dim_el_area": "success", "fct_reservoir_weekly": "skipped",
                      "rpt_reservoir_trends": "skipped", "rpt_precipitation_trends": "success",
                      "rpt_biggest_changes": "skipped"}


def test_failed_check_of_a_stored_mart_skips_those_that_read_it(spark, data_root, tmp_path, monkeypatch):
    check = Check(ACCEPTED_VALUES, "dim_el_area", "el_area", ("NO1",))
    monkeypatch.setattr("hydroweek.plans.checks.MODEL_CHECKS", (*MODEL_CHECKS, check))
    models = Models.from_dir(spark, f"{data_root}/sf0.001")
    status = {r.table_name: r.status for r in refresh_marts(models, str(tmp_path / "marts")).collect()}
    assert {name for name in status if status[name] == "success"} == {"dim_el_area", "fct_reservoir_weekly"}


def test_checks_on_clean_data(spark, sf001):
    failed = {r.check_name for r in model_checks(Models.from_dir(spark, sf001)).filter("not passed").collect()}
    # Renamed stations appear once per name, so only the station uniqueness check fails.
    assert failed == {"unique_int_stations_station_id"}


def test_readings_are_summed_up_by_small_tasks(spark, data_root, tmp_path):
    readings = str(tmp_path / "readings")
    spark.range(0, 3000, numPartitions=300).selectExpr(
        "'SN1' station_id", "'One' station_name", "'NO1' el_area", "date_add(DATE '2020-01-01', int(id % 120)) reference_time",
        "id / 7 precipitation_mm", "0 quality_code", "TIMESTAMP '2024-01-01 00:00:00' ingested_at").write.parquet(readings)
    models = Models(RawTables(spark, f"{data_root}/sf0.001", {"precipitation_daily": readings}))
    # Each task reads a station of its own, so the stations are as many as the tasks.
    models.stg_precipitation = models.stg_precipitation.withColumn("station_id", F.spark_partition_id().cast("string"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    summary, _ = summarise_rainfall(models)
    assert summary.int_stations.count() >= 75  # a file counts for 4 MB at least
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_a_refresh_keeps_the_results_of_its_checks(spark, data_root, tmp_path):
    refresh_marts(Models.from_dir(spark, f"{data_root}/sf0.001"), str(tmp_path / "marts"))
    found = spark.read.parquet(mart_path(str(tmp_path / "marts"), "model_checks"))
    want = model_checks(Models.from_dir(spark, f"{data_root}/sf0.001"))
    assert rows_of_spark(found) == rows_of_spark(want) == rows_of_spark(run_model_checks(spark, f"{data_root}/sf0.001"))
    assert found.count() == len(MODEL_CHECKS)


def test_marts_change_together_or_not_at_all(spark, data_root, tmp_path):
    folder, marts = f"{data_root}/sf0.001", str(tmp_path / "marts")
    path = str(tmp_path / "reservoir_stats.parquet")
    RawTables(spark, folder).reservoir_stats.write.parquet(path)
    models = Models(RawTables(spark, folder, {"reservoir_stats": path}))
    feed = models.raw.reservoir_feed
    conflict = feed.limit(1).unionByName(feed.limit(1).withColumn("fyllingsgrad", F.lit(2.0)))
    with pytest.raises(ConflictingDuplicatesError):
        publish_with_feed(models, path, conflict, marts)
    old = {name: rows_of_spark(spark.read.parquet(mart_path(marts, name))) for name in MART_NAMES}
    report = publish_with_feed(models, path, feed, marts).collect()
    new = {name: rows_of_spark(spark.read.parquet(mart_path(marts, name))) for name in MART_NAMES}
    assert {tuple(row) for row in report} == {
        (name, old[name].total(), new[name].total(), (new[name] - old[name]).total(), (old[name] - new[name]).total())
        for name in MART_NAMES}
    assert new["fct_reservoir_weekly"] != old["fct_reservoir_weekly"] and new["dim_el_area"] == old["dim_el_area"]
    first = table_folders(spark, marts, version=1)
    assert rows_of_spark(spark.read.parquet(first["fct_reservoir_weekly"])) == old["fct_reservoir_weekly"]


def test_refresh_without_any_readings(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    for name in ("precipitation_daily", "reservoir_stats"):
        RawTables(spark, folder).read(name).limit(0).write.parquet(str(tmp_path / name))
    models = Models(RawTables(spark, folder, {name: str(tmp_path / name) for name in ("precipitation_daily", "reservoir_stats")}))
    status = {row.table_name: (row.status, row.row_count) for row in refresh_marts(models, str(tmp_path / "marts")).collect()}
    assert status == {name: ("success", 5 if name == "dim_el_area" else 0) for name in MART_NAMES}
