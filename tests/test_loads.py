"""Writing jobs on small rows built here: range reloads, backfill resume, merges and streams."""

from __future__ import annotations

import datetime as dt
import json
import shutil
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hydroweek.jobs import backfill as B
from hydroweek.jobs import reservoir as RV
from hydroweek.jobs import raw_store, store
from hydroweek.jobs.catch_up import catch_up_daily_loads
from hydroweek.jobs.raw_store import read_raw_precipitation, write_raw_precipitation
from hydroweek.plans.models import station_weekly_precipitation, stg_precipitation
from hydroweek.streaming.station_weekly import compact_station_weeks, run_station_weekly_stream, store_parts

D = dt.date
T0 = dt.datetime(2024, 1, 1)
RAW = ("station_id string, station_name string, el_area string, reference_time date, precipitation_mm double, "
       "quality_code int, ingested_at timestamp")
RESP = ("request_id bigint, station_id string, period_start date, period_end date, fetched_at timestamp, "
        "status int, body string")


def _registry(spark):
    return spark.createDataFrame([("SN1", "One", "NO1"), ("SN2", "Two", "NO2")],
                                 "station_id string, station_name string, el_area string")


# Made-up observation service answers for the tests.
def _body(entries):
    return json.dumps({"data": [
        {"sourceId": f"{sid}:0", "referenceTime": f"{day}T06:00:00.000Z",
         "observations": [{"elementId": "sum(precipitation_amount P1D)", "value": v, "qualityCode": 0}]}
        for sid, day, v in entries]})


def _base(spark, folder):
    rows = [("SN1", "One", "NO1", D(2024, 2, d), 1.0, 0, T0) for d in (27, 28, 29)] + \
           [("SN2", "Two", "NO2", D(2024, 2, 28), 2.0, 0, T0), ("SN9", "Unknown", "??", D(2024, 2, 28), 3.0, 0, T0),
            ("SN1", "One", "NO1", D(2024, 3, 1), 4.0, 0, T0)]
    target = f"{folder}/precipitation_daily"
    write_raw_precipitation(spark.createDataFrame(rows, RAW), target)
    return target


def _table(spark, target):
    return sorted((r.station_id, r.reference_time, r.precipitation_mm)
                  for r in read_raw_precipitation(spark, target).collect())


def test_backfill_resumes_without_losing_or_repeating_chunks(spark, tmp_path):
    registry = _registry(spark)
    responses = spark.createDataFrame([
        (1, "SN1", D(2022, 6, 1), D(2023, 1, 1), dt.datetime(2023, 1, 2), 200,
         _body([("SN1", "2022-06-01", 1.0), ("SN1", "2022-12-31", 2.0)])),
        (2, "SN1", D(2023, 1, 1), D(2023, 3, 1), dt.datetime(2023, 3, 2), 200, _body([("SN1", "2023-02-01", 3.0)])),
        (3, "SN2", D(2023, 1, 1), D(2023, 3, 1), dt.datetime(2023, 3, 2), 404, '{"error": {"reason": "Not found"}}'),
        # Not a work item (wrong period): ignored.
        (4, "SN1", D(2022, 7, 1), D(2022, 7, 2), dt.datetime(2023, 3, 2), 200, _body([("SN1", "2022-07-01", 9.0)])),
    ], RESP)
    whole = str(tmp_path / "whole")
    write_raw_precipitation(spark.createDataFrame([], RAW), whole)
    B.backfill_precipitation(spark, whole, responses, registry, "2022-06-01", "2023-03-01", None, "2023-03-03 00:00:00",
                             progress=str(tmp_path / "p1"))
    resumed = str(tmp_path / "resumed")
    write_raw_precipitation(spark.createDataFrame([], RAW), resumed)
    args = (spark, resumed, responses, registry, "2022-06-01", "2023-03-01", None, "2023-03-03 00:00:00")
    assert B.backfill_precipitation(*args, progress=str(tmp_path / "p2"), stop_after=1).status == "stopped"
    assert B.backfill_precipitation(*args, progress=str(tmp_path / "p2")).status == "loaded"
    assert B.backfill_precipitation(*args, progress=str(tmp_path / "p2")).status == "loaded"
    assert _table(spark, resumed) == _table(spark, whole) == [
        ("SN1", D(2022, 6, 1), 1.0), ("SN1", D(2022, 12, 31), 2.0), ("SN1", D(2023, 2, 1), 3.0)]


FEED = ("dato_Id string, omrType string, omrnr bigint, iso_aar bigint, iso_uke bigint, fyllingsgrad double, "
        "kapasitet_TWh double, fylling_TWh double, fyllingsgrad_forrige_uke double, endring_fyllingsgrad double, "
        "neste_Publiseringsdato string, fetched_at timestamp")


def test_upsert_latest_wins_and_conflicts_fail(spark, tmp_path):
    target = str(tmp_path / "reservoir_stats")
    cols = "dato_id string, omr_type string, omrnr bigint, iso_aar bigint, iso_uke bigint, fyllingsgrad double, " \
           "kapasitet_t_wh double, fylling_t_wh double, fyllingsgrad_forrige_uke double, endring_fyllingsgrad double"
    spark.createDataFrame([("2024-01-01", "EL", 1, 2024, 1, 0.5, 1.0, 0.5, None, None),
                           ("2024-01-08", "EL", 1, 2024, 2, 0.6, 1.0, 0.6, 0.5, 0.1)], cols).write.parquet(target)
    feed = spark.createDataFrame([
        ("2024-01-08", "EL", 1, 2024, 2, 0.7, 1.0, 0.7, 0.5, 0.2, "x", dt.datetime(2024, 1, 9)),
        ("2024-01-08", "EL", 1, 2024, 2, 0.8, 1.0, 0.8, 0.5, 0.3, "x", dt.datetime(2024, 1, 10)),
        ("2024-01-08", "EL", 1, 2024, 2, 0.8, 1.0, 0.8, 0.5, 0.3, "x", dt.datetime(2024, 1, 10)),
        ("2024-01-15", "EL", 1, 2024, 3, 0.9, 1.0, 0.9, 0.8, 0.1, "x", dt.datetime(2024, 1, 16))], FEED)
    for _ in range(2):
        merged = RV.upsert_reservoir_stats(spark, target, feed)
        assert sorted((r.dato_id, r.fyllingsgrad) for r in merged.collect()) == [
            ("2024-01-01", 0.5), ("2024-01-08", 0.8), ("2024-01-15", 0.9)]
    conflicting = feed.unionByName(spark.createDataFrame(
        [("2024-01-15", "EL", 1, 2024, 3, 0.1, 1.0, 0.9, 0.8, 0.1, "x", dt.datetime(2024, 1, 16))], FEED))
    with pytest.raises(RV.ConflictingDuplicatesError):
        RV.upsert_reservoir_stats(spark, target, conflicting)
    assert spark.read.parquet(target).count() == 3


def _sequential(base, responses, registry):
    """Brute force: apply responses one at a time in fetch order."""
    table = [dict(r) for r in base]
    names = {r[0]: (r[1], r[2]) for r in registry}
    for rid, sid, start, end, fetched, status, body in sorted(responses, key=lambda r: (r[4], r[0])):
        if status != 200:
            continue
        rows = []
        for e in json.loads(body)["data"]:
            station = e["sourceId"].split(":")[0]
            day = D.fromisoformat(e["referenceTime"].split("T")[0])
            if start <= day < end:
                name, area = names.get(station, ("Unknown", "??"))
                rows.append({"station_id": station, "reference_time": day,
                             "precipitation_mm": e["observations"][0]["value"]})
        if not rows:
            continue
        table = [r for r in table if not (r["station_id"] == sid and start <= r["reference_time"] < end)] + rows
    return sorted((r["station_id"], r["reference_time"], r["precipitation_mm"]) for r in table)


def test_station_weekly_stream_restarts_and_matches_batch(spark, tmp_path):
    rows = [("SN1", "One", "NO1", D(2024, 3, d), float(d), 0, dt.datetime(2024, 3, d)) for d in range(1, 15)]
    late = [("SN1", "One", "NO1", D(2024, 3, 2), 5.5, 0, dt.datetime(2024, 9, 1)),
            ("SN2", "Two", "NO2", D(2023, 12, 31), 0.0, 0, dt.datetime(2024, 9, 1))]
    landing, target, ckpt = str(tmp_path / "landing"), str(tmp_path / "weeks"), str(tmp_path / "ckpt")
    spark.createDataFrame(rows, RAW).coalesce(1).write.mode("append").parquet(landing)
    run_station_weekly_stream(spark, landing, target, ckpt)
    spark.createDataFrame(late, RAW).coalesce(1).write.mode("append").parquet(landing)
    got = run_station_weekly_stream(spark, landing, target, ckpt)
    want = station_weekly_precipitation(stg_precipitation(spark.createDataFrame(rows + late, RAW)))
    expected = sorted(map(tuple, want.select(*got.columns).collect()))
    assert sorted(map(tuple, got.collect())) == expected
    # The newest batch may be repeated after a stop, also when its elders were merged.
    compact_station_weeks(spark, target)
    store_parts(target)(spark.createDataFrame(late, RAW), 1)
    assert sorted(map(tuple, run_station_weekly_stream(spark, landing, target, ckpt).collect())) == expected


def _stopped(target):
    """A publish that stops after the old table is gone and before the new one is written."""
    def publisher(spark, path, staging, months=None):
        shutil.rmtree(target)
        raise RuntimeError("stopped")
    return publisher


def test_interrupted_merge_keeps_the_history(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "reservoir_stats")
    row = (2024, 1, 0.5, 1.0, 0.5, None, None)
    old = spark.createDataFrame([("2024-01-01", "EL", 1, *row, "x", T0)], FEED)
    new = spark.createDataFrame([("2024-01-08", "EL", 1, *row, "x", T0)], FEED)
    RV.upsert_reservoir_stats(spark, target, old)
    with monkeypatch.context() as patch:
        patch.setattr(store, "replace_table", _stopped(target))
        with pytest.raises(RuntimeError, match="stopped"):
            RV.upsert_reservoir_stats(spark, target, new)
    assert [r.dato_id for r in RV.upsert_reservoir_stats(spark, target, new).orderBy("dato_id").collect()] == [
        "2024-01-01", "2024-01-08"]


def test_interrupted_range_reload_is_finished_by_the_next_load(spark, tmp_path, monkeypatch):
    target = _base(spark, tmp_path)
    before = _table(spark, target)
    rows = spark.createDataFrame([("SN1", "One", "NO1", D(2024, 3, 1), 9.0, 0, T0)], RAW)
    month = f"{target}/obs_month=2024-03"
    with monkeypatch.context() as patch:
        patch.setattr(raw_store, "publish_months", _stopped(month))
        with pytest.raises(RuntimeError, match="stopped"):
            raw_store.replace_range(spark, target, rows, D(2024, 3, 1), D(2024, 3, 2))
    raw_store.create_raw_precipitation(spark, target)
    assert _table(spark, target) == sorted([r for r in before if r[1] < D(2024, 3, 1)] + [("SN1", D(2024, 3, 1), 9.0)])


def test_backfill_loads_a_revised_response_and_then_writes_nothing(spark, tmp_path):
    target = _base(spark, tmp_path)
    args = ("2023-01-01", "2024-01-01", ["NO1"])

    def answer(request, value):
        return (request, "SN1", D(2023, 1, 1), D(2024, 1, 1), dt.datetime(2024, 1, request), 200,
                _body([("SN1", "2023-05-01", value)]))

    for answers, value in (([answer(1, 1.0)], 1.0), ([answer(1, 1.0), answer(2, 9.0)], 9.0)):
        responses = spark.createDataFrame(answers, RESP)
        assert B.backfill_precipitation(spark, target, responses, _registry(spark), *args).rows_written == 1
        assert ("SN1", D(2023, 5, 1), value) in _table(spark, target)
    files = set((tmp_path / "precipitation_daily").rglob("*.parquet"))
    assert B.backfill_precipitation(spark, target, responses, _registry(spark), *args).rows_written == 1
    assert set((tmp_path / "precipitation_daily").rglob("*.parquet")) == files


def test_months_from_one_task_are_written_by_several(spark, tmp_path):
    size = spark.conf.get(raw_store.TASK_SIZE)
    days = spark.range(0, 1_500_000, numPartitions=1).select(
        F.concat(F.lit("SN"), F.xxhash64("id")).alias("station_id"), F.lit("One").alias("station_name"),
        F.lit("NO1").alias("el_area"), F.date_add(F.lit(D(2020, 1, 1)), (F.col("id") % 1461).cast("int")).alias("reference_time"),
        F.rand(1).alias("precipitation_mm"), F.lit(0).alias("quality_code"), F.lit(T0).alias("ingested_at"))
    target = str(tmp_path / "raw")
    write_raw_precipitation(days, target)
    files = list((tmp_path / "raw").rglob("*.parquet"))
    # Each task names its files by its number.
    assert len({path.name.split("-")[1] for path in files}) > 1
    assert read_raw_precipitation(spark, target).count() == 1_500_000
    assert spark.conf.get(raw_store.TASK_SIZE) == size


# Writes readings of four months, all read by one task, in a session that logs the memory of its tasks.
WRITE_LARGE_MONTHS = """
import sys
from pyspark.sql import SparkSession, functions as F
from hydroweek.jobs.raw_store import write_raw_precipitation
folder = sys.argv[1]
conf = {"spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{folder}/events", "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false", "spark.ui.enabled": "false", "spark.sql.warehouse.dir": f"{folder}/warehouse"}
spark = SparkSession.builder.master("local[2]").config(map=conf).getOrCreate()
write_raw_precipitation(spark.range(0, 1_000_000, numPartitions=1).selectExpr(
    "concat('SN', id % 1000) station_id", "'One' station_name", "'NO1' el_area",
    "date_add(DATE '2020-01-01', int(id % 120)) reference_time", "id / 7 precipitation_mm", "0 quality_code",
    "TIMESTAMP '2024-01-01 00:00:00' ingested_at"), f"{folder}/raw")
spark.stop()
"""


def test_memory_of_a_writing_task_does_not_follow_the_size_of_a_month(spark, tmp_path):
    (tmp_path / "events").mkdir()
    subprocess.run([sys.executable, "-c", WRITE_LARGE_MONTHS, str(tmp_path)], cwd=Path(__file__).parents[1], check=True, timeout=300)
    events = [json.loads(line) for path in (tmp_path / "events").iterdir() for line in path.open()]
    peaks = [event["Task Metrics"]["Peak Execution Memory"] for event in events if event["Event"] == "SparkListenerTaskEnd"]
    assert peaks and max(peaks) < 10_000_000
    assert read_raw_precipitation(spark, str(tmp_path / "raw")).groupBy("reference_time").count().count() == 120


def test_catching_up_loads_each_day_on_its_own(spark, tmp_path):
    target = _base(spark, tmp_path)
    fetched = dt.datetime(2024, 3, 5)
    responses = spark.createDataFrame([
        # The reading of the 29th belongs to a day that failed.
        (1, "SN1", D(2024, 2, 28), D(2024, 2, 29), fetched, 200,
         _body([("SN1", "2024-02-28", 7.0), ("SN1", "2024-02-29", 9.0)])),
        (2, "SN1", D(2024, 2, 29), D(2024, 3, 1), fetched, 200, _body([("SN1", "2024-02-29", 8.0)])),
        (3, "SN2", D(2024, 2, 29), D(2024, 3, 1), fetched, 500, "busy"),
        (4, "SN2", D(2024, 3, 1), D(2024, 3, 2), fetched, 404, '{"error": {"reason": "Not found"}}'),
        (5, "SN2", D(2024, 2, 1), D(2024, 3, 1), fetched, 500, "not a daily request"),
    ], RESP)
    for replaced in (3, 1):
        found = catch_up_daily_loads(spark, target, responses, _registry(spark), "2024-02-27", "2024-03-01")
        assert [tuple(row)[1:] for row in found.days.orderBy("load_date").collect()] == [
            ("missing", 0, 0, 0), ("loaded", 0, 1, replaced), ("failed", 1, 0, 0), ("empty", 0, 0, 0)]
        assert [row.station_id for row in found.failures.collect()] == ["SN2"]
        assert _table(spark, target) == [("SN1", D(2024, 2, 27), 1.0), ("SN1", D(2024, 2, 28), 7.0),
                                         ("SN1", D(2024, 2, 29), 1.0), ("SN1", D(2024, 3, 1), 4.0)]


def test_landed_documents_are_loaded_by_fixed_schemas(spark, tmp_path):
    def land(name, document):
        (tmp_path / "landing" / name).mkdir(parents=True)
        (tmp_path / "landing" / name / "document.json").write_text(json.dumps(document, indent=1))

    level = {"dato_Id": "2024-01-01", "omrType": "EL", "omrnr": 1, "fyllingsgrad": 0.1 + 0.2, "new_field": [1]}
    land("reservoir_feed/fetched_at=2024-01-02 00%3A00%3A00", [level, {"omrType": "EL", "omrnr": 1}])
    land("reservoir_feed/fetched_at=2024-01-03 00%3A00%3A00", [level | {"fyllingsgrad": 0.7}])
    land("reservoir_latest_week", [{"dato_id": "2024-01-01", "omr_type": "EL", "omrnr": 1}])
    land("reservoir_bands", [{"omr_type": "EL", "omrnr": 1, "iso_uke": 1}, {"omr_type": "EL", "omrnr": 1}])
    land("power_areas/fetched_at=2024-01-02 00%3A00%3A00", {"elspot": [{"navn": "NO1", "omrnr": 1}]})
    for _ in range(2):
        report = RV.load_landed_feeds(spark, str(tmp_path / "store"), str(tmp_path / "landing"))
        assert {row.feed: row.set_aside for row in report.collect()} == {
            "reservoir_feed": 1, "reservoir_latest_week": 0, "reservoir_bands": 1, "power_areas": 0}
        rows = spark.read.parquet(str(tmp_path / "store" / "reservoir_stats.parquet")).collect()
        assert [(r.dato_id, r.omrnr, r.fyllingsgrad, r.iso_aar) for r in rows] == [("2024-01-01", 1, 0.7, None)]
        assert spark.read.parquet(str(tmp_path / "store" / "areas__elspot.parquet")).first().navn == "NO1"


def test_a_merge_rewrites_only_the_years_of_its_rows(spark, tmp_path):
    target = tmp_path / "reservoir_stats"
    rows = [(f"{year}-01-{day:02}", "EL", 1, year, 1, 0.5, 1.0, 0.5, None, None, "x", T0)
            for year in (2022, 2023, 2024) for day in (1, 8)]
    first = RV.merge_feed(str(target), spark.createDataFrame(rows, FEED))
    files = {path: path.stat().st_mtime_ns for path in target.rglob("*.parquet")}
    week = [("2024-01-08", "EL", 1, 2024, 2, 0.9, 1.0, 0.9, None, None, "x", T0),
            ("2024-01-15", "EL", 1, 2024, 3, 0.9, 1.0, 0.9, None, None, "x", T0)]
    assert (first, RV.merge_feed(str(target), spark.createDataFrame(week, FEED))) == ((6, 0), (2, 1))
    kept = {path for path in target.rglob("*.parquet") if files.get(path) == path.stat().st_mtime_ns}
    assert {path.parent.name for path in kept} == {"key_part=k2022", "key_part=k2023"}
    assert {path.parent.name for path in set(files) - kept} == {"key_part=k2024"}
    assert store.read_merged(spark, str(target)).count() == 7
    assert RV.merge_feed(str(target), spark.createDataFrame([], FEED)) == (0, 0)
    assert store.read_merged(spark, str(target)).count() == 7
