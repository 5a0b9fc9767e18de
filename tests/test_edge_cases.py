"""Hand-computed edge cases of the operators and models, on small rows built here."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hydroweek.functions.areas import AreaError, parse_areas
from hydroweek.functions.dates import iso_week, iso_year
from hydroweek.functions.text import snake_case
from hydroweek.operators.clean import band_status
from hydroweek.operators.windows import moving_average
from hydroweek.plans import models as M
from hydroweek.plans import reports as R
from hydroweek.sources import observations as O
from hydroweek.sources import reservoir as RS
from hydroweek.sources import stations as ST

D = dt.date


def test_iso_year_and_week(spark):
    df = spark.createDataFrame([(D(2024, 12, 30),), (D(2021, 1, 3),), (D(2023, 1, 1),)], "d date")
    got = [tuple(r) for r in df.select(iso_year("d"), iso_week("d")).collect()]
    assert got == [(2025, 1), (2020, 53), (2022, 52)]


@pytest.mark.parametrize("fill,status", [(20, "historic_low"), (39.99, "below_normal"), (40, "normal"),
                                         (60, "normal"), (60.01, "above_normal"), (80, "historic_high")])
def test_band_status(spark, fill, status):
    df = spark.createDataFrame([(float(fill), 20.0, 50.0, 80.0)], "v double, lo double, mid double, hi double")
    assert df.select(band_status("v", "lo", "mid", "hi")).first()[0] == status


def test_band_status_narrow_missing_and_edge(spark):
    rows = [(58.0, 45.0, 50.0, 55.0), (50.0, None, None, None), (30.02, 10.0, 40.02, 80.0)]
    df = spark.createDataFrame(rows, "v double, lo double, mid double, hi double")
    got = [r[0] for r in df.select(band_status("v", "lo", "mid", "hi")).collect()]
    # 30.02 is exactly 10 under 40.02: normal on exact decimals (doubles would say below_normal).
    assert got == ["normal", "historic_high", "normal"]


def _daily(spark, rows):
    return spark.createDataFrame(
        [(sid, f"name {sid}", area, d, v, q, dt.datetime(2024, 3, 1)) for sid, area, d, v, q in rows],
        "station_id string, station_name string, el_area string, reference_time date, "
        "precipitation_mm double, quality_code int, ingested_at timestamp")


def test_station_weights_and_rounding(spark):
    monday = D(2024, 3, 4)
    rows = [("A", "NO1", monday, 1.0, 0), ("A", "NO1", monday + dt.timedelta(1), 2.0, 0),
            ("A", "NO1", monday + dt.timedelta(2), 0.0, 0), ("A", "NO1", monday + dt.timedelta(3), 9.0, 2),
            ("B", "NO1", monday, 5.0, 0), ("B", "NO1", monday + dt.timedelta(1), None, 0)]
    stg = M.stg_precipitation(_daily(spark, rows))
    week = M.int_precipitation_weekly(M.station_weekly_precipitation(stg)).first().asDict()
    assert week["station_count"] == 2
    assert week["weekly_precipitation_mm"] == 4.0
    assert week["avg_daily_precipitation_mm"] == 3.0
    assert week["max_daily_precipitation_mm"] == 5.0
    assert week["avg_rainy_days"] == 1.5
    assert (week["min_station_weekly_mm"], week["max_station_weekly_mm"]) == (3.0, 5.0)
    assert week["avg_days_with_data"] == 2.0


def test_rounding_tie_of_means(spark):
    monday = D(2024, 3, 4)
    rows = [("A", "NO1", monday, 0.1, 0), ("B", "NO1", monday, 0.2, 0)]
    week = M.int_precipitation_weekly(M.station_weekly_precipitation(M.stg_precipitation(_daily(spark, rows))))
    assert week.first()["weekly_precipitation_mm"] == 0.2


def test_prior_year_and_week_53(spark):
    w = spark.createDataFrame(
        [("NO1", 2024, 10, 41.0), ("NO1", 2025, 10, 47.3), ("NO1", 2020, 53, 5.0), ("NO1", 2019, 52, 7.0)],
        "el_area string, iso_year int, iso_week int, weekly_precipitation_mm double")
    weekly = w.select("el_area", "iso_year", "iso_week", F.lit(None).cast("date").alias("week_start_date"),
                      F.lit(None).cast("date").alias("week_end_date"), F.lit(1).cast("bigint").alias("station_count"),
                      "weekly_precipitation_mm", *[F.lit(0.0).alias(c) for c in (
                          "avg_daily_precipitation_mm", "max_daily_precipitation_mm", "avg_rainy_days",
                          "min_station_weekly_mm", "max_station_weekly_mm", "avg_days_with_data")])
    dim = spark.createDataFrame([("NO1", 1, "Østre sone", "Østre sone.", 1)],
                                "el_area string, area_number int, area_name string, area_description string, "
                                "weather_station_count bigint")
    got = {(r["iso_year"], r["iso_week"]): (r["precip_mm_prev_year"], r["precip_yoy_change_mm"])
           for r in M.rpt_precipitation_trends(weekly, dim).collect()}
    assert got[(2025, 10)] == (41.0, 6.3)
    assert got[(2024, 10)] == (None, None)
    assert got[(2020, 53)] == (None, None)


def test_moving_mean_counts_rows_across_gaps(spark):
    df = spark.createDataFrame([("NO1", 2024, 1, 10.0), ("NO1", 2024, 2, 20.0), ("NO1", 2024, 30, 60.0)],
                               "a string, y int, w int, v double")
    got = [r[0] for r in df.withColumn("m", moving_average("v", ["a"], ["y", "w"], 1))
           .orderBy("w").select("m").collect()]
    assert got == [10.0, 15.0, 30.0]


def test_area_without_stations_and_renamed_station(spark):
    areas = spark.createDataFrame([("Østre sone. Tekst.", 1), ("  Vestre sone . x", 5), (None, 4)],
                                  "beskrivelse string, omrnr bigint")
    stg_areas = M.stg_areas(areas)
    names = {r["el_area"]: r["area_name"] for r in stg_areas.collect()}
    assert names == {"NO1": "Østre sone", "NO5": "Vestre sone", "NO4": None}
    rows = [("A", "NO1", D(2024, 3, 4), 1.0, 0)]
    daily = _daily(spark, rows).unionByName(
        _daily(spark, rows).withColumn("station_name", F.lit("renamed")))
    stg = M.stg_precipitation(daily)
    counts = {r["el_area"]: r["weather_station_count"] for r in M.int_dimensions(stg_areas, stg).collect()}
    assert counts == {"NO1": 1, "NO5": 0, "NO4": 0}
    assert M.int_stations(stg).count() == 2


# Made-up API responses for the test, shaped like the observation service's answers.
def _body(entries=None, error=None):
    doc = {"@type": "ObservationResponse"}
    if entries is not None:
        doc["data"] = entries
    if error is not None:
        doc["error"] = error
    return json.dumps(doc)


def _entry(source, day, value, element="sum(precipitation_amount P1D)", quality=0):
    obs = {"elementId": element, "value": value, "unit": "mm"}
    if quality is not None:
        obs["qualityCode"] = quality
    return {"sourceId": source, "referenceTime": f"{day}T06:00:00.000Z", "observations": [obs], "extra": 1}


def _responses(spark, rows):
    return spark.createDataFrame(
        [(i, sid, D(2024, 3, 1), D(2024, 4, 1), dt.datetime(2024, 4, 2, 0, 0, i), status, body)
         for i, (sid, status, body) in enumerate(rows)],
        "request_id bigint, station_id string, period_start date, period_end date, fetched_at timestamp, "
        "status int, body string")


def test_triage_rules(spark):
    rows = [("SN1", 412, _body(error={"reason": "No time series found"})),
            ("SN1", 404, None),
            ("SN1", 500, _body(error={"reason": "Internal server error"})),
            ("SN1", 200, _body(error={"reason": "Not found"})),
            ("SN1", 200, _body()),
            ("SN1", 200, '{"data": [{"sourceId": "SN1:0"'),
            ("SN1", 200, json.dumps({"data": [{"sourceId": "SN1:0", "observations": []}]})),
            ("SN1", 503, "<html>Service unavailable</html>"),
            ("SN1", 200, _body([_entry("SN1:0", "2024-03-05", 1.0)]))]
    got = [r["outcome"] for r in O.triage_responses(_responses(spark, rows)).orderBy("request_id").collect()]
    assert got == ["empty", "failed", "failed", "empty", "ok", "failed", "failed", "failed", "ok"]


def _with(**changed):
    """A made-up body with one entry and one observation, some of whose fields are changed."""
    entry = {"sourceId": "SN1:0", "referenceTime": "2024-03-05T06:00:00.000Z",
             "observations": [{"elementId": "x", "value": 1.5, "qualityCode": 0}]}
    observation = entry["observations"][0]
    for name, value in changed.items():
        (observation if name in observation else entry)[name] = value
    return json.dumps({"data": [entry]})


@pytest.mark.parametrize("parsed, bodies", [
    (True, ["{}", ' {"data": []}\n', '{"data": null, "error": null, "@type": null}', _with(), _with(value=None, qualityCode=None),
            _with(value=2), _with(unknown={"a": [1]}), '{"error": {"reason": null, "code": 404}}', '{"@type": "a \\"b\\" }"}']),
    (False, [None, "", " ", "null", "[]", "[{}]", '"text"', "5", "{},{}", '{"data": []} trailing', '{"data": []}]', "{}} x",
             '{"data": [],}', "{'data': []}", '{"data": {}}', '{"data": [1]}', '{"data": [null]}', '{"error": "x"}', '{"@type": 5}',
             '{"error": {"reason": {"a": 1}}}', '{"error": {"message": 1}}', _with(sourceId=1), _with(referenceTime=20240305),
             _with(sourceId=None), _with(observations=None), _with(observations={}), _with(elementId=7), _with(elementId=None),
             _with(value="1.5"), _with(qualityCode=1.5), _with(qualityCode="0")])])
def test_bodies_must_fit_the_schema(spark, parsed, bodies):
    got = O.parse_observation_responses(_responses(spark, [("SN1", 200, body) for body in bodies]))
    assert [body for body, row in zip(bodies, got.orderBy("request_id").collect()) if row.parsed != parsed] == []


def test_failures_are_listed_with_their_number(spark):
    rows = [(sid, 500, _body(error={"reason": "Down"})) for sid in ("SN1", "SN2")] + [
        ("SN2", 200, _body([])), ("SN3", 200, "cut off"), ("SN4", 404, _body(error={"reason": "None"}))]
    got = O.response_failures(_responses(spark, rows)).orderBy("station_id").collect()
    assert [(r.station_id, r.status, r.reason, r.failed_total) for r in got] == [("SN1", 500, "Down", 2), ("SN3", 200, None, 2)]
    assert O.response_failures(_responses(spark, rows[2:3])).count() == 0


def test_flatten_unknown_station_and_elements(spark):
    registry = spark.createDataFrame([("SN2", "Kjent", "NO3")], "station_id string, station_name string, el_area string")
    body = _body([_entry("SN1:0", "2024-03-05", None, quality=None), _entry("SN2:1", "2024-03-06", 2.5),
                  _entry("SN2:0", "2024-03-06", 9.9, element="sum(precipitation_amount PT12H)")])
    rows = O.flatten_observations(_responses(spark, [("SN1", 200, body)]), registry).orderBy("station_id").collect()
    assert [(r.station_id, r.station_name, r.el_area, r.reference_time, r.precipitation_mm, r.quality_code)
            for r in rows] == [("SN1", "Unknown", "??", D(2024, 3, 5), None, None),
                               ("SN2", "Kjent", "NO3", D(2024, 3, 6), 2.5, 0)]


def test_year_chunks_tile_the_range(spark):
    df = spark.createDataFrame([(1, D(2022, 6, 15), D(2024, 1, 1)), (2, D(2024, 5, 1), D(2024, 5, 1)),
                                (3, D(2024, 5, 2), D(2024, 5, 1))],
                               "request_id bigint, period_start date, period_end date")
    got = [tuple(r) for r in ST.split_ranges_by_year(df).orderBy("request_id", "chunk_start").collect()]
    assert got == [(1, D(2022, 6, 15), D(2023, 1, 1)), (1, D(2023, 1, 1), D(2024, 1, 1))]


def test_county_mapping_and_activity(spark):
    cat = spark.createDataFrame(
        [("SN1", "a", "Møre og Romsdal ", None, "2000-01-01", None),
         ("SN2", None, "Svalbard", "Longyearbyen", "2000-01-01", "2024-01-01"),
         ("SN3", "c", None, None, "2000-01-01", "2024-01-01T00:00:00.000Z"),
         ("SN4", "d", "vestland", "Bergen", "2000-01-01", "2023-05-01")],
        "station_id string, station_name string, county string, municipality string, valid_from string, "
        "valid_to string")
    mapped = {r.station_id: r.el_area for r in ST.county_area_mapping(cat).collect()}
    assert mapped == {"SN1": "NO3", "SN2": None, "SN3": None, "SN4": "NO5"}
    listed = ST.discover_stations(cat, active_only=False).collect()
    assert [(r.id, r.is_active) for r in listed] == [("SN2", False), ("SN3", True), ("SN1", True), ("SN4", False)]
    assert [r.id for r in ST.discover_stations(cat).collect()] == ["SN3", "SN1"]
    counts = {(r.el_area, r.is_total): r.station_count for r in ST.station_counts_by_area(
        ST.discover_stations(cat, active_only=False)).collect()}
    assert counts == {("??", False): 2, ("NO3", False): 1, ("NO5", False): 1, (None, True): 4}


def test_area_codes():
    assert parse_areas(["no1", "NO3"]) == ["NO1", "NO3"]
    with pytest.raises(AreaError):
        parse_areas([" NO1"])
    with pytest.raises(AreaError):
        parse_areas(["NO6"])


def test_snake_case_names():
    assert [snake_case(n) for n in ("dato_Id", "omrType", "kapasitet_TWh", "fylling_TWh",
                                    "neste_Publiseringsdato", "fetched_at")] == [
        "dato_id", "omr_type", "kapasitet_t_wh", "fylling_t_wh", "neste_publiseringsdato", "fetched_at"]


def test_normalize_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "omrType int, omr_type int")
    with pytest.raises(RS.ColumnCollisionError):
        RS.normalize_columns(df)


def test_ranking_keeps_sign(spark):
    changes = spark.createDataFrame(
        [("NO1", "Østre sone", 2024, w, D(2024, 1, 1) + dt.timedelta(weeks=w), "reservoir_fill_change", c, 50.0, None)
         for w, c in ((1, -9.0), (2, 8.0), (3, 1.0))],
        "el_area string, area_name string, iso_year int, iso_week int, observation_date date, change_type string, "
        "fill_pct_change double, fill_pct double, weekly_precipitation_mm double")
    got = [(r["rank"], r["fill_pct_change"], r["week_label"])
           for r in R.top_reservoir_changes(changes, "Østre sone").collect()]
    assert got == [(1, -9.0, "Uke 1"), (2, 8.0, "Uke 2"), (3, 1.0, "Uke 3")]


def test_backfill_plan_pairs_every_station_with_every_chunk(spark):
    registry = spark.createDataFrame([("SN1", "a", "NO1"), ("SN2", "b", "NO2"), ("SN3", "c", "NO1")],
                                     "station_id string, station_name string, el_area string")
    plan = ST.plan_backfill(registry, "2022-06-15", "2024-01-01", ["no1"])
    assert sorted(tuple(r) for r in plan.collect()) == [
        ("SN1", "NO1", D(2022, 6, 15), D(2023, 1, 1)), ("SN1", "NO1", D(2023, 1, 1), D(2024, 1, 1)),
        ("SN3", "NO1", D(2022, 6, 15), D(2023, 1, 1)), ("SN3", "NO1", D(2023, 1, 1), D(2024, 1, 1))]
    with pytest.raises(AreaError):
        ST.plan_backfill(registry, "2022-06-15", "2024-01-01", ["NO5"])
