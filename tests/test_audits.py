"""Load audit, data gaps, and loads and totals in unusual cases."""

from __future__ import annotations

import datetime as dt

from hydroweek.jobs.marts import run_dim_el_area
from hydroweek.operators.rollup import counts_with_total
from hydroweek.plans.audits import backfill_status, load_audit, station_data_gaps
from hydroweek.sources.observations import parse_observation_responses

REGISTRY = "station_id string, station_name string, el_area string"
RESPONSES = ("request_id long, station_id string, period_start date, period_end date, fetched_at timestamp, "
             "status int, body string")


def day(n):
    return dt.date(2024, 1, n)


def test_gaps_lie_between_readings(spark):
    readings = spark.createDataFrame([("SN1", day(n)) for n in (2, 3, 3, 6, 7, 10)] + [("SN2", day(1)), ("SN2", day(2))]
                                     + [("SN3", day(1)), ("SN3", day(3))], "station_id string, observation_date date")
    registry = spark.createDataFrame([("SN1", "One", "NO1")], REGISTRY)
    assert sorted(map(tuple, station_data_gaps(readings, registry).collect())) == [
        ("SN1", "One", "NO1", day(4), day(6), 2), ("SN1", "One", "NO1", day(8), day(10), 2),
        ("SN3", "Unknown", "??", day(2), day(3), 1)]


def test_audit_counts_the_newest_attempt_of_published_parts(spark):
    def at(minute):
        return dt.datetime(2024, 1, 1, 0, minute)

    log = spark.createDataFrame([
        (1, 1, "RunStart", 1, "", "", at(0), None, None, None, None),
        (2, 1, "PartStaged", 1, "rain", "01", at(1), 5, 1, 2, None),
        (3, 1, "RunStart", 2, "", "", at(2), None, None, None, None),
        (4, 1, "PartStaged", 2, "rain", "01", at(3), 7, None, 3, None),
        (5, 1, "PartStaged", 2, "rain", "01", at(3), 7, None, 3, None),
        (6, 1, "PartStaged", 2, "rain", "02", at(4), 10, 4, None, None),
        (7, 1, "RunEnd", 2, "", "", at(5), None, None, None, "success"),
        (8, 2, "PartStaged", 1, "rain", "01", at(6), 9, 2, 9, None),
        (9, 2, "RunEnd", 1, "", "", at(7), None, None, None, "failed"),
        (10, 2, "RunStart", 2, "", "", at(8), None, None, None, None),
    ], "record_id long, run_id long, record_type string, attempt int, target_table string, part_key string, "
       "logged_at timestamp, rows_written long, rows_rejected long, rows_replaced long, outcome string")
    found = load_audit(log.selectExpr("*", "'load' as job_name")).orderBy("run_id").drop("job_name", "started_at")
    assert list(map(tuple, found.collect())) == [(1, 2, "success", 2, 17, 4, 3), (2, 2, "unfinished", 1, 0, 2, 0)]


def test_bodies_that_are_not_strict_json_do_not_parse(spark):
    bodies = ["{'data': []}", '{"data": [{"sourceId": "SN1:0", "referenceTime": "2024-01-01T", "observations": '
              '[{"elementId": "x", "value": "NaN"}]}]}', '{"data": []}']
    rows = [(i, "SN1", day(1), day(2), dt.datetime(2024, 1, 3), 200, body) for i, body in enumerate(bodies)]
    parsed = parse_observation_responses(spark.createDataFrame(rows, RESPONSES)).orderBy("request_id").collect()
    assert [row.parsed for row in parsed] == [False, False, True]


def test_an_empty_table_has_a_total(spark):
    empty = spark.createDataFrame([], "area string")
    assert list(map(tuple, counts_with_total(empty, "area", "??").collect())) == [(None, True, 0)]


def test_a_stored_mart_stays_readable_after_another_run(spark, data_root):
    first = run_dim_el_area(spark, f"{data_root}/sf0.001")
    run_dim_el_area(spark, f"{data_root}/sf0.001")
    assert first.count() == 5


def test_backfill_status_takes_the_latest_answer_for_exactly_the_chunk(spark):
    def answer(number, station, start, end, status, body):
        return number, station, dt.date(*start), dt.date(*end), dt.datetime(2024, 5, number), status, body

    responses = spark.createDataFrame([
        answer(1, "SN1", (2022, 1, 1), (2023, 1, 1), 500, '{"error": {"reason": "busy"}}'),
        answer(2, "SN1", (2022, 1, 1), (2023, 1, 1), 200, '{"data": []}'),
        answer(3, "SN1", (2023, 1, 1), (2023, 2, 1), 200, '{"data": []}'),
        answer(4, "SN2", (2022, 1, 1), (2023, 1, 1), 500, '{"error": {"reason": "busy"}}'),
    ], RESPONSES)
    registry = spark.createDataFrame([("SN1", "One", "NO1"), ("SN2", "Two", "NO2")], REGISTRY)
    found = backfill_status(responses, registry, "2022-01-01", "2023-07-01").collect()
    assert sorted((r.station_id, r.chunk_start.year, r.state, r.reason, r.attempts) for r in found) == [
        ("SN1", 2022, "ok", None, 2), ("SN1", 2023, "missing", None, 0),
        ("SN2", 2022, "failed", "busy", 1), ("SN2", 2023, "missing", None, 0)]
