"""Revisions of readings and the raw table against its responses, replayed in plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from hydroweek.plans.reconciliation import run_reading_revisions, run_reconcile_rainfall
from hydroweek.sources.observations import PRECIPITATION_ELEMENT, run_triage_responses


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def good(spark, folder):
    """The ok responses, oldest first, with the readings that each has of its own station, by day."""
    ok = {row.request_id for row in run_triage_responses(spark, folder).filter("outcome = 'ok'").collect()}
    found = []
    for row in pq.read_table(f"{folder}/obs_responses.parquet").to_pylist():
        if row["request_id"] in ok:
            days = defaultdict(list)
            for entry in json.loads(row["body"]).get("data") or []:
                if entry["sourceId"].split(":")[0] == row["station_id"]:
                    day = dt.date.fromisoformat(entry["referenceTime"].split("T")[0])
                    days[day] += [(o.get("value"), o.get("qualityCode")) for o in entry["observations"]
                                  if o["elementId"] == PRECIPITATION_ELEMENT]
            found.append((row, days))
    return sorted(found, key=lambda x: (x[0]["fetched_at"], x[0]["request_id"]))


def test_reading_revisions(spark, folder, good):
    fetches = defaultdict(list)
    for row, days in good:
        for day, readings in days.items():
            values = [Decimal(str(value)) for value, _ in readings if value is not None]
            if values:
                age = row["fetched_at"].replace(tzinfo=None) - dt.datetime.combine(day, dt.time())
                fetches[row["station_id"], day].append((age // dt.timedelta(weeks=1), sum(values).quantize(Decimal("0.1"), ROUND_HALF_UP)))
    changes = defaultdict(list)
    for found in fetches.values():
        for age, value in found[:-1]:
            changes[age].append(abs(value - found[-1][1]))
    got = {row.age_weeks: (row.compared, row.changed, row.mean_change_mm) for row in run_reading_revisions(spark, folder).collect()}
    assert got == {age: (len(x), sum(map(bool, x)), pytest.approx(float(sum(x) / len(x)))) for age, x in changes.items()}


def test_reconcile_rainfall(spark, folder, good):
    registry = set(pq.read_table(f"{folder}/station_registry.parquet")["station_id"].to_pylist())
    stored, expected = defaultdict(Counter), {}
    for row in pq.read_table(f"{folder}/precipitation_daily.parquet").to_pylist():
        stored[row["station_id"], row["reference_time"]][row["precipitation_mm"], row["quality_code"]] += 1
    for row, days in good:
        for n in range((row["period_end"] - row["period_start"]).days if row["station_id"] in registry else 0):
            day = row["period_start"] + dt.timedelta(days=n)
            expected[row["station_id"], day] = Counter(days.get(day, []))
    want = defaultdict(lambda: [0, 0, 0, 0])
    for (station, day), readings in expected.items():
        have = stored[station, day]
        kind = 0 if have == readings else 2 if not have else 3 if not readings else 1
        want[station, day.year][kind] += 1
    assert {tuple(row)[:2]: list(row)[2:] for row in run_reconcile_rainfall(spark, folder).collect()} == want
