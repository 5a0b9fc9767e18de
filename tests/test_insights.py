"""Links between rain and reservoir levels, on rows built here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from hydroweek.plans.insights import rain_fill_response


def test_rain_shows_in_the_level_two_weeks_later(spark):
    rng = np.random.default_rng(1)
    monday, rain, change = dt.date(2018, 1, 1), [], []
    amounts = [round(float(x), 1) for x in rng.uniform(0, 50, 200)]
    for i, amount in enumerate(amounts):
        year, week, _ = (monday + dt.timedelta(weeks=i)).isocalendar()
        rain.append(("NO1", year, week, amount))
        change.append(("NO1", year, week, round(amounts[i - 2] / 10, 2) if i > 1 else None))
    got = {(r.el_area, r.lag_weeks): r for r in rain_fill_response(
        spark.createDataFrame(rain, "el_area string, iso_year int, iso_week int, weekly_precipitation_mm double"),
        spark.createDataFrame(change, "el_area string, iso_year int, iso_week int, fill_pct_change double")).collect()}
    assert len(got) == 65 and got["NO2", 0].n_weeks == 0 and got["NO2", 0].correlation is None

    def reduced(rows):
        rows = [r for r in rows if r[3] is not None]
        return {(y, w): v - np.mean([r[3] for r in rows if r[2] == w]) for _, y, w, v in rows}

    left, right = reduced(rain), reduced(change)
    for lag in (0, 2, 12):
        pairs = []
        for i in range(200 - lag):
            here, there = ((monday + dt.timedelta(weeks=k)).isocalendar()[:2] for k in (i, i + lag))
            if there in right:
                pairs.append((left[here], right[there]))
        assert got["NO1", lag].n_weeks == len(pairs)
        assert got["NO1", lag].correlation == pytest.approx(np.corrcoef(*zip(*pairs))[0, 1])
    assert got["NO1", 2].correlation > 0.9
