"""Plan assertions: built-in expressions only, pushed filters, pruned columns, broadcast dimensions."""

from __future__ import annotations

import pytest

from hydroweek.jobs.store import store_table
from hydroweek.plans import reports
from hydroweek.plans.models import Models


def _plan(df, executed: bool = False) -> str:
    qe = df._jdf.queryExecution()
    if executed:
        df.write.format("noop").mode("overwrite").save()
        return qe.executedPlan().toString()
    return qe.sparkPlan().toString()


@pytest.mark.parametrize("name", ["station_weekly_precipitation", "int_precipitation_weekly",
                                  "rpt_reservoir_trends", "rpt_precipitation_trends", "rpt_biggest_changes"])
def test_models_use_no_python(spark, sf001, name):
    plan = _plan(Models.from_dir(spark, sf001).model(name))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_rainfall_scan_prunes_columns_and_pushes_the_quality_filter(spark, sf001):
    plan = _plan(Models.from_dir(spark, sf001).station_weekly_precipitation)
    assert "EqualTo(quality_code,0)" in plan
    assert "IsNotNull(precipitation_mm)" in plan
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "ingested_at" not in read_schema and "station_name" not in read_schema


def test_area_dimension_is_broadcast(spark, sf001):
    plan = _plan(Models.from_dir(spark, sf001).rpt_reservoir_trends, executed=True)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_year_slice_reaches_the_stored_mart_scan(spark, sf001, tmp_path):
    stored = store_table(Models.from_dir(spark, sf001).rpt_reservoir_trends, str(tmp_path / "trends"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(reports.reservoir_timeline(stored, "Østre sone", 2020, 2022))
    pushed = plan[plan.index("PushedFilters"):].split("\n")[0]
    assert "GreaterThanOrEqual(iso_year,2020)" in pushed and "LessThanOrEqual(iso_year,2022)" in pushed
    assert "EqualTo(area_name,Østre sone)" in pushed


def test_top_k_is_a_bounded_sort(spark, sf001):
    plan = _plan(reports.run_top_reservoir_changes(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_area_reaches_the_rainfall_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    name = Models.from_dir(spark, sf001).stg_areas.filter("el_area = 'NO3'").first().area_name
    plan = _plan(reports.run_precip_kpis(spark, sf001, name))
    assert "EqualTo(el_area,NO3)" in plan or "In(el_area, [NO3])" in plan
    assert reports.run_precip_kpis(spark, sf001, "no such area").collect()[0].total_mm is None
