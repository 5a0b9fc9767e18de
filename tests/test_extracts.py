"""Report extracts, the span preview and rows set aside before a write."""

from __future__ import annotations

import datetime as dt

from hydroweek.jobs.marts import export_report_extracts
from hydroweek.plans.models import Models
from hydroweek.plans.runlog import run_scan_spans
from tests.helpers import rows_of_spark


def test_extracts_hold_the_marts_in_order(spark, data_root, tmp_path):
    models = Models.from_dir(spark, f"{data_root}/sf0.001")
    names = {"areas": "dim_el_area", "reservoir_trends": "rpt_reservoir_trends",
             "precipitation_trends": "rpt_precipitation_trends", "biggest_changes": "rpt_biggest_changes"}
    marts = {name: models.model(name) for name in names.values()}
    report = {row.extract_name: row.row_count for row in export_report_extracts(marts, str(tmp_path)).collect()}
    assert set(report) == set(names)
    for extract, mart in names.items():
        stored = spark.read.parquet(str(tmp_path / extract))
        assert report[extract] == stored.count() == marts[mart].count()
        assert rows_of_spark(stored) == rows_of_spark(marts[mart].select(*stored.columns))


def test_preview_of_spans_shows_stored_rows(spark, data_root):
    shown = run_scan_spans(spark, f"{data_root}/sf0.001")
    stored = spark.read.parquet(f"{data_root}/sf0.001/run_spans.parquet")
    assert shown.count() == 20 and shown.columns == stored.columns
    assert shown.exceptAll(stored).count() == 0
