"""The model checks: 14 not-null, 3 unique and 2 accepted-values checks."""

from __future__ import annotations

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.functions.areas import AREA_CODES
from hydroweek.operators.quality import ACCEPTED_VALUES, NOT_NULL, UNIQUE, Check, run_checks
from hydroweek.plans.models import Models, int_dimensions
from hydroweek.session import settings, staged

MODEL_CHECKS: tuple[Check, ...] = (
    Check(NOT_NULL, "stg_precipitation", "observation_date"),
    Check(NOT_NULL, "stg_precipitation", "precipitation_mm"),
    Check(NOT_NULL, "stg_reservoir_stats", "el_area"),
    Check(NOT_NULL, "stg_reservoir_stats", "observation_date"),
    Check(ACCEPTED_VALUES, "stg_reservoir_stats", "el_area", AREA_CODES),
    Check(NOT_NULL, "stg_reservoir_min_max_median", "el_area"),
    Check(NOT_NULL, "stg_reservoir_min_max_median", "iso_week"),
    Check(ACCEPTED_VALUES, "stg_reservoir_min_max_median", "el_area", AREA_CODES),
    Check(NOT_NULL, "int_precipitation_weekly", "el_area"),
    Check(NOT_NULL, "int_reservoir_enriched", "el_area"),
    Check(NOT_NULL, "int_reservoir_enriched", "observation_date"),
    Check(NOT_NULL, "int_dimensions", "el_area"),
    Check(UNIQUE, "int_dimensions", "el_area"),
    Check(NOT_NULL, "int_stations", "station_id"),
    Check(UNIQUE, "int_stations", "station_id"),
    Check(NOT_NULL, "dim_el_area", "el_area"),
    Check(UNIQUE, "dim_el_area", "el_area"),
    Check(NOT_NULL, "fct_reservoir_weekly", "el_area"),
    Check(NOT_NULL, "fct_reservoir_weekly", "observation_date"),
)

# How much of the readings, and of their weekly sums, a task takes. It holds the sums of all its station
# weeks in memory, and a megabyte of readings has some hundred thousand of them.
SUMMARY_TASKS = {"spark.sql.files.maxPartitionBytes": "16m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}

# Models upstream of each mart. A failed check on any of them skips the mart, as a
# build skips the children of a failed test; the mart's own checks skip its children.
_DIM = ("stg_precipitation", "int_dimensions", "dim_el_area")
_FCT = ("stg_reservoir_stats", "stg_reservoir_min_max_median", "int_reservoir_enriched", "fct_reservoir_weekly")
MART_UPSTREAM: dict[str, tuple[str, ...]] = {
    "dim_el_area": _DIM[:-1],
    "fct_reservoir_weekly": _FCT[:-1],
    "rpt_reservoir_trends": _DIM + _FCT,
    "rpt_precipitation_trends": _DIM + ("int_precipitation_weekly",),
    "rpt_biggest_changes": _DIM + _FCT + ("int_precipitation_weekly",),
}


def model_checks(models: Models, overrides: dict[str, DataFrame] | None = None,
                 only: Collection[str] | None = None) -> DataFrame:
    """Run all model checks, or those of the models named in ``only``.

    ``overrides`` replaces models by name (for stored marts).
    """
    overrides = overrides or {}
    checks = [c for c in MODEL_CHECKS if only is None or c.model in only]
    frames = {c.model: overrides[c.model] if c.model in overrides else models.model(c.model) for c in checks}
    return run_checks(frames, checks).select(
        "check_name", "check_type", "model", "column_name", "failures", "passed")


def summarise_rainfall(models: Models) -> tuple[Models, dict[Check, int]]:
    """The same models with the station list and the weekly panel stored, and failures of the readings' checks.

    All that models and checks need of the daily readings is in these two small tables, so the
    readings are read twice, however many checks and marts there are.
    """
    checks = [c for c in MODEL_CHECKS if c.model == "stg_precipitation"]
    if any(c.check_type != NOT_NULL for c in checks):
        raise ValueError("readings are only checked for nulls")
    nulls = [F.count_if(F.col(c.column).isNull()).alias(c.name) for c in checks]
    stations = models.stg_precipitation.groupBy("station_id", "station_name", "el_area").agg(*nulls)
    with settings(models.raw.spark, SUMMARY_TASKS), ThreadPoolExecutor() as pool:
        stations, weekly = pool.map(staged, (stations, models.int_precipitation_weekly), ("stations", "weekly-rainfall"))
    total = stations.agg(*(F.coalesce(F.sum(c.name), F.lit(0)).alias(c.name) for c in checks)).first()
    summary = Models(models.raw)
    summary.stg_precipitation = models.stg_precipitation
    summary.int_stations = stations.select("station_id", "station_name", "el_area")
    summary.int_dimensions = staged(int_dimensions(models.stg_areas, summary.int_stations), "dimensions")
    summary.int_precipitation_weekly = weekly
    return summary, {c: total[c.name] for c in checks}


def check_results(spark: SparkSession, failures: dict[Check, int]) -> DataFrame:
    """Counted failures in the form of ``model_checks``."""
    return spark.createDataFrame(
        [(c.name, c.check_type, c.model, c.column, n, n == 0) for c, n in failures.items()],
        "check_name string, check_type string, model string, column_name string, failures long, passed boolean")


def run_model_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model checks over the raw tables of a data folder."""
    summary, failures = summarise_rainfall(Models.from_dir(spark, data_dir))
    others = {c.model for c in MODEL_CHECKS if c not in failures}
    return check_results(spark, failures).unionByName(model_checks(summary, only=others))
