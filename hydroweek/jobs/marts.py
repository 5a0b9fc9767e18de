"""Storing the marts, the full mart refresh and the report extracts.

A refresh defines staging and intermediate models as views (lazy DataFrames, also registered as
temporary views under their names), checks them, and stores each mart whose upstream checks
passed. A stored mart is checked before others build on it. Marts downstream of a stored mart
read the stored table, so each mart is computed once. All marts of a refresh are published
together, as one version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hydroweek.jobs.reservoir import merge_feed
from hydroweek.jobs.store import store_table
from hydroweek.jobs.versions import changed_rows, publish_version, table_folders
from hydroweek.operators.quality import NOT_NULL, Check, run_checks
from hydroweek.plans import checks
from hydroweek.plans import models as M
from hydroweek.plans import reports as R
from hydroweek.plans.models import MART_NAMES, Models
from hydroweek.session import default_extract_dir, default_mart_dir
from hydroweek.sources.tables import RawTables

VIEW_MODELS = (
    "stg_areas", "stg_precipitation", "stg_reservoir_stats", "stg_reservoir_bands", "int_stations",
    "int_dimensions", "int_precipitation_weekly", "int_reservoir_enriched",
)

REFRESH_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("status", StringType()),
    StructField("row_count", LongType()),
])


def mart_path(mart_dir: str, name: str) -> str:
    """The folder of a mart in the current version under ``mart_dir``."""
    return table_folders(SparkSession.active(), mart_dir)[name]


def _store_mart(spark: SparkSession, data_dir: str, name: str, mart_dir: str | None) -> DataFrame:
    """Store one mart by itself, as the next version of a folder."""
    root = mart_dir or default_mart_dir(spark)
    folder = f"{root.rstrip('/')}/{uuid.uuid4().hex}/{name}"
    table = store_table(Models.from_dir(spark, data_dir).model(name), folder)
    publish_version(spark, root, table_folders(spark, root) | {name: folder})
    return table


def run_dim_el_area(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Build and store the area dimension; returns the stored table."""
    return _store_mart(spark, data_dir, "dim_el_area", mart_dir)


def run_fct_reservoir_weekly(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Build and store the weekly reservoir fact; returns the stored table."""
    return _store_mart(spark, data_dir, "fct_reservoir_weekly", mart_dir)


def run_rpt_reservoir_trends(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Build and store the reservoir trend report; returns the stored table."""
    return _store_mart(spark, data_dir, "rpt_reservoir_trends", mart_dir)


def run_rpt_precipitation_trends(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Build and store the rainfall trend report; returns the stored table."""
    return _store_mart(spark, data_dir, "rpt_precipitation_trends", mart_dir)


def run_rpt_biggest_changes(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Build and store the extreme-week table; returns the stored table."""
    return _store_mart(spark, data_dir, "rpt_biggest_changes", mart_dir)


def name_table(spark: SparkSession, table: str, path: str) -> None:
    """Make the files at ``path`` readable as a catalogue table, or let an existing one show them."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet")


def build_mart(models: Models, name: str, stored: dict[str, DataFrame]) -> DataFrame:
    """A mart that reads the marts it builds on from their stored tables."""
    weekly = models.int_precipitation_weekly
    if name == "rpt_reservoir_trends":
        return M.rpt_reservoir_trends(stored["fct_reservoir_weekly"], stored["dim_el_area"])
    if name == "rpt_precipitation_trends":
        return M.rpt_precipitation_trends(weekly, stored["dim_el_area"])
    if name == "rpt_biggest_changes":
        return M.rpt_biggest_changes(stored["fct_reservoir_weekly"], weekly, stored["dim_el_area"])
    return models.model(name)


def store_checked(df: DataFrame, name: str, path: str) -> tuple[DataFrame, int, dict[Check, int]]:
    """Store a mart; also returns its number of rows and the failures of its checks.

    Rows and nulls are counted while the table is written.
    """
    own = [c for c in checks.MODEL_CHECKS if c.model == name]
    nulls = [c for c in own if c.check_type == NOT_NULL]
    seen = Observation()
    table = store_table(df.observe(seen, F.count(F.lit(1)).alias("rows"),
                                   *(F.count_if(F.col(c.column).isNull()).alias(c.name) for c in nulls)), path)
    failures = {c: seen.get[c.name] for c in nulls}
    others = {c.name: c for c in own if c not in nulls}
    if others:
        failures |= {others[row.check_name]: row.failures for row in run_checks({name: table}, list(others.values())).collect()}
    return table, seen.get["rows"], failures


def refresh_marts(models: Models, mart_dir: str, database: str | None = None) -> DataFrame:
    """Rebuild every model, run the checks and publish the marts whose upstream checks passed.

    Returns one row per mart: table_name, status ('success' or 'skipped') and row_count
    (NULL when skipped; a skipped mart keeps its previous content). All marts become current at
    once, with the results of the checks in a table ``model_checks`` beside them. With
    ``database``, the marts are also tables of that catalogue database, which must exist.
    """
    spark = models.raw.spark
    summary, failures = checks.summarise_rainfall(models)
    for name in VIEW_MODELS:
        summary.model(name).createOrReplaceTempView(name)
    by_name = {c.name: c for c in checks.MODEL_CHECKS if c.model not in MART_NAMES and c not in failures}
    found = checks.model_checks(summary, only={c.model for c in by_name.values()}).collect()
    failures |= {by_name[row.check_name]: row.failures for row in found}

    folder = f"{mart_dir.rstrip('/')}/{uuid.uuid4().hex}"
    stored: dict[str, DataFrame] = {}
    results: list[tuple[str, str, int | None]] = []
    for name in MART_NAMES:
        upstream = checks.MART_UPSTREAM[name]
        missing = set(upstream).intersection(MART_NAMES).difference(stored)
        if missing or any(n and c.model in upstream for c, n in failures.items()):
            results.append((name, "skipped", None))
            continue
        stored[name], rows, own = store_checked(build_mart(summary, name, stored), name, f"{folder}/{name}")
        failures |= own
        results.append((name, "success", rows))
    store_table(checks.check_results(spark, failures).coalesce(1), f"{folder}/model_checks")
    publish_version(spark, mart_dir, table_folders(spark, mart_dir)
                    | {name: f"{folder}/{name}" for name in (*stored, "model_checks")})
    for name in stored if database else ():
        name_table(spark, f"{database}.{name}", f"{folder}/{name}")
    return spark.createDataFrame(results, REFRESH_SCHEMA)


def publish_marts(models: Models, mart_dir: str) -> dict[str, DataFrame]:
    """Store all five marts without checks and make them the current version; returns the stored tables."""
    folder = f"{mart_dir.rstrip('/')}/{uuid.uuid4().hex}"
    stored: dict[str, DataFrame] = {}
    for name in MART_NAMES:
        stored[name] = store_table(build_mart(models, name, stored), f"{folder}/{name}")
    publish_version(models.raw.spark, mart_dir, {name: f"{folder}/{name}" for name in stored})
    return stored


CHANGES = "table_name string, rows_before long, rows_after long, rows_added long, rows_removed long"


def publish_with_feed(models: Models, reservoir_path: str, feed: DataFrame, mart_dir: str) -> DataFrame:
    """Publish the marts as they are, merge a reservoir feed and publish them again: how each mart changed.

    ``reservoir_path`` is the reservoir table that ``models`` reads. If the merge fails, the first
    version stays current.
    """
    spark = models.raw.spark
    summary, _ = checks.summarise_rainfall(models)
    before = publish_marts(summary, mart_dir)
    merge_feed(reservoir_path, feed)
    merged = Models(RawTables(spark, models.raw.root, models.raw.paths | {"reservoir_stats": reservoir_path}))
    merged.int_dimensions, merged.int_precipitation_weekly = summary.int_dimensions, summary.int_precipitation_weekly
    after = publish_marts(merged, mart_dir)
    return spark.createDataFrame(
        [(name, before[name].count(), after[name].count(), *changed_rows(before[name], after[name])) for name in MART_NAMES],
        CHANGES)


def run_refresh_marts(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """``refresh_marts`` over the raw tables of a data folder."""
    return refresh_marts(Models.from_dir(spark, data_dir), mart_dir or default_mart_dir(spark))


EXTRACT_SCHEMA = StructType([StructField("extract_name", StringType()), StructField("row_count", LongType())])


def export_report_extracts(marts: dict[str, DataFrame], extract_dir: str) -> DataFrame:
    """Write the four sorted report extracts; one row per extract with its row count.

    A global ``orderBy`` range-partitions the rows, so the part files are written in
    sort order by many tasks instead of one.
    """
    extracts = {
        "areas": R.extract_areas(marts["dim_el_area"]),
        "reservoir_trends": R.extract_reservoir_trends(marts["rpt_reservoir_trends"]),
        "precipitation_trends": R.extract_precipitation_trends(marts["rpt_precipitation_trends"]),
        "biggest_changes": R.extract_biggest_changes(marts["rpt_biggest_changes"]),
    }
    spark = next(iter(marts.values())).sparkSession
    rows = []
    for name, df in extracts.items():
        stored = store_table(df, f"{extract_dir.rstrip('/')}/{name}")
        rows.append((name, stored.count()))
    return spark.createDataFrame(rows, EXTRACT_SCHEMA)


def run_export_report_extracts(spark: SparkSession, data_dir: str, mart_dir: str | None = None,
                               extract_dir: str | None = None) -> DataFrame:
    """Refresh the marts of a data folder, then export the four extracts from the stored marts."""
    mart_dir = mart_dir or default_mart_dir(spark)
    status = {r["table_name"]: r["status"] for r in
              refresh_marts(Models.from_dir(spark, data_dir), mart_dir).collect()}
    needed = ("dim_el_area", "rpt_reservoir_trends", "rpt_precipitation_trends", "rpt_biggest_changes")
    if any(status[n] != "success" for n in needed):
        raise RuntimeError(f"marts not refreshed: {status}")
    marts = {n: spark.read.parquet(mart_path(mart_dir, n)) for n in needed}
    return export_report_extracts(marts, extract_dir or default_extract_dir(spark))
