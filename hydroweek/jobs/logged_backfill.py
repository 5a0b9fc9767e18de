"""A backfill of the rainfall history as one logged run for each year and area.

A run that finds a failed response changes nothing and can be repeated alone; the others go on.
Runs are applied as if one came after the other, by year and then by area, yet the responses are
decoded once and the raw table is written once.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.functions.areas import AREA_CODES
from hydroweek.jobs.load_log import FAILED, SUCCESS, LoadLog, Run
from hydroweek.jobs.precipitation import _load_time, batch_failures, conform_to_schema, decoded_once
from hydroweek.jobs.raw_store import (
    COLUMNS, create_raw_precipitation, fitting_rows, months_between, read_raw_precipitation, rewrite_months,
)
from hydroweek.jobs.store import work_folder
from hydroweek.operators.joins import lookup_station
from hydroweek.plans.audits import load_audit
from hydroweek.session import staged
from hydroweek.sources.observations import latest_per_request, observation_rows

JOB = "logged_backfill"
RUNS = ("load_year int, el_area string, attempts int, status string, failed_requests long, rows_written long, "
        "rows_replaced long")
DAY = ["station_id", "reference_time"]


@dataclass
class Backfill:
    """``runs`` has a row for each year and area, ``failures`` every failed request of this session."""

    runs: DataFrame
    failures: DataFrame


def _responses_by_run(responses: DataFrame, registry: DataFrame, first_year: int, last_year: int, work: str) -> DataFrame:
    """The latest responses of each run, decoded, with its ``load_year`` and ``load_area``."""
    areas = registry.select("station_id", F.col("el_area").alias("load_area")).distinct()
    # An empty period on 1 January lies in both years.
    years = F.explode(F.array(F.year("period_start") - 1, F.year("period_start")))
    inside = ((F.col("period_start") >= F.make_date("load_year", F.lit(1), F.lit(1)))
              & (F.col("period_end") <= F.make_date(F.col("load_year") + 1, F.lit(1), F.lit(1))))
    batch = (latest_per_request(responses.join(areas, "station_id")).withColumn("load_year", years)
             .filter(inside & F.col("load_year").between(first_year, last_year)))
    return decoded_once(batch, work)


def _in_runs(runs: set[tuple[int, str]], year: Column, area: Column) -> Column:
    """Whether a year and an area are those of one of the runs, of which there are few."""
    return F.concat(year.cast("string"), area).isin([f"{y}{a}" for y, a in runs])


def _replay(current: DataFrame, new: DataFrame, runs: set[tuple[int, str]], work: str) -> DataFrame:
    """The rows of the years concerned, with the areas of the runs that add and that remove them.

    Only where a response carries a station of another area does the order of runs matter. Such
    station days, which are few, are taken run by run.
    """
    year = F.year("reference_time")
    none = F.lit(None).cast("string")
    replaced = F.when(_in_runs(runs, year, F.col("el_area")), F.col("el_area"))
    mixed = staged(new.filter("el_area != load_area").select(*DAY).distinct(), "mixed-days", work)

    old_rows = current.withColumn("added_by", none)
    new_rows = new.withColumn("added_by", F.col("load_area")).drop("load_area")
    if mixed.isEmpty():
        return old_rows.withColumn("removed_by", replaced).unionByName(new_rows.withColumn("removed_by", none))
    plain = (old_rows.join(mixed, DAY, "left_anti").withColumn("removed_by", replaced)
             .unionByName(new_rows.join(mixed, DAY, "left_anti").withColumn("removed_by", none)))
    table = old_rows.join(mixed, DAY, "left_semi").withColumn("removed_by", none)
    waiting = staged(new_rows.join(mixed, DAY, "left_semi"), "mixed-rows", work)
    for area in AREA_CODES:
        goes = F.col("removed_by").isNull() & (F.col("el_area") == area) & replaced.isNotNull()
        table = table.withColumn("removed_by", F.when(goes, area).otherwise(F.col("removed_by")))
        added = fitting_rows(waiting.filter(F.col("added_by") == area), table.filter("removed_by is null"), [area])
        table = staged(table.unionByName(added.withColumn("removed_by", none)), f"mixed-table-{area}", work)
    return plain.unionByName(table)


def logged_backfill(spark: SparkSession, target: str, log: LoadLog, responses: DataFrame, registry: DataFrame,
                    first_year: int, last_year: int, load_time: dt.datetime | str | None = None) -> Backfill:
    """Load every year and area into the raw table at ``target`` that ``log`` doesn't show as loaded.

    Each run replaces the rows of its year and area as ``load_precipitation`` does.
    """
    create_raw_precipitation(spark, target)
    # As many entries as there are years and areas.
    before = {row.run_id: row for row in load_audit(log.records()).filter(F.col("job_name") == JOB).collect()}
    runs = {(year, area): Run(JOB, 10 * year + number)
            for year in range(first_year, last_year + 1) for number, area in enumerate(AREA_CODES, 1)}
    again = {key: run for key, run in runs.items()
             if run.run_id not in before or before[run.run_id].status != SUCCESS}
    for run in again.values():
        run.attempt = before[run.run_id].attempts + 1 if run.run_id in before else 1
    log.begin(again.values())

    written, replaced = Counter(), Counter()
    with work_folder(spark, "logged-backfill") as work:
        decoded = _responses_by_run(responses, registry, first_year, last_year, work)
        decoded = decoded.filter(_in_runs(set(again), F.col("load_year"), F.col("load_area")))
        of_run = ["load_year", "load_area"]
        failures = staged(batch_failures(decoded, of_run), "failures")
        failed = {(row.load_year, row.load_area): row["count"] for row in failures.groupBy(*of_run).count().collect()}
        rows = lookup_station(observation_rows(decoded, of_run), registry)
        rows = conform_to_schema(rows.filter(F.year("reference_time") == F.col("load_year")), of_run)
        rows = rows.filter(~_in_runs(set(failed), *map(F.col, of_run)))
        rows = staged(rows.withColumn("ingested_at", _load_time(load_time)), "rows", work)
        found = {(row.load_year, row.load_area): row for row in rows.groupBy(*of_run).agg(
            F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("rejected")).collect()}
        loaded = {key for key, row in found.items() if row.valid}

        if loaded:
            months = [month for year in sorted({year for year, _ in loaded})
                      for month in months_between(dt.date(year, 1, 1), dt.date(year + 1, 1, 1))]
            new = rows.filter("valid").select(*COLUMNS, "load_area")
            table = _replay(read_raw_precipitation(spark, target, months), new, loaded, work)
            for row in table.groupBy(F.year("reference_time").alias("year"), "added_by", "removed_by").count().collect():
                written[row.year, row.added_by] += row["count"]
                replaced[row.year, row.removed_by] += row["count"]
            rewrite_months(spark, target, months, table.filter("removed_by is null"))
    for key, run in again.items():
        run.outcome = FAILED if key in failed else SUCCESS
        if key in loaded:
            run.add_part(target, f"{key[0]}/{key[1]}", written[key], found[key].rejected, replaced[key])
    log.end(again.values())

    after = {row.run_id: row for row in load_audit(log.records()).filter(F.col("job_name") == JOB).collect()}
    report = [(*key, after[run.run_id].attempts, after[run.run_id].status, failed.get(key, 0),
               after[run.run_id].rows_written, after[run.run_id].rows_replaced) for key, run in runs.items()]
    return Backfill(spark.createDataFrame(report, RUNS), failures)
