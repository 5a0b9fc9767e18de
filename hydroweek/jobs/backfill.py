"""Resumable backfill of the raw rainfall table in station-by-year chunks.

The work list pairs every registry station of the scope with every yearly chunk of
the range. Each year's rows (all stations) are staged in a progress folder and the
chunk is then recorded as done; a rerun after a stop skips recorded chunks, and a
chunk interrupted before it was recorded is rewritten from scratch (its staging
partition is overwritten), so no chunk's rows are lost or written twice. When all
chunks are staged, the range is replaced in one step, which is recorded too. Progress
belongs to one batch of responses: a revised response starts a new backfill.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.functions.areas import parse_areas
from hydroweek.jobs.load_log import FAILED, LoadLog, Run
from hydroweek.jobs.precipitation import (
    LoadResult, _gate, _load_time, as_date, batch_rows, decoded_once,
)
from hydroweek.jobs.raw_store import COLUMNS, create_raw_precipitation, replace_range
from hydroweek.jobs.store import path_exists, was_published, work_folder
from hydroweek.session import shared_dir
from hydroweek.sources.observations import latest_per_request
from hydroweek.sources.stations import plan_backfill


def progress_folder(spark: SparkSession, target: str, start: dt.date, end: dt.date, scope: list[str]) -> str:
    """The progress folder of one backfill, keyed by its arguments, under the shared folder."""
    key = hashlib.sha1(f"{target}|{start}|{end}|{','.join(scope)}".encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/hydroweek/backfill/{key}"


def batch_digest(spark: SparkSession, batch: DataFrame, registry: DataFrame) -> str:
    """A digest of the responses and stations that a backfill takes, whatever their order."""
    parts = [df.agg(F.concat_ws("-", F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")))).first()[0]
             for df in (batch, registry)]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def _done_chunks(spark: SparkSession, progress: str) -> set[dt.date]:
    if not path_exists(spark, f"{progress}/done"):
        return set()
    return {r[0] for r in spark.read.parquet(f"{progress}/done").select("chunk_start").distinct().collect()}


def _staged_counts(spark: SparkSession, progress: str) -> tuple[int, int]:
    """Valid and rejected rows of the staged chunks."""
    if not path_exists(spark, f"{progress}/rows"):
        return 0, 0
    counts = spark.read.parquet(f"{progress}/rows").agg(F.count_if("valid"), F.count_if(~F.col("valid"))).first()
    return counts[0], counts[1]


def backfill_precipitation(spark: SparkSession, target: str, responses: DataFrame, registry: DataFrame,
                           start: dt.date | str, end: dt.date | str, areas: Iterable[str] | None = None,
                           load_time: dt.datetime | str | None = None, progress: str | None = None,
                           stop_after: int | None = None, log: LoadLog | None = None,
                           run_id: int | None = None) -> LoadResult:
    """Backfill ``[start, end)`` for ``areas`` from the responses matching the chunk work list.

    A rerun with the same batch writes only what is missing, and nothing once the range is
    replaced; name another ``progress`` folder to load the same batch anew. ``stop_after``
    stops after staging that many chunks, to spread a long backfill over several runs. Each is
    recorded in ``log`` as an attempt; give them the same ``run_id``.
    """
    with (log or LoadLog(spark, None)).run("precipitation_backfill", run_id) as run, work_folder(spark, "backfill") as copies:
        result = _backfill(spark, target, responses, registry, as_date(start), as_date(end), parse_areas(areas), load_time,
                           progress, stop_after, run, copies)
        run.outcome = {"failed": FAILED, "stopped": None}.get(result.status, run.outcome)
        return result


def _backfill(spark: SparkSession, target: str, responses: DataFrame, registry: DataFrame, start: dt.date, end: dt.date,
              scope: list[str], load_time: dt.datetime | str | None, progress: str | None, stop_after: int | None,
              run: Run, copies: str) -> LoadResult:
    create_raw_precipitation(spark, target)

    work = plan_backfill(registry, start, end, scope)
    items = work.select("station_id", F.col("chunk_start").alias("period_start"),
                        F.col("chunk_end").alias("period_end"))
    batch = latest_per_request(responses.join(items, ["station_id", "period_start", "period_end"], "left_semi"))
    progress = f"{progress or progress_folder(spark, target, start, end, scope)}/{batch_digest(spark, batch, registry)}"
    if was_published(spark, target, progress):
        n_valid, n_rejected = _staged_counts(spark, progress)
        return LoadResult("loaded", rows_written=n_valid, rows_rejected=n_rejected)
    decoded = decoded_once(batch, copies)
    failed = _gate(decoded)
    if failed:
        return failed

    # One entry per year of the range: a bounded list.
    chunk_starts = sorted(r[0] for r in work.select("chunk_start").distinct().collect())
    done = _done_chunks(spark, progress)
    stamp = _load_time(load_time)
    staged_now = 0
    for chunk_start in chunk_starts:
        if chunk_start in done:
            continue
        if stop_after is not None and staged_now >= stop_after:
            return LoadResult("stopped")
        rows = batch_rows(decoded.filter(F.col("period_start") == F.lit(chunk_start)), registry, start, end)
        (rows.withColumn("ingested_at", stamp).withColumn("chunk_start", F.lit(chunk_start))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("chunk_start").parquet(f"{progress}/rows"))
        spark.createDataFrame([(chunk_start,)], "chunk_start date").write.mode("append").parquet(f"{progress}/done")
        staged_now += 1

    n_valid, n_rejected = _staged_counts(spark, progress)
    if n_valid == 0:
        return LoadResult("no_rows", rows_rejected=n_rejected)
    staged = spark.read.parquet(f"{progress}/rows").filter(F.col("valid")).select(*COLUMNS)
    change = replace_range(spark, target, staged, start, end, scope, label=progress)
    run.add_part(target, f"{start}/{end}", change.written, n_rejected, change.replaced)
    return LoadResult("loaded", n_valid, n_rejected, change.replaced)
