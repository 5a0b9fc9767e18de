"""Tables that are published together, as versions.

The tables of a version are written to a folder of their own. One record then names them all and
makes them current at once: readers get the tables of one version, and a job that stops before
that leaves the earlier version current. Earlier versions stay readable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.jobs.store import path_exists

VERSIONS = "version int, published_at timestamp, folders map<string,string>"


def _versions(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root.rstrip('/')}/versions"
    return (spark.read.schema(VERSIONS).parquet(path) if path_exists(spark, path)
            else spark.createDataFrame([], VERSIONS))


def table_folders(spark: SparkSession, root: str, version: int | None = None) -> dict[str, str]:
    """The folders of the tables of a version under ``root``, by table; the current version by default."""
    found = _versions(spark, root)
    if version is not None:
        found = found.filter(F.col("version") == version)
    row = found.orderBy(F.desc("version")).first()
    return {table: f"{root.rstrip('/')}/{folder}" for table, folder in row.folders.items()} if row else {}


def publish_version(spark: SparkSession, root: str, folders: dict[str, str]) -> int:
    """Make the stored tables in ``folders``, which lie under ``root``, its current version; returns its number."""
    root = root.rstrip("/")
    folders = {table: folder.removeprefix(f"{root}/") for table, folder in folders.items()}
    version = (_versions(spark, root).agg(F.max("version")).first()[0] or 0) + 1
    record = spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc), folders)], VERSIONS)
    record.coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return version


def changed_rows(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """How many rows ``after`` has that ``before`` lacks, and the reverse. Repeated rows count as often as they occur."""
    signed = before.withColumn("surplus", F.lit(-1)).unionByName(after.withColumn("surplus", F.lit(1)))
    surplus = signed.groupBy(*before.columns).agg(F.sum("surplus").alias("surplus"))
    return tuple(surplus.agg(F.coalesce(F.sum(F.greatest("surplus", F.lit(0))), F.lit(0)),
                             F.coalesce(F.sum(F.greatest(-F.col("surplus"), F.lit(0))), F.lit(0))).first())
