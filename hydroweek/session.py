"""Storage locations taken from the Spark session, and settings for a part of a job.

Stored marts go under the session's warehouse folder; staging copies, stream
checkpoints and job progress go under the shared folder the cluster names in
``spark.checkpoint.dir`` (falling back to the warehouse when that is unset).
Both are cluster-wide locations, never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, or the warehouse when none is set."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return (configured or warehouse_dir(spark)).rstrip("/")


def default_mart_dir(spark: SparkSession) -> str:
    """A fresh folder for a run of ``refresh_marts`` or a mart query that names none, so that
    results of earlier runs stay readable."""
    return f"{warehouse_dir(spark)}/hydroweek/marts-{uuid.uuid4().hex}"


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run's staging files."""
    return f"{shared_dir(spark)}/hydroweek/{label}-{uuid.uuid4().hex}"


def staged(df: DataFrame, label: str, folder: str | None = None) -> DataFrame:
    """``df`` written to a fresh work folder and read back, so that several steps share one computation.

    With a ``folder`` of this run the copy is its subfolder ``label``.
    """
    path = f"{folder}/{label}" if folder else new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def default_extract_dir(spark: SparkSession) -> str:
    """A fresh folder for a run that exports the report extracts and names none."""
    return f"{warehouse_dir(spark)}/hydroweek/extracts-{uuid.uuid4().hex}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Run what is written inside the block with other session settings, then put the old ones back."""
    before = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
