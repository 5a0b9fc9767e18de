"""The raw daily rainfall table: schema, layout and range replacement.

The table is Parquet partitioned by observation month (``obs_month`` = 'YYYY-MM').
A reload of ``[start, end)`` rewrites only the months the range touches: the kept
and new rows of those months are staged, then published with dynamic partition
overwrite, and a touched month left with no rows is cleared with a static partition
overwrite. Reads of a date range prune to its months.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType, TimestampType

from hydroweek.functions.areas import AREA_CODES
from hydroweek.jobs.store import finish_publish, path_exists, publish
from hydroweek.session import new_work_dir, settings

PRECIPITATION_SCHEMA = StructType([
    StructField("station_id", StringType(), False),
    StructField("station_name", StringType(), False),
    StructField("el_area", StringType(), False),
    StructField("reference_time", DateType(), False),
    StructField("precipitation_mm", DoubleType()),
    StructField("quality_code", IntegerType()),
    StructField("ingested_at", TimestampType()),
])
REQUIRED = tuple(f.name for f in PRECIPITATION_SCHEMA.fields if not f.nullable)
COLUMNS = tuple(f.name for f in PRECIPITATION_SCHEMA.fields)
PARTITION_COL = "obs_month"
TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_STORED_SCHEMA = StructType([*(StructField(f.name, f.dataType) for f in PRECIPITATION_SCHEMA.fields),
                             StructField(PARTITION_COL, StringType())])


def month_of(date_col: str = "reference_time"):
    return F.date_format(F.col(date_col), "yyyy-MM")


def months_between(start: dt.date, end: dt.date) -> list[str]:
    """Months that the half-open range ``[start, end)`` touches."""
    months: list[str] = []
    if start >= end:
        return months
    y, m = start.year, start.month
    last = end - dt.timedelta(days=1)
    while (y, m) <= (last.year, last.month):
        months.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def read_raw_precipitation(spark: SparkSession, path: str, months: Iterable[str] | None = None) -> DataFrame:
    """The stored raw table with its seven columns; ``months`` prunes to those partitions."""
    df = spark.read.schema(_STORED_SCHEMA).parquet(path)
    if months is not None:
        df = df.filter(F.col(PARTITION_COL).isin(list(months)))
    return df.select(*COLUMNS)


def _write_months(rows: DataFrame, path: str, mode: str = "error", replace: str = "static") -> None:
    """Write stored rows in month partitions: small months as one file each, large ones as several.

    The exchange has 200 parts at most, for with more its tasks would sort, and Spark then splits or
    joins the parts until they have the size set here. It can't split what one task has read of a
    month. So a task writes the few months of a large part side by side, and sorts rows by month
    only where small months share a part: its memory doesn't follow the number of its rows.
    """
    own = {TASK_SIZE: "12m",  # compressed; about a million readings
           OPEN_FILES: "16"}
    with settings(rows.sparkSession, own):
        (rows.hint("rebalance", 200, PARTITION_COL).write.mode(mode).option("partitionOverwriteMode", replace)
         .partitionBy(PARTITION_COL).parquet(path))


def create_raw_precipitation(spark: SparkSession, path: str) -> None:
    """Create the raw table (an empty partitioned folder) if it does not exist.

    Every load starts here, so a publish that an earlier load left unfinished is finished first.
    """
    finish_publish(spark, path, publish_months)
    if not path_exists(spark, path):
        spark.createDataFrame([], _STORED_SCHEMA).write.mode("append").partitionBy(PARTITION_COL).parquet(path)


def write_raw_precipitation(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows in the raw layout (used to create a table from existing rows)."""
    _write_months(df.select(*COLUMNS).withColumn(PARTITION_COL, month_of()), path, mode)


def _in_range_and_scope(start: dt.date, end: dt.date, scope: list[str] | None):
    in_range = (F.col("reference_time") >= F.lit(start)) & (F.col("reference_time") < F.lit(end))
    if scope is None or set(scope) >= set(AREA_CODES):
        return in_range
    return in_range & F.col("el_area").isin(scope)


class Change(NamedTuple):
    """How many rows a reload has added and removed."""

    written: int = 0
    replaced: int = 0


def fitting_rows(incoming: DataFrame, kept: DataFrame, scope: list[str]) -> DataFrame:
    """Incoming rows of the areas in ``scope``, and others for station days that no kept row has.

    A response may carry stations of other areas. Their rows fill gaps, but aren't added again
    to what an earlier load has left.
    """
    own = F.col("el_area").isin(scope)
    others, day = incoming.filter(~own), ["station_id", "reference_time"]
    taken = kept.select(*day).join(others.select(*day).distinct(), day, "left_semi")
    return incoming.filter(own).unionByName(others.join(taken, day, "left_anti").select(*incoming.columns))


def replace_range(spark: SparkSession, path: str, incoming: DataFrame, start: dt.date, end: dt.date,
                  scope: list[str] | None = None, label: str = "") -> Change:
    """Replace the rows with reference_time in ``[start, end)`` (and el_area in ``scope``) by ``incoming``.

    ``scope`` None or all five areas removes every row of the range, unmapped stations
    included. Rows outside the range or scope are untouched, and of incoming rows outside the
    scope only those for station days without a row are added, so a rerun with the same
    batch gives the same table. ``incoming`` must lie inside the range.
    """
    months = months_between(start, end)
    if not months:
        return Change()
    current = read_raw_precipitation(spark, path, months)
    kept = current.filter(~_in_range_and_scope(start, end, scope))
    added = incoming.select(*COLUMNS)
    if scope is not None and not set(scope) >= set(AREA_CODES):
        added = fitting_rows(added, kept, scope)
    return change_months(spark, path, months, kept, added, label)


def change_months(spark: SparkSession, path: str, months: list[str], kept: DataFrame, added: DataFrame,
                  label: str = "") -> Change:
    """Make the rows ``kept`` of the month partitions ``months`` and those ``added`` their whole content."""
    counts = Observation()
    rows = (kept.withColumn("added", F.lit(False)).unionByName(added.withColumn("added", F.lit(True)))
            .observe(counts, F.count_if("added").alias("added"), F.count_if(~F.col("added")).alias("kept")))
    before = read_raw_precipitation(spark, path, months).count()
    rewrite_months(spark, path, months, rows, label)
    return Change(counts.get["added"], before - counts.get["kept"])


def rewrite_months(spark: SparkSession, path: str, months: list[str], rows: DataFrame, label: str = "") -> None:
    """Make ``rows`` the whole content of the month partitions ``months`` of the table.

    ``rows`` may read the table itself: it is staged first. ``label`` names the publish, so that
    a repeated job can tell that its rows are in the table.
    """
    staging = new_work_dir(spark, "month-rewrite")
    _write_months(rows.select(*COLUMNS).withColumn(PARTITION_COL, month_of()), staging)
    publish(spark, path, staging, publish_months, label, months)


def publish_months(spark: SparkSession, path: str, staging: str, months: list[str]) -> None:
    """Replace the partitions ``months`` by the staged ones; a month without staged rows is cleared."""
    staged = spark.read.schema(_STORED_SCHEMA).parquet(staging)
    # Both lists are bounded by the number of months rewritten.
    before = {r[0] for r in spark.read.schema(_STORED_SCHEMA).parquet(path)
              .filter(F.col(PARTITION_COL).isin(months)).select(PARTITION_COL).distinct().collect()}
    after = {r[0] for r in staged.select(PARTITION_COL).distinct().collect()}
    if after:
        _write_months(staged, path, "overwrite", "dynamic")
    emptied = sorted(before - after)
    if emptied:
        _clear_partitions(spark, path, emptied)


def _clear_partitions(spark: SparkSession, path: str, months: list[str]) -> None:
    """Empty month partitions with a static partition overwrite that inserts no rows."""
    name = f"hydroweek_raw_{uuid.uuid4().hex}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in _STORED_SCHEMA.fields)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({PARTITION_COL}) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        select = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                           for f in PRECIPITATION_SCHEMA.fields)
        for month in months:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({PARTITION_COL}='{month}') "
                      f"SELECT {select} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # external table: the files stay
