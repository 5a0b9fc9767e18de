"""Writing and publishing Parquet tables.

Plain Parquet has no transactions: overwriting a path that the same plan reads fails
and leaves the folder empty. A job that rewrites a table it reads therefore writes the
result to a fresh staging folder first and publishes from there. A log in the shared
folder notes each publish before it starts and after it ends. If a job stops in between,
the next one finishes the publish from the staged copy before it reads the table.
One writer per table is assumed.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.session import new_work_dir, shared_dir, staged

PUBLISH_LOG = "staging string, label string, months array<string>, done boolean"
# The column that merged tables are partitioned by.
PART = "key_part"
# Writes the staged copy over the table: (spark, target, staging, months).
Publisher = Callable[[SparkSession, str, str, "list[str] | None"], None]


class Merge(NamedTuple):
    """How many rows a merge has written, and how many of them replace others."""

    written: int
    replaced: int


def store_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created under its own work folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


@contextmanager
def work_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A fresh folder for the copies that a job makes of its rows, deleted when the block ends."""
    path = new_work_dir(spark, label)
    try:
        yield path
    finally:
        remove_own_folder(spark, path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def join_files(spark: SparkSession, parts: str, target: str, first: str = "") -> None:
    """Make one file of the text ``first`` and the part files that Spark wrote to ``parts``, in their order.

    Bytes are copied from stream to stream, so memory doesn't grow with the file. The file appears
    under its name when it is complete, in place of an older one.
    """
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop, spark.sparkContext._jsc.hadoopConfiguration()
    final = hadoop.fs.Path(target)
    unfinished = hadoop.fs.Path(final.getParent(), f".{uuid.uuid4().hex}")
    files = final.getFileSystem(conf)
    source = hadoop.fs.Path(parts).getFileSystem(conf)
    out = files.create(unfinished)
    out.write(first.encode())
    found = source.globStatus(hadoop.fs.Path(parts, "part-*"))
    for path in sorted((status.getPath() for status in found), key=lambda path: path.getName()):
        part = source.open(path)
        hadoop.io.IOUtils.copyBytes(part, out, 1 << 20, False)
        part.close()
    out.close()
    kind = spark.sparkContext._jvm.org.apache.hadoop.fs.Options.Rename
    replace = spark.sparkContext._gateway.new_array(kind, 1)
    replace[0] = kind.OVERWRITE
    hadoop.fs.FileContext.getFileContext(final.toUri(), conf).rename(unfinished, final, replace)


def _log_path(spark: SparkSession, target: str) -> str:
    return f"{shared_dir(spark)}/hydroweek/publishes/{hashlib.sha1(target.encode()).hexdigest()}"


def _note(spark: SparkSession, target: str, entry: tuple) -> None:
    spark.createDataFrame([entry], PUBLISH_LOG).coalesce(1).write.mode("append").parquet(_log_path(spark, target))


def publish(spark: SparkSession, target: str, staging: str, publisher: Publisher, label: str = "",
            months: list[str] | None = None) -> None:
    """Publish a complete staging folder made by this run as ``target``, then remove it."""
    _note(spark, target, (staging, label, months, False))
    publisher(spark, target, staging, months)
    _note(spark, target, (staging, label, months, True))
    remove_own_folder(spark, staging)


def finish_publish(spark: SparkSession, target: str, publisher: Publisher) -> None:
    """Repeat a publish of ``target`` that an earlier job began and did not end."""
    if not path_exists(spark, _log_path(spark, target)):
        return
    log = spark.read.schema(PUBLISH_LOG).parquet(_log_path(spark, target))
    # At most one: every job finishes an open publish before its own.
    for entry in log.groupBy("staging", "label", "months").agg(F.bool_or("done").alias("done")).filter("NOT done").collect():
        publisher(spark, target, entry.staging, entry.months)
        _note(spark, target, (entry.staging, entry.label, entry.months, True))


def was_published(spark: SparkSession, target: str, label: str) -> bool:
    """Whether a publish with this label has reached ``target``."""
    if not path_exists(spark, _log_path(spark, target)):
        return False
    log = spark.read.schema(PUBLISH_LOG).parquet(_log_path(spark, target))
    return not log.filter(F.col("done") & (F.col("label") == label)).isEmpty()


def _has_parts(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path) and PART in spark.read.parquet(path).columns


def replace_table(spark: SparkSession, target: str, staging: str, months: list[str] | None = None) -> None:
    """Put the staged partitions in place of those of ``target``, whose others stay as they are.

    A table without partitions is replaced as a whole.
    """
    rows = spark.read.parquet(staging)
    writer = rows.write.mode("overwrite")
    if PART in rows.columns:
        mode = "dynamic" if _has_parts(spark, target) else "static"
        writer = writer.option("partitionOverwriteMode", mode).partitionBy(PART)
    writer.parquet(target)


def publish_staged(df: DataFrame, target: str, label: str = "stage") -> DataFrame:
    """Write ``df`` to a new staging folder, then make it the whole content of ``target``."""
    spark = df.sparkSession
    finish_publish(spark, target, replace_table)
    staging = new_work_dir(spark, label)
    df.write.parquet(staging)
    publish(spark, target, staging, replace_table)
    return spark.read.parquet(target)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """A table kept by ``merge_rows``, without the column that it is partitioned by."""
    return spark.read.parquet(path).drop(PART)


def merge_rows(target: str, incoming: DataFrame, keys: Sequence[str], part: Column) -> Merge:
    """Replace the rows at ``target`` that have the key of an ``incoming`` row, and add all incoming ones.

    ``incoming`` has one row per key. The table is partitioned by ``part``, which follows from the
    key and has few values. Only partitions that get rows are read and written. A table that
    has no partitions yet is given them by its first merge.
    """
    spark = incoming.sparkSession
    finish_publish(spark, target, replace_table)
    part = F.concat(F.lit("k"), F.coalesce(part, F.lit("")))  # text, also where it looks like a number
    with work_folder(spark, "merge-rows") as work:
        return _merge_staged(target, staged(incoming.withColumn(PART, part), "incoming", work), keys, part)


def _merge_staged(target: str, incoming: DataFrame, keys: Sequence[str], part: Column) -> Merge:
    spark = incoming.sparkSession
    written = incoming.count()
    if not written:
        if not path_exists(spark, target):
            incoming.drop(PART).write.parquet(target)
        return Merge(0, 0)
    rows, before = incoming, 0
    if path_exists(spark, target):
        if _has_parts(spark, target):
            touched = [row[0] for row in incoming.select(PART).distinct().collect()]
            current = spark.read.parquet(target).filter(F.col(PART).isin(touched))
        else:
            current = spark.read.parquet(target).withColumn(PART, part)
        before = current.count()
        rows = (current.select(*incoming.columns).join(incoming.select(*keys), list(keys), "left_anti")
                .unionByName(incoming))
    staging = new_work_dir(spark, "merge")
    rows.hint("rebalance", PART).write.partitionBy(PART).parquet(staging)
    replaced = before + written - spark.read.parquet(staging).count()
    publish(spark, target, staging, replace_table)
    return Merge(written, replaced)
