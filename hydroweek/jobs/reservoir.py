"""Reservoir feed loads: keyed merges and snapshot replacements.

A merge (upsert) lets incoming rows replace target rows with the same key and keeps
all other rows. Per key the incoming row with the latest fetch time wins; identical
repeats collapse; rows that share a key and its latest fetch time but differ make
the batch ambiguous, so the merge fails before anything is written. Only the partitions
that get rows are staged and then published in the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hydroweek.jobs.load_log import LoadLog
from hydroweek.jobs.store import Merge, merge_rows, publish_staged, read_merged
from hydroweek.functions.text import snake_case
from hydroweek.session import new_work_dir
from hydroweek.sources.reservoir import (
    BAND_KEY, RESERVOIR_COLUMNS, RESERVOIR_KEY, normalize_columns, read_landed_feed, unnest_area_document,
)


class ConflictingDuplicatesError(ValueError):
    """Incoming rows share a key (and its latest fetch time) but differ."""


def winning_rows(incoming: DataFrame, keys: Sequence[str], columns: Sequence[str],
                 order_col: str | None = "fetched_at") -> DataFrame:
    """One row per key: the latest by ``order_col`` (all rows when None), identical repeats collapsed.

    Fails when a key keeps more than one distinct row. The check is one grouped count.
    """
    rows = incoming
    if order_col is not None:
        newest = incoming.groupBy(*keys).agg(F.max(order_col).alias("__newest"))
        rows = (incoming.join(newest, list(keys)).filter(F.col(order_col) == F.col("__newest")))
    distinct = rows.select(*columns).distinct()
    conflicts = distinct.groupBy(*keys).count().filter(F.col("count") > 1)
    sample = conflicts.limit(5).collect()
    if sample:
        raise ConflictingDuplicatesError(f"conflicting rows for keys {[tuple(r)[:len(keys)] for r in sample]}")
    return distinct


def rows_of(merge: Merge) -> tuple[int, int, int]:
    """Written, rejected and replaced rows of a merge, for the load log. A merge rejects none."""
    return merge.written, 0, merge.replaced


def merge_feed(target_path: str, feed: DataFrame) -> Merge:
    """Merge a landed reservoir feed batch into the table at ``target_path``, which has a partition for each year."""
    winners = winning_rows(normalize_columns(feed), RESERVOIR_KEY, RESERVOIR_COLUMNS, "fetched_at")
    return merge_rows(target_path, winners, RESERVOIR_KEY, F.substring("dato_id", 1, 4))


def upsert_reservoir_stats(spark: SparkSession, target_path: str, feed: DataFrame) -> DataFrame:
    """Merge a landed feed batch (API field names) into the reservoir table at ``target_path``."""
    merge_feed(target_path, feed)
    return read_merged(spark, target_path).select(*RESERVOIR_COLUMNS)


COUNT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])

LOADED_TABLES = ("reservoir_stats", "reservoir_stats_latest_week", "reservoir_min_max_median", "areas",
                 "areas__elspot")
SNAPSHOTS = ("reservoir_stats_latest_week", "areas", "areas__elspot")


def load_reservoir_feeds(spark: SparkSession, store: str, feed: DataFrame, latest_week: DataFrame,
                         bands: DataFrame, areas_doc: DataFrame, log: LoadLog | None = None) -> DataFrame:
    """Merge the feed and the bands, replace the latest-week and area snapshots, count rows.

    Tables live under ``store`` as ``<name>.parquet``. Returns table_name, row_count. The run is
    recorded in ``log``.
    """
    def path(name: str) -> str:
        return f"{store.rstrip('/')}/{name}.parquet"

    with (log or LoadLog(spark, None)).run("reservoir_feeds") as run:
        run.add_part("reservoir_stats", "feed", *rows_of(merge_feed(path("reservoir_stats"), feed)))
        band_rows = normalize_columns(bands)
        band_winners = winning_rows(band_rows, BAND_KEY, band_rows.columns, None)
        run.add_part("reservoir_min_max_median", "feed", *rows_of(
            merge_rows(path("reservoir_min_max_median"), band_winners, BAND_KEY, F.col("omr_type"))))
        publish_staged(normalize_columns(latest_week), path("reservoir_stats_latest_week"), "latest-week")
        documents = publish_staged(areas_doc, path("areas"), "areas")
        publish_staged(unnest_area_document(documents, "elspot"), path("areas__elspot"), "areas-elspot")
        counts = {name: spark.read.parquet(path(name)).count() for name in LOADED_TABLES}
        for name in SNAPSHOTS:
            run.add_part(name, "snapshot", counts[name])
    return spark.createDataFrame(list(counts.items()), COUNT_SCHEMA)


# The fields without which an object of a landed feed can't be loaded.
LANDED_KEYS = {"reservoir_feed": RESERVOIR_KEY, "reservoir_latest_week": RESERVOIR_KEY, "reservoir_bands": BAND_KEY,
               "power_areas": ()}


def load_landed_feeds(spark: SparkSession, store: str, landing: str) -> DataFrame:
    """Load the JSON documents that the four feeds left under ``landing`` into the tables of ``store``.

    Objects without a key field are set aside as JSON. Returns a row per feed: their number
    (``set_aside``) and the ``folder`` that holds them.
    """
    loaded, report = [], []
    for feed, key in LANDED_KEYS.items():
        rows = read_landed_feed(spark, landing, feed)
        required = [name for name in rows.columns if snake_case(name) in key]
        complete = F.lit(True)
        for name in required:
            complete = complete & F.col(name).isNotNull()
        folder = new_work_dir(spark, f"set-aside-{feed}")
        rows.filter(~complete).write.json(folder)
        report.append((feed, spark.read.schema(rows.schema).json(folder).count(), folder))
        loaded.append(rows.filter(complete))
    load_reservoir_feeds(spark, store, *loaded)
    return spark.createDataFrame(report, "feed string, set_aside long, folder string")
