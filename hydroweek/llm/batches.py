"""Helpers for operators that process texts as Arrow batches inside Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.session import shared_dir

SLICE_BYTES = 2 << 20
BATCH_BYTES = 8 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                budget: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``budget`` bytes of text, so that a task's memory
    follows the longest text and not the number of rows in a batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > budget:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += int(size)
        yield batch.slice(start)


def bound_batches(spark: SparkSession) -> None:
    """Limits the session's Arrow batches by size, for a fixed number of long texts may not fit."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", f"{BATCH_BYTES}b")


def documents_of(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns to ``carry`` along and ``text``, with null as the empty text."""
    bound_batches(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    return docs.select("doc_id", *(name for name in carry if name not in ("doc_id", "text")), text)


def schema_of(df: DataFrame, names: Iterable[str]) -> str:
    """The named columns and their types, for the schema of a function over ``df``."""
    return ", ".join(f"`{name}` {df.schema[name].dataType.simpleString()}" for name in names)


def per_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """``df.groupBy(key).agg(...)``, to be joined by ``key`` with a table in which some keys are very frequent.

    Grouping by a struct makes Spark deal out the result once more for the join. So both sides
    come straight from a shuffle, and it can split the rows of a frequent key.
    """
    found = df.groupBy(F.struct(key).alias("group")).agg(*aggregates)
    return found.select(f"group.{key}", *found.columns[1:])


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables under the cluster's shared folder."""
    return f"{shared_dir(spark)}/hydroweek-llm/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, so that later steps neither
    compute it again nor depend on the executors that made it."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
