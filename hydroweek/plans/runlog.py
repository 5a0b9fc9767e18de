"""Build telemetry queries over a Parquet span log.

Spans carry a record type (SpanStart, SpanEnd, LogRecord), start and end instants and
an ``attributes`` struct; nested fields are pruned to what each query reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.sources.tables import read_table

QUERY_SPAN_PREFIX = "Query executed"


def scan_spans(spans: DataFrame, n: int = 20) -> DataFrame:
    """A preview: ``n`` rows as stored, in no set order."""
    return spans.limit(n)


def slowest_steps(spans: DataFrame) -> DataFrame:
    """Ended spans with a duration, slowest first."""
    ended = spans.filter((F.col("record_type") == "SpanEnd") & F.col("attributes.duration_ms").isNotNull())
    return ended.select(
        "span_name",
        F.col("attributes.node_outcome").alias("outcome"),
        F.col("attributes.materialization").alias("mat"),
        F.col("attributes.duration_ms").alias("ms"),
        F.col("attributes.rows_affected").alias("rows"),
    ).orderBy(F.col("ms").desc())


def slowest_queries(spans: DataFrame) -> DataFrame:
    """Ended warehouse-query spans with elapsed milliseconds (whole milliseconds), slowest first."""
    ended = spans.filter((F.col("record_type") == "SpanEnd")
                         & F.col("span_name").startswith(QUERY_SPAN_PREFIX))
    elapsed = F.unix_millis("end_time_unix_nano") - F.unix_millis("start_time_unix_nano")
    return ended.select(
        F.col("span_name").alias("query"),
        F.col("attributes.query_outcome").alias("outcome"),
        elapsed.alias("ms"),
    ).orderBy(F.col("ms").desc_nulls_last())


def build_run_overview(spans: DataFrame) -> DataFrame:
    """One row per build run: whether it completed, how its steps ended, and the first step that failed."""
    ended = F.col("record_type") == "SpanEnd"
    result = F.when(ended, F.col("attributes.node_outcome"))
    start = F.col("start_time_unix_nano")
    steps = spans.groupBy("trace_id", F.col("attributes.node_unique_id").alias("step")).agg(
        F.min(start).alias("started_at"),
        F.bool_or(ended & F.col("parent_span_id").isNull()).alias("completed"),
        F.bool_or(result == "error").alias("failed"),
        F.bool_or(result == "skipped").alias("skipped"),
        F.count(result).alias("outcomes"),
        F.min(F.when(result == "error", start)).alias("failed_at"),
    )
    is_step = F.col("step").isNotNull()
    first = F.struct(F.col("failed_at").isNull(), "failed_at", "step")
    return steps.groupBy("trace_id").agg(
        F.min("started_at").alias("started_at"),
        F.coalesce(F.bool_or("completed"), F.lit(False)).alias("completed"),
        F.count("step").alias("steps"),
        F.count_if(is_step & F.col("failed")).alias("steps_failed"),
        F.count_if(is_step & F.col("skipped")).alias("steps_skipped"),
        F.count_if(is_step & (F.col("outcomes") == 0)).alias("steps_unfinished"),
        F.min(F.when(is_step & F.col("failed"), first))["step"].alias("first_failed_step"),
    )


def run_build_run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_run_overview(read_table(spark, data_dir, "run_spans"))


def run_scan_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_spans(read_table(spark, data_dir, "run_spans"))


def run_slowest_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return slowest_steps(read_table(spark, data_dir, "run_spans"))


def run_slowest_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return slowest_queries(read_table(spark, data_dir, "run_spans"))


# Reference SQL (DuckDB dialect) over the span log registered as view run_spans.
SLOWEST_STEPS_SQL = """
SELECT span_name, attributes.node_outcome AS outcome, attributes.materialization AS mat,
       attributes.duration_ms AS ms, attributes.rows_affected AS rows
FROM run_spans WHERE record_type = 'SpanEnd' AND attributes.duration_ms IS NOT NULL"""

SLOWEST_QUERIES_SQL = """
SELECT span_name AS query, attributes.query_outcome AS outcome,
       epoch_us(end_time_unix_nano) // 1000 - epoch_us(start_time_unix_nano) // 1000 AS ms
FROM run_spans WHERE record_type = 'SpanEnd' AND starts_with(span_name, 'Query executed')"""

BUILD_RUN_OVERVIEW_SQL = """
WITH s AS (
  SELECT trace_id, start_time_unix_nano AS t, attributes.node_unique_id AS step, parent_span_id,
         record_type = 'SpanEnd' AS ended, attributes.node_outcome AS outcome FROM run_spans
), failures AS (
  SELECT trace_id, step, row_number() OVER (PARTITION BY trace_id ORDER BY t NULLS LAST, step) AS n
  FROM s WHERE ended AND outcome = 'error' AND step IS NOT NULL
)
SELECT s.trace_id, min(t) AS started_at, coalesce(bool_or(ended AND parent_span_id IS NULL), false) AS completed,
       count(DISTINCT s.step) AS steps,
       count(DISTINCT s.step) FILTER (WHERE ended AND outcome = 'error') AS steps_failed,
       count(DISTINCT s.step) FILTER (WHERE ended AND outcome = 'skipped') AS steps_skipped,
       count(DISTINCT s.step) - count(DISTINCT s.step) FILTER (WHERE ended AND outcome IS NOT NULL) AS steps_unfinished,
       any_value(f.step) AS first_failed_step
FROM s LEFT JOIN failures f ON f.trace_id = s.trace_id AND f.n = 1
GROUP BY s.trace_id
"""
